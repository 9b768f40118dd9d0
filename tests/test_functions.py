"""Test column expressions against Python's standard library. URLs and malformed JSON are synthetic."""

import ipaddress
import random

import pytest
from pyspark.sql import functions as F

from macropanel.functions import addresses, dates, json_values, rates, urls
from tests.helpers import parse_date, parse_timestamp, settings


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply ``column_fn`` to a column of ``values`` and return the results in input order."""
    input_df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in input_df.select(column_fn(F.col("x"))).collect()]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_format_fixed_rounds_like_python(spark):
    values = [n / 1000 for n in range(-3000, 3000, 5)] + [
        -0.0,
        -0.001,
        1234567.891,
        1e15 + 0.125,
    ]
    assert evaluate(spark, rates.format_fixed, [*values, None], "double") == [
        *(f"{value:.2f}" for value in values),
        "N/A",
    ]


def test_percent_change_requires_positive_base(spark):
    cases = {50.0: 100.0, 0.0: None, -50.0: None, None: None}
    assert_maps(
        spark, lambda base: rates.percent_change(F.lit(100.0), base), cases, "double"
    )


def test_iso_date_parses_strictly(spark):
    invalid_dates = [
        "2021-02-29",
        "2020-1-01",
        " 2020-01-01",
        "2020-01-01\n",
        "2020",
        "0000-01-01",
        "",
        None,
    ]
    assert_maps(
        spark,
        dates.iso_date,
        {"2020-02-29": parse_date("2020-02-29"), **dict.fromkeys(invalid_dates)},
    )


def test_week_end_returns_friday_on_or_after_date(spark):
    cases = {
        parse_date("2024-06-14"): parse_date("2024-06-14"),
        parse_date("2024-06-15"): parse_date("2024-06-21"),
    }
    assert_maps(spark, dates.week_end, cases, "date")


def test_timestamp_ntz_differences_ignore_daylight_saving(spark):
    def seconds_since_midnight(timestamp):
        return dates.whole_seconds_between(
            timestamp, F.lit("2024-03-10").cast("timestamp_ntz")
        )

    cases = {
        parse_timestamp("2024-03-10 02:30"): 9000,
        parse_timestamp("2024-03-09 23:59:59.5"): -1,
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_maps(spark, seconds_since_midnight, cases, "timestamp_ntz")


def test_parse_object_requires_single_valid_json_object(spark):
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},2',
        '{"a": 1},2]',
        "{'a': 1}",
        "[1]",
        "",
        None,
    ]
    cases = {
        ' {"a": 1}\n': True,
        "{}": True,
        '{"a": NaN}': False,
        **dict.fromkeys(invalid_inputs, False),
    }
    assert_maps(spark, lambda text: json_values.parse_object(text).isNotNull(), cases)


@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (
            json_values.as_number,
            {"1e2": 100.0, '"-.5"': -0.5, '"1e2"': None, '"."': None, "true": None},
        ),
        (
            json_values.as_integer,
            {"7": 7, '"+7"': 7, "7.0": None, '"7.0"': None, f'"{2**63}"': None},
        ),
        (
            json_values.as_string,
            {'"a\\u00e9"': "aé", '"null"': "null", "null": None, "7": None, "{}": None},
        ),
        (json_values.as_boolean, {"false": False, '"true"': None, "1": None}),
        (
            json_values.value_kind,
            {"1": "bigint", f"{10**20}": "bigint", "1.0": "double", "1e0": "double"},
        ),
        (
            json_values.value_kind,
            {'"2020-01-01"': "date", '"1"': "string", "[]": "json", "null": None},
        ),
    ],
)
def test_json_readers_respect_literal_types(spark, reader, cases):
    assert_maps(
        spark,
        lambda text: reader(
            json_values.get_root_value(json_values.parse_document(text))
        ),
        cases,
    )


def test_duplicate_json_keys_use_last_value(spark):
    cases = {'{"a": 1, "a": 2}': 2, '{"A": 1}': None}
    assert_maps(
        spark,
        lambda text: json_values.get_field(json_values.parse_object(text), "a", "int"),
        cases,
    )


def test_url_host_extracts_normalized_hostname(spark):
    # The username and password are dummy test credentials.
    cases = {
        "HTTP://User:Pw@A.Example:8080/x@y": "a.example",
        " ht\ttps://open_data.example?q=/": "open_data.example",
        "http://[3FFE::1]:80/": "3ffe::1",
        "http:///x": None,
        "http:a.example": None,
    }
    assert_maps(spark, lambda url: urls.url_host(urls.clean_url(url)), cases)


def test_safe_file_name_sanitizes_urls_and_overrides(spark):
    url_cases = {
        "https://a.example/d/x.csv?p=1#top": "x.csv",
        "HTTP://A.example/x%20y.csv;v=2": "x_20y.csv",
        "https://a.example": "downloaded",
        "ftp://a.example/.env": "downloaded_env",
    }
    assert_maps(spark, lambda url: urls.safe_file_name(url, F.lit("")), url_cases)
    override_cases = {
        "../a b": "downloaded__a_b",
        "é📈.csv": "__.csv",
        "..": "downloaded_",
        None: "x",
    }
    assert_maps(
        spark,
        lambda name: urls.safe_file_name(F.lit("http://a.example/x"), name),
        override_cases,
    )


def generate_address_strings():
    """Return IPs just inside and outside each range boundary, in several formats, plus random mutations."""
    texts = []
    for cidr in (
        addresses.NON_PUBLIC_IPV4 + addresses.NON_PUBLIC_IPV6 + addresses.GLOBAL_IPV6
    ):
        network = ipaddress.ip_network(cidr)
        for address_int in (
            int(network[0]) - 1,
            int(network[0]),
            int(network[-1]),
            int(network[-1]) + 1,
        ):
            address = type(network[0])(address_int % 2**network.max_prefixlen)
            texts += [str(address), address.exploded.upper()]
    texts += [
        "::",
        "::ffff:100.64.0.1",
        "3ffe::100.64.0.1",
        "3ffe:2:3:4:5:6:7::",
        "3ffe:2:3:4:5:6:1.2.3.4",
    ]
    rng = random.Random(1)
    for text in rng.choices(texts, k=3000):
        position = rng.randrange(len(text) + 1)
        insertion = rng.choice(["", ":", "::", "0", ":1", ".", "g"])
        texts.append(text[:position] + insertion + text[position + rng.randrange(3) :])
    return texts


def test_address_classification_matches_ipaddress(spark):
    def classify(text):
        try:
            address = ipaddress.ip_address(text)
        except ValueError:
            return [False, False]
        non_public_cidrs = addresses.NON_PUBLIC_IPV4 + addresses.NON_PUBLIC_IPV6
        routable = address.version == 4 or address in ipaddress.ip_network("2000::/3")
        return [
            True,
            routable
            and not any(
                address in ipaddress.ip_network(cidr) for cidr in non_public_cidrs
            ),
        ]

    cases = {text: classify(text) for text in generate_address_strings()}
    assert_maps(
        spark,
        lambda x: F.array(addresses.is_ip_address(x), addresses.is_public_address(x)),
        cases,
    )
