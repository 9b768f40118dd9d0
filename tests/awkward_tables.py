"""Small input tables with many ties, boundary values and malformed records.

All data is synthetic, including the URLs, usernames and malformed JSON.
"""

import datetime as dt
import json
import random

from tests.helpers import parse_date, parse_timestamp, month

CATALOG = [
    ("DGS10", "Yield", "percent", "daily", None),
    ("CPIAUCSL", "Prices", "index", "monthly", None),
    ("FEDFUNDS", "Policy", "percent", "monthly", "NOT_LISTED"),
    ("MORTGAGE30US", "Mortgage", "percent", "weekly", None),
    ("MMNRNJ", "Deposit", "percent", "weekly", "NEW/B"),
    ("OLD_A", "Rival deposit", "percent", "monthly", "NEW/B"),
    ("NEW/B", "Second deposit", "percent", "monthly", "ÉND"),
    ("ÉND", "Third deposit", "percent", "monthly", "GONE"),
    ("PAY", "Pay", "currency", "monthly", "OUTPUT"),
    ("OUTPUT", "Output", "currency", "quarterly", "PAY"),
    ("SELF", "Own successor", "index", "monthly", "SELF"),
]
SERIES = [row[0] for row in CATALOG]

ENTITIES = [
    (
        1,
        "Ünë",
        "economy",
        "North",
        None,
        10.0,
        ["b", "a", None],
        {"agency": None, "since_year": None},
    ),
    (2, "it's", "region", None, 1, 2.5, [], None),
    (
        3,
        "Three",
        "bank",
        "North",
        2,
        0.0,
        None,
        {"agency": "Office", "since_year": 1990},
    ),
    (4, "Loop", "bank", None, 5, 1.0),
    (5, "Loop", "bank", "north", 4, None),
    (6, "On the loop", "branch", "North", 4, 3.0),
    (7, "Own parent", "branch", "", 7, -1.0),
    (-8, "Unregistered parent", "branch", "North", 9, 4.0),
    (10, "Silent", "branch", "North", 1, 1.0),
]

# Synthetic response bodies, most of them intentionally malformed.
BODIES = [
    None,
    "",
    "<html>busy</html>",
    "[]",
    "{}",
    '"rows"',
    '{"rows": {"date": "2020-01-01"}, "columns": "date"}',
    '{"Rows": [{"value": 1}], "rows": null}',
    '{"rows": [{"date": "2020-01-01", "series_id": "DGS10", "value": 1}, {"date": "20',
    '{"rows": [{"value": 1}]} and more',
    '{"rows": [{"value": 1}]}{"rows": []}',
    '{"rows": [{"value": 1}]}]',
    '{"rows": [{"value": 1}]}, 5',
    "{'rows': [{'value': 1}]}",
    '\n {\t"rows" : [ 1, null, [], "x", {}, {"v\\u0061lue": -2.5e-3, "Date": "2020-01-01"} ] }\r\n',
    json.dumps({"columns": ["n"], "rows": [{"n": 1}] * 1000}),
    json.dumps(
        {
            "rows": [
                {"n": 1.0, "flag": True, "gone": None, "mixed": 1},
                {"n": 2, "mixed": "x"},
            ]
        }
    ),
    json.dumps(
        {
            "rows": [
                {
                    "origin": {"value": 5, "date": "2020-01-01"},
                    "series_id": 7,
                    "value": True,
                }
            ]
        }
    ),
]
CELLS = [
    *(None, True, 0, -7, 2.0, 1e-7, 2**62, [1], {"a": 1}),
    *(
        "",
        ".",
        "n/a",
        "3,25",
        "+3",
        "-.5",
        "7.",
        "1e3",
        " 4",
        "4\n",
        "NaN",
        "٣",
        "0x10",
        "1d",
    ),
    *(
        "2020-02-29",
        "2021-02-29",
        "2020-1-01",
        " 2020-01-01",
        "2020-01-01T00:00",
        'it\'s "é"\n📈',
    ),
]

# Synthetic URLs; the username and password are fake.
URLS = [
    *(
        None,
        "",
        "   ",
        "a.example/x",
        "ftp://a.example/.env",
        "http:a.example/x",
        "http:///x",
        "https://",
    ),
    *(
        "httpx://a.example/",
        "http://user@/x",
        "http://:80/x",
        "http://[]/x",
        "//a.example/x",
        "mailto:a@b",
    ),
    *(
        "https://a.example/d/x.csv?p=1#top",
        "HTTP://A.example/x%20y.csv;v=2",
        "https://a.example",
    ),
    *(
        "  ht\ttp://a.exa\nmple/x.csv",
        "http://a.example?x=/y",
        "http://a.example#/y",
        "http://a.example /x",
    ),
    *(
        "http://u:p@w@a.example:81/a;b/é📈.csv",
        "http://a.example/..",
        "http://a.example/;x",
    ),
    *(
        "http://b.example/x",
        "http://c.example/x",
        "http://d.example/x",
        "http://a.example@b.example/x",
    ),
    *(
        "http://127.0.0.1:8080/x",
        "http://100.64.0.1/x",
        "http://010.0.0.1/x",
        "http://100.64.0.256/x",
    ),
    *(
        "http://[::1]/x",
        "http://[3FFE::1]:80/x",
        "http://[2001:0DB8::1]/x",
        "http://[::ffff:100.64.0.1]/",
    ),
]
HOSTS = [
    *(
        ("a.example", "100.64.0.9"),
        ("a.example", "100.64.0.9"),
        ("a.example", "3ffe:0:0:0:0:0:0:1"),
    ),
    *(
        ("b.example", "100.64.0.9"),
        ("b.example", "10.0.0.1"),
        ("d.example", "nonsense"),
    ),
    *(("127.0.0.1", "100.64.0.9"), ("100.64.0.1", "10.0.0.1")),
]

EVENTS = [
    {"type": "payload", "data": {"progress_pct": 20, "progress_message": "begun…"}},
    {"type": "payload", "data": {"progress_pct": 45}},
    {"type": "payload", "data": {"progress_pct": "60"}, "pct": 61},
    {"type": "payload", "data": 7},
    {
        "type": "payload",
        "data": {"lineage": {"inputs": ["a", "a", 5, None], "outputs": ["a", "é"]}},
    },
    {"type": "payload", "data": {"lineage": {"inputs": "b"}}},
    {"type": "log", "data": {"lineage": {"inputs": ["c"]}}},
    {"type": "progress", "pct": 10, "message": 'back "again"'},
    {"type": "progress", "pct": 70.5, "message": "fraction"},
    {"type": "progress", "pct": 2**40},
    {"type": "status", "state": "complete"},
    {"type": "status", "state": "Complete"},
    {"Type": "status", "state": "complete", "data": {"type": "status"}},
    {"type": "log", "message": "[query:a b] Completed in 1.5s — 1,000 rows (http)"},
    {"type": "log", "message": "[query:a b] Completed in 12.0s — 0 rows (http)"},
    {"type": "log", "message": "[query:] Completed in 0.1s — 1,000 rows (flight)"},
    {"type": "log", "message": "[query:a b] Completed in 1.5s — 1000 rows (http)"},
    {"type": "log", "message": "[query:a b] Completed in 1.5s — 5 rows (http)\n"},
    {"type": "table", "message": "[query:a b] Completed in 1.5s — 5 rows (http)"},
]
NOISE_LINES = [
    "",
    "42",
    "[1, 2]",
    "null",
    "plain text",
    '{"type": "sta',
    '{"type": "status"} x',
]


def generate_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    observations = _generate_observations(rng)
    return {
        "observations": observations,
        "observation_updates": _generate_updates(rng),
        "entities": ENTITIES,
        "series_catalog": CATALOG,
        "report_runs": _generate_runs(rng),
        "run_logs": _generate_logs(rng),
        "query_responses": _generate_responses(rng, observations),
        "row_batches": _generate_batches(rng),
        "fetch_requests": _generate_requests(rng),
        "host_addresses": HOSTS,
    }


def _generate_observations(rng):
    rows = []
    for entity_id in (1, 2, 3, 4, 5, 6, -8, 9):
        for series_id in [*SERIES, "dgs10", "DGS10 ", "", None]:
            if entity_id > 2 and rng.random() < 0.15:
                continue
            missing_rate = rng.choice([0.0, 0.05, 0.5]) if entity_id > 1 else 0.0
            for month_offset in range(rng.randint(-3, 6), rng.randint(40, 50)):
                if rng.random() < missing_rate:
                    continue
                level = (
                    100 + month_offset
                    if series_id in ("CPIAUCSL", "PAY", "OUTPUT")
                    else 10
                )
                for _ in range(rng.randint(1, 3)):
                    value = level + rng.randint(-8, 8) / 4
                    value = rng.choices(
                        [value, None, 0.0, -value, 10 * value], [90, 4, 2, 1, 2]
                    )[0]
                    date = (
                        month(month_offset, rng.choice([1, 15, 28]))
                        if rng.random() > 0.01
                        else None
                    )
                    rows += [(entity_id, date, series_id, value)] * rng.choice(
                        [1, 1, 1, 3]
                    )
    # Add two constant-valued entities that tie on every metric, and one with a single null observation.
    for entity_id in (7, 11):
        rows += [
            (entity_id, month(month_offset), series_id, 4.0)
            for month_offset in range(40)
            for series_id in SERIES[:5]
        ]
    rows.append((12, parse_date("2010-05-05"), "DGS10", None))
    rng.shuffle(rows)
    return rows


def _generate_updates(rng):
    delays = [dt.timedelta(minutes=minutes) for minutes in (0, 0, 9, 30, 60, 90)]
    delays += [delay + dt.timedelta(microseconds=1) for delay in delays[3:]]
    rows = []
    for update_id in rng.sample(range(10_000), 700):
        published_at = parse_timestamp("2014-01-31 23:00") + dt.timedelta(
            days=rng.choice([0, 1, 7, 8, 14, 70])
        )
        published_at += rng.choice(delays)
        received_at = published_at + dt.timedelta(
            seconds=rng.choice([-0.5, 0, 3600, 3600.5, 3601, 9e5])
        )
        key = (
            rng.choice([1, 1, 2, 7, 13]),
            month(rng.choice([-1, 20, 39, 39, 51, 52]), rng.choice([1, 28])),
            rng.choice(["DGS10", "DGS10", "CPIAUCSL", "MORTGAGE30US", "PAY"]),
        )
        value = rng.choice([None, 0.0, 100.0, 100.0, 100.5, 101.0, -100.0])
        row = (update_id, *key, value, rng.random() < 0.25, published_at, received_at)
        rows += [row] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_runs(rng):
    start_dates = [
        None,
        "",
        "2011-02-30",
        " 2011-01-01",
        "2011-1-1",
        "2011-01-01' --",
        "1999-01-01",
        "2030-01-01",
    ]
    start_dates += [
        str(month(month_offset, day))
        for month_offset in range(0, 40, 3)
        for day in (1, 2, 15, 28)
    ]
    entity_ids = [1, 1, 2, 3, 4, 5, 7, 10, 12]
    run_params = [(rng.choice(entity_ids), start) for start in start_dates * 2]
    return [
        (run_id, entity_id, 1, parse_timestamp("2024-01-01 12:00"), start)
        for run_id, (entity_id, start) in enumerate(run_params)
    ]


def _generate_logs(rng):
    timestamps = [
        "2024-01-01 12:00:30",
        "2024-01-01 11:00:00",
        "2024-01-02T00:00:00",
        "2024-02-30 00:00:00",
        5,
    ]
    rows = []
    for run_id in [*range(40), 9_999]:
        for line_number in range(1, rng.randint(2, 9)):
            event = json.dumps({**rng.choice(EVENTS), "ts": rng.choice(timestamps)})
            text = event if rng.random() < 0.8 else rng.choice(NOISE_LINES)
            rows += [(run_id, line_number, text)] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_responses(rng, observations):
    edge_case_records = [
        {"date": cell, "series_id": cell, "value": cell} for cell in CELLS
    ]
    bodies = [(3, body) for body in [*BODIES, json.dumps({"rows": edge_case_records})]]
    for response_entity_id in (1, 1, 2):
        records = [
            {
                "date": str(date),
                "series_id": series_id,
                "value": rng.choice([value, value, str(value), 1]),
            }
            for entity_id, date, series_id, value in observations
            if entity_id == 1 and rng.random() < 0.6
        ]
        bodies.append(
            (
                response_entity_id,
                json.dumps(
                    {"columns": ["date", "series_id", "value"], "rows": records}
                ),
            )
        )
    fetched_at = parse_timestamp("2024-01-01")
    return [
        (response_id, entity_id, f"t{entity_id}", fetched_at, body)
        for response_id, (entity_id, body) in enumerate(bodies)
    ]


def _generate_batches(rng):
    column_names = ["entity_id", "date", "series_id", "value", "note"]
    payloads = [
        None,
        "",
        "[]",
        "{}",
        "[[1], [2",
        "[[1]] x",
        '[[], 5, null, {"a": 1}, [1], [1]]',
    ]
    batches = [("plain", payload, column_names) for payload in payloads]
    batches += [
        ("only_broken", "[[", column_names),
        ("007", json.dumps([[cell] * 6 for cell in CELLS]), column_names),
    ]
    for dataset in (
        "",
        "../up",
        "a/b",
        "é",
        "x" * 300,
        "Plain",
        "__HIVE_DEFAULT_PARTITION__",
    ):
        rows = [rng.choices(CELLS, k=rng.randint(0, 7)) for _ in range(8)]
        columns = rng.choices([*column_names, "Value", None], k=rng.randint(0, 6))
        batches.append((dataset, json.dumps(rows), columns))
    return [(batch_id, *batch) for batch_id, batch in enumerate(batches)]


def _generate_requests(rng):
    return [
        (
            request_id,
            rng.choice([1, 2]),
            parse_timestamp(f"2024-01-01 00:0{rng.randint(0, 1)}"),
            url,
            rng.choice([None, None, None, "", "x.csv", "X.csv", "../a b", "...", "📊"]),
            rng.choice([None, None, 5]),
            rng.choice([None, None, 5, 6, 10 * 2**30, 10 * 2**30 + 1]),
        )
        for request_id, url in enumerate(URLS * 6)
    ]
