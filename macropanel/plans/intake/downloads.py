"""Build an ingest list from download requests without network access.

``addresses`` is a table of ``host`` and ``address`` used in place of DNS lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.addresses import is_ip_address, is_public_address
from macropanel.functions.urls import is_web_url, safe_file_name, clean_url, url_host
from macropanel.operators.filters import compute_once
from macropanel.operators.lookups import lookup
from macropanel.scratch import materialize
from macropanel.sources.datasets import Dataset, write_datasets
from macropanel.sources.tables import Location

# Size limit for requests that do not specify one: 10 GiB.
DEFAULT_MAX_BYTES = 10 * 1024**3


def validate_urls(requests: DataFrame, addresses: DataFrame) -> DataFrame:
    """Validate each request's URL, adding ``host`` and ``verdict`` columns.

    The verdict is the first of 'bad_scheme', 'no_host', 'unresolved' and 'non_public' that applies,
    otherwise 'ok'. A host is rejected if any of its addresses is non-public.
    """
    hosts = addresses.groupBy("host").agg(
        F.bool_and(is_public_address(F.col("address"))).alias("resolves_public")
    )
    url = clean_url(F.col("url"))
    host = F.col("host")
    is_public = F.col("public")
    is_public_expr = F.when(is_ip_address(host), is_public_address(host)).otherwise(
        F.col("resolves_public")
    )
    verdict = (
        F.when(~F.col("is_web"), "bad_scheme")
        .when(host.isNull(), "no_host")
        .when(is_public.isNull(), "unresolved")
        .when(~is_public, "non_public")
        .otherwise("ok")
    )
    return (
        requests.withColumn("is_web", is_web_url(url))
        .transform(compute_once, "host", F.when(F.col("is_web"), url_host(url)))
        .transform(lookup, hosts, ["host"])
        .withColumn("public", is_public_expr)
        .select(*requests.columns, "host", verdict.alias("verdict"))
    )


def add_landing_filenames(requests: DataFrame) -> DataFrame:
    """Add a sanitized destination ``filename`` for each request."""
    filename = safe_file_name(clean_url(F.col("url")), F.col("override_name"))
    return requests.withColumn("filename", filename)


def plan_ingest(requests: DataFrame, addresses: DataFrame) -> DataFrame:
    """Determine each request's ``outcome`` and ``destination``, which is null for rejected requests.

    When accepted requests share a destination, the latest is 'stored' and the rest are 'overwritten'.
    """
    is_too_large = F.col("size_bytes") > F.coalesce(
        "max_bytes", F.lit(DEFAULT_MAX_BYTES)
    )
    rejection_reason = F.when(F.col("verdict") != "ok", F.col("verdict")).when(
        is_too_large, "too_large"
    )
    destination_path = F.concat_ws("/", F.lit("home"), "user_id", "filename")
    validated_df = materialize(
        add_landing_filenames(validate_urls(requests, addresses))
        .withColumn("refusal", rejection_reason)
        .withColumn("destination", F.when(F.col("refusal").isNull(), destination_path))
        .select(
            "request_id", "user_id", "requested_at", "url", "refusal", "destination"
        ),
        "requests",
    )
    # Join back on request_id rather than destination to avoid skew from popular destinations.
    latest_requests = (
        validated_df.filter(F.col("destination").isNotNull())
        .groupBy("destination")
        .agg(F.max(F.struct("requested_at", "request_id")).alias("latest"))
        .select("latest.request_id", F.lit("stored").alias("stored"))
    )
    outcome = F.coalesce("refusal", "stored", F.lit("overwritten"))
    plan = validated_df.join(latest_requests, "request_id", "left").withColumn(
        "outcome", outcome
    )
    return materialize(
        plan.select("request_id", "user_id", "url", "outcome", "destination"),
        "ingest-plan",
    )


def write_ingest_lists(plan: DataFrame, out_dir: Location) -> dict[str, Dataset]:
    """Write the planned downloads to ``ingest`` and the rejected requests, with reasons, to ``refused``."""
    ingest_df = plan.filter(F.col("outcome") == "stored").select(
        "request_id", "url", "destination"
    )
    rejected_df = plan.filter(F.col("destination").isNull()).select(
        "request_id", "user_id", "url", F.col("outcome").alias("reason")
    )
    return write_datasets({"ingest": ingest_df, "refused": rejected_df}, out_dir)
