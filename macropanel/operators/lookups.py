"""Lookup, as-of and range joins that match each row at most once, avoiding per-key cross joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words. With ten million keys, about two thirds of the bits stay unset.
BLOOM_FILTER_WORDS = 1 << 20
FILTER_KEYS = 10_000_000


def lookup(
    rows: DataFrame, table: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with one row per key.

    Spark's skew join optimization applies only if both sides come directly from the join's own shuffle.
    A table just grouped by the join key would skip that shuffle, so it is rebalanced first.
    """
    return rows.join(table.hint("rebalance"), list(by), how)


def possible_matches(
    rows: DataFrame,
    table: DataFrame,
    by: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Prefilter ``rows`` with a Bloom filter of the keys in ``table``, without shuffling ``rows``.

    Only the size-bounded filter is broadcast. False positives increase with the number of keys, so callers
    must follow up with an exact match. If broadcast joins are disabled, all rows are returned.
    """
    if not may_broadcast(rows.sparkSession):
        return rows
    return _join_bloom_filter(rows, table, by, words, "left_semi")


def mark_possible_matches(
    rows: DataFrame, table: DataFrame, by: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` that flags the rows ``possible_matches`` would keep."""
    if not may_broadcast(rows.sparkSession):
        return rows.withColumn(name, F.lit(True))
    probed_df = _join_bloom_filter(rows, table, by, BLOOM_FILTER_WORDS, "left")
    return probed_df.withColumn(name, F.col("_word").isNotNull()).drop("_word", "_bits")


def may_broadcast(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def _join_bloom_filter(
    rows: DataFrame, table: DataFrame, by: Sequence[str], words: int, how: str
) -> DataFrame:
    """Join ``rows`` to a Bloom filter built from ``table``. A row matches if all its bits are set in its ``_word``."""
    # Cast keys to a common type, since equal values of different types can hash differently.
    key_schema = rows.select(*by).union(table.select(*by)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    word_index = F.pmod(key_hash, F.lit(words))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            (F.shiftrightunsigned(key_hash, shift) % 64).cast("int"),
        )
        for shift in (46, 52, 58)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    join_conditions = [
        word_index == F.col("_word"),
        F.col("_bits").bitwiseAND(bitmask) == bitmask,
    ]
    return rows.join(F.broadcast(bloom_filter), join_conditions, how)


def asof_join(rows: DataFrame, history: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each row to the latest ``history`` row dated on or before it.

    Unmatched rows get nulls. Both sides are unioned and sorted in one window per key, so both
    should be pre-aggregated to a few rows per date. If that is not possible, use ``interval_join``.
    """
    value_cols = [name for name in history.columns if name not in (*by, "date")]
    candidates = history.select(*by, "date", F.struct(*value_cols).alias("_offer"))
    is_left_row = F.col("_offer").isNull()
    asof_window = (
        Window.partitionBy(*by)
        .orderBy("date", is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.unionByName(candidates, allowMissingColumns=True)
        .withColumn("_match", F.last("_offer", ignorenulls=True).over(asof_window))
        .filter(is_left_row)
        .select(*rows.columns, "_match.*")
    )


def interval_join(
    rows: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    date_col: str,
    bin_days: int,
) -> DataFrame:
    """Left join each row to the interval that contains its ``date_col``.

    ``intervals`` run from ``valid_from`` to ``valid_through`` inclusive and must not overlap within
    a key. Adding a date bin to the join key spreads a skewed key across partitions and limits each
    row to at most ``bin_days`` candidate intervals.
    """

    def get_date_bin(col_name: str) -> Column:
        return F.floor(F.unix_date(col_name) / bin_days)

    bounds = ("valid_from", "valid_through")
    value_cols = [name for name in intervals.columns if name not in (*by, *bounds)]
    binned_intervals = intervals.filter(
        F.col("valid_from") <= F.col("valid_through")
    ).select(
        *(F.col(name).alias(f"_{name}") for name in by),
        F.explode(F.sequence(*map(get_date_bin, bounds))).alias("_bin"),
        *bounds,
        *value_cols,
    )
    join_conditions = [
        *(F.col(name) == F.col(f"_{name}") for name in by),
        get_date_bin(date_col) == F.col("_bin"),
        F.col(date_col).between(*map(F.col, bounds)),
    ]
    return rows.join(binned_intervals, join_conditions, "left").select(
        *rows.columns, *value_cols
    )
