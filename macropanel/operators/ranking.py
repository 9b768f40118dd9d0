"""Exact ranks and medians within groups that may be too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.scratch import materialize

MAX_BANDS = 4096


def rank_descending(
    df: DataFrame, column: str, by: Sequence[str], num_buckets: int | None = None
) -> DataFrame:
    """Add a descending ``rank``, shared by ties, and ``group_size``. ``column`` and ``by`` must be non-null.

    Values are split at approximate quantiles into ``num_buckets``, by default one per core. A row's
    rank is its rank within the bucket plus the row count of all higher buckets, so the boundaries
    affect only load balancing, never the result. A value frequent enough to be a boundary gets its
    own bucket, which is safe to salt because all of its rows tie.
    """
    num_buckets = num_buckets or min(
        df.sparkSession.sparkContext.defaultParallelism, MAX_BANDS
    )
    value = F.col("_value")
    # Add zero to normalize -0.0 to 0.0, since Bucketizer's binary search treats them as distinct.
    materialized_df = materialize(df, "ranked").withColumn(
        "_value", F.col(column) + 0.0
    )
    probabilities = [i / num_buckets for i in range(num_buckets)]
    quantiles = sorted(
        set(
            materialized_df.approxQuantile("_value", probabilities, 0.25 / num_buckets)
            or [0.0]
        )
    )
    splits = {
        -math.inf,
        *quantiles,
        *(math.nextafter(quantile, math.inf) for quantile in quantiles),
        math.inf,
    }

    bucketed_df = Bucketizer(
        splits=sorted(splits), inputCol="_value", outputCol="_band"
    ).transform(materialized_df)
    salt = F.when(
        value.isin(quantiles), F.pmod(F.xxhash64(*df.columns), F.lit(num_buckets))
    ).otherwise(0)
    salted_df = bucketed_df.withColumns(
        {"_band": F.col("_band").cast("int"), "_salt": salt}
    )

    partition_cols = [*by, "_band", "_salt"]
    group_window = Window.partitionBy(*by)
    higher_buckets_window = group_window.orderBy(F.desc("_band")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        salted_df.groupBy(*partition_cols)
        .agg(F.count("*").alias("_size"))
        .select(
            *partition_cols,
            F.zeroifnull(F.sum("_size").over(higher_buckets_window)).alias("_above"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    local_rank = F.rank().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("_value"))
    )
    return salted_df.join(offsets, partition_cols).select(
        *df.columns, (F.col("_above") + local_rank).alias("rank"), "group_size"
    )


def with_median(
    value_counts: DataFrame, column: str, count_col: str, by: Sequence[str]
) -> DataFrame:
    """Add each group's exact ``median`` to a frequency table with one row per distinct ``column`` value.

    Using the frequencies in ``count_col`` bounds each group's size by its number of distinct values.
    """
    group_window = Window.partitionBy(*by)
    cumulative_counts = value_counts.withColumns(
        {
            "_reach": F.sum(count_col).over(group_window.orderBy(column)),
            "_total": F.sum(count_col).over(group_window),
        }
    )

    def min_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col(column))).over(group_window)

    midpoint_offset = 2 * F.col("_reach") - F.col("_total")
    median = (min_where(midpoint_offset >= 0) + min_where(midpoint_offset > 0)) / 2
    return cumulative_counts.select(*value_counts.columns, median.alias("median"))
