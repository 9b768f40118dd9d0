"""Maintain a materialized table from a stream, with exactly-once semantics and without dropping late data.

Statistics can be revised years later, so no watermark is safe. Instead, each micro-batch is merged
into a state table by an order-independent reduction. The batch ID is committed with the data,
which makes replays after a restart idempotent.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macropanel.operators.lookups import lookup
from macropanel.sources.merged_table import MergeStrategy, MergedTable, Transform
from macropanel.sources.tables import Location, stream_table

# Maximum number of values in the IN filter that lets the state scan skip unaffected groups.
MAX_LISTED_GROUPS = 1000


def hash_buckets(column: str, num_buckets: int = 16) -> str:
    """Return a hash partition expression for keys that have no date column."""
    return f"pmod(xxhash64({column}), {num_buckets})"


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas an aggregation combines them
    map-side. In a stream, ``current_timestamp`` is the batch timestamp, which stays the same on replay.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


@dataclass(frozen=True)
class DerivedTable:
    """A materialized result, recomputed from the state for every ``group`` that a batch affects.

    Recomputing lets late data update or retract earlier results. Each batch appends the new rows and a
    marker row for every affected group. The marker supersedes the group's older rows even if the group
    is now empty. The group key must determine the partition.
    """

    group: Sequence[str]
    compute: Transform

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the rows from each group's latest batch, including marker rows."""
        latest_batches = df.groupBy(*self.group).agg(F.max("_batch").alias("_batch"))
        return lookup(df, latest_batches, latest_batches.columns, "left_semi").select(
            *df.columns
        )


@dataclass(frozen=True)
class LiveTable:
    """Definition of a materialized table maintained from a stream of the input table ``source``.

    ``intake`` runs on the streaming DataFrame, so it can keep state across batches. ``prepare`` then
    transforms each micro-batch into rows for the state table, a ``MergedTable`` configured by ``folding``
    and ``partition``. Reads apply ``view`` to the ``derived`` table if there is one, otherwise to the state.
    """

    source: str
    prepare: Transform
    folding: MergeStrategy
    partition: str
    intake: Transform = lambda stream: stream
    derived: DerivedTable | None = None
    view: Transform = lambda df: df

    def start(
        self, stream: DataFrame, out_dir: Location, **trigger: Any
    ) -> StreamingQuery:
        """Start or resume the streaming query. Without a ``trigger``, process all available data and stop."""
        return (
            self.intake(stream)
            .writeStream.foreachBatch(
                functools.partial(self._apply, stream.sparkSession, out_dir)
            )
            .outputMode("update")
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(
        self,
        spark: SparkSession,
        path: Location,
        out_dir: Location,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Ingest the unprocessed files at ``path`` and return the updated result."""
        self.start(
            stream_table(spark, path, self.source, files_per_batch), out_dir
        ).awaitTermination()
        return self.read(spark, out_dir)

    def read(self, spark: SparkSession, out_dir: Location) -> DataFrame:
        """Return the result as of the last completed batch."""
        if not self.derived:
            return self.view(self._state(spark, out_dir).read())
        return self.view(
            self._results(spark, out_dir)
            .read()
            .filter("NOT _marker")
            .drop("_marker", "_batch")
        )

    def _apply(
        self, spark: SparkSession, out_dir: Location, batch_df: DataFrame, batch_id: int
    ) -> None:
        state = self._state(spark, out_dir)
        if state.has_applied(batch_id):
            # Spark only commits its state store (e.g. deduplication state) when the batch is consumed.
            batch_df.write.save(format="noop", mode="append")
        else:
            # A stateful stream's session has AQE disabled and would write one file per task and partition.
            # A union with an empty DataFrame rebinds the batch to the caller's session.
            df = spark.read.schema(batch_df.schema).parquet().union(batch_df)
            state.merge(self.prepare(df), batch_id)
        if self.derived:
            self._recompute(state, self._results(spark, out_dir), batch_id)

    def _recompute(
        self, state: MergedTable, results: MergedTable, batch_id: int
    ) -> None:
        def tag_batch(df: DataFrame, marker: bool = False) -> DataFrame:
            return df.withColumns(
                {"_batch": F.lit(batch_id).cast("bigint"), "_marker": F.lit(marker)}
            )

        def filter_affected_groups(df: DataFrame) -> DataFrame:
            leading_keys = [
                row[0]
                for row in affected.select(group_cols[0])
                .distinct()
                .take(MAX_LISTED_GROUPS + 1)
            ]
            if len(leading_keys) <= MAX_LISTED_GROUPS:
                df = df.filter(F.col(group_cols[0]).isin(leading_keys))
            return lookup(df, affected, group_cols, "left_semi")

        group_cols = list(self.derived.group)
        compute = self.derived.compute
        if not results.exists:
            results.merge_folded(tag_batch(compute(state.read())), batch_id)
        elif not results.has_applied(batch_id):
            affected = state.last_merged().select(*group_cols).distinct()
            df = tag_batch(compute(state.read_last_touched(filter_affected_groups)))
            results.merge_folded(
                df.unionByName(
                    tag_batch(affected, marker=True), allowMissingColumns=True
                ),
                batch_id,
            )

    def _state(self, spark: SparkSession, out_dir: Location) -> MergedTable:
        cluster_by = self.derived.group if self.derived else ()
        return MergedTable(
            spark, f"{out_dir}/state", self.partition, self.folding, cluster_by
        )

    def _results(self, spark: SparkSession, out_dir: Location) -> MergedTable:
        return MergedTable(
            spark,
            f"{out_dir}/result",
            self.partition,
            MergeStrategy(self.derived.group, self.derived.latest),
        )
