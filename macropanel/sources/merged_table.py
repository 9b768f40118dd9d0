"""A keyed merge-on-read table that accepts changes without rewriting existing data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.sources import files
from macropanel.sources.tables import Location
from macropanel.sources.versions import Versions

Transform = Callable[[DataFrame], DataFrame]

# Changes up to this size fit within Spark's default broadcast join threshold.
SMALL_CHANGE_BYTES = 10 * 1024**2


class Layer(NamedTuple):
    """The folder and size in bytes of the files that one write added to a partition."""

    folder: str
    size: int


Layers = Mapping[str, Sequence[Layer]]


@dataclass(frozen=True)
class MergeStrategy:
    """A non-null merge ``key`` and an order-independent reducer, ``fold``, that returns each key's current rows."""

    key: Sequence[str]
    fold: Transform


class MergedTable:
    """A Parquet table under ``root``. Each merge appends a delta layer, and layers are merged on read.

    Every commit is atomic. ``partition`` is a SQL expression that maps each row to a low-cardinality
    integer, such as its year; an existing table keeps the expression it was created with. Files are
    sorted by ``cluster_by``, so filters on those columns can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        partition: str,
        folding: MergeStrategy,
        cluster_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._versions = Versions(spark, root)
        self._partition = self._versions.record.get("partition", partition)
        self._key = list(folding.key)
        self._fold = folding.fold
        self._cluster_by = cluster_by

    @property
    def exists(self) -> bool:
        return self._versions.number > 0

    def has_applied(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` was the last micro-batch merged, as in a replay after a restart."""
        return batch_id == self._versions.record.get("batch_id")

    def create(self, reduced_df: DataFrame) -> None:
        """Create or replace the table from already reduced rows, without another shuffle."""
        self._write(reduced_df, {}, rebalance=False)

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``changes`` into the table, creating it if it does not exist."""
        self.merge_folded(self._fold(changes), batch_id)

    def merge_folded(self, reduced_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge changes that are already reduced, meaning that ``fold`` would not alter them."""
        self._compact()
        self._write(reduced_df, self._layers(), batch_id=batch_id)

    def last_merged(self) -> DataFrame:
        """Return the reduced changes written by the last merge."""
        return self._scan(
            {name: stack[-1:] for name, stack in self._last_touched().items()}
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._flatten(self._layers())

    def read_last_touched(self, key_filter: Transform) -> DataFrame:
        """Return the current rows for keys that pass ``key_filter`` in the partitions the last merge updated."""
        return self._fold(key_filter(self._scan(self._last_touched())))

    def _layers(self) -> Layers:
        """Return each partition's layers, oldest first."""
        layers_by_partition = self._versions.record.get("layers", {})
        return {
            name: [Layer(*layer) for layer in stack]
            for name, stack in layers_by_partition.items()
        }

    def _last_touched(self) -> Layers:
        latest_folder = self._versions.record["newest"]
        return {
            name: stack
            for name, stack in self._layers().items()
            if stack[-1].folder == latest_folder
        }

    def _scan(self, layers: Layers) -> DataFrame:
        root = self._versions.root
        if not self.exists:
            raise FileNotFoundError(f"no table has been completed at {root}")
        paths = [
            f"{root}/{layer.folder}/{name}" for name in layers for layer in layers[name]
        ]
        return self._spark.read.schema(self._versions.record["schema"]).parquet(*paths)

    def _write(
        self,
        rows: DataFrame,
        existing_layers: Layers,
        rebalance: bool = True,
        **metadata: Any,
    ) -> None:
        """Write ``rows`` as a new layer on top of ``existing_layers``, then commit both as the next version."""
        folder = self._versions.new_folder()
        layers = dict(existing_layers)
        path = f"{self._versions.root}/{folder}"
        output_df = rows.withColumn("part", F.expr(self._partition))
        if rebalance:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            output_df = output_df.hint("rebalance", "part")
        output_df.sortWithinPartitions("part", *self._cluster_by).write.partitionBy(
            "part"
        ).parquet(path)
        for name in files.list_names(self._spark, path):
            if name.startswith("part="):
                new_layer = Layer(folder, files.size(self._spark, f"{path}/{name}"))
                layers[name] = [*layers.get(name, ()), new_layer]
        self._versions.commit(
            (layer.folder for stack in layers.values() for layer in stack),
            partition=self._partition,
            schema=rows.schema.toDDL(),
            layers=layers,
            newest=folder,
            **metadata,
        )

    def _flatten(self, layers: Layers) -> DataFrame:
        """Merge the base and delta layers. When the deltas are small, unchanged base rows avoid a shuffle."""
        base_df = self._scan({name: stack[:1] for name, stack in layers.items()})
        if all(len(stack) == 1 for stack in layers.values()):
            return base_df
        delta_df = self._scan({name: stack[1:] for name, stack in layers.items()})
        if (
            sum(layer.size for stack in layers.values() for layer in stack[1:])
            > SMALL_CHANGE_BYTES
        ):
            return self._fold(base_df.unionByName(delta_df))
        changed_df = self._fold(
            base_df.join(delta_df, self._key, "left_semi").unionByName(delta_df)
        )
        return (
            base_df.join(delta_df, self._key, "left_anti")
            .unionByName(changed_df)
            .select(*base_df.columns)
        )

    def _compact(self) -> None:
        """Compact a layer with all newer layers once their combined size reaches its own.

        This keeps both the layers per partition and the rewrites per row logarithmic.
        """
        retained, to_compact = dict(self._layers()), {}
        for name, stack in self._layers().items():
            for index, layer in enumerate(stack[:-1]):
                if layer.size <= sum(delta.size for delta in stack[index + 1 :]):
                    retained[name], to_compact[name] = stack[:index], stack[index:]
                    break
        if to_compact:
            self._write(self._flatten(to_compact), retained)
