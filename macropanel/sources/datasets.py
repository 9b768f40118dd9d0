"""Named Parquet datasets in an output directory.

Datasets written together are committed atomically once all writes complete, replacing existing
datasets with the same names. Other datasets are unaffected.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from macropanel.sources.tables import Location
from macropanel.sources.versions import Versions

log = logging.getLogger(__name__)

SAFE_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_.-]{0,99}"
MANIFEST_SCHEMA = "name string, path string, schema string, row_count bigint"


@dataclass(frozen=True)
class Dataset:
    """Metadata for a written dataset. The DDL ``schema`` preserves column types when the dataset is empty."""

    path: str
    schema: str
    row_count: int

    def read(self, spark: SparkSession) -> DataFrame:
        paths = [self.path] if self.row_count else []
        return spark.read.schema(self.schema).parquet(*paths)


def write_dataset(
    rows: DataFrame, out_dir: Location, name: str, partition_by: Sequence[str] = ()
) -> Dataset:
    """Write ``rows`` as the dataset ``name``, replacing any existing dataset with that name."""
    return write_datasets({name: rows}, out_dir, partition_by)[name]


def write_datasets(
    tables: Mapping[str, DataFrame],
    out_dir: Location,
    partition_by: Sequence[str] = (),
    **metadata: Any,
) -> dict[str, Dataset]:
    """Write and commit ``tables``, storing ``metadata`` in the version record.

    The writes run as concurrent jobs so that small tables do not leave the cluster idle.
    """
    if invalid_names := [
        name for name in tables if not re.fullmatch(SAFE_NAME_PATTERN, name)
    ]:
        raise ValueError(f"not plain dataset names: {invalid_names}")
    spark = next(iter(tables.values())).sparkSession
    versions = Versions(spark, out_dir)
    inherit_job_group = inheritable_thread_target(spark)
    folder = f"{versions.root}/{versions.new_folder()}"
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                inherit_job_group(_write_with_row_count),
                rows,
                f"{folder}/{name}",
                partition_by,
            )
            for name, rows in tables.items()
        }
    datasets = {name: future.result() for name, future in futures.items()}
    commit_datasets(versions, datasets, **metadata)
    return datasets


def write_split(
    rows: DataFrame, out_dir: Location, columns: Mapping[str, Sequence[str]]
) -> dict[str, Dataset]:
    """Write several datasets in one pass, partitioned by ``dataset``. ``columns`` maps each name to its columns."""
    versions = Versions(rows.sparkSession, out_dir)
    row_counts = Observation()
    folder = f"{versions.root}/{versions.new_folder()}"
    observed_df = rows.observe(
        row_counts,
        *(F.count_if(F.col("dataset") == name).alias(name) for name in columns),
    )
    observed_df.write.parquet(folder, partitionBy="dataset")
    datasets = {
        name: Dataset(
            f"{folder}/dataset={name}",
            rows.select(*dataset_columns).schema.toDDL(),
            row_counts.get[name],
        )
        for name, dataset_columns in columns.items()
    }
    commit_datasets(versions, datasets)
    return datasets


def _write_with_row_count(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> Dataset:
    """Write ``rows`` as Parquet, counting them during the write to avoid a second pass."""
    observation = Observation()
    observed_df = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed_df.write.parquet(path, partitionBy=list(partition_by) or None)
    return Dataset(path, rows.schema.toDDL(), observation.get["rows"])


def commit_datasets(
    versions: Versions, datasets: Mapping[str, Dataset], **metadata: Any
) -> None:
    """Commit ``datasets``, which must already be written to a new directory of ``versions``."""
    entries = versions.record.get("datasets", {}) | {
        name: asdict(dataset) | {"path": dataset.path.removeprefix(f"{versions.root}/")}
        for name, dataset in datasets.items()
    }
    folders = [entry["path"].split("/")[0] for entry in entries.values()]
    versions.commit(
        folders + versions.record.get("manifest_folders", []),
        **metadata,
        datasets=entries,
    )
    for name, dataset in datasets.items():
        log.info("wrote %s: %d rows at %s", name, dataset.row_count, dataset.path)


def commit_manifest(versions: Versions, folder: str, new_entries_df: DataFrame) -> None:
    """Upsert ``new_entries_df``, which follows ``MANIFEST_SCHEMA``, into the manifest and commit it.

    The manifest is stored as Parquet in the version's ``folder``, so it can list any number of datasets
    without being held in the version record or in driver memory.
    """
    spark = new_entries_df.sparkSession
    path = f"{folder}/manifest"
    unchanged_df = read_manifest(spark, versions).join(
        new_entries_df, "name", "left_anti"
    )
    inline_entries = versions.record.get("datasets", {})
    metrics = Observation()
    is_new = F.col("path").startswith(folder)
    unchanged_df.unionByName(new_entries_df).observe(
        metrics,
        F.collect_set(F.substring_index("path", "/", 1)).alias("folders"),
        F.collect_set(
            F.when(is_new & F.col("name").isin(*inline_entries), F.col("name"))
        ).alias("replaced"),
    ).write.parquet(f"{versions.root}/{path}")

    entries = {
        name: entry
        for name, entry in inline_entries.items()
        if name not in metrics.get["replaced"]
    }
    manifest_folders = sorted({folder, *metrics.get["folders"]})
    folders = [entry["path"].split("/")[0] for entry in entries.values()]
    versions.commit(
        folders + manifest_folders,
        datasets=entries,
        manifest=path,
        manifest_folders=manifest_folders,
    )
    if log.isEnabledFor(logging.INFO):
        for row in read_manifest(spark, versions).filter(is_new).toLocalIterator():
            log.info(
                "wrote %s: %d rows at %s/%s",
                row.name,
                row.row_count,
                versions.root,
                row.path,
            )


def read_manifest(spark: SparkSession, versions: Versions) -> DataFrame:
    """Read the manifest written by ``commit_manifest``. Paths are relative to the output directory."""
    paths = (
        [f"{versions.root}/{versions.record['manifest']}"]
        if "manifest" in versions.record
        else []
    )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(*paths)


def get_current_datasets(versions: Versions) -> dict[str, Dataset]:
    """Return the datasets listed inline in the latest version record; they take precedence over the manifest."""
    return {
        name: Dataset(**entry | {"path": f"{versions.root}/{entry['path']}"})
        for name, entry in versions.record.get("datasets", {}).items()
    }


def read_dataset(spark: SparkSession, out_dir: Location, name: str) -> DataFrame:
    """Read the current dataset ``name``, raising ``FileNotFoundError`` if none has been committed."""
    versions = Versions(spark, out_dir)
    if name in (datasets := get_current_datasets(versions)):
        return datasets[name].read(spark)
    if entry := read_manifest(spark, versions).filter(F.col("name") == name).first():
        return Dataset(
            f"{versions.root}/{entry.path}", entry.schema, entry.row_count
        ).read(spark)
    raise FileNotFoundError(f"no dataset {name!r} has been completed at {out_dir}")
