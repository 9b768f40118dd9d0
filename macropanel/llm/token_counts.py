"""Per-document token counts from flat, unindexed token files.

Each file is a sequence of fixed-width token ids, with a separator id after each document. Tasks scan
file blocks for separators independently. A prefix scan over per-block summaries then gives each block
the number of preceding documents and the start offset of its first document.
"""

from __future__ import annotations

import urllib.parse
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.llm.batches import list_array
from macropanel.llm.staging import store

BLOCK_TOKENS = 1 << 22


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the ``path`` and ``length`` of files under ``folder`` that match ``pattern``, without opening them."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select("path", "length")


def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark path (local mount, HDFS, S3, GCS or Azure) to an Arrow filesystem and a path within it."""
    return pyarrow.fs.FileSystem.from_uri(
        urllib.parse.quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )


def count_tokens(
    files: DataFrame,
    separators: Sequence[int],
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in ``files (path, length)``.

    Returns one row per document with ``path``, ``ordinal``, ``start``, ``n_tokens`` and ``ended``.
    ``ordinal`` is the document's index in its file and ``start`` is its token offset, both zero-based.
    Any id in ``separators`` terminates a document and is not counted, so consecutive separators produce
    an empty document. Tokens after a file's last separator form a document with ``ended`` set to false.
    A file whose length is not a multiple of the ``dtype`` size raises an error, because either the dtype
    is wrong or the file is truncated.

    Files are deduplicated by path. Empty files, rows with a null path or length, and empty input
    produce no rows. Other columns are ignored.
    """
    itemsize = np.dtype(dtype).itemsize
    size_error = F.raise_error(
        F.concat("path", F.lit(f" does not hold whole tokens of {itemsize} bytes"))
    )
    file_tokens = F.when(
        F.col("length") % itemsize == 0, F.expr(f"length DIV {itemsize}")
    ).otherwise(size_error)
    blocks = (
        files.filter("path IS NOT NULL AND length > 0")
        .groupBy("path")
        .agg(F.max(file_tokens).alias("file_tokens"))
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
            ),
        )
        .repartition(
            4 * files.sparkSession.sparkContext.defaultParallelism, "path", "first"
        )
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            path, total_tokens, offset = block.to_pylist()[0].values()
            count = min(block_tokens, total_tokens - offset)
            file_system, location = resolve_filesystem(path)
            with file_system.open_input_file(location) as file:
                tokens = np.frombuffer(
                    file.read_at(count * itemsize, offset * itemsize), dtype, count
                )
            is_end = np.isin(tokens, separators, kind="sort")
            if offset + count == total_tokens:
                is_end = np.append(is_end, not is_end[-1])
            end_offsets = offset + np.flatnonzero(is_end)
            yield block.append_column(
                "ends", list_array(end_offsets, [len(end_offsets)])
            )

    schema = "path string, file_tokens bigint, first bigint, ends array<bigint>"
    document_ends = store(
        blocks.mapInArrow(find_document_ends, schema), "document-ends"
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = document_ends.select(
        "path",
        "first",
        F.zeroifnull(F.sum(F.size("ends")).over(preceding_window)).alias(
            "ended_before"
        ),
        F.coalesce(F.max(F.array_max("ends")).over(preceding_window), F.lit(-1)).alias(
            "previous_end"
        ),
    )
    start = F.coalesce(F.get("ends", F.col("nth") - 1), F.col("previous_end")) + 1
    return (
        document_ends.join(prefix_stats, ["path", "first"])
        .select("*", F.posexplode("ends").alias("nth", "end"))
        .select(
            "path",
            (F.col("ended_before") + F.col("nth")).alias("ordinal"),
            start.alias("start"),
            (F.col("end") - start).alias("n_tokens"),
            (F.col("end") < F.col("file_tokens")).alias("ended"),
        )
    )
