"""Exact token counts for a corpus, and a bounded table of frequent tokens that fits in task memory."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.batches import slices_by_size
from macropanel.llm.staging import materialize_with_metrics

TEXT_BYTES_PER_BATCH = 4 << 20
MAX_FREQUENT_TOKEN_LENGTH = 64


class Vocabulary(NamedTuple):
    """A vocabulary split into two ``(token, count)`` tables, with its ``total`` and ``distinct`` token counts.

    ``frequent`` is held in memory, sorted by descending count. ``rare`` has all other tokens and stays distributed.
    """

    frequent: pa.Table
    rare: DataFrame
    total: int
    distinct: int


def tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened tokens of ``texts`` in order, and the token count of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace. An empty string is appended to each as an
    end-of-text token, since it cannot collide with a word. Null texts are treated as empty.
    """
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    )
    terminated = pc.if_else(
        pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    return tokens.flatten().dictionary_encode(), tokens.value_lengths().to_numpy()


def count_vocabulary(docs: DataFrame, max_frequent: int) -> Vocabulary:
    """Count every token in ``docs``, collecting up to ``max_frequent`` of the most common short, repeated tokens."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_size(batch["text"], 2 * TEXT_BYTES_PER_BATCH):
                tokens, _ = tokenize(batch["text"][chunk])
                yield pa.record_batch(
                    [tokens.dictionary, np.bincount(tokens.indices)], ["token", "count"]
                )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "token string, count bigint"
    )
    counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "vocabulary",
        total=F.zeroifnull(F.sum("count")),
        distinct=F.count("*"),
    )
    # Bin counts into at most 512 logarithmic buckets to find the cutoff without sorting the vocabulary.
    is_eligible = (F.col("count") > 1) & (
        F.octet_length("token") <= MAX_FREQUENT_TOKEN_LENGTH
    )
    bucket = F.when(is_eligible, F.floor(8 * F.log2("count"))).otherwise(0)
    cutoff, remaining = 0, max_frequent
    for bucket_id, num_tokens in sorted(
        counts.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    ):
        remaining -= num_tokens
        if remaining < 0:
            cutoff = bucket_id
            break
    frequent = (
        counts.filter(bucket > cutoff)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    return Vocabulary(
        frequent.combine_chunks(),
        counts.filter(bucket <= cutoff),
        metrics["total"],
        metrics["distinct"],
    )
