"""Document scoring with a hashed maximum-entropy language model.

The model reweights an add-one smoothed unigram base distribution using context features. Tokens are
assigned by frequency rank to 64 classes of 64 slots each, and a token's probability is

    P(class | context) * P(slot | class, context) * base(token) / base(slot).

Both softmax levels use the base log probabilities as biases and add one weight row per hashed n-gram or
skip-gram feature. Frequent tokens get a dedicated slot; rare and unseen tokens share the last slot.

Training runs for one epoch, split into stages. In each stage, every task runs SGD on its own partition
and Spark averages the updates. The data collected to the driver is bounded by the fixed model size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.batches import list_array, slices_by_size
from macropanel.llm.documents import KEY, document_key_columns
from macropanel.llm.staging import store
from macropanel.llm.vocabulary import (
    TEXT_BYTES_PER_BATCH,
    Vocabulary,
    count_vocabulary,
    tokenize,
)

WIDTH = 64
# Lookback offsets for each feature template: a bigram, a trigram and two skip-grams.
TEMPLATES = ((1,), (1, 2), (2,), (3,))

_SLOTS = WIDTH * WIDTH
_SHORTLIST_SLOTS = 3 * _SLOTS // 4
_TOKENS_PER_STEP = 2048
_CACHE_LINE_BYTES = 64
_SHARDS = 64
_FAN_IN = 64
# Odd multiplier with well-mixed bits, approximately 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_UPDATE_SCHEMA = "shard int, task int, uses array<float>, change binary"


class HierarchicalSoftmax:
    """Two-level softmax with bounded-size state: frequent tokens, their slots and base probabilities, but no weights."""

    def __init__(self, vocabulary: Vocabulary, hash_bits: int):
        self.tokens = vocabulary.frequent["token"].combine_chunks()
        self.smoothed_counts = np.append(
            vocabulary.frequent["count"].to_numpy() + 1.0, 1.0
        )
        rank = np.arange(len(self.tokens))
        shared_slots = _SHORTLIST_SLOTS + (rank - _SHORTLIST_SLOTS) * (
            _SLOTS - 1 - _SHORTLIST_SLOTS
        ) // max(len(rank) - _SHORTLIST_SLOTS, 1)
        self.slots = np.append(
            np.where(rank < _SHORTLIST_SLOTS, rank, shared_slots), _SLOTS - 1
        ).astype(np.uint32)

        mass = np.bincount(self.slots, self.smoothed_counts)
        mass[-1] += vocabulary.total + vocabulary.distinct + 1 - mass.sum()
        mass = (mass / mass.sum()).reshape(WIDTH, WIDTH)
        self.log_base = _safe_log(mass).ravel()
        # Row 0 holds the base distribution over classes; each later row holds one class's distribution over slots.
        base_probs = np.vstack(
            [
                mass.sum(axis=1),
                mass / np.maximum(mass.sum(axis=1, keepdims=True), 1e-300),
            ]
        )
        self.biases = _safe_log(base_probs).astype(np.float32)
        self.hash_bits = hash_bits

    def ranks(self, tokens: pa.DictionaryArray) -> np.ndarray:
        """Return each token's index in the frequent vocabulary, or ``len(self.tokens)`` if it is absent."""
        return (
            pc.index_in(tokens.dictionary, self.tokens)
            .fill_null(len(self.tokens))
            .to_numpy()[tokens.indices]
        )

    def factors(
        self,
        weights: np.ndarray,
        ranks: np.ndarray,
        lengths: np.ndarray,
        learning: bool = False,
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (token slice, weight row indices, unnormalized probabilities, targets) per mini-batch and softmax level.

        With ``learning=True``, mini-batches are strided across all texts. The probabilities are stored in a
        reused buffer and are only valid until the next iteration.
        """
        biases, combine = self.biases, np.add
        if not learning:
            # Weights are fixed during inference, so exponentiate them once instead of per token.
            weights = np.exp(weights, out=_empty_aligned(weights.shape))
            biases = np.exp(biases)
            combine = np.multiply
        slots = self.slots[ranks]
        features = _context_hashes(slots, lengths)
        # Reuse buffers across mini-batches to keep them in the CPU cache.
        buffers = _empty_aligned((2, _TOKENS_PER_STEP, WIDTH))
        table_offsets = (
            np.arange(2 * len(TEMPLATES)).reshape(2, -1, 1) << self.hash_bits
        )
        num_steps = math.ceil(len(slots) / _TOKENS_PER_STEP)
        for step in range(num_steps):
            start = step * _TOKENS_PER_STEP
            batch_slice = (
                slice(step, None, num_steps)
                if learning
                else slice(start, start + _TOKENS_PER_STEP)
            )
            classes, class_slots = np.divmod(slots[batch_slice], WIDTH)
            context, (scores, term) = (
                np.ascontiguousarray(features[batch_slice].T),
                buffers[:, : len(classes)],
            )
            for level, (hashes, targets) in enumerate(
                [
                    (context, classes),
                    ((context ^ classes) * _HASH_MULTIPLIER, class_slots),
                ]
            ):
                row_indices = table_offsets[level] + (hashes >> 32 - self.hash_bits)
                biases.take((classes + 1) * level, axis=0, out=scores, mode="clip")
                for indices in row_indices:
                    combine(
                        scores,
                        weights.take(indices, axis=0, out=term, mode="clip"),
                        out=scores,
                    )
                yield batch_slice, row_indices, (
                    np.exp(scores, out=scores) if learning else scores
                ), targets

    def log_gains(
        self, weights: np.ndarray, ranks: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return ``ln(model probability / base probability)`` for each token."""
        gains = -self.log_base[self.slots[ranks]]
        ones = np.ones(WIDTH, np.float32)
        for batch_slice, _, exp_logits, targets in self.factors(
            np.asarray(weights, np.float32), ranks, lengths
        ):
            gains[batch_slice] += np.log(
                exp_logits[np.arange(len(exp_logits)), targets] / (exp_logits @ ones)
            )
        return gains

    def descend(
        self,
        weights: np.ndarray,
        update_counts: np.ndarray,
        texts: pa.Array,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Run SGD over ``texts``, modifying ``weights`` and ``update_counts`` in place.

        The gradient's expectation term is estimated from a single sample, so each feature updates two weights.
        For stability, a row's step size decays with both its prior update count and its count in the mini-batch.
        """
        tokens, lengths = tokenize(texts)
        for _, row_indices, exp_logits, targets in self.factors(
            weights, self.ranks(tokens), lengths, learning=True
        ):
            prior_counts = update_counts.take(row_indices)
            np.add.at(update_counts, row_indices.ravel(), 1.0)
            step_sizes = (
                (
                    1
                    / (
                        np.sqrt(prior_counts + 16) / learning_rate
                        + (update_counts.take(row_indices) - prior_counts) / 2
                    )
                )
                .astype(np.float32)
                .ravel()
            )
            np.add.at(
                weights.ravel(), (row_indices * WIDTH + targets).ravel(), step_sizes
            )
            np.add.at(
                weights.ravel(),
                (row_indices * WIDTH + _sample_categorical(exp_logits, rng)).ravel(),
                -step_sizes,
            )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. Weights are serialized as float16 and cast to float32 on executors."""

    vocabulary: Vocabulary
    softmaxes: HierarchicalSoftmax
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    num_stages: int = 3,
    hash_bits: int = 13,
    max_frequent: int = 1 << 18,
    learning_rate: float = 0.5,
) -> LanguageModel:
    """Train on every token in ``docs (doc_id, text)``. Empty input yields the unigram base model.

    Each feature template has ``2 ** hash_bits`` weight rows per softmax level. The weights vary slightly with
    the partitioning of ``docs``; the token counts do not.
    """
    vocabulary = count_vocabulary(docs, max_frequent)
    softmaxes = HierarchicalSoftmax(vocabulary, hash_bits)
    weights = np.zeros((2 * len(TEMPLATES) << hash_bits, WIDTH), np.float16)
    update_counts = np.zeros(len(weights))
    for stage in range(num_stages):
        stage_texts = docs.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(num_stages)) == stage
        ).select("text")
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            (weights, update_counts)
        )
        avg_updates = store(
            _average_updates(
                _compute_local_updates(
                    stage_texts, softmaxes, broadcast_state, learning_rate, stage
                )
            ),
            "changes",
        ).toArrow()
        broadcast_state.destroy()
        if len(avg_updates):
            stage_counts, deltas = _deserialize_updates(avg_updates.sort_by("shard"))
            # Clip so that exponentiating a sum of weights cannot overflow float32.
            weights = np.clip(weights + deltas.reshape(-1, WIDTH), -8, 8).astype(
                np.float16
            )
            update_counts = update_counts + stage_counts.ravel()
    return LanguageModel(vocabulary, softmaxes, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    The scores are log10 probabilities of the full text under the unigram base and the full model,
    respectively. All out-of-vocabulary tokens count as one outcome. Null or blank text consists of only the
    end token. Duplicate rows are preserved, and rows with a null ID are scored normally. Other columns are
    ignored, and empty input returns no rows.
    """
    vocabulary = model.vocabulary
    softmaxes = model.softmaxes
    weights_fp16 = model.weights

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = weights_fp16.astype(np.float32)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slices_by_size(batch["text"], TEXT_BYTES_PER_BATCH)
        ):
            tokens, lengths = tokenize(chunk["text"])
            ranks = softmaxes.ranks(tokens)
            doc_offsets = np.cumsum(lengths) - lengths
            is_rare = ranks == len(softmaxes.tokens)
            gains = softmaxes.log_gains(weights, ranks, lengths) / math.log(10)
            yield (
                chunk.drop_columns("text")
                .append_column("n_tokens", lengths.astype(np.int64))
                .append_column(
                    "frequent_log",
                    np.add.reduceat(
                        np.log10(softmaxes.smoothed_counts)[ranks], doc_offsets
                    ),
                )
                .append_column("gain", np.add.reduceat(gains, doc_offsets))
                .append_column(
                    "rare",
                    list_array(
                        tokens.filter(is_rare).dictionary_decode(),
                        np.add.reduceat(is_rare, doc_offsets),
                    ),
                )
            )

    texts = docs.select("doc_id", *document_key_columns(docs), "text")
    score_schema = (
        "n_tokens bigint, frequent_log double, gain double, rare array<string>"
    )
    partial_scores = store(
        texts.mapInArrow(
            score_partition, f"{texts.drop('text').schema.toDDL()}, {score_schema}"
        ),
        "partial-scores",
    )
    rare_scores = (
        partial_scores.select(*KEY, F.explode("rare").alias("token"))
        .join(vocabulary.rare, "token")
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log"),
        )
        .join(
            partial_scores.groupBy(*KEY).agg(F.count("*").alias("repeats")), list(KEY)
        )
    )
    log_normalizer = F.col("n_tokens") * math.log10(
        vocabulary.total + vocabulary.distinct + 1
    )
    base_score = (
        F.col("frequent_log")
        + F.zeroifnull(F.expr("rare_log / repeats"))
        - log_normalizer
    )
    return (
        partial_scores.withColumn("rare", F.size("rare"))
        .join(rare_scores, list(KEY), "left")
        .select(
            "doc_id",
            "n_tokens",
            (
                F.col("n_tokens")
                - F.col("rare")
                + F.zeroifnull(F.expr("rare_known DIV repeats"))
            ).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("gain")).alias("score"),
        )
    )


def _empty_aligned(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned float32 array so rows span as few cache lines as possible."""
    buffer = np.empty(math.prod(shape) + _CACHE_LINE_BYTES, np.float32)
    return buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize :][
        : math.prod(shape)
    ].reshape(shape)


def _safe_log(probs: np.ndarray) -> np.ndarray:
    return np.log(probs, out=np.full(probs.shape, -np.inf), where=probs > 0)


def _sample_categorical(exp_logits: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample one column index per row in proportion to ``exp_logits``: first a group, then a column within it."""
    group_size = math.isqrt(WIDTH)
    grouped = exp_logits.reshape(-1, group_size)
    cumsum_matrix = np.tril(np.ones((group_size, group_size), np.float32))

    def sample_indices(weights: np.ndarray) -> np.ndarray:
        cum_weights = cumsum_matrix @ weights.T
        return (
            cum_weights[:-1] <= rng.random(len(weights), np.float32) * cum_weights[-1]
        ).sum(axis=0, dtype=np.uint8)

    group = sample_indices((grouped @ cumsum_matrix[-1]).reshape(-1, group_size))
    return group_size * group + sample_indices(
        grouped.take(group_size * np.arange(len(exp_logits)) + group, axis=0)
    )


def _context_hashes(slots: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the context slots for each token and template. Positions before the start of a text use a padding slot."""
    position = np.arange(len(slots)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes = np.ones((len(TEMPLATES), len(slots)), np.uint32)
    for feature_hash, template in zip(hashes, TEMPLATES):
        for offset in template:
            feature_hash ^= np.where(position >= offset, np.roll(slots, offset), _SLOTS)
            feature_hash *= _HASH_MULTIPLIER
    return np.ascontiguousarray(hashes.T)


def _compute_local_updates(
    texts: DataFrame,
    softmaxes: HierarchicalSoftmax,
    broadcast_state: Broadcast,
    learning_rate: float,
    seed: int,
) -> DataFrame:
    """Run SGD on each partition and return its update counts and weight deltas, one row per weight shard."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, partition_id])
        # Counts from earlier stages were spread over many tasks, so use their square root for step size decay.
        initial_weights = broadcast_state.value[0].astype(np.float32)
        initial_counts = np.sqrt(broadcast_state.value[1]).round()
        weights = _empty_aligned(initial_weights.shape)
        update_counts = initial_counts.copy()
        weights[:] = initial_weights
        for batch in batches:
            for row_slice in slices_by_size(batch["text"], TEXT_BYTES_PER_BATCH):
                softmaxes.descend(
                    weights, update_counts, batch["text"][row_slice], learning_rate, rng
                )
        if (update_counts > initial_counts).any():
            shards = zip(
                np.split(update_counts - initial_counts, _SHARDS),
                np.split(weights - initial_weights, _SHARDS),
            )
            yield from (
                _serialize_update(shard, partition_id, *update)
                for shard, update in enumerate(shards)
            )

    return texts.mapInArrow(train_partition, _UPDATE_SCHEMA)


def _average_updates(updates: DataFrame) -> DataFrame:
    """Average the tasks' deltas into one row per shard, weighted by each task's update count per weight row."""

    def average_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total_counts = weighted_sum = 0.0
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            update_counts, deltas = _deserialize_updates(row)
            total_counts = total_counts + update_counts[0]
            weighted_sum = weighted_sum + update_counts[0, :, None] * deltas[0]
        yield _serialize_update(
            key[0].as_py(),
            0,
            total_counts,
            weighted_sum / np.maximum(total_counts, 1)[:, None],
        )

    grouped = updates.withColumn("task", (F.col("task") / _FAN_IN).cast("int")).groupBy(
        "shard", "task"
    )
    return (
        grouped.applyInArrow(average_group, _UPDATE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(average_group, _UPDATE_SCHEMA)
    )


def _serialize_update(
    shard: int, partition_id: int, update_counts: np.ndarray, deltas: np.ndarray
) -> pa.RecordBatch:
    columns = (
        np.int32([shard]),
        np.int32([partition_id]),
        [update_counts.astype(np.float32)],
        [deltas.astype(np.float16).tobytes()],
    )
    return pa.record_batch(
        list(map(pa.array, columns)), ["shard", "task", "uses", "change"]
    )


def _deserialize_updates(
    updates: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    update_counts = np.array(
        [counts.values.to_numpy() for counts in updates["uses"]], np.float32
    )
    deltas = np.frombuffer(b"".join(updates["change"].to_pylist()), np.float16)
    return update_counts, deltas.astype(np.float32).reshape(len(updates), -1, WIDTH)
