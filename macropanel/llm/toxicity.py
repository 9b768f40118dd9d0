"""Toxic document detection with a string-kernel support vector machine (SVM) trained on sentences.

Labels may apply to single sentences or to longer texts. Every sentence of a clean text is a negative.
In a toxic text, the top-scoring sentence and any high-confidence sentences are positives. Training uses
multiple-instance learning: it alternates between selecting each sentence's top-scoring word and refitting
the SVM on those words (Andrews et al., 2002). A text's score is its maximum word margin, calibrated to a
probability. Scoring takes one scan and no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.llm import string_kernel
from macropanel.llm.batches import list_array, slices_by_size
from macropanel.llm.staging import materialize_for_join
from macropanel.llm.trees import calibrate, sigmoid

THRESHOLD = 0.7
_SENTENCE_END = r"[.!?]\s|\n"
_STEM_LENGTHS = (4, 5, 7)
_SHORT_TEXT_WORDS = 20
_OBFUSCATION_COST = 0.03
_TEXT_BYTES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """SVM subsequence weights and bias, plus the calibration coefficients that map a margin to log odds."""

    table: np.ndarray
    bias: float
    slope: float
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        words = _WordOccurrences.of(texts)
        max_margins = words.greatest(
            string_kernel.decision_function(words.distinct, self.table, self.bias),
            self.bias,
        )
        return sigmoid(self.slope * max_margins.astype(np.float64) + self.intercept)


class _WordOccurrences(NamedTuple):
    """The ``distinct`` words of ``size`` texts, with the ``word`` index and ``text`` index of each occurrence."""

    distinct: pa.Array
    word: np.ndarray
    text: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: pa.Array) -> _WordOccurrences:
        """Tokenize ``texts`` into lowercase words without punctuation.

        Each run of three or more single-character tokens is also joined into an additional word.
        """
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), tokens.value_lengths()
        )
        encoded = tokens.flatten().dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\pL\pN]+", ""
        )
        token_ids = encoded.indices.to_numpy()

        single_char_idx = np.flatnonzero(
            (pc.utf8_length(normalized).to_numpy() == 1)[token_ids]
        )
        run_starts = np.flatnonzero(
            np.diff(single_char_idx + text_ids[single_char_idx], prepend=-2) > 1
        )
        run_lengths = np.diff(run_starts, append=len(single_char_idx))
        letters = normalized.take(
            token_ids[single_char_idx[np.repeat(run_lengths >= 3, run_lengths)]]
        )
        joined_words = pc.binary_join(
            list_array(letters, run_lengths[run_lengths >= 3]), ""
        )

        merged = pa.concat_arrays([normalized, joined_words]).dictionary_encode()
        codes = merged.indices.to_numpy()
        all_text_ids = np.append(
            text_ids, text_ids[single_char_idx[run_starts[run_lengths >= 3]]]
        )
        return cls(
            merged.dictionary,
            np.append(codes[token_ids], codes[len(normalized) :]),
            all_text_ids,
            len(texts),
        )

    def greatest(self, scores: np.ndarray, floor: float) -> np.ndarray:
        """Return the maximum word score of each text, bounded below by ``floor``."""
        max_scores = np.full(self.size, floor, scores.dtype)
        np.maximum.at(max_scores, self.text, scores[self.word])
        return max_scores

    def worst_words(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's top-scoring word, or -1 for a text with no words."""
        order = np.argsort(scores, kind="stable")
        return np.append(order, -1)[
            self.greatest(np.argsort(order).astype(np.int32), -1)
        ]


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 2000,
    max_bytes_per_label: int = 6 << 20,
) -> DataFrame:
    """Return a hash-based ``(text, toxic)`` sample of the distinct texts labelled in ``labels (doc_id, toxic)``.

    Each label is limited to ``max_per_label`` untruncated texts and ``max_bytes_per_label`` bytes in total.
    Null labels and texts are dropped, and a text with conflicting labels is treated as toxic. Only the
    sampled texts are shuffled.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).filter(
        "toxic IS NOT NULL"
    )
    doc_stats = docs.select(
        "doc_id", F.xxhash64("text").alias("draw"), F.octet_length("text").alias("size")
    )
    deduped = (
        doc_stats.filter(F.col("size") <= max_bytes_per_label)
        .join(valid_labels.distinct(), "doc_id")
        .groupBy("draw", "size")
        .agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
    )
    clean, toxic = (
        deduped.filter(cond).orderBy("draw").limit(max_per_label)
        for cond in ("NOT toxic", "toxic")
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    sampled = (
        clean.union(toxic)
        .withColumn("bytes", cumulative_bytes)
        .filter(F.col("bytes") <= max_bytes_per_label)
    )
    sampled = materialize_for_join(
        sampled.select("doc_id", "draw", "toxic"), "labelled-sample"
    )
    texts = docs.select(
        "doc_id",
        F.xxhash64("text").alias("draw"),
        F.make_valid_utf8("text").alias("text"),
    )
    return texts.join(sampled, ["doc_id", "draw"]).select("text", "toxic").distinct()


def fit_toxicity_model(
    sample: DataFrame,
    landmarks: int = 512,
    passes: int = 4,
    cost: float = 10.0,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a bounded ``sample (text, toxic)`` of sentences or documents, e.g. from ``labelled_sample``.

    If either class has no usable words, the model scores every text as the smoothed fraction of toxic examples.
    """
    rows = (
        sample.select("text", F.col("toxic").cast("boolean"))
        .dropna()
        .toArrow()
        .sort_by("text")
    )
    rows = rows.filter(
        _deduplication_mask(
            _WordOccurrences.of(rows["text"].combine_chunks()), rows["toxic"].to_numpy()
        )
    )
    is_toxic = rows["toxic"].to_numpy()
    sentence_lists = pc.split_pattern_regex(
        rows["text"].combine_chunks(), _SENTENCE_END
    )
    example_ids = pc.list_parent_indices(sentence_lists).to_numpy().astype(np.int32)
    sentences = _WordOccurrences.of(sentence_lists.flatten())
    examples = sentences._replace(text=example_ids[sentences.text], size=len(rows))
    is_valid = np.append(
        np.isin(pc.utf8_length(sentences.distinct), range(1, string_kernel.WINDOW - 2)),
        False,
    )
    pa.default_memory_pool().release_unused()

    rng = np.random.default_rng(seed)
    weights = np.zeros(1 << string_kernel.HASH_BITS, np.float32)
    bias = 0.0
    priors = _stem_toxicity_prior(examples, is_toxic)
    negatives = np.zeros(0, np.int64)
    margins = np.zeros_like(priors)
    for _ in range(passes):
        scores = margins + priors
        top_words = sentences.worst_words(scores)
        is_confident = (
            is_valid[top_words]
            & is_toxic[example_ids]
            & (np.append(scores, 0)[top_words] >= 0.5)
        )
        candidates = np.append(
            examples.worst_words(scores)[is_toxic], top_words[is_confident]
        )
        positives = candidates[is_valid[candidates]]
        new_negatives = np.setdiff1d(
            top_words[is_valid[top_words] & ~is_toxic[example_ids]], negatives
        )
        negatives = np.append(
            negatives,
            new_negatives[
                np.argsort(-scores[new_negatives], kind="stable")[: 2 * landmarks]
            ],
        )
        if not len(positives) or not len(negatives):
            break
        weights, bias = _fit_word_svm(
            sentences.distinct,
            positives,
            negatives,
            priors,
            scores,
            landmarks,
            cost,
            rng,
        )
        margins = string_kernel.decision_function(sentences.distinct, weights, bias)
    return ToxicityModel(
        weights, bias, *calibrate(examples.greatest(margins, bias), is_toxic)
    )


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that the text as a whole is toxic. Null and empty texts get the minimum score."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = slices_by_size(texts, _TEXT_BYTES_PER_BATCH)
        return pa.array(np.concatenate([model.score(texts[chunk]) for chunk in slices]))

    return score(F.make_valid_utf8(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``. Each row is scored on its text alone and retains all columns."""
    return docs.filter(toxicity(F.col("text"), model) < threshold)


def _deduplication_mask(examples: _WordOccurrences, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask that drops near-duplicates of earlier examples with the same label, using MinHash on shingles.

    Near-duplicates would inflate the evidence for every word in a repeated toxic text. Short texts are always kept.
    """
    is_unique = np.ones(examples.size, bool)
    for multiplier in np.random.default_rng(0).integers(1 << 62, size=3) | 1:
        shingles = np.zeros(len(examples.word), np.int64)
        for shift in range(5):
            shingles = (shingles + np.roll(examples.word, shift)) * multiplier
        min_hashes = np.arange(examples.size)
        np.minimum.at(min_hashes, examples.text, shingles)
        is_unique &= np.isin(
            np.arange(examples.size),
            np.unique(2 * min_hashes + is_toxic, return_index=True)[1],
        )
    return is_unique | (
        np.bincount(examples.text, minlength=examples.size) < _SHORT_TEXT_WORDS
    )


def _stem_toxicity_prior(
    examples: _WordOccurrences, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a prior from 0 to 1 per word: how far the toxic rate of texts with its prefix exceeds the base rate.

    Smoothing keeps the prior below 0.5 until the excess would occur by chance less than once in 3,000 times.
    """
    base_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    priors = np.zeros(len(examples.distinct), np.float32)
    for length in _STEM_LENGTHS:
        word_to_stem = (
            pc.utf8_slice_codeunits(examples.distinct, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        pairs = np.sort(
            word_to_stem[examples.word] * np.int64(examples.size) + examples.text
        )
        stems, texts = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], max(examples.size, 1)
        )
        excess = (
            np.bincount(stems, is_toxic[texts] - base_rate)
            / (1 - base_rate)
            / (np.bincount(stems) - 8 / np.log(base_rate))
        )
        np.maximum(priors, excess[word_to_stem], out=priors)
    return priors


def _fit_word_svm(
    words: pa.Array,
    positives: np.ndarray,
    negatives: np.ndarray,
    priors: np.ndarray,
    scores: np.ndarray,
    landmarks: int,
    cost: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, float]:
    """Fit an SVM that separates the top-scoring words of toxic sentences from those of clean sentences.

    High-confidence positives are augmented by inserting a random letter at each interior position, so that
    obfuscated spellings are also classified as toxic. Up to half of the landmarks are positives and their
    augmented variants; the rest are the hardest negatives.
    """
    positives, counts = np.unique(positives, return_counts=True)
    confidence = np.sqrt(counts) * priors[positives] ** 2
    augmented = {
        f"{word[:i]}{rng.choice(list(string.ascii_lowercase))}{word[i:]}": _OBFUSCATION_COST
        * weight
        for word, weight in zip(words.take(positives).to_pylist(), confidence)
        for i in range(1, len(word))
        if weight >= 1
    }
    inputs = pa.concat_arrays(
        [
            words.take(positives),
            pa.array(augmented.keys(), words.type),
            words.take(negatives),
        ]
    )
    labels = np.repeat([1, -1], [len(positives) + len(augmented), len(negatives)])
    costs = cost * np.concatenate(
        [confidence, list(augmented.values()), 1 - priors[negatives]]
    )
    by_confidence = np.argsort(-confidence * rng.uniform(0.5, 1, len(positives)))
    pos_idx = np.append(by_confidence, len(positives) + rng.permutation(len(augmented)))
    neg_idx = len(pos_idx) + np.argsort(-scores[negatives], kind="stable")
    return string_kernel.fit_svm(
        inputs,
        labels,
        costs,
        inputs.take(np.append(pos_idx[: landmarks // 2], neg_idx)[:landmarks]),
    )
