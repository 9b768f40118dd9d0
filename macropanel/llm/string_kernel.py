"""A gap-weighted subsequence kernel on words, and a support vector machine (SVM) on its Nystroem approximation.

Two words are similar if they share character subsequences, each down-weighted by the number of
characters it skips (Lodhi et al., 2002), so ``idiot`` stays close to ``idi0ot``. The kernel is computed
from hashed subsequences, which lets a fitted SVM collapse all its landmarks into one weight table.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from macropanel.llm.batches import flatten_to_bytes

ORDERS = (3, 4)
MAX_SKIPPED = 2
DECAY = 0.6
# Longer words are split into overlapping windows of this many characters.
WINDOW = 20
HASH_BITS = 22

_WORDS_PER_BATCH = 512
# An odd multiplier with well-mixed bits: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def embed(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of sparse unit vectors as (word indices, subsequence hashes, weights).

    Words are padded with spaces so that subsequences capture word boundaries. An empty word has no vector.
    """
    padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    code_points = np.frombuffer(
        flatten_to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(padded).to_numpy()
    window_counts = 1 + (np.maximum(lengths - WINDOW, 0) + WINDOW // 2 - 1) // (
        WINDOW // 2
    )
    word_ids = np.repeat(np.arange(len(words)), window_counts)
    widths = np.minimum(lengths, WINDOW)[word_ids]
    offsets = (
        np.arange(len(word_ids)) - (np.cumsum(window_counts) - window_counts)[word_ids]
    ) * (WINDOW // 2)
    starts = (np.cumsum(lengths) - lengths)[word_ids] + np.minimum(
        offsets, lengths[word_ids] - widths
    )

    for width in np.unique(widths[widths >= min(ORDERS)]):
        window_ids = np.flatnonzero(widths == width)
        for batch in np.array_split(
            window_ids, 1 + len(window_ids) // _WORDS_PER_BATCH
        ):
            yield word_ids[batch], *_subsequence_features(
                code_points[starts[batch] + np.arange(width)[:, None]]
            )


def _subsequence_features(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return subsequence hashes and normalised weights for equal-length words, given as columns of code points."""
    prefixes, packed = [(code_points * _HASH_MULTIPLIER, 0)], []
    for order in range(2, max(ORDERS) + 1):
        prefixes = [
            (
                (hashes[: -1 - skip] ^ code_points[order - 1 + skipped + skip :])
                * _HASH_MULTIPLIER,
                skipped + skip,
            )
            for hashes, skipped in prefixes
            for skip in range(MAX_SKIPPED - skipped + 1)
        ]
        if order in ORDERS:
            packed += [
                hashes >> 32 - HASH_BITS << 4 | skipped for hashes, skipped in prefixes
            ]
    packed = np.ascontiguousarray(np.concatenate(packed).T)
    packed.sort(axis=1)
    hashes = packed >> 4
    weights = (DECAY ** np.arange(16, dtype=np.float32)).take(packed & 15)

    # A subsequence that occurs several times in a word is a single feature, which adds cross terms to the norm.
    squared_norms = np.einsum("ij,ij->i", weights, weights)
    row, column = np.divmod(
        np.flatnonzero(hashes[:, 1:] == hashes[:, :-1]), max(hashes.shape[1] - 1, 1)
    )
    for distance in itertools.count(1):
        np.add.at(
            squared_norms,
            row,
            2 * weights[row, column] * weights[row, column + distance],
        )
        next_column = np.minimum(column + distance + 1, hashes.shape[1] - 1)
        is_duplicate = (next_column > column + distance) & (
            hashes[row, next_column] == hashes[row, column]
        )
        row = row[is_duplicate]
        column = column[is_duplicate]
        if not len(row):
            return hashes, weights / np.sqrt(squared_norms)[:, None]


def kernel(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Return the similarity of each word to each landmark. Equal words that fit in one window score 1."""
    vectors = list(embed(landmarks))
    hash_to_index = np.zeros(1 << HASH_BITS, np.int32)
    landmark_hashes = np.unique(
        np.concatenate([hashes.ravel() for _, hashes, _ in vectors])
    )
    hash_to_index[landmark_hashes] = np.arange(1, len(landmark_hashes) + 1)
    landmark_matrix = np.zeros((len(landmark_hashes) + 1, len(landmarks)), np.float32)
    for landmark_ids, hashes, weights in vectors:
        np.add.at(
            landmark_matrix, (hash_to_index[hashes], landmark_ids[:, None]), weights
        )

    similarities = np.zeros((len(words), len(landmarks)), np.float32)
    for word_ids, hashes, weights in embed(words):
        for row, indices, values in zip(word_ids, hash_to_index[hashes], weights):
            similarities[row] += (
                values[indices > 0] @ landmark_matrix[indices[indices > 0]]
            )
    return similarities


def fit_svm(
    words: pa.Array, labels: np.ndarray, sample_weights: np.ndarray, landmarks: pa.Array
) -> tuple[np.ndarray, float]:
    """Fit an SVM on ``words`` with +1/-1 ``labels`` and return the weight of each subsequence hash and the bias.

    Words are projected onto the span of the landmarks (Williams and Seeger, 2001), where Newton's method
    minimises the squared hinge loss, weighted by ``sample_weights``.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel(landmarks, landmarks).astype(np.float64)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.column_stack(
        [kernel(words, landmarks) @ whitening, np.ones(len(words))]
    )
    features *= labels[:, None]

    def loss(coef: np.ndarray) -> float:
        return coef @ coef + sample_weights @ np.maximum(1 - features @ coef, 0) ** 2

    coef = np.zeros(features.shape[1])
    while True:
        violates_margin = features @ coef < 1
        weighted = features[violates_margin].T * sample_weights[violates_margin]
        step = (
            np.linalg.solve(
                weighted @ features[violates_margin] + np.eye(len(coef)),
                weighted.sum(axis=1),
            )
            - coef
        )
        next_coef = min((coef + step / 2**halvings for halvings in range(8)), key=loss)
        if loss(next_coef) > loss(coef) * (1 - 1e-4):
            break
        coef = next_coef

    weight_table = np.zeros(1 << HASH_BITS, np.float32)
    landmark_coef = (whitening @ coef[:-1]).astype(np.float32)
    for landmark_ids, hashes, weights in embed(landmarks):
        np.add.at(weight_table, hashes, weights * landmark_coef[landmark_ids, None])
    return weight_table, float(coef[-1])


def decision_function(
    words: pa.Array, weight_table: np.ndarray, bias: float
) -> np.ndarray:
    """Return each word's SVM decision value: the maximum over its windows, floored at ``bias``."""
    max_scores = np.zeros(len(words), np.float32)
    for word_ids, hashes, weights in embed(words):
        np.maximum.at(
            max_scores,
            word_ids,
            np.einsum("ij,ij->i", weight_table.take(hashes), weights),
        )
    return max_scores + bias
