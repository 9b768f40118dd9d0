"""Run-length Burrows-Wheeler transform (BWT) index, built by a task over one shard of text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SEPARATOR = 0
_SYMBOL_BITS = 9
_SYMBOLS_PER_WORD = 7


class RunLengthIndex(NamedTuple):
    """A run-length encoded BWT, with the suffix array sampled only at run boundaries.

    ``overlaps[r]`` is the longest common prefix (LCP) length of the last suffix of run ``r`` and the first
    suffix of the next run. The index size is proportional to the number of runs, which is small for
    repetitive text.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray
    overlaps: np.ndarray


def concat_with_separators(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate byte strings as symbols 1 to 256, appending ``SEPARATOR`` to each string."""
    return np.insert(data.astype(np.int16) + 1, offsets[1:], SEPARATOR)


def build_index(text: np.ndarray) -> RunLengthIndex:
    """Index the output of ``concat_with_separators``. The full suffix array is needed only during the build."""
    words = _pack_words(text)
    suffix_array = _build_suffix_array(words[: len(text)])
    bwt = np.where(suffix_array > 0, text[suffix_array - 1], -1)
    starts = np.flatnonzero(np.diff(bwt, prepend=-2))
    ends = np.append(starts[1:], len(text))
    first = suffix_array[starts]
    last = suffix_array[ends - 1]
    return RunLengthIndex(
        bwt[starts],
        ends - starts,
        first,
        last,
        _common_prefix_lengths(words, last[:-1], first[1:]),
    )


def matching_statistics(index: RunLengthIndex) -> np.ndarray:
    """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

    Adjacent suffixes within a run are preceded by the same symbol, so their match just continues the
    match from the previous position. A new match can therefore begin only at a sampled run boundary, and
    a running maximum of match ends gives every length in one pass.
    """
    match_ends = np.arange(index.lengths.sum())
    for samples in (index.last_suffixes[:-1], index.first_suffixes[1:]):
        match_ends[samples] = np.maximum(match_ends[samples], samples + index.overlaps)
    return np.maximum.accumulate(match_ends) - np.arange(len(match_ends))


def _pack_words(text: np.ndarray) -> np.ndarray:
    """Pack the seven symbols starting at each position into one integer. Padding past the end sorts first."""
    padded = np.concatenate([text + 1, np.zeros(_SYMBOLS_PER_WORD, np.int64)])
    words = np.zeros(len(text) + 1, np.int64)
    for shift in range(_SYMBOLS_PER_WORD):
        words <<= _SYMBOL_BITS
        words |= padded[shift : shift + len(words)]
    return words


def _build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes still tied in each round."""
    size = len(words)
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    rows = np.arange(size)
    tied = np.arange(size)
    keys = words
    prefix_length = _SYMBOLS_PER_WORD
    while len(rows):
        sort_order = np.argsort(keys)
        tied, keys = tied[sort_order], keys[sort_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_rank = np.maximum.accumulate(np.where(is_group_start[:-1], rows, 0)) + 1
        suffix_array[rows], rank[tied] = tied, group_rank
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, tied = rows[still_tied], tied[still_tied]
        keys = group_rank[still_tied] << 32 | rank[tied + prefix_length]
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, comparing one packed word at a time."""
    lengths = np.zeros(len(left), np.int64)
    differences = words[left] ^ words[right]
    equal = np.flatnonzero(differences == 0)
    while len(equal):
        lengths[equal] += _SYMBOLS_PER_WORD
        differences[equal] = (
            words[left[equal] + lengths[equal]] ^ words[right[equal] + lengths[equal]]
        )
        equal = equal[differences[equal] == 0]
    for num_symbols in range(1, _SYMBOLS_PER_WORD):
        lengths += differences < 1 << _SYMBOL_BITS * num_symbols
    return lengths
