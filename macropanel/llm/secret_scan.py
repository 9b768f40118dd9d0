"""Secret detection: regexes extract candidates, and a random forest filters out false positives.

Features include a candidate's length, its character class transitions, its dictionary word coverage,
and the words in its path and surrounding context. The corpus is processed in a single scan without
a shuffle.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm import trees
from macropanel.llm.spans import redact

# Published credential formats first, then generic patterns. The capture group is the secret itself.
PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=][A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
    "aws_key": r"(A[KS]IA[0-9A-Z]{16})",
    "github_token": r"(gh[pousr]_[A-Za-z0-9]{36,})",
    "slack_token": r"(xox[abprs]-[A-Za-z0-9-]{10,})",
    "stripe_key": r"([sr]k_live_[A-Za-z0-9]{16,})",
    "google_key": r"(AIza[\w-]{35})",
    "web_token": r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})",
    "url_password": r"://[^\s:/@]+:([^\s/@]{4,})@",
    "bearer_token": r"Bearer ([\w.+/=-]{7,}[\w=])",
    "assigned_secret": r"""(?i:password|passwd|pwd|secret|token|key)["']? ?[:=] ?["']?([^\s"',;]{5,}[^\s"',;.])""",
    "opaque_string": r"([\w+/-]{20,}=?=?)",
}
# Words that are common in identifiers and placeholders but not in random keys.
DICTIONARY = tuple(
    """access account admin api app auth build change client code config data default demo dev dummy empty
    enter env environ example fake false file from get hash here hidden host insert key local login name
    new none null optional pass password path placeholder private public read redacted release replace
    request required sample secret self server service session set settings string temp test the this todo
    token true type undefined user value var vault version with word your""".split()
)
CONTEXT_CHARACTERS = 48
FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int, probability: double>>"

_WORD = re.compile("[a-z]{2,}")
# Character class of each byte: 0 = other, 1 = lowercase, 2 = uppercase, 3 = digit.
_CHARACTER_CLASSES = np.array(
    [
        b.islower() + 2 * b.isupper() + 3 * b.isdigit()
        for b in map(int.to_bytes, range(256))
    ]
)


class Candidate(NamedTuple):
    value: str
    before: str
    after: str
    path: str | None

    def words(self) -> set[str]:
        """Return the three preceding words, the next word and the path words, each prefixed with its source."""
        before, after, path = (_WORD.findall((text or "").lower()) for text in self[1:])
        words_by_source = {"before": before[-3:], "after": after[:1], "path": path}
        return {
            f"{source}:{word}"
            for source, words in words_by_source.items()
            for word in words
        }


@dataclass(frozen=True)
class SecretModel:
    """A random forest with its vocabulary of context and path words and a regex matching dictionary words."""

    ensemble: list[trees.Tree]
    known_words: list[str]
    dictionary: re.Pattern[str]

    def features(self, candidates: Sequence[Candidate]) -> np.ndarray:
        return np.array(
            [self._describe(candidate) for candidate in candidates], np.float32
        )

    def _describe(self, candidate: Candidate) -> list[float]:
        value, words = candidate.value, candidate.words()
        codes = np.frombuffer(value.encode(), np.uint8)
        char_classes = _CHARACTER_CLASSES[codes]
        transitions = np.bincount(
            4 * char_classes[:-1] + char_classes[1:], minlength=16
        ) / len(codes)
        entropy = -sum(
            count / len(value) * math.log2(count / len(value))
            for count in Counter(value).values()
        )
        return [
            len(value),
            entropy,
            *transitions,
            np.count_nonzero(np.diff(char_classes)) / len(codes),
            sum(map(len, self.dictionary.findall(value.lower()))) / len(value),
            *(word in words for word in self.known_words),
        ]


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = 20_000,
    vocab_size: int = 96,
    num_trees: int = 40,
    max_depth: int = 16,
    seed: int = 0,
) -> SecretModel:
    """Fit a model on labelled ``findings (text, path, start, end, is_secret)``.

    At most ``max_findings`` rows are used, sampled by hash. The ``vocab_size`` most frequent context and
    path words become features. Findings without a label or a value are skipped. If there are no usable
    findings, the model accepts every candidate.
    """
    start, end = F.col("start"), F.col("end")
    rows = (
        findings.select(
            F.substring("text", start + 1, end - start).alias("value"),
            F.right(F.left("text", start), F.lit(CONTEXT_CHARACTERS)).alias("before"),
            F.substring("text", end + 1, CONTEXT_CHARACTERS).alias("after"),
            "path",
            F.col("is_secret").cast("boolean"),
        )
        .filter("is_secret IS NOT NULL AND value != ''")
        .orderBy(F.xxhash64(*Candidate._fields, "is_secret"))
        .limit(max_findings)
        .collect()
    )
    candidates = [Candidate(*row[:-1]) for row in rows]
    word_counts = Counter(
        word for candidate in candidates for word in sorted(candidate.words())
    )
    dictionary_pattern = re.compile(
        "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))
    )
    model = SecretModel(
        [1.0],
        [word for word, _ in word_counts.most_common(vocab_size)],
        dictionary_pattern,
    )
    if not rows:
        return model
    labels = np.array([row.is_secret for row in rows])
    return replace(
        model,
        ensemble=trees.fit_random_forest(
            model.features(candidates), labels, num_trees, max_depth, seed
        ),
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    path_column: str | None = None,
) -> DataFrame:
    """Add ``n_candidates`` and ``secrets``, the spans ``(kind, start, end, probability)`` scoring at least ``threshold``.

    Offsets are zero-based code point positions with an exclusive end. A secret contained in another is
    omitted, and identical spans take the kind listed first in ``PATTERNS``. Null and empty texts have no
    secrets, and a null path contributes no words. Rows are scored independently, so ids, duplicate rows
    and empty input need no special handling. Existing columns with the output names are overwritten.
    """

    @F.arrow_udf(f"n_candidates bigint, secrets {FINDINGS_TYPE}")
    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        results = [{"n_candidates": 0, "secrets": []} for _ in range(len(texts))]
        candidates = _extract_candidates(texts, paths)
        while batch := list(itertools.islice(candidates, 10_000)):
            probabilities = trees.predict(
                model.ensemble, model.features([item[-1] for item in batch])
            )
            for (row, kind, start, end, _), probability in zip(
                batch, probabilities.clip(0, 1)
            ):
                results[row]["n_candidates"] += 1
                secrets = results[row]["secrets"]
                if probability >= threshold and (
                    not secrets or end > secrets[-1]["end"]
                ):
                    secrets.append(
                        {
                            "kind": kind,
                            "start": start,
                            "end": end,
                            "probability": probability,
                        }
                    )
        finding_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int32(),
                "end": pa.int32(),
                "probability": pa.float64(),
            }
        )
        return pa.array(
            results,
            pa.struct({"n_candidates": pa.int64(), "secrets": pa.list_(finding_type)}),
        )

    path = (docs[path_column] if path_column else F.lit(None)).cast("string")
    scanned = docs.withColumn("secrets", scan(F.make_valid_utf8("text"), path))
    return scanned.withColumns(
        {name: F.col("secrets")[name] for name in ("secrets", "n_candidates")}
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    path_column: str | None = None,
) -> DataFrame:
    """Run ``find_secrets`` and replace each secret in ``text`` with its kind, e.g. ``[AWS_KEY]``. Nulls are preserved."""
    scanned = find_secrets(docs, model, threshold, path_column)
    return scanned.withColumn("text", redact(F.col("text"), F.col("secrets")))


def _extract_candidates(
    texts: pa.Array, paths: pa.Array
) -> Iterator[tuple[int, str, int, int, Candidate]]:
    """Yield ``(row, kind, start, end, candidate)`` for each distinct span, ordered by row, start and longest first.

    Arrow's regex engine prefilters the texts for each pattern; only matching texts are searched for offsets.
    """
    has_match = np.array(
        [
            pc.match_substring_regex(texts, pattern).fill_null(False)
            for pattern in PATTERNS.values()
        ]
    )
    for row in np.flatnonzero(has_match.any(axis=0)):
        text = texts[row].as_py()
        path = paths[row].as_py()
        kind_by_span = {}
        for kind, pattern in itertools.compress(PATTERNS.items(), has_match[:, row]):
            for match in re.finditer(pattern, text, re.ASCII):
                if kind != "opaque_string" or all(
                    re.search(char_class, match[1])
                    for char_class in ("[0-9]", "[A-Za-z]")
                ):
                    kind_by_span.setdefault(match.span(1), kind)
        for start, end in sorted(kind_by_span, key=lambda span: (span[0], -span[1])):
            context = (
                text[max(start - CONTEXT_CHARACTERS, 0) : start],
                text[end : end + CONTEXT_CHARACTERS],
            )
            yield row, kind_by_span[start, end], start, end, Candidate(
                text[start:end], *context, path
            )
