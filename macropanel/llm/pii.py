"""Personal data, found by gradient boosting over candidate spans, in built-in expressions.

Loose patterns propose overlapping candidates. Boosted trees judge each by its format and its context,
a sigmoid fitted on held-out examples turns their sum into a probability, and a threshold per kind
selects what is redacted. The trees are applied as SQL, so the corpus is one scan without a shuffle.

Four patterns also have a strict check. Matches that pass it are the *base* spans, which always stay.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm import trees
from macropanel.llm.documents import text_or_empty
from macropanel.llm.spans import find_matches, redact, sort_spans_with_max_end

CONTEXT_CHARACTERS = 32


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_remainder(digits: Column) -> Column:
    """The Luhn sum of a non-empty string of digits, modulo ten."""

    def weighted(digit: Column, at: Column) -> Column:
        return (
            F.when(at % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    values = F.transform(F.split(F.reverse(digits), "").cast("array<int>"), weighted)
    return F.aggregate(values, F.lit(0), lambda total, value: (total + value) % 10)


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    return F.length(extract_digits(value)).between(16, 19) & (
        luhn_remainder(extract_digits(value)) == 0
    )


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(8, 15)


class CandidateGenerator(NamedTuple):
    """A pattern that proposes spans of a kind, in the texts that hold one of its ``clues``."""

    kind: str
    pattern: str
    clues: tuple[str, ...] = tuple("0123456789")
    check: Callable[[Column], Column] = lambda _: F.lit(False)


# Possessive repeats and look-behinds keep matching linear, and off the stack, on very long runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        lambda _: F.lit(True),
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", check=_is_ip
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", check=_is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", ("+",), _is_phone),
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(](?:at|AT)[\])] ?[\w-]++(?:(?: ?[\[(](?:dot|DOT)[\])] ?|\.)[\w-]++)++",
        ("at]", "at)", "AT]", "AT)"),
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])", (":",)
    ),
    CandidateGenerator("phone", r"[(0-9][0-9](?:[ ().-]{0,2}[0-9]){5,}+"),
    CandidateGenerator(
        "ssn", r"[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", r"[A-Z]{2}(?<!\w{3})[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"
    ),
    CandidateGenerator(
        "birthdate",
        r"[0-9](?<![0-9]{2})[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{1,4}(?![0-9])",
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in CANDIDATE_GENERATORS))
BASE_KINDS = KINDS[:4]

# Words that announce each kind of personal data, and words that announce other numbers.
CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach|courriel|correo",
    "ip": "ip|address|host|client|login|from",
    "card": "card|visa|amex|mastercard|credit|debit|carte|karte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|contact|reach|tél|llam",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "birthdate": "born|birth|dob|geboren|naissance|nacimiento",
}
NON_PII_KEYWORDS = "order|invoice|version|release|isbn|serial|ticket|tracking|sku|total|price|page|section|ref|id\\b"

# Shapes of a candidate, each of which is one feature.
_FORMAT_PATTERNS = (
    r"^[0(+]",
    r"^[3-6]",
    r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
)
_COUNT_PATTERNS = (r"(?s).", "[0-9]", "[A-Za-z]", " ", "-", r"\.", ":", "[0-9]+")


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, the line that calibrates their sum, and the least probability selected per kind."""

    ensemble: list[trees.Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_pii_model(
    examples: DataFrame,
    max_candidates: int = 20_000,
    precision: float = 0.98,
    size: int = 30,
    depth: int = 5,
) -> PiiModel:
    """Fit on ``examples (text, spans)``, whose ``spans (kind, start, end)`` list all their personal data.

    A hash picks at most ``max_candidates`` candidates. Two thirds grow the trees. The others calibrate
    them, and set each kind's threshold to the least probability above one half that keeps ``precision``.
    Without examples the model selects nothing beyond the base spans.
    """
    kind = F.col("kind")
    start = F.col("start")
    end = F.col("end")
    around = F.filter(
        "spans",
        lambda span: (span.kind == kind) & (span.start <= start) & (span.end >= end),
    )
    is_listed = F.exists(
        around, lambda span: span.end - span.start == end - start
    ).eqNullSafe(True)
    rows = (
        examples.select(
            F.xxhash64("text").alias("draw"),
            "spans",
            F.inline(_extract_candidates(text_or_empty())),
        )
        # A part of a true span is neither right nor wrong.
        .filter(is_listed | F.get(around, 0).isNull())
        .select("draw", "kind", "features", is_listed.alias("label"))
        .orderBy("draw", "kind", "features", "label")
        .limit(max_candidates)
        .collect()
    )
    if not rows:
        return PiiModel([0.0], 0.0, 0.0, dict.fromkeys(KINDS, 1.0))
    draws, kinds, features, labels = map(np.array, zip(*rows))
    held_out = draws % 3 == 0
    ensemble = trees.fit_boosted_trees(
        features[~held_out], labels[~held_out], size, depth
    )
    margins, kinds, labels = (
        trees.predict(ensemble, features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, intercept = trees.calibrate(margins, labels)
    chances = trees.sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _threshold_for_precision(
            chances[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return PiiModel(ensemble, slope, intercept, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii``: the spans ``(kind, start, end, base, probability)`` of each whole text, by start.

    Base spans are always listed. Another candidate is listed if it reaches its kind's threshold and does
    not lie within a listed span; of equal spans the base one, and then the likelier, wins. Null and empty
    texts have none. Each row is judged by itself, so ids, repeats and empty tables pass through. A column
    called ``pii`` is replaced.
    """
    margin = f"{model.slope!r}D * ({trees.as_sql(model.ensemble, '_span.features')}) + {model.intercept!r}D"
    fields = ", ".join(f"_span.{name}" for name in ("kind", "start", "end", "base"))
    scored = F.expr(
        f"transform(pii, _span -> struct({fields}, 1 / (1 + exp(-({margin}))) AS probability))"
    )
    thresholds = F.create_map(
        *(F.lit(each) for pair in model.thresholds.items() for each in pair)
    )
    selected = F.filter(
        scored, lambda span: span.base | (span.probability >= thresholds[span.kind])
    )
    keyed = F.transform(
        selected,
        lambda span: F.struct(~span.base, -span.probability, span.alias("span")),
    )
    preferred = F.sort_array(keyed)
    listed = F.filter(
        sort_spans_with_max_end(preferred["span"]),
        lambda each: each.span.base | (each.span.end > each.reach),
    )
    return docs.withColumn("pii", _extract_candidates(text_or_empty())).withColumn(
        "pii", listed["span"]
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """``find_pii``, with each span of ``text`` replaced by its kind, as in ``[EMAIL]``. Null stays null."""
    return find_pii(docs, model).withColumn("text", redact(F.col("text"), F.col("pii")))


def _extract_candidates(text: Column) -> Column:
    """Every generator's spans, each with whether it is a ``base`` span and with its ``features``."""

    def matches(number: int, generator: CandidateGenerator) -> Column:
        return F.transform(
            find_matches(text, generator.pattern, CONTEXT_CHARACTERS),
            lambda match: match.withField("source", F.lit(number)).withField(
                "base", generator.check(match.value)
            ),
        )

    def proposals(clues: tuple[str, ...]) -> Column:
        found = (
            matches(number, each)
            for number, each in enumerate(CANDIDATE_GENERATORS)
            if each.clues == clues
        )
        return F.when(
            functools.reduce(operator.or_, map(text.contains, clues)), F.concat(*found)
        ).otherwise(F.array())

    def described(candidate: Column) -> Column:
        kind = F.lit([generator.kind for generator in CANDIDATE_GENERATORS])[
            candidate.source
        ]
        features = [
            *(
                candidate.source == number
                for number in range(len(CANDIDATE_GENERATORS))
            ),
            candidate.base,
            *_format_features(candidate.value),
            *_context_features(kind, candidate.before, candidate.after),
        ]
        vector = F.array(*(feature.cast("double") for feature in features)).alias(
            "features"
        )
        place = (candidate[name].alias(name) for name in ("start", "end", "base"))
        return F.struct(kind.alias("kind"), *place, vector)

    return F.transform(
        F.concat(
            *map(proposals, dict.fromkeys(each.clues for each in CANDIDATE_GENERATORS))
        ),
        described,
    )


def _format_features(value: Column) -> list[Column]:
    return [
        *(F.regexp_count(value, F.lit(pattern)) for pattern in _COUNT_PATTERNS),
        *(value.rlike(shape) for shape in _FORMAT_PATTERNS),
        *(
            F.length(F.regexp_extract(end, "[0-9]+", 0))
            for end in (value, F.reverse(value))
        ),
        F.length(extract_digits(value)).between(13, 19)
        & (luhn_remainder(extract_digits(value)) == 0),
    ]


def _context_features(kind: Column, before: Column, after: Column) -> list[Column]:
    return [
        F.coalesce(
            *(
                F.when(kind == name, before.rlike(rf"(?iu)\b(?:{cue})"))
                for name, cue in CONTEXT_KEYWORDS.items()
            )
        ),
        before.rlike(rf"(?i)\b(?:{NON_PII_KEYWORDS})"),
        before.rlike(r"[\w+#$€]\z|[0-9][.:/-]\z"),
        after.rlike(r"\A(?:[\w%]|[.:/-][0-9])"),
    ]


def _threshold_for_precision(
    chances: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for least in [0.5, *np.unique(chances[chances > 0.5])]:
        selected = labels[chances >= least]
        if len(selected) and selected.mean() >= precision:
            return float(least)
    return 1.0
