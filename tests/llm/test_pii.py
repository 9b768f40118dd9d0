"""Test baseline PII spans against reference regexes and evaluate the model on held-out sentences.

All personal data in this module is synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from macropanel.llm import queries, trees
from tests.helpers import assert_rows_equal, make_df


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_baseline_spans(text):
    matches = (
        (pii_type, match)
        for pii_type, (pattern, _) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (pii_type, *match.span())
        for pii_type, match in matches
        if BASELINE_DETECTORS[pii_type][1](match[0])
    ]


def test_tree_ensembles_learn_xor_and_sql_predictions_match(spark):
    features = np.random.default_rng(0).normal(size=(2000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.3)
    boosted_trees = trees.fit_boosted_trees(features[500:], labels[500:], 20, 3)
    random_forest = trees.fit_random_forest(features[500:], labels[500:], 20, 8, 0)
    assert (
        (trees.predict(boosted_trees, features[:500]) > 0) == labels[:500]
    ).mean() > 0.95
    assert (
        (trees.predict(random_forest, features[:500]) > 0.5) == labels[:500]
    ).mean() > 0.95
    predictions_df = make_df(
        spark, zip(features[:50].tolist()), "x array<double>"
    ).select(F.expr(trees.as_sql(boosted_trees, "x")))
    assert_rows_equal(
        predictions_df, zip(trees.predict(boosted_trees, features[:50]).tolist())
    )
