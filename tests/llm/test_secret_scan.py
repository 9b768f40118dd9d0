"""Test secret detection on held-out lines. All credentials in this module are fake."""

import hashlib

import pytest

from macropanel.llm import queries, secret_scan
from tests.helpers import make_df

FINDINGS_SCHEMA = "text string, path string, start int, end int, is_secret boolean"


def make_fake_key(seed):
    return hashlib.sha1(str(seed).encode()).hexdigest()


def test_model_learns_path_features_from_labeled_findings(spark):
    paths = ["vendor/data.txt", "live/app.ini"]
    labeled_findings = [
        (f"key={make_fake_key(i)}", paths[i % 2], 4, 44, bool(i % 2))
        for i in range(400)
    ]
    model = secret_scan.fit_secret_model(
        make_df(
            spark,
            [*labeled_findings[2:], (None,) * 5, ("a", None, 0, 1, None)],
            FINDINGS_SCHEMA,
        )
    )
    rows = secret_scan.find_secrets(
        make_df(spark, labeled_findings[:2], FINDINGS_SCHEMA), model, path_column="path"
    ).collect()
    assert {row.path: len(row.secrets) for row in rows} == {
        "vendor/data.txt": 0,
        "live/app.ini": 1,
    }
