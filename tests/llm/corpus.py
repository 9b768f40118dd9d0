"""Small synthetic test corpora."""

import random
import re

import pyarrow.parquet as pq

from tests.helpers import make_df, get_executed_plan, written_plans

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id_key text_key row size rank score words start end bytes first root fingerprint count token pii secrets "
    "copies cut whole weight source_key n_words draw toxic"
).split()


def generate_text(words, seed=0, vocab_size=3000):
    """Generate text from synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka ro mi te lu san ve do ni pa fe gu ha bi zo".split()
    word_ids = (int(vocab_size ** rng.random() ** 0.5) for _ in range(words))
    return " ".join(
        "".join(syllables[word_id // 15**place % 15] for place in range(3))
        for word_id in word_ids
    )


def make_documents_df(spark, rows):
    """Create a documents DataFrame, padding short rows with nulls."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows():
    """Return rows covering null, empty, blank, non-ASCII and very long text, duplicates, and null or non-unique IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "ÉCOLE Straße İ 日本語 😀 a\x00b"),
        (9005, generate_text(40_000, 9005)),
        *[(9006, generate_text(90, 9006))] * 2,
        (9007, generate_text(70, 9007)),
        (9007, generate_text(71, 9008)),
        (None, generate_text(72, 9009)),
        (None, generate_text(73, 9010)),
        (None, None),
    ]


def with_clashing_columns(rows):
    return rows.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def run_and_assert_native(query, spark, data_dir):
    """Run a query and assert that its plans contain no Python execution, Cartesian products or nested loop joins."""
    with written_plans() as plans:
        result_df = query(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop",
        "".join([*plans, get_executed_plan(result_df)]),
    )
    return result_df


def read_all_rows(path, *columns):
    table = pq.read_table(path, columns=list(columns))
    return list(zip(*table.to_pydict().values()))
