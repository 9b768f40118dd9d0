"""Round-trip tests for counting tokens per document in separator-delimited binary files."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from macropanel.llm.token_counts import count_tokens, list_token_files
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import with_clashing_columns

FILES_SCHEMA = "path string, length long"


def collect_by_filename(counts_df):
    return [(row.path.rpartition("/")[2], *row[1:]) for row in counts_df.collect()]


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 16), (">u4", 7), ("<u4", 10**6)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    lengths_by_file = {
        "a b%20é.bin": [0, 0, 15, 3, 200, 0, 1],
        "open.bin": [5, 41],
        "unbroken.bin": [64],
        "empty.bin": [],
    }
    expected = []
    for name, lengths in lengths_by_file.items():
        # A misaligned read of tokens 256 and 1 would decode as the separator (257).
        tokens = [
            token
            for length in lengths
            for token in [*([256, 1] * length)[:length], 257]
        ]
        is_unterminated = name in ("open.bin", "unbroken.bin")
        np.array(tokens[:-1] if is_unterminated else tokens, dtype).tofile(
            tmp_path / name
        )
        for i, length in enumerate(lengths):
            expected.append(
                (
                    name,
                    i,
                    sum(lengths[:i]) + i,
                    length,
                    not (is_unterminated and i == len(lengths) - 1),
                )
            )
    (tmp_path / "notes.txt").write_text("not tokens")
    assert_rows_equal(
        collect_by_filename(
            count_tokens(
                list_token_files(spark, str(tmp_path)), [257], dtype, block_tokens
            )
        ),
        expected,
    )


def test_handles_multiple_separators_and_file_listing_edge_cases(spark, tmp_path):
    np.array([5, 1, 5, 5, 2], "<u2").tofile(path := str(tmp_path / "a.bin"))
    files_df = with_clashing_columns(
        make_df(
            spark, [(path, 10), (path, 10), (None, 4), ("unknown", None)], FILES_SCHEMA
        )
    )
    assert_rows_equal(
        collect_by_filename(count_tokens(files_df, [1, 2])),
        [("a.bin", 0, 0, 1, True), ("a.bin", 1, 2, 2, True)],
    )
    assert count_tokens(make_df(spark, [], FILES_SCHEMA), [1]).isEmpty()


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(PySparkException, match="whole tokens"):
        count_tokens(list_token_files(spark, str(tmp_path)), [1])
