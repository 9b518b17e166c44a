"""Test the document separator scan against a sequential, token-by-token reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carehouse.llm.token_files import document_spans, file_totals, list_token_files
from tests.support import assert_same_rows, make_df

SEPARATOR = 0x0101


def walk(file_name, token_ids):
    ordinal, start = 0, 0
    for position, token in enumerate(token_ids):
        if token == SEPARATOR:
            yield file_name, ordinal, start, position - start, True
            ordinal, start = ordinal + 1, position + 1
    if start < len(token_ids):
        yield file_name, ordinal, start, len(token_ids) - start, False


def replace_path_with_file_name(rows):
    return rows.withColumn("path", F.url_decode(F.substring_index("path", "/", -1)))


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 7), ("<u4", 1000), (">u2", 1 << 20)]
)
def test_merges_spans_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    # When adjacent, the first two IDs contain the separator's bytes across a token boundary, which must not match.
    token_ids = (
        np.random.default_rng(0)
        .choice([0x0100, 0x0001, 9, SEPARATOR], size=6000)
        .tolist()
    )
    files = {
        "mixed.bin": token_ids,
        "one long document.bin": [5] * 3000 + [SEPARATOR],
        "only separators.bin": [SEPARATOR] * 2100,
        "no separator.bin": [5] * 14,
        "empty.bin": [],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(np.array(content, dtype).tobytes())
    spans_df = document_spans(
        list_token_files(spark, str(tmp_path)), SEPARATOR, dtype, block_tokens
    )
    assert_same_rows(
        replace_path_with_file_name(spans_df),
        [span for name in files for span in walk(name, files[name])],
    )
    totals_df = replace_path_with_file_name(file_totals(spans_df)).filter(
        "path LIKE 'o%'"
    )
    assert_same_rows(
        totals_df,
        [("one long document.bin", 1, 3000, 3000), ("only separators.bin", 2100, 0, 0)],
    )


def test_handles_edge_case_file_listings_and_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(
        np.array([3, SEPARATOR, 4], "<u2").tobytes() + b"\x01"
    )
    file_row = (tmp_path / "cut.bin").as_uri(), 7
    files_df = make_df(
        spark,
        "path string, length long",
        [file_row, file_row, (None, 4), ("file:///absent", None)],
    )
    spans_df = document_spans(
        files_df.withColumns({"first": F.lit(9), "tokens": F.lit("x")}), SEPARATOR
    )
    assert_same_rows(
        replace_path_with_file_name(spans_df),
        [("cut.bin", 0, 0, 1, True), ("cut.bin", 1, 2, 1, False)],
    )
    assert document_spans(files_df.filter("false"), SEPARATOR).count() == 0
    with pytest.raises(Exception, match="shorter than when it was listed"):
        document_spans(files_df.limit(1).withColumn("length", F.lit(100)), SEPARATOR)
