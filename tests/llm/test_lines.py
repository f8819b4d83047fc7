import random

import pytest

from terrace.llm import from_exports
from terrace.llm.lines import remove_repeated_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
)
from tests.support import assert_rows, sample_dir

COLUMNS = ("doc_id", "n_lines", "n_removed", "text")


def brute_force(rows, length):
    seen, removed_by_doc = set(), {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        stripped = (line.strip(" \t\r\v\f") for line in text.split("\n"))
        non_blank_lines = [(index, line) for index, line in enumerate(stripped) if line]
        removed_by_doc[doc_id, text] = set()
        for start in range(len(non_blank_lines) - length + 1):
            indices, window = zip(*non_blank_lines[start : start + length])
            if window in seen:
                removed_by_doc[doc_id, text].update(range(indices[0], indices[-1] + 1))
            seen.add(window)
    for doc_id, text in rows:
        lines, indices = [] if text is None else text.split("\n"), removed_by_doc.get(
            (doc_id, text), ()
        )
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in indices
        )
        yield doc_id, len(lines), len(indices), (
            None if text is None else deduplicated_text
        )


@pytest.mark.parametrize("length", [1, 3, 5])
def test_edge_cases_and_frequent_lines_match_brute_force(spark, as_if_large, length):
    rng = random.Random(0)
    choices = ["a", "a", " a\r", "b", "c", "d", "é", "", " "]
    texts = ["\n".join(rng.choices(choices, k=rng.randrange(25))) for _ in range(120)]
    long_text = "\n".join(f"line number {index % 30_000}" for index in range(40_000))
    rows = [*enumerate([*EDGE_CASE_TEXTS, *texts, long_text], -5), (None, texts[0])]
    rows += [(900, "p\nq\nr\ns")] * 2
    result = remove_repeated_lines(documents(spark, rows), length)
    assert_rows(result.select(*COLUMNS), brute_force(rows, length))


def test_removes_matches_extending_beyond_first_occurrence(spark):
    rows = [(1, "a\nb\nc"), (2, "x\na\nb\nc\ny"), (3, "new\nx\na\n\nb\nc\ny\nend")]
    result = remove_repeated_lines(documents(spark, rows))
    assert set(result.columns) == {*COLUMNS, *CONFLICTING_COLUMNS}
    expected = [(text, "clash") for text in ("a\nb\nc", "x\ny", "new\nend")]
    assert_rows(result.select("text", "removed"), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_export_job_removes_one_and_two_line_duplicates_regardless_of_text_length(
    spark, tmp_path
):
    rows = [
        (1, "a\nb"),
        (2, "x\na\ny"),
        (3, "p\na\nb\nq"),
        (4, "a\nb"),
        (5, "b"),
        (6, "z\nz"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = from_exports.repeated_lines(spark, str(tmp_path))
    expected = [(1, "a\nb"), (2, "x\ny"), (3, "p\nq"), (4, ""), (5, ""), (6, "z")]
    assert_rows(result.select("doc_id", "text"), expected)


def test_sample_data_matches_brute_force(spark):
    result = from_exports.repeated_lines(spark, sample_dir("sf0.001"))
    assert_rows(result, brute_force(read_sample_rows("documents", "doc_id", "text"), 1))
