import pytest

import corpus_pipeline
from terrace.session import cut_lineage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows, make_df, sample_dir

METADATA_FIELDS = ", lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(-5000, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the labels and benchmark tables. IDs below 200 are high quality; 200-299 are low."""
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(n, int(n < 200)) for n in range(300) if n % 5 or n >= 100]
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    items = make_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    items.write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_removes_only_expected_documents(spark, folder):
    footer = "\n".join(generate_text(seed, 12) for seed in (501, 502, 503))
    texts = {n: generate_text(n, 100 + n) for n in range(100)} | dict(
        enumerate(EDGE_CASE_TEXTS, 150)
    )
    texts |= {
        100: f"{generate_text(100, 90)}\n{footer}",
        101: f"{generate_text(101, 90)}\n{footer}",
        102: footer,
    }
    texts |= {
        103: replace_random_words(texts[50], 1, 0),
        104: texts[51],
        105: f"{generate_text(105, 90)} {BENCHMARK_ITEM}",
    }
    texts |= {106: generate_text(106, 120_000), None: generate_text(107, 150)}
    texts |= {108: texts[52].replace(" ", "  ")}
    # Deliberately corrupted texts.
    texts |= {
        n: generate_text(n, 100).upper().replace(" ", "!! ") for n in range(200, 230)
    }
    sources = ("a", "b", None)
    rows = [
        (n, text, None, sources[(n or 0) % 3], len(text or ""))
        for n, text in texts.items()
    ]
    docs, remaining_ids = documents(spark, rows + rows[:1], METADATA_FIELDS), set(texts)

    removed_by_stage = [set(range(200, 230)), {102, 104}, {103, 108}, {105}]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_by_stage, strict=True
    ):
        result = cut_lineage(stage(spark, docs, folder))
        assert result.dtypes == docs.dtypes
        docs, remaining_ids = result, remaining_ids - removed_ids
        assert {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids
    shortened = docs.filter("doc_id = 101").first()
    assert (shortened.text, shortened.n_chars) == (
        generate_text(101, 90),
        len(generate_text(101, 90)),
    )
    assert docs.count() == len(remaining_ids)

    word_count = sum(len(split_words(row.text)) for row in docs.collect())
    mix = corpus_pipeline.mix_sources(spark, docs, folder).collect()
    assert abs(sum(len(split_words(row.text)) for row in mix) - 1.5 * word_count) <= 256


def test_dedup_lines_keeps_first_occurrence_of_short_and_long_lines(spark, folder):
    notice = generate_text(601, 8)
    passage = generate_text(602, 60)
    bodies = [generate_text(n, 90) for n in range(3)]
    first_text = f"{notice}\n{bodies[0]}\n{passage}"
    texts = [first_text, f"{bodies[1]}\n{notice}", f"{passage}\n{bodies[2]}", passage]
    docs = documents(
        spark,
        [(n, text, None, "a", len(text)) for n, text in enumerate(texts)],
        METADATA_FIELDS,
    )
    deduplicated = corpus_pipeline.dedup_lines(spark, docs, folder).select(
        "doc_id", "text", "n_chars"
    )
    assert_rows(
        deduplicated,
        [(n, text, len(text)) for n, text in enumerate([first_text, *bodies[1:]])],
    )


def test_every_stage_handles_empty_input(spark, folder):
    docs = cut_lineage(documents(spark, [], METADATA_FIELDS))
    assert all(
        stage(spark, docs, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )


def test_sample_output_has_no_duplicates_or_benchmark_items(spark):
    mix = (
        corpus_pipeline.run(spark, sample_dir("sf0.001")).filter("epoch = 1").collect()
    )
    texts = [row.text for row in mix]
    assert len(set(texts)) == len(texts) > 100
    assert not any(
        item in text
        for (item,) in read_sample_rows("benchmark", "text")
        for text in texts
    )
