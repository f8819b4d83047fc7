import pytest

from terrace.llm import from_exports
from terrace.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, make_df, sample_dir


def corrupt_text(text, variant):
    """Corrupt the text by uppercasing it, inserting symbols or repeating its prefix."""
    return (text.upper(), text.replace(" ", " ## "), f"{text[:20]} " * 20)[variant % 3]


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(seed, 40 + seed * 7 % 300) for seed in range(300)]
    rows = [
        (n, text if n % 4 else corrupt_text(text, n)) for n, text in enumerate(texts)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (None, 0),
        (1, None),
        (2, 7),
        (3, 1),
    ]
    corpus = documents(spark, [*rows, (None, "x"), (999, None)])
    return fit_quality_model(corpus, labels(spark, label_rows))


def test_filter_drops_corrupted_text_and_preserves_clean_text_on_unseen_data(
    spark, model
):
    clean_rows = [(n, generate_text(n, 120)) for n in range(1000, 1020)]
    input_df = documents(
        spark, clean_rows + [(n + 100, corrupt_text(text, n)) for n, text in clean_rows]
    )
    filtered_df = filter_by_quality(input_df, model, 0.3)
    assert filtered_df.columns == input_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_edge_case_rows_get_scores_that_depend_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 150_000), "x" * 700_000]
    rows = [*enumerate(texts), *((None, text) for text in texts)]
    scored = (
        score_quality(documents(spark, rows), model).select("text", "score").collect()
    )
    assert len(scored) == len(rows) and len(set(scored)) == len(texts)
    assert (
        all(0 <= score <= 1 for _, score in scored)
        and dict(scored)[None] == dict(scored)[""]
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_score_is_constant_when_trained_on_fewer_than_two_classes(spark, marks, score):
    input_df = documents(spark, [(1, "some words"), (2, None), (3, "###")])
    model = fit_quality_model(input_df, labels(spark, marks))
    assert_rows(score_quality(input_df, model).select("score"), [(score,)] * 3)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert score_quality(
        empty_df, fit_quality_model(empty_df, labels(spark, [(1, 1)]))
    ).isEmpty()


def test_held_out_recall_per_class_on_sample_data(spark):
    true_labels = dict(read_sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    rows = from_exports.quality_scores(spark, sample_dir("sf0.01")).collect()
    assert len(rows) == len(read_sample_rows("documents", "doc_id", scale="sf0.01"))
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in held_out_rows
            if true_labels[row.doc_id] == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
