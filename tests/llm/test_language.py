import pytest

from terrace.llm import from_exports
from terrace.llm.language import fit_dictionaries, identify_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, sample_dir

# Synthetic languages with different alphabets.
ALPHABETS = {"aa": "abcde", "bb": "cdefg", "cc": "абвгд"}
LANG_FIELD = ", lang string"


@pytest.fixture(scope="module")
def examples():
    rows = [
        (n, generate_text(n, 90, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(60)
    ]
    return [
        *rows,
        *((0, text, "zz") for text in (None, "", "12 ?")),
        (0, generate_text(0, 50), None),
    ]


@pytest.fixture(scope="module")
def dictionaries(spark, examples):
    return fit_dictionaries(documents(spark, examples, LANG_FIELD), excerpts=50)


def test_dictionaries_ignore_order_duplicates_and_invalid_rows(
    spark, examples, dictionaries
):
    assert set(dictionaries) == set(ALPHABETS)
    assert (
        fit_dictionaries(documents(spark, examples[::-1] * 2, LANG_FIELD), excerpts=50)
        == dictionaries
    )


def test_classifies_unseen_documents_by_their_full_text(spark, dictionaries):
    rows = [
        (None, generate_text(999, 80, alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [
        (
            1,
            generate_text(1, 3000, ALPHABETS["aa"])
            + generate_text(2, 150_000, ALPHABETS["bb"]),
            "bb",
        )
    ] * 2
    predictions = identify_languages(documents(spark, rows, LANG_FIELD), dictionaries)
    actual = predictions.selectExpr("lang", "best_lang", "accepted_lang", "score > 0.9")
    assert_rows(actual, [(lang, lang, lang, True) for *_, lang in rows])


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    predictions = identify_languages(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), dictionaries
    ).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS)
    for row in predictions:
        if any(character.isalpha() for character in row.text or ""):
            assert row.best_lang in ALPHABETS
        else:
            assert (row.best_lang, row.score) == ("und", 0)


def test_tie_is_broken_alphabetically_and_rejected(spark, dictionaries):
    identical_dictionaries = {"y": dictionaries["aa"], "x": dictionaries["aa"]}
    predictions = identify_languages(
        documents(spark, [(1, generate_text(1, 50))]), identical_dictionaries
    )
    actual = predictions.select("best_lang", "score", "margin", "accepted_lang")
    assert_rows(actual, [("x", 0.5, 0, "und")])


def test_handles_empty_input_and_single_training_example(spark, dictionaries):
    empty_df = documents(spark, [], LANG_FIELD)
    single_row_df = documents(spark, [(1, "a", "aa")], LANG_FIELD)
    assert identify_languages(empty_df, dictionaries).isEmpty()
    for training_df, expected in ((empty_df, ("und", 0)), (single_row_df, ("aa", 1))):
        predictions = identify_languages(single_row_df, fit_dictionaries(training_df))
        assert_rows(predictions.select("best_lang", "score"), [expected])


def test_held_out_accuracy_on_sample(spark):
    labels = dict(read_sample_rows("documents", "doc_id", "lang", scale="sf0.01"))
    rows = from_exports.document_languages(spark, sample_dir("sf0.01")).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.97 * len(
        is_correct
    ) > 0.25 * len(rows)
