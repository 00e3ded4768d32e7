"""Test language identification on synthetic languages and its held-out accuracy on the sample data."""

import zlib
from collections import Counter

from seriesflow.llm import queries
from seriesflow.llm.language import LanguageModel
from tests.llm.support import documents, with_edge_case_rows, make_words
from tests.support import collect_rows, stored

LETTERS = {"aa": "abkl", "bb": "ostu", "cc": "äöüß"}


def make_text(language: str, seed: int, num_words: int = 60) -> str:
    return " ".join(make_words(seed, num_words, LETTERS[language]))


def make_training_df(spark):
    languages = [*LETTERS] * 30
    rows = [
        (doc_id, make_text(language, doc_id))
        for doc_id, language in enumerate(languages)
    ]
    edge_case_rows = [
        (None, make_text("aa", 500)),
        (200, None),
        (201, "123"),
        (202, "unlabelled"),
    ]
    return documents(
        spark, rows + edge_case_rows, lang=[*languages, "aa", "aa", "digits", None]
    )


def test_identify_handles_edge_case_rows(spark):
    model = LanguageModel.fit(make_training_df(spark))
    mixed_text = make_text("aa", 600, 300) + " " + make_text("bb", 601, 40_000)
    texts = [
        make_text("aa", 700),
        make_text("bb", 701).upper(),
        make_text("cc", 702),
        mixed_text,
        "12 + 34!",
        "qxzw vjqx",
    ]
    rows = with_edge_case_rows(texts)
    actual = collect_rows(model.identify(documents(spark, rows)))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    by_text = {row["text"]: row for row in actual}
    assert [by_text[text]["lang_pred"] for text in texts[:5]] == [
        "aa",
        "bb",
        "cc",
        "bb",
        "und",
    ]
    assert by_text[None]["lang_pred"] == by_text[""]["lang_pred"] == "und"
    assert by_text[texts[0]]["lang_accepted"] == "aa"

    unknown_row = by_text["qxzw vjqx"]
    assert (
        unknown_row["rejected"]
        and unknown_row["lang_accepted"] == "und"
        and unknown_row["lang_pred"] in LETTERS
    )
    assert all(
        0 <= row["score"] <= 1 and row["rejected"] == (row["score"] < 0.5)
        for row in actual
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    training_df = make_training_df(spark)
    model = LanguageModel.fit(
        training_df, per_language=5, sample_rows=6, excerpt_chars=20
    )
    assert model == LanguageModel.fit(
        training_df.repartition(7), per_language=5, sample_rows=6, excerpt_chars=20
    )
    assert list(model.dictionaries) == list(LETTERS)
    assert all(
        len(content.decode()) <= 2 * 22 for content in model.dictionaries.values()
    )


def test_empty_tables(spark):
    model = LanguageModel.fit(make_training_df(spark).limit(0))
    assert [
        row["lang_pred"]
        for row in collect_rows(model.identify(documents(spark, [(1, "word")])))
    ] == ["und"]
    assert model.identify(documents(spark, [])).count() == 0


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in stored(sample_dir, "documents")
    }
    actual = collect_rows(queries.language_id(spark, sample_dir))
    assert sorted(row["doc_id"] for row in actual) == sorted(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in actual
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in actual
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
