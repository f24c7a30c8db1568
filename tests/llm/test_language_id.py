"""Test language identification by its accuracy on held-out texts."""

import zlib

import pytest

from indexledger.llm import queries
from indexledger.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import DOCUMENTS, document, documents, generate_prose
from tests.support import assert_rows, read_parquet, write_parquet


def held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_known_language_for_texts_with_letters(spark, corpus_dir, corpus_rows):
    predictions = queries.predicted_languages(spark, corpus_dir).collect()
    texts = [(row["doc_id"], row["text"] or "") for row in corpus_rows]
    assert_rows(
        [(row.doc_id, row.held_out, row.lang_pred != "und") for row in predictions],
        [
            (doc_id, held_out(doc_id), any(map(str.isalpha, text)))
            for doc_id, text in texts
        ],
    )
    valid_labels = {"und", *(row["lang"] for row in corpus_rows if row["lang"])}
    assert all(
        row.lang_pred in valid_labels and 0 <= row.score <= 1 for row in predictions
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet(sample_dir, "documents")
    }
    holdout = (
        queries.predicted_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in holdout)
        >= 0.99 * len(holdout)
        > 300
    )
    assert sum(row.rejected for row in holdout) <= 0.03 * len(holdout)


def test_held_out_labels_and_sources_do_not_leak_into_predictions(spark, tmp_path):
    rows = [
        document(n, generate_prose(n, 30, lang), lang)
        for n, lang in enumerate(["en", "de"] * 30)
    ]
    overrides = {"lang": "fi", "source": "other"}
    mislabelled_rows = [
        row | overrides if held_out(row["doc_id"]) else row for row in rows
    ]
    for name, table_rows in (("right", rows), ("wrong", mislabelled_rows)):
        write_parquet(tmp_path / name / "documents.parquet", table_rows, DOCUMENTS)
    assert_rows(
        *(
            queries.predicted_languages(spark, data_dir)
            for data_dir in tmp_path.iterdir()
        )
    )


def test_learns_multiple_styles_per_language_and_rejects_unseen_language(spark):
    rows = [
        document(n, generate_prose(n, 80, style), "mixed")
        for n, style in enumerate(["en", "de"] * 50)
    ]
    rows += [document(100 + n, "да нет может быть " * (n + 1), "ru") for n in range(5)]
    model = train_language_model(documents(spark, rows), sample_per_language=40)
    assert 2 <= model.labels.count("mixed") <= 4
    texts = [
        generate_prose(500, 200, "en"),
        generate_prose(501, 200, "de"),
        generate_prose(502, 200, "fi"),
        "НЕТ!",
        "42",
    ]
    predictions = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "mixed",
        "mixed",
        "mixed",
        "ru",
        "und",
    ]
    assert [row.rejected for row in predictions[:3]] == [False, False, True]


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [document(1, "some words", lang=None)])
    assert_rows(
        identify_languages(docs_df, train_language_model(docs_df)),
        [(1, "und", 0.0, True)],
    )


def test_training_raises_when_model_is_too_large_to_broadcast(spark):
    docs_df = documents(spark, [document(n, "word", f"lang{n}") for n in range(300)])
    with pytest.raises(ValueError, match="over 256 languages"):
        train_language_model(docs_df)
