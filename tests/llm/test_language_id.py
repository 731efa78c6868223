import zlib
from collections import Counter
from math import exp, log

import pytest

from tests.support.compare import assert_rows_equal, create_df, collect_rows
from waymark.llm import queries
from waymark.llm.language_id import (
    NgramHasher,
    identify_languages,
    filter_by_language,
    train_language_model,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    ("the cat and the dog", "en"),
    ("this is the way", "en"),
    ("der Hund und die Katze", "de"),
    ("кот и пёс", "ru"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_df(
            spark,
            [*TRAINING_ROWS, (None, "fr"), ("sans étiquette", None)],
            LABELLED_SCHEMA,
        )
    )


def extract_ngrams(text):
    padded = [f" {word} " for word in text.lower().split()]
    ngrams = (
        word[start : start + n]
        for word in padded
        for n in (1, 2, 3, 4)
        for start in range(len(word) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def reference_prediction(text):
    counts_by_lang = {
        lang: Counter(
            g for t, label in TRAINING_ROWS if label == lang for g in extract_ngrams(t)
        )
        for _, lang in TRAINING_ROWS
    }
    vocabulary = set().union(*counts_by_lang.values())
    log_probs = {
        lang: log(sum(label == lang for _, label in TRAINING_ROWS) / len(TRAINING_ROWS))
        + sum(
            log((counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocabulary)))
            for ngram in extract_ngrams(text)
            if ngram in vocabulary
        )
        for lang, counts in counts_by_lang.items()
    }
    best_lang = max(log_probs, key=log_probs.get)
    return best_lang, 1 / sum(
        exp((log_prob - log_probs[best_lang]) / 4) for log_prob in log_probs.values()
    )


def test_matches_naive_bayes_without_hashing(spark, model):
    texts = ["d", "und", "at", "THE  Hund", "и", "zzz"]
    for text, lang, score in collect_rows(
        identify_languages(
            create_df(spark, zip(texts), "text string").coalesce(1), model
        )
    ):
        assert (lang, score) == (
            reference_prediction(text)[0],
            pytest.approx(reference_prediction(text)[1], rel=1e-4),
        )


def test_edge_case_rows_and_column_name_collisions(spark, model):
    mostly_german = "the cat " * 20_000 + "die Katze " * 100_000
    rows = [
        (None, "und"),
        ("", "und"),
        ("12 ?! ́", "und"),
        ("КОТ", "ru"),
        ("КОТ", "ru"),
        (mostly_german, "de"),
    ]
    docs = create_df(
        spark,
        [(text, "own", None) for text, _ in rows],
        "text string, score string, guess int",
    )
    result = identify_languages(docs, model)
    assert result.columns == ["text", "score", "guess", "lang_pred"]
    assert_rows_equal(
        result.selectExpr("text", "lang_pred", "score = 0"),
        [(*row, row[1] == "und") for row in rows],
    )
    assert_rows_equal(
        filter_by_language(docs, model, languages=["ru"]), [("КОТ", "own", None)] * 2
    )


def test_predicts_undetermined_without_training_labels(spark, model):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    predictions = identify_languages(
        create_df(spark, [("words",)], "text string"), train_language_model(empty_df)
    )
    assert_rows_equal(predictions, [("words", "und", 0.0)])
    assert identify_languages(empty_df, model).isEmpty()


def test_rejects_model_exceeding_size_limit(spark):
    with pytest.raises(ValueError, match="over 2 languages"):
        train_language_model(
            create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA),
            NgramHasher(bucket_bits=24),
        )


def test_query_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(
        collect_rows(
            queries.read_table(spark, medium_dir, "documents").select("doc_id", "lang")
        )
    )
    result = collect_rows(queries.predicted_languages(spark, medium_dir))
    assert sorted(row[:2] for row in result) == [
        (i, zlib.crc32(str(i).encode()) % 3 == 1) for i in sorted(labels)
    ]
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in result if held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) and all(
        0 <= row[3] <= 1 for row in result
    )
