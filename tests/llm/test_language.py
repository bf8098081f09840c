"""Test language detection accuracy, and n-gram profiles against a reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from saleslens.llm.language import LanguageModel, ProfileConfig
from saleslens.llm.queries import document_languages, read_table
from saleslens.llm.texts import TextBlock
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus, generate_text


def reference_profile(config, text):
    words = "".join(c.lower()[0] if c.isalpha() else " " for c in text or "").split()
    padded = " " * max(config.ngram - 2, 1) + " ".join(words) + " " if words else ""
    profile = np.zeros(config.dimensions)
    for ngram in {
        padded[i : i + config.ngram] for i in range(len(padded) - config.ngram + 1)
    }:
        shifts = enumerate(reversed(ngram))
        profile += np.prod(
            [np.roll(config.letter_vector(c), shift) for shift, c in shifts], axis=0
        )
    return profile


def predict_languages(spark, model, texts):
    prediction = model.predict(spark, col("text")).alias("guess")
    return (
        make_corpus(spark, enumerate(texts))
        .select("doc_id", prediction)
        .select("doc_id", "guess.*")
    )


@pytest.mark.parametrize("ngram", [1, 3, 4])
def test_profiles_match_reference_implementation(ngram):
    config = ProfileConfig(dimensions=64, ngram=ngram)
    many_ngrams = "".join(chr(0x4E00 + i**2 % 1999) for i in range(1500))
    texts = [generate_text(1, 50), *EDGE_CASE_TEXTS, many_ngrams]
    actual = config.profiles(TextBlock.of(pa.array(texts)), np.arange(len(texts)))
    assert np.array_equal(actual, [reference_profile(config, text) for text in texts])


def test_predicts_language_of_held_out_documents(spark, data_dir):
    predictions = document_languages(spark, data_dir).join(
        read_table(spark, data_dir), "doc_id"
    )
    accuracy = avg((col("lang_pred") == col("lang")).cast("int"))
    assert predictions.filter("held_out").agg(accuracy).first()[0] > 0.97
    assert predictions.filter("NOT score BETWEEN 0 AND 1").count() == 0


def test_handles_non_latin_scripts_ties_and_non_alphabetic_text(spark):
    rows = [
        (1, "привет мир", "ru"),
        (2, "same words", "b"),
        (2, "same words", "a"),
        (3, "unlabelled", None),
        (4, "123", "digits"),
        (None, None, "nothing"),
    ]
    model = LanguageModel.fit(make_corpus(spark, rows, "lang"))
    assert model.languages == ["a", "b", "ru"]
    assert_rows(
        predict_languages(
            spark, model, ["ПРИВЕТ, мир!", "same words", "12 ?", "", None]
        ),
        [
            (0, "ru", 1.0),
            (1, "a", 1.0),
            (2, "und", 0.0),
            (3, "und", 0.0),
            (4, "und", 0.0),
        ],
    )
    assert predict_languages(spark, model, ["ξ"]).first().lang in model.languages


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageModel.fit(make_corpus(spark, [], "lang"))
    assert_rows(predict_languages(spark, model, ["words"]), [(0, "und", 0.0)])
