"""Test cross-parsing against a naive substring search, and held-out language detection accuracy."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm.language import PhraseParser, fit_languages, keep_known_languages
from matinee.llm.queries import document_languages
from tests.llm.support import documents, generate_text, read_sample_table
from tests.support import assert_same_rows

LANG_COLUMN_DDL = ", lang string"


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=60))
def test_parser_uses_longest_matches(training_text, text):
    n_phrases, remaining = 0, text
    while remaining:
        match_length = max(
            n for n in range(len(remaining) + 1) if remaining[:n] in training_text
        )
        n_phrases, remaining = n_phrases + 1, remaining[max(match_length, 1) :]
    block = np.frombuffer(text.encode() + bytes(3), np.uint8).reshape(-1, 1)
    n_unseen = sum(char not in training_text for char in text)
    assert PhraseParser(training_text.encode()).parse(block) == (n_phrases, n_unseen)


def test_held_out_accuracy(spark, medium_data):
    ground_truth = read_sample_table(medium_data, "documents").to_pandas()
    result = (
        document_languages(spark, medium_data)
        .toPandas()
        .merge(ground_truth, on="doc_id")
    )
    held_out = result[result.held_out]
    assert (
        len(result) == len(ground_truth)
        and 0.15 < len(held_out) / len(ground_truth) < 0.25
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
    assert result.score.between(0, 1).all()


def test_handles_edge_case_texts_ties_and_class_imbalance(spark):
    def generate_other_language_text(n_words, seed):
        return generate_text(n_words, seed, syllables="ab ed if og uh")

    training_rows = [
        *[(1, generate_text(5000, 1), "large")] * 3,
        (2, generate_other_language_text(60, 2), "small"),
        (3, generate_other_language_text(60, 2), "twin"),
        *[(4, None, "none"), (5, "123", "digits"), (6, "unlabelled", None)],
    ]
    model = fit_languages(documents(spark, training_rows, LANG_COLUMN_DDL))
    assert list(model.texts) == ["large", "small", "twin"]

    cases = [
        (generate_text(20, 3).upper(), "large", 1.0),
        (generate_other_language_text(20, 4), "small", 0.5),
        (
            f"{generate_other_language_text(20_000, 5)} {generate_text(200_000, 6)}",
            "large",
            1.0,
        ),
        ("한글로 쓴 글", "small", 0.0),
        *((text, "und", 0.0) for text in (None, "", "12 + 3 😀", "́")),
    ]
    docs = documents(spark, [(i, text) for i, (text, *_) in enumerate(cases)])
    result = docs.select("doc_id", model.guess(spark).alias("guess")).select(
        "doc_id", "guess.*"
    )
    assert_same_rows(
        result, [(i, *case[1:]) for i, case in enumerate(cases)], tolerance=1e-6
    )


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "words", None), (2, "123", None)], LANG_COLUMN_DDL)
    model = fit_languages(docs)
    assert_same_rows(docs.select(model.guess(spark).lang), [("und",)] * 2)
    assert_same_rows(keep_known_languages(docs, model).select("doc_id"), [(1,)])
