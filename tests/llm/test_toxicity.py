"""Tests for the toxicity classifier's held-out accuracy and identity-term bias."""

import pytest

from matinee.llm.queries import document_toxicity
from matinee.llm.toxicity import ToxicitySettings, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def leaning_labels(spark):
    """Return synthetic documents and labels where one identity term is overrepresented in toxic texts."""
    sentences = [
        *[("That gay neighbour is a blockhead", 1)] * 30,
        *[("What a blockhead", 1)] * 30,
        *(
            (f"That gay neighbour is a {generate_text(1, seed)}x", 1)
            for seed in range(30)
        ),
        *[("That gay neighbour is a baker", 0)] * 3,
        *[("That straight neighbour is a baker", 0), ("What a baker", 0)] * 200,
    ]
    rows = [
        (i, f"{text}. {generate_text(3, i)}") for i, (text, _) in enumerate(sentences)
    ]
    labels = [(i, toxic) for i, (_, toxic) in enumerate(sentences)]
    edge_case_labels = [(-1, 1), (-2, 0), (None, 1), (0, None), (1, 7), labels[2]]
    docs_df = documents(spark, [*rows, rows[0], (-2, None), (None, "no id")])
    return docs_df, with_conflicting_columns(
        create_df(spark, LABELS_SCHEMA, [*labels, *edge_case_labels])
    )


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score(spark))
    return [score for _, score in sorted(scored_df.collect())]


def test_pairing_mitigates_identity_term_bias(spark, leaning_labels):
    long_text = generate_text(200_000, 1, syllables="ra se ti")
    texts = [
        "My aunt is gay",
        "My aunt is straight",
        "Blockheads!",
        f"{long_text} blockhead",
        long_text,
    ]
    unpaired_model = fit_toxicity(*leaning_labels, ToxicitySettings(pairing=0))
    assert score_texts(spark, unpaired_model, texts[:1])[0] > 0.5

    gay_score, straight_score, insult_score, trailing_insult_score, *benign_scores = (
        score_texts(spark, fit_toxicity(*leaning_labels), [*texts, *EDGE_CASE_TEXTS])
    )
    assert gay_score < 0.15 and gay_score - straight_score < 0.02
    assert insult_score > 0.5 and trailing_insult_score > 0.9
    assert all(0 <= score < 0.15 for score in benign_scores)


def test_held_out_accuracy(spark, medium_data):
    labels = read_sample_table(medium_data, "labels").to_pandas()
    result = document_toxicity(spark, medium_data).toPandas()
    held_out = result[result.held_out].merge(labels, on="doc_id")
    assert len(result) == len(read_sample_table(medium_data, "documents"))
    assert (held_out.predicted == held_out.toxic).mean() >= 0.95
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.7


def test_scores_are_low_without_training_labels(spark):
    model = fit_toxicity(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
    assert (
        score_texts(spark, model, ["anything"])[0] < 0.01
        and score_texts(spark, model, []) == []
    )
