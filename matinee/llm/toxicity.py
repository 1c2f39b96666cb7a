"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a sparse logistic regression over words and word prefixes. Each labelled sentence with
an identity term is paired with copies that swap in another term, and training penalizes score
differences within a pair. This keeps the model from learning that identity terms are toxic, even
when the labels are biased.
"""

import math
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.corpus import normalize_letters
from matinee.llm.logistic import SparseMatrix, fit_paired_logistic, sigmoid
from matinee.llm.tasks import (
    limit_arrow_batches,
    share,
    iter_text_slices,
    split_batches,
)
from matinee.storage.scratch import materialize, scratch_scope

# Identity terms. Each can be swapped for another term in its group or for the neutral term.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "latino",
        "indigenous",
    ),
    ("american", "chinese", "indian", "mexican", "nigerian", "russian"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
    ("immigrants", "refugees", "foreigners", "citizens"),
)
NEUTRAL_TERM = "people"

STEM_LENGTHS = (4, 5, 6)
MAX_REPEATS = 7
SENTENCE_END = r"[.!?\n]+"
ROW_SCHEMA = "columns array<short>, values array<float>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters.

    Training samples at most `max_examples` labels by hash and selects at most `max_features`
    features. `sparsity` scales the L1 penalty, and `pairing` scales the penalty on the squared
    logit difference within each counterfactual pair.
    """

    max_examples: int = 10_000
    max_features: int = 2048
    sparsity: float = 0.5
    pairing: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


class FeatureExtractor:
    """Extracts whole-word and prefix features from a list of words."""

    def __init__(self, vocabulary: Iterable[str]):
        self._known = set(vocabulary)
        self._beginnings = {name[: STEM_LENGTHS[0]] for name in self._known}

    @staticmethod
    def all_of(words: Collection[str]) -> list[str]:
        return [
            *words,
            *(f"{word[:n]}*" for n in STEM_LENGTHS for word in words if len(word) >= n),
        ]

    def strengths(self, words: list[str]) -> dict[str, float]:
        """Return log-scaled counts of known features, capping each count at `MAX_REPEATS`."""
        prefix_length = STEM_LENGTHS[0]
        prefixes = self._beginnings
        candidates = [word for word in words if word[:prefix_length] in prefixes]
        counts = Counter(
            name for name in self.all_of(candidates) if name in self._known
        )
        return {name: math.log2(1 + min(n, MAX_REPEATS)) for name, n in counts.items()}


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with non-negative weights, so adding benign text never lowers a score."""

    weights: dict[str, float]
    bias: float

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that each full text is toxic. Null and empty texts score lowest."""
        limit_arrow_batches(spark)
        broadcast_model = share(spark, (self, FeatureExtractor(self.weights)))

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            model, extractor = broadcast_model.value
            strings = (
                text
                for rows in iter_text_slices(texts)
                for text in texts[rows].tolist()
            )
            logits = [
                model.logit(extractor.strengths(text.split())) for text in strings
            ]
            return pa.array(sigmoid(np.array(logits)))

        return toxicity(normalize_letters(text))

    def logit(self, features: dict[str, float]) -> float:
        return self.bias + math.fsum(
            self.weights[name] * x for name, x in features.items()
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings | None = None
) -> ToxicityModel:
    """Train a model on `(doc_id, text)` and `(doc_id, toxic)`, without truncating sampled texts.

    Labels that are not 0 or 1, or have no matching document, are dropped. Examples are deduplicated
    by text and label. Other columns are ignored. If the training set is empty or has no toxic
    examples, the model gives every text a low score.
    """
    settings = settings or ToxicitySettings()
    sampled_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .select("doc_id", F.col("toxic").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(settings.max_examples)
    )
    sentences = F.transform(
        F.split("text", SENTENCE_END), lambda text: normalize_letters(text)
    )
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .select("toxic", F.concat_ws("\n", sentences).alias("text"))
            .distinct()
        )
        features = _select_features(examples, settings.max_features)
        columns = {name: index for index, name in enumerate(features)}
        rows = examples.mapInArrow(
            partial(_featurize_examples, columns), f"{ROW_SCHEMA}, toxic int"
        )
        featurize_swaps = partial(
            _featurize_identity_swaps, columns, settings.identity_terms
        )
        pairs = (
            examples.mapInArrow(featurize_swaps, ROW_SCHEMA)
            .groupBy("columns", "values")
            .count()
        )
        rows, pairs = rows.toArrow(), pairs.toArrow()

    weights, bias = fit_paired_logistic(
        SparseMatrix(rows, len(features)),
        rows["toxic"].to_numpy(),
        SparseMatrix(pairs, len(features)),
        settings.pairing * pairs["count"].to_numpy(),
        settings.sparsity,
    )
    return ToxicityModel(
        {features[j]: float(weights[j]) for j in np.flatnonzero(weights)}, bias
    )


def _select_features(examples: DataFrame, limit: int) -> list[str]:
    """Select the features most overrepresented in toxic texts, ranked by G-test.

    A feature must occur in at least two toxic texts.
    """
    n_examples, n_toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not n_toxic or n_toxic == n_examples:
        return []

    def g_term(observed: Column, rate: float) -> Column:
        return F.coalesce(observed * F.log(observed / (F.col("n") * rate)), F.lit(0.0))

    toxic = F.col("n_toxic")
    rate = n_toxic / n_examples
    ranked_features = (
        examples.mapInArrow(_feature_counts, "feature string, n long, n_toxic long")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .filter((toxic > 1) & (toxic > F.col("n") * rate))
        .orderBy(
            F.desc(g_term(toxic, rate) + g_term(F.col("n") - toxic, 1 - rate)),
            "feature",
        )
    )
    return [row.feature for row in ranked_features.take(limit)]


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        doc_freq, toxic_freq = Counter(), Counter()
        for example in batch.to_pylist():
            features = set(FeatureExtractor.all_of(set(example["text"].split())))
            doc_freq.update(features)
            toxic_freq.update(features if example["toxic"] else ())
        if doc_freq:
            data = [
                list(doc_freq),
                list(doc_freq.values()),
                [toxic_freq[name] for name in doc_freq],
            ]
            yield pa.record_batch(data, names=["feature", "n", "n_toxic"])


def _featurize_examples(
    columns: dict[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    extractor = FeatureExtractor(columns)
    for batch in split_batches(batches):
        rows = [extractor.strengths(text.split()) for text in batch["text"].tolist()]
        yield _to_sparse_batch(rows, columns).append_column("toxic", batch["toxic"])


def _featurize_identity_swaps(
    columns: dict[str, int],
    groups: Sequence[Sequence[str]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the feature deltas from swapping one identity term at a time in each sentence."""
    extractor = FeatureExtractor(columns)
    replacements = {term: (*group, NEUTRAL_TERM) for group in groups for term in group}

    def iter_deltas(words: list[str]) -> Iterator[dict[str, float]]:
        for term in replacements.keys() & words:
            for new_term in replacements[term]:
                delta = Counter(extractor.strengths(words))
                delta.subtract(
                    extractor.strengths([new_term if w == term else w for w in words])
                )
                if any(delta.values()):
                    yield {name: x for name, x in sorted(delta.items()) if x}

    for batch in split_batches(batches):
        sentences = (
            line.split() for text in batch["text"].tolist() for line in text.split("\n")
        )
        yield _to_sparse_batch(
            [delta for words in sentences for delta in iter_deltas(words)], columns
        )


def _to_sparse_batch(
    rows: list[dict[str, float]], columns: dict[str, int]
) -> pa.RecordBatch:
    indices = pa.array(
        [[columns[name] for name in row] for row in rows], pa.list_(pa.int16())
    )
    values = pa.array([list(row.values()) for row in rows], pa.list_(pa.float32()))
    return pa.record_batch({"columns": indices, "values": values})
