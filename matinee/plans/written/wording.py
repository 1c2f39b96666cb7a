"""Word frequency analysis and sentiment classification of review text."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.text import distinct_words
from matinee.models.subsets import assign_split
from matinee.plans.written.labels import NEGATIVE, POSITIVE, has_label
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize

N_HASH_BUCKETS = 2**18
SMOOTHING = 3.0


def review_words_by_label(
    spark: SparkSession, data_dir: str, min_reviews: int = 5
) -> DataFrame:
    """Compare each word's document frequency in positive and negative reviews.

    `ratio` is the Laplace-smoothed fraction of positive reviews containing the word, divided by
    that of negative reviews. Duplicate reviews, and repeated words within a review, count once.
    """
    reviews = Dataset(spark, data_dir).reviews.filter(has_label(NEGATIVE, POSITIVE))
    count_exprs = [
        F.count_if(has_label(POSITIVE)).alias("n_positive"),
        F.count_if(has_label(NEGATIVE)).alias("n_negative"),
    ]
    totals = reviews.select("id", "label").distinct().agg(*count_exprs).first()
    words = reviews.distinct().select(
        "label", F.explode(distinct_words()).alias("word")
    )
    counts = words.groupBy("word").agg(*count_exprs)
    positive_rate = (F.col("n_positive") + 1) / (totals.n_positive + 2)
    negative_rate = (F.col("n_negative") + 1) / (totals.n_negative + 2)
    frequent_words = counts.filter(
        F.col("n_positive") + F.col("n_negative") >= min_reviews
    )
    return frequent_words.withColumn("ratio", positive_rate / negative_rate)


def classify_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier and score the training, test and unlabelled reviews.

    The model is naive Bayes over each review's distinct words, in any writing system. Feature
    hashing keeps the model size independent of the vocabulary, and training takes a single pass.
    Labelled reviews with an id divisible by 5 are held out as the test set.
    """
    reviews = Dataset(spark, data_dir).reviews.distinct()
    subset = assign_split("id", has_label(NEGATIVE, POSITIVE))
    tokenized = materialize(
        reviews.select("id", subset, "label", distinct_words().alias("words"))
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=N_HASH_BUCKETS
    )
    examples = hashing_tf.transform(tokenized)
    training = examples.filter(F.col("subset") == "train")

    n_examples, positive_rate = training.agg(F.count("*"), F.avg("label")).first()
    if n_examples and 0 < positive_rate < 1:
        model = NaiveBayes(smoothing=SMOOTHING, probabilityCol="chances").fit(training)
        scored = model.transform(examples)
        scored = scored.withColumn("probability", vector_to_array("chances")[POSITIVE])
    else:
        scored = tokenized.withColumn(
            "probability", F.lit(positive_rate if n_examples else 0.5)
        )
    predicted_label = (F.col("probability") > 0.5).cast("int")
    return scored.select(
        "id", "subset", "label", "probability", predicted_label.alias("predicted_label")
    )
