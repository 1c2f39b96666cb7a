"""Genre classification from tags.

A genre's score starts from its prior, the fraction of training movies that have it. Each of a
movie's tags adds the difference between the genre's frequency under that tag and the prior, with
smoothing that shrinks the effect of rare tags towards zero. The model is a DataFrame applied with
a join, so there is no limit on vocabulary size.

Every training movie is also counted under a null genre, so the null-genre rows hold the totals.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.analysis.catalogue import normalize_tags
from matinee.functions.stars import sum_if
from matinee.functions.text import split_genres
from matinee.models.subsets import assign_split
from matinee.operators.joins import skew_join
from matinee.operators.ranking import first_per_group
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize


def infer_missing_genres(
    spark: SparkSession, data_dir: str, damping: float = 3.0
) -> DataFrame:
    """Train a classifier on user tags and predict one genre for every tagged movie.

    The prediction is the highest-scoring genre that co-occurs with any of the movie's tags, falling
    back to the most frequent genre. Movies without genres are marked 'unlabelled'. Labelled movies
    with an id divisible by 5 are held out as the test set.
    """
    data = Dataset(spark, data_dir)
    tags = materialize(normalize_tags(data.tags.select("movie_id", "tag")).distinct())
    subset = assign_split("movie_id", F.size(split_genres()) > 0)
    tagged_movies = data.movies.join(
        tags.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    movies = materialize(
        tagged_movies.select("movie_id", subset, split_genres().alias("names"))
    )
    labels = movies.filter(F.col("subset") == "train").select(
        "movie_id", F.explode(F.array_append("names", None)).alias("genre")
    )

    genre_counts = labels.groupBy("genre").agg(F.count("*").alias("n_movies"))
    top_rows = genre_counts.orderBy(
        F.desc("n_movies"), F.asc_nulls_first("genre")
    ).take(2)
    n_training, default_genre = (
        (top_rows[0].n_movies, top_rows[1].genre) if top_rows else (1, None)
    )

    model = materialize(_compute_tag_votes(tags, labels, damping))
    votes = (
        skew_join(tags, model, "tag")
        .groupBy("movie_id", "genre")
        .agg(F.sum("vote").alias("votes"))
        .withColumn("evidence", _total_over_partition("votes", "movie_id"))
    )
    score = F.col("votes") + F.col("n_movies") / n_training * (1 - F.col("evidence"))
    scored = skew_join(votes, genre_counts, "genre")
    predictions = first_per_group(
        scored, ["movie_id"], [F.round(score, 9).desc(), "genre"]
    )
    return movies.join(predictions, "movie_id", "left").select(
        "movie_id",
        "subset",
        F.coalesce("genre", F.lit(default_genre)).alias("predicted_genre"),
    )


def _compute_tag_votes(tags: DataFrame, labels: DataFrame, damping: float) -> DataFrame:
    """Return `(tag, genre, vote)` rows, where `vote` is a smoothed estimate of P(genre | tag)."""
    counts = skew_join(tags, labels, "movie_id").groupBy("tag", "genre").count()
    vote = F.col("count") / (_total_over_partition("count", "tag") + damping)
    return counts.select("tag", "genre", vote.alias("vote"))


def _total_over_partition(value_col: str, partition_col: str) -> Column:
    return sum_if(F.isnull("genre"), value_col).over(Window.partitionBy(partition_col))
