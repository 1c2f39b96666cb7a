"""Implicit-feedback matrix factorisation of user viewings (Hu, Koren and Volinsky, 2008)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.models.blocks import PairWeights
from matinee.models.factors import FactorModel
from matinee.models.solver import RATING_SUM_COLUMNS
from matinee.models.training import Settings, TrainingSet


@dataclass(frozen=True)
class ViewingSettings:
    """Confidence weights and regularisation strength for the viewing model.

    An unobserved user-movie pair has preference 0 and weight 1; a viewed pair has preference 1 and
    weight `1 + confidence`. Users with a single viewing use `one_time_confidence` instead, since
    they provide no co-occurrence signal and a spike of such users can dominate a latent factor.

    The defaults had the most hits in `tune_viewing_model`.
    """

    regularisation: float = 0.2
    confidence: float = 20.0
    one_time_confidence: float = 0.5


class ViewingSet:
    """Distinct `(user_id, movie_id)` rows, stored once for fits with any settings."""

    def __init__(self, viewings: DataFrame):
        self._training = TrainingSet(
            viewings.withColumns(dict.fromkeys(RATING_SUM_COLUMNS, F.lit(1.0)))
        )

    def fit(self, settings: ViewingSettings = ViewingSettings()) -> FactorModel:
        """Fit latent factors for every user and movie."""
        confidence = settings.confidence
        one_time_confidence = settings.one_time_confidence
        return self._training.fit(
            Settings(regularisation=settings.regularisation, implicit=True),
            PairWeights(
                n_ratings=(confidence, one_time_confidence),
                total=(1 + confidence, 1 + one_time_confidence),
            ),
        )


def fit_viewings(
    viewings: DataFrame | ViewingSet, settings: ViewingSettings = ViewingSettings()
) -> FactorModel:
    """Fit a vector for every user and movie to all the distinct `(user_id, movie_id)` rows."""
    return (viewings if isinstance(viewings, ViewingSet) else ViewingSet(viewings)).fit(
        settings
    )
