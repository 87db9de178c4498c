"""Baseline predictors: the user mean, the item mean and the pooled mean over a movie's raters."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.matrix import PAIR_KEYS
from matinee.operators.skew import skew_safe_join
from matinee.sources.store import Version


@dataclass(frozen=True)
class MeanModel:
    """Per-user and per-movie counts and sums, from which leave-one-out means can be computed.

    ``by`` lists grouping columns that separate independent models, such as cross-validation folds.
    """

    cells: DataFrame
    users: DataFrame
    movies: DataFrame
    by: Sequence[str] = ()

    @classmethod
    def fit(cls, cells: DataFrame, by: Sequence[str] = ()) -> "MeanModel":
        """Fit the model on the given cells. Catalyst prunes whatever the selected predictions don't need."""
        users = cells.groupBy(*by, "user_id").agg(
            F.expr("count(*) AS user_n"), F.expr("sum(rating) AS user_sum")
        )
        movies = (
            skew_safe_join(cells, users, [*by, "user_id"])
            .groupBy(*by, "movie_id")
            .agg(
                F.expr("count(*) AS movie_n"),
                F.expr("sum(rating) AS movie_sum"),
                F.expr("sum(user_n) AS pool_n"),
                F.expr("sum(user_sum) AS pool_sum"),
            )
        )
        return cls(cells, users, movies, by)

    @classmethod
    def save(cls, cells: DataFrame, version: Version) -> None:
        """Fit the model on the given cells and write it to a version being published."""
        model = cls.fit(version.write("cells", cells, bucket_by="user_id"))
        version.write("users", model.users, bucket_by="user_id")
        version.write("movies", model.movies, bucket_by="movie_id")

    @classmethod
    def load(cls, version: Version, pairs: DataFrame | None = None) -> "MeanModel":
        """Load a saved model. With ``pairs``, read only the part they need, from few files and without a shuffle."""
        table_keys = {"cells": PAIR_KEYS, "users": ["user_id"], "movies": ["movie_id"]}
        return cls(
            *(
                version.read(name, pairs and pairs.select(keys))
                for name, keys in table_keys.items()
            )
        )

    def predict(self, pairs: DataFrame, own_rating: str | None = None) -> DataFrame:
        """Add three predictions that exclude the pair's ``own_rating``. Each is null if it has no cells to average.

        * ``user_mean``: the mean of the user's ``n_history`` other cells.
        * ``item_mean``: the mean of the movie's cells from its ``n_raters`` other raters.
        * ``pooled``: the mean of all ``n_pooled`` cells of those raters, across all movies.

        If each pair's own rating is already known, pass it as a SQL expression (``"NULL"`` for held-out
        pairs) to avoid a join with the full matrix.
        """
        if own_rating is None:
            own_ratings = self.cells.selectExpr(
                *self.by, *PAIR_KEYS, "rating AS own_rating"
            )
            enriched = skew_safe_join(pairs, own_ratings, [*self.by, *PAIR_KEYS])
        else:
            enriched = pairs.selectExpr("*", f"double({own_rating}) AS own_rating")
        enriched = skew_safe_join(enriched, self.users, [*self.by, "user_id"])
        enriched = skew_safe_join(enriched, self.movies, [*self.by, "movie_id"])
        with_counts = enriched.selectExpr(
            "*",
            "coalesce(user_n - nvl2(own_rating, 1, 0), 0) AS n_history",
            "coalesce(movie_n - nvl2(own_rating, 1, 0), 0) AS n_raters",
            "coalesce(pool_n - nvl2(own_rating, user_n, 0), 0) AS n_pooled",
        )
        return with_counts.selectExpr(
            *pairs.columns,
            "own_rating",
            "n_history",
            "try_divide(user_sum - nvl(own_rating, 0), n_history) AS user_mean",
            "n_raters",
            "try_divide(movie_sum - nvl(own_rating, 0), n_raters) AS item_mean",
            "n_pooled",
            "try_divide(pool_sum - nvl2(own_rating, user_sum, 0), n_pooled) AS pooled",
        )


def predict_item_mean(
    pairs: DataFrame, model: MeanModel, fallback: float | None = 0.0
) -> DataFrame:
    """Add ``n_raters`` and ``prediction``, the mean of the other users' ratings of the movie."""
    return _apply_predictor(pairs, model, "item_mean", fallback).select(
        *pairs.columns, "n_raters", "prediction"
    )


def predict_pooled(
    pairs: DataFrame, model: MeanModel, fallback: float | None = 0.0
) -> DataFrame:
    """Add ``prediction``, the mean of all ratings by the movie's other raters, plus its counts and ``own_rating``."""
    predictions = _apply_predictor(pairs, model, "pooled", fallback)
    return predictions.select(
        *pairs.columns, "n_raters", "n_pooled", "prediction", "own_rating"
    )


def _apply_predictor(
    pairs: DataFrame, model: MeanModel, predictor: str, fallback: float | None
) -> DataFrame:
    """Add ``prediction``. Unknown users are scored normally; a null ``user_id`` gets the fallback and zero counts."""
    prediction = F.expr(f"nvl2(user_id, {predictor}, NULL)")
    counts = {
        name: F.expr(f"nvl2(user_id, {name}, 0)") for name in ("n_raters", "n_pooled")
    }
    return model.predict(pairs).withColumns(
        counts | {"prediction": F.coalesce(prediction, F.lit(fallback))}
    )
