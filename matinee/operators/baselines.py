"""Baseline models: user and movie biases, a linear blend of means, and top-rated movies per genre."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numeric import ranking_order
from matinee.operators.content import GenreSpace
from matinee.operators.matrix import PAIR_KEYS
from matinee.operators.means import MeanModel
from matinee.operators.skew import skew_safe_join, top_k
from matinee.operators.split import sides
from matinee.sources.scratch import materialize

BLEND_FEATURES = ["user_mean", "item_mean", "pooled"]


def fit_bias_baseline(
    cells: DataFrame, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Return ``(kind, entity_id, n_cells, baseline)``: the global mean plus each user's or movie's bias.

    Movie and user biases are fitted alternately, each on the other's residuals. ``damping`` shrinks
    the biases of users and movies with few cells towards 0.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    cells = materialize(cells)
    global_mean, *cardinalities = cells.selectExpr(
        "nvl(avg(rating), 0)",
        "approx_count_distinct(user_id)",
        "approx_count_distinct(movie_id)",
    ).first()

    def fit_biases(key: str, cells_with_bias: DataFrame) -> DataFrame:
        bias = F.expr(
            f"sum(rating - {global_mean}D - bias) / (count(*) + {damping}D) AS bias"
        )
        return cells_with_bias.groupBy(key).agg(F.expr("count(*) AS n_cells"), bias)

    def join_biases(key: str, biases: DataFrame) -> DataFrame:
        return skew_safe_join(
            cells, biases, key, table_rows=cardinalities[PAIR_KEYS.index(key)]
        )

    cells_with_bias = cells.selectExpr("*", "0D AS bias")
    for _ in range(iterations):
        movies = fit_biases("movie_id", cells_with_bias)
        users = materialize(fit_biases("user_id", join_biases("movie_id", movies)))
        cells_with_bias = join_biases("user_id", users)
    users, movies = (
        biases.selectExpr(
            f"'{kind}' AS kind",
            f"{kind}_id AS entity_id",
            "n_cells",
            f"{global_mean}D + bias AS baseline",
        )
        for kind, biases in (("user", users), ("movie", movies))
    )
    return users.union(movies)


def build_blend_features(split: DataFrame) -> DataFrame:
    """Add the three mean predictions to each cell of a split, computed leave-one-out from the training cells.

    A prediction with no supporting cells falls back to the global training mean.
    """
    train, _ = sides(split)
    features = MeanModel.fit(train).predict(
        split, own_rating="if(side = 'train', rating, NULL)"
    )
    features = features.withColumn(
        "overall", train.selectExpr("avg(rating)").scalar()
    ).filter("overall IS NOT NULL")
    imputed_exprs = (f"coalesce({name}, overall) AS {name}" for name in BLEND_FEATURES)
    return features.selectExpr(*PAIR_KEYS, "rating", "side", *imputed_exprs)


@dataclass(frozen=True)
class Blend:
    """A linear combination of the features from ``build_blend_features``."""

    intercept: float
    user_mean: float
    item_mean: float
    pooled: float

    @classmethod
    def fit(cls, features: DataFrame) -> "Blend":
        """Fit by least squares in one aggregation, taking the minimum-norm solution if there are several."""
        terms = ["1D", *BLEND_FEATURES]
        sums = features.selectExpr(
            *(f"nvl(sum({a} * {b}), 0)" for a in terms for b in [*terms, "rating"])
        ).first()
        normal_equations = np.reshape(sums, (len(terms), -1))
        weights = (
            np.linalg.pinv(normal_equations[:, :-1], rcond=1e-13, hermitian=True)
            @ normal_equations[:, -1]
        )
        return cls(*weights.tolist())

    def predict(self, features: DataFrame) -> DataFrame:
        """Add the unclipped ``prediction`` column."""
        terms = (F.col(name) * getattr(self, name) for name in BLEND_FEATURES)
        return features.withColumn("prediction", sum(terms, F.lit(self.intercept)))


def top_movies_by_genre(
    cells: DataFrame, genres: GenreSpace, k: int = 10, min_raters: int = 5
) -> DataFrame:
    """Return each genre's top ``k`` movies by mean rating, among those with at least ``min_raters`` raters."""
    movie_stats = cells.groupBy("movie_id").agg(
        F.expr("avg(rating) AS score"), F.expr("count(*) AS n_raters")
    )
    candidates = genres.by_genre(movie_stats.filter(f"n_raters >= {min_raters:d}"))
    top_movies = top_k(candidates, ["genre"], ranking_order("score", "movie_id"), k)
    return top_movies.select("genre", "rank", "movie_id", "score", "n_raters")
