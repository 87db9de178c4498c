"""Content-based recommendation: matching users' genre profiles against movie genres.

A profile sums a user's raw ratings per genre. A score is the cosine similarity between a profile and
a movie's multi-hot genre vector: an affinity from 0 to 1, not a predicted rating.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.genres import (
    DEFAULT_VOCABULARY,
    OTHER_GENRE,
    genre_labels_literal,
    get_genre_labels,
    normalize_genres,
    multi_hot_genres,
)
from matinee.functions.numeric import cosine
from matinee.operators.ranking import (
    DEFAULT_LIST_SIZE,
    filter_valid_requests,
    join_lists_to_requests,
)
from matinee.operators.search import find_top_matches
from matinee.operators.skew import skew_safe_join
from matinee.sources.scratch import materialize


def encode_genres(catalog: DataFrame, slots: DataFrame) -> DataFrame:
    """Return ``(movie_id, genre, slot)`` for each distinct genre of each movie, using the ``slots`` lookup table."""
    slots = slots.groupBy("genre").agg(F.expr("min(slot) AS slot"))
    genre_names = catalog.selectExpr("movie_id", "explode(genres) AS name")
    mapped_names = skew_safe_join(
        genre_names, slots.selectExpr("genre AS name", "genre"), "name"
    )
    genres = mapped_names.selectExpr(
        "movie_id", f"coalesce(genre, '{OTHER_GENRE}') AS genre"
    ).distinct()
    return skew_safe_join(genres, slots, "genre").select("movie_id", "genre", "slot")


class GenreSpace:
    """A catalogue encoded with a genre vocabulary. Movies without genres are excluded."""

    def __init__(
        self, catalog: DataFrame, vocabulary: Sequence[str] = DEFAULT_VOCABULARY
    ):
        self.catalog = catalog
        self.axes = get_genre_labels(vocabulary)

    def genre_sets(self) -> DataFrame:
        """Return ``(movie_id, genres)``, with out-of-vocabulary names collapsed into Other."""
        genres = normalize_genres("genres", self.axes).alias("genres")
        return self.catalog.filter("size(genres) > 0").select("movie_id", genres)

    def movie_vectors(self) -> DataFrame:
        """Return ``(movie_id, vector)``, with each movie's genres multi-hot encoded."""
        vector = multi_hot_genres("genres", self.axes).alias("vector")
        return self.catalog.filter("size(genres) > 0").select("movie_id", vector)

    def by_genre(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``genre`` of its movie."""
        return skew_safe_join(df, self.genre_sets(), "movie_id").selectExpr(
            *df.columns, "explode(genres) AS genre"
        )

    def profile_weights(self, interactions: DataFrame) -> DataFrame:
        """Return profiles as ``(user_id, genre, weight, n_ratings)``, keeping only positive weights."""
        grouped = self.by_genre(interactions).groupBy("user_id", "genre")
        return grouped.agg(
            F.expr("sum(rating) AS weight"), F.expr("count(*) AS n_ratings")
        ).filter("weight > 0")

    def profiles(self, interactions: DataFrame) -> DataFrame:
        """Return profiles as ``(user_id, vector)``, omitting all-zero profiles."""
        sum_exprs = ", ".join(
            f"sum(rating * vector[{axis}])" for axis in range(len(self.axes))
        )
        rated_vectors = skew_safe_join(
            interactions.filter("rating > 0"), self.movie_vectors(), "movie_id", "inner"
        )
        return rated_vectors.groupBy("user_id").agg(
            F.expr(f"array({sum_exprs}) AS vector")
        )

    def profiles_from_weights(self, weights: DataFrame) -> DataFrame:
        """Convert the output of ``profile_weights`` to the vector format of ``profiles``."""
        weight_maps = weights.groupBy("user_id").agg(
            F.expr("map_from_entries(collect_list((genre, weight))) AS taste")
        )
        vector = F.transform(
            genre_labels_literal(self.axes),
            lambda genre: F.zeroifnull(F.try_element_at("taste", genre)),
        )
        return weight_maps.select("user_id", vector.alias("vector"))

    def score(self, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
        """Add each pair's ``score``, which is null if the user has no profile or the movie has no genres."""
        joined = skew_safe_join(
            pairs, profiles.selectExpr("user_id", "vector AS _taste"), "user_id"
        )
        joined = skew_safe_join(joined, self.movie_vectors(), "movie_id")
        return joined.select(*pairs.columns, cosine("_taste", "vector").alias("score"))

    def recommend(
        self,
        profiles: DataFrame,
        k: int | None = DEFAULT_LIST_SIZE,
        *,
        threshold: float = -math.inf,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``(user_id, rank, movie_id, score)`` for each profile's top ``k`` movies scoring above ``threshold``.

        Already rated movies are included unless their (user, movie) pairs are passed as ``seen``.
        """
        if seen is not None:
            seen = materialize(
                seen.selectExpr("user_id AS id", "movie_id AS other_id").distinct()
            )
        recommendations = find_top_matches(
            profiles.withColumnRenamed("user_id", "id"),
            self.movie_vectors().toDF("id", "vector"),
            len(self.axes),
            k,
            excluded=seen,
            cosine=True,
            floor=threshold,
            items_repeat=True,
        )
        return recommendations.toDF("user_id", "rank", "movie_id", "score")

    def answer(self, list_requests: DataFrame, profiles: DataFrame) -> DataFrame:
        """Recommend movies per request, applying its list size, and its threshold to scores rounded to six decimals."""
        requests = filter_valid_requests(list_requests)
        max_list_sizes = requests.groupBy("user_id").agg(
            F.expr("max(list_size) AS list_size")
        )
        recommendations = self.recommend(
            profiles.join(max_list_sizes, "user_id"), k=None
        )
        responses = join_lists_to_requests(
            requests, recommendations, ["user_id"]
        ).filter("floor(score * 1e6 + 0.5) / 1e6 > threshold")
        return responses.select("request_id", "rank", "user_id", "movie_id", "score")

    def cold_movie_audience(
        self, interactions: DataFrame, k: int = DEFAULT_LIST_SIZE
    ) -> DataFrame:
        """Return ``(movie_id, rank, user_id, score)`` for the top ``k`` users of each movie with no positive rating."""
        rated_movies = interactions.filter("rating > 0").select("movie_id").distinct()
        cold_movies = materialize(
            self.movie_vectors().join(rated_movies, "movie_id", "left_anti")
        )
        distinct_vectors = cold_movies.groupBy("vector").agg(
            F.expr("min(movie_id) AS id")
        )
        user_profiles = materialize(self.profiles(interactions).toDF("id", "vector"))
        audiences = find_top_matches(
            distinct_vectors, user_profiles, len(self.axes), k, cosine=True
        )
        movie_audiences = skew_safe_join(
            skew_safe_join(cold_movies, distinct_vectors, "vector"),
            audiences,
            "id",
            "inner",
        )
        return movie_audiences.selectExpr(
            "movie_id", "rank", "other_id AS user_id", "score"
        )
