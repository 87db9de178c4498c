"""Matrix factorization by alternating least squares (Zhou, Wilkinson, Schreiber and Pan, 2008).

``fit_with_mllib`` calls Spark ML. That estimator can't warm-start from saved factors, freeze one side
or split one user's ratings across tasks, and refreshing a served model with a hot user requires all
three. The other functions therefore run ALS over ``RatingBlocks``, with the same objective.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.kernels.factors import PARCEL_SCHEMA, BlockSolver, opposite, pack_ratings
from matinee.operators.factor_model import (
    FACTOR_KEYS,
    FACTOR_SCHEMA,
    AlsSettings,
    FactorModel,
    entities_of,
)
from matinee.operators.grid import (
    block_id_sql,
    cogroup_blocks,
    map_blocks,
    parallelism,
    resident_blocks,
    map_with_resident_blocks,
)
from matinee.operators.locality import initial_anchor, propagate_anchors
from matinee.operators.matrix import PAIR_KEYS, build_dense_ids, with_dense_ids
from matinee.operators.skew import skew_safe_join
from matinee.session import scoped_settings
from matinee.sources.scratch import materialize, relay, temporary_results

PAIRS_PER_BLOCK = 600_000
MIN_PAIRS_PER_BLOCK = 8_000
GROUPS_PER_BLOCK = 12
STEPS_PER_CHECKPOINT = 10
VALUES_PER_CHECKPOINT = 1_000_000_000
# The blocks determine the partitioning of every half-step, so adaptive replanning would only add latency.
DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


class RatingBlocks:
    """Ratings stored twice, partitioned into user blocks and into movie blocks.

    A half-step shuffles only factor vectors, never ratings: each block solves its own vectors and sends
    each one once to every block that needs it. Duplicate pairs are summed beforehand. An id with more
    pairs than half a block is a hot key: its partners' blocks pre-aggregate its ratings into partial
    normal equations, so no single task holds them all. When the pairs exceed one block, similar users
    are co-located with their movies, so that few other blocks need their vectors.
    """

    def __init__(self, interactions: DataFrame):
        pairs = interactions.groupBy(*PAIR_KEYS).agg(
            F.expr("count(*) AS n"), F.expr("sum(rating) AS total")
        )
        self.pairs = pairs = materialize(pairs)
        self.n_pairs = n_pairs = pairs.count()
        self.n_blocks = _block_count(pairs, n_pairs)
        self.homes = self._find_homes() if n_pairs > PAIRS_PER_BLOCK else None
        directed_pairs = self._placed(self._placed(pairs, "user"), "movie").selectExpr(
            """stack(2, true, user_id, movie_id, user_block, movie_block,
                        false, movie_id, user_id, movie_block, user_block)
               AS (is_user, id, partner, block, partner_block)""",
            "n",
            "total",
            "false AS remote",
        )
        if n_pairs > PAIRS_PER_BLOCK // 2:
            directed_pairs = _isolate_hot_ids(directed_pairs, pairs)
        self.parcels = materialize(
            map_blocks(directed_pairs, self.n_blocks, pack_ratings, PARCEL_SCHEMA)
        )

    def alternate(
        self,
        param_grid: Sequence[AlsSettings],
        first_kind: str,
        n_steps: int,
        initial_model: FactorModel | None = None,
        keep: Callable[[DataFrame], DataFrame] = materialize,
    ) -> DataFrame:
        """Run ``n_steps`` half-steps, solving ``first_kind`` first, and return the factors of the last two.

        The other kind is initialized from ``initial_model``, with seeded random vectors for missing ids.
        The result is persisted by ``keep``.
        """
        model_params = tuple(
            (settings.rank, settings.regularization) for settings in param_grid
        )
        solver = BlockSolver(model_params, param_grid[0].seed)
        ratings = {
            kind: self.parcels.filter(f"topic = '{kind}'") for kind in ("user", "movie")
        }
        kind = opposite(first_kind)
        inputs = {"parcels": ratings[kind]}
        if initial_model is not None:
            inputs["given"] = self._placed(initial_model.side(kind), kind).toDF(
                "id", "factors", "block"
            )
        messages = cogroup_blocks(
            inputs, self.n_blocks, partial(solver.start, kind=kind), PARCEL_SCHEMA
        )
        # Shuffle files are retained until the next checkpoint, and at worst a half-step sends one vector per pair.
        max_values_per_step = max(self.n_pairs, 1) * sum(
            rank for rank, _ in model_params
        )
        checkpoint_interval = min(
            max(VALUES_PER_CHECKPOINT // max_values_per_step, 1), STEPS_PER_CHECKPOINT
        )
        with scoped_settings(messages.sparkSession, DISABLE_AQE_CONF), relay(
            messages.sparkSession
        ) as checkpoint, ExitStack() as stack:
            ratings = {
                side: stack.enter_context(resident_blocks(df, self.n_blocks))
                for side, df in ratings.items()
            }
            for step in range(1, n_steps):
                kind = opposite(kind)
                kernel = partial(solver.step, kind=kind, keep=step == n_steps - 1)
                messages = map_with_resident_blocks(
                    messages, ratings[kind], self.n_blocks, kernel, PARCEL_SCHEMA
                )
                if step % checkpoint_interval == 0:
                    messages = checkpoint(messages)
            kind = opposite(kind)
            kernel = partial(solver.finish, kind=kind)
            return keep(
                map_with_resident_blocks(
                    messages, ratings[kind], self.n_blocks, kernel, FACTOR_SCHEMA
                )
            )

    def _find_homes(self) -> dict[str, DataFrame]:
        """Return ``(id, block)`` assignments per kind, splitting each anchor's ids into groups much smaller than a block."""
        entries = self.pairs.selectExpr("user_id AS id", "movie_id AS via")
        anchors = (
            skew_safe_join(entries, entries.groupBy("via").count(), "via")
            .groupBy("id")
            .agg(initial_anchor("count"))
        )
        n_groups = F.expr(
            f"ceil(sum(entries) * {GROUPS_PER_BLOCK * self.n_blocks} / {self.n_pairs}) AS pieces"
        )
        block_expr = block_id_sql(
            "nvl2(anchor, xxhash64(anchor, pmod(xxhash64(id), pieces)), id)",
            self.n_blocks,
        )
        return {
            kind: materialize(
                skew_safe_join(
                    ids, ids.groupBy("anchor").agg(n_groups), "anchor"
                ).selectExpr("id", block_expr)
            )
            for kind, ids in zip(("user", "movie"), propagate_anchors(entries, anchors))
        }

    def _placed(self, df: DataFrame, kind: str) -> DataFrame:
        """Add the ``user_block`` or ``movie_block`` column. Ids without a rating may be dropped."""
        id_col, block_col = f"{kind}_id", f"{kind}_block"
        if self.homes is None:
            return df.selectExpr(
                "*", f"{block_id_sql(id_col, self.n_blocks)} AS {block_col}"
            )
        return skew_safe_join(
            df, self.homes[kind].toDF(id_col, block_col), id_col, "inner"
        ).select(*df.columns, block_col)


def fit(interactions: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit a model on ``(user_id, movie_id, rating)`` rows. Duplicates all count, and any 64-bit id is supported."""
    return fit_grid(interactions, [settings])[0]


def fit_grid(
    interactions: DataFrame, param_grid: Sequence[AlsSettings]
) -> list[FactorModel]:
    """Fit one model per entry of ``param_grid``, sharing the passes over the ratings."""
    if len({(settings.iterations, settings.seed) for settings in param_grid}) != 1:
        raise ValueError(
            "Settings that are fitted together must agree in iterations and seed"
        )
    with temporary_results(interactions.sparkSession) as persist:
        factors = RatingBlocks(interactions).alternate(
            param_grid, "movie", 2 * param_grid[0].iterations, keep=persist
        )
    models, start = [], 1
    for settings in param_grid:
        models.append(
            FactorModel(
                factors.withColumn("factors", F.slice("factors", start, settings.rank)),
                settings,
            )
        )
        start += settings.rank
    return models


def resume_training(
    model: FactorModel, blocks: RatingBlocks, iterations: int = 1
) -> FactorModel:
    """Warm-start training from a model's factors, adding any new users and movies."""
    return FactorModel(
        blocks.alternate([model.settings], "movie", 2 * iterations, model),
        model.settings,
    )


def solve_factors(model: FactorModel, blocks: RatingBlocks, kind: str) -> FactorModel:
    """Solve for the user or movie factors of ``blocks`` while the other kind is frozen."""
    other_kind = opposite(kind)
    partners = blocks.pairs.selectExpr(
        f"'{other_kind}' AS kind", f"{other_kind}_id AS entity_id"
    ).distinct()
    frozen_model = FactorModel(
        model.factors.join(partners, partners.columns, "left_semi"), model.settings
    )
    return FactorModel(
        blocks.alternate([model.settings], kind, 1, frozen_model), model.settings
    )


def get_new_user_ratings(model: FactorModel, interactions: DataFrame) -> DataFrame:
    """Return the ratings usable for fold-in: those by users missing from the model, for movies in it."""
    known_movie_ratings = skew_safe_join(
        interactions, model.side("movie"), "movie_id", "left_semi"
    )
    return skew_safe_join(
        known_movie_ratings, model.side("user"), "user_id", "left_anti"
    ).select(interactions.columns)


def fit_with_mllib(
    interactions: DataFrame, settings: AlsSettings = AlsSettings()
) -> FactorModel:
    """Fit a model like ``fit``, using Spark ML on ids remapped to 32 bits.

    The random initialization differs, so the resulting model does too. One task holds all ratings of
    a user or movie, so this is unsuitable for data with hot keys.
    """
    rating_counts = materialize(
        entities_of(interactions)
        .groupBy(*FACTOR_KEYS)
        .agg(F.expr("count(*) AS n_ratings"))
    )
    n_ids, n_ratings = rating_counts.selectExpr(
        "count(*)", "sum(n_ratings) div 2"
    ).first()
    if n_ids >= 2**31:
        raise ValueError(
            f"Spark ML takes only 32-bit ids, too few for {n_ids} users and movies"
        )
    if not n_ids:
        return FactorModel(
            rating_counts.withColumn("factors", F.array().cast("array<float>")),
            settings,
        )
    users, movies = build_dense_ids(interactions)
    estimator = ALS(
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.regularization,
        seed=settings.seed,
        userCol="user_index",
        itemCol="movie_index",
        finalStorageLevel="DISK_ONLY",
    )
    estimator.setNumBlocks(_block_count(interactions, n_ratings))
    model = estimator.fit(materialize(with_dense_ids(interactions, users, movies)))
    users, movies = (
        mapping.toDF("entity_id", "id")
        .join(vectors, "id")
        .selectExpr(f"'{kind}' AS kind", "entity_id", "features")
        for kind, mapping, vectors in (
            ("user", users, model.userFactors),
            ("movie", movies, model.itemFactors),
        )
    )
    factors = rating_counts.join(users.union(movies), FACTOR_KEYS).withColumnRenamed(
        "features", "factors"
    )
    return FactorModel(materialize(factors), settings)


def _isolate_hot_ids(directed_pairs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replace a hot id's own rows with one placeholder per partner block, and flag the partners' rows ``remote``.

    A pair of two hot ids can't be offloaded to either block, so both keep their row.
    """
    ids = pairs.selectExpr("stack(2, true, user_id, false, movie_id) AS (is_user, id)")
    hot_ids = materialize(
        ids.groupBy("is_user", "id").count().filter(f"count > {PAIRS_PER_BLOCK // 2}")
    )
    n_hot = hot_ids.count()
    columns = directed_pairs.columns
    flagged = skew_safe_join(
        directed_pairs,
        hot_ids.selectExpr("is_user", "id", "true AS hot"),
        ["is_user", "id"],
        table_rows=n_hot,
    )
    hot_partners = hot_ids.selectExpr(
        "NOT is_user AS is_user", "id AS partner", "true AS hot_partner"
    )
    flagged = skew_safe_join(
        flagged, hot_partners, ["is_user", "partner"], table_rows=n_hot
    ).fillna(False)
    placeholders = (
        flagged.filter("hot AND NOT hot_partner")
        .select("is_user", "id", "block", "partner_block")
        .distinct()
    )
    placeholders = placeholders.selectExpr(
        "*", "0L AS partner", "0L AS n", "0D AS total", "false AS remote"
    )
    retained_pairs = flagged.filter("hot_partner OR NOT hot").withColumn(
        "remote", F.expr("hot_partner AND NOT hot")
    )
    return retained_pairs.select(columns).unionByName(placeholders)


def _block_count(ratings: DataFrame, n_rows: int) -> int:
    useful_parallelism = min(
        parallelism(ratings.sparkSession), n_rows // MIN_PAIRS_PER_BLOCK + 1
    )
    return max(useful_parallelism, math.ceil(n_rows / PAIRS_PER_BLOCK))
