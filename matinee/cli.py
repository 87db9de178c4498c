"""Command-line interface with one subcommand per job. Arguments are derived from the job's signature."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql.streaming import StreamingQuery

from matinee.jobs import (
    ingest,
    list_upkeep,
    models,
    prepare,
    recommend,
    similarity_store,
    studies,
    updates,
)
from matinee.operators.factor_model import AlsSettings
from matinee.plans.index import run_query
from matinee.session import job_session
from matinee.streaming import launch

JOBS = {
    "content-based": recommend.content_based,
    "content-threshold": recommend.content_threshold,
    "pooled-cf": recommend.pooled_cf,
    "weighted-cf": recommend.weighted_cf,
    "als-holdout": models.als_holdout,
    "als-train": models.train_als,
    "als-grid-search": models.als_grid_search,
    "als-recommend": models.als_recommend,
    "als-fold-in": models.als_fold_in,
    "als-warm-refresh": models.als_warm_refresh,
    "blend": models.train_blend,
    "learning-curve": studies.learning_curve,
    "compare-recommenders": studies.compare_recommenders,
    "inspect-matrix": prepare.inspect_matrix,
    "split-random": prepare.write_random_split,
    "split-exact": prepare.write_exact_split,
    "utility-matrix": prepare.write_utility_matrix,
    "dense-index": prepare.write_dense_index,
    "load-ratings": ingest.load_ratings,
    "load-movies": ingest.load_movies,
    "csv-to-recommendations": ingest.csv_to_recommendations,
    "store-ratings": updates.store_ratings,
    "merge-rating-feed": updates.merge_rating_feed,
    "store-catalog": updates.store_catalog,
    "merge-movie-edits": updates.merge_movie_edits,
    "publish-lists": list_upkeep.publish_lists,
    "refresh-lists": list_upkeep.refresh_lists,
    "build-similarities": similarity_store.build_similarities,
    "refresh-similarities": similarity_store.refresh_similarities,
    "stream-rating-files": launch.rating_files,
    "stream-utility-matrix": launch.utility_matrix,
    "stream-user-profiles": launch.user_profiles,
    "stream-content-lists": launch.content_lists,
    "stream-score-requests": launch.score_requests,
    "stream-request-feedback": launch.request_feedback,
    "stream-error-monitor": launch.error_monitor,
    "stream-trending-movies": launch.trending_movies,
    "stream-als-updates": launch.als_updates,
    "query": run_query,
}

OPTIONS = {
    "k": {"type": int, "help": "list length"},
    "n": {"type": int, "help": "number of entries"},
    "users": {"type": int, "nargs": "+", "help": "serve only these users"},
    "pair": {
        "type": int,
        "nargs": 2,
        "metavar": ("USER", "MOVIE"),
        "help": "also report this pair's score",
    },
    "threshold": {"type": float, "help": "score or similarity threshold"},
    "rule": {
        "choices": ["differs", "above", "all"],
        "help": "how a neighbour's similarity relates to the threshold",
    },
    "vocabulary": {"nargs": "+", "metavar": "GENRE", "help": "the known genre names"},
    "weights": {
        "type": float,
        "nargs": 2,
        "metavar": ("TRAIN", "TEST"),
        "help": "proportions of the split",
    },
    "fraction": {"type": float, "help": "share of the rows that train"},
    "seed": {"type": int, "help": "seed of the split"},
    "similarity_path": {
        "help": "where the user similarities are saved, or loaded from"
    },
    "rebuild": {"action": "store_true", "help": "build the store even if it exists"},
    "current": {
        "action": "store_true",
        "help": "train on one current rating per pair, not on the whole log",
    },
    "evaluate": {
        "action": "store_true",
        "help": "also report the error on the held-out ratings",
    },
    "mllib": {
        "action": "store_true",
        "help": "fit with Spark ML's estimator, which can't divide a hot user or movie",
    },
    "train_percents": {
        "type": int,
        "nargs": "+",
        "help": "training shares to compare, in percent",
    },
    "ranks": {"type": int, "nargs": "+", "help": "numbers of factors to compare"},
    "regularizations": {"type": float, "nargs": "+", "help": "penalties to compare"},
    "iterations": {"type": int, "help": "ALS iterations"},
    "recall": {
        "type": float,
        "help": "share of the exact lists to aim for; below 1 is faster",
    },
    "panel_size": {"type": int, "help": "users on whom the recall is measured"},
    "lateness": {
        "help": 'drop input later than this, such as "3 days", to bound the state'
    },
    "every": {
        "help": 'keep running, with a batch at this interval, such as "1 minute"'
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``JOBS``."""
    parser = argparse.ArgumentParser(
        prog="matinee", description="Movie recommendation analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_arguments(subparser, job)
        if inspect.signature(job).return_annotation is not StreamingQuery:
            subparser.add_argument(
                "--show",
                metavar="TABLE",
                help="print the first rows of a published table",
            )
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.kind is not parameter.KEYWORD_ONLY:
            subparser.add_argument(parameter.name)
        elif parameter.name == "settings":
            for name, default in asdict(parameter.default).items():
                subparser.add_argument(
                    f"--{name}",
                    type=type(default),
                    default=default,
                    help=f"default: {default}",
                )
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=parameter.default, **OPTIONS[parameter.name]
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Batch jobs print a JSON summary of the published version."""
    args = vars(build_parser().parse_args(argv))
    job_name = args.pop("job")
    table_name = args.pop("show", None)
    if "settings" in inspect.signature(JOBS[job_name]).parameters:
        args["settings"] = AlsSettings(
            **{field: args.pop(field) for field in asdict(AlsSettings())}
        )
    result = JOBS[job_name](job_session(job_name), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    print(
        json.dumps(
            {
                "folder": f"{result.root}/{result.folder}",
                "tables": list(result.tables),
                **result.report,
            }
        )
    )
    if table_name:
        result.read(table_name).show(truncate=60)
