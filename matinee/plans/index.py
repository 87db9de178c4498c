"""Registry for looking up and running the built-in queries by name."""

import inspect

from pyspark.sql import SparkSession

from matinee.plans import (
    collaborative,
    content,
    evaluation,
    factors,
    loading,
    preparation,
    similarity,
    streams,
)
from matinee.sources.store import Store, Version

QUERIES = {
    name: function
    for module in (
        loading,
        preparation,
        content,
        similarity,
        collaborative,
        factors,
        evaluation,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> Version:
    """Run a built-in query on a data directory and publish its output as the ``result`` table."""
    if name not in QUERIES:
        raise ValueError(
            f"Unknown query {name!r}. Choose from: {', '.join(sorted(QUERIES))}"
        )
    with Store(spark, output).publish(query=name) as version:
        version.write("result", QUERIES[name](spark, data_dir))
    return version
