"""Load the input tables of a data directory in the formats that the operators expect."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import matrix, split
from matinee.operators.content import GenreSpace
from matinee.sources import tables
from matinee.sources.scratch import materialize, new_workspace_path


@dataclass(frozen=True)
class DataFolder:
    """A directory containing one ``<name>.parquet`` per input table."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return tables.table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return tables.read_parquet(self.spark, self.path(name), name)

    def output(self, name: str) -> str:
        """Return a unique output path outside the data directory."""
        return new_workspace_path(self.spark, name)

    def ratings(self) -> DataFrame:
        """Read the raw rating log."""
        return tables.read_ratings(self.spark, self.path("ratings"))

    def interactions(self) -> DataFrame:
        """Return the valid rows of the rating log."""
        return matrix.to_interactions(self.ratings())

    def cells(self) -> DataFrame:
        """Return the current ratings, deduplicated to one per (user, movie) pair."""
        return matrix.cells(self.ratings())

    def split_cells(self) -> tuple[DataFrame, DataFrame]:
        """Materialize the default split of the current ratings and return ``(train, test)``."""
        return split.sides(materialize(split.split_random(self.cells()).drop("bucket")))

    def score_requests(self) -> DataFrame:
        """Read the scoring requests as ``(request_id, user_id, movie_id)``."""
        return self.table("score_requests").drop("requested_at")

    def catalog(self) -> DataFrame:
        """Read the movie catalogue, with genre names parsed into arrays."""
        return tables.read_catalog(self.spark, self.path("movies"))

    def vocabulary(self) -> list[str]:
        """Read the genre names, ordered by ``slot``."""
        return tables.read_vocabulary(self.spark, self.path("genre_slots"))

    def genres(self) -> GenreSpace:
        """Build a ``GenreSpace`` from the catalogue and the genre vocabulary."""
        return GenreSpace(self.catalog(), self.vocabulary())
