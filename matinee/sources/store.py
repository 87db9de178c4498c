"""Versioned Parquet table storage with atomic commits.

A job writes its tables to a new numbered directory and creates a commit marker last. Readers use the
latest marker, so an interrupted job leaves the previous version intact. Files are never renamed,
overwritten or deleted, which also makes this safe on object stores. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.session import scoped_settings
from matinee.sources import files
from matinee.sources.scratch import RELEASE_SHUFFLES

MAX_INCREMENTS = 16
REWRITE_SHARE = 0.1
MIN_BUCKETS = 16

_MANIFEST = "_MANIFEST.json"
_MARKER = "_COMMITTED"


@dataclass
class Version:
    """A consistent snapshot of tables, with metadata about the run that wrote it in ``report``."""

    spark: SparkSession
    root: str
    number: int
    folder: str
    tables: dict[str, dict] = field(default_factory=dict)
    report: dict = field(default_factory=dict)

    def read(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Read a table as of this version, optionally semi-joined with the key columns in ``among``.

        The semi-join runs before increments are merged, so looking up a few keys never shuffles the table.
        If the table is bucketed by one of those columns, only the matching buckets are read.
        """
        if name not in self.tables:
            raise FileNotFoundError(
                f"No table {name!r} has been published at {self.root}"
            )
        table_meta = self.tables[name]
        keys, folders, buckets = table_meta["keys"], table_meta["folders"], None
        if among is not None and table_meta.get("bucket_by") in among.columns:
            buckets = [
                bucket
                for (bucket,) in among.select(_bucket(table_meta)).distinct().collect()
            ]
        folder_groups = [[folder] for folder in folders] if keys else [folders]
        layers = [self._scan(name, group, buckets) for group in folder_groups]
        if among is not None:
            layers = [
                df.join(among.distinct(), among.columns, "left_semi").select(df.columns)
                for df in layers
            ]
        return _merge_layers(layers, keys)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Replace the table with ``df`` and return a DataFrame over the written files.

        If ``bucket_by`` names an ID column, this write and all later increments are partitioned by its hash.
        """
        self.tables[name] = {"keys": [], "folders": []}
        if bucket_by:
            n_buckets = max(
                int(self.spark.conf.get("spark.sql.shuffle.partitions")), MIN_BUCKETS
            )
            self.tables[name] |= {"bucket_by": bucket_by, "n_buckets": n_buckets}
        return self._save(name, df, earlier=[], partition_by=partition_by)

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to the table, using tiered compaction.

        Every ``MAX_INCREMENTS`` folders of one generation are compacted into one folder of the next, so
        the folder count and write amplification grow only logarithmically with the number of appends.
        """
        earlier = self.tables.get(name, {}).get("folders", [])
        generations = self.tables.get(name, {}).get("generations", [-1] * len(earlier))
        generation = 0
        threshold = MAX_INCREMENTS - 1
        while generations[-threshold:] == [generation] * threshold:
            df = df.unionByName(self._scan(name, earlier[-threshold:]))
            earlier = earlier[:-threshold]
            generations = generations[:-threshold]
            generation = generation + 1
        self._save(name, df.hint("rebalance") if generation else df, earlier)
        self.tables[name]["generations"] = [*generations, generation]

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` into the table on ``keys``, which must be unique and non-null in ``df``.

        Only ``df`` is written, as an increment. Once ``MAX_INCREMENTS`` accumulate they are compacted into
        one. They are merged into the base only if they have reached ``REWRITE_SHARE`` of its row count.
        """
        earlier = self.tables.get(name, {}).get("folders", [])
        if len(earlier) > MAX_INCREMENTS:
            n_base, n_changed = (
                self._scan(name, folders).count()
                for folders in (earlier[:1], earlier[1:])
            )
            n_retained = 1 if n_changed < REWRITE_SHARE * n_base else 0
            df = _merge_layers(
                [*(self._scan(name, [folder]) for folder in earlier[n_retained:]), df],
                list(keys),
            )
            earlier = earlier[:n_retained]
        self._save(name, df, earlier, keys)

    def _scan(
        self, name: str, folders: list[str], buckets: list[int] | None = None
    ) -> DataFrame:
        table_meta, paths = self.tables[name], [
            f"{self.root}/{folder}/{name}" for folder in folders
        ]
        reader = self.spark.read.schema(StructType.fromJson(table_meta["schema"]))
        if buckets is not None:
            bucket_glob = f"_bucket={{{','.join(map(str, buckets))}}}"
            paths = [
                match
                for path in paths
                for match in files.matches(self.spark, f"{path}/{bucket_glob}")
            ]
        return reader.parquet(*paths, recursiveFileLookup="bucket_by" in table_meta)

    def _save(self, name, df, earlier, keys=(), partition_by=()) -> DataFrame:
        entry = {
            "schema": df.schema.jsonValue(),
            "keys": list(keys),
            "folders": [*earlier, self.folder],
        }
        self.tables[name] = table_meta = self.tables.get(name, {}) | entry
        if "bucket_by" in table_meta:
            df = df.withColumn("_bucket", _bucket(table_meta)).hint(
                "rebalance", "_bucket"
            )
            partition_by = ["_bucket"]
        with scoped_settings(df.sparkSession, RELEASE_SHUFFLES):
            df.write.parquet(
                f"{self.root}/{self.folder}/{name}",
                partitionBy=list(partition_by) or None,
            )
        return self._scan(name, [self.folder])


class Store:
    """Reads and publishes table versions under a root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        marker_path = files.find_last_match(self.spark, f"{self.path}/v*/{_MARKER}")
        if marker_path is None:
            return None
        manifest = files.read_text(
            self.spark, marker_path.removesuffix(_MARKER) + _MANIFEST
        )
        return Version(self.spark, self.path, **json.loads(manifest))

    def current(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return version

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest committed version."""
        return self.current().read(name)

    def publish(self, **report) -> AbstractContextManager[Version]:
        """Open the next version, which inherits all tables and is committed if the block exits without error."""
        return self.publish_after(self.latest(), **report)

    @contextmanager
    def publish_after(self, previous: Version | None, **report) -> Iterator[Version]:
        """Like ``publish``, but skip listing versions when the writer already knows the latest one."""
        number, tables = (
            (previous.number + 1, dict(previous.tables)) if previous else (1, {})
        )
        folder = f"v{number:010d}-{uuid.uuid4().hex[:12]}"
        version = Version(self.spark, self.path, number, folder, tables, report)
        yield version
        manifest = {
            "number": number,
            "folder": folder,
            "tables": version.tables,
            "report": version.report,
        }
        files.create_text_file(
            self.spark, f"{self.path}/{folder}/{_MANIFEST}", json.dumps(manifest)
        )
        files.create_text_file(self.spark, f"{self.path}/{folder}/{_MARKER}", "")


def _bucket(table_meta: dict) -> Column:
    return F.expr(
        f"pmod(xxhash64(bigint({table_meta['bucket_by']})), {table_meta['n_buckets']})"
    )


def _merge_layers(layers: list[DataFrame], keys: list[str]) -> DataFrame:
    """Merge layers, keeping the latest row per key. The large base layer is only anti-joined, not aggregated."""
    base, *increments = layers
    if not increments:
        return base
    updates = increments[0]
    if len(increments) > 1:
        row_expr = f"struct({', '.join(base.columns)}) AS row"
        indexed_dfs = (
            df.selectExpr(*keys, row_expr, f"{index} AS age")
            for index, df in enumerate(increments)
        )
        updates = (
            reduce(DataFrame.union, indexed_dfs)
            .groupBy(*keys)
            .agg(F.expr("max_by(row, age) AS row"))
            .select("row.*")
        )
    return (
        base.join(updates, keys, "left_anti").unionByName(updates).select(base.columns)
    )
