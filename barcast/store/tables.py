"""Versioned Parquet tables in which every write creates a new numbered directory.

A version is committed once Spark writes its ``_SUCCESS`` marker. Writes are therefore atomic, an
interrupted job leaves the table unchanged, and data files are never overwritten or deleted. A
table supports only one writer at a time.
"""

import re
from collections.abc import Callable, Sequence
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

_VERSION_DIR_PATTERN = re.compile(r"(\d+)-(full|added)(?:-([\w.-]+))?")
# After this many appends, the next one compacts the table to keep query planning cheap.
APPENDS_PER_COMPACTION = 100


class PartitionLayout(NamedTuple):
    """Partitions by the integer SQL ``template`` applied to ``column`` and sorts by ``order``."""

    column: str
    template: str
    order: tuple[str, ...]

    @property
    def part(self) -> Column:
        """The partition column expression."""
        return expr(f"int({self.template.format(self.column)}) AS part")


BY_SYMBOL = PartitionLayout("symbol", "pmod(xxhash64({0}), 16)", ("symbol", "date"))
BY_MONTH = PartitionLayout(
    "date", "coalesce(100 * year({0}) + month({0}), 0)", ("date", "symbol")
)


class _VersionDir(NamedTuple):
    version: int
    is_full: bool
    label: str | None
    path: str


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Works on any file system that Spark can read."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


class Table:
    """A table supporting overwrite and append, read as its latest snapshot plus later deltas.

    Args:
        schema: DDL schema; inferred from the files if omitted.
        seed: returns the initial data, which the first write copies into the table.
        file_format, options: passed to Spark's reader and writer.
        layout: enables partition pruning for reads that filter on its column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        seed: Callable[[], DataFrame] | None = None,
        file_format: str = "parquet",
        options: dict[str, str] | None = None,
        layout: PartitionLayout | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.seed = seed
        self.file_format = file_format
        self.options = options or {}
        self.layout = layout

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return next((f.version for f in self._folders() if self._is_finished(f)), 0)

    def label(self) -> str | None:
        """Return the label of the latest commit, if any."""
        return next((f.label for f in self._folders() if self._is_finished(f)), None)

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), isolated from later commits.

        If given, ``only`` filters the result with a semi join on its columns.
        """
        return self._read(self._live_folders(version), only)

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        return self._read(self._live_folders()[:1])

    def write_manifest(self) -> None:
        """List the current files in ``manifest.txt``, the one fixed path for outside readers."""
        listing = "".join(f"{file}\n" for file in sorted(self.read().inputFiles()))
        file_system, hadoop_path = _resolve_hadoop_path(
            self.spark, f"{self.path}/manifest.txt"
        )
        with closing(file_system.create(hadoop_path, True)) as manifest:
            manifest.write(listing.encode())

    def added_since(self, version: int) -> DataFrame | None:
        """Return the rows added after ``version``, or None if the table was rewritten since."""
        newer_folders = [
            folder for folder in self._live_folders() if folder.version > version
        ]
        if any(folder.is_full for folder in newer_folders):
            return None
        return self._read(newer_folders) if newer_folders else self.read().limit(0)

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Overwrite the table with ``rows`` and return the new version."""
        return self._write(rows, "full", label, partition_by)

    def reset(self, rows: DataFrame, label: str | None = None) -> int:
        """Overwrite the table with ``rows``, selecting only the columns in its schema."""
        return self.replace(
            rows.select(create_empty_df(self.spark, self.schema).columns), label
        )

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` and return the new version."""
        active_folders = self._live_folders()
        if (self.seed and not active_folders) or len(
            active_folders
        ) > APPENDS_PER_COMPACTION:
            return self.replace(self._read(active_folders).unionByName(rows))
        return self._write(rows, "added")

    def compact(self) -> int:
        """Rewrite the table as a single snapshot, after which all older versions can be expired."""
        return self.replace(self.read(), self.label())

    def _folders(self) -> list[_VersionDir]:
        """List all version directories, including uncommitted ones, newest first."""
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        if not file_system.exists(hadoop_path):
            return []
        names = (
            entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
        )
        matches = filter(None, map(_VERSION_DIR_PATTERN.fullmatch, names))
        folders = (
            _VersionDir(int(m[1]), m[2] == "full", m[3], f"{self.path}/{m[0]}")
            for m in matches
        )
        return sorted(folders, key=lambda folder: -folder.version)

    def _is_finished(self, folder: _VersionDir) -> bool:
        return path_exists(self.spark, f"{folder.path}/_SUCCESS")

    def _live_folders(self, version: int | None = None) -> list[_VersionDir]:
        active_folders = []
        for folder in self._folders():
            if (version is None or folder.version <= version) and self._is_finished(
                folder
            ):
                active_folders.append(folder)
                if folder.is_full:
                    break
        return active_folders

    def _next_version(self) -> int:
        return max((folder.version for folder in self._folders()), default=0) + 1

    def _read(
        self, folders: list[_VersionDir], only: DataFrame | None = None
    ) -> DataFrame:
        rows = self._scan(folders)
        if only is not None:
            if self.layout and folders and self.layout.column in only.columns:
                partitions = only.select(self.layout.part).distinct().collect()
                rows = rows.filter(col("part").isin([part for (part,) in partitions]))
            rows = rows.join(only, only.columns, "left_semi").select(rows.columns)
        return rows.drop("part") if self.layout else rows

    def _scan(self, folders: list[_VersionDir]) -> DataFrame:
        if folders:
            paths = [folder.path for folder in folders]
            schema = f"{self.schema}, part int" if self.layout else self.schema
            # Partition discovery would otherwise fail on multiple root directories.
            reader = self.spark.read.option("ignoreInvalidPartitionPaths", "true")
            return reader.load(paths, self.file_format, schema, **self.options)
        if self.seed:
            return self.seed()
        if self.schema:
            return create_empty_df(self.spark, self.schema)
        raise FileNotFoundError(f"nothing has been written to {self.path}")

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        version = self._next_version()
        name = "-".join(filter(None, (f"{version:08d}", kind, label)))
        if not _VERSION_DIR_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-', not {label!r}"
            )
        if self.layout:
            rebalanced = rows.select("*", self.layout.part).hint("rebalance", "part")
            rows = rebalanced.sortWithinPartitions("part", *self.layout.order)
            partition_by = ["part"]
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).save(
            f"{self.path}/{name}", self.file_format, "errorifexists", **self.options
        )
        return version


class KeyedTable(Table):
    """A merge-on-read table in which upserts keep the latest row for each key.

    Rows carry their lineage (``fetched_at``, ``source_id``; null for seed rows, so they sort as
    oldest) and the versions that first and last wrote them (``created_in``, ``updated_in``). The
    latest row for a key is therefore unaffected by out-of-order or replayed batches.

    An upsert writes only a delta, and readers deduplicate by key. Once the deltas reach half the
    size of the snapshot, the next upsert compacts the table. This keeps the bytes written
    proportional to the bytes loaded.
    """

    _ORIGIN = (
        "fetched_at timestamp_ntz, source_id bigint, updated_in int, created_in int"
    )
    _NEWEST_BY = ("fetched_at", "source_id", "updated_in")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        seed: Callable[[], DataFrame] | None = None,
        layout: PartitionLayout | None = None,
    ) -> None:
        seed_with_metadata = (lambda: self._stamp(seed(), 0)) if seed else None
        super().__init__(
            spark, path, f"{schema}, {self._ORIGIN}", seed_with_metadata, layout=layout
        )
        self.key = key

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key; ``only`` filters on key columns before deduplication.

        Rows are repartitioned by the first key column and then deduplicated; each key occurs at
        most once per version directory. Downstream operations on that column reuse the shuffle.
        """
        folders = self._live_folders(version)
        rows = self._read(folders, only)
        return self._newest(rows.repartition(self.key[0])) if len(folders) > 1 else rows

    def upsert(self, batch: DataFrame, label: str | None = None) -> int | None:
        """Merge ``batch`` (duplicate keys allowed). Return the new version, or None if it is empty."""
        if batch.isEmpty():
            return None
        rows = self._stamp(batch, self._next_version())
        folders = self._live_folders()
        if self._is_due_for_rewrite(folders):
            return self.replace(
                self._newest(self._read(folders).unionByName(rows)), label
            )
        return self._write(self._newest(rows), "added", label)

    def reset(self, rows: DataFrame, label: str | None = None) -> int:
        """Overwrite the table with ``rows``, whose keys must be unique."""
        return self.replace(self._stamp(rows, self._next_version()), label)

    @staticmethod
    def action_in(version: int | None) -> Column:
        """Classify each row as inserted, replaced or untouched by the upsert at ``version``."""
        return (
            when(col("created_in") == version, "inserted")
            .when(col("updated_in") == version, "replaced")
            .otherwise("untouched")
            .alias("action")
        )

    def _stamp(self, rows: DataFrame, version: int) -> DataFrame:
        empty_df = create_empty_df(self.spark, self.schema)
        versioned = rows.withColumns(
            {"updated_in": lit(version), "created_in": lit(version)}
        )
        return empty_df.unionByName(versioned, allowMissingColumns=True).select(
            empty_df.columns
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Return the latest row for each key.

        Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
        """
        value_columns = [
            c
            for c in rows.columns
            if c not in (*self.key, *self._NEWEST_BY, "created_in")
        ]
        latest = rows.groupBy(*self.key).agg(
            F.max(struct(*self._NEWEST_BY, *value_columns)).alias("newest"),
            F.min("created_in").alias("created_in"),
        )
        return latest.select(*self.key, "newest.*", "created_in").select(rows.columns)

    def _is_due_for_rewrite(self, folders: list[_VersionDir]) -> bool:
        size_bytes = {True: 0, False: 0}
        for folder in folders:
            file_system, hadoop_path = _resolve_hadoop_path(self.spark, folder.path)
            size_bytes[folder.is_full] += file_system.getContentSummary(
                hadoop_path
            ).getLength()
        return 2 * size_bytes[False] >= size_bytes[True]
