"""Crash-safe Parquet tables with atomic batch commits.

Each write attempt goes to a new folder and becomes visible only once recorded in ``_commits``. Readers
ignore interrupted attempts, and nothing is overwritten. Each table supports one writer at a time.
"""

import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallycast.filesystem import create_marker, exists, list_names, read_marker
from tallycast.workspace import create_small_df

N_HASH_PARTITIONS = 16


class BatchTable:
    """An append-only table that commits each batch number exactly once."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._last_seen: str | None = None

    def read(self) -> DataFrame:
        return self._read_folders(
            [_commit_dir(commit) for commit in self._commits()]
        ).select(self.columns)

    def append(self, df: DataFrame, batch_no: int) -> None:
        sc = self.spark.sparkContext
        last_commit = self._last_commit()
        if batch_no < _next_batch_no(last_commit):
            # A replayed batch is already committed, but must be consumed for streaming state to advance.
            df.write.format("noop").mode("append").save()
            return
        commit = f"{batch_no:012d}.{uuid4().hex}"
        self._write(df.select(self.columns), batch_no, _commit_dir(commit), last_commit)
        if last_commit and not exists(sc, self._followed_marker(last_commit)):
            create_marker(sc, self._followed_marker(last_commit))
        create_marker(sc, f"{self.path}/_commits/{commit}")
        self._last_seen = commit

    def next_batch_no(self) -> int:
        return _next_batch_no(self._last_commit())

    def _commits(self) -> list[str]:
        return list_names(self.spark.sparkContext, f"{self.path}/_commits")

    def _last_commit(self) -> str | None:
        """Return the latest commit, listing commits only if none is cached or another writer superseded it."""
        if not self._last_seen or exists(
            self.spark.sparkContext, self._followed_marker(self._last_seen)
        ):
            self._last_seen = max(self._commits(), default=None)
        return self._last_seen

    def _followed_marker(self, commit: str) -> str:
        return f"{self.path}/{_commit_dir(commit)}/_followed"

    def _write(
        self, df: DataFrame, batch_no: int, folder: str, last_commit: str | None
    ) -> None:
        df.write.parquet(f"{self.path}/{folder}")

    def _read_folders(self, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not folders:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, attempt string").option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            *self.columns, "batch"
        )


class KeyedTable(BatchTable):
    """A merge-on-read table with one current row per key, maintained by upserts.

    Rows are partitioned by ``part``, a low-cardinality integer expression over the keys that defaults
    to a hash bucket. An upsert writes only the changed rows, and reads return the latest row per key.
    A partition is compacted after ``compact_every`` writes; other partitions are neither read nor
    rewritten. Each commit has a manifest of every partition's active folders, and unlisted folders
    can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        part: Column | None = None,
        compact_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.part = (
            F.pmod(F.xxhash64(*keys), F.lit(N_HASH_PARTITIONS))
            if part is None
            else part
        )
        self.compact_every = compact_every

    def read(self) -> DataFrame:
        manifest = self._parts(self._last_commit())
        return self._latest(
            self._read_folders(
                [folder for folders in manifest.values() for folder in folders]
            )
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, scanning only their partitions."""
        manifest = self._parts(self._last_commit())
        partitions = keys_df.select(self.part).distinct().collect()
        folders = [
            folder
            for (part,) in partitions
            for folder in manifest.get(f"part={part}", [])
        ]
        return self._latest(
            self._read_folders(folders).join(keys_df, self.keys, "left_semi")
        )

    def upsert(self, updates_df: DataFrame, batch_no: int) -> None:
        """Insert or replace rows by key. ``updates_df`` must have at most one row per key."""
        self.append(updates_df, batch_no)

    def _write(
        self, df: DataFrame, batch_no: int, folder: str, last_commit: str | None
    ) -> None:
        sc = self.spark.sparkContext
        manifest = self._parts(last_commit)
        parts_to_compact = [
            part
            for part, folders in manifest.items()
            if len(folders) >= max(self.compact_every, 2)
        ]
        if parts_to_compact:
            existing_df = self._read_folders(
                [path for part in parts_to_compact for path in manifest.pop(part)]
            )
            df = self._latest(
                existing_df.union(df.withColumn("batch", F.lit(batch_no)))
            )
        partitioned_df = df.withColumn("part", self.part).hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        for name in list_names(sc, f"{self.path}/{folder}"):
            if name.startswith("part="):
                manifest.setdefault(name, []).append(f"{folder}/{name}")
        create_marker(sc, f"{self.path}/{folder}/_parts.json", json.dumps(manifest))

    def _parts(self, commit: str | None) -> dict[str, list[str]]:
        if not commit:
            return {}
        return json.loads(
            read_marker(
                self.spark.sparkContext,
                f"{self.path}/{_commit_dir(commit)}/_parts.json",
            )
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .select(self.columns)
        )


def _commit_dir(commit: str) -> str:
    batch_no, attempt_id, *_ = commit.split(".")
    return f"batch={int(batch_no)}/attempt={attempt_id}"


def _next_batch_no(commit: str | None) -> int:
    return int(commit.partition(".")[0]) + 1 if commit else 0
