"""Shared scratch storage and helpers for running the steps of a job.

Intermediate results are written under ``spark.checkpoint.dir`` rather than cached on executors, so
losing an executor only requires rerunning its active tasks.
"""

import gc
import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycast.filesystem import create_temporary_folder, temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 8

# Well above the object count at the start of a task, but below the count after importing NumPy or Arrow.
_GC_FREEZE_THRESHOLD = 10_000

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tallycast-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


@cache
def _create_run_folder(context: SparkContext, parent: str) -> str:
    return create_temporary_folder(context, f"{parent}/tallycast-{uuid4().hex}")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, valid until its scratch scope or the application ends."""
    parent = _scope_folder.get() or _create_run_folder(
        spark.sparkContext, get_checkpoint_folder(spark)
    )
    return f"{parent}/{prefix}-{uuid4().hex[:12]}"


def materialize(df: DataFrame, **parquet_options) -> DataFrame:
    """Write ``df`` to a scratch table and return a scan of it, truncating the lineage."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.options(**parquet_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Delete the scratch tables written inside the ``with`` block on exit.

    Yields a function that runs ``materialize`` in the outer scope, for results that must outlive the block.
    """
    outer_context = copy_context()
    with temporary_folder(
        spark.sparkContext, new_scratch_path(spark, "scope")
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield lambda df, **options: outer_context.copy().run(
                materialize, df, **options
            )
        finally:
            _scope_folder.reset(token)


@contextmanager
def bucketed_table(
    spark: SparkSession, key: str, n_buckets: int, **parquet_options
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Provide an appendable, bucketed scratch table that can be grouped by ``key`` without a shuffle.

    Yields ``append``, which adds rows and returns a full table scan. The last scan stays valid after exit.
    """
    table_name = f"tallycast_{uuid4().hex}"
    path = new_scratch_path(spark, "buckets")

    def append(df: DataFrame) -> DataFrame:
        writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
        writer.saveAsTable(
            table_name, "parquet", "append", path=path, **parquet_options
        )
        return spark.table(table_name)

    try:
        yield append
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage with little data.

    Adaptive query execution sizes partitions by bytes and would coalesce such a stage into too few tasks.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def spread(df: DataFrame, max_cores: float = math.inf) -> DataFrame:
    """Repartition a small scan to one partition per core, up to ``max_cores``. Larger scans are not shuffled."""
    cores = min(df.sparkSession.sparkContext.defaultParallelism, max_cores)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def freeze_worker_gc() -> None:
    """Exclude imported libraries from garbage collection. Call at task start in stages with many short tasks.

    A reused Python worker collects garbage after every task, and traversing the libraries' objects can
    take longer than the task itself. Objects allocated afterwards are collected as usual.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def release_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators. Call after processing large arrays.

    A reused Python worker would otherwise retain both pools, and neither allocator can reuse the other's memory.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model parameters or metrics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently[T](
    spark: SparkSession,
    steps: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_STEPS,
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    get_checkpoint_folder(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
