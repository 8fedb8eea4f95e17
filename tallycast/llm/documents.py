"""Shared operator helpers for identifying, reading and batching documents.

A document table has at least the columns ``doc_id`` and ``text``. Ids may be null or non-unique,
so results are keyed by id and text hash. Rows that match on both are treated as duplicates.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.arrays import is_run_start
from tallycast.operators.columns import unique_column_name
from tallycast.operators.lookup import Lookup
from tallycast.workspace import scratch_scope

# Approximate amount of text a task processes at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 2 * 1024 * 1024

# Parquet options for rows of a megabyte or more. By default the writer buffers 100 rows before checking their size.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}

# Parquet options for large, already compressed rows. A codec and min/max statistics would only copy the data.
PACKED_ROW_WRITE_OPTIONS = LARGE_ROW_WRITE_OPTIONS | {
    "compression": "none",
    "parquet.column.statistics.enabled": False,
}

# Session config for steps on large rows. By default thousands of rows are read and sent to Python per batch,
# and an executor holds several copies of each batch: on its heap, in native buffers and in the Python worker.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 64,
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text_col: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_hash() -> Column:
    return F.xxhash64(sanitize_text()).alias("text_hash")


def filter_documents(
    docs: DataFrame, results: DataFrame, once: bool = False
) -> DataFrame:
    """Filter ``docs`` by ``results``, which has ``doc_id``, ``text_hash`` and ``kept`` for each input row.

    If any row with a given key is kept, all its duplicates are returned, or only one if ``once`` is set. Only keys
    to drop or deduplicate are joined, so the texts are not shuffled as long as those keys can be broadcast.
    """
    key_col = unique_column_name(docs, "key")
    keep_col = unique_column_name(docs, "stays")
    key_flags = results.groupBy(F.struct("doc_id", "text_hash").alias(key_col)).agg(
        F.bool_or("kept").alias(keep_col), (F.count("*") > 1).alias("is_repeated")
    )
    affected_keys = key_flags.filter(
        ~F.col(keep_col) | (F.col("is_repeated") & F.lit(once))
    )
    affected_lookup = Lookup.of(affected_keys.select(key_col, keep_col), [key_col])

    keyed_docs = docs.withColumn(key_col, F.struct(document_id(), text_hash()))
    unaffected_docs = (
        affected_lookup.attach(keyed_docs)
        .filter(F.isnull(keep_col))
        .drop(key_col, keep_col)
    )
    duplicate_keys = affected_lookup.table.filter(F.col(keep_col)).select(key_col)
    if not once or duplicate_keys.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        Lookup(duplicate_keys, [key_col])
        .attach(keyed_docs, "inner")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


@contextmanager
def scratch_scope_with_shuffle_cleanup(
    spark: SparkSession, settings: dict | None = None
) -> Iterator[Callable[..., DataFrame]]:
    """Open a scratch scope that also deletes each step's shuffle files as soon as the step finishes.

    Steps materialize their output, so those files are never read again. ``settings`` apply until the scope exits.
    """
    settings = {_SHUFFLE_CLEANUP_KEY: True} | (settings or {})
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        with scratch_scope(spark) as materialize_result:
            yield materialize_result
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def iter_text_slices(texts: pa.Array, row_bytes: int = 64) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` each, counting ``row_bytes`` of overhead per text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + row_bytes
    starts = np.flatnonzero(is_run_start(np.cumsum(sizes) // SLICE_BYTES))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def sliced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    row_bytes: int = 64,
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF. It must return one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[row_slice])
            for texts in batches
            for row_slice in iter_text_slices(texts, row_bytes)
        )

    return F.arrow_udf(apply, result_type)(sanitize_text(text_col))
