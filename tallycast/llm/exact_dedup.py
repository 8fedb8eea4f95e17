"""Exact deduplication by Grace hashing.

Records are hash-partitioned by content into buckets sized to fill half of a hash table. A bucket
that fits is deduplicated in an open-addressing table that compares full contents, so a hash
collision never merges two texts. An oversized bucket is split into subpartitions (``piece``) that fit.
Each is deduplicated separately, and its distinct records are spilled and repartitioned with a new hash
seed, until every bucket fits. Even a billion duplicates of one text are reduced level by level, and no task
ever holds more than one hash table. Rows with the same id and text always hash to the same subpartition,
so they are aggregated into one record with a row count, which is exploded again at the end.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.documents import (
    document_id,
    filter_documents,
    text_hash,
    sanitize_text,
    scratch_scope_with_shuffle_cleanup,
)
from tallycast.operators.lookup import Lookup
from tallycast.workspace import materialize, get_compute_partition_count

TABLE_BYTES = 32 * 1024 * 1024

# Space, tab, line feed, vertical tab, form feed and carriage return.
IGNORED_CHARACTERS = " \t\n\x0b\x0c\r"

# Hash tables shrink with the input, down to this size, so that small inputs are still evenly distributed.
_MIN_TABLE_BYTES = 256 * 1024
_BUCKETS_PER_TASK = 4
_RECORD_BYTES = 128
_REPEAT_CHUNK_ROWS = 10_000

_RECORD_COLUMNS = ["doc_id", "text_hash", "n_chars", "n_bytes", "n_rows", "origin"]
_RESULT_COLUMNS = ["keep_id", "group_size", "kept", "text_sha256"]
_SPILL_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_chars int, n_bytes bigint, n_rows bigint, origin string, "
    "keep_id bigint, group_size bigint, kept boolean, text_sha256 string, entry string, content binary"
)
_KEEP_SORT_KEYS = [
    ("n_chars", "descending"),
    ("doc_id", "ascending"),
    ("text_hash", "ascending"),
]


def normalise_text(text_col: Column | str = "text") -> Column:
    content = sanitize_text(text_col)
    for character in IGNORED_CHARACTERS:
        content = F.replace(content, F.lit(character))
    return content


def find_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group rows whose texts are identical after removing ASCII whitespace.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the normalised text)
    and ``text_hash`` for every input row. Exactly one row per group is kept: the one with the most code
    points in its original text, with ties broken by smallest id, nulls last. Null, empty and blank texts
    form one group. Identical rows are counted individually. Other columns are ignored, and empty input gives
    empty output. Each hash table holds up to about ``table_bytes`` of text, or four texts if they are very long.
    """
    records = docs.select(
        document_id(),
        text_hash(),
        F.length(sanitize_text()).alias("n_chars"),
        (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _RECORD_BYTES
        ).alias("n_bytes"),
        F.lit(1).cast("bigint").alias("n_rows"),
        F.lit(None).cast("string").alias("origin"),
        F.lit(1).cast("bigint").alias("group_size"),
        normalise_text().cast("binary").alias("content"),
    )
    with scratch_scope_with_shuffle_cleanup(docs.sparkSession) as materialize_result:
        results = _explode_repeated_records(
            _resolve_duplicates(records, table_bytes, 0)
        )
        return materialize_result(
            results.select("doc_id", *_RESULT_COLUMNS, "text_hash")
        )


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return filter_documents(docs, find_exact_duplicates(docs, table_bytes), once=True)


def find_first_occurrences(
    contents: list[bytes], hash_func=xxhash.xxh3_64_intdigest
) -> np.ndarray:
    """Return the index of each value's first occurrence, using linear probing with a load factor of at most 0.5."""
    mask = (1 << (2 * len(contents)).bit_length()) - 1
    slots = [None] * (mask + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index, content in enumerate(contents):
        slot = hash_func(content) & mask
        while slots[slot] is not None and contents[slots[slot]] != content:
            slot = (slot + 1) & mask
        if slots[slot] is None:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _resolve_duplicates(records: DataFrame, table_bytes: int, level: int) -> DataFrame:
    """Return each record's deduplication result. In recursive calls, a record represents a previous-level entry."""
    bucketed = _assign_buckets(records, table_bytes, level)
    partitions = (
        _merge_repeated_records(bucketed) if level == 0 else bucketed
    ).groupBy("bucket", "piece")
    spill = materialize(partitions.applyInArrow(_deduplicate_partition, _SPILL_SCHEMA))
    resolved = spill.filter(F.isnull("entry")).select(
        *_RECORD_COLUMNS, *_RESULT_COLUMNS
    )
    pending = spill.filter(F.isnotnull("entry"))
    if pending.isEmpty():
        return resolved

    representatives = pending.filter("kept").withColumn("origin", F.col("entry"))
    merged = _resolve_duplicates(
        representatives.select(*_RECORD_COLUMNS, "group_size", "content"),
        table_bytes,
        level + 1,
    )
    entry_results = merged.select(F.col("origin").alias("entry"), *_RESULT_COLUMNS)
    # An entry covers at most one subpartition's rows, so this join has no hot key.
    rows = pending.select(
        *_RECORD_COLUMNS, "entry", F.col("kept").alias("best_in_piece")
    )
    rows = rows.join(entry_results, "entry").withColumn(
        "kept", F.col("kept") & F.col("best_in_piece")
    )
    return resolved.unionByName(rows.select(resolved.columns))


def _assign_buckets(records: DataFrame, table_bytes: int, level: int) -> DataFrame:
    """Add each record's ``bucket`` and, if the bucket exceeds hash table capacity, its subpartition (``piece``)."""
    total_bytes = records.agg(F.sum("n_bytes")).first()[0] or 0
    n_buckets = max(
        math.ceil(2 * total_bytes / table_bytes),
        _BUCKETS_PER_TASK * get_compute_partition_count(records.sparkSession),
    )
    capacity = min(table_bytes, max(2 * total_bytes / n_buckets, _MIN_TABLE_BYTES))

    records = records.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(level), "content"), F.lit(n_buckets))
    )
    # Cap the counted size so any four records fit and duplicates of a very long text are still reduced at each level.
    bucket_bytes = F.sum(F.least("n_bytes", F.lit(capacity / 4)))
    bucket_sizes = records.groupBy("bucket").agg(
        F.ceil(bucket_bytes / capacity).alias("n_pieces")
    )
    oversized_buckets = Lookup.of(
        bucket_sizes.filter(F.col("n_pieces") > 1), ["bucket"]
    )
    subpartition = F.pmod(
        F.xxhash64(F.lit(level), "doc_id", "text_hash", "origin"), "n_pieces"
    )
    return (
        oversized_buckets.attach(records)
        .withColumn("piece", subpartition)
        .drop("n_pieces")
    )


def _merge_repeated_records(bucketed: DataFrame) -> DataFrame:
    """Aggregate identical records in oversized buckets only, avoiding a second shuffle for the other buckets."""
    count_cols = "n_rows", "group_size"
    overflow_records = bucketed.filter(F.isnotnull("piece")).drop(*count_cols)
    aggregated = overflow_records.groupBy(overflow_records.columns).agg(
        *(F.count("*").alias(name) for name in count_cols)
    )
    return bucketed.filter(F.isnull("piece")).unionByName(aggregated)


def _explode_repeated_records(results: DataFrame) -> DataFrame:
    """Explode each result into ``n_rows`` rows, in chunks distributed across tasks. Only the first row can be kept."""
    last_index = F.col("n_rows") - 1
    chunk_starts = F.sequence(F.lit(0), last_index, F.lit(_REPEAT_CHUNK_ROWS))
    chunks = results.filter(last_index > 0).withColumn("start", F.explode(chunk_starts))
    chunks = chunks.repartition(
        get_compute_partition_count(results.sparkSession),
        "doc_id",
        "text_hash",
        "start",
    )
    row_indices = F.sequence(
        "start", F.least(F.col("start") + _REPEAT_CHUNK_ROWS - 1, last_index)
    )
    exploded = chunks.withColumn("place", F.explode(row_indices)).withColumn(
        "kept", F.col("kept") & (F.col("place") == 0)
    )
    return results.filter(last_index == 0).unionByName(exploded.select(results.columns))


def _deduplicate_partition(key: tuple[pa.Scalar, ...], records: pa.Table) -> pa.Table:
    """Flag duplicates using one hash table. Subpartition results are provisional and include an ``entry`` join key."""
    bucket, subpartition = (part.as_py() for part in key)
    records = records.sort_by(_KEEP_SORT_KEYS)
    contents = records["content"].to_pylist()
    first_indices = find_first_occurrences(contents)
    is_first = first_indices == np.arange(len(first_indices))
    group_sizes = np.zeros(len(first_indices), np.int64)
    np.add.at(group_sizes, first_indices, records["group_size"].to_numpy())
    digests = {
        index: hashlib.sha256(contents[index]).hexdigest()
        for index in np.flatnonzero(is_first)
    }

    is_final = subpartition is None
    results = {
        "keep_id": records["doc_id"].take(first_indices),
        "group_size": group_sizes[first_indices],
        "kept": is_first,
        "text_sha256": [digests[index] for index in first_indices],
        "entry": pa.array(
            (
                None if is_final else f"{bucket}/{subpartition}/{index}"
                for index in first_indices
            ),
            pa.string(),
        ),
        "content": pc.if_else(is_first & (not is_final), records["content"], None),
    }
    return pa.table({name: records[name] for name in _RECORD_COLUMNS} | results)
