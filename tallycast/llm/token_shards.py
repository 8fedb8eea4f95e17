"""Read and write token ids as grammar-compressed shards, sorted by ascending document id.

Shards are stored as Parquet with one row per shard, so Spark's commit protocol handles failed and
retried tasks on any file system. Each row holds the shard's document metadata and a ``grammar`` column
from ``Grammar.to_bytes``. Shards are independent, and a document can be decoded without the rest of its shard.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallycast.llm.arrays import chunk_by_size, list_array, lengths_to_offsets
from tallycast.llm.documents import (
    LARGE_ROW_WRITE_OPTIONS,
    document_id,
    sliced,
    sanitize_text,
)
from tallycast.llm.grammar import Grammar
from tallycast.llm.tokenizer import BroadcastTokenizer

SHARD_TOKENS = 2**20

# ``part`` is the partition id, in document id order; ``offset`` is the shard's token offset in that partition.
SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "grammar": pa.binary(),
    }
)


def write_token_shards(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the token ids to the new directory ``path``.

    Null or empty text produces only ``end_id``. Null document ids sort first, and rows with duplicate ids
    are all written, ordered by text. Documents are never split, so a shard exceeds ``shard_tokens`` tokens
    only if a single document does. Other columns are ignored. Empty input produces a directory with no shards.
    """

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in sliced(batches):
            ids, offsets = tokenizer.encoder.encode(batch["text"])
            yield from zip(
                batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]), strict=True
            )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        end_token = np.array([end_id], np.int32)
        for documents in chunk_by_size(
            encode_documents(batches),
            lambda document: len(document[1]) + 1,
            shard_tokens,
        ):
            ids = np.concatenate(
                [segment for _, tokens in documents for segment in (tokens, end_token)]
            )
            doc_ids = [doc_id for doc_id, _ in documents]
            shard = {
                "part": TaskContext.get().partitionId(),
                "offset": offset,
                "n_tokens": len(ids),
                "first_doc_id": next(
                    (doc_id for doc_id in doc_ids if doc_id is not None), None
                ),
                "last_doc_id": doc_ids[-1],
                "doc_ids": doc_ids,
                "doc_tokens": [len(tokens) + 1 for _, tokens in documents],
                "grammar": Grammar.of(ids).to_bytes(),
            }
            yield pa.RecordBatch.from_pylist([shard], SHARD_SCHEMA)
            offset += len(ids)

    texts = (
        docs.select(document_id(), "text")
        .repartitionByRange("doc_id")
        .withColumn("text", sanitize_text())
    )
    shards = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        build_shards, from_arrow_schema(SHARD_SCHEMA)
    )
    shards.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(path, compression="none")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``."""
    return _decode_shards(
        spark,
        path,
        "ids",
        "array<int>",
        lambda ids, offsets: list_array(ids.view(np.int32), offsets),
    )


def checksum_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Decode all shards and return the CRC-32 of each document's token ids as little-endian 32-bit integers."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(map(zlib.crc32, np.split(ids, offsets[1:-1])), pa.int64())

    return _decode_shards(spark, path, "ids_crc32", "bigint", compute_checksums)


def read_documents(
    spark: SparkSession, path: str, first_id: int, last_id: int
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for an inclusive range of document ids.

    Only shards that overlap the range are read, and only matching documents are decoded.
    """

    def extract_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, grammar, offsets in _deserialize_shards(batches):
            for i, doc_id in enumerate(shard["doc_ids"]):
                if doc_id is not None and first_id <= doc_id <= last_id:
                    ids = grammar.extract(offsets[i], offsets[i + 1]).view(np.int32)
                    yield pa.record_batch(
                        {"doc_id": [doc_id], "ids": list_array(ids, [0, len(ids)])}
                    )

    overlaps_range = (F.col("first_doc_id") <= last_id) & (
        F.col("last_doc_id") >= first_id
    )
    return (
        _read_shards(spark, path)
        .where(overlaps_range)
        .mapInArrow(extract_documents, "doc_id bigint, ids array<int>")
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(SHARD_SCHEMA)).parquet(path)


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar, np.ndarray]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            yield shard, Grammar.from_bytes(shard["grammar"]), lengths_to_offsets(
                shard["doc_tokens"]
            )


def _decode_shards(
    spark: SparkSession,
    path: str,
    output_col: str,
    output_type: str,
    build_output: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    """Return one row per document. ``build_output`` computes ``output_col`` from a shard's token ids and offsets."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar, offsets in _deserialize_shards(batches):
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["part_start"] + shard["offset"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    output_col: build_output(grammar.expand(), offsets),
                }
            )

    shards = _read_shards(spark, path)
    # One row per write task, so this is small enough for an unpartitioned window and a broadcast join.
    partition_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    shards_with_offsets = shards.join(
        F.broadcast(
            partition_sizes.select("part", partition_start.alias("part_start"))
        ),
        "part",
    )
    return shards_with_offsets.mapInArrow(
        decode_batches,
        f"doc_id bigint, start bigint, n_tokens bigint, {output_col} {output_type}",
    )
