"""Distributed BPE encoding by tree concatenation, and decoding.

Long texts are recursively halved into short chunks, ignoring word boundaries. The chunks are distributed
across the cluster and encoded independently. Adjacent halves are then merged bottom-up: a window around
the split point is re-encoded, doubling in size until its tokens match those on both sides.

This match guarantees an exact merge. A token sequence is a word's BPE encoding if and only if each
adjacent token pair is the encoding of its own text, and every adjacent pair in the merged sequence is
also adjacent in the left half, the window or the right half.
"""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.arrays import list_array, lengths_to_offsets
from tallycast.llm.documents import document_id, map_texts, sliced, sanitize_text
from tallycast.llm.tokenizer import Encoder, BroadcastTokenizer

LEAF_CHARS = 16_384

# Initial window radius in code points, and the number of tokens that must match on each side.
INITIAL_WINDOW_RADIUS = 64
MIN_MATCHING_TOKENS = 8


def encode(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    leaf_chars: int = LEAF_CHARS,
    with_decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each input row.

    Null or empty text produces no tokens. Document ids may be null or duplicated, duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output. ``with_decoded`` also
    returns the decoded text, avoiding a second round trip to Python. Only texts longer than
    ``leaf_chars`` code points are shuffled.
    """
    if leaf_chars < 1:
        raise ValueError("A leaf must hold at least one code point.")
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )

    def build_batch(doc_ids: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
        decoded = {"decoded": tokenizer.encoder.decode(ids)} if with_decoded else {}
        return pa.record_batch({"doc_id": doc_ids, "ids": ids, **decoded})

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            yield build_batch(
                batch["doc_id"], list_array(*tokenizer.encoder.encode(batch["text"]))
            )

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for doc_key, leaves in groupby(rows, key=lambda row: row[0].as_py()):
            texts, ids = zip(
                *((text.as_py(), ids.values.to_numpy()) for _, text, ids in leaves),
                strict=True,
            )
            merged_ids = concat_encodings(tokenizer.encoder, texts, ids)
            row = build_batch(
                pa.array([doc_key["doc_id"]], pa.int64()),
                list_array(merged_ids, [0, len(merged_ids)]),
            )
            yield from (row for _ in range(doc_key["n_rows"]))

    texts_df = docs.select(document_id(), sanitize_text().alias("text"))
    is_long = F.length("text") > leaf_chars
    leaves_df = _encode_leaves(texts_df.filter(is_long), tokenizer, leaf_chars)
    sorted_df = leaves_df.repartition("document").sortWithinPartitions(
        "document", "leaf_no"
    )
    merged_df = sorted_df.select("document", "text", "ids").mapInArrow(
        merge_leaves, schema
    )
    return (
        texts_df.filter(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .unionByName(merged_df)
    )


def decode(encoded_df: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. All rows and other columns are kept.
    """

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return tokenizer.encoder.decode(ids)

    return encoded_df.withColumn("decoded", decode_ids(F.array_compact("ids")))


def concat_encodings(
    encoder: Encoder, texts: tuple[str, ...], ids: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Merge the token ids of independently encoded texts into the encoding of their concatenation."""
    full_text = "".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts]).tolist()

    def merge_range(start: int, stop: int) -> np.ndarray:
        if stop - start == 1:
            return ids[start]
        mid = (start + stop) // 2
        text = full_text[offsets[start] : offsets[stop]]
        split_pos = offsets[mid] - offsets[start]
        return _merge_encodings(
            encoder.encode_text,
            text,
            split_pos,
            merge_range(start, mid),
            merge_range(mid, stop),
        )

    return merge_range(0, len(texts))


def _encode_leaves(
    texts_df: DataFrame, tokenizer: BroadcastTokenizer, leaf_chars: int
) -> DataFrame:
    """Split each text into chunks and encode them independently. Duplicate rows are counted and encoded once."""
    n_chars = F.length("text")
    chunk_chars = F.ceil(n_chars / F.pow(2, F.ceil(F.log2(n_chars / leaf_chars))))
    chunks = F.regexp_extract_all(
        "text", F.format_string("(?s).{1,%d}+", chunk_chars), 0
    )
    chunked_df = texts_df.select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), chunks.alias("pieces")
    )
    leaves_df = chunked_df.select(
        "doc_id", "digest", F.posexplode_outer("pieces").alias("leaf_no", "text")
    )
    deduped_df = leaves_df.groupBy(leaves_df.columns).agg(F.count("*").alias("n_rows"))
    ids = map_texts(
        "text",
        lambda chunks: list_array(*tokenizer.encoder.encode(chunks)),
        "array<int>",
    )
    doc_key = F.struct("doc_id", "digest", "n_rows")
    return deduped_df.select(
        doc_key.alias("document"), "leaf_no", "text", ids.alias("ids")
    )


def _merge_encodings(
    encode_text: Callable[[str], np.ndarray],
    text: str,
    split_pos: int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the token ids of ``text`` by merging the encodings on either side of ``split_pos``."""
    radius = INITIAL_WINDOW_RADIUS
    while True:
        start, stop = _get_window_bounds(text, split_pos, radius)
        window_ids = encode_text(text[start:stop])
        before = encode_text(text[start:split_pos])
        after = encode_text(text[split_pos:stop])
        prefix_len = _common_prefix_length(window_ids, before)
        suffix_len = _common_prefix_length(window_ids[prefix_len:][::-1], after[::-1])
        left_changed = len(before) - prefix_len
        right_changed = len(after) - suffix_len

        left_matches = (
            start == 0
            or _common_prefix_length(before[::-1], left[::-1])
            >= left_changed + MIN_MATCHING_TOKENS
        )
        right_matches = (
            stop == len(text)
            or _common_prefix_length(after, right)
            >= right_changed + MIN_MATCHING_TOKENS
        )
        if left_matches and right_matches:
            boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
            return np.concatenate(
                (left[: len(left) - left_changed], boundary_ids, right[right_changed:])
            )
        radius *= 2


def _get_window_bounds(text: str, split_pos: int, radius: int) -> tuple[int, int]:
    """Return window bounds extended past combining marks, which normalization may reorder over any distance."""
    start = max(split_pos - radius, 0)
    stop = min(split_pos + radius, len(text))
    while start > 0 and unicodedata.category(text[start]).startswith("M"):
        start -= 1
    while stop < len(text) and unicodedata.category(text[stop]).startswith("M"):
        stop += 1
    return start, stop


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    """Return the length of the common prefix of two arrays."""
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length
