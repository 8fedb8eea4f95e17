import random
import tracemalloc
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallycast.llm import packing
from tallycast.llm.documents import SLICE_BYTES
from tallycast.llm.tokenizer import Encoder
from tallycast.workspace import create_small_df
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_sorted_pandas


def padded_size(histogram, boundaries) -> int:
    return sum(
        n * min(boundary for boundary in boundaries if boundary >= length)
        for length, n in histogram.items()
    )


@pytest.mark.parametrize("n_buckets", [1, 2, 4, 20])
def test_optimal_boundaries_minimize_padding(n_buckets):
    rng = random.Random(n_buckets)
    for _ in range(20):
        histogram = {
            length: rng.choice((1, 1, 5, 300))
            for length in rng.sample(range(1, 60), 11)
        }
        *shorter_lengths, max_length = sorted(histogram)
        candidates = (
            (*subset, max_length)
            for subset in combinations(
                shorter_lengths, min(n_buckets - 1, len(shorter_lengths))
            )
        )
        boundaries = packing.find_optimal_boundaries(histogram, n_buckets)
        assert len(boundaries) <= n_buckets
        assert padded_size(histogram, boundaries) == min(
            padded_size(histogram, candidate) for candidate in candidates
        )


def test_packs_each_token_once_and_fills_batches_to_token_budget(
    spark, tokenizer, library
):
    rows = make_edge_case_rows() + [
        (n, generate_text(n, n % 90) if n % 3 else generate_text(0, 20))
        for n in range(100, 700)
    ]
    settings = {"max_length": 128, "n_buckets": 5, "batch_tokens": 512}
    packed = packing.pack_documents(documents(spark, rows), tokenizer, **settings)

    lengths = [
        (doc_id, len(reference_token_ids(library, text))) for doc_id, text in rows
    ]
    chunks = [
        (doc_id, start, min(n - start, 128))
        for doc_id, n in lengths
        for start in range(0, max(n, 1), 128)
    ]
    assert collect_row_counts(packed, "doc_id", "start", "n_tokens") == Counter(chunks)

    packed_pdf = to_sorted_pandas(packed, "batch_id", "slot")
    histogram = Counter(max(n, 1) for *_, n in chunks)
    assert (packed_pdf.n_tokens <= packed_pdf.padded_length).all()
    assert packed_pdf.padded_length.sum() == padded_size(
        histogram, packing.find_optimal_boundaries(histogram, 5)
    )
    assert (packed_pdf.slot == packed_pdf.groupby("batch_id").cumcount()).all()
    batches = packed_pdf.groupby(
        ["batch_id", "bucket", "padded_length"], as_index=False
    ).size()
    assert batches.batch_id.tolist() == list(range(len(batches)))
    free_slots = 512 // batches.padded_length - batches["size"]
    assert (free_slots >= 0).all() and (
        free_slots[batches.bucket.duplicated(keep="last")] == 0
    ).all()


def test_handles_invalid_counts_empty_input_and_insufficient_budget(spark, tokenizer):
    lengths = create_small_df(
        spark, [(1, None), (2, -5), (3, 0)], "doc_id int, n_tokens int"
    )
    assert collect_row_counts(
        packing.pack(lengths), "n_tokens", "padded_length", "batch_id"
    ) == {(0, 1, 0): 3}
    assert packing.pack_documents(documents(spark, []), tokenizer).collect() == []
    with pytest.raises(ValueError, match="batch_tokens"):
        packing.pack(lengths, max_length=10, batch_tokens=9)


def test_long_texts_are_tokenized_in_size_limited_batches(spark):
    text_bytes = SLICE_BYTES // 10
    docs = documents(spark, [(n, "x" * text_bytes) for n in range(40)]).coalesce(1)
    batch_size_udf = F.arrow_udf(
        lambda texts: pa.repeat(len(texts), len(texts)), "bigint"
    )
    packed_pdf = to_sorted_pandas(
        packing.pack_documents(
            docs, SimpleNamespace(count=lambda: batch_size_udf("text"))
        )
    )
    assert (
        len(packed_pdf) == 40
        and packed_pdf.n_tokens.max() * text_bytes < 2 * SLICE_BYTES
    )


def test_token_counting_does_not_retain_memory_per_word(library):
    encoder = Encoder(library.to_str())
    encoder.count(pa.array(["a first text"]))
    texts = pa.array([" ".join(f"w{n}" for n in range(30_000))])
    tracemalloc.start()
    try:
        encoder.count(texts)
        retained_bytes = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert retained_bytes < 10 * 30_000


@pytest.mark.parametrize("n_places", [1, 2**20])
def test_token_counts_are_correct_with_cache_collisions_and_shared_prefixes(
    library, monkeypatch, n_places
):
    monkeypatch.setattr("tallycast.llm.tokenizer._COUNTED_PLACES", n_places)
    encoder = Encoder(library.to_str())
    # Synthetic words that differ only in length, in trailing null bytes or after a long common prefix.
    words = ["zq" * 10 + suffix for suffix in ("", "z", "zq", "z!", "z!?" * 100)]
    words += ["a", "a\0", "a\0\0", "終" * 7, "終" * 8]
    for text in [*words, *reversed(words), "", " ", " ".join(words)]:
        assert encoder.count(pa.array([text])).tolist() == [
            len(reference_token_ids(library, text))
        ]
