"""Length-bucketed sequence batching, with bucket boundaries that minimise padding.

Every sequence is padded to its bucket's upper boundary. Dynamic programming over the length histogram
finds the optimal boundaries, and each bucket is then split into batches that fill a token budget.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.arrays import lengths_to_offsets
from tallycast.llm.documents import (
    SMALL_BATCH_CONF,
    document_id,
    scratch_scope_with_shuffle_cleanup,
)
from tallycast.llm.tokenizer import BroadcastTokenizer
from tallycast.operators.ordering import with_row_index
from tallycast.workspace import materialize

MAX_LENGTH = 8_192
N_BUCKETS = 32
BATCH_TOKENS = 65_536


def pack_documents(
    docs: DataFrame, tokenizer: BroadcastTokenizer, **pack_options
) -> DataFrame:
    """Count the tokens in each full text and assign batches with ``pack``. Null text is treated as empty."""
    with scratch_scope_with_shuffle_cleanup(
        docs.sparkSession, SMALL_BATCH_CONF
    ) as save_result:
        lengths = save_result(
            docs.select(document_id(), tokenizer.count().alias("n_tokens"))
        )
    return pack(lengths, **pack_options)


def pack(
    lengths: DataFrame,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Split documents, given as ``doc_id`` and ``n_tokens``, into sequences and assign each to a batch slot.

    A document longer than ``max_length`` tokens is split rather than truncated. The result has one row
    per sequence: ``doc_id``, ``start`` (its token offset in the document), ``n_tokens``,
    ``bucket``, ``padded_length``, ``batch_id`` (consecutive from 0) and ``slot``. A batch holds
    ``batch_tokens // padded_length`` sequences in an order shuffled by ``seed``, and only the last batch
    of a bucket may hold fewer.

    A null, zero or negative count produces one empty sequence in the first bucket. IDs may be null, and
    duplicate rows each get a slot. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 1 <= max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "Packing needs at least one bucket and 1 <= max_length <= batch_tokens."
        )
    sequences = materialize(_split_into_sequences(lengths, max_length))
    length = F.greatest("n_tokens", F.lit(1))
    # Safe to collect: the histogram has at most max_length rows.
    histogram = dict(sequences.groupBy(length).count().collect())

    boundaries = np.array(find_optimal_boundaries(histogram, n_buckets) or [max_length])
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        np.fromiter(histogram.values(), np.int64),
    )
    batch_sizes = batch_tokens // boundaries

    bucket = F.size(
        F.filter(F.lit(boundaries.tolist()), lambda boundary: boundary < length)
    )
    bucketed = sequences.withColumns(
        {"bucket": bucket, "draw": F.xxhash64(F.lit(seed), *sequences.columns)}
    )
    indexed = with_row_index(
        bucketed, ["bucket", "draw", *sequences.columns], "position"
    )
    index_in_bucket = F.col("position") - _lookup_by_bucket(
        lengths_to_offsets(bucket_sizes)
    )
    first_batch_id = _lookup_by_bucket(
        lengths_to_offsets(-(-bucket_sizes // batch_sizes))
    )
    return indexed.select(
        *sequences.columns,
        "bucket",
        _lookup_by_bucket(boundaries).alias("padded_length"),
        (
            first_batch_id
            + F.call_function("div", index_in_bucket, _lookup_by_bucket(batch_sizes))
        ).alias("batch_id"),
        (index_in_bucket % _lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending bucket boundaries that minimise total padding.

    Ties are broken by making each bucket as wide as possible, starting from the longest sequences.
    """
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    cumulative_counts = lengths_to_offsets(
        [histogram[length] for length in lengths]
    ).astype(float)

    # min_cost[k, j] is the minimum total padded size of the j shortest lengths in k buckets.
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.inf)
    min_cost[0, 0] = 0
    backpointers = np.zeros(min_cost.shape, np.int64)
    for stop, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :stop] + length * (
            cumulative_counts[stop] - cumulative_counts[:stop]
        )
        backpointers[1:, stop] = costs.argmin(axis=1)
        min_cost[1:, stop] = costs[np.arange(n_buckets), backpointers[1:, stop]]

    boundaries, stop = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(lengths[stop - 1])
        stop = backpointers[bucket, stop]
    return boundaries[::-1]


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    total = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(total - 1, F.lit(0)), F.lit(max_length))
    sequences = lengths.select(
        document_id(), total.alias("total"), F.explode_outer(starts).alias("start")
    )
    n_tokens = F.least(F.col("total") - F.col("start"), F.lit(max_length))
    return sequences.select("doc_id", "start", n_tokens.alias("n_tokens"))


def _lookup_by_bucket(values: np.ndarray) -> Column:
    return F.get(F.lit(values.tolist()), "bucket").cast("bigint")
