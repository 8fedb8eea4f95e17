"""A distributed, interpolated modified Kneser-Ney trigram model (Chen and Goodman 1998).

With c the adjusted count of word w after context h, and h' the context without its first word,

    P(w | h) = (c(hw) - D(c(hw)) + (D1 N1(h) + D2 N2(h) + D3 N3+(h)) P(w | h')) / sum of c(h.)

Trigrams use raw counts; lower orders use continuation counts (the number of distinct preceding words).
Unigrams are interpolated with a uniform distribution over the vocabulary, the repeated-word token
(``STUTTER``) and the out-of-vocabulary (OOV) token. An OOV word gets probability only from this uniform term.

Rare words are not pruned. Each n-gram is keyed by a 64-bit hash of its model ID and words.

The counts grow with the reference corpus, so they are sharded and never broadcast. For scoring, documents
are grouped into blocks. Each block requests its distinct n-grams from each shard, so even the most frequent
n-gram is requested once per block, which avoids hot keys. The responses are joined back to the block.

Hashes compress poorly, so counting and scoring run in passes, each of which deletes its temporary files
before the next starts. A counting pass is assigned a subset of the bigrams and processes every trigram that
starts or ends with one. Later passes are smaller, so they need less scratch space as the stored counts grow.

Each language has two models, one per fold of its reference corpus. A text is assigned to a training fold
by its hash and scored by the other fold's model, so no text is scored by a model trained on it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm import arrays
from tallycast.llm.documents import (
    PACKED_ROW_WRITE_OPTIONS,
    SMALL_BATCH_CONF,
    document_id,
    sliced,
    text_hash,
    sanitize_text,
    scratch_scope_with_shuffle_cleanup,
)
from tallycast.llm.vocabulary import START, STUTTER, tokenize_texts
from tallycast.workspace import (
    bucketed_table,
    materialize,
    release_memory,
    freeze_worker_gc,
)

ORDER = 3
MAX_LANGUAGES = 2**14 - 1
UNKNOWN_LANGUAGE = "und"

# D(0) to D(3+) for an order whose counts of counts give no usable estimate.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Statistics stored per key: its count as an n-gram, then its total count and N1, N2 and N3+ as a context.
_STATISTICS = ("count", "total", "n1", "n2", "n3")
_STATISTIC_OVERFLOW = 255

# Packed n-grams of one order. Partial aggregates hold model IDs and words, and are partitioned by ``part``.
# Finalized rows hold hash keys and use ``part`` as the shard ID. Their ``tallies`` histogram maps a model ID and
# a count capped at ``_COUNT_HISTOGRAM_SIZE``, encoded as one integer, to the number of matching n-grams.
_NGRAM_SCHEMA = "order bigint, part bigint, keys binary, statistics binary, tallies map<bigint, bigint>"
_COUNT_HISTOGRAM_SIZE = 5

# An odd multiplier that spreads the model ID over all bits of a key.
_MODEL_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)

# Each text in a block is left-padded with this many START tokens, so every n-gram is a contiguous slice.
_N_START_TOKENS = ORDER - 1

# Bigrams are hashed into this many slots, and each counting pass is assigned a contiguous range of them.
_N_HASH_SLOTS = 2**16

# A pass's stored counts retain about an eighth of the space it used, so the next pass is that much smaller.
_PASS_SIZE_DECAY = 7 / 8

_BYTES_PER_TOKEN = 6
_BLOCKS_PER_PASS = 2
_SLICE_TOKENS = 2**14
_PREFILTER_MASK = 2**20 - 1
_SHARDS_PER_BUCKET = 16
_BLOCK_SCHEMA = (
    "documents array<struct<doc_id: bigint, text_hash: bigint, lang: string, model: int, n_words: bigint>>, "
    "words binary, codes binary, n_tokens bigint"
)
_SCORE_SCHEMA = (
    "doc_id bigint, text_hash bigint, lang string, n_words bigint, perplexity double"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Per-task data sizes and the maximum number of passes (``waves``). These do not affect results."""

    block_tokens: int = 1_500_000
    shard_ngrams: int = 250_000
    lookup_tokens: int = 2**23
    waves: int = 12


@dataclass(frozen=True)
class KneserNey:
    """A trained model. ``counts`` holds packed keys and statistics by shard.

    ``discounts[model, order - 1]`` is D, and ``vocabulary_sizes[model]`` is a model's number of distinct words.
    """

    languages: list[str]
    vocabulary_sizes: np.ndarray
    discounts: np.ndarray
    counts: DataFrame
    n_shards: int


def language() -> Column:
    return F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")


def train(
    reference_docs: DataFrame, sharding: ShardingConfig = ShardingConfig()
) -> KneserNey:
    """Train on the n-grams of every full ``text``, per ``lang``. Null is treated as a separate language.

    Duplicate rows are each counted, and null or empty texts are ignored. N-grams ending in ``STUTTER``
    are skipped, so a text that repeats one word never scores as fluent.
    """
    languages = sorted(
        row.lang
        for row in reference_docs.select(language()).distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The trusted text has over {MAX_LANGUAGES} languages.")

    spark = reference_docs.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n_tokens = _estimate_token_count(reference_docs)
    pass_slots = _hash_slots_by_pass(_get_pass_count(n_tokens, sharding))
    n_shards = max(math.ceil(n_tokens / sharding.shard_ngrams), cores)
    n_tasks = [
        max(
            math.ceil(
                2 * n_tokens * len(slots) / (_N_HASH_SLOTS * sharding.block_tokens)
            ),
            cores,
        )
        for slots in pass_slots
    ]
    n_buckets = cores * math.ceil(n_shards / (_SHARDS_PER_BUCKET * cores))
    histogram = np.zeros(
        (2 * len(languages) + 2, ORDER + 1, _COUNT_HISTOGRAM_SIZE + 1), np.int64
    )

    def merge_sums(sums: DataFrame, pass_index: int, to_batches: Callable) -> DataFrame:
        def merge_group(partial_sums: pa.Table) -> pa.Table:
            freeze_worker_gc()
            return pa.Table.from_batches(
                to_batches(*_aggregate_ngrams(*_unpack_sums(partial_sums)))
            )

        return (
            sums.repartition(n_tasks[pass_index], "part")
            .groupBy("part")
            .applyInArrow(merge_group, _NGRAM_SCHEMA)
        )

    # Use several partition keys per task to reduce skew from hash partitioning.
    pack_sums = partial(_pack_sums, n_parts=4 * max(n_tasks))

    def finalize_order(
        sums: DataFrame,
        pass_index: int = -1,
        owns: Callable = lambda words: True,
        save: Callable = materialize,
    ) -> DataFrame:
        return save(
            merge_sums(
                sums, pass_index, partial(_finalize_ngrams, owns, n_shards, pack_sums)
            ),
            **PACKED_ROW_WRITE_OPTIONS,
        )

    with bucketed_table(
        spark, "shard", n_buckets, **PACKED_ROW_WRITE_OPTIONS
    ) as append, scratch_scope_with_shuffle_cleanup(spark, SMALL_BATCH_CONF):
        blocks = _materialize_blocks(reference_docs, languages, True, sharding)

        def append_counts(*ngram_dfs: DataFrame) -> DataFrame:
            entries = reduce(DataFrame.union, ngram_dfs).where(F.isnotnull("tallies"))
            return append(entries.withColumnRenamed("part", "shard"))

        def run_counting_passes(pass_index: int) -> DataFrame:
            """Store trigram and bigram counts for passes 0 to ``pass_index``, and return the partial unigram sums."""
            in_pass = partial(_is_in_pass, pass_slots[pass_index])

            def count_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                return (
                    pack_sums(*_count_trigrams(block, in_pass))
                    for block in _iter_rows(batches)
                )

            with scratch_scope_with_shuffle_cleanup(spark) as save_result:
                previous_sums = (
                    [run_counting_passes(pass_index - 1)] if pass_index else []
                )
                with scratch_scope_with_shuffle_cleanup(spark) as save_bigrams:
                    trigrams = finalize_order(
                        blocks.mapInArrow(count_partition, _NGRAM_SCHEMA),
                        pass_index,
                        in_pass,
                    )
                    bigrams = finalize_order(
                        trigrams.where(F.isnull("tallies")),
                        pass_index,
                        save=save_bigrams,
                    )
                    append_counts(trigrams, bigrams)
                sums = reduce(
                    DataFrame.union, previous_sums, bigrams.where(F.isnull("tallies"))
                )
                return save_result(
                    merge_sums(sums, pass_index, lambda *merged: [pack_sums(*merged)]),
                    **PACKED_ROW_WRITE_OPTIONS,
                )

        unigrams = finalize_order(run_counting_passes(len(pass_slots) - 1))
        counts = append_counts(
            unigrams, finalize_order(unigrams.where(F.isnull("tallies")))
        )

    histogram_df = (
        counts.select("order", F.explode("tallies"))
        .groupBy("order", "key")
        .sum("value")
    )
    for order, key, n_ngrams in histogram_df.collect():
        model_id, count = divmod(key, _COUNT_HISTOGRAM_SIZE + 1)
        histogram[model_id, order, count] = n_ngrams
    discounts = np.array(
        [
            [estimate_discounts(*bins) for bins in orders]
            for orders in histogram[:, 1:, 1:5].tolist()
        ]
    )
    return KneserNey(
        languages,
        histogram[:, 1, 1:].sum(axis=1),
        discounts,
        counts.drop("order", "tallies"),
        n_shards,
    )


def compute_perplexities(
    docs: DataFrame, model: KneserNey, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang``, ``n_words`` and per-word ``perplexity`` for every row.

    The perplexity is null if the text has no words or the model that scores it has no training data.
    """
    discounts = model.discounts
    n_shards = model.n_shards
    # Add two outcomes for the repeated-word and OOV tokens.
    n_outcomes = model.vocabulary_sizes + 2

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_lookup_requests(block, n_shards) for block in _iter_rows(batches)
        )

    def score(block: pa.Table, responses: pa.Table) -> pa.Table:
        freeze_worker_gc()
        scores = _score_block(block, responses, discounts, n_outcomes)
        release_memory()
        return scores

    def run_scoring_pass(pass_docs: DataFrame) -> DataFrame:
        with scratch_scope_with_shuffle_cleanup(
            docs.sparkSession, SMALL_BATCH_CONF
        ) as save_result:
            blocks = _materialize_blocks(pass_docs, model.languages, False, sharding)
            requests = blocks.mapInArrow(
                build_requests, "block bigint, shard bigint, keys binary"
            )
            counts, group_keys = model.counts, ["shard"]

            # Salt the requests and replicate each shard per salt (``lane``) to bound the requests per task.
            # Without salting, the shards stay in their buckets and only the requests are shuffled.
            n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 1
            if (
                n_salts := math.ceil(n_tokens / (n_shards * sharding.lookup_tokens))
            ) > 1:
                counts = counts.withColumn(
                    "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
                )
                requests = requests.withColumn(
                    "lane", F.pmod(F.hash("block"), F.lit(n_salts))
                )
                group_keys.append("lane")
            cogrouped = requests.groupBy(*group_keys).cogroup(
                counts.groupBy(*group_keys)
            )
            responses = cogrouped.applyInArrow(
                _lookup_statistics, "block bigint, shard bigint, statistics binary"
            )
            return save_result(
                blocks.groupBy("block")
                .cogroup(responses.groupBy("block"))
                .applyInArrow(score, _SCORE_SCHEMA)
            )

    n_passes = _get_pass_count(_estimate_token_count(docs), sharding)
    if n_passes == 1:
        return run_scoring_pass(docs)
    # Each pass selects a fraction of every partition, so coalesce to give each task enough rows to fill its blocks.
    n_tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        docs.rdd.getNumPartitions() // n_passes,
    )
    assigned_pass = F.pmod(
        F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_passes)
    )
    return reduce(
        DataFrame.union,
        (
            run_scoring_pass(docs.where(assigned_pass == i).coalesce(n_tasks))
            for i in range(n_passes)
        ),
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate D(0) to D(3+) from the numbers of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    estimates = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return (0.0, *estimates) if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _with_model_id(
    docs: DataFrame, languages: list[str], for_training: bool
) -> DataFrame:
    """Assign model IDs by language and fold. Language IDs start at 1; unseen languages get 0, whose models are empty."""
    texts = docs.select(
        document_id(), text_hash(), language(), sanitize_text().alias("text")
    )
    language_id = F.array_position(
        F.lit(languages).cast("array<string>"), F.col("lang")
    ).cast("int")
    fold = (
        F.col("text_hash")
        .bitwiseAND(1)
        .bitwiseXOR(0 if for_training else 1)
        .cast("int")
    )
    return texts.withColumn("model", 2 * language_id + fold)


def _estimate_token_count(docs: DataFrame) -> int:
    return (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_TOKEN + 1


def _get_pass_count(n_tokens: int, sharding: ShardingConfig) -> int:
    return min(
        sharding.waves, math.ceil(n_tokens / (_BLOCKS_PER_PASS * sharding.block_tokens))
    )


def _materialize_blocks(
    docs: DataFrame, languages: list[str], for_training: bool, sharding: ShardingConfig
) -> DataFrame:
    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        for documents, tokens in _iter_blocks(batches, sharding.block_tokens):
            doc_list, encoded = (
                arrays.list_array(documents, [0, len(documents)]),
                pa.array(tokens).dictionary_encode(),
            )
            words, codes = (
                arrays.pack(part.to_numpy())
                for part in (encoded.dictionary, encoded.indices)
            )
            yield pa.record_batch(
                {
                    "documents": doc_list,
                    "words": [words],
                    "codes": [codes],
                    "n_tokens": [len(tokens)],
                }
            )
        release_memory()

    blocks = _with_model_id(docs, languages, for_training).mapInArrow(
        encode_blocks, _BLOCK_SCHEMA
    )
    return materialize(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        **PACKED_ROW_WRITE_OPTIONS,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _read_block(block: pa.Table | pa.RecordBatch) -> tuple[pa.StructArray, np.ndarray]:
    words = block["words"][0].as_py()
    codes = block["codes"][0].as_py()
    return block["documents"][0].values, arrays.unpack(words, np.int64).take(
        arrays.unpack(codes, np.int32)
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[tuple[pa.StructArray, np.ndarray]]:
    def tokenize_batches() -> Iterator[tuple[pa.StructArray, np.ndarray]]:
        for batch in sliced(batches):
            tokens, lengths = tokenize_texts(batch["text"])
            tokens = np.insert(
                tokens,
                np.repeat(arrays.lengths_to_offsets(lengths)[:-1], _N_START_TOKENS),
                START,
            )
            metadata = batch.select(["doc_id", "text_hash", "lang", "model"])
            yield metadata.append_column(
                "n_words", pa.array(lengths, pa.int64())
            ).to_struct_array(), tokens

    for parts in arrays.chunk_by_size(
        tokenize_batches(), lambda part: sum(map(len, part)), block_tokens
    ):
        documents, tokens = zip(*parts, strict=True)
        yield pa.concat_arrays(documents), np.concatenate(tokens)


def _get_token_model_ids(documents: pa.StructArray) -> np.ndarray:
    """Return the model ID of each token in a block."""
    lengths = documents.field("n_words").to_numpy() + _N_START_TOKENS
    return np.repeat(documents.field("model").to_numpy().astype(np.uint16), lengths)


def _hash_ngrams(model_ids: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    return reduce(_extend_hash, words, model_ids * _MODEL_HASH_MULTIPLIER)


def _extend_hash(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend a cyclic hash: rotate left by one bit and XOR with the next word's hash."""
    extended = keys << 1
    extended |= keys < 0
    extended ^= words
    return extended


def _hash_slots_by_pass(n_passes: int) -> list[range]:
    ends = np.cumsum(_PASS_SIZE_DECAY ** np.arange(n_passes))
    bounds = np.rint(ends / ends[-1] * _N_HASH_SLOTS).astype(int).tolist()
    return [
        range(start, stop) for start, stop in pairwise([0, *bounds]) if start < stop
    ]


def _is_in_pass(lots: range, bigram: list[np.ndarray]) -> np.ndarray:
    first, second = (word.astype(np.uint16) for word in bigram)
    slot = 2 * first + second
    return (slot >= lots[0]) & (slot <= lots[-1])


def _count_trigrams(
    block: pa.RecordBatch, owns: Callable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    documents, tokens = _read_block(block)
    in_pass = owns([tokens[:-1], tokens[1:]])
    last_words = tokens[_N_START_TOKENS:]
    indices = np.flatnonzero(
        (in_pass[:-1] | in_pass[1:]) & (last_words != STUTTER) & (last_words != START)
    )
    rows = _get_token_model_ids(documents), *(
        tokens[offset:] for offset in range(ORDER)
    )
    return _aggregate_ngrams(
        np.array([row.take(indices) for row in rows]),
        np.ones((1, len(indices)), np.int64),
    )


def _aggregate_ngrams(
    ngrams: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by hash key and return the sorted distinct keys, their n-grams and their summed statistics.

    Each column of ``ngrams`` is a model ID followed by words. The rows of ``sums`` are a prefix of ``_STATISTICS``.
    """
    keys, sort_order = arrays.sort_hashes(_hash_ngrams(ngrams[0], ngrams[1:]))
    starts = np.flatnonzero(arrays.is_run_start(keys))
    prefix_sums = np.zeros((len(sums), len(keys) + 1), np.int64)
    np.cumsum(sums.take(sort_order, axis=1), axis=1, out=prefix_sums[:, 1:])
    first_indices = sort_order.take(starts)
    totals = np.diff(prefix_sums.take(np.append(starts, len(keys)), axis=1))
    return keys.take(starts), ngrams.take(first_indices, axis=1), totals


def _finalize_ngrams(
    owns: Callable,
    n_shards: int,
    pack_sums: Callable,
    keys: np.ndarray,
    ngrams: np.ndarray,
    sums: np.ndarray,
) -> list[pa.RecordBatch]:
    """Pack fully aggregated n-grams by shard, and emit partial sums for their prefixes (contexts) and suffixes."""
    order, counts, all_true = len(ngrams) - 1, sums[0], np.ones(len(keys), bool)
    prefix_in_pass = all_true & owns(ngrams[1:-1])
    suffix_in_pass = all_true & owns(ngrams[2:])
    indices = np.flatnonzero(prefix_in_pass)
    histogram_keys = (
        ngrams[0] * (_COUNT_HISTOGRAM_SIZE + 1)
        + np.minimum(counts, _COUNT_HISTOGRAM_SIZE)
    ).take(indices)
    keys = keys.take(indices)
    sums = sums.take(indices, axis=1)
    records = []
    histogram = [
        (key, n) for key, n in enumerate(np.bincount(histogram_keys).tolist()) if n
    ]
    for shard, span in _get_shard_slices(keys, n_shards).items():
        records.append(
            (
                shard,
                _pack_keys(keys[span]),
                _pack_statistics(sums[:, span]),
                [] if records else histogram,
            )
        )
    if order == 0:
        return [_build_ngram_batch(order, records)]

    prefix_indices, suffix_indices = (
        np.flatnonzero(mask & (counts > 0)) for mask in (prefix_in_pass, suffix_in_pass)
    )
    lower_ngrams = np.hstack(
        [
            ngrams[:-1].take(prefix_indices, axis=1),
            np.delete(ngrams.take(suffix_indices, axis=1), 1, axis=0),
        ]
    )
    counts, lower_sums = counts.take(prefix_indices), np.zeros(
        (len(_STATISTICS), lower_ngrams.shape[1]), np.int64
    )
    lower_sums[1:, : len(prefix_indices)] = (
        counts,
        counts == 1,
        counts == 2,
        counts >= 3,
    )
    lower_sums[0, len(prefix_indices) :] = 1
    return [
        _build_ngram_batch(order, records),
        pack_sums(*_aggregate_ngrams(lower_ngrams, lower_sums)),
    ]


def _build_ngram_batch(order: int, records: list[tuple]) -> pa.RecordBatch:
    int_fields = dict.fromkeys(("order", "part"), pa.int64())
    payload_fields = {
        "keys": pa.binary(),
        "statistics": pa.binary(),
        "tallies": pa.map_(pa.int64(), pa.int64()),
    }
    rows = pa.array(
        [(order, *record) for record in records], pa.struct(int_fields | payload_fields)
    )
    return pa.RecordBatch.from_struct_array(rows)


def _pack_sums(
    keys: np.ndarray, ngrams: np.ndarray, sums: np.ndarray, n_parts: int
) -> pa.RecordBatch:
    """Pack partial sums by partition. Common words recur in each, so whole hashes compress better than byte planes."""
    records = [
        (
            part,
            zstandard.compress(ngrams[:, span].tobytes(), 1),
            _pack_statistics(sums[:, span]),
            None,
        )
        for part, span in _get_shard_slices(keys, n_parts).items()
    ]
    return _build_ngram_batch(len(ngrams) - 1, records)


def _unpack_sums(partial_sums: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    n_rows = partial_sums["order"][0].as_py() + 1
    buffers = map(zstandard.decompress, partial_sums["keys"].to_pylist())
    ngrams = [np.frombuffer(buffer, np.int64).reshape(n_rows, -1) for buffer in buffers]
    return np.hstack(ngrams), np.hstack(
        [_unpack_statistics(packed) for packed in partial_sums["statistics"]]
    )


def _pack_keys(keys: np.ndarray) -> bytes:
    return arrays.pack(np.diff(keys, prepend=0))


def _unpack_keys(packed: pa.Scalar) -> np.ndarray:
    return np.cumsum(arrays.unpack(packed.as_py(), np.int64))


def _pack_statistics(statistics: np.ndarray) -> bytes:
    """Serialize and compress the shape, one byte per value, and then the few overflow values at full width."""
    clipped = np.minimum(statistics, _STATISTIC_OVERFLOW).astype(np.uint8)
    overflow = statistics[statistics >= _STATISTIC_OVERFLOW]
    return zstandard.compress(
        np.array(clipped.shape, np.int64).tobytes()
        + clipped.tobytes()
        + overflow.tobytes(),
        1,
    )


def _unpack_statistics(packed: pa.Scalar) -> np.ndarray:
    buffer = zstandard.decompress(packed.as_py())
    shape = np.frombuffer(buffer, np.int64, 2)
    clipped = np.frombuffer(buffer, np.uint8, shape[0] * shape[1], shape.nbytes)
    statistics = clipped.astype(np.int64)
    statistics[clipped == _STATISTIC_OVERFLOW] = np.frombuffer(
        buffer[shape.nbytes + len(clipped) :], np.int64
    )
    return statistics.reshape(shape)


def _keys_by_order(
    documents: pa.StructArray, tokens: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams ending at each token, starting at n = 0, one order at a time to save memory.

    The context of an n-gram is the (n-1)-gram ending at the previous token.
    """
    yield (keys := _hash_ngrams(_get_token_model_ids(documents), []))
    yield (keys := _extend_hash(keys, tokens))
    for _ in range(1, ORDER):
        yield (keys := _extend_hash(np.roll(keys, 1), tokens))


def _get_shard_slices(keys: np.ndarray, n_shards: int) -> dict[int, slice]:
    """Map each shard ID to its slice of ``keys``, which must be sorted."""
    shards = ((keys >> 32) + 2**31) * n_shards >> 32
    bounds = pairwise([*np.flatnonzero(arrays.is_run_start(shards)), len(keys)])
    return {int(shards[start]): slice(start, stop) for start, stop in bounds}


def _build_lookup_requests(block: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
    keys = np.concatenate(
        [
            arrays.distinct(order_keys)
            for order_keys in _keys_by_order(*_read_block(block))
        ]
    )
    keys.sort()
    shard_slices = _get_shard_slices(keys, n_shards)
    return pa.record_batch(
        {
            "block": pa.repeat(block["block"][0], len(shard_slices)),
            "shard": pa.array(list(shard_slices), pa.int64()),
            "keys": pa.array(
                (_pack_keys(keys[span]) for span in shard_slices.values()), pa.binary()
            ),
        }
    )


def _lookup_statistics(requests: pa.Table, shard: pa.Table) -> pa.Table:
    """Return the statistics of the requested keys, with zeros for unseen keys."""
    # A pass requests few of a shard's keys, so prefilter on the low bits to drop most others before sorting.
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    chunks = []
    for requested_keys in map(_unpack_keys, requests["keys"]):
        prefilter[requested_keys & _PREFILTER_MASK] = True
    for keys, packed in zip(
        map(_unpack_keys, shard["keys"]), shard["statistics"], strict=True
    ):
        candidates = np.flatnonzero(prefilter.take(keys & _PREFILTER_MASK))
        chunks.append(
            (keys.take(candidates), _unpack_statistics(packed).take(candidates, axis=1))
        )
    keys = np.concatenate(
        [np.empty(0, np.int64), *(chunk_keys for chunk_keys, _ in chunks)]
    )
    # The last column stays zero and is the default for unseen keys.
    statistics = np.zeros((len(_STATISTICS), len(keys) + 1), np.int64)
    bounds = pairwise(
        arrays.lengths_to_offsets([len(chunk_keys) for chunk_keys, _ in chunks])
    )
    for (start, stop), (_, chunk_stats) in zip(bounds, chunks, strict=True):
        statistics[: len(chunk_stats), start:stop] = chunk_stats
    (keys, sort_order), responses = arrays.sort_hashes(keys), []
    for requested_keys in map(_unpack_keys, requests["keys"]):
        columns = np.full(len(requested_keys), len(keys))
        found, indices = arrays.lookup_sorted(keys, requested_keys)
        columns[found] = sort_order.take(indices)
        responses.append(_pack_statistics(statistics.take(columns, axis=1)))
    return requests.select(["block", "shard"]).append_column(
        "statistics", pa.array(responses, pa.binary())
    )


def _get_request_indices(block: pa.Table) -> list[np.ndarray]:
    """Return, for each n-gram order, the index of each token's key in the block's sorted request keys."""
    keys, codes = zip(
        *map(arrays.factorize_hashes, _keys_by_order(*_read_block(block))), strict=True
    )
    offsets, keys = arrays.lengths_to_offsets(
        [len(order_keys) for order_keys in keys]
    ), np.concatenate(keys)
    # Each order's keys are sorted already, so a stable sort only merges them.
    sort_order = np.argsort(keys, kind="stable")
    del keys
    ranks = np.empty(len(sort_order), np.min_scalar_type(len(sort_order)))
    ranks[sort_order] = np.arange(len(sort_order), dtype=ranks.dtype)
    del sort_order
    return [
        ranks[offset:].take(order_codes) for offset, order_codes in zip(offsets, codes)
    ]


def _score_block(
    block: pa.Table, responses: pa.Table, discounts: np.ndarray, n_outcomes: np.ndarray
) -> pa.Table:
    documents = block["documents"][0].values
    request_indices = _get_request_indices(block)
    token_model_ids = _get_token_model_ids(documents)
    lengths = documents.field("n_words").to_numpy()
    # Sorting the responses by shard aligns them with the sorted request keys.
    statistics, n_filled = (
        np.zeros(
            (
                1 + max(int(indices.max()) for indices in request_indices),
                len(_STATISTICS),
            ),
            np.uint32,
        ),
        0,
    )
    for shard_stats in map(
        _unpack_statistics, responses.sort_by("shard")["statistics"]
    ):
        statistics = statistics.astype(
            np.promote_types(statistics.dtype, np.min_scalar_type(shard_stats.max())),
            copy=False,
        )
        statistics[n_filled : n_filled + shard_stats.shape[1]] = shard_stats.T
        n_filled += shard_stats.shape[1]

    def compute_probabilities(span: slice) -> np.ndarray:
        """Return the probability of each token in ``span`` except the first, which only provides context."""
        model_ids = token_model_ids[span][1:].astype(np.intp)
        stats_by_order = (
            statistics.take(indices[span], axis=0) for indices in request_indices
        )
        probability = 1 / n_outcomes.take(model_ids)
        model_offsets = model_ids * discounts.shape[2]
        for order, (context_stats, ngram_stats) in enumerate(
            pairwise(stats_by_order), 1
        ):
            count, (total, *successor_counts), discount = (
                ngram_stats[1:, 0],
                context_stats[:-1, 1:].T,
                discounts[:, order - 1].ravel(),
            )
            backoff_mass = sum(
                discount[level:].take(model_offsets) * n
                for level, n in enumerate(successor_counts, 1)
            )
            mass = (
                count
                - discount.take(model_offsets + np.minimum(count, 3).astype(np.intp))
                + backoff_mass * probability
            )
            # Back off to the lower order for an unseen context. A model without unigrams is empty and yields NaN.
            probability = np.where(
                total > 0,
                mass / np.maximum(total, 1),
                probability if order > 1 else np.nan,
            )
        return probability

    neg_log_likelihood = np.zeros(len(lengths))
    offsets = arrays.lengths_to_offsets(lengths + _N_START_TOKENS)
    for start in range(1, len(token_model_ids), _SLICE_TOKENS):
        positions = np.arange(start, min(start + _SLICE_TOKENS, len(token_model_ids)))
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        is_word = positions - offsets.take(doc_indices) >= _N_START_TOKENS
        np.add.at(
            neg_log_likelihood,
            doc_indices[is_word],
            -np.log(
                compute_probabilities(slice(start - 1, start + _SLICE_TOKENS))[is_word]
            ),
        )
    perplexity = np.exp(neg_log_likelihood / np.where(lengths > 0, lengths, np.nan))
    metadata = pa.Table.from_struct_array(documents).drop_columns("model")
    return metadata.append_column("perplexity", pa.array(perplexity, from_pandas=True))
