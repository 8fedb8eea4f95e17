import math
import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import pairwise, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallycast.llm import arrays, kneser_ney, quality
from tallycast.llm.documents import SLICE_BYTES, sliced, text_hash
from tallycast.llm.vocabulary import START, STUTTER, tokenize_texts
from tallycast.sources.tables import read_table
from tallycast.workspace import materialize
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import to_sorted_pandas, get_executed_plan


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[list]):
        self.outcomes = {STUTTER, "an unseen word"}.union(*texts)
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram
            for tokens in texts
            for ngram in trigrams(tokens)
            if ngram[-1] != STUTTER
        )
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts = Counter(counts.values())
            self.discounts[order] = kneser_ney.estimate_discounts(
                *(counts_of_counts[count] for count in (1, 2, 3, 4))
            )
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / len(self.outcomes)
        backoff_prob = self.probability(ngram[1:])
        counts = self.followers[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(n, 3)] for n in counts.values())
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, tokens: list) -> float | None:
        if not tokens or not self.followers[()]:
            return None
        counts = Counter(trigrams(tokens))
        return math.exp(
            -sum(n * math.log(self.probability(ngram)) for ngram, n in counts.items())
            / len(tokens)
        )


def trigrams(tokens: list):
    return zip([START, START, *tokens], [START, *tokens], tokens, strict=False)


def test_discounts_match_hand_computed_values():
    assert kneser_ney.estimate_discounts(100, 50, 20, 10) == pytest.approx(
        (0, 0.5, 1.4, 2.0)
    )
    assert kneser_ney.estimate_discounts(5, 0, 0, 0) == kneser_ney.FALLBACK_DISCOUNTS
    assert kneser_ney.estimate_discounts(10, 1, 50, 1) == kneser_ney.FALLBACK_DISCOUNTS


def test_distinct_words_get_distinct_tokens():
    tokens, lengths = tokenize_texts(
        pa.array(["ab cd Ab AB ab. ab, ab!! ab## 12 | x x x", "x", ""])
    )
    assert lengths.tolist() == [13, 1, 0]
    assert (
        tokens[10] == tokens[11] == tokens[13]
        and len(set(tokens[:11])) == 11
        and tokens[12] == STUTTER
    )


def test_vocabulary_grows_with_training_corpus(spark):
    model = kneser_ney.train(
        documents(spark, [(1, " ".join(f"w{n}" for n in range(70_000)))])
    )
    assert model.vocabulary_sizes.sum() == 70_000


def test_lower_case_gibberish_is_rejected(spark, data_dir):
    # Synthetic gibberish: words made of random letters.
    rng = random.Random(0)
    words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 9))) for _ in range(200)
    ]
    rows = [
        (-n, " ".join(words), lang)
        for n, lang in enumerate(("en", "de", "fr", "es"), 1)
    ]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    trusted_df = quality.select_trusted_documents(
        docs, read_table(spark, data_dir, "labels")
    )
    classified_df = quality.classify(
        docs.union(documents(spark, rows).select(docs.columns)), trusted_df
    )
    assert [row.kept for row in classified_df.where("doc_id < 0").collect()] == [
        False
    ] * 4


def test_sharded_perplexities_match_reference_model(spark):
    rows = [
        (n, generate_text(n, 120, 40 if n % 2 else 400), "en" if n % 2 else None)
        for n in range(100, 180)
    ]
    rows += [(*row, "en") for row in make_edge_case_rows()] + [
        (900, generate_text(0, 9), "xx")
    ]
    docs = documents(spark, rows)
    sharding = kneser_ney.ShardingConfig(
        block_tokens=500, shard_ngrams=900, lookup_tokens=2_000
    )
    model = kneser_ney.train(
        docs.where("doc_id BETWEEN 100 AND 160"), sharding=sharding
    )
    assert model.n_shards > 3 and model.languages == ["en", "und"]

    def tokenize_row(row) -> list:
        words = (row.text or "").split()
        return [
            STUTTER if first == second == word else word
            for first, second, word in trigrams(words)
        ]

    hashed_rows = docs.select("doc_id", "text", "lang", text_hash()).collect()
    folds = defaultdict(list)
    for row in hashed_rows:
        if 100 <= (row.doc_id or 0) <= 160:
            folds[row.lang, row.text_hash % 2].append(tokenize_row(row))
    reference_models = {
        key: ReferenceKneserNeyModel(folds[key])
        for key in product(("xx", "en", None), (0, 1))
    }
    english_model = reference_models["en", 0]
    context = tuple(folds["en", 0][0][:2])
    assert sum(
        english_model.probability((*context, token)) for token in english_model.outcomes
    ) == pytest.approx(1)

    expected = {
        (row.doc_id, row.text_hash): reference_models[
            row.lang, 1 - row.text_hash % 2
        ].perplexity(tokenize_row(row))
        for row in hashed_rows
    }
    scores = kneser_ney.compute_perplexities(docs, model, sharding).collect()
    assert len(scores) == len(rows)
    assert {
        (row.doc_id, row.text_hash): row.perplexity for row in scores
    } == pytest.approx(expected)


def test_multi_pass_scores_match_single_pass_and_counts_stay_bucketed(spark):
    # The last text is constructed to produce counts too large for a single byte.
    docs = documents(
        spark,
        [(n, generate_text(n, 150, 50), "en") for n in range(30)]
        + [(30, "to and fro " * 400, "en")],
    )
    multi_pass_config = kneser_ney.ShardingConfig(
        block_tokens=1_000, shard_ngrams=500, waves=2
    )
    model = kneser_ney.train(docs, multi_pass_config)
    assert "Exchange" not in get_executed_plan(model.counts.groupBy("shard").count())
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    single_pass_df = kneser_ney.compute_perplexities(docs, kneser_ney.train(docs))
    assert to_sorted_pandas(
        kneser_ney.compute_perplexities(docs, model, multi_pass_config)
    ).equals(to_sorted_pandas(single_pass_df))


def test_later_counting_passes_materialize_less_data(spark, monkeypatch):
    bytes_per_pass = []

    def materialize_and_record_size(df, **options):
        materialized_df = materialize(df, **options)
        if (
            "order" in materialized_df.columns
            and kneser_ney.ORDER
            in (table := materialized_df.toArrow())["order"].to_pylist()
        ):
            bytes_per_pass.append(table.nbytes)
        return materialized_df

    monkeypatch.setattr(kneser_ney, "materialize", materialize_and_record_size)
    # Generate texts from random words so that nearly every trigram is unique.
    rng = random.Random(0)
    words = [f"w{n}" for n in range(500)]
    docs = documents(
        spark, [(n, " ".join(rng.choices(words, k=1_000)), "en") for n in range(60)]
    )
    model = kneser_ney.train(
        docs, kneser_ney.ShardingConfig(block_tokens=8_000, waves=3)
    )
    assert model.vocabulary_sizes.tolist() == [0, 0, 500, 500]
    assert len(bytes_per_pass) == 3 and all(
        later < 0.93 * earlier for earlier, later in pairwise(bytes_per_pass)
    )


@pytest.mark.parametrize("n_waves", [1, 2, 12, 200])
def test_every_bigram_is_counted_in_exactly_one_pass(n_waves):
    bigrams = [np.full(2**16, START), np.arange(2**16)]
    assert (
        sum(
            kneser_ney._is_in_pass(slots, bigrams)
            for slots in kneser_ney._hash_slots_by_pass(n_waves)
        )
        == 1
    ).all()


@pytest.mark.parametrize("size", [0, 1, 255, 256, 5_000])
def test_sorts_and_factorizes_hashes_differing_only_in_low_bits(size):
    rng = np.random.default_rng(size)
    hashes = rng.choice(
        rng.integers(-(2**63), 2**63, size // 3 + 1), size
    ) ^ rng.integers(0, 4, size)
    sorted_hashes, order = arrays.sort_hashes(hashes)
    assert order.tolist() == np.argsort(
        hashes, kind="stable"
    ).tolist() and sorted_hashes.tolist() == sorted(hashes)
    np.testing.assert_equal(
        arrays.factorize_hashes(hashes), tuple(np.unique(hashes, return_inverse=True))
    )


def test_block_scoring_peak_memory_is_under_80_bytes_per_word(spark):
    # Generate texts from random words so that nearly every trigram is unique.
    rng = random.Random(0)
    words = [f"w{n}" for n in range(500)]
    docs = documents(
        spark, [(n, " ".join(rng.choices(words, k=1_000)), "en") for n in range(400)]
    ).coalesce(1)
    block = kneser_ney._materialize_blocks(
        docs, ["en"], False, kneser_ney.ShardingConfig()
    ).toArrow()
    tracemalloc.start()
    try:
        requests = pa.table(kneser_ney._build_lookup_requests(block, 50))
        responses = kneser_ney._lookup_statistics(
            requests, pa.table({"keys": [], "statistics": []})
        )
        scores = kneser_ney._score_block(
            block, responses, np.zeros((4, 3, 4)), np.ones(4)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scores["n_words"].to_pylist() == [1_000] * 400 and peak_bytes < 80 * 400_000


def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes >= 2 * SLICE_BYTES:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        kneser_ney, "sliced", lambda batches: sliced(map(check_batch_size, batches))
    )
    # Synthetic texts with a few very long words each.
    docs = documents(
        spark, [(n, f"{n} {'x' * 100_000} {'y' * 100_000}", "en") for n in range(40)]
    ).coalesce(1)
    config_keys = (
        "spark.sql.execution.arrow.maxBytesPerBatch",
        "spark.sql.parquet.columnarReaderBatchSize",
    )
    original_values = [spark.conf.get(key) for key in config_keys]
    scores = kneser_ney.compute_perplexities(docs, kneser_ney.train(docs)).collect()
    assert [row.n_words for row in scores] == [3] * 40
    assert [spark.conf.get(key) for key in config_keys] == original_values


def test_predicts_held_out_labels_with_quantile_thresholds(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    classified_df = quality.classify(
        docs,
        quality.select_trusted_documents(docs, labels.where(F.col("doc_id") % 2 == 0)),
    )
    results = to_sorted_pandas(classified_df.join(labels, "doc_id", "left"), "doc_id")
    keep_rates = results[results.doc_id % 2 == 1].groupby("quality").kept.mean()
    assert (
        len(results) == docs.count() and keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1
    )

    for _, lang_rows in results.groupby("lang"):
        trusted_perplexities = lang_rows[
            (lang_rows.doc_id % 2 == 0) & (lang_rows.quality == 1)
        ].perplexity
        assert lang_rows.threshold.to_numpy() == pytest.approx(
            2 * trusted_perplexities.quantile(0.95)
        )
        assert lang_rows.tier.value_counts(normalize=True).to_numpy() == pytest.approx(
            1 / 3, abs=0.03
        )


def test_classifies_edge_case_rows(spark):
    trusted_rows = [(n, generate_text(n, 1_500, 60), "en") for n in range(100, 160)]
    shuffled_text = " ".join(
        random.Random(0).sample(generate_text(0, 900, 60).split(), 900)
    )
    # Synthetic low-quality texts: all caps, a single repeated word, and stopwords only.
    stopword_text = "the of and to in a is was " * 10
    low_quality_rows = [
        (1, generate_text(1, 80, 60).upper(), "en"),
        (2, "the " * 80, "en"),
        (3, stopword_text, "en"),
        (8, shuffled_text, "en"),
    ]
    blank_rows = [(4, None, "en"), (5, " \n", None)]
    other_rows = [
        (6, "ANY!! THING", "xx"),
        (7, "ANY!!", None),
        *[(None, generate_text(8, 80, 60), "en")] * 2,
    ]
    docs = documents(spark, trusted_rows + low_quality_rows + blank_rows + other_rows)
    results = quality.classify(docs, docs.where("doc_id >= 100")).collect()
    assert len(results) == docs.count()
    assert sorted(row.doc_id for row in results if not row.kept) == [1, 2, 3, 4, 5]
    assert sorted(row.doc_id for row in results if row.perplexity is None) == [
        4,
        5,
        6,
        7,
    ]
    perplexity = {row.doc_id: row.perplexity for row in results}
    assert perplexity[8] > 1.25 * max(
        perplexity[doc_id] for doc_id, *_ in trusted_rows
    ), "word order counts"


def test_low_quality_duplicates_do_not_raise_threshold(spark):
    trusted_rows = [
        (n, generate_text(n, 300, 60), "en" if n < 180 else "de")
        for n in range(100, 200)
    ]
    # Duplicates of one synthetic all-caps text make up a third of all rows and most of the German rows.
    low_quality_rows = [(n, generate_text(1, 300, 60).upper(), "de") for n in range(50)]
    docs = documents(spark, trusted_rows + low_quality_rows)
    results = to_sorted_pandas(
        quality.classify(docs, docs.where("doc_id >= 100")), "doc_id"
    )
    assert results[~results.kept].doc_id.tolist() == list(range(50))
    german = results[results.lang == "de"]
    assert german.threshold.to_numpy() == pytest.approx(
        2 * german[german.doc_id >= 100].perplexity.quantile(0.95)
    )
