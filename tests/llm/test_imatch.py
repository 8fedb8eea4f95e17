import math
from collections import Counter
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallycast.llm import imatch
from tallycast.workspace import create_small_df
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
)

ROWS = [
    (100 + seed, generate_text(100 + seed, 300, 3_000)) for seed in range(120)
] + make_edge_case_rows()


def hash_terms(text: str | None) -> set[int]:
    words = {word.strip(punctuation).lower() for word in (text or "").split()} - {""}
    return {
        int.from_bytes(xxhash.xxh3_64_digest(word.encode()), signed=True)
        for word in words
    }


@pytest.fixture(scope="module")
def lexicon(spark):
    return imatch.build_lexicon(documents(spark, ROWS))


@pytest.fixture(scope="module")
def band() -> dict[int, int]:
    frequencies = Counter(term for _, text in ROWS for term in hash_terms(text))
    return {
        term: n
        for term, n in frequencies.items()
        if n >= 2 and math.log(len(ROWS) / n) >= math.log(10)
    }


def compute_similarities(spark, lexicon, pairs) -> list[float]:
    pairs_df = create_small_df(
        spark,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "at int, a string, b string",
    )
    for column in "ab":
        pairs_df = imatch.with_fingerprint(pairs_df, lexicon, column, column)
    return [
        row[0]
        for row in pairs_df.orderBy("at")
        .select(imatch.fingerprint_similarity("a", "b"))
        .collect()
    ]


def test_lexicon_matches_document_frequency_band(lexicon, band):
    assert dict(lexicon.terms.collect()) == band


def test_first_signature_is_hash_of_sorted_lexicon_terms(spark, lexicon, band):
    for row in imatch.with_fingerprint(documents(spark, ROWS[:10]), lexicon).collect():
        terms = np.array(sorted(hash_terms(row.text) & band.keys()), "<i8")
        assert row.fingerprint.split("-")[0] == xxhash.xxh3_64_hexdigest(
            terms.tobytes()
        )


def test_similarity_ignores_word_order_case_stop_words_and_typos(spark, lexicon):
    text = ROWS[0][1]
    perturbed_text = " ".join(reversed(text.upper().split())) + ", the of! qqtypo"
    pairs = [
        (text, perturbed_text),
        (None, ""),
        (None, text),
        ("one word", "other thing"),
        (text, ROWS[1][1]),
    ]
    assert compute_similarities(spark, lexicon, pairs) == [1, 1, 0, 0, 0]


def test_similarity_decreases_as_more_text_is_replaced(spark, lexicon):
    def compute_mean_similarity(n_replaced: int) -> float:
        pairs = [
            (text, text[:-n_replaced] + generate_text(seed, 300, 3_000)[:n_replaced])
            for seed, (_, text) in sample_rows
        ]
        return np.mean(compute_similarities(spark, lexicon, pairs))

    sample_rows = list(enumerate(ROWS[:60]))
    assert 1 > compute_mean_similarity(20) > 0.6 > compute_mean_similarity(600) > 0.08


@pytest.mark.parametrize("n_terms", [20_000, 200_000])
def test_very_long_texts_share_a_signature_when_a_third_is_replaced(n_terms):
    def compute_signatures(prefix: str, start: int = 0) -> set[str]:
        text = " ".join(f"{prefix}{n}" for n in range(start, start + n_terms))
        return set(
            imatch._compute_fingerprints(pa.array([text]), np.empty(0, np.int64))[0]
            .as_py()
            .split("-")
        ) - {""}

    prefixes = [letter * n for n in (1, 2, 3, 4) for letter in "abcdefghij"]
    assert (
        np.mean(
            [
                bool(
                    compute_signatures(prefix)
                    & compute_signatures(prefix, n_terms // 3)
                )
                for prefix in prefixes
            ]
        )
        >= 0.9
    )
    assert not compute_signatures("a") & compute_signatures("b")


def test_joined_and_broadcast_lexicons_produce_same_fingerprints(spark, lexicon):
    docs = documents(spark, ROWS)
    broadcast, joined = (
        imatch.with_fingerprint(docs, lexicon, max_broadcast_terms=n)
        for n in (10**6, 0)
    )
    assert broadcast.columns == joined.columns == [*docs.columns, "fingerprint"]
    assert collect_row_counts(broadcast) == collect_row_counts(joined)
    assert collect_row_counts(broadcast.drop("fingerprint")) == collect_row_counts(docs)
    assert len(collect_row_counts(broadcast, "text", "fingerprint")) == len(
        {text for _, text in ROWS}
    )


def test_empty_corpus_produces_empty_lexicon(spark):
    empty_lexicon = imatch.build_lexicon(documents(spark, []))
    assert empty_lexicon.n_terms == 0
    assert imatch.with_fingerprint(documents(spark, []), empty_lexicon).collect() == []
    assert compute_similarities(
        spark, empty_lexicon, [("a b", "b a"), ("a b", "c d")]
    ) == [1, 0]
