import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallycast.llm import near_dedup, queries
from tallycast.llm.components import find_connected_components
from tallycast.llm.darts import Shingles, compute_signatures
from tallycast.operators.lookup import BROADCAST_SETTING
from tallycast.workspace import create_small_df
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
    read_document_texts,
)


def compute_shingle_weights(text: str | None) -> Counter:
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_dedup(rows) -> Counter:
    weights = [compute_shingle_weights(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    labels = components(
        len(rows),
        (
            p
            for p in pairs
            if weighted_jaccard(weights[p[0]], weights[p[1]]) >= 0.8 - 1e-9
        ),
    )
    expected = Counter()
    for (doc_id, _), label in zip(rows, labels, strict=True):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels, strict=True)
            if other_label == label
        ]
        expected[
            doc_id,
            min(
                (member_id for member_id in member_ids if member_id is not None),
                default=None,
            ),
            len(member_ids),
        ] += 1
    return expected


def mutate_words(rng: random.Random, text: str, n_words: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_words):
        words[position] = f"new{rng.random()}"
    return " ".join(words)


SAMPLES = [
    generate_text(0, 200),
    mutate_words(random.Random(0), generate_text(0, 200), 4),
    generate_text(0, 100) + " " + generate_text(1, 700),
    (generate_text(0, 60) + " ") * 9,
    (generate_text(0, 60) + " ") * 2,
    generate_text(0, 6),
    generate_text(0, 5),
    "",
]


def test_pairwise_similarities_are_exact_and_signatures_approximate_them():
    exact = np.array(
        [
            [
                weighted_jaccard(compute_shingle_weights(a), compute_shingle_weights(b))
                for b in SAMPLES
            ]
            for a in SAMPLES
        ]
    )
    shingles = Shingles.of(pa.array(SAMPLES), 5)
    assert near_dedup.pairwise_similarities(shingles) == pytest.approx(exact)
    signatures = compute_signatures(shingles, 8_192)
    assert (signatures[:, None] == signatures).mean(axis=2) == pytest.approx(
        exact, abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    batched = compute_signatures(Shingles.of(pa.array(SAMPLES), 5), 192)
    individual = [
        compute_signatures(Shingles.of(pa.array([text]), 5), 192)[0] for text in SAMPLES
    ]
    assert np.array_equal(batched, individual)


def test_near_duplicate_classes_match_brute_force(spark, small_dir):
    result = queries.near_duplicate_classes(spark, small_dir)
    assert collect_row_counts(result.drop("kept")) == brute_force_dedup(
        list(read_document_texts(small_dir).items())
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in result.collect())


def test_finds_all_near_duplicates_across_small_tiles(spark, setting):
    setting(BROADCAST_SETTING, 0)
    rng = random.Random(1)
    texts = [
        mutate_words(rng, generate_text(20, 150), rng.randint(0, 7)) for _ in range(90)
    ]
    texts += [mutate_words(rng, text, 1) for text in texts[:40]]
    texts += [
        f"{generate_text(21, 100)} {generate_text(seed, rng.randint(8, 40))}"
        for seed in range(300, 380)
    ]
    chain = [generate_text(22, 120)]
    for _ in range(12):
        chain.append(mutate_words(rng, chain[-1], 2))
    rows = list(enumerate(texts + chain, 100)) + make_edge_case_rows()
    result = near_dedup.find_near_duplicates(
        documents(spark, rows), near_dedup.NearDedupConfig(chunk_bytes=6_000)
    )
    assert collect_row_counts(
        result, "doc_id", "class_id", "class_size"
    ) == brute_force_dedup(rows)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(20)] + [(60, n) for n in range(30, 61)]
    edges += [(rng.randrange(70, 120), rng.randrange(70, 120)) for _ in range(45)]
    roots = find_connected_components(
        create_small_df(spark, edges, "node bigint, other bigint")
    )
    assert collect_row_counts(roots) == Counter(
        (node, root) for node, root in enumerate(components(120, edges)) if node != root
    )


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.find_near_duplicates(documents(spark, [])).collect() == []
