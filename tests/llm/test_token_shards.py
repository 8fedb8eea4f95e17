import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallycast.llm import queries, token_shards
from tallycast.llm.grammar import Grammar
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    read_document_texts,
)

PHRASES = st.lists(st.sampled_from((0, 1, 2, 3, 49_407)), min_size=1, max_size=4)
SEQUENCES = st.lists(st.tuples(PHRASES, st.sampled_from((1, 2, 7, 600))), max_size=30)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(SEQUENCES, st.sampled_from((0, 100_000)), st.floats(0, 1), st.integers(0, 3_000))
def test_serialized_grammar_round_trips_and_extracts_any_range(
    phrases, id_offset, start_fraction, length
):
    ids = np.array(
        [token + id_offset for phrase, n in phrases for token in phrase * n], np.int32
    )
    grammar = Grammar.from_bytes(Grammar.of(ids).to_bytes())
    start = int(start_fraction * len(ids))
    assert grammar.expand().tolist() == ids.tolist()
    assert (
        grammar.extract(start, start + length).tolist()
        == ids[start : start + length].tolist()
    )


def test_most_frequent_pair_becomes_first_rule_and_rules_nest():
    grammar = Grammar.of(np.array([1, 2, 3] * 40 + [1, 2] * 3))
    assert grammar.rules[0].tolist() == [1, 2]
    assert grammar.rule_lengths.max() >= 12 and len(grammar.symbols) < 15


def test_grammar_compresses_repeated_passages_and_supports_random_access():
    rng = np.random.default_rng(0)
    passage = rng.integers(0, 49_408, 200)
    ids = np.concatenate(
        [part for _ in range(500) for part in (passage, rng.integers(0, 49_408, 20))]
    )
    grammar = Grammar.of(ids)
    assert len(grammar.to_bytes()) < 0.2 * 2 * len(ids)
    for start in rng.integers(0, len(ids), 50):
        assert np.array_equal(
            grammar.extract(start, start + 300), ids[start : start + 300]
        )


def test_edge_case_rows_round_trip_in_order(
    spark, tokenizer, library, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = make_edge_case_rows() + [
        (200 - seed, generate_text(seed, 200)) for seed in range(40)
    ]
    path = str(tmp_path / "ids")
    token_shards.write_token_shards(
        documents(spark, rows), tokenizer, path, end_id=2, shard_tokens=1_500
    )

    expected, start = Counter(), 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = (*reference_token_ids(library, text), 2)
        expected[doc_id, start, len(ids), ids] += 1
        start += len(ids)
    assert collect_row_counts(token_shards.read_token_shards(spark, path)) == expected
    expected_in_range = Counter(
        (doc_id, ids)
        for doc_id, _, _, ids in expected
        if doc_id is not None and 7 <= doc_id <= 170
    )
    assert (
        collect_row_counts(token_shards.read_documents(spark, path, 7, 170))
        == expected_in_range
    )


def test_empty_input_writes_no_shards_and_existing_path_raises(
    spark, tokenizer, tmp_path
):
    path = str(tmp_path / "ids")
    token_shards.write_token_shards(documents(spark, []), tokenizer, path, end_id=2)
    assert token_shards.checksum_token_shards(spark, path).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        token_shards.write_token_shards(documents(spark, []), tokenizer, path, end_id=2)


def test_checksums_match_reference_token_ids(spark, small_dir, library):
    expected, start = Counter(), 0
    for doc_id, text in read_document_texts(small_dir).items():
        ids = np.array([*reference_token_ids(library, text), 2], "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids.tobytes())] += 1
        start += len(ids)
    assert (
        collect_row_counts(queries.stored_token_checksums(spark, small_dir)) == expected
    )
