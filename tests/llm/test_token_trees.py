import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallycast.llm import token_trees
from tallycast.llm.tokenizer import BroadcastTokenizer
from tallycast.workspace import materialize, create_small_df
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)

REPLACEMENTS = (
    "",
    " ",
    "\n\n",
    "x",
    "'s",
    "́",
    "<|endoftext|>",
    "!",
    " two words ",
    generate_text(9, 400),
)


def create_edits_df(spark, rows):
    df = create_small_df(
        spark, rows, f"doc_id bigint, text string, edits {token_trees.EDITS_TYPE}"
    )
    return with_conflicting_columns(df)


def generate_random_edits(rng: random.Random, text: str) -> tuple[list[tuple], str]:
    starts = sorted(
        rng.sample(range(len(text) + 1), min(len(text) + 1, rng.randint(1, 12)))
    )
    bounds = zip(starts, [*starts[1:], len(text)], strict=True)
    edits = [
        (lo, min(lo + rng.choice((0, 1, 5, 400)), hi), rng.choice(REPLACEMENTS))
        for lo, hi in bounds
    ]
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return rng.sample(edits, len(edits)), text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_reference_after_three_revisions(spark, name):
    tokenizer = BroadcastTokenizer(spark, get_tokenizer_path(name))
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(0)
    rows = []
    expected = Counter()
    for doc_id, original in make_edge_case_rows() + [
        (seed, generate_text(seed, 150)) for seed in range(100, 200)
    ]:
        text, revisions = original or "", []
        for _ in range(3):
            edits, text = generate_random_edits(rng, text)
            revisions.append(edits)
        rows.append((doc_id, original, revisions))
        expected[
            doc_id,
            len(reference_token_ids(reference_tokenizer, original)),
            text,
            len(reference_token_ids(reference_tokenizer, text)),
        ] += 1

    docs = create_small_df(
        spark,
        rows,
        f"doc_id bigint, text string, revisions array<{token_trees.EDITS_TYPE}>",
    )
    docs = token_trees.with_token_tree(docs, tokenizer).withColumn(
        "at_first", F.col("n_tokens")
    )
    for revision in range(3):
        docs = materialize(docs).withColumn("edits", F.col("revisions")[revision])
        docs = token_trees.apply_edits(docs, tokenizer)
    assert (
        collect_row_counts(docs, "doc_id", "at_first", "text", "n_tokens") == expected
    )
    for text, tree in docs.select("text", "token_tree").collect():
        assert tree.chars[1] == len(text)
        assert all(
            sums[i] == sums[2 * i] + sums[2 * i + 1]
            for sums in tree
            for i in range(1, len(sums) // 2)
        )


def test_every_position_can_be_edited(spark, tokenizer, library):
    text = generate_text(0, 50)
    edits = [
        (pos, pos + size, replacement)
        for pos in range(len(text) + 1)
        for size, replacement in ((1, ""), (0, "x"))
    ]
    docs = create_edits_df(spark, [(0, text, [edit]) for edit in edits])
    edited_df = token_trees.apply_edits(
        token_trees.with_token_tree(docs, tokenizer), tokenizer
    )
    expected_texts = (
        text[:start] + replacement + text[end:] for start, end, replacement in edits
    )
    assert collect_row_counts(edited_df, "text", "n_tokens") == Counter(
        (expected, len(reference_token_ids(library, expected)))
        for expected in expected_texts
    )


def test_apply_edits_handles_edge_cases_and_reencodes_incrementally(
    spark, tokenizer, library
):
    long_text = generate_text(0, 30_000)
    cases = [
        ("a b c", None, "a b c"),
        ("a b c", [None, (None, 2, "x")], "a b c"),
        (None, [(5, 9, "new")], "new"),
        ("a b c", [(-4, 99, None)], ""),
        ("a b c", [(2, None, "x"), (2, 1, "y")], "a yxb c"),
        ("abcdef", [(2, 5, "Y"), (1, 3, "X")], "aXYf"),
        ("ab", [(1, 1, "x")] * 2, "axxb"),
        (
            long_text,
            [(90_000, 90_001, "?")],
            long_text[:90_000] + "?" + long_text[90_001:],
        ),
    ]
    docs = create_edits_df(
        spark, [(doc_id, text, edits) for doc_id, (text, edits, _) in enumerate(cases)]
    )
    edited_df = token_trees.apply_edits(
        token_trees.with_token_tree(docs, tokenizer), tokenizer
    )
    rows = sorted(edited_df.collect(), key=lambda row: row.doc_id)
    assert [(row.text, row.n_tokens) for row in rows] == [
        (expected, len(reference_token_ids(library, expected)))
        for *_, expected in cases
    ]
    assert (
        rows[0].reencoded_chars
        == 0
        < rows[-1].reencoded_chars
        < 3 * token_trees.LEAF_CHARS
    )
    assert {row["_edited"] for row in rows} == {"extra"}


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert token_trees.with_token_tree(documents(spark, []), tokenizer).collect() == []
    trees_df = token_trees.with_token_tree(create_edits_df(spark, []), tokenizer)
    assert token_trees.apply_edits(trees_df, tokenizer).collect() == []
