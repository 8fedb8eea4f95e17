"""Incremental token counts that are updated on edit without re-encoding the whole document.

Each text is split into short chunks at pre-token boundaries. A segment tree over these leaves stores
code point and token counts per node, so the root holds the document's totals and any position can be
mapped to its leaf. An edit re-encodes only the affected leaves and updates their ancestors.

The tree is stored as a column of the document's row, so building and editing require no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.documents import map_texts, iter_text_slices, sanitize_text
from tallycast.llm.tokenizer import Encoder, BroadcastTokenizer
from tallycast.operators.columns import unique_column_name

LEAF_CHARS = 128

# Edits may grow a leaf to this size before it is split, which rebuilds the tree from its leaves.
MAX_STRETCHED_CHARS = 4 * LEAF_CHARS

TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"
_EDITED_TYPE = f"struct<text: string, tree: {TREE_TYPE}, reencoded_chars: bigint>"
_ARROW_TREE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})

# A leaf ends where whitespace follows non-whitespace. Pre-tokens never span such a boundary.
_LEAF_PATTERN = re.compile(
    rf".{{1,{LEAF_CHARS}}}.*?(?:(?<=\S)(?=[ \t\r\n])|\Z)", re.DOTALL
)


def with_token_tree(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Add or replace the ``token_tree`` and ``n_tokens`` columns, computed over each full text.

    Null and empty texts have zero tokens. Rows are processed independently of each other and of their ids,
    and all rows and other columns are preserved. Text without whitespace forms a single leaf.
    """
    if not tokenizer.encoder.cuts_before_spaces:
        raise ValueError(
            "Token trees need a tokenizer whose tokens never reach across the end of a word."
        )

    def build_trees(texts: pa.Array) -> pa.Array:
        leaf_counts = _measure_leaves(tokenizer.encoder, texts.to_pylist())
        return pa.array(
            [vars(SegmentTree.of(*leaves)) for leaves in leaf_counts], _ARROW_TREE
        )

    return _with_token_count(
        docs.withColumn("token_tree", map_texts("text", build_trees, TREE_TYPE))
    )


def apply_edits(
    docs: DataFrame, tokenizer: BroadcastTokenizer, edits_col: str = "edits"
) -> DataFrame:
    """Apply edits to documents with a ``token_tree``, updating the tree, ``text`` and ``n_tokens``.

    ``edits_col`` is an array of ``start``, ``end`` and ``replacement`` structs, and is dropped from the
    result. Ranges are end-exclusive code point offsets into the original text, clamped to its bounds.
    Edits are applied in order of start, end and array index; an edit that overlaps an earlier one starts
    where that one ended. A null array, edit or start is a no-op, a null end inserts and a null
    replacement deletes. Null text is treated as empty. The added ``reencoded_chars`` column reports how
    much text was re-tokenized. All rows and other columns are preserved.
    """

    def edit_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, trees, batch_edits in batches:
            for rows in iter_text_slices(texts):
                yield _edit_documents(
                    tokenizer.encoder, texts[rows], trees[rows], batch_edits[rows]
                )

    edits = F.transform(
        edits_col,
        lambda edit: F.struct(edit["start"], edit["end"], edit["replacement"]),
    )
    result_col = unique_column_name(docs, "edited")
    docs = docs.withColumn(
        result_col,
        F.arrow_udf(edit_batches, _EDITED_TYPE)(
            sanitize_text(), "token_tree", edits.cast(EDITS_TYPE)
        ),
    )
    fields = {
        "text": "text",
        "token_tree": "tree",
        "reencoded_chars": "reencoded_chars",
    }
    updated_df = docs.withColumns(
        {name: F.col(result_col)[field_name] for name, field_name in fields.items()}
    )
    return _with_token_count(updated_df.drop(result_col, edits_col))


@dataclass
class SegmentTree:
    """Subtree sums in heap order: node 1 is the root, node i has children 2i and 2i + 1, leaves come last."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, leaf_chars: list[int], leaf_tokens: list[int]) -> "SegmentTree":
        width = 1 << max(len(leaf_chars) - 1, 0).bit_length()

        def build_sums(leaves: list[int]) -> list[int]:
            nodes = [0] * width + leaves + [0] * (width - len(leaves))
            for node in range(width - 1, 0, -1):
                nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
            return nodes

        return cls(build_sums(leaf_chars), build_sums(leaf_tokens))

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing, or nearest to, ``position``."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace leaves ``first`` through ``last`` with new leaves. Earlier leaves keep their indices."""
        width = len(self.chars) // 2
        last_slot = last - first
        if len(chars) <= last_slot + 1 or sum(chars[last_slot:]) <= MAX_STRETCHED_CHARS:
            for slot in range(last_slot + 1):
                leaf_slice = slice(slot, slot + 1 if slot < last_slot else None)
                self._set(
                    width + first + slot,
                    sum(chars[leaf_slice]),
                    sum(tokens[leaf_slice]),
                )
            return
        trailing_nodes = [
            node for node in range(width + last + 1, 2 * width) if self.chars[node]
        ]
        rebuilt = SegmentTree.of(
            self.chars[width : width + first]
            + chars
            + [self.chars[node] for node in trailing_nodes],
            self.tokens[width : width + first]
            + tokens
            + [self.tokens[node] for node in trailing_nodes],
        )
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _set(self, node: int, n_chars: int, n_tokens: int) -> None:
        char_delta = n_chars - self.chars[node]
        token_delta = n_tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


@dataclass
class _Region:
    """Leaves ``first`` through ``last``, covering the original text from ``start`` to ``stop``."""

    first: int
    start: int
    last: int = 0
    stop: int = 0
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def _with_token_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_tokens", F.col("token_tree")["tokens"][1].cast("bigint"))


def _measure_leaves(
    encoder: Encoder, texts: list[str]
) -> Iterator[tuple[list[int], list[int]]]:
    """Return the per-leaf code point and token counts for each text."""
    leaf_lists = [_LEAF_PATTERN.findall(text) for text in texts]
    counts = iter(
        encoder.count(
            pa.array([leaf for leaves in leaf_lists for leaf in leaves], pa.string())
        ).tolist()
    )
    return (
        (list(map(len, leaves)), list(islice(counts, len(leaves))))
        for leaves in leaf_lists
    )


def _normalise_edits(
    edits: list[dict | None] | None, n_chars: int
) -> list[tuple[int, int, str]]:
    """Return the edits as sorted, non-overlapping ranges clamped to the text bounds."""
    valid_edits = [
        (
            edit["start"],
            edit["start"] if edit["end"] is None else edit["end"],
            edit["replacement"] or "",
        )
        for edit in edits or ()
        if edit and edit["start"] is not None
    ]
    normalised, last_end = [], 0
    for start, end, replacement in sorted(valid_edits, key=lambda edit: edit[:2]):
        start = min(max(start, last_end), n_chars)
        last_end = min(max(end, start), n_chars)
        normalised.append((start, last_end, replacement))
    return normalised


def _find_affected_regions(
    tree: SegmentTree, edits: list[tuple[int, int, str]]
) -> list[_Region]:
    """Group edits by the leaf ranges they affect.

    Each edit is padded by one unchanged code point on either side, so regions end at valid split points.
    """
    regions, width = [], len(tree.chars) // 2
    for edit in edits:
        first, start = tree.leaf_at(edit[0] - 1)
        last, last_start = tree.leaf_at(edit[1])
        if not regions or regions[-1].last < first - width:
            regions.append(_Region(first - width, start))
        regions[-1].last, regions[-1].stop = last - width, last_start + tree.chars[last]
        regions[-1].edits.append(edit)
    return regions


def _edited(text: str, start: int, stop: int, edits: list[tuple[int, int, str]]) -> str:
    pieces = []
    for edit_start, edit_end, replacement in edits:
        pieces += text[start:edit_start], replacement
        start = edit_end
    return "".join([*pieces, text[start:stop]])


def _edit_documents(
    encoder: Encoder, texts: pa.Array, trees: pa.Array, edits: pa.Array
) -> pa.Array:
    sums = (
        trees.field(name).to_numpy(zero_copy_only=False) for name in ("chars", "tokens")
    )
    trees = [
        SegmentTree(chars.tolist(), tokens.tolist())
        for chars, tokens in zip(*sums, strict=True)
    ]
    new_texts, affected, region_texts = [], [], []
    for row, (text, row_edits) in enumerate(
        zip(texts.to_pylist(), edits.to_pylist(), strict=True)
    ):
        row_edits = _normalise_edits(row_edits, len(text))
        new_texts.append(_edited(text, 0, len(text), row_edits))
        for region in reversed(_find_affected_regions(trees[row], row_edits)):
            affected.append((row, region))
            region_texts.append(_edited(text, region.start, region.stop, region.edits))

    reencoded = [0] * len(trees)
    for (row, region), (chars, tokens) in zip(
        affected, _measure_leaves(encoder, region_texts), strict=True
    ):
        trees[row].replace(region.first, region.last, chars, tokens)
        reencoded[row] += sum(chars)
    columns = (
        pa.array(new_texts, pa.string()),
        pa.array(map(vars, trees), _ARROW_TREE),
        pa.array(reencoded),
    )
    return pa.StructArray.from_arrays(columns, ["text", "tree", "reencoded_chars"])
