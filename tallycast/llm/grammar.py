"""Re-Pair compression of one shard of token ids (Larsson and Moffat 1999).

Each pass counts all pairs of adjacent symbols and replaces the most frequent ones with new
nonterminals. Rules are created in batches that start small and grow as the counts level out. When two
selected pairs overlap, the more frequent one takes priority, as it would with sequential replacement.
"""

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallycast.llm.arrays import lengths_to_offsets, concat_ranges, is_run_start

FIRST_PASS_RULES = 512

# A rule is the size of four 16-bit symbols, so it saves space only if used at least five times.
MIN_PAIR_COUNT = 5

# Symbols are 16-bit if that leaves room for this many rules, and 32-bit otherwise.
MIN_RULES = 8_192
MAX_RULES = 65_535

# A sparse index stores token offsets at this symbol interval, so that a range can be located without a scan.
SYMBOLS_PER_INDEX_ENTRY = 1_024

# Magic, bytes per symbol, first nonterminal, number of rules, number of symbols.
_HEADER = "<4sIIIQ"
_MAGIC = b"RPR1"

# Knuth's multiplier for hashing 32-bit keys, and the number of hash table slots allocated per pair.
_HASH_MULTIPLIER = np.uint32(2_654_435_761)
_SLOTS_PER_PAIR = 32


@dataclass(frozen=True)
class Grammar:
    """A grammar where symbol ``first_rule + r`` expands to the pair ``rules[r]``, covering ``rule_lengths[r]`` tokens.

    ``marks[m]`` is the token offset of symbol ``m * SYMBOLS_PER_INDEX_ENTRY``; the last entry is the total token count.
    """

    first_rule: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    symbols: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, token_ids: np.ndarray) -> "Grammar":
        first_rule = int(token_ids.max(initial=0)) + 1
        dtype = np.dtype("<u2" if first_rule + MIN_RULES <= 2**16 else "<u4")
        rule_capacity = min(np.iinfo(dtype).max + 1 - first_rule, MAX_RULES)
        symbols = token_ids.astype(dtype)
        rules = np.empty((0, 2), dtype)
        lengths = np.ones(first_rule, "<u4")
        while len(rules) < rule_capacity and len(symbols) > 1:
            max_new_rules = min(
                max(FIRST_PASS_RULES, 2 * len(rules)), rule_capacity - len(rules)
            )
            symbols, new_rules = _replace_pairs(
                symbols, first_rule + len(rules), max_new_rules
            )
            if not len(new_rules):
                break
            rules = np.concatenate((rules, new_rules))
            lengths = np.concatenate(
                (lengths, lengths[new_rules].sum(axis=1, dtype="<u4"))
            )
        block_starts = np.arange(0, len(symbols), SYMBOLS_PER_INDEX_ENTRY)
        sparse_index = lengths_to_offsets(
            np.add.reduceat(lengths.take(symbols), block_starts)
        )
        return cls(first_rule, rules, lengths[first_rule:], symbols, sparse_index)

    def to_bytes(self) -> bytes:
        """Serialize the header, then the sparse index, expansion lengths, rules and symbols as little-endian arrays."""
        header_fields = (
            self.symbols.itemsize,
            self.first_rule,
            len(self.rules),
            len(self.symbols),
        )
        sections = self.marks.astype("<i8"), self.rule_lengths, self.rules, self.symbols
        return struct.pack(_HEADER, _MAGIC, *header_fields) + b"".join(
            section.tobytes() for section in sections
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        magic, width, first_rule, n_rules, n_symbols = struct.unpack_from(_HEADER, data)
        if magic != _MAGIC:
            raise ValueError("This is not a shard of token ids.")
        n_index_entries = -(-n_symbols // SYMBOLS_PER_INDEX_ENTRY) + 1
        layout = (
            ("<i8", n_index_entries),
            ("<u4", n_rules),
            (f"<u{width}", 2 * n_rules),
            (f"<u{width}", n_symbols),
        )
        sections, offset = [], struct.calcsize(_HEADER)
        for dtype, count in layout:
            sections.append(np.frombuffer(data, dtype, count, offset))
            offset += sections[-1].nbytes
        sparse_index, rule_lengths, rules, symbols = sections
        return cls(
            first_rule, rules.reshape(-1, 2), rule_lengths, symbols, sparse_index
        )

    def expand(self) -> np.ndarray:
        """Decompress all token ids. Each rule is expanded once, and its expansion is copied for each occurrence."""
        expansions = np.arange(len(self._lengths), dtype="<u4")
        while (expansions >= self.first_rule).any():
            expansions = self._unfold(expansions)
        starts = lengths_to_offsets(self._lengths)
        return expansions.take(
            concat_ranges(starts.take(self.symbols), self._lengths.take(self.symbols))
        )

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        start = max(start, 0)
        stop = min(stop, int(self.marks[-1]))
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = np.searchsorted(self.marks, (start, stop - 1), "right") - 1
        symbols = self.symbols[
            first * SYMBOLS_PER_INDEX_ENTRY : (last + 1) * SYMBOLS_PER_INDEX_ENTRY
        ]
        position = self.marks[first]
        while True:
            starts = position + lengths_to_offsets(self._lengths[symbols])
            first, last = np.searchsorted(starts, (start, stop - 1), "right") - 1
            symbols = symbols[first : last + 1]
            position = starts[first]
            if (symbols < self.first_rule).all():
                return symbols.astype("<u4")
            symbols = self._unfold(symbols)

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate((np.ones(self.first_rule, np.int64), self.rule_lengths))

    def _unfold(self, symbols: np.ndarray) -> np.ndarray:
        """Replace each nonterminal with the two symbols of its rule."""
        is_rule = symbols >= self.first_rule
        expanded = np.repeat(symbols, 1 + is_rule)
        expanded[np.repeat(is_rule, 1 + is_rule)] = self.rules[
            symbols[is_rule] - self.first_rule
        ].ravel()
        return expanded


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int, max_new_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the compressed sequence and up to ``max_new_rules`` new rules."""
    pairs = symbols[1:].astype(f"<u{2 * symbols.itemsize}")
    pairs <<= 8 * symbols.itemsize
    pairs |= symbols[:-1]
    top_pairs, ranks = _rank_pairs(pairs, max_new_rules)

    is_candidate = ranks < len(top_pairs)
    is_candidate[1:] &= ranks[1:] <= ranks[:-1]
    is_candidate[:-1] &= ranks[:-1] <= ranks[1:]
    positions = _drop_overlapping_pairs(np.flatnonzero(is_candidate))

    replaced = symbols.copy()
    keep_mask = np.ones(len(symbols), bool)
    replaced[positions] = ranks.take(positions).astype(symbols.dtype) + next_symbol
    keep_mask[positions + 1] = False
    return replaced.compress(keep_mask), top_pairs.view(symbols.dtype).reshape(-1, 2)


def _rank_pairs(pairs: np.ndarray, max_pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent pairs and each input pair's rank. Unselected pairs rank one past the end."""
    values, counts = np.unique(pairs, return_counts=True)
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    top_pairs = values[
        frequent[np.argsort(-counts[frequent], kind="stable")[:max_pairs]]
    ]
    shift = 32 - (_SLOTS_PER_PAIR * max_pairs).bit_length()

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        folded = keys if keys.itemsize == 4 else (keys ^ keys >> 17).astype(np.uint32)
        return folded * _HASH_MULTIPLIER >> shift

    # On a hash collision, the less frequent pair is deferred to the next pass.
    top_pairs = top_pairs[
        np.sort(np.unique(hash_to_slots(top_pairs), return_index=True)[1])
    ]
    rank_table = np.full(2 ** (32 - shift), len(top_pairs), np.uint16)
    rank_table[hash_to_slots(top_pairs)] = np.arange(len(top_pairs))
    ranks = rank_table.take(hash_to_slots(pairs))
    is_mismatch = np.append(top_pairs, pairs[:1]).take(ranks) != pairs
    return top_pairs, np.maximum(ranks, is_mismatch * np.uint16(len(top_pairs)))


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Drop every second position within a run of identical symbols, where consecutive pairs overlap."""
    overlapping = np.flatnonzero(np.diff(positions) == 1) + 1
    if not len(overlapping):
        return positions
    indices = np.arange(len(overlapping))
    run_start = np.maximum.accumulate(
        np.where(is_run_start(overlapping - indices), indices, 0)
    )
    return np.delete(positions, overlapping[(indices - run_start) % 2 == 0])
