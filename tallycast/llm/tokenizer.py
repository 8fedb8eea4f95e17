"""A wrapper that broadcasts a ``tokenizers`` tokenizer to the executors."""

import os
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tallycast.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    select,
)
from tallycast.llm.documents import map_texts
from tallycast.llm.words import Words

DEFAULT_FILE = "word_bpe_49k.json"

# Each Python worker caches token ids for up to this many words (about 130 MB).
MAX_CACHED_WORDS = 800_000

# Counting uses a separate direct-mapped cache (25 MB). Each slot holds the latest short word hashed to it.
_COUNTED_PLACES = 2**20
_WORD_TOKEN_COUNT_DTYPE = np.dtype(
    [("word", "S21"), ("n_bytes", np.uint8), ("n_tokens", np.uint16)]
)

# Uncached words are encoded as one string, joined by a rare separator that delimits their token ids.
_SEPARATOR = " \x01 "
_WORDS_PER_CALL = 256

_PROBE_TEXTS = ("It's", " 42", "  naïve,", "\n\nWords!", "\t終", " x")


class Encoder:
    """Produces the same token ids as ``tokenizers`` with special tokens, truncation and padding disabled."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._cache: dict[str, bytes] = {}
        self._separator = self.encode_text(_SEPARATOR)

        joined_ids = self.encode_text("".join(_PROBE_TEXTS))
        self.cuts_before_spaces = np.array_equal(
            joined_ids, np.concatenate([*map(self.encode_text, _PROBE_TEXTS)])
        )
        stripped_ids = np.concatenate(
            [self.encode_text(word.strip()) for word in _PROBE_TEXTS]
        )
        has_word_suffix = bool(getattr(self._library.model, "end_of_word_suffix", None))
        self._by_word = (
            has_word_suffix
            and np.array_equal(joined_ids, stripped_ids)
            and len(self._separator) == 1
        )

    def encode_text(self, text: str) -> np.ndarray:
        (encoding,) = self._library.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        ids, starts, words = self._encode_distinct(texts)
        lengths = np.diff(starts).take(words.codes)
        return (
            ids.take(concat_ranges(starts.take(words.codes), lengths)),
            lengths_to_offsets(lengths)[words.offsets],
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._by_word:
            return np.array(
                [len(self.encode_text(text)) for text in texts.to_pylist()], np.int64
            )
        words = Words.of(texts, ascii_spaces=True)
        return np.diff(
            lengths_to_offsets(self._count_distinct(words).take(words.codes))[
                words.offsets
            ]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        ids, offsets = flatten_lists(id_lists)
        ids, offsets = select(ids, offsets, (ids >= 0) & (ids < len(self._tokens)))
        if self._library.decoder is None:
            return pc.binary_join(list_array(self._tokens.take(ids), offsets), " ")
        sequences = (ids[start:stop].tolist() for start, stop in pairwise(offsets))
        return pa.array(
            (self._library.decode(seq, skip_special_tokens=False) for seq in sequences),
            pa.string(),
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._library.id_to_token, range(self._library.get_vocab_size())),
            pa.string(),
        )

    @cached_property
    def _counted(self) -> np.ndarray:
        return np.zeros(_COUNTED_PLACES, _WORD_TOKEN_COUNT_DTYPE)

    def _count_distinct(self, words: Words) -> np.ndarray:
        """Count tokens per distinct word. The hash selects a cache slot and a byte comparison confirms a hit."""
        slots = words.hashes() % _COUNTED_PLACES
        n_bytes = pc.binary_length(words.spellings).to_numpy()
        keys = (
            words.spellings.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .astype(_WORD_TOKEN_COUNT_DTYPE["word"])
        )
        entries = self._counted.take(slots)
        n_tokens = entries["n_tokens"].astype(np.int64)
        misses = np.flatnonzero(
            (entries["word"] != keys) | (entries["n_bytes"] != n_bytes)
        )
        batches = batched(
            words.spellings.take(misses).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        encoded_sizes = [
            len(ids)
            for new_words in batches
            for ids in self._encode_words(list(new_words))
        ]
        n_tokens[misses] = np.array(encoded_sizes, np.int64) // self._separator.itemsize

        entries["word"], entries["n_bytes"], entries["n_tokens"] = (
            keys,
            n_bytes,
            n_tokens,
        )
        cacheable = misses[n_bytes.take(misses) <= keys.itemsize]
        self._counted.put(slots.take(cacheable), entries.take(cacheable))
        return n_tokens

    def _encode_distinct(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
        """Encode each distinct word. If the tokenizer encodes whitespace, each text is treated as one word."""
        if self._by_word:
            words = Words.of(texts, ascii_spaces=True)
            encoded = self._look_up(
                words.spellings.to_numpy(zero_copy_only=False).tolist()
            )
        else:
            words = Words(texts, np.arange(len(texts)), np.arange(len(texts) + 1))
            encoded = [self.encode_text(text).tobytes() for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return (
            ids,
            lengths_to_offsets(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            // ids.itemsize,
            words,
        )

    def _look_up(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self._cache.get, words))
        misses = [index for index, ids in enumerate(encoded) if ids is None]
        for indices in batched(misses, _WORDS_PER_CALL):
            new_words = [words[index] for index in indices]
            for index, word, ids in zip(
                indices, new_words, self._encode_words(new_words), strict=True
            ):
                encoded[index] = ids
                # Frequent words tend to appear early, so the cache needs no eviction.
                if len(word) <= 32 and len(self._cache) < MAX_CACHED_WORDS:
                    self._cache[word] = ids
        return encoded

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids = self.encode_text(_SEPARATOR.join(words) + _SEPARATOR)
        ends = np.flatnonzero(ids == self._separator[0]) * ids.itemsize
        if len(ends) != len(words):
            return [self.encode_text(word).tobytes() for word in words]
        raw, width = ids.tobytes(), ids.itemsize
        return [
            raw[previous + width : end]
            for previous, end in pairwise([-width, *ends.tolist()])
        ]


class BroadcastTokenizer:
    """Broadcasts a tokenizer definition so that executors do not need a local copy of the file.

    ``path`` defaults to ``word_bpe_49k.json`` in the directory set by ``TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, path: str | Path | None = None):
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self._shared = spark.sparkContext.broadcast(
            {"definition": file.read_text(encoding="utf-8")}
        )

    @property
    def encoder(self) -> Encoder:
        """The per-process encoder, cached in the broadcast value for reuse across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    def count(self, text: Column | str = "text") -> Column:
        """Return the token count of each full text, or 0 for null."""
        return map_texts(
            text, lambda texts: pa.array(self.encoder.count(texts)), "bigint"
        )
