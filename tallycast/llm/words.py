"""Split texts into dictionary-encoded words, so that each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallycast.llm.arrays import select


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``spellings[code] for code in codes[offsets[i]:offsets[i + 1]]``."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ascii_spaces: bool = False) -> "Words":
        """Split texts on Unicode whitespace, or only on ASCII whitespace if ``ascii_spaces`` is set."""
        word_lists = (
            pc.ascii_split_whitespace(texts)
            if ascii_spaces
            else pc.utf8_split_whitespace(texts)
        )
        encoded = word_lists.flatten().dictionary_encode()
        spellings = encoded.dictionary
        return cls(
            spellings, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
        ).respelled(spellings)

    def respelled(self, spellings: pa.Array) -> "Words":
        """Return a copy with ``spellings`` as its dictionary, dropping words that map to an empty string."""
        is_nonempty = pc.binary_length(spellings).to_numpy() > 0
        if is_nonempty.all():
            return Words(spellings, self.codes, self.offsets)
        return Words(
            spellings, *select(self.codes, self.offsets, is_nonempty[self.codes])
        )

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each dictionary entry."""
        encoded = self.spellings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        ).view(np.int64)
