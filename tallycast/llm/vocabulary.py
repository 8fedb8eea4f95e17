"""Tokenization for the n-gram model. Each word maps to its 64-bit hash, so no stored vocabulary is needed."""

import numpy as np
import pyarrow as pa
import xxhash

from tallycast.llm.arrays import offsets_to_parent_indices
from tallycast.llm.words import Words

# START precedes a text, and STUTTER replaces a word equal to the previous two.
# The leading space keeps these names distinct from real words.
START, STUTTER = (
    int.from_bytes(xxhash.xxh3_64_digest(name), signed=True)
    for name in (b" start", b" stutter")
)


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of tokens and the token count of each text."""
    words = Words.of(texts)
    tokens = words.hashes().take(words.codes)
    codes = words.codes
    text_indices = offsets_to_parent_indices(words.offsets)
    is_repeat = (
        (codes[2:] == codes[1:-1])
        & (codes[2:] == codes[:-2])
        & (text_indices[2:] == text_indices[:-2])
    )
    tokens[2:][is_repeat] = STUTTER
    return tokens, np.diff(words.offsets)
