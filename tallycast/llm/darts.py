"""DartMinHash signatures of weighted shingle sets (Christiani 2020).

Each possible element maps to a quadrant with a weight axis and a time axis, divided into unit regions.
A hash of the element and the region determines the number and positions of its darts (random points), so
darts are consistent across documents. A dart is a hit if it falls below the element's weight in the document.
Each dart is assigned to one signature coordinate, which stores the minimum hit time. Two documents then
match in a coordinate with a probability equal to their weighted Jaccard similarity.

The time axis is scanned only until all coordinates are filled, so a signature of k coordinates costs
O(total weight + k log k) rather than k hashes per element.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallycast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    random_bits,
    concat_ranges,
    is_run_start,
)
from tallycast.llm.words import Words

# Lookup table from a 16-bit random value to a region's dart count, Poisson distributed with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_N_DARTS = np.searchsorted(_POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16).astype(
    np.uint8
)
_NO_HIT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles per text, as parallel arrays of text index (``owners``), hash and occurrence count."""

    n_texts: int
    owners: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "Shingles":
        """Build shingles of ``n_words`` lower-cased words. A shorter or empty text yields a single shingle."""
        words = Words.of(texts)
        word_hashes = (
            words.respelled(pc.utf8_lower(words.spellings)).hashes().view(np.uint64)
        )
        lengths = np.diff(words.offsets)
        starts = lengths_to_offsets(np.maximum(lengths, n_words))
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = word_hashes.take(words.codes)

        window_hashes = np.zeros(len(padded) - n_words + 1, np.uint64)
        for position, multiplier in enumerate(random_bits(np.arange(n_words), 0) | 1):
            window_hashes += (
                padded[position : position + len(window_hashes)] * multiplier
            )
        n_shingles = np.diff(starts) - n_words + 1
        hashes = window_hashes.take(concat_ranges(starts[:-1], n_shingles))
        offsets = lengths_to_offsets(n_shingles)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()

        is_first = is_run_start(hashes)
        is_first[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_first)
        return cls(
            len(texts),
            offsets_to_parent_indices(offsets)[run_starts],
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)),
        )

    @property
    def weights(self) -> np.ndarray:
        return log_tf_weights(self.counts)

    @property
    def total_weights(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.n_texts)


def log_tf_weights(counts: np.ndarray) -> np.ndarray:
    """Return 1 + ln(count), or 0 for a zero count. Log scaling keeps a repeated line from dominating a text."""
    return (counts > 0) + np.log(np.maximum(counts, 1))


def compute_signatures(shingles: Shingles, n_coordinates: int) -> np.ndarray:
    """Return the minimum hit time for each text and coordinate. The time identifies the dart."""
    weights = shingles.weights
    n_strips = np.ceil(weights).astype(np.int64)
    lower_bounds = concat_ranges(0, n_strips)
    text_indices = np.repeat(shingles.owners, n_strips)
    seeds = random_bits(np.repeat(shingles.hashes, n_strips), lower_bounds)
    thresholds = (
        np.minimum(np.repeat(weights, n_strips) - lower_bounds, 1) * (2**16 - 1)
    ).astype(np.uint16)

    min_times = np.full((shingles.n_texts, n_coordinates), _NO_HIT)
    next_step = np.zeros(shingles.n_texts, np.int64)
    total_weights = shingles.total_weights
    target_hits = n_coordinates * max(math.log(n_coordinates), 1)
    while len(text_indices):
        n_steps = np.ceil(target_hits / total_weights).astype(np.int64)
        strips, coordinates, times = _generate_darts(
            seeds,
            thresholds,
            next_step[text_indices],
            n_steps[text_indices],
            n_coordinates,
        )
        np.minimum.at(
            min_times.reshape(-1),
            text_indices.take(strips) * n_coordinates + coordinates,
            times,
        )

        unfilled = np.flatnonzero((min_times == _NO_HIT).any(axis=1)[text_indices])
        text_indices = text_indices[unfilled]
        seeds = seeds[unfilled]
        thresholds = thresholds[unfilled]
        next_step = next_step + n_steps
        target_hits = 2 * n_coordinates
    return min_times


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive coordinates to a 64-bit key."""
    bands = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    keys = random_bits(np.arange(n_bands), 0)
    for row in range(bands.shape[2]):
        keys = random_bits(keys ^ bands[:, :, row], row)
    return keys.view(np.int64)


def _generate_darts(
    seeds: np.ndarray,
    thresholds: np.ndarray,
    first_step: np.ndarray,
    n_steps: np.ndarray,
    n_coordinates: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the strip index, coordinate and time of each dart in the given time steps of unit-width weight strips.

    A dart's 64 bits encode its coordinate (16), its height in the strip (16) and its time in the step (32).
    """
    steps = concat_ranges(first_step, n_steps)
    region_seeds = random_bits(np.repeat(seeds, n_steps), steps)
    dart_offsets = lengths_to_offsets(
        _N_DARTS.take((region_seeds >> 48).view(np.int64))
    )
    regions = offsets_to_parent_indices(dart_offsets)
    darts = random_bits(
        region_seeds.take(regions), np.arange(len(regions)) - dart_offsets.take(regions)
    )

    strips = offsets_to_parent_indices(lengths_to_offsets(n_steps)).take(regions)
    times = steps.take(regions) << 32 | (darts & 0xFFFFFFFF).view(np.int64)
    times[(darts >> 32).astype(np.uint16) > thresholds.take(strips)] = _NO_HIT
    return strips, ((darts >> 48) * n_coordinates >> 16).view(np.int64), times
