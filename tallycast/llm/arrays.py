"""Helpers for the flat arrays that store the words or tokens of many documents within a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def random_bits(seeds: np.ndarray, draw_index: np.ndarray | int) -> np.ndarray:
    """Return the 64-bit value at zero-based ``draw_index`` in each seed's SplitMix64 stream."""
    bits = (
        seeds.view(np.uint64)
        + (np.atleast_1d(draw_index) + 1).view(np.uint64) * _INCREMENT
    )
    bits ^= bits >> 30
    bits *= _MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= _MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def select(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter flattened lists by a boolean mask, returning the selected values and their new offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Plain ``np.unique`` uses hashing, which is many times slower."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes and their original indices.

    Sorting with the indices packed into the low bits is several times faster than ``np.argsort``. The few
    hashes that differ only in those bits are reordered in a second pass.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= index_mask
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        is_tied = ~is_run_start(sorted_hashes & ~index_mask)
        tie_indices = np.flatnonzero(is_tied | np.roll(is_tied, -1))
        tie_order = tie_indices.take(
            np.argsort(sorted_hashes.take(tie_indices), kind="stable")
        )
        sorted_hashes[tie_indices], order[tie_indices] = sorted_hashes.take(
            tie_order
        ), order.take(tie_order)
    return sorted_hashes, order


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and each input's index into that array."""
    sorted_hashes, order = sort_hashes(hashes)
    is_first = is_run_start(sorted_hashes)
    codes = np.empty(len(hashes), np.min_scalar_type(len(hashes)))
    codes[order] = np.cumsum(is_first, dtype=codes.dtype) - 1
    del order
    return sorted_hashes[is_first], codes


def lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array, returning a mask of the keys found and their indices in the array."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def pack(values: np.ndarray) -> bytes:
    """Compress integers with Zstandard, splitting them into byte planes so that small values compress well."""
    planes = (
        np.ascontiguousarray(values)
        .reshape(-1)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T
    )
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpack(packed: bytes, dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.column_stack(planes).view(dtype).reshape(-1)


def chunk_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], max_size: int
) -> Iterator[list[T]]:
    """Yield chunks of consecutive items with total size up to ``max_size``. An oversized item gets its own chunk."""
    chunk, chunk_size = [], 0
    for item in items:
        item_size = size_fn(item)
        if chunk and chunk_size + item_size > max_size:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(item)
        chunk_size += item_size
    if chunk:
        yield chunk
