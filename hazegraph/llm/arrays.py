"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def parent_indices(lengths) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.arange(len(lengths)).repeat(lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always True."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each run, given a mask of run starts."""
    offsets = np.concatenate((is_run_start.nonzero()[0], (len(is_run_start),)))
    return offsets[:-1], offsets[1:] - offsets[:-1]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively so that the high bits depend on all input bits."""
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_BASE)


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the most significant bits of each hash as a table index."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def span_hashes(symbols: np.ndarray, starts, ends) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each `symbols[start:end]`; bounds are arrays or slices."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers(_BASE, len(symbols)), out=prefix_sums[1:])
    return mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts])
        * _powers(_INVERSE_BASE, len(prefix_sums))[starts]
    )


def ngram_hashes(symbols: np.ndarray, orders: tuple[int, ...]) -> Iterator[np.ndarray]:
    """For each order, yield the n-gram hash at every position of zero-padded, unsigned `symbols`."""
    padded = np.concatenate((symbols, np.zeros(max(orders), symbols.dtype)))
    hashes = np.ones(len(symbols), np.uint64)
    for offset in range(max(orders)):
        hashes = (hashes + padded[offset : offset + len(symbols)]) * np.uint64(_BASE)
        if offset + 1 in orders:
            yield hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
