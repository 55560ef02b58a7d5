"""A bulk-loaded counting quotient filter (Pandey, Bender, Johnson and Patro, SIGMOD 2017).

A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run that starts at the home slot or is shifted to
the right of it. Three metadata bits per slot mark occupied home slots, run ends and counter slots.
A counter slot holds one digit of the preceding remainder's count; a count of one needs no counter.
Scanning the slots from left to right recovers all fingerprints in sorted order, so filters of any
size can be merged losslessly.
"""

import math
import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hazegraph.llm.arrays import lengths_to_offsets, changes, concat_ranges

_MAX_LOAD = 0.9
_HEADER = "<BBQ"


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints, each `bits` bits wide (at most 63)."""

    bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> "QuotientFilter":
        """Build a filter that counts the given fingerprints."""
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merged(cls, filters: Sequence["QuotientFilter"]) -> "QuotientFilter":
        """Merge the filters into a new one sized to fit, summing the counts per fingerprint."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        # The stable sort is a merge sort, which benefits from each filter already being sorted.
        order = fingerprints.argsort(kind="stable")
        group_starts = np.flatnonzero(changes(fingerprints[order]))
        totals = np.add.reduceat(counts[order], group_starts)
        return cls._from_sorted(
            fingerprints[order[group_starts]], totals, filters[0].bits
        )

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        min_slots = len(counts) + np.count_nonzero(counts > 1)
        remainder_bits = max(
            1, bits - max(1, math.ceil(min_slots / _MAX_LOAD).bit_length())
        )
        quotients = fingerprints >> remainder_bits
        digit_mask = (1 << remainder_bits) - 1
        num_digits = -(-np.frexp(counts - 1)[1].astype(np.int64) // remainder_bits)
        offsets = lengths_to_offsets(1 + num_digits)[:-1]
        positions = np.maximum.accumulate(quotients - offsets) + offsets

        num_slots = max(
            1 << (bits - remainder_bits), (positions + num_digits).max(initial=0) + 1
        )
        slots = np.zeros(num_slots, np.int64)
        occupied, run_ends, counters = np.zeros((3, num_slots), bool)
        slots[positions] = fingerprints & digit_mask
        digit_positions = concat_ranges(positions + 1, num_digits)
        shifts = remainder_bits * (digit_positions - positions.repeat(num_digits) - 1)
        slots[digit_positions] = (
            (counts - 1).repeat(num_digits) >> shifts
        ) & digit_mask
        counters[digit_positions] = occupied[quotients] = True
        run_ends[(positions + num_digits)[np.roll(changes(quotients), -1)]] = True
        return cls(bits, remainder_bits, slots, occupied, run_ends, counters)

    def count(self, fingerprint: int) -> int:
        """Return a fingerprint's count. The n-th occupied home slot maps to the n-th run."""
        quotient, remainder = divmod(fingerprint, 1 << self.remainder_bits)
        if not self.occupied[quotient]:
            return 0
        run = np.count_nonzero(self.occupied[:quotient])
        ends = np.flatnonzero(self.run_ends)
        extra_count = 0
        for position in range(
            ends[run], max(quotient - 1, ends[run - 1] if run else -1), -1
        ):
            if self.counters[position]:
                extra_count = (extra_count << self.remainder_bits) | int(
                    self.slots[position]
                )
            elif self.slots[position] == remainder:
                return 1 + extra_count
            else:
                extra_count = 0
        return 0

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        run_indices = self.run_ends.cumsum() - self.run_ends
        in_use = self.occupied.cumsum() > run_indices
        positions = np.flatnonzero(in_use & ~self.counters)
        quotients = np.flatnonzero(self.occupied)[run_indices[positions]]

        counts = np.ones(len(positions), np.int64)
        digit_positions = np.flatnonzero(self.counters)
        entry_indices = np.searchsorted(positions, digit_positions) - 1
        shifts = self.remainder_bits * (digit_positions - positions[entry_indices] - 1)
        np.add.at(counts, entry_indices, self.slots[digit_positions] << shifts)
        return (quotients << self.remainder_bits) | self.slots[positions], counts

    def to_bytes(self) -> bytes:
        """Serialize the filter using `remainder_bits + 3` bits per slot."""
        planes = [self.occupied, self.run_ends, self.counters]
        planes += [(self.slots >> bit) & 1 == 1 for bit in range(self.remainder_bits)]
        header = struct.pack(_HEADER, self.bits, self.remainder_bits, len(self.slots))
        return header + b"".join(np.packbits(plane).tobytes() for plane in planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        bits, remainder_bits, num_slots = struct.unpack_from(_HEADER, data)
        packed = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER))
        planes = np.unpackbits(
            packed.reshape(remainder_bits + 3, -1), axis=1, count=num_slots
        )
        slots = sum(
            plane.astype(np.int64) << bit for bit, plane in enumerate(planes[3:])
        )
        return cls(bits, remainder_bits, slots, *planes[:3].astype(bool))
