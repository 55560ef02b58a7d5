"""Non-recursive suffix array construction by Lyndon grouping (Baier, CPM 2016).

A group holds the suffixes that start with the same Lyndon word (its context) and occupies one
suffix array slot per member. Phase one processes the groups in descending order. It follows each
member's pointer to the previous smaller suffix, appends the member's context to that suffix's
context, and moves that suffix to a new group at the top of its old one. Phase two processes the
groups in ascending order and sorts their members by the rank of the suffix following the context.

Every suffix is visited a constant number of times, and sorting happens only within a group, as in
Bertram, Ellert and Fischer (ESA 2021). The groups of one text must be processed sequentially, so
the work is vectorized across texts: each NumPy call handles one group from every text.
"""

import numpy as np

from hazegraph.llm.arrays import (
    lengths_to_offsets,
    changes,
    parent_indices,
    concat_ranges,
    find_runs,
)


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as positions in `data`.

    `data` holds the concatenated bytes of the texts, and `lengths` the byte length of each text.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    # Terminate each text with a zero sentinel, which sorts before all of its symbols.
    symbols = np.insert(data.astype(np.uint16) + 1, np.cumsum(lengths), 0)
    groups = _SuffixGroups(symbols, lengths_to_offsets(lengths + 1))
    groups.refine()
    order = groups.emit()
    return np.delete(order, groups.text_bounds[:-1]) - parent_indices(lengths)


class _SuffixGroups:
    """Lyndon groups for all texts. A group's ID is its lowest suffix array slot."""

    def __init__(self, symbols: np.ndarray, text_bounds: np.ndarray):
        n_symbols = len(symbols)
        self.text_bounds = text_bounds
        self.order = np.empty(n_symbols, np.int32)
        for start, end in zip(text_bounds[:-1], text_bounds[1:]):
            self.order[start:end] = start + symbols[start:end].argsort(kind="stable")

        # Indexed by position: group ID, previous unprocessed position, end of the context, and
        # end of the last consecutive repetition of that context.
        self.group = np.empty(n_symbols, np.int32)
        self.previous = np.roll(np.arange(n_symbols, dtype=np.int32), 1)
        self.context_end = np.arange(1, n_symbols + 1, dtype=np.int32)
        self.repeats_end = np.empty(n_symbols, np.int32)

        # Indexed by group: size, and offset and length in `roster`, an append-only member list
        # that retains stale entries. Indexed by slot: the group that ends at that slot.
        self.size = np.zeros(n_symbols, np.int32)
        self.listed_at = np.empty(n_symbols, np.int32)
        self.listed = np.empty(n_symbols, np.int32)
        self.group_ending = np.empty(n_symbols, np.int32)
        self.roster = np.empty(2 * n_symbols, np.int32)
        self.roster_used = 0

        is_group_start = changes(symbols[self.order])
        is_group_start[text_bounds[:-1]] = True
        slots, sizes = find_runs(is_group_start)
        self._open(slots, sizes, self.order, slots)

    def refine(self) -> None:
        """Process groups in descending order until every context is a longest Lyndon prefix."""
        low_slots = self.text_bounds[:-1]
        high_slots = self.text_bounds[1:] - 1
        while (is_active := high_slots > low_slots).any():
            low_slots = low_slots[is_active]
            group_ids = self.group_ending.take(high_slots[is_active])
            members = self._members(group_ids)
            self.order[concat_ranges(group_ids, self.size.take(group_ids))] = members
            self._move_up(*self._extend_previous(members))
            high_slots = group_ids - 1

    def emit(self) -> np.ndarray:
        """Sort each group's members, in ascending group order, and return the full suffix order.

        Members with fewer repetitions of the context sort first. Ties are broken by the suffix
        after the repetitions, which belongs to a lower group and so is already ranked.
        """
        rank = self.group
        unsorted_groups = np.flatnonzero(self.size > 1)
        offsets, counts = find_runs(
            changes(np.searchsorted(self.text_bounds, unsorted_groups, "right"))
        )
        max_length = int(np.diff(self.text_bounds).max())
        for step in range(counts.max(initial=0)):
            group_ids = unsorted_groups.take(offsets[counts > step] + step)
            slots = concat_ranges(group_ids, self.size.take(group_ids))
            members = self.order.take(slots)
            next_suffixes = self.repeats_end.take(members)
            sort_keys = rank.take(members).astype(np.int64) * max_length + (
                next_suffixes - members
            )
            members = members.take(
                (sort_keys * max_length + rank.take(next_suffixes)).argsort(
                    kind="stable"
                )
            )
            self.order[slots] = members
            rank.put(members, slots)
        return self.order

    def _members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the positions currently in the given groups, in ascending order."""
        entry_counts = self.listed.take(group_ids)
        entries = self.roster.take(
            concat_ranges(self.listed_at.take(group_ids), entry_counts)
        )
        return entries[
            self.group.take(entries) == group_ids.repeat(entry_counts)
        ].astype(np.intp)

    def _extend_previous(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Append the members' contexts to those of their previous smaller suffixes.

        Returns those suffixes and the number of consecutive members appended to each.
        """
        previous = self.previous.take(members)
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = previous[1:] != members[:-1]
        run_starts, repeat_counts = find_runs(is_run_start)
        parents = previous.take(run_starts).astype(np.intp)
        ends = self.context_end.take(members.take(run_starts + repeat_counts - 1))
        self.context_end[parents] = ends
        self.previous.put(ends, parents)
        self.repeats_end[members] = ends.repeat(repeat_counts)
        return parents, repeat_counts

    def _move_up(self, parents: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move parents to new groups at the top of their old ones, by ascending repeat count."""
        keys = (self.group.take(parents).astype(np.int64) << 32) | repeat_counts
        sort_order = keys.argsort(kind="stable")
        keys = keys.take(sort_order)
        group_starts, n_moved = find_runs(changes(keys >> 32))
        old_groups = keys.take(group_starts) >> 32
        n_remaining = self.size.take(old_groups) - n_moved
        self.size[old_groups] = n_remaining
        self.group_ending[old_groups + np.maximum(n_remaining - 1, 0)] = old_groups
        offsets, sizes = find_runs(changes(keys))
        slots = (old_groups + n_remaining - group_starts).repeat(n_moved).take(
            offsets
        ) + offsets
        self._open(slots, sizes, parents.take(sort_order), offsets)

    def _open(
        self,
        slots: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Create a group at each slot from the slice of `members` given by its offset and size."""
        self.group[members] = slots.repeat(sizes)
        self.size[slots] = self.listed[slots] = sizes
        self.group_ending[slots + sizes - 1] = slots
        self.listed_at[slots] = offsets + self.roster_used
        self.roster[self.roster_used : self.roster_used + len(members)] = members
        self.roster_used += len(members)
