"""Non-recursive suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016).

The algorithm processes suffix groups sequentially. To reduce interpreter overhead, it is vectorised across many
independent texts, called lanes: each step processes the current group of every lane.
"""

from __future__ import annotations

import numpy as np

from needmap.llm.kernels.arrays import ranges, runs


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the lanes ``data[offsets[i]:offsets[i + 1]]``, indexing ``data``."""
    lengths = np.diff(offsets) + 1
    symbols = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
    lane_ids = np.arange(len(lengths)).repeat(lengths)
    groups = _SuffixGroups(lane_ids * 257 + symbols)
    steps = _group_by_lyndon_prefix(groups, symbols, lengths)

    # Each member consists of repeats of its group's prefix, followed by a smaller suffix whose group is already sorted.
    for slots, members, repeats, next_smaller in reversed(steps):
        sorted_members = members[
            np.lexsort((groups.slot[next_smaller], groups.first[members] + repeats))
        ]
        groups.order[slots], groups.slot[sorted_members] = sorted_members, slots
    order = groups.order[symbols[groups.order] > 0]
    return order - lane_ids[order]


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, symbols: np.ndarray, lengths: np.ndarray
) -> list[tuple]:
    """Process groups in descending order, appending each group's prefix to that of its previous smaller suffixes.

    Unprocessed suffixes are kept in a doubly linked list in text order. Members that are adjacent in the list form a
    chain, and the node before a chain is the previous smaller suffix of all its members.
    """
    prev_link = np.arange(len(symbols)) - 1
    next_link = np.arange(len(symbols)) + 1
    upper = lengths.cumsum()
    lower = upper - lengths + 1
    steps = []
    while (is_active := upper > lower).any():
        end, lower = upper[is_active], lower[is_active]
        upper = groups.first[groups.order[end - 1]]
        slots = ranges(upper, end - upper)
        members = np.sort(groups.order[slots])

        heads = np.append(True, prev_link[members[1:]] != members[:-1]).nonzero()[0]
        tails = np.append(heads[1:], len(members)) - 1
        chain_lengths = tails - heads + 1
        prev_smaller = prev_link[members[heads]]
        next_smaller = next_link[members[tails]]
        next_link[prev_smaller], prev_link[next_smaller] = next_smaller, prev_smaller
        steps.append(
            (
                slots,
                members,
                tails.repeat(chain_lengths) - np.arange(len(members)),
                next_smaller.repeat(chain_lengths),
            )
        )

        in_lane = symbols[prev_smaller] > 0
        groups.promote(prev_smaller[in_lane], chain_lengths[in_lane])
    return steps


class _SuffixGroups:
    """An ordered partition of the suffixes. Each group is an interval of ``order`` identified by its ``first`` slot."""

    def __init__(self, keys: np.ndarray):
        self.order = keys.argsort()
        self.slot, self.first, self.end = (np.empty_like(self.order) for _ in range(3))
        group_starts, sizes = runs(keys[self.order])
        self.slot[self.order] = np.arange(len(keys))
        self.first[self.order] = group_starts.repeat(sizes)
        self.end[group_starts] = group_starts + sizes

    def promote(self, suffixes: np.ndarray, levels: np.ndarray) -> None:
        """Move ``suffixes`` into new groups directly after their old ones, one group per level in ascending order."""
        keys = self.first[suffixes] * len(self.order) + levels
        sort_order = keys.argsort(kind="stable")
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        old_groups = self.first[suffixes]
        group_starts, counts = runs(old_groups)
        old_groups = old_groups[group_starts]
        self.end[old_groups] = new_ends = self.end[old_groups] - counts

        sources = self.slot[suffixes]
        targets = ranges(new_ends, counts)
        self.order[sources] = -1
        displaced = self.order[targets]
        displaced = displaced[displaced >= 0]
        free_slots = sources[sources < new_ends.repeat(counts)]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[targets], self.slot[suffixes] = suffixes, targets

        group_starts, sizes = runs(keys)
        group_starts = targets[group_starts]
        self.first[suffixes], self.end[group_starts] = (
            group_starts.repeat(sizes),
            group_starts + sizes,
        )
