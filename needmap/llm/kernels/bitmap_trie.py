"""Build prefix tries for a shard of conversations using vertical bitmaps, each stored as a single Python integer."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

TURN_KEY_BYTES = 16


class Section(NamedTuple):
    """Consecutive turns of a conversation, with their concatenated keys in ``path`` and word counts in ``words``.

    ``start`` is the number of preceding turns and ``stem`` is their combined key. ``leaves_below`` and ``saved_below``
    are the amounts that later sections contribute to the totals of the node where this section ends.
    """

    conv_id: int
    start: int
    stem: bytes
    path: bytes
    words: Sequence[int]
    leaves_below: int
    saved_below: int


def build_shard_nodes(sections: Sequence[Section]) -> list[dict]:
    """Build one trie per stem and return all nodes. ``sections`` must be sorted by stem and path.

    Only prefixes of the first and last sections can also occur in other shards. Those boundary nodes get a ``node``
    key, which their children reference as ``parent``.
    """
    rows = sorted(sections)
    boundary_mask = 1 << rows.index(sections[0]) | 1 << rows.index(sections[-1])
    turn_keys = [
        [
            row.path[pos : pos + TURN_KEY_BYTES]
            for pos in range(0, len(row.path), TURN_KEY_BYTES)
        ]
        for row in rows
    ]
    roots = defaultdict(int)
    postings = defaultdict(int)
    for bit, row_keys in enumerate(turn_keys):
        roots[rows[bit].stem] |= 1 << bit
        for posting_key in enumerate([*row_keys, None]):
            postings[posting_key] |= 1 << bit

    nodes = []
    parents = []
    stack = [({}, 0, member_mask) for member_mask in roots.values()]
    while stack:
        parent, depth, member_mask = stack.pop()
        first_index, terminal_mask = _lowest_set_bit(
            member_mask
        ), member_mask & postings.get((depth, None), 0)
        first_row, terminal_rows = rows[first_index], [
            rows[bit] for bit in _iter_set_bits(terminal_mask)
        ]
        n_words, turn_key = (
            (first_row.words[depth - 1], turn_keys[first_index][depth - 1])
            if depth
            else (0, first_row.stem)
        )
        node = {
            "conv_id": first_row.conv_id,
            "depth": first_row.start + depth,
            "parent_conv_id": parent.get("conv_id"),
            "n_words": n_words,
            "n_convs": member_mask.bit_count(),
            "n_children": 0,
            "n_leaves": (member_mask == terminal_mask)
            + sum(row.leaves_below for row in terminal_rows),
            "saved_tokens": (member_mask.bit_count() - 1) * n_words
            + sum(row.saved_below for row in terminal_rows),
            "ends": [row.conv_id for row in terminal_rows],
            "node": (
                hashlib.sha256(parent.get("node", b"") + turn_key).digest()
                if member_mask & boundary_mask
                else None
            ),
            "parent": parent.get("node"),
        }
        remaining_mask = member_mask ^ terminal_mask
        while remaining_mask:
            child_mask = (
                member_mask
                & postings[depth, turn_keys[_lowest_set_bit(remaining_mask)][depth]]
            )
            stack.append((node, depth + 1, child_mask))
            remaining_mask ^= child_mask
        nodes.append(node)
        parents.append(parent)

    for node, parent in zip(reversed(nodes), reversed(parents)):
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    return nodes


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield _lowest_set_bit(bitset)
        bitset &= bitset - 1
