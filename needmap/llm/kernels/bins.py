"""First-fit bin packing in logarithmic time per item."""

from __future__ import annotations


class TournamentTree:
    """Binary tree whose leaves are bins and whose nodes store the maximum remaining capacity in their subtree."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_leaves = 1
        self.room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it and return (bin index, offset within the bin).

        ``size`` must not exceed the bin capacity.
        """
        if self.room[1] < size:
            self._double()
        free_space, node = self.room, 1
        while node < self.n_leaves:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self.n_leaves, self.capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        leaves = self.room[self.n_leaves :] + [self.capacity] * self.n_leaves
        self.n_leaves, self.room = len(leaves), [0] * len(leaves) + leaves
        for node in reversed(range(1, self.n_leaves)):
            self.room[node] = max(self.room[2 * node], self.room[2 * node + 1])
