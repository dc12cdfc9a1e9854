"""Minimal perfect hashing with cascaded bit arrays (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

from __future__ import annotations

import numpy as np

from needmap.llm.kernels.arrays import mix64, lengths_to_offsets

BITS_PER_KEY = 4


class PerfectHash:
    """Maps each of n distinct 64-bit keys to a unique slot from 0 to n - 1, and any unknown key to slot n.

    Each level sets the bits that exactly one of its keys hashes to, and passes colliding keys to the next level. A
    key's slot is the rank of its bit (the number of set bits before it). ``keys`` stores the keys in slot order so that
    every lookup can be verified.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.unique(keys)
        self.levels, remaining = [], keys
        while len(remaining):
            n_words = 1 + BITS_PER_KEY * len(remaining) // 64
            positions = _bit_positions(remaining, len(self.levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            words = np.packbits(is_unique, bitorder="little").view("<u8")
            self.levels.append(
                (
                    words,
                    len(keys)
                    - len(remaining)
                    + lengths_to_offsets(np.bitwise_count(words)),
                )
            )
            remaining = remaining[~is_unique[positions]]
        self.keys = np.empty_like(keys)
        self.keys[self._unverified(keys)] = keys

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        slots = self._unverified(keys)
        return (
            np.where(self.keys[slots] == keys, slots, len(self)) if len(self) else slots
        )

    def _unverified(self, keys: np.ndarray, level: int = 0) -> np.ndarray:
        if level == len(self.levels) or not len(keys):
            return np.zeros(len(keys), np.int64)
        words, ranks = self.levels[level]
        positions = _bit_positions(keys, level, len(words))
        word_idx = positions >> 6
        shifted_words = words[word_idx] >> (positions & 63).view(np.uint64)
        slots = ranks[word_idx + 1] - np.bitwise_count(shifted_words)
        unresolved = np.flatnonzero(shifted_words & 1 == 0)
        slots[unresolved] = self._unverified(keys[unresolved], level + 1)
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = mix64(keys.view(np.uint64) + (level * 0x9E3779B97F4A7C15) % (1 << 64))
    return ((hashes >> 32) * (64 * n_words) >> 32).view(np.int64)
