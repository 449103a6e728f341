"""Minimal perfect hashing of 64-bit codes: n distinct codes get the slots 0 to n - 1.

Each level has a bit table of about twice the codes still without a slot. A code that is alone at its
place sets the bit there; codes that collide go on to the next level. A code's slot is the number of set
bits before its own. A lookup tries one bit a level, about 1.6 on average, however many codes there are.
"""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15


def mix(codes: np.ndarray, seed: int) -> np.ndarray:
    """Scramble 64-bit codes; different codes stay different."""
    x = codes + np.uint64((seed + 1) * _STEP % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_levels(codes: np.ndarray) -> list[bytes]:
    """Bit tables of the levels for distinct ``codes``."""
    levels: list[bytes] = []
    while len(codes):
        size = -(-2 * len(codes) // 8) * 8
        at = (mix(codes, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        codes = codes[~alone[at]]
    return levels


def find_slots(levels: list[bytes], codes: np.ndarray) -> np.ndarray:
    """The slot of each code; -1, or any slot, for a code that was not among those built from."""
    slots, open_codes, before = np.full(len(codes), -1, np.int64), np.arange(len(codes)), 0
    for number, level in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(level, np.uint8)).astype(bool)
        ranks = np.cumsum(bits)
        at = (mix(codes[open_codes], number) % np.uint64(len(bits))).astype(np.int64)
        hit = bits[at]
        slots[open_codes[hit]] = before + ranks[at[hit]] - 1
        open_codes, before = open_codes[~hit], before + int(ranks[-1])
    return slots
