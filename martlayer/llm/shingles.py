"""Sets of hashed word shingles, and signatures by which similar sets meet."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

BAND_GROWTH = 1.5
PART_BYTES = 1 << 18
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LETTER_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, FACTOR), np.full(size, INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """For each whole text the sorted distinct hashes of its runs of ``words`` words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with
    fewer words has one shingle, all its words; one without words has none. Working
    memory is about a hundred times the text at hand, so few texts are taken at a time.
    """
    sets: list[np.ndarray] = []
    part, held = [], 0
    for text in texts:
        coded = (text or "").encode()
        if held and held + len(coded) > PART_BYTES:
            sets += _sets_of_part(part, words)
            part, held = [], 0
        part.append(coded)
        held += len(coded)
    return sets + _sets_of_part(part, words)


def _sets_of_part(coded: list[bytes], words: int) -> list[np.ndarray]:
    letters = LOWER[np.frombuffer(b"".join(c + b"\n" for c in coded), np.uint8)]
    inside = ~SPACE[letters]
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edge[::2], edge[1::2]
    up, down = powers(1 << len(letters).bit_length())
    upto = np.concatenate([[np.uint64(0)], np.cumsum(LETTER_CODES[letters] * up[:len(letters)])])
    hashed = mixed((upto[ends] - upto[starts]) * down[starts])
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(c) + 1 for c in coded]))
    runs = hashed[:max(len(hashed) - words + 1, 0)].copy()
    for k in range(1, words):
        runs = runs * FACTOR + hashed[k:k + len(runs)]
    runs = mixed(runs)
    sets = []
    for first, last in zip(bounds, bounds[1:]):
        if last - first >= words:
            sets.append(np.unique(runs[first:last - words + 1]))
        else:
            whole = np.array([last - first] if last > first else [], np.uint64)
            for h in hashed[first:last]:
                whole = whole * FACTOR + h
            sets.append(mixed(whole))
    return sets


def most_apart(both: int, percent: int) -> int:
    """Most elements that are in one of two sets only, given the sum of their sizes and their similarity."""
    return both * (100 - percent) // (100 + percent)


@lru_cache(maxsize=None)
def band(size: int, percent: int) -> tuple[int, int, int]:
    """Largest set size of the band that ``size`` falls in, its number of blocks, and how
    many of them agree at least in two similar sets."""
    top = 1
    while top < size:
        top = math.ceil(top * BAND_GROWTH)
    apart = most_apart(2 * top, percent)
    low, blocks = top / BAND_GROWTH * percent / 100, apart + 1
    while apart:
        empty = blocks * math.exp(-low / blocks)
        if blocks - apart - 1 >= empty + 2 * math.sqrt(empty) or blocks > 2 * apart + 2:
            break
        blocks += 1
    return top, blocks, blocks - apart


@lru_cache(maxsize=256)
def block_bounds(blocks: int) -> np.ndarray:
    return np.array([(k << 64) // blocks for k in range(blocks)], np.uint64)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Values of which two sets with ``percent`` similarity or more share one at least.

    Shingles fall into blocks by hash. Two similar sets differ in fewer elements than
    there are blocks, so some blocks are equal in both, and a block's signature is the
    sum of its elements. Blocks that are empty give none; a set with so many of them that
    it could agree with another in empty blocks only is dealt into blocks once more.
    """
    out = []
    size = len(shingles)
    for top, blocks, agree in sorted({band(size, percent), band(size * 100 // percent, percent)}) if size else []:
        if blocks == 1:
            continue  # only equal sets are similar
        values, turn = shingles, 0
        while True:
            starts = np.searchsorted(values, block_bounds(blocks))
            full = np.diff(starts, append=size) > 0
            sums = np.add.reduceat(mixed(values + np.uint64(1)), starts[full])
            out.append(mixed(sums + mixed(np.flatnonzero(full).astype(np.uint64) + np.uint64((top << 24) + (turn << 56)))))
            if (~full).sum() < agree:
                break
            turn += 1
            values = np.sort(mixed(shingles + np.uint64(turn)))
    return np.concatenate(out) if out else np.empty(0, np.uint64)
