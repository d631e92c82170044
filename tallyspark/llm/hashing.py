"""Hashes of words and word sequences for whole Arrow batches at once, in numpy.

A word's hash is a polynomial over its bytes modulo 2**64, with a random value for each byte, found
from running sums; a sequence's hash is a polynomial over its words. Both are then mixed. The random
values come from a fixed seed, so all tasks and runs agree.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U = np.uint64
_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(1, 2**64, 256, U)
BASE, STEP = (int(x) | 1 for x in _random.integers(0, 2**64, 2, U))
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over all output bits."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> U(shift))) * U(factor)
    return x ^ (x >> U(33))


@lru_cache(8)
def powers(base: int, bits: int) -> np.ndarray:
    """base ** i modulo 2**64 for i under 2 ** bits."""
    return np.cumprod(np.concatenate([np.ones(1, U), np.full((1 << bits) - 1, base, U)]))


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, bounds): words ``bounds[i]`` to ``bounds[i + 1]`` are text i's."""
    data = np.frombuffer(b"\n".join([x or b"" for x in texts]) + b"\n", np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    edges = np.concatenate([[0] * (not space[0]), edges]).astype(np.int64)
    starts, ends = edges[::2], edges[1::2]
    bits = max(19, len(data).bit_length())
    sums = np.concatenate([np.zeros(1, U), np.cumsum(BYTE_VALUES[data] * powers(BASE, bits)[: len(data)])])
    inverse = powers(pow(BASE, -1, 2**64), bits)
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(U))
    text_ends = np.cumsum([len(x or b"") + 1 for x in texts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, text_ends)])


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; the last ``n - 1`` positions have none."""
    size = max(0, len(words) - n + 1)
    out = np.zeros(size, U)
    for i in range(n):
        out = out * U(STEP) + words[i : i + size]
    return mix(out)
