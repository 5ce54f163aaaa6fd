"""Vectorised words: a fingerprint for each word of many texts, and rolling ones for runs of words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stormdesk.llm.frames import binary

_FACTOR = 0x9E3779B97F4A7C15
_WORD_FACTOR = 0xC2B2AE3D27D4EB4F


def _alphabet(kept: range | list[int], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """What each byte counts as inside a word, and whether it belongs to a word."""
    inside = np.zeros(256, bool)
    inside[kept] = True
    folded = np.arange(256, dtype=np.uint8)
    if lower:
        folded[0x41:0x5B] += 0x20
    return folded, inside


# Words between ASCII white space, as they are; and lower-cased words of ASCII
# letters, digits and all characters beyond ASCII.
SPACED = _alphabet([b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D])
FOLDED = _alphabet([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)], lower=True)


@dataclass
class Words:
    """The words of some texts.

    Text k has the words `bounds[k]` to `bounds[k + 1]` and the bytes
    `edges[k]` to `edges[k + 1]` of `data`.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    data: np.ndarray

    def phrase(self, first: int, size: int) -> bytes:
        """The bytes of `size` words from `first` on, joined by one space."""
        data, starts, ends = self.data, self.starts, self.ends
        return b" ".join(data[starts[k] : ends[k]].tobytes() for k in range(first, first + size))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def scan(texts: pa.Array, alphabet: tuple[np.ndarray, np.ndarray]) -> Words:
    """Find the words of each text over an alphabet, `SPACED` or `FOLDED`."""
    raw, edges = binary(texts)
    data, inside = alphabet[0][raw], alphabet[1][raw]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[edges[:-1][edges[:-1] < len(raw)]] = False
    after[edges[1:][edges[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    sizes = ends - starts
    if len(starts):
        first = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
        values = data[inside].astype(np.uint64) + np.uint64(1)
        values *= _powers(int(sizes.max()))[place]
        hashes = mixed(np.add.reduceat(values, first))
    else:
        hashes = np.empty(0, np.uint64)
    return Words(hashes, starts, ends, np.searchsorted(starts, edges), edges, data)


def _powers(size: int) -> np.ndarray:
    factors = np.full(size, _WORD_FACTOR, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint for each `size` consecutive words, by the place of the first.

    Runs of 1, 2, 4 and more words are joined, so the work grows with the
    logarithm of `size`.
    """
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    out, held, block, width = None, 0, hashes, 1
    while size:
        factor = np.uint64(pow(_FACTOR, width, 1 << 64))
        if size & 1:
            if out is None:
                out = block
            else:
                rest = block[held:]
                out = out[: len(rest)] * factor + rest[: len(out)]
            held += width
        size >>= 1
        if size:
            block = block[:-width] * factor + block[width:]
            width *= 2
    return mixed(out)
