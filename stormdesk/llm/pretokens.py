"""Split text for byte-level byte-pair encoding, and merge the symbols of one piece."""

from __future__ import annotations

import re
from collections.abc import Iterable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The published split pattern of the GPT-2 family of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
split = regex.compile(PATTERN).findall

# Unicode white space other than the blank itself, for Python and for Arrow.
_SPACES = "\\t-\\r\x85\xa0  -     　"
_BEFORE_WORD = re.compile(f" (?=[^ {_SPACES}])")
_RUN = f" (?:[ {_SPACES}]|$)"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabulary files.

    Visible Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(rest)) for b in range(256)]


def units(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct stretches between blanks, and each text as numbers of them.

    The split pattern always starts a new piece at a blank before a visible
    character, so texts can be cut there and each distinct stretch split once.
    Text k is `codes[bounds[k] : bounds[k + 1]]`; joined, its stretches give
    the text back. A null text is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    odd = np.flatnonzero(pc.match_substring_regex(texts, _RUN).to_numpy(zero_copy_only=False))
    plain = texts
    if len(odd):
        mask = np.zeros(len(texts), bool)
        mask[odd] = True
        plain = pc.if_else(pa.array(mask), "", texts)
    parts = pc.split_pattern(plain, " ")
    bounds = parts.offsets.to_numpy().astype(np.int64)
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    names = [" " + x for x in coded.dictionary.to_pylist()]
    known: dict[str, int] = {}

    def number(name: str) -> int:
        if name not in known:
            known[name] = len(names)
            names.append(name)
        return known[name]

    bounds -= bounds[0] if len(bounds) else 0
    words = coded.dictionary
    leading = codes[bounds[:-1]]
    heads = {code: number(words[code].as_py()) for code in np.unique(leading).tolist()}
    codes[bounds[:-1]] = [heads[code] for code in leading.tolist()]
    if len(odd):
        pieces, last = [], 0
        sizes = np.diff(bounds)
        for row in odd.tolist():
            text = texts[row].as_py()
            cuts = [0, *(m.start() for m in _BEFORE_WORD.finditer(text)), len(text)]
            own = [number(text[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]
            pieces += [codes[last : bounds[row]], np.array(own, np.int64)]
            last, sizes[row] = bounds[row + 1], len(own)
        codes = np.concatenate([*pieces, codes[last:]])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
    return names, codes, bounds


def merge_table(pairs: Iterable[tuple[int, int, int, int]]) -> dict[int, int]:
    """The merges of a vocabulary, packed for `merge`, from (left, right, rank, joined symbol).

    Symbols and ranks are numbers below 2**20.
    """
    return {left << 20 | right: rank << 20 | joined for left, right, rank, joined in pairs}


def merge(symbols: list[int], table: dict[int, int]) -> int:
    """Join neighbouring symbols, the lowest rank first and the leftmost among equals.

    `symbols` is changed in place: a joined symbol stays at its first place
    and leaves -1 at the others. Returns the number of merges. A heap holds
    the pairs and a linked list the neighbours, so the time grows with
    n log n for n symbols.
    """
    size, rank = len(symbols), table.get
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    pairs = [rank(a << 20 | b, -1) for a, b in zip(symbols, symbols[1:])]
    pairs.append(-1)
    heap = [pair << 32 | i for i, pair in enumerate(pairs) if pair >= 0]
    heapify(heap)
    merges = 0
    while heap:
        lowest = heappop(heap)
        i, pair = lowest & 0xFFFFFFFF, lowest >> 32
        if pairs[i] != pair:
            continue  # one of the two has been joined since
        merges += 1
        joined = symbols[i] = pair & 0xFFFFF
        gone = after[i]
        symbols[gone] = pairs[gone] = pairs[i] = -1
        right = after[i] = after[gone]
        if right < size:
            before[right] = i
            new = rank(joined << 20 | symbols[right])
            if new is not None:
                pairs[i] = new
                heappush(heap, new << 32 | i)
        left = before[i]
        if left >= 0:
            new = pairs[left] = rank(symbols[left] << 20 | joined, -1)
            if new >= 0:
                heappush(heap, new << 32 | left)
    return merges
