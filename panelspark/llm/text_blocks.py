"""Vectorised word and character hashing over Arrow string columns.

Python workers receive text as Arrow buffers. These helpers hash all words of many documents
with a few NumPy passes over those bytes, so no Python string is made per word. Texts are
taken in blocks of about ``BLOCK`` bytes, which bounds memory; blocks end where a document
or a word ends, so every word of every text is seen whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64
_tables: dict[str, np.ndarray] = {}

#: Lower-cases A-Z and keeps every other byte; white space is space, tab, line feed, VT, FF, CR.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[[9, 10, 11, 12, 13]] = 32
#: As PLAIN, and turns ASCII punctuation and control characters into white space.
LOOSE = PLAIN.copy()
LOOSE[[b for b in range(128) if not chr(b).isalnum()]] = 32


def fold(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Bytes mapped through ``table``; LOOSE also lower-cases the accented Latin-1 capitals."""
    out = table[data]
    if table is LOOSE and len(out) > 1:
        after = out[1:]
        capital = (out[:-1] == 0xC3) & (after >= 0x80) & (after <= 0x9E) & (after != 0x97)
        after[capital] += 32
    return out


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_tables.get("up", ())) < n:
        size = max(n, BLOCK + 4096)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
    return _tables["up"], _tables["down"]


def text_buffers(column) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than rows) and bytes of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0:
        offsets = np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets, data


def text_blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts together hold about BLOCK bytes; a longer text stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def _hash_piece(folded: np.ndarray, starts_of_texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of one piece; a text's first byte always begins a word."""
    word = folded != 32
    begin = word.copy()
    begin[1:] &= ~word[:-1]
    heads = starts_of_texts[starts_of_texts < len(folded)]
    begin[heads] |= word[heads]
    starts = np.flatnonzero(begin)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), starts
    up, down = _powers(len(folded) + 1)
    total = np.zeros(len(folded) + 1, dtype=np.uint64)
    np.cumsum((folded.astype(np.uint64) + _U(1)) * word * up[:len(folded)], out=total[1:])
    ends = np.append(starts[1:], len(folded))
    return mix((total[ends] - total[starts]) * down[starts]), starts


def word_hashes(offsets: np.ndarray, data: np.ndarray, table: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the given texts in order, and the number of words of each text."""
    first, last = int(offsets[0]), int(offsets[-1])
    hashes, places = [], []
    at = first
    while at < last:
        end = min(at + BLOCK, last)
        while end < last:
            tail = np.flatnonzero(table[data[max(at, end - 65536):end]] == 32)
            if len(tail):
                end = max(at, end - 65536) + int(tail[-1]) + 1
                break
            end = min(end + BLOCK, last)
        heads = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        h, s = _hash_piece(fold(data[at:end], table), heads)
        hashes.append(h)
        places.append(s + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    places = np.concatenate(places)
    bounds = np.searchsorted(places, offsets)
    return np.concatenate(hashes), np.diff(bounds)


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words per text, and their number per text.

    A text with fewer words, but at least one, gives its whole word sequence as one shingle.
    """
    bounds = np.concatenate([[0], np.cumsum(counts)])
    n = len(words)
    joined = np.zeros(max(0, n - size + 1), dtype=np.uint64)
    for k in range(size):
        joined = joined * _U(_BASE) + words[k:k + len(joined)]
    each = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    out = np.empty(int(each.sum()), dtype=np.uint64)
    place = np.concatenate([[0], np.cumsum(each)])
    owner = np.repeat(np.arange(len(counts)), each)
    source = bounds[owner] + np.arange(len(out)) - place[owner]
    full = counts[owner] >= size
    out[full] = joined[source[full]]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        h = _U(0)
        with np.errstate(over="ignore"):
            for w in words[bounds[i]:bounds[i + 1]]:
                h = h * _U(_BASE) + w
            out[place[i]] = h + _U(int(counts[i]))
    return mix(out), each
