"""Benchmark passages in documents, found by counting shared q-grams and confirmed by alignment.

Texts are compared as lower-case words with single blanks. A passage of n characters with at
most k edits keeps at least n - Q + 1 - k*Q of the item's q-grams, and all of them lie on
diagonals (place in the document minus place in the item) that differ by at most k. Regions
with that many shared q-grams in such a band are aligned with the item; only those within the
edit budget count.

A leak is a whole item, or a passage of PASSAGE characters or more of a longer one. Short items
are too easily met by chance with edits, so their exact words must stand in the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.storage import read_table
from panelspark.llm.text_blocks import LOOSE, fold, mix, shingle_hashes, text_blocks, text_buffers, word_hashes
from panelspark.session import ship_package

Q = 10
#: Items with fewer characters are searched as exact phrases of whole words.
SHORTEST = 40
#: Any verbatim passage of this many characters, about 13 words, holds a whole short window.
PASSAGE = 80
SHORT_WINDOW, STRIDE = 60, 20
#: Longer items are also searched in windows of this many characters that overlap by half.
WINDOW = 240
#: Characters of benchmark text searched for in one pass over the documents. An index of so many
#: takes up to 300 MB in every Python worker; a larger benchmark takes more passes, not more memory.
PASS_CHARS = 2_000_000


class Probes(NamedTuple):
    """Benchmark windows and an index of their q-grams, sorted by hash."""
    items: np.ndarray
    texts: list[bytes]
    budget: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    places: np.ndarray
    owners: np.ndarray
    phrases: dict[int, dict[int, set[int]]]


def plain_text(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as lower-case words with single blanks: new offsets and bytes."""
    body = fold(data[offsets[0]:offsets[-1]], LOOSE)
    keep = np.ones(len(body), dtype=bool)
    keep[1:] = (body[1:] != 32) | (body[:-1] != 32)
    return np.concatenate([[0], np.cumsum(keep)])[offsets - offsets[0]], body[keep]


def gram_hashes(body: np.ndarray) -> np.ndarray:
    """Hash of the Q bytes from each place on."""
    out = np.zeros(max(0, len(body) - Q + 1), dtype=np.uint64)
    for k in range(Q):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += body[k:k + len(out)]
    return mix(out)


def make_probes(items: list[tuple[int, str]], edit_share: float) -> Probes:
    """Index the windows of benchmark items; the edit budget is a share of a window's length.

    An item's long windows come before its short ones. Short items go to ``phrases``: by number
    of words and hash, the items that read so.
    """
    owners, texts, phrases = [], [], {}
    for item, text in items:
        buffers = text_buffers(pa.array([text], pa.string()))
        body = plain_text(*buffers)[1].tobytes().strip()
        if len(body) < SHORTEST:
            words, counts = word_hashes(*buffers, LOOSE)
            if len(words):
                phrase = int(shingle_hashes(words, counts, len(words))[0][0])
                phrases.setdefault(len(words), {}).setdefault(phrase, set()).add(item)
            continue
        for window, step in ((WINDOW, WINDOW // 2), (SHORT_WINDOW, STRIDE))[:1 + (len(body) >= PASSAGE)]:
            last = max(0, len(body) - window)
            for at in sorted({*range(0, last, step), last}):
                owners.append(item)
                texts.append(body[at:at + window])
    length = np.array([len(t) for t in texts], dtype=np.int64)
    budget = np.minimum((length * edit_share).astype(np.int64), (length - Q) // Q)
    hashes = [gram_hashes(np.frombuffer(t, np.uint8)) for t in texts]
    grams = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    order = np.argsort(grams, kind="stable")
    places = np.concatenate([np.arange(len(h), dtype=np.int16) for h in hashes]) if hashes else np.zeros(0, np.int16)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(h) for h in hashes])
    return Probes(np.array(owners, np.int64), texts, budget, length - Q + 1 - budget * Q, grams[order], places[order], owner[order],
                  phrases)


def edit_distance(pattern: np.ndarray, region: np.ndarray, band: int) -> int:
    """Fewest edits that turn ``pattern`` into some part of ``region``; more than ``band`` if none needs so few.

    Only diagonals that an alignment with ``band`` edits can reach are filled in.
    """
    steps = np.arange(max(len(region) - len(pattern), -band) + 2 * band + 1)
    padded = np.full(len(pattern) + len(steps) + band, 256, dtype=np.int64)
    padded[band:band + len(region)] = region[:len(padded) - band]
    far = len(pattern) + len(region)
    row = np.where((steps >= band) & (steps - band <= len(region)), 0, far)
    for i, char in enumerate(pattern):
        inside = (steps + i + 1 >= band) & (steps + i + 1 - band <= len(region))
        best = np.minimum(row + (padded[i:i + len(steps)] != char), np.append(row[1:], far) + 1)
        row = np.minimum.accumulate(np.where(inside, best, far) - steps) + steps
    return int(row.min())


def gram_table(grams: np.ndarray) -> tuple[np.uint64, np.ndarray]:
    """A table of the leading bits of all indexed hashes, and how far to shift a hash to look it up."""
    bits = max(16, int(len(grams)).bit_length() + 3)
    shift, seen = np.uint64(64 - bits), np.zeros(1 << bits, dtype=bool)
    seen[grams >> shift] = True
    return shift, seen


def _band_hits(hashes: np.ndarray, probes: Probes, seen: np.ndarray, shift: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Probe and diagonal of each region whose band holds enough shared q-grams."""
    at = np.flatnonzero(seen[hashes >> shift])
    first = np.searchsorted(probes.grams, hashes[at], side="left")
    count = np.searchsorted(probes.grams, hashes[at], side="right") - first
    at, first, count = at[count > 0], first[count > 0], count[count > 0]
    entry = np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
    probe, diagonal = probes.owners[entry], np.repeat(at, count) - probes.places[entry]
    order = np.lexsort((diagonal, probe))
    probe, diagonal = probe[order], diagonal[order]
    end = np.arange(len(probe)) + probes.needed[probe] - 1
    inside = end < len(probe)
    start = np.flatnonzero(inside)
    end = end[inside]
    full = (probe[end] == probe[start]) & (diagonal[end] - diagonal[start] <= probes.budget[probe[start]])
    return probe[start[full]], diagonal[start[full]]


def _phrase_hits(offsets: np.ndarray, data: np.ndarray, phrases: dict[int, dict[int, set[int]]]) -> Iterator[tuple[int, int]]:
    """Text and item of every short item whose exact words stand in a text."""
    words, counts = word_hashes(offsets, data, LOOSE) if phrases else (None, None)
    for size, items in phrases.items():
        runs, each = shingle_hashes(words, counts, size)
        at = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
        for text, run in zip(np.searchsorted(np.cumsum(each), at, side="right").tolist(), runs[at].tolist()):
            yield from ((text, item) for item in items[run])


def leaked_items(offsets: np.ndarray, data: np.ndarray, probes: Probes, table: tuple[np.uint64, np.ndarray]) -> list[tuple[int, int, int]]:
    """Rows (text, item, edits) for every benchmark item found in the given texts; ``table`` is that of the probes' q-grams.

    Edits are those of the best long window, or of the best short one if only a passage is there.
    """
    shift, seen = table
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for first, last in text_blocks(offsets):
        for text, item in _phrase_hits(offsets[first:last + 1], data, probes.phrases):
            found[first + text, item] = 0, 0
        bounds, body = plain_text(offsets[first:last + 1], data)
        if len(body) < Q or not len(probes.grams):
            continue
        done = {}
        hits, diagonals = _band_hits(gram_hashes(body), probes, seen, shift)
        texts = np.searchsorted(bounds, np.maximum(diagonals, 0) + probes.budget[hits] + 1, side="right") - 1
        for probe, diagonal, text in zip(hits.tolist(), diagonals.tolist(), texts.tolist()):
            spare, pattern = int(probes.budget[probe]), probes.texts[probe]
            key = first + text, int(probes.items[probe])
            if key in found and -len(pattern) > found[key][0]:
                continue
            if diagonal <= done.get((text, probe), -WINDOW):
                continue
            done[text, probe] = diagonal + spare
            region = body[max(diagonal - spare, bounds[text]):min(diagonal + len(pattern) + 2 * spare, bounds[text + 1])]
            edits = 0 if pattern in region.tobytes() else edit_distance(np.frombuffer(pattern, np.uint8), region, spare)
            if edits <= spare:
                found[key] = min((-len(pattern), edits), found.get(key, (0, 0)))
    return [(text, item, edits) for (text, item), (_, edits) in sorted(found.items())]


def _passes(benchmark: DataFrame, edit_share: float):
    """Probes of the benchmark, in slices of about PASS_CHARS characters, so each can be broadcast."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    slices = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS))
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k)
        yield make_probes(sorted((-1 if r.item_id is None else r.item_id, r.text) for r in part.collect()), edit_share)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.08) -> DataFrame:
    """Rows (doc_id, item_id, edits): every benchmark item that a document contains or quotes.

    A quote of PASSAGE characters is enough. Up to ``edit_share`` of the characters may differ, but
    none of an item shorter than SHORTEST. Letter case, punctuation and white space do not count.
    Null and empty texts hold nothing. Repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)
    rows, out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), None
    for probes in _passes(benchmark, edit_share):
        def run(batches, probes=probes):
            table = gram_table(probes.grams)
            for batch in batches:
                hits = leaked_items(*text_buffers(batch.column("text")), probes, table)
                at, items, edits = (np.array(x, np.int64) for x in (zip(*hits) if hits else ([], [], [])))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at)), pa.array(items), pa.array(edits)],
                                                 names=["doc_id", "item_id", "edits"])
        part = rows.mapInArrow(run, "doc_id long, item_id long, edits long")
        out = part if out is None else out.union(part)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.08) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows are filtered where they are read."""
    ship_package(docs.sparkSession)
    for probes in _passes(benchmark, edit_share):
        def run(batches, probes=probes):
            table = gram_table(probes.grams)
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[text for text, _, _ in leaked_items(*text_buffers(batch.column("text")), probes, table)]] = False
                yield batch.filter(pa.array(clean))
        docs = docs.mapInArrow(run, docs.schema)
    return docs


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, one row per document and item."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
