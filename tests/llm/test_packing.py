"""Packing into sequences against a plain tokenization and a document-by-document best fit, on made-up texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm import packing

FILE = "$TOKENIZER_DIR/word_bpe_49k.json"
TEXTS = [None, "", "  ", "one", "Don't stop, 12 times!\n\tNow", "x" * 3000, "Ünïcode 語 🙂  end next é ΑΣ ",
         "<|endoftext|> stays one token", "a\x0bb\x1cc\r\nd", "Ab, aB. ÀÉ. !, x!. ., ß. ªº, İstanbul, ΑΣ, é. ", "many words here " * 700]


def test_pieces_equal_a_plain_tokenization(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, "one", "clash"), (None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    plain, expected = Tokenizer.from_file(os.path.expandvars(FILE)), []
    for doc_id, text, _ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start:start + 64]
            expected.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), part.tolist()))
    pieces = packing.tokenize_pieces(docs, FILE, size=64)
    assert sorted(map(tuple, pieces.collect()), key=str) == sorted(expected, key=str)
    packed = packing.pack_pieces(pieces, size=64)
    sequences = packing.join_sequences(packed).collect()
    assert sum(len(s.ids) for s in sequences) == sum(e[3] for e in expected) and max(len(s.ids) for s in sequences) <= 64
    joined = {s.sequence_id: s.ids for s in sequences}
    assert all(joined[p.sequence_id][p.offset:p.offset + p.length] == p.ids for p in packed.collect())


def best_fit(lengths, size):
    """Room left in each sequence if every piece, longest first, goes where it fits most tightly."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else size) - length)
    return sorted(rooms)


def test_the_plan_over_counts_is_a_best_fit_over_pieces():
    draw = random.Random(5)
    for _ in range(60):
        size = draw.choice([10, 37, 100])
        lengths = draw.choices(range(1, size + 1), k=draw.choice([1, 20, 300]))
        used: dict[int, list[tuple[int, int]]] = {}
        counts = {v: lengths.count(v) for v in lengths}
        ranks: dict[int, list[int]] = {v: [] for v in counts}
        for s in packing.plan_slots(counts, size):
            for k in range(s.count):
                ranks[s.length].append(s.first + k)
                used.setdefault(s.sequence + k // s.each, []).append((s.offset + k % s.each * s.length, s.length))
        assert all(found == list(range(counts[v])) for v, found in ranks.items())
        for parts in used.values():
            ends = np.cumsum([length for _, length in sorted(parts)])
            assert [start for start, _ in sorted(parts)] == [0, *ends[:-1]]
        assert sorted(size - sum(v for _, v in parts) for parts in used.values()) == best_fit(lengths, size)


def test_frequent_lengths_are_ranked_in_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANK_ROWS", 7)
    pieces = spark.range(500).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).alias("ids_crc32"),
                                     F.when(F.col("id") % 10 == 0, 5).otherwise(3).cast("long").alias("length"))
    packed = packing.pack_pieces(pieces, size=8).collect()
    assert len({(p.sequence_id, p.offset) for p in packed}) == 500
    assert len({p.sequence_id for p in packed}) == 50 + 200


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_pieces(packing.tokenize_pieces(empty, FILE)).collect() == []
