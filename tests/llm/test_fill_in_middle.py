"""Fill-in-the-middle rearrangement against a plain regular-expression version, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from panelspark.llm.fill_in_middle import FRAME_BYTES, digest_outputs, fill_in_middle, frame_texts

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    """n, form, prefix and middle length, and digests, worked out on the whole text."""
    text = text or ""
    tokens = TOKEN.findall(text)
    key = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draw = [int(key[i:i + 8], 16) for i in (0, 8, 16, 24)]
    first, second = sorted(d % (len(tokens) + 1) for d in draw[:2])
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    if not text or re.search("<[PSM]>", text) or draw[2] % 100 >= 50:
        return len(tokens), "plain", None, None, digest(text), digest(text)
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, first), (first, second), (second, None)))
    spm = draw[3] % 100 < 80
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), "spm" if spm else "psm", len(prefix), len(middle), digest(out), digest(text)


def texts():
    """Short and many-frame texts: odd white space, words longer than a frame, four-byte characters, markers."""
    draw = random.Random(3)
    letters = ["a", "ß", "語", "🙂", " ", " ", "\n", "\t", "\x0b", " ", "<", ">"]
    yield from ["", None, " ", "word", " lead", "tail ", "a<P>b", "a<P", "\x1c\x85", "<<P", "x" * (3 * FRAME_BYTES),
                " " * (2 * FRAME_BYTES), ("y" * (FRAME_BYTES - 1) + " ") * 3, ("🙂" * 7 + " ") * 9000]
    for size in (5, 40, 300, 70_000, 200_000):
        for _ in range(6):
            yield "".join(draw.choices(letters, k=size))


def test_every_text_is_cut_and_restored_as_a_plain_version_does(spark):
    rows = [(i, t) for i, t in enumerate(t for _ in range(3) for t in texts())] + [(None, "no id here"), (7, "again"), (7, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = digest_outputs(fill_in_middle(docs)).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found), key=key) == sorted([(i, *expected(i, t)) for i, t in rows], key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_only_cut_frames_are_rewritten(spark):
    text = "some words " * 60_000
    docs = spark.createDataFrame([(i, text) for i in range(8)], "doc_id long, text string")
    stored = {bytes(f.data) for f in frame_texts(docs).first().frames}
    for row in fill_in_middle(docs).where("form != 'plain'").collect():
        assert len({bytes(f.data) for f in row.output} & stored) >= len(stored) - 2


def test_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "kept", 5)], "doc_id long, text string, lang string, n int")
    out = fill_in_middle(docs)
    assert out.columns == ["doc_id", "lang", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert out.first().n == 2
    assert digest_outputs(fill_in_middle(docs.where("false"))).collect() == []
