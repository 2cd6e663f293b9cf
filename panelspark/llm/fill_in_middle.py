"""Fill-in-the-middle rearrangement of texts kept as seekable compressed frames.

A text is stored as a list of independent zstandard frames, each with the number of tokens that
end up to it. To cut a text after some token, only the frame that holds this token's end is
decompressed; the other frames move to their new place as they are. A token is a word with the
white space before it; white space at the end of a text is a token of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.llm.storage import read_table
from panelspark.llm.text_blocks import text_buffers
from panelspark.session import ship_package

#: Bytes of text in a frame, give or take one character.
FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ADDED = ("n", "form", "prefix_chars", "middle_chars", "output", "frames", "_first", "_second")
FRAMES = "array<struct<data:binary,bytes:bigint,tokens:bigint,chars:bigint>>"
_FRAME_TYPE = pa.struct([("data", pa.binary()), ("bytes", pa.int64()), ("tokens", pa.int64()), ("chars", pa.int64())])
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


class Frame(NamedTuple):
    """One compressed piece of a text: its length in bytes, and the tokens and code points up to its end."""

    data: bytes
    bytes: int
    tokens: int
    chars: int


def _chars(data: np.ndarray) -> int:
    """Code points of UTF-8 bytes: all but continuation bytes begin one."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _word_ends(data: np.ndarray, following: int | None) -> np.ndarray:
    """Where the words of UTF-8 bytes end; ``following`` is the byte after them, None at the end of the text."""
    blank = _BLANK[data]
    after = np.append(blank[1:], following is None or _BLANK[following])
    return np.flatnonzero(~blank & after) + 1


def make_frames(data: np.ndarray, compress) -> list[Frame]:
    """Frames of one text given as UTF-8 bytes; the last one also counts white space at the end as a token."""
    frames, at, tokens, chars = [], 0, 0, 0
    while at < len(data):
        end = min(at + FRAME_BYTES, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        piece = data[at:end]
        tokens += len(_word_ends(piece, int(data[end]) if end < len(data) else None))
        if end == len(data) and _BLANK[data[-1]]:
            tokens += 1
        chars += _chars(piece)
        frames.append(Frame(compress(piece.tobytes()), end - at, tokens, chars))
        at = end
    return frames


def _frame_column(rows: Iterable[list[Frame]]) -> pa.Array:
    """An Arrow column with one list of frames per row."""
    rows = list(rows)
    offsets = np.cumsum([0, *map(len, rows)])
    columns = list(zip(*[f for row in rows for f in row])) or [()] * 4
    fields = [pa.array(values, field.type) for values, field in zip(columns, _FRAME_TYPE)]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_FRAME_TYPE)))


def _frame_rows(column: pa.Array) -> Iterator[list[Frame]]:
    """The lists of frames of an Arrow column; null counts as no frames."""
    return ([Frame(**frame) for frame in row.as_py() or ()] for row in column)


def frame_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``frames`` in place of ``text``; null and empty texts have no frames."""
    docs = docs.drop("frames")

    def run(batches):
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            offsets, data = text_buffers(batch.column("text"))
            frames = _frame_column(make_frames(data[a:b], compress) for a, b in zip(offsets[:-1], offsets[1:]))
            others = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), frames], names=[*others, "frames"])

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, _with(docs.drop("text"), f"frames {FRAMES}"))


def _with(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` followed by the given columns."""
    return StructType(df.schema.fields + StructType.fromDDL(columns).fields)


def read_frames(frames: Iterable[Frame]) -> Iterator[bytes]:
    """The UTF-8 bytes of a framed text, one frame at a time."""
    expand = zstandard.ZstdDecompressor().decompress
    return (expand(frame.data, max_output_size=frame.bytes) for frame in frames)


def split_frames(frames: list[Frame], token: int, compress) -> tuple[list[Frame], list[Frame], int]:
    """The frames before and after the end of the given token, and the code points before it.

    Only the frame in which the token ends is decompressed. Frames carry their old running
    totals, which ``_joined`` renews.
    """
    if token == 0:
        return [], frames, 0
    if token >= frames[-1].tokens:
        return frames, [], frames[-1].chars
    at = next(i for i, f in enumerate(frames) if f.tokens >= token)
    tokens, chars = (frames[at - 1].tokens, frames[at - 1].chars) if at else (0, 0)
    data = np.frombuffer(next(read_frames(frames[at:at + 1])), dtype=np.uint8)
    # A word that runs on in the next frame is no end; counting one too many there does no harm, as ends are in order.
    cut = int(_word_ends(data, None)[token - tokens - 1])
    left, right = data[:cut], data[cut:]
    middle = chars + _chars(left)
    head = [*frames[:at], Frame(compress(left.tobytes()), cut, token, middle)]
    tail = [Frame(compress(right.tobytes()), len(right), frames[at].tokens, frames[at].chars)] if len(right) else []
    return head, [*tail, *frames[at + 1:]], middle


def _joined(parts: list[tuple[str, list[Frame], int, int]], compress) -> list[Frame]:
    """One framed text of (marker, frames, tokens before, code points before) parts, with new running totals.

    Tokens are those of the parts; a marker counts as one more.
    """
    out, tokens, chars = [], 0, 0
    for marker, frames, tokens_before, chars_before in parts:
        tokens, chars = tokens + 1, chars + len(marker)
        out.append(Frame(compress(marker.encode()), len(marker), tokens, chars))
        out += [f._replace(tokens=f.tokens - tokens_before + tokens, chars=f.chars - chars_before + chars) for f in frames]
        if frames:
            tokens, chars = out[-1].tokens, out[-1].chars
    return out


def rearrange(frames: list[Frame], form: str, first: int, second: int, compress) -> tuple[list[Frame], int | None, int | None]:
    """The framed text in its new order, and the code points of prefix and middle (None if it stays plain)."""
    if form == "plain":
        return frames, None, None
    head, suffix, middle_end = split_frames(frames, second, compress)
    prefix, middle, prefix_end = split_frames(head, first, compress) if head else ([], [], 0)
    start = (PREFIX, prefix, 0, 0)
    end = (SUFFIX, suffix, second, middle_end)
    order = [start, end] if form == "psm" else [end, start]
    return _joined([*order, (MIDDLE, middle, first, prefix_end)], compress), prefix_end, middle_end - prefix_end


def restore(frames: list[Frame], form: str) -> Iterator[bytes]:
    """The original text of a rearranged one, read from its bytes and form alone.

    A first pass finds the markers, also across frames; then each part is read in its old order.
    """
    if form == "plain":
        yield from read_frames(frames)
        return
    places, at, tail = {}, 0, b""
    for data in read_frames(frames):
        seen = tail + data
        for marker in (PREFIX, SUFFIX, MIDDLE):
            if marker not in places and (found := seen.find(marker.encode())) >= 0:
                places[marker] = at - len(tail) + found
        at, tail = at + len(data), seen[-2:]
    bounds = [*sorted(places.values()), at]
    for marker in (PREFIX, MIDDLE, SUFFIX):
        begin = places[marker]
        yield from _byte_range(frames, begin + len(marker), bounds[bounds.index(begin) + 1])


def _byte_range(frames: list[Frame], begin: int, end: int) -> Iterator[bytes]:
    """Bytes ``begin`` to ``end`` of a framed text; only the frames that hold some are decompressed."""
    at = 0
    for frame in frames:
        if at < end and at + frame.bytes > begin:
            yield next(read_frames([frame]))[max(begin - at, 0):end - at]
        at += frame.bytes


def _draw(seed: int, part: int) -> Column:
    """The given eight-digit group, from 0, of a hash of seed and doc_id, as a number."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(key, 256), 8 * part + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """``docs`` with n, form, prefix_chars, middle_chars and the framed text ``output`` in place of ``text``.

    Two cuts after any of the n tokens (or before the first) divide a text into prefix, middle and
    suffix. ``rate`` percent of the texts are rearranged so that the middle comes last, of these
    ``suffix_first`` percent as suffix, prefix, middle (form ``spm``), the others as prefix, suffix,
    middle (``psm``). Empty and null texts and those holding a marker stay ``plain``. The draw
    depends on seed and doc_id only: rows that repeat an id are drawn alike, and rows without an
    id like one with an empty id. Columns named like a result are replaced.
    """
    docs = docs.drop(*ADDED, "_marked")
    marked = F.coalesce(F.col("text").rlike("|".join((PREFIX, SUFFIX, MIDDLE))), F.lit(False))
    framed = frame_texts(docs.withColumn("_marked", marked)).withColumn(
        "n", F.coalesce(F.try_element_at("frames", F.lit(-1))["tokens"], F.lit(0)))
    cuts = [F.pmod(_draw(seed, i), F.col("n") + 1) for i in (0, 1)]
    plain = F.col("_marked") | (F.size("frames") == 0) | (_draw(seed, 2) % 100 >= rate)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    drawn = framed.withColumns({"form": form, "_first": F.least(*cuts), "_second": F.greatest(*cuts)}).drop("_marked")

    def run(batches):
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            plans = zip(*[batch.column(c).to_pylist() for c in ("form", "_first", "_second")])
            made = [rearrange(frames, *plan, compress) for frames, plan in zip(_frame_rows(batch.column("frames")), plans)]
            output, prefix, middle = zip(*made) if made else ((), (), ())
            others = [n for n in batch.schema.names if n not in ("frames", "_first", "_second")]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, others), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), _frame_column(output)],
                names=[*others, "prefix_chars", "middle_chars", "output"])

    others = drawn.drop("frames", "_first", "_second")
    return drawn.mapInArrow(run, _with(others, f"prefix_chars bigint, middle_chars bigint, output {FRAMES}"))


def _digest(pieces: Iterable[bytes]) -> str:
    """Hex SHA-256 of a text that comes in pieces."""
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def digest_outputs(arranged: DataFrame) -> DataFrame:
    """``arranged`` with the digests of the rearranged text and of the text restored from it, in place of ``output``."""
    def run(batches):
        for batch in batches:
            rows = list(zip(_frame_rows(batch.column("output")), batch.column("form").to_pylist()))
            digests = [[_digest(read_frames(frames)) for frames, _ in rows], [_digest(restore(*row)) for row in rows]]
            others = [n for n in batch.schema.names if n != "output"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), *[pa.array(d, pa.string()) for d in digests]],
                                             names=[*others, "output_sha256", "restored_sha256"])

    ship_package(arranged.sparkSession)
    return arranged.mapInArrow(run, _with(arranged.drop("output"), "output_sha256 string, restored_sha256 string"))


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document rearranged for fill-in-the-middle training."""
    return digest_outputs(fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text")))
