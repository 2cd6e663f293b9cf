"""Packing tokenized documents into training sequences of fixed length, best fit first.

The plan is made from the histogram of lengths alone: how many pieces there are of each length,
at most one row per possible length. Best fit in order of falling length puts whole runs of
equal pieces into runs of equally filled sequences at once. The plan then says where the k-th
piece of a length goes, and every piece finds its place by its rank among those of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from struct import pack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.llm.storage import read_table, store
from panelspark.session import ship_package

#: Words whose tokens a task keeps before it begins anew; those used since are carried over from the last such store.
KNOWN_WORDS = 400_000
#: Pieces that are ranked together, about.
RANK_ROWS = 50_000
PIECE = "piece int, start bigint, length bigint, ids_crc32 bigint"


class WordTokens:
    """Token ids of whole texts, found word by word.

    Suits tokenizers that never join characters across white space and drop it: the ids of a text
    are then those of its words in a row. Frequent words are tokenized once.
    """

    def __init__(self, file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(os.path.expandvars(file))
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        """The ids of ``text`` as 32-bit numbers."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {"": b""}, self.known
        known, older = self.known, self.older
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        unknown = set(words).difference(known)
        if unknown:
            known.update((word, older[word]) for word in unknown & older.keys())
            new = [word for word in unknown if word not in known]
            for word, coded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                found = coded.ids
                known[word] = pack(f"<{len(found)}I", *found)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4")


@cache
def word_tokens(file: str) -> WordTokens:
    """The tokenizer of a Python worker, which keeps its known words from task to task."""
    return WordTokens(file)


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32[, ids]): the tokens of each text and ``end_id``, cut every ``size``.

    ``tokenizer_file`` is read where the tasks run; environment variables in it are filled in there. Null and empty texts consist of the end id alone.
    Rows that repeat a doc_id are separate documents.
    """
    docs = docs.select("doc_id", "text")

    def run(batches):
        tokens = word_tokens(tokenizer_file)
        for batch in batches:
            rows, columns = [], ([], [], [], [], [])
            for row, text in enumerate(batch.column("text")):
                ids = np.append(tokens.ids(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), size)):
                    part = ids[start:start + size]
                    rows.append(row)
                    for column, value in zip(columns, (piece, start, len(part), zlib.crc32(part), part)):
                        column.append(value)
            made = [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()),
                    *[pa.array(c, pa.int64()) for c in columns[1:4]]]
            if with_ids:
                made.append(pa.array(columns[4], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(made, names=schema.names)

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(PIECE + ", ids array<bigint>" * with_ids).fields])
    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, schema)


class Slots(NamedTuple):
    """Places for ``count`` pieces of one length from rank ``first`` on: ``each`` per sequence, side by side from ``offset``."""

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


def plan_slots(counts: dict[int, int], size: int = 4096) -> Iterator[Slots]:
    """Best fit by falling length over a histogram of lengths.

    Sequences with the same room left are kept as runs of consecutive numbers. The pieces of one
    length go to the runs with the least room that still takes them, as many per sequence as fit;
    new sequences are opened last. A length splits at most one run, and a sequence takes few
    different lengths, so the plan is short however many pieces there are.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    levels: list[int] = []
    opened = 0

    def add(left: int, sequence: int, number: int) -> None:
        if left and number:
            if left not in room:
                insort(levels, left)
                room[left] = []
            room[left].append((sequence, number))

    for length in sorted(counts, reverse=True):
        rank, rest = 0, counts[length]
        while rest:
            at = bisect_left(levels, length)
            if at < len(levels):
                left = levels[at]
                sequence, number = room[left].pop()
                if not room[left]:
                    del room[left], levels[at]
            else:
                left, sequence, number = size, opened, -(-rest // (size // length))
                opened += number
            each = left // length
            taken = min(rest, number * each)
            full, last = divmod(taken, each)
            yield Slots(length, rank, taken, sequence, each, size - left)
            add(left - each * length, sequence, full)
            if last:
                add(left - last * length, sequence + full, 1)
            add(left, sequence + full + (last > 0), number - full - (last > 0))
            rank, rest = rank + taken, rest - taken


def rank_by_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, counted from 0 among the pieces of the same length.

    Each length is dealt by a hash into groups of about RANK_ROWS pieces. Their sizes are summed
    first, so a frequent length is ranked by many tasks.
    """
    total = pieces.groupBy("length").agg(F.count("*").alias("_total"))
    key = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = pieces.join(F.broadcast(total), "length").withColumn("_group", F.pmod(key, F.ceil(F.col("_total") / RANK_ROWS))).drop("_total")
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_group").agg(F.count("*").alias("_size")).select(
        "length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("_rank", F.row_number().over(order) - 1)
    return ranked.join(starts, ["length", "_group"]).withColumn("rank", F.col("_before") + F.col("_rank")).drop("_group", "_rank", "_before")


def pack_pieces(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """``pieces`` with the sequence each one goes to (``sequence_id``) and its place there (``offset``).

    Needs doc_id, piece, length (1 to ``size``) and ids_crc32; store it first, as it is read more
    than once. Sequences are filled without gaps from offset 0. Only the histogram of lengths,
    at most ``size`` rows, is planned on the driver.
    """
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = pieces.sparkSession.createDataFrame(
        list(plan_slots(counts, size)), "length long, first long, count long, sequence long, each long, _offset long")
    rank = F.col("rank")
    found = rank_by_length(pieces.drop("sequence_id", "offset")).join(F.broadcast(slots), "length").where(
        (rank >= F.col("first")) & (rank < F.col("first") + F.col("count")))
    step = rank - F.col("first")
    return found.withColumns({
        "sequence_id": F.col("sequence") + F.floor(step / F.col("each")),
        "offset": F.col("_offset") + step % F.col("each") * F.col("length")}).drop("rank", *slots.drop("length").columns)


def join_sequences(packed: DataFrame) -> DataFrame:
    """Rows (sequence_id, ids, doc_ids): the packed sequences themselves, from pieces that carry their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return packed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id", F.flatten("_parts.ids").alias("ids"), F.col("_parts.doc_id").alias("doc_ids"))


def packing_job(spark: SparkSession, data_dir: str, tokenizer_file: str = "$TOKENIZER_DIR/word_bpe_49k.json") -> DataFrame:
    """Where every piece of every document lies in as few sequences of 4096 tokens as best fit needs."""
    pieces = store(tokenize_pieces(read_table(spark, data_dir, "documents"), tokenizer_file, with_ids=False), "token_pieces")
    return pack_pieces(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
