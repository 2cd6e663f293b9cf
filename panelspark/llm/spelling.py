"""Groups of words that differ by one letter, found through a reduced alphabet.

Letters are hashed to a few symbols. Words one edit apart have reduced forms at most one edit
apart, so the one-edit neighbourhood of every reduced word is joined with the reduced vocabulary,
and the pairs that meet are compared letter by letter. With few symbols a neighbourhood is small,
and no two words are compared that have no chance of being near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.storage import store
from panelspark.llm.text_blocks import mix
from panelspark.session import ship_package

LETTER = r"[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Fewer symbols make smaller neighbourhoods but more false meetings; on text of four languages six gave the least work.
SYMBOLS = 6
#: Words with more letters than this are long: pairs of them are compared by halving, not by a table of edits.
LONG = 64
#: Letters worked on at a time.
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))
_U = np.uint64


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Rows (word, n): letter runs of at least ``min_length`` that occur ``min_count`` times in all texts.

    A to Z are lower-cased, accented letters stay as they are. Null texts have no words.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER}{{{min_length},}}"), 0)).alias("word")
    lower = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", CAPITALS, CAPITALS.lower())).otherwise(F.col("word"))
    return docs.select(run).groupBy(lower.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def reduced(letters: np.ndarray) -> np.ndarray:
    """Symbols 1 to SYMBOLS of an array of code points."""
    return ((letters.astype(np.uint64) * _U(0x9E3779B1)) >> _U(7)) % _U(SYMBOLS) + _U(1)


def _key(total: np.ndarray, length: int) -> np.ndarray:
    """The join key of reduced words of one length, given as sums of symbol times power of place."""
    return mix(total + _U(length * 0xD6E8FEB86659FD93 % (1 << 64))).view(np.int64)


def _totals(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Powers of all places, and for each word the running sums of its symbols times these powers."""
    powers = np.full(symbols.shape[1] + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.zeros((len(symbols), symbols.shape[1] + 1), dtype=np.uint64)
    np.cumsum(symbols * powers[:-1], axis=1, out=sums[:, 1:])
    return powers, sums


def neighbourhood(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Word numbers and keys of the reduced words at most one edit away, for words of one length.

    Every pair of reduced words is made from one side: a symbol is deleted from the longer word or
    raised in the one where it is lower. So inserted and lowered symbols need no keys of their
    own. The flag marks the words' own reduced forms.
    """
    words, length = symbols.shape
    powers, sums = _totals(symbols)
    yield np.arange(words), _key(sums[:, -1], length), True
    step = max(1, BLOCK // words)
    for at in range(0, length, step):
        part = symbols[:, at:at + step]
        for rise in range(1, SYMBOLS):
            word, place = np.nonzero(part + _U(rise) <= SYMBOLS)
            yield word, _key(sums[word, -1] + _U(rise) * powers[at + place], length), False
        # Deleting any of several equal symbols in a row gives the same word, so the first one stands for all.
        lead = symbols[:, at - 1:at] if at else np.zeros((words, 1), np.uint64)
        before = np.hstack([lead, part[:, :-1]])
        word, place = np.nonzero(part != before)
        place += at
        rest = (sums[word, -1] - sums[word, place + 1]) * _BACK
        yield word, _key(sums[word, place] + rest, length - 1), False


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and reduced symbols of words of equal length, about BLOCK letters at a time."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), int, len(texts))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for part in np.array_split(rows, -(-len(rows) * int(length) // BLOCK)):
            letters = np.frombuffer("".join(texts[i] for i in part).encode("utf-32-le"), np.uint32)
            yield part, reduced(letters.reshape(len(part), length))


def _own_keys(batches):
    for batch in batches:
        keys = np.zeros(batch.num_rows, np.int64)
        for rows, symbols in _by_length(batch.column("word")):
            keys[rows] = _key(_totals(symbols)[1][:, -1], symbols.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(keys), *batch.columns], names=["key", "other", "other_n"])


def _near_keys(words: DataFrame, carried: str) -> DataFrame:
    """Rows (key, own, carried, n): the keys of every word's neighbourhood, with one column that names the word."""
    def run(batches):
        for batch in batches:
            for rows, symbols in _by_length(batch.column("word")):
                for word, keys, own in neighbourhood(symbols):
                    found = batch.select([carried, "n"]).take(pa.array(rows[word]))
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), own)), *found.columns],
                                                     names=["key", "own", carried, "n"])

    return words.mapInArrow(run, f"key long, own boolean, {carried} {dict(words.dtypes)[carried]}, n long")


def _common_start(a: Column, b: Column) -> Column:
    """Number of code points with which both words begin, found by halving the range of its value."""
    def halve(range_, _):
        middle = F.shiftright(range_["low"] + range_["high"] + 1, 1)
        same = F.left(a, middle) == F.left(b, middle)
        return F.struct(F.when(same, middle).otherwise(range_["low"]).alias("low"),
                        F.when(same, range_["high"]).otherwise(middle - 1).alias("high"))

    start = F.struct(F.lit(0).alias("low"), F.least(F.length(a), F.length(b)).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(31)), start, halve)["low"]


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two words differ by exactly one inserted, deleted or replaced code point."""
    start, longer = _common_start(a, b), F.length(a) - F.length(b)
    rest = lambda word, skip: F.substring(word, start + 1 + skip.cast("int"), F.length(word))
    long = (a != b) & (F.abs(longer) <= 1) & (rest(a, longer >= 0) == rest(b, longer <= 0))
    return F.when(F.greatest(F.length(a), F.length(b)) <= LONG, F.levenshtein(a, b, 1) == 1).otherwise(long)


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, n, other, other_n): every pair of near words of a vocabulary (word, n), once.

    A long word has so many keys that they carry its hash instead of the word itself, which then
    joins those few keys that met another word.
    """
    ship_package(words.sparkSession)
    words = words.select("word", "n", F.xxhash64("word").alias("id"))
    vocabulary = words.select("word", "n").mapInArrow(_own_keys, "key long, other string, other_n long")
    is_long = F.length("word") > LONG
    met = _near_keys(words.where(~is_long), "word").join(vocabulary, "key")
    long_met = _near_keys(words.where(is_long), "id").join(vocabulary, "key").join(words.where(is_long).select("id", "word"), "id")
    met = met.unionByName(long_met.select(met.columns)).where(~F.col("own") | (F.col("word") < F.col("other")))
    return met.where(one_edit_apart(F.col("word"), F.col("other"))).select("word", "n", "other", "other_n")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n) for a vocabulary of distinct words with their counts ``n``.

    ``form`` is the most frequent near word (ties: first in code point order) if it occurs at
    least ``ratio`` times as often, else null. ``root`` is where following the forms ends, the
    word itself if it has none. ``n_near`` counts near words. Store the vocabulary first.
    """
    seen = lambda word, near, near_n: F.struct(F.col(word).alias("word"), F.lit(0).cast("long").alias("n"), F.struct(
        (-F.col(near_n)).alias("n"), F.col(near).alias("word")).alias("near"))
    links = near_words(words).select(F.inline(F.array(seen("word", "other", "other_n"), seen("other", "word", "n"))))
    alone = words.select("word", "n", F.lit(None).cast(links.schema["near"].dataType).alias("near"))
    joined = alone.unionByName(links).groupBy("word").agg(
        F.max("n").alias("n"), F.count("near").alias("n_near"), F.min("near").alias("best"))
    has_form = -F.col("best.n") >= ratio * F.col("n")
    found = store(joined.select("word", "n", "n_near", F.when(has_form, F.col("best.word")).alias("form"),
                                F.when(has_form, -F.col("best.n")).alias("form_n")), "near_words")
    return found.join(follow_forms(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), ratio), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow_forms(forms: DataFrame, ratio: int) -> DataFrame:
    """``forms`` (word, root) with every root followed to the last one.

    Each round doubles the distance covered. Counts grow by ``ratio`` with every step and fit 63
    bits, which bounds the number of steps and so of rounds.
    """
    covered, longest = 1, int(63 / np.log2(ratio)) + 1
    while covered < longest:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = store(forms.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word_roots")
        covered *= 2
        if forms.join(forms.select(F.col("word").alias("root")), "root", "left_semi").isEmpty():
            break
    return forms
