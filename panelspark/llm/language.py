"""Language identification with error-correcting output codes.

Every language gets a codeword of +1/-1 bits. One binary classifier per bit, linear in hashed
character trigram frequencies, predicts that bit; the codeword with the smallest weighted loss
wins, so single wrong bits are corrected. Close losses mark a text as ambiguous.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.storage import read_table
from panelspark.llm.text_blocks import LOOSE, fold, text_blocks, text_buffers
from panelspark.llm.toxicity import held_out
from panelspark.session import ship_package

SLOTS = 4096
ROWS = 512
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def trigram_profile(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Square roots of hashed trigram shares, one row per text; words are set off by blanks."""
    counts = np.diff(offsets)
    total = np.zeros(len(counts) * SLOTS)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = int(offsets[0])
    for at in range(0, len(owner), 1 << 20):
        own = owner[at:at + (1 << 20)]
        lead = max(at - 1, 0)
        body = fold(data[first + lead:first + at + len(own) + 1], LOOSE)[:len(own) + 1 + at - lead].astype(np.uint32)
        body = np.concatenate([body, [np.uint32(32)] * (len(own) + 1 + at - lead - len(body))]).astype(np.uint32)
        mid = body[at - lead:at - lead + len(own)]
        before = np.concatenate([[32], body])[at - lead:at - lead + len(own)].astype(np.uint32)
        after = body[at - lead + 1:at - lead + 1 + len(own)].copy()
        place = np.arange(at, at + len(own)) + first
        before[place == offsets[own]] = 32
        after[place == offsets[own + 1] - 1] = 32
        code = ((before * np.uint32(0x9E3779B1) + mid) * np.uint32(0x85EBCA77) + after) * np.uint32(0xC2B2AE3D) >> np.uint32(20)
        real = mid != 32
        total += np.bincount(own[real] * SLOTS + code[real], minlength=len(total))
    profile = np.sqrt(total.reshape(-1, SLOTS)).astype(np.float32)
    return profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)


def profiles(column) -> np.ndarray:
    """Trigram profiles of a whole Arrow column of texts, taken ROWS texts at a time."""
    offsets, data = text_buffers(column)
    for first, last in text_blocks(offsets):
        for at in range(first, last, ROWS):
            yield at, trigram_profile(offsets[at:min(at + ROWS, last) + 1], data)


def codewords(classes: int) -> np.ndarray:
    """One row of +1/-1 bits per class, all columns different: every split of the classes for up
    to six of them, else the random code with the largest smallest distance of 50 draws."""
    if classes <= 6:
        splits = range(1, 1 << max(classes - 1, 0))
        return np.array([[1 if s >> c & 1 else -1 for s in splits] for c in range(classes)]).reshape(classes, len(splits) if classes else 0)
    bits, draw = int(np.ceil(10 * np.log2(classes))), np.random.default_rng(11)
    best = max((draw.choice([-1, 1], (classes, bits)) for _ in range(50)),
               key=lambda code: np.min((bits - code @ code.T)[~np.eye(classes, dtype=bool)]))
    return best


def _fit(languages: list[str], ridge: float):
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["lang", "profile"])
        x = np.frombuffer(b"".join(group.profile), np.float16).reshape(-1, SLOTS).astype(np.float32)
        bits = codewords(len(languages))[[languages.index(v) for v in group.lang]].astype(np.float32)
        share = 1 / np.sqrt(group.groupby("lang").lang.transform("size").to_numpy(np.float32))[:, None]
        gram = (x * share).T @ (x * share) + ridge * np.eye(SLOTS, dtype=np.float32)
        weights = np.linalg.solve(gram, (x * share).T @ (bits * share))
        right = np.mean(np.sign(x @ weights) == bits, axis=0)
        return pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()], "trust": [right.tobytes()]})
    return fit


def train_language(docs: DataFrame, max_examples: int = 4000, ridge: float = 0.003) -> LanguageModel:
    """Fit on about ``max_examples`` documents with text and language, as many of each language.

    The draw follows a hash of doc_id. With fewer than two languages there are no bits to
    learn: every text with letters then gets the only language, or ``und`` if there is none.
    """
    ship_package(docs.sparkSession)
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if len(languages) < 2:
        return LanguageModel(languages, codewords(len(languages)), np.zeros((SLOTS, 0), np.float32), np.zeros(0))
    quota = max_examples / len(languages)
    share = F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, quota / sizes[k]))])
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def run(batches):
        for batch in batches:
            rows = [r.astype(np.float16).tobytes() for _, p in profiles(batch.column("text")) for r in p]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], names=["lang", "profile"])

    fitted = drawn.mapInArrow(run, "lang string, profile binary").groupBy().applyInPandas(
        _fit(languages, ridge), "weights binary, trust binary").first()
    return LanguageModel(languages, codewords(len(languages)),
                         np.frombuffer(fitted.weights, np.float32).reshape(SLOTS, -1), np.frombuffer(fitted.trust))


def predict_language(docs: DataFrame, model: LanguageModel, margin: float = 0.2) -> DataFrame:
    """Rows (doc_id, lang_pred, score, ambiguous) for whole texts.

    Null texts and texts without a letter give ``und`` with score 0. The score is the winner's
    share of the likelihoods; a text is ambiguous if the runner-up comes within ``margin``.
    """
    languages, codes, weights, trust = model

    def run(batches):
        names = np.array(languages or [UNKNOWN], dtype=object)
        bit_weight = np.maximum(trust - 0.5, 0.01)
        for batch in batches:
            best, score = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows)
            close = np.zeros(batch.num_rows, bool)
            for at, profile in profiles(batch.column("text")):
                if not len(trust):
                    score[at:at + len(profile)] = 1.0 if languages else 0.0
                    continue
                loss = np.exp(-np.clip(profile @ weights, -2, 2)[:, None, :] * codes[None]) @ bit_weight / bit_weight.sum()
                chance = np.exp(-6 * (loss - loss.min(axis=1, keepdims=True)))
                chance /= chance.sum(axis=1, keepdims=True)
                top = np.sort(chance, axis=1)
                rows = slice(at, at + len(profile))
                best[rows], score[rows], close[rows] = loss.argmin(axis=1), top[:, -1], top[:, -1] - top[:, -2] < margin
            letters = np.array(batch.column("letters"), dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.where(letters, names[best], UNKNOWN), pa.string()),
                 pa.array(np.where(letters, score, 0.0)), pa.array(close | ~letters)],
                names=["doc_id", "lang_pred", "score", "ambiguous"])

    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", "text", has_letter("text").alias("letters"))
    schema = rows.select("doc_id").schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return rows.mapInArrow(run, schema)


def has_letter(text: str) -> Column:
    """Whether a text holds at least one letter of any script; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of those that state one."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language(docs.where(~held_out("doc_id")))
    return predict_language(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "ambiguous")
