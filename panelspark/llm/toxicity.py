"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A document's features are its distinct words, word pairs and pairs with one word between them,
hashed to 2**BITS slots. FTRL-proximal keeps one learning rate per slot and an L1 penalty, so
most weights are exactly zero: the model is a few thousand numbers at most and is sent to the
executors with the scoring function. Its size is bounded by the number of slots.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.storage import read_table
from panelspark.llm.text_blocks import LOOSE, text_blocks, text_buffers, word_hashes
from panelspark.session import ship_package

BITS = 22
_MULT = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def text_features(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words, neighbouring pairs and one-gap pairs, and the text each belongs to."""
    owner = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    shift = np.uint64(64 - BITS)
    slots, owners = [(words * _MULT[0]) >> shift], [owner]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        pair = (words[:-gap] * _MULT[gap] + words[gap:]) * _MULT[0]
        slots.append(pair[same] >> shift)
        owners.append(owner[gap:][same])
    return np.concatenate(slots).astype(np.int32), np.concatenate(owners)


def _training_rows(batches):
    for batch in batches:
        offsets, data = text_buffers(batch.column("text"))
        rows = []
        for first, last in text_blocks(offsets):
            slots, owners = text_features(*word_hashes(offsets[first:last + 1], data, LOOSE))
            order = np.argsort(owners, kind="stable")
            ends = np.searchsorted(owners[order], np.arange(1, last - first))
            rows += [np.unique(s) for s in np.split(slots[order], ends)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())],
            names=["doc_id", "label", "slots"])


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, alpha: float, beta: float, l1: float, l2: float,
             epochs: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Slots with weights, their weights, and the intercept of an FTRL-proximal logistic regression."""
    z, n = np.zeros(1 << BITS, np.float64), np.zeros(1 << BITS, np.float64)
    bias_z = bias_n = 0.0
    weights = lambda z, n: np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            s = examples[i]
            zs, ns = z[s], n[s]
            w = weights(zs, ns)
            bias = -bias_z * alpha / (beta + np.sqrt(bias_n))
            g = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - labels[i]
            step = (np.sqrt(ns + g * g) - np.sqrt(ns)) / alpha
            z[s], n[s] = zs + g - step * w, ns + g * g
            bias_z += g - (np.sqrt(bias_n + g * g) - np.sqrt(bias_n)) / alpha * bias
            bias_n += g * g
    w = weights(z, n)
    kept = np.flatnonzero(w)
    return kept.astype(np.int32), w[kept], float(-bias_z * alpha / (beta + np.sqrt(bias_n)))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 20000, alpha: float = 1.0, beta: float = 1.0,
                   l1: float = 4.0, l2: float = 0.1, epochs: int = 3) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on at most about ``max_examples`` labelled documents, drawn evenly by a hash of doc_id.

    ``labels`` holds doc_id and toxic; rows with a null in either are ignored and repeated ids
    count once, toxic if any row says so. Without labelled documents the model is an intercept
    of zero, which scores every text 0.5.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("label"))
    share = max_examples / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "label", "text")
    rows = rows.mapInArrow(_training_rows, rows.drop("text").schema.add("slots", "binary"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "label", "slots"])
        slots, weights, bias = fit_ftrl([np.frombuffer(s, np.int32) for s in group.slots], group.label.to_numpy(),
                                        alpha, beta, l1, l2, epochs)
        return pd.DataFrame({"slots": [slots.tobytes()], "weights": [weights.tobytes()], "bias": [bias]})

    model = rows.groupBy().applyInPandas(fit, "slots binary, weights binary, bias double").first()
    if model is None:
        return np.zeros(0, np.int32), np.zeros(0), 0.0
    return np.frombuffer(model.slots, np.int32), np.frombuffer(model.weights, np.float64), model.bias


def _scorer(model: tuple[np.ndarray, np.ndarray, float]):
    """A function from an Arrow column of texts to their scores."""
    slots, weights, bias = model
    table = np.zeros(1 << BITS, np.float32)
    table[slots] = weights
    used = table != 0

    def scores(column) -> np.ndarray:
        offsets, data = text_buffers(column)
        total = np.full(len(offsets) - 1, bias)
        for first, last in text_blocks(offsets):
            found, owner = text_features(*word_hashes(offsets[first:last + 1], data, LOOSE))
            hit = used[found]
            once = np.unique(owner[hit].astype(np.int64) << BITS | found[hit])
            total[first:last] += np.bincount(once >> BITS, table[once & ((1 << BITS) - 1)], minlength=last - first)
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))
    return scores


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """Rows (doc_id, score): the chance that a whole text is toxic; null and empty texts get the intercept's."""
    def run(batches):
        scores = _scorer(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores(batch.column("text")))],
                                             names=["doc_id", "score"])

    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, rows.select("doc_id").schema.add("score", "double"))


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], threshold: float = 0.3) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more; null and blank texts stay.

    A model without weights has learned nothing that tells texts apart, so it rejects none.
    """
    if not len(model[0]):
        return docs

    def run(batches):
        scores = _scorer(model)
        for batch in batches:
            blank = pc.fill_null(pc.equal(pc.utf8_trim_whitespace(batch.column("text")), ""), True)
            yield batch.filter(pc.or_(blank, pa.array(scores(batch.column("text")) < threshold)))

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id) -> Column:
    """Every fourth document by a checksum of its id, kept out of training to measure accuracy."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id"))
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
