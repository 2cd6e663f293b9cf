"""Mixing the sources of a corpus to target weights by weighted sampling without replacement.

Each document draws an exponential key divided by its quality weight (Efraimidis-Spirakis), and
every source is taken in the order of these keys until its word budget is spent. Budgets above
the source's own size first take complete epochs; only the rest is sampled. All steps are
DataFrame operations, and no step gathers the documents of one source in one task: sources are
cut into key ranges of about ``RANGE_ROWS`` documents whose sizes are summed first, and only the
range in which a budget ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.storage import read_table, store

RANGE_ROWS = 1024
#: Quality weights lie between these two.
LOWEST, HIGHEST = 0.5, 1.0
ADDED = ("size", "source_size", "target", "epochs", "taken")


def word_count(text: Column) -> Column:
    """Number of runs of non-white-space (space, tab, line feed, VT, FF, CR); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """Prose has words of 3 to 9 characters on average, blanks included in neither; other texts weigh half."""
    mean = (F.length(text) - size) / F.nullif(size, F.lit(0))
    return F.when(mean.between(3, 9), HIGHEST).otherwise(LOWEST)


def with_keys(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` with size and sampling key; columns of the names in ADDED are replaced."""
    docs = docs.drop(*ADDED, "_key").withColumn("size", word_count(F.col("text")))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return docs.withColumn("_key", -F.log(uniform) / quality_weight(F.col("text"), F.col("size")))


def source_targets(sizes: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Word targets of all sources: rows (source, rows, source_size, target).

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on and share the words
    of the whole corpus. No target exceeds ``max_epochs`` times the source's size; the excess
    goes to the others by weight. With limits sorted by limit per weight, the common level is
    the largest one reached after any number of sources has been filled. One row per source.
    """
    everything = Window.partitionBy()
    named = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1)
    limit = F.col("source_size") * max_epochs
    filled = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(filled), F.lit(0))
    heads = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    return (named.withColumn("level", left / heads).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight")))
            .select("source", "rows", "source_size", "target"))


def source_plan(keyed: DataFrame, max_epochs: int = 3) -> DataFrame:
    """How far each source is taken: rows (source, source_size, target, epochs, last_key, last_id, last_words).

    ``epochs`` whole passes come first. In the fractional pass, documents before
    (last_key, last_id) are taken whole and that document gives last_words words.
    """
    targets = source_targets(
        keyed.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size")), max_epochs)
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(budget / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("long")
    targets = store(targets.withColumn("epochs", epochs).withColumn("rest", budget - epochs * F.col("source_size")),
                    "source_targets")
    share = 1 - F.exp(-F.col("_key") * LOWEST)
    ranged = keyed.join(F.broadcast(targets.select(F.col("source").alias("s"), "rows", "rest")),
                        F.col("source").eqNullSafe(F.col("s"))).drop("s").where("rest > 0") \
        .withColumn("range", F.floor(share * F.ceil(F.col("rows") / RANGE_ROWS)))
    by_range = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (ranged.groupBy("source", "range", "rest").agg(F.sum("size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(by_range), F.lit(0)))
            .where("before < rest AND before + words >= rest").select(F.col("source").alias("s"), F.col("range").alias("r"), "before"))
    inside = ranged.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    order = Window.partitionBy("source").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    last = (inside.groupBy("source", "rest", "before", "_key", "doc_id").agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
            .withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(order), F.lit(0)))
            .where("before < rest AND before + words >= rest")
            .select(F.col("source").alias("s"), F.col("_key").alias("last_key"), F.col("doc_id").alias("last_id"),
                    F.floor((F.col("rest") - F.col("before")) / F.col("copies")).alias("last_words")))
    return store(targets.join(last, F.col("source").eqNullSafe(F.col("s")), "left")
                 .select("source", "source_size", "target", "epochs", "last_key", "last_id", "last_words"), "source_plan")


def take(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """``keyed`` with source_size, target, epochs and taken, the words the mix takes of each document."""
    plan = F.broadcast(plan.withColumnRenamed("source", "_source"))
    earlier = (F.col("_key") < F.col("last_key")) | ((F.col("_key") == F.col("last_key")) & (F.col("doc_id") < F.col("last_id")))
    rest = F.when(earlier, F.col("size")).when(
        (F.col("_key") == F.col("last_key")) & F.col("doc_id").eqNullSafe(F.col("last_id")), F.least("last_words", "size")).otherwise(0)
    return (keyed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("taken", F.col("epochs") * F.col("size") + F.coalesce(rest, F.lit(0)))
            .drop("_source", "_key", "last_key", "last_id", "last_words"))


def mix_sources(docs: DataFrame, max_epochs: int = 3, seed: int = 1) -> DataFrame:
    """``docs`` with size, source_size, target, epochs and taken, for every document.

    Null and empty texts have size 0 and are never taken. The document in which a budget ends is
    taken in part, up to its word taken - epochs * size, so each source meets its target to the
    word. Rows that repeat one doc_id share that part equally. The result depends only on the
    rows and ``seed``. The source plan that is broadcast has one row per source.
    """
    keyed = with_keys(docs, seed)
    return take(keyed, source_plan(store(keyed.select("doc_id", "source", "size", "_key"), "sizes"), max_epochs))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when the sources are mixed with weights 1, 2 and 3 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sizes = store(with_keys(docs).select("doc_id", "source", "size", "_key"), "sizes")
    return take(sizes, source_plan(sizes)).select("doc_id", "size", "source_size", "target", "taken")
