"""Secrets in texts, told apart by how many owners and repositories of the corpus share them.

Candidates are found with regular expressions and located natively: matches are set off with a
marker, the text is split there, and the lengths of the parts give code point offsets. The
hashes of all candidate values are then counted corpus-wide. A value that many owners publish
is a copied example; one that belongs to few owners and looks random is treated as live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.storage import read_table, store

#: Separates matches from the text around them; the same character in a text counts as its neighbour in code order.
MARK, STAND_IN = "\x01", "\x02"
#: Kind: a cheap test for texts worth splitting, the pattern with prefix and value as groups, the value's least length.
KINDS = {
    "assign": (r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
               r"((?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)([A-Za-z0-9+/_.=-]+)", 12),
    "access": (r"AKIA[A-Z0-9]{14}", r"()(AKIA[A-Z0-9]+)", 18),
    "hex": (r"[0-9a-f]{16}", r"()([0-9a-f]{16,})", 16),
}
STEP = 512
MASK = "[SECRET]"


def _starts(parts: Column) -> Column:
    """Code point offset of each part of a split text, summed STEP parts at a time."""
    def add(state, part):
        return F.struct((state["at"] + F.length(part)).alias("at"), F.concat(state["found"], F.array(state["at"])).alias("found"))

    def add_block(state, block):
        inner = F.aggregate(F.slice(parts, block * STEP + 1, F.lit(STEP)),
                            F.struct(state["at"].alias("at"), F.array().cast("array<int>").alias("found")), add)
        joined = F.transform(F.array(inner), lambda i: F.struct(
            i["at"].alias("at"), F.concat(state["found"], F.array(i["found"])).alias("found")))
        return F.element_at(joined, 1)

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("found"))
    blocks = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / STEP).cast("int"))
    return F.flatten(F.aggregate(blocks, start, add_block)["found"])


def find_secrets(text: Column, kind: str) -> Column:
    """Array of (start, rank, end, kind, value) of one kind; start and end span the whole match, end exclusive."""
    test, pattern, least = KINDS[kind]
    marked = F.regexp_replace(F.translate(text, MARK, STAND_IN), F.lit(pattern), F.lit(f"{MARK}$1{MARK}$2{MARK}"))
    split = F.struct(F.split(marked, MARK, -1).alias("parts"))
    located = F.transform(F.array(split), lambda s: F.struct(s["parts"].alias("parts"), _starts(s["parts"]).alias("starts")))

    def spans(s):
        matches = F.sequence(F.lit(1), F.size(s["parts"]) - 2, F.lit(3))
        every = F.transform(matches, lambda i: F.struct(
            F.get(s["starts"], i).alias("start"), F.lit(list(KINDS).index(kind)).alias("rank"),
            F.get(s["starts"], i + 2).alias("end"), F.lit(kind).alias("kind"), F.get(s["parts"], i + 1).alias("value")))
        return F.filter(every, lambda m: F.length(m["value"]) >= least)

    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    return F.when(text.rlike(test), F.flatten(F.transform(located, lambda s: F.when(
        F.size(s["parts"]) > 1, spans(s)).otherwise(none)))).otherwise(none)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, source, found): all candidates of each whole text in order of start and kind."""
    found = F.array_sort(F.concat(*[find_secrets(F.col("text"), k) for k in KINDS]))
    return docs.select("doc_id", "source", found.alias("found"))


def value_ownership(candidates: DataFrame, common_owners: int = 3) -> DataFrame:
    """Rows (value_hash, repositories, owners, live) for every candidate value of the corpus.

    ``candidates`` holds value, repository and owner. Counts are of distinct repositories and
    owners and are summed per owner first, so a value copied everywhere never meets in one task.
    A value is live if fewer than ``common_owners`` owners have it and it holds letters and digits.
    """
    value_hash = F.sha2("value", 256).alias("value_hash")
    mixed = (F.col("value").rlike("[A-Za-z]") & F.col("value").rlike("[0-9]")).alias("mixed")
    once = candidates.select(value_hash, mixed, "repository", "owner").distinct()
    by_owner = once.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"), F.max("mixed").alias("mixed"))
    return by_owner.groupBy("value_hash").agg(
        F.sum("repositories").alias("repositories"), F.count("*").alias("owners"),
        (F.max("mixed") & (F.count("*") < common_owners)).alias("live"))


def scan_secrets(docs: DataFrame, common_owners: int = 3) -> DataFrame:
    """Rows (doc_id, found, live, examples): spans of each text, its live values, and its number of copied examples.

    A document is its own repository and its source is the owner; documents without a source
    share one owner. Null and empty texts have no spans. Rows repeating a doc_id keep their own
    spans and share the live values found under that id.
    """
    spans = store(secret_spans(docs), "secret_spans")
    values = spans.select("doc_id", "source", F.explode(F.array_distinct(F.col("found.value"))).alias("value"))
    ranked = value_ownership(values.select("value", F.col("doc_id").alias("repository"), F.col("source").alias("owner")),
                             common_owners)
    judged = (values.select("doc_id", "value", F.sha2("value", 256).alias("value_hash")).distinct().join(ranked, "value_hash")
              .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.when(F.col("live"), F.col("value")))).alias("live"),
                                     F.count_if(~F.col("live")).alias("examples")))
    clean = spans.where(F.size("found") == 0).select(
        "doc_id", "found", F.array().cast("array<string>").alias("live"), F.lit(0).cast("long").alias("examples"))
    return spans.where(F.size("found") > 0).join(judged, "doc_id", "left").select("doc_id", "found", "live", "examples").union(clean)


def redact_secrets(docs: DataFrame, common_owners: int = 3) -> DataFrame:
    """``docs`` with every live secret replaced by a mask; all rows stay, and n_chars, if there, is counted anew.

    Only texts that hold a candidate are exchanged to meet their verdict.
    """
    live = scan_secrets(docs, common_owners).where(F.size("live") > 0).select("doc_id", F.col("live").alias("_live")).dropDuplicates(["doc_id"])
    suspect = F.coalesce(F.col("text").rlike("|".join(f"(?:{test})" for test, _, _ in KINDS.values())), F.lit(False))
    longest_first = F.array_sort("_live", lambda a, b: F.length(b) - F.length(a))
    masked = F.aggregate(longest_first, F.col("text"), lambda text, value: F.replace(text, value, F.lit(MASK)))
    checked = docs.where(suspect).join(live, "doc_id", "left").withColumn("text", F.when(F.col("_live").isNull(), F.col("text")).otherwise(masked))
    if "n_chars" in docs.columns:
        checked = checked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.where(~suspect).unionByName(checked.select(docs.columns))


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secret candidates of every document with their spans, and which of them look live."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    joined = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.array_remove(F.col("found.kind"), kind)).alias(kind) for kind in KINDS]
    counts = [(F.size("found") - c).cast("long").alias(f"n_{kind}") for c, kind in zip(counts, KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans"),
                        F.size("live").cast("long").alias("n_live"), F.col("examples").alias("n_examples"))
