"""Decode stored JSON-stat cube documents into one row per present cell.

A document's ``value`` maps a flat row-major offset (last dimension fastest) to a number.
Decoding happens inside one expression per document: strides, category positions and
labels are resolved with higher-order functions on the document row, and the resulting
array of cells is exploded at the end. Dimension dictionaries therefore never travel with
the exploded rows, and a document is parsed by the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parse schema of a cube body. ``value`` and ``index`` stay raw JSON text because each is either an
# object (offset -> number, code -> position) or an array; both forms are parsed below.
BODY_SCHEMA = (
    "id array<string>, size array<bigint>, "
    "dimension map<string, struct<label: string, category: struct<"
    "index: string, label: map<string, string>>>>, "
    "value string"
)

# Cube dimension name -> output column stem. ``time`` gives the period code; ``freq`` is dropped.
DIMENSIONS = (("geo", "geo"), ("c_resid", "resid"), ("nace_r2", "sector"), ("unit", "unit"))
TIME_DIMENSION = "time"

CELL_COLUMNS = ("doc_id", "geo", "geo_label", "resid", "resid_label", "sector", "sector_label",
                "unit", "unit_label", "period", "value")


def _category_codes(p: Column, dim: Column) -> Column:
    """Codes of one dimension ordered by position: by ``category.index`` if present, else label order."""
    cat = p["dimension"][dim]["category"]
    index = cat["index"]
    by_position = F.transform(
        F.array_sort(F.transform(F.map_entries(F.from_json(index, "map<string, bigint>")),
                                 lambda e: F.struct(e["value"].alias("pos"), e["key"].alias("code")))),
        lambda s: s["code"])
    listed = F.from_json(index, "array<string>")
    return (F.when(F.startswith(F.ltrim(index), F.lit("[")), listed).when(index.isNotNull(), by_position)
            .otherwise(F.map_keys(cat["label"])))


def _category_count(p: Column, dim: Column) -> Column:
    codes = _category_codes(p, dim)
    return F.when(codes.isNotNull(), F.size(codes))


def validate_documents(docs: DataFrame) -> DataFrame:
    """Parse every document and add ``reason``: NULL for a valid document, else why it is rejected."""
    p = F.from_json("body", BODY_SCHEMA)
    df = docs.withColumn("p", p).withColumn("_json_ok", F.try_parse_json("body").isNotNull())
    p = F.col("p")
    total = F.aggregate(p["size"], F.lit(1).cast("bigint"), lambda a, x: a * x)
    raw = p["value"]
    is_array = F.startswith(F.ltrim(raw), F.lit("["))
    map_entries = F.transform(F.map_entries(F.from_json(raw, "map<string, string>")), lambda e: F.struct(
        e["key"].try_cast("bigint").alias("offset"), e["value"].alias("raw")))
    array_entries = F.transform(F.from_json(raw, "array<string>"), lambda x, i: F.struct(
        i.cast("bigint").alias("offset"), x.alias("raw")))
    df = df.withColumn("entries", F.when(is_array, array_entries).otherwise(map_entries))
    dims_ok = F.forall(
        F.zip_with(p["id"], p["size"], lambda d, s: F.coalesce(_category_count(p, d) == s, F.lit(False))),
        lambda ok: ok)
    # Spark may parse the body anew wherever a filter uses ``total``, so it stays out of what runs for every offset.
    offsets = F.transform("entries", lambda e: F.coalesce(e["offset"], F.lit(-1)))
    offsets_ok = (F.size(offsets) == 0) | F.coalesce(
        (F.array_min(offsets) >= 0) & (F.array_max(offsets) < total), F.lit(False))
    reason = (
        F.when(~F.col("_json_ok") | p["id"].isNull() | p["size"].isNull(), F.lit("body is not a JSON-stat dataset"))
        .when(F.size(p["id"]) != F.size(p["size"]), F.lit("id and size differ in length"))
        .when(~dims_ok, F.lit("a dimension is missing or its category count differs from its size"))
        .when(F.col("entries").isNull(), F.lit("value is neither an object nor an array"))
        .when(~offsets_ok, F.lit("a value offset lies outside the cube"))
    )
    return df.withColumn("reason", reason).drop("_json_ok")


def decode_cells_with(valid: DataFrame, carry=()) -> DataFrame:
    """Explode validated documents (output of ``validate_documents``) into cell rows.

    Keeps every offset holding a non-null number; ``period`` is the time code ``YYYY-MM``.
    Columns named in ``carry`` are copied onto every cell.
    """
    p = F.col("p")
    ids = p["id"]
    n = F.size(ids)
    strides = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.aggregate(
        F.slice(p["size"], i + 2, n), F.lit(1).cast("bigint"), lambda a, x: a * x))
    dims = {}
    for name, stem in (*DIMENSIONS, (TIME_DIMENSION, "period")):
        k = F.array_position(ids, F.lit(name)).cast("int")
        dims[stem] = {
            "stride": F.get(strides, k - 1),
            "size": F.get(p["size"], k - 1),
            "codes": _category_codes(p, F.lit(name)),
            "labels": p["dimension"][name]["category"]["label"],
        }
    df = valid.select(
        "doc_id", *carry, "entries",
        *[dims[s]["stride"].alias(f"_{s}_stride") for s in dims],
        *[dims[s]["size"].alias(f"_{s}_size") for s in dims],
        *[dims[s]["codes"].alias(f"_{s}_codes") for s in dims],
        *[dims[s]["labels"].alias(f"_{s}_labels") for s in dims],
    )

    def cell(e):
        fields = []
        for s in dims:
            pos = F.pmod(F.floor(e["offset"] / F.col(f"_{s}_stride")), F.col(f"_{s}_size"))
            code = F.element_at(F.col(f"_{s}_codes"), (pos + 1).cast("int"))
            fields.append(code.alias(s))
            if s != "period":
                fields.append(F.element_at(F.col(f"_{s}_labels"), code).alias(f"{s}_label"))
        fields.append(e["raw"].try_cast("double").alias("value"))
        return F.struct(*fields)

    cells = df.select("doc_id", *carry, F.inline(F.filter(
        F.transform("entries", cell), lambda c: c["value"].isNotNull())))
    return cells.select("doc_id", *carry, *CELL_COLUMNS[1:])


def latest_fetch(valid: DataFrame) -> DataFrame:
    """Winning document of each (dataset, request): latest ``fetched_at``, ties to the larger ``doc_id``.

    Aggregated on light columns only, with a partial aggregate, so a request fetched many
    times is pre-reduced before the shuffle.
    """
    return (valid.groupBy("dataset", "request")
            .agg(F.max(F.struct("fetched_at", "doc_id")).alias("w"))
            .select("dataset", "request", F.col("w.fetched_at").alias("fetched_at"),
                    F.col("w.doc_id").alias("doc_id")))


def check_documents(docs: DataFrame) -> DataFrame:
    """Keys of every document and the ``reason`` for which it is rejected, if any; kept for several uses."""
    return validate_documents(docs).select("doc_id", "dataset", "request", "fetched_at", "reason").persist()


def ingest_cubes(docs: DataFrame, checked: DataFrame | None = None):
    """Decode the latest valid fetch of every request; ``checked`` is ``check_documents(docs)`` if known.

    Returns ``(cells, quarantine)``: the cell rows (with ``dataset``, ``request`` and
    ``fetched_at`` for later merges) and the rejected documents with their reason.

    Validation first runs on every document but keeps only light columns, which are
    persisted. The winning ``doc_id``s then select raw documents by a semi-join, which Spark
    broadcasts if they turn out small enough, so that document bodies are not shuffled; only
    the winners are decoded.
    """
    docs = docs.select("doc_id", "dataset", "request", "fetched_at", "body")
    light = check_documents(docs) if checked is None else checked
    quarantine = light.filter(F.col("reason").isNotNull())
    winners = latest_fetch(light.filter(F.col("reason").isNull())).select("doc_id")
    kept = validate_documents(docs.join(winners, "doc_id", "left_semi"))
    cells = decode_cells_with(kept, ("dataset", "request", "fetched_at"))
    return cells, quarantine
