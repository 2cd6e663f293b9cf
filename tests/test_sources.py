"""Cube decoding and CSV parsing on small documents and files built here (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from panelspark.sources.cube import ingest_cubes, validate_documents

DOCS = "doc_id bigint, dataset string, request string, fetched_at timestamp, body string"


def cube(geo, times, values, order=("freq", "c_resid", "unit", "nace_r2", "geo", "time"), with_index=True):
    cats = {"freq": ["M"], "c_resid": ["DOM"], "unit": ["NR"], "nace_r2": ["AC1"], "geo": geo, "time": times}
    dims = {}
    for d, codes in cats.items():
        cat = {"label": {c: f"{c} label" for c in codes}}
        if with_index:
            cat["index"] = {c: i for i, c in enumerate(codes)}
        dims[d] = {"label": d, "category": cat}
    return json.dumps({"id": list(order), "size": [len(cats[d]) for d in order], "dimension": dims,
                       "value": values})


def _docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def _cells(cells):
    return sorted((r["geo"], r["period"], r["value"]) for r in cells.collect())


def test_offsets_are_row_major_last_dimension_fastest(spark):
    body = cube(["ZZ", "AA"], ["t0", "t1", "t2"], {"0": 10, "2": 30, "4": 50})
    cells, bad = ingest_cubes(_docs(spark, [(1, "d", "r", dt.datetime(2025, 1, 1), body)]))
    assert _cells(cells) == [("AA", "t1", 50.0), ("ZZ", "t0", 10.0), ("ZZ", "t2", 30.0)]
    assert bad.count() == 0
    row = cells.filter(F.col("geo") == "AA").first()
    assert row["geo_label"] == "AA label" and row["unit"] == "NR" and row["resid"] == "DOM"


def test_listed_categories_keep_their_order(spark):
    body = json.loads(cube(["AA", "ZZ"], ["t0"], [1, 2]))
    body["dimension"]["geo"]["category"]["index"] = ["ZZ", "AA"]
    wrong = json.loads(json.dumps(body))
    wrong["dimension"]["geo"]["category"]["index"] = ["ZZ"]
    rows = [(i, "d", str(i), dt.datetime(2025, 1, 1), json.dumps(b)) for i, b in enumerate([body, wrong])]
    cells, bad = ingest_cubes(_docs(spark, rows))
    assert _cells(cells) == [("AA", "t0", 2.0), ("ZZ", "t0", 1.0)]
    assert [r["doc_id"] for r in bad.collect()] == [1]


def test_dense_arrays_other_orders_and_label_order(spark):
    order = ("time", "geo", "freq", "c_resid", "unit", "nace_r2")
    dense = cube(["ZZ", "AA"], ["t0", "t1"], [1, None, 3, 4], order=order, with_index=False)
    cells, _ = ingest_cubes(_docs(spark, [(1, "d", "r", dt.datetime(2025, 1, 1), dense)]))
    assert _cells(cells) == [("AA", "t1", 4.0), ("ZZ", "t0", 1.0), ("ZZ", "t1", 3.0)]


def test_invalid_documents_are_quarantined(spark):
    good = cube(["ZZ"], ["t0"], {"0": 1})
    rows = [
        (1, "d", "a", dt.datetime(2025, 1, 1), good[:-5]),                         # cut off
        (2, "d", "b", dt.datetime(2025, 1, 1), cube(["ZZ"], ["t0"], {"7": 1})),     # offset outside
        (3, "d", "c", dt.datetime(2025, 1, 1), json.dumps({"id": ["geo"], "size": [1, 2], "value": {}})),
        (4, "d", "e", dt.datetime(2025, 1, 1), good),
    ]
    checked = {r["doc_id"]: r["reason"] for r in validate_documents(_docs(spark, rows)).collect()}
    assert checked[4] is None and all(checked[i] for i in (1, 2, 3))
    cells, bad = ingest_cubes(_docs(spark, rows))
    assert sorted(r["doc_id"] for r in bad.collect()) == [1, 2, 3]
    assert [r["doc_id"] for r in cells.collect()] == [4]


def test_latest_valid_fetch_wins_and_replaces_all_cells(spark):
    old = cube(["ZZ"], ["t0", "t1"], {"0": 1, "1": 2})
    new = cube(["ZZ"], ["t0", "t1"], {"0": 5})
    broken = new[:-3]
    rows = [(1, "d", "r", dt.datetime(2025, 1, 1), old), (2, "d", "r", dt.datetime(2025, 2, 1), new),
            (3, "d", "r", dt.datetime(2025, 3, 1), broken), (4, "d", "s", dt.datetime(2025, 1, 1), old),
            (5, "d", "s", dt.datetime(2025, 1, 1), new)]
    cells, _ = ingest_cubes(_docs(spark, rows))
    got = sorted((r["request"], r["doc_id"], r["period"], r["value"]) for r in cells.collect())
    assert got == [("r", 2, "t0", 5.0), ("s", 5, "t0", 5.0)]


LINES = "file_id bigint, path string, line_no bigint, line string"


def _lines(spark, files):
    rows = []
    for fid, (path, lines) in enumerate(files.items(), start=1):
        rows += [(fid, path, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES)


def test_cube_lacking_a_dimension_gives_null_codes(spark):
    body = cube(["ZZ", "AA"], ["t0", "t1"], {"0": 10, "3": 40}, order=("freq", "c_resid", "nace_r2", "geo", "time"))
    cells, bad = ingest_cubes(_docs(spark, [(1, "d", "r", dt.datetime(2025, 1, 1), body)]))
    assert _cells(cells) == [("AA", "t1", 40.0), ("ZZ", "t0", 10.0)]
    assert bad.count() == 0 and cells.where("unit IS NOT NULL OR unit_label IS NOT NULL").count() == 0
