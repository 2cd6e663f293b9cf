"""Cube ingestion against a plain-Python decoder of the stored documents."""

from __future__ import annotations

import json
import math
import os

import pytest

from panelspark.sources.cube import ingest_cubes

NAMES = {"geo": "geo", "c_resid": "resid", "nace_r2": "sector", "unit": "unit"}


def _codes(cat):
    if cat.get("index") is not None:
        return [code for code, _ in sorted(cat["index"].items(), key=lambda kv: kv[1])]
    return list(cat["label"].keys())


def _valid(doc):
    try:
        d = json.loads(doc)
    except ValueError:
        return None
    ids, sizes, dims = d.get("id"), d.get("size"), d.get("dimension") or {}
    if not isinstance(ids, list) or not isinstance(sizes, list) or len(ids) != len(sizes):
        return None
    for name, size in zip(ids, sizes):
        cat = (dims.get(name) or {}).get("category") or {}
        count = len(cat["index"]) if cat.get("index") is not None else len(cat.get("label") or {})
        if count != size:
            return None
    total = math.prod(sizes)
    values = d.get("value")
    if isinstance(values, dict):
        try:
            offsets = [int(k) for k in values]
        except ValueError:
            return None
        if any(o < 0 or o >= total for o in offsets):
            return None
    elif isinstance(values, list):
        if len(values) > total:
            return None
    else:
        return None
    return d


def _decode(doc_id, d):
    ids, sizes = d["id"], d["size"]
    strides = [math.prod(sizes[i + 1:]) for i in range(len(sizes))]
    values = d["value"]
    items = values.items() if isinstance(values, dict) else ((str(i), v) for i, v in enumerate(values))
    out = []
    for key, v in items:
        if not isinstance(v, (int, float)) or isinstance(v, bool):
            continue
        o = int(key)
        cell = {"doc_id": doc_id}
        for i, name in enumerate(ids):
            cat = d["dimension"][name]["category"]
            code = _codes(cat)[(o // strides[i]) % sizes[i]]
            if name == "time":
                cell["period"] = code
            elif name in NAMES:
                cell[NAMES[name]] = code
                cell[NAMES[name] + "_label"] = (cat.get("label") or {}).get(code)
        cell["value"] = float(v)
        out.append(cell)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_python_decoder(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "cube_docs.parquet"))
    rows = docs.collect()
    best = {}
    rejected = set()
    for r in rows:
        d = _valid(r["body"])
        if d is None:
            rejected.add(r["doc_id"])
            continue
        key = (r["dataset"], r["request"])
        rank = (r["fetched_at"], r["doc_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r["doc_id"], d)
    want = sorted(tuple(sorted(c.items())) for _, doc_id, d in best.values() for c in _decode(doc_id, d))
    cells, quarantine = ingest_cubes(docs)
    cols = ["doc_id", "geo", "geo_label", "resid", "resid_label", "sector", "sector_label", "unit", "unit_label",
            "period", "value"]
    got = sorted(tuple(sorted(r.asDict().items())) for r in cells.select(*cols).collect())
    assert {r["doc_id"] for r in quarantine.collect()} == rejected
    assert got == want
