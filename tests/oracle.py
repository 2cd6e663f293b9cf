"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("stay_panel", "stay_cells", "cube_docs", "csv_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if len(str(v)) >= 10 else str(v)
    return v


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, key, rel=1e-9, abs_tol=1e-9) -> list[str]:
    """Differences between two result frames matched on ``key``; empty when they agree."""
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        return problems
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    g = {tuple(_norm(r[k]) for k in key): r for r in got.to_dict("records")}
    w = {tuple(_norm(r[k]) for k in key): r for r in want.to_dict("records")}
    if len(g) != len(got):
        problems.append("duplicate keys in result")
    missing = set(w) - set(g)
    extra = set(g) - set(w)
    if missing:
        problems.append(f"{len(missing)} keys missing, e.g. {sorted(map(str, missing))[:3]}")
    if extra:
        problems.append(f"{len(extra)} unexpected keys, e.g. {sorted(map(str, extra))[:3]}")
    bad = 0
    for k in set(g) & set(w):
        for c in got.columns:
            a, b = _norm(g[k][c]), _norm(w[k][c])
            if a is None or b is None:
                ok = a is None and b is None
            elif isinstance(a, float) or isinstance(b, float):
                ok = math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
            elif isinstance(a, (list, tuple)) or hasattr(a, "tolist"):
                ok = list(a) == list(b)
            else:
                ok = a == b
            if not ok:
                bad += 1
                if bad <= 5:
                    problems.append(f"{k} {c}: {a!r} vs {b!r}")
    if bad > 5:
        problems.append(f"... {bad} differing cells in all")
    return problems
