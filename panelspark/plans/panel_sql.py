"""Reference SQL shared by the panel jobs' tests: the clean panel as a common table expression."""

from panelspark.spec import PANEL_SCHEMA


def _clean(name: str, typ: str) -> str:
    if typ == "double":
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"
    return name


# The stored panel with NaN as NULL and whole-row copies counted once.
PANEL_CTE = ("panel AS (SELECT DISTINCT "
             + ", ".join(_clean(n, t) for n, t in PANEL_SCHEMA)
             + " FROM stay_panel)")
