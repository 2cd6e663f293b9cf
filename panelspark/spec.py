"""Column names, column roles and domain constants of the overnight-stay panel."""

from __future__ import annotations

from dataclasses import dataclass

# Series key columns, in the order the panel stores them.
SERIES_KEYS = ("resid", "sector", "geo")
ROW_KEYS = ("resid", "sector", "geo", "period")
TIME = "period"
TARGET = "value"

# The 25 panel columns and their Spark types, in panel order.
PANEL_SCHEMA = (
    ("resid", "string"), ("resid_label", "string"),
    ("sector", "string"), ("sector_label", "string"),
    ("geo", "string"), ("geo_label", "string"),
    ("period", "date"), ("value", "double"),
    ("pct_yoy", "double"), ("pct_vs_ref", "double"),
    ("month_code", "string"), ("pct_vs_base", "double"),
    ("month", "int"), ("quarter", "string"), ("season", "string"), ("year", "int"),
    ("month_sin", "double"), ("month_cos", "double"),
    ("ma_3", "bigint"), ("ma_6", "bigint"), ("ma_12", "bigint"),
    ("lag_1", "bigint"), ("lag_3", "bigint"), ("lag_12", "bigint"),
    ("shock", "int"),
)
PANEL_COLUMNS = tuple(name for name, _ in PANEL_SCHEMA)
PANEL_TYPES = dict(PANEL_SCHEMA)

# Numeric panel columns in the order the profiling reports list them.
NUMERIC_COLUMNS = (
    "value", "pct_yoy", "pct_vs_ref", "pct_vs_base", "month", "year", "month_sin",
    "month_cos", "ma_3", "ma_6", "ma_12", "lag_1", "lag_3", "lag_12", "shock",
)
# String panel columns.
STRING_COLUMNS = (
    "resid", "resid_label", "sector", "sector_label", "geo", "geo_label",
    "month_code", "quarter", "season",
)
# The twelve columns of the correlation views.
CORRELATION_COLUMNS = (
    "value", "month", "year", "pct_yoy", "month_sin", "month_cos",
    "ma_3", "ma_6", "ma_12", "lag_1", "lag_3", "lag_12",
)
# Numeric columns other than the target: the skew-correction and imputation inputs.
NUMERIC_FEATURES = NUMERIC_COLUMNS[1:]
# Default outlier columns: the first three numeric columns after the target.
OUTLIER_COLUMNS = ("pct_yoy", "pct_vs_ref", "pct_vs_base")
# Columns the regression models use.
MODEL_NUMERIC = (
    "ma_3", "ma_6", "ma_12", "lag_1", "lag_3", "lag_12",
    "month_sin", "month_cos", "year", "month", "shock",
)
MODEL_CATEGORICAL = ("resid", "sector", "geo", "month_code", "quarter", "season")
IMPUTE_CATEGORICAL = MODEL_CATEGORICAL

# Cube units: counts, change against the same month a year before, and against 2019.
UNIT_COUNT = "NR"
UNIT_YOY = "PCH_SM"
UNIT_VS_REF = "PCH_SM_19"

# Season names by month: December to February is winter, then spring, summer, autumn.
SEASON_BY_MONTH = (
    "Winter", "Winter", "Frühling", "Frühling", "Frühling", "Sommer",
    "Sommer", "Sommer", "Herbst", "Herbst", "Herbst", "Winter",
)

# Columns a cube-derived table must carry before features are derived.
REQUIRED_CUBE_COLUMNS = ("resid", "sector", "geo", "period", "value")


@dataclass(frozen=True)
class PanelSpec:
    """Names the columns and calendar constants a panel operator relies on."""

    keys: tuple = SERIES_KEYS
    time: str = TIME
    value: str = TARGET
    base_year: int = 2012
    shock_start: str = "2020-03-01"
    shock_end: str = "2023-04-01"

    @property
    def row_keys(self) -> tuple:
        return (*self.keys, self.time)


DEFAULT_SPEC = PanelSpec()
