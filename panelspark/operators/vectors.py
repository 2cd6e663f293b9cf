"""Encoded feature vectors as flat arrays: only their filled places, without one object per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def filled(features: Column) -> tuple[Column, Column]:
    """Values and slots of the filled places of feature vectors."""
    vector = F.unwrap_udt(features)
    return vector["values"], F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))


def flat(values: pa.Array, slots: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, slot and value of every filled place, from a batch of the two columns of ``filled``."""
    row = np.repeat(np.arange(len(slots)), slots.value_lengths().to_numpy(zero_copy_only=False))
    return row, slots.flatten().to_numpy(), values.flatten().to_numpy()
