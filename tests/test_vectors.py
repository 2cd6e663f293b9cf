"""Encoded vectors as flat arrays, and the sums that linear fits and trees take from them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import Vectors

from panelspark.operators.least_squares import unit_sums
from panelspark.operators.trees import Layout, Tree
from panelspark.operators.vectors import flat


def test_a_slice_of_a_batch_gives_its_own_places_only():
    slots = pa.array([[0, 4], [1], [], [0, 2]], pa.list_(pa.int32()))[1:]
    values = pa.array([[5.0, 1.0], [7.0], [], [3.0, 9.0]], pa.list_(pa.float64()))[1:]
    row, slot, value = flat(values, slots)
    assert (row.tolist(), slot.tolist(), value.tolist()) == ([0, 2, 2], [1, 0, 2], [7.0, 3.0, 9.0])


def test_sums_by_unit_equal_those_of_the_full_matrix(spark):
    rng = np.random.default_rng(3)
    x = np.zeros((60, 6))
    x[:, 0], x[:, 5] = rng.normal(size=60), rng.normal(size=60)
    x[np.arange(50), 1 + np.arange(50) % 3] = 1  # slots 1 to 4 are units; the last one has no rows, and ten rows no unit
    y = rng.normal(size=60)
    rows = [(Vectors.dense(v) if i % 2 else Vectors.sparse(6, {int(k): float(v[k]) for k in np.flatnonzero(v)}), float(t))
            for i, (v, t) in enumerate(zip(x, y))]
    found = {r["line"]: r["cells"] for r in unit_sums(spark.createDataFrame(rows, ["features", "y"]).repartition(3),
                                                      "features", "y", 1, 4, 2).collect()}
    z = np.column_stack([np.ones(60), x[:, 0], x[:, 5], y])
    expected = np.vstack([z.T @ z, x[:, 1:4].T @ z])
    assert sorted(found) == list(range(7))
    assert np.allclose([found[k] for k in range(7)], expected)


def test_codes_are_kept_by_column_in_two_bytes():
    layout = Layout(np.array([0, 1, 1, 1, 2, 2]), 1, [np.array([0.0, 10.0])])
    slots = pa.array([[0, 2], [0, 1, 5], [4]], pa.list_(pa.int32()))
    values = pa.array([[5.0, 1.0], [20.0, 1.0, 1.0], [1.0]], pa.list_(pa.float64()))
    codes = layout.codes(values, slots)
    assert codes.dtype == np.uint16 and codes.tolist() == [[1, 2, 0], [1, 0, 3], [2, 1, 0]]  # 3 and 2: no member
    tree = Tree()
    code = layout.code[2]
    tree.split(np.array([0]), np.array([1]), code - 1, code, np.array([0.0]), np.array([1.0]))
    tree.depth = 1
    assert tree.value[tree.leaves(codes, layout)].tolist() == [1.0, 0.0, 0.0]
    assert tree.leaves(codes, layout, np.array([2, 0])).tolist() == [1, 2]
