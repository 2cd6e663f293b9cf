"""Regression trees on encoded rows, averaged over bootstraps or boosted one after another.

Most encoded features are indicators of a few categories, such as one for each reporting unit.
A row is kept as one small integer per number (its bin) and one per category (its member), so
neither its size nor the work on it grows with the members. Trees grow level by level: tasks sum
weights and labels by node and code, the sums of a tree meet in one place, and the best splits
found there are what the driver receives. Only for a single tree does it add up the tasks' sums of
a few nodes itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.vectors import filled, flat
from panelspark.session import ship_package

# Numbers are split between bins of about equally many rows.
BINS = 256
# Sums held at once while the nodes of a level are searched; more nodes are searched in turns.
SUMS_AT_ONCE = 4_000_000
BLOCK_ROWS = 250_000
# Boosting stores what is left of the labels after so many trees.
TREES_PER_STEP = 5
# A row's number of copies in a bootstrap, by 16 random bits (Poisson with mean 1).
COPIES = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]),
                         (np.arange(65536) + 0.5) / 65536).astype(float)


@dataclass
class Layout:
    """Codes of encoded rows: ``BINS`` for each number, then one for each indicator, then one for no member.

    ``columns`` gives the column of each feature slot. Numbers have a column each and come first;
    the indicators of a category share one. Rows hold codes counted from the ``first`` of their column;
    ``spans`` says how many each column has, which is also what a row without a member holds.
    """

    columns: np.ndarray
    numbers: int
    cuts: list

    def __post_init__(self):
        is_number = self.columns < self.numbers
        self.slots = np.concatenate([np.repeat(np.flatnonzero(is_number), BINS), np.flatnonzero(~is_number)])
        self.size = len(self.slots)
        self.code = np.zeros(len(self.columns), dtype=np.int32)
        self.code[self.slots[::-1]] = np.arange(self.size)[::-1]
        of_code = self.columns[self.slots]
        self.first = np.searchsorted(of_code, np.arange(self.columns.max() + 1))
        self.spans = np.bincount(of_code)

    def codes(self, values: pa.Array, slots: pa.Array) -> np.ndarray:
        """One line of codes per column, from the filled slots of the feature vectors."""
        row, slot, x = flat(values, slots)
        x = np.nan_to_num(x)
        column = self.columns[slot]
        out = np.empty((len(self.spans), len(slots)), dtype=np.uint16 if self.spans.max() < 2**16 else np.int32)
        out[:] = self.spans[:, None]
        member = (column >= self.numbers) & (x != 0)
        column_of_member = column[member]
        out[column_of_member, row[member]] = self.code[slot[member]] - self.first[column_of_member]
        number = column < self.numbers
        plain = np.zeros((self.numbers, len(slots)))
        plain[column[number], row[number]] = x[number]
        for k, cuts in enumerate(self.cuts):
            out[k] = np.searchsorted(cuts, plain[k])
        return out


@dataclass
class Tree:
    """Nodes in arrays: a row whose code in ``column`` is above ``low`` and up to ``high`` goes to ``child + 1``,
    any other to ``child``. The child of a leaf is the leaf itself. Both limits count the codes of all columns."""

    column: np.ndarray = field(default_factory=lambda: np.zeros(1, dtype=int))
    low: np.ndarray = field(default_factory=lambda: np.full(1, -1))
    high: np.ndarray = field(default_factory=lambda: np.full(1, -1))
    child: np.ndarray = field(default_factory=lambda: np.zeros(1, dtype=int))
    value: np.ndarray = field(default_factory=lambda: np.zeros(1))
    depth: int = 0

    def leaves(self, codes: np.ndarray, layout: Layout, chosen=slice(None)) -> np.ndarray:
        """The leaf of each of the ``chosen`` rows."""
        row, flat_codes = np.arange(codes.shape[1])[chosen], codes.ravel()
        node = np.zeros(len(row), dtype=int)
        line, first = self.column * codes.shape[1], layout.first[self.column]
        low, high = self.low - first, self.high - first
        for _ in range(self.depth):
            code = flat_codes.take(line.take(node) + row)
            node = self.child.take(node) + ((code > low.take(node)) & (code <= high.take(node)))
        return node

    def split(self, nodes, column, low, high, left, right) -> np.ndarray:
        """Give ``nodes`` two children each, with the values ``left`` and ``right``; returns the left ones."""
        new = len(self.value) + 2 * np.arange(len(nodes))
        self.column[nodes], self.low[nodes], self.high[nodes], self.child[nodes] = column, low, high, new
        more = 2 * len(nodes)
        self.column = np.append(self.column, np.zeros(more, dtype=int))
        self.low, self.high = np.append(self.low, np.full(more, -1)), np.append(self.high, np.full(more, -1))
        self.child = np.append(self.child, len(self.value) + np.arange(more))
        self.value = np.append(self.value, np.column_stack([left, right]).ravel())
        return new


def copies(keys: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often each row is in the bootstrap of ``tree``; depends on the row alone, not on where it lies."""
    salt = np.random.default_rng([seed, tree]).integers(0, 2**63, dtype=np.uint64)
    mixed = (keys ^ salt) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return COPIES[mixed >> np.uint64(48)]


def drawn_codes(layout: Layout, take: int, nodes: int, seed) -> np.ndarray | slice:
    """Places, in sums by node and code, of the ``take`` features drawn for each node."""
    features = len(layout.columns)
    if take >= features:
        return slice(None)
    order = np.random.default_rng(seed).random((nodes, features), dtype=np.float32).argpartition(take - 1, axis=1)
    drawn = np.zeros((nodes, features), dtype=bool)
    np.put_along_axis(drawn, order[:, :take], True, axis=1)
    return np.flatnonzero(drawn[:, layout.slots])


def best_splits(sums: np.ndarray, places, nodes: int, layout: Layout) -> np.ndarray:
    """Per node: gain, code, then weight and label sum of the rows that go right and of all rows."""
    by_code = np.zeros((2, nodes * layout.size))
    by_code[:, places] = sums[:, :-nodes]
    right, every = by_code.reshape(2, nodes, layout.size), sums[:, -nodes:, None]
    bins = right[:, :, :layout.numbers * BINS].reshape(2, nodes, layout.numbers, BINS)
    right[:, :, :layout.numbers * BINS] = (every[..., None] - bins.cumsum(axis=3)).reshape(2, nodes, -1)
    left = every - right
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = right[1] ** 2 / right[0] + left[1] ** 2 / left[0] - every[1] ** 2 / every[0]
    gain[(right[0] <= 0) | (left[0] <= 0)] = 0
    code, node = gain.argmax(axis=1), np.arange(nodes)
    return np.column_stack([gain[node, code], code, right[:, node, code].T, every[:, :, 0].T])


def grow(blocks, layout: Layout, number: int, depth: int, take: int, seed: int, bootstrap: bool,
         importance: np.ndarray) -> list[Tree]:
    """Grow ``number`` trees side by side on blocks (codes, labels, row keys).

    ``importance`` gets what each feature gained, as shares of each tree's gain.
    """
    trees, active = [Tree() for _ in range(number)], [np.zeros(1, dtype=int) for _ in range(number)]
    gained = np.zeros((number, len(layout.columns)))
    turn = max(1, SUMS_AT_ONCE // layout.size)

    for level in range(depth):
        def draw(tree, start, nodes, level=level):
            return drawn_codes(layout, take, nodes, [seed, tree, level, start])

        def sums(part, trees=trees, active=active):
            part = list(part)
            for t, tree in enumerate(trees):
                place = np.full(len(tree.value), -1)
                place[active[t]] = np.arange(len(active[t]))
                rows = []
                for codes, y, keys in part if len(active[t]) else ():
                    chosen, weight = slice(None), None
                    if bootstrap:
                        weight = copies(keys, seed, t)
                        chosen = np.flatnonzero(weight)
                        weight = weight.take(chosen)
                        y = weight * y.take(chosen)
                    rows.append((codes, chosen, place.take(tree.leaves(codes, layout, chosen)), weight, y))
                for start in range(0, len(active[t]), turn):
                    nodes = min(turn, len(active[t]) - start)
                    by_code, every, places = np.zeros((2, nodes, layout.size)), np.zeros((2, nodes)), draw(t, start, nodes)
                    drawn = np.zeros(nodes * layout.size, dtype=bool)
                    drawn[places] = True
                    drawn = np.logical_or.reduceat(drawn.reshape(nodes, -1), layout.first, axis=1).T

                    def pick(kept, chosen, node, *weights):
                        if kept.all():
                            return chosen, node, *weights
                        kept = np.flatnonzero(kept)
                        return (kept if isinstance(chosen, slice) else chosen.take(kept), node.take(kept),
                                *[w if w is None else w.take(kept) for w in weights])

                    for codes, *block in rows:
                        block = pick((block[1] >= start) & (block[1] < start + nodes), *block)
                        for i, w in enumerate(block[2:]):
                            every[i] += np.bincount(block[1] - start, w, nodes)
                        # Column by column, and only for the nodes that may split by it.
                        for k in np.flatnonzero(drawn.any(axis=1)):
                            chosen, node, *weights = block if drawn[k].all() else pick(drawn[k].take(block[1] - start), *block)
                            first, span = layout.first[k], layout.spans[k]
                            at = (node - start) * (span + 1) + codes[k][chosen]
                            for i, w in enumerate(weights):
                                found = np.bincount(at, w, nodes * (span + 1)).reshape(nodes, span + 1)
                                by_code[i, :, first:first + span] += found[:, :span]
                    yield (t, start), np.hstack([by_code.reshape(2, -1)[:, places], every])

        def best(item, active=active):
            (t, start), total = item
            nodes = min(turn, len(active[t]) - start)
            return t, start, best_splits(total, draw(t, start, nodes), nodes, layout)

        groups, parts = sum(-(-len(a) // turn) for a in active), blocks.getNumPartitions()
        if not groups:
            break
        if number == 1 and len(active[0]) * layout.size * parts <= SUMS_AT_ONCE:
            # The sums of a few nodes are small: adding them here saves a shuffle for each level of each boosted tree.
            found = [best(((0, 0), sum(total for _, total in blocks.mapPartitions(sums).collect())))]
        else:
            found = blocks.mapPartitions(sums).reduceByKey(np.add, min(groups, parts)).map(best).collect()
        following = [[] for _ in trees]
        for t, start, splits in sorted(found, key=lambda f: f[:2]):
            gain, code, n_right, y_right, n, y = splits.T
            useful = gain > 1e-12 * (1 + y * y / n)
            nodes, code = active[t][start:start + len(splits)][useful], code[useful].astype(int)
            n_right, y_right, n_left, y_left = (v[useful] for v in (n_right, y_right, n - n_right, y - y_right))
            slot = layout.slots[code]
            number_end = (code // BINS + 1) * BINS - 1
            is_number = layout.columns[slot] < layout.numbers
            left = trees[t].split(nodes, layout.columns[slot], np.where(is_number, code, code - 1),
                                  np.where(is_number, number_end, code), y_left / n_left, y_right / n_right)
            np.add.at(gained[t], slot, gain[useful])
            following[t] += [left[n_left > 1], left[n_right > 1] + 1]
            trees[t].depth = level + 1
        active = [np.sort(np.concatenate(f)) if f else np.zeros(0, dtype=int) for f in following]
    importance += (gained / np.maximum(gained.sum(axis=1, keepdims=True), 1e-300)).sum(axis=0)
    return trees


def boost(blocks, layout: Layout, number: int, rate: float, depth: int, take: int, seed: int,
          importance: np.ndarray) -> list[Tree]:
    """Grow ``number`` trees in turn, each on what the ones before it leave of the labels."""
    out, recent, stored = [], [], []
    for k in range(number):
        def rest(block, recent=tuple(recent)):
            codes, y, keys = block
            return codes, y - sum(tree.value.take(tree.leaves(codes, layout)) for tree in recent), keys

        left = blocks.map(rest) if recent else blocks
        if len(recent) == TREES_PER_STEP:
            blocks, recent = left.persist(StorageLevel.MEMORY_AND_DISK), []
            stored.append(blocks)
            left = blocks
        tree = grow(left, layout, 1, depth, take, seed + k, False, importance)[0]
        if len(stored) > 1:
            stored.pop(0).unpersist()
        tree.value *= rate
        out.append(tree)
        recent.append(tree)
    for kept in stored:
        kept.unpersist()
    return out


def features_per_node(rule: str, features: int) -> int:
    """Number of features drawn for a node: all, sqrt, log2, onethird, a whole number or a share."""
    named = {"all": features, "sqrt": math.sqrt(features), "log2": math.log2(features), "onethird": features / 3}
    wanted = named[rule] if rule in named else float(rule) * (features if "." in rule else 1)
    return min(max(math.ceil(wanted), 1), features)


class RegressionTrees(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed, DefaultParamsReadable,
                      DefaultParamsWritable):
    """With a ``rate`` the trees are boosted from the mean label at that rate, without one they are averaged
    over bootstraps of the rows. ``maxFeatures`` says how many features are drawn for each node."""

    trees = Param(Params._dummy(), "trees", "number of trees", TypeConverters.toInt)
    depth = Param(Params._dummy(), "depth", "most splits from root to leaf", TypeConverters.toInt)
    rate = Param(Params._dummy(), "rate", "share of each boosted tree that counts", TypeConverters.toFloat)
    maxFeatures = Param(Params._dummy(), "maxFeatures", "features drawn for each node", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="value", predictionCol="prediction", trees=200, depth=8,
                 rate=0.0, maxFeatures="all", seed=42):
        super().__init__()
        self._setDefault(trees=200, depth=8, rate=0.0, maxFeatures="all", seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "RegressionTreesModel":
        context = df.sparkSession.sparkContext
        ship_package(df.sparkSession)
        attributes = df.schema[self.getFeaturesCol()].metadata["ml_attr"]
        categories, columns = {}, np.arange(attributes["num_attrs"])
        members = sorted((a["idx"], a["name"].split("__vec_")[0]) for a in attributes["attrs"].get("binary", []))
        numbers = np.setdiff1d(columns, [slot for slot, _ in members])
        columns[numbers] = np.arange(len(numbers))
        for slot, name in members:
            columns[slot] = len(numbers) + categories.setdefault(name, len(categories))

        values, slots = filled(F.col(self.getFeaturesCol()))
        y = F.col(self.getLabelCol()).cast("double")
        rows = df.filter(y.isNotNull()).select(values.alias("x"), slots.alias("slots"), y.alias("y"))
        at = [F.coalesce(F.get("x", (F.array_position("slots", F.lit(int(s))) - 1).cast("int")), F.lit(0.0)) for s in numbers]
        shares = [k / BINS for k in range(1, BINS)]
        found = rows.agg(F.avg("y"), *[F.percentile_approx(x, shares) for x in at]).first()
        if found[0] is None:
            raise ValueError("no rows with a label to fit")
        start, layout = found[0], Layout(columns, len(numbers), [np.unique(cuts) for cuts in found[1:]])

        def pack(batches):
            for batch in batches:
                if batch.num_rows:
                    codes = layout.codes(batch["x"], batch["slots"])
                    y, keys = batch["y"].to_numpy() - start, batch["key"].to_numpy()
                    yield pa.RecordBatch.from_pydict({"codes": [codes.tobytes()], "kind": [codes.dtype.str], "y": [y.tobytes()],
                                                      "keys": [keys.tobytes()]})

        def blocks(part):
            part = [(np.frombuffer(r["codes"], r["kind"]).reshape(len(layout.spans), -1), np.frombuffer(r["y"]),
                     np.frombuffer(r["keys"], np.uint64)) for r in part]
            while part:
                size = np.cumsum([len(y) for _, y, _ in part])
                most = max(1, int((size <= BLOCK_ROWS).sum()))
                yield tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*part[:most]))
                part = part[most:]

        # Scaled numbers can differ in their last digits between fits, so these do not count.
        key = F.xxhash64(F.transform("x", lambda v: F.rint(v * 1e6)), "slots", "y")
        packed = rows.withColumn("key", key).mapInArrow(
            pack, "codes binary, kind string, y binary, keys binary")
        stored = packed.repartition(context.defaultParallelism).rdd.mapPartitions(blocks).persist(StorageLevel.MEMORY_AND_DISK)
        number, depth, rate, seed = (self.getOrDefault(p) for p in ("trees", "depth", "rate", "seed"))
        take, importance = features_per_node(self.getOrDefault("maxFeatures"), len(columns)), np.zeros(len(columns))
        if rate:
            trees = boost(stored, layout, number, rate, depth, take, seed, importance)
        else:
            trees = grow(stored, layout, number, depth, take, seed, True, importance)
            for tree in trees:
                tree.value /= number
        stored.unpersist()
        model = RegressionTreesModel(featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(),
                                     predictionCol=self.getPredictionCol())
        model._set(columns=columns.tolist(), cuts=[c.tolist() for c in layout.cuts], start=start,
                   nodes=[[v.tolist() for v in (t.column, t.low, t.high, t.child, t.value)] for t in trees],
                   depths=[t.depth for t in trees], importances=(importance / max(importance.sum(), 1e-300)).tolist())
        return model


class RegressionTreesModel(Model, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable,
                           DefaultParamsWritable):
    columns = Param(Params._dummy(), "columns", "column of each feature slot", TypeConverters.toList)
    cuts = Param(Params._dummy(), "cuts", "upper ends of the bins of each number", TypeConverters.toList)
    start = Param(Params._dummy(), "start", "mean label", TypeConverters.toFloat)
    nodes = Param(Params._dummy(), "nodes", "column, low, high, child and value of the nodes of each tree", TypeConverters.toList)
    depths = Param(Params._dummy(), "depths", "depth of each tree", TypeConverters.toList)
    importances = Param(Params._dummy(), "importances", "share of the gain by feature slot", TypeConverters.toList)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="value", predictionCol="prediction"):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def featureImportances(self):
        from pyspark.ml.linalg import Vectors
        return Vectors.dense(self.getOrDefault("importances"))

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        cuts, start = self.getOrDefault("cuts"), self.getOrDefault("start")
        layout = Layout(np.array(self.getOrDefault("columns")), len(cuts), [np.array(c) for c in cuts])
        trees = [Tree(*map(np.array, nodes), depth)
                 for nodes, depth in zip(self.getOrDefault("nodes"), self.getOrDefault("depths"))]

        @F.arrow_udf("double")
        def predict(values: pa.Array, slots: pa.Array) -> pa.Array:
            if not len(values):
                return pa.array([], pa.float64())
            codes, total = layout.codes(values, slots), np.full(len(values), start)
            for tree in trees:
                total += tree.value.take(tree.leaves(codes, layout))
            return pa.array(total)

        return df.withColumn(self.getPredictionCol(), predict(*filled(F.col(self.getFeaturesCol()))))
