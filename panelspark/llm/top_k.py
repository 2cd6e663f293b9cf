"""Exact top-k inner products with cover trees over queries and candidates.

Both sides are trees of balls: nodes around far-apart pivots, blocks (or query groups) within a
node, and nested balls of shrinking radius within a block. For balls with centres q and c and
radii r and s, no inner product exceeds q.c + |q|s + |c|r + rs. A sample of the candidates gives
every query k real scores; the worst of a group's k-th scores is its floor. Pairs of nodes, then
of blocks, whose bound lies below the floor are dropped before any vector is exchanged. Within
the pairs that remain, balls are visited from the largest bound down until no bound reaches the
worst k-th score found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.storage import read_table, store
from panelspark.session import ship_package

BLOCK_ROWS, GROUP_ROWS, LEAF = 4096, 2048, 64
#: Candidates scored together at first; the number doubles while bounds do not settle the search.
FIRST_LOOK = 256
#: Candidate blocks that one task searches in a row for a group of queries, so that early scores prune later blocks.
RUN_BLOCKS = 16
#: Candidates that give the first scores and the pivots, and most nodes that vectors of one length are split into.
SAMPLE_ROWS, NODES = 4096, 256

BLOCK_COLUMNS = ("ids", "points", "sizes", "radii")
BLOCK_SCHEMA = "node long, ids binary, points binary, sizes binary, radii binary, centre array<double>, radius double, length double"


def spread_points(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the points, each the farthest from those before it."""
    chosen, gap = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < n and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def nearest_node(pivots: dict[int, np.ndarray]):
    """A column function from a vector to the node of its nearest pivot; vectors of other lengths form a node each length."""
    def assign(vectors: pd.Series) -> pd.Series:
        widths = vectors.str.len().to_numpy()
        nodes = widths * NODES
        for width in set(widths) & set(pivots):
            rows, heads = np.flatnonzero(widths == width), pivots[width]
            points = np.stack(vectors.iloc[rows].to_list())
            nodes[rows] += ((heads ** 2).sum(axis=1) - 2 * points @ heads.T).argmin(axis=1)
        return pd.Series(nodes)
    return F.pandas_udf(assign, "long")


def ball_bound(q, q_radius, q_length, c, c_radius, c_length):
    """The largest inner product that points of two balls can have, with room for rounding."""
    bound = q @ c + q_length * c_radius + c_length * q_radius + q_radius * c_radius
    return bound + 1e-9 * (np.abs(bound) + 1)


def cover_tree(points: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """Leaves of a cover tree as (rows, radius around the first of them).

    A ball is covered by balls of half its radius around points far from each other, down to
    LEAF rows; equal points end a branch, however many there are.
    """
    leaves, open_balls = [], [np.arange(len(points))]
    while open_balls:
        rows = open_balls.pop()
        inside = points[rows]
        gap = np.linalg.norm(inside - inside[0], axis=1)
        radius = float(gap.max())
        if len(rows) <= LEAF or radius == 0:
            leaves.append((rows, radius))
            continue
        owner = np.zeros(len(rows), dtype=np.int64)
        heads = 1
        while gap.max() > radius / 2 and heads < LEAF:
            far = np.linalg.norm(inside - inside[gap.argmax()], axis=1)
            owner[far < gap] = heads
            gap = np.minimum(gap, far)
            heads += 1
        open_balls += [rows[owner == h] for h in range(heads) if (owner == h).any()]
    return leaves


class TopK:
    """The k best candidates of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, sizes: np.ndarray, radii: np.ndarray, k: int,
                 floor: float = -np.inf):
        self.ids, self.points, self.k, self.floor = ids, points, k, floor
        self.ends, self.radii = np.cumsum(sizes), radii
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def worst(self, first: int, last: int) -> float:
        """No candidate below this score can be among the best of these queries."""
        return max(self.scores[first:last, -1].min(), self.floor)

    def search(self, ids: np.ndarray, points: np.ndarray, sizes: np.ndarray, radii: np.ndarray) -> None:
        """Take in the candidates of one block, given leaf by leaf."""
        starts = np.cumsum(sizes) - sizes
        centres = points[starts]
        norms = np.linalg.norm(centres, axis=1)
        for first, last, radius in zip(self.ends - np.diff(self.ends, prepend=0), self.ends, self.radii):
            centre = self.points[first]
            bound = ball_bound(centres, radii, norms, centre, radius, np.linalg.norm(centre))
            order = np.argsort(-bound)
            reach, at, look = np.cumsum(sizes[order]), 0, FIRST_LOOK
            while at < len(order) and bound[order[at]] >= self.worst(first, last):
                stop = int(np.searchsorted(reach, (reach[at - 1] if at else 0) + look)) + 1
                near = order[at:stop]
                near = near[bound[near] >= self.worst(first, last)]
                rows = np.repeat(starts[near] - np.cumsum(sizes[near]) + sizes[near], sizes[near]) + np.arange(sizes[near].sum())
                self._merge(slice(first, last), ids[rows], points[rows])
                at, look = stop, look * 2

    def _merge(self, queries: slice, ids: np.ndarray, points: np.ndarray) -> None:
        score = self.points[queries] @ points.T
        score[self.ids[queries][:, None] == ids[None, :]] = -np.inf
        better = (score >= self.scores[queries, -1:]) & ~np.isneginf(score)
        for q in np.flatnonzero(better.any(axis=1)):
            new, row = np.flatnonzero(better[q]), queries.start + q
            scores = np.concatenate([self.scores[row], score[q, new]])
            found = np.concatenate([self.found[row], ids[new]])
            best = np.lexsort((found, -scores))[:self.k]
            self.scores[row], self.found[row] = scores[best], found[best]


def _pack(rows_of_block: int):
    """Blocks of vectors of one node in the order of their cover tree's leaves; a leaf's centre is its first vector."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, rows_of_block):
                part = batch.slice(at, rows_of_block)
                ids, nodes = (part.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("vec_id", "node"))
                values = part.column("vector").flatten().to_numpy(zero_copy_only=False)
                ends = np.cumsum(part.column("vector").value_lengths().to_numpy(zero_copy_only=False))
                for node in np.unique(nodes):
                    rows = np.flatnonzero(nodes == node)
                    points = values[(ends[rows] - node // NODES)[:, None] + np.arange(node // NODES)]
                    leaves = cover_tree(points)
                    order = np.concatenate([leaf for leaf, _ in leaves])
                    columns = (ids[rows][order], points[order], np.array([len(leaf) for leaf, _ in leaves], np.int64),
                               np.array([radius for _, radius in leaves]))
                    centre = points.mean(axis=0)
                    ball = centre.tolist(), float(np.linalg.norm(points - centre, axis=1).max()), float(np.linalg.norm(centre))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(node)]), *[pa.array([c.tobytes()]) for c in columns],
                         pa.array([ball[0]], pa.list_(pa.float64())), pa.array([ball[1]]), pa.array([ball[2]])],
                        names=["node", *BLOCK_COLUMNS, "centre", "radius", "length"])
    return run


def _unpack(row) -> tuple[np.ndarray, ...]:
    ids, points, sizes, radii = (np.frombuffer(row[name], t) for name, t in zip(BLOCK_COLUMNS, (np.int64, float, np.int64, float)))
    return ids, points.reshape(len(ids), -1), sizes, radii


def _near_nodes(sample: dict[int, tuple[np.ndarray, np.ndarray]], nodes: list, k: int):
    """For each query group its floor, from the sample's scores, and the candidate nodes whose bound reaches it."""
    def run(batches):
        for pdf in batches:
            for row in pdf.to_dict("records"):
                ids, points, _, _ = _unpack(row)
                width, floor = points.shape[1], -np.inf
                known, there = sample.get(width, (np.zeros(0, np.int64), np.zeros((0, width))))
                if len(known) > k:
                    scores = points @ there.T
                    scores[ids[:, None] == known[None, :]] = -np.inf
                    floor = float(np.partition(scores, -k, axis=1)[:, -k].min())
                near = [node for node, centre, radius in nodes if node // NODES == width and ball_bound(
                    np.asarray(row["centre"]), row["radius"], row["length"], centre, radius, np.linalg.norm(centre)) >= floor]
                yield pd.DataFrame({"query_group": row["query_group"], "floor": floor, "node": near})
    return run


def _search(k: int):
    """Reads a query group, then the candidate blocks it has to meet, and gives the group's best of these."""
    def run(batches):
        best = None

        def result():
            real = ~np.isneginf(best.scores)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(best.ids, real.sum(axis=1))), pa.array(best.found[real]), pa.array(best.scores[real].astype(np.int64))],
                names=["query_id", "vec_id", "score"])
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in (*BLOCK_COLUMNS, "bound", "floor")}
                if row["bound"] is not None:
                    best.search(*_unpack(row))
                    continue
                if best is not None:
                    yield result()
                best = TopK(*_unpack(row), k, row["floor"])
        if best is not None:
            yield result()
    return run


def _tree(table: DataFrame, rows: int, sample: dict, name: str) -> DataFrame:
    """Blocks of about ``rows`` vectors, each from one node. Nodes hold at least a block on average; large ones are split."""
    once = store(table.groupBy("vec_id").agg(F.min("vector").alias("vector")), f"vectors_of_{name}")
    parts = max(1, -(-once.count() // rows))
    node = nearest_node({width: spread_points(points, min(parts, NODES)) for width, (_, points) in sample.items()})
    placed = once.withColumn("node", node("vector")).repartitionByRange(parts, "node", F.xxhash64("vec_id"))
    blocks = placed.sortWithinPartitions("node").mapInArrow(_pack(rows), BLOCK_SCHEMA)
    return store(blocks.withColumn("block", F.sha1("ids")), name)


def _sample(candidates: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and points of up to SAMPLE_ROWS candidates by vector length, each id once."""
    drawn = candidates.groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS)
    by_width: dict[int, list] = {}
    for row in drawn.collect():
        by_width.setdefault(len(row.vector), []).append(row)
    return {width: (np.array([r.vec_id for r in rows]), np.array([r.vector for r in rows], float).reshape(len(rows), width))
            for width, rows in by_width.items()}


def block_pairs(groups: DataFrame, blocks: DataFrame, sample: dict, k: int) -> DataFrame:
    """Rows (query_group, floor, block, bound): the groups and blocks that have to meet.

    Only balls are compared here: first with the candidates' nodes, at most NODES for each vector
    length, then with the blocks of the nodes that remain.
    """
    ball = ("centre", "radius", "length")
    head = blocks.groupBy("node").agg(F.min_by("centre", "block").alias("head"))
    gap = F.sqrt(F.aggregate(F.zip_with("centre", "head", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda t, x: t + x))
    reach = blocks.select("node", "centre", "radius").join(head, "node").groupBy("node").agg(
        F.first("head").alias("head"), F.max(gap + F.col("radius")).alias("reach"))
    nodes = [(r.node, np.array(r.head), r.reach) for r in reach.collect()]
    near = groups.withColumnRenamed("block", "query_group").mapInPandas(
        _near_nodes(sample, nodes, k), "query_group string, floor double, node long")
    own = groups.select(F.col("block").alias("query_group"), *[F.col(c).alias(f"q_{c}") for c in ball])
    met = near.join(own, "query_group").join(blocks.select("node", "block", *ball), "node")
    dot = F.aggregate(F.zip_with("q_centre", "centre", lambda a, b: a * b), F.lit(0.0), lambda t, x: t + x)
    bound = dot + F.col("q_length") * F.col("radius") + F.col("length") * F.col("q_radius") + F.col("q_radius") * F.col("radius")
    return met.withColumn("bound", bound + 1e-9 * (F.abs(bound) + 1)).where("bound >= floor").select(
        "query_group", "floor", "block", "bound")


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): each query's k largest inner products, ties to the smaller vec_id.

    Both tables hold vec_id and vector, an array of whole numbers as doubles without nulls. A
    candidate with the query's own id does not count, and only vectors of equal length meet.
    Repeated ids count once, with their smallest vector. Scores are exact up to 2**53. A task
    reads one query group and about RUN_BLOCKS blocks at a time, never all vectors.
    """
    ship_package(queries.sparkSession)
    sample = _sample(candidates)
    groups, blocks = _tree(queries, GROUP_ROWS, sample, "query_groups"), _tree(candidates, BLOCK_ROWS, sample, "vector_blocks")
    runs = max(1, -(-blocks.count() // RUN_BLOCKS))
    pairs = store(block_pairs(groups, blocks, sample, k).withColumn("run", F.pmod(F.xxhash64("block"), F.lit(runs))), "block_pairs")
    asked = pairs.groupBy("query_group", "run").agg(F.first("floor").alias("floor")).join(
        groups.withColumnRenamed("block", "query_group"), "query_group").withColumn("bound", F.lit(None).cast("double"))
    columns = ["query_group", "run", "bound", "floor", *BLOCK_COLUMNS]
    found = asked.select(columns).unionByName(pairs.join(blocks, "block").select(columns)) \
        .repartition("query_group", "run").sortWithinPartitions("query_group", "run", F.desc_nulls_first("bound")) \
        .mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by integer inner product, of every hundredth vector of ``embeddings``."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * 1024).cast("double")).alias("vector"))
    return top_inner_products(rows.where("vec_id % 100 = 0"), rows, k=10)
