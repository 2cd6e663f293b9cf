"""Near-duplicate documents: SetSketch registers, banding, likelihood estimate, exact check.

1. Every document becomes the set of its distinct word shingles. Equal sets collapse to one
   representative, the smallest doc_id, before anything is compared.
2. A sketch keeps, for each of ``REGISTERS`` hash functions, the minimum over the set on an
   exponentially spaced scale. Sketches of two sets merge by a register-wise maximum.
3. Runs of registers (bands) are bucket keys. Texts that share a bucket are compared by the
   joint likelihood of larger, smaller and equal registers, given both set sizes.
4. Promising pairs are confirmed on the full shingle sets, and confirmed links are joined to
   components with alternating star contractions.

Steps 3 and 4 run twice. The first time a bucket yields few of its pairs: texts that are surely
alike form groups, each text is paired with its closest member of a group it joins, and between
two groups only the ``TRIES`` closest doubtful pairs are confirmed. That links most copies. The
second time every promising pair that is still in different components is looked at, so the
first selection saves work and loses no link. As a large group of copies may have many texts just
below the required similarity around it, the second time texts with a promising partner get finer
sketches of ``FINE`` registers, and only pairs that these leave open are confirmed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.storage import read_table, store
from panelspark.llm.text_blocks import mix, shingle_hashes, text_blocks, text_buffers, word_hashes
from panelspark.session import ship_package

#: Registers per band and bands: two sets of similarity 0.8 share no band once in 9,000 pairs.
ROWS, BANDS = 6, 30
REGISTERS = ROWS * BANDS
#: Ratio of neighbouring steps of the register scale, and of the coarser scale used for estimates.
SCALE, COARSE = 1.001, 104
#: Members of one bucket that are compared together; larger buckets are split, see ``_members``.
BUCKET = 2048
PIVOTS = 64
TRIES = 6
#: Words of 64 bits in the filter that thins out texts before they are exchanged; it is broadcast.
FILTER_WORDS = 1 << 17
#: An estimate from 180 registers is off by 0.03 (one standard deviation) at similarity 0.8.
DOUBT, SURE = 0.09, 0.08
#: Margin of the second pass, which no later step makes up for; finer sketches sort out the extra pairs.
WIDE_DOUBT = 0.135
#: Registers of the finer sketches, and four standard deviations of their estimates.
FINE, FINE_DOUBT = 2048, 0.036
#: Estimates further apart than this, two standard deviations, leave no doubt which of two pairs is closer.
CLOSE = 0.06

_FACTORS = (mix(np.arange(1, FINE + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def set_sketch(shingles: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """Registers of a non-empty set of 64-bit hashes, as unsigned 16-bit steps."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(registers, np.iinfo(np.uint32).max, dtype=np.uint32)
    step = 2048 * REGISTERS // registers
    for at in range(0, len(short), step):
        np.minimum(lowest, (_FACTORS[:registers, None] * short[None, at:at + step]).min(axis=1), out=lowest)
    exponential = -np.log1p(-(lowest + 0.5) / 2.0 ** 32)
    return np.clip(1 - np.log(exponential / 32) / np.log(SCALE), 0, 65535).astype(np.uint16)


def shingle_sets(offsets: np.ndarray, data: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, one array per text."""
    for first, last in text_blocks(offsets):
        words, counts = word_hashes(offsets[first:last + 1], data)
        hashes, each = shingle_hashes(words, counts, size)
        for part in np.split(hashes, np.cumsum(each)[:-1]):
            yield np.unique(part)


def _sketches(size: int):
    def run(batches):
        for batch in batches:
            offsets, data = text_buffers(batch.column("text"))
            n = batch.num_rows
            count, first, second = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            sketches, bands = [], np.zeros((n, BANDS), np.uint64)
            for i, s in enumerate(shingle_sets(offsets, data, size)):
                count[i] = len(s)
                if len(s):
                    first[i], second[i] = s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)
                    registers = set_sketch(s)
                    bands[i] = _band_keys(registers)
                    sketches.append((registers // COARSE).astype(np.uint8).tobytes())
                else:
                    sketches.append(b"")
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(count), pa.array(first.view(np.int64)),
                pa.array(second.view(np.int64)), pa.array(sketches, pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32),
                                         pa.array(bands.reshape(-1).view(np.int64))),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands"])
    return run


def _band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band of registers; the band's number is part of the key."""
    key = np.arange(BANDS, dtype=np.uint64)
    for column in registers.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(65537) + column)
    return key


def estimate_similarity(one: np.ndarray, n_one: int, others: np.ndarray, n_others: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of one sketch with others, from register orderings.

    For sets that make up shares u and v of n_one + n_other, one register is larger with
    probability p(u - v*J) and smaller with p(v - u*J), where p(x) = -log_b(1 - x*(b-1)/b).
    """
    b, registers = SCALE ** COARSE, others.shape[1]
    more, less = (one > others).sum(axis=1), (one < others).sum(axis=1)
    out = np.zeros(len(others))
    likely = np.flatnonzero(more + less <= 0.55 * registers)
    if len(likely) == 0:
        return out
    more, less = more[likely, None], less[likely, None]
    u = (n_one / (n_one + n_others[likely]))[:, None]
    grid = np.linspace(0.4, 1.0, 61)[None, :]
    p = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (b - 1) / b) / np.log(b)
    up, down = p(u - (1 - u) * grid), p((1 - u) - u * grid)
    fit = more * np.log(up) + less * np.log(down) + (registers - more - less) * np.log(np.maximum(1 - up - down, 1e-9))
    out[likely] = grid[0, fit.argmax(axis=1)]
    return out


def _pairs_of_bucket(ids, sizes, sketches, similarity: float) -> list[tuple[int, int]]:
    """First candidate links of one bucket; see the module's docstring for which pairs wait for the second pass."""
    low, high = similarity - DOUBT, similarity + SURE
    group = np.arange(len(ids))
    pairs, doubtful = [], []
    for i in range(1, len(ids)):
        near = estimate_similarity(sketches[i], sizes[i], sketches[:i], sizes[:i])
        close = np.flatnonzero(near >= low)
        if len(close) == 0:
            continue
        sure = close[near[close] >= high]
        sure = sure[np.argsort(-near[sure], kind="stable")]
        for g, j in zip(*np.unique(group[sure], return_index=True)):
            pairs.append((ids[sure[j]], ids[i]))
            group[group == g] = i
        close = close[near[close] < high]
        doubtful.append(np.column_stack([close, np.full(len(close), i), near[close] * 1000]).astype(np.int32))
    if doubtful:
        a, b, near = np.concatenate(doubtful).T
        apart = group[a] != group[b]
        a, b, near = a[apart], b[apart], near[apart]
        one, other = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        order = np.lexsort((-near, other, one))
        one, other = one[order], other[order]
        first = np.searchsorted(one * len(ids) + other, one * len(ids) + other)
        best = order[(np.arange(len(order)) - first < TRIES) & (near[order] >= near[order[first]] - 1000 * CLOSE)]
        pairs += zip(ids[a[best]].tolist(), ids[b[best]].tolist())
    return pairs


def _has_open_partner(sizes, sketches, components, similarity: float) -> np.ndarray:
    """Which texts of one bucket look similar to a text of another component."""
    found = np.zeros(len(sizes), dtype=bool)
    for i in range(1, len(sizes)):
        apart = np.flatnonzero(components[:i] != components[i])
        close = apart[estimate_similarity(sketches[i], sizes[i], sketches[apart], sizes[apart]) >= similarity - WIDE_DOUBT]
        found[close] = True
        found[i] |= len(close) > 0
    return found


def _open_pairs(bucket, ids, sizes, sketches, components, bands, similarity: float) -> list[tuple[int, int]]:
    """Pairs of one bucket in different components that finer sketches leave open; the first bucket that two texts share gives them."""
    pairs = []
    for i in range(1, len(ids)):
        apart = np.flatnonzero(components[:i] != components[i])
        apart = apart[bands[i][(bands[apart] == bands[i]).argmax(axis=1)] == bucket]
        near = estimate_similarity(sketches[i], sizes[i], sketches[apart], sizes[apart])
        pairs += [(j, ids[i]) for j in ids[apart[near >= similarity - FINE_DOUBT]]]
    return pairs


def _column(table: pa.Table, name: str) -> np.ndarray:
    """A column as an array; sketches and bands have one row per text."""
    if name in ("sketch", "bands"):
        flat = (np.frombuffer(b"".join(table.column(name).to_pylist()), np.uint8) if name == "sketch"
                else table.column(name).combine_chunks().flatten().to_numpy())
        return flat.reshape(table.num_rows, -1)
    return table.column(name).to_numpy()


def _buckets(table: pa.Table) -> Iterator[slice]:
    """Row ranges of the bucket parts that hold several texts."""
    keys, parts = _column(table, "bucket"), _column(table, "part")
    cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])) + 1
    return (slice(a, z) for a, z in zip(np.append(0, cuts), np.append(cuts, len(keys))) if z - a > 1)


def _as_pairs(pairs: list[tuple[int, int]]) -> pa.Table:
    found = np.unique(np.array(pairs, dtype=np.int64).reshape(-1, 2), axis=0)
    return pa.table({"a": found.min(axis=1), "b": found.max(axis=1)})


def _first_candidates(table: pa.Table, similarity: float) -> pa.Table:
    columns = [_column(table, c) for c in ("doc_id", "n_shingles", "sketch")]
    return _as_pairs([pair for rows in _buckets(table) for pair in _pairs_of_bucket(*(c[rows] for c in columns), similarity)])


def _open_texts(table: pa.Table, similarity: float) -> pa.Table:
    columns = [_column(table, c) for c in ("n_shingles", "sketch", "component")]
    found = np.zeros(table.num_rows, dtype=bool)
    for rows in _buckets(table):
        found[rows] = _has_open_partner(*(c[rows] for c in columns), similarity)
    return table.select(["bucket", "part", "doc_id", "n_shingles", "component"]).filter(pa.array(found))


def _open_candidates(table: pa.Table, similarity: float) -> pa.Table:
    keys = _column(table, "bucket")
    columns = [_column(table, c) for c in ("doc_id", "n_shingles", "sketch", "component", "bands")]
    return _as_pairs([pair for rows in _buckets(table)
                      for pair in _open_pairs(keys[rows.start], *(c[rows] for c in columns), similarity)])


def _compare(members: DataFrame, of, similarity: float, schema: str = "a long, b long") -> DataFrame:
    """``of`` applied to whole bucket parts; the rows of one part may span Arrow batches."""
    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            keys, parts = _column(table, "bucket"), _column(table, "part")
            done = np.flatnonzero((keys != keys[-1]) | (parts != parts[-1])) if len(keys) else []
            cut = int(done[-1]) + 1 if len(done) else 0
            if cut:
                yield from of(table.slice(0, cut), similarity).to_batches()
            held = table.slice(cut)
        if held is not None and held.num_rows:
            yield from of(held, similarity).to_batches()

    return members.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "doc_id").mapInArrow(run, schema)


def _members(sets: DataFrame) -> DataFrame:
    """Rows (bucket, part, doc_id, n_shingles, sketch) of buckets that hold several sets.

    A bucket of more than BUCKET sets is split into parts by a hash that differs from band to
    band. About PIVOTS of its members are copied into every part, so that its parts stay
    connected while the work grows in proportion to the members.
    """
    keys = sets.select("doc_id", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    rows = keys.join(shared, "bucket").join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
    parts = F.ceil(F.col("members") / BUCKET).cast("int")
    draw = F.pmod(F.xxhash64("bucket", "doc_id"), F.lit(1 << 40))
    pivot = (parts > 1) & (draw < F.lit(float((1 << 40) * PIVOTS)) / F.col("members"))
    placed = F.when(pivot, F.sequence(F.lit(0), parts - 1)).otherwise(F.array((draw % parts).cast("int")))
    return rows.select("bucket", F.explode(placed).alias("part"), "doc_id", "n_shingles", "sketch")


def _open_members(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows as of ``_members``, with their component, of buckets whose sets lie in several components.

    A bucket is cut into blocks of about BUCKET sets, and no block mixes its largest component with
    others. Each part holds two blocks, so its size is bounded. Blocks of the largest component
    meet all others but not each other; all other blocks meet every block.
    """
    known = sets.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", "sketch", "bands", F.coalesce("component_id", "doc_id").alias("component"))
    keys = known.select("doc_id", "component", F.explode("bands").alias("bucket"))
    open_buckets = (keys.groupBy("bucket", "component").agg(F.count("*").alias("n"))
                    .groupBy("bucket").agg(F.sum("n").alias("members"), F.count("*").alias("components"),
                                           F.max(F.struct("n", "component")).alias("largest"))
                    .where("components > 1"))
    rows = keys.join(open_buckets, "bucket").join(known.select("doc_id", "n_shingles", "sketch"), "doc_id")
    blocks = F.ceil(F.col("largest.n") / BUCKET)
    others = F.ceil((F.col("members") - F.col("largest.n")) / BUCKET)
    inside = F.col("component") == F.col("largest.component")
    draw = F.xxhash64("doc_id")
    block = F.when(inside, others + F.pmod(draw, blocks)).otherwise(F.pmod(draw, others))
    met = F.sequence(F.lit(0).cast("long"), F.when(inside, others).otherwise(others + blocks) - 1)
    parts = F.transform(F.array_remove(met, block), lambda k: F.least(k, block) * (others + blocks) + F.greatest(k, block))
    return rows.select("bucket", F.explode(parts).alias("part"), "doc_id", "n_shingles", "sketch", "component")


def likely_members(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose doc_id is in ``ids``, and a few others: a filter of fixed size that no exchange precedes."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_WORDS * 64))
    word, bit = F.shiftright(place, 6), F.expr("shiftleft(1L, cast(_place & 63 as int))")
    bits = ids.withColumn("_place", place).select(F.shiftright("_place", 6).alias("_word"), bit.alias("_bit"))
    bits = bits.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    near = docs.withColumn("_place", place).withColumn("_word", word).join(F.broadcast(bits), "_word")
    return near.where(F.col("_bits").bitwiseAND(bit) != 0).select(docs.columns)


def _full_sets(size: int):
    def run(batches):
        for batch in batches:
            offsets, data = text_buffers(batch.column("text"))
            sets = [s.view(np.int64) for s in shingle_sets(offsets, data, size)]
            ends = np.cumsum([0] + [len(s) for s in sets])
            flat = np.concatenate(sets) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.LargeListArray.from_arrays(ends, flat).cast(pa.list_(pa.int64()))],
                names=["doc_id", "shingles"])
    return run


def _sets_of(texts: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Rows (doc_id, shingles): the full sets of the texts in ``ids``."""
    return store(likely_members(texts, ids).join(ids, "doc_id")
                 .mapInArrow(_full_sets(size), "doc_id long, shingles array<long>"), "full_sets")


def _fine_sketches(batches):
    for batch in batches:
        sketches = [(set_sketch(s.values.to_numpy().view(np.uint64), FINE) // COARSE).astype(np.uint8).tobytes()
                    for s in batch.column("shingles")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sketches, pa.binary())], names=["doc_id", "sketch"])


def _confirmed(full: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    shared = F.size(F.array_intersect("one", "other"))
    return store(pairs.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one")), "a")
                 .join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other")), "b")
                 .select("a", "b", shared.alias("shared"), (F.size("one") + F.size("other") - shared).alias("total"))
                 .where(F.col("shared") * 100 >= F.col("total") * round(100 * similarity)).select("a", "b"), "confirmed")


def _first_links(texts: DataFrame, sets: DataFrame, size: int, similarity: float) -> DataFrame:
    """Confirmed links (a, b) among the first candidates."""
    pairs = store(_compare(_members(sets), _first_candidates, similarity).distinct(), "pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    return _confirmed(_sets_of(texts, ids, size), pairs, similarity)


def _open_links(texts: DataFrame, sets: DataFrame, roots: DataFrame, size: int, similarity: float) -> DataFrame:
    """All confirmed links (a, b) between texts of different components."""
    rows = store(_compare(_open_members(sets, roots), _open_texts, similarity,
                          "bucket long, part long, doc_id long, n_shingles long, component long"), "open_texts")
    full = _sets_of(texts, rows.select("doc_id").distinct(), size)
    fine = full.mapInArrow(_fine_sketches, "doc_id long, sketch binary").join(sets.select("doc_id", "bands"), "doc_id")
    return _confirmed(full, _compare(rows.join(fine, "doc_id"), _open_candidates, similarity).distinct(), similarity)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id for every id of an edge table (a, b): rows (doc_id, component_id).

    Alternates star contractions until the edges no longer change; each step shrinks distances
    by about half, and only minima per id are exchanged, never neighbour lists.
    """
    edges = store(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("root"))
        large = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        large = large.where("hi > lo").distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = large.join(least, "hi")
        small = small.select(F.col("lo").alias("hi"), F.col("root").alias("lo")).where("hi > lo").union(
            least.select("hi", F.col("root").alias("lo")))
        edges = store(small.distinct(), "links")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
        if state == before:
            return edges.select(F.col("hi").alias("doc_id"), F.col("lo").alias("component_id")).union(
                edges.select(F.col("lo").alias("doc_id"), F.col("lo").alias("component_id")).distinct())
        before = state


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest linked doc_id), kept.

    Two documents are linked if their shingle sets have at least ``similarity`` in common
    (intersection over union). Words are runs of non-white-space with A-Z lower-cased; a text
    shorter than ``shingle_words`` counts as one shingle. Null, empty and blank texts have
    n_shingles 0 and link with nothing. Repeated rows and equal texts share a component; rows
    repeating one doc_id are all returned. Only the columns doc_id and text are read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    sketched = store(texts.mapInArrow(
        _sketches(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"),
        "sketches")
    key = ["n_shingles", "set_a", "set_b"]
    owners = sketched.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("owner"))
    owners = store(owners, "shingle_sets")
    sets = sketched.where("n_shingles > 0").join(
        owners.select(F.col("owner").alias("doc_id"), *key), ["doc_id", *key], "left_semi").dropDuplicates(["doc_id"])
    roots = connected_components(_first_links(texts, sets, shingle_words, similarity))
    more = _open_links(texts, sets, roots, shingle_words, similarity)
    if not more.isEmpty():
        roots = connected_components(roots.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")).union(more))
    roots = roots.withColumnRenamed("doc_id", "owner")
    classes = owners.join(roots, "owner", "left").select(
        *key, F.coalesce("component_id", "owner").alias("component_id"))
    out = sketched.select("doc_id", *key).join(classes, key, "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id, with all of its columns.

    Texts without words stay. Of rows that repeat a doc_id one stays.
    """
    kept = near_duplicates(docs, shingle_words, similarity).where("kept").select("doc_id").distinct()
    known = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents on shingles of four words, similarity 0.8 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)
