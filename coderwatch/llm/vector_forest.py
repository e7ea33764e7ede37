"""Near-duplicate embeddings, found by a forest of random projections.

Each tree splits the vectors again and again by their places along random directions.
Vectors close to a split go to both sides, so that a tree rarely parts two linked vectors,
and several trees hardly ever part the same two. Vectors are compared within leaves, links
are exact cosines, and they are united into components. Groups too dense to be split stay
in one leaf, which is compared in pairs of blocks, each a task of its own. Trees grow
level by level as tables: no vector, node or leaf is held by the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coderwatch.llm.components import connected_components
from coderwatch.llm.staging import list_array, staged

#: Random directions of a tree, and how many of them a node chooses its split from.
DIRECTIONS, CHOICES = 32, 4
#: A node is split at one of these shares of its vectors, if that leaves at most ``WORTH`` of the comparisons.
SHARES, WORTH = [i / 20 for i in range(1, 20)], 0.8


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows, -1)


def _places(vectors: DataFrame, trees: int, reach: float) -> DataFrame:
    """Every vector of (id, root, unit) once per tree: (id, leaf, at), with its places along the tree's directions.

    Places are in units of ``reach``. Those of two vectors that far apart differ by a
    normally distributed number with a standard deviation of one.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("unit").offsets.to_numpy())
            for size in np.unique(sizes):  # vectors of one dimension at a time
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                x, roots = _matrix(own.column("unit"), own.num_rows), own.column("root").to_pylist()
                for tree in range(trees):
                    at = x @ np.random.default_rng([tree, int(size)]).standard_normal((size, DIRECTIONS)) / reach
                    yield pa.record_batch({
                        "id": own.column("id"), "leaf": pa.array([f"{tree}/{r}:" for r in roots], pa.string()),
                        "at": list_array(at.ravel(), np.full(len(x), DIRECTIONS), pa.float32())})

    return vectors.select("id", "root", "unit").mapInArrow(project, "id long, leaf string, at array<float>")


def _best_split(quantiles: Column, direction: int, overlap: float) -> Column:
    """The cut among a node's quantiles that leaves the fewest comparisons, as struct(work, direction, cut)."""
    share = lambda near: (F.size(F.filter(quantiles, near)) + 0.5) / (len(SHARES) + 1)
    work = lambda cut: F.pow(share(lambda v: v <= cut + overlap), 2) + F.pow(share(lambda v: v >= cut - overlap), 2)
    return F.array_min(F.transform(quantiles, lambda cut: F.struct(work(cut).alias("work"), F.lit(direction).alias("direction"), cut.alias("cut"))))


def forest_leaves(vectors: DataFrame, leaf: int, reach: float, trees: int, overlap: float = 1.0) -> DataFrame:
    """(id, leaf) for every leaf that a vector of (id, root, unit) reaches; vectors of different roots share none.

    Nodes of more than ``leaf`` vectors are split while that saves comparisons. Vectors
    within ``overlap`` of a cut go to both sides. Roots that stay whole are listed for one tree only.
    """
    rows, finished, level = staged(_places(vectors, trees, reach), "places"), [], 0
    while True:
        turn = [(level * CHOICES + i) % DIRECTIONS for i in range(CHOICES)]
        quantiles = [F.percentile_approx(F.col("at")[d], SHARES, 1000).alias(f"q{d}") for d in turn]
        nodes = rows.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), *quantiles).where(F.col("n") > leaf)
        cuts = nodes.select("leaf", F.least(*[_best_split(F.col(f"q{d}"), d, overlap) for d in turn]).alias("split")).where(F.col("split.work") < WORTH)
        place = F.get("at", F.col("split.direction"))
        sides = F.array(F.when(place <= F.col("split.cut") + overlap, "0"), F.when(place >= F.col("split.cut") - overlap, "1"))
        sides = F.when(F.col("split").isNull(), F.array(F.lit(""))).otherwise(F.array_compact(sides))
        rows = rows.join(cuts, "leaf", "left").select("id", "leaf", "at", F.col("split").isNotNull().alias("open"), F.explode(sides).alias("side"))
        rows = staged(rows.select("id", F.concat("leaf", "side").alias("leaf"), "at", "open"), "places")
        done = rows.where("not open").select("id", "leaf")
        finished.append(done if level else done.where(F.col("leaf").startswith("0/")))
        rows, level = rows.where("open").select("id", "leaf", "at"), level + 1
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, finished)


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The group of every row, its smallest row, after the groups of ``a`` and ``b`` are joined."""
    a, b, group = root[a], root[b], np.arange(len(root))
    while (group[a] != group[b]).any():
        low = np.minimum(group[a], group[b])
        lower = group.copy()
        for side in (a, b):
            np.minimum.at(lower, side, low)
            np.minimum.at(lower, group[side], low)
        group = lower[lower]
    while (group[group] != group).any():
        group = group[group]
    return group[root]


def _compare_blocks(table: pa.Table, least: float) -> pa.Table:
    """Link counts and one link towards a common vector for every linked vector of two blocks of a leaf, or of one.

    A pair that meets in several leaves is counted in the first one only.
    """
    table = table.combine_chunks()
    name, ids, block = table["leaf"][0].as_py(), table["id"].to_numpy(), table["block"].to_numpy()
    x, weight = _matrix(table["unit"].combine_chunks(), len(ids)), table["n"].to_numpy()
    lists = table["leaves"].combine_chunks()
    coded = lists.flatten().dictionary_encode()
    before = np.array([v < name for v in coded.dictionary.to_pylist()])
    code, row = coded.indices.to_numpy(), np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    earlier = np.zeros((len(ids), len(before)), np.float32)  # the leaves before this one that a vector is in
    earlier[row[before[code]], code[before[code]]] = 1
    earlier = earlier[:, before]
    one, two = table["one"][0].as_py(), table["two"][0].as_py()
    left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
    links, root, linked = np.zeros(len(ids), np.int64), np.arange(len(ids)), np.zeros(len(ids), bool)
    x_right = x[right].T
    for start in range(0, len(left), 512):
        own = left[start : start + 512]
        near = x[own] @ x_right >= least
        if one == two:
            near[np.arange(len(own)), start + np.arange(len(own))] = False
        rows, columns = near.any(1), near.any(0)
        near, own, others = near[np.ix_(rows, columns)], own[rows], right[columns]  # most vectors have no link
        linked[own] = linked[others] = True
        counted = near & (earlier[own] @ earlier[others].T == 0)
        links[own] += (counted * weight[others]).sum(1)
        if one != two:
            links[others] += (counted * weight[own][:, None]).sum(0)
        while len(own):  # one link of each row at a time: the groups are the same as with all of them
            open_ = near & (root[own][:, None] != root[others])
            rows = open_.any(1)
            if not rows.any():
                break
            root = _unite(root, own[rows], others[open_.argmax(1)[rows]])
    return pa.table({"id": ids[linked], "other": ids[root[linked]], "links": links[linked]})


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, leaf: int = 1500, block: int = 8192, trees: int = 3,
                           key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per vector ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link if their labels are equal and not null and their cosine, in double
    precision, is at least ``least``. ``n_links`` counts the others linked directly,
    ``component_id`` is the smallest key reachable by links, ``kept`` marks that vector.
    Vectors that are null, zero or hold null or non-finite numbers link with nothing, nor
    do vectors of different lengths. Equal vectors are compared once, so a large group of
    copies costs no more than one vector. Up to ``leaf`` vectors of a label are compared
    directly. Of more, a link is missed if each of the ``trees`` parts its two vectors.
    Leaves of more than ``block`` vectors are compared in pairs of blocks of about that size.
    """
    x = F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), x.alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v))
    rows = rows.withColumn("norm", F.when(F.col("label").isNotNull() & finite, norm))
    root = F.when(F.col("norm") > 0, F.concat_ws("/", F.col("label").cast("string"), F.size("x").cast("string")))
    rows = rows.withColumn("root", root).withColumn("same", F.struct(F.xxhash64("root", "x"), F.hash("x", "root")))
    usable = rows.where("root is not null")
    unit = F.transform("x", lambda v: v / F.col("norm"))
    distinct = staged(usable.groupBy("same").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"), F.first("root").alias("root"),
                                                 F.first(unit).alias("unit")), "vectors")
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-6  # unit vectors of that cosine lie so far apart; the rest is for rounding
    members = staged(forest_leaves(distinct, leaf, reach, trees), "leaves")
    reached = members.groupBy("id").agg(F.collect_list("leaf").alias("leaves"))
    large = members.groupBy("leaf").count().where(F.col("count") > block).select("leaf", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    members = members.join(large, "leaf", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = distinct.join(reached, "id").join(members, "id").select("id", "n", "unit", "leaves", "leaf", "block", F.least("block", "with").alias("one"),
                                                                      F.greatest("block", "with").alias("two"))
    found = members.groupBy("leaf", "one", "two").applyInArrow(lambda t: _compare_blocks(t, least), "id long, other long, links long")
    found = staged(found, "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = (distinct.select("same", F.col("id").alias("first"), "n").join(links.withColumnRenamed("id", "first"), "first", "left")
               .join(groups.withColumnRenamed("id", "first"), "first", "left"))
    out = rows.select("id", F.when(F.col("root").isNotNull(), F.col("same")).alias("same")).join(classes, "same", "left")
    component = F.coalesce("component", "first", "id")
    return out.select(F.col("id").alias(key), F.coalesce(F.col("n") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                      component.alias("component_id"), (F.col("id") == component).alias("kept"))
