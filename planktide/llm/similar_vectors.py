"""Pairs of almost parallel vectors within a label, found by descending two cover trees at once.

On unit vectors a cosine is a distance, so bounds on distances hold. Equal vectors are joined into one
first. Each label's vectors are dealt to nodes small enough for one task, split by nearest pivot as
often as it takes. Two nodes are compared unless their centres are farther apart than their covering
radii allow. A task builds a cover tree for each of its two nodes, whose radii halve from level to
level, and descends both together: pairs of nodes too far apart are dropped, pairs that lie wholly
within the distance are counted without looking inside, and the rest is opened. Vectors report how
many others they link with, and one link into their part of the graph, never every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planktide.llm.components import connected_components
from planktide.llm.staging import small_side, staged
from planktide.llm.words import mix

LEAST_COSINE = 0.98
#: Components of all vectors that a node may hold.
NODE_COMPONENTS = 1 << 20
PIVOTS = 32
#: Nodes of the tree with at most so many vectors are not split further.
LEAF = 16
ROWS_AT_ONCE = 512
#: Distances are taken to be this much uncertain when nodes are dropped or counted whole.
SLACK = 1e-6

Batches = Iterator[pa.RecordBatch]


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """row_no, vec_id, label and unit, the vector scaled to length 1 as packed doubles.

    unit is null for vectors that link with nothing: null, empty or zero ones, those with null or
    non-finite components and those without a label.
    """

    def scale(batches: Batches) -> Batches:
        for batch in batches:
            flat = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy())
            units = []
            for start, end, labelled in zip(np.r_[0, ends], ends, batch["label"].is_valid().to_pylist()):
                x = flat[start:end]
                most = np.abs(x).max(initial=0.0)
                if labelled and np.isfinite(most) and most > 0:
                    x = x / most
                    units.append((x / np.sqrt(x @ x) + 0.0).tobytes())
                else:
                    units.append(None)
            yield pa.RecordBatch.from_arrays([batch["row_no"], batch["vec_id"], batch["label"], pa.array(units, pa.binary())], ["row_no", "vec_id", "label", "unit"])

    rows = vectors.select(F.monotonically_increasing_id().alias("row_no"), F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    return rows.mapInArrow(scale, "row_no long, vec_id long, label string, unit binary")


def _matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all rows of ``a`` and of ``b``."""
    square = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def deal_to_nodes(points: DataFrame, node_components: int = NODE_COMPONENTS, pivots: int = PIVOTS) -> DataFrame:
    """``points`` (id, node, unit) with every node split until it fits in a task.

    A vector goes to the nearest of its node's pivots. Equally near ones share their vectors by hash,
    so that a node of almost equal vectors can be split as well.
    """

    def nearest(key: tuple, rows: pd.DataFrame, chosen: pd.DataFrame) -> pd.DataFrame:
        centre = _matrix(chosen["unit"].sort_values())
        ids = rows["id"].to_numpy().astype(np.uint64)
        noise = mix(ids[:, None] * np.uint64(pivots) + np.arange(len(centre), dtype=np.uint64)) / 2.0**64
        away = _distance(_matrix(rows["unit"]), centre) + SLACK * noise
        return rows[["id", "unit"]].assign(node=[f"{key[0]}/{i}" for i in away.argmin(axis=1)])[["id", "node", "unit"]]

    done = []
    while True:
        sizes = staged(points.groupBy("node").agg(F.count("*").alias("n"), F.max(F.length("unit") / 8).alias("width"))
                       .withColumn("parts", F.ceil(F.col("n") * F.col("width") / node_components)).filter("parts > 1"))
        done.append(points.join(small_side(sizes), "node", "left_anti"))
        if sizes.isEmpty():
            return done[0] if len(done) == 1 else staged(_stack(done))
        large = points.join(small_side(sizes), "node").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        # The vectors with the smallest hashes: each part hands in a few, so no node is sorted whole.
        few = large.groupBy("node", "parts", "part").agg(F.slice(F.array_sort(F.collect_list(F.struct(F.xxhash64("id", F.lit(1)).alias("h"), "id"))), 1, pivots).alias("few"))
        few = few.select("node", "parts", F.explode("few").alias("f")).groupBy("node", "parts").agg(F.slice(F.array_sort(F.collect_list("f")), 1, pivots).alias("few"))
        chosen = few.select("node", "parts", F.explode("few.id").alias("id")).join(points.select("id", "unit"), "id")
        chosen = staged(chosen.select("node", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "unit"))
        split = large.select("id", "node", "part", "unit").groupBy("node", "part").cogroup(chosen.groupBy("node", "part"))
        points = staged(split.applyInPandas(nearest, "id long, node string, unit binary"))


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def node_pairs(points: DataFrame, most: float) -> DataFrame:
    """Pairs of nodes a <= b of one label whose vectors may lie within ``most``, by centres and covering radii."""

    def cover(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        x = _matrix(rows["unit"])
        centre = x.mean(axis=0)
        return pd.DataFrame({"node": [key[0]], "centre": [centre.tolist()], "radius": [float(_distance(x, centre[None]).max())]})

    nodes = staged(points.groupBy("node").applyInPandas(cover, "node string, centre array<double>, radius double"))
    label = F.substring_index("node", "/", 1)
    a = nodes.select(label.alias("top"), F.col("node").alias("a"), F.col("centre").alias("centre_a"), F.col("radius").alias("radius_a"))
    b = nodes.select(label.alias("top"), F.col("node").alias("b"), F.col("centre").alias("centre_b"), F.col("radius").alias("radius_b"))
    square: Column = F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)
    near = (F.col("a") == F.col("b")) | (F.sqrt(square) <= F.col("radius_a") + F.col("radius_b") + most + SLACK)
    return a.join(b, "top").filter("a <= b").filter(near).select("a", "b")


class CoverTree:
    """Nested groups of vectors. ``order`` lists the vectors so that every node is a range of it.

    A node is (start, end, centre's vector, radius, children); each level's radius is half of the one above.
    """

    def __init__(self, x: np.ndarray):
        self.x = x
        self.order = np.arange(len(x))
        self.root = self._node(0, len(x), 2.0)

    def _node(self, start: int, end: int, reach: float) -> tuple:
        own = self.order[start:end]
        radius = float(_distance(self.x[own], self.x[own[:1]]).max()) if len(own) > 1 else 0.0
        if len(own) <= LEAF or radius <= SLACK:
            return start, end, own[0], radius, []
        while reach >= radius:
            reach /= 2
        home = self._cover(own, reach)
        by_home = np.argsort(home, kind="stable")
        self.order[start:end] = own[by_home]
        bounds = np.flatnonzero(np.r_[True, np.diff(home[by_home]) > 0, True]) + start
        return start, end, own[0], radius, [self._node(int(s), int(e), reach) for s, e in zip(bounds, bounds[1:])]

    def _cover(self, own: np.ndarray, reach: float) -> np.ndarray:
        """For each vector the first centre within ``reach``; centres are farther than that from each other."""
        home, left = np.full(len(own), -1), np.arange(len(own))
        while len(left):
            batch, rest = left[:ROWS_AT_ONCE], left[ROWS_AT_ONCE:]
            near = _distance(self.x[own[batch]], self.x[own[batch]]) <= reach
            centres = []
            for i in range(len(batch)):
                if home[batch[i]] < 0:
                    centres.append(i)
                    free = near[i] & (home[batch] < 0)
                    free[i] = True
                    home[batch[free]] = batch[i]
            if len(rest):
                near = _distance(self.x[own[rest]], self.x[own[batch[centres]]]) <= reach
                hit = near.any(axis=1)
                home[rest[hit]] = batch[np.array(centres)[near[hit].argmax(axis=1)]]
                left = rest[~hit]
            else:
                left = rest
        return home


class Links:
    """Counted links of vectors 0, 1, ... and the part of the graph each belongs to."""

    def __init__(self, copies: np.ndarray):
        self.copies, self.n, self.part = copies, np.zeros(len(copies), np.int64), np.arange(len(copies))

    def join(self, nodes: np.ndarray) -> None:
        parts = np.unique(self.part[nodes])
        if len(parts) > 1:
            self.part[np.isin(self.part, parts)] = parts[0]

    def all_pairs(self, a: np.ndarray, b: np.ndarray) -> None:
        """Every vector of ``a`` links with every one of ``b``; a set with itself if they are the same."""
        self.n[a] += self.copies[b].sum()
        if a is b:
            self.n[a] -= self.copies[a]
        else:
            self.n[b] += self.copies[a].sum()
        self.join(np.r_[a, b])

    def pairs(self, a: np.ndarray, b: np.ndarray, near: np.ndarray, same: bool) -> None:
        """``near`` tells which of ``a`` link with which of ``b``."""
        self.n[a] += near @ self.copies[b]
        if not same:
            self.n[b] += self.copies[a] @ near
        for i in np.flatnonzero(near.any(axis=1)):
            self.join(np.r_[a[i], b[near[i]]])


def link_trees(one: CoverTree, other: CoverTree, place: tuple[np.ndarray, np.ndarray], links: Links, least: float) -> None:
    """Count all links between two trees, or within one if both are the same.

    ``place`` gives the number in ``links`` of each vector of either tree.
    """
    most = float(np.sqrt(2 - 2 * least))

    def vectors(tree: CoverTree, side: int, node: tuple) -> tuple[np.ndarray, np.ndarray]:
        own = tree.order[node[0]:node[1]]
        return own, place[side][own]

    def compare(a: tuple, b: tuple, same: bool) -> None:
        (own_a, at_a), (own_b, at_b) = vectors(one, 0, a), vectors(other, 1, b)
        for s in range(0, len(own_a), ROWS_AT_ONCE):
            near = one.x[own_a[s:s + ROWS_AT_ONCE]] @ other.x[own_b].T >= least
            if same:
                near[np.arange(len(near)), np.arange(len(near)) + s] = False
            links.pairs(at_a[s:s + ROWS_AT_ONCE], at_b, near, same)

    open_pairs = [(one.root, other.root, one is other)]
    while open_pairs:
        a, b, same = open_pairs.pop()
        if same and 2 * a[3] + SLACK <= most:
            at = vectors(one, 0, a)[1]
            links.all_pairs(at, at)
            continue
        if not a[4] and not b[4]:
            compare(a, b, same)
            continue
        below_a, below_b = a[4] or [a], b[4] or [b]
        centre_a, centre_b = (one.x[[n[2] for n in below_a]], other.x[[n[2] for n in below_b]])
        radius_a, radius_b = np.array([n[3] for n in below_a]), np.array([n[3] for n in below_b])
        for s in range(0, len(below_a), ROWS_AT_ONCE):
            away, reach = _distance(centre_a[s:s + ROWS_AT_ONCE], centre_b), radius_a[s:s + ROWS_AT_ONCE, None] + radius_b
            whole = away + reach + SLACK <= most
            for i, j in zip(*np.nonzero(away <= most + reach + SLACK)):
                if not same or i + s < j:
                    if whole[i, j]:
                        links.all_pairs(vectors(one, 0, below_a[i + s])[1], vectors(other, 1, below_b[j])[1])
                    else:
                        open_pairs.append((below_a[i + s], below_b[j], False))
                elif i + s == j and below_a[j][1] - below_a[j][0] > 1:
                    open_pairs.append((below_a[j], below_b[j], True))


def links_of_nodes(points: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Links found in each pair of nodes: id, n and joined, another vector of the same part of the graph.

    ``points`` has id, node, unit and copies.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x, second = _matrix(rows["unit"]), rows["second"].to_numpy()
        place = np.flatnonzero(~second), np.flatnonzero(second)
        links = Links(rows["copies"].to_numpy())
        first = CoverTree(x[place[0]])
        if len(place[1]):
            link_trees(first, CoverTree(x[place[1]]), place, links, least)
        else:
            link_trees(first, first, (place[0], place[0]), links, least)
        ids, found = rows["id"].to_numpy(), links.n > 0
        return pd.DataFrame({"id": ids[found], "n": links.n[found], "joined": ids[links.part[found]]})

    pairs = staged(pairs)
    first = points.join(small_side(pairs), F.col("node") == F.col("a")).withColumn("second", F.lit(False))
    other = points.join(small_side(pairs.filter("a <> b")), F.col("node") == F.col("b")).withColumn("second", F.lit(True))
    return first.unionByName(other).groupBy("a", "b").applyInPandas(lambda rows: compare(rows), "id long, n long, joined long")


def link_similar(vectors: DataFrame, least: float = LEAST_COSINE, node_components: int = NODE_COMPONENTS) -> DataFrame:
    """Links between vectors of one label with a cosine of ``least`` or more: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id, embedding and label; the result has one row for each of its rows. n_links
    counts the rows a row links with, component_id is the smallest vec_id that links lead to, its own
    included, and kept says whether that is its own. Rows count on their own, also where they share a
    vec_id. Vectors without a label, null, empty or zero ones and those with null or non-finite
    components link with nothing, and neither do vectors of different lengths.
    """
    rows = staged(unit_vectors(vectors))
    usable = rows.filter("unit is not null").withColumn("node", F.md5(F.concat_ws(":", F.length("unit"), "label")))
    usable = usable.withColumn("same", F.md5(F.concat("node", F.base64("unit"))))
    points = staged(usable.groupBy("node", "unit", "same").agg(F.min("row_no").alias("id"), F.count("*").alias("copies")))
    nodes = deal_to_nodes(points.select("id", "node", "unit"), node_components)
    nodes = staged(nodes.join(small_side(points.filter("copies > 1").select("id", "copies")), "id", "left").fillna(1, ["copies"]))
    found = staged(links_of_nodes(nodes, node_pairs(nodes, float(np.sqrt(2 - 2 * least))), least))

    copies = staged(points.filter("copies > 1").select("same", F.col("id").alias("first"), (F.col("copies") - 1).alias("others")))
    members = usable.select("row_no", "same").join(small_side(copies), "same").select("row_no", "first", "others")
    members = staged(rows.select("row_no", "vec_id").join(members, "row_no", "left").select(
        "vec_id", F.coalesce("first", "row_no").alias("id"), F.coalesce("others", F.lit(0)).alias("others")))
    part = connected_components(found.select(F.col("id").alias("a"), F.col("joined").alias("b")))
    linked = found.groupBy("id").agg(F.sum("n").alias("n")).join(part.withColumnRenamed("node", "id"), "id")
    placed = staged(members.join(small_side(staged(linked)), "id", "left").select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("others")).alias("n_links"), F.coalesce("root", "id").alias("part")))
    least_id = staged(placed.filter("n_links > 0").groupBy("part").agg(F.min("vec_id").alias("least_id")))
    out = placed.join(small_side(least_id), "part", "left").withColumn("component_id", F.coalesce("least_id", "vec_id"))
    return out.select("vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def link_similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links between almost parallel embeddings of the same label."""
    return link_similar(spark.read.parquet(f"{root}/embeddings.parquet"))
