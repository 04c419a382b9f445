"""All pairs of similar vectors with the same label, by traversing two cover trees at once.

Equal vectors are compared once. The vectors of a label are dealt into cells
around a few centres, and cells into blocks of bounded size; two blocks meet only
if their cells' covering radii let them hold a similar pair. In each meeting both
blocks become cover trees, whose levels halve in radius, and pairs of nodes that
are too far apart for their covering radii are dropped with all that is below
them. What remains is compared in double precision, so the result is exact.

A task returns link counts and at most one link per vector to connect it, never
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import materialize

SIMILARITY = 0.93
BLOCK = 2048  # about as many vectors in a block
MOST_CENTRES = 512  # centres are broadcast; cells with more vectors than a block are cut further
LEAF = 16
DRAWN = 64  # rows tried as centres of children at once
SIBLINGS = 512  # nodes of one side that are compared with the other side at once
_SLACK = 1e-7  # for rounding in the distances that only prune
_SURE = 1e-5  # for rounding where distances decide without a comparison


@dataclass(frozen=True)
class Node:
    centre: np.ndarray
    radius: float  # of the ball around the centre that covers all rows
    rows: np.ndarray
    children: list[Node]


def build(vectors: np.ndarray, rows: np.ndarray, radius: float = 2.0) -> Node:
    """A cover tree over unit vectors: each child covers rows within half its parent's radius."""
    centre = vectors[rows[0]]
    if len(rows) == 1:
        return Node(centre, 0.0, rows, [])
    reach = float(np.sqrt(np.maximum(0, 2 - 2 * (vectors[rows] @ centre)).max()))
    children: list[Node] = []
    if len(rows) > LEAF and reach > 0:
        while radius / 2 >= reach:
            radius /= 2
        left = rows
        while len(left):
            near = vectors[left[:DRAWN]] @ vectors[left].T >= 1 - (radius / 2) ** 2 / 2
            free = np.ones(len(left), dtype=bool)
            for k, covered in enumerate(near):
                if free[k]:
                    covered[k] = True
                    children.append(build(vectors, left[covered & free], radius / 2))
                    free &= ~covered
            left = left[free]
    return Node(centre, reach, rows, children)


def similar_pairs(a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Rows (i, j) of unit vectors with cosine >= ``least``, in parts; every pair comes once.

    If two nodes are so close that all their rows must be similar, the third value is
    true: each i is then similar to each j, and these pairs aren't listed.
    """
    distance = np.sqrt(max(0.0, 2 - 2 * least)) + _SLACK
    tree = build(a, np.arange(len(a)))
    stack = [([tree], [tree if b is a else build(b, np.arange(len(b)))])]
    while stack:
        left, right = stack.pop()
        if len(left) > SIBLINGS:
            stack.append((left[SIBLINGS:], right))
            left = left[:SIBLINGS]
        cosine = np.stack([n.centre for n in left]) @ np.stack([n.centre for n in right]).T
        between = np.sqrt(np.maximum(0, 2 - 2 * cosine))
        radii = np.array([[n.radius] for n in left]) + np.array([n.radius for n in right])
        # The cosine of two nodes with one row each is that of their rows.
        single = np.array([[len(n.rows) == 1] for n in left]) & np.array([len(n.rows) == 1 for n in right])
        i, j = np.nonzero(single & (cosine >= least))
        if len(i):
            yield np.array([n.rows[0] for n in left])[i], np.array([n.rows[0] for n in right])[j], False
        near = ~single & (between <= distance + radii)
        inside = near & (between + radii <= distance - _SURE)
        for k in np.flatnonzero(near.any(axis=1)):
            x = left[k]
            if inside[k].any():
                yield x.rows, np.concatenate([right[j].rows for j in np.flatnonzero(inside[k])]), True
            unsure = [right[j] for j in np.flatnonzero(near[k] & ~inside[k])]
            if deeper := [y for y in unsure if x.children or y.children]:
                stack.append((x.children or [x], [z for y in deeper for z in y.children or [y]]))
            if leaves := [y.rows for y in unsure if not (x.children or y.children)]:
                rows = np.concatenate(leaves)
                found = np.argwhere(a[x.rows] @ b[rows].T >= least)
                if len(found):
                    yield x.rows[found[:, 0]], rows[found[:, 1]], False


def _smallest_reachable(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the smallest that links (i, j) connect it to."""
    reach = np.arange(size)
    while True:
        least = reach.copy()
        np.minimum.at(least, i, reach[j])
        np.minimum.at(least, j, reach[i])
        least = least[least]
        if (least == reach).all():
            return reach
        reach = least


def _compare(least: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links between the two blocks of a meeting, or within its only block."""
        group = group.sort_values("rep", ignore_index=True)
        vectors = np.stack(group["vector"].to_numpy())
        side, copies = group["side"].to_numpy(), group["copies"].to_numpy()
        own = (group["first"] == group["second"]).iloc[0]
        a, b = (np.flatnonzero(side == 0), np.flatnonzero(side == (0 if own else 1)))
        links = np.zeros(len(group), dtype=np.int64)
        ends = [(np.empty(0, dtype=np.int64),) * 2]
        left = vectors[a]
        right = left if own else vectors[b]
        for i, j, whole in similar_pairs(left, right, least) if len(a) and len(b) else ():
            i, j = a[i], b[j]
            if whole:
                links[i] += copies[j].sum() - np.where(np.isin(i, j), copies[i], 0)
                if not own:
                    links[j] += copies[i].sum()
                ends += [(i, np.full(len(i), j[0])), (np.full(len(j), i[0]), j)]
                continue
            other = i != j
            i, j = i[other], j[other]
            np.add.at(links, i, copies[j])
            if not own:
                np.add.at(links, j, copies[i])
            ends.append((i, j))
        reach = _smallest_reachable(len(group), *(np.concatenate(x) for x in zip(*ends)))
        found = links > 0
        return pd.DataFrame({"rep": group["rep"][found], "links": links[found], "linked": group["rep"].to_numpy()[reach[found]]})

    return compare


def _unit(vector) -> np.ndarray:
    v = np.asarray(vector, dtype=np.float64)
    v = v / np.abs(v).max()
    return v / np.sqrt(v @ v)


def _place(distinct: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the unit vector, the nearest centre and the distance to it."""
    shared = distinct.sparkSession.sparkContext.broadcast(centres)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part["vector"] = [_unit(v) for v in part["vector"]]
            cell, away = np.zeros(len(part), dtype=np.int64), np.zeros(len(part))
            known = shared.value
            for n in {len(v) for v in part["vector"]}:
                at = np.flatnonzero(part["vector"].map(len) == n)
                same = [k for k, c in enumerate(known) if len(c) == n]
                if not same:
                    away[at] = 2.0
                    continue
                cosine = np.stack(part["vector"].iloc[at].to_list()) @ np.stack([known[k] for k in same]).T
                cell[at] = np.array(same)[cosine.argmax(axis=1)]
                away[at] = np.sqrt(np.maximum(0, 2 - 2 * cosine.max(axis=1)))
            yield part.assign(cell=cell, away=away)

    return distinct.mapInPandas(run, "label string, size int, rep long, copies long, vector array<double>, cell long, away double")


def link_similar(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = SIMILARITY) -> DataFrame:
    """(``key``, n_links, component_id, kept) for every row of ``df``.

    Rows link if their labels are equal and not NULL and their cosine is at least
    ``least`` (over 0). Vectors that are NULL, empty or zero, or hold NULL or a
    number that isn't finite, link with nothing, nor do vectors of different
    length or rows without a key. Keys should be unique: a row that repeats one is
    linked by its own vector, but counts as the same vector where components are named.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.select(F.col(key).alias("key"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    usable = F.coalesce(F.col("key").isNotNull() & F.col("label").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("usable", usable)
    distinct = rows.where("usable").groupBy("label", "vector").agg(F.min("key").alias("rep"), F.count(F.lit(1)).alias("copies"))
    distinct = materialize(distinct.select("label", F.size("vector").alias("size"), "rep", "copies", "vector"), "vectors")

    # As many cells as the largest label fills blocks, around vectors drawn by the hash of their key.
    largest = distinct.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    wanted = min(MOST_CENTRES, -(-largest // BLOCK))
    drawn = distinct.orderBy(F.xxhash64("rep"), "rep").limit(wanted).select("vector").collect()
    centres = [_unit(r[0]) for r in drawn]
    placed = materialize(_place(distinct, centres), "vectors")
    radius = {r["cell"]: r["away"] for r in placed.groupBy("cell").agg(F.max("away").alias("away")).collect()}
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + _SLACK
    apart = lambda x, y: float(np.sqrt(max(0.0, 2 - 2 * centres[x] @ centres[y]))) if len(centres[x]) == len(centres[y]) else 0.0
    meetings = [(x, y) for x in radius for y in radius if apart(x, y) <= radius[x] + radius[y] + reach]
    partners = df.sparkSession.createDataFrame(meetings or [(0, 0)], "cell long, other long")

    # Cells that overflow a block are cut into parts by hash; each block is sent to all it may have a pair with.
    group = ["label", "size", "cell"]
    parts = placed.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    blocked = placed.join(parts, group).withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")))
    others = parts.select("label", "size", F.col("cell").alias("other"), F.col("parts").alias("other_parts"))
    met = parts.join(F.broadcast(partners), "cell").join(others, ["label", "size", "other"])
    met = met.select(*group, "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_parts") - 1)).alias("other_part"))
    block, partner = F.struct("cell", "part"), F.struct(F.col("other").alias("cell"), F.col("other_part").alias("part"))
    sent = blocked.join(met, group).select(
        "label", "size", F.least(block, partner).alias("first"), F.greatest(block, partner).alias("second"), (block > partner).cast("int").alias("side"), "rep", "copies", "vector"
    )
    named = sent.select("label", "size", F.concat_ws("/", "first.cell", "first.part").alias("first"), F.concat_ws("/", "second.cell", "second.part").alias("second"), "side", "rep", "copies", "vector")
    found = materialize(named.groupBy("label", "size", "first", "second").applyInPandas(_compare(least), "rep long, links long, linked long"), "links")

    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    moved = connected_components(found.where("rep != linked").select("rep", "linked"), "rep", "linked")
    result = distinct.join(links, "rep", "left").join(moved, distinct.rep == moved.node, "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "rep").alias("component")
    )
    linked = rows.where("usable").join(result, ["label", "vector"]).select("key", "links", "component")
    alone = rows.where("not usable").select("key", F.lit(0).cast("long").alias("links"), F.col("key").alias("component"))
    return linked.unionByName(alone).select(
        F.col("key").alias(key), F.col("links").alias("n_links"), F.col("component").alias("component_id"), F.col("key").eqNullSafe(F.col("component")).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings with equal labels and a cosine of at least 0.93."""
    return link_similar(spark.read.parquet(f"{folder}/embeddings.parquet"))
