"""Hard negatives: rows of another label that score almost as high for an anchor as its positives.

Vectors become whole numbers, so scores are exact inner products. Rows are cut into
blocks of bounded size, rows that point the same way together, and every block of
anchors meets every block of rows in a task of its own: once to find each anchor's
positives, once to find the negatives that fit them.

Every row is stored with its angles to a few reference directions. By the triangle
inequality the angle between an anchor and a row is at least the difference of their
angles to a reference and at most their sum. Taken over a short stretch of rows, this
gives an interval for the cosine, and with the norms one for the score, widened by
what rounding may do. Only stretches whose interval overlaps the window in which an
anchor's negatives lie are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LOWEST, HIGHEST = 50, 95  # a negative's score in percent of the positive's
REFERENCES = 16
ROWS = 4096  # about as many rows in a block
ANCHORS = 1024
_STRETCH = 64  # rows whose angles are bounded together
_SLACK = 1e-6  # for rounding in the angles


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """A column of lists of equal length as rows of a matrix."""
    lists = column.combine_chunks()
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return flat.reshape(len(lists), len(flat) // max(1, len(lists)))


def _add_angles(rows: DataFrame, references: dict[int, np.ndarray]) -> DataFrame:
    """Add ``norm``, ``angles`` to the references of the same length and ``cell``, the nearest of them."""
    shared = rows.sparkSession.sparkContext.broadcast(references)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = pa.Table.from_batches([batch])
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = whole.filter(pa.array(sizes == size))
                vectors = _matrix(part["vector"], np.float64)
                norms = np.sqrt((vectors**2).sum(axis=1))
                units = vectors / np.maximum(norms, 1)[:, None] if size else vectors
                # a zero vector has no direction, but its scores are 0 whatever its angles
                angles = np.arccos(np.clip(units @ shared.value[size].T, -1, 1))
                made = [pa.array(norms), pa.array(list(angles), type=pa.list_(pa.float64())), pa.array(angles.argmin(axis=1))]
                for name, values in zip(("norm", "angles", "cell"), made):
                    part = part.append_column(name, values)
                yield from part.combine_chunks().to_batches()

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in kinds.items()) + ", norm double, angles array<double>, cell long")


def score_bounds(anchors: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each anchor can have with any row of each stretch.

    Both sides are (norms, angles to the references); stretches begin at ``starts``.
    """
    norms, angles = anchors
    least, most = (f.reduceat(rows[1], starts, axis=0) for f in (np.minimum, np.maximum))
    short, long = (f.reduceat(rows[0], starts) for f in (np.minimum, np.maximum))
    nearest, farthest = np.zeros((len(norms), len(starts))), np.full((len(norms), len(starts)), np.pi)
    for k in range(angles.shape[1]):
        own = angles[:, k, None]
        nearest = np.maximum(nearest, np.maximum(own - most[:, k], least[:, k] - own))
        farthest = np.minimum(farthest, np.minimum(own + most[:, k], 2 * np.pi - own - least[:, k]))
    high, low = np.cos(np.maximum(nearest - _SLACK, 0)), np.cos(np.minimum(farthest + _SLACK, np.pi))
    rounding = 1 + 1e-9 * norms[:, None] * long
    high = norms[:, None] * np.where(high > 0, high * long, high * short) + rounding
    low = norms[:, None] * np.where(low > 0, low * short, low * long) - rounding
    return low, high


def _products(a: np.ndarray, b: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products of whole numbers; through doubles, which are faster, if these hold them exactly."""
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if exact else a @ b.T


def _best(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``most`` highest allowed scores of each row; the leftmost of equal ones comes first."""
    left = np.where(allowed, scores, np.iinfo(np.int64).min)
    found = []
    for _ in range(min(most, left.shape[1])):
        at = left.argmax(axis=1)
        some = np.flatnonzero(allowed[np.arange(len(at)), at])
        if not len(some):
            break
        found.append((some, at[some]))
        left[some, at[some]] = np.iinfo(np.int64).min
        allowed[some, at[some]] = False
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, dtype=np.int64),) * 2


def _exact(a: np.ndarray, b: np.ndarray) -> bool:
    return float(a.max(initial=0)) * float(b.max(initial=0)) < 2.0**52


def _find_positives(most: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        keys, labels = rows["key"].to_numpy(), rows["label"].to_numpy()
        asked, wanted = anchors["key"].to_numpy(), anchors["label"].to_numpy()
        own, vectors = (_matrix(t["vector"], np.int64) for t in (anchors, rows)) if len(anchors) and len(rows) else (None, None)
        exact = _exact(anchors["norm"].to_numpy(), rows["norm"].to_numpy())
        found = [(np.zeros(0, dtype=np.int64),) * 3]
        for label in np.intersect1d(labels, wanted) if own is not None else ():
            i, j = np.flatnonzero(wanted == label), np.flatnonzero(labels == label)
            scores = _products(own[i], vectors[j], exact)
            a, b = _best(scores, asked[i][:, None] != keys[j], most)
            found.append((asked[i[a]], keys[j[b]], scores[a, b]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))

    return find


def _find_negatives(most: int, lowest: int, highest: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        """The best negatives in this block for each positive of these anchors."""
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        found = [(np.zeros(0, dtype=np.int64),) * 5]
        if len(anchors) and len(rows):
            rows = rows.sort_by([("cell", "ascending"), ("nearest", "ascending")])
            positives = anchors["positives"].combine_chunks()
            counts = np.diff(positives.offsets.to_numpy())
            ids, goals = (positives.flatten().field(n).to_numpy(zero_copy_only=False) for n in ("positive_id", "positive_score"))
            of = np.repeat(np.arange(len(anchors)), counts)
            low, high = -(-lowest * goals // 100), highest * goals // 100
            norms, turned = anchors["norm"].to_numpy(), _matrix(anchors["angles"], np.float64)
            starts = np.arange(0, len(rows), _STRETCH)
            least, greatest = score_bounds((norms, turned), (rows["norm"].to_numpy(), _matrix(rows["angles"], np.float64)), starts)
            # a stretch is scored for an anchor if it may hold a negative for one of its positives
            window = np.array([np.full(len(anchors), np.iinfo(np.int64).max), np.full(len(anchors), np.iinfo(np.int64).min)])
            some = low <= high
            np.minimum.at(window[0], of[some], low[some])
            np.maximum.at(window[1], of[some], high[some])
            overlap = (least <= window[1][:, None]) & (greatest >= window[0][:, None])
            own, vectors = _matrix(anchors["vector"], np.int64), _matrix(rows["vector"], np.int64)
            exact = _exact(norms, rows["norm"].to_numpy())
            scores, scored = np.zeros((len(anchors), len(rows)), dtype=np.int64), np.zeros((len(anchors), len(rows)), dtype=bool)
            for start, asked in zip(starts, overlap.T):
                asked, stretch = np.flatnonzero(asked), slice(start, start + _STRETCH)
                if len(asked):
                    scores[asked, stretch] = _products(own[asked], vectors[stretch], exact)
                    scored[asked, stretch] = True
            scored &= anchors["label"].to_numpy()[:, None] != rows["label"].to_numpy()
            keys = rows["key"].to_numpy()
            by_key = np.argsort(keys, kind="stable")  # the smaller key wins a tie
            scores, scored, keys = scores[:, by_key], scored[:, by_key], keys[by_key]
            place = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
            for k in range(counts.max(initial=0)):
                at = np.flatnonzero((place == k) & some)
                part = scores[of[at]]
                a, b = _best(part, scored[of[at]] & (part >= low[at, None]) & (part <= high[at, None]), most)
                found.append((anchors["key"].to_numpy()[of[at[a]]], ids[at[a]], goals[at[a]], keys[b], part[a, b]))
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found)))))

    return find


def _first(df: DataFrame, of: list[str], score: str, key: str, most: int) -> DataFrame:
    """The ``most`` rows of highest score of each group, smaller keys first among equals, with their ``rank``."""
    order = Window.partitionBy(*of).orderBy(F.col(score).desc(), key)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(
    df: DataFrame,
    anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` holds.

    Components are multiplied by 256 and rounded down, and a score is the inner
    product of two rows. An anchor's positives are the ``positives`` other rows of its
    label with the highest scores; for each, the result has up to ``negatives`` rows
    of other labels that score from ``lowest`` to ``highest`` percent of it, best first.
    Smaller keys win ties. Rows without a key, label or vector, or with a component
    that is NULL or not finite, take no part. Vectors of different length aren't
    compared. Rows that repeat a key count one by one, but not as positives of that
    key. Scores must fit 64 bits.
    """
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = df.select(
        F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")
    ).where(F.col("key").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    whole = F.transform("vector", lambda x: F.floor(x * SCALE).cast("long"))
    rows = materialize(rows.select("key", "label", "anchor", F.size("vector").alias("size"), whole.alias("vector")), "vectors")

    # Directions are drawn by the hash of the key; there are few, however many rows.
    sizes = [r["size"] for r in rows.select("size").distinct().collect()]
    references = {}
    for size in sizes:
        drawn = [np.array(r["vector"], dtype=float) for r in rows.where(F.col("size") == size).orderBy(F.xxhash64("key"), "key").limit(REFERENCES).select("vector").collect()]
        references[size] = np.stack([v / (np.sqrt(v @ v) or 1.0) for v in drawn])
    turned = materialize(_add_angles(rows, references), "vectors")

    # Each cell is cut into as many blocks as it fills; blocks are numbered through.
    filled = {r["cell"]: r["n"] for r in turned.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(filled.values())
    cells = max(1, min(REFERENCES, total // ROWS))
    parts = [max(1, -(-sum(n for cell, n in filled.items() if cell % cells == c) // ROWS)) for c in range(cells)]
    first = np.cumsum([0, *parts]).tolist()
    listed = lambda values: F.get(F.array(*map(F.lit, values)), (F.col("cell") % cells).cast("int"))
    spread = F.xxhash64("key", F.lit("block"))
    blocked = turned.withColumn("block", (listed(first[:-1]) + F.pmod(spread, listed(parts))).cast("long"))
    groups = -(-turned.where("anchor").count() // ANCHORS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    meeting = ["size", "block", "asked"]

    def meet(anchors: DataFrame, function, schema: str) -> DataFrame:
        asked = anchors.withColumn("asked", F.pmod(F.xxhash64("key"), F.lit(groups))).withColumn("block", every(first[-1]))
        others = blocked.select("key", "label", "size", "vector", "norm", "angles", "cell", F.array_min("angles").alias("nearest"), "block", every(groups).alias("asked"))
        return asked.groupBy(*meeting).cogroup(others.groupBy(*meeting)).applyInArrow(function, schema)

    anchors = turned.where("anchor").select("key", "label", "size", "vector", "norm", "angles")
    near = meet(anchors, _find_positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("key")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = materialize(anchors.join(near, "key"), "anchors")
    found = meet(asked, _find_negatives(negatives, lowest, highest), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
