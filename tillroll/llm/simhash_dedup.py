"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two 64-bit fingerprints that differ in at most r bits agree on all but r of any
r + 6 blocks they are cut into. Fingerprints are therefore dealt out by each
choice of r blocks to ignore, and only those that agree on the rest meet in a
group. A group varies in r blocks alone, so at radius 2 it holds at most 65,536
distinct fingerprints, however large the table. Each group is searched with a
BK-tree, whose children are keyed by their Hamming distance to the parent, and
contributes one link per fingerprint instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from xxhash import xxh64_intdigest

from tillroll.llm.batches import add_columns, read_documents
from tillroll.llm.components import connected_components
from tillroll.session import materialize

SHINGLE_WORDS = 3
RADIUS = 2
_HASHED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of its shingles' hashes.

    Shingles are runs of lower-cased words, repeats included; fewer words make
    one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    shingles = max(1, len(words) - shingle_words + 1)
    joined, ends = b" ".join(words), ends[min(shingle_words, len(words)) - 1 :].tolist()
    starts = starts[:shingles].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, shingles, _HASHED_AT_ONCE):
        to = at + _HASHED_AT_ONCE
        hashes = np.array([xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts[at:to], ends[at:to])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > shingles, bitorder="little").tobytes(), "little")


def add_fingerprints(df: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint``, the SimHash as a signed 64-bit integer. A NULL text is empty."""

    def compute(texts: list[bytes]) -> list:
        return [np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64)]

    return add_columns(df, text, [StructField("fingerprint", LongType())], compute, keep)


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def near_then_add(self, value: int, radius: int) -> list[int]:
        """Positions of earlier values within ``radius``; then the value joins the tree.

        By the triangle inequality only edges whose distance is within the
        radius of the distance to their parent can lead to a match.
        """
        found: list[int] = []
        new = len(self.values)
        if new:
            stack = [0]
            while stack:
                at = stack.pop()
                distance = (self.values[at] ^ value).bit_count()
                if distance <= radius:
                    found.append(at)
                children = self.children[at]
                if children:
                    stack += [c for d, c in children.items() if -radius <= d - distance <= radius]
            at, distance = 0, (self.values[0] ^ value).bit_count()
            while distance in self.children[at]:
                at = self.children[at][distance]
                distance = (self.values[at] ^ value).bit_count()
            self.children[at][distance] = new
        self.values.append(value)
        self.children.append({})
        return found


def links_within(values: list[int], radius: int) -> list[tuple[int, int]]:
    """At most one link per value, such that all values within reach of each other are connected."""
    tree, parent = BKTree(), list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, value in enumerate(values):
        for j in tree.near_then_add(value & 0xFFFFFFFFFFFFFFFF, radius):
            parent[root(j)] = root(i)
    return [(value, values[r]) for i, value in enumerate(values) if (r := root(i)) != i]


def link_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct values of column ``fingerprint`` within ``radius`` bits."""
    blocks = np.array_split(np.arange(64), radius + 6)
    ignored = [sum(1 << int(bit) for b in chosen for bit in b) for chosen in combinations(blocks, radius)]
    masks = F.array(*[F.lit(int(np.uint64(~m & 0xFFFFFFFFFFFFFFFF).view(np.int64))) for m in ignored])
    # A column of numbers is small until each is copied for every choice, so it is spread over all tasks first.
    spread = fingerprints.repartition(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    groups = (
        spread.select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
        .groupBy("choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for members in batch.column("members") for link in links_within(members.as_py(), radius)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], type=pa.int64()) for i in (0, 1)], names=["a", "b"])

    return groups.mapInArrow(search, "a long, b long")


def group_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row (``key``, fingerprint, component_id) per row of ``df``.

    Fingerprints at most ``radius`` bits apart are linked; ``component_id`` is
    the smallest key that can be reached through links. Texts without a word all
    have fingerprint 0 and are linked like any other. NULL keys get a component
    but never name one, unless all keys of a component are NULL.
    """
    stored = materialize(add_fingerprints(df.select(key, text), text, shingle_words, keep=[key]), "fingerprints")
    distinct = stored.groupBy("fingerprint").agg(F.min(key).alias("least_key"))
    moved = connected_components(link_fingerprints(distinct.select("fingerprint"), radius), "a", "b")
    placed = distinct.join(moved, distinct.fingerprint == moved.node, "left").select(
        "fingerprint", "least_key", F.coalesce("component", "fingerprint").alias("component")
    )
    least = placed.groupBy("component").agg(F.min("least_key").alias("component_id"))
    named = materialize(placed.join(least, "component").select("fingerprint", "component_id"), "components")
    return stored.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_of_each_group(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``df`` whose key is the smallest of its group of near duplicates.

    Rows with a NULL key can't be told apart and are kept. Of rows that repeat a
    key all or none stay.
    """
    groups = group_near_duplicates(df.where(F.col(key).isNotNull()), key, text, shingle_words, radius)
    dropped = groups.where(F.col("component_id") != F.col(key)).select(key).distinct()
    return df.join(dropped, key, "left_anti").select(*df.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are linked by steps of at most 2 bits."""
    groups = group_near_duplicates(read_documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
