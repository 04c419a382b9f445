"""Shard documents down a weighted tree of regions, racks and shards.

At each level a key draws a number for every child, scaled by the child's weight,
and goes to the smallest. A change of one child's weight leaves all other draws
as they were, so keys move only into or out of that child's subtree. Shards are
laid out so that a further shard past a full region opens a region of its own:
it then takes keys only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import read_documents
from tillroll.session import materialize

SLOT_BLOCKS = 4096  # parts in which the rows of a shard are numbered


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; ``name`` sets its draws, ``shard`` is set at the leaves."""

    name: str
    weight: float = 1.0
    shard: int | None = None
    children: list[Node] = field(default_factory=list)


def inner(name: str, children: list[Node]) -> Node:
    return Node(name, sum(c.weight for c in children), None, children)


def lay_out(shards: int, per_rack: int = 2, racks: int = 2, weights: dict[int, float] | None = None) -> Node:
    """Shards 0 to ``shards`` - 1 in racks of ``per_rack`` and regions of ``racks``; weights default to 1."""
    if shards < 1:
        raise ValueError("a tree needs a shard")
    leaves = [Node(f"shard {i}", (weights or {}).get(i, 1.0), i) for i in range(shards)]
    rack = [inner(f"rack {i}", leaves[i * per_rack :][:per_rack]) for i in range(-(-shards // per_rack))]
    return inner("all", [inner(f"region {i}", rack[i * racks :][:racks]) for i in range(-(-len(rack) // racks))])


def _draw(key: Column, node: Node) -> Column:
    """An exponential draw with the node's weight as its rate: the smallest wins in proportion to weight."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(node.name), key), 11).cast("double")
    return -F.log((bits + 0.5) / float(1 << 53)) / node.weight


def shard_of(key: Column, tree: Node) -> Column:
    """The shard that ``key`` descends to. A NULL key is placed like any other value."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    open_ = [c for c in tree.children if c.weight > 0]
    if len(open_) == 1:
        return shard_of(key, open_[0])
    least = F.least(*[_draw(key, c) for c in open_])
    choice = F.when(_draw(key, open_[0]) == least, shard_of(key, open_[0]))
    for child in open_[1:]:
        choice = choice.when(_draw(key, child) == least, shard_of(key, child))
    return choice


def add_slots(df: DataFrame, shard: str, key: str) -> DataFrame:
    """Add ``slot``, numbering the rows of each shard from 0 without gaps.

    A shard is numbered in blocks, by the hash of the key: rows are counted per
    block, and each block starts where the blocks before it end, so no task holds
    a whole shard. Rows that repeat a key get slots of their own.
    """
    blocked = materialize(df.withColumn("_block", F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(SLOT_BLOCKS))), "shards")
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocked.groupBy(shard, "_block").count().select(shard, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(key))
    numbered = blocked.withColumn("_within", within).join(starts, [shard, "_block"])
    return numbered.withColumn("slot", F.col("_start") + F.col("_within") - 1).select(*df.columns, "slot")


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Place every document by its id alone, and show where one more shard would put it."""
    key, text = F.col("doc_id"), F.coalesce(F.col("text"), F.lit(""))
    placed = read_documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, lay_out(shards)).alias("shard"),
        shard_of(key, lay_out(shards + 1)).alias("grown_shard"),
    )
    return add_slots(placed, "shard", "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
