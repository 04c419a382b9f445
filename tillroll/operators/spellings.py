"""Product descriptions that are probably spellings of one another.

Comparing all descriptions with each other would grow with the square of the catalogue.
If d edits turn one text into another and the shorter is cut into d + 1 parts, at least one part
stands unchanged in the longer, moved by no more than the edits allow. So texts meet
only where they share such a part and all their digits, and only these pairs have their
distance computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
LETTERS_PER_EDIT = 10


def _parts(length: Column, edits: int) -> list[tuple[Column, Column]]:
    """(start from 1, length) of each part of a text of this length."""
    size = F.floor(length / (edits + 1)).cast("int")
    longer = length - size * (edits + 1)  # the last parts are one letter longer
    starts = [F.lit(1) + size * i + F.greatest(F.lit(0), longer - (edits + 1 - i)) for i in range(edits + 1)]
    return [(start, size + (F.lit(edits + 1 - i) <= longer).cast("int")) for i, start in enumerate(starts)]


def _near_cores(cores: DataFrame) -> DataFrame:
    """(core, other, distance) of different cores within the allowed edits, each pair once."""
    length = F.length("core")
    key = lambda edits, size, i, part: F.struct(F.lit(edits).alias("edits"), size.cast("int").alias("size"), F.lit(i).alias("part"), part.alias("text"))
    kept, sought = [], []
    for edits in range(1, MOST_EDITS + 1):
        # the longer text of a pair decides how many edits are allowed
        longer = length >= edits * LETTERS_PER_EDIT
        if edits < MOST_EDITS:
            longer &= length < (edits + 1) * LETTERS_PER_EDIT
        may_be_shorter = (length >= edits * LETTERS_PER_EDIT - edits) & ((length < (edits + 1) * LETTERS_PER_EDIT) | F.lit(edits == MOST_EDITS))
        for i, (start, size) in enumerate(_parts(length, edits)):
            kept.append(F.when(may_be_shorter, key(edits, length, i, F.substring("core", start, size))))
        for missing in range(edits + 1):
            for i, (start, size) in enumerate(_parts(length - missing, edits)):
                for moved in range(-((edits - missing) // 2), (edits + missing) // 2 + 1):
                    at = start + moved
                    inside = (at >= 1) & (at + size <= length + 1)
                    sought.append(F.when(longer & inside, key(edits, length - missing, i, F.substring("core", at, size))))
    digits = F.regexp_replace("core", r"\P{Nd}", "").alias("digits")
    listed = lambda keys, name: cores.select(F.col("core").alias(name), digits, F.explode(F.array_distinct(F.array_compact(F.array(*keys)))).alias("key"))
    met = listed(kept, "a").join(listed(sought, "b"), ["digits", "key"]).where("a != b")
    pairs = met.select(F.least("a", "b").alias("core"), F.greatest("a", "b").alias("other")).distinct()
    allowed = F.least(F.lit(MOST_EDITS), F.floor(F.greatest(F.length("core"), F.length("other")) / LETTERS_PER_EDIT))
    distance = F.levenshtein("core", "other", MOST_EDITS)
    return pairs.withColumn("distance", distance).where((F.col("distance") >= 0) & (F.col("distance") <= allowed))


def spelling_matches(products: DataFrame) -> DataFrame:
    """(description, similar_to, distance, same_code) for every two descriptions that are likely one.

    A description counts by its letters and digits alone, in lower case. Two match if their digits are the same
    and at most two single-letter edits, and one per ten letters of the longer, turn one
    into the other. ``same_code`` tells whether some stock code has both. Descriptions
    without a letter or digit match nothing. ``products`` has stock_code and description.
    """
    core = F.lower(F.regexp_replace("description", r"[^\p{L}\p{Nd}]", ""))
    described = products.select("description").distinct().select("description", core.alias("core")).where("core != ''")
    near = _near_cores(described.select("core").distinct())
    first, second = described.select("core", F.col("description").alias("x")), described.select(F.col("core").alias("other"), F.col("description").alias("y"))
    same = first.join(second, F.col("core") == F.col("other")).where("x < y").select("x", "y", F.lit(0).alias("distance"))
    pairs = near.join(first, "core").join(second, "other").select("x", "y", "distance").unionByName(same)
    pairs = pairs.select(F.least("x", "y").alias("description"), F.greatest("x", "y").alias("similar_to"), "distance")
    coded = products.where("stock_code != ''").select("stock_code", "description").distinct()
    shared = (
        pairs.select("description", "similar_to")
        .join(coded, "description")
        .join(coded.withColumnRenamed("description", "similar_to"), ["similar_to", "stock_code"])
        .select("description", "similar_to", F.lit(True).alias("shared"))
        .distinct()
    )
    return pairs.join(shared, ["description", "similar_to"], "left").select("description", "similar_to", "distance", F.coalesce("shared", F.lit(False)).alias("same_code"))
