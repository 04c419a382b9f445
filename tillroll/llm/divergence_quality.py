"""Quality rules: how far a text's make-up lies from that of its language.

Each text is reduced to two histograms: its words' characters by class, and its
uses of common words. The common words of each language are those that most of its
texts use, and its mean histograms are its reference; both are taken over the whole
collection. A text is rejected if it is too short or repeats itself, or if its
Jensen-Shannon distance to the closest reference is large. Exempt from the distance
are short texts, whose histograms say little, and texts whose language has too few
texts for a reference.

Everything runs as Spark expressions. Only the common words and the references, a
few rows per language, reach the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import read_documents
from tillroll.session import materialize

WHITE_SPACE = r"[ \t\n\x0B\f\r]+"

# Characters that a text's letters and white space are set against.
CHARACTER_CLASSES = {
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "stops": ".,;:'\"()-",
    "marks": "!?#$%&*+/<=>@[\\]^_`{|}~",
}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
GUARD_WORDS = 100
MAX_CHARACTER_DISTANCE = 0.27
# The distance of a good text falls with the root of its length.
MAX_WORD_DISTANCE = 0.16
WORD_DISTANCE_NOISE = 1.5
REFERENCE_TEXTS = 20
COMMON_WORDS = 16  # of each language
COMMON_SHARE = 0.1  # of a language's texts have each of them


def _add_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the words within 3-word windows that occur more than once in the text.

    Each window is a number with 30 bits of its hash above its position, so that
    sorting brings equal windows together. Those with a close neighbour are then
    compared as text.
    """
    one, word = F.lit(1 << 32), lambda i: F.get("words", i)
    hashed = F.transform(
        "words", lambda w, i: F.xxhash64(w, word(i + 1), word(i + 2)).bitwiseAND(F.lit((1 << 62) - (1 << 32))).bitwiseOR(i.cast("long"))
    )
    near = lambda x, i: (F.get("windows", i + 1) < x + one) | (F.get("windows", i - 1) > x - one)
    whole = lambda x: F.concat_ws(" ", word(x), word(x + 1), word(x + 2))
    text_of = lambda i: F.get("windows", i)["text"]
    # each repeated window adds its three words, less those that the one before it has counted
    added = F.transform("starts", lambda x, i: F.least(F.lit(3), x - F.get("starts", i - 1)))
    return (
        df.withColumn("windows", F.sort_array(F.slice(hashed, 1, F.greatest(F.size("words") - 2, F.lit(0)))))
        .withColumn("starts", F.transform(F.filter("windows", near), lambda x: x.bitwiseAND(one - 1).cast("int")))
        .withColumn("windows", F.sort_array(F.transform("starts", lambda x: F.struct(whole(x).alias("text"), x.alias("start")))))
        .withColumn("windows", F.filter("windows", lambda x, i: (x["text"] == text_of(i - 1)) | (x["text"] == text_of(i + 1))))
        .withColumn("starts", F.sort_array(F.col("windows.start")))
        .withColumn("n_repeat_words", F.aggregate(added, F.lit(0), lambda total, x: total + x).cast("long"))
    )


def common_words(df: DataFrame, text: str = "text", language: str = "lang") -> list[str]:
    """The words that the most texts past the length guard use, of every language with enough such texts."""
    if language not in df.columns:
        return []
    words = F.array_remove(F.split(F.lower(F.col(text)), WHITE_SPACE), "")
    texts = df.select(F.col(language).cast("string").alias("language"), words.alias("words")).where(F.col("language").isNotNull() & (F.size("words") >= GUARD_WORDS))
    # each text counts once under the empty word
    each = texts.select("language", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), "words"))).alias("word"))
    counts = materialize(each.groupBy("language", "word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= COMMON_SHARE * REFERENCE_TEXTS), "quality")
    totals = counts.where((F.col("word") == "") & (F.col("n") >= REFERENCE_TEXTS)).select("language", F.col("n").alias("texts"))
    used = counts.where("word != ''").join(F.broadcast(totals), "language").where(F.col("n") >= COMMON_SHARE * F.col("texts"))
    found: dict[str, list[str]] = {}
    for r in sorted(used.collect(), key=lambda r: (-r["n"], r["word"])):
        found.setdefault(r["language"], []).append(r["word"])
    return sorted({w for words in found.values() for w in words[:COMMON_WORDS]})


def text_features(df: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``df``'s columns in the struct ``row``, and the counts of its text beside them.

    A NULL text is empty. ``language`` is NULL where there is no such column.
    """
    known = common_words(df, text, language)
    # one character stands for each common word, of one byte if there are enough of those
    first, width = (ord("!"), 1) if len(known) <= 94 else (0x4E00, 3)
    common = F.array(*map(F.lit, known)).cast("array<string>")
    codes = F.array(*[F.lit(chr(first + i)) for i in range(len(known))]).cast("array<string>")
    without = lambda column, kept: F.regexp_replace(column, f"[^{re.escape(kept)}]+", "")
    is_common = lambda w: F.lower(w).isin(known)
    code_of = lambda w: F.get(codes, F.array_position(common, F.lower(w)).cast("int") - 1)
    counted = (
        df.select(
            F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
            (F.col(language) if language in df.columns else F.lit(None)).cast("string").alias("language"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        )
        .withColumn("words", F.array_remove(F.split("text", WHITE_SPACE), ""))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")))
        .withColumn("classed", without("text", "".join(CHARACTER_CLASSES.values())))
        .withColumn("word_chars", F.char_length(F.array_join("words", "")).cast("long"))
        .withColumn("codes", F.array_join(F.transform(F.filter("words", is_common), code_of), ""))
    )
    coded = lambda column: (F.octet_length(column) / width).cast("int")
    uses = F.transform(codes, lambda c: coded("codes") - coded(F.replace("codes", c)))
    by_class = [F.octet_length(without("classed", kept)) for kept in CHARACTER_CLASSES.values()]
    return _add_repeated_words(counted).select(
        "row",
        "language",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        F.octet_length(without("classed", "#*$%&|<>")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        _shares(F.array((F.col("word_chars") - F.octet_length("classed")).cast("int"), *by_class), F.col("word_chars")).alias("characters"),
        _shares(F.concat(uses, F.array(F.size("words") - coded("codes"))), F.size("words")).alias("common"),
    )


def _shares(counts: Column, total: Column) -> Column:
    """Each count's share of the total; zeros if there is none."""
    return F.transform(counts, lambda x: F.coalesce(F.try_divide(x.cast("double"), total.cast("double")), F.lit(0.0)))


def language_references(features: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """The mean histograms of each language with enough texts past the length guard.

    Every text counts alike, so one very long or very common source doesn't set the norm.
    """
    places = features.where((F.col("n_words") >= GUARD_WORDS) & F.col("language").isNotNull())
    first = places.select(F.size("characters"), F.size("common")).first()
    if first is None:
        return {}
    means = [F.array(*[F.avg(F.get(c, F.lit(i))) for i in range(n)]).alias(c) for c, n in zip(("characters", "common"), first)]
    found = places.groupBy("language").agg(*means, F.count(F.lit(1)).alias("n")).where(F.col("n") >= REFERENCE_TEXTS)
    return {r["language"]: (r["characters"], r["common"]) for r in found.orderBy("language").collect()}


def js_distance(shares: Column, reference: list[float]) -> Column:
    """The Jensen-Shannon distance (base 2, so 0 to 1) between two histograms."""
    part = lambda x, middle: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
    terms = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) / 2, F.lit(0.0)))


def judge(features: DataFrame) -> DataFrame:
    """Add ``base_failed``, the distances to the closest reference, and ``kept``.

    If its language has no reference, a text has distance 0 and only the base rules decide.
    """
    references = language_references(features)
    closest = lambda c, k: F.when(F.col("language").isin(*references), F.least(*[js_distance(F.col(c), r[k]) for r in references.values()], F.lit(1.0))).otherwise(0.0) if references else F.lit(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    far = (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (
        F.col("word_distance") > MAX_WORD_DISTANCE + WORD_DISTANCE_NOISE / F.sqrt("n_words")
    )
    return (
        features.withColumn("base_failed", failed)
        .withColumn("character_distance", closest("characters", 0))
        .withColumn("word_distance", closest("common", 1))
        .withColumn("kept", ~F.col("base_failed") & ~((F.col("n_words") >= GUARD_WORDS) & far))
    )


def keep_good_texts(df: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """The rows of ``df`` whose text passes the rules, with their columns as they were."""
    return judge(materialize(text_features(df, text, language), "quality")).where("kept").select("row.*")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    documents = read_documents(spark, folder)
    features = text_features(documents.select("doc_id", "text", "lang"))
    stored = materialize(features.withColumn("row", F.struct("row.doc_id")), "quality")
    return judge(stored).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance",
    )
