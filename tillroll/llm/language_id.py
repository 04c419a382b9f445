"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of every labelled text in the tasks, sums them with a
shuffle of at most one row per language and bucket, and keeps a matrix of log
probabilities of fixed width. The matrix is broadcast; texts are scored in
batches by gathering from it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from tillroll.llm.batches import add_columns, id_remainder, read_documents, slices, texts_of

UNDETERMINED = "und"
BUCKETS = 1 << 15
SIZES = (2, 3)
MOST_LANGUAGES = 2000  # more than the codes in use; a label column with more values isn't a language


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # language x bucket; the last bucket is of n-grams without a letter


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it isn't a letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts in one array, with gaps that no n-gram spans, and the texts' starts."""
    gap = "\0" * (max(SIZES) - 1)
    decoded = [t.decode("utf-8", "replace") + gap for t in texts]
    starts = np.cumsum([0, *map(len, decoded)])[:-1]
    return _letters()[np.frombuffer("".join(decoded).encode("utf-32-le", "replace"), dtype=np.uint32)], starts


def _buckets(codes: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each position."""
    hashed = np.full(len(codes), size, dtype=np.uint32)
    any_letter = np.zeros(len(codes), dtype=np.uint32)
    for k in range(size):
        n = len(codes) - k
        hashed[:n] = (hashed[:n] ^ codes[k:]) * np.uint32(0x9E3779B1)
        any_letter[:n] |= codes[k:]
    buckets = (hashed >> np.uint32(17)).astype(np.int32)
    buckets[any_letter == 0] = BUCKETS
    return buckets


def train(labelled: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row that has a text and a language.

    Returns a model without languages if there are none. Raises ValueError for
    more than ``MOST_LANGUAGES`` labels, which bounds the broadcast matrix.
    """
    rows = labelled.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS + 1, dtype=np.int64))
        for part in slices(batches, "text"):
            labels = np.array(part.column("language").to_pylist(), dtype=object)
            texts = texts_of(part, "text")
            for label in set(labels.tolist()):
                codes, _ = _codes([texts[i] for i in np.flatnonzero(labels == label)])
                for size in SIZES:
                    totals[label] += np.bincount(_buckets(codes, size), minlength=BUCKETS + 1)
        for label, total in totals.items():
            total[BUCKETS] = 0
            # a label whose texts hold no letter still counts as learned
            at = np.flatnonzero(total) if total.any() else np.array([0])
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(at)), pa.array(at), pa.array(total[at])], names=["language", "bucket", "n"])

    counts = rows.mapInArrow(count, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    languages = sorted(r[0] for r in rows.select("language").distinct().limit(MOST_LANGUAGES + 1).collect())
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"column {language} has more than {MOST_LANGUAGES} values; is it a language?")
    matrix = np.zeros((len(languages), BUCKETS + 1))
    if languages:
        found = counts.toArrow()
        order = {label: i for i, label in enumerate(languages)}
        matrix[[order[x] for x in found["language"].to_pylist()], found["bucket"].to_numpy()] = found["n"].to_numpy()
        matrix[:, :BUCKETS] += smoothing
        matrix[:, :BUCKETS] = np.log(matrix[:, :BUCKETS] / matrix[:, :BUCKETS].sum(axis=1, keepdims=True))
        matrix[:, BUCKETS] = 0
    return LanguageModel(languages, matrix)


def predict(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language.

    A text that is NULL or has no letter gets ``und`` and score 0, as does every
    text if the model has no languages. Equal posteriors go to the language that
    sorts first.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[bytes]) -> list:
        languages, matrix = shared.value.languages, shared.value.log_probability
        codes, starts = _codes(texts)
        lettered = np.maximum.reduceat(codes, starts) > 0
        if not languages:
            return [pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))]
        sums = np.zeros((len(texts), len(languages)))
        for size in SIZES:
            buckets = _buckets(codes, size)
            for i, row in enumerate(matrix):
                sums[:, i] += np.add.reduceat(row[buckets], starts)
        best = sums.argmax(axis=1)
        score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        predicted = [languages[b] if known else UNDETERMINED for b, known in zip(best, lettered)]
        return [pa.array(predicted, type=pa.string()), np.where(lettered, score, 0.0)]

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return add_columns(df, text, fields, compute, keep)


def keep_identified(df: DataFrame, language: str = "lang", text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text has a language among those of its labelled rows.

    Where ``language`` is NULL it gets the predicted one.
    """
    model = train(df, text, language)
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(text).alias("text"))
    found = predict(rows, model, keep=["row"]).where(F.col("lang_pred") != UNDETERMINED)
    filled = F.coalesce(F.col(f"row.`{language}`"), "lang_pred").alias(language)
    return found.select(*[filled if c == language else F.col(f"row.`{c}`") for c in df.columns])


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from a model of two thirds of them.

    The third whose id hashes to remainder 1 is held out of the training.
    """
    documents = read_documents(spark, folder)
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = train(documents.where(~held_out))
    return predict(documents, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
