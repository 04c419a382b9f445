"""Find stretches of words that repeat with a period, and cut them down to one period.

A run is a longest stretch in which words one period apart are equal, at least
``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words long. Comparing each word with
all its earlier occurrences would take time that grows with the square of the text,
so a word is known by those before it as well: its context is the last w words. Its
latest earlier occurrence in the same context is at some lag, and lengthens the match
of that diagonal; when the next word has another lag, the diagonal ends and its run is
emitted if it is long enough. Periods up to ``_CONTEXT`` are found with contexts of that
many words, longer ones with contexts of up to twice their period, so few diagonals
are active and each run is met once. Texts in which no context occurs twice, most of
them, are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tillroll.llm.batches import add_columns

LEAST_WORDS = 24
LEAST_PERIODS = 3
_CONTEXT = 16  # with it, every run of up to that period is long enough to hold a context twice

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FIELDS = [
    StructField("n_words", LongType()),
    StructField("runs", ArrayType(StructType([StructField(f.name, LongType()) for f in _RUN]))),
    StructField("collapsed", StringType()),
]


def _runs_at(contexts: list[int], width: int, shortest: int) -> Iterator[tuple[int, int, int]]:
    """Go over the words once and emit each run whose period is from ``shortest`` to ``width``.

    ``contexts`` numbers the last ``width`` words at each word from the first that has so many.
    """
    latest: dict[int, int] = {}
    active = matched = 0  # the lag of the diagonal that the last word was on, and how often it has matched
    for i, context in enumerate([*contexts, None]):
        lag = i - latest.get(context, i)
        latest[context] = i
        if not shortest <= lag <= width:
            lag = 0
        if lag != active:
            length = matched + width - 1 + active
            if active and length >= max(LEAST_WORDS, LEAST_PERIODS * active):
                yield i - matched - active, length, active
            active, matched = lag, 0
        matched += 1


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text, by start and period; words are numbered from 0."""
    if len(words) < LEAST_WORDS:
        return []
    numbers = {w: i for i, w in enumerate(words)}
    contexts = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    found: list[tuple[int, int, int]] = []
    width, shortest = 1, 1
    while len(contexts) > width:
        distinct, contexts = np.unique(contexts[:-width] << 32 | contexts[width:], return_inverse=True)
        width *= 2
        if len(distinct) == len(contexts):
            break  # no context occurs twice, so no longer one does
        if width >= _CONTEXT:
            found += _runs_at(contexts.tolist(), width, shortest)
            shortest = width + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words but those that any run repeats, joined by spaces."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])


def collapse_runs(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``runs`` (by start, then period) and ``collapsed``, the text with each run cut to its first period.

    Words are parted by ASCII white space, and by one space in ``collapsed``. A NULL
    or empty text has no words, no runs and an empty ``collapsed``. Columns with the
    new names are replaced; repeated rows are treated one by one.
    """

    def compute(texts: list[bytes]) -> list:
        words = [t.split() for t in texts]
        runs = [find_runs(w) for w in words]
        collapsed = [collapse(w, r) for w, r in zip(words, runs)]
        return [pa.array([len(w) for w in words], type=pa.int64()), pa.array(runs, type=pa.list_(_RUN)), pa.array(collapsed, type=pa.binary()).cast(pa.string())]

    return add_columns(df, text, _FIELDS, compute, keep)
