"""Count the tokens that a sentencepiece BPE model makes of a text, without making them.

Texts are cut into pre-tokens, which no piece of the vocabulary crosses. Those that
a worker hasn't met yet are merged together: their symbols lie in one ragged array,
and in each round every pre-token merges its pair of lowest rank. What is left when
no pair is in the vocabulary is counted. The vocabulary is read on the driver and
broadcast; it doesn't grow with the texts.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tillroll.llm.batches import add_columns, read_documents

TOKEN_LIMIT = 4096
_SPACE = "▁"  # stands for a space in the pieces
_REMEMBERED = 1_000_000  # pre-tokens whose counts a worker keeps
_NONE = np.iinfo(np.int32).max
_MERGED_AT_ONCE = 1 << 20  # symbols


class PieceCounter:
    """Counts as the model's own encoder does, for models that leave texts as they are but for a leading space."""

    def __init__(self, pieces: dict[str, float], whole: int = 0) -> None:
        """``pieces`` has the score of each piece that merging may make; the highest score merges first.

        ``whole`` is the length of a run of spaces after which the next piece of spaces
        starts, or 0 if longer runs have no such rule.
        """
        scores = sorted(set(pieces.values()), reverse=True)
        ranks = dict(zip(scores, range(len(scores))))
        symbols = {c: i for i, c in enumerate(sorted({c for p in pieces for c in p}))}
        self.letters = np.array([ord(c) for c in symbols], dtype=np.uint32)
        for piece in pieces:
            symbols.setdefault(piece, len(symbols))
        # a letter that is no piece by itself is spelled in bytes
        self.weights = np.array([1 if s in pieces else len(s.encode()) for s in symbols], dtype=np.int64)
        merges = {}
        for piece, score in pieces.items():
            for at in range(1, len(piece)):
                if piece[:at] in symbols and piece[at:] in symbols:
                    merges[symbols[piece[:at]] << 32 | symbols[piece[at:]]] = (ranks[score], symbols[piece])
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.ranks, self.merged = (np.array([merges[p][k] for p in self.pairs.tolist()], dtype=np.int64) for k in (0, 1))
        # A pair is merged everywhere at once unless that could make a pair which goes first.
        sooner = {part for p, score in pieces.items() for at in range(1, len(p)) for part in (p[:at], p[at:]) if pieces.get(part, np.inf) <= score}
        self.one_by_one = np.isin(np.arange(len(symbols)), [symbols[p] for p in sooner])
        joined = {c for p in pieces if len(p) > 1 for c in p}
        self.alone = [c for c in "\n\t\r" if c not in joined]
        stops = "".join(map(re.escape, self.alone))
        self.cut = re.compile(rf" +[^ {stops}]*|[^ {stops}]+").findall
        self.whole, self.known = whole, {}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the symbol that each pair merges into."""
        sought = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, sought), len(self.pairs) - 1)
        return np.where(self.pairs[at] == sought, self.ranks[at], _NONE), self.merged[at]

    def merge(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each pre-token, none of them empty; spaces are written as in the pieces."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        at = np.minimum(np.searchsorted(self.letters, letters), len(self.letters) - 1)
        known = self.letters[at] == letters
        symbols = np.where(known, at, -1).astype(np.int64)
        utf8 = 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000)
        of = np.repeat(np.arange(len(words)), [len(w) for w in words])
        counts = np.bincount(of[~known], utf8[~known], len(words)).astype(np.int64)
        while len(symbols):
            same = (of[1:] == of[:-1]) & (symbols[1:] >= 0) & (symbols[:-1] >= 0)
            ranks, merged = self._look_up(symbols[:-1], symbols[1:])
            ranks = np.append(np.where(same, ranks, _NONE), _NONE)
            starts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            sizes = np.diff(np.append(starts, len(of)))
            least = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            done = least == _NONE
            counts += np.bincount(of[done & (symbols >= 0)], self.weights[symbols[done & (symbols >= 0)]], len(words)).astype(np.int64)
            chosen = np.flatnonzero((ranks == least) & ~done)
            if not len(chosen):
                break
            # of overlapping pairs the left one is merged, and so every other one of a row of them
            begins = np.append(True, (np.diff(chosen) > 1) | (np.diff(of[chosen]) != 0))
            row = chosen - np.repeat(chosen[begins], np.diff(np.append(np.flatnonzero(begins), len(chosen))))
            first = np.append(True, np.diff(of[chosen]) != 0)
            chosen = chosen[np.where(self.one_by_one[merged[chosen]], first, row % 2 == 0)]
            symbols[chosen] = merged[chosen]
            left = ~done
            left[chosen + 1] = False
            symbols, of = symbols[left], of[left]
        return counts

    def _learn(self, words: set[str]) -> None:
        new, size = [], 0
        for word in words:
            new.append(word)
            size += len(word)
            if size >= _MERGED_AT_ONCE:
                self._learn_now(new)
                new, size = [], 0
        if new:
            self._learn_now(new)

    def _learn_now(self, words: list[str]) -> None:
        spelled, more = [], []
        for word in words:
            spaces = len(word) - len(word.lstrip(" "))
            cut = max(0, spaces // self.whole - 2) if self.whole else 0
            more.append(cut)  # these pieces hold nothing but spaces
            spelled.append(word[cut * self.whole :].replace(" ", _SPACE))
        self.known.update(zip(words, (self.merge(spelled) + np.array(more)).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        cut = [self.cut(" " + t.replace(_SPACE, " ")) if t else [] for t in texts]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        self._learn({w for words in cut for w in words} - self.known.keys())
        return [sum(map(self.known.__getitem__, words)) + sum(map(text.count, self.alone)) for text, words in zip(texts, cut)]


def read_pieces(path: str) -> PieceCounter:
    """The counter of a sentencepiece BPE model with byte fallback.

    A model that changes texts before it cuts them can't be counted this way and raises ValueError.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    usual = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i): model.get_score(i) for i in usual}
    kept = model.normalize("a  ½ﬁ ") == f"{_SPACE}a{_SPACE * 2}½ﬁ{_SPACE}"
    if not kept or not any(map(model.is_byte, ids)) or any(_SPACE in p.lstrip(_SPACE) for p in pieces):
        raise ValueError(f"{path} isn't a BPE model with byte fallback that keeps texts as they are")
    longest = max((len(p) for p in pieces if not p.strip(_SPACE)), default=1)
    return PieceCounter(pieces, longest)


def count_tokens(df: DataFrame, counter: PieceCounter, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``; a NULL or empty text has none, and a column of that name is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(counter)

    def compute(texts: list[bytes]) -> list:
        return [pa.array(shared.value.count([t.decode("utf-8", "replace") for t in texts]), type=pa.int64())]

    return add_columns(df, text, [StructField("n_tokens", LongType())], compute, keep)


def count_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 4096 tokens.

    ``tokenizers`` is the folder of the model; default: ``TOKENIZER_DIR``.
    """
    counter = read_pieces(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    documents = read_documents(spark, folder).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(documents, counter, keep=["doc_id", "n_bytes"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
