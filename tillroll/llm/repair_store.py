"""Store token ids compressed by Re-Pair, with random access.

Documents are sorted by key and cut into shards of about a million ids. In each
shard frequent pairs of neighbouring ids are replaced by a new symbol, pass after
pass, until little is gained. A shard is one row of a Parquet table and holds its
rules, the number of ids each rule stands for, and the remaining symbols, so any
range of ids can be decoded from its shard alone.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.batches import Remembered, read_documents, slices, texts_of
from tillroll.session import fresh_folder

SHARD_IDS = 1 << 20  # ids after which a shard is closed at the next document's end
FREQUENT = 8  # a pair is replaced if it occurs so often in its shard
WORTH = 0.02  # another pass is made if the last one saved this share of the symbols
REMEMBERED = 1_000_000  # words whose ids a worker keeps
_TABLE_BITS = 20

# Printable ASCII and the letters next to it, which are alike in all Unicode normal forms that compose.
_PLAIN = re.compile(r"[!-~\u00c0-\u00ff]*").fullmatch
# Byte-level tokenizers write each byte as a letter: itself if it prints, else the next one from U+0100.
_PRINTING = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTING)}

SCHEMA = "part int, shard int, keys array<long>, lengths array<int>, alphabet int, rules binary, expansions binary, symbols binary"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_pattern(tokenizer: dict) -> regex.Pattern | None:
    """The split pattern of a tokenizer that composes, lower-cases, splits and merges bytes; None for any other kind."""
    normal = [n["type"] for n in (tokenizer["normalizer"] or {}).get("normalizers", [])]
    split, *rest = (tokenizer["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    keeps_matches = split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"]
    byte_level = [(r["type"], r.get("add_prefix_space"), r.get("use_regex")) for r in rest] == [("ByteLevel", False, False)]
    if normal == ["NFC", "Replace", "Lowercase"] and keeps_matches and byte_level and tokenizer["model"]["type"] == "BPE":
        return regex.compile(split["pattern"]["Regex"]) if "Regex" in split["pattern"] else None
    return None


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words across white space, each distinct word once.

    Most words hold only ``_PLAIN`` characters. If the tokenizer lower-cases, splits by
    one pattern and merges bytes, these are split here by its pattern, and each
    distinct piece goes straight to its merges. All other words go through the
    whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.alphabet = self.tokenizer.get_vocab_size(with_added_tokens=True)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.pattern = _split_pattern(json.loads(self.tokenizer.to_str()))
        self.known = Remembered(self._encode_word, REMEMBERED)
        self.pieces = Remembered(self._encode_piece, REMEMBERED)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if self.pattern is None or not _PLAIN(text) or self.special.search(text):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join([self.pieces[piece] for piece in self.pattern.findall(text.lower())])

    def _encode_piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return _packed([t.id for t in self.tokenizer.model.tokenize(letters)])

    def encode(self, texts: list[bytes], end: int) -> list[bytes]:
        """For each text its ids and then ``end``, as little-endian 32-bit numbers."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
        last = _packed([end])
        return [b"".join(map(self.known.__getitem__, text.split())) + last for text in texts]


@dataclass(frozen=True)
class Grammar:
    """``rules[i]`` is the pair that symbol ``alphabet + i`` stands for, ``expansions[i]`` its number of ids."""

    alphabet: int
    rules: np.ndarray
    expansions: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray, alphabet: int) -> Grammar:
    """Replace frequent pairs by new symbols until a pass saves less than ``WORTH``."""
    symbols, rules, lengths = ids.astype(np.uint64), [np.empty((0, 2), dtype=np.uint64)], np.ones(alphabet, dtype=np.int64)
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(np.append(starts, len(ordered)))
        often = counts >= FREQUENT
        frequent = ordered[starts[often]][np.argsort(counts[often], kind="stable")]
        if not len(frequent):
            break
        # A small hash table from pair to rule; where pairs share a slot, the most frequent gets it in this pass.
        slot = lambda x: (x * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        table = np.zeros(1 << _TABLE_BITS, dtype=np.int64)
        table[slot(frequent)] = np.arange(len(frequent))
        rule = table[slot(pairs)]
        at = np.flatnonzero(frequent[rule] == pairs)
        # of neighbouring pairs that overlap, every other one is replaced
        run = np.concatenate([[True], np.diff(at) > 1])
        first = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - first) % 2 == 0]
        used = np.flatnonzero(np.bincount(rule[at], minlength=len(frequent)))
        new = np.zeros(len(frequent), dtype=np.int64)
        new[used] = np.arange(len(used))
        before = len(symbols)
        symbols[at] = (len(lengths) + new[rule[at]]).astype(np.uint64)
        symbols = np.delete(symbols, at + 1)
        left, right = frequent[used] >> np.uint64(32), frequent[used] & np.uint64(0xFFFFFFFF)
        rules.append(np.stack([left, right], axis=1))
        lengths = np.concatenate([lengths, lengths[left.astype(np.int64)] + lengths[right.astype(np.int64)]])
        if before - len(symbols) < WORTH * before:
            break
    return Grammar(alphabet, np.concatenate(rules).astype("<u4"), lengths[alphabet:].astype("<u4"), symbols.astype("<u4"))


def decode_range(grammar: Grammar, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` - 1 of a shard; only symbols that overlap them are expanded."""
    lengths = np.concatenate([np.ones(grammar.alphabet, dtype=np.int64), grammar.expansions.astype(np.int64)])
    symbols = grammar.symbols.astype(np.int64)
    ends = np.cumsum(lengths[symbols])
    first, last = np.searchsorted(ends, [start, end - 1], side="right")
    skipped = start - (ends[first - 1] if first else 0)
    symbols = symbols[first : last + 1]
    while len(at := np.flatnonzero(symbols >= grammar.alphabet)):
        pairs = grammar.rules[symbols[at] - grammar.alphabet].astype(np.int64)
        symbols[at] = pairs[:, 0]
        symbols = np.insert(symbols, at + 1, pairs[:, 1])
    return symbols[skipped : skipped + end - start].astype("<u4")


def write_token_files(df: DataFrame, encoder: WordEncoder, path: str, end: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write shards to ``path``, in ascending order of ``key``.

    Rows without a key come first and are written with key NULL. A NULL text is
    empty: its only id is ``end``.
    """
    shared = df.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        coded: list[bytes] = []
        size = 0

        def closed() -> pa.RecordBatch:
            g = compress(np.frombuffer(b"".join(coded), dtype="<u4"), shared.value.alphabet)
            row = [part, shard, keys, [len(c) // 4 for c in coded], g.alphabet, g.rules.tobytes(), g.expansions.tobytes(), g.symbols.tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), *[pa.binary()] * 3]
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], type=k) for v, k in zip(row, kinds)], names=names)

        for batch in slices(batches, text):
            for k, ids in zip(batch.column(key).to_pylist(), shared.value.encode(texts_of(batch, text), end)):
                keys.append(k)
                coded.append(ids)
                size += len(ids) // 4
                if size >= SHARD_IDS:
                    yield closed()
                    keys, coded, size, shard = [], [], 0, shard + 1
        if keys:
            yield closed()

    ordered = df.select(F.col(key).cast("long").alias(key), text).repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(run, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, digest=lambda ids: zlib.crc32(ids.tobytes())) -> DataFrame:
    """Per document of the files: key, start (ids of all documents before it), n_tokens and a digest of its ids."""
    files = spark.read.parquet(path)
    count = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, x: total + x)
    shards = files.select("part", "shard", count.alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = shards.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = shards.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("shard_start")).join(parts, "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                numbers = lambda name: np.frombuffer(row[name], dtype="<u4")
                grammar = Grammar(row["alphabet"], numbers("rules").reshape(-1, 2), numbers("expansions"), numbers("symbols"))
                ends = np.cumsum(row["lengths"])
                ids = decode_range(grammar, 0, int(ends[-1]))
                begins = ends - row["lengths"]
                columns = [
                    pa.array([row["part"]] * len(ends), type=pa.int32()),
                    pa.array([row["shard"]] * len(ends), type=pa.int32()),
                    pa.array(row["keys"], type=pa.int64()),
                    pa.array(begins, type=pa.int64()),
                    pa.array(row["lengths"], type=pa.int64()),
                    pa.array([digest(ids[b:e]) for b, e in zip(begins, ends)], type=pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "shard", "key", "at", "n_tokens", "digest"])

    documents = files.mapInArrow(run, "part int, shard int, key long, at long, n_tokens long, digest long")
    return documents.join(starts, ["part", "shard"]).select("key", (F.col("part_start") + F.col("shard_start") + F.col("at")).alias("start"), "n_tokens", "digest")


def store_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' ids in compressed shards, and return what is read back from them."""
    encoder = WordEncoder(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = fresh_folder(spark, "tokens")
    write_token_files(read_documents(spark, folder), encoder, path, end=2)
    return read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.col("digest").alias("ids_crc32"))
