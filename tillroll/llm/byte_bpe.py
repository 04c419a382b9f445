"""Byte-level BPE in two tiers: a minimal perfect hash of the vocabulary, then merging.

A pre-token that is in the vocabulary is resolved by one probe of a minimal
perfect hash. Any other is split into bytes held in a linked list, whose pairs
are merged in order of rank with a heap. Results equal those of the usual
rank-file tokenizers. The rank file is read on the driver and broadcast; its
size is that of the vocabulary.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType
from xxhash import xxh3_64_intdigest

from tillroll.llm.batches import Remembered, add_columns, ragged, read_documents, slices

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_split = regex.compile(SPLIT).findall
_cut_carefully = re.compile(r"(?<=\S) ").split
_SPACE_AFTER_SPACE = [c + " " for c in map(chr, range(0x3001)) if c.isspace()]
_REMEMBERED = 1_000_000  # runs whose ids a worker keeps


def _cut(text: str) -> list[str]:
    """The text cut at each space that follows a character that isn't white space."""
    if any(pair in text for pair in _SPACE_AFTER_SPACE):
        return _cut_carefully(text)
    return text.split(" ")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


class PerfectHash:
    """A minimal perfect hash: n keys to the slots 0 to n - 1, with the key's rank in its slot.

    Keys are dealt into small buckets; starting with the fullest, each bucket
    gets the first displacement that sends its keys to free slots.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = n = max(1, len(ranks))
        self.buckets = n // 2 + 1
        self.keys: list[bytes | None] = [None] * n
        self.ranks = [-1] * n
        self.displacements = [0] * self.buckets
        dealt: list[list[tuple[int, bytes]]] = [[] for _ in range(self.buckets)]
        for key in ranks:
            hashed = xxh3_64_intdigest(key)
            dealt[hashed % self.buckets].append((hashed >> 20, key))
        for b in sorted(range(self.buckets), key=lambda b: -len(dealt[b])):
            if not dealt[b]:
                break
            d = 0
            while True:
                slots = [self._slot(h, d) for h, _ in dealt[b]]
                if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                    break
                d += 1
            self.displacements[b] = d
            for slot, (_, key) in zip(slots, dealt[b]):
                self.keys[slot], self.ranks[slot] = key, ranks[key]

    def _slot(self, hashed: int, displacement: int) -> int:
        return ((hashed ^ (displacement * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 >> 24 & 0xFFFFFFFFFF) % self.size

    def get(self, key: bytes) -> int:
        """The key's rank, or -1 if it isn't in the vocabulary."""
        hashed = xxh3_64_intdigest(key)
        slot = self._slot(hashed >> 20, self.displacements[hashed % self.buckets])
        return self.ranks[slot] if self.keys[slot] == key else -1


class ByteBPE:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.whole = PerfectHash(ranks)
        self.known = Remembered(self._encode_run, _REMEMBERED)  # by the text that follows a space
        by_rank = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            by_rank[rank] = token
        self.lengths = np.array([len(t) for t in by_rank], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(by_rank), dtype=np.uint8)

    def merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked pair, leftmost first, until no pair is in the vocabulary."""
        rank, n = self.ranks.get, len(piece)
        # A part starts at i and ends where the next one starts; 0 marks a start that was merged away.
        end = list(range(1, n + 1))
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, to = heappop(heap)
            j = end[i]
            if not j or j == n or end[j] != to:
                continue  # one of the two parts has changed since
            end[i], end[j], before[to] = to, 0, i
            if to < n and (r := rank(piece[i : end[to]])) is not None:
                heappush(heap, (r, i, end[to]))
            h = before[i]
            if h >= 0 and (r := rank(piece[h:to])) is not None:
                heappush(heap, (r, h, to))
        parts, i = [], 0
        while i < n:
            parts.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return parts

    def _encode_piece(self, piece: str) -> bytes:
        raw = piece.encode()
        rank = self.whole.get(raw)
        return _packed([rank] if rank >= 0 else self.merge(raw))

    def _encode_run(self, run: str) -> bytes:
        """The ids of text that follows a space, with that space."""
        # a piece that is only part of the run, such as the word before a comma, may be known from elsewhere
        shorter = lambda piece: piece[0] == " " and len(piece) <= len(run)
        return b"".join([self.known[p[1:]] if shorter(p) else self._encode_piece(p) for p in _split(" " + run)])

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers, found run by run.

        No pre-token continues across the start of white space, so the text can be
        cut at each space that follows another character, and the ids of a run
        looked up if the worker has met it before.
        """
        first, *runs = _cut(text)
        return b"".join([*map(self._encode_piece, _split(first)), *map(self.known.__getitem__, runs)])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and the length of each id's part."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.bytes[at], lengths


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: base64 of a token's bytes and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode(df: DataFrame, coder: ByteBPE, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``. A NULL or empty text has no ids; bytes that aren't UTF-8 are encoded as U+FFFD."""
    shared = df.sparkSession.sparkContext.broadcast(coder)

    def compute(texts: list[bytes]) -> list:
        ids = [shared.value.encode(t.decode("utf-8", "replace")) for t in texts]
        return [ragged(np.frombuffer(b"".join(ids), dtype="<i4"), np.array([len(x) // 4 for x in ids]), pa.int32())]

    return add_columns(df, text, [StructField("token_ids", ArrayType(IntegerType()))], compute, keep)


def decode(df: DataFrame, coder: ByteBPE, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the ids stand for. NULL or no ids give no bytes.

    A column named ``decoded`` is replaced. An id outside the vocabulary fails the job.
    """
    shared = df.sparkSession.sparkContext.broadcast(coder)
    kept = [c for c in df.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, ids, 1 << 20):
            lists = part.column(ids)
            flat, lengths = shared.value.decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
            offsets = np.concatenate([[0], np.cumsum(lengths)])[ends].astype(np.int32)
            decoded = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), decoded], names=[*kept, "decoded"])

    schema = StructType([df.schema[c] for c in kept] + [StructField("decoded", BinaryType())])
    return df.select(*kept).mapInArrow(run, schema)


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both.

    ``tokenizers`` is the folder of the rank file; default: ``TOKENIZER_DIR``.
    """
    coder = ByteBPE(read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    decoded = decode(encode(read_documents(spark, folder), coder, keep=["doc_id"]), coder)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
