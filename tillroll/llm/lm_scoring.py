"""Score texts with an n-gram language model held in Elias-Fano tries.

The model has every n-gram of the training texts. It is split by the hash of the
first word into shards of about ``SHARD_TOKENS`` tokens, so each worker holds one
shard at a time, however large the corpus; n-grams of three or more words are split
by the first two where the first is very frequent. Texts are grouped
into blocks. A block sends its distinct n-grams to their shards, with how often they
occur in its training texts; a shard builds its tries from these counts, looks the
n-grams up and sends one byte for each back to the block.

Words that make up at least ``WORD_SHARE`` of the tokens get numbers, at most
1 / share of them; within n-grams all others go by a hash. Probabilities are
smoothed by interpolated absolute discounting, so those of all words after a context
sum to one.

A level of a trie has rising pointers from each context to its children, and the
children's word numbers made rising by adding what precedes their context, both in
Elias-Fano code. A child is found by searching for the successor of its word
relative to its context.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import id_remainder, read_documents, slices, texts_of
from tillroll.llm.elias_fano import EliasFano
from tillroll.session import fresh_folder, materialize, remove_folder

ORDER = 3
WORD_SHARE = 1e-6
DISCOUNT = 0.5
BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 20
HEAVY_PART = 1 / 8  # of a shard's tokens; what follows a more frequent word is split further
END = b"\n"  # stands for the end of a text; no word holds a line feed
_COUNTED_AT_ONCE = 500_000
_FOUND_AT_ONCE = 1 << 14  # few enough to stay in the processor's cache


def pack(arrays: list[np.ndarray]) -> bytes:
    """Arrays of numbers, compressed; bytes of equal weight stand together, as they resemble each other."""
    head = " ".join(f"{a.dtype.str}:{len(a)}" for a in arrays).encode()
    raw = b"".join([head, b"\n", *(a.view(np.uint8).reshape(-1, a.itemsize).T.tobytes() for a in arrays)])
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(data: bytes) -> list[np.ndarray]:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    at, arrays = raw.index(b"\n") + 1, []
    for kind, n in (x.split(":") for x in raw[: at - 1].decode().split()):
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(raw, np.uint8, int(n) * width, at).reshape(width, -1)
        arrays.append(np.ascontiguousarray(planes.T).reshape(-1).view(kind))
        at += int(n) * width
    return arrays


def _joined(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b" ".join(words), dtype=np.uint8)


def _parted(joined: np.ndarray) -> list[bytes]:
    return joined.tobytes().split(b" ") if len(joined) else []


@dataclass
class Level:
    """The n-grams of one length, by the number of their context and their last word."""

    pointers: EliasFano
    words: EliasFano

    @classmethod
    def of(cls, keys: np.ndarray, contexts: int) -> Level:
        """From sorted distinct ``context << 32 | word``, where there are so many contexts."""
        of, words = keys >> 32, keys & 0xFFFFFFFF
        pointers = np.searchsorted(of, np.arange(contexts + 1))
        last = np.where(pointers[1:] > pointers[:-1], words[np.maximum(pointers[1:] - 1, 0)] + 1, 0)
        return cls(EliasFano.of(pointers), EliasFano.of(words + 1 + (np.cumsum(last) - last)[of]))

    def children(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The n-gram that continues each context with the word, or -1; so too for context -1."""
        found = np.full(len(contexts), -1)
        some = np.flatnonzero(contexts >= 0)
        begin, end = self.pointers.get(contexts[some]), self.pointers.get(contexts[some] + 1)
        full = end > begin
        some, begin, end = some[full], begin[full], end[full]
        if len(some):
            sought = words[some] + 1 + np.where(begin > 0, self.words.get(np.maximum(begin - 1, 0)), 0)
            at = self.words.successor(sought)
            inside = at < end
            inside[inside] = self.words.get(at[inside]) == sought[inside]
            found[some[inside]] = at[inside]
        return found


def _quantise(values: np.ndarray, absent: float) -> tuple[np.ndarray, np.ndarray]:
    """One byte per value, and the mean of the values that share each byte; bins hold equally many values.

    Byte 0, which is also put last for index -1, stands for ``absent``.
    """
    edges = np.unique(np.quantile(values, np.linspace(0, 1, 256)[1:-1]))
    codes = np.searchsorted(edges, values, side="right") + 1
    sums, counts = np.bincount(codes, values, 256), np.bincount(codes, minlength=256)
    means = sums / np.maximum(counts, 1)
    means[0] = absent
    return np.append(codes, 0).astype(np.uint8), means


class Trie:
    """The n-grams of one length, with a level for each of their words but the first.

    ``share`` and ``rest`` index 256 values each: an n-gram's discounted share of
    its context, and what discounting leaves of a context for shorter ones.
    """

    def __init__(self, columns: list[np.ndarray], counts: np.ndarray, words: int) -> None:
        """``columns`` has the first, second, ... word of each n-gram, all below ``words``; n-grams may repeat."""
        self.levels, nodes, size = [], columns[0], words
        for column in columns[1:]:
            keys, found = np.unique(nodes << 32 | column, return_inverse=True)
            self.levels.append(Level.of(keys, size))
            above, nodes, size = size, found, len(keys)
        counts, contexts = np.bincount(nodes, counts, size), keys >> 32
        totals = np.bincount(contexts, counts, above)
        self.share, self.shares = _quantise((counts - DISCOUNT) / totals[contexts], 0.0)
        # a number that is no context leaves everything to the shorter ones
        kinds = np.bincount(contexts, minlength=above)
        self.rest, self.rests = _quantise(np.where(kinds > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1.0), 1.0)

    def find(self, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of each n-gram's share and of its context's rest."""
        share, rest = (np.empty(len(columns[0]), dtype=np.uint8) for _ in range(2))
        for begin in range(0, len(share), _FOUND_AT_ONCE):
            own = slice(begin, begin + _FOUND_AT_ONCE)
            contexts = columns[0][own]
            for level, column in zip(self.levels[:-1], columns[1:-1]):
                contexts = level.children(contexts, column[own])
            share[own], rest[own] = self.share[self.levels[-1].children(contexts, columns[-1][own])], self.rest[contexts]
        return share, rest


@dataclass(frozen=True)
class Vocabulary:
    """Numbers of the frequent words, most frequent first, and what smoothing needs to know of all."""

    numbers: dict[bytes, int]
    counts: np.ndarray
    tokens: int
    distinct: int

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1))


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of every lower-cased word and of the end of text; a NULL text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), type=pa.binary()), pa.array(list(counts.values()), type=pa.int64())], names=["word", "n"])

        for part in slices(batches, text):
            for t in texts_of(part, text):
                counts.update(t.lower().split())
            counts[END] += len(part)
            if len(counts) > _COUNTED_AT_ONCE:
                yield counted()
                counts.clear()
        yield counted()

    return texts.select(text).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    found = counts.where(F.col("n") >= WORD_SHARE * tokens).toArrow()
    n = found["n"].to_numpy()
    order = np.argsort(-n, kind="stable")
    words = found["word"].to_pylist()
    return Vocabulary({bytes(words[i]): k for k, i in enumerate(order)}, n[order], tokens, distinct)


def number_tokens(df: DataFrame, vocabulary: Vocabulary, key: str, train: str, text: str) -> DataFrame:
    """Blocks of rows: (block, keys, train, tokens). ``tokens`` packs the numbers of a block's words, the lengths of its texts and its other words.

    The other words are numbered by their place, after those of the vocabulary.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary.numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, block = shared.value, TaskContext.get().partitionId() << 32
        keys, trains, ids, others, size = [], [], [], {}, 0

        def numbered() -> pa.RecordBatch:
            tokens = pack([np.concatenate(ids), np.array([len(x) for x in ids]), _joined(list(others))])
            listed = [pa.ListArray.from_arrays(pa.array([0, len(x)], type=pa.int32()), x) for x in (pa.concat_arrays(keys), pa.concat_arrays(trains))]
            return pa.RecordBatch.from_arrays([pa.array([block]), *listed, pa.array([tokens], type=pa.binary())], names=["block", "keys", "train", "tokens"])

        for part in slices(batches, text):
            if size >= BLOCK_TOKENS:
                yield numbered()
                block += 1
                keys, trains, ids, others, size = [], [], [], {}, 0
            for t in texts_of(part, text):
                words = t.lower().split()
                words.append(END)
                own = np.fromiter(map(numbers.get, words, repeat(-1)), dtype=np.int32, count=len(words))
                for i in np.flatnonzero(own < 0).tolist():
                    own[i] = len(numbers) + others.setdefault(words[i], len(others))
                ids.append(own)
                size += len(own)
            keys.append(part.column(key))
            trains.append(part.column(train))
        if ids:
            yield numbered()

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, train, text).mapInArrow(run, f"block long, keys array<{kind}>, train array<boolean>, tokens binary")


def _hashes(words: list[bytes]) -> np.ndarray:
    """48 bits for each word: they only tell words apart within a shard, whose size is fixed."""
    digests = b"".join([hashlib.blake2b(w, digest_size=8).digest() for w in words])
    return np.frombuffer(digests, dtype="<i8") & np.int64((1 << 48) - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    return x * np.uint64(0x9E3779B97F4A7C15) ^ x >> np.uint64(31)


class Block:
    """A block's tokens and distinct n-grams, in the order in which they are sent to the shards.

    An n-gram goes to the shard of its first word, so that one list of its contexts
    serves all lengths. The first ``heavy`` words are too frequent for that: what
    follows one of them and a second word goes to a shard of these two.
    """

    def __init__(self, tokens: bytes, train: np.ndarray, numbered: int, heavy: int, shards: int, order: int) -> None:
        self.ids, self.lengths, others = unpack(tokens)
        self.others, self.numbered, self.heavy, self.shards, self.order = _parted(others), numbered, heavy, shards, order
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.trained = np.repeat(train, self.lengths)
        self.hashes = _hashes(self.others)
        self.mixed = _mixed(np.concatenate([np.arange(numbered), self.hashes]).astype(np.uint64) + np.uint64(1))

    def _shard(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes ^ hashes >> np.uint64(29)) % np.uint64(self.shards)).astype(np.int32)

    def _by_shard(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order that brings what belongs to each shard together, and where each shard starts."""
        return np.argsort(shard, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(shard, minlength=self.shards))])

    def other_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(order, starts of shards, counts in training texts) of the other words."""
        used = self.ids[self.trained & (self.ids >= self.numbered)] - self.numbered
        return *self._by_shard(self._shard(self.mixed[self.numbered :])), np.bincount(used, minlength=len(self.others))

    def ngrams(self) -> Iterator[tuple]:
        """For each length from 2: (order, starts of shards, contexts, last words, counts in training texts, tokens that end one, its number).

        A context is a word for length 2, then the number of an n-gram one shorter.
        """
        place = np.arange(len(self.ids)) - np.repeat(self.starts, self.lengths)
        ids = self.ids.astype(np.int64)
        nodes, shard = ids, self._shard(self.mixed)
        for n in range(2, self.order + 1):
            ends = np.flatnonzero(place >= n - 1)
            keys, found = np.unique(nodes[ends - 1] << 32 | ids[ends], return_inverse=True)
            contexts, words = keys >> 32, (keys & 0xFFFFFFFF).astype(np.int32)
            counts, shard = np.bincount(found[self.trained[ends]], minlength=len(keys)), shard[contexts]
            numbers = np.arange(len(keys))
            if n == 2 < self.order:
                # heavy words' pairs are listed again, uncounted, where what follows them goes
                again = np.flatnonzero(contexts < self.heavy)
                numbers[again] = len(keys) + np.arange(len(again))
                shard = np.concatenate([shard, self._shard(_mixed(self.mixed[contexts[again]] + self.mixed[words[again]]))])
                contexts, words = (np.concatenate([x, x[again]]) for x in (contexts, words))
                counts = np.concatenate([counts, np.zeros(len(again), dtype=counts.dtype)])
            yield *self._by_shard(shard), contexts, words, counts, ends, found
            nodes = np.full(len(ids), -1)
            nodes[ends] = numbers[found]

    def requests(self) -> Iterator[tuple[int, bytes]]:
        """For each shard its other words with their counts, and its n-grams with theirs.

        Pairs are sent with their first words, longer n-grams as so many for each context.
        """
        parts: list[list[np.ndarray]] = [[] for _ in range(self.shards)]
        order, starts, counts = self.other_words()
        for part, a, b in zip(parts, starts, starts[1:]):
            part += [_joined([self.others[i] for i in order[a:b]]), counts[order[a:b]].astype(np.int32)]
        # a first word is at home in its shard, so its place among the words sent there names it
        first = np.arange(self.numbered + len(self.others), dtype=np.int32)
        first[self.numbered + order] = self.numbered + np.arange(len(order)) - np.repeat(starts[:-1], np.diff(starts))
        by_hash = np.argsort(self.hashes)
        hashes, rank = self.hashes[by_hash], np.empty(len(by_hash), dtype=np.int32)
        rank[by_hash] = np.arange(len(by_hash))
        above = None
        for order, starts, contexts, words, counts, _, _ in self.ngrams():
            if above is None:
                heads, cuts = first[contexts[order]], starts
            else:
                heads, cuts = np.bincount(contexts, minlength=len(above[0]))[above[0]].astype(np.int32), above[1]
            words, counts = words[order], counts[order].astype(np.int32)
            for shard, part in enumerate(parts):
                head, own = heads[cuts[shard] : cuts[shard + 1]], words[starts[shard] : starts[shard + 1]]
                other = own >= self.numbered
                used, places = np.unique(rank[own[other] - self.numbered], return_inverse=True)
                own[other] = self.numbered + places
                # first words and hashes rise, so their steps pack better
                part += [np.diff(head, prepend=np.int32(0)) if above is None else head, own, np.diff(hashes[used], prepend=0), counts[starts[shard] : starts[shard + 1]]]
            above = order, starts
        return ((shard, pack(part)) for shard, part in enumerate(parts) if any(map(len, part)))

    def probabilities(self, answers: dict[int, list[np.ndarray]], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every token: whether training has it, its probability alone, and that after its context."""
        order, starts, _ = self.other_words()
        counts = np.concatenate([vocabulary.counts, np.zeros(len(self.others), dtype=np.int64)])
        for shard, answer in answers.items():
            counts[self.numbered + order[starts[shard] : starts[shard + 1]]] = answer[0]
        alone = vocabulary.probability(counts)[self.ids]
        score = alone.copy()
        for n, (order, starts, _, _, _, ends, found) in enumerate(self.ngrams()):
            share, rest = np.zeros(len(order)), np.ones(len(order))
            for shard, answer in answers.items():
                codes, values, rest_codes, rests = answer[1 + 4 * n : 5 + 4 * n]
                own = order[starts[shard] : starts[shard + 1]]
                share[own], rest[own] = values[codes], rests[rest_codes]
            score[ends] = share[found] + rest[found] * score[ends]
        return counts[self.ids] > 0, alone, score


def _renumbered(words: np.ndarray, numbered: int, places: np.ndarray) -> np.ndarray:
    """A request's words by the shard's numbers: its k-th other word has the k-th of ``places``."""
    words = words.astype(np.int64)
    other = words >= numbered
    words[other] = numbered + places[words[other] - numbered]
    return words


def answer_requests(requests: list[bytes], numbered: int, order: int) -> list[bytes]:
    """Build a shard's counts and tries from all requests to it, and look up what each asks for.

    An answer has the counts of the other words, then for each length the bytes
    and values of shares and of rests.
    """
    asked = [unpack(r) for r in requests]
    index: dict[bytes, int] = {}
    named = [np.array([index.setdefault(w, len(index)) for w in _parted(a[0])], dtype=np.int64) for a in asked]
    totals = np.bincount(np.concatenate(named), np.concatenate([a[1] for a in asked]), len(index)).astype(np.int64)
    answers = [[totals[own]] for own in named]
    own_hashes, others = _hashes(list(index)), [[np.cumsum(h) for h in a[4::4]] for a in asked]
    hashes = np.unique(np.concatenate([own_hashes, *(h for own in others for h in own)]))
    contexts = [_renumbered(np.cumsum(a[2]), numbered, np.searchsorted(hashes, own_hashes[own])) for a, own in zip(asked, named)]
    columns = [np.arange(numbered + len(hashes))]
    for n in range(2, order + 1):
        parts = [a[4 * n - 6 : 4 * n - 2] for a in asked]
        if n > 2:
            contexts = [np.repeat(own, heads) for own, (heads, *_) in zip(contexts, parts)]
        words = [_renumbered(own, numbered, np.searchsorted(hashes, given[n - 2])) for (_, own, _, _), given in zip(parts, others)]
        # blocks share most of their n-grams, so each is looked up once for all of them
        keys, places = np.unique(np.concatenate(contexts) << 32 | np.concatenate(words), return_inverse=True)
        columns = [*(c[keys >> 32] for c in columns), keys & 0xFFFFFFFF]
        counts = np.bincount(places, np.concatenate([c for *_, c in parts]), len(keys))
        trained = counts > 0
        if trained.any():
            trie = Trie([c[trained] for c in columns], counts[trained], numbered + len(hashes))
            (share, rest), shares, rests = trie.find(columns), trie.shares, trie.rests
        else:
            share = rest = np.zeros(len(counts), dtype=np.uint8)
            shares, rests = np.zeros(1), np.ones(1)
        contexts = np.split(places, np.cumsum([len(own) for own in words])[:-1])
        for answer, own in zip(answers, contexts):
            answer += [share[own], shares.astype(np.float32), rest[own], rests.astype(np.float32)]
    return [pack(a) for a in answers]


def score_texts(df: DataFrame, train: str, key: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """Score every text with a model of the rows where the boolean column ``train`` is true.

    Returns ``key``, ``train``, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (each token alone) and score (with its
    context), both log10 probabilities. A NULL text is empty. Repeated rows are
    scored one by one.
    """
    folder = fresh_folder(df.sparkSession, "words")
    count_words(df.where(train), text).write.parquet(folder)
    vocabulary = read_vocabulary(df.sparkSession.read.parquet(folder))
    remove_folder(df.sparkSession, folder)
    numbered, shards = len(vocabulary.numbers), vocabulary.tokens // SHARD_TOKENS + 1
    heavy = int((vocabulary.counts > HEAVY_PART * SHARD_TOKENS).sum())
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(train), F.lit(False)).alias("train"), F.col(text).alias("text"))
    blocks = materialize(number_tokens(rows, vocabulary, "key", "train", "text"), "tokens")
    shared = df.sparkSession.sparkContext.broadcast((vocabulary.counts, vocabulary.tokens, vocabulary.distinct))
    opened = lambda row: Block(row["tokens"], np.array(row["train"], dtype=bool), numbered, heavy, shards, order)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for shard, request in opened(row).requests():
                    yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([row["block"]]), pa.array([request], type=pa.binary())], names=["shard", "block", "data"])

    def answer(asked: pa.Table) -> pa.Table:
        answers = answer_requests(asked["data"].to_pylist(), numbered, order)
        return pa.table({"shard": asked["shard"], "block": asked["block"], "data": pa.array(answers, type=pa.binary())})

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        block = opened(own.select(["tokens", "train"]).to_pylist()[0])
        given = {shard: unpack(data) for shard, data in zip(answers["shard"].to_pylist(), answers["data"].to_pylist())}
        known, alone, score = block.probabilities(given, Vocabulary({}, *shared.value))
        sums = [np.add.reduceat(x, block.starts) for x in (known.astype(np.int64), np.log10(alone), np.log10(score))]
        flat = [own[c].combine_chunks().flatten() for c in ("keys", "train")]
        return pa.table([*flat, pa.array(block.lengths), *map(pa.array, sums)], names=["key", "train", "n_tokens", "n_known", "base_score", "score"])

    fields = "shard long, block long, data binary"
    answers = blocks.select("block", "train", "tokens").mapInArrow(ask, fields).groupBy("shard").applyInArrow(answer, fields)
    kind = df.schema[key].dataType.simpleString()
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, f"key {kind}, train boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("key").alias(key), F.col("train").alias(train), "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them; the rest, by the hash of the id, are held out."""
    documents = read_documents(spark, folder).select("doc_id", "text", (id_remainder(F.col("doc_id"), 10) != 0).alias("train"))
    scored = score_texts(documents, "train")
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
