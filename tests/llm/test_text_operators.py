"""Each text operator against a plain version of what it computes, on odd rows and on none."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, divergence_quality, hash_tree, language_id, license_templates, lm_scoring, mixing, repair_store, simhash_dedup
from tillroll.llm.batches import id_remainder
from tillroll.llm.elias_fano import EliasFano
from tillroll.session import fresh_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return (text or "").encode().lower().split()


def test_elias_fano_finds_what_a_sorted_search_finds():
    rng = np.random.default_rng(1)
    for n, top in ((1, 1), (1, 1000), (1000, 10**9), (1000, 900), (70, 10**12)):
        values = np.sort(rng.integers(0, top, n))
        coded = EliasFano.of(values)
        sought = np.concatenate([values, rng.integers(0, top + top // 10 + 2, 500)])
        assert (coded.get(np.arange(n)) == values).all()
        assert (coded.successor(sought) == np.searchsorted(values, sought)).all()


def test_scores_of_single_tokens_are_exact_and_context_helps(odd, odd_rows, empty):
    marked = odd.withColumn("train", id_remainder(F.col("doc_id"), 10) != 0)
    got = lm_scoring.score_texts(marked, "train").collect()
    train = [r for r in odd_rows if zlib.crc32(str("" if r[0] is None else r[0]).encode()) % 10]
    counts = Counter(w for r in train for w in [*words(r[1]), b"\n"])
    total, spread = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    base = lambda t: sum(math.log10((counts[w] + 0.1) / spread) for w in [*words(t), b"\n"])
    want = sorted((str(r[0]), len(words(r[1])) + 1, round(base(r[1]), 5)) for r in odd_rows)
    assert sorted((str(r["doc_id"]), r["n_tokens"], round(r["base_score"], 5)) for r in got) == want
    assert {r["train_tokens"] for r in got} == {total}
    assert sum(r["score"] for r in got) > sum(r["base_score"] for r in got)
    assert lm_scoring.score_texts(empty.withColumn("train", F.lit(True)), "train").count() == 0


@pytest.mark.parametrize("share", [1e-6, 0.05])
def test_scores_equal_a_plain_model_of_all_ngrams(spark, monkeypatch, share):
    """With the greater share most words have no number; with small shards n-grams are spread over many."""
    monkeypatch.setattr(lm_scoring, "WORD_SHARE", share)
    monkeypatch.setattr(lm_scoring, "SHARD_TOKENS", 100_000)
    train = ["a b a c a b", "b a b c", "c a b"] * 20 + ["rare pair of words"] * 2 + ["x y " * 150_000]
    asked = ["a b", "a b a", "a b b", "a b c", "a b new", "a rare pair of cards", "x y x", "y x x new y", ""]
    texts = spark.createDataFrame([(i, t, i < len(train)) for i, t in enumerate(train + asked)], "doc_id bigint, text string, train boolean")
    follow = {}
    for t in train:
        tokens = [*t.split(), "\n"]
        for i, w in enumerate(tokens):
            for n in range(min(i, 2) + 1):
                follow.setdefault(tuple(tokens[i - n : i]), Counter())[w] += 1
    total, distinct = sum(follow[()].values()), len(follow[()])

    def probability(context, w):
        if not context:
            return (follow[()][w] + 0.1) / (total + 0.1 * (distinct + 1))
        shorter, seen = probability(context[1:], w), follow.get(context)
        return shorter if seen is None else (max(seen[w] - 0.5, 0) + 0.5 * len([x for x in seen.values() if x]) * shorter) / sum(seen.values())

    for context in (("a", "b"), ("rare", "pair"), ("b",)):
        assert abs(sum(probability(context, w) for w in [*follow[()], "new"]) - 1) < 1e-9
    got = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(texts, "train").collect()}
    for i, t in enumerate(asked, len(train)):
        tokens = [*t.split(), "\n"]
        want = sum(math.log10(probability(tuple(tokens[max(0, k - 2) : k]), w)) for k, w in enumerate(tokens))
        assert abs(got[i] - want) < 1e-4, t


def test_shards_are_sent_few_bytes_for_each_ngram():
    """Pairs are sent once for all lengths, and a rare first word is known to its shard by its spelling."""
    rng = np.random.default_rng(3)
    numbered, rare, texts, size = 2000, 20_000, 100, 2000
    ids = (rng.zipf(1.3, texts * size) - 1).astype(np.int32)
    others = (ids < 0) | (ids >= numbered)
    ids[others] = numbered + rng.integers(0, rare, others.sum())
    spelled = np.frombuffer(b" ".join(b"w%d" % i for i in range(rare)), dtype=np.uint8)
    tokens = lm_scoring.pack([ids, np.full(texts, size), spelled])
    block = lm_scoring.Block(tokens, np.ones(texts, dtype=bool), numbered=numbered, heavy=5, shards=8, order=3)
    rows = ids.reshape(texts, size).tolist()
    ngrams = sum(len({tuple(row[i : i + n]) for row in rows for i in range(size - n + 1)}) for n in (2, 3))
    assert sum(len(data) for _, data in block.requests()) < 3.6 * ngrams


def test_near_duplicates_equal_all_pairs(odd, odd_rows, empty):
    got = {(r["doc_id"], r["fingerprint"] & (1 << 64) - 1): r["component_id"] for r in simhash_dedup.group_near_duplicates(odd).collect()}
    prints = sorted({simhash_dedup.fingerprint((r[1] or "").encode()) for r in odd_rows})
    parent = {p: p for p in prints}

    def root(p):
        return p if parent[p] == p else root(parent[p])

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 2:
                parent[root(a)] = root(b)
    least = {}
    for r in odd_rows:
        if r[0] is not None:
            p = root(simhash_dedup.fingerprint((r[1] or "").encode()))
            least[p] = min(least.get(p, r[0]), r[0])
    assert got == {(r[0], p): least.get(root(p)) for r in odd_rows for p in [simhash_dedup.fingerprint((r[1] or "").encode())]}
    assert simhash_dedup.group_near_duplicates(empty).count() == 0
    kept = simhash_dedup.keep_one_of_each_group(odd)
    assert kept.columns == odd.columns and kept.where("doc_id between 100 and 104").count() == 0
    assert kept.where("doc_id = 3").count() == 1 and kept.where("doc_id is null").count() == 1


def test_bk_tree_links_are_those_of_all_pairs():
    rng = np.random.default_rng(2)
    values = sorted({int(v) for v in rng.integers(0, 1 << 12, 300)})
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    tree = simhash_dedup.BKTree()
    for i, v in enumerate(values):
        assert sorted(tree.near_then_add(v, 2)) == [j for j in range(i) if (values[j] ^ v).bit_count() <= 2]
    for a, b in simhash_dedup.links_within(values, 2):
        parent[root(a)] = root(b)
    assert all(root(a) == root(b) for a in values for b in values if (a ^ b).bit_count() <= 2)


def test_quality_counts(odd, odd_rows, empty):
    def counts(text):
        w = WORD.findall(text or "")
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    features = divergence_quality.text_features(odd)
    got = features.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((r[0], *counts(r[1]))) for r in odd_rows)
    assert divergence_quality.keep_good_texts(odd).columns == odd.columns
    assert divergence_quality.keep_good_texts(empty).count() == 0


def test_quality_rejects_shouting_and_keeps_prose(spark, odd_rows):
    prose = [(r[0], r[1], r[2]) for r in odd_rows[:80] if len(r[1].split()) >= 100]
    junk = [(1000 + i, t.upper().replace(" ", "!!! "), lang) for i, t, lang in prose[:3]]
    got = divergence_quality.keep_good_texts(spark.createDataFrame(prose * 3 + junk, "doc_id bigint, text string, lang string"))
    assert {r["doc_id"] for r in got.collect()} == {p[0] for p in prose}


def test_quality_holds_every_language_to_its_own_texts(spark):
    """Invented texts of words that no other language has; one language has too few for a reference."""
    rng = np.random.default_rng(6)
    prose = lambda words: " ".join(rng.choice(words.split(), 150))
    rows = [(i, prose("że nie się na jest do to z jak ale co rzeka dom ogród woda"), "pl") for i in range(30)]
    rows += [(100 + i, prose("the of and to in is that it for as river house garden water"), "en") for i in range(30)]
    rows += [(200 + i, prose("og det som en er på til av har de elv hus hage vann"), "no") for i in range(3)]
    junk = [(300, rows[0][1].upper().replace(" ", "!!! "), "pl")]
    got = divergence_quality.keep_good_texts(spark.createDataFrame(rows + junk, "doc_id bigint, text string, lang string"))
    assert {r["doc_id"] for r in got.collect()} == {r[0] for r in rows}


def test_distance_is_zero_to_itself_and_one_to_the_unlike(spark):
    row = spark.range(1).select(
        divergence_quality.js_distance(F.array(F.lit(0.25), F.lit(0.75)), [0.25, 0.75]).alias("same"),
        divergence_quality.js_distance(F.array(F.lit(1.0), F.lit(0.0)), [0.0, 1.0]).alias("unlike"),
    ).first()
    assert row["same"] == 0 and abs(row["unlike"] - 1) < 1e-12


def test_stored_token_ids_read_back(spark, odd, odd_rows, empty, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    plain = Tokenizer.from_file(path)
    folder = fresh_folder(spark, "test")
    repair_store.write_token_files(odd.where("doc_id is not null").dropDuplicates(["doc_id"]), repair_store.WordEncoder(path), folder, end=2)
    got = repair_store.read_token_files(spark, folder).orderBy("key").collect()
    start = 0
    for row, (key, text) in zip(got, sorted({r[0]: r[1] for r in odd_rows if r[0] is not None}.items()), strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert tuple(row) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    nothing = fresh_folder(spark, "test")
    repair_store.write_token_files(empty, repair_store.WordEncoder(path), nothing, end=2)
    assert repair_store.read_token_files(spark, nothing).count() == 0


def test_grammar_decodes_any_range():
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 5, 5000), np.zeros(1000), rng.integers(0, 49000, 50), np.array([7])):
        ids = ids.astype("<u4")
        grammar = repair_store.compress(ids, 50000)
        for a, b in ((0, len(ids)), (0, 1), (len(ids) // 3, len(ids) // 2 + 1)):
            assert (repair_store.decode_range(grammar, a, b) == ids[a:b]).all()
    assert len(repair_store.compress(np.zeros(1000, dtype="<u4"), 50000).symbols) < 100


def test_byte_bpe_equals_the_usual_tokenizer(odd, odd_rows, empty, tokenizers):
    import tiktoken

    ranks = byte_bpe.read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken")
    usual = tiktoken.Encoding("usual", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    coder = byte_bpe.ByteBPE(ranks)
    got = byte_bpe.decode(byte_bpe.encode(odd, coder, keep=["doc_id"]), coder).collect()
    want = sorted(str((r[0], usual.encode_ordinary(r[1] or ""), (r[1] or "").encode())) for r in odd_rows)
    assert sorted(str((r["doc_id"], list(r["token_ids"]), bytes(r["decoded"]))) for r in got) == want
    assert byte_bpe.decode(byte_bpe.encode(empty, coder), coder).count() == 0


def test_language_of_held_out_texts(odd, empty):
    model = language_id.train(odd.where("doc_id % 4 < 2"))
    got = language_id.predict(odd, model, keep=["doc_id", "lang"])
    assert got.where("doc_id < 80 and lang != lang_pred").count() == 0
    unknown = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in got.where("doc_id between 200 and 203").collect()}
    assert unknown == dict.fromkeys(range(200, 204), ("und", 0.0))
    assert language_id.predict(odd, language_id.train(empty)).where("lang_pred != 'und'").count() == 0
    kept = language_id.keep_identified(odd)
    assert kept.columns == odd.columns and kept.where("lang is null").count() == 0


def test_a_single_labelled_text_makes_no_word_telling(spark):
    rows = [(i, "plain words for all" + (" rude" if i % 4 == 0 else "")) for i in range(80)]
    rows.append((80, " ".join(f"only{k}" for k in range(500))))
    labels = spark.createDataFrame([(i, "poor" if i % 4 == 0 else "good") for i in range(80)] + [(80, "toxic")], "doc_id long, domain string")
    assert mixing.fit(spark.createDataFrame(rows, "doc_id long, text string"), labels).words == ["rude"]


def test_mixing_meets_its_targets(spark, odd, empty):
    good, bad = "plain words about rivers and gardens", "trash and scum you idiot"
    texts = spark.createDataFrame([(i, good if i % 3 else bad, "x") for i in range(300)] + [(900, None, "x"), (None, good, "x")], "doc_id bigint, text string, rate string")
    labels = spark.createDataFrame([(i, "good" if i % 3 else "toxic") for i in range(90)], "doc_id bigint, domain string")
    mixed, domains = mixing.mix(texts, labels, {"good": 0.9, "toxic": 0.1})
    sums = [mixed.agg(F.sum(F.col("n_tokens") * F.col("rate") * F.get("posterior", F.lit(k)))).first()[0] for k in range(2)]
    assert domains == ["good", "toxic"] and abs(sums[0] / sum(sums) - 0.9) < 0.01
    totals = {r["domain"]: r["after"] for r in mixing.report(mixed, domains).collect()}
    assert list(totals.values()) == pytest.approx([dict(zip(domains, sums))[d] for d in totals])
    kept = mixing.thin_to_targets(texts, labels, {"good": 0.9, "toxic": 0.1})
    assert kept.columns == texts.columns and kept.where(F.col("text") == good).count() >= 195
    assert kept.where(F.col("text") == bad).count() < 40
    twice = labels.unionByName(labels).unionByName(labels.limit(3).withColumn("domain", F.lit("toxic")))
    assert mixing.mix(texts, twice, {"good": 0.9, "toxic": 0.1})[0].count() == 302
    assert mixing.thin_to_targets(empty, labels).count() == 0
    assert mixing.thin_to_targets(odd, labels.limit(0)).count() == odd.count()


def nearest_totals(tokens, posteriors, target, most):
    """The least distance to the targets that any rates reach, by many small accelerated steps."""
    sums = (np.array(tokens)[:, None] * np.array(posteriors)).T
    step, rates = 1 / np.linalg.norm(sums, 2) ** 2, np.ones(len(tokens))
    ahead, weight = rates, 1.0
    for _ in range(20_000):
        moved = np.clip(ahead - step * sums.T @ (sums @ ahead - target), 0, most)
        weight, before = (1 + math.sqrt(1 + 4 * weight**2)) / 2, weight
        ahead, rates = moved + (before - 1) / weight * (moved - rates), moved
    return np.linalg.norm(sums @ rates - target)


@pytest.mark.parametrize("most", [None, 1.0])
@pytest.mark.parametrize("alike", [False, True])
def test_rates_are_as_near_to_the_targets_as_any(spark, most, alike):
    rng = np.random.default_rng(4)
    posteriors = [rng.dirichlet(a).tolist() for a in ([9, 0.3, 0.1],) * 240 + ([0.5, 9, 0.3],) * 30 + ([0.2, 0.5, 9],) * 30]
    posteriors = [[0.5, 0.3, 0.2]] * 300 if alike else posteriors
    tokens = rng.integers(20, 2000, 300).tolist()
    scored = spark.createDataFrame(list(zip(tokens, posteriors)), "n_tokens long, posterior array<double>")
    rate = mixing.solve_rates(scored, ["good", "poor", "toxic"], mixing.TARGET_WEIGHTS, most=most)
    rows = scored.withColumn("rate", rate).collect()
    assert all(0 <= r["rate"] <= (most or math.inf) for r in rows)
    have = np.array(tokens) @ np.array(posteriors)
    target = np.array(list(mixing.TARGET_WEIGHTS.values())) * have[0] * 1.02 / 0.92
    found = np.array([r["n_tokens"] * r["rate"] for r in rows]) @ np.array(posteriors)
    assert np.linalg.norm(found - target) <= nearest_totals(tokens, posteriors, target, most or math.inf) + 1e-3 * have.sum()


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000).withColumn("id", F.when(F.col("id") > 0, F.col("id")))
    placed = keys.select("id", *[hash_tree.shard_of(F.col("id"), hash_tree.lay_out(n)).alias(f"of_{n}") for n in (8, 9)])
    moved = placed.where("of_8 != of_9")
    assert {r[0] for r in moved.select("of_9").distinct().collect()} == {8}
    assert 0.08 < moved.count() / 20_000 < 0.14
    slots = hash_tree.add_slots(placed, "of_8", "id").groupBy("of_8").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.min("slot").alias("a"), F.max("slot").alias("b"))
    assert all(r["n"] == r["d"] == r["b"] + 1 and r["a"] == 0 for r in slots.collect())


def test_more_weight_draws_only_into_its_subtree(spark):
    light, heavy = hash_tree.lay_out(8), hash_tree.lay_out(8, weights={5: 3.0})
    placed = spark.range(20_000).select(hash_tree.shard_of(F.col("id"), light).alias("a"), hash_tree.shard_of(F.col("id"), heavy).alias("b"))
    assert {r[0] // 4 for r in placed.where("a != b").select("b").distinct().collect()} == {1}


@pytest.mark.parametrize(
    ("text", "labels", "score"),
    [
        ("Released under the MIT License. cc by nc cc by nc", "cc-by-nc,mit", 0.5),
        ("This work is licensed under the GNU General Public License, version 3.", "gpl-3", 0.75),
        ("Licensed under the GNU Lesser Public License, version 3.", "", 0.0),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", "bsd", 0.75),
        ("Redistribution and use in source and binary forms, with or without changes, are permitted provided that the following conditions are met:", "", 0.0),
    ],
)
def test_license_wordings(spark, text, labels, score):
    row = license_templates.find_licenses(spark.createDataFrame([(text,), (None,)], "text string")).where("n_words > 0").first()
    assert (row["labels"], row["score"]) == (labels, score)


def test_licenses_with_other_terms_are_told_apart(spark):
    """The texts are the templates themselves, with invented names in their replaceable regions."""
    fill = lambda t: re.sub(r"<<optional:[^<>]*>>", "", re.sub(r"<<any:\s*\d+>>", "X", t))
    known = {label: fill(t) for label, t in license_templates.TEMPLATES.items()}
    changed = {f"{label} changed": t.rsplit(None, 2)[0] + " other words" for label, t in known.items()}
    found = license_templates.find_licenses(spark.createDataFrame([*known.items(), *changed.items()], "name string, text string")).collect()
    assert {"mit", "json", "isc", "bsd-2", "bsd-3", "bsd-4", "apache-2", "gpl-3"} <= set(known)
    for r in found:
        assert (r["score"] == 1) == (r["name"] in known), r["name"]
        assert r["name"] not in known or r["name"] in r["labels"].split(",")
    labels = {r["name"]: r["labels"] for r in found}
    assert [labels[x] for x in ("mit", "json", "bsd-2", "bsd-3", "bsd-4")] == ["mit", "json", "bsd-2", "bsd-3", "bsd-4"]


def test_license_phrase_places(odd, empty):
    phrases = {license_templates.words_of(b"cc by nc")[0]: "x"}
    assert phrases and license_templates.places(b" cc by nc cc by nc ", b"cc by nc") == [0, 3]
    found = license_templates.find_licenses(odd)
    assert found.count() == odd.count() and found.where("n_base > 0").count() == 0
    assert license_templates.find_licenses(empty).count() == 0
