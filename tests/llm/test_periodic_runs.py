"""Runs of repeating words against a plain comparison at every distance."""

import random

from tillroll.llm.periodic_runs import collapse, collapse_runs, find_runs


def plain_runs(words):
    found, n = [], len(words)
    for period in range(1, n // 3 + 1):
        i = period
        while i < n:
            if words[i] != words[i - period]:
                i += 1
                continue
            end = i
            while end < n and words[end] == words[end - period]:
                end += 1
            part = words[i - period : end]
            shorter = any(all(part[k] == part[k - p] for k in range(p, len(part))) for p in range(1, period))
            if len(part) >= max(24, 3 * period) and not shorter:
                found.append((i - period, len(part), period))
            i = end
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    found = 0
    for _ in range(1500):
        letters, size, words = rng.choice(["a", "ab", "abc", "abcdefghijklmnopq"]), rng.choice([23, 24, 25, 120, 250]), []
        while len(words) < size:
            part = rng.choices(letters, k=rng.randint(1, 30))
            part += part[:3] * rng.choice([0, 0, 5, 12])
            words += (part * 9)[: rng.randint(1, 9 * len(part))]
        words = [w.encode() for w in words[:size]]
        runs = find_runs(words)
        assert runs == plain_runs(words)
        found += len(runs)
    assert found > 500


def test_overlapping_runs_keep_their_first_periods():
    words = b"x y a b a b a b a b a b a b a b a b a b a b a b a b a b z".split()
    assert find_runs(words) == [(2, 26, 2)]
    assert collapse(words, [(2, 26, 2)]) == b"x y a b z"


def test_odd_rows(odd, odd_rows, empty):
    got = collapse_runs(odd).where("n_words > 0 or runs is not null")
    assert got.columns == [*odd.columns, "n_words", "runs", "collapsed"]
    by_id = {}
    for r in got.collect():
        by_id.setdefault(r["doc_id"], r)
    for key, text, *_ in odd_rows:
        words = (text or "").encode().split()
        assert by_id[key]["n_words"] == len(words)
        if len(words) < 300:
            runs = plain_runs(words)
            assert [tuple(r) for r in by_id[key]["runs"]] == runs
            assert by_id[key]["collapsed"].encode() == collapse(words, runs)
    assert collapse_runs(empty).count() == 0
