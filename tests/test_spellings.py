"""Spelling matches against a comparison of all descriptions; the short lists are made up."""

import random
import re

import pytest

from tillroll import runs
from tillroll.operators.spellings import spelling_matches


def core(text):
    return re.sub(r"[^\w]|_", "", text).lower()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def all_compared(products):
    codes = {}
    for code, description in products:
        codes.setdefault(description, set()).add(code)
    texts = sorted(d for d in codes if core(d))
    digits = {t: re.sub(r"\D", "", core(t)) for t in texts}
    want = set()
    for i, a in enumerate(texts):
        for b in texts[i + 1 :]:
            x, y = core(a), core(b)
            if digits[a] == digits[b] and abs(len(x) - len(y)) <= 2 and (d := distance(x, y)) <= min(2, max(len(x), len(y)) // 10):
                want.add((a, b, d, bool(codes[a] & codes[b] - {None, ""})))
    return want


def test_matches_equal_those_of_all_pairs(spark):
    rng = random.Random(7)
    names = ["white hanging heart t-light holder", "set 3 retro spot tins", "jumbo bag", "café crème jug 12", "regency cakestand 3 tier", "x"]
    rows = [("A", "!!!"), (None, "jumbo bag"), ("", "JUMBO BAG"), ("J", "Jumbo  Bag"), ("J", "jumbo-bag"), ("L", "very long " * 400), ("L", "very long " * 399 + "very lung.")]
    for n in range(260):
        letters = list(rng.choice(names))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "e", "3", " ", "é"])
        rows.append((f"c{n % 90}", "".join(letters)))
    got = [tuple(r) for r in spelling_matches(spark.createDataFrame(rows, "stock_code string, description string")).collect()]
    want = all_compared(rows)
    assert set(got) == want and len(got) == len(want) > 200
    assert {d for *_, d, _ in want} == {0, 1, 2} and {same for *_, same in want} == {True, False}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_of_the_catalogue(spark, data_root, folder):
    products = [tuple(r) for r in runs.gold_dim_product(spark, f"{data_root}/{folder}").collect()]
    got = [tuple(r) for r in runs.product_spelling_matches(spark, f"{data_root}/{folder}").collect()]
    assert set(got) == all_compared(products) and len(got) == len(set(got))
