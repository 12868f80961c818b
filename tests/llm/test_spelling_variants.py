"""Spelling variants against brute force. All words here are made up for the tests."""

import itertools
import random
import re
import zlib
from collections import Counter

import pytest

from courierlog.llm.spelling_variants import count_words, group_variants, one_edit_pairs

LETTERS = "[A-Za-zÀ-ÿ]+"


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def _expected(counts, ratio=10):
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if _near(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(v, key=lambda x: (-counts[x], x), default=None) for w, v in near.items()}
    form = {w: b if b is not None and counts[b] >= ratio * counts[w] else None for w, b in best.items()}
    rows = set()
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), None if form[w] is None else counts[form[w]]))
    return rows


def _vocabulary(seed, n, letters, low=7, high=10):
    rng = random.Random(seed)
    return {"".join(rng.choices(letters, k=rng.randint(low, high))): rng.choice([2, 3, 20, 21, 200, 2000]) for _ in range(n)}


def test_pairs_are_found_once():
    words = sorted({"".join(w) for k in range(5) for w in itertools.product("abÿ", repeat=k)})
    found = [tuple(sorted(pair)) for pair in one_edit_pairs(words)]
    assert len(found) == len(set(found))
    assert set(found) == {pair for pair in itertools.combinations(words, 2) if _near(*pair)}


@pytest.mark.parametrize("partition_words", [4000, 3])
def test_variants_equal_all_pairs(spark, partition_words):
    """With tiny partitions nearly all of them are narrowed, down to a single character."""
    counts = _vocabulary(1, 500, "abé") | {"x" * 5000: 2, "x" * 5001: 20, "ÿ" * 7: 9}
    rows = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), partition_words=partition_words).collect()
    assert len(rows) == len(counts)
    assert {tuple(r) for r in rows} == _expected(counts)


def test_words_are_counted_with_planted_typos(spark):
    rng, vocabulary = random.Random(5), list(_vocabulary(2, 60, "abcé")) + ["Mit×Mal", "SHORT", "Āaccents", "z" * 3000]
    docs = [(i, rng.choice([" ", "-", "7", "ł"]).join(rng.choices(vocabulary, k=80))) for i in range(60)] + [(60, None), (61, ""), (None, "lonelyword lonelyword")]
    want = Counter()
    for i, text in docs:
        for run in re.findall(LETTERS, text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            crc = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if crc % 31 == 0:
                run = run[:crc % len(run)] + run[crc % len(run) + 1:]
            want[run] += len(run) >= 7
    got = count_words(spark.createDataFrame(docs, "doc_id long, text string"), typo_every=31)
    assert {(r["word"], r["n"]) for r in got.collect()} == {(w, n) for w, n in want.items() if n >= 2}


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, word string, n long")
    assert group_variants(count_words(empty)).count() == 0
    assert group_variants(spark.createDataFrame([("sevenlong", 5)], "word string, n long")).collect()[0][1:] == (None, "sevenlong", 5, 0, None)
