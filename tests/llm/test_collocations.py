"""Collocations and their counters against brute force. All texts here are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from courierlog.llm.collocations import find_collocations
from courierlog.llm.quotient_filter import merge_counts, permute, read_slice, restore, write_slices


def _expected(docs, top, least=10):
    total, counts = Counter(), {}
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(len(p) == 3 and n >= least and 100 * n >= 50 * a and phrase in (p[:2], p[1:]) for p, n in f.items()):
                continue
            score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase), f[phrase[:k]], f[phrase[k:]]))
        rows += [(lang, i, p, -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return rows


@pytest.mark.parametrize(("top", "entries", "bitmap_bits"), [(2000, 2_000_000, 27), (30, 300, 8)])
def test_collocations_equal_brute_force(spark, top, entries, bitmap_bits):
    """The second case merges many small filters in several rounds, with a bitmap too small to be of use."""
    rng = random.Random(3)
    words = ["of", "The", "the", "new", "york", "Éa", "éa", "x" * 40, "a b", "*", "city", "\U0001f600"]
    docs = []
    for i in range(400):
        text = [rng.choices(["new york city", "york", *words], weights=[3] + [1] * (len(words) + 1))[0] for _ in range(rng.randint(0, 60))]
        docs.append(("".join(w + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "\r"]) for w in text), rng.choice(["en", "en", "fr", None, "und"])))
    docs += [(None, "en"), ("", None), ("so it is. " * 5000, "de")]
    found = find_collocations(spark.createDataFrame(docs, "text string, lang string"), top=top, entries=entries, bitmap_bits=bitmap_bits, split_bits=3)
    assert sorted(map(tuple, found.collect())) == sorted(_expected(docs, top))


def test_scores_are_exact_beyond_64_bits(spark):
    from courierlog.llm.collocations import _score

    a, left, right = 10**12 + 7, 10**12 + 39, 10**12 + 61
    row = spark.range(1).selectExpr(f"{a} a", f"{left} l", f"{right} r").select(_score("a", "l", "r")).first()
    assert row[0] == 10**6 * a * a // (left * right)


def test_no_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert find_collocations(empty).count() == 0


@pytest.mark.parametrize("part_bits", [0, 5])
def test_filters_lose_nothing(part_bits):
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 40, (3, 5000)).astype(np.uint64)
    keys[:, :10] = np.uint64(2**64 - 1)
    merged, counts = merge_counts(permute(keys), np.full(5000, 100))
    runs = [read_slice(row, part_bits) for row in write_slices(merged, counts, part_bits).to_pylist()]
    back = restore(np.concatenate([k for k, _ in runs], axis=1))
    got = dict(zip(map(tuple, back.T.tolist()), np.concatenate([n for _, n in runs]).tolist(), strict=True))
    assert got == {k: 100 * n for k, n in Counter(map(tuple, keys.T.tolist())).items()}
