"""Text operators against brute force on small rows. All texts, names, numbers and credentials here are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from courierlog.llm import (compression_quality, decontamination, mixing, near_duplicates, personal_data, preferences, quality_rules,
                            secret_scan, sharding, token_counts)

DOCS = "doc_id long, text string, lang string, source string, score double, shard int"


def _words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Near and exact copies, odd rows, and columns that clash with those the operators add."""
    rows = []
    for family in range(12):
        base = _words(family, 120).split()
        for copy in range(5):
            changed = base.copy()
            for k in range(copy * 2):
                changed[(k * 17 + copy) % 120] = f"new{copy}{k}"
            rows.append((len(rows), " ".join(changed), "en", f"s{family % 3}"))
    rows += [(100, None, None, None), (101, "", "en", "s1"), (102, " \n\t", "xx-1", None), (None, _words(1, 120), "en", "s0"),
             (103, _words(0, 120).upper(), "en", "s0"), (104, "one two", "de", "s1"), (105, "one  two", "de", "s1"),
             (0, rows[0][1], "en", "s0"), (106, _words(99, 20_000), "fr", "s2")]
    return spark.createDataFrame([(*r, 0.1, 7) for r in rows], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_equal_all_pairs(docs, empty):
    rows = [(r["doc_id"], _set(r["text"])) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = sorted((str(d), len(s), lowest[g], d == lowest[g]) for (d, s), g in zip(rows, group, strict=True))
    assert sorted((str(r[0]), *r[1:]) for r in near_duplicates.near_duplicate_groups(docs).collect()) == want
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_are_found_among_documents_of_shared_clauses(spark):
    clauses, rng, rows = [_words(1000 + k, 20) for k in range(100)], random.Random(3), []
    for i in range(500):
        mine = [clauses[k] for k in sorted(rng.sample(range(100), 60))]
        rows.append((i, " ".join(mine)))
        if i % 10 == 0:
            for k in rng.sample(range(60), 5):
                mine[k] = _words(5000 + 100 * i + k, 20)
            rows.append((1000 + i, " ".join(mine)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i % 1000 for i, _ in rows}


def test_leaks_need_question_and_answer(spark, empty):
    question, answer, other = _words(1, 30) + ".", _words(2, 12) + ".", _words(3, 60)
    docs = spark.createDataFrame([(1, f"{other} {question} {answer} {other}"), (2, f"{other} {question} {other}"), (3, other), (4, None), (None, answer),
                                  (5, _words(4, 5000) + f" {question}\n{answer}")], "doc_id long, text string")
    items = spark.createDataFrame([(7, f"{question} {answer}"), (8, None), (9, "")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()) == [(1, 7), (5, 7)]
    assert decontamination.find_leaks(empty, items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    words = {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        got = words.setdefault(r["source"], [0, 0, r["target"], r["source_size"]])
        got[0] += r["taken"]
        got[1] += r["size"]
    assert len(rows) == docs.count() and set(words) == {"s0", "s1", "s2", None}
    assert all(size == whole and abs(taken - target) <= 3 for taken, size, target, whole in words.values())
    total = sum(w[1] for w in words.values())
    assert abs(sum(w[2] for w in words.values()) - 1.5 * total) < 1e-3
    assert mixing.mix_sources(empty).count() == 0


def test_shards_are_gapless_and_keep_copies_together(docs, empty):
    rows = sharding.shard_assignment(docs, 4).collect()
    assert len(rows) == docs.count() and {r["shard"] for r in rows} <= set(range(4))
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({(r["text_crc32"], r["shard"]) for r in rows}) == len({r["text_crc32"] for r in rows})
    assert sharding.shard_assignment(empty).count() == 0
    assert sharding.shard_documents(docs, target_bytes=50_000).count() == docs.count()


def test_copies_without_ids_all_get_a_shard(spark):
    docs = spark.createDataFrame([(None, _words(1, 50), "s0", "en")] * 300, "doc_id long, text string, source string, lang string").repartition(7)
    assert sharding.shard_documents(docs, shards=4).count() == 300


def test_secrets(spark, docs):
    token = "q7Zp2Lx9Vb4Nc8Rt1Ks5Wd3"
    text = f'é api_key: "abcdefgh12" password=short AKIA{"Z" * 12} {"0af" * 12} {token} 123e4567-e89b-42d3-a456-426614174000'
    row = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(secret_scan.KINDS[s["kind"]], text[s["start"]:s["end"]]) for s in row["base"]] == [
        ("assign", 'api_key: "abcdefgh12'), ("access", "AKIA" + "Z" * 12), ("hex", "0af" * 12)]
    assert [text[s["start"]:s["end"]] for s in row["added"]] == [token]
    assert all(not r["base"] and not r["added"] for r in secret_scan.find_secrets(docs).collect())


def test_entities_and_the_words_that_reveal_them(spark, docs):
    assert personal_data.find_entities("a.b@x.org 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 +49 (30) 1234567") == [
        (0, 0, 9), (1, 21, 30), (2, 32, 51), (3, 52, 68)]
    rows = [(i, f"{_words(i, 20)} captain ann@ship.org") for i in range(4)] + [(i, _words(i, 30)) for i in range(10, 60)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["revealing"]] for r in found if r["revealing"]} == {
        i: ["captain"] for i in range(4)}
    assert all(not r["base"] for r in personal_data.find_personal_data(docs).collect())


def test_copies_of_a_text_count_once_for_revealing_words(spark):
    rows = [(i, f"{_words(i, 20)} captain ann@ship.org") for i in range(4)] + [(i, _words(i, 30)) for i in range(10, 60)]
    rows += [(100 + i, rows[0][1]) for i in range(40)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found if r["revealing"]} == {*range(4), *range(100, 140)}


def test_revealing_words_are_marked_away_from_the_entity(spark):
    rows = [(i, f"Captain é {_words(i, 20)} captain ann@ship.org") for i in range(4)] + [(i, _words(i, 30)) for i in range(10, 60)]
    rows.append((5, f"é {_words(5, 20)} captain"))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["revealing"]] for r in found if r["revealing"]} == {
        **{i: ["Captain", "captain"] for i in range(4)}, 5: ["captain"]}


def test_token_counts_across_blocks(spark):
    rng, end = random.Random(5), 9
    files = {f: [[rng.randrange(9) for _ in range(rng.choice([0, 1, 3, 40]))] for _ in range(30)] for f in "ab"}
    blocks = []
    for name, documents in files.items():
        data = b"".join(t.to_bytes(2, "little") for d in documents for t in [*d, end]) + (b"\1\0" if name == "b" else b"")
        blocks += [(name, i // 14, data[i:i + 14]) for i in range(0, len(data), 14)]
    got = token_counts.count_document_tokens(spark.createDataFrame(blocks, "file string, block int, data binary"), end)
    want = sorted((f, i, len(d)) for f, documents in files.items() for i, d in enumerate(documents + [[1]] * (f == "b")))
    assert sorted((r["file"], r["document"], r["n_tokens"]) for r in got.collect()) == want


def test_quality_rules_fail_short_and_repeated_texts(spark, docs, empty):
    import os
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], quality_rules.VOCABULARY)
    rows = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(docs, vocabulary).collect()}
    assert rows[1]["n_words"] == 120 and rows[1]["kept"] and not rows[100]["kept"] and rows[101]["base_failed"]
    text = "a b c\na b c\nx *"
    row = quality_rules.apply_quality_rules(spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string"), vocabulary).first()
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (8, 8, 1, 1, 6)
    assert quality_rules.apply_quality_rules(empty, vocabulary).count() == 0


def test_quality_is_learned_and_held_out(spark, docs, empty):
    rows = [(i, " | ".join(_words(i, 80).split()) if i % 3 == 0 else _words(i, 80)) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(300)], "doc_id long, quality int")
    model = compression_quality.quality_model(texts, labels)
    unseen = compression_quality.score_quality(texts, model).where(compression_quality.held_out(F.col("doc_id"))).collect()
    assert unseen and sum((r["score"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in unseen) / len(unseen) > 0.95
    assert all(0 <= r["score"] <= 1 for r in compression_quality.score_quality(docs, model).collect())
    assert compression_quality.score_quality(docs, compression_quality.fit_compression_model(empty, labels)).first()["score"] == 0.5


def test_preferences_share_their_first_turns(spark):
    schema = "pair_id long, turn long, role string, text string"
    start = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "why?")]
    chosen = spark.createDataFrame([*start, start[0], (1, 3, "assistant", "because"), (None, 0, "user", "x"), (2, 0, None, None)], schema)
    rejected = spark.createDataFrame([*start, (1, 3, "assistant", "no"), (2, 0, None, None)], schema)
    one, two = preferences.format_preferences(chosen, rejected).orderBy("pair_id").collect()
    assert one["n_common"] == 3 and one["prompt"].count("<|end|>") == 3
    (a, b), = one["chosen_mask"]
    assert one["chosen"][a:b] == "because<|end|>\n" and one["rejected"][slice(*one["rejected_mask"][0])] == "no<|end|>\n"
    assert (two["chosen"], two["rejected"], two["n_common"]) == ("", "", 1)


def test_digest_of_no_spans(docs):
    found = secret_scan.find_secrets(docs)
    row = found.select(F.sha2(secret_scan._written(found["base"]), 256)).first()
    assert row[0] == hashlib.sha256(b"").hexdigest()
