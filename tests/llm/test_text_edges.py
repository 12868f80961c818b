"""Edge cases of the text operators. All texts, keys and credentials here are made up for the tests."""

import hashlib
import os
import random
import re
import string
import time

import pytest
from courierlog.llm import compression_quality, decontamination, mixing, personal_data, quality_rules, secret_scan, token_counts


def _words(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


GOOD, JUNK = _words(1, 200, "aeiourst").split(), _words(2, 50, "qxzwvk#9").split()


def _prose(seed, n, vocabulary=GOOD):
    return " ".join(random.Random(seed).choices(vocabulary, k=n))


def _targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by filling: sources over their limit are set to it, and the excess goes to the others by weight."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    full, total = {}, share * sum(sizes.values())
    while True:
        open_ = {s: w for s, w in weight.items() if s not in full}
        level = (total - sum(full.values())) / max(sum(open_.values()), 1)
        over = {s: most * sizes[s] for s, w in open_.items() if level * w > most * sizes[s]}
        if not over:
            return full | {s: level * w for s, w in open_.items()}
        full |= over


def test_targets_with_ties_equal_filling_one_by_one(spark):
    rng = random.Random(4)
    cases = [{"a": 500, "b": 200, "c": 100}, {"a": 10, "b": 50, "c": 30, "d": 10}, {"a": 0, None: 7}, {"a": 5, "b": 2, "c": 1, "d": 50, "e": 2, None: 100}]
    cases += [{f"s{i}": rng.choice([1, 2, 5, 10, 20, 50, 100]) for i in range(rng.randint(2, 8))} for _ in range(6)]
    for sizes in cases:
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
        assert got == pytest.approx(_targets(sizes)), sizes


def test_long_examples_teach_as_well_as_short_ones(spark):
    good = [(i, _prose(i, 12_000)) for i in range(40)]
    bad = [(100 + i, _prose(i, 60, JUNK)) for i in range(40)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    assert min(len(t) for _, t in good) > compression_quality.SAMPLE_TEXT_BYTES
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good + bad], "doc_id long, quality int")
    scored = compression_quality.score_quality(docs, compression_quality.quality_model(docs, labels)).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] < 100) for r in scored)


def test_long_strings_take_time_in_proportion(spark):
    rng = random.Random(1)
    code = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=1_000_000))
    started = time.monotonic()
    added = secret_scan.find_secrets(spark.createDataFrame([(1, f"x {code} y")], "doc_id long, text string")).first()["added"]
    assert time.monotonic() - started < 60
    assert len(added) == 1 and added[0]["start"] < 300 and added[0]["end"] > 999_700


def test_keys_of_letters_are_found_and_names_are_not(spark):
    key = "qZpLxVbNcRtKsWdYhGmJfTaE"
    plain = "getUserAccountInformation Donaudampfschifffahrtsgesellschaft some_long_variable_name_here internationalization-of-everything"
    row = secret_scan.find_secrets(spark.createDataFrame([(1, f"{plain} {key}")], "doc_id long, text string")).first()
    assert [s["value"] for s in row["added"]] == [key]


def test_known_shapes_equal_plain_matching(spark):
    rng = random.Random(7)
    parts = ["password", "Secret", "api_key", "apikey", "token", "=", ":", " ", " = ", "'", '"', "abcdefgh", "Zz9+/_.=-", "AKIA", "AKIAABCDEFGHIJKL", "é", "\U0001f600",
             "0123456789abcdef", "\n", "0af" * 11, "x"]
    docs = [(i, "".join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(400)]
    want = {}
    for i, text in docs:
        spans = [(m.start(), 0, m.end()) for m in re.finditer(
            r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        want[i] = sorted(spans)
    found = secret_scan.find_secrets(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["base"]] for r in found} == want


def test_items_just_over_a_chunk_match_only_where_they_stand(spark):
    rng, docs = random.Random(3), []
    items = [(None if i == 0 else i, _words(i, 64) + " the") for i in range(40)]
    for i in range(60):
        docs.append((i, " ".join([_words(500 + i, 50), "the", items[i][1] if i < 40 else "", _words(900 + i, rng.randint(1, 90))])))
    index = decontamination.ItemIndex([(i, t, "") for i, t in items])
    assert (index.piece.max() + 1, len(index.owner)) == (80, 80)
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found if r["item_id"] is not None) == [(i, i) for i in range(1, 40)]
    assert [r["doc_id"] for r in found if r["item_id"] is None] == [0]


def test_token_files_are_read_by_range(spark, tmp_path):
    folder, rng = tmp_path / "token files", random.Random(3)
    folder.mkdir()
    want = []
    for name in ("a", "b", "empty"):
        documents = [] if name == "empty" else [[rng.randrange(9) for _ in range(rng.choice([0, 2, 70]))] for _ in range(40)]
        (folder / name).write_bytes(b"".join(t.to_bytes(2, "little") for d in documents for t in [*d, 9]))
        want += [(name, i, len(d)) for i, d in enumerate(documents)]
    blocks = token_counts.read_token_blocks(spark, str(folder), block_bytes=64)
    assert blocks.selectExpr("max(length(data))").first()[0] == 64
    got = token_counts.count_document_tokens(blocks, 9).collect()
    assert sorted((r["file"].split("/")[-1], r["document"], r["n_tokens"]) for r in got) == want


def test_random_characters_fail_even_where_a_class_holds_little_else(spark):
    rng = random.Random(4)

    def noise():
        return " ".join("".join(rng.choices(string.ascii_letters + string.digits, k=20)) for _ in range(60))

    plain = "harbour morning weather people market kitchen garden window letter summer river school music paper travel winter".split()
    rows = [(i, _prose(i, 300, plain + [f"{a}{b}" for a in plain for b in ("s", "ing")]), "en") for i in range(40)]
    rows += [(100 + i, noise(), "en") for i in range(40)] + [(200 + i, noise(), "xx") for i in range(20)] + [(300, noise() * 90, "en")]
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], quality_rules.VOCABULARY)
    judged = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary)
    assert sorted(r["doc_id"] for r in judged.where("kept").collect()) == list(range(40))


def test_registered_personal_data_query_takes_out_what_it_marks(spark, tmp_path):
    texts = ["write to jo.doe@mail.example or +44 20 7946 0958 today \u00e9", "nothing here", None, "", "host 10.0.0.1 and 10.0.0.1",
             "card 4111 1111 1111 1111 +4111 1111 1111 1111"]
    texts += [f"{w} captain sees a@b.example from {w}s deck, captain" for w in ("one", "two", "three", "four")] + [f"plain {i}" for i in range(40)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in personal_data.personal_data_spans(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    assert [got[i]["sanitised"] for i in range(5)] == ["write to [email] or [phone] today \u00e9", "nothing here", None, "", "host [ip] and [ip]"]
    assert "1111" not in got[5]["sanitised"] and (got[0]["n_email"], got[0]["n_phone"], got[4]["n_ip"]) == (1, 1, 2)
    assert got[4]["base_sha256"] == hashlib.sha256(b"ip:5:13,ip:18:26").hexdigest() and got[4]["spans"] == "ip:5:13,ip:18:26"
    assert all("captain" not in got[i]["sanitised"] and "[term]" in got[i]["sanitised"] for i in range(6, 10))


def test_registered_secret_query_counts_every_kind(spark, tmp_path):
    key, digits = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [f"{key} {digits} {key} token=abcdefgh1 {digits} {key}", "password: short", None, f"Secret = '{'x' * 8}' api_key:{'y1' * 4}"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in secret_scan.secret_spans(spark, str(tmp_path)).collect()}
    assert [(got[i]["n_assign"], got[i]["n_access"], got[i]["n_hex"]) for i in range(4)] == [(1, 3, 2), (0, 0, 0), (0, 0, 0), (2, 0, 0)]
    spans = [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in (("access", key), ("hex", digits), ("assign", "token=[a-z0-9]+"))
             for m in re.finditer(pattern, texts[0])]
    spans = ",".join(sorted(spans, key=lambda s: int(s.split(":")[1])))
    assert got[0]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_quality_is_learned_without_texts_on_the_driver(spark, monkeypatch):
    """The texts are made up for the test."""
    kind, collected = type(spark.range(0)), []
    collect = kind.collect
    monkeypatch.setattr(kind, "collect", lambda self: collected.append(self.columns) or collect(self))
    docs = spark.createDataFrame([(i, ("a calm river bends here " if i % 2 else "zq#1 zq#2 zq#3 ") * 20 + str(i)) for i in range(40)], "doc_id long, text string")
    model = compression_quality.fit_compression_model(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality"))
    assert model.good and model.bad and collected and not any("text" in columns for columns in collected)
