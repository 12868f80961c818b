"""Packed sequences hold every document's ids once. All texts here are made up for the tests."""

import os
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from courierlog.llm.packing import TOKENIZER, hilbert_keys, pack_documents
from courierlog.llm.word_tokens import WordTokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _plain(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_whole_texts(path, data_root):
    """Texts of odd marks, contractions and characters, and real rows of the documents table."""
    import pyarrow.parquet as pq

    rng = random.Random(2)
    parts = ["It's", "we'll", "'s.", ".'s", "a.'re", "x", "3.14", "5,000", "é", "É.", "...", "?!", "\"", "”.", "ΑΣ", "<|endoftext|>", "é", "≠",
             " ", " ", "\t", "\n\n", " ", "한글", "\U0001f600", "İ", "\x1c", "don't", "_", "a_b", "́", ";", ":", "K"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(2000)] + [None, ""]
    texts += pq.read_table(os.path.join(data_root, "sf0.001", "documents.parquet"))["text"].to_pylist()
    want = _plain(path)
    got = [ids[a:b].tolist() for _, ids, cuts in WordTokens(path).encode(pa.array(texts, pa.string())) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    assert got == [want(t) for t in texts]


def test_words_of_letters_skip_normalising_and_splitting(path):
    class Unused:
        def encode_batch_fast(self, parts, **_):
            assert not parts
            return []

    texts = ["Voilà le GARÇON été", "straße ÿ über " + "plain words " * 1500]
    tokens = WordTokens(path)
    tokens.tokenizer = Unused()
    got = [ids[a:b].tolist() for _, ids, cuts in tokens.encode(pa.array(texts)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    assert got == [_plain(path)(t) for t in texts]


def test_curve_visits_all_cells_without_jumps():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.stack([g.ravel() for g in np.meshgrid(*[np.arange(1 << bits)] * dimensions)])
        keys = hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(1 << bits * dimensions))
        assert (np.abs(np.diff(cells[:, np.argsort(keys)], axis=1)).sum(axis=0) == 1).all()


def test_sequences_hold_every_id_once(spark, path):
    rng = random.Random(1)
    english, french = ["the", "house", "stands", "by", "a", "river", "and"], ["la", "maison", "est", "sur", "une", "rive", "et"]
    docs = [(i, " ".join(rng.choices(french if i % 2 else english, k=rng.randint(0, 90))), "x") for i in range(300)]
    docs += [(300, None, None), (301, "", ""), (302, " ".join(rng.choices(english, k=5000)), "x"), (None, "no id", "x"), (0, docs[0][1], "x")]
    pieces = pack_documents(spark.createDataFrame(docs, "doc_id long, text string, offset string").repartition(5), path, sequence_tokens=128).collect()
    want = _plain(path)
    whole = {}
    for p in sorted(pieces, key=lambda p: (str(p["doc_id"]), p["start"], p["sequence_id"])):
        assert p["length"] * 4 == len(p["ids"])
        whole.setdefault(p["doc_id"], []).append(p)
    for i, text, _ in docs[1:-1]:
        parts = whole[i]
        ids = [*want(text), 2]
        assert b"".join(p["ids"] for p in parts) == struct.pack(f"<{len(ids)}I", *ids)
        assert [p["start"] for p in parts] == np.cumsum([0] + [p["length"] for p in parts])[:-1].tolist()
        assert {p["doc_tokens"] for p in parts} == {len(ids)}
    assert sum(p["length"] for p in whole[0]) == 2 * (len(want(docs[0][1])) + 1)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sum(q["length"] for q in sequences.get(p["sequence_id"], []))
        sequences.setdefault(p["sequence_id"], []).append(p)
    used = [sum(p["length"] for p in parts) for _, parts in sorted(sequences.items())]
    assert set(used[:-1]) == {128} and used[-1] <= 128
    mixed = [len({p["doc_id"] % 2 for p in parts if p["doc_id"] is not None and p["doc_id"] < 300 and p["doc_tokens"] > 9}) > 1 for parts in sequences.values()]
    assert sum(mixed) < len(mixed) / 5  # neighbours are alike


def test_checksum_is_that_of_little_endian_ids(spark):
    data = struct.pack("<3I", 1, 70000, 2)
    assert spark.createDataFrame([(data,)], "ids binary").selectExpr("crc32(ids)").first()[0] == zlib.crc32(data)


def test_no_documents(spark, path):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
