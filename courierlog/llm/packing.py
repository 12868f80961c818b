"""Pack documents into training sequences, so that those in a sequence are alike.

A document's tokens are hashed into a vector and projected to three dimensions, where like documents
lie close together. A Hilbert curve runs through this space without jumps. Documents are sorted by
ranges of their place on it and laid end to end; every ``SEQUENCE_TOKENS`` tokens, a new sequence
begins. Only the last one is not full, and a document is cut only where a sequence ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlog.context import small_side, stored
from courierlog.llm.batches import map_batches
from courierlog.llm.cuts import running_totals
from courierlog.llm.word_tokens import word_tokens

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END = 2
DIMENSIONS = 3
#: Tokens are hashed to this many buckets, each with its own direction.
BUCKETS = 1 << 14
#: Steps along each dimension, as a power of two.
CURVE_BITS = 16

_AXES = [f"x{d}" for d in range(DIMENSIONS)]


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Where the Hilbert curve through a grid of ``2 ** bits`` steps per dimension meets each cell.

    ``cells`` has a row per dimension. This is Skilling's transform over all cells at once: undo the turns of
    the curve's parts from the largest down, then read the bits across dimensions as a Gray code.
    """
    x = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> level & 1)
    return key


def _directions() -> np.ndarray:
    return np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS))


def _id_bytes(ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Runs of 32-bit ids between ``cuts``, each as one binary value, which Spark passes on without looking at every id."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * 4).astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())


def _encode(path: str | None, end: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, directions = word_tokens(path or SparkFiles.get(TOKENIZER)), _directions()
        for batch in batches:
            for row, ids, cuts in tokens.encode(batch.column("text")):
                size = np.diff(cuts)
                bucket = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(18)
                totals = [np.diff(np.concatenate([[0], np.cumsum(directions[bucket, d])])[cuts]) for d in range(DIMENSIONS)]
                ids = np.insert(ids, cuts[1:], end).astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c)[row:row + len(size)] for c in ("row", "doc_id")), pa.array(size + 1),
                    _id_bytes(ids, cuts + np.arange(len(cuts))),
                    *(pa.array(t / np.maximum(size, 1)) for t in totals)], names=["row", "doc_id", "n", "ids", *_AXES])

    return encode


def _along_curve(means: list[float], widths: list[float]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([(batch.column(a).to_numpy() - m) / w for a, m, w in zip(_AXES, means, widths, strict=True)])
            cells = np.floor((np.tanh(x / 2) + 1) / 2 * ((1 << CURVE_BITS) - 1))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("n"), pa.array(hilbert_keys(cells, CURVE_BITS))],
                                             names=["row", "n", "key"])

    return place


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            at, n = batch.column("at").to_numpy(), batch.column("n").to_numpy()
            pieces = (at + n - 1) // length - at // length + 1
            doc = np.repeat(np.arange(len(n)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum(at[doc], (at[doc] // length + nth) * length)
            size = np.minimum(at[doc] + n[doc], (begin // length + 1) * length) - begin
            held = batch.column("ids").cast(pa.large_binary())
            first = np.frombuffer(held.buffers()[1], np.int64)[held.offset]
            ids = np.frombuffer(held.buffers()[2], "<u4", int(n.sum()), int(first))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(doc)), *map(pa.array, (begin - at[doc], size)),
                _id_bytes(ids, np.concatenate([[0], np.cumsum(size)])),
                *map(pa.array, (n[doc], begin // length, begin % length))],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return cut


def pack_documents(docs: DataFrame, tokenizer: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS, end: int = END) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text) in sequences: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are little-endian 32-bit numbers, as token files hold them. A document is its text's ids
    and ``end``; an empty or null text has only that. ``start`` counts the document's ids before the piece,
    ``offset`` the sequence's. ``tokenizer`` is the path of a file that every executor can open; by default, that
    named ``TOKENIZER`` added to the session with ``addFile``. Rows are told apart without their id.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = stored(map_batches(rows, _encode(tokenizer, end), "row long, doc_id long, n long, ids binary, " + ", ".join(f"{a} double" for a in _AXES)))
    spread = encoded.agg(*[F.avg(a).alias(f"{a}_mean") for a in _AXES], *[F.stddev_pop(a).alias(f"{a}_width") for a in _AXES]).first()
    place = _along_curve([spread[f"{a}_mean"] or 0.0 for a in _AXES], [spread[f"{a}_width"] or 1.0 for a in _AXES])
    placed = map_batches(encoded.select("row", "n", *_AXES), place, "row long, n long, key long")
    offsets = stored(running_totals(placed, ["key", "row"], {"at": "n"}).select("row", F.col("at").cast("bigint").alias("at")))
    return map_batches(encoded.select("row", "doc_id", "n", "ids").join(small_side(offsets), "row"), _cut(sequence_tokens), (
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table in sequences, with a checksum for the ids of each piece."""
    spark.sparkContext.addFile(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
