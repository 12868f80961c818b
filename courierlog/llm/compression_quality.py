"""Text quality from how well good and bad examples help to compress a text.

Two zstandard dictionaries are built, from texts labelled good and from texts labelled
bad. Every text is cut into pieces that are compressed on their own with each dictionary,
so that a long text shows the difference as clearly as a short one. Two figures result: the
difference of the two total sizes over their sum, and how far the text shrank at all, which
gives away endless repetition. A logistic curve fitted on labelled texts that neither
dictionary has seen turns them into a probability.

Fitting reads a bounded sample: per label up to ``DICTIONARY_ROWS`` and ``CALIBRATION_ROWS``
texts, of any length; one over ``SAMPLE_TEXT_BYTES`` bytes gives excerpts from all over it. Scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from courierlog.llm.batches import map_batches
from courierlog.llm.wordscan import text_bytes

DICTIONARY_ROWS = 1500
CALIBRATION_ROWS = 1500
SAMPLE_TEXT_BYTES = 32_768
#: A longer text is sampled by so many excerpts, which stay within that size whatever its characters.
EXCERPTS = 8
DICTIONARY_BYTES = 65_536
PIECE_BYTES = 512
#: What a compressed piece costs besides its content, so that short last pieces don't weigh in.
FRAME_BYTES = 12
LEVEL = 3

_MODEL = pa.schema([("good", pa.binary()), ("bad", pa.binary()), ("weights", pa.list_(pa.float64())), ("centre", pa.list_(pa.float64())), ("offset", pa.float64())])


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train on."""
    pieces = [t[i:i + PIECE_BYTES] for t in texts for i in range(0, len(t), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, float] = (0.0, 0.0)
    centre: tuple[float, float] = (0.0, 0.0)
    offset: float = 0.0

    def measures(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text: (size with the bad dictionary - size with the good one) / their sum, and the log of size over length.

        An empty text gets the fitted texts' mean, so that it counts neither for nor against.
        """
        good, bad, view = _compressor(self.good), _compressor(self.bad), memoryview(data)
        out = np.tile(np.array(self.centre), (len(offsets) - 1, 1))
        for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            pieces = [view[at:min(at + PIECE_BYTES, end)] for at in range(start, end, PIECE_BYTES)]
            if pieces:
                with_good, with_bad = (sum(len(c.compress(p)) for p in pieces) for c in (good, bad))
                both = with_bad + with_good
                out[i] = (with_bad - with_good) / both, np.log(both / (2 * (end - start + FRAME_BYTES * len(pieces))))
        return out

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((measures - np.array(self.centre)) @ np.array(self.weights) + self.offset, -500, 500)))


def _calibrated(model: CompressionModel, x: np.ndarray, y: np.ndarray, rounds: int = 60) -> CompressionModel:
    """``model`` with a lightly regularised logistic curve through the measures ``x`` and labels ``y``, by Newton steps."""
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    features = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    beta, ridge = np.zeros(3), 0.01 * np.eye(3)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + ridge, features.T @ (y - p) - ridge @ beta)
        beta = beta + np.clip(step, -3, 3)
    return replace(model, weights=tuple(beta[:2] / scale), centre=tuple(centre), offset=float(beta[2]))


def _excerpts(text: str):
    """``EXCERPTS`` stretches of a long text at equal distances. No character takes more than four bytes."""
    apart = F.floor(F.length(text) / EXCERPTS).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(EXCERPTS - 1)), lambda i: F.substring(
        text, i * apart + 1, F.lit(SAMPLE_TEXT_BYTES // (4 * EXCERPTS)))), "")


def fit_compression_model(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Labels without an id, a value of 0 or 1 or a text are left out. With no text of one label
    the model scores every text with that of the other alone: 1.0 or 0.0; with no labelled
    text at all, 0.5.
    """
    per_label = DICTIONARY_ROWS + CALIBRATION_ROWS
    order = F.xxhash64("doc_id"), F.col("doc_id")
    usable = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = [usable.where(F.col("quality") == q).orderBy(*order).limit(per_label) for q in (0, 1)]
    texts = docs.select("doc_id", F.when(F.octet_length("text") <= SAMPLE_TEXT_BYTES, F.col("text")).otherwise(_excerpts("text")).alias("text"))
    texts = texts.where("text != ''")
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select(
        F.xxhash64("doc_id").alias("h"), "text", F.col("quality").cast("int").alias("quality")).orderBy("h", "text").limit(2 * per_label)
    fitted = map_batches(sample.select("text", "quality").coalesce(1), _fit, "good binary, bad binary, weights array<double>, centre array<double>, offset double").first()
    if fitted is None:
        return CompressionModel(b"", b"")
    return CompressionModel(bytes(fitted["good"]), bytes(fitted["bad"]), tuple(fitted["weights"]), tuple(fitted["centre"]), fitted["offset"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of all examples as one row, made by a task, so that the driver never holds the texts."""
    by_label: list[list[bytes]] = [[], []]
    for batch in batches:
        for text, quality in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("quality").to_pylist(), strict=True):
            by_label[quality].append(text)
    if by_label[0] or by_label[1]:
        model = _fitted(by_label)
        yield pa.RecordBatch.from_pylist([{"good": model.good, "bad": model.bad, "weights": list(map(float, model.weights)),
                                           "centre": list(map(float, model.centre)), "offset": model.offset}], _MODEL)


def _fitted(by_label: list[list[bytes]]) -> CompressionModel:
    """Dictionaries from the first texts of each label, calibrated on the others."""
    if not (by_label[0] and by_label[1]):
        return CompressionModel(b"", b"", offset=500.0 if by_label[1] else -500.0)
    per_label = DICTIONARY_ROWS + CALIBRATION_ROWS
    half = [max(1, len(t) * DICTIONARY_ROWS // per_label) for t in by_label]
    model = CompressionModel(_dictionary(by_label[1][:half[1]]), _dictionary(by_label[0][:half[0]]))
    fresh = [t[h:] or t for t, h in zip(by_label, half, strict=True)]
    data, offsets = text_bytes(pa.array([t.decode() for t in fresh[0] + fresh[1]], pa.string()))
    truth = np.repeat([0.0, 1.0], [len(fresh[0]), len(fresh[1])])
    return _calibrated(model, model.measures(data, offsets), truth)


def score_quality(docs: DataFrame, model: CompressionModel, column: str = "score") -> DataFrame:
    """``docs`` with ``column``, the calibrated chance that a text is good. Null and empty texts score as undecided evidence."""
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != column])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.score(model.measures(*text_bytes(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=[*batch.schema.names, column])

    return map_batches(rows, score, StructType([*rows.schema.fields, StructField(column, DoubleType())]))


def held_out(doc_id):
    """Whether a document belongs to the third that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """The model learned from the labels of all documents that are not held out."""
    return fit_compression_model(docs, labels.where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every row of ``documents``: ``doc_id, held_out, score, predicted``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
