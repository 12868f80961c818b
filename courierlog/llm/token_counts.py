"""Count the documents and tokens of flat token files that have no index.

Such a file is one run of fixed-width token ids in which an end-of-document id closes each
document. Files are cut into blocks without regard to documents. Every block is searched for
separators on its own, as one vector comparison. A prefix scan over the blocks' token counts and last
separators then says where the document that is open at a block's start began, which
stitches documents together across any number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlog.context import stored
from courierlog.llm.batches import map_batches

BLOCK_BYTES = 1 << 20
#: Blocks are scanned in runs of this many, and then the runs, so that no task gets all blocks of a large file.
RUN = 1024
#: Blocks that one task reads, one after the other.
TASK_BLOCKS = 32


def _read_ranges(block_bytes: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(quote(row["file"], safe=":/@"))
                with store.open_input_file(path) as file:
                    data = file.read_at(block_bytes, row["block"] * block_bytes)
                yield pa.RecordBatch.from_pylist([{**row, "data": data}], pa.schema([("file", pa.string()), ("block", pa.int64()), ("data", pa.binary())]))

    return read


def read_token_blocks(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, block, data`` of the flat files under ``path``, whatever their size; empty files have no block.

    Only names and lengths are listed first. Each task then reads the byte ranges of its own blocks, so
    every executor must reach the files: in a shared folder or a store that Arrow can open.
    ``block_bytes`` is a multiple of the ids' width.
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").where("length > 0")
    last = F.floor((F.col("length") - 1) / block_bytes).cast("bigint")
    total = files.agg(F.sum(last + 1)).first()[0] or 0
    blocks = files.select("file", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("block"))
    spread = blocks.repartition(total // TASK_BLOCKS + 1, "file", "block")
    return spread.mapInArrow(_read_ranges(block_bytes), "file string, block long, data binary")


def _ahead(blocks: DataFrame, value: Column, combine, name: str) -> DataFrame:
    """``blocks`` with ``combine`` of ``value`` over all earlier blocks of the file; null in the first."""
    before = (Window.unboundedPreceding, -1)
    runs = blocks.groupBy("file", "run").agg(combine(value).alias("_run"))
    runs = runs.select("file", "run", combine("_run").over(Window.partitionBy("file").orderBy("run").rowsBetween(*before)).alias("_runs"))
    within = combine(value).over(Window.partitionBy("file", "run").orderBy("block").rowsBetween(*before))
    both = F.array_compact(F.array("_runs", "_within"))
    total = F.aggregate(both, F.lit(0).cast("bigint"), lambda a, b: a + b) if combine is F.sum else F.array_max(both)
    return blocks.withColumn("_within", within).join(runs, ["file", "run"]).withColumn(name, total).drop("_within", "_runs")


def count_document_tokens(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """One row per document: ``file, document`` (from 0) ``, start, n_tokens``.

    ``blocks`` holds ``file, block, data``: consecutive pieces of each file, numbered in order, of
    whole little-endian ids of ``width`` bytes (2 or 4). The separator isn't counted. Two separators
    in a row enclose an empty document; tokens after the last separator are a document, too. Null or
    empty blocks hold nothing.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(d.as_buffer() if d.is_valid else b"", dtype=f"<u{width}") for d in batch.column("data")]
            found = [np.flatnonzero(t == separator) for t in tokens]
            yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("block"), pa.array([len(t) for t in tokens], pa.int64()),
                                              pa.array(found, pa.list_(pa.int64()))], names=["file", "block", "n", "at"])

    found = map_batches(
        blocks.select("file", F.col("block").cast("bigint").alias("block"), "data"), search, "file string, block long, n long, at array<long>")
    found = stored(found.withColumn("run", F.floor(F.col("block") / RUN)))
    summary = found.select("file", "run", "block", "n", F.size("at").cast("bigint").alias("separators"), F.try_element_at("at", F.lit(-1)).alias("last"))
    summary = _ahead(summary, F.col("n"), F.sum, "offset")
    summary = _ahead(summary, F.col("separators"), F.sum, "documents")
    summary = stored(_ahead(summary, F.col("offset") + F.col("last"), F.max, "closed"))

    placed = found.select("file", "block", "at").join(summary.select("file", "block", "offset", "documents", "closed"), ["file", "block"])
    begin = F.coalesce(F.col("closed") + 1, F.lit(0))
    ends = F.transform("at", lambda p, i: F.struct(
        (F.col("documents") + i).alias("document"),
        F.when(i == 0, begin).otherwise(F.col("offset") + F.try_element_at("at", F.greatest(i, F.lit(1))) + 1).alias("start"),
        (F.col("offset") + p).alias("end")))
    closed = placed.select("file", F.explode(ends).alias("d")).select("file", "d.document", "d.start", (F.col("d.end") - F.col("d.start")).alias("n_tokens"))
    totals = summary.groupBy("file").agg(F.sum("separators").alias("document"), F.coalesce(
        F.max(F.col("offset") + F.col("last")) + 1, F.lit(0)).alias("start"), F.sum("n").alias("n"))
    rest = totals.select("file", "document", "start", (F.col("n") - F.col("start")).alias("n_tokens")).where("n_tokens > 0")
    return closed.unionByName(rest)
