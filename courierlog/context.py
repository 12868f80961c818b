"""Shared job context: the loaded tables, canonical statuses and a work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlog.operators.vocabulary import Vocabulary, with_canonical_status
from courierlog.sources import tables


class Context:
    """Tables of one data folder, loaded lazily, with the status vocabulary compiled once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._vocab: Vocabulary | None = None

    def table(self, name: str) -> DataFrame:
        return tables.load_table(self.spark, self.data_dir, name)

    @property
    def vocab(self) -> Vocabulary:
        if self._vocab is None:
            self._vocab = Vocabulary.from_table(self.table("status_codes"))
        return self._vocab

    def events(self) -> DataFrame:
        """The staging log with ``canon`` and ``rank`` added."""
        return with_canonical_status(self.table("status_events"), self.vocab)

    def canonical(self, df: DataFrame) -> DataFrame:
        return with_canonical_status(df, self.vocab)


def shared_work_dir(spark: SparkSession) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    Jobs that write tables (staging, summaries, streaming checkpoints) put them
    here. The folder is read from ``spark.checkpoint.dir``. Where that is unset, a
    single-process session (``local[...]``) gets a temporary folder, which its one
    machine can always reach; a cluster session is refused.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that write tables")
        base = tempfile.mkdtemp(prefix="courierlog-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/courierlog-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage like a checkpoint, survives the loss of executors, and keeps
    Parquet's compression and column pruning for the plans that read it.
    """
    path = shared_work_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of the log that a task sorts at once.
TASK_ROWS = 500_000


def parts_of(rows: DataFrame) -> int:
    """Partitions to deal ``rows`` out to by a key, so that a task's share stays the same however many there are.

    Counts ``rows``, which stored tables answer from their files' footers.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // TASK_ROWS + 1)


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` rows, else as it is.

    For narrow tables of keys that pick rows of a wide one: while they are small, the wide
    rows need no shuffle.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
