"""Split documents into shards of near equal bytes, each of similar documents.

A k-d tree over the documents' metadata (length, source, language): every node is split at
the weighted median of the dimension in which it is widest, so that shards hold documents
alike in length or origin. Medians come from histograms refined where the median falls.
Equal texts stay together. Large groups of them are placed first on every axis, so that
single documents even out the rest; only a group larger than a shard is dealt out in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlog.context import small_side, stored
from courierlog.llm.cuts import weighted_cuts

SHARDS = 16
#: Points above this part of a shard are large. A group of equal texts larger than a shard is cut into parts of this size.
PARTS_PER_SHARD = 64
DIMENSIONS = ("by_length", "by_source", "by_language")
_STEPS = (1 << 31) - 1


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumns({"_key": F.xxhash64(text), "_size": (F.octet_length(text) + 1).cast("bigint")})


def _parts(rows: DataFrame, large: DataFrame) -> DataFrame:
    """``rows`` with the part of its group of equal texts that a row belongs to."""
    spread = F.pmod(F.xxhash64("doc_id", F.coalesce("doc_id", F.monotonically_increasing_id())), F.col("_parts"))
    return rows.join(F.broadcast(large), "_key", "left").withColumn("_part", F.coalesce(spread, F.lit(0))).drop("_parts")


def _place(name: str):
    """A category's place on its axis: arbitrary, but the same for all its documents."""
    return F.coalesce(F.crc32(F.col(name).cast("string").cast("binary")) / float(1 << 32), F.lit(0.0))


def _tree(points: DataFrame, shards: int, large: int) -> DataFrame:
    """``points`` (weight and a value from 0 to 1 per dimension) with ``shard``."""
    nodes = points.withColumns({"first": F.lit(0), "shards": F.lit(shards)})
    while shards > 1:
        width = F.greatest(*[F.struct((F.max(d) - F.min(d)).alias("width"), F.lit(d).alias("name")) for d in DIMENSIONS])
        splits = nodes.where("shards > 1").groupBy(F.col("first").alias("group"), "shards").agg(
            width["name"].alias("widest"), F.sum("weight").alias("total")).withColumns({
                "left": F.floor(F.col("shards") / 2).cast("int"), "budget": F.expr("total * floor(shards / 2) / shards")})
        splits = stored(splits.drop("shards"))
        value = F.coalesce(*[F.when(F.col("widest") == d, F.col(d)) for d in DIMENSIONS])
        placed = stored(nodes.join(splits, F.col("first") == F.col("group"), "left").withColumn(
            "position", F.shiftleft(F.when(F.col("weight") > large, 0).otherwise(1 + F.floor(value * (_STEPS - 2))).cast("bigint"), 31) + F.pmod(F.xxhash64("_key", "_part"), F.lit(1 << 31))))
        cuts = weighted_cuts(placed.where("group is not null").select("group", "position", "weight"), splits.select("group", "budget"))
        cuts = stored(cuts.join(splits.select("group", "budget"), "group").select(  # the point on the cut goes where it disturbs less
            F.col("group").alias("g"), (F.col("cut") + F.when(2 * (F.col("budget") - F.col("before")) >= F.col("here"), 1).otherwise(0)).alias("cut")))
        right = F.coalesce(F.col("position") >= F.col("cut"), F.lit(False))
        nodes = placed.join(cuts, F.col("group") == F.col("g"), "left").select(
            "_key", "_part", "weight", *DIMENSIONS,
            F.when(right, F.col("first") + F.col("left")).otherwise(F.col("first")).alias("first"),
            F.when(F.col("group").isNull(), F.col("shards")).when(right, F.col("shards") - F.col("left")).otherwise(F.col("left")).alias("shards"))
        nodes, shards = stored(nodes), -(-shards // 2)
    return nodes.select("_key", "_part", F.col("first").alias("shard"))


def _planned(rows: DataFrame, shards: int | None, target_bytes: int | None) -> tuple[DataFrame, DataFrame]:
    total = rows.agg(F.sum("_size")).first()[0] or 0
    shards = shards or max(1, -(-total // target_bytes))
    part = max(1, total // (shards * PARTS_PER_SHARD))
    groups = rows.groupBy("_key").agg(
        F.sum("_size").alias("b"), F.count("*").alias("n"), (F.log2(F.max("_size")) / 31).alias("by_length"),
        F.min("by_source").alias("by_source"), F.min("by_language").alias("by_language")).where(f"n > 1 and b > {total // shards}")
    # Fewer groups than shards can each be larger than a shard.
    groups = stored(groups.select("_key", F.ceil(F.col("b") / part).alias("_parts"), *DIMENSIONS))
    large = groups.select("_key", "_parts")
    points = _parts(rows, large).groupBy("_key", "_part").agg(
        F.sum("_size").alias("weight"), (F.log2(F.max("_size")) / 31).alias("by_length"),
        F.min("by_source").alias("by_source"), F.min("by_language").alias("by_language"))
    points = stored(points)
    # A row without an id may get another part each time it is read, so that parts without a row need a shard, too.
    every = groups.select("_key", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)).alias("_part"), F.lit(1).cast("bigint").alias("weight"), *DIMENSIONS)
    points = points.unionByName(every.join(points, ["_key", "_part"], "left_anti"))
    return large, _tree(stored(points), shards, part)


def _metadata(docs: DataFrame) -> DataFrame:
    return _keyed(docs).select(
        "doc_id", "_key", "_size", F.crc32(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")).alias("text_crc32"),
        _place("source").alias("by_source"), _place("lang").alias("by_language"))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = 1 << 30) -> DataFrame:
    """``docs`` (doc_id, text, source, lang and any other columns) with ``shard``.

    Either ``shards`` is given, or as many are made as shards of ``target_bytes`` need. A text
    weighs its bytes and one more, so that empty and null texts count too.
    """
    large, tree = _planned(stored(_metadata(docs)), shards, target_bytes)
    keyed = _parts(_keyed(docs.drop("shard")), large)
    return keyed.join(small_side(tree), ["_key", "_part"]).drop("_key", "_part", "_size")


def shard_assignment(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of every row of ``docs``, and its slot: a number from 0 without gaps in its shard."""
    rows = stored(_metadata(docs))
    large, tree = _planned(rows, shards, None)
    placed = stored(_parts(rows, large).join(tree, ["_key", "_part"]).select("doc_id", "_size", "text_crc32", "shard").withColumn(
        "part", F.spark_partition_id()).sortWithinPartitions("shard").withColumn("row", F.monotonically_increasing_id()))
    # One row per partition and shard: each run of a shard in a partition starts after those in partitions ahead of it.
    runs = placed.groupBy("part", "shard").agg(F.min("row").alias("start"), F.count("*").alias("n"))
    ahead = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("ahead", F.coalesce(F.sum("n").over(ahead), F.lit(0))).drop("n")
    return placed.join(F.broadcast(runs), ["part", "shard"]).select(
        "doc_id", F.col("_size").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("row") - F.col("start") + F.col("ahead")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table in 16 shards of near equal bytes."""
    return shard_assignment(spark.read.parquet(f"{data_dir}/documents.parquet"))
