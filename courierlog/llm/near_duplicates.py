"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

A document's set holds its distinct runs of ``SHINGLE`` words, A-Z folded. Two documents
are linked when the overlap of their sets is at least ``threshold`` of their union, and
linked documents form groups.

1. One pass takes ``BANDS * ROWS`` MinHash samples of every text. The samples give the band
   keys, and are folded into an odd sketch: a bitmap whose bit flips once per sample that
   falls on it. Samples that two documents share cancel out, so the population count of the
   XOR of two sketches estimates their similarity, sharpest where it is high.
2. Documents with the same word sequence collapse into one node.
3. Every band bucket offers its smallest node to each other member. Offers whose sketches
   come near the threshold join nodes into families. In a bucket that still holds several
   families, as where unlike documents share passages, each member outside the largest is then
   held against all others by sketch, so that families hold every pair that shares a bucket.
4. Families are compared on their full sets in tiles of bounded size. Each tile returns a
   spanning forest of its links. Large families are first compared within tiles that share a
   few seed documents; then what stayed outside the largest group is compared with the rest.
   A tight group of copies thus costs time in proportion to its size.

At the defaults a pair at exactly 0.75 shares no band with a chance of 5 in a million; more
similar pairs with less.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlog.context import small_side, stored
from courierlog.llm.batches import map_batches
from courierlog.llm.wordscan import mix, scan_words, shingles
from courierlog.operators.components import connected_components

SHINGLE = 5
THRESHOLD = 0.75
BANDS, ROWS = 32, 4
SKETCH_BITS = 512
#: A sketch estimate this far below the threshold (over four standard errors) still leads to a full comparison.
ESTIMATE_SLACK = 0.18
TILE_ROWS, TILE_BYTES = 2048, 8 << 20
#: Sketches that are compared in one task.
SKETCH_ROWS = 8192
SEEDS = 16

_SAMPLES = BANDS * ROWS
_FACTORS = (np.random.default_rng(20).integers(0, 1 << 32, _SAMPLES, dtype=np.uint32) | np.uint32(1))[:, None]


def _sequence_key(word_hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(word_hashes.tobytes(), digest_size=16).digest()


def _samples(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    short = (shingle_set >> np.uint64(32)).astype(np.uint32)
    low = np.full(_SAMPLES, np.uint32(0xFFFFFFFF))
    for at in range(0, len(short), 4096):
        np.minimum(low, (_FACTORS * short[at:at + 4096]).min(axis=1), out=low)
    return low


def _band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(samples), BANDS))
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + samples[:, k::ROWS])
    return keys.view(np.int64)


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    place = mix(samples.astype(np.uint64) + (np.arange(_SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    flat = place.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    parity = np.bincount(flat.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)


def estimated_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the population count of two sketches' XOR."""
    share = np.minimum(2 * differing_bits / SKETCH_BITS, 1 - 1e-9)
    return 1 + SKETCH_BITS / (4 * _SAMPLES) * np.log(1 - share)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.num_rows
        for words in scan_words(batch.column("text"), lower=True):
            values, first = shingles(words, SHINGLE)
            size, samples, keys = np.zeros(len(words), np.int64), np.zeros((len(words), _SAMPLES), np.uint32), []
            for i in range(len(words)):
                distinct = np.unique(values[first[i]:first[i + 1]])
                size[i] = len(distinct)
                samples[i] = _samples(distinct)
                keys.append(_sequence_key(words.hash[words.first[i]:words.first[i + 1]]))
            part = slice(words.row0, min(words.row0 + len(words), rows))
            bands = pa.ListArray.from_arrays(np.arange(0, (len(words) + 1) * BANDS, BANDS, dtype=np.int32),
                                             pa.array(_band_keys(samples).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[part], batch.column("fetch")[part], pa.array(keys, pa.binary()), pa.array(size),
                 pa.array(np.diff(words.offsets).astype(np.int64)), bands,
                 pa.array([s.tobytes() for s in _odd_sketches(samples)], pa.binary())],
                names=["doc_id", "fetch", "key", "n_shingles", "n_bytes", "bands", "sketch"])


def _forest(tile: pa.Table, percent: int) -> pa.Table:
    """Links between the different components of each family in the tile, enough to connect them."""
    texts = tile.column("text").combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    keys, sets = tile.column("key").to_pylist(), []
    for words in scan_words(texts, lower=True):
        values, first = shingles(words, SHINGLE)
        for i in range(len(words)):
            true_text = _sequence_key(words.hash[words.first[i]:words.first[i + 1]]) == keys[len(sets)]
            sets.append(np.unique(values[first[i]:first[i + 1]]) if true_text else None)
    column = {c: tile.column(c).to_numpy() for c in ("family", "component", "node", "probe", "base")}
    sketch = np.frombuffer(b"".join(tile.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)
    usable = np.array([i for i, s in enumerate(sets) if s is not None], dtype=np.int64)
    usable = usable[np.lexsort((column["node"][usable], column["family"][usable]))]
    cuts = np.flatnonzero(np.diff(column["family"][usable])) + 1
    size = np.array([0 if s is None else len(s) for s in sets])
    least = percent / 100 - ESTIMATE_SLACK
    ones, others = [], []
    for family in np.split(usable, cuts) if len(usable) else []:
        root = dict(zip(column["component"][family].tolist(), column["component"][family].tolist(), strict=True))

        def find(x: int, root: dict = root) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        probes, bases = family[column["probe"][family]], family[column["base"][family]]
        for at in range(0, len(probes), 256):
            block = probes[at:at + 256]
            bits = np.zeros((len(block), len(bases)), dtype=np.int32)
            for k in range(sketch.shape[1]):
                bits += np.bitwise_count(sketch[block, k][:, None] ^ sketch[bases, k][None, :])
            small, large = np.minimum.outer(size[block], size[bases]), np.maximum.outer(size[block], size[bases])
            near = estimated_similarity(bits)
            near[(100 * small < percent * large) | (column["component"][block][:, None] == column["component"][bases][None, :])] = -1
            rows, cols = np.nonzero(near >= least)
            for k in np.argsort(-near[rows, cols], kind="stable"):
                a, b = block[rows[k]], bases[cols[k]]
                one, other = find(int(column["component"][a])), find(int(column["component"][b]))
                if one == other:
                    continue
                both = np.concatenate([sets[a], sets[b]])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                if 100 * common >= percent * (len(both) - common):
                    root[max(one, other)] = min(one, other)
                    ones.append(int(column["node"][a]))
                    others.append(int(column["node"][b]))
    return pa.table({"node": pa.array(ones, pa.int64()), "other": pa.array(others, pa.int64())})


def _links(tiles: DataFrame, percent: int) -> DataFrame:
    def compare(tile: pa.Table) -> pa.Table:
        return _forest(tile, percent)

    return tiles.groupBy("group", "tile").applyInArrow(compare, "node long, other long")


def _meetings(tile: pa.Table, least: float) -> pa.Table:
    """Families with a pair of similar sketches in one bucket, enough to connect them."""
    band = tile.column("band").to_numpy()
    order = np.argsort(band, kind="stable")
    band = band[order]
    sketch = np.frombuffer(b"".join(tile.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)[order]
    names, family = np.unique(tile.column("family").to_numpy()[order], return_inverse=True)
    root, ones, others = np.arange(len(names)), [], []

    def find(x: int) -> int:
        while root[x] != x:
            x = int(root[x])
        return x

    at = np.arange(len(band))
    for step in range(1, len(band)):  # each row with the one ``step`` rows on, in all buckets at once
        at = at[:np.searchsorted(at, len(band) - step)]
        at = at[band[at] == band[at + step]]
        if not len(at):
            break
        apart = at[family[at] != family[at + step]]
        bits = np.bitwise_count(sketch[apart] ^ sketch[apart + step]).sum(axis=1, dtype=np.int64)
        near = apart[estimated_similarity(bits) >= least]
        for a, b in zip(family[near].tolist(), family[near + step].tolist(), strict=True):
            one, other = find(a), find(b)
            if one != other:
                root[max(one, other)] = min(one, other)
                ones.append(int(names[one]))
                others.append(int(names[other]))
        if len(near):
            while (root != root[root]).any():
                root = root[root]
            family = root[family]
    return pa.table({"node": pa.array(ones, pa.int64()), "other": pa.array(others, pa.int64())})


def _across_families(banded: DataFrame, families: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Pairs of families that meet in a bucket with similar members. A node without a family is its own."""
    members = stored(banded.join(families, "node", "left").select("band", "node", F.coalesce("component", "node").alias("family")))
    sizes = members.groupBy("band", "family").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "family"))["family"].alias("main"), F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("n_out"))
    mixed = stored(sizes.where("n_out > 0").select(
        "band", "main", F.ceil(F.col("n_out") / SKETCH_ROWS).alias("probes"), F.ceil(F.col("n") / SKETCH_ROWS).alias("bases"), "n"))
    packs = max(1, -(-(mixed.agg(F.sum("n")).first()[0] or 0) // SKETCH_ROWS))
    h, one = F.xxhash64("node"), F.lit(1).cast("bigint")
    base = F.transform(F.sequence(one, F.col("probes")), lambda k: (k - 1) * F.col("bases") + F.pmod(h, F.col("bases")))
    probe = F.transform(F.sequence(one, F.col("bases")), lambda k: F.pmod(h, F.col("probes")) * F.col("bases") + k - 1)
    tiles = members.join(small_side(mixed), "band").select(
        "band", "node", "family", F.when(F.col("bases") > 1, F.col("band")).otherwise(F.pmod(F.xxhash64("band"), F.lit(packs))).alias("group"),
        F.explode(F.when(F.col("family") == F.col("main"), base).otherwise(F.array_union(base, probe))).alias("tile"))

    def compare(tile: pa.Table) -> pa.Table:
        return _meetings(tile, least)

    return tiles.join(sketches, "node").groupBy("group", "tile").applyInArrow(compare, "node long, other long")


def _tiles_needed(rows, n_bytes):
    return F.greatest(F.ceil(rows / TILE_ROWS), F.ceil(n_bytes / TILE_BYTES), F.lit(1)).cast("int")


def _within_tiles(members: DataFrame) -> DataFrame:
    """Every family member in one tile; seeds of a family in each of its tiles; small families share tiles."""
    total = members.agg(F.count("*").alias("n"), F.sum("n_bytes").alias("b")).first()
    packs = max(1, -(-total["n"] // TILE_ROWS), -(-(total["b"] or 0) // TILE_BYTES))
    own = F.pmod(F.xxhash64("node"), F.col("tiles"))
    seed = F.pmod(F.xxhash64("node", F.lit(1)), F.col("rows")) < SEEDS
    return members.withColumns({
        "probe": F.lit(True), "base": F.lit(True), "component": F.col("node"),
        "group": F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("family"), F.lit(packs))).otherwise(-1 - F.col("family")),
        "tile": F.explode(F.when((F.col("tiles") > 1) & seed, F.sequence(F.lit(0).cast("bigint"), F.col("tiles").cast("bigint") - 1))
                          .otherwise(F.array(own)))})


def _across_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Of families with several tiles: members outside the largest group, against all members."""
    large = members.where("tiles > 1").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    sizes = large.groupBy("family", "component").agg(F.count("*").alias("n"), F.sum("n_bytes").alias("b"))
    main = sizes.groupBy("family").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"), F.sum("n").alias("n_all"), F.sum("b").alias("b_all"),
        (F.sum("n") - F.max("n")).alias("n_out"), F.sum("b").alias("b_out"))
    main = main.where("n_out > 0").select(
        "family", "main", _tiles_needed(F.col("n_out"), F.col("b_out") * F.col("n_out") / F.col("n_all")).alias("probes"),
        _tiles_needed(F.col("n_all"), F.col("b_all")).alias("bases"))
    large = large.join(main, "family").withColumn("group", -1 - F.col("family"))
    h = F.xxhash64("node")

    def copies(times: str, place):
        return F.explode(F.transform(F.sequence(F.lit(0), F.col(times) - 1), place)).alias("tile")

    columns = [c for c in large.columns if c not in ("main", "probes", "bases")]
    probe = large.where(F.col("component") != F.col("main")).select(
        *columns, F.lit(True).alias("probe"), F.lit(False).alias("base"),
        copies("bases", lambda k: F.pmod(h, F.col("probes")) * F.col("bases") + k))
    base = large.select(*columns, F.lit(False).alias("probe"), F.lit(True).alias("base"),
                        copies("probes", lambda k: k * F.col("bases") + F.pmod(h, F.col("bases"))))
    return probe.unionByName(base)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id in the document's group and ``kept`` marks the
    document that bears it. A text of fewer than five words has one shingle, its whole
    sequence. A null, empty or blank text has none, is linked with nothing and kept. A
    document without an id takes part and gets its group's smallest id, or null, and is kept,
    in a group without any id. Rows that repeat the smallest id are all marked as kept. Other
    columns are ignored.
    """
    percent = round(100 * threshold)
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    doc_id = F.col(f"`{id_column}`").cast("bigint")
    rows = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.xxhash64(text)).alias("fetch"), text.alias("text"))
    profiles = stored(map_batches(
        rows, _profile, "doc_id long, fetch long, key binary, n_shingles long, n_bytes long, bands array<long>, sketch binary"))
    nodes = stored(profiles.where("n_shingles > 0").groupBy("key").agg(
        F.min("doc_id").alias("lowest"), F.min("fetch").alias("fetch"),
        *[F.first(c).alias(c) for c in ("n_bytes", "bands", "sketch")]).withColumn("node", F.monotonically_increasing_id()))

    banded = nodes.select("node", F.explode("bands").alias("band"))
    offers = banded.groupBy("band").agg(F.min("node").alias("other"), F.count("*").alias("n")).where("n > 1")
    pairs = banded.join(offers, "band").where("node != other").select("node", "other").distinct()
    sketches = nodes.select("node", "sketch")
    pairs = pairs.join(sketches, "node").join(
        sketches.select(F.col("node").alias("other"), F.col("sketch").alias("other_sketch")), "other")
    families = connected_components(_similar(pairs, threshold - 0.25).select("node", "other"))
    met = stored(_across_families(banded.join(offers.select("band"), "band"), families, sketches, threshold - ESTIMATE_SLACK))
    if not met.isEmpty():
        families = connected_components(families.select("node", F.col("component").alias("other")).unionByName(met))

    totals = families.join(nodes.select("node", "n_bytes"), "node").groupBy("component").agg(
        F.count("*").alias("rows"), F.sum("n_bytes").alias("b"))
    members = families.join(totals.withColumn("tiles", _tiles_needed(F.col("rows"), F.col("b"))), "component").withColumnRenamed(
        "component", "family")
    members = members.drop("b").join(nodes.select("node", "fetch", "key", "sketch", "n_bytes"), "node")
    members = stored(members)
    texts = stored(rows.select("fetch", "text").join(small_side(members.select("node", "fetch")), "fetch").select("node", "text"))

    links = stored(_links(_within_tiles(members).join(texts, "node"), percent))
    components = connected_components(links)
    if not members.where("tiles > 1").isEmpty():
        more = stored(_links(_across_tiles(members, components).join(texts, "node"), percent))
        components = connected_components(links.unionByName(more))

    lowest = components.join(nodes.select("node", "lowest"), "node")
    lowest = lowest.join(lowest.groupBy("component").agg(F.min("lowest").alias("component_id")), "component").select("node", "component_id")
    keys = nodes.select("node", "key", "lowest").join(lowest, "node", "left").select(
        "key", F.coalesce("component_id", "lowest").alias("component_id"))
    found = profiles.select("doc_id", "n_shingles", "key").join(keys, "key", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _similar(pairs: DataFrame, least: float) -> DataFrame:
    """Pairs whose sketches put them at ``least`` or more."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
                        for c in ("sketch", "other_sketch"))
                yield batch.filter(pa.array(estimated_similarity(np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)) >= least))

    return map_batches(pairs, keep, pairs.schema)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
