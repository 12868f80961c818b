"""Counting quotient filters: sorted, compact and exact counters of keys of several 64-bit numbers.

An invertible permutation spreads a key's first number evenly over 64 bits, given the others. Its
high bits are the quotient: they say which slot an entry lies in and are stored only as the number of
entries per slot, in one bit per slot and entry. The low bits are the remainder, which is kept in full, as
are the key's other numbers. So nothing is lost: a filter lists its keys again, in order of the quotient.

A filter is cut into slices by its first quotient bits. Slices of one range from many shards merge as
sorted runs, independently of all other ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlog.llm.batches import map_batches
from courierlog.llm.wordscan import mix

#: Entries that a task gathers before it writes them out as a filter.
FILTER_ENTRIES = 2_000_000
#: Quotient bits by which slices split in one shuffle. More are split off in further rounds.
SPLIT_BITS = 9
SLICE = "part long, slot_bits int, runs binary, remainders binary, others binary, counts binary, large binary"
_SLICE_SCHEMA = pa.schema([("part", pa.int64()), ("slot_bits", pa.int32())] + [
    (name, pa.binary()) for name in ("runs", "remainders", "others", "counts", "large")])

_ONE, _TWO = 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53  # the multipliers of ``mix``


def _unmix(values: np.ndarray) -> np.ndarray:
    for factor in (_TWO, _ONE):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(pow(factor, -1, 1 << 64))
    return values ^ (values >> np.uint64(33))


def _blend(others: np.ndarray) -> np.ndarray:
    out = np.zeros(others.shape[1], dtype=np.uint64)
    for row in others:
        out = mix(out ^ row) + np.uint64(1)
    return out


def permute(keys: np.ndarray) -> np.ndarray:
    """``keys`` (one row per number of the key) with the first number spread evenly."""
    return np.concatenate([mix(keys[:1] ^ _blend(keys[1:])), keys[1:]])


def restore(keys: np.ndarray) -> np.ndarray:
    """Undo ``permute``."""
    return np.concatenate([_unmix(keys[:1]) ^ _blend(keys[1:]), keys[1:]])


def merge_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Permuted keys in order, each once, with its summed count."""
    order = np.argsort(keys[0], kind="stable")  # sorted runs are merged, not sorted anew
    sorted_ = np.take(keys, order, axis=1)
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (sorted_[:, 1:] != sorted_[:, :-1]).any(axis=0)
    if (fresh[1:] & (sorted_[0, 1:] == sorted_[0, :-1])).any():  # different keys with one first number may alternate
        order = np.lexsort(keys[::-1])
        sorted_ = np.take(keys, order, axis=1)
        fresh[1:] = (sorted_[:, 1:] != sorted_[:, :-1]).any(axis=0)
    start = np.flatnonzero(fresh)
    return np.take(sorted_, start, axis=1), np.add.reduceat(counts[order], start) if len(start) else counts


def write_slices(keys: np.ndarray, counts: np.ndarray, part_bits: int) -> pa.RecordBatch:
    """A filter of merged keys, cut into the slices that hold an entry."""
    part = (keys[0] >> np.uint64(64 - part_bits)).astype(np.int64) if part_bits else np.zeros(len(counts), np.int64)
    cuts = np.concatenate([np.flatnonzero(np.diff(part, prepend=-1)), [len(part)]]).tolist()
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        slot_bits = min((b - a).bit_length(), 63 - part_bits)
        slot = (keys[0, a:b] << np.uint64(part_bits)) >> np.uint64(64 - slot_bits)
        runs = np.zeros((1 << slot_bits) + b - a, dtype=np.uint8)
        runs[slot.astype(np.int64) + np.arange(b - a)] = 1  # a one for each entry, a zero after each slot
        kept = -(-(64 - part_bits - slot_bits) // 8)
        n = counts[a:b]
        rows.append((int(part[a]), slot_bits, np.packbits(runs).tobytes(), keys[0, a:b, None].view(np.uint8)[:, :kept].tobytes(),
                     keys[1:, a:b].tobytes(), np.minimum(n, 255).astype(np.uint8).tobytes(), n[n >= 255].tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), _SLICE_SCHEMA, strict=True)], schema=_SLICE_SCHEMA)


def read_slice(row: dict, part_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys and counts of one slice."""
    counts = np.frombuffer(row["counts"], np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(row["large"], np.int64)
    size, slot_bits = len(counts), row["slot_bits"]
    slot = np.flatnonzero(np.unpackbits(np.frombuffer(row["runs"], np.uint8))) - np.arange(size)
    low = 64 - part_bits - slot_bits
    remainder = np.zeros((size, 8), dtype=np.uint8)
    remainder[:, :-(-low // 8)] = np.frombuffer(row["remainders"], np.uint8).reshape(size, -1)
    first = remainder.view(np.uint64)[:, 0] & np.uint64((1 << low) - 1) | slot.astype(np.uint64) << np.uint64(low)
    if part_bits:
        first |= np.uint64(row["part"]) << np.uint64(64 - part_bits)
    return np.concatenate([first[None], np.frombuffer(row["others"], np.uint64).reshape(-1, size)]), counts


def gather(parts: Iterator[tuple[np.ndarray, np.ndarray]], part_bits: int, entries: int) -> Iterator[pa.RecordBatch]:
    """Filters of ``entries`` entries or a little more from runs of permuted keys and counts."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[1])
        if size >= entries:
            merged = merge_counts(np.concatenate([k for k, _ in held], axis=1), np.concatenate([n for _, n in held]))
            held, size = [merged], len(merged[1])
            if 2 * size >= entries:
                yield write_slices(*merged, part_bits)
                held, size = [], 0
    if size:
        yield write_slices(*merge_counts(np.concatenate([k for k, _ in held], axis=1), np.concatenate([n for _, n in held])), part_bits)


def count_keys(df: DataFrame, keys_of, names: list[str], expected: int, min_count: int, entries: int = FILTER_ENTRIES,
               split_bits: int = SPLIT_BITS) -> DataFrame:
    """How often each key occurs, for those that do at least ``min_count`` times: columns ``names`` and ``n``.

    ``keys_of`` turns a batch of ``df`` into arrays of keys, one row per number of the key. Numbers come back as
    signed. ``expected`` is the most keys there can be, repeats included; it sets into how many ranges they are split.
    """
    part_bits = max(0, (expected // entries).bit_length())
    bits = min(part_bits, split_bits)

    def counted(batches: Iterator[pa.RecordBatch], bits: int = bits) -> Iterator[pa.RecordBatch]:
        yield from gather((merge_counts(permute(keys), np.ones(keys.shape[1], np.int64))
                           for batch in batches for keys in keys_of(batch) if keys.shape[1]), bits, entries)

    def refined(before: int, after: int):
        def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from gather((read_slice(row, before) for batch in batches for row in batch.to_pylist()), after, entries)
        return refine

    slices = map_batches(df, counted, SLICE)
    while bits < part_bits:
        step = min(part_bits, bits + split_bits)
        slices = map_batches(slices.repartition("part").sortWithinPartitions("part"), refined(bits, step), SLICE)
        bits = step

    def total(table: pa.Table) -> pa.Table:
        runs = [read_slice(row, part_bits) for row in table.to_pylist()]
        keys, counts = merge_counts(np.concatenate([k for k, _ in runs], axis=1), np.concatenate([n for _, n in runs]))
        often = counts >= min_count
        return pa.table([*restore(keys[:, often]).view(np.int64), counts[often]], names=[*names, "n"])

    return slices.groupBy("part").applyInArrow(total, ", ".join(f"{name} long" for name in [*names, "n"]))


def frequent_slots(df: DataFrame, names: list[str], slot_bits: int) -> np.ndarray:
    """A bitmap of ``2 ** slot_bits`` bits that says where the keys of ``df`` fall. Its size doesn't depend on theirs."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                slot = slot_of(permute(np.stack([batch.column(n).to_numpy().view(np.uint64) for n in names])), slot_bits)
                yield pa.RecordBatch.from_arrays([pa.array(slot >> 6), pa.array(np.left_shift(1, slot & 63, dtype=np.int64))], names=["word", "bit"])

    found = map_batches(df.select(*names), slots, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (slot_bits - 6), dtype=np.int64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bitmap


def slot_of(permuted: np.ndarray, slot_bits: int) -> np.ndarray:
    return (permuted[0] >> np.uint64(64 - slot_bits)).astype(np.int64)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys fall on a set bit: all that the bitmap was made from, and few others while it is sparse."""
    slot = slot_of(permute(keys), len(bitmap).bit_length() + 5)
    return (bitmap[slot >> 6] >> (slot & 63) & 1).astype(bool)
