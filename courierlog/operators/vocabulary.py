"""The status vocabulary and the canonical spelling of raw statuses.

The log carries statuses in other case, with accents, with stray spaces, or
unknown. A raw status is canonical when it equals a listed status ignoring letter
case and accents (spaces stay significant). The vocabulary is a small reference
table; it is read once on the driver, after checking its size, and compiled into
a ``CASE`` expression so the mapping runs JVM-side with no join. Exact spellings
take a hash-set fast path; only the rare variants reach the accent-insensitive
collation comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The vocabulary is a fixed list of statuses; anything bigger is not a vocabulary.
MAX_VOCABULARY = 1000

# Rank given to unknown and NULL statuses: before every listed status.
UNKNOWN_RANK = -1

_COLLATION = "UNICODE_CI_AI"


@dataclass(frozen=True)
class Vocabulary:
    names: tuple[str, ...]
    ranks: tuple[int, ...]
    terminal: tuple[bool, ...]

    @classmethod
    def from_table(cls, codes: DataFrame) -> "Vocabulary":
        rows = codes.select("status", "status_rank", "is_terminal").limit(MAX_VOCABULARY + 1).collect()
        if len(rows) > MAX_VOCABULARY:
            raise ValueError(f"status vocabulary has more than {MAX_VOCABULARY} rows")
        rows = sorted(rows, key=lambda r: (r["status_rank"], r["status"]))
        return cls(
            names=tuple(r["status"] for r in rows),
            ranks=tuple(int(r["status_rank"]) for r in rows),
            terminal=tuple(bool(r["is_terminal"]) for r in rows),
        )

    def canonical(self, raw: Column | str) -> Column:
        """The listed spelling equal to ``raw`` ignoring case and accents, else NULL."""
        c = F.col(raw) if isinstance(raw, str) else raw
        loose = None
        for name in self.names:
            cond = F.collate(c, _COLLATION) == F.collate(F.lit(name), _COLLATION)
            loose = F.when(cond, F.lit(name)) if loose is None else loose.when(cond, F.lit(name))
        return F.when(c.isin(*self.names), c).otherwise(loose)

    def rank_of(self, canonical: Column | str) -> Column:
        c = F.col(canonical) if isinstance(canonical, str) else canonical
        expr = F.lit(UNKNOWN_RANK)
        out = None
        for name, rank in zip(self.names, self.ranks):
            cond = c == F.lit(name)
            out = F.when(cond, F.lit(rank)) if out is None else out.when(cond, F.lit(rank))
        return out.otherwise(expr) if out is not None else expr

    def is_terminal(self, canonical: Column | str) -> Column:
        """True for terminal statuses; unknown and NULL statuses are not terminal."""
        c = F.col(canonical) if isinstance(canonical, str) else canonical
        names = [n for n, t in zip(self.names, self.terminal) if t]
        return F.coalesce(c.isin(*names), F.lit(False)) if names else F.lit(False)


def with_canonical_status(events: DataFrame, vocab: Vocabulary, raw: str = "status") -> DataFrame:
    """Add ``canon`` (canonical status or NULL) and ``rank`` (its listed order)."""
    return events.withColumn("canon", vocab.canonical(raw)).withColumn("rank", vocab.rank_of("canon"))


def status_normalization(events: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row per distinct raw status (NULL included) with its canonical spelling.

    Aggregates first (partial aggregation keeps the shuffle to the few distinct
    spellings per task), then maps the handful of surviving values.
    """
    counts = events.groupBy(F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("n_rows"))
    canon = vocab.canonical("raw_status")
    return counts.select(
        "raw_status",
        canon.alias("canonical_status"),
        F.coalesce(F.col("raw_status") == canon, F.lit(False)).alias("is_exact"),
        F.col("n_rows").cast("bigint"),
    )
