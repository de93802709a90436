"""Drops lines that many documents share, found through a sharded minimal perfect hash.

1. Every line's key is hashed to 128 bits; the documents holding each hash are counted.
2. The distinct hashes are dealt to shards of bounded size.  A shard is a minimal
   perfect hash (levels of bit arrays) that indexes two plain arrays: a 16-bit fingerprint and
   the document count, about six bytes a line.
3. Documents send the hashes of their lines, not the lines, to the shards and probe the
   arrays.  A shard that a very common line makes popular is copied, and its probes are dealt over
   the copies.  Probes stream past one shard at a time.
4. Only line numbers to drop return to the documents.

Exact copies of a text probe once: a text is known by its MD5 digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confluo.llm.columns import helper_columns
from confluo.session import checkpoint_root

SPACES = b" \t\n\x0b\x0c\r"
#: Distinct lines in a shard, and probes that one copy of a shard answers, on average.
SHARD_LINES, SHARD_PROBES = 1 << 18, 1 << 20
#: Slots for each key in a level of the perfect hash.
SPARSE = 2
MOST_COUNTED = 65535


def line_keys(text: str | None) -> list[bytes]:
    """Keys of the lines: ASCII white space stripped at both ends, A-Z lower-cased."""
    return [x.strip(SPACES) for x in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")]


def _mixed(a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    """A hash of both halves of the keys, another one for each level."""
    x = a ^ (b * np.uint64(0x9E3779B97F4A7C15) + np.uint64((level * 0xBF58476D1CE4E5B9) % (1 << 64)))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash: a key's slot is the rank of its bit in the first level where it is alone."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.ranks = [np.cumsum(x, dtype=np.int64) - x for x in levels]

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray) -> PerfectHash:
        """From distinct keys, given as two halves."""
        levels = []
        while len(a):
            size = max(64, SPARSE * len(a))
            at = (_mixed(a, b, len(levels)) % np.uint64(size)).astype(np.int64)
            taken = np.bincount(at, minlength=size)
            levels.append((taken == 1).astype(np.uint8))
            crowded = taken[at] > 1
            a, b = a[crowded], b[crowded]
        return cls(levels)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Slot of each key; a key that was not indexed gets -1 or any slot."""
        out = np.full(len(a), -1, np.int64)
        left = np.arange(len(a))
        for n, level in enumerate(self.levels):
            at = (_mixed(a[left], b[left], n) % np.uint64(len(level))).astype(np.int64)
            hit = level[at] == 1
            out[left[hit]] = self.before[n] + self.ranks[n][at[hit]]
            left = left[~hit]
        return out

    def to_bytes(self) -> tuple[bytes, list[int]]:
        return b"".join(np.packbits(x).tobytes() for x in self.levels), [len(x) for x in self.levels]

    @classmethod
    def from_bytes(cls, bits: bytes, sizes: list[int]) -> PerfectHash:
        levels, start = [], 0
        for size in sizes:
            n = (size + 7) // 8
            levels.append(np.unpackbits(np.frombuffer(bits, np.uint8, n, start), count=size))
            start += n
        return cls(levels)


def _fingerprints(a: np.ndarray) -> np.ndarray:
    return (a >> np.uint64(48)).astype("<u2")


SHARD_COLUMNS = "shard long, bits binary, sizes array<long>, prints binary, counts binary, probes long"


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    a, b = (rows[x].to_numpy(np.int64).view(np.uint64) for x in ("a", "b"))
    index = PerfectHash.build(a, b)
    slots = index.slots(a, b)
    prints, counts = np.zeros(len(a), "<u2"), np.zeros(len(a), "<u2")
    prints[slots], counts[slots] = _fingerprints(a), rows["n"].clip(upper=MOST_COUNTED).to_numpy()
    bits, sizes = index.to_bytes()
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "bits": [bits], "sizes": [sizes],
                         "prints": [prints.tobytes()], "counts": [counts.tobytes()], "probes": [int(rows["n"].sum())]})


def _hash_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        digests, numbers, first, hashes = [], [], [], []
        for digest, text in zip(batch["digest"], batch["text"]):
            seen = set()
            for i, key in enumerate(line_keys(text)):
                if key:
                    digests.append(digest)
                    numbers.append(i)
                    first.append(key not in seen)
                    seen.add(key)
                    hashes.append(xxhash.xxh3_128_digest(key))
        halves = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
        yield pd.DataFrame({"digest": digests, "line": np.array(numbers, np.int64),
                            "first": np.array(first, bool), "a": halves[:, 0], "b": halves[:, 1]})


def _probe(least: int):
    """Rows come by shard copy, its arrays first; lines found in ``least`` documents or more pass."""
    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, index, prints, counts = None, None, None, None
        for batch in batches:
            found = []
            for number, rows in batch.groupby("shard", sort=False):
                arrays = rows[rows["bits"].notna()]
                if len(arrays):
                    r = arrays.iloc[0]
                    shard, index = number, PerfectHash.from_bytes(r["bits"], list(r["sizes"]))
                    prints, counts = np.frombuffer(r["prints"], "<u2"), np.frombuffer(r["counts"], "<u2")
                rows = rows[rows["bits"].isna()]
                if not len(rows):
                    continue
                if shard != number:
                    raise RuntimeError(f"probes of shard {number} came without its arrays")
                a, b = (rows[x].to_numpy(np.int64).view(np.uint64) for x in ("a", "b"))
                slots = index.slots(a, b)
                known = (slots >= 0) & (prints[slots] == _fingerprints(a))
                found.append(rows.loc[known & (counts[slots] >= least), ["digest", "line"]])
            yield pd.concat(found) if found else batch.loc[[], ["digest", "line"]]

    return hits


def _without():
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def drop(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, numbers in zip(texts, dropped):
            lines = (text or "").split("\n")
            if numbers is None or not len(numbers):
                rows.append((text or "", len(lines), 0))
                continue
            gone = set(numbers)
            rows.append(("\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return drop


@helper_columns("_digest", "_known", "_gone", "_r")
def drop_shared_lines(docs: DataFrame, text: str = "text", *, min_documents: int = 10) -> DataFrame:
    """``docs`` with the lines gone whose key is in ``min_documents`` documents or more.

    Adds ``n_lines`` (before dropping) and ``n_dropped``.  Each row is one document, repeated
    rows included.  Lines of white space only always stay.  A null text is one empty line and
    becomes the empty text.  Columns of the same names are replaced.
    """
    if not 0 < min_documents <= MOST_COUNTED:
        raise ValueError(f"min_documents must be from 1 to {MOST_COUNTED}")
    spark = docs.sparkSession
    checkpoint_root(spark)
    digest = F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
    lines = (docs.select(digest.alias("digest"), F.col(text).alias("text"))
             .mapInPandas(_hash_lines, "digest binary, line long, first boolean, a long, b long").checkpoint())
    counts = lines.where("first").groupBy("a", "b").agg(F.count("*").alias("n")).checkpoint()
    shards = max(1, -(-counts.count() // SHARD_LINES))
    shard = F.pmod(F.col("b"), F.lit(shards))
    index = (counts.withColumn("shard", shard).groupBy("shard").applyInPandas(_build_shard, SHARD_COLUMNS)
             .withColumn("copies", F.ceil(F.col("probes") / SHARD_PROBES)).checkpoint())
    copied = index.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    # one small row for each shard of 2**18 lines
    sizes = F.broadcast(index.select("shard", "copies"))
    probes = (lines.dropDuplicates(["digest", "line"]).withColumn("shard", shard).join(sizes, "shard")
              .withColumn("copy", F.pmod(F.xxhash64("digest"), F.col("copies"))))
    nothing = [F.lit(0).cast("long").alias(c) for c in ("line", "a", "b")]  # null would turn the columns to floats
    hits = (copied.select("shard", "copy", "bits", "sizes", "prints", "counts", *nothing)
            .unionByName(probes.select("shard", "copy", "digest", "line", "a", "b"), allowMissingColumns=True)
            .repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("bits").desc_nulls_last())
            .mapInPandas(_probe(min_documents), "digest binary, line long"))
    gone = (hits.groupBy("digest").agg(F.collect_list("line").alias("_gone"))
            .withColumnRenamed("digest", "_known").checkpoint())  # a plain table can be joined to many copies of one text
    kept = (docs.withColumn("_digest", digest).join(gone, F.col("_digest") == F.col("_known"), "left")
            .withColumn("_r", _without()(F.col(text), F.col("_gone"))))
    return (kept.withColumns({text: F.col("_r.text"), "n_lines": F.col("_r.n_lines"), "n_dropped": F.col("_r.n_dropped")})
            .drop("_digest", "_known", "_gone", "_r"))
