"""Packs documents into sequences of fixed capacity by linear grouping and best fit.

Only the number of pieces of each length matters for a packing, and there are at most as many
lengths as a sequence has tokens.  So Spark counts lengths, the driver plans on that
histogram, and the plan, a few thousand rows at any data size, tells every piece its place
from its rank among the pieces of its length.

Planning (Fernandez de la Vega and Lueker's linear grouping):

1. Large pieces, sorted by length, are cut into groups of equal cardinality; within a group every
   length counts as the group's largest, which leaves few sizes.
2. Column generation finds how often to use each configuration of these sizes.
3. The groups' actual pieces take the configurations' slots.
4. What is left over, and all small pieces, go best-fit into the remaining gaps.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from confluo.llm.tokens import encoder_in_worker, read_tokenizer_file
from confluo.session import checkpoint_root

GROUPS = 100


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits into the capacity (sizes may repeat)."""
    rest = np.arange(capacity + 1) - sizes[:, None]
    values, chosen = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):  # with one piece more each time
        gains = np.where(rest >= 0, worth[:, None] + values[rest.clip(0)], -np.inf)
        best, gain = gains.argmax(0), gains.max(0)
        better = gain > values + 1e-12
        if not better.any():
            break
        values = np.where(better, gain, values)
        chosen.append(np.where(better, best, -1))
    counts, room = np.zeros(len(sizes)), capacity
    for choice in reversed(chosen):
        if choice[room] >= 0:
            counts[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return float(values[capacity]), counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """How often to use which configuration so that about all of the demand is met with few sequences."""
    k = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(20 * k):
        use = np.linalg.solve(basis, demand)
        worth = np.linalg.solve(basis.T, np.ones(k))
        value, column = _best_configuration(sizes, worth, capacity)
        if value <= 1 + 1e-6:
            break
        step = np.linalg.solve(basis, column)
        ratios = np.where(step > 1e-9, use / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratios.argmin())] = column
    use = np.linalg.solve(basis, demand)
    return [(int(n + 1e-6), basis[:, i].round().astype(int)) for i, n in enumerate(use) if n + 1e-6 >= 1]


class PackingPlan:
    """Runs of pieces: ``count`` pieces of ``length`` from ``rank`` on go to sequences from ``sequence`` on, at ``offset``."""

    def __init__(self, histogram: dict[int, int], capacity: int, groups: int = GROUPS):
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self._next = dict.fromkeys(histogram, 0)
        self._left = {size: n for size, n in histogram.items() if n > 0}
        self._gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> (first sequence, sequences)
        self._open: list[int] = []  # gaps in use, ascending
        self._place_large(groups)
        self._best_fit()

    def _take(self, size: int, n: int) -> int:
        """The first rank of the next n pieces of a length."""
        rank = self._next[size]
        self._next[size] += n
        self._left[size] -= n
        return rank

    def _gap(self, gap: int, first: int, n: int) -> None:
        if n and gap:
            if not self._gaps[gap]:
                insort(self._open, gap)
            self._gaps[gap].append((first, n))

    def _place_large(self, groups: int) -> None:
        large = sorted((s for s in self._left if self.capacity // 8 < s < self.capacity), reverse=True)
        total = sum(self._left[s] for s in large)
        if not total:
            return
        share = -(-total // groups)
        members: list[list[list[int]]] = [[]]  # of each group: [length, pieces], longest first
        room = share
        for s in large:
            n = self._left[s]
            while n:
                if not room:
                    members.append([])
                    room = share
                m = min(n, room)
                members[-1].append([s, m])
                n, room = n - m, room - m
        tops = np.array([g[0][0] for g in members])
        sizes, where = np.unique(tops, return_inverse=True)  # groups of one length count as one
        merged: list[list[list[int]]] = [[] for _ in sizes]
        for g, k in zip(members, where):
            merged[k] += g
        demand = np.array([float(sum(n for _, n in g)) for g in merged])
        for times, counts in configurations(sizes, demand, self.capacity):
            slots = [k for k, c in enumerate(counts) for _ in range(c)]
            while times and slots:
                drawn = []
                for k in dict.fromkeys(slots):
                    while merged[k] and not merged[k][0][1]:
                        merged[k].pop(0)
                    if not merged[k]:
                        break
                    drawn.append((merged[k][0], slots.count(k)))
                else:
                    n = min([times, *(have[1] // c for have, c in drawn)])
                    if not n:  # fewer pieces of this length than slots: fill one sequence piece by piece
                        self._mixed_sequence(slots, merged)
                        times -= 1
                        continue
                    offset = 0
                    for have, c in drawn:
                        for _ in range(c):
                            self.runs.append((have[0], self._take(have[0], n), n, self.sequences, offset))
                            offset += have[0]
                        have[1] -= n * c
                    self._gap(self.capacity - offset, self.sequences, n)
                    self.sequences += n
                    times -= n
                    continue
                break  # a group ran out

    def _mixed_sequence(self, slots: list[int], merged: list[list[list[int]]]) -> None:
        offset = 0
        for k in slots:
            while merged[k] and not merged[k][0][1]:
                merged[k].pop(0)
            if merged[k]:
                have = merged[k][0]
                self.runs.append((have[0], self._take(have[0], 1), 1, self.sequences, offset))
                have[1] -= 1
                offset += have[0]
        self._gap(self.capacity - offset, self.sequences, 1)
        self.sequences += 1

    def _best_fit(self) -> None:
        for size in sorted(self._left, reverse=True):
            while self._left[size]:
                i = bisect_left(self._open, size)
                if i == len(self._open):  # no gap is wide enough: open sequences for the rest of this length
                    n = -(-self._left[size] // (self.capacity // size))
                    self._gap(self.capacity, self.sequences, n)
                    self.sequences += n
                    continue
                gap = self._open[i]
                first, n = self._gaps[gap].pop()
                if not self._gaps[gap]:
                    self._open.pop(i)
                m = min(n, self._left[size])
                self.runs.append((size, self._take(size, m), m, first, self.capacity - gap))
                self._gap(gap - size, first, m)
                self._gap(gap, first + m, n - m)


def _cut(tokenizer, capacity: int, end_id: int):
    """Texts to pieces of at most ``capacity`` ids; ``nth`` counts the equal lengths of a partition."""
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, seen = encoder_in_worker(tokenizer.value), defaultdict(int)
        end, part = end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.packed_ids(text) + end
                n, start, piece = len(ids) // 4, 0, 0
                length = n % capacity or min(n, capacity)
                while start < n:
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    rows.append((doc_id, piece, start, length, crc, part, seen[length]))
                    seen[length] += 1
                    start, piece, length = start + length, piece + 1, capacity
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text", *,
                   capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row for each piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its text's ids and ``end_id``; a null or empty text is the end id alone.  Only
    documents longer than ``capacity`` are cut; their first piece takes the odd rest.  Sequences
    are gapless from offset 0.  Repeated rows are packed each.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    tokenizer = read_tokenizer_file(spark, tokenizer_path)
    pieces = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
              .mapInPandas(_cut(tokenizer, capacity, end_id), "doc_id long, piece int, start long, length long,"
                           " ids_crc32 long, part int, nth long").checkpoint())
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("part", "length", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = np.array(sorted(PackingPlan(histogram, capacity).runs), np.int64).reshape(-1, 5)
    widest = max(histogram.values(), default=0) + 1

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(runs[:, 0] * widest + runs[:, 1], (length * widest + rank).to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": runs[at, 3] + rank.to_numpy() - runs[at, 1], "offset": runs[at, 4]})

    return (pieces.join(bases, ["part", "length"])
            .withColumn("_p", place("length", F.col("nth") + F.col("_base")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "_p.sequence_id", "_p.offset"))
