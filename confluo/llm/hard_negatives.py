"""Hard negatives: rows of another label whose inner product with an anchor is close to a positive's.

Rows are dealt to trees of bounded size, near ones together.  Each tree is an R-tree, packed by
sort-tile-recursive order: rows are sorted by one coordinate, cut into slabs, these sorted by the next
coordinate, and so on.  The bounding box of a node holds the inner product of an anchor with all rows
below it in an interval, coordinate by coordinate.  A queue visits nodes by the upper end of this interval
and leaves out those that miss every score window or lie below what has been found.

Anchors are searched in every tree, a bounded number of them at a time.  Spark then merges the few
best rows of each tree.
"""

from __future__ import annotations

import json
from heapq import heappop, heappush, nsmallest

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from confluo.session import checkpoint_root

#: Rows of a tree, rows of a leaf, children of an inner node, anchors searched by one task.
TREE, LEAF, FAN, ANCHORS = 8192, 256, 8, 32768


def packed_order(points: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Row numbers in sort-tile-recursive order: every ``leaf`` rows lie close together."""
    dims = points.shape[1]

    def tile(at: np.ndarray, dim: int) -> list[np.ndarray]:
        pages = -(-len(at) // leaf)
        if pages <= 1 or dim == dims:
            return [at]
        at = at[np.argsort(points[at, dim], kind="stable")]
        slab = -(-pages // int(np.ceil(pages ** (1 / (dims - dim))))) * leaf
        return [part for i in range(0, len(at), slab) for part in tile(at[i:i + slab], dim + 1)]

    return np.concatenate(tile(np.arange(len(points)), 0))


class RTree:
    """Rows with integer coordinates, searched for the greatest inner products."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, leaf: int = LEAF, fan: int = FAN):
        order = packed_order(points, leaf)
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        at = np.arange(0, len(ids), leaf)
        lo, hi = np.minimum.reduceat(self.points, at), np.maximum.reduceat(self.points, at)
        least, most = np.minimum.reduceat(self.labels, at), np.maximum.reduceat(self.labels, at)
        levels = [(lo, hi, least, most)]
        self.below = [(i, min(i + leaf, len(ids))) for i in at.tolist()]  # of a leaf its rows, of other nodes their children
        self.leaves, first = len(at), 0
        while len(levels[-1][0]) > 1:
            n = len(levels[-1][0])
            at = np.arange(0, n, fan)
            self.below += [(first + i, first + min(i + fan, n)) for i in at.tolist()]
            levels.append(tuple(f.reduceat(x, at) for f, x in zip(
                (np.minimum, np.maximum, np.minimum, np.maximum), levels[-1])))
            first += n
        self.lo, self.hi, self.least, self.most = (np.concatenate(x) for x in zip(*levels))

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner products of each anchor with the rows below each node."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.lo.T + down @ self.hi.T, up @ self.hi.T + down @ self.lo.T

    def search(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, label: int, own_id: int, same: bool,
               windows: list[tuple[int, int]], most: int) -> list[list[tuple[int, int]]]:
        """For each score window the best ``most`` rows as ``(-score, id)``, best first; ``same`` asks for rows of the label."""
        found: list[list[tuple[int, int]]] = [[] for _ in windows]

        def open_windows(node: int) -> list[int]:
            """Windows to which rows below the node can still add."""
            return [w for w, (least, greatest) in enumerate(windows)
                    if high[node] >= least and low[node] <= greatest
                    and (len(found[w]) < most or high[node] >= -found[w][-1][0])]

        queue = [(-high[-1], len(high) - 1)]
        while queue:
            _, node = heappop(queue)
            wanted = open_windows(node)
            a, b = self.below[node]
            if not wanted:
                continue
            if node >= self.leaves:
                for child in range(a, b):
                    if (self.least[child] <= label <= self.most[child]) if same else (
                            self.least[child] != label or self.most[child] != label):
                        heappush(queue, (-high[child], child))
                continue
            scores = self.points[a:b] @ anchor
            fits = (self.labels[a:b] == label) == same
            fits &= self.ids[a:b] != own_id
            for w in wanted:
                least = windows[w][0] if len(found[w]) < most else max(windows[w][0], -found[w][-1][0])
                at = np.flatnonzero(fits & (scores >= least) & (scores <= windows[w][1]))
                if len(at) > most:
                    at = at[scores[at] >= np.partition(scores[at], -most)[-most]]
                if len(at):
                    found[w] = nsmallest(most, found[w] + [
                        (-int(s), int(i)) for s, i in zip(scores[at], self.ids[a:b][at])])
        return found


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(rows), "<i8").reshape(len(rows), -1)


def _searched(same: bool, most: int):
    """Searches a tree for anchors with their ``windows``, packed pairs of least and greatest score."""
    def search(key: tuple, tree: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        rows: list[tuple] = []
        if len(tree) and len(anchors):
            points, asked = _matrix(tree["v"]), _matrix(anchors["v"])
            # doubles hold the scores exactly, and are fast, while these stay below 2^53
            if float(np.abs(points).max(initial=0)) * float(np.abs(asked).max(initial=0)) * points.shape[1] < 2**53:
                points, asked = points.astype(float), asked.astype(float)
            forest = RTree(tree["id"].to_numpy(np.int64), tree["label"].to_numpy(np.int64), points)
            for start in range(0, len(asked), 1024):
                low, high = forest.intervals(asked[start:start + 1024])
                for i, (own_id, label, windows) in enumerate(zip(*(anchors[c][start:start + 1024] for c in (
                        "id", "label", "windows")))):
                    pairs = np.frombuffer(windows, "<i8").reshape(-1, 2).tolist()
                    for w, best in enumerate(forest.search(asked[start + i], low[i], high[i], label, own_id, same, pairs, most)):
                        rows += [(own_id, w, found, -minus) for minus, found in best]
        return pd.DataFrame(rows, columns=["anchor_id", "w", "id", "score"])

    return search


def _best(trees: DataFrame, anchors: DataFrame, same: bool, most: int) -> DataFrame:
    """``anchor_id, w, id, score, rank``: the best rows of all trees for each anchor and window."""
    numbers = [r.tree for r in trees.select("tree").distinct().collect()]  # one for thousands of rows
    groups = -(-anchors.count() // ANCHORS) or 1
    every_tree = F.from_json(F.lit(json.dumps(numbers)), "array<long>")
    left = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = (anchors.withColumn("part", F.pmod(F.hash("id"), F.lit(groups)))
             .withColumn("tree", F.explode(every_tree)))
    right = right.toDF(*right.columns)  # rows of one table on both sides need names of their own
    found = (left.groupBy("tree", "part").cogroup(right.groupBy("tree", "part"))
             .applyInPandas(_searched(same, most), "anchor_id long, w int, id long, score long"))
    first = Window.partitionBy("anchor_id", "w").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)


@F.pandas_udf(BinaryType())
def _packed(vectors: pd.Series) -> pd.Series:
    return pd.Series([np.asarray(v, "<i8").tobytes() for v in vectors], dtype=object)


def _dealt(batches):
    """Numbers trees of ``TREE`` rows in the order in which rows come."""
    number, n = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        yield batch.assign(tree=number + (np.arange(n, n + len(batch)) // TREE))
        n += len(batch)


def mine_hard_negatives(rows: DataFrame, *, positives: int = 5, negatives: int = 3) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``id``, ``label``, ``v`` (an array of whole numbers) and ``is_anchor``.  An anchor's positives are the rows
    of its label with the greatest inner products; the negatives of a positive are the best rows of other
    labels that score from 50 to 95 % of the positive's score.  Ties go to the smaller id.

    Rows without an id, label or vector, or with a null inside it, take no part.  Rows that repeat an id count once,
    as the greatest of them.  Shorter vectors are filled up with zeros.  Scores must fit into 64 bits.
    """
    checkpoint_root(rows.sparkSession)
    known = (rows.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL AND forall(v, x -> x IS NOT NULL)")
             .groupBy(F.col("id").cast("long").alias("id"))
             .agg(F.max(F.struct(F.col("label").cast("long").alias("label"), "v", F.coalesce("is_anchor", F.lit(False)).alias("is_anchor")))
                  .alias("row")).select("id", "row.*"))
    width = known.agg(F.max(F.size("v"))).first()[0] or 1
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.greatest(F.lit(width) - F.size("v"), F.lit(0))))
    order = ["label", "v", "id"]  # the id last, so that equal vectors can be parted
    trees = (known.withColumn("v", filled).repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("v", _packed("v"))
             .mapInPandas(_dealt, "id long, label long, v binary, is_anchor boolean, tree long").checkpoint())
    anchors = trees.where("is_anchor").select("id", "label", "v")
    trees = trees.select("tree", "id", "label", "v")
    whole = np.array([-2**63, 2**63 - 1], "<i8").tobytes()
    near = _best(trees, anchors.withColumn("windows", F.lit(whole)), True, positives).checkpoint()

    @F.pandas_udf("binary")
    def windows(scores: pd.Series) -> pd.Series:
        return pd.Series([np.array([(-(-int(s) // 2), 95 * int(s) // 100) for s in each], "<i8").tobytes() for each in scores],
                         dtype=object)

    listed = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("p"))  # few each
    asked = (anchors.join(listed.withColumnRenamed("anchor_id", "id"), "id")
             .select("id", "label", "v", windows("p.score").alias("windows")))
    far = _best(trees, asked, False, negatives).select(
        "anchor_id", (F.col("w") + 1).alias("p"), F.col("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return (near.select("anchor_id", F.col("rank").alias("p"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(far, ["anchor_id", "p"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
