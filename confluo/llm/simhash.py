"""Near-duplicate groups by SimHash fingerprints, searched in BK-trees.

A text's fingerprint has a bit for each bit position that is set in more than half of
the hashes of its word shingles.  Fingerprints that differ in at most ``max_bits`` bits
are linked, and links are transitive.

* Only distinct fingerprints are compared, so any number of exact copies costs one row.
* Cut into ``max_bits + 2`` blocks, two linked fingerprints agree on at least two whole
  blocks.  Each pair of blocks deals the fingerprints to shards by those blocks' bits, so every
  link is found in some shard and shards stay small as the data grow.
* A shard is a BK-tree: children hang below their parent by their distance to it, and
  a search within a radius follows only the edges that the triangle inequality leaves.
* A shard returns a star for each of its local groups, never all pairs; the stars are
  joined to components by distributed contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confluo.operators.graph import components_of_edges
from confluo.session import checkpoint_root

HASH_SEED = 42
#: Fingerprints searched at once in a tree; bounds memory, not results.
SEARCHED_AT_ONCE = 512


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Unsigned 64-bit SimHash of the text's word shingles, repeats included; 0 without words.

    A-Z is lower-cased; words are runs of anything but ASCII white space; a text of
    fewer words than a shingle has one shingle, its whole word sequence.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashed, join = xxhash.xxh64_intdigest, b" ".join
    counts, total = np.zeros(64, np.int64), 0
    hashes = np.fromiter((hashed(join(p), HASH_SEED) for p in parts), np.uint64)
    for i in range(0, len(hashes), 65536):
        block = hashes[i:i + 65536].astype("<u8")
        counts += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of


class BKForest:
    """BK-trees over 64-bit values, one for each run of equal ``keys``; children are keyed by bit distance."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        n = len(values)
        self.values = values
        self.child = np.full((n, 65), -1, np.int32)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if n else np.empty(0, np.int64)
        self.root = np.repeat(starts, np.diff(np.r_[starts, n]))
        waiting = np.setdiff1d(np.arange(n), starts)
        parent = self.root[waiting]
        while len(waiting):
            distance = np.bitwise_count(values[waiting] ^ values[parent]).astype(np.int64)
            _, first, slot = np.unique(parent * 65 + distance, return_index=True, return_inverse=True)
            self.child[parent[first], distance[first]] = waiting[first]
            placed = waiting[first]
            parent, rest = placed[slot], np.ones(len(waiting), bool)
            rest[first] = False
            waiting, parent = waiting[rest], parent[rest]

    def within(self, asked: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (asked position, position within ``radius`` of it in its own tree)."""
        found_a, found_b = [], []
        query, node = asked, self.root[asked]
        while len(query):
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            found_a.append(query[near])
            found_b.append(node[near])
            edges = distance[:, None] + np.arange(-radius, radius + 1)
            below = np.where((edges >= 0) & (edges <= 64), self.child[node[:, None], edges.clip(0, 64)], -1)
            row, at = np.nonzero(below >= 0)
            query, node = query[row], below[row, at]
        return np.concatenate(found_a), np.concatenate(found_b)

    def groups(self, radius: int) -> np.ndarray:
        """For each value the first position that links of at most ``radius`` bits reach in its tree."""
        label = np.arange(len(self.values))
        for i in range(0, len(label), SEARCHED_AT_ONCE):
            a, b = self.within(np.arange(i, min(i + SEARCHED_AT_ONCE, len(label))), radius)
            while True:
                x, y = label[a], label[b]
                apart = x != y
                if not apart.any():
                    break
                np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
                while (label[label] != label).any():
                    label = label[label]
        return label


def _stars(max_bits: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None  # the last shard of a batch may go on in the next one
        for batch in batches:
            batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            last = (batch["shard"] == batch["shard"].iloc[-1]) & (batch["blocks"] == batch["blocks"].iloc[-1])
            kept = batch[last]
            yield linked(batch[~last])
        if kept is not None:
            yield linked(kept)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["shard"].to_numpy(np.int64) * 64 + rows["blocks"].to_numpy(np.int64)
        same = keys[1:] == keys[:-1]
        many = np.r_[False, same] | np.r_[same, False] if len(keys) else np.empty(0, bool)
        keys, values = keys[many], rows["fp"].to_numpy(np.int64)[many]
        first = BKForest(keys, values.view(np.uint64)).groups(max_bits) if len(keys) else np.empty(0, np.int64)
        moved = first != np.arange(len(first))
        return pd.DataFrame({"src": values[moved], "dst": values[first[moved]]})

    return links


def fingerprint_groups(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``node, component`` of distinct fingerprints (column ``fp``) that have a link to a smaller one."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    pairs = [masks[i] | masks[j] for i, j in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    shards = F.explode(F.array(*(
        F.struct(F.lit(i).alias("blocks"), F.xxhash64(F.col("fp").bitwiseAND(F.lit(m))).alias("shard"))
        for i, m in enumerate(signed))))
    dealt = (fingerprints.select("fp", shards.alias("_s")).select("fp", "_s.blocks", "_s.shard")
             .repartition("shard", "blocks").sortWithinPartitions("shard", "blocks", "fp"))
    return components_of_edges(dealt.mapInPandas(_stars(max_bits), "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *,
                          shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each document.

    ``fingerprint`` is 16 lower-case hex digits.  ``component_id`` is the smallest id that
    links reach, the document's own included.  Null and wordless texts have fingerprint zero and
    link like any other; repeated rows stay; null ids never name a group that has another id.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"),
                       _fingerprints(shingle)(text).alias("fp")).checkpoint()
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("_first"))
    groups = fingerprint_groups(distinct.select("fp"), max_bits)
    named = (distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
             .select("fp", "_first", F.coalesce("component", "fp").alias("_group")))
    least = named.groupBy("_group").agg(F.min("_first").alias("component_id"))
    named = named.join(least, "_group").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
