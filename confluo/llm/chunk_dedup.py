"""Exact duplicates by chunk recipes.

A text is cut where its own bytes say so, so equal texts have equal chunks.  Every chunk has an
identifier, and a text's recipe is the ordered list of them.  Only recipes, a hundredth of
the text, are grouped and joined; the texts themselves never meet.

Identifiers are digests that are verified: all different chunks of the corpus are gathered
once, and if two of them share a digest, all digests are taken anew with another seed.  Two
texts then have the same recipe exactly when they are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from confluo.session import checkpoint_root

#: Bytes of a chunk: at least, on average about, at most.
SHORTEST, TYPICAL, LONGEST = 256, 2048, 1 << 16
_WINDOW, _SPREAD = 8, np.uint64(0x9E3779B97F4A7C15)


def chunks(data: bytes) -> list[bytes]:
    """``data`` in pieces that end behind certain windows of 8 bytes, wherever those stand."""
    if len(data) <= SHORTEST:
        return [data] if data else []
    windows = np.ndarray(len(data) - _WINDOW + 1, "<u8", data, strides=(1,))
    ends = (np.flatnonzero(windows * _SPREAD < np.uint64(2**64 // TYPICAL)) + _WINDOW).tolist()
    out, start = [], 0
    for end in [*ends, len(data)]:
        if end - start < SHORTEST and end < len(data):
            continue
        while end - start > LONGEST:
            out.append(data[start:start + LONGEST])
            start += LONGEST
        if end > start:
            out.append(data[start:end])
            start = end
    return out


def _recipes(seed: int, digest_bytes: int):
    @F.pandas_udf("binary")
    def recipe(texts: pd.Series) -> pd.Series:
        return pd.Series([b"".join(xxh3_128_digest(c, seed)[:digest_bytes] for c in chunks((t or "").encode()))
                          for t in texts], dtype=object)

    return recipe


def verified_seed(texts: DataFrame, digest_bytes: int = 16) -> int:
    """The first seed under which no two different chunks of ``texts`` (one column) share a digest.

    Each different chunk is moved once; repeats are combined before.
    """
    name = texts.columns[0]
    for seed in count():
        def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for t in batch[name]:
                    if t:
                        cut = chunks(t.encode())
                        yield pd.DataFrame({"id": [xxh3_128_digest(c, seed)[:digest_bytes] for c in cut], "chunk": cut})

        different = texts.mapInPandas(dealt, "id binary, chunk binary").distinct()
        if different.groupBy("id").count().where("count > 1").isEmpty():
            return seed


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *,
                     digest_bytes: int = 16) -> DataFrame:
    """Every row of ``docs`` without its text, with ``keep_id``, ``group_size`` and ``kept``.

    Of the rows with one text, the one with the greatest id stays; ``keep_id`` names it.  Null and
    empty texts are equal.  Where rows repeat the greatest id, one of them stays.  Null ids are
    lowest.  Columns that have the names of the added ones are replaced.
    """
    checkpoint_root(docs.sparkSession)
    recipe = _recipes(verified_seed(docs.select(text), digest_bytes), digest_bytes)
    carried = [c for c in docs.columns if c not in (text, "keep_id", "group_size", "kept")]
    rows = docs.select(F.struct(*carried).alias("row"), F.col(doc_id).alias("id"), recipe(text).alias("recipe"),
                       F.monotonically_increasing_id().alias("nth")).checkpoint()
    groups = rows.groupBy("recipe").agg(F.max(F.struct("id", "nth")).alias("last"), F.count("*").alias("group_size"))
    return rows.join(groups, "recipe").select(
        "row.*", F.col("last.id").alias("keep_id"), "group_size", (F.col("nth") == F.col("last.nth")).alias("kept"))
