"""Frequent phrases that belong together, mined from stripes.

A stripe counts, for one prefix, every word that follows it.  Workers build stripes of the texts
they read; stripes of one prefix are merged word by word.  From a merged stripe come the counts of
the prefix's extensions, the prefix's total and its most frequent extension.

Stripes are built for prefixes of no word, one, two and three words in turn.  A phrase cannot be more
frequent than its parts, so a pass counts only phrases whose parts reached the least count in the pass
before.  Workers know these parts by a bitmap of fixed size: a few rare phrases pass by
chance, are counted exactly, and drop out then.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from confluo.session import checkpoint_root

#: Bits of the bitmap of frequent parts, as a power of two: 8 MB whatever the data.
BITS = 26
#: Words that a worker gathers before it hands out their stripes.
GATHERED = 1 << 21
#: Stripes of frequent prefixes are dealt in so many parts, by the next word.
PARTS = 64
#: A prefix is dealt in parts if it makes up more than one in so many words: at most as many prefixes do.
SHARE = 2000

_BLOCK = 1 << 20
_ENDS = b".,;:!?\x0b\x0c\x0d"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_ENDS))
_END = b"."  # stands for the end of a piece; no word holds it


def _word_lists(text: str) -> Iterator[list[bytes]]:
    """The text's words and piece ends, in lists of bounded size."""
    data, start = text.encode().translate(_PLAIN), 0
    while start < len(data):
        end = data.find(b" ", start + _BLOCK) if len(data) - start > _BLOCK else -1
        end = len(data) if end < 0 else end
        yield data[start:end].replace(b"\n", b" . ").split()
        start = end
    yield [_END]


def _mixed(hashes: list[np.ndarray], lang: str) -> np.ndarray:
    """One hash for each phrase, from the hashes of its first words, second words and so on."""
    mixed = np.full(len(hashes[0]), xxh64_intdigest(lang), np.uint64)
    for h in hashes:
        mixed = (mixed ^ h) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


@F.pandas_udf(LongType())
def _phrase_hash(langs: pd.Series, phrases: pd.Series) -> pd.Series:
    return pd.Series([int(_mixed([np.array([xxh64_intdigest(w)], np.uint64) for w in p.split(" ")], lang).view(np.int64)[0])
                      for lang, p in zip(langs, phrases)], dtype="int64")


class _Known:
    """What is known of all phrases of one size: which are frequent (by a bitmap), which are very frequent."""

    def __init__(self, phrases: DataFrame, words: int):
        hashed = phrases.select(_phrase_hash("lang", "phrase").alias("h"), "n")
        at = F.shiftrightunsigned("h", 64 - BITS) + 1
        maps = hashed.groupBy(F.bitmap_bucket_number(at).alias("k")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect()  # of fixed size together
        self.bits = np.zeros(1 << BITS >> 3, np.uint8)
        for k, bits in maps:
            self.bits[(k - 1) * 4096:k * 4096] = np.frombuffer(bits, np.uint8)
        # at most SHARE phrases of one size can be so frequent
        self.hot = np.array([r.h for r in hashed.where(F.col("n") * SHARE > words).select("h").collect()], np.int64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - BITS)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class _Gathered:
    """Words of one language as numbers, from which stripes are built."""

    def __init__(self, lang: str):
        self.lang, self.lists, self.n = lang, [np.zeros(1, np.int64)], 1
        self.numbers: defaultdict[bytes, int] = defaultdict(lambda: len(self.numbers))
        self.numbers[_END]  # number 0

    def add(self, text: str) -> None:
        for words in _word_lists(text):
            self.lists.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            self.n += len(words)

    def stripes(self, size: int, known: _Known | None) -> pd.DataFrame:
        """``lang, prefix, part, next, counts`` of all phrases of ``size`` words."""
        ids, names = np.concatenate(self.lists), list(self.numbers)
        hashes = np.fromiter(map(xxh64_intdigest, names), np.uint64, len(names))
        n = len(ids) - size + 1  # the last word is an end: any phrase starts before it
        if size == 1:
            at = np.flatnonzero(ids)
            group, part = np.zeros(len(at), np.int64), (hashes[ids[at]] % np.uint64(PARTS)).astype(np.int64)
        else:
            mixed = _mixed([hashes[ids[i:n + 1 + i]] for i in range(size - 1)], self.lang)
            good = known.has(mixed)
            for i in range(size - 1):
                good &= ids[i:n + 1 + i] > 0
            at = np.flatnonzero(good[:-1] & good[1:])
            group = ids[at]
            for i in range(1, size - 1):
                group = np.unique(group * len(names) + ids[at + i], return_inverse=True)[1]
            hot = np.isin(mixed[at].view(np.int64), known.hot)
            part = np.where(hot, (hashes[ids[at + size - 1]] % np.uint64(PARTS)).astype(np.int64), 0)
        _, first, counts = np.unique((group * PARTS + part) * len(names) + ids[at + size - 1],
                                     return_index=True, return_counts=True)
        stripe = group[first] * PARTS + part[first]
        cuts = np.r_[np.flatnonzero(np.r_[True, stripe[1:] != stripe[:-1]]), len(stripe)].tolist() if len(stripe) else [0]
        starts = at[first]
        following = ids[starts + size - 1].tolist()
        prefixes = [ids[starts[cuts[:-1]] + i].tolist() for i in range(size - 1)]
        counts = counts.astype("<i8")
        return pd.DataFrame({
            "lang": [self.lang] * (len(cuts) - 1),
            "prefix": [b" ".join(names[w] for w in p).decode() for p in zip(*prefixes)] if size > 1 else [""] * (len(cuts) - 1),
            "part": part[first][cuts[:-1]],
            "next": [b" ".join([names[w] for w in following[a:b]]).decode() for a, b in zip(cuts, cuts[1:])],
            "counts": [counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})


def _build(size: int, known):
    def handed_out(gathered: dict[str, _Gathered]) -> Iterator[pd.DataFrame]:
        before = known.value if known else None
        yield from (frame for g in gathered.values() if len(frame := g.stripes(size, before)))

    def stripes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gathered: dict[str, _Gathered] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if not text:
                    continue
                if lang not in gathered:
                    gathered[lang] = _Gathered(lang)
                gathered[lang].add(text)
                if sum(g.n for g in gathered.values()) > GATHERED:
                    yield from handed_out(gathered)
                    gathered = {}
        yield from handed_out(gathered)

    return stripes


def _merge(least: int):
    """Adds up the stripes of each prefix word by word; rows come sorted by prefix and part."""
    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, stripe = None, defaultdict(int)

        def frequent() -> list[tuple]:
            found = [(w, n) for w, n in stripe.items() if n >= least]
            total = sum(stripe.values())
            return [(*key[:2], total, [w for w, _ in found], [n for _, n in found])] if found or not key[1] else []

        for batch in batches:
            rows: list[tuple] = []
            for lang, prefix, part, words, counts in zip(*(batch[c] for c in ("lang", "prefix", "part", "next", "counts"))):
                if key != (lang, prefix, part):
                    rows += frequent() if stripe else []
                    key, stripe = (lang, prefix, part), defaultdict(int)
                for word, n in zip(words.split(" "), np.frombuffer(counts, "<i8").tolist()):
                    stripe[word] += n
            yield pd.DataFrame(rows, columns=["lang", "prefix", "total", "next", "counts"])
        if stripe:
            yield pd.DataFrame(frequent(), columns=["lang", "prefix", "total", "next", "counts"])

    return merged


def count_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more, and the words of each language.

    ``docs`` has ``lang`` and ``text``.  The first frame has ``lang, size, prefix, phrase, n``, the second ``lang, n``.
    """
    spark, sizes, known, words = docs.sparkSession, [], None, 0
    for size in range(1, longest + 1):
        stripes = (docs.mapInPandas(_build(size, known), "lang string, prefix string, part int, next string, counts binary")
                   .repartition("lang", "prefix", "part").sortWithinPartitions("lang", "prefix", "part")
                   .mapInPandas(_merge(least), "lang string, prefix string, total long, next array<string>, counts array<long>")
                   .checkpoint())
        if size == 1:
            totals = stripes.groupBy("lang").agg(F.sum("total").alias("n"))
            words = totals.agg(F.sum("n")).first()[0] or 0
        pair = F.explode(F.arrays_zip("next", "counts")).alias("e")
        sizes.append(stripes.select("lang", "prefix", pair).select(
            "lang", F.lit(size).alias("size"), "prefix",
            (F.col("e.next") if size == 1 else F.concat_ws(" ", "prefix", "e.next")).alias("phrase"),
            F.col("e.counts").alias("n")))
        if size < longest:
            known = spark.sparkContext.broadcast(_Known(sizes[-1].select("lang", "phrase", "n"), words))
    return reduce(DataFrame.unionByName, sizes), totals


def mine_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", *, longest: int = 4, least: int = 30,
                 most: int = 2000) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language;
    ``score`` is ``2000000 * a / (l + r)``, rounded down.  A phrase is left out when one that is longer by a word or
    more holds it and has at least 80 % of its count.  Null languages are ``und``; null and empty texts have
    no words; repeated rows count each.  A language without frequent phrases has no row.
    """
    checkpoint_root(docs.sparkSession)
    found, words = count_phrases(docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                                             F.col(text).alias("text")), longest, least)
    # If a phrase two words longer holds it often enough, so does one that is longer by a word.
    longer = found.where("size > 2")
    rest = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    holders = (longer.select("lang", F.col("prefix").alias("phrase"), "n").unionByName(longer.select("lang", rest.alias("phrase"), "n"))
               .groupBy("lang", "phrase").agg(F.max("n").alias("longer_n")))
    parts = found.select("lang", "phrase", "n")
    cuts = (found.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "k",
                    F.expr("substring_index(phrase, ' ', k)").alias("left"),
                    F.expr("substring_index(phrase, ' ', k - size)").alias("right")))
    big = "CAST({} AS DECIMAL(20, 0))"
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr(f"2000000 * {big.format('a')} DIV ({big.format('l')} + {big.format('r')})"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    whole = (scored.join(holders, ["lang", "phrase"], "left")
             .where(F.expr(f"longer_n IS NULL OR 100 * {big.format('longer_n')} < 80 * {big.format('a')}")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (whole.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
            .join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
