"""Exact duplicates, phrases and hard negatives against brute-force versions, on rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from xxhash import xxh3_128_digest

from confluo.llm import chunk_dedup, hard_negatives, phrases
from tests.llm.conftest import prose


# ---------------------------------------------------------------- exact duplicates

def right_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    known = {t: [i for i in ids if i is not None] for t, ids in groups.items()}
    return sorted((str(i), str(max(known[t or ""], default=None)), len(groups[t or ""])) for i, t in rows)


def test_equal_texts_form_groups(spark, docs, no_docs, texts):
    long = prose(1, 20_000)
    extra = [(1000 + i, long + "x" * (i % 2)) for i in range(5)] + [(2000, "a" * 300_000), (2001, "a" * 300_001), (2002, "a" * 300_000)]
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()] + extra
    out = chunk_dedup.exact_duplicates(
        docs.select("doc_id", "text", "kept", "source").unionByName(
            spark.createDataFrame(extra, "doc_id long, text string"), allowMissingColumns=True)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in out) == right_groups(rows)
    assert sum(r.kept for r in out) == len({t or "" for _, t in rows})
    assert all(r.doc_id == r.keep_id for r in out if r.kept) and "source" in out[0]
    assert chunk_dedup.exact_duplicates(no_docs).count() == 0


def test_chunks_that_share_a_digest_stay_apart(spark):
    texts = [f"text {i}" for i in range(60)]
    same = next((a, b) for i, a in enumerate(texts) for b in texts[:i]
                if xxh3_128_digest(a, 0)[:1] == xxh3_128_digest(b, 0)[:1])
    rows = spark.createDataFrame(list(enumerate([*same, same[0]])), "doc_id long, text string")
    assert chunk_dedup.verified_seed(rows.select("text"), digest_bytes=1) > 0
    out = {r.doc_id: (r.keep_id, r.kept) for r in chunk_dedup.exact_duplicates(rows, digest_bytes=1).collect()}
    assert out == {0: (2, False), 1: (1, True), 2: (2, True)}


def test_chunks_are_cut_by_content():
    text = prose(3, 30_000).encode()
    whole, moved = chunk_dedup.chunks(text), chunk_dedup.chunks(b"new words in front " + text)
    assert b"".join(whole) == text and len(whole) > 20
    assert len(set(whole) & set(moved)) >= len(whole) - 2
    assert max(map(len, chunk_dedup.chunks(b"z" * 200_000))) <= chunk_dedup.LONGEST


# ---------------------------------------------------------------- phrases

def right_phrases(rows, least, most):
    count, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                count[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in count.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("gathered, least, most", [(phrases.GATHERED, 5, 40), (500, 2, 10_000)])
def test_phrases_match_brute_force(spark, texts, gathered, least, most, monkeypatch):
    pick = random.Random(4)
    monkeypatch.setattr(phrases, "_BLOCK", 400)
    fixed = ["New York City Hall", "in spite of", "élan vital", "to be or not", "of the", "a\tb", "x\x1cy z"]
    made = [" ".join(pick.choice(fixed) if pick.random() < 0.4 else pick.choice("to the of in city or be x".split())
                     for _ in range(pick.randrange(80))) + pick.choice([".", "", "\r\n!", " "]) for _ in range(120)]
    rows = [(pick.choice(["en", "de", None]), t) for t in made] + [("en", t) for t in texts] + [("xx", None), ("yy", ".,")]
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    monkeypatch.setattr(phrases, "GATHERED", gathered)
    monkeypatch.setattr(phrases, "SHARE", 50)  # some prefixes are dealt in parts
    out = phrases.mine_phrases(frame, least=least, most=most).collect()
    assert sorted(map(tuple, out)) == right_phrases(rows, least, most)


def test_no_text_has_no_phrases(no_docs):
    assert phrases.mine_phrases(no_docs.withColumnRenamed("source", "lang")).count() == 0


# ---------------------------------------------------------------- hard negatives

def right_negatives(rows):
    out = []
    for a, label, v, is_anchor in rows:
        if not is_anchor:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w, _ in rows if i != a)
        for minus, positive in [(s, i) for s, i, other in scored if other == label][:5]:
            fits = [(s, i) for s, i, other in scored if other != label and 50 * -minus <= 100 * -s <= 95 * -minus]
            out += [(a, positive, rank, i, -minus, -s) for rank, (s, i) in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [6, 10**8])
def test_hard_negatives_match_brute_force(spark, scale, monkeypatch):
    pick = random.Random(scale)
    rows = [(i, pick.randrange(4), [pick.randint(-scale, scale) for _ in range(5)], i % 7 == 0) for i in range(400)]
    rows += [(1000 + i, i % 3, [scale, 0, 1, 0, -scale], i < 3) for i in range(100)]  # one vector many times
    odd = [(None, 1, [1] * 5, True), (2000, None, [1] * 5, True), (2001, 1, None, True), (2002, 1, [1, None, 1, 1, 1], True), rows[3]]
    frame = spark.createDataFrame(rows + odd, "id long, label int, v array<long>, is_anchor boolean").repartition(4)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    out = hard_negatives.mine_hard_negatives(frame)
    assert sorted(map(tuple, out.collect())) == right_negatives(rows)
    assert hard_negatives.mine_hard_negatives(frame.where("false")).count() == 0
    assert hard_negatives.mine_hard_negatives(frame.where("id = 1000")).count() == 0


def test_tree_finds_the_best_rows_and_skips_boxes():
    pick = hard_negatives.np.random.default_rng(5)
    points = pick.integers(-50, 50, (3000, 3)).astype(float)
    tree = hard_negatives.RTree(hard_negatives.np.arange(3000), hard_negatives.np.zeros(3000, int), points, leaf=20, fan=4)
    anchor = points[0]
    low, high = (x[0] for x in tree.intervals(anchor[None]))
    found = tree.search(anchor, low, high, 0, 0, True, [(-10**9, 10**9), (0, 100)], 4)
    ranked = sorted((-int(points[i] @ anchor), i) for i in range(1, 3000))
    assert found == [ranked[:4], [r for r in ranked if 0 <= -r[0] <= 100][:4]]
    assert (high[:tree.leaves] < -ranked[3][0]).mean() > 0.5  # boxes that the first window never opens
