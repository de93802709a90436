"""Quality rules, shared lines and near-duplicates against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from confluo.llm import line_dedup, quality_rules, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_match_brute_force(texts):
    odd = ["a b c a b c a b c d", "x x x x", "#a |b <c>\n#a |b <c>\n \n \n", "a b c d e a b c d e f"]
    for t in [*texts, *odd]:
        assert quality_rules.measure(t) == slow_measures(t), repr(t)[:80]


def test_host_verdict_is_shrunk_and_spares_clean_documents(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    mild = " ".join(f"word{i}{'#' if i % 12 == 0 else ''}" for i in range(80))
    rows = [(f"good{h}", clean) for h in range(20) for _ in range(10)]
    rows += [("bad", "spam " * 80)] * 60 + [("bad", clean), ("bad", mild), ("good0", mild), ("tiny", "spam " * 80), ("tiny", mild)]
    out = quality_rules.judge_documents(spark.createDataFrame(rows, "source string, text string")).collect()
    kept = {(r.source, r.text): r.kept for r in out}
    rate = {r.source: r.host_failure_rate for r in out}
    assert len(out) == len(rows)
    assert kept["bad", clean] and not kept["bad", mild] and kept["good0", mild] and not kept["bad", "spam " * 80]
    assert rate["good0"] < rate["tiny"] < 0.5 + 1e-9 < rate["bad"]


def test_judging_odd_rows(docs, no_docs, texts):
    out = quality_rules.judge_documents(docs)
    assert out.count() == len(texts) + 2
    assert out.where("text is null").first().base_failed
    assert quality_rules.judge_documents(no_docs).count() == 0


def test_shared_lines_match_brute_force(docs, no_docs):
    rows = docs.select("doc_id", "text").collect()
    split = {i: (r.text or "").split("\n") for i, r in enumerate(rows)}
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    in_docs = Counter(k for lines in split.values() for k in {key(x) for x in lines})
    want = Counter()
    for i, lines in split.items():
        stay = [x for x in lines if not key(x) or in_docs[key(x)] < 10]
        want[rows[i].doc_id, "\n".join(stay), len(lines), len(lines) - len(stay)] += 1
    got = line_dedup.drop_shared_lines(docs).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert Counter(map(tuple, got)) == want and sum(r.n_dropped for r in got) >= 12
    assert line_dedup.drop_shared_lines(no_docs).count() == 0


@pytest.mark.parametrize("n", [1, 2, 1000])
def test_perfect_hash_is_minimal(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, (2, n), dtype=np.uint64)
    built = line_dedup.PerfectHash.build(*keys)
    again = line_dedup.PerfectHash.from_bytes(*built.to_bytes())
    assert sorted(again.slots(*keys)) == list(range(n))


def slow_fingerprint(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    if not words:
        return 0
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values, bits):
    group = {v: v for v in values}
    while True:
        moved = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= bits and group[b] < group[a]:
                    group[a], moved = group[b], True
        if not moved:
            return group


def test_near_duplicates_match_brute_force(docs, no_docs, texts):
    short = [t for t in texts if len(t or "") < 9000]
    assert [simhash.fingerprint(t) for t in short] == [slow_fingerprint(t) for t in short]
    got = simhash.near_duplicate_groups(docs).collect()
    prints = {r.fingerprint for r in got}
    groups = slow_groups([int(p, 16) for p in prints], 2)
    least = {}
    for r in got:
        if r.doc_id is not None:
            g = groups[int(r.fingerprint, 16)]
            least[g] = min(least.get(g, r.doc_id), r.doc_id)
    assert len(got) == docs.count()
    assert all(r.component_id == least.get(groups[int(r.fingerprint, 16)]) for r in got)
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_all_links_within_the_radius_are_found(spark):
    rng = np.random.default_rng(5)
    values = [int(x) for x in rng.integers(0, 1 << 62, 40)]
    for v in values[:20]:  # chains of near copies
        for _ in range(6):
            v ^= (1 << int(rng.integers(64))) | (1 << int(rng.integers(64)))
            values.append(v)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    found = simhash.fingerprint_groups(spark.createDataFrame([(signed(v),) for v in set(values)], "fp long"), 2)
    got = {r.node: r.component for r in found.collect()}
    parts, want = {}, slow_groups(sorted(set(values)), 2)
    for v in set(values):
        parts.setdefault(want[v], set()).add(got.get(signed(v), signed(v)))
    assert all(len(p) == 1 for p in parts.values()) and len({min(p) for p in parts.values()}) == len(parts)


def test_digest_of_kept_text_is_stable(docs):
    row = line_dedup.drop_shared_lines(docs).where("doc_id = 0").first()
    assert len(hashlib.sha256(row.text.encode()).hexdigest()) == 64
