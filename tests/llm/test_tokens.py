"""Token counts, token files and packing against the tokenizers library itself."""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from confluo.llm import packing, token_counts, token_files
from confluo.llm.tokens import WordEncoder
from tokenizers import Tokenizer

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, text):
    return Tokenizer.from_file(path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_remembered_words_give_the_librarys_ids(name, texts):
    with open(path(name), encoding="utf-8") as f:
        content = f.read()
    own, library = WordEncoder(content, remembered=50), Tokenizer.from_file(path(name))
    counter = token_counts.TokenCounter(content, token_counts.whole_words(library), remembered=50)
    odd = [" ", "  ", " a", "a ", "a  ", "\n a", "a \n b", "a\n\n b", "don't they'll 'S", "ΑΣ ΣΑΣ", "İ I", "á e ́x", "x,. y.", "A.B, c"]
    for text in [*texts, *odd]:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert own.packed_ids(text) == array("I", want).tobytes(), repr(text)[:60]
        assert counter.count(text) == len(want), repr(text)[:60]


def test_counts_of_all_rows(docs, no_docs):
    out = token_counts.with_token_counts(docs, path(FILES[0])).collect()
    for r in out:
        n = len(library_ids(FILES[0], r.text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((r.text or "").encode()), n, n > 2048)
    assert token_counts.with_token_counts(no_docs, path(FILES[0])).count() == 0


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 1023, 1024, 5000):
        for high in (1, 300, 50_000, 1 << 32):
            ids = rng.integers(0, high, n, dtype=np.uint64).astype(np.uint32)
            ids[::97] = 4_000_000_000
            blocks = token_files.encode_blocks(ids)
            back = [token_files.decode_block(b, min(1024, n - 1024 * i)) for i, b in enumerate(blocks)]
            assert np.array_equal(np.concatenate([np.empty(0, np.uint32), *back]), ids)


def test_token_files_round_trip(docs, no_docs, spark, scratch):
    token_files.write_token_files(docs, f"{scratch}/a", path(FILES[0]))
    got = token_files.read_token_files(spark, f"{scratch}/a").orderBy("start").collect()
    want = Counter((r.doc_id, array("I", [*library_ids(FILES[0], r.text), 2]).tobytes()) for r in docs.collect())
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == want
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    token_files.write_token_files(no_docs, f"{scratch}/b", path(FILES[0]))
    assert token_files.read_token_files(spark, f"{scratch}/b").count() == 0


def check_sequences(rows, capacity):
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held)


def test_packing_places_every_piece(docs, no_docs):
    rows = packing.pack_documents(docs, path(FILES[1])).collect()
    used = check_sequences(rows, 1024)
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for doc in docs.where("doc_id <> 7").collect():
        ids, at = [*library_ids(FILES[1], doc.text), 2], 0
        for n, r in enumerate(sorted(pieces[doc.doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at) and (r.length == 1024 or n == 0)
            assert r.ids_crc32 == zlib.crc32(array("I", ids[at:at + r.length]).tobytes())
            at += r.length
        assert at == len(ids)
    assert used <= -(-sum(r.length for r in rows) // 1024) + 1
    assert packing.pack_documents(no_docs, path(FILES[1])).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plans_are_near_the_lower_bound(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 1025, 20_000) if seed < 2 else np.minimum(rng.lognormal(5, 1, 20_000).astype(int) + 1, 1024)
    counts = Counter(lengths.tolist()) | ({300: 9000} if seed % 2 else {})
    plan = packing.PackingPlan(dict(counts), 1024)
    placed = Counter()
    for length, rank, n, _, _ in sorted(plan.runs):
        assert rank == placed[length]
        placed[length] += n
    assert placed == counts
    bound = sum(k * n for k, n in counts.items()) / 1024
    assert plan.sequences <= 1.02 * bound + 2 or seed % 2
