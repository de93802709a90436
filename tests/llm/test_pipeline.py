"""Each stage of the corpus pipeline on small documents, and columns that have an operator's helper names."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from confluo.llm import line_dedup, quality_rules, surrogates
from tests.llm.conftest import prose

SHARED = "This line stands in many documents, word for word."
ITEM = "Which of these rivers crosses seven countries before it reaches the sea in a wide and marshy delta?"


@pytest.fixture(scope="module")
def texts():
    clean = {i: prose(700 + i, 90).replace("\n", " ") for i in range(20)}
    return clean | {20: clean[3], 21: clean[3], 22: None, 23: "", 24: "spam " * 90, 25: "#$% " * 80,
                    26: f"{clean[4]} {ITEM.upper()} {clean[5]}", 27: prose(799, 20_000)} | {
        30 + i: f"{prose(800 + i, 70)}\n  {SHARED}\n{prose(850 + i, 9)}" for i in range(10)}


@pytest.fixture
def docs(spark, texts):
    rows = [(i, t, "en", f"host{i % 2}", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[7], (None, texts[9] + " lost id", None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")


@pytest.fixture
def root(spark, tmp_path):
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def ids(frame):
    return Counter(r.doc_id for r in frame.collect())


def test_bad_documents_go(spark, docs, texts):
    out = pipeline.keep_good_documents(spark, docs, "")
    assert ids(out) == Counter([i for i in texts if i not in (22, 23, 24, 25)] + [7, None])
    assert out.columns == docs.columns


def test_shared_lines_go(spark, docs, texts):
    out = {r.doc_id: r for r in pipeline.without_shared_lines(spark, docs, "").collect()}
    assert len(out) == len(texts) + 1
    assert all(r.text == "\n".join(x for x in (texts[i] or "").split("\n") if x.strip() != SHARED) and r.n_chars == len(r.text)
               for i, r in out.items() if i is not None)


def test_one_of_each_group_stays(spark, docs, texts):
    wordless = [i for i in texts if not texts[i]]
    assert ids(pipeline.one_of_each_group(spark, docs, "")) == Counter(
        [i for i in texts if i not in (20, 21, wordless[1])] + [None])


def test_benchmark_items_go(spark, docs, texts, root):
    assert ids(pipeline.without_benchmark_items(spark, docs, root)) == Counter([i for i in texts if i != 26] + [7, None])


def test_all_tokens_are_packed(spark, docs):
    rows = pipeline.packed_sequences(spark, docs, "").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for r in docs.collect():
        want[r.doc_id] += 1 + len(library.encode(r.text or "", add_special_tokens=False).ids)
    got = Counter()
    for r in rows:
        got[r.doc_id] += r.length
    assert got == want and max(r.offset + r.length for r in rows) <= 1024


def test_stages_take_empty_tables(spark, docs, root):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.where("false"), root).count() == 0


@pytest.mark.parametrize("operator", [quality_rules.judge_documents, line_dedup.drop_shared_lines,
                                      lambda d: surrogates.replace_personal_data(d, "k")])
def test_input_columns_may_have_helper_names(spark, operator):
    names = ["_m", "_r", "_known", "_of", "_host", "_digest", "_Found", "_failed", "_parts", "_gone", "_written"]
    rows = spark.createDataFrame([(1, "one two", "a")], "doc_id long, text string, source string").select(
        "*", *(F.lit(f"value of {n}").alias(n) for n in names))
    out = operator(rows).first()
    assert [out[n] for n in names] == [f"value of {n}" for n in names]


def test_no_surrogate_is_a_name_of_the_corpus(spark):
    """Names are made up; the second text holds what the first one's name would become."""
    def replaced(*texts):
        return [r.text for r in surrogates.replace_personal_data(
            spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n long, text string"), "k").orderBy("n").collect()]

    once = replaced("Mr Paul Smith")[0]
    again = replaced("Mr Paul Smith", once, once.replace("Mr", "Mrs"))
    assert once not in again and "Paul Smith" not in " ".join(again)
