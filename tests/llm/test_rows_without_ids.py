"""Documents without an id, or that share one, keep their own text through every stage.  All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tillroll.llm import exact_dedup, mixing, near_dedup, passages

DOCS = "doc_id long, text string, source string, text_hash string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]
    return " ".join(w + "." * (k % 9 == 8) for k, w in enumerate(words))


def chinese(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return "".join(chr(0x4E00 + draw.randrange(3000)) + "。" * (k % 20 == 19) for k in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "s", "x") for i, t in rows], DOCS)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_passages_are_cut_from_their_own_text_only(spark, doc_id):
    passage, other = prose(1, 60), prose(2, 120)
    rows = [(1, passage), (doc_id, f"{prose(3, 20)}. {passage} {prose(4, 20)}."), (doc_id, other)]
    docs = documents(spark, rows)
    found = passages.repeated_passages(docs)
    assert [(r.doc_id, r.kept_in) for r in found.collect()] == [(doc_id, 1)]
    cut = {r.text for r in passages.without_passages(docs, found).collect()}
    assert passage in cut and other in cut and len(cut) == 3
    assert passages.without_passages(docs, found).columns == docs.columns


def test_a_sentence_that_stands_nowhere_else_stays(spark):
    first, second = prose(5, 45), prose(6, 45)
    rows = [(1, first), (2, second)] + [(10 + n, f"{first} Answer {n}. {second}") for n in range(3)]
    docs = documents(spark, rows)
    cut = {r.doc_id: r.text.strip() for r in passages.without_passages(docs, passages.repeated_passages(docs)).collect()}
    assert [cut[10 + n] for n in range(3)] == [f"Answer {n}." for n in range(3)]


def test_passages_inside_a_sentence_and_in_chinese_are_found(spark):
    clause = [prose(20 + n, 8).replace(".", "") for n in range(8)]
    inside = ", ".join(clause)
    rows = [(1, f"{prose(7, 5)} {inside} {prose(8, 5)}"), (2, f"{prose(9, 5)} {inside} {prose(10, 5)}")]
    rows += [(3, chinese(1, 300)), (4, chinese(2, 100) + "。" + chinese(1, 300)), (5, chinese(3, 300))]
    found = {r.doc_id: (r.words, r.kept_in) for r in passages.repeated_passages(documents(spark, rows)).collect()}
    assert found == {2: (48, 1), 4: (300, 3)}


def test_one_changed_character_leaves_a_chinese_text_a_near_copy(spark):
    text = chinese(4, 390)
    rows = [(1, text), (2, text[:200] + "龙" + text[201:]), (3, chinese(5, 390))]
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(documents(spark, rows)).collect()} == {1: 1, 2: 1, 3: 3}


def test_exact_copies_without_an_id_go(spark):
    rows = [(None, "a b"), (None, "ab"), (None, "c"), (None, "c"), (3, "c"), (4, "d"), (4, "d "), (4, "e")]
    kept = [(r.doc_id, r.text) for r in exact_dedup.drop_exact_copies(documents(spark, rows)).collect()]
    assert sorted(kept, key=str) == sorted([(None, "a b"), (3, "c"), (4, "d "), (4, "e")], key=str)


def test_the_mix_reads_each_document_as_often_as_it_says(spark):
    docs = documents(spark, [(None if n % 3 else n // 6, prose(40 + n, 5 + n)) for n in range(40)])
    mixed = mixing.mixture(docs)
    wanted = sum(len(r.positions) for r in mixed.collect())
    read = mixing.in_training_order(docs, mixed).collect()
    assert len(read) == wanted and {r.text for r in read} == {r.text for r in docs.collect()}


def test_the_pipeline_takes_odd_and_empty_tables(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")}
    assert corpus_pipeline.run(spark, folder).count() > 0
    tables["documents"].limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    tables["labels"].write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
