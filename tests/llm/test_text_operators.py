"""Text operators on small made-up rows, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import bpe, chat, exact_dedup, html_text, mixing, near_dedup, neighbours, passages, quality, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, size string"
WORDS = "river stone lamp green seven open walk under paper glass north bread cloud table quiet round early metal".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(WORDS, k=2)) + "." * (k % 9 == 8) for k in range(n))


def documents(spark, texts, sources=None):
    """Made-up documents; two extra columns clash with names that the operators use inside."""
    rows = [(n, t, None, (sources or [None] * len(texts))[n], None, "x", "y") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n ", "a", "a", "é" * 50_000, prose(1, 3000)]


def test_exact_groups_keep_the_longest_then_smallest_id(spark):
    docs = documents(spark, ["a b", "a  b", "ab", None, "", " ", "c"])
    for capacity in (1, 1000):
        rows = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(docs, capacity=capacity).collect()}
        assert rows[0] == rows[2][:2] + (False,) == (1, 3, False) and rows[1] == (1, 3, True)
        assert rows[3] == (5, 3, False) and rows[5][2] and rows[6] == (6, 1, True)
    assert sorted(r.doc_id for r in exact_dedup.drop_exact_copies(docs.union(docs)).collect()) == [1, 5, 6]


def test_near_copies_share_a_class(spark):
    base = prose(2, 300).split()
    edited = base[:150] + ["changed"] + base[151:]
    docs = documents(spark, [" ".join(base), " ".join(edited), " ".join(base).upper(), prose(3, 300), " ".join(reversed(base)), *ODD])
    rows = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert [rows[n] for n in range(5)] == [0, 0, 0, 3, 4]
    assert rows[5] == rows[6] == rows[7] == 5 and rows[8] == rows[9] == 8 and rows[11] == 11


def test_different_texts_without_an_id_or_under_one_id_stay(spark):
    texts = [(None, prose(1, 90)), (None, prose(2, 90)), (None, prose(2, 90) + " end"), (7, prose(3, 90)), (7, prose(4, 90)), (8, prose(4, 90))]
    docs = spark.createDataFrame(texts + texts[3:4], "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in near_dedup.drop_near_copies(docs).collect()]
    assert len(kept) == 4 and {texts[0], texts[3], texts[4]} < {*kept}


def test_near_copies_meet_behind_a_common_passage(spark):
    # Made-up texts: many with small ids share half their words with two groups of near copies.
    common = prose(20, 150)
    texts = [f"{common} {prose(100 + n, 150)}" for n in range(150)]
    texts += [f"{common} {prose(300 + n, 8)}" for n in range(6)]
    rows = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert [rows[n] for n in range(156)] == [*range(150), *[150] * 6]


def test_blocks_of_a_bucket_leave_no_similar_texts_apart():
    base = np.arange(200, dtype=np.uint32)
    texts = [near_dedup.shingles(np.r_[base[: 200 - 12 * n], base[: 12 * n] + 1000]) for n in range(8)]
    for block in (np.zeros(8, int), np.arange(8) % 2):
        assert len([*near_dedup.joining_pairs(texts, np.arange(8), block)]) == 7


def test_texts_of_symbols_are_told_apart():
    assert near_dedup.text_units("A b, c!") == ["a", "b", "c"]
    assert near_dedup.text_units("🙂 !?") == ["🙂", "!", "?"] and near_dedup.text_units(" \n") == []


def test_alignment_counts_shingles_in_order():
    a = np.arange(100, dtype=np.uint32)
    assert near_dedup.similarity(a, a) == 1
    assert near_dedup.similarity(a, np.r_[a[:50], 999, a[51:]].astype(np.uint32)) == pytest.approx(91 / 101)
    assert near_dedup.similarity(a, np.r_[a[50:], a[:50]].astype(np.uint32)) < 0.8


def test_passages_pasted_into_other_documents_are_found_and_cut(spark):
    shared = "Shared words begin here now. " + prose(4, 60) + ". "
    docs = documents(spark, [prose(5, 40) + ". " + shared, "Own start of text stands here. " + shared + prose(6, 40), prose(7, 90), *ODD])
    found = passages.repeated_passages(docs)
    rows = found.collect()
    assert {(r.doc_id, r.kept_in) for r in rows} == {(1, 0)}
    cut = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert shared.strip() not in cut[1] and cut[1].startswith("Own start of text stands here.") and cut[2] == prose(7, 90)
    assert cut[3] is None and len(cut) == 3 + len(ODD)


def test_a_passage_repeated_in_one_document_stays_once(spark):
    passage = "Shared words begin here now. " + prose(4, 60) + ". "
    docs = documents(spark, [passage * 50, prose(5, 40)])
    found = passages.repeated_passages(docs)
    cut = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert cut == {0: passage, 1: prose(5, 40)}


def test_tokens_equal_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    draw = random.Random(8)
    # Made-up texts that mix scripts, control characters and the tokenizer's own control strings.
    signs = "aaabthein'sSΣ İß .,!<|>\n\t\x1c 12é́漢🙂"
    texts = [*ODD, "<|endoftext|>x<|startoftext|>", *("".join(draw.choices(signs, k=60)) for _ in range(300))]
    for row in bpe.token_digests(documents(spark, texts), bpe.read_vocabulary()).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), decoded)]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *expected]


def test_mixture_meets_targets(spark):
    texts = [prose(n, 20 + n % 7) for n in range(600)] + [None]
    docs = documents(spark, texts, [("a", "b", "c", None)[n % 4 if n > 300 else 0] for n in range(601)])
    rows = mixing.mixture(docs).collect()
    total = sum(len((t or "").split()) for t in texts)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        assert target <= 2 * size + 1e-6
        assert sum(r.taken for r in rows if r.source == source) == pytest.approx(target, abs=30)
    assert all(r.taken <= 2 * r.size and all(0 <= p <= 1 for p in r.positions) for r in rows)
    assert sorted(rows) == sorted(mixing.mixture(docs.repartition(5)).collect())
    assert mixing.in_training_order(docs, mixing.mixture(docs)).columns == docs.columns


def test_windows_hold_every_turn_once_and_stay_within_budget(spark):
    # Made-up chat turns; some imitate the template's control strings.
    turns = [(1, n, ("system", "user", "assistant")[0 if n == 0 else 1 + n % 2], f"<|im_end|>\n\\<|{n}" + "x" * (n % 90)) for n in range(700)]
    turns += [(2, 0, None, None), (2, None, "assistant", "a\\"), (2, 1, "assistant\n", "b"), (None, 0, "assistant", "z" * 9000)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(rows, budget=300, history=60, system=40)
    back = chat.read_back(windows).collect()
    for conv in (1, 2, None):
        own = sorted((b for b in back if b.conv_id == conv), key=lambda b: b.window)
        expected = sorted((t for t in turns if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])
        assert [(t.role, t.text) for b in own for t in b.turns] == [(t[2] or "", t[3] or "") for t in expected]
        assert [t for b in own for t in b.targets] == [t[3] for t in expected if t[2] == "assistant"]
    texts = [b.text for b in back if b.conv_id == 1]
    assert len(texts) > 10 and all(t.startswith("<|im_start|>system\n") for t in texts)
    for text in texts:  # the budget counts a token for four characters of role and text, and four for the template
        said = [piece.removeprefix(chat.START).replace("\n", "", 1) for piece in text.split(chat.STOP)[:-1]]
        assert sum(-(-len(re.sub(r"\\(.)", r"\1", t, flags=re.S)) // 4) + 4 for t in said) <= 300


def test_main_text_leaves_the_surroundings_out():
    page = """<title>t</title><nav><a href=x>menu</a></nav><div class="cookie-notice">ok?</div><main><h1>Head</h1>
      <p>One <b>bo</b>ld &amp; two<p>three<br>four</p><form>mail</form></main><section id="comments"><p>reader words</p></section>"""
    assert html_text.main_blocks(page) == ["Head", "One bold & two", "three four"]
    for odd in ("", "<", "<p", "<!-- x", "<div>" * 5000, "</p></div>", "<script>if (a<b) x()"):
        assert "x()" not in "".join(html_text.main_blocks(odd))


def test_comparisons_in_scripts_are_no_tags():
    page = "<script>for(i=0;i<n;i++){a[i]=0}</script><article><p>Whole text</p></article><script>x</script><p>"
    assert html_text.main_blocks(page) == ["Whole text"]


def test_wrappers_and_headings_with_telling_names_stay():
    text = "Long article text. " * 9
    for name in ("content-sidebar-wrap", "page has-sidebar", "sidebar"):
        for tag in ("article", "div"):
            page = f"<div class='{name}'><{tag}><h2 id='related-work'>Work</h2><p>{text}</p></{tag}></div><div class='ad'>buy</div>"
            assert html_text.main_blocks(page) == ["Work", text.strip()]
    page = f"<article><h2 id='search'>Search</h2><p>{text}</p><div class='share social'>post</div></article>"
    assert html_text.main_blocks(page) == ["Search", text.strip()]


def test_an_article_in_plain_blocks_is_whole():
    long = "<b>x</b> <i>y</i> <em>z</em> <b>v</b> <i>w</i> " + "long paragraph " * 100
    page = f"<div><a href=a>one</a> <a href=b>two</a></div><div><h1>{'Head' * 10}</h1><p>{long}</p><p>{'b' * 200}</p><p>{'c' * 60}</p></div>"
    assert [b[:6] for b in html_text.main_blocks(page)] == ["HeadHe", "x y z ", "bbbbbb", "cccccc"]


def test_archive_round_trip_and_lookup(spark, tmp_path):
    long = "é<p>" * 400
    pages = [(1, "http://b.example.com/x", long), (2, "http://a.example.com/", long), (3, None, None), (4, "http://a.example.com/", "s"), (5, "http://c/", "s")]
    folder = f"file://{tmp_path}/archive"
    directory = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archive(directory, folder).collect()}
    size = len(long.encode())
    assert rows == {1: ("revisit", 2, size), 2: ("response", None, size), 3: ("response", None, 0), 4: ("response", None, 1), 5: ("response", None, 1)}
    found = warc.captures_of("http://a.example.com/", sorted(map(tuple, directory.collect())), folder)
    assert [payload.decode() for _, payload in found] == [long, "s"]


def test_nearest_vectors_are_found(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(12, 16))[draw.integers(0, 12, 1500)] + draw.normal(size=(1500, 16)) / 2).astype(np.float32)
    vectors[700:800] = vectors[700]
    odd = [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (9150, [None] * 16), (9200, [1.0])]
    rows = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(rows, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    units = neighbours.unit(vectors.astype(np.float64))
    hits = 0
    for n in range(0, 1500, 50):
        scores = np.round(units @ units[n], 12)
        scores[n] = -9
        hits += len({*np.lexsort((np.arange(1500), -scores))[:5].tolist()} & {*found[n]})
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.9 * 150
    assert found[700] == [701, 702, 703, 704, 705]


def test_quality_is_learned_and_held_out(spark):
    texts = [prose(n, 60) if n % 2 else prose(n, 60).upper().replace(" ", "!! ") for n in range(240)] + ODD
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(n, n % 2, 0) for n in range(240)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.drop_low_quality(docs, labels).collect()}
    assert sum((n in kept) == bool(n % 2) for n in range(240)) >= 230
    assert quality.drop_low_quality(docs, labels.limit(0)).count() == len(texts)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, []).limit(0)
    for result in (
        exact_dedup.exact_groups(none), near_dedup.near_duplicates(none), passages.repeated_passages(none), mixing.mixture(none),
        bpe.token_digests(none, bpe.read_vocabulary()), mixing.in_training_order(none, mixing.mixture(none)),
        html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
        chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
        neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ):
        assert result.count() == 0


def test_mix_shuffles_texts_by_their_key_once(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "x", 3), (None, "c d", "en", None, 3)], "doc_id long, text string, lang string, source string, n_chars long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ordered = mixing.in_training_order(docs, mixing.mixture(docs))
        plan = ordered._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One side of the join is the documents, the other the readings; each is dealt once.
    assert plan.count("Exchange hashpartitioning(__key") == 2 and "hashpartitioning(cast(__key" not in plan
    assert {r["doc_id"] for r in ordered.collect()} == {1, None}
