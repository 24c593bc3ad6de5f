"""Chat formatting, page texts and vector search on small inputs made up here."""

import hashlib
import time

import numpy as np
import pytest

from ironledger.llm.chat_format import (
    conversation_digests,
    escaped,
    formatted,
    formatted_conversations,
    marked_turns,
    read_turns,
    unescaped,
)
from ironledger.llm.html_text import page_texts, visible_text
from ironledger.llm.nearest import PRUNING, VantagePointTree, nearest_vectors

TURNS = [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "<\\|x|> <"), ("odd\nrole", ""), ("assistant", "|im_end|>")]


def test_turns_are_read_back_and_their_texts_located():
    done = formatted(TURNS)
    assert read_turns(done.output) == TURNS
    assert [unescaped(done.output[a:b]) for a, b in done.texts] == [text for _, text in TURNS]
    assert all(unescaped(escaped(text)) == text for text in ("<|", "<\\|", "<\\\\|", "\\"))
    assert not done.rewrites


def test_a_template_that_rewrites_history_is_detected():
    assert formatted(TURNS[:2], lambda turns: f"{len(turns)} turns: " + marked_turns(turns)).rewrites


def test_visible_text_keeps_the_layout():
    page = """<title>t</title><h1>A &amp; b</h1><p>One<br>two<p>Next<ul><li>a<li>b</ul>
        <table><tr><th>Name<th>Qty<tr><td>Apple<td>3</table><div hidden>no</div><script>no</script>end"""
    assert visible_text(page) == "A & b\n\nOne\ntwo\n\nNext\n\n- a\n- b\n\nName   Qty\nApple  3\n\nend"
    assert visible_text(None) == visible_text("") == ""
    assert visible_text("<div>" * 5000 + "deep") == "deep"


def test_attributes_hide_only_by_name_or_style():
    page = """<p class="nav hidden md:block">a<p title='The hidden cost'>b<p style="backface-visibility: hidden">c
        <p HIDDEN>no<p hidden="">no<p style='color: red; display:none'>no<p>d"""
    assert visible_text(page) == "a\n\nb\n\nc\n\nd"


def test_text_of_formulas_drawings_and_forms_is_kept():
    page = """<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math>.
        <svg><title>no</title><defs/><text>North</text><text>South</text></svg>
        <select><option>One<option>Two</select><textarea>\nfirst\n  second</textarea>"""
    assert visible_text(page) == "So x=2.\nNorth\nSouth\nOne\nTwo\nfirst\n  second"


def test_preformatted_text_keeps_its_spaces():
    page = "<pre>\n<span>def</span> <span>f</span>():\r\n    <span>return</span>  1\n</pre>end"
    assert visible_text(page) == "def f():\n    return  1\n\nend"


def test_long_vectors_do_not_hide_the_nearest():
    random = np.random.default_rng(4)
    centres = random.normal(size=(100, 32))
    unit = centres[random.integers(100, size=5000)] + 0.4 * random.normal(size=(5000, 32))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    one_long = np.ones(5000)
    one_long[7] = 16
    for lengths in (one_long, random.lognormal(sigma=1, size=5000)):
        points = unit * lengths[:, None]
        queries = points[:200]
        found, _ = VantagePointTree(points).search(queries, 20, PRUNING)
        best = np.argsort(-queries @ points.T, axis=1)[:, :20]
        assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(found, best, strict=True)]) > 0.95


def test_exact_search_matches_all_pairs(spark):
    points = np.random.default_rng(2).normal(size=(700, 8)).round(2)
    points[50:90] = points[50]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (None, [1.0] * 8), (903, [None] * 8), rows[0]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, vectors.filter("vec_id % 100 in (0, 60)"), k=10, factor=1.0, shard_vectors=300, query_block=5)
    result = {}
    for r in found.orderBy("query_id", "rank").collect():
        result.setdefault(r.query_id, []).append(r.vec_id)
    for query, ids in result.items():
        scores = (points * points[query]).sum(axis=1)
        scores[query] = -np.inf
        assert ids == np.lexsort((np.arange(700), -scores))[:10].tolist()
    assert len(result) == 14


def test_left_out_ids_spare_rows_without_one(spark):
    from ironledger.llm.selection import without_ids

    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c")], "doc_id long, text string")
    ids = spark.createDataFrame([(1, 0), (1, 1), (None, 2), (9, 3)], "doc_id long, text long")
    assert sorted(without_ids(docs, ids).collect(), key=str) == [(2, None), (None, "c")]
    assert without_ids(docs, ids.limit(0)).count() == 4


def test_cells_over_several_columns_keep_the_others_aligned():
    page = ("<table><tr><th colspan=2>Name of both<th>c<tr><td>a<td>b<td>d"
            "<tr><td>aaaa<td colspan='2'>x y<tr><td colspan=3>all of them in one<tr><td colspan=0>p<td colspan=x>q</table>")
    assert visible_text(page).split("\n") == [
        "Name of both  c", "a     b       d", "aaaa  x y", "all of them in one", "p     q"]


def test_tags_end_where_browsers_end_them():
    assert visible_text("a < b, 1<2 <b title='1>2'>q</b> <i '>r</i> <u x=\">\">s</u>") == "a < b, 1<2 q r s"
    assert visible_text("kept <a href=\"never closed>gone") == "kept"
    assert visible_text("<table><tr><td>a</div></p>b</b><td>c</table></td>d") == "ab  c\n\nd"


# Pages made up to be slow where each tag searches the page or all open elements.
@pytest.mark.parametrize("page", [
    "<div>" * 40_000 + "</span>" * 100_000, "<div><td>" + "<b>" * 50_000 + "</div>" * 100_000, "<a '" * 250_000,
    "<title>" + "</title " * 120_000, "<p>" * 200_000])
def test_time_follows_the_length_of_a_page(page):
    start = time.process_time()
    visible_text(page)
    assert time.process_time() - start < 5


def test_page_tables_with_odd_rows(spark):
    rows = [(1, "<p>a", "x"), (1, "<p>a", "x"), (2, None, None), (3, "", "y"), (None, "<b>b</b>", "z"), (4, "w " * 300_000, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = page_texts(pages)
    assert found.columns == ["page_id", "text"]
    expected = [(1, "a"), (1, "a"), (2, ""), (3, ""), (None, "b"), (4, ("w " * 300_000).strip())]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert page_texts(pages.limit(0)).count() == 0


def test_conversation_tables_with_odd_rows(spark):
    # Made-up chat turns, some of which quote control strings; rows come out of order and with nulls.
    rows = [(1, 2, "assistant", "<|im_end|> b\x01"), (1, 1, "user", None), (1, 3, None, "c"), (1, 4, "assistant", "\x01d"),
            (2, None, "assistant", "é<\\\\|"), (2, None, "assistant", "é<\\\\|"), (None, 1, "user", "e")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    expected = {1: [("user", ""), ("assistant", "<|im_end|> b\x01"), ("", "c"), ("assistant", "\x01d")],
                2: [("assistant", "é<\\\\|")] * 2, None: [("user", "e")]}
    assert found.keys() == expected.keys()
    for key, own in expected.items():
        loss = "".join(text for role, text in own if role == "assistant")
        assert (found[key].n_turns, found[key].turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (found[key].loss_chars, found[key].loss_sha256) == (len(loss), sha(loss))
    assert not any(r.rewrites_history for r in formatted_conversations(turns).collect())
    assert conversation_digests(turns.limit(0)).count() == 0
