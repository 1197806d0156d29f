"""Nested tables of contents against a walk over each document's headings."""

from __future__ import annotations

from tessera.operators import corpus as cp
from tessera.plans import corpus as plans


def walk(headings, prefix, demote):
    """Entries of one document's headings (pos, level, text, slug), parents kept on a stack."""
    out, stack = [], []
    for pos, level, text, slug in sorted(headings):
        anchor, level = f"{prefix}-{slug}" if prefix else slug, min(level + demote, 6)
        if not anchor:
            continue
        while stack and stack[-1][1] >= level:
            stack.pop()
        out.append((pos, level, text, anchor, stack[-1][0] if stack else None, len(stack) + 1))
        stack.append((pos, level))
    return out


def test_contents_match_a_walk(spark, sf, tmp_path):
    docs = {}
    for r in plans.corpus_outline(spark, sf).collect():
        docs.setdefault(r.id, []).append((r.pos, r.level, r.text, r.slug))
    for prefix, demote in (("", 0), ("doc", 4)):
        got = plans.corpus_toc(spark, sf, prefix, demote, out=f"{tmp_path}/{demote}").collect()
        assert sorted(map(tuple, got), key=repr) == sorted(
            ((i, *entry) for i, headings in docs.items() for entry in walk(headings, prefix, demote)), key=repr)


def test_depths_and_html(spark):
    rows = [("a", 1, 1, "A & B", "a-b"), ("a", 2, 3, "C", "c"), ("a", 3, 2, "D", "d"), ("a", 4, 2, "", ""), ("a", 5, 1, "E", "e"),
            ("b", 1, 2, "F", "f"), ("b", 2, 4, "G", "g"), ("b", 3, 6, "H", "h")]
    contents = cp.contents_table(spark.createDataFrame(rows, "id string, pos int, level int, text string, slug string"))
    assert [r.depth for r in contents.orderBy("id", "pos").collect()] == [1, 2, 2, 1, 1, 2, 3]
    html = {r.id: r.html for r in cp.contents_html(contents).collect()}
    assert html["a"] == ('<ul><li><a href="#a-b">A &amp; B</a><ul><li><a href="#c">C</a></li><li><a href="#d">D</a></li></ul></li>'
                         '<li><a href="#e">E</a></li></ul>')
    assert html["b"] == ('<ul><li><a href="#f">F</a><ul><li><a href="#g">G</a><ul><li><a href="#h">H</a></li></ul></li></ul></li></ul>')
