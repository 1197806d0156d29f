"""Markdown corpus jobs against plain-Python statements of the same rules."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
import pytest
from oracle import assert_same

from tessera.operators import corpus as cp
from tessera.plans import corpus as plans


def py_normalize(text):
    text = text.replace("\r\n", "\n").replace("\r", "\n")
    out = []
    for line in text.split("\n"):
        buf = ""
        for ch in line:
            buf += " " * (4 - len(buf) % 4) if ch == "\t" else ch
        out.append("" if re.fullmatch(" +", buf) else buf)
    return "\n".join(out)


FM = re.compile(r"---[ ]*\n((?:[ ]*[^ \t:\n]+[ ]*:[^\n]*\n)+)---[ ]*\n")


def py_front_matter(doc_id, text):
    m = FM.match(text)
    if not m:
        return []
    pairs = {}
    for line in m.group(1).split("\n"):
        if line:
            k, _, v = line.partition(":")
            pairs.pop(k.strip(), None)
            pairs[k.strip()] = v.strip()
    return [(doc_id, k, v) for k, v in pairs.items()]


def py_slug(text):
    s = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")
    s = "".join(c for c in s if c.isalnum() or c in "_-" or c.isspace()).strip().lower()
    return re.sub(r"[\s-]+", "-", s)


def py_outline(doc_id, text):
    m = FM.match(text)
    if m:
        text = text[m.end():]
    lines = text.split("\n")
    fence, flags = 0, []
    for ln in lines:
        is_f = re.match(r"[ ]{0,3}```", ln) is not None
        flags.append(fence % 2 == 1 or is_f)
        fence += is_f
    heads = []
    for i, ln in enumerate(lines):
        if flags[i]:
            continue
        m = re.match(r"(#{1,6})[ ]*(.+?)[ #]*$", ln)
        if m:
            heads.append((len(m.group(1)), m.group(2).strip()))
        elif ln.strip() and i + 1 < len(lines) and not flags[i + 1]:
            if re.fullmatch(r"=+[ ]*", lines[i + 1]):
                heads.append((1, ln.strip()))
            elif re.fullmatch(r"-+[ ]*", lines[i + 1]):
                heads.append((2, ln.strip()))
    seen, rows = {}, []
    for pos, (level, t) in enumerate(heads, start=1):
        base = py_slug(t)
        seen[base] = seen.get(base, 0) + 1
        rows.append((doc_id, pos, level, t, base if seen[base] == 1 else f"{base}-{seen[base]}"))
    return rows


def py_footnotes(doc_id, text):
    defs, refs = {}, []
    for ln in text.split("\n"):
        m = re.match(r"\[\^([^\]\s]+)\]:", ln)
        if m:
            defs[m.group(1)] = ln[m.end():].strip()
            ln = ln[m.end():]
        refs += re.findall(r"\[\^([^\]\s]+)\]", ln)
    numbers, rows = {}, []
    for label in refs:
        if label in defs:
            numbers.setdefault(label, len(numbers) + 1)
            rows.append((doc_id, len(rows) + 1, label, numbers[label], defs[label]))
    return rows


def py_tables(doc_id, text):
    lines = text.split("\n")
    rows, table_no, i = [], 0, 0
    is_t = [re.fullmatch(r"[ ]{0,3}\|\|.+\|\|[ ]*", ln) is not None for ln in lines]
    while i < len(lines):
        if is_t[i] and (i == 0 or not is_t[i - 1]):
            j = i
            while j < len(lines) and is_t[j]:
                j += 1
            if i == 0 or lines[i - 1] == "":
                table_no += 1
                for r, ln in enumerate(lines[i:j], start=1):
                    inner = re.sub(r"\|\|[ ]*$", "", re.sub(r"^[ ]*\|\|", "", ln))
                    for c, cell in enumerate(inner.split("||"), start=1):
                        rows.append((doc_id, table_no, r, c, cell.strip(" ")))
            i = j
        else:
            i += 1
    return rows


def py_escape(doc_id, text):
    amp = re.compile(r"&(?!(?:[A-Za-z0-9]+|#[0-9]+|#x[0-9A-Fa-f]+);)")
    n = len(amp.findall(text)) + text.count("<") + text.count(">")
    return [(doc_id, amp.sub("&amp;", text).replace("<", "&lt;").replace(">", "&gt;"), n)]


def py_pattern_links(doc_id, text):
    return [(doc_id, 1, m.start(), m.group(0), "http://tracker.example.invalid/ticket/" + m.group(1))
            for m in re.finditer(r"ticket #([0-9]+)", text)]


@pytest.fixture(scope="module", params=["sf", "odd"])
def blogs(request):
    root = request.getfixturevalue(request.param)
    return root, pd.read_parquet(f"{root}/blogs.parquet")


def _expected(df, fn, normalised, columns):
    rows = [r for b in df.itertuples() for r in fn(b.id, py_normalize(b.content) if normalised else b.content)]
    return pd.DataFrame(rows, columns=columns)


def test_normalize(spark, blogs):
    root, df = blogs
    exp = pd.DataFrame([(b.id, py_normalize(b.content)) for b in df.itertuples()], columns=["id", "text"])
    assert_same(plans.corpus_normalize(spark, root), exp)


@pytest.mark.parametrize("job,fn,normalised,columns", [
    (plans.corpus_front_matter, py_front_matter, True, ["id", "key", "value"]),
    (plans.corpus_outline, py_outline, True, ["id", "pos", "level", "text", "slug"]),
    (plans.corpus_footnotes, py_footnotes, True, ["id", "use_no", "label", "number", "definition"]),
    (plans.corpus_table_cells, py_tables, True, ["id", "table_no", "row_no", "col_no", "value"]),
    (plans.corpus_escape_html, py_escape, False, ["id", "text", "replaced"]),
    (plans.corpus_pattern_links, py_pattern_links, False, ["id", "rule_no", "pos", "match", "url"]),
])
def test_matches_python(spark, blogs, job, fn, normalised, columns):
    root, df = blogs
    got = job(spark, root)
    assert_same(got, _expected(df, fn, normalised, columns))


def _html(spark, *texts):
    docs = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "id string, content string")
    html = {r.id: r.html for r in cp.render(cp.blocks(cp.normalize(docs))).collect()}
    return [html[str(k)].strip() for k in range(len(texts))]


def test_emphasis_leaves_code_addresses_and_names_alone(spark):
    # made-up lines for the test
    assert _html(spark, "a **very old** and *dry* well", "set `x*y*z` here", "[map](http://m.example/a_b_c)",
                 "call my_long_name and _this_", "<http://m.example/q_r_s>") == [
        "<p>a <strong>very old</strong> and <em>dry</em> well</p>", "<p>set <code>x*y*z</code> here</p>",
        '<p><a href="http://m.example/a_b_c">map</a></p>', "<p>call my_long_name and <em>this</em></p>",
        '<p><a href="http://m.example/q_r_s">http://m.example/q_r_s</a></p>']


def test_lists_run_over_blank_lines(spark):
    # made-up lists for the test
    tight = "- one\n- two"
    loose = "- one\n\n- two\n\n    more of *two*\n- three\n\nafter"
    kinds = "1. a\n2. b\n\n- c\n\n```\n- code\n```\n- d"
    html = _html(spark, tight, loose, kinds)
    assert html[0] == "<ul>\n<li>one</li>\n<li>two</li>\n</ul>"
    assert html[1] == ("<ul>\n<li><p>one</p></li>\n<li><p>two</p>\n\n<p>more of <em>two</em></p></li>\n<li>three</li>\n</ul>"
                       "\n\n<p>after</p>")
    assert html[2] == ("<ol>\n<li>a</li>\n<li>b</li>\n</ol>\n\n<ul>\n<li>c</li>\n</ul>\n\n"
                       "<pre><code>- code\n</code></pre>\n\n<ul>\n<li>d</li>\n</ul>")


def test_code_spans_end_with_as_many_marks(spark):
    assert _html(spark, "use ``a ` b`` and `c`", "`[x](y)` and [w](http://e.example/a_(b)) *z*") == [
        "<p>use <code>a ` b</code> and <code>c</code></p>",
        '<p><code>[x](y)</code> and <a href="http://e.example/a_(b)">w</a> <em>z</em></p>']


def test_links_are_numbered_by_place(spark):
    # made-up document with every kind of link on one line
    doc = ("<http://a.example/> [t][D] `[no](x)` ![i](http://i.example/a_(b).png \"T\") <m@e.example> [see [1]](/s) [gone][]\n"
           "\n[d]: http://d.example/ \"D\"\n")
    docs = spark.createDataFrame([("r", doc)], "id string, content string")
    found = [tuple(r)[1:] for r in cp.links(cp.normalize(docs)).orderBy("link_no").collect()]
    assert found == [
        (1, "auto", "http://a.example/", "http://a.example/", None, True), (2, "reference", "t", "http://d.example/", "D", True),
        (3, "image", "i", "http://i.example/a_(b).png", "T", True), (4, "email", "m@e.example", "mailto:m@e.example", None, True),
        (5, "inline", "see [1]", "/s", None, True), (6, "reference", "gone", None, None, False)]


def test_outline_with_fences_and_odd_line_ends(spark):
    # made-up document: the line before the fence is no heading, and U+2028 is part of a heading
    text = "plain line\n```\ncode\n```\n---\n# One\u2028two\nReal title\n----\n"
    docs = spark.createDataFrame([("d", text)], "id string, content string")
    heads = [(r.level, r.text) for r in cp.outline(cp.normalize(docs)).orderBy("pos").collect()]
    assert heads == [(1, "One\u2028two"), (2, "Real title")]


def test_link_rule_without_a_group(spark):
    docs = spark.createDataFrame([("d", "see HELP now")], "id string, content string")
    row = cp.pattern_links(docs, [("HELP", "http://h.example/")]).first()
    assert (row.pos, row.match, row.url) == (4, "HELP", "http://h.example/")


def test_reference_links_render(spark):
    # made-up document with a defined, an empty-id and an undefined reference
    doc = "See [the docs][D1] and [Home][] or [gone][nope].\n\n[d1]: http://a.example/x \"T\"\n[home]: /h\n"
    docs = spark.createDataFrame([("r", doc)], "id string, content string")
    norm = cp.normalize(docs)
    html = cp.render(cp.blocks(norm), cp.link_definitions(norm)).first().html
    assert '<a href="http://a.example/x" title="T">the docs</a>' in html
    assert '<a href="/h">Home</a>' in html and "[gone][nope]" in html
    assert "[d1]:" not in html


def test_blocks_links_render_run(spark, sf):
    blocks = plans.corpus_blocks(spark, sf)
    assert blocks.count() > 0
    assert blocks.where("type = 'code' AND language IS NOT NULL").count() > 0
    links = plans.corpus_links(spark, sf)
    assert links.where("kind = 'reference' AND resolved").count() > 0
    html = plans.corpus_render(spark, sf)
    assert html.count() == spark.read.parquet(f"{sf}/blogs.parquet").count()
