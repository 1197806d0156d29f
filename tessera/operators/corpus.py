"""Markdown corpus jobs over a document table ``(id, content)``.

Documents are normalised with column expressions, then exploded into lines. Everything
that needs context (fence state, the next line of a setext heading, runs of table lines,
block boundaries) is a window partitioned by document and ordered by line number, so each
document is processed in one task but documents spread over the cluster. Nested Markdown
is kept as text inside its top-level block.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import strip_ws

TAB_STOP = 4


# ---------------------------------------------------------------- normalisation

def _expand_tabs(line: Column) -> Column:
    parts = F.split(line, "\t", -1)
    head = F.slice(parts, 1, F.size(parts) - 1)
    expanded = F.aggregate(
        head, F.lit(""),
        lambda acc, p: F.concat(acc, p, F.repeat(F.lit(" "), TAB_STOP - (F.length(acc) + F.length(p)) % TAB_STOP)))
    return F.when(line.contains("\t"), F.concat(expanded, F.element_at(parts, -1))).otherwise(line)


def normalize_text(text: Column) -> Column:
    """Line ends to LF, tabs expanded to 4-column stops per line, space-only lines emptied."""
    lf = F.regexp_replace(text, r"\r\n?", "\n")
    lines = F.split(lf, "\n", -1)
    fixed = F.transform(lines, lambda ln: F.regexp_replace(_expand_tabs(ln), r"^ +\z", ""))
    return F.array_join(fixed, "\n")


def normalize(docs: DataFrame) -> DataFrame:
    """``id, text`` with the normalised content."""
    return docs.select("id", normalize_text(F.col("content")).alias("text"))


# ---------------------------------------------------------------- front matter

def _front_matter_end(rows: Column) -> Column:
    """How many of a document's lines are its front matter, both ``---`` lines included; 0 without any."""
    close = F.array_position(F.transform(F.slice(rows, 2, F.size(rows)), lambda ln: F.rtrim(ln)), "---")

    def is_pair(ln: Column) -> Column:
        key = F.trim(F.substring_index(ln, ":", 1))
        return ln.contains(":") & (key != "") & ~key.contains(" ") & ~key.contains("\t")

    whole = (F.rtrim(rows[0]) == "---") & (close > 1) & (F.size(rows) > close + 1)
    return F.when(whole, F.when(F.forall(F.slice(rows, 2, F.greatest(close - 1, F.lit(0))), is_pair), close + 1)).cast("int")


def front_matter(normalised: DataFrame) -> DataFrame:
    """Front-matter pairs ``id, key, value``; a repeated key keeps its last value."""
    docs = normalised.where(F.col("text").startswith("---")).select("id", F.split("text", "\n", -1).alias("rows"))
    docs = docs.withColumn("end", _front_matter_end(F.col("rows"))).where("end > 0")
    pairs = docs.select("id", F.posexplode(F.slice("rows", 2, F.col("end") - 2)).alias("pos", "line")).select(
        "id", "pos", strip_ws(F.substring_index("line", ":", 1)).alias("key"),
        strip_ws(F.expr("substring(line, locate(':', line) + 1)")).alias("value"))
    return pairs.groupBy("id", "key").agg(F.max_by("value", "pos").alias("value"))


def strip_front_matter(text: Column) -> Column:
    """The text without its leading front-matter block."""
    rows = F.split(text, "\n", -1)
    end = _front_matter_end(rows)
    rest = F.array_join(F.slice(rows, end + 1, F.size(rows)), "\n")
    return F.when(text.startswith("---"), F.when(end > 0, rest).otherwise(text)).otherwise(text)


# ---------------------------------------------------------------- lines and fences

def lines(normalised: DataFrame, text_col: str = "text") -> DataFrame:
    """``id, line_no, line`` (0-based) with ``in_fence``: inside or on a ``` fence."""
    rows = normalised.select("id", F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("line_no", "line"))
    w = Window.partitionBy("id").orderBy("line_no")
    is_fence = F.col("line").rlike(r"^[ ]{0,3}```")
    fences_before = F.sum(is_fence.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("is_fence", is_fence) \
        .withColumn("in_fence", (F.coalesce(fences_before, F.lit(0)) % 2 == 1) | F.col("is_fence"))


# ---------------------------------------------------------------- outline

_ATX = r"(?s)^(#{1,6})[ ]*(.+?)[ #]*\z"


def _decompose(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFKD")


def slugify(text: Column) -> Column:
    """Heading slug: letters without their accents, digits and '_' in lower case, and single dashes between words.

    Spark has no Unicode decomposition, so that step runs as an Arrow-batched pandas UDF on heading texts only.
    """
    kept = F.regexp_replace(F.pandas_udf(_decompose, "string")(text), r"[^A-Za-z0-9_\s-]", "")
    return F.regexp_replace(F.lower(strip_ws(kept)), r"[\s-]+", "-")


def outline(normalised: DataFrame) -> DataFrame:
    """Headings ``id, pos, level, text, slug`` in document order, slugs unique per document."""
    body = normalised.select("id", strip_front_matter(F.col("text")).alias("text"))
    ls = lines(body)
    w = Window.partitionBy("id").orderBy("line_no")
    # looked up before fenced lines go, or a line would be taken for the one before a fence
    ls = ls.withColumn("next_line", F.lead("line").over(w)).withColumn("next_fence", F.lead("in_fence").over(w))
    nxt, nxt_fence = F.col("next_line"), F.col("next_fence")
    setext = F.when(~F.coalesce(nxt_fence, F.lit(False)) & (F.trim(F.col("line")) != ""),
                    F.when(nxt.rlike(r"^=+[ ]*$"), 1).when(nxt.rlike(r"^-+[ ]*$"), 2))
    atx = F.col("line").rlike(_ATX)
    heads = ls.where(~F.col("in_fence")).select(
        "id", "line_no",
        F.when(atx, F.length(F.regexp_extract("line", _ATX, 1))).otherwise(setext).alias("level"),
        F.when(atx, F.regexp_extract("line", _ATX, 2)).otherwise(F.col("line")).alias("raw"))
    heads = heads.where(F.col("level").isNotNull())
    heads = heads.withColumn("text", strip_ws(F.col("raw"))).withColumn("base", slugify(F.col("text")))
    by_doc = Window.partitionBy("id").orderBy("line_no")
    by_slug = Window.partitionBy("id", "base").orderBy("line_no")
    n = F.row_number().over(by_slug)
    return heads.select(
        "id", F.row_number().over(by_doc).cast("int").alias("pos"), F.col("level").cast("int"), "text",
        F.when(n == 1, F.col("base")).otherwise(F.concat(F.col("base"), F.lit("-"), n.cast("string"))).alias("slug"))


# ---------------------------------------------------------------- footnotes

_DEF = r"^\[\^([^\]\s]+)\]:"
_REF = r"\[\^([^\]\s]+)\]"


def footnotes(normalised: DataFrame) -> DataFrame:
    """Resolved footnote uses ``id, use_no, label, number, definition``."""
    ls = normalised.select("id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    is_def = F.col("line").rlike(_DEF)
    defs = ls.where(is_def).select(
        "id", "line_no", F.regexp_extract("line", _DEF, 1).alias("label"),
        strip_ws(F.regexp_replace("line", _DEF, "")).alias("definition"))
    last_def = defs.groupBy("id", "label").agg(F.max_by("definition", "line_no").alias("definition"))
    scan = F.when(is_def, F.regexp_replace("line", _DEF, "")).otherwise(F.col("line"))
    refs = ls.select("id", "line_no", F.posexplode(F.regexp_extract_all(scan, F.lit(_REF), 1)).alias("k", "label"))
    resolved = refs.join(last_def, ["id", "label"])
    doc = Window.partitionBy("id").orderBy("line_no", "k")
    first_use = resolved.groupBy("id", "label").agg(F.min(F.struct("line_no", "k")).alias("first"))
    numbers = first_use.select("id", "label", F.row_number().over(
        Window.partitionBy("id").orderBy("first")).alias("number"))
    return resolved.join(numbers, ["id", "label"]).select(
        "id", F.row_number().over(doc).cast("int").alias("use_no"), "label", F.col("number").cast("int"),
        "definition")


# ---------------------------------------------------------------- wiki tables

_TABLE_LINE = r"(?s)^[ ]{0,3}\|\|.+\|\|[ ]*\z"


def table_cells(normalised: DataFrame) -> DataFrame:
    """Cells of double-bar tables: ``id, table_no, row_no, col_no, value``."""
    ls = normalised.select("id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    w = Window.partitionBy("id").orderBy("line_no")
    is_table = F.col("line").rlike(_TABLE_LINE)
    flagged = ls.withColumn("t", is_table).withColumn("prev_t", F.lag(is_table).over(w)) \
        .withColumn("prev_line", F.lag("line").over(w))
    starts = (F.col("t") & ~F.coalesce(F.col("prev_t"), F.lit(False)))
    flagged = flagged.withColumn("run", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    tab = flagged.where("t")
    run_start = tab.groupBy("id", "run").agg(F.min_by(F.struct("line_no", "prev_line"), "line_no").alias("s"))
    valid = run_start.where((F.col("s.line_no") == 0) | (F.col("s.prev_line") == "")) \
        .select("id", "run", F.row_number().over(Window.partitionBy("id").orderBy("run")).alias("table_no"))
    rows = tab.join(valid, ["id", "run"]).select(
        "id", "table_no", F.row_number().over(Window.partitionBy("id", "table_no").orderBy("line_no")).alias("row_no"),
        F.regexp_replace(F.regexp_replace("line", r"^[ ]*\|\|", ""), r"\|\|[ ]*$", "").alias("inner"))
    return rows.select("id", F.col("table_no").cast("int"), F.col("row_no").cast("int"),
                       F.posexplode(F.split("inner", r"\|\|", -1)).alias("c", "value")) \
        .select("id", "table_no", "row_no", (F.col("c") + 1).cast("int").alias("col_no"),
                F.regexp_replace("value", r"^ +| +$", "").alias("value"))


# ---------------------------------------------------------------- HTML escaping

_BARE_AMP = r"&(?!(?:[A-Za-z0-9]+|#[0-9]+|#x[0-9A-Fa-f]+);)"


def escape_html(docs: DataFrame) -> DataFrame:
    """Bare '&' to '&amp;', every '<' and '>' to entities: ``id, text, replaced``."""
    c = F.col("content")
    replaced = F.regexp_count(c, F.lit(_BARE_AMP)) + F.regexp_count(c, F.lit("<")) + F.regexp_count(c, F.lit(">"))
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, _BARE_AMP, "&amp;"), "<", "&lt;"), ">", "&gt;")
    return docs.select("id", text.alias("text"), replaced.cast("int").alias("replaced"))


# ---------------------------------------------------------------- pattern links

DEFAULT_LINK_RULES = (("ticket #([0-9]+)", r"http://tracker.example.invalid/ticket/\1"),)


def pattern_links(docs: DataFrame, rules=DEFAULT_LINK_RULES) -> DataFrame:
    """Matches of caller rules turned into link targets: ``id, rule_no, pos, match, url``.

    Positions come from the text split by the same pattern: the k-th match starts after
    the first k pieces and the k-1 earlier matches.
    """
    out = None
    for rule_no, (pattern, template) in enumerate(rules, start=1):
        c = F.col("content")
        matches = F.regexp_extract_all(c, F.lit(pattern), 0)
        groups = F.regexp_extract_all(c, F.lit(pattern), 1 if "\\1" in template else 0)
        pieces = F.split(c, pattern, -1)
        rows = docs.where(c.rlike(pattern)).select(
            "id", matches.alias("m"), groups.alias("g"), F.transform(pieces, lambda p: F.length(p)).alias("pl"))
        exploded = rows.select("id", "m", "pl", F.posexplode("g").alias("k", "group"))
        before = F.aggregate(F.slice("pl", 1, F.col("k") + 1), F.lit(0), lambda a, x: a + x) + \
            F.aggregate(F.slice(F.transform("m", lambda x: F.length(x)), 1, F.col("k")), F.lit(0), lambda a, x: a + x)
        parts = template.split("\\1")
        url_parts: list[Column] = [F.lit(parts[0])]
        for part in parts[1:]:
            url_parts += [F.col("group"), F.lit(part)]
        one = exploded.select("id", F.lit(rule_no).alias("rule_no"), before.cast("int").alias("pos"),
                              F.element_at("m", F.col("k") + 1).alias("match"), F.concat(*url_parts).alias("url"))
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------- blocks

_FENCE_OPEN = r"^[ ]{0,3}```[ ]*([^`\s]*)"
_HR = r"^[ ]{0,3}([-*_])(?:[ ]*\1){2,}[ ]*$"
_LIST_ITEM = r"^[ ]{0,3}(?:[*+-]|[0-9]+\.)[ ]+"
_QUOTE = r"^[ ]{0,3}>"
_HTML = r"^<(?![a-z]+:|[^\s<>@]+@)[A-Za-z/!]"  # an address in angle brackets is a link, not a tag
_SETEXT = r"^(?:=+|-+)[ ]*$"


def blocks(normalised: DataFrame) -> DataFrame:
    """Top-level blocks ``id, block_no, type, language, start_line, end_line, text``.

    Types: heading, rule, list, code (fenced, with its language, or indented), quote,
    html, table, paragraph. Blank lines separate blocks; a quote runs on through the non-blank lines that
    follow it. A list also runs over blank lines, as long as another item of its kind or an indented line comes
    next, and its text keeps those blank lines.
    """
    body = normalised.select("id", strip_front_matter(F.col("text")).alias("text"))
    ls = lines(body)
    w = Window.partitionBy("id").orderBy("line_no")
    line = F.col("line")
    blank = F.trim(line) == ""
    nxt = F.lead("line").over(w)
    setext_text = ~blank & ~F.col("in_fence") & F.coalesce(nxt.rlike(_SETEXT), F.lit(False)) & \
        ~F.coalesce(F.lead("in_fence").over(w), F.lit(False)) & ~line.rlike(_ATX)
    kind = (F.when(F.col("in_fence"), "fence").when(blank, "blank").when(line.rlike(_ATX), "atx")
            .when(setext_text, "setext").when(line.rlike(_HR), "rule").when(line.rlike(_QUOTE), "quote")
            .when(line.rlike(_LIST_ITEM), "list").when(line.rlike(r"^ {4}"), "indented")
            .when(line.rlike(_HTML), "html").when(line.rlike(_TABLE_LINE), "table").otherwise("text"))
    ls = ls.withColumn("kind", kind)
    ls = ls.withColumn("prev_kind", F.lag("kind").over(w))
    # an underline after setext text belongs to that heading
    ls = ls.withColumn("kind", F.when((F.col("prev_kind") == "setext") & line.rlike(_SETEXT), "setext_under")
                       .otherwise(F.col("kind")))
    ls = ls.withColumn("prev_kind", F.lag("kind").over(w))
    prev = F.col("prev_kind")
    # the list a line lies in: the last item's kind, unless a line since then ended the list
    marker = F.when(line.rlike(r"^[ ]{0,3}[0-9]"), "ol").otherwise("ul")
    ends = ~F.col("kind").isin("blank", "indented") & ~((F.col("kind") == "text") & (prev != "blank"))
    ls = ls.withColumn("list", F.last(F.when(F.col("kind") == "list", marker).when(ends, "none"), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1)))
    in_list = F.coalesce(F.col("list"), F.lit("none")) != "none"
    fence_open = F.col("is_fence") & (F.coalesce(F.sum(F.col("is_fence").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2 == 0)
    continues = (F.when(F.col("kind") == "fence", ~fence_open)
                 .when(F.col("kind").isin("atx", "setext", "rule"), False)
                 .when(F.col("kind") == "setext_under", True)
                 .when(F.col("kind") == "text", prev.isin("text", "list", "quote") | in_list & (prev == "indented"))
                 .when(F.col("kind") == "indented", prev.isin("indented", "list", "text") | in_list)
                 .when(F.col("kind") == "list", F.when(in_list, (F.col("list") == marker) | (prev != "blank"))
                       .otherwise(prev == "text"))
                 .otherwise(prev == F.col("kind")))
    starts = (F.col("kind") != "blank") & ~F.coalesce(continues, F.lit(False))
    ls = ls.withColumn("start", starts).withColumn("fence_lang", F.when(
        fence_open, F.regexp_extract(line, _FENCE_OPEN, 1)))
    ls = ls.withColumn("block", F.sum(F.col("start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    members = ls.where(((F.col("kind") != "blank") | in_list) & (F.col("block") > 0))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n")
    grouped = members.groupBy("id", "block").agg(
        F.min_by("kind", "line_no").alias("first_kind"), F.min("line_no").alias("start_line"),
        F.max(F.when(F.col("kind") != "blank", F.col("line_no"))).alias("end_line"), F.max("fence_lang").alias("language"),
        F.regexp_replace(text, r"\n+\z", "").alias("text"))
    kind_type = (F.when(F.col("first_kind").isin("atx", "setext"), "heading").when(F.col("first_kind") == "rule", "rule")
                 .when(F.col("first_kind") == "list", "list").when(F.col("first_kind").isin("fence", "indented"), "code")
                 .when(F.col("first_kind") == "quote", "quote").when(F.col("first_kind") == "html", "html")
                 .when(F.col("first_kind") == "table", "table").otherwise("paragraph"))
    return grouped.select("id", F.col("block").cast("int").alias("block_no"), kind_type.alias("type"),
                          F.when(F.col("first_kind") == "fence", F.coalesce("language", F.lit(""))).alias("language"),
                          F.col("start_line").cast("int"), F.col("end_line").cast("int"), "text")


# ---------------------------------------------------------------- links

_LINK_DEF = r"^[ ]{0,3}\[([^\]]+)\]:[ ]*<?([^\s>]+)>?(?:[ ]+[\"'(]([^\"')]*)[\"')])?[ ]*$"
#: Code spans: as many backticks at the end as at the start. Group 1 holds them.
_CODE = r"(?<!`)(`+)(?!`).+?(?<!`)\1(?!`)"
# a label may hold one level of brackets, and an address one level of parentheses
_LABEL = r"\[((?:[^\[\]]++|\[[^\[\]]*+\])*+)\]"
_ADDRESS = r"\(<?((?:[^()\s<>]++|\([^()\s]*+\))*+)>?(?:\s+\"([^\"]*)\")?\s*\)"
_INLINE, _REFERENCE = rf"(!?){_LABEL}{_ADDRESS}", rf"(!?){_LABEL}[ ]?\[([^\[\]]*)\]"
_AUTO = r"<(?:mailto:)?((?:https?|ftp)://[^>\s]+|[^@<>\s]+@[^@<>\s]+\.[^@<>\s]+)>"
_ANY_LINK = f"{_CODE}|{_INLINE}|{_REFERENCE}|{_AUTO}"


def _definitions(ls: DataFrame) -> DataFrame:
    """Link definitions ``id, ref (lower case), d struct<def_target, def_title>``; the last one wins."""
    defs = ls.where(F.col("line").rlike(_LINK_DEF)).select(
        "id", "line_no", F.lower(F.regexp_extract("line", _LINK_DEF, 1)).alias("ref"),
        F.regexp_extract("line", _LINK_DEF, 2).alias("def_target"),
        F.nullif(F.regexp_extract("line", _LINK_DEF, 3), F.lit("")).alias("def_title"))
    return defs.groupBy("id", "ref").agg(F.max_by(F.struct("def_target", "def_title"), "line_no").alias("d"))


def link_definitions(normalised: DataFrame) -> DataFrame:
    """Per document, a map from lower-cased reference id to its target and title: ``id, defs``.

    One row per document, holding only that document's definitions.
    """
    ls = lines(normalised).where(~F.col("in_fence"))
    return _definitions(ls).groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("ref", "d"))).alias("defs"))


def inline_references(text: Column, defs: Column) -> Column:
    """Rewrite resolved reference links ``[text][id]`` / ``[text][]`` as inline links, but not in code spans.

    Matches are cut out with the same pattern used to split the text, so the pieces and the
    matches interleave; undefined ids stay as written.
    """
    pattern = f"(?s){_CODE}|{_REFERENCE}"
    found = F.arrays_zip(*(F.regexp_extract_all(text, F.lit(pattern), F.lit(g)).alias(n) for g, n in
                           ((0, "whole"), (2, "bang"), (3, "label"), (4, "ref"))))
    pieces = F.split(text, pattern, -1)

    def one(m: Column, i: Column) -> Column:
        d = F.try_element_at(defs, F.lower(F.when(m["ref"] == "", m["label"]).otherwise(m["ref"])))
        title = F.when(d["def_title"].isNotNull(), F.concat(F.lit(' "'), d["def_title"], F.lit('"'))).otherwise("")
        inline = F.concat(m["bang"], F.lit("["), m["label"], F.lit("]("), d["def_target"], title, F.lit(")"))
        return F.concat(pieces[i], F.when(d.isNotNull() & ~m["whole"].startswith("`"), inline).otherwise(m["whole"]))

    body = F.concat(F.array_join(F.transform(found, one), ""), F.element_at(pieces, -1))
    return F.when(defs.isNotNull() & (F.size(found) > 0), body).otherwise(text)


def links(normalised: DataFrame) -> DataFrame:
    """Every link ``id, link_no, kind, text, target, title, resolved``, numbered by its place in the document.

    Kinds: inline, image, reference and image_reference (resolved against that document's definitions, ids
    compared case-insensitively, an empty id meaning the link text), auto and email. One scan of a line finds all
    of them, and passes over code spans. An image inside a link's text is part of that link.
    """
    ls = lines(normalised).where(~F.col("in_fence"))
    found = ls.where(~F.col("line").rlike(_LINK_DEF)).select("id", "line_no", F.posexplode(
        F.regexp_extract_all("line", F.lit(_ANY_LINK), F.lit(0))).alias("k", "m")).where(~F.col("m").startswith("`"))

    def part(pattern: str, group: int) -> Column:
        return F.regexp_extract("m", f"^{pattern}$", group)

    image = F.col("m").startswith("!")
    kind = (F.when(F.col("m").rlike(f"^{_INLINE}$"), F.when(image, "image").otherwise("inline"))
            .when(F.col("m").rlike(f"^{_REFERENCE}$"), F.when(image, "image_reference").otherwise("reference"))
            .when(part(_AUTO, 1).contains("://"), "auto").otherwise("email"))
    found = found.withColumn("kind", kind)
    by_kind = {k: F.col("kind") == k for k in ("auto", "email")}
    direct, referring = F.col("kind").isin("inline", "image"), F.col("kind").endswith("reference")
    ref = F.when(referring, F.lower(F.coalesce(F.nullif(part(_REFERENCE, 3), F.lit("")), part(_REFERENCE, 2))))
    joined = found.withColumn("ref", ref).join(_definitions(ls), ["id", "ref"], "left")
    return joined.select(
        "id", F.row_number().over(Window.partitionBy("id").orderBy("line_no", "k")).cast("int").alias("link_no"), "kind",
        F.when(direct, part(_INLINE, 2)).when(referring, part(_REFERENCE, 2)).otherwise(part(_AUTO, 1)).alias("text"),
        F.when(direct, part(_INLINE, 3)).when(referring, F.col("d.def_target")).when(by_kind["auto"], part(_AUTO, 1))
        .otherwise(F.concat(F.lit("mailto:"), part(_AUTO, 1))).alias("target"),
        F.when(direct, F.nullif(part(_INLINE, 4), F.lit(""))).otherwise(F.col("d.def_title")).alias("title"),
        (~referring | F.col("d").isNotNull()).alias("resolved"))


# ---------------------------------------------------------------- rendering

def _escape(col: Column) -> Column:
    amp = F.regexp_replace(col, _BARE_AMP, "&amp;")
    return F.regexp_replace(F.regexp_replace(amp, "<", "&lt;"), ">", "&gt;")


#: What emphasis may not touch: code spans, then images and links, then bare addresses (text is escaped).
_KEPT = rf"(?s){_CODE}|{_INLINE}|&lt;(?:[a-z]+://[^\s<>]+?|[^\s<>&@]+@[^\s<>&@]+)&gt;"


def emphasise(text: Column) -> Column:
    """Strong and emphasised words. Marks hug their words, and underscores only stand at word ends."""
    for mark, tag in ((r"\*{2}", "strong"), ("_{2}", "strong"), (r"\*", "em"), ("_", "em")):
        edge = r"[\p{L}\p{N}_]" if "_" in mark else r"\*"
        text = F.regexp_replace(text, rf"(?<!{edge}){mark}((?![\s*_])[^\n]*?[^\s*_]){mark}(?!{edge})", f"<{tag}>$1</{tag}>")
    return text


def _render_kept(piece: Column) -> Column:
    label, target, title = (F.regexp_extract(piece, f"(?s)^{_INLINE}$", k) for k in (2, 3, 4))
    titled = F.when(title != "", F.concat(F.lit(' title="'), title, F.lit('"'))).otherwise("")
    address = F.regexp_replace(piece, "^&lt;|&gt;$", "")
    mail = F.when(address.contains("://"), "").otherwise("mailto:")
    return (F.when(piece.startswith("`"), F.concat(F.lit("<code>"), F.regexp_extract(piece, r"(?s)^(`+)\s?(.*?)\s?\1$", 2), F.lit("</code>")))
            .when(piece.startswith("!"), F.concat(
                F.lit('<img src="'), target, F.lit('" alt="'), label, F.lit('"'), titled, F.lit(" />")))
            .when(piece.startswith("["), F.concat(
                F.lit('<a href="'), target, F.lit('"'), titled, F.lit(">"), emphasise(label), F.lit("</a>")))
            .otherwise(F.concat(F.lit('<a href="'), mail, address, F.lit('">'), address, F.lit("</a>"))))


def render_inline(col: Column) -> Column:
    """Inline Markdown: code spans, images, links, bold, italics, hard breaks; text escaped.

    Code, images and links are set aside behind numbered marks (private-use characters) while the text
    around them is emphasised, and put back rendered.
    """
    text = _escape(col)
    kept = F.transform(F.regexp_extract_all(text, F.lit(_KEPT), F.lit(0)), lambda x, k: F.struct(k.alias("k"), x.alias("x")))
    marked = F.array_join(F.transform(F.split(text, _KEPT, -1), lambda gap, k: F.when(k == 0, gap).otherwise(
        F.concat(F.lit("\ue000"), (k - 1).cast("string"), F.lit("\ue001"), gap))), "")
    out = F.aggregate(kept, emphasise(marked), lambda done, p: F.replace(
        done, F.concat(F.lit("\ue000"), p["k"].cast("string"), F.lit("\ue001")), _render_kept(p["x"])))
    return F.regexp_replace(out, r" {2,}\n", " <br />\n")


def _render_item(item: Column, before: Column) -> Column:
    """A list item. It holds paragraphs if a blank line lies in it or on either side of it, else just its text."""
    text = F.regexp_replace(F.regexp_replace(item, _LIST_ITEM, ""), r"(?m)^ {1,4}", "")
    loose = item.contains("\n\n") | item.endswith("\n") | before.endswith("\n")
    paragraphs = F.filter(F.split(text, r"\n{2,}"), lambda p: strip_ws(p) != "")
    body = F.array_join(F.transform(paragraphs, lambda p: F.concat(
        F.lit("<p>"), render_inline(F.regexp_replace(p, r"^\n|\n$", "")), F.lit("</p>"))), "\n\n")
    return F.concat(F.lit("<li>"), F.when(loose, body).otherwise(render_inline(text)), F.lit("</li>"))


def render(blocks_df: DataFrame, definitions: DataFrame | None = None) -> DataFrame:
    """HTML per document ``id, html`` from its blocks, in block order.

    With ``definitions`` (from :func:`link_definitions`), resolved reference links are
    rendered as links too.
    """
    if definitions is not None:
        blocks_df = blocks_df.join(definitions, "id", "left").withColumn(
            "text", F.when(F.col("type") != "code", inline_references(F.col("text"), F.col("defs")))
            .otherwise(F.col("text"))).drop("defs")
    t = F.col("text")
    level = F.when(t.rlike(_ATX), F.length(F.regexp_extract(t, _ATX, 1))) \
        .when(t.rlike(r"\n=+[ ]*$"), 1).otherwise(2)
    heading_text = F.when(t.rlike(_ATX), F.regexp_extract(t, _ATX, 2)).otherwise(F.substring_index(t, "\n", 1))
    code_body = F.when(F.col("language").isNotNull(),
                       F.regexp_replace(F.regexp_replace(t, r"^[^\n]*\n?", ""), r"\n?[ ]{0,3}```[^\n]*$", "")) \
        .otherwise(F.regexp_replace(t, r"(?m)^ {4}", ""))
    items = F.split(t, r"\n(?=[ ]{0,3}(?:[*+-]|[0-9]+\.)[ ]+)")
    li = F.array_join(F.transform(items, lambda x, k: _render_item(x, F.when(k > 0, F.get(items, k - 1)).otherwise(""))), "\n")
    tag = F.when(t.rlike(r"^[ ]{0,3}[0-9]+\."), "ol").otherwise("ul")
    rows = F.transform(F.split(t, "\n"), lambda r: F.concat(F.lit("<tr>"), F.array_join(F.transform(
        F.split(F.regexp_replace(F.regexp_replace(r, r"^[ ]*\|\|", ""), r"\|\|[ ]*$", ""), r"\|\|"),
        lambda c: F.concat(F.lit("<td>"), render_inline(F.trim(c)), F.lit("</td>"))), ""), F.lit("</tr>")))
    html = (F.when(F.col("type") == "heading", F.format_string("<h%d>%s</h%d>", level, render_inline(strip_ws(
                heading_text)), level))
            .when(F.col("type") == "rule", F.lit("<hr />"))
            .when(F.col("type") == "code", F.concat(F.lit("<pre><code>"), _escape(code_body), F.lit("\n</code></pre>")))
            .when(F.col("type") == "list", F.concat(F.lit("<"), tag, F.lit(">\n"), li, F.lit("\n</"), tag, F.lit(">")))
            .when(F.col("type") == "quote", F.concat(F.lit("<blockquote>\n<p>"), render_inline(
                F.regexp_replace(t, r"(?m)^[ ]{0,3}>[ ]?", "")), F.lit("</p>\n</blockquote>")))
            .when(F.col("type") == "html", t)
            .when(F.col("type") == "table", F.concat(F.lit("<table>\n"), F.array_join(rows, "\n"), F.lit("\n</table>")))
            .otherwise(F.concat(F.lit("<p>"), render_inline(t), F.lit("</p>"))))
    # link definitions are not content: drop their lines, and blocks left empty
    kept_text = F.regexp_replace(F.col("text"), r"(?m)^[ ]{0,3}\[[^\]^][^\]]*\]:[^\n]*(\n|\z)", "")
    blocks_df = blocks_df.withColumn("text", F.when(F.col("type") == "paragraph", kept_text)
                                     .otherwise(F.col("text"))).where(F.col("text") != "")
    per_block = blocks_df.select("id", "block_no", html.alias("html"))
    return per_block.groupBy("id").agg(F.concat(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("block_no", "html"))), lambda b: b["html"]), "\n\n"), F.lit("\n"))
        .alias("html"))


def contents_table(headings: DataFrame, prefix: str = "", demote: int = 0) -> DataFrame:
    """The outline as a tree: ``id, pos, level, text, anchor, parent_pos, depth``.

    Headings without an anchor are left out. An entry's ancestors are the last entries of the smaller
    levels that no entry of a still smaller level follows, so six running positions a document suffice.
    """
    anchor = F.concat(F.lit(f"{prefix}-"), F.col("slug")) if prefix else F.col("slug")
    entries = headings.select("id", "pos", F.least(F.col("level") + demote, F.lit(6)).cast("int").alias("level"), "text",
                              anchor.alias("anchor")).where("anchor <> ''")
    before = Window.partitionBy("id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    last = {k: f"_last_{k}" for k in range(1, 6)}
    seen = entries.withColumns({c: F.max(F.when(F.col("level") == k, F.col("pos"))).over(before) for k, c in last.items()})
    depth, parent, nearest = F.lit(1), F.lit(None).cast("int"), F.lit(0)
    for k, column in last.items():
        ancestor = (F.col("level") > k) & (F.coalesce(F.col(column), F.lit(0)) > nearest)
        depth = depth + ancestor.cast("int")
        parent = F.when(ancestor, F.col(column)).otherwise(parent)
        nearest = F.greatest(nearest, F.coalesce(F.col(column), F.lit(0)))
    return seen.select("id", "pos", "level", "text", "anchor", parent.alias("parent_pos"), depth.alias("depth"))


def contents_html(contents: DataFrame) -> DataFrame:
    """Each document's contents as one nested list of links: ``id, html``."""
    following = F.coalesce(F.lead("depth").over(Window.partitionBy("id").orderBy("pos")), F.lit(0))
    link = F.concat(F.lit('<li><a href="#'), _escape(F.col("anchor")), F.lit('">'), _escape(F.col("text")), F.lit("</a>"))
    up = F.col("depth") - F.col("following")  # below 0 a list opens under this entry, else so many lists close
    after = F.when(up < 0, F.lit("<ul>")).otherwise(F.concat(
        F.lit("</li>"), F.when(F.col("following") == 0, F.concat(F.repeat(F.lit("</ul></li>"), up - 1), F.lit("</ul>")))
        .otherwise(F.repeat(F.lit("</ul></li>"), up))))
    items = contents.withColumn("following", following).select("id", "pos", F.concat(link, after).alias("item"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("pos", "item"))), lambda x: x["item"])
    return items.groupBy("id").agg(F.concat(F.lit("<ul>"), F.array_join(ordered, "")).alias("html"))
