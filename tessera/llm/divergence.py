"""How much the sources of each language differ in the words they use, and by which words.

Terms are counted per slice of text with numpy. Terms of up to 8 or 16 bytes are packed into one or two
64-bit words and put in order by a radix sort of 16-bit digits; longer ones lie in buckets of their own, by
width, and are sorted as bytes. Runs of equal terms are then counted. Spark adds up the counts and compares
the sources in exact integers, as rates per SCALE with one occurrence added to every term.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a language that must hold a term, ranks of telling terms per source, and the unit of rates.
LEAST_DOCS, TOP, SCALE = 3, 200, 1_000_000_000
#: Text bytes counted at once; the arrays beside them take about 15 times as much memory.
SLICE_BYTES = 8_000_000
_LETTERS = np.zeros(256, dtype=np.uint8)  # a letter's or a non-ASCII byte's own value in lower case, else 0
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_TERM, _BREAK = (re.compile(p) for p in (rb"[a-z\x80-\xff]+", rb"[^A-Za-z\x80-\xff]"))
_GROUP = ["lang", "source"]


def radix_order(digits: Iterable[np.ndarray], order: np.ndarray) -> np.ndarray:
    """``order`` stably sorted by 16-bit ``digits``, given from the least to the most significant."""
    for digit in digits:
        digit = digit.astype(np.uint16)[order]
        if len(digit) and digit.min() != digit.max():
            order = order[np.argsort(digit, kind="stable")]  # a radix sort for 16-bit integers
    return order


def _counted(terms: np.ndarray, docs: np.ndarray, groups: np.ndarray, order: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of equal terms and groups in ``order``: term, group, occurrences, documents."""
    terms, docs = terms[order], docs[order]
    group = groups[docs]
    other = np.ones(len(terms), dtype=bool)
    same = terms[1:] == terms[:-1]
    other[1:] = ~(same if same.ndim == 1 else same.all(axis=1)) | (group[1:] != group[:-1])
    fresh = other.copy()  # the first occurrence in a document
    fresh[1:] |= docs[1:] != docs[:-1]
    starts = np.flatnonzero(other)
    return terms[starts], group[starts], np.diff(np.append(starts, len(terms))), np.add.reduceat(fresh.astype(np.int64), starts)


def count_terms(texts: pa.Array, groups: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(terms, groups, occurrences, documents) of a text column without nulls; ``groups`` numbers each text's group."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return
    data = _LETTERS[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    inside, breaks = data != 0, np.zeros(len(data) + 1, dtype=bool)  # a text's end also ends its last term
    breaks[offsets] = True
    starts = np.flatnonzero(inside & (breaks[:-1] | ~np.concatenate(([False], inside[:-1]))))
    sizes = np.flatnonzero(inside & (breaks[1:] | ~np.concatenate((inside[1:], [False])))) + 1 - starts
    docs = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    widths = np.maximum(8, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    place = np.argsort(np.argsort(groups, kind="stable"))  # texts of a group follow each other
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        held, at = docs[chosen], starts[chosen]
        room = np.concatenate((data, np.zeros(width, dtype=np.uint8)))
        rows = np.lib.stride_tricks.sliding_window_view(room, width)[at]
        rows[np.arange(width) >= sizes[chosen][:, None]] = 0
        by_place = radix_order([place[held] >> k for k in (0, 16, 32)], np.arange(len(chosen)))
        if width <= 16:
            terms = rows.view("<u8")
            order = radix_order((terms[:, w] >> np.uint64(k) for w in range(width // 8) for k in (0, 16, 32, 48)), by_place)
        else:
            terms = rows.view(f"S{width}").ravel()
            order = by_place[np.argsort(terms[by_place], kind="stable")]
        terms, group, n, n_docs = _counted(terms, held, groups, order)
        words = np.ascontiguousarray(terms).view(f"S{width}").ravel()
        yield pa.array(words, pa.binary()).cast(pa.string()), group, n, n_docs


def _long_text(text: bytes) -> Counter[bytes]:
    """Term counts of a text that is too long for one slice, piece by piece."""
    found, start = Counter(), 0
    while start < len(text):
        cut = _BREAK.search(text, start + SLICE_BYTES)
        end = cut.start() if cut else len(text)
        found.update(m[0] for m in _TERM.finditer(text[start:end].lower()))
        start = end
    return found


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents that hold it); nulls count as empty strings."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.StructArray.from_arrays(batch.columns[:2], _GROUP).to_pandas().map(lambda g: (g["lang"], g["source"]))
            groups, names = keys.factorize()
            langs, sources = (pa.array([n[k] for n in names], pa.string()) for k in (0, 1))

            def rows(terms, group, n, n_docs, langs=langs, sources=sources):
                group = pa.array(group)
                return pa.RecordBatch.from_arrays(
                    [langs.take(group), sources.take(group), terms, pa.array(n), pa.array(n_docs)],
                    [*_GROUP, "term", "n", "docs"])

            ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False), dtype=np.int64)
            first = 0
            while first < len(batch):
                done = int(ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
                if ends[last - 1] - done > SLICE_BYTES:  # one very long text
                    found = _long_text(batch.column(2)[first].as_py().encode())
                    yield rows(pa.array(list(found), pa.binary()).cast(pa.string()), np.full(len(found), groups[first]),
                               np.array(list(found.values()), dtype=np.int64), np.ones(len(found), dtype=np.int64))
                else:
                    for counted in count_terms(batch.column(2).slice(first, last - first), groups[first:last]):
                        yield rows(*counted)
                first = last

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*_GROUP, "text")))
    return texts.mapInArrow(run, "lang string, source string, term string, n long, docs long").groupBy(
        *_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _rate(n: str) -> str:
    """A term's rate from its count, the group's occurrences of all terms and the language's number of terms."""
    return f"1 + cast({n} + 1 as decimal(20,0)) * {SCALE} div (total + terms)"


def _gap(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def source_divergence(docs: DataFrame, folder: str) -> DataFrame:
    """lang, source, part, item, value and rank for every source of every language in ``docs``.

    A language keeps the terms that LEAST_DOCS of its documents hold. Of a source's rate p and another rate q of
    the same term, the gap is (p - q)**2 / q, rounded down. Part ``pair`` sums the gaps to each other source of
    the language over all kept terms; part ``term`` lists the TOP terms that the source uses more than its
    language does. Ranks count from 1 by falling value, ties in byte order of the item. Null columns count as
    empty strings, repeated rows as documents of their own; other columns are ignored. Tasks hold a slice of text, or
    the distinct terms of one very long text. Counts are kept under ``folder``.

    Terms that neither or only one of two sources holds are summed per source (by their count), so that only
    terms that both hold are joined.
    """
    spark = docs.sparkSession
    term_counts(docs).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("held"), F.sum("n").alias("of_lang")).where(
        F.col("held") >= LEAST_DOCS).drop("held")
    counts.join(kept, ["lang", "term"]).drop("docs").write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    langs = kept.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    groups = (
        docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in _GROUP)).distinct()
        .join(kept.groupBy(*_GROUP).agg(F.sum("n").alias("total")), _GROUP, "left").join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("none", F.expr(f"case when terms > 0 then {_rate('0')} end")))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    rated = kept.join(groups, _GROUP).withColumn("p", F.expr(_rate("n")))

    # terms that a source holds against the others' rate of an absent term, and the other way round
    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    levels = rated.groupBy(*_GROUP, "none", "p").agg(F.count("*").alias("k")).join(others, "lang").where("source <> item")
    absent = _gap("none", "other_none")
    lone = levels.select(*_GROUP, "item", F.expr(f"k * ({_gap('p', 'other_none')} - {absent})").alias("value")).union(
        levels.select("lang", "item", "source", F.expr(f"k * ({_gap('other_none', 'p')} - {_gap('other_none', 'none')})")))
    one, two = (rated.select("lang", "term", F.col("source").alias(s), F.col("p").alias(p), F.col("none").alias(z))
                for s, p, z in (("source", "p", "none"), ("item", "q", "other_none")))
    both = one.join(two, ["lang", "term"]).where("source <> item").select(
        *_GROUP, "item", F.expr(f"{_gap('p', 'q')} - {_gap('p', 'other_none')} - {_gap('none', 'q')} + {absent}").alias("value"))
    base = groups.join(others, "lang").where("source <> item").select(
        *_GROUP, "item", F.expr(f"case when terms > 0 then terms * ({absent}) else 0 end").alias("value"))
    pairs = base.union(lone).union(both).groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))

    telling = rated.withColumn("total", F.col("lang_total")).withColumn("q", F.expr(_rate("of_lang"))).where("p > q").select(
        *_GROUP, F.col("term").alias("item"), F.expr(_gap("p", "q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item"))
    parts = [found.withColumn("rank", rank) for found in (pairs, telling)]
    return parts[0].withColumn("part", F.lit("pair")).union(
        parts[1].where(F.col("rank") <= TOP).withColumn("part", F.lit("term"))).select(*_GROUP, "part", "item", "value", "rank")
