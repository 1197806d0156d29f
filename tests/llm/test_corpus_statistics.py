"""Resampling, SimHash groups and source divergence against plain statements of their results."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tessera.llm import divergence, resampling, simhash

ODD = ["", None, " \n", "Éa éa ÉA a", "one", "one two", "x" * 40 + " " + "y" * 17 + " " + "Z" * 16 + " abcdefgh abcdefghi",
       "don't re-do 3 times", "日本語のテキスト 日本語のテキスト", "a\x00b a\x85b"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows(texts):
    """(doc_id, text, lang, source): prose, odd texts, a repeated row and rows without id, language or source."""
    out = [(k, t, ("en", "fr", None)[k % 3], f"s{k % 4}") for k, t in texts.items()]
    out += [(1000 + k, t, "odd", None if k % 2 else "s1") for k, t in enumerate(ODD)]
    return [*out, out[0], (None, "no id but several words here", "en", "s9"), (2000, "!!", "empty", "s1"), (2001, None, "empty", "s2")]


@pytest.fixture(scope="module")
def table(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return frame.selectExpr("*", "1 as n", "'x' as term", "2 as score", "3 as node", "4 as cell").repartition(3)


def test_resampling_matches_a_plain_count(spark, table, rows, folder):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    target = ["The river house stood near the water", None, "stone and old wood " * 5]

    def features(text):
        words = word.findall(lower(text))
        runs = [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
        return len(words), Counter(zlib.crc32(r.encode()) % 10000 for r in runs)

    s, t = (sum((features(x)[1] for x in group), Counter()) for group in ([r[1] for r in rows], target))
    big_s, big_t = s.total() + 10000, t.total() + 10000
    expected = []
    for doc, text, *_ in rows:
        n_words, found = features(text)
        weight = sum(n * math.floor(1000 * math.log((t[b] + 1) * big_s / ((s[b] + 1) * big_t))) for b, n in found.items())
        h = int(sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((doc, found.total(), weight, score, n_words >= 20))
    fit = sorted((r for r in expected if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {id(r): k + 1 for k, r in enumerate(fit[:len(fit) * 20 // 100])}
    result = resampling.resample(table, spark.createDataFrame([(x,) for x in target], "text string"), folder, percent=20)
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, result.collect()), key=key) == sorted(((*r[:4], rank.get(id(r))) for r in expected), key=key)
    assert len(rank) > 5


def test_resampling_of_nothing(spark, empty, folder):
    assert resampling.resample(empty, empty, folder).count() == 0


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", lower(text))
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + size]).encode(), 42) for k in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, most=2):
    """Smallest key of every set of fingerprints that are tied by links of at most ``most`` bits."""
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= most:
                group[top(a)] = top(b)
    return {p: top(p) for p in prints}


def test_simhash_groups_match_brute_force(table, rows, folder):
    prints = {(doc, text): plain_fingerprint(text) for doc, text, *_ in rows}
    part, least = components(set(prints.values())), {}
    for (doc, _), p in prints.items():
        if doc is not None:
            least[part[p]] = min(doc, least.get(part[p], doc))
    found = simhash.near_duplicates(table, folder).collect()
    assert len(found) == len(rows)
    expected = {doc: (p, least.get(part[p])) for (doc, _), p in prints.items()}
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in found} == expected
    assert expected[5] == expected[6] == (0, 5) and expected[2][1] == 1


def test_long_texts_are_hashed_in_blocks(texts, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 100)
    assert simhash.fingerprint(texts[11].encode()) % 2**64 == plain_fingerprint(texts[11])


@pytest.mark.parametrize("crowd", [0, 32])
def test_close_fingerprints_are_tied(spark, folder, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    draw = np.random.default_rng(1)
    bits = {0, 2**64 - 1, 2**63}
    for base in draw.integers(0, 2**63, 30).tolist():
        for _ in range(12):
            bits.add(base)
            for b in draw.integers(0, 64, draw.integers(1, 4)).tolist():
                base ^= 1 << b
    points = spark.createDataFrame([(k, b - 2**64 if b >= 2**63 else b) for k, b in enumerate(bits)], "node long, bits long")
    value, group = dict(enumerate(bits)), {b: {b} for b in bits}
    for a, b in simhash.close_pairs(points, folder).collect():
        assert (value[a] ^ value[b]).bit_count() <= 2
        joined = group[value[a]] | group[value[b]]
        for x in joined:
            group[x] = joined
    plain, expected = components(bits), defaultdict(set)
    for b, top in plain.items():
        expected[top].add(b)
    assert all(group[b] == expected[plain[b]] for b in bits)


def test_simhash_groups_need_no_broadcast(spark, table, folder):
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")  # any broadcast fails
    try:
        assert simhash.near_duplicates(table, folder).count() == table.count()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_simhash_of_nothing(empty, folder):
    assert simhash.near_duplicates(empty, folder).count() == 0


@pytest.mark.parametrize("slice_bytes", [8_000_000, 300])
def test_source_divergence_matches_a_plain_count(table, rows, folder, monkeypatch, slice_bytes):
    monkeypatch.setattr(divergence, "SLICE_BYTES", slice_bytes)
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    expected = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in held[lang].items() if n >= 3]

        def rates(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        gap = lambda p, q: (p - q) ** 2 // q
        p, whole = rates(own), rates(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        pairs = [(s, sum(gap(p[t], q[t]) for t in kept)) for (g, s), c in counts.items() if g == lang and s != source for q in [rates(c)]]
        telling = [(t, gap(p[t], whole[t])) for t in kept if own[t] and p[t] > whole[t]]
        for part, found in (("pair", pairs), ("term", telling)):
            found.sort(key=lambda x: (-x[1], x[0].encode()))
            expected |= {(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(found) if part == "pair" or k < 200}
    found = divergence.source_divergence(table, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert ("empty", "s1", "pair", "s2", 0, 1) in expected


def test_terms_of_every_width():
    terms = ["a", "b" * 8, "c" * 9, "d" * 16, "e" * 17, "f" * 33, "é" * 70]
    texts = pa.array([" ".join(terms), "", " ".join(terms[::-1] + ["a"])])
    found = {(t, g): (int(n), int(d)) for part in divergence.count_terms(texts, np.array([0, 0, 0]))
             for t, g, n, d in zip(part[0].to_pylist(), *part[1:], strict=True)}
    assert found == {(t, 0): (3 if t == "a" else 2, 2) for t in terms}


def test_source_divergence_of_nothing(empty, folder):
    assert divergence.source_divergence(empty, folder).count() == 0
