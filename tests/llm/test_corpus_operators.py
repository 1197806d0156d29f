"""Each corpus operator against a plain statement of its result, with odd rows and empty tables."""

from __future__ import annotations

import os
import random
import re
import string
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tessera.llm import (
    batches, components, language, licences, pieces, private_data, quality, sampling, sharding, shingle_join, spotsigs,
    token_files, winnowing, words,
)
from tessera.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicate_groups_match_brute_force(docs, texts, folder):
    sets = {}
    for k, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", lower(text))
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(docs, folder).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert group[4] == group[3] == group[2] == 1 and group[10] == 9 and group[6] == 6


@pytest.mark.parametrize("block", [5, 64])
def test_long_texts_and_long_words_are_hashed_in_blocks(monkeypatch, block):
    table, draw = words.byte_table(b" "), random.Random(block)
    texts = ["".join(draw.choice("ab ") for _ in range(300)), None, "c" * 200, "", "c" * 200 + " " + "c" * 199, "c"]
    whole, starts = words.word_hashes(pa.array(texts), table)
    monkeypatch.setattr(words, "BLOCK_BYTES", block)
    words._powers.cache_clear()
    cut, cut_starts = words.word_hashes(pa.array(texts), table)
    words._powers.cache_clear()
    plain = [w for t in texts if t for w in t.split()]
    assert cut.tolist() == whole.tolist() and cut_starts.tolist() == starts.tolist()
    assert len(plain) == len(whole) and len(set(zip(plain, whole.tolist(), strict=True))) == len(set(plain)) == len(set(whole.tolist()))


def test_batches_for_python_workers_are_small(spark):
    def sizes(found):
        for batch in found:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    rows = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("long text "), 1000).alias("text"))
    found = [r.n for r in rows.transform(batches.in_small_batches).mapInArrow(sizes, "n long").collect()]
    assert sum(found) >= 30_000_000 and max(found) < 1.1 * batches.BATCH_BYTES


def test_near_duplicates_of_nothing(empty, folder):
    assert shingle_join.near_duplicates(empty, folder).count() == 0


def test_crowded_places_are_searched_in_tiles(spark, folder, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE", 4)
    shared = " ".join(f"common{k}" for k in range(30))
    rows = [(k, f"{shared} own{k // 2}" + " tail" * (k % 2)) for k in range(20)]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), folder)
    assert {r["component_id"] for r in found.collect()} == {0}


@pytest.mark.parametrize("tile", [4096, 8])
def test_groups_within_a_shared_passage_match_brute_force(spark, folder, monkeypatch, tile):
    """Chains of edits, and unrelated texts around one passage, so that most places are crowded and mixed."""
    monkeypatch.setattr(shingle_join, "TILE", tile)
    draw, rows = random.Random(5), []
    passage = [f"p{k}" for k in range(60)]
    for group in range(12):
        words = passage + [f"g{group}w{k}" for k in range(draw.randrange(10, 60))]
        for step in range(draw.randrange(1, 12)):
            words[draw.randrange(len(words))] = f"edit{group}x{step}"
            rows.append((len(rows), " ".join(words)))
    rows.append(rows[3])
    sets = {k: {tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for k, t in rows}
    group = {k: k for k in sets}
    for _ in range(12):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == sorted((k, group[k]) for k, _ in rows)


def test_r_tree_finds_every_point_within_the_bound():
    draw = np.random.default_rng(3)
    points = draw.poisson(3, (500, shingle_join.GROUPS))
    points[250:] = points[:250] + (draw.random((250, shingle_join.GROUPS)) < 0.1)
    sizes = points.sum(axis=1)
    tree = shingle_join.RTree(points, sizes)
    for k in range(0, 500, 25):
        bound = np.minimum(points, points[k]).sum(axis=1)
        assert set(tree.search(points[k], sizes[k])[0]) == set(np.flatnonzero(9 * bound >= 4 * (sizes + sizes[k])))


def test_fine_counts_bound_the_overlap_of_sets_of_any_size():
    draw = np.random.default_rng(4)
    pool = draw.integers(0, 2**63, 1500)
    sets = [draw.choice(pool, n, replace=False) for n in (20, 60, 70, 300, 310, 900, 1200)]
    count = lambda x, groups: np.bincount(x % groups, minlength=groups)
    finer = [count(x, 1 << len(x).bit_length()).astype("u1").tobytes() if len(x) >= 64 else None for x in sets]
    fine = shingle_join.FineCounts(np.array([count(x, shingle_join.GROUPS) for x in sets]), finer)
    for k, one in enumerate(sets):
        bounds = fine.overlap_bounds(k, np.arange(len(sets)))
        assert all(len(np.intersect1d(one, x)) <= b <= min(len(one), len(x)) for x, b in zip(sets, bounds, strict=True))
        assert bounds[k] == len(one)


def test_texts_to_verify_are_picked_where_they_are_read(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('text number ', id) as text")
    sets = shingle_join._full_sets(docs, docs.where("doc_id % 20 = 3").select("doc_id"))
    tree = sets._jdf.queryExecution().executedPlan().toString()
    assert tree.rindex("MapInArrow") > tree.rindex("Exchange")  # no text is shuffled; the deepest steps come last
    found = {r["doc_id"] for r in sets.collect()}
    assert set(range(3, 4000, 20)) <= found and len(found) < 800


def test_stars_are_components_already(spark, folder):
    links = spark.createDataFrame([(1, k) for k in range(2, 9)] + [(20, 21)], "a long, b long")
    found = dict(components.connected_components(links, folder).collect())
    assert found == {k: 1 for k in range(1, 9)} | {20: 20, 21: 20}
    assert os.listdir(folder) == ["start"]  # no round was needed


def test_components_of_a_long_chain(spark, folder):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 101)], "a long, b long")
    found = dict(components.connected_components(links, folder).collect())
    assert found == {k: 1 for k in range(1, 61)} | {100: 100, 101: 100}


@pytest.mark.parametrize("short_items", [False, True])
def test_benchmark_hits_match_brute_force(spark, docs, texts, folder, short_items):
    items = [(1, " ".join(texts[11].split()[300:330])), (2, " ".join(texts[1].upper().split()[50:60])), (3, None), (4, "!!")]
    items += [(5, "two words"), (6, "house")] if short_items else []
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = word.findall(lower(text))
        size = min(10, len(words))
        for k in range(len(words) - size + 1) if size else ():
            windows.setdefault(tuple(words[k:k + size]), set()).add(str(item))
    expected = {}
    for doc, text in texts.items():
        words, hit, named = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    named |= found
        expected[doc] = (len(words), len(hit), sorted(named), bool(hit))
    result = winnowing.decontaminate(docs, spark.createDataFrame(items, "item_id long, text string"), folder).collect()
    assert {r[0]: tuple(r)[1:] for r in result} == expected


def test_empty_benchmark_hits_nothing(spark, docs, folder):
    none = spark.createDataFrame([], "item_id long, text string")
    assert winnowing.decontaminate(docs, none, folder).where("contaminated or n_hit > 0").count() == 0


def test_pieces_equal_the_library(docs, texts, empty):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    digest = lambda text: sha256(text.encode()).hexdigest()
    for r in pieces.encode_and_decode(docs, tokenizer_path(PIECE_MODEL)).collect():
        ids = library.encode(texts[r["doc_id"]] or "")
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
    assert pieces.encode_and_decode(empty, tokenizer_path(PIECE_MODEL)).count() == 0


def test_own_merges_need_no_correction(texts):
    with open(tokenizer_path(PIECE_MODEL), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    list(codec.encode_batch([*texts.values(), "=" * 500 + "longrunofletters" * 20]))
    assert codec.corrected == 0


class CountedCalls:
    """Passes everything on to ``target`` and counts the texts given to the methods ``names``."""

    def __init__(self, target, *names):
        self.target, self.names, self.texts = target, names, 0

    def __getattr__(self, name):
        if name in self.names:
            return lambda given, **options: self._counted(getattr(self.target, name), given, options)
        return getattr(self.target, name)

    def _counted(self, method, given, options):
        self.texts += 1 if isinstance(given, str) else len(given)
        return method(given, **options)


def made_up_texts(seed, signs, count=400):
    """Random texts of odd signs, made up for the tests."""
    draw = random.Random(seed)
    return ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(count)]


def test_new_pieces_are_checked_many_at_once():
    with open(tokenizer_path(PIECE_MODEL), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    codec.library = counted = CountedCalls(codec.library, "encode")
    list(codec.encode_batch([f"word{k} other{k}x" for k in range(500)]))
    assert counted.texts < 10


def test_pieces_of_odd_texts_equal_the_library(monkeypatch):
    monkeypatch.setattr(pieces, "KEPT_WORDS", 300)  # the stores turn over many times
    with open(tokenizer_path(PIECE_MODEL), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    texts = [None, "", *made_up_texts(3, [*"  abcdeé.1\n\0▁漢😀", "the", " of", "<s>", "ing" * 20])]
    for k in range(0, len(texts), 20):
        for text, found in zip(texts[k:k + 20], codec.encode_batch(texts[k:k + 20]), strict=True):
            ids = codec.library.encode(text or "")
            assert found == (",".join(map(str, ids)), codec.library.decode(ids))


def test_plain_words_skip_the_search_for_words():
    encoder = token_files.ChunkEncoder(tokenizer_path(BYTE_TOKENIZER))
    encoder.tokenizer = counted = CountedCalls(encoder.tokenizer, "encode_batch_fast")
    encoder.encode([f"Word{k}, other{k}x.\nÉté" for k in range(500)])
    assert counted.texts == 0


def test_common_chunks_outlive_a_full_store(monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_CHUNKS", 300)
    monkeypatch.setattr(token_files, "_WORDS", counted := CountedCalls(token_files._WORDS, "findall"))
    encoder = token_files.ChunkEncoder(tokenizer_path(BYTE_TOKENIZER))
    common = " ".join(f"common{k}" for k in range(100))
    for k in range(50):
        encoder.encode([f"a {common} " + " ".join(f"rare{k}x{n}" for n in range(40))])
    assert counted.texts < 2400  # 2100 different chunks


def test_ids_of_odd_texts_equal_the_library(monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_CHUNKS", 300)  # the stores turn over many times
    encoder = token_files.ChunkEncoder(tokenizer_path(BYTE_TOKENIZER))
    texts = [None, "", *made_up_texts(4, [*"  \n\n\t\0aé1.²×_[~漢", "'s", "<|endoftext|>", "the", "ɏ"])]
    for k in range(0, len(texts), 20):
        for text, found in zip(texts[k:k + 20], encoder.encode(texts[k:k + 20]), strict=True):
            ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert found == np.array(ids, dtype="<u4").tobytes()


def test_workers_encode_in_one_thread(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")  # puts the setting back after the test
    monkeypatch.delenv("TOKENIZERS_PARALLELISM")
    monkeypatch.setattr(token_files.SparkFiles, "get", lambda name: tokenizer_path(BYTE_TOKENIZER))
    token_files.encoder.__wrapped__("any")
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"


def test_other_jobs_release_the_models_that_workers_keep(monkeypatch):
    monkeypatch.setattr(pieces.SparkFiles, "get", lambda name: tokenizer_path(PIECE_MODEL))
    first = pieces.codec("any")
    assert pieces.codec("any") is first
    batches.release_models()
    assert pieces.codec.cache_info().currsize == 0


def test_token_files_round_trip(spark, docs, texts, empty, folder):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    token_files.write_token_files(docs, tokenizer_path(BYTE_TOKENIZER), 0, folder, 4)
    found, start = {r["doc_id"]: tuple(r)[1:] for r in token_files.read_token_files(spark, folder).collect()}, 0
    for doc in sorted(texts):
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        assert found[doc] == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    token_files.write_token_files(empty, tokenizer_path(BYTE_TOKENIZER), 0, f"{folder}-empty", 4)
    assert token_files.read_token_files(spark, f"{folder}-empty").count() == 0


@pytest.mark.parametrize("ids", [[5], [7] * 9000, [0, 2**32 - 1, 3], list(range(0, 100_000, 7))])
def test_packed_bodies_open_anywhere(ids):
    ids = np.array(ids, dtype=np.uint32)
    body = token_files.pack_body([len(ids)], ids)
    assert (token_files.unpack_body(body)[1] == ids).all()
    assert (token_files.unpack_body(body, 1, 5000)[1] == ids[1:5000]).all()


def test_shards_are_even_and_gapless(spark, docs, texts, empty, folder):
    rows = sharding.shard_records(spark, docs, 4, folder).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        k: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in texts.items()}
    for shard in {r["shard"] for r in rows}:
        positions = sorted(r["position"] for r in rows if r["shard"] == shard)
        assert positions == list(range(len(positions)))
    assert sharding.shard_records(spark, empty, 4, f"{folder}-empty").count() == 0


def test_later_runs_edit_the_saved_map(spark, folder):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('x', cast(id % 90 as int)) as text")
    place = lambda rows, shards: {r["doc_id"]: r["shard"] for r in sharding.shard_records(spark, rows, shards, folder).collect()}
    first = place(docs, 4)
    version = sharding.latest_map(spark, folder)[0]
    assert place(docs, 4) == first and sharding.latest_map(spark, folder)[0] == version == 2
    more = place(docs.union(spark.range(4000, 4200).selectExpr("id", "repeat('y', 50)")), 4)
    assert sum(more[k] != shard for k, shard in first.items()) < 200
    grown = place(docs, 5)
    assert sharding.latest_map(spark, folder)[0] > version and set(grown.values()) == set(range(5))
    assert sum(grown[k] != more[k] for k in grown) < 1200


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(sharding.SLOTS)}
    old = {slot: slot % 8 for slot in sizes}
    new = sharding.rebalance(old, sizes, 9)
    loads = [sum(sizes[s] for s in sizes if new[s] == shard) for shard in range(9)]
    assert max(loads) - min(loads) <= 107
    assert sum(new[s] != old[s] for s in sizes) <= len(sizes) / 9 * 1.05


def test_languages(spark, docs, empty):
    samples = language.fit_dictionaries(docs)
    assert set(samples) == {"en", "fr", "de"}
    found = {r["doc_id"]: r for r in language.identify_languages(docs, samples).collect()}
    assert [found[k]["lang_pred"] for k in (11, 12, 13)] == ["en", "fr", "de"]
    assert {found[k]["lang_pred"] for k in (5, 6, 7, 8)} == {"und"} and all(found[k]["lang_rejected"] for k in (5, 6, 7, 8))
    assert language.identify_languages(empty, language.fit_dictionaries(empty)).count() == 0


def test_quality_learns_from_positives_alone(spark, docs, empty):
    good = [(k, docs_text) for k, docs_text in enumerate([f"Word number {n} is here, and so it goes." for n in range(200)])]
    bad = [(k + 1000, f"BUY {k}!! NOW!! $$$ {k} | {k} ###") for k in range(60)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k, _ in good[:100]] + [(k, 0) for k, _ in bad[:25]], "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in quality.score_quality(table, quality.fit_quality(table, labels)).collect()}
    assert min(found[k] for k, _ in good[100:]) > max(found[k] for k, _ in bad[25:])
    none = quality.fit_quality(empty, labels.limit(0))
    assert {r["score"] for r in quality.score_quality(docs, none).collect()} == {0.5}


def test_fingerprints_of_edited_texts(docs, texts, empty):
    rows = {r["doc_id"]: r for r in spotsigs.fingerprints_with_edits(docs).select(
        "*", spotsigs.likeness(F.col("own"), F.col("changed")).alias("near")).collect()}
    order = sorted(texts, reverse=True)
    for doc, after in zip(order, [*order[1:], order[0]]):
        text, third = texts[doc] or "", len(texts[doc] or "") // 3
        assert rows[doc]["edited"] == text[:len(text) - third] + (texts[after] or "")[:third]
    assert rows[1]["own"] == rows[2]["own"] and rows[11]["near"] > 0.3
    assert spotsigs.fingerprints_with_edits(empty).count() == 0


@pytest.mark.parametrize("head", ["москва является", "import numpy", ""])
def test_every_word_leaves_a_trace_without_anchors(spark, head):
    words = [*head.split(), *(f"слово{k}" for k in range(60))]
    changed = [" ".join([*words[:k], "other", *words[k + 1:]]) for k in range(len(words))]
    texts = [" ".join(words), *changed, "red green blue", "red green grey"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    own, *others, blue, grey = [set(r["own"]) for r in spotsigs.with_signatures(table, F.col("text"), "own").orderBy("doc_id").collect()]
    assert all(own != other for other in others) and blue != grey
    assert len(own) >= 8 and min(len(own & other) / len(own | other) for other in others) > 0.5


def test_alike_fingerprints_are_paired(docs):
    pairs, members = spotsigs.near_duplicates(docs, 0.7)
    first: dict[frozenset, int] = {}
    classes = {}
    for r in spotsigs.with_signatures(docs, F.col("text"), "own").orderBy("doc_id").collect():
        own = frozenset(r["own"])
        classes[r["doc_id"]] = first.setdefault(own, r["doc_id"]) if own else r["doc_id"]
    expected = {frozenset((first[a], first[b])) for a in first for b in first if a and a != b and len(a & b) >= 0.7 * len(a | b)}
    assert {frozenset((r["a"], r["b"])) for r in pairs.collect()} == expected and expected
    assert dict(members.collect()) == classes


def test_private_data_is_found_and_redacted(docs, texts, empty, folder):
    spans = private_data.find_private_data(private_data.with_key(docs.select("doc_id", "text")), folder)
    found = {(r["kind"], r["start"], r["end"]) for r in spans.where("proven").collect()}
    text = texts[16]
    expected = {("email", "a.b@c-d.org"), ("phone", "+1 (555) 010-2030"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1")}
    assert {(kind, text[a:b]) for kind, a, b in found} == expected
    clean = {r["doc_id"]: r["text"] for r in private_data.redact(docs, f"{folder}-2").collect()}
    assert clean[16].endswith("Mail [email] or [phone], card [card], ip 10.0.0.256 and [ip].")
    assert all(clean[k] == t for k, t in texts.items() if k != 16)
    assert private_data.redact(empty, f"{folder}-3").count() == 0


def test_national_numbers_are_redacted(spark, docs, folder):
    # made-up numbers
    lines = {"call me at 555-123-4567": "call me at [number]", "my ssn is 123-45-6789": "my ssn is [number]",
             "tel. 06 12 34 56 78": "tel. [number]", "phone 030 12 34 567 today": "phone [number] today",
             "or (555) 010-2030 10.0.0.1": "or [number] [ip]", "mobile 612 345 678": "mobile [number]"}
    kept = ["dial in on 2024-05-17", "Mobile sales reached 1 200 000 units", "They call for 10 000 000 euros",
            "cell count 1.500.000 per ml", "call it 12 345 678 in all"]
    lines |= dict(zip(kept, kept, strict=True))
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(lines, 1000)), "doc_id long, text string"))
    clean = private_data.redact(table, folder).where("doc_id >= 1000").orderBy("doc_id")
    assert [r["text"] for r in clean.collect()] == list(lines.values())


def test_long_keys_are_redacted(spark, docs, folder):
    # made-up keys
    draw = random.Random(5)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=n)) for n in (40, 200, 243, 342, 1000)]
    rows = [(1000 + k, f"The token = {key} is new") for k, key in enumerate(keys)] + [(2000, "a" * 1_000_000 + " 1")]
    clean = private_data.redact(docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")), folder)
    found = {r["doc_id"]: r["text"] for r in clean.where("doc_id >= 1000").collect()}
    assert found == {1000 + k: "The token = [secret] is new" for k in range(len(keys))} | {2000: rows[-1][1]}


def test_licences(spark, docs, empty):
    model = licences.fit_families(spark, docs)
    found = {r["doc_id"]: (r["licences"], r["unknown"]) for r in licences.scan_licences(docs, model).collect()}
    assert found.pop(17) == (["MIT"], 0) and set(map(str, found.values())) == {"([], 0)"}
    assert licences.scan_licences(empty, licences.fit_families(spark, empty)).count() == 0


def test_wrapped_licence_notices(spark, docs):
    notices = {
        "GPL": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
        "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""}
    shapes = {"plain": lambda t: t, "comment": lambda t: "#\r\n# " + t.replace("\n", "\r\n# ") + "\r\n#\r\nimport os",
              "narrow": lambda t: re.sub(r"((?:\S+\s+){3})", r"\1\n", t.replace("\n", " "))}
    rows = [(f"{family} {shape}", change(text)) for family, text in notices.items() for shape, change in shapes.items()]
    model = licences.fit_families(spark, docs)
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id string, text string"), model).collect()
    assert {r["doc_id"]: r["licences"] for r in found} == {name: [name.split()[0]] for name, _ in rows}


def test_related_licences_are_told_apart(spark, docs):
    notices = [
        ("LGPL", """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation."""),
        ("AGPL", """you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published"""),
        ("GPL", "Released under the GPLv3 license."), ("LGPL", "Licensed under LGPL-2.1."), ("MIT", "- license MIT\n- stars 5"),
        ("CC-BY", "Licensed under CC BY 4.0."), ("CC-BY-SA", "This text is licensed under CC BY-SA 4.0."),
        ("CC-BY-ND", "Licensed under a Creative Commons Attribution-NoDerivs 4.0 International License."),
        ("CC-BY-NC-SA", "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
        ("CC0", "Licensed under CC0 1.0 Universal."),
        ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
        (None, "This software is licensed under the Zephyr Harbour License, version 7."),
        ("", "All the tables were reserved for the evening."), ("", "Her driving license was copied with permission."),
        ("", "They spoke of the rights of workers.")]
    rows = [(k, text) for k, (_, text) in enumerate(notices)]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.fit_families(spark, docs))
    seen = {r["doc_id"]: (r["licences"], r["unknown"] > 0) for r in found.collect()}
    for k, (family, text) in enumerate(notices):
        assert seen[k][0] == ([family] if family else []), text
        assert seen[k][1] == (family is None) or family, text


def test_samples_are_bounded_whatever_repeats(spark):
    rows = spark.range(30_000, numPartitions=40).selectExpr("if(id % 3 = 0, 7, id) as key")
    keys = [r["key"] for r in sampling.first_by_hash(rows, F.col("key"), 500).collect()]
    assert len(keys) == len(set(keys)) == 500
    assert sorted(r["key"] for r in sampling.first_by_hash(rows.where("key < 30"), F.col("key"), 500).collect()) == sorted(
        {7, *(k for k in range(30) if k % 3)})
