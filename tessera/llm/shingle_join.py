"""Near-duplicate join on exact Jaccard likeness of word shingles, with a count-vector R-tree.

A document is a set of shingles. Hashing its shingles into GROUPS groups and counting them gives a
point; two sets share at most the sum of the smaller counts, group by group. Points that share a
shingle meet in one place, are packed into an R-tree, and only pairs whose bound reaches the needed
overlap are verified on the full sets.

Where two documents meet: each has a sketch, the SKETCH smallest shingle hashes of its set, and shows the
SHOWN of them that the fewest sketches hold, so a passage that many documents share brings few of them
together. Of the union of two linked sets, each of the first SKETCH hashes is in both sketches with a chance of
0.8 or more. As soon as more than SKETCH - SHOWN are, the two meet, so a link is missed with a chance below 1e-9;
sets of up to SHOWN shingles always meet. Copies of a set are joined once.

Links are found in three passes. The first compares every document with two others of each place, which ties
large groups of near copies together with few links. The second takes what is still apart to its likeliest
partner, and the third compares all that is apart after that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.batches import in_small_batches, release_models
from tessera.llm.components import connected_components
from tessera.llm.words import byte_table, gram_hashes, mix, slices, word_hashes

WORDS = 5
GROUPS, SKETCH, SHOWN = 64, 32, 24
#: Larger sets are also counted in more groups, so that a group holds less than one shingle on average; with
#: fuller groups two different large sets would look alike.
#: Points in a leaf of the R-tree, and most documents that are searched together.
LEAF, TILE = 32, 4096
#: Bits in one of Spark's bitmaps, and most bits (16 MB) that tell which texts a verification needs.
BITMAP, MARK_BITS = 32768, 1 << 27
_SEPARATORS = byte_table(b" \t\n\x0b\x0c\r")


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text that has words."""
    for first, part in slices(texts):
        words, starts = word_hashes(part, _SEPARATORS)
        grams = gram_hashes(words, WORDS)
        for k in range(len(part)):
            a, b = starts[k], starts[k + 1]
            if b - a >= WORDS:
                yield first + k, np.unique(grams[a : b - WORDS + 1])
            elif b > a:  # too short for a shingle: the whole sequence stands for one
                yield first + k, mix(gram_hashes(words[a:b], int(b - a)) ^ np.uint64(b - a))


def profile(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two digests of the set, its sketch, its point and, for a large set, finer counts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_models()
        for batch in batches:
            n, one, two = (np.zeros(len(batch), dtype=np.int64) for _ in range(3))
            sketch, points, finer = ([None] * len(batch) for _ in range(3))
            for row, hashes in shingle_sets(batch.column(1)):
                n[row] = len(hashes)
                one[row] = hashes.sum(dtype=np.uint64).view(np.int64)
                two[row] = mix(hashes).sum(dtype=np.uint64).view(np.int64)
                sketch[row] = hashes[:SKETCH].view(np.int64)
                size = max(GROUPS, 1 << len(hashes).bit_length())
                groups = (hashes >> np.uint64(7)) % np.uint64(size)
                counts = np.bincount(groups.astype(np.int64), minlength=size)
                points[row] = fold(counts, GROUPS).astype("<u4").tobytes()
                finer[row] = counts.astype("u1").tobytes() if size > GROUPS else None
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(one), pa.array(two), pa.array(sketch, pa.list_(pa.int64())),
                 pa.array(points, pa.binary()), pa.array(finer, pa.binary())],
                ["doc_id", "n_shingles", "one", "two", "sketch", "point", "finer"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(in_small_batches).mapInArrow(
        run, "doc_id long, n_shingles long, one long, two long, sketch array<long>, point binary, finer binary")


class RTree:
    """Packed R-tree over count vectors. A node knows its points' largest counts and least set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        spread = points.std(axis=0).argsort()[::-1][:2]
        self.order = np.lexsort((points[:, spread[1]], points[:, spread[0]], np.log2(sizes).astype(int)))
        self.points, self.sizes = points[self.order], sizes[self.order]
        starts = np.arange(0, len(points), LEAF)
        self.levels = [(np.maximum.reduceat(self.points, starts), np.minimum.reduceat(self.sizes, starts))]
        while len(starts) > LEAF:
            starts = np.arange(0, len(starts), LEAF)
            tops, least = self.levels[-1]
            self.levels.append((np.maximum.reduceat(tops, starts), np.minimum.reduceat(least, starts)))

    def search(self, point: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and overlap bounds of all points that may be linked with the given one."""
        nodes = np.arange(len(self.levels[-1][1]))
        for tops, least in reversed(self.levels):
            nodes = nodes[nodes < len(least)]
            bound = np.minimum(tops[nodes], point).sum(axis=1)
            nodes = nodes[9 * bound >= 4 * (size + least[nodes])]
            nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
        nodes = nodes[nodes < len(self.sizes)]
        bound = np.minimum(self.points[nodes], point).sum(axis=1)
        near = 9 * bound >= 4 * (size + self.sizes[nodes])
        return self.order[nodes[near]], bound[near]


def fold(counts: np.ndarray, groups: int) -> np.ndarray:
    """Counts in fewer groups; both numbers of groups are powers of two."""
    return counts.reshape(-1, groups).sum(axis=0, dtype=np.int64)


class FineCounts:
    """Counts of one place's sets in as many groups as each set has, compared many at a time."""

    def __init__(self, points: np.ndarray, finer: list[bytes | None]) -> None:
        self.counts = [point if fine is None else np.frombuffer(fine, dtype="u1") for point, fine in zip(points, finer, strict=True)]
        self.groups = np.array([len(c) for c in self.counts])
        self.row, self.tables = np.zeros(len(points), dtype=np.int64), {}
        for groups in np.unique(self.groups).tolist():
            members = np.flatnonzero(self.groups == groups)
            self.row[members] = np.arange(len(members))
            self.tables[groups] = np.stack([self.counts[k] for k in members])

    def overlap_bounds(self, k: int, others: np.ndarray) -> np.ndarray:
        """Most shingles that set ``k`` can share with each of ``others``, in as many groups as both have."""
        own, out = self.counts[k], np.zeros(len(others), dtype=np.int64)
        for groups in np.unique(self.groups[others]).tolist():
            at = np.flatnonzero(self.groups[others] == groups)
            rows, both = self.tables[groups][self.row[others[at]]], min(groups, len(own))
            if groups > both:
                rows = rows.reshape(len(rows), -1, both).sum(axis=1, dtype=np.int64)
            out[at] = np.minimum(rows, fold(own, both)).sum(axis=1, dtype=np.int64)
        return out


def candidate_pairs(ids: np.ndarray, parts: np.ndarray, sizes: np.ndarray, points: np.ndarray,
                    finer: list[bytes | None], home: np.ndarray, outside: np.ndarray, nearest: bool
                    ) -> Iterator[tuple[int, int, float]]:
    """Pairs of one meeting place that may be linked and lie in different parts, with the bound of their likeness.

    ``nearest`` asks for the likeliest partner of each document only.

    Of such a pair one document at least is outside the place's largest part. Those are searched for among
    the documents that are at home here; a crowded place is split into several homes, which they all visit.
    """
    there = np.flatnonzero(home)
    if not len(there):
        return
    tree, fine = RTree(points[there], sizes[there]), FineCounts(points, finer)
    for k in np.flatnonzero(outside):
        found = there[tree.search(points[k], sizes[k])[0]]
        found = found[(parts[found] != parts[k]) & (nearest | ~outside[found] | (ids[found] > ids[k]))]
        bound, both = fine.overlap_bounds(k, found), sizes[found] + sizes[k]
        near = 9 * bound >= 4 * both
        found, likeness = found[near], bound[near] / both[near]
        if nearest and len(found):
            best = likeness.argmax()
            found, likeness = found[best : best + 1], likeness[best : best + 1]
        for j, like in zip(found, likeness, strict=True):
            yield ids[k], ids[j], like


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by place and tile, in tables that hold whole tiles, and where each tile starts."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        starts = _starts(held)
        if len(starts) > 1:  # the last tile may go on in the next batch
            yield held.slice(0, starts[-1]), starts[:-1]
            held = held.slice(starts[-1])
    if held is not None and len(held):
        yield held, _starts(held)


def _starts(rows: pa.Table) -> np.ndarray:
    other = np.ones(len(rows), dtype=bool)
    place, tile = (rows[key].to_numpy() for key in ("place", "tile"))
    other[1:] = (place[1:] != place[:-1]) | (tile[1:] != tile[:-1])
    return np.flatnonzero(other)


def _points(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["point"].to_pylist()), dtype="<u4").reshape(-1, GROUPS)


def _by_place(rows: DataFrame, *columns: str) -> DataFrame:
    order = F.xxhash64("doc_id", "place")  # another one in each place
    return rows.repartition("place", "tile").sortWithinPartitions("place", "tile", order).select("place", "tile", *columns).transform(
        in_small_batches)


def near_leaders(rows: DataFrame) -> DataFrame:
    """(doc_id, leader, likeness) of all that may be linked with one of the first two of their place and tile."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _places(batches):
            ids, sizes, points = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy(), _points(table)
            ends = np.append(starts[1:], len(table))
            for nth in (0, 1):
                leader = np.repeat(np.minimum(starts + nth, ends - 1), ends - starts)
                bound = np.minimum(points, points[leader]).sum(axis=1, dtype=np.int64)
                both = sizes + sizes[leader]
                near = (ids != ids[leader]) & (9 * bound >= 4 * both)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[near]), pa.array(ids[leader][near]), pa.array((bound / both)[near])],
                    ["doc_id", "leader", "likeness"])

    return _by_place(rows, "doc_id", "n_shingles", "point").mapInArrow(
        run, "doc_id long, leader long, likeness double").distinct()


def pairs_apart(rows: DataFrame, nearest: bool) -> DataFrame:
    """(doc_id, leader, likeness) of documents of different parts that may be linked, from all places."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _places(batches):
            ids, parts, sizes, home, outside = (
                table[c].to_numpy() for c in ("doc_id", "part", "n_shingles", "home", "outside"))
            points, finer, found = _points(table), table["finer"].to_pylist(), set()
            for a, b in zip(starts, np.append(starts[1:], len(table)), strict=True):
                found.update(candidate_pairs(*(x[a:b] for x in (ids, parts, sizes, points, finer, home, outside)), nearest))
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(map(list, columns), (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                ["doc_id", "leader", "likeness"])

    return _by_place(rows, "doc_id", "part", "n_shingles", "point", "finer", "home", "outside").mapInArrow(
        run, "doc_id long, leader long, likeness double").distinct()


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets have a Jaccard likeness of 0.8 or more."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_py(), dtype="<u8") for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= 80 * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, two = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "ab")
    both_sets = pairs.join(one, "a").join(two, "b").select("a", "b", "set_a", "set_b")
    return both_sets.transform(in_small_batches).mapInArrow(run, "a long, b long")


def _marks(ids: DataFrame) -> tuple[np.ndarray, int]:
    """A bitmap with a bit set for the hash of every doc_id in ``ids``, and its number of bits.

    An id whose bit is not set is surely not in ``ids``. The bitmap has MARK_BITS bits at most, however many ids there are.
    """
    size = min(MARK_BITS, max(BITMAP, 1 << (16 * ids.count()).bit_length()))
    place = _mark(size)
    rows = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    marks = np.zeros((size // BITMAP, BITMAP // 8), dtype=np.uint8)
    for bucket, bits in rows:
        marks[bucket - 1] = np.frombuffer(bits, dtype=np.uint8)
    return marks.ravel(), size


def _mark(size: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(size)) + 1  # Spark's bitmaps count from 1


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and shingles of all documents in ``ids``, and of a few others: texts are filtered where they are read."""
    marks, size = _marks(ids)
    sent = docs.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy() - 1
            batch = batch.filter(pa.array((sent.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)))
            rows = list(shingle_sets(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                 pa.array([r[1].astype("<u8").tobytes() for r in rows], pa.binary())], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").select(
        "doc_id", "text", _mark(size).alias("mark")).transform(in_small_batches).mapInArrow(
        run, "doc_id long, shingles binary").dropDuplicates(["doc_id"])


def near_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links lead to, itself included.

    Two documents link when their sets of WORDS-word shingles have a Jaccard likeness of 0.8 or
    more. With fewer words the whole sequence is one shingle; null, empty and blank texts have none and
    link with nothing. doc_id must name one text; repeated rows are returned as often as they come.
    Intermediate tables are kept under ``folder``.
    """
    spark = docs.sparkSession

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    profiles = keep(profile(docs), "profiles")
    same = ["n_shingles", "one", "two"]
    classes = profiles.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("class_id"))
    members = keep(profiles.select("doc_id", *same).join(classes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), "members")
    leaders = profiles.join(
        members.where("doc_id = class_id and n_shingles > 0").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    vectors = leaders.select("doc_id", "n_shingles", "point", "finer")

    sketched = leaders.select("doc_id", F.size("sketch").alias("shown"), F.explode("sketch").alias("place"))
    crowds = sketched.groupBy("place").agg(F.count("*").alias("crowd")).where("crowd > 1")
    own = Window.partitionBy("doc_id")  # SKETCH rows at most; places of one document alone are its rarest
    rarest = F.row_number().over(own.orderBy("crowd", "place")) + F.col("shown") - F.count("*").over(own)
    meetings = keep(sketched.join(crowds, "place").withColumn("rarest", rarest).where(F.col("rarest") <= SHOWN).select(
        "place", "doc_id", "crowd"), "meetings")
    home = F.pmod(F.xxhash64("place", "doc_id"), F.ceil(F.col("crowd") / TILE))

    def ordered(near: DataFrame) -> DataFrame:
        return near.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()

    def chosen(near: DataFrame) -> DataFrame:
        """Of every document's partners the likeliest and the smallest."""
        best = near.groupBy("doc_id").agg(F.max_by("leader", "likeness").alias("x"), F.min("leader").alias("y"))
        return ordered(best.select("doc_id", F.explode(F.array("x", "y")).alias("leader")))

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        pairs = keep(pairs, f"{name}-pairs")
        seen = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
        sets = keep(_full_sets(docs, seen), f"{name}-sets")
        return keep(_verified(pairs, sets), name)

    near = keep(near_leaders(meetings.withColumn("tile", home).join(vectors.drop("finer"), "doc_id")), "near")
    links = linked(chosen(near), "links")
    for turn, nearest in enumerate((True, False)):
        parts = connected_components(links, f"{folder}/parts-{turn}").select(
            F.col("id").alias("doc_id"), F.col("component").alias("part"))
        placed = meetings.drop("crowd").join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
        mixed = placed.groupBy("place", "part").agg(F.count("*").alias("n")).groupBy("place").agg(
            F.sum("n").alias("crowd"), F.count("*").alias("parts"), F.max_by("part", "n").alias("largest"))
        # in a place of three everyone has been compared with everyone
        placed = placed.join(mixed.where("parts > 1 and crowd > 3"), "place").withColumn("own", home).withColumn(
            "outside", F.expr("part <> largest"))
        visited = F.when(F.col("outside"), F.sequence(F.lit(0), F.ceil(F.col("crowd") / TILE) - 1)).otherwise(F.array("own"))
        placed = placed.withColumn("tile", F.explode(visited)).withColumn("home", F.expr("tile = own"))
        found = pairs_apart(placed.join(vectors, "doc_id"), nearest)
        if nearest:
            pairs = chosen(found)
        else:
            of = {x: parts.select(F.col("doc_id").alias(x), F.col("part").alias(f"part_{x}")) for x in "ab"}
            pairs = ordered(near.union(found)).join(of["a"], "a", "left").join(of["b"], "b", "left").where(
                F.coalesce("part_a", "a") != F.coalesce("part_b", "b")).select("a", "b")
        links = links.union(linked(pairs, f"links-{turn}"))
    joined = connected_components(links, f"{folder}/components")
    return members.join(joined, members["class_id"] == joined["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
