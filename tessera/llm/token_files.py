"""Token-id files of patched frame-of-reference blocks.

Ids are packed in blocks. A block stores its smallest id, then every id's distance from it in as many
bits as a set share of the distances needs; the few larger distances are patched from a list of
exceptions. A body holds consecutive documents: their ids and lengths, an index of block starts so
that any id range opens without reading the rest, and the blocks. Bodies are the rows of a Parquet
table, so Spark's committers, retries and any file store it knows apply to them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import kept_in_worker, text_groups

BLOCK_IDS = 4096
#: Ids per body, unless one document alone has more.
BODY_IDS = 1_000_000
#: Share of a block's distances that must fit the packed width.
PACKED_SHARE = 0.95
#: Chunks of text whose ids a Python worker keeps, in each of two stores and those before them.
KEPT_CHUNKS = 600_000
_MAGIC = 0x31524650
#: Byte-level tokenizers join a space to the word after it, so a text falls apart before such spaces.
_CHUNK_BREAK = re.compile(r" (?=[!-~¡-˿])")
_STARTS_WORD = re.compile(r"[!-~¡-˿]")
#: Chunks of these characters, which hold no apostrophe, fall apart into words by a short rule.
_PLAIN = "\n !\"#$%&" + "".join(map(chr, [*range(0x28, 0x7F), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x250)]))
_PLAIN_CHUNK = re.compile(r"(?: (?!\n))?[\n!-&(-~À-ÖØ-öø-ɏ]+")
_WORDS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[!-/:-@\[-`{-~]+|\n+(?!\S)|\n")


def pack_block(ids: np.ndarray) -> bytes:
    """One block: minimum, width, number of exceptions, packed distances, exceptions."""
    low = int(ids.min())
    distances = (ids - low).astype(np.uint32)
    width = int(np.partition(distances, k := int(PACKED_SHARE * (len(ids) - 1)))[k]).bit_length()
    places = np.flatnonzero(distances >> np.uint32(width)) if width < 32 else np.zeros(0, dtype=np.int64)
    header = np.array([low, width, len(places)], dtype="<u4").tobytes()
    planes = distances[:, None] >> np.arange(width, dtype=np.uint32) & np.uint32(1)
    packed = np.packbits(planes.astype(np.uint8), bitorder="little").tobytes()
    return header + packed + places.astype("<u2").tobytes() + distances[places].astype("<u4").tobytes()


def unpack_block(data: bytes, size: int) -> np.ndarray:
    """The ``size`` ids of one packed block."""
    low, width, patched = (int(x) for x in np.frombuffer(data, dtype="<u4", count=3))
    end = 12 + (size * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data[12:end], dtype=np.uint8), count=size * width, bitorder="little")
    out = np.zeros(size, dtype=np.uint32)
    for k, plane in enumerate(bits.reshape(size, width).T):
        out |= plane.astype(np.uint32) << np.uint32(k)
    places = np.frombuffer(data[end : end + 2 * patched], dtype="<u2")
    out[places] = np.frombuffer(data[end + 2 * patched : end + 6 * patched], dtype="<u4")
    return out + np.uint32(low)


def pack_body(lengths: list[int], ids: np.ndarray) -> bytes:
    """A body: header, document lengths, index of block starts, blocks."""
    blocks = [pack_block(ids[k : k + BLOCK_IDS]) for k in range(0, len(ids), BLOCK_IDS)]
    starts = np.cumsum([0, *map(len, blocks)], dtype=np.int64)
    header = np.array([_MAGIC, len(lengths), len(blocks)], dtype="<u4").tobytes()
    return b"".join([header, np.array(lengths, dtype="<u4").tobytes(), starts.astype("<u8").tobytes(), *blocks])


def unpack_body(body: bytes, first: int = 0, last: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Document lengths, and the ids from ``first`` to before ``last``, opening only their blocks."""
    magic, docs, blocks = (int(x) for x in np.frombuffer(body, dtype="<u4", count=3))
    if magic != _MAGIC:
        raise ValueError("not a token body")
    lengths = np.frombuffer(body, dtype="<u4", count=docs, offset=12)
    starts = np.frombuffer(body, dtype="<u8", count=blocks + 1, offset=12 + 4 * docs).astype(np.int64)
    total, base = int(lengths.sum(dtype=np.int64)), 12 + 4 * docs + 8 * (blocks + 1)
    last = total if last is None else min(last, total)
    opened = range(first // BLOCK_IDS, -(-last // BLOCK_IDS)) if first < last else range(0)
    ids = [unpack_block(body[base + starts[k] : base + starts[k + 1]], min(BLOCK_IDS, total - k * BLOCK_IDS))
           for k in opened]
    whole = np.concatenate(ids) if ids else np.zeros(0, dtype=np.uint32)
    return lengths, whole[first - opened.start * BLOCK_IDS : last - opened.start * BLOCK_IDS] if ids else whole


class FoundOnce(dict):
    """What ``find`` gives for a text, found when first asked for.

    A full store starts anew, and common texts return from the one before it.
    """

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self.find, self.older = find, {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.get(text)
        if found is None:
            found = self.find(text)
        if len(self) >= KEPT_CHUNKS:
            self.older = dict(self)
            self.clear()
        self[text] = found
        return found


class ChunkEncoder:
    """Encodes texts with a tokenizers file, each distinct chunk of text once.

    Most of the library's time on a new chunk goes into finding its words, so plain chunks are taken apart here and
    the library's model gets their words, each distinct one once. All other chunks go through the whole library.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if any(" " in content for content in added):
            raise ValueError("the vocabulary has added tokens that hold spaces")
        self.holds_added = re.compile("|".join(map(re.escape, added)) or r"(?!)").search
        self.model = self.tokenizer.model
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelled = {ord(c): "".join(word for word, _ in split(c)) for c in _PLAIN}  # characters as the model has them
        self.packed = [k.to_bytes(4, "little") for k in range(self.tokenizer.get_vocab_size())]
        self.after_space = FoundOnce(self._after_space)  # ids of a space and the chunk
        self.words = FoundOnce(self._word)  # ids of the other words of plain chunks

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers (none for a null or empty text)."""
        found = []
        for text in texts:
            first, *rest = (text or "").split(" ")
            try:
                ids = b"".join(map(self.after_space.__getitem__, rest))
            except KeyError:  # spaces in a row, or before other white space
                first, *rest = _CHUNK_BREAK.split(text)
                ids = b"".join(map(self.after_space.__getitem__, rest))
            found.append(self._chunk(first) + ids)
        return found

    def _after_space(self, chunk: str) -> bytes:
        if not _STARTS_WORD.match(chunk):
            raise KeyError(chunk)
        return self._chunk(" " + chunk)

    def _chunk(self, chunk: str) -> bytes:
        if not _PLAIN_CHUNK.fullmatch(chunk) or self.holds_added(chunk):
            return np.array(self.tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids, dtype="<u4").tobytes()
        first, *rest = _WORDS.findall(chunk)
        if not rest:
            return self._word(first)
        start = self.after_space[first[1:]] if first[0] == " " else self.words[first]
        return start + b"".join(map(self.words.__getitem__, rest))

    def _word(self, word: str) -> bytes:
        return b"".join([self.packed[token.id] for token in self.model.tokenize(word.translate(self.spelled))])


@kept_in_worker
def encoder(name: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer file that the job has sent out.

    Spark gives every core a task of its own, so the library's threads would only get in each other's way.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkEncoder(SparkFiles.get(name))


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, partitions: int) -> None:
    """Encode every whole text, append ``end_id``, and write the ids in ascending doc_id order.

    A null text has only the end id. The table under ``folder`` has one row per body: part (files in
    document order), start (ids before it within the part), doc_ids and body.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name, end = tokenizer_file.rsplit("/", 1)[-1], np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, keys, ids, held = TaskContext.get().partitionId(), 0, [], [], 0

        def body() -> pa.RecordBatch:
            packed = pack_body([len(x) // 4 for x in ids], np.frombuffer(b"".join(ids), dtype="<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([held], pa.int64()),
                 pa.array([keys], pa.list_(pa.int64())), pa.array([packed], pa.binary())],
                ["part", "start", "n_ids", "doc_ids", "body"])

        encode = encoder(name).encode
        for batch in batches:
            found = chain.from_iterable(map(encode, text_groups(batch.column(1))))
            for key, own in zip(batch.column(0), found, strict=True):
                keys.append(key.as_py())
                ids.append(own + end)
                held += len(ids[-1]) // 4
                if held >= BODY_IDS:
                    yield body()
                    start, keys, ids, held = start + held, [], [], 0
        if keys:
            yield body()

    docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions(
        "doc_id").mapInArrow(run, "part int, start long, n_ids long, doc_ids array<long>, body binary").write.option(
        "compression", "none").parquet(folder)


def read_token_files(spark, folder: str) -> DataFrame:
    """Read the files back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    files = spark.read.schema("part int, start long, n_ids long, doc_ids array<long>, body binary").parquet(folder)
    before, offsets = 0, []
    for part, total in sorted(files.groupBy("part").agg(F.sum("n_ids")).collect()):  # one row per written file
        offsets.append((part, before))
        before += total

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, keys, body in zip(*batch.columns, strict=True):
                lengths, ids = unpack_body(body.as_py())
                ends = np.cumsum(lengths, dtype=np.int64)
                begins = ends - lengths
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(begins, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(ends), pa.int32()), pa.array(keys.as_py(), pa.int64()),
                     pa.array(begins + start.as_py()), pa.array(lengths.astype(np.int64)), pa.array(sums, pa.int64())],
                    ["part", "doc_id", "at", "n_tokens", "ids_crc32"])

    found = files.select("part", "start", "doc_ids", "body").mapInArrow(
        run, "part int, doc_id long, at long, n_tokens long, ids_crc32 long")
    places = spark.createDataFrame(offsets, "part int, before long")
    return found.join(F.broadcast(places), "part").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
