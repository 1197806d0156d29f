"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A segment starts as single characters. Of all adjacent pairs that form a vocabulary piece, the best
by score merges, the leftmost among equals, until no pair forms one. Characters without a piece fall
back to their bytes.

No piece of such a vocabulary goes on after a space mark once other characters have begun, so
merges never cross into the next word: words are encoded once, kept, and reused. New words merge
side by side, one pair of each word per step; very long ones keep an agenda of pairs. All of them
are checked against the sentencepiece library.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tessera.llm.batches import kept_in_worker, text_groups

SPACE = "▁"
#: Words whose encoding a Python worker keeps in each of two stores; a full one replaces the older one.
KEPT_WORDS = 400_000
#: Words up to the last of these lengths merge side by side, each with those that fit the same width.
WIDTHS = (6, 9, 13, 20, 48)
#: New words that the library checks as one text.
CHECKED_WORDS = 256
_WORD_BREAK = re.compile(f"(?<=[^ {SPACE}]) ")


class PieceCodec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        names = [self.library.id_to_piece(k) for k in range(size)]
        special = [self.library.is_control(k) or self.library.is_unknown(k) or self.library.is_byte(k)
                   for k in range(size)]
        self.ids = {name: k for k, name in enumerate(names) if not special[k]}
        self.ranks = {name: -self.library.get_score(k) for name, k in self.ids.items()}
        if any(SPACE in name.lstrip(SPACE) for name in self.ids):
            raise ValueError("the vocabulary has pieces that run over a word's end")
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.size, self.names = size, [str(k) for k in range(size)]
        # symbols are ids of pieces; ``size`` stands for no piece, one more for a character without one
        self.of_char = np.full(0x110000, size + 1, dtype=np.int32)
        pairs = {}
        for name, k in self.ids.items():
            if len(name) == 1:
                self.of_char[ord(name)] = k
            for cut in range(1, len(name)):
                if (left := self.ids.get(name[:cut])) is not None and (right := self.ids.get(name[cut:])) is not None:
                    pairs[left * (size + 2) + right] = k
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.joined = np.array([*(pairs[k] for k in sorted(pairs)), size], dtype=np.int32)
        self.order = np.full(size + 1, np.inf, dtype=np.float32)  # the lowest merges first
        self.order[list(self.ids.values())] = list(self.ranks.values())
        self.kept: dict[str, str] = {}
        self.older: dict[str, str] = {}  # the words before the store was last full: common ones return from here
        self.changed: dict[str, str] = {}  # the few words that decoding does not give back as they were
        self.corrected = 0

    def merge(self, words: list[str]) -> list[list[int]]:
        """Ids of words, each with a space mark before it."""
        found: list[list[int]] = [[]] * len(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        group = np.searchsorted(WIDTHS, lengths)
        for k, width in enumerate(WIDTHS):
            places = np.flatnonzero(group == k).tolist()
            if places:
                for place, ids in zip(places, self._merge_side_by_side([words[p] for p in places], width), strict=True):
                    found[place] = ids
        for place in np.flatnonzero(group == len(WIDTHS)).tolist():
            symbols = self._merge_long(SPACE + words[place].replace(" ", SPACE))
            found[place] = [k for s in symbols for k in ([self.ids[s]] if s in self.ids else self._bytes(s))]
        return found

    def _bytes(self, char: str) -> list[int]:
        return [self.byte_ids[b] for b in char.encode()]

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols forms, or ``size``."""
        wanted = left.astype(np.int64) * (self.size + 2) + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.joined[at], self.size)

    def _merge_side_by_side(self, words: list[str], width: int) -> Iterator[list[int]]:
        words = [w.replace(" ", SPACE) for w in words]
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        chars = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(-1, width)
        # a row per word: no piece, the space mark, the characters, no piece
        table = np.full((len(words), width + 3), self.size, dtype=np.int32)
        table[:, 1] = self.of_char[ord(SPACE)]
        table[:, 2:-1] = np.where(np.arange(width) < lengths[:, None], self.of_char[chars], self.size)
        joins = np.full_like(table, self.size)
        joins[:, :-1] = self._join(table[:, :-1], table[:, 1:])
        orders = self.order[joins]
        symbol, join, order = table.reshape(-1), joins.reshape(-1), orders.reshape(-1)
        after, before = np.arange(1, table.size + 1), np.arange(-1, table.size - 1)
        rows = np.arange(len(words))
        while len(rows):
            left = rows * table.shape[1] + orders[rows].argmin(axis=1)
            going = order[left] < np.inf
            rows, left = rows[going], left[going]
            right = after[left]
            symbol[left], symbol[right], order[right] = join[left], self.size, np.inf
            after[left] = following = after[right]
            before[following] = left
            previous = before[left]
            starts = np.concatenate([previous, left])
            join[starts] = formed = self._join(symbol[starts], symbol[np.concatenate([left, following])])
            order[starts] = self.order[formed]
        there = table != self.size
        ids, end = table[there].tolist(), 0
        for word, count in zip(words, there.sum(axis=1).tolist(), strict=True):
            start, end = end, end + count
            found = ids[start:end]
            if self.size + 1 in found:
                bare = iter([c for c in SPACE + word if self.of_char[ord(c)] > self.size])
                found = [k for s in found for k in ([s] if s < self.size else self._bytes(next(bare)))]
            yield found

    def _merge_long(self, segment: str) -> list[str]:
        ranks, symbols = self.ranks, list(segment)
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = []
        for k in range(size - 1):
            pair = symbols[k] + symbols[k + 1]
            if pair in ranks:
                agenda.append((ranks[pair], k, k + 1, pair))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(pair):
                continue  # one of the two has merged meanwhile
            symbols[left], symbols[right] = pair, ""
            after[left] = nxt = after[right]
            if nxt < size:
                before[nxt] = left
                joined = pair + symbols[nxt]
                if joined in ranks:
                    heapq.heappush(agenda, (ranks[joined], left, nxt, joined))
            prev = before[left]
            if prev >= 0:
                joined = symbols[prev] + pair
                if joined in ranks:
                    heapq.heappush(agenda, (ranks[joined], prev, left, joined))
        return [symbol for symbol in symbols if symbol]

    def learn(self, words: set[str]) -> None:
        """Encode new words, check them against the library, and keep ids and decoded text."""
        new = list(words)
        found = self.merge(new)
        for k in range(0, len(new), CHECKED_WORDS):
            some, theirs = new[k : k + CHECKED_WORDS], found[k : k + CHECKED_WORDS]
            text, ids = " ".join(some), list(chain.from_iterable(theirs))
            plain = "" not in some and text.count(" ") == len(some) - 1 and SPACE not in text
            if not (plain and self.library.encode(text) == ids and self.library.decode(ids) == text):
                self._correct(some, theirs)
            self.kept.update((word, ",".join([self.names[i] for i in ids])) for word, ids in zip(some, theirs, strict=True))

    def _correct(self, words: list[str], found: list[list[int]]) -> None:
        """Check words one by one: put the library's ids in ``found`` and note what decodes to another text."""
        for k, (word, right) in enumerate(zip(words, self.library.encode(words, num_threads=1), strict=True)):
            if word and found[k] != right:  # a lone space mark has no text the library could encode
                found[k] = right
                self.corrected += 1
        self.changed.update((word, text) for word, text in zip(
            words, self.library.decode(found, num_threads=1), strict=True) if text != word)

    def encode_batch(self, texts: list[str | None]) -> Iterator[tuple[str, str]]:
        """Comma-joined decimal ids and decoded text of each text; null and empty texts have neither."""
        split = [[] if not text else _WORD_BREAK.split(text) if "  " in text or SPACE in text or text[0] == " "
                 else text.split(" ") for text in texts]
        new = set(chain.from_iterable(split)).difference(self.kept)
        if len(self.kept) + len(new) > KEPT_WORDS:
            self.older, self.kept = self.kept, {}
            self.changed = {word: text for word, text in self.changed.items() if word in self.older}
            new = set(chain.from_iterable(split))
        known = new.intersection(self.older)
        self.kept.update((word, self.older[word]) for word in known)
        self.learn(new - known)
        for text, words in zip(texts, split, strict=True):
            decoded = " ".join([self.changed.get(w, w) for w in words]) if self.changed else text or ""
            yield ",".join(map(self.kept.__getitem__, words)), decoded


@kept_in_worker
def codec(name: str) -> PieceCodec:
    """The worker's codec for a vocabulary file that the job has sent out."""
    with open(SparkFiles.get(name), "rb") as file:
        return PieceCodec(file.read())


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Token ids and decoded text of every whole document, as counts and digests.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas), decoded_sha256 (of the
    decoded text) and matches_text (decoding gives the text back). A null text counts as empty: no
    ids and empty text. Rows with equal ids stay separate rows; other columns are not read.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(name)
        for batch in batches:
            rows = []
            for texts in text_groups(batch.column(1)):
                for text, (ids, decoded) in zip(texts, encoder.encode_batch(texts), strict=True):
                    rows.append((ids.count(",") + 1 if ids else 0, sha256(ids.encode()).hexdigest(),
                                 sha256(decoded.encode()).hexdigest(), decoded == (text or "")))
            columns = [pa.array([r[k] for r in rows], kind)
                       for k, kind in enumerate((pa.int64(), pa.string(), pa.string(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "matches_text"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, n_tokens long, ids_sha256 string, decoded_sha256 string, matches_text boolean")
