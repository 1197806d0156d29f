"""Quality scores from positive-unlabelled learning.

Documents that people marked as good are trusted positives; everything else is unlabelled web text
that holds good and bad documents alike. A logistic model minimises the non-negative unbiased risk:
the loss on positives, weighted by the share of good documents (the class prior), plus the loss of
calling unlabelled text bad less the part of it that positives cause, which may not go below zero.

Features describe how a text is written, not what it says: which kinds of characters follow each
other, and how varied, long and many its words are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.sampling import first_by_hash
from tessera.llm.words import byte_table, slices, word_hashes

#: Most trusted positives and most unlabelled documents that the model is fitted on.
POSITIVES, UNLABELLED = 4_000, 8_000
#: Score from which a document counts as good.
THRESHOLD = 0.3
_SEPARATORS = byte_table(b" \t\n\x0b\x0c\r")


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, 0, dtype=np.int64)  # lower-case and non-ASCII letters
    for kind, members in enumerate(
            ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "'\"()[]{}", "|", "-_/\\",
             "#$%&*@^~+=<>`"), start=1):
        kinds[np.frombuffer(members.encode(), dtype=np.uint8)] = kind
    kinds[:9] = kinds[14:32] = 11
    return kinds


_KINDS = _byte_kinds()
_N_KINDS = int(_KINDS.max()) + 1
N_FEATURES = _N_KINDS**2 + 5


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of N_FEATURES numbers per text; null and empty texts are all zero."""
    out = np.zeros((len(texts), N_FEATURES), dtype=np.float32)
    for first, part in slices(texts):
        part = pa.concat_arrays([part.fill_null("").cast(pa.large_string())])
        offsets = np.frombuffer(part.buffers()[1], dtype=np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", dtype=np.uint8)
        hashes, words = word_hashes(part, _SEPARATORS)
        for k in range(len(part)):
            if offsets[k] == offsets[k + 1]:
                continue
            kinds = _KINDS[data[offsets[k] : offsets[k + 1]]]
            pairs = np.bincount(kinds[:-1] * _N_KINDS + kinds[1:], minlength=_N_KINDS**2)
            own = hashes[words[k] : words[k + 1]]
            out[first + k, : _N_KINDS**2] = np.sqrt(pairs / len(kinds))
            if len(own):
                out[first + k, -5:] = (np.log(len(np.unique(own)) / len(own)), (own[1:] == own[:-1]).mean() if len(own) > 1 else 0,
                                       np.log1p(len(own)) / 10, min(len(kinds) / len(own), 40) / 40, 1)
    return out


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600) -> np.ndarray:
    """Weights, then the intercept, of the non-negative risk minimiser (Adam, full batches)."""
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.01
    p, u = (positives - mean) / spread, (unlabelled - mean) / spread
    w, b = np.zeros(p.shape[1]), np.log(prior / (1 - prior))
    m = v = np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        sp, su = (1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) for x in (p, u))
        gain = -prior * (1 - sp) / len(p)  # slope of the positives' loss when called good
        blame_p, blame_u = -prior * sp / len(p), su / len(u)  # slopes of the loss when called bad
        negative_risk = -np.log1p(-np.minimum(su, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(sp, 1 - 1e-9)).mean()
        if negative_risk >= 0:
            on_p, on_u = gain + blame_p, blame_u
        else:  # overfitted: only undo the part that went below zero
            on_p, on_u = -blame_p, -blame_u
        slope = np.append(p.T @ on_p + u.T @ on_u + 0.0001 * w, on_p.sum() + on_u.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        change = 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, b = w - change[:-1], b - change[-1]
    w = w / spread
    return np.append(w, b - mean @ w)


def _sampled_features(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of the documents in ``ids``, one row for each id, however often it occurs."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in text_features(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["doc_id", "x"])

    key = docs.schema["doc_id"].dataType.simpleString()
    found = docs.join(F.broadcast(ids), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(run, f"doc_id {key}, x binary")
    rows = found.groupBy("doc_id").agg(F.min("x")).orderBy("doc_id").collect()
    return np.array([np.frombuffer(r[1], dtype=np.float32) for r in rows], dtype=np.float64).reshape(-1, N_FEATURES)


def fit_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit on ``labels`` (doc_id, quality): 1 marks trusted positives, the mean is the class prior.

    Takes at most POSITIVES and UNLABELLED documents, the first by hash of their ids. Without any
    trusted positive the model scores every text with the prior (one half without labels).
    """
    marks = labels.where(F.col("quality").isin(0, 1))
    prior = marks.agg(F.avg("quality")).first()[0]
    prior = min(0.98, max(0.02, 0.5 if prior is None else prior))
    drawn = [first_by_hash(ids, F.col("doc_id"), most).collect() for ids, most in (
        (marks.where("quality = 1").select("doc_id"), POSITIVES), (docs.select("doc_id"), UNLABELLED))]
    positives, unlabelled = (
        _sampled_features(docs, docs.sparkSession.createDataFrame(ids, docs.select("doc_id").schema)) for ids in drawn)
    if not len(positives) or not len(unlabelled):
        return np.append(np.zeros(N_FEATURES), np.log(prior / (1 - prior)))
    return fit(positives, unlabelled, prior)


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted of every whole text.

    Null and empty texts get the score of a text without any feature. Equal texts score alike.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = text_features(batch.column(1)).astype(np.float64) @ model[:-1] + model[-1]
            score = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, score double, predicted int")
