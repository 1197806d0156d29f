"""Language identification by compression: the language whose sample text predicts a text best wins.

For each language a raw-content zstandard dictionary is cut from known texts. A text is compressed
once with every dictionary; the smallest result names the language. When the two smallest results
are nearly equal the dictionaries do not tell the languages apart and the text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.batches import in_small_batches, release_models

#: Characters of sample text per language and per sampled document: together they bound the model.
DICTIONARY_CHARS = 100_000
SAMPLE_CHARS = 2_000
LEVEL = 5
#: Long texts are compressed piece by piece, or they would predict themselves better than any dictionary.
PIECE_BYTES = 4_000
#: Put before every piece: zstandard stores a few words as they are, without a look at the dictionary,
#: unless the whole input gets notably smaller.
PADDING = b" " * 64
#: Least advantage, as a share of the smallest size, of the best language over the next.
MARGIN = 0.001
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def fit_dictionaries(known: DataFrame) -> dict[str, bytes]:
    """Sample text per language from ``known`` (text, lang): the model, of bounded size.

    Documents are taken in hash order of their text, each giving its first SAMPLE_CHARS characters,
    so the sample does not depend on the order of rows. Null languages and blank texts teach nothing.
    """
    per_language = DICTIONARY_CHARS // SAMPLE_CHARS * 2
    order = Window.partitionBy("lang").orderBy("h", "part")
    rows = (
        known.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", F.xxhash64("text").alias("h"), F.substring("text", 1, SAMPLE_CHARS).alias("part"))
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
        .orderBy("lang", "n").collect()
    )
    parts: dict[str, list[str]] = {}
    for r in rows:
        if sum(map(len, parts.setdefault(r["lang"], []))) < DICTIONARY_CHARS:
            parts[r["lang"]].append(r["part"])
    return {lang: _letters(" ".join(reversed(texts))).encode() for lang, texts in parts.items()}


def _compressors(samples: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    out = {}
    for lang, sample in sorted(samples.items()):
        content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        out[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False,
                                             write_checksum=False, write_dict_id=False)
    return out


def _letters(text: str) -> str:
    """Lower-case words alone: shouting, digits and symbols say nothing about the language."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip()


def classify(text: str | None, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, float]:
    """Language, score (share of confidence from 0 to 1) and margin of one text."""
    data = _letters(text or "").encode("utf-8", "replace")
    if not data or not compressors:
        return UNKNOWN, 0.0, 0.0
    pieces = [PADDING + data[k : k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in compressors.items())
    best = sizes[0][0]
    margin = (sizes[1][0] - best) / best if len(sizes) > 1 else 1.0
    return sizes[0][1], min(1.0, 0.5 + 5 * margin), margin


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """Every row of ``docs`` with lang_pred, lang_score and lang_rejected added (older ones replaced).

    A null text or one without letters is ``und`` with score 0 and rejected; ties go to the language
    first in the alphabet and are rejected. Texts are read whole. All other columns pass unchanged.
    """
    added = "lang_pred string, lang_score double, lang_rejected boolean"
    docs = docs.drop("lang_pred", "lang_score", "lang_rejected")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_models()
        compressors = _compressors(samples)
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            found = [classify(t.as_py(), compressors) for t in text]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                       pa.array([f[2] <= MARGIN for f in found], pa.bool_())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *columns], [*batch.schema.names, "lang_pred", "lang_score", "lang_rejected"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.transform(in_small_batches).mapInArrow(run, f"{schema}, {added}")
