"""Document fingerprints from spot signatures.

Very common words are anchors. Each anchor, and the start of the text, is followed by a chain of the
next content words; anchor and chain are one signature. Content words that no chain reaches, as in
other languages, code, tables and word lists, are cut into pieces at words chosen by their hash, and
each piece is a signature too: every content word counts, and an edit changes only the signatures
around it. A document's fingerprint is its set of signature hashes. Only documents whose sets have
similar sizes can be alike, so sets are compared within size classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import global_positions

#: Anchors: very common words of English, Spanish, French and German.
ANCHORS = """
the of and to in is that for it as was with be by on are this from at or
de la que el en y los se del las un por con una su para es al lo
le et les des du une dans qui est pour pas au sur ne ce il elle
der die und den von zu das mit sich auf ist im dem nicht ein eine als
""".split()
#: Content words in a chain.
CHAIN = 2
#: Beyond the chains, one word in so many starts a piece.
PIECE = 4
#: Least Jaccard likeness of near duplicates.
SIMILARITY = 0.8


def with_signatures(docs: DataFrame, text: Column, name: str) -> DataFrame:
    """Add the sorted distinct signature hashes of a text, an array of 32-bit numbers.

    Texts with words but without any content word have one signature, of all their words. Null and
    empty texts and texts of symbols alone have none. Built in steps, so that Spark runs each pattern
    over a text once although its result is used twice.
    """
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    anchors = f" (?=(?:{'|'.join(dict.fromkeys(ANCHORS))}) )"
    marked = F.concat(F.lit("~"), F.regexp_replace(F.concat(F.lit(" "), F.col("_plain"), F.lit(" ")), anchors, "~"))
    skipped = r"(?:~[^ ~]+)*+"
    spots = F.regexp_extract_all(
        "_marked", F.lit(rf"~(?=([^ ~]*{skipped}(?: ++[^ ~]++{skipped}){{1,{CHAIN}}}))"), F.lit(1))
    chains = F.transform(spots, lambda s: F.crc32(F.regexp_replace(s, "~[^ ~]+", "")))
    # what follows a chain up to the next anchor; a lone ~ parts one such stretch from the next
    beyond = F.regexp_extract_all("_marked", F.lit(rf"~[^ ~]*+(?: [^ ~]++){{{CHAIN}}}( [^ ~][^~]*+)"), F.lit(1))
    cut = F.array_join(F.transform(F.split(F.array_join(beyond, " ~"), " "), lambda w: F.concat(
        F.when(F.crc32(w) % PIECE == 0, "~").otherwise(" "), w)), "")
    pieces = F.transform(F.regexp_extract_all(cut, F.lit("[^ ~]++(?: [^ ~]++)*+"), F.lit(0)), lambda s: F.crc32(s))
    return docs.withColumn("_plain", plain).withColumn("_marked", marked).withColumn("_found", F.concat(chains, pieces)).withColumn(
        name, F.when(F.size("_found") > 0, F.array_sort(F.array_distinct("_found"))).when(
            F.col("_plain") != "", F.array(F.crc32("_plain"))).otherwise(F.array().cast("array<bigint>"))
    ).drop("_plain", "_marked", "_found")


def as_text(signature_set: Column) -> Column:
    """The fingerprint as text: the sorted hashes in hexadecimal."""
    return F.array_join(F.transform(signature_set, lambda x: F.hex(x)), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two signature sets; two empty sets are alike (1)."""
    both = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - both
    return F.when(total == 0, 1.0).otherwise(both / total)


def next_pairs(docs: DataFrame) -> DataFrame:
    """doc_id, the next doc_id in descending order (the first after the last), and a third of n_chars."""
    places = global_positions(
        docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars")), [F.desc("doc_id")])
    total = places.agg(F.max("pos")).first()[0] or 1
    after = places.select(F.col("doc_id").alias("next_id"), (F.when(F.col("pos") == 1, total).otherwise(F.col("pos") - 1)).alias("pos"))
    return places.join(after, "pos").select("doc_id", "next_id", F.floor(F.col("n_chars") / 3).cast("int").alias("third"))


def fingerprints_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy, and measure how alike they and the next text are.

    The edited copy has the last third of its characters replaced by the start of the next
    document's text. Returns doc_id, n_chars, edited, own, changed and following (signature sets).
    doc_id must name one document; a null text counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = next_pairs(docs)
    # both joins deal the texts out by the same key, so Spark shuffles them once
    after = texts.join(pairs.withColumnRenamed("doc_id", "before_id"), F.col("doc_id") == F.col("next_id"))
    heads = with_signatures(after, F.col("text"), "following").select(
        F.col("before_id").alias("doc_id"), "third", F.col("text").substr(F.lit(1), F.col("third")).alias("head"), "following")
    n = F.length("text")
    both = texts.join(heads, "doc_id").select(
        "doc_id", "text", "following", n.cast("long").alias("n_chars"),
        F.concat(F.col("text").substr(F.lit(1), n - F.col("third")), F.col("head")).alias("edited"))
    return with_signatures(with_signatures(both, F.col("text"), "own"), F.col("edited"), "changed").drop("text")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Pairs of alike fingerprints, and which documents have each fingerprint.

    Returns pairs (a, b, likeness) between the smallest doc_ids of equal fingerprints, and members
    (doc_id, class_id). Copies are never paired one by one. Sets meet within classes of similar size on
    their first hashes: of n hashes, the first n - ceil(similarity * n) + 1 must hold a shared one.
    Documents without signatures are alone.
    """
    sets = with_signatures(docs.select("doc_id", "text"), F.col("text"), "set").select(
        "doc_id", "set", as_text(F.col("set")).alias("print"))
    classes = sets.groupBy("print").agg(F.min("doc_id").alias("class_id"), F.first("set").alias("set"))
    members = sets.join(classes.drop("set"), "print").select(
        "doc_id", F.when(F.col("print") == "", F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))
    n = F.size("set")
    kind = F.floor(F.log(n) / F.log(F.lit(1 / similarity))).cast("int")
    shown = F.slice("set", F.lit(1), n - F.ceil(n * F.lit(similarity) - 1e-9).cast("int") + 1)
    keyed = classes.where(n > 0).select("class_id", n.alias("n"), kind.alias("kind"), F.explode(shown).alias("hash"))
    # a partner has the same size class or the one below, counted from the larger set
    large = keyed.select(F.col("class_id").alias("a"), F.col("n").alias("n_a"), "hash",
                         F.explode(F.array("kind", F.col("kind") - 1)).alias("kind"))
    small = keyed.select(F.col("class_id").alias("b"), F.col("n").alias("n_b"), "hash", "kind")
    meet = large.join(small, ["kind", "hash"]).where(
        (F.col("n_b") >= F.col("n_a") * similarity - 1e-9) & ((F.col("n_a") > F.col("n_b")) | (
            (F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b"))))).select("a", "b").distinct()
    own = classes.select("class_id", "set")
    scored = meet.join(own.toDF("a", "set_a"), "a").join(own.toDF("b", "set_b"), "b").select(
        "a", "b", likeness(F.col("set_a"), F.col("set_b")).alias("likeness"))
    return scored.where(F.col("likeness") >= similarity), members
