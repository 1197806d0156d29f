"""Personal data and secrets: generous candidates, judged by gradient-boosted trees.

Generators propose spans. Spans whose own form proves them (an address, a card number with a right
check digit) always stay, and so do numbers in a national phone or identity format or after a word
such as ``phone``. The rest, such as numbers in unknown formats and random-looking strings, are
judged by boosted trees on format and context; the cut-off is the lowest score that keeps the wanted
precision on spans the trees have not seen. All of it runs on Spark's own expressions.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAIL = r"[A-Za-z0-9._%+-]"
_KEY = r"[A-Za-z0-9/_+-]"
#: Phone numbers of the United States, France, Spain and Britain, and United States social security numbers.
_NATIONAL = (r"(?:(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?:[\x20.-][0-9]{2}){4}"
             r"|[6-9][0-9]{2}(?:\x20[0-9]{2}){3}|0[0-9]{2}\x20[0-9]{4}\x20[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9]|[.-][0-9])")
#: Kind and pattern of each generator, in the order that results list them. A guard lets a match start only
#: where its run of characters starts or the last match ended: the same matches, but in linear time.
GENERATORS = {
    "email": rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": rf"(?<!{_KEY})(?={_KEY}*[0-9])(?={_KEY}*[A-Za-z]){_KEY}{{14,}}+",
    "number": rf"(?<![0-9.+-])(?:{_NATIONAL}|[0-9(][0-9]*+(?:[\x20().-]{{1,2}}[0-9]++){{2,6}})",
}
PROVEN = ("email", "ip", "card", "phone")
#: A value given to one of these names is taken for a secret when the trees learn.
_NAMED = r"(?i)(?:password|passwd|pwd|token|secret|api.?key|access.?key)\W{1,5}$"
#: Words that announce a phone or identity number, and dates, which such words do not make private.
_CALLED = (r"(?i)(?<!\p{L})(?:(?:tele|cell|smart)?phone|t[eé]l[eé]phone|telefon|tel[eé]fono|t[eé]l|call|dial|fax|mobile?|m[oó]vil|cell"
           r"|whatsapp|sms|ssn|social security|passport|tax id|dni|nif)(?!\p{L})[^0-9\n]*$")
_DATE = r"^(?:(?:19|20)[0-9]{2}[\x20.-][0-9]{1,2}[\x20.-][0-9]{1,2}|[0-9]{1,2}[\x20.-][0-9]{1,2}[\x20.-](?:19|20)[0-9]{2})(?![0-9])"
#: Amounts: digits in groups of three, of which the first is shorter or the last is 000.
_AMOUNT = r"^(?:[0-9]{1,2}(?:[\x20.][0-9]{3})+|[0-9]{3}(?:[\x20.][0-9]{3})*[\x20.]000)$"
_ISSUED = r"^(?:AKIA|ASIA|ghp_|sk-|xox)"
CONTEXT = 24
#: Candidates that the trees learn from, and the precision that the cut-off must keep.
SAMPLE, PRECISION = 6_000, 0.9


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _proof(kind: Column, match: Column) -> Column:
    """Whether a base match passes its kind's own test."""
    n = F.length(_digits(match))
    small = F.forall(F.split(match, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    return (F.when(kind == "email", True).when(kind == "ip", small)
            .when(kind == "card", n.between(13, 19) & F.call_function("luhn_check", _digits(match)))
            .when(kind == "phone", n.between(9, 15)).otherwise(False))


def _announced(kind: Column, match: Column, before: Column) -> Column:
    """Whether a number's format or the words before it show that it is a phone or identity number."""
    called = before.rlike(_CALLED) & F.length(_digits(match)).between(7, 15) & ~match.rlike(_DATE) & ~match.rlike(_AMOUNT)
    return (kind == "number") & (match.rlike(f"^{_NATIONAL}$") | called)


def _beside_proven(spans: DataFrame) -> DataFrame:
    """``spans`` without the numbers that overlap a proven span."""
    by_key = Window.partitionBy("key")
    reach = F.max(F.when(F.col("proven"), F.col("end"))).over(by_key.orderBy("start"))
    following = F.min(F.when(F.col("proven"), F.col("start"))).over(by_key.orderBy(F.desc("start")))
    overlaps = F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    return spans.withColumn("_overlaps", overlaps).where((F.col("kind") != "number") | ~F.col("_overlaps")).drop("_overlaps")


def candidates(docs: DataFrame) -> DataFrame:
    """All spans the generators propose: key, kind, start, end, match, before, after and proven.

    ``docs`` has key and text; rows with equal keys must have equal texts. Positions count code
    points and ends are exclusive. Each kind's matches are the leftmost ones that do not overlap.
    Numbers that overlap a proven span are left out.
    """
    kinds = []
    for kind, pattern in GENERATORS.items():
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        kinds.append(F.struct(F.lit(kind).alias("kind"), found.alias("found"),
                              F.when(F.size(found) > 0, F.split("text", pattern, -1)).alias("gaps")))
    by_kind = docs.where(F.col("text").rlike(r"[0-9@]")).select("key", F.inline(F.array(*kinds))).where(F.size("found") > 0)
    one = by_kind.select("key", "kind", "gaps", F.posexplode("found").alias("n", "match")).select(
        "key", "kind", "n", "match", F.get("gaps", "n").alias("gap"),
        F.substring(F.get("gaps", F.col("n") + 1), 1, CONTEXT).alias("after"))
    one = one.select("key", "kind", "n", "match", "after", F.length("gap").alias("skipped"),
                     F.expr(f"right(gap, {CONTEXT})").alias("before")).distinct()
    end = F.sum(F.col("skipped") + F.length("match")).over(Window.partitionBy("key", "kind").orderBy("n"))
    return _beside_proven(one.withColumn("end", end).select(
        "key", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match", "before", "after",
        _proof(F.col("kind"), F.col("match")).alias("proven")))


def _features(spans: DataFrame) -> DataFrame:
    """Format and context numbers, without the names that the training marks go by."""
    match, length = F.col("match"), F.length("match")
    share = {name: F.length(F.regexp_replace(match, f"[^{of}]", "")) / length for name, of in
             (("digit", "0-9"), ("upper", "A-Z"), ("lower", "a-z"), ("hex", "0-9a-f"), ("vowel", "aeiouAEIOU"))}
    numbers = share | {
        "long": length.cast("double"), "varied": F.size(F.array_distinct(F.split(match, ""))) / length,
        "turns": (F.size(F.split(match, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")) - 1) / length,
        "given": F.col("before").rlike("[=:]\\W*$").cast("double"), "quoted": F.col("after").rlike("^[\"']").cast("double"),
        "spaced": F.col("before").rlike("\\s$").cast("double")}
    named = spans.withColumns({f"f_{k}": F.coalesce(v, F.lit(0.0)) for k, v in numbers.items()})
    return VectorAssembler(inputCols=[f"f_{k}" for k in numbers], outputCol="features").transform(named).drop(
        *[f"f_{k}" for k in numbers])


def fit_judge(spans: DataFrame) -> tuple[Model, float] | None:
    """Boosted trees and their cut-off, from at most SAMPLE candidates (the first by hash).

    Proven spans, announced numbers, issued key formats and values given to a secret's name are marked
    as private, all other candidates as not. Without both marks there is nothing to learn and no judge.
    """
    private = F.col("proven") | _announced(F.col("kind"), F.col("match"), F.col("before")) | F.col("before").rlike(_NAMED) | F.col("match").rlike(_ISSUED)
    drawn = spans.select("match", "before", "after", private.cast("double").alias("label"),
                         F.xxhash64("key", "kind", "start").alias("h"))
    # hashes are spread evenly: this many smallest ones hold the sample, so tasks send few rows more
    share = min(1.0, (2 * SAMPLE + 100) / max(1, spans.count()))
    drawn = drawn.where(F.col("h") <= min(int(share * 2**64) - 2**63, 2**63 - 1)).orderBy("h").limit(SAMPLE)
    rows = drawn.collect()  # short strings, SAMPLE of them at most
    if len({r["label"] for r in rows}) < 2:
        return None
    drawn = _features(spans.sparkSession.createDataFrame(rows, drawn.schema).coalesce(1)).cache()
    judge = GBTClassifier(maxIter=8, maxDepth=4, seed=7).fit(drawn.where("h % 4 <> 0"))
    seen = sorted(((r[0], r[1]) for r in judge.transform(drawn.where("h % 4 = 0")).select(
        vector_to_array("probability")[1], "label").collect()), reverse=True)
    drawn.unpersist()
    right, cut = 0.0, 1.01
    for n, (score, label) in enumerate(seen, start=1):
        right += label
        if right / n >= PRECISION:
            cut = score
    return judge, max(cut, 0.5)


def private_spans(spans: DataFrame, judge: tuple[Model, float] | None) -> DataFrame:
    """The spans to redact: key, kind, start, end, proven. Base kinds stay only when proven."""
    certain = F.col("proven") | _announced(F.col("kind"), F.col("match"), F.col("before"))
    chosen = spans.where(certain).select("key", "kind", "start", "end", "proven")
    if judge is None:
        return chosen
    model, cut = judge
    doubted = _features(spans.where(~F.col("kind").isin(*PROVEN) & ~certain))
    added = model.transform(doubted).where(vector_to_array("probability")[1] >= cut)
    return chosen.union(added.select("key", "kind", "start", "end", "proven"))


def with_key(docs: DataFrame) -> DataFrame:
    """Add the key that spans go by. Equal rows share it, and null ids have one too."""
    return docs.withColumn("key", F.xxhash64("doc_id", "text"))


def find_private_data(docs: DataFrame, folder: str) -> DataFrame:
    """Spans to redact in ``docs`` (key, doc_id, text). Candidates are kept under ``folder``."""
    candidates(docs.select("key", "text")).write.parquet(folder)
    spans = docs.sparkSession.read.parquet(folder)
    return private_spans(spans, fit_judge(spans))


def redact(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with every private span replaced by its kind in square brackets; all rows stay.

    Overlapping spans become one, named after its first. Null and empty texts stay as they are, and
    so do all other columns, except that n_chars, where there is one, follows the new text.
    """
    columns, keyed = docs.columns, docs.withColumn("_span_key", F.xxhash64("doc_id", "text"))
    spans = find_private_data(keyed.select(F.col("_span_key").alias("key"), "text"), folder)
    order = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind")
    reach = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    islands = spans.withColumn("reach", reach).withColumn("opens", (F.col("start") >= F.col("reach")).cast("int"))
    islands = islands.withColumn("island", F.sum("opens").over(order)).groupBy("key", "island").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("reach").alias("from"), F.min_by("kind", "start").alias("kind"))
    cuts = islands.groupBy(F.col("key").alias("_span_key")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "from", "kind"))).alias("_cuts"))
    text = F.col("text")
    parts = F.transform("_cuts", lambda c: F.concat(
        text.substr((c["from"] + 1).cast("int"), (c["start"] - c["from"]).cast("int")), F.lit("["), c["kind"], F.lit("]")))
    tail = text.substr((F.element_at("_cuts", -1)["end"] + 1).cast("int"), F.length(text))
    out = keyed.join(cuts, "_span_key", "left").withColumn(
        "text", F.when(F.col("_cuts").isNull(), text).otherwise(F.concat(F.array_join(parts, ""), tail)))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.when(F.col("_cuts").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(
            docs.schema["n_chars"].dataType))
    return out.select(*columns)
