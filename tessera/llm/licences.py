"""Licence statements in documents, found by a passage classifier and confirmed by templates.

Passages are the lines of a paragraph and groups of neighbouring lines, so wrapped notices are seen
whole. A sparse multinomial logistic regression on word 1- and 2-grams names a passage's licence
family. It learns from the templates below with words left out, from notices that name no known
licence, and from ordinary text. Its answer counts only when the passage also holds most of one of
the family's templates, all words that tell the family, and none that tells a relative of it. A
passage that reads like a licence but is too uncertain or is not confirmed is ``unknown``. How certain
an answer must be is measured on notices of families that a trial model has not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.sampling import first_by_hash

#: Licence families and how their notices usually read. Words in capitals tell the family: a passage
#: without them is not confirmed.
TEMPLATES = {
    "AGPL": ["this work is licensed under the GNU AFFERO general public license version 3",
             "you can redistribute it and or modify it under the terms of the GNU AFFERO general public license",
             "licensed under AGPL", "AGPL license"],
    "Apache-2.0": ["licensed under the APACHE license version 2.0", "APACHE LICENSE", "license APACHE 2.0",
                   "you may not use this file except in COMPLIANCE with the license"],
    "BSD": ["REDISTRIBUTION and use in source and BINARY forms with or without modification are permitted",
            "released under the BSD license", "BSD LICENSE", "license BSD"],
    "CC0": ["licensed under CC0 1.0 universal", "released under CC0", "CC0 license",
            "has WAIVED all copyright and related or neighboring rights to this work"],
    "GPL": ["this work is licensed under the GNU GENERAL public license version 3",
            "you can redistribute it and or modify it under the terms of the GNU GENERAL public license",
            "licensed under GPL", "GPL license"],
    "ISC": ["released under the ISC license", "ISC LICENSE", "license ISC",
            "permission to use copy modify and or distribute this software for any PURPOSE with or without FEE is hereby granted"],
    "LGPL": ["this work is licensed under the GNU LESSER general public license version 3",
             "you can redistribute it and or modify it under the terms of the GNU LESSER general public license",
             "licensed under LGPL", "LGPL license"],
    "MIT": ["released under the MIT license", "MIT LICENSE", "license MIT",
            "permission is hereby granted free of CHARGE to any person obtaining a copy of this software"],
    "MPL-2.0": ["this source code form is subject to the terms of the MOZILLA public license v 2.0",
                "licensed under the MOZILLA public license version 2.0", "license MPL 2.0"],
    "Proprietary": ["ALL RIGHTS RESERVED", "UNAUTHORIZED copying of this file is strictly PROHIBITED"],
}
#: Conditions of Creative Commons licences, short and in full, and the licences that combine them.
CONDITIONS = {"nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives"}
for _parts in ([], ["nc"], ["sa"], ["nd"], ["nc", "sa"], ["nc", "nd"]):
    _short, _full = " ".join(_parts).upper(), " ".join(CONDITIONS[x] for x in _parts).upper()
    TEMPLATES["-".join(["CC-BY", *_parts]).upper()] = [" ".join(text.split()) for text in (
        f"licensed under CC BY {_short} 4.0", f"license CC BY {_short}",
        f"licensed under a creative COMMONS ATTRIBUTION {_full} 4.0 international license")]
#: Words that tell a relative of the family.
RELATIVES = {"GPL": ["lesser", "affero", "lgpl", "agpl"], "LGPL": ["affero"]} | {
    family: [word for short, full in CONDITIONS.items() if short.upper() not in family.split("-") for word in (short, full)]
    for family in TEMPLATES if family.startswith("CC-BY")}
NONE, UNKNOWN = "none", "unknown"
#: Notices that name no licence, as those of unknown licences read without the name.
NAMELESS = ["this work is licensed under the license version 1.0", "released under the public license",
            "distributed under the terms of the license agreement", "use of this software is governed by the license",
            "you may use copy and redistribute this software under the following license"]
#: Ordinary sentences with words that licences use too.
EVERYDAY = ["all the tables were reserved for the evening", "a seat was reserved for her", "he was quiet and reserved",
            "he lost his driving license last year", "the bar applied for a license to sell wine",
            "the city licensed more taxis", "they fought for equal rights and human rights", "all children have rights",
            "she asked for permission to leave", "with the permission of her parents", "the court heard a copyright case",
            "he was caught copying the homework", "the guard stopped an unauthorized visitor",
            "taxes redistribute income to the poor"]
#: Words of which every template holds some; a passage without any cannot match a template.
CUES = (r"(?i)\b(?:licen[cs]e[ds]?|redistribut\w+|permission|reserved|rights|copyright|copying|unauthorized|cc0|"
        r"[al]?gpl(?:v?[0-9.]+)?)\b")
#: Words that make a text unfit as an example of ordinary text.
LEGAL = r"(?i)licen[cs]|redistribut|permi(?:ssion|tted)|all rights|unauthori[sz]ed|copyright|gpl|cc0|creative commons"
#: Share of a template's words that confirms it.
CONFIRMED = 0.7
#: Words of a notice at most: between the outer lines of a group, and taken from each of these.
SPAN = 24
#: Documents the model takes ordinary text from, characters taken of each, and variants of each template.
ORDINARY, EXCERPT, VARIANTS = 2_000, 300, 40


def _words(text: Column) -> Column:
    """Lower-case words; version numbers apart from names, and names of conditions as one word."""
    plain = F.regexp_replace(F.lower(text), r"\b([al]?gpl)v?(?=[0-9])", "$1 ")
    plain = F.regexp_replace(plain, r"\b(non|share|no)[ -](?=commercial|alike|deriv)", "$1")
    plain = F.regexp_replace(F.regexp_replace(plain, r"\bnoderiv\w*", "noderivatives"), r"\blicence", "license")
    return F.filter(F.split(plain, r"[^\p{L}\p{N}.]+|[.]+(?=[^\p{L}\p{N}]|$)"), lambda w: w != "")


def _grams(words: Column) -> Column:
    pairs = F.transform(words, lambda w, k: F.concat_ws(" ", w, F.get(words, k + 1)))
    return F.array_distinct(F.concat(words, pairs))


def passages(docs: DataFrame) -> DataFrame:
    """Lines and groups of neighbouring lines that hold a cue word.

    Returns doc_id, part (one number for each paragraph of each row), first and last (line numbers in
    the paragraph), words, and two shorter passages, without the last and without the first line:
    upper and lower, which are empty where they hold no cue. Lines without letters and digits part
    paragraphs.
    """
    plain = F.regexp_replace("text", r"\r\n?|[\x0B\f\x85\u2028\u2029]", "\n")
    blocks = docs.where(F.col("text").rlike(CUES)).select(
        "doc_id", F.explode(F.split(plain, r"\n(?:[^\p{L}\p{N}\n]*+\n)++")).alias("block")).where(F.col("block").rlike(CUES))
    lines = blocks.select("doc_id", F.monotonically_increasing_id().alias("part"), F.transform(
        F.split("block", "\n"), lambda x: F.struct(_words(x).alias("words"), x.rlike(CUES).alias("cue"))).alias("lines"))
    n = F.size("lines")

    def group(first: Column, last: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"), F.slice("lines", first + 1, last - first + 1).alias("lines"))

    def within(g: Column) -> Column:
        inner = F.slice(g["lines"], F.lit(2), F.greatest(F.size(g["lines"]) - 2, F.lit(0)))
        return F.exists(g["lines"], lambda x: x["cue"]) & (
            F.aggregate(inner, F.lit(0), lambda total, x: total + F.size(x["words"])) <= SPAN)

    groups = F.flatten(F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.filter(F.transform(
        F.sequence(i, F.least(i + SPAN + 1, n - 1)), lambda j: group(i, j)), within)))
    found = lines.select("doc_id", "part", F.inline(groups))
    size = F.size("lines")
    # of the outer lines of a group only the ends that meet the others can belong to its notice
    words = F.transform("lines", lambda x, k: F.when((size > 1) & (k == 0), F.slice(
        x["words"], F.greatest(F.size(x["words"]) - SPAN + 1, F.lit(1)), F.lit(SPAN))).when(
        (size > 1) & (k == size - 1), F.slice(x["words"], 1, SPAN)).otherwise(x["words"]))

    def shorter(start: int) -> Column:
        cue = F.exists(F.slice("lines", F.lit(start), size - 1), lambda x: x["cue"])
        return F.when(cue, F.flatten(F.slice("parts", F.lit(start), size - 1))).otherwise(F.array().cast("array<string>"))

    return found.withColumn("parts", words).select(
        "doc_id", "part", "first", "last", F.flatten("parts").alias("words"), shorter(1).alias("upper"), shorter(2).alias("lower"))


def _telling(template: str) -> list[str]:
    return [word.lower() for word in template.split() if word.isupper()]


def _fit(train: DataFrame, names: list[str]) -> PipelineModel:
    label = (F.array_position(F.array(*map(F.lit, names)), F.col("family")) - 1).cast("double")
    return Pipeline(stages=[
        CountVectorizer(inputCol="grams", outputCol="features", vocabSize=3000, minDF=3, binary=True),
        LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.9, maxIter=40)]).fit(
            train.withColumn("label", label))


def _sure(scored: DataFrame) -> DataFrame:
    return scored.withColumn("sure", F.array_max(vector_to_array("probability")))


def _least_certainty(train: DataFrame) -> float:
    """The probability that best parts notices of known families from those of families never seen.

    A trial model learns without every third family and without a quarter of the other examples. These
    are then scored, and only those count that a template confirms, for the others are unknown at any
    probability. Where no strange notice passes that far, one in fifty known ones may be lost.
    """
    strange = F.col("family").isin(list(TEMPLATES)[::3])
    later = F.col("k") % 4 == 3
    names = [NONE, UNKNOWN, *[x for n, x in enumerate(TEMPLATES) if n % 3]]
    trial = _fit(train.where(~strange & ~later), names)
    held_out = train.where(F.col("family").isin(*TEMPLATES) & (strange | later)).withColumn("stranger", strange)
    nothing = F.array().cast("array<string>")
    scored = _sure(trial.transform(held_out)).where("prediction > 1").withColumns({
        "family": F.element_at(F.array(*map(F.lit, names)), F.col("prediction").cast("int") + 1), "upper": nothing, "lower": nothing})
    seen = sorted((r["sure"], r["stranger"]) for r in scored.where(_confirmed(F.col("family"))).select("sure", "stranger").collect())
    known = [score for score, stranger in seen if not stranger]
    strangers = len(seen) - len(known)
    cut = known[len(known) // 50] if known else 0.5
    best = gain = 0.0
    for (score, stranger), (following, _) in zip(seen, seen[1:]):
        gain += 1 / strangers if stranger else -1 / len(known)
        if gain > best and following > score:
            best, cut = gain, (score + following) / 2
    return cut


def fit_families(spark: SparkSession, docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier and how certain it must be; an empty corpus leaves only the texts above to learn from."""
    examples = [(family, text, k) for family, texts in (TEMPLATES | {UNKNOWN: NAMELESS, NONE: EVERYDAY}).items()
                for text in texts for k in range(VARIANTS)]
    # every other notice stands in running text
    rows = [(family, text.lower() + (" " + EVERYDAY[k % len(EVERYDAY)] if k % 2 else ""), _telling(text), k)
            for family, text, k in examples]
    # without its telling words a notice would be one of a relative
    noisy = F.filter(_words(F.col("text")), lambda w: (F.col("k") == 0) | F.array_contains("telling", w) | (
        F.pmod(F.xxhash64(w, "k"), F.lit(8)) != 0))
    given = spark.createDataFrame(rows, "family string, text string, telling array<string>, k int").coalesce(1).select(
        "family", "k", noisy.alias("words"))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    drawn = first_by_hash(docs.select("text").where("text <> ''"), F.col("text"), ORDINARY).select(
        F.col("text").substr(start, F.lit(EXCERPT)).alias("text")).where(~F.col("text").rlike(LEGAL)).collect()
    ordinary = spark.createDataFrame(drawn, "text string").select(
        F.lit(NONE).alias("family"), F.lit(0).alias("k"), _words(F.col("text")).alias("words"))
    train = given.union(ordinary).select("family", "k", "words", _grams(F.col("words")).alias("grams")).coalesce(1).cache()
    model = _fit(train, [NONE, UNKNOWN, *TEMPLATES]), _least_certainty(train)
    train.unpersist()
    return model


def _confirmed(family: Column) -> Column:
    """Whether a passage holds one of the family's templates and would not with a line less."""
    def entry(name: str) -> Column:
        forms = [F.struct(F.array(*[F.lit(w) for w in dict.fromkeys(text.lower().split())]).alias("words"),
                          F.array(*map(F.lit, _telling(text))).alias("telling"))
                 for text in TEMPLATES[name]]
        return F.array(*forms)

    def holds(words: Column, form: Column) -> Column:
        share = F.size(F.array_intersect(words, form["words"])) / F.size(form["words"])
        return (share >= CONFIRMED) & (F.size(F.array_except(form["telling"], words)) == 0)

    forms = F.element_at(F.create_map(*[x for name in TEMPLATES for x in (F.lit(name), entry(name))]), family)
    others = F.element_at(F.create_map(*[x for name, words in RELATIVES.items() for x in (
        F.lit(name), F.array(*map(F.lit, words)).cast("array<string>"))]), family)
    return F.coalesce(F.exists(forms, lambda form: holds(F.col("words"), form) & ~holds(F.col("upper"), form) & ~holds(
        F.col("lower"), form)), F.lit(False)) & ~F.coalesce(F.arrays_overlap("words", others), F.lit(False))


def _count_apart(spans: Column) -> Column:
    """How many statements sorted (family, first, last) spans make; those of a family that share lines are one."""
    start = F.struct(F.lit("").alias("family"), F.lit(-1).alias("reach"), F.lit(0).alias("n"))

    def take(seen: Column, span: Column) -> Column:
        same = (seen["family"] == span["family"]) & (span["first"] <= seen["reach"])
        return F.struct(span["family"].alias("family"), F.when(same, F.greatest(seen["reach"], span["last"])).otherwise(
            span["last"]).alias("reach"), (seen["n"] + F.when(same, 0).otherwise(1)).alias("n"))

    return F.aggregate(spans, start, take, lambda seen: seen["n"])


def scan_licences(docs: DataFrame, fitted: tuple[PipelineModel, float]) -> DataFrame:
    """One row per document: doc_id, licences (sorted families), unknown and statements (counts).

    The whole text is looked at. A group of lines is named only if it matches a template that it would
    not match with a line less. Documents without licence statements, and null and empty texts, have
    an empty list. Rows with equal doc_ids are reported as one document.
    """
    model, certain = fitted
    names = F.array(*map(F.lit, [NONE, UNKNOWN, *TEMPLATES]))
    scored = _sure(model.transform(passages(docs).withColumn("grams", _grams(F.col("words"))))).withColumn(
        "family", F.element_at(names, F.col("prediction").cast("int") + 1)).where(F.col("family") != NONE)
    named = F.when(_confirmed(F.col("family")) & (F.col("sure") >= certain), F.col("family")).otherwise(UNKNOWN)
    spans = scored.select("doc_id", "part", F.struct(named.alias("family"), "first", "last").alias("span")).groupBy(
        "doc_id", "part").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    known = F.filter("spans", lambda s: s["family"] != UNKNOWN)
    lines = F.array_distinct(F.flatten(F.transform("known", lambda s: F.sequence(s["first"], s["last"]))))
    other = F.filter("spans", lambda s: (s["family"] == UNKNOWN) & ~F.arrays_overlap(F.sequence(s["first"], s["last"]), "lines"))
    found = spans.withColumn("known", known).withColumn("lines", lines).select(
        "doc_id", F.transform("known", lambda s: s["family"]).alias("families"),
        _count_apart(F.col("known")).alias("named"), _count_apart(other).alias("unknown"))
    nothing = docs.select("doc_id", F.array().cast("array<string>").alias("families"), F.lit(0).alias("named"), F.lit(0).alias("unknown"))
    return nothing.union(found).groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("families")))).alias("licences"),
        F.sum("unknown").alias("unknown"), F.sum(F.col("named") + F.col("unknown")).alias("statements"))
