"""Updates by condition: a list of statements run in order over the site's tables, as Spark joins.

A statement sets one column in every row where another column has a value. Rows are not updated one statement
after another, nor one by one. Of a row only the values that some statement looks for decide what happens to it, so
rows that are alike in them share one case. Columns that don't act on each other are judged apart, or rows would
hardly ever be alike. A case meets all statements that match its current values at once, up to the first that changes
a value some statement looks for; from there it goes on in the next round. There are as many rounds as the
longest such chain in one case.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Columns that no statement may set, and the table each target means.
FIXED = ["id", "email", "user_id", "blog_id"]
TARGETS = {"users": "users", "blogs": "blogs", "comments": "blog_comments"}


def _fold_batch(texts: pd.Series) -> pd.Series:
    def fold(text: str) -> str:
        if not text.isascii():
            text = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")
        return text.lower().replace("ς", "σ").rstrip(" ")

    return texts.map(fold, na_action="ignore")


def fold_text(text: Column) -> Column:
    """Text as the site's database compares it: without case, accents and trailing spaces."""
    return F.pandas_udf(_fold_batch, "string")(text)


def check_statements(statements: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Add ``table_name`` and ``reason``: why a statement fails, or null."""
    text = {t: [f.name for f in tables[name].schema if f.dataType.simpleString() == "string"] for t, name in TARGETS.items()}

    def known(column: str, but: list[str] = ()) -> Column:
        names = [F.when(F.col("target") == t, F.col(column).isin([c for c in cs if c not in but])) for t, cs in text.items()]
        return F.coalesce(*names, F.lit(False))

    name = F.coalesce(*(F.when(F.col("target") == t, name) for t, name in TARGETS.items()))
    return statements.withColumn("table_name", name).withColumn("reason", F.when(name.isNull(), "unknown target")
        .when(~known("where_column"), "unknown condition column").when(~known("set_column"), "unknown column")
        .when(~known("set_column", FIXED), "column may not change"))


def _acting_together(acts: list[tuple[str, str, str]]) -> dict[tuple[str, str], str]:
    """For every (table, column) that statements look for, the name of its part: columns that act on each other share it."""
    part = {(table, column): column for table, column, _ in acts}
    for table, column, changed in acts:
        if changed is not None:
            old, new = part[table, changed], part[table, column]
            part.update({k: new for k, v in part.items() if k[0] == table and v == old})
    return part


def run_statements(statements: DataFrame, tables: dict[str, DataFrame], folder: str) -> tuple[DataFrame, DataFrame]:
    """What applies to which rows, as ``(members, applied)``, saved under ``folder``.

    ``members`` (table_name, id, part, case) has the cases of every row that a statement may match; ``applied``
    (table_name, part, case, seq, set_column, set_value) what applies to each case. ``statements`` are those without a
    reason from :func:`check_statements`. Null equals nothing.
    """
    spark = statements.sparkSession

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rules = keep(statements.select("seq", "table_name", "set_column", "set_value", "where_column", fold_text(F.col("set_value")).alias("set_key"),
                                   fold_text(F.col("where_value")).alias("key")), "folded")
    wanted = rules.select("table_name", "where_column", "key").where("key is not null").distinct()
    # a new value that no statement looks for is null: it only ends the old one
    rules = keep(rules.join(wanted.select("table_name", F.col("where_column").alias("set_column"), F.col("key").alias("set_key"), F.lit(True).alias("seen")),
                            ["table_name", "set_column", "set_key"], "left").withColumn("set_key", F.when(F.col("seen"), F.col("set_key"))), "statements")
    acts = rules.select("table_name", "where_column", "set_column").distinct().collect()  # columns, not rows
    looked_for = {(table, column) for table, column, _ in acts}
    part = _acting_together([(t, c, s if (t, s) in looked_for else None) for t, c, s in acts])

    values = spark.createDataFrame([], "table_name string, id string, row long, part string, where_column string, key string")
    for name in tables:
        keys = [F.struct(F.lit(group).alias("part"), F.lit(c).alias("where_column"), fold_text(F.col(c)).alias("key"))
                for (table, c), group in sorted(part.items()) if table == name]
        if keys:
            numbered = tables[name].select("id", F.monotonically_increasing_id().alias("row"), F.array(*keys).alias("keys"))
            values = values.union(numbered.select(F.lit(name), "id", "row", F.inline("keys")))
    alike = keep(values.join(wanted, ["table_name", "where_column", "key"], "left_semi").groupBy("table_name", "id", "row", "part").agg(
        F.sort_array(F.collect_list(F.struct("where_column", "key"))).alias("values")), "values")
    cases = keep(alike.groupBy("table_name", "part", "values").agg(F.min("row").alias("case")), "cases")
    members = keep(alike.join(cases, ["table_name", "part", "values"]).select("table_name", "id", "part", "case"), "members")

    rows = cases.select("table_name", "part", "case", F.map_from_entries("values").alias("keys"), F.lit(None).cast("long").alias("done"))
    turn, applied = 0, None
    while applied is None or applied.where("stops").limit(1).count():
        each = rows.select("*", F.explode("keys").alias("where_column", "key"))
        hits = each.join(rules, ["table_name", "where_column", "key"]).where("done is null or seq > done")
        looked = F.concat_ws(".", "table_name", "set_column").isin([f"{t}.{c}" for t, c in looked_for])
        changes = looked & ~F.col("keys")[F.col("set_column")].eqNullSafe(F.col("set_key"))
        stop = F.min(F.when(changes, F.col("seq"))).over(Window.partitionBy("table_name", "part", "case"))
        others = F.map_filter("keys", lambda k, _: k != F.col("set_column"))
        applied = keep(hits.withColumn("stop", stop).where("stop is null or seq <= stop").select(
            "table_name", "part", "case", "seq", "set_column", "set_value", F.expr("stop is not null and seq = stop").alias("stops"),
            F.when(F.col("seq") == F.col("stop"), F.when(F.col("set_key").isNull(), others).otherwise(
                F.map_concat(others, F.create_map("set_column", "set_key")))).alias("keys")), f"applied/turn={turn}")
        rows = applied.where("stops").select("table_name", "part", "case", "keys", F.col("seq").alias("done"))
        turn += 1
    return members, spark.read.parquet(f"{folder}/applied").select("table_name", "part", "case", "seq", "set_column", "set_value")


def matched_rows(members: DataFrame, applied: DataFrame) -> DataFrame:
    """How many rows each statement matched: seq, rows."""
    sizes = members.groupBy("table_name", "part", "case").agg(F.count("*").alias("rows"))
    return applied.join(sizes, ["table_name", "part", "case"]).groupBy("seq").agg(F.sum("rows").alias("rows"))


def updated_rows(members: DataFrame, applied: DataFrame) -> DataFrame:
    """Per matched row: table_name, id, the last value of every column that was set, statements and last_seq."""
    def last(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys, "set_column").agg(
            F.max_by("value", "seq").alias("value"), F.sum("n").alias("n"), F.max("seq").alias("seq"))

    of_case = last(applied.withColumnRenamed("set_value", "value").withColumn("n", F.lit(1)), "table_name", "part", "case")
    return last(members.join(of_case, ["table_name", "part", "case"]), "table_name", "id").groupBy("table_name", "id").agg(
        F.map_from_entries(F.collect_list(F.struct("set_column", "value"))).alias("new"),
        F.sum("n").alias("statements"), F.max("seq").alias("last_seq"))


def with_updates(table: DataFrame, name: str, updated: DataFrame) -> DataFrame:
    """The whole table with its new values, and the columns statements and last_seq (null where nothing matched)."""
    joined = table.join(updated.where(F.col("table_name") == name).drop("table_name"), "id", "left")
    text = {f.name for f in table.schema if f.dataType.simpleString() == "string"} - set(FIXED)
    return joined.select(*(F.when(F.map_contains_key("new", F.lit(c)), F.col("new")[c]).otherwise(F.col(c)).alias(c)
                           if c in text else F.col(c) for c in table.columns), "statements", "last_seq")
