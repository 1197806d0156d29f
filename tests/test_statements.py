"""Updates by condition against running them one by one."""

from __future__ import annotations

import unicodedata

import pytest

from tessera.operators import statements as st
from tessera.plans import changes as plans
from tessera.sources.tables import SCHEMAS

SHOWN = ["name", "image", "user_name", "user_image", "summary", "content"]


def fold(text):
    text = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")
    return text.lower().rstrip(" ")


@pytest.fixture(scope="module")
def chained(spark, scratch):
    """Made-up tables and statements in which some conditions match what earlier statements wrote."""
    root = f"{scratch}/chained"
    users = [("u1", "a@x", "p", False, "Ann", None, 1.0), ("u2", "b@x", "p", False, "ÁNN ", "i", 1.0), ("u3", "c@x", "p", True, "Bob", "", 1.0)]
    blogs = [("b1", "u1", "Ann", "", "t", "s", "c", 1.0)]
    comments = [("c1", "b1", "u1", "Ann", "", "hello", 1.0), ("c2", "b1", "u3", "Bob", "", "x' OR '1'='1", 1.0)]
    rows = [("users", "name", "Bob", "name", "ann"), ("users", "image", "new", "name", "BÓB  "), ("users", "name", "Cid", "id", "u1"),
            ("users", "name", "Dan", "name", "cid"), ("users", "name", "Eve", "name", "bob"), ("users", "email", "z", "name", "eve"),
            ("users", "nothing", "z", "name", "eve"), ("users", "name", "z", "created_at", "1.0"), ("posts", "name", "z", "name", "eve"),
            ("comments", "content", "gone", "content", "X' or '1'='1"), ("comments", "user_name", "Q", "blog_id", "B1"),
            ("blogs", "name", "t ", "name", "T"), ("users", "image", "last", "image", "NEW"), ("users", "image", "none", "image", "")]
    for name, data in {"users": users, "blogs": blogs, "blog_comments": comments,
                       "update_statements": [(k, *r) for k, r in enumerate(rows)]}.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("which", ["chained", "sf"])
def test_statements_equal_running_them_one_by_one(spark, request, scratch, which):
    root = request.getfixturevalue(which)
    tables = {n: {r["id"]: r.asDict() for r in spark.read.parquet(f"{root}/{n}.parquet").collect()} for n in st.TARGETS.values()}
    text = {n: {c for r in rows.values() for c, v in r.items() if isinstance(v, str)} for n, rows in tables.items()}
    keys = {(n, c): {i: fold(r[c]) for i, r in rows.items() if r[c] is not None} for n, rows in tables.items() for c in text[n]}
    met, report = {}, {}
    for s in spark.read.parquet(f"{root}/update_statements.parquet").orderBy("seq").collect():
        name = st.TARGETS.get(s["target"])
        if not name or s["where_column"] not in text[name] or s["set_column"] not in text[name] - set(st.FIXED):
            report[s["seq"]] = None
            continue
        value = fold(s["where_value"])
        hit = [i for i, k in keys[name, s["where_column"]].items() if k == value]
        for i in hit:
            tables[name][i][s["set_column"]] = s["set_value"]
            keys[name, s["set_column"]][i] = fold(s["set_value"])
            n, _ = met.get((name, i), (0, 0))
            met[name, i] = (n + 1, s["seq"])
        report[s["seq"]] = len(hit)
    folder = f"{scratch}/statements-{which}"
    found = plans.apply_update_statements(spark, root, folder).collect()
    assert {(r["table_name"], r["id"]): tuple(r)[2:] for r in found} == {
        (n, i): (*(tables[n][i].get(c) for c in SHOWN), *met[n, i]) for n, i in met}
    assert len(found) == len(met) > 0
    log = spark.read.parquet(f"{folder}/report").collect()
    assert {r["seq"]: r["rows"] for r in log} == report and all((r["rows"] is None) == (r["reason"] is not None) for r in log)
    for name, rows in tables.items():
        assert spark.read.parquet(f"{folder}/tables/{name}").count() == len(rows)


def test_alike_rows_are_judged_once(spark, scratch):
    """Made-up comments by one user on many blogs: what their other columns hold does not matter."""
    comments = spark.range(500).selectExpr("cast(id as string) as id", "concat('b', id) as blog_id", "'u' as user_id", "'Ann' as user_name")
    rules = [(k, "user_name", f"n{k}", "user_id", "U") for k in range(20)] + [(20, "user_name", "last", "user_name", "N19"),
             (21, "user_image", "i", "blog_id", "b7")]
    statements = spark.createDataFrame([(k, "blog_comments", *r) for k, *r in rules],
                                       "seq long, table_name string, set_column string, set_value string, where_column string, where_value string")
    members, applied = st.run_statements(statements, {"blog_comments": comments}, f"{scratch}/alike")
    assert applied.count() == 22
    assert {r["seq"]: r["rows"] for r in st.matched_rows(members, applied).collect()} == {**dict.fromkeys(range(21), 500), 21: 1}
    updated = {r["id"]: (r["new"], r["statements"], r["last_seq"]) for r in st.updated_rows(members, applied).collect()}
    assert len(updated) == 500 and updated["3"] == ({"user_name": "last"}, 21, 20)
    assert updated["7"] == ({"user_name": "last", "user_image": "i"}, 22, 21)
