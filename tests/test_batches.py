"""Whole change batches against the same rules applied request by request in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from test_changes import BLOG_COLS, CHANGE_COLS, COMMENT_COLS, PW, USER_COLS, change

from tessera.operators import batches
from tessera.operators.site import avatar_url
from tessera.plans import changes as plans

SPACE = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0　 "


def strip(value):
    return (value or "").strip(SPACE)


def judge(r, site):
    """The error of request ``r`` on the current tables, or None."""
    users, rows, key = site["users"], site[r.target], r.row_id
    if (r.target, r.op) == ("comments", "insert"):
        allowed = r.actor_id in users
    else:
        allowed = (r.target, r.op) == ("users", "insert") or users.get(r.actor_id, {}).get("admin")
    if not allowed:
        return "permission:forbidden"
    needed = {("blogs", "insert"): "name summary content", ("blogs", "update"): "name summary content",
              ("comments", "insert"): "content"}.get((r.target, r.op), "")
    if any(not strip(r[f]) for f in needed.split()) or (r.target, r.op) == ("comments", "update"):
        return "value:invalid"
    email = strip(r.email).lower()
    if (r.target, r.op) == ("users", "insert") and not (
            strip(r.name) and re.fullmatch(r"[a-z0-9._-]+@[a-z0-9_-]+(\.[a-z0-9_-]+){1,4}", email)
            and re.fullmatch(r"[0-9a-f]{32}", r.password or "")):
        return "value:invalid"
    if r.op == "insert" and (key is None or key in rows):
        return "duplicate key"
    if r.op != "insert" and key not in rows or (r.target, r.op) == ("comments", "insert") and r.blog_id not in site["blogs"]:
        return "value:notfound"
    if (r.target, r.op) == ("users", "insert") and email in {strip(u["email"]).lower() for u in users.values()}:
        return "register:failed"
    return None


def apply(r, site, avatars):
    """Carry out an accepted request on the tables in place."""
    rows = site[r.target]
    if r.op == "delete":
        del rows[r.row_id]
    elif r.op == "update" and r.target == "blogs":
        rows[r.row_id] = rows[r.row_id] | {f: strip(r[f]) for f in ("name", "summary", "content")}
    elif r.op == "update":
        rows[r.row_id] = rows[r.row_id] | {f: r[f] for f in ("name", "image", "password", "admin") if r[f] is not None}
    elif r.target == "users":
        email = strip(r.email).lower()
        rows[r.row_id] = {"email": email, "password": r.password, "admin": False, "name": strip(r.name),
                          "image": avatars[r.seq], "created_at": r.requested_at.timestamp()}
    else:
        author = site["users"][r.actor_id]
        fields = ("name", "summary", "content") if r.target == "blogs" else ("content",)
        rows[r.row_id] = {"user_id": r.actor_id, "user_name": author["name"], "user_image": author["image"] or "",
                          "created_at": r.requested_at.timestamp(), **{f: strip(r[f]) for f in fields},
                          **({"blog_id": r.blog_id} if r.target == "comments" else {})}


def one_by_one(changes, tables, grouped):
    """Errors by seq (of each rolled-back group, its first) and the tables after the batch."""
    email = F.lower(F.trim(F.regexp_replace("email", "[\n\t]", "")))
    avatars = {r.seq: r.a for r in changes.where("email IS NOT NULL").select("seq", avatar_url(email).alias("a")).collect()}
    site = {n: {r.id: {k: v for k, v in r.asDict().items() if k != "id"} for r in t.collect()} for n, t in tables.items()}
    groups, errors = {}, {}
    for r in sorted(changes.distinct().collect(), key=lambda r: r.seq):
        groups.setdefault(r.txn_id if grouped else r.seq, []).append(r)
    for group in groups.values():
        trial = {n: dict(rows) for n, rows in site.items()}
        for r in group:
            if error := judge(r, trial):
                errors[r.seq] = error
                break
            apply(r, trial, avatars)
        else:
            site = trial
    return errors, site


def random_batch(seed, size=60):
    """Made-up requests over few keys and emails, so that most of them hinge on earlier ones."""
    rng, out, txn = random.Random(seed), [], 1
    for seq in range(1, size + 1):
        txn = seq if rng.random() < 0.5 else txn
        target, op = rng.choice(["users", "users", "blogs", "comments"]), rng.choice(["insert", "insert", "update", "delete"])
        actor = rng.choice(["a1", "a1", "a2", "k1", "k2", None])
        text = rng.choice(["text", " padded ", "more", " "]) if rng.random() < 0.3 else f"t{seq}"
        out.append(change(
            seq, txn, target, op, rng.choice(["k1", "k2", "k3", "a2", None]) if rng.random() < 0.9 else f"n{seq}", actor,
            name=text if op == "insert" or rng.random() < 0.8 else None, summary="s", content=text,
            email=rng.choice(["p@x.io", " Q@x.io\n", "r@x.io", "bad"]) if (target, op) == ("users", "insert") else None,
            password=PW if op == "insert" else None, blog_id=rng.choice(["k1", "k2", "k3"]),
            admin=rng.choice([None, True, False]) if op == "update" else None))
    return out + out[:5]


def stated(tables):
    """Rows as sorted lists, so that a row that is there twice shows."""
    return {n: sorted(map(repr, rows)) for n, rows in tables.items()}


def compare(changes, users, blogs, comments, folder, grouped):
    errors, site = one_by_one(changes, {"users": users, "blogs": blogs, "comments": comments}, grouped)
    decided = batches.decide_batch(changes, users, blogs, comments, folder, grouped)
    assert {r.seq: r.error_code for r in decided.where("error_code IS NOT NULL").collect()} == errors
    got = batches.apply_decisions(decided, users, blogs, comments, grouped)
    got = {n: [(r.id, sorted((k, v) for k, v in r.asDict().items() if k != "id")) for r in t.collect()]
           for n, t in got.items()}
    assert stated(got) == stated({("blog_comments" if n == "comments" else n): [(k, sorted(v.items())) for k, v in t.items()]
                                  for n, t in site.items()})


@pytest.mark.parametrize("grouped", [False, True])
@pytest.mark.parametrize("seed", [1])
def test_dense_batches_match_one_by_one(spark, tmp_path, seed, grouped):
    users = spark.createDataFrame([("a1", "admin@x.io", PW, True, "Ann", None, 1.0), ("a2", "P@x.io", PW, True, "Bo", "i", 2.0),
                                   ("k3", "p@x.io", PW, False, "Cy", "j", 2.0)], USER_COLS)
    blogs = spark.createDataFrame([("k1", "a1", "Ann", "", "Hello", "s", "body", 3.0)], BLOG_COLS)
    comments = spark.createDataFrame([("k1", "k1", "a2", "Bo", "i", "hi", 4.0)], COMMENT_COLS)
    changes = spark.createDataFrame(random_batch(seed), CHANGE_COLS)
    compare(changes, users, blogs, comments, f"{tmp_path}/run", grouped)


@pytest.mark.parametrize("grouped", [False, True])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stored_tables_match_one_by_one(spark, request, tmp_path, which, grouped):
    root = request.getfixturevalue(which)
    tables = [spark.read.parquet(f"{root}/{n}.parquet") for n in ("change_requests", "users", "blogs", "blog_comments")]
    compare(*tables, f"{tmp_path}/run", grouped)


def test_long_histories_of_one_key_are_scanned_in_segments(spark):
    rows = [("hot", s, s if s % 3 == 0 else None) for s in range(60)] + [("cold", 5, 5), ("cold", 40, None)]
    events = spark.createDataFrame(rows, "key string, place long, v long")
    found = batches.total_before(events, ["key"], "place", {"latest": F.col("v")}, bits=2)
    expected = {(k, p): max((v for key, q, v in rows if key == k and q < p and v is not None), default=None)
                for k, p, _ in rows}
    assert {(r.key, r.place): r.latest for r in found.collect()} == expected


def test_jobs_write_tables_and_masked_rejects(spark, sf, tmp_path):
    rows = plans.atomic_change_groups_tables(spark, sf, out=f"{tmp_path}/out")
    assert rows.groupBy("table_name", "id").count().where("count > 1").isEmpty()
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected")
    assert rejected.where("error_code IS NOT NULL").count() == rejected.select("txn_id").distinct().count() > 0
    assert rejected.where("password <> '******'").isEmpty()
