"""Requested changes: each check and single-table job against its SQL statement."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same, duck

from tessera.operators import changes as ch
from tessera.plans import changes as plans

CHANGE_COLS = ("seq long, txn_id long, requested_at timestamp, target string, op string, row_id string, "
               "actor_id string, name string, email string, password string, summary string, content string, "
               "blog_id string, image string, admin boolean")
USER_COLS = "id string, email string, password string, admin boolean, name string, image string, created_at double"
BLOG_COLS = ("id string, user_id string, user_name string, user_image string, name string, summary string, "
             "content string, created_at double")
COMMENT_COLS = ("id string, blog_id string, user_id string, user_name string, user_image string, content string, "
                "created_at double")

PW = "0123456789abcdef0123456789abcdef"
T0 = dt.datetime(2026, 3, 27, 8, 0, tzinfo=dt.timezone.utc)


def change(seq, txn, target, op, row_id=None, actor=None, **fields):
    cols = ["name", "email", "password", "summary", "content", "blog_id", "image", "admin"]
    return (seq, txn, T0 + dt.timedelta(seconds=seq), target, op, row_id, actor,
            *[fields.get(c) for c in cols])


# Made-up site state for the tests.
USERS = [("a1", "admin@x.io", PW, True, "Ann", None, 1.0), ("u1", "user@x.io", PW, False, "Bob", "i.png", 2.0)]
BLOGS = [("b1", "a1", "Ann", "", "Hello", "s", "body", 3.0)]
COMMENTS = [("c1", "b1", "u1", "Bob", "i.png", "hi", 4.0)]


def frames(spark, batch):
    return (spark.createDataFrame(batch, CHANGE_COLS), spark.createDataFrame(USERS, USER_COLS),
            spark.createDataFrame(BLOGS, BLOG_COLS), spark.createDataFrame(COMMENTS, COMMENT_COLS))


def test_registration_rules(spark):
    rows = [change(1, 1, "users", "insert", "x", None, name=" ", email="a@b.io", password=PW),
            change(2, 2, "users", "insert", "x", None, name="n", email="a@b", password=PW),
            change(3, 3, "users", "insert", "x", None, name="n", email="a@b.io", password=PW.upper()),
            change(4, 4, "users", "insert", "x", None, name="n", email="USER@x.io ", password=PW),
            change(5, 5, "users", "insert", "x", None, name="n", email="a@b.io", password=PW),
            change(6, 6, "users", "insert", "x", None, name="n", email="a@b.io", password=PW)]
    changes, users, *_ = frames(spark, rows)
    got = {r.seq: (r.error_field, r.error_code) for r in ch.validate_registrations(changes, users).collect()}
    assert got == {1: ("name", "value:invalid"), 2: ("email", "value:invalid"),
                   3: ("password", "value:invalid"), 4: ("email", "register:failed"), 5: (None, None),
                   6: ("email", "register:failed")}


@pytest.mark.parametrize("job,sql", [
    (plans.validate_registrations, plans.REGISTRATIONS_SQL),
    (plans.validate_content, plans.CONTENT_SQL),
    (plans.change_permissions, plans.PERMISSIONS_SQL),
    (plans.parent_check, plans.PARENT_CHECK_SQL),
    (plans.author_enrich, plans.AUTHOR_ENRICH_SQL),
    (plans.conform_users, plans.CONFORM_USERS_SQL),
    (plans.insert_comments, plans.INSERT_COMMENTS_SQL),
    (plans.update_blogs, plans.UPDATE_BLOGS_SQL),
    (plans.delete_blogs, plans.DELETE_BLOGS_SQL),
    (plans.time_ordered_ids, plans.TIME_ORDERED_IDS_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql))
