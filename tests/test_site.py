"""Blog-site jobs: paging arithmetic, display columns, snapshots and the SQL statement of each result."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from tessera.operators import site as st
from tessera.plans import site as plans


@pytest.mark.parametrize("count,index,size,expected", [
    (100, 1, 15, (7, 1, 0, 15)), (60, 5, 12, (5, 5, 48, 12)), (61, 6, 12, (6, 6, 60, 12)),
    (0, 1, 15, (0, 1, 0, 0)), (100, 8, 15, (7, 1, 0, 0)), (100, "x", 15, (7, 1, 0, 15)),
])
def test_page_figures(count, index, size, expected):
    fig = st.page_figures(count, index, size)
    assert (fig["page_count"], fig["page_index"], fig["offset"], fig["limit"]) == expected


def test_page_columns_agree_with_figures(spark):
    df = spark.createDataFrame([(c,) for c in (0, 1, 14, 15, 16, 100)], "n long")
    for index in ("1", "2", "8", "0", "-3", "abc"):
        got = [r.asDict() for r in df.select(*st.page_columns(F.col("n"), index, 15)).collect()]
        want = [st.page_figures(c, index, 15) for c in (0, 1, 14, 15, 16, 100)]
        assert got == want
    assert st.page_figures(100, 8)["has_next"] is True


def test_age_labels(spark):
    as_of = 1_774_500_000.0
    ages = [-5, 59, 120, 3600, 86400, 604800]
    df = spark.createDataFrame([(as_of - a,) for a in ages], "created_at double")
    got = [r[0] for r in df.select(st.age_label(F.col("created_at"), F.lit(as_of))).collect()]
    assert got[:5] == ["1分钟前", "1分钟前", "2分钟前", "1小时前", "1天前"]
    assert got[5] == "2026年3月19日"


def test_preview_and_created_text(spark):
    df = spark.createDataFrame([("a" * 20, 0.0), ("😀" * 21, 1_774_490_654.9)], "content string, created_at double")
    rows = df.select(st.comment_admin_listing.__globals__["preview"](F.col("content")).alias("p"),
                     st.created_text(F.col("created_at")).alias("t")).collect()
    assert rows[0].p == "a" * 20 and rows[1].p == "😀" * 20 + "..."
    assert rows[0].t == "1970-01-01 08:00" and rows[1].t == "2026-03-26 10:04"


@pytest.mark.parametrize("job,sql", [
    (plans.blog_threads, plans.BLOG_THREADS_SQL),
    (plans.latest_comments, plans.LATEST_COMMENTS_SQL),
    (plans.table_counts, plans.TABLE_COUNTS_SQL),
    (plans.blog_key_lookup, plans.BLOG_KEY_LOOKUP_SQL),
    (plans.page_metadata, plans.PAGE_METADATA_SQL),
    (plans.blog_listing_page, plans.BLOG_LISTING_SQL),
    (plans.user_listing_masked, plans.USER_LISTING_SQL),
    (plans.user_by_email, plans.USER_BY_EMAIL_SQL),
    (plans.avatar_urls, plans.AVATAR_URLS_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql))


def test_listing_page_past_end_is_empty(spark, sf):
    assert plans.blog_listing_page(spark, sf, page="999").count() == 0
    assert plans.blog_listing_page(spark, sf, page="0").count() == 0
    second = plans.user_listing_masked(spark, sf, page="2", page_size=10).collect()
    assert sorted(r.pos for r in second) == list(range(11, 21))


def test_user_by_email_ignores_case_and_space(spark, sf):
    users = spark.read.parquet(f"{sf}/users.parquet")
    email = users.orderBy("created_at").first().email
    got = plans.user_by_email(spark, sf, "  " + email.upper() + "\n").collect()
    assert len(got) == 1
    assert plans.user_by_email(spark, sf, "nobody@nowhere.invalid").count() == 0


def test_parameterized_select_binds_values(spark, sf):
    admins = plans.parameterized_select(spark, sf).count()
    assert admins == spark.read.parquet(f"{sf}/users.parquet").where("admin").count()
    # a made-up value that contains SQL stays a plain value
    none = plans.parameterized_select(spark, sf, "SELECT * FROM users WHERE id = ?", ["x' OR '1'='1"])
    assert none.count() == 0


def test_snapshot_and_reload(spark, sf, scratch):
    got = plans.table_snapshot(spark, sf, snapshot_id="7", base=f"{scratch}/snap").collect()
    for r in got:
        assert r.source_rows == r.snapshot_rows == r.restored_rows
        src = spark.read.parquet(f"{sf}/{r.table_name}.parquet")
        back = spark.read.parquet(f"{scratch}/snap/restored/{r.table_name}")
        assert back.schema == src.schema or [f.name for f in back.schema] == [f.name for f in src.schema]
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    plans.table_snapshot(spark, sf, snapshot_id="8", base=f"{scratch}/snap")
    assert spark.read.parquet(f"{scratch}/snap/snapshots/snapshot_id=7/users").count() == got[0].source_rows
    target = f"{scratch}/reload/users"
    first = plans.bulk_reload(spark, sf, target).collect()[0]
    second = plans.bulk_reload(spark, sf, target).collect()[0]
    assert first == second and first.written_rows == first.read_rows
