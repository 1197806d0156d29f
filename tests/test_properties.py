"""Properties: pages partition a table, results ignore input partitioning, checks split input."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import changes as ch
from tessera.operators import trending as tr
from tessera.operators.ordering import page_rows
from tessera.operators.site import page_figures
from tessera.sources.tables import read_table
from pyspark.sql import functions as F


@settings(max_examples=5, deadline=None)
@given(size=st.integers(min_value=1, max_value=40))
def test_pages_partition_the_table(spark, sf, size):
    blogs = read_table(spark, sf, "blogs").select("id", "created_at")
    total = blogs.count()
    order = [F.col("created_at").desc(), F.col("id").desc()]
    seen = []
    for page in range(1, page_figures(total, 1, size)["page_count"] + 1):
        fig = page_figures(total, page, size)
        seen += [r.id for r in page_rows(blogs, order, fig["offset"], fig["limit"]).orderBy("pos").collect()]
    assert seen == [r.id for r in blogs.orderBy(*order).collect()]


@settings(max_examples=3, deadline=None)
@given(parts=st.integers(min_value=1, max_value=13))
def test_counts_ignore_input_partitioning(spark, sf, parts):
    posts = read_table(spark, sf, "posts")
    base = sorted(tr.token_counts(posts).collect())
    assert sorted(tr.token_counts(posts.repartition(parts)).collect()) == base


def test_validation_splits_every_request(spark, sf):
    changes = ch.distinct_changes(read_table(spark, sf, "change_requests"))
    checked = ch.validate_registrations(changes, read_table(spark, sf, "users"))
    regs = changes.where("target = 'users' AND op = 'insert'").count()
    assert checked.where("accepted").count() + checked.where("NOT accepted").count() == regs
