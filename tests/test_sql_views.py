"""The persistent reporting views against the jobs of the same names."""

from ladenbuch import jobs
from ladenbuch.plans import sql_views

from .conftest import data_dir


def rows(frame):
    return sorted(str([round(v, 9) if isinstance(v, float) else v for v in row]) for row in frame.collect())


def test_views_follow_rewritten_tables_in_another_session(spark):
    small, large = (jobs.gold_layer(spark, data_dir(scale)) for scale in ("sf0.001", "sf0.01"))
    first = {r["view_name"]: r for r in sql_views.publish_sql_views(spark, small).collect()}
    assert len({r["total_revenue_eur"] for name, r in first.items() if name != "v_logistics_alerts"}) == 1
    sql_views.publish_sql_views(spark, small)  # replaces the views
    other = spark.newSession()
    for gold, scale in ((small, "sf0.001"), (large, "sf0.01")):
        sql_views.write_reporting_tables(spark, gold)
        for name in sql_views.VIEWS:
            expected = getattr(jobs, name)(spark, data_dir(scale))
            found = other.sql(f"SELECT * FROM {sql_views.DATABASE}.{name}")
            assert found.dtypes == expected.dtypes and rows(found) == rows(expected), name
