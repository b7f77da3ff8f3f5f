"""The request-log split and the constraint report on tables with dirty rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import support
from marquee.plans import jobs
from marquee.sources import requests as R
from marquee.sources.tables import Tables


def test_every_request_is_typed_or_quarantined_once(spark):
    t = Tables(spark, support.data_dir("odd"))
    parsed = R.parse_api_requests(t.api_requests)
    distinct = t.api_requests.select("request_id").distinct().count()
    assert parsed.count() == distinct
    assert parsed.select("request_id").distinct().count() == distinct
    bad = parsed.filter(~F.col("valid"))
    assert bad.filter(F.col("problem").isNull()).count() == 0
    # A truncated body is never accepted.
    truncated = parsed.filter(~F.col("valid") & (F.col("problem") == "body is not a JSON object"))
    assert truncated.count() > 0


def test_constraint_report_finds_dirty_rows(spark):
    report = jobs.validate_constraints(spark, support.data_dir("odd"))
    rules = {(r.table_name, r.rule) for r in report.select("table_name", "rule").distinct().collect()}
    assert ("movies", "primary key") in rules  # exact repeats share a movie_id
    assert ("movie_genres", "foreign key movies") in rules
    assert ("ratings", "check score BETWEEN 1 AND 10") in rules
