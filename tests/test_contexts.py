"""Model contexts, the constraint report and joint snapshots on small made-up tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import AnalysisException

import support
from marquee.operators.catalog import movie_facts
from marquee.operators.constraints import validate_constraints
from marquee.sources.tables import SCHEMAS, read_together, write_together

DAY = dt.datetime(2024, 1, 1)


def _table(spark, name, *rows):
    """Rows of a stored table; columns left out are null."""
    empty = spark.createDataFrame([], SCHEMAS[name])
    return spark.createDataFrame([tuple(row.get(c) for c in empty.columns) for row in rows], empty.schema)


def test_every_row_of_a_repeated_name_is_reported(spark):
    genres = _table(spark, "genres", *({"genre_id": n, "genre_name": name} for n, name in ((1, "A"), (2, "A"), (3, "B"))))
    found = validate_constraints({"genres": genres}).collect()
    assert sorted((r.row_key, r.rule, r.column_name) for r in found) == [("1", "unique", "genre_name"), ("2", "unique", "genre_name")]


def test_joint_snapshots_are_read_only_when_all_are_written(spark):
    folder = tempfile.mkdtemp(prefix="marquee-together-")
    spark.range(3).write.parquet(f"{folder}/half/a")
    with pytest.raises(AnalysisException):
        read_together(spark, f"{folder}/half")
    written = write_together({"a": spark.range(3), "b": spark.range(4)}, f"{folder}/whole")
    assert {name: df.count() for name, df in written.items()} == {"a": 3, "b": 4}


def test_long_histories_are_joined_last(spark):
    """No copy of a user's history is shuffled for the other join."""
    from marquee.plans import jobs

    plan = jobs.prediction_context(spark, support.data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    last = next(line for line in plan.splitlines() if "Join LeftOuter" in line)
    assert "user_id" in last and "movie_id" not in last
