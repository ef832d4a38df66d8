"""Work that is spread over tasks and moves no more than it needs."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from scoutspark.operators import standings
from scoutspark.operators.market import lookup


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_without_lookup_are_spread_over_the_tasks_of_the_join(spark):
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        rows = spark.range(1000).select(F.col("id").alias("row_id"), F.when(F.col("id") < 10, F.lit("A")).alias("club"))
        clubs = spark.createDataFrame([("A", "Lisboa"), ("B", "Porto")], "club STRING, home STRING")
        joined = lookup(rows, F.col("club"), clubs, "club", ["home"], found="known")
        found = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(found) == 1000
    assert all((r["home"], r["known"]) == (("Lisboa", True) if r["row_id"] < 10 else (None, False)) for r in found)
    tasks = [r["task"] for r in found]
    assert max(tasks.count(task) for task in set(tasks)) < 500


def test_a_lookup_whose_values_are_unused_is_skipped(spark):
    rows = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "row_id LONG, club STRING")
    clubs = spark.createDataFrame([("A", "Lisboa"), ("B", "Porto")], "club STRING, home STRING")
    joined = lookup(rows, F.col("club"), clubs, "club", ["home"], found="known")
    assert "Join" in _plan(joined.groupBy("known").count())
    assert "Join" not in _plan(joined.groupBy("club").count())


def test_monthly_rankings_sort_numbers_only(spark, monkeypatch):
    sorted_types = []

    def recorded(df, *args, _place=standings.with_positions, **options):
        sorted_types.extend(kind for _, kind in df.dtypes)
        return _place(df, *args, **options)

    monkeypatch.setattr(standings, "with_positions", recorded)
    day = lambda month: datetime.datetime(2025, month, 5)
    # Made-up stat lines: Ana improves in August, the player without a name has games enough from September.
    lines = [
        (1, "Ana", "X", 6.0, 90.0, 1.0, day(7)), (2, "Ana", "Y", 8.0, 90.0, 5.0, day(8)),
        (3, "Rui", "X", 7.0, 90.0, 3.0, day(7)), (4, None, "Z", 4.0, 90.0, 9.0, day(7)),
        (5, None, "Z", 9.0, 90.0, 9.0, day(9)),
    ]
    columns = "row_id LONG, player STRING, club STRING, games DOUBLE, mins DOUBLE, goals DOUBLE, scraped_at TIMESTAMP"
    ranking = standings.monthly_rankings(spark.createDataFrame(lines, columns), "2025-07-01", 3, 5.0)
    got = sorted((r["month"].month, r["position"], r["row_id"], r["player"], r["club"], r["previous_position"]) for r in ranking.collect())
    assert got == [
        (7, 1, 3, "Rui", "X", None), (7, 2, 1, "Ana", "X", None),
        (8, 1, 2, "Ana", "Y", 2), (8, 2, 3, "Rui", "X", 1),
        (9, 1, 5, None, "Z", None), (9, 2, 2, "Ana", "Y", 1), (9, 3, 3, "Rui", "X", 2),
    ]
    assert sorted_types and "string" not in sorted_types
