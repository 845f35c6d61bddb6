"""Feeds that share days, tables in several files, and rows that arrive out of order."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

from tables import write_tables

from cartwheel.plans.behavior import actions_by_day, ingest_user_actions, ranking_areas
from cartwheel.sources.tables import read_table
from cartwheel.streaming.actions import stream_hourly_action_counts
from cartwheel.streaming.views import stream_page_counts


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _action(user, day, hour="10"):
    return (user, 1, 1, None, 7, f"2014-12-{day} {hour}", dt.datetime(2014, 12, 18, 12))


def test_feeds_that_share_a_day_keep_their_rows(spark, tmp_path):
    table = f"t{uuid.uuid4().hex[:8]}"
    first = write_tables(spark, f"{tmp_path}/a", user_actions=[_action(1, 17), _action(2, 17), _action(3, 18), _action(4, 17, "junk")])
    second = write_tables(spark, f"{tmp_path}/it's b", user_actions=[_action(5, 17), _action(5, 17)])
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    ingest_user_actions(spark, first, table=table)
    both = _rows(ingest_user_actions(spark, second, table=table))
    assert sorted(r[0] for r in both.elements()) == [1, 2, 3, 5, 5]
    assert _rows(ingest_user_actions(spark, first, table=table)) == both
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode
    assert spark.catalog.getTable(f"cartwheel.{table}").tableType == "MANAGED"
    out = f"{tmp_path}/days"
    actions_by_day(spark, first, days=["2014-12-17"], out=out)
    assert actions_by_day(spark, first, days=["2014-12-18"], out=out).count() == 1


def test_streams_read_a_folder_of_part_files_in_any_order(spark, sf0001, tmp_path):
    for table in ("user_actions", "web_views"):
        read_table(spark, sf0001, table).repartition(6).write.parquet(f"{tmp_path}/{table}.parquet")
    folder = str(tmp_path)
    assert _rows(stream_page_counts(spark, folder)) == _rows(stream_page_counts(spark, sf0001))
    expected = _rows(stream_hourly_action_counts(spark, sf0001))
    places = {"out": f"{tmp_path}/counts", "checkpoint": f"{tmp_path}/checkpoint"}
    assert _rows(stream_hourly_action_counts(spark, folder, max_files=1, **places)) == expected
    assert _rows(stream_hourly_action_counts(spark, folder, **places)) == expected  # nothing new: nothing counts twice


def test_ranking_areas_are_null_when_one_class_is_missing(spark):
    for label in (0, 1):
        row = ranking_areas(spark.createDataFrame([(0.1, label), (0.2, label)], "score double, label int")).first()
        assert row["area_under_roc"] is None and row["area_under_pr"] is None
