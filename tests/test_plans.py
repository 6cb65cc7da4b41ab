"""Plan properties: partition pruning on stored readings, no Python in report plans."""

from __future__ import annotations

from functools import partial

from sunmeter.operators import catalog, cleaning
from sunmeter.operators.joins import broadcast_if_small
from sunmeter.plans import dashboard_queries as dq
from sunmeter.plans import report_queries as rq
from tests.fixtures import SHEET_ROWS_SCHEMA, aliases, row


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dead_string_audit_prunes_role_and_day_partitions(spark, data_dir):
    plan = _plan(rq.low_generation_strings(spark, f"{data_dir}/sf0.001"))
    assert "PartitionFilters" in plan
    assert "sample_date" in plan and "strings" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dashboard_series_stay_in_the_jvm(spark, data_dir):
    for query in (dq.mppt_tracker_series, dq.inverter_snapshot, dq.align_mppt_trackers):
        plan = _plan(query(spark, f"{data_dir}/sf0.001"))
        assert "Python" not in plan, query.__name__


def test_many_header_names_do_not_shuffle_the_cells(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "broadcast_if_small", partial(broadcast_if_small, max_bytes=1000))
    names = [f"INVC_{i:02d} - Active Power" for i in range(40)]  # more than 1000 bytes
    rows = spark.createDataFrame([row(1, "Inverters", 0, 0, ["sample_time", *names]), row(1, "Inverters", 0, 1, ["2021-01-01 10:00:00", "5"])],
                                 SHEET_ROWS_SCHEMA)
    channels = catalog.channel_catalog(rows, aliases(spark)).localCheckpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only what the library itself asks for
    try:
        samples = cleaning.wide_samples(rows, channels)
        assert "BroadcastHashJoin" in _plan(samples) and "SortMergeJoin" not in _plan(samples)
        assert [r.readings[:3] for r in samples.collect()] == [[None, 5.0, None]]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_header_that_exports_share_is_sent_once(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "broadcast_if_small", partial(broadcast_if_small, max_bytes=5000))
    names = [f"INVC_{i:02d} - Active Power" for i in range(40)]  # 5000 bytes hold two such headers, not twenty
    rows = spark.createDataFrame([row(f, "Inverters", 0, i, cells) for f in range(1, 21)
                                  for i, cells in enumerate([["sample_time", *names], ["2021-01-01 10:00:00", str(f)]])], SHEET_ROWS_SCHEMA)
    channels = catalog.channel_catalog(rows, aliases(spark)).localCheckpoint()
    samples = cleaning.wide_samples(rows, channels).localCheckpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only what the library itself asks for
    try:
        readings = cleaning.unpivot_samples(samples, channels)
        assert "SortMergeJoin" not in _plan(readings)
        assert {(r.file_id, r.column_name, r.value) for r in readings.where("value IS NOT NULL").collect()} == {(f, names[0], float(f)) for f in range(1, 21)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
