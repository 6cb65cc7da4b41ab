"""The sample store: hand-derived rows, reruns, merged files and pruned days."""

from __future__ import annotations

import datetime as dt

from sunmeter.operators import cleaning
from sunmeter.session import checkpoint_root
from sunmeter.sources import samples, store

ROWS = "file_id bigint, sheet string, sheet_idx int, row_idx int, cells array<string>, kinds array<string>, error string"


def _export(file_id: int, day: str) -> list[tuple]:
    """An export with three samples: one with text and blank cells, one short, one without a readable time."""
    rows = [(["INV01 - PowerActive", "sample_time", "INV02 - PowerActive"], ["text"] * 3),
            ([None, f"{day} 10:00:00", "7.5"], [None, "text", "float"]),
            (["3", f"{day} 10:05:00"], ["int", "text"]),
            (["4", "soon", "5"], ["int", "text", "int"])]
    return [(file_id, "Inverters", 0, i, cells, kinds, None) for i, (cells, kinds) in enumerate(rows)]


def _stored(spark, location, days=None):
    rows = samples.read_samples(spark, location, days).orderBy("file_id", "row_idx").collect()
    return [(r.file_id, r.role, r.row_idx, r.sample_time, r.readings) for r in rows]


def test_exports_are_added_once_and_merging_keeps_the_rows(spark, tmp_path):
    checkpoint_root(spark)
    location = str(tmp_path / "store")
    aliases = spark.createDataFrame([("inverters", "inverters", 1)], "role string, alias string, priority int")
    first, second = _export(1, "2021-01-01"), _export(2, "2021-01-02")
    unreadable = (3, None, None, None, None, None, "not a workbook")
    samples.add_exports(spark.createDataFrame(first, ROWS), aliases, location)
    both = spark.createDataFrame(first + second + [unreadable], ROWS)
    samples.add_exports(both, aliases, location)
    expected = [(f, "inverters", row, dt.datetime(2021, 1, f, 10, 5 * (row - 1)), readings)
                for f in (1, 2) for row, readings in ((1, [None, None, 7.5]), (2, [3.0, None, None]))]
    assert _stored(spark, location) == expected

    runs = store.children(spark, f"{location}/samples")
    samples.add_exports(both, aliases, location)
    assert store.children(spark, f"{location}/samples") == runs  # nothing new, nothing written

    samples.merge_files(spark, location, least_runs=2)
    assert samples._runs(spark, location) == [(2, 1)]
    assert _stored(spark, location) == expected
    samples.add_exports(spark.createDataFrame(_export(4, "2021-01-04"), ROWS), aliases, location)
    assert samples._runs(spark, location) == [(3, 3), (2, 1)]
    assert _stored(spark, location)[:4] == expected

    some = samples.read_samples(spark, location, ["2021-01-02"])
    assert "PartitionFilters: [isnotnull(sample_date" in some._jdf.queryExecution().executedPlan().toString()
    assert [(r.file_id, r.col_idx, r.value) for r in cleaning.unpivot_samples(some).orderBy("row_idx", "col_idx").collect()] == [
        (2, 0, None), (2, 2, 7.5), (2, 0, 3.0), (2, 2, None)]


def test_an_interrupted_run_is_made_up_for(spark, tmp_path):
    location = str(tmp_path / "store")
    aliases = spark.createDataFrame([("inverters", "inverters", 1)], "role string, alias string, priority int")
    rows = spark.createDataFrame(_export(1, "2021-01-01"), ROWS)
    samples.add_exports(rows, aliases, location)
    (tmp_path / "store" / "exports" / "1-1" / "_SUCCESS").rename(tmp_path / "lost")
    assert _stored(spark, location) == []
    samples.add_exports(rows, aliases, location)
    assert len(_stored(spark, location)) == 2


def test_new_exports_are_picked_without_shuffling_their_cells(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only what the library itself asks for
    try:
        rows = spark.createDataFrame(_export(1, "2021-01-01") + _export(2, "2021-01-02"), ROWS)
        found = samples.rows_of_exports(rows, spark.createDataFrame([(2,)], "file_id bigint"))
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert {r.file_id for r in found.collect()} == {2}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
