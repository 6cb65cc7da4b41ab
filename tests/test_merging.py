"""Merging whole samples of exports with different headers (exports invented for the tests)."""

from __future__ import annotations

from sunmeter.operators import catalog, cleaning, equipment, merging

SHEET_ROWS = "file_id bigint, sheet string, sheet_idx int, row_idx int, cells array<string>, kinds array<string>, error string"


def export(file_id, header, *rows):
    cells = [["sample_time", *header], *(["2021-01-01 10:00:00", *row] for row in rows)]
    return [(file_id, "Inverters", 0, i, c, ["text"] + ["text" if i == 0 else "blank" if v is None else "int" for v in c[1:]], None)
            for i, c in enumerate(cells)]


def ranked(spark, exports):
    rows = spark.createDataFrame([row for e in exports for row in e], SHEET_ROWS)
    channels = catalog.channel_catalog(rows, spark.sql("SELECT 'inverters' AS role, 'inverters' AS alias, 1 AS priority"))
    books = spark.sql("SELECT id AS file_id, 7L AS plant_id, TIMESTAMP_NTZ '2021-02-01 00:00:00' AS received_at FROM range(1, 9)")
    return merging.rank_deliveries(merging.plant_samples(cleaning.wide_samples(rows, channels), channels, books)), channels


def test_an_older_header_counts_for_channels_that_no_newer_one_has(spark):
    samples, channels = ranked(spark, [export(1, ["a", "b"], ["1", "2"]), export(2, ["b", "c"], ["3", "4"], [None, "5"]),
                                       export(3, ["c", "d", "d", "d.1"], ["6", "7", "8", "9"]), export(9, ["a"], ["10"])])
    counted = merging.counted_channels(samples, merging.different_layouts(channels))
    found = {r.column_name: (r.file_id, r.row_idx, r.value) for r in merging.merged_readings(samples, counted).collect()}
    # The blank b replaces the 3 of the row before it; d.1 stands twice; no workbook is listed as 9.
    assert found == {"a": (1, 1, 1.0), "b": (2, 2, None), "c": (3, 1, 6.0), "d": (3, 1, 7.0), "d.1": (3, 1, 9.0)}


def test_merging_moves_samples_not_readings(spark):
    """One shuffle by day and group of plants, before any reading has a row of its own."""
    samples, channels = ranked(spark, [export(1, ["a", "b"], ["1", "2"])])
    plan = samples._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and "Generate posexplode(readings" not in plan


def test_first_and_last_delivery_across_headers(spark):
    samples, channels = ranked(spark, [export(1, ["a", "b"], ["1", "2"]), export(2, ["b", "c"], ["3", None]), export(3, ["a", "b"], ["4", None])])
    found = {r.column_name: tuple(r)[4:8] for r in equipment.delivery_changes(merging.deliveries(samples, merging.different_layouts(channels))).collect()}
    # One reading each was compared; c came only once, and b was 2, then 3, then blank.
    assert found == {"a": (1, 0, 0, 1), "b": (1, 0, 1, 0)}
