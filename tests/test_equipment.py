"""Equipment reports on small merged readings with answers worked out by hand (values invented for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sunmeter.operators import equipment

MERGED = "plant_id long, role string, column_name string, sample_time timestamp_ntz, value double, sample_date date"
DAY = dt.date(2021, 1, 1)


def at(clock: str) -> dt.datetime:
    return dt.datetime.combine(DAY, dt.time.fromisoformat(clock))


def merged(spark, role, channels):
    """``channels`` maps a name to {time: value}."""
    return spark.createDataFrame([(1, role, name, at(t), v, DAY) for name, values in channels.items() for t, v in values.items()], MERGED)


def test_outages_need_a_producing_neighbour_and_break_at_gaps(spark):
    dark, lit = "INV01 - MPPT1_STR01 - Normalized DC Power", "INV01 - MPPT1_STR02 - Normalized DC Power"
    times = ["06:55", "07:00", "07:05", "07:10", "07:20", "07:25", "07:30", "07:35"]
    readings = merged(spark, "strings", {dark: dict.fromkeys(times, 0.0) | {"07:40": None},
                                         lit: dict.fromkeys(times[:-1], 0.4) | {"07:35": 0.0}})
    found = {r.column_name: (r.outage_slots, r.outage_start) for r in equipment.string_outage_windows(readings).collect()}
    # 07:00-07:10 and 07:20-07:30 last equally long; before 07:00 is no daylight, and at 07:35 nobody produces.
    assert found == {dark: (3, at("07:00")), lit: (0, None)}


def test_outages_are_found_without_shuffling_single_readings(spark):
    name = "INV01 - MPPT1_STR01 - Normalized DC Power"
    found = equipment.string_outage_windows(merged(spark, "strings", {name: {"10:00": 0.0, "10:01": 0.5}, name + ".1": {"10:00": 1.0}}))
    assert {r.outage_slots for r in found.collect()} == {0}  # it produced later in the slot
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("slot" in line or "sample_time" in line for line in shuffles)


def test_a_lone_spike_sets_no_plateau(spark):
    power = {"10:00": 90.0, "10:05": 100.0, "10:10": 99.5, "10:15": 100.0, "10:20": None, "10:25": 300.0, "10:30": 100.0, "10:40": 100.0}
    readings = merged(spark, "inverters", {"INV01 - PowerActive": power, "INV02 - PowerActive": {"10:00": 5.0, "10:05": 5.0}})
    found = {r.column_name[:5]: (r.plateau_power, r.clipping_minutes) for r in equipment.inverter_clipping_minutes(readings).collect()}
    assert found == {"INV01": (99.5, 30), "INV02": (None, 0)}


def test_tracking_lag_leaves_out_the_tracker_itself(spark):
    readings = merged(spark, "trackers", {
        "TK_01_1 - Position": {"10:00": 10.0, "10:05": 20.0}, "TK_01_1 - Position.1": {"10:00": 50.0},
        "TK_01_2 - Position": {"10:00": 12.0}, "TK_01_3 - Position": {"10:00": 16.0}, "TK_02_1 - Position": {"10:00": 1.0}})
    found = {r.column_name: (r.unit, r.n_compared, r.mean_gap, r.mean_abs_gap) for r in equipment.tracker_tracking_lag(readings).collect()}
    assert found["TK_01_1 - Position"] == ("01", 1, -4.0, 4.0)
    assert found["TK_01_2 - Position"] == ("01", 1, -4.0, 4.0)  # against 10, 16 and 50
    assert found["TK_02_1 - Position"] == ("02", 0, None, None)


def test_availability_counts_blank_but_not_missing_samples(spark):
    readings = merged(spark, "inverters", {"INV01 - PowerActive": {"06:59": 1.0, "07:00": 1.0, "12:00": None, "16:59": -1.0, "17:00": 1.0},
                                           "INV02 - PowerActive": {"12:00": 5.0}, "INV02 - Temperature": {"12:00": 5.0}})
    assert [tuple(r)[2:] for r in equipment.plant_availability_daily(readings).collect()] == [(4, 50.0)]


def test_corrections_compare_first_and_last_delivery(spark):
    files = {1: at("01:00"), 2: at("02:00"), 3: at("02:00")}
    rows = [("10:00", 1, 1, 1.0), ("10:00", 1, 2, 6.0), ("10:00", 2, 1, 9.0), ("10:00", 3, 1, 12.0), ("10:05", 1, 3, None), ("10:05", 3, 2, 6.0),
            ("10:10", 1, 4, 6.0), ("10:10", 2, 2, None), ("10:15", 1, 5, 24.0), ("10:15", 1, 6, 30.0)]
    candidates = spark.createDataFrame([(1, "inverters", "x", at(t), f, r, v, files[f]) for t, f, r, v in rows],
                                       "plant_id long, role string, column_name string, sample_time timestamp_ntz, "
                                       "file_id long, row_idx int, value double, received_at timestamp_ntz")
    assert [tuple(r)[4:] for r in equipment.redelivery_corrections(candidates).collect()] == [(3, 1, 1, 1, 1.0, 1.5)]


def test_warning_signs_compare_with_the_other_inverters(spark):
    readings = merged(spark, "inverters", {
        "INV01 - PowerActive": {"10:00": 30.0}, "INV02 - PowerActive": {"10:00": 10.0, "10:05": None},
        "INV01 - Temperature": {"10:00": 50.0, "10:05": 90.0}, "INV02 - Temperature": {"10:00": 40.0}, "INV03 - Temperature": {"10:00": 44.0},
        "INV01 - Voltage": {"10:00": 600.0}, "INV03 - Voltage": {"10:00": 640.0}})
    later = readings.where("column_name LIKE '%PowerActive' AND value > 0").withColumns(
        {"sample_date": F.date_add("sample_date", 1), "value": F.lit(5.0)})
    found = {(r.component, (r.sample_date - DAY).days): tuple(r)[3:] for r in equipment.inverter_warning_signs(readings.union(later)).collect()}
    # At 10:05 no other inverter has a temperature to compare with.
    assert found == {("INV01", 0): (8.0, 40.0, 0.75, 0.5), ("INV02", 0): (-7.0, None, 0.25, 0.5), ("INV03", 0): (-1.0, 40.0, None, None),
                     ("INV01", 1): (None, None, 0.5, None), ("INV02", 1): (None, None, 0.5, None)}


def test_losses_follow_the_producing_inverters(spark):
    readings = merged(spark, "inverters", {
        "INV01 - PowerActive": {"10:00": 100.0, "10:05": 100.0, "10:10": 100.0, "10:15": 60.0},
        "INV02 - PowerActive": {"10:00": 0.0, "10:05": None, "10:15": 12.0}})
    found = {r.column_name[:5]: [round(v, 6) for v in tuple(r)[3:]] for r in equipment.inverter_energy_losses(readings).collect()}
    # INV02 has no plateau and counts as large as INV01: 100 lost at 10:00, 100 hidden at both 10:05 and 10:10.
    assert found == {"INV01": [30.0, 0.0, 0.0, 284], "INV02": [1.0, round(100 / 12, 6), round(200 / 12, 6), 284]}


def test_gaps_run_over_midnight_and_count_claims(spark):
    readings = merged(spark, "inverters", {"a": {"00:00": 1.0, "23:45": 2.0, "23:50": None}, "b": {"00:07": 1.0}})
    plants = spark.createDataFrame([(1,), (2,)], "plant_id long")
    books = spark.createDataFrame([(1, 1, DAY, DAY), (1, 2, DAY + dt.timedelta(1), DAY + dt.timedelta(9)), (1, 3, None, DAY)],
                                  "plant_id long, file_id long, period_start date, period_end date")
    gaps = equipment.telemetry_gaps(readings, plants, books, "2021-01-01", "2021-01-02").collect()
    midnight = at("00:00") + dt.timedelta(2)
    assert sorted(tuple(g)[2:] for g in gaps if (g.plant_id, g.role) == (1, "inverters")) == [
        (at("00:10"), at("23:45"), 283, 1), (at("23:50"), midnight, 290, 2)]
    assert {(g.plant_id, g.role): tuple(g)[2:] for g in gaps if g.plant_id == 2} == {
        (2, role): (at("00:00"), midnight, 576, 0) for role in ("inverters", "strings", "trackers")}


def test_worklist_closes_after_a_later_visit(spark):
    dead = spark.createDataFrame([(1, "inverters", n, DAY, DAY) for n in ("a", "b", "c")],
                                 "plant_id long, role string, column_name string, first_day date, last_day date")
    stuck = spark.createDataFrame([(1, "t", DAY), (1, "t", DAY + dt.timedelta(2))], "plant_id long, column_name string, sample_date date")
    visits = spark.createDataFrame([(1, 1, " inv_a ", at("23:00"), True), (2, 1, "INV_B", at("09:00") + dt.timedelta(1), True),
                                    (3, 1, "inv_b", at("09:00") + dt.timedelta(1), None)],
                                   "inspection_id long, plant_id long, component string, inspected_at timestamp_ntz, fault boolean")
    keys = spark.createDataFrame([(1, "inverters", n, f"INV_{n.upper()}") for n in "abc"], "plant_id long, role string, column_name string, key string")
    found = {r.column_name: r for r in equipment.maintenance_worklist(dead, stuck, visits, keys).collect()}
    assert {n: (r.reason, r.open, r.last_fault) for n, r in found.items()} == {
        "a": ("dead", True, True), "b": ("dead", False, None), "c": ("dead", True, None), "t": ("stuck", True, None)}
    assert (found["t"].first_day, found["t"].last_day) == (DAY, DAY + dt.timedelta(2))


@pytest.fixture()
def landed(spark):
    folders = ["P1", "P2", "p1", "unknown"]
    return spark.createDataFrame([(f"file:/in/{f}/week 1.xlsx", at("03:00"), None) for f in folders],
                                 "path string, modification_time timestamp, content binary")


def test_losses_read_the_readings_once(spark):
    power = {f"10:{m:02d}": 10.0 for m in range(0, 30, 5)}
    readings = merged(spark, "inverters", {"INV01 - PowerActive": power, "INV02 - PowerActive": power | {"10:25": 0.0, "10:26": -1.0}})
    losses = equipment.inverter_energy_losses(readings)
    plan = losses._jdf.queryExecution().executedPlan().toString()
    assert "inverter_days" in plan and "ExistingRDD" not in plan and "LocalTableScan" not in plan
    found = {r.column_name[:5]: (round(r.energy, 6), round(r.stopped_energy, 6), r.unrecorded_energy, r.blind_slots) for r in losses.collect()}
    assert found == {"INV01": (5.0, 0.0, 0.0, 282), "INV02": (round(49 / 12, 6), round(10 / 12, 6), 0.0, 282)}
