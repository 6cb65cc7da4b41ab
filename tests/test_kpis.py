"""Energy, availability and rankings on a hand-built inverter sheet with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from sunmeter.functions.times import parse_sample_time
from sunmeter.operators import catalog as cat
from sunmeter.operators import cleaning, kpis
from sunmeter.operators import selection as sel
from tests.fixtures import SHEET_ROWS_SCHEMA, aliases, kpi_sheet_rows


@pytest.fixture(scope="module")
def kpi(spark):
    rows = spark.createDataFrame(kpi_sheet_rows(), SHEET_ROWS_SCHEMA)
    catalog = cat.channel_catalog(rows, aliases(spark)).cache()
    readings = cleaning.unpivot_readings(rows, catalog).cache()
    return rows, catalog, readings


def test_cleaning_keeps_readable_times_on_the_days_in_time_order(spark, kpi):
    rows, catalog, _ = kpi
    samples = cleaning.clean_samples(rows, catalog).orderBy("seq").collect()
    assert [r.row_idx for r in samples] == [3, 5, 6, 2]
    assert [r.seq for r in samples] == [0, 1, 2, 3]


def test_energy_by_hand(spark, kpi):
    _, catalog, readings = kpi
    energy = {r.col_idx: r.energy for r in kpis.channel_energy(readings, catalog).collect()}
    assert energy == pytest.approx({1: 20.0, 2: 6.0, 3: 0.0, 4: -0.25, 5: 2.0})


def test_energy_adds_up_over_disjoint_days(spark, kpi):
    rows, catalog, _ = kpi
    def total(days):
        return {r.col_idx: r.energy for r in
                kpis.channel_energy(cleaning.unpivot_readings(rows, catalog, days), catalog).collect()}
    a, b, both = total(["2021-01-01"]), total(["2021-01-02"]), total(["2021-01-01", "2021-01-02"])
    assert {k: a[k] + b[k] for k in a} == pytest.approx(both)


def test_availability_and_mean(spark, kpi):
    _, catalog, readings = kpi
    summary = sel.select_summary_channels(catalog)
    avail = {r.col_idx: r.availability_pct for r in
             kpis.threshold_availability(readings, summary, catalog).collect()}
    assert avail == pytest.approx({1: 75.0, 2: 50.0, 3: 0.0, 4: 25.0, 5: 50.0})
    mean = kpis.mean_availability(kpis.threshold_availability(readings, summary, catalog)).first()
    assert mean.mean_pct == pytest.approx(40.0)


def test_rankings_last_and_sum(spark, kpi):
    _, catalog, readings = kpi
    energy = kpis.channel_energy(readings, catalog)
    summary = sel.select_summary_channels(catalog)
    last = kpis.rank_inverters(kpis.component_energy(energy, summary)).orderBy("position").collect()
    assert [(r.component, r.energy) for r in last] == [("INVC_02", 6.0), ("INVC_01", 2.0), ("INVC_03", 0.0),
                                                        ("INVC_04", -0.25)]
    summed = kpis.rank_inverters(kpis.component_energy(energy, summary, "sum")).orderBy("position").first()
    assert (summed.component, summed.energy) == ("INVC_01", pytest.approx(22.0))


def test_time_forms(spark):
    texts = ["2021-01-01 00:05:00", "2021-01-01T00:05:00", "03/01/2021 07:50", "31/12/2020 25:00",
             "2021-02-30 00:00:00", "not a time", "#VALUE!", "--", None, " 2021-01-01 00:05:00",
             "2021-01-01 00:05:60", "2021-01-01 00:05:01"]
    got = [r.t for r in spark.createDataFrame([(t,) for t in texts], "s string")
           .select(parse_sample_time("s").alias("t")).collect()]
    assert got == [dt.datetime(2021, 1, 1, 0, 5), dt.datetime(2021, 1, 1, 0, 5), dt.datetime(2021, 1, 3, 7, 50),
                   None, None, None, None, None, None, None, None, dt.datetime(2021, 1, 1, 0, 5, 1)]


def test_a_time_is_not_taken_apart_once_per_field(spark):
    parsed = spark.createDataFrame([("2021-01-01 00:05:00",)], "s string").select(parse_sample_time("s").alias("t"))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") <= 5  # only day-first times
