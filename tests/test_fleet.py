"""Fleet jobs checked against brute-force answers, bounds and round trips."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from sunmeter.operators import fleet
from sunmeter.operators.fleet import connected_components
from sunmeter.plans import dashboard_queries as dq
from sunmeter.plans import fleet_queries as fq
from sunmeter.plans.telemetry import TELEMETRY_SQL_CTES
from sunmeter.session import checkpoint_root
from tests.compare import duckdb_result

COVERAGE_SQL = TELEMETRY_SQL_CTES + (
    "SELECT DISTINCT k.file_id, w.plant_id, k.sample_date FROM kept_all k JOIN workbooks w ON w.file_id = k.file_id")


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_day = {}
    for file_id, plant_id, day in pairs:
        find(file_id)
        by_day.setdefault((plant_id, day), []).append(file_id)
    for files in by_day.values():
        for f in files[1:]:
            a, b = find(files[0]), find(f)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for f in parent:
        groups.setdefault(find(f), []).append(f)
    return {f: (min(g), len(g)) for g in groups.values() for f in g}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_delivery_groups_match_union_find(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    cov = duckdb_result(folder, COVERAGE_SQL)
    expected = _union_find_groups(cov.itertuples(index=False, name=None))
    got = {r.file_id: (r.group_id, r.group_size) for r in fq.delivery_groups(spark, folder).collect()}
    assert got == expected


def test_connected_components_on_a_long_chain_and_a_star(spark):
    checkpoint_root(spark)
    chain = [(i + 1, i) for i in range(1, 40)]          # 1-2-...-40
    star = [(100, 150), (100, 120), (130, 100)]         # centre 100
    edges = spark.createDataFrame(chain + star, "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{n: 100 for n in (100, 120, 130, 150)}}


MERGED_VALUES_SQL = TELEMETRY_SQL_CTES + """
, kept_names AS (
  SELECT k.file_id, k.role, k.row_idx, c.column_name, k.sample_time,
         CASE WHEN k.kinds[c.col_idx + 1] IN ('int', 'float') THEN TRY_CAST(k.cells[c.col_idx + 1] AS DOUBLE) END AS value
  FROM kept_all k JOIN chans c ON c.file_id = k.file_id AND c.sheet_idx = k.sheet_idx
), merged AS (
  SELECT * FROM (
    SELECT n.*, w.plant_id, row_number() OVER (PARTITION BY w.plant_id, n.role, n.column_name, n.sample_time
                                             ORDER BY w.received_at DESC, n.file_id DESC, n.row_idx DESC) AS rn
    FROM kept_names n JOIN workbooks w ON w.file_id = n.file_id) WHERE rn = 1
)
SELECT plant_id, role, column_name, CAST(sample_time AS DATE) AS sample_date, value FROM merged
"""


@pytest.fixture(scope="module")
def merged_pdf(data_dir):
    return duckdb_result(f"{data_dir}/sf0.01", MERGED_VALUES_SQL)


def _inverter_power(pdf):
    name = pdf.column_name
    return pdf[(pdf.role == "inverters") & (name.str.contains("PowerActive", regex=False)
                                            | (name.str.contains("INVC_", regex=False)
                                               & name.str.contains("Active Power", regex=False)))]


def test_power_quantiles_rank_within_bound(spark, data_dir, merged_pdf):
    got = fq.approx_power_quantiles(spark, f"{data_dir}/sf0.01").collect()
    power = _inverter_power(merged_pdf).dropna(subset=["value"])
    groups = {k: sorted(g.value) for k, g in power.groupby(["plant_id", "column_name"])}
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.plant_id, r.column_name)]
        n = len(values)
        assert r.n_values == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (r, q)


def test_active_strings_within_five_percent(spark, data_dir, merged_pdf):
    got = {(r.plant_id, r.sample_date): r.n_active_est
           for r in fq.approx_active_strings(spark, f"{data_dir}/sf0.01").collect()}
    pdf = merged_pdf[(merged_pdf.role == "strings") & merged_pdf.column_name.str.contains("MPPT", regex=False)
                     & merged_pdf.column_name.str.contains("Normalized DC", regex=False)]
    exact = {}
    for (plant, day), g in pdf.groupby(["plant_id", "sample_date"]):
        exact[(plant, day.date())] = g[g.value > 0].column_name.nunique()
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert (got[key] == 0) == (n == 0)
        assert abs(got[key] - n) <= 0.05 * n


def test_fleet_daily_energy_estimate_within_two_percent(spark, data_dir, merged_pdf):
    got = {r.sample_date: r.energy_est for r in fq.approx_fleet_daily_energy(spark, f"{data_dir}/sf0.01").collect()}
    exact = _inverter_power(merged_pdf).groupby("sample_date").value.sum() * 5 / 60
    assert {d.date(): v for d, v in exact.items()}.keys() == got.keys()
    for d, v in exact.items():
        assert abs(got[d.date()] - v) <= 0.02 * abs(v) + 1e-9


def test_correlation_matches_pandas(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    aligned = dq.align_mppt_trackers(spark, folder).toPandas()
    got = {(r.file_id, r.unit, r.mppt, r.tracker): (r.n_pairs, r.correlation)
           for r in dq.tracker_power_correlation(spark, folder).collect()}
    both = aligned.dropna(subset=["mppt", "tracker"])
    assert len(got) == both.groupby(["file_id", "unit", "mppt", "tracker"]).ngroups
    for key, g in both.groupby(["file_id", "unit", "mppt", "tracker"]):
        pairs = g.dropna(subset=["power", "angle"])
        n, r = got[key]
        assert n == len(pairs)
        if n >= 3 and pairs.power.nunique() > 1 and pairs.angle.nunique() > 1:
            assert r == pytest.approx(pairs.power.corr(pairs.angle), abs=1e-9)
        else:
            assert r is None, (key, n, pairs.power.nunique(), pairs.angle.nunique(), pairs.power.tolist()[:5], pairs.angle.tolist()[:5])


def test_merge_upsert_is_idempotent(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    location = str(tmp_path / "plant_readings")
    first = fq.merge_plant_readings(spark, folder, location).collect()
    second = fq.merge_plant_readings(spark, folder, location).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)


def _auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y]
    neg = [s for y, s in zip(labels, scores) if not y]
    return sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))


def test_completeness_keeps_one_row_per_hour_of_samples_on_the_grid(spark):
    times = ["10:00:00", "10:05:00", "10:05:00", "10:55:00", "11:00:00", "11:01:00", "11:01:00", "11:00:30"]
    rows = [(1, "strings", dt.date(2021, 1, 1), dt.datetime.fromisoformat(f"2021-01-01 {t}")) for t in times]
    rows.append((2, "strings", dt.date(2021, 1, 1), dt.datetime(2021, 1, 1, 12, 0, 0, 1)))
    found = fleet.sample_completeness(spark.createDataFrame(rows, "file_id bigint, role string, sample_date date, sample_time timestamp_ntz"))
    assert {tuple(r)[:1] + tuple(r)[3:] for r in found.collect()} == {(1, 8, 4, 284, 3, 2), (2, 1, 0, 288, 1, 0)}
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("sample_time" in line for line in shuffles)
