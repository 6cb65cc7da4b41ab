"""Header numbering, terminals and repaired names on a hand-built sheet."""

from __future__ import annotations

from sunmeter.functions.headers import component_id, mppt_label, normalize_mppt_token, string_label
from sunmeter.operators import catalog as cat
from tests.fixtures import HEADER_CASES, SHEET_ROWS_SCHEMA, aliases, header_sheet_rows


def test_numbering_terminals_and_repaired_names(spark):
    rows = spark.createDataFrame(header_sheet_rows(), SHEET_ROWS_SCHEMA)
    got = {r.col_idx: r for r in cat.channel_catalog(rows, aliases(spark)).collect()}
    for idx, (header, column_name, canonical) in enumerate(HEADER_CASES):
        assert got[idx].header == header
        assert got[idx].column_name == column_name, idx
        assert got[idx].canonical_name == canonical, idx
        assert got[idx].role == "strings"
    assert got[1].terminal == "B" and got[0].terminal == "A" and got[4].terminal is None
    assert got[12].terminal == "B"
    assert got[14].column_name == "x"


def test_name_expressions(spark):
    df = spark.createDataFrame([("INV01 - MPPT1_STR01 and MPPT2_ST|3", "INVC_01_STR_12 - Current"),
                                ("MPPT0000_STG0", "INVC_01_STR7"),
                                ("a - b", "x")], "a string, b string")
    out = df.select(normalize_mppt_token("a").alias("n"), component_id("b").alias("c"),
                    string_label("b").alias("s"), mppt_label("a").alias("m")).collect()
    assert out[0].n == "INV01 - MPPT 01 STG 01 and MPPT 02 STG 03"
    assert out[1].n == "MPPT 00 STG 00"
    assert out[0].c == "INVC_01_STR_12" and out[0].s == "12"
    assert out[1].s is None and out[1].c == "INVC_01_STR7"
    assert out[2].m == "b" and out[0].m == "MPPT1_STR01 and MPPT2_ST|3"


def test_role_resolution_prefers_priority_then_last_sheet(spark):
    rows = spark.createDataFrame([
        (1, "INVERSORES", 0, 0, ["sample_time"], ["text"], None),
        (1, "Inverters", 1, 0, ["sample_time"], ["text"], None),
        (1, "Inverters ", 2, 0, ["sample_time"], ["text"], None),
        (1, "strings", 3, 0, ["sample_time"], ["text"], None),
        (1, "Strings", 4, 0, ["sample_time"], ["text"], None),
        (2, None, None, None, None, None, "not a workbook"),
    ], SHEET_ROWS_SCHEMA)
    roles = {r.role: (r.sheet_idx, r.sheet) for r in cat.resolve_sheet_roles(cat.list_sheets(rows), aliases(spark)).collect()}
    assert roles == {"inverters": (1, "Inverters"), "strings": (4, "Strings")}
    status = {(r.file_id, r.role): r.status for r in cat.ingest_status(rows, aliases(spark)).collect()}
    assert status[(1, "inverters")] == "empty" and status[(1, "trackers")] == "missing_sheet"
    assert status[(2, "strings")] == "unreadable"
    assert len(status) == 6


def test_sheet_names_are_sorted_only_once_per_sheet(spark):
    rows = spark.createDataFrame([(1, None, 0), (1, "b", 0), (1, "a", 0), (2, None, 0), (3, "c", None)], "file_id bigint, sheet string, sheet_idx int")
    sheets = cat.list_sheets(rows)
    assert sorted(tuple(r) for r in sheets.collect()) == [(1, 0, "a"), (2, 0, None)]
    assert "collect_set" not in sheets._jdf.queryExecution().executedPlan().toString()  # it would sort every row of the table
