"""Small sheet-row tables built by the tests (all values invented for the tests)."""

from __future__ import annotations

SHEET_ROWS_SCHEMA = ("file_id bigint, sheet string, sheet_idx int, row_idx int, "
                     "cells array<string>, kinds array<string>, error string")
ALIASES = [("inverters", "inverters", 1), ("inversores", "inverters", 2),
           ("strings", "strings", 1), ("trackers", "trackers", 1)]


def kind_of(text):
    if text is None:
        return "blank"
    try:
        float(text)
    except ValueError:
        return "text"
    return "int" if text.lstrip("-").isdigit() else "float"


def row(file_id, sheet, sheet_idx, row_idx, cells, kinds=None):
    cells = list(cells)
    while cells and cells[-1] is None:
        cells.pop()
    kinds = kinds or [kind_of(c) for c in cells]
    return (file_id, sheet, sheet_idx, row_idx, cells, kinds, None)


def aliases(spark):
    return spark.createDataFrame(ALIASES, "alias string, role string, priority int")


# Header repair: one strings sheet, in column order.
HEADER_CASES = [
    ("INV08 - MPPT1_STR01", "INV08 - MPPT1_STR01", "INV08 - MPPT 01 STG 01 A"),
    ("INV08 - MPPT1_STR01", "INV08 - MPPT1_STR01.1", "INV08 - MPPT 01 STG 01 B"),
    ("INV08 - MPPT12_STR02", "INV08 - MPPT12_STR02", "INV08 - MPPT 12 STG 02 A"),
    ("INV08 - MPPT12_STR02", "INV08 - MPPT12_STR02.1", "INV08 - MPPT 12 STG 02 B"),
    ("INV08 - MPPT12_STR02", "INV08 - MPPT12_STR02.2", "INV08 - MPPT 12 STG 02.2"),
    ("INV01 - MPPT3_STG4 - Normalized DC Power", "INV01 - MPPT3_STG4 - Normalized DC Power",
     "INV01 - MPPT 03 STG 04 A - Normalized DC Power"),
    ("INV01 - MPPT3_STG4 - Normalized DC Power", "INV01 - MPPT3_STG4 - Normalized DC Power.1",
     "INV01 - MPPT 03 STG 04 B - Normalized DC Power"),
    ("INV01 - MPPT123_STR007", "INV01 - MPPT123_STR007", "INV01 - MPPT 123 STG 07"),
    ("INV01 - MPPT total", "INV01 - MPPT total", "INV01 - MPPT total"),
    ("MPPT1_STR01", "MPPT1_STR01", "MPPT1_STR01"),
    ("TK_01 - Position", "TK_01 - Position", "TK_01 - Position A"),
    ("TK_01 - Position", "TK_01 - Position.1", "TK_01 - Position B"),
    ("Firmware 2.1", "Firmware 2.1", "Firmware 2 B"),
    (None, "Unnamed: 13", "Unnamed: 13"),
]


def header_sheet_rows():
    return [row(1, "Strings", 0, 0, [h for h, _, _ in HEADER_CASES[:13]] + [None, "x"],
                kinds=["text"] * 13 + ["blank", "text"])]


# KPI sheet: five active-power channels, the fifth repeating the first's header.
KPI_HEADER = ["sample_time", "INVC_01 - Active Power", "INVC_02 - Active Power", "INVC_03 - Active Power",
              "INVC_04 - Active Power", "INVC_01 - Active Power"]
KPI_ROWS = [
    ("2020-12-31 23:55:00", "99", "99", "99", "99", "99"),
    ("2021-01-02 23:55:00", "60", "24", None, "-6", "12"),
    ("2021-01-01 00:00:00", "0", None, None, "0", "0"),
    ("not a time", "99", "99", "99", "99", "99"),
    ("2021-01-01 12:00:00", "120", "48", None, "3", "12"),
    ("01/01/2021 12:00", "60", "NaN", None, "0", "0"),
    ("2021-01-03 00:00:00", "99", "99", "99", "99", "99"),
]


def kpi_sheet_rows():
    out = [row(7, "Inversores", 0, 0, KPI_HEADER, kinds=["text"] * 6)]
    for i, cells in enumerate(KPI_ROWS, start=1):
        kinds = ["datetime" if c and c[:4].isdigit() and ":" in c else "text" if i == 4 or "/" in (c or "") else
                 kind_of(c) for c in cells[:1]] + [kind_of(c) for c in cells[1:]]
        out.append(row(7, "Inversores", 0, i, cells, kinds=kinds[:len([c for c in cells])]))
    return out
