"""Sheets, sheet roles and the channel catalog.

A channel is one header position of a sheet, identified by
``(file_id, sheet_idx, col_idx)`` because header texts repeat.  It carries
three names: ``header`` as written, ``column_name`` with repeats numbered
('.1', '.2') and ``canonical_name`` after repair (MPPT token normalized, A/B
terminal placed).

The catalog grows with the number of files times their header width, which is
tiny next to the readings; every window here is partitioned by file and sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunmeter.functions.headers import canonical_header, component_id

ROLES = ("inverters", "strings", "trackers")
# Header text that marks the time column of a role sheet.
TIME_HEADER = "sample_time"


def list_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Every sheet of every workbook in workbook order, unreadable ones included.

    Columns: file_id, sheet_idx, sheet.  File-level error rows (NULL
    sheet_idx) give nothing.
    """
    # The name is taken from any row that carries it; a sheet whose rows all lack
    # one is listed with NULL.  Taking equal rows together first keeps the whole
    # table out of the sort that the smallest text of a group needs.
    return (sheet_rows.where(F.col("sheet_idx").isNotNull())
            .select("file_id", "sheet_idx", "sheet").distinct()
            .groupBy("file_id", "sheet_idx").agg(F.min("sheet").alias("sheet")))


def resolve_sheet_roles(sheets: DataFrame, role_aliases: DataFrame) -> DataFrame:
    """The sheet playing each role in each workbook.

    A sheet is a candidate when its lower-cased (not trimmed) name equals an
    alias.  The smallest alias priority wins, then the largest sheet_idx.
    ``role_aliases`` is a fixed lookup of a few rows, so it is broadcast.
    Columns: file_id, role, sheet_idx, sheet.
    """
    aliases = F.broadcast(role_aliases.select("alias", "role", "priority"))
    candidates = sheets.join(aliases, F.lower(sheets["sheet"]) == aliases["alias"])
    return (candidates.groupBy("file_id", "role")
            .agg(F.max_by(F.struct("sheet_idx", "sheet"),
                          F.struct((-F.col("priority")).alias("p"), F.col("sheet_idx"))).alias("w"))
            .select("file_id", "role", "w.sheet_idx", "w.sheet"))


def header_cells(sheet_rows: DataFrame) -> DataFrame:
    """One row per header position: file_id, sheet_idx, sheet, col_idx, header.

    The sheet name comes from ``list_sheets``, so a header row that lacks it
    still carries the sheet's name.
    """
    names = list_sheets(sheet_rows)
    return (sheet_rows.where(F.col("row_idx") == 0)
            .select("file_id", "sheet_idx", F.posexplode("cells").alias("col_idx", "header"))
            .join(names, ["file_id", "sheet_idx"])
            .select("file_id", "sheet_idx", "sheet", F.col("col_idx").cast("int").alias("col_idx"), "header"))


def number_duplicate_headers(headers: DataFrame) -> DataFrame:
    """Give repeated header texts distinct names, left to right.

    A blank header is named 'Unnamed: <col_idx>'.  The first occurrence of a
    text keeps it; the n-th repeat becomes '<text>.<n>' (exact,
    case-sensitive comparison).  Adds column_name.
    """
    name = F.coalesce(F.col("header"), F.concat(F.lit("Unnamed: "), F.col("col_idx").cast("string")))
    w = Window.partitionBy("file_id", "sheet_idx", "_name").orderBy("col_idx")
    repeat = F.row_number().over(w) - 1
    return (headers.withColumn("_name", name)
            .withColumn("column_name",
                        F.when(repeat == 0, F.col("_name"))
                         .otherwise(F.concat(F.col("_name"), F.lit("."), repeat.cast("string"))))
            .drop("_name"))


def label_terminals(numbered: DataFrame) -> DataFrame:
    """Terminal letters of duplicated channels.

    'A' when another name of the same sheet is this name plus '.1'; else 'B'
    when the name ends with '.1'; else NULL.  The '.1' names are matched back
    to their base with an equi-join rather than collecting sibling names.
    """
    copies = (numbered.where(F.col("column_name").endswith(".1"))
              .select("file_id", "sheet_idx",
                      F.expr("substring(column_name, 1, length(column_name) - 2)").alias("column_name"))
              .distinct()
              .withColumn("_has_copy", F.lit(True)))
    return (numbered.join(copies, ["file_id", "sheet_idx", "column_name"], "left")
            .withColumn("terminal",
                        F.when(F.col("_has_copy"), F.lit("A"))
                         .when(F.col("column_name").endswith(".1"), F.lit("B")))
            .drop("_has_copy"))


def canonical_headers(labelled: DataFrame) -> DataFrame:
    """Adds canonical_name, the repaired form of column_name."""
    return labelled.withColumn("canonical_name", canonical_header("column_name", "terminal"))


def channel_catalog(sheet_rows: DataFrame, role_aliases: DataFrame) -> DataFrame:
    """Every header position of every sheet with role and names.

    Columns: file_id, sheet_idx, sheet, role, col_idx, header, column_name,
    terminal, canonical_name, component.  ``role`` is NULL for sheets no role
    uses.  Sheets without a header row give no rows.
    """
    headers = canonical_headers(label_terminals(number_duplicate_headers(header_cells(sheet_rows))))
    roles = resolve_sheet_roles(list_sheets(sheet_rows), role_aliases).select("file_id", "sheet_idx", "role")
    return (headers.join(roles, ["file_id", "sheet_idx"], "left")
            .select("file_id", "sheet_idx", "sheet", "role", "col_idx", "header", "column_name",
                    "terminal", "canonical_name", component_id("column_name").alias("component")))


def sheet_layout(catalog: DataFrame) -> DataFrame:
    """Role sheets that have a time column, with its position and header width.

    Columns: file_id, role, sheet_idx, sheet, time_col, n_cols, column_names (the
    numbered names in column order; one header's width).  The first header
    equal to 'sample_time' is the time column.
    """
    return (catalog.where(F.col("role").isNotNull())
            .groupBy("file_id", "role", "sheet_idx")
            .agg(F.first("sheet").alias("sheet"),
                 F.min(F.when(F.col("header") == TIME_HEADER, F.col("col_idx"))).alias("time_col"),
                 F.count(F.lit(1)).cast("int").alias("n_cols"),
                 F.sort_array(F.collect_list(F.struct("col_idx", "column_name"))).alias("_names"))
            .where(F.col("time_col").isNotNull())
            .withColumn("column_names", F.col("_names.column_name"))
            .drop("_names"))


def channels(catalog: DataFrame) -> DataFrame:
    """Catalog rows that are measurement channels: non-time positions of role
    sheets with a time column.  Adds time_col."""
    layout = sheet_layout(catalog).select("file_id", "sheet_idx", "time_col")
    return (catalog.join(layout, ["file_id", "sheet_idx"])
            .where(F.col("col_idx") != F.col("time_col")))


def sheet_stats(sheet_rows: DataFrame) -> DataFrame:
    """Per (file_id, sheet_idx): has_error, has_header, has_data.

    Reads only key and error columns, and aggregates map-side first.  A
    file-level error row appears with NULL sheet_idx.
    """
    return (sheet_rows.groupBy("file_id", "sheet_idx")
            .agg(F.max(F.col("error").isNotNull()).alias("has_error"),
                 F.max(F.col("row_idx") == 0).alias("has_header"),
                 F.max(F.col("row_idx") >= 1).alias("has_data")))


def ingest_status(sheet_rows: DataFrame, role_aliases: DataFrame) -> DataFrame:
    """Whether each role's sheet of each file is usable, or why not.

    Three rows per file: file_id, role, status, the first that applies of
    'unreadable' (file or chosen sheet has an error row), 'missing_sheet',
    'empty' (no data row), 'no_time_column' (no header cell exactly
    'sample_time'), 'ok'.
    """
    stats = sheet_stats(sheet_rows)
    files = (stats.groupBy("file_id")
             .agg(F.max(F.when(F.col("sheet_idx").isNull(), F.col("has_error"))).alias("file_error")))
    chosen = resolve_sheet_roles(list_sheets(sheet_rows), role_aliases)
    timed = (header_cells(sheet_rows).where(F.col("header") == TIME_HEADER)
             .select("file_id", "sheet_idx").distinct().withColumn("has_time", F.lit(True)))
    status = (F.when(F.coalesce(F.col("file_error"), F.lit(False)) | F.coalesce(F.col("has_error"), F.lit(False)),
                     F.lit("unreadable"))
               .when(F.col("sheet_idx").isNull(), F.lit("missing_sheet"))
               .when(~F.coalesce(F.col("has_data"), F.lit(False)), F.lit("empty"))
               .when(F.col("has_time").isNull(), F.lit("no_time_column"))
               .otherwise(F.lit("ok")))
    return (files.withColumn("role", F.explode(F.array(*[F.lit(r) for r in ROLES])))
            .join(chosen, ["file_id", "role"], "left")
            .join(stats.where(F.col("sheet_idx").isNotNull()), ["file_id", "sheet_idx"], "left")
            .join(timed, ["file_id", "sheet_idx"], "left")
            .select("file_id", "role", status.alias("status")))
