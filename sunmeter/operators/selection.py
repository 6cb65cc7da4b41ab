"""Channel selections over the catalog.

Every test is a literal, case-sensitive substring or prefix test on names
(never LIKE, where '_' would be a wildcard), except ``search_channels``.  The
per-unit selections test each channel against the small list of unit codes
with an array expression, so they need neither a join nor a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunmeter.functions.headers import DEFAULT_UNITS, component_id, mppt_label, string_label

# Inverter-sheet metrics and the name fragment that marks each.
INVERTER_METRICS = (("power", "PowerActive"), ("temperature", "Temperature"), ("voltage", "Voltage"))


def is_inverter_power(column_name: Column) -> Column:
    """Inverter active power in either header style."""
    return column_name.contains("PowerActive") | (column_name.contains("INVC_") & column_name.contains("Active Power"))


def is_fleet_mppt(column_name: Column) -> Column:
    """MPPT normalized-power channel of any inverter."""
    return column_name.contains("MPPT") & column_name.contains("Normalized DC")


def select_fleet_mppt(catalog: DataFrame) -> DataFrame:
    """Every MPPT normalized-power channel of every strings sheet.

    Columns: file_id, col_idx, column_name.
    """
    return (catalog.where((F.col("role") == "strings") & is_fleet_mppt(F.col("column_name")))
            .select("file_id", "col_idx", "column_name"))


def select_inverter_metrics(catalog: DataFrame) -> DataFrame:
    """Inverter channels classed as power, temperature or voltage by name.

    One row per channel and per metric it passes.  Columns: file_id, col_idx,
    canonical_name, metric.
    """
    tests = F.array(*[F.when(F.col("canonical_name").contains(fragment), F.lit(metric))
                      for metric, fragment in INVERTER_METRICS])
    return (catalog.where(F.col("role") == "inverters")
            .select("file_id", "col_idx", "canonical_name",
                    F.explode(F.filter(tests, lambda m: m.isNotNull())).alias("metric")))


def select_summary_channels(catalog: DataFrame) -> DataFrame:
    """Channels of the summary report: inverter active power (second header
    style), string channels and trackers.  Columns: file_id, role, col_idx,
    column_name."""
    name, role = F.col("column_name"), F.col("role")
    test = (((role == "inverters") & name.contains("INVC_") & name.contains("Active Power"))
            | ((role == "strings") & name.contains("STR_"))
            | ((role == "trackers") & name.startswith("TK_")))
    return catalog.where(test).select("file_id", "role", "col_idx", "column_name")


def search_channels(catalog: DataFrame, text: str = "mppt", role: str = "strings") -> DataFrame:
    """Channels of one role whose name contains ``text``, ignoring case.

    Columns: file_id, col_idx, column_name.
    """
    return (catalog.where((F.col("role") == role)
                          & F.lower("column_name").contains(text.lower()))
            .select("file_id", "col_idx", "column_name"))


def header_listing(catalog: DataFrame) -> DataFrame:
    """Column names of each inverters sheet, time column included."""
    return catalog.where(F.col("role") == "inverters").select("file_id", "col_idx", "column_name")


def component_ids(catalog: DataFrame) -> DataFrame:
    """Equipment identifier of every channel: the name before its first ' -'."""
    return catalog.select("file_id", "sheet_idx", "col_idx", "column_name",
                          component_id("column_name").alias("component"))


def mppt_labels(catalog: DataFrame) -> DataFrame:
    """MPPT/string label with terminal letter of every strings channel."""
    return (catalog.where(F.col("role") == "strings")
            .select("file_id", "col_idx", "canonical_name", mppt_label("canonical_name").alias("label")))


def string_labels(catalog: DataFrame) -> DataFrame:
    """String number of current channels named '..._STR_<n> - ...'."""
    return (catalog.where((F.col("role") == "strings") & F.col("column_name").contains("_STR_"))
            .select("file_id", "col_idx", "column_name", string_label("column_name").alias("label")))


def _unit_array(units: Sequence[str]) -> Column:
    return F.array(*[F.lit(u) for u in units])


def select_unit_mppt(catalog: DataFrame, units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """MPPT normalized-power channels of each unit, by repaired name.

    A channel belongs to unit u when canonical_name starts with
    'INV<u> - MPPT' and contains 'Normalized DC'.  Columns: file_id, unit,
    col_idx, canonical_name.
    """
    name = F.col("canonical_name")
    unit = F.explode(F.filter(_unit_array(units),
                              lambda u: F.startswith(name, F.concat(F.lit("INV"), u, F.lit(" - MPPT")))))
    return (catalog.where((F.col("role") == "strings") & name.contains("Normalized DC"))
            .select("file_id", unit.alias("unit"), "col_idx", "canonical_name"))


def select_unit_trackers(catalog: DataFrame, units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """Tracker channels of each unit: canonical_name starts with 'TK_<u>'.

    There is no closing delimiter, so unit '01' also takes 'TK_010...'.
    Columns: file_id, unit, col_idx, canonical_name.
    """
    name = F.col("canonical_name")
    unit = F.explode(F.filter(_unit_array(units),
                              lambda u: F.startswith(name, F.concat(F.lit("TK_"), u))))
    return (catalog.where(F.col("role") == "trackers")
            .select("file_id", unit.alias("unit"), "col_idx", "canonical_name"))


def select_unit_currents(catalog: DataFrame, units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """String current channels of each unit: column_name starts 'INVC_<u>_STR'.

    Columns: file_id, unit, col_idx, column_name, label (string number, NULL
    without '_STR_').
    """
    name = F.col("column_name")
    unit = F.explode(F.filter(_unit_array(units),
                              lambda u: F.startswith(name, F.concat(F.lit("INVC_"), u, F.lit("_STR")))))
    label = F.when(name.contains("_STR_"), string_label(name))
    return (catalog.where(F.col("role") == "strings")
            .select("file_id", unit.alias("unit"), "col_idx", "column_name", label.alias("label")))
