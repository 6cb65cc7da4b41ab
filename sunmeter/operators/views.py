"""Datasets behind the dashboards: labelled series, alignments, snapshots.

Charts draw each channel as a series on a shared time axis.  Here those
series become rows: readings joined to a channel selection and labelled.
Joining the readings to a selection is an equi-join on the channel key; the
selection is a few rows per file, which adaptive execution broadcasts while it
is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunmeter.functions.headers import DEFAULT_UNITS, component_id, mppt_label
from sunmeter.operators import selection as sel

SERIES_COLUMNS = ["file_id", "unit", "panel", "series_idx", "label", "sample_time", "value"]
# Dashboard view names.
UNIT_VIEWS = ("mppt_tracker", "current_tracker")
INVERTER_VIEW = "inverter_detail"


def _series_idx(*partition: str) -> Column:
    return (F.row_number().over(Window.partitionBy(*partition).orderBy("col_idx")) - 1).cast("int")


def number_series(catalog: DataFrame, units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """Series number of each selected MPPT ('power') and tracker channel per
    file, unit and panel, in column order.  Columns: file_id, unit, panel,
    col_idx, series_idx."""
    chosen = (sel.select_unit_mppt(catalog, units).select("file_id", "unit", F.lit("power").alias("panel"), "col_idx")
              .unionByName(sel.select_unit_trackers(catalog, units)
                           .select("file_id", "unit", F.lit("tracker").alias("panel"), "col_idx")))
    return chosen.withColumn("series_idx", _series_idx("file_id", "unit", "panel"))


def view_readiness(samples: DataFrame, status: DataFrame, catalog: DataFrame,
                   units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """Whether each dashboard view of each file and unit has data and channels.

    Unit views need kept samples in both the strings and trackers sheets, and
    a channel in either their power selection or the tracker selection.  The
    inverter view needs inverter samples and a power or temperature channel.
    Columns: file_id, view, unit, status ('no_data', 'no_channels', 'ok').
    """
    has = (samples.groupBy("file_id")
           .agg(*[F.max(F.col("role") == r).alias(f"_{r}") for r in ("inverters", "strings", "trackers")]))
    unit_channels = (sel.select_unit_mppt(catalog, units).select("file_id", "unit", F.lit("mppt_tracker").alias("view"))
                     .unionByName(sel.select_unit_currents(catalog, units)
                                  .select("file_id", "unit", F.lit("current_tracker").alias("view"))))
    trackers = sel.select_unit_trackers(catalog, units).select("file_id", "unit")
    with_trackers = (trackers.select("file_id", "unit", F.explode(F.array(*[F.lit(v) for v in UNIT_VIEWS])).alias("view")))
    channel_flags = (unit_channels.unionByName(with_trackers).distinct().withColumn("_chan", F.lit(True)))
    inv_flags = (sel.select_inverter_metrics(catalog).where(F.col("metric").isin("power", "temperature"))
                 .select("file_id").distinct().withColumn("_inv_chan", F.lit(True)))
    files = status.select("file_id").distinct().join(has, "file_id", "left")
    unit_rows = (files.select("file_id", "_strings", "_trackers",
                              F.explode(F.array(*[F.lit(v) for v in UNIT_VIEWS])).alias("view"))
                 .withColumn("unit", F.explode(F.array(*[F.lit(u) for u in units])))
                 .join(channel_flags, ["file_id", "view", "unit"], "left")
                 .select("file_id", "view", "unit",
                         F.when(~(F.coalesce("_strings", F.lit(False)) & F.coalesce("_trackers", F.lit(False))),
                                F.lit("no_data"))
                          .when(F.col("_chan").isNull(), F.lit("no_channels"))
                          .otherwise(F.lit("ok")).alias("status")))
    inv_rows = (files.join(inv_flags, "file_id", "left")
                .select("file_id", F.lit(INVERTER_VIEW).alias("view"), F.lit(None).cast("string").alias("unit"),
                        F.when(~F.coalesce("_inverters", F.lit(False)), F.lit("no_data"))
                         .when(F.col("_inv_chan").isNull(), F.lit("no_channels"))
                         .otherwise(F.lit("ok")).alias("status")))
    return unit_rows.unionByName(inv_rows)


def _ready(readiness: DataFrame, view: str, by_unit: bool = True) -> DataFrame:
    keys = ["file_id", "unit"] if by_unit else ["file_id"]
    return readiness.where((F.col("view") == view) & (F.col("status") == "ok")).select(*keys).distinct()


def _readings_of(readings: DataFrame, chosen: DataFrame, role: str) -> DataFrame:
    return (readings.where(F.col("role") == role).select("file_id", "col_idx", "row_idx", "sample_time", "value")
            .join(chosen, ["file_id", "col_idx"]))


def _tracker_name(canonical_name: Column | str) -> Column:
    return component_id(canonical_name)


def unit_tracker_series(readings: DataFrame, catalog: DataFrame, readiness: DataFrame, view: str,
                        units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """Labelled series of one unit dashboard, for units whose view is ready.

    'mppt_tracker': MPPT channels (panel 'power', label the MPPT label) and
    trackers labelled 'Rastreador <id>'.  'current_tracker': current channels
    (panel 'current', label 'String <n>') and trackers labelled 'Tracker <id>'.
    """
    if view == "mppt_tracker":
        power = (sel.select_unit_mppt(catalog, units)
                 .select("file_id", "unit", "col_idx", F.lit("power").alias("panel"),
                         mppt_label("canonical_name").alias("label")))
        tracker_prefix = "Rastreador "
    elif view == "current_tracker":
        power = (sel.select_unit_currents(catalog, units)
                 .select("file_id", "unit", "col_idx", F.lit("current").alias("panel"),
                         F.concat(F.lit("String "), F.col("label")).alias("label")))
        tracker_prefix = "Tracker "
    else:
        raise ValueError(f"unknown unit view {view!r}")
    trackers = (sel.select_unit_trackers(catalog, units)
                .select("file_id", "unit", "col_idx", F.lit("tracker").alias("panel"),
                        F.concat(F.lit(tracker_prefix), _tracker_name("canonical_name")).alias("label")))
    ready = _ready(readiness, view)
    chosen = (power.unionByName(trackers).join(ready, ["file_id", "unit"])
              .withColumn("series_idx", _series_idx("file_id", "unit", "panel")))
    role_of = F.when(F.col("panel") == "tracker", F.lit("trackers")).otherwise(F.lit("strings"))
    chosen = chosen.withColumn("role", role_of)
    rows = (readings.select("file_id", "role", "col_idx", "sample_time", "value")
            .join(chosen, ["file_id", "role", "col_idx"]))
    return rows.select(*SERIES_COLUMNS)


def inverter_detail_series(readings: DataFrame, catalog: DataFrame, readiness: DataFrame) -> DataFrame:
    """Power, temperature and voltage series of every inverter, labelled by
    inverter, for files whose inverter view is ready.  Columns: file_id,
    panel, series_idx, label, sample_time, value."""
    ready = _ready(readiness, INVERTER_VIEW, by_unit=False)
    chosen = (sel.select_inverter_metrics(catalog).join(ready, "file_id")
              .select("file_id", "col_idx", F.col("metric").alias("panel"),
                      _tracker_name("canonical_name").alias("label"))
              .withColumn("series_idx", _series_idx("file_id", "panel")))
    return (_readings_of(readings, chosen, "inverters")
            .select("file_id", "panel", "series_idx", "label", "sample_time", "value"))


def inverter_snapshot(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each inverter's power, temperature and voltage side by side per sample.

    Values of several channels of one metric (two voltages) are averaged.
    Columns: file_id, component, row_idx, sample_time, power, temperature,
    voltage.
    """
    chosen = (sel.select_inverter_metrics(catalog)
              .select("file_id", "col_idx", "metric", component_id("canonical_name").alias("component")))
    rows = _readings_of(readings, chosen, "inverters")
    return (rows.groupBy("file_id", "component", "row_idx")
            .agg(F.min("sample_time").alias("sample_time"),
                 *[F.avg(F.when(F.col("metric") == m, F.col("value"))).alias(m)
                   for m in ("power", "temperature", "voltage")]))


def align_unit_trackers(readings: DataFrame, catalog: DataFrame, kind: str,
                        units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """Pair each power (or current) reading of a unit with the unit's tracker
    angles at exactly the same instant, unmatched readings kept.

    kind 'mppt': columns file_id, unit, sample_time, mppt, power, tracker,
    angle.  kind 'current': file_id, unit, sample_time, string, current,
    tracker, angle.  Each pair of readings at one instant of one unit is a row,
    so energy must not be summed from this table.
    """
    if kind == "mppt":
        chosen = sel.select_unit_mppt(catalog, units).select(
            "file_id", "unit", "col_idx", mppt_label("canonical_name").alias("mppt"))
        name, measure = "mppt", "power"
    elif kind == "current":
        chosen = sel.select_unit_currents(catalog, units).select(
            "file_id", "unit", "col_idx", F.col("label").alias("string"))
        name, measure = "string", "current"
    else:
        raise ValueError(f"unknown kind {kind!r}")
    side = (_readings_of(readings, chosen, "strings")
            .select("file_id", "unit", "sample_time", name, F.col("value").alias(measure)))
    trk = (_readings_of(readings, sel.select_unit_trackers(catalog, units)
                        .select("file_id", "unit", "col_idx", _tracker_name("canonical_name").alias("tracker")),
                        "trackers")
           .select("file_id", "unit", "sample_time", "tracker", F.col("value").alias("angle")))
    return (side.join(trk, ["file_id", "unit", "sample_time"], "full")
            .select("file_id", "unit", "sample_time", name, measure, "tracker", "angle"))


def tracker_power_correlation(aligned: DataFrame) -> DataFrame:
    """Pearson correlation of MPPT power and tracker angle per (file, unit,
    mppt, tracker) over instants where both are present; NULL with fewer than
    three pairs or a constant side."""
    both = F.col("power").isNotNull() & F.col("angle").isNotNull()
    p, a = F.when(both, F.col("power")), F.when(both, F.col("angle"))
    stats = (aligned.where(F.col("mppt").isNotNull() & F.col("tracker").isNotNull())
             .groupBy("file_id", "unit", "mppt", "tracker")
             .agg(F.count_if(both).alias("n_pairs"), F.covar_pop(p, a).alias("_cov"),
                  F.stddev_pop(p).alias("_sp"), F.stddev_pop(a).alias("_sa"),
                  F.min(p).alias("_p0"), F.max(p).alias("_p1"), F.min(a).alias("_a0"), F.max(a).alias("_a1")))
    # Pearson r = cov / (sd_p * sd_a).  A constant side is detected exactly
    # (min equals max), since its computed deviation may carry rounding noise.
    r = F.try_divide(F.col("_cov"), F.col("_sp") * F.col("_sa"))
    ok = (F.col("n_pairs") >= 3) & (F.col("_p0") < F.col("_p1")) & (F.col("_a0") < F.col("_a1"))
    return stats.select("file_id", "unit", "mppt", "tracker", "n_pairs",
                        F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))
