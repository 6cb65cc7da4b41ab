"""Energy, low-generation audits, rankings and availability.

Readings are aggregated by channel with map-side partial aggregation, so a
shuffle carries about one row per channel per task; results are then
left-joined from the channel list so that channels without readings still
appear (energy 0.0, availability NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunmeter.functions.headers import component_id
from sunmeter.operators.catalog import channels, sheet_layout
from sunmeter.operators.cleaning import INTERVAL_MINUTES
from sunmeter.operators.selection import is_fleet_mppt

# Default energy limit at or below which a channel counts as low generation.
MAX_LOW_ENERGY = 0.1
CHANNEL_KEY = ["file_id", "role", "col_idx"]


def energy_expr(sum_col, interval_minutes: float = INTERVAL_MINUTES):
    """Rectangle-rule energy of a sum of readings; 0.0 when there is none."""
    return F.coalesce(sum_col, F.lit(0.0)) * F.lit(float(interval_minutes) / 60.0)


def channel_energy(readings: DataFrame, catalog: DataFrame,
                   interval_minutes: float = INTERVAL_MINUTES) -> DataFrame:
    """Energy of every channel: sum of its readings times the interval in hours.

    Gaps add nothing, repeated times count each time, negative readings
    subtract; a channel with no value, or whose sheet kept no samples, has
    0.0.  Columns: file_id, role, col_idx, column_name, energy.
    """
    sums = readings.groupBy(*CHANNEL_KEY).agg(F.sum("value").alias("_sum"))
    return (channels(catalog).select(*CHANNEL_KEY, "column_name")
            .join(sums, CHANNEL_KEY, "left")
            .select(*CHANNEL_KEY, "column_name", energy_expr(F.col("_sum"), interval_minutes).alias("energy")))


def low_generation_inverters(energy: DataFrame, max_energy: float = MAX_LOW_ENERGY) -> DataFrame:
    """'PowerActive' inverter channels with energy <= max_energy."""
    return (energy.where((F.col("role") == "inverters") & F.col("column_name").contains("PowerActive")
                         & (F.col("energy") <= max_energy))
            .select("file_id", "column_name", "energy"))


def low_generation_strings(energy: DataFrame, max_energy: float = MAX_LOW_ENERGY) -> DataFrame:
    """MPPT normalized-power channels with energy <= max_energy; A and B
    terminals are separate channels."""
    return (energy.where((F.col("role") == "strings") & is_fleet_mppt(F.col("column_name"))
                         & (F.col("energy") <= max_energy))
            .select("file_id", "column_name", "energy"))


def low_generation_count(low_strings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Number of low MPPT channels per file with a timed strings sheet, 0 included."""
    files = sheet_layout(catalog).where(F.col("role") == "strings").select("file_id").distinct()
    counts = low_strings.groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"))
    return (files.join(counts, "file_id", "left")
            .select("file_id", F.coalesce("_n", F.lit(0)).cast("long").alias("n_low")))


def low_generation_audit(energy: DataFrame, catalog: DataFrame, max_energy: float = MAX_LOW_ENERGY) -> DataFrame:
    """Low inverter and MPPT channels of every file with the file's count of
    low strings.  Columns: file_id, role, column_name, energy, n_low_strings."""
    inv = low_generation_inverters(energy, max_energy).withColumn("role", F.lit("inverters"))
    strs = low_generation_strings(energy, max_energy)
    counts = low_generation_count(strs, catalog)
    rows = inv.unionByName(strs.withColumn("role", F.lit("strings")))
    return (rows.join(counts, "file_id", "left")
            .select("file_id", "role", "column_name", "energy",
                    F.coalesce("n_low", F.lit(0)).cast("long").alias("n_low_strings")))


def component_energy(energy: DataFrame, summary_channels: DataFrame, on_collision: str = "last") -> DataFrame:
    """Energy keyed by component for the summary's inverter and string channels.

    'last': the selected channel with the largest col_idx wins; 'sum': the
    component's channels are added.  Columns: file_id, role, component, energy.
    """
    sel = (summary_channels.where(F.col("role").isin("inverters", "strings"))
           .select(*CHANNEL_KEY, component_id("column_name").alias("component")))
    joined = sel.join(energy.select(*CHANNEL_KEY, "energy"), CHANNEL_KEY)
    if on_collision == "last":
        agg = F.max_by("energy", "col_idx")
    elif on_collision == "sum":
        agg = F.sum("energy")
    else:
        raise ValueError(f"on_collision must be 'last' or 'sum', not {on_collision!r}")
    return joined.groupBy("file_id", "role", "component").agg(agg.alias("energy"))


def rank_components(component_energy_df: DataFrame, role: str) -> DataFrame:
    """Components of one role ranked per file by energy, highest first, ties
    by component.  Columns: file_id, position, component, energy."""
    # Energies equal up to summation order are ties: rank on the value rounded
    # to 1e-9 so the order does not depend on how partial sums were combined.
    w = Window.partitionBy("file_id").orderBy(F.round("energy", 9).desc(), F.col("component").asc())
    return (component_energy_df.where(F.col("role") == role)
            .select("file_id", F.row_number().over(w).cast("int").alias("position"), "component", "energy"))


def rank_inverters(component_energy_df: DataFrame) -> DataFrame:
    return rank_components(component_energy_df, "inverters")


def rank_strings(component_energy_df: DataFrame) -> DataFrame:
    return rank_components(component_energy_df, "strings")


def _availability(readings: DataFrame, selected: DataFrame, catalog: DataFrame, counted) -> DataFrame:
    # Readings are dense (one row per kept sample and channel), so count(*) per
    # channel is the number of kept samples of its sheet.
    stats = readings.groupBy(*CHANNEL_KEY).agg(F.count(F.lit(1)).alias("_rows"),
                                               F.count_if(counted).alias("_hits"))
    timed = channels(catalog).select(*CHANNEL_KEY)
    return (selected.join(timed, CHANNEL_KEY)
            .join(stats, CHANNEL_KEY, "left")
            .select(*CHANNEL_KEY, component_id("column_name").alias("component"),
                    (F.try_divide(F.col("_hits"), F.col("_rows")) * F.lit(100.0)).alias("availability_pct")))


def threshold_availability(readings: DataFrame, summary_channels: DataFrame, catalog: DataFrame,
                           threshold: float = 0.0) -> DataFrame:
    """Share of kept samples in which each inverter or string channel reads
    strictly above ``threshold``, in percent; NULL when the sheet kept none.
    Columns: file_id, role, col_idx, component, availability_pct."""
    sel = summary_channels.where(F.col("role").isin("inverters", "strings"))
    return _availability(readings, sel, catalog, F.col("value") > F.lit(threshold))


def tracker_availability(readings: DataFrame, summary_channels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of kept samples in which each tracker reports any angle, zero and
    negative included.  Columns: file_id, col_idx, component, availability_pct."""
    sel = summary_channels.where(F.col("role") == "trackers")
    return (_availability(readings, sel, catalog, F.col("value").isNotNull())
            .select("file_id", "col_idx", "component", "availability_pct"))


def mean_availability(availability: DataFrame) -> DataFrame:
    """Unweighted mean of per-channel availability per file and role."""
    return availability.groupBy("file_id", "role").agg(F.avg("availability_pct").alias("mean_pct"))


def row_counts(status: DataFrame, samples: DataFrame) -> DataFrame:
    """Kept samples per file and role, 0 for unusable sheets."""
    counts = samples.groupBy("file_id", "role").agg(F.count(F.lit(1)).alias("_n"))
    return (status.select("file_id", "role").join(counts, ["file_id", "role"], "left")
            .select("file_id", "role", F.coalesce("_n", F.lit(0)).cast("long").alias("n_rows")))


def plant_summary_report(energy: DataFrame, readings: DataFrame, catalog: DataFrame,
                         summary_channels: DataFrame) -> DataFrame:
    """Whole summary per file: energy rankings, availability and mean inverter
    availability, as (file_id, section, position, component, value)."""
    comp = component_energy(energy, summary_channels)
    thr = threshold_availability(readings, summary_channels, catalog)
    trk = tracker_availability(readings, summary_channels, catalog)
    by_col = Window.partitionBy("file_id").orderBy("col_idx")

    def ranked(df, section):
        return df.select("file_id", F.lit(section).alias("section"), "position", "component",
                         F.col("energy").alias("value"))

    def numbered(df, section):
        return df.select("file_id", F.lit(section).alias("section"),
                         F.row_number().over(by_col).cast("int").alias("position"),
                         "component", F.col("availability_pct").alias("value"))

    mean_inv = (mean_availability(thr.where(F.col("role") == "inverters"))
                .select("file_id", F.lit("inverter_mean_availability").alias("section"),
                        F.lit(1).alias("position"), F.lit(None).cast("string").alias("component"),
                        F.col("mean_pct").alias("value")))
    return (ranked(rank_inverters(comp), "inverter_energy")
            .unionByName(ranked(rank_strings(comp), "string_energy"))
            .unionByName(numbered(thr.where(F.col("role") == "inverters"), "inverter_availability"))
            .unionByName(numbered(thr.where(F.col("role") == "strings"), "string_availability"))
            .unionByName(numbered(trk, "tracker_availability"))
            .unionByName(mean_inv))
