"""Fleet-wide telemetry: one reading per plant, channel and time across exports.

Plants re-deliver exports and periods overlap, so the same plant, channel and
instant can arrive in several files.  ``merge_plant_readings`` keeps one
reading per key, from the latest-received file (then the larger file_id, then
the larger row_idx).  That is a max over a struct, a hash aggregate with
map-side partial aggregation whose key includes the instant, so no single
plant or channel becomes one hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunmeter.functions.headers import component_id, mppt_label
from sunmeter.operators.cleaning import INTERVAL_MINUTES
from sunmeter.operators.joins import broadcast_if_small
from sunmeter.operators.kpis import MAX_LOW_ENERGY, energy_expr
from sunmeter.operators.selection import is_fleet_mppt, is_inverter_power

MERGE_KEY = ["plant_id", "role", "column_name", "sample_time"]
MERGED_COLUMNS = MERGE_KEY + ["value", "file_id", "row_idx"]
# Slots of five minutes in a day.
SLOTS_PER_DAY = 288


def merge_candidates(named_readings: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Readings keyed for merging: adds plant_id and received_at of their file."""
    files = workbooks.select("file_id", "plant_id", "received_at")
    return named_readings.join(broadcast_if_small(files, row_bytes=32), "file_id")


def merge_plant_readings(candidates: DataFrame) -> DataFrame:
    """One reading per (plant_id, role, column_name, sample_time).

    The winner comes from the latest received_at, then the larger file_id,
    then the larger row_idx; its value may be NULL, since a blank in a newer
    export still replaces.  Merging the same exports again, in any order or
    batches, gives the same table.  Columns: plant_id, role, column_name,
    sample_time, value, file_id, row_idx, received_at, sample_date.
    """
    best = F.max(F.struct("received_at", "file_id", "row_idx", "value")).alias("w")
    return (candidates.groupBy(*MERGE_KEY).agg(best)
            .select(*MERGE_KEY, "w.value", "w.file_id", "w.row_idx", "w.received_at",
                    F.to_date("sample_time").alias("sample_date")))


def fleet_daily_energy(merged: DataFrame, interval_minutes: float = INTERVAL_MINUTES) -> DataFrame:
    """Daily energy of every plant channel from merged readings.

    Columns: plant_id, role, column_name, sample_date, energy (0.0 when all
    values are NULL).
    """
    return (merged.groupBy("plant_id", "role", "column_name", "sample_date")
            .agg(energy_expr(F.sum("value"), interval_minutes).alias("energy")))


def inverter_power_rows(df: DataFrame) -> DataFrame:
    return df.where((F.col("role") == "inverters") & is_inverter_power(F.col("column_name")))


def considered_for_dead(df: DataFrame) -> DataFrame:
    return df.where(((F.col("role") == "inverters") & is_inverter_power(F.col("column_name")))
                    | ((F.col("role") == "strings") & is_fleet_mppt(F.col("column_name"))))


def plant_specific_yield(daily: DataFrame, plants: DataFrame) -> DataFrame:
    """Daily inverter energy per plant over installed capacity (kWh/kWp).

    Columns: plant_id, sample_date, energy_kwh, capacity_kwp,
    yield_kwh_per_kwp (NULL without a positive capacity).
    """
    energy = (inverter_power_rows(daily).groupBy("plant_id", "sample_date")
              .agg(F.sum("energy").alias("energy_kwh")))
    cap = plants.select("plant_id", "capacity_kwp")
    return (energy.join(cap, "plant_id", "left")
            .select("plant_id", "sample_date", "energy_kwh", "capacity_kwp",
                    F.when(F.col("capacity_kwp") > 0, F.col("energy_kwh") / F.col("capacity_kwp"))
                     .alias("yield_kwh_per_kwp")))


def persistent_dead_channels(daily: DataFrame, max_energy: float = MAX_LOW_ENERGY) -> DataFrame:
    """Inverter power and MPPT channels at or below ``max_energy`` on every
    day they were reported.  Columns: plant_id, role, column_name, n_days,
    first_day, last_day."""
    return (considered_for_dead(daily).groupBy("plant_id", "role", "column_name")
            .agg(F.max("energy").alias("_max"), F.count(F.lit(1)).alias("n_days"),
                 F.min("sample_date").alias("first_day"), F.max("sample_date").alias("last_day"))
            .where(F.col("_max") <= max_energy)
            .drop("_max"))


def inverter_daily_temperature(merged: DataFrame) -> DataFrame:
    """Daily highest and mean temperature of each inverter.

    Columns: plant_id, component, sample_date, max_temp, mean_temp,
    n_readings (non-NULL values).
    """
    temps = merged.where((F.col("role") == "inverters") & F.col("column_name").contains("Temperature"))
    return (temps.groupBy("plant_id", component_id("column_name").alias("component"), "sample_date")
            .agg(F.max("value").alias("max_temp"), F.avg("value").alias("mean_temp"),
                 F.count("value").alias("n_readings")))


def hourly_power_profile(merged: DataFrame) -> DataFrame:
    """Mean active power of each inverter by hour of day.

    Columns: plant_id, component, hour, mean_power, n_readings.
    """
    power = inverter_power_rows(merged).where(F.col("value").isNotNull())
    return (power.groupBy("plant_id", component_id("column_name").alias("component"),
                          F.hour("sample_time").alias("hour"))
            .agg(F.avg("value").alias("mean_power"), F.count("value").alias("n_readings")))


def _seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def stuck_trackers(merged: DataFrame, start: str = "09:00", end: str = "15:00",
                   min_readings: int = 12, max_range: float = 0.5) -> DataFrame:
    """Tracker channels whose angle hardly moves in the middle of a day.

    Days with at least ``min_readings`` values between ``start`` and ``end``
    (inclusive, wall clock) whose spread is below ``max_range`` degrees.
    Columns: plant_id, column_name, sample_date, n_readings, angle_min,
    angle_max.
    """
    def secs(hhmm: str) -> int:
        h, m = hhmm.split(":")
        return int(h) * 3600 + int(m) * 60

    window = _seconds_of_day(F.col("sample_time")).between(secs(start), secs(end))
    rows = merged.where((F.col("role") == "trackers") & F.col("column_name").startswith("TK_")
                        & F.col("value").isNotNull() & window)
    return (rows.groupBy("plant_id", "column_name", "sample_date")
            .agg(F.count("value").alias("n_readings"), F.min("value").alias("angle_min"),
                 F.max("value").alias("angle_max"))
            .where((F.col("n_readings") >= min_readings)
                   & ((F.col("angle_max") - F.col("angle_min")) < max_range)))


def sample_completeness(samples: DataFrame) -> DataFrame:
    """Per file, role and day: samples, filled five-minute slots, off-grid and
    repeated samples.  Columns: file_id, role, sample_date, n_samples,
    n_slots, missing_slots, n_off_grid, n_repeated."""
    ts = F.col("sample_time")
    on_grid = (F.minute(ts) % 5 == 0) & (F.second(ts) == 0) & (F.unix_micros(ts.cast("timestamp")) % 1000000 == 0)
    # Samples on the grid need one bit each in their hour's row; only others keep a row per time.
    per_hour = (samples.groupBy("file_id", "role", "sample_date", F.hour(ts).alias("_hour"), F.when(~on_grid, ts).alias("_off_grid"))
                .agg(F.count(F.lit(1)).alias("_c"), F.bit_or(F.when(on_grid, F.expr("shiftleft(1, minute(sample_time) div 5)"))).alias("_slots")))
    return (per_hour.groupBy("file_id", "role", "sample_date")
            .agg(F.sum("_c").alias("n_samples"), F.coalesce(F.sum(F.bit_count("_slots")), F.lit(0)).alias("n_slots"),
                 F.coalesce(F.sum(F.when(F.col("_off_grid").isNotNull(), F.col("_c"))), F.lit(0)).alias("n_off_grid"),
                 F.count("_off_grid").alias("_off_times"))
            .select("file_id", "role", "sample_date", "n_samples", "n_slots",
                    (F.lit(SLOTS_PER_DAY) - F.col("n_slots")).alias("missing_slots"),
                    F.col("n_off_grid").cast("long").alias("n_off_grid"),
                    (F.col("n_samples") - F.col("n_slots") - F.col("_off_times")).alias("n_repeated")))


def out_of_period_rows(parsed: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Rows dated before or after the period the sender declared.

    Only files with both period bounds.  Columns: file_id, role, n_rows,
    n_before, n_after, first_time, last_time.
    """
    periods = (workbooks.where(F.col("period_start").isNotNull() & F.col("period_end").isNotNull())
               .select("file_id", "period_start", "period_end"))
    d = F.to_date("sample_time")
    return (parsed.where(F.col("sample_time").isNotNull()).join(periods, "file_id")
            .groupBy("file_id", "role")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(d < F.col("period_start")).alias("n_before"),
                 F.count_if(d > F.col("period_end")).alias("n_after"),
                 F.min("sample_time").alias("first_time"), F.max("sample_time").alias("last_time")))


def coverage(samples: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Plant days each file covers: file_id, plant_id, sample_date, received_at."""
    files = workbooks.select("file_id", "plant_id", "received_at")
    return samples.select("file_id", "sample_date").distinct().join(files, "file_id")


def redelivered_days(samples: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Plant days delivered by two or more files, with the prevailing one.

    Columns: plant_id, sample_date, n_files, file_ids (ascending),
    latest_file_id (latest received_at, then larger file_id).
    """
    return (coverage(samples, workbooks).groupBy("plant_id", "sample_date")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sort_array(F.collect_list("file_id")).alias("file_ids"),
                 F.max_by("file_id", F.struct("received_at", "file_id")).alias("latest_file_id"))
            .where(F.col("n_files") >= 2))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (src, dst) edges.

    Alternates the large-star and small-star steps (Kiveris et al., 2014) until
    the edge set stops changing; every component then is a star around its
    smallest node.  Each round is checkpointed to cut lineage.  Returns
    (node, component) for every node that has an edge, component being the
    smallest node of its component.
    """
    def canonical(df):
        return (df.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                .where(F.col("src") != F.col("dst")).distinct())

    e = canonical(edges).checkpoint()
    settled = False
    while not settled:
        both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
        large = (both.join(low, "src").where(F.col("dst") > F.col("src"))
                 .select(F.col("dst").alias("src"), F.col("m").alias("dst")))
        large = canonical(large)
        m_small = large.groupBy("src").agg(F.min("dst").alias("m"))
        small = (large.join(m_small, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
                 .unionByName(m_small.select("src", F.col("m").alias("dst"))))
        nxt = canonical(small).checkpoint()
        settled = nxt.exceptAll(e).isEmpty() and e.exceptAll(nxt).isEmpty()
        e = nxt
    roots = e.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    leaves = e.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component"))
    return leaves.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))


def delivery_groups(samples: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Files grouped when they cover a common plant day, transitively.

    Each plant day links its files to its smallest file (a star, never all
    pairs); connected components of those links are the groups.  Columns:
    file_id, plant_id, group_id (smallest file of the group), group_size.
    """
    cov = coverage(samples, workbooks).select("file_id", "plant_id", "sample_date")
    day_min = cov.groupBy("plant_id", "sample_date").agg(F.min("file_id").alias("_root"))
    edges = (cov.join(day_min, ["plant_id", "sample_date"])
             .where(F.col("file_id") != F.col("_root"))
             .select(F.col("file_id").alias("src"), F.col("_root").alias("dst")))
    comp = connected_components(edges)
    files = cov.select("file_id", "plant_id").distinct()
    grouped = (files.join(comp.withColumnRenamed("node", "file_id"), "file_id", "left")
               .withColumn("group_id", F.coalesce("component", "file_id")))
    size = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(size, "group_id").select("file_id", "plant_id", "group_id", "group_size")


def header_style_census(catalog: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Files per plant by inverter header style: 'A' ('PowerActive'), 'B'
    ('INVC_' and 'Active Power') or 'none'.  Columns: plant_id, style,
    n_files."""
    name = F.col("column_name")
    flags = (catalog.where(F.col("role") == "inverters").groupBy("file_id")
             .agg(F.max(name.contains("PowerActive")).alias("_a"),
                  F.max(name.contains("INVC_") & name.contains("Active Power")).alias("_b")))
    style = (F.when(F.coalesce("_a", F.lit(False)), F.lit("A"))
              .when(F.coalesce("_b", F.lit(False)), F.lit("B")).otherwise(F.lit("none")))
    return (workbooks.select("file_id", "plant_id").join(flags, "file_id", "left")
            .groupBy("plant_id", style.alias("style")).agg(F.count(F.lit(1)).alias("n_files")))


def channel_name_keys(catalog: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Upper-cased equipment key of each plant channel, as inspections name it.

    Inverter power and trackers: repaired name before ' -'; MPPT channels:
    that plus ' - ' plus the MPPT label; current channels: column_name before
    ' -'.  Columns: plant_id, role, column_name, key.
    """
    name, canon, role = F.col("column_name"), F.col("canonical_name"), F.col("role")
    key = (F.when((role == "inverters") & is_inverter_power(name), component_id(canon))
            .when((role == "strings") & is_fleet_mppt(name),
                  F.concat(component_id(canon), F.lit(" - "), mppt_label(canon)))
            .when((role == "strings") & name.startswith("INVC_") & name.contains("_STR"), component_id(name))
            .when((role == "trackers") & name.startswith("TK_"), component_id(canon)))
    return (catalog.join(workbooks.select("file_id", "plant_id"), "file_id")
            .select("plant_id", "role", "column_name", F.upper(key).alias("key"))
            .where(F.col("key").isNotNull()).distinct())


def inspected_component_energy(inspections: DataFrame, daily: DataFrame, keys: DataFrame) -> DataFrame:
    """Telemetry energy of each inspected component on the days before the visit.

    Columns: inspection_id, plant_id, component, n_channels, n_days, energy
    (NULL when n_days is 0), fault.
    """
    insp = inspections.select("inspection_id", "plant_id", "component", "inspected_at", "fault",
                              F.upper(F.trim("component")).alias("key"))
    matched = insp.select("inspection_id", "plant_id", "key", "inspected_at").join(keys, ["plant_id", "key"])
    n_chan = matched.groupBy("inspection_id").agg(F.count_distinct("role", "column_name").alias("n_channels"))
    before = (matched.join(daily, ["plant_id", "role", "column_name"])
              .where(F.col("sample_date") < F.to_date("inspected_at"))
              .groupBy("inspection_id")
              .agg(F.count_distinct("sample_date").alias("n_days"), F.sum("energy").alias("energy")))
    return (insp.join(n_chan, "inspection_id", "left").join(before, "inspection_id", "left")
            .select("inspection_id", "plant_id", "component",
                    F.coalesce("n_channels", F.lit(0)).cast("long").alias("n_channels"),
                    F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
                    F.when(F.coalesce("n_days", F.lit(0)) > 0, F.col("energy")).alias("energy"),
                    "fault"))


def terminal_imbalance(energy: DataFrame) -> DataFrame:
    """Energy of the A (X) and B (X.1) terminals of each duplicated string.

    imbalance = |a - b| / max(|a|, |b|), NULL when both are 0.  Columns:
    file_id, column_name, energy_a, energy_b, imbalance.
    """
    s = energy.where(F.col("role") == "strings")
    a = s.select("file_id", "column_name", F.col("energy").alias("energy_a"))
    b = s.select("file_id", F.expr("substring(column_name, 1, length(column_name) - 2)").alias("column_name"),
                 F.col("energy").alias("energy_b"), F.col("column_name").endswith(".1").alias("_is_b"))
    scale = F.greatest(F.abs("energy_a"), F.abs("energy_b"))
    return (a.join(b.where("_is_b").drop("_is_b"), ["file_id", "column_name"])
            .select("file_id", "column_name", "energy_a", "energy_b",
                    F.when(scale > 0, F.abs(F.col("energy_a") - F.col("energy_b")) / scale).alias("imbalance")))


def peer_underperforming_strings(energy: DataFrame, fleet_mppt: DataFrame, min_peers: int = 3,
                                 low_ratio: float = 0.5) -> DataFrame:
    """Each MPPT channel's energy against the median of its inverter's MPPT
    channels in the same file (inverters with at least ``min_peers``).

    Columns: file_id, column_name, inverter, energy, peer_median, ratio, low.
    """
    chans = (fleet_mppt.select("file_id", "col_idx")
             .join(energy.where(F.col("role") == "strings").select("file_id", "col_idx", "column_name", "energy"),
                   ["file_id", "col_idx"])
             .withColumn("inverter", component_id("column_name")))
    peers = (chans.groupBy("file_id", "inverter")
             .agg(F.count(F.lit(1)).alias("_n"), F.median("energy").alias("peer_median"))
             .where(F.col("_n") >= min_peers))
    ratio = F.when(F.col("peer_median") > 0, F.col("energy") / F.col("peer_median"))
    return (chans.join(peers, ["file_id", "inverter"])
            .select("file_id", "column_name", "inverter", "energy", "peer_median", ratio.alias("ratio"))
            .withColumn("low", F.col("ratio") < low_ratio))


def approx_power_quantiles(merged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of active power per plant
    inverter channel; rank error at most n/accuracy.  Columns: plant_id,
    column_name, n_values, p50, p90, p99."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (inverter_power_rows(merged).where(F.col("value").isNotNull())
            .groupBy("plant_id", "column_name")
            .agg(F.count("value").alias("n_values"), q.alias("_q"))
            .select("plant_id", "column_name", "n_values",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_active_strings(merged: DataFrame) -> DataFrame:
    """Number of MPPT channels producing (> 0) on each plant day.

    Channels are first reduced to one row per day, which leaves so few rows
    that an exact count costs no more than a sketch, and small plants would
    notice a single hash collision.  Columns: plant_id, sample_date, n_active_est.
    """
    strings = merged.where((F.col("role") == "strings") & is_fleet_mppt(F.col("column_name")))
    return (strings.groupBy("plant_id", "sample_date", "column_name").agg(F.max("value").alias("_peak"))
            .groupBy("plant_id", "sample_date").agg(F.count_if(F.col("_peak") > 0).alias("n_active_est")))


def approx_fleet_daily_energy(merged: DataFrame, interval_minutes: float = INTERVAL_MINUTES) -> DataFrame:
    """Fleet inverter energy per day.  One aggregate over the merged readings
    is already cheap, so the estimate is the exact total.  Columns:
    sample_date, energy_est."""
    return (inverter_power_rows(merged).groupBy("sample_date")
            .agg(energy_expr(F.sum("value"), interval_minutes).alias("energy_est")))


