"""Equipment that underperforms: outages, clipping, lagging trackers, worklists.

All functions take merged plant readings (one per plant, role, channel and
time).  A slot is five minutes and starts on a whole five-minute mark.  Groups
are one channel's day or one unit's instant, so a plant that delivers most
readings still spreads over many groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunmeter.functions.headers import component_id
from sunmeter.operators.catalog import ROLES
from sunmeter.operators.cleaning import INTERVAL_MINUTES
from sunmeter.operators.fleet import MERGE_KEY, SLOTS_PER_DAY, inverter_power_rows
from sunmeter.operators.kpis import energy_expr
from sunmeter.operators.selection import is_fleet_mppt, is_inverter_power
from sunmeter.session import fresh_location
from sunmeter.sources import store

DAYLIGHT = (7, 17)  # hours, the second one excluded
CHANNEL_DAY = ["plant_id", "column_name", "sample_date"]


def slot_of_day(time: Column | str) -> Column:
    return ((F.hour(time) * 60 + F.minute(time)) / INTERVAL_MINUTES).cast("int")


def _in_daylight(daylight: tuple[int, int]) -> Column:
    return (F.hour("sample_time") >= daylight[0]) & (F.hour("sample_time") < daylight[1])


def plant_availability_daily(merged: DataFrame, daylight: tuple[int, int] = DAYLIGHT, threshold: float = 0.0) -> DataFrame:
    """Share of each plant's inverter readings in daylight that are above ``threshold``.

    Blank readings lower it, missing samples don't.  Columns: plant_id,
    sample_date, n_samples, availability_pct.
    """
    return (inverter_power_rows(merged).where(_in_daylight(daylight)).groupBy("plant_id", "sample_date")
            .agg(F.count(F.lit(1)).alias("n_samples"), F.count_if(F.col("value") > threshold).alias("n_above"))
            .select("plant_id", "sample_date", "n_samples", (F.col("n_above") * 100 / F.col("n_samples")).alias("availability_pct")))


def _longest_run(slots: Column) -> Column:
    """The first longest run of successive numbers in an ascending array: length, start."""
    def extend(found: Column, slot: Column) -> Column:
        began = F.when(slot == found["last"] + 1, found["began"]).otherwise(slot)
        longer = slot - began + 1 > found["length"]
        return F.struct(F.when(longer, slot - began + 1).otherwise(found["length"]).alias("length"),
                        F.when(longer, began).otherwise(found["start"]).alias("start"), began.alias("began"), slot.alias("last"))

    nothing = F.struct(F.lit(0).alias("length"), F.lit(None).cast("int").alias("start"), F.lit(-2).alias("began"), F.lit(-2).alias("last"))
    return F.aggregate(slots, nothing, extend)


def string_outage_windows(merged: DataFrame, daylight: tuple[int, int] = DAYLIGHT) -> DataFrame:
    """Each MPPT channel's longest run of daylight slots at zero while another
    channel of its inverter produces.

    A slot without values ends a run.  Columns: plant_id, column_name,
    sample_date, outage_slots (0 without an outage), outage_start.
    """
    strings = merged.where((F.col("role") == "strings") & is_fleet_mppt(F.col("column_name")) & _in_daylight(daylight))
    slot = slot_of_day("sample_time")
    # One row per channel and day with its slots, so that single readings are never shuffled.
    days = (strings.groupBy(*CHANNEL_DAY, component_id("column_name").alias("inverter"))
            .agg(F.collect_set(F.when(F.col("value") <= 0, slot)).alias("zero"), F.collect_set(F.when(F.col("value") > 0, slot)).alias("producing")))
    inverter = Window.partitionBy("plant_id", "inverter", "sample_date")
    others = F.flatten(F.collect_list("producing").over(inverter))
    out = F.array_intersect(F.array_except("zero", "producing"), "others")
    return (days.withColumn("others", others).withColumn("run", _longest_run(F.sort_array(out)))
            .select(*CHANNEL_DAY, F.col("run.length").cast("long").alias("outage_slots"),
                    (F.col("sample_date").cast("timestamp_ntz")
                     + F.make_dt_interval(mins=F.col("run.start") * INTERVAL_MINUTES)).alias("outage_start")))


def inverter_slots(merged: DataFrame) -> DataFrame:
    """Power of each inverter channel per slot, with the channel's plateau power.

    The plateau is the highest power held for three successive slots at any
    time, NULL if there is none above 0.  Columns: plant_id, column_name,
    sample_date, slot (numbered through all days), power, total (sum of the
    slot's readings), plateau_power.
    """
    day = F.datediff("sample_date", F.lit("1970-01-01").cast("date"))
    slots = (inverter_power_rows(merged)
             .groupBy(*CHANNEL_DAY, (day * SLOTS_PER_DAY + slot_of_day("sample_time")).alias("slot"))
             .agg(F.max("value").alias("power"), F.sum("value").alias("total")))
    channel = Window.partitionBy("plant_id", "column_name")
    in_order = channel.orderBy("slot")
    before = [F.lag("power", k).over(in_order) for k in (1, 2)]
    successive = F.lag("slot", 2).over(in_order) == F.col("slot") - 2
    held = F.when(successive & F.col("power").isNotNull() & before[0].isNotNull() & before[1].isNotNull(), F.least("power", *before))
    highest = F.max("held").over(channel)
    return (slots.withColumn("held", held).withColumn("plateau_power", F.when(highest > 0, highest)).drop("held"))


def inverter_clipping_minutes(merged: DataFrame, share: float = 0.99) -> DataFrame:
    """Minutes that each inverter spends per day at ``share`` of its plateau power or above.

    Columns: plant_id, column_name, sample_date, plateau_power, clipping_minutes.
    """
    return (inverter_slots(merged).groupBy(*CHANNEL_DAY)
            .agg(F.first("plateau_power").alias("plateau_power"),
                 (F.count_if(F.col("power") >= share * F.col("plateau_power")) * INTERVAL_MINUTES).alias("clipping_minutes")))


def median_of(values: Column) -> Column:
    """Median of an array, the mean of both middle values for an even count; NULL if empty."""
    ordered, last = F.sort_array(values), F.size(values) - 1
    return (F.get(ordered, F.floor(last / 2).cast("int")) + F.get(ordered, F.ceil(last / 2).cast("int"))) / 2


def tracker_tracking_lag(merged: DataFrame) -> DataFrame:
    """Gap between each tracker's angle and the median angle of its unit's other
    trackers at the same instants.

    Columns: plant_id, column_name, sample_date, unit, n_compared, mean_gap
    (negative below the others), mean_abs_gap.
    """
    unit = F.regexp_extract("column_name", r"^TK_(\d\d)", 1)
    angles = merged.where(F.col("role") == "trackers").withColumn("unit", unit).where("unit != ''")
    reading = F.struct(component_id("column_name").alias("tracker"), "column_name", "value")
    instants = (angles.groupBy("plant_id", "unit", "sample_time", "sample_date").agg(F.collect_list(reading).alias("readings"))
                .select("*", F.explode("readings").alias("own")))
    others = F.filter("readings", lambda r: (r["tracker"] != F.col("own.tracker")) & r["value"].isNotNull())
    gap = F.col("own.value") - median_of(F.transform(others, lambda r: r["value"]))
    return (instants.select("plant_id", F.col("own.column_name").alias("column_name"), "sample_date", "unit", gap.alias("gap"))
            .groupBy(*CHANNEL_DAY, "unit")
            .agg(F.count("gap").alias("n_compared"), F.avg("gap").alias("mean_gap"), F.avg(F.abs("gap")).alias("mean_abs_gap")))


def redelivery_corrections(candidates: DataFrame) -> DataFrame:
    """What later exports changed in readings that several exports delivered.

    ``candidates`` are readings before merging.  The first and the last delivery
    of each reading are found in one aggregate.  Columns: plant_id, role,
    column_name, sample_date, n_compared, n_filled, n_blanked, n_altered,
    first_energy, last_energy.
    """
    first = F.min(F.struct("received_at", "file_id", (-F.col("row_idx")).alias("row"), "value"))
    last = F.max(F.struct("received_at", "file_id", "row_idx", "value"))
    return delivery_changes(candidates.groupBy(*MERGE_KEY).agg(first.alias("first"), last.alias("last"))
                            .withColumn("sample_date", F.to_date("sample_time")))


def delivery_changes(deliveries: DataFrame) -> DataFrame:
    """``redelivery_corrections`` of readings whose ``first`` and ``last`` delivery are known."""
    old, new = F.col("first.value"), F.col("last.value")
    return (deliveries.where("first.file_id != last.file_id").groupBy("plant_id", "role", "column_name", "sample_date")
            .agg(F.count(F.lit(1)).alias("n_compared"), F.count_if(old.isNull() & new.isNotNull()).alias("n_filled"),
                 F.count_if(old.isNotNull() & new.isNull()).alias("n_blanked"), F.count_if(old != new).alias("n_altered"),
                 energy_expr(F.sum(old), INTERVAL_MINUTES).alias("first_energy"),
                 energy_expr(F.sum(new), INTERVAL_MINUTES).alias("last_energy")))


def maintenance_worklist(dead: DataFrame, stuck: DataFrame, inspections: DataFrame, keys: DataFrame) -> DataFrame:
    """Dead channels and stuck trackers with their latest field inspection.

    ``keys`` names each channel as inspections do (``fleet.channel_name_keys``).
    ``open`` is false once an inspection took place after the last bad day.
    Columns: plant_id, role, column_name, reason, first_day, last_day,
    last_inspected_at, last_fault, open.
    """
    channel = ["plant_id", "role", "column_name"]
    found = (dead.select(*channel, F.lit("dead").alias("reason"), "first_day", "last_day")
             .unionByName(stuck.groupBy("plant_id", F.lit("trackers").alias("role"), "column_name")
                          .agg(F.min("sample_date").alias("first_day"), F.max("sample_date").alias("last_day"))
                          .withColumn("reason", F.lit("stuck"))))
    visits = (inspections.select("plant_id", F.upper(F.trim("component")).alias("key"), "inspected_at", "inspection_id", "fault")
              .join(keys, ["plant_id", "key"]).groupBy(*channel)
              .agg(F.max(F.struct("inspected_at", "inspection_id", "fault")).alias("visit")))
    return (found.join(visits, channel, "left")
            .select("*", F.col("visit.inspected_at").alias("last_inspected_at"), F.col("visit.fault").alias("last_fault"))
            .drop("visit")
            .withColumn("open", ~F.coalesce(F.to_date("last_inspected_at") > F.col("last_day"), F.lit(False))))


def inverter_warning_signs(merged: DataFrame) -> DataFrame:
    """Each inverter's unusual temperature and voltage beside its share of plant energy, that day and the next.

    A difference is an inverter's mean value minus the median of the plant's
    other inverters at the same instant.  Columns: plant_id, component,
    sample_date, temp_excess (largest difference), voltage_gap (largest absolute
    one), energy_share, next_energy_share (NULL without power or a next day).
    """
    name = F.col("column_name")
    is_power, is_temp, is_voltage = is_inverter_power(name), name.contains("Temperature"), name.contains("Voltage")
    rows = (merged.where((F.col("role") == "inverters") & (is_power | is_temp | is_voltage))
            .withColumn("component", component_id("column_name")))
    instants = (rows.groupBy("plant_id", "component", "sample_date", "sample_time")
                .agg(F.avg(F.when(is_temp, F.col("value"))).alias("temp"), F.avg(F.when(is_voltage, F.col("value"))).alias("voltage"),
                     F.sum(F.when(is_power, F.col("value"))).alias("power"), F.max(is_power).alias("has_power"))
                .groupBy("plant_id", "sample_date", "sample_time")
                .agg(F.collect_list(F.struct("component", "temp", "voltage", "power", "has_power")).alias("inverters"))
                .select("*", F.explode("inverters").alias("own")))

    def difference(field: str) -> Column:
        others = F.filter("inverters", lambda i: (i["component"] != F.col("own.component")) & i[field].isNotNull())
        return F.col(f"own.{field}") - median_of(F.transform(others, lambda i: i[field]))

    days = (instants.select("plant_id", "sample_date", "own.*", difference("temp").alias("temp_gap"), difference("voltage").alias("gap"))
            .groupBy("plant_id", "component", "sample_date")
            .agg(F.max("temp_gap").alias("temp_excess"), F.max(F.abs("gap")).alias("voltage_gap"),
                 F.when(F.max("has_power"), F.coalesce(F.sum("power"), F.lit(0.0))).alias("power")))
    total = F.sum("power").over(Window.partitionBy("plant_id", "sample_date"))
    by_day = Window.partitionBy("plant_id", "component").orderBy("sample_date")
    follows = F.lead("sample_date").over(by_day) == F.date_add("sample_date", 1)
    return (days.withColumn("energy_share", F.when(total > 0, F.col("power") / total))
            .withColumn("next_energy_share", F.when(follows, F.lead("energy_share").over(by_day))).drop("power"))


def inverter_energy_losses(merged: DataFrame) -> DataFrame:
    """Energy that each inverter lost per day by standing still, and that its missing readings hide.

    An inverter is expected to run at the median share of plateau power that the
    plant's producing inverters reach in the slot.  One without a plateau counts
    as large as the median of the others.  Columns: plant_id, column_name,
    sample_date, energy, stopped_energy, unrecorded_energy, blind_slots (no
    inverter of the plant has a power, so nothing can be estimated).
    """
    # Levels, sizes and losses all need the slots, so they are stored once: a row per inverter and day.
    days = (inverter_slots(merged).groupBy(*CHANNEL_DAY)
            .agg(F.first("plateau_power").alias("plateau_power"), F.collect_list(F.struct("slot", "power")).alias("slots"),
                 energy_expr(F.sum("total"), INTERVAL_MINUTES).alias("energy")))
    days = store.write_table(days, fresh_location(merged.sparkSession, "inverter_days"))
    levels = (days.select("plant_id", "sample_date", "plateau_power", F.inline("slots")).groupBy("plant_id", "sample_date", "slot")
              .agg(F.median(F.when(F.col("power") > 0, F.col("power") / F.col("plateau_power"))).alias("level"),
                   F.count("power").alias("n"))
              .groupBy("plant_id", "sample_date")  # at most SLOTS_PER_DAY levels a day
              .agg(F.collect_list(F.when(F.col("level").isNotNull(), F.struct("slot", "level"))).alias("levels"),
                   (SLOTS_PER_DAY - F.count_if(F.col("n") > 0)).alias("blind_slots")))
    sizes = (days.groupBy("plant_id", "column_name").agg(F.first("plateau_power").alias("plateau_power"))
             .groupBy("plant_id").agg(F.median("plateau_power").alias("usual_power")))

    def expected(chosen) -> Column:
        reached = F.aggregate(F.filter("levels", chosen), F.lit(0.0), lambda total, slot: total + slot["level"])
        return F.coalesce(energy_expr(reached * F.coalesce("plateau_power", "usual_power"), INTERVAL_MINUTES), F.lit(0.0))

    def having(condition) -> Column:
        return F.transform(F.filter("slots", condition), lambda s: s["slot"])

    return (days.withColumns({"stopped": having(lambda s: s["power"] <= 0), "recorded": having(lambda s: s["power"].isNotNull())}).drop("slots")
            .join(levels, ["plant_id", "sample_date"]).join(sizes, "plant_id")
            .select(*CHANNEL_DAY, "energy", expected(lambda s: F.array_contains("stopped", s["slot"])).alias("stopped_energy"),
                    expected(lambda s: ~F.array_contains("recorded", s["slot"])).alias("unrecorded_energy"), "blind_slots"))


def telemetry_gaps(merged: DataFrame, plants: DataFrame, workbooks: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Windows of the period for which no export of a plant holds telemetry of a role.

    A role that a plant never reported is one gap over the whole period.
    Columns: plant_id, role, gap_start, gap_end, missing_slots, claimed_by
    (exports whose declared period covers a missing day).
    """
    start, end = F.lit(first_day).cast("date"), F.date_add(F.lit(last_day).cast("date"), 1)
    slot = F.datediff("sample_date", start) * SLOTS_PER_DAY + slot_of_day("sample_time")
    key = ["plant_id", "role"]
    covered = (merged.where(F.col("value").isNotNull() & (F.col("sample_date") >= start) & (F.col("sample_date") < end))
               .select(*key, slot.alias("slot")).distinct())
    # The slots just before and after the period close the gaps at its ends.
    ends = (plants.where("plant_id IS NOT NULL").select("plant_id").distinct()
            .withColumn("role", F.explode(F.array(*[F.lit(role) for role in ROLES])))
            .withColumn("slot", F.explode(F.array(F.lit(-1), F.datediff(end, start) * SLOTS_PER_DAY))))
    before = F.lag("slot").over(Window.partitionBy(*key).orderBy("slot"))

    def at(number: Column) -> Column:
        return start.cast("timestamp_ntz") + F.make_dt_interval(mins=number * INTERVAL_MINUTES)

    gaps = (covered.join(ends.select(*key).distinct(), key, "left_semi").unionByName(ends).withColumn("before", before)
            .where("slot - before > 1")
            .select(*key, at(F.col("before") + 1).alias("gap_start"), at(F.col("slot")).alias("gap_end"),
                    (F.col("slot") - F.col("before") - 1).cast("long").alias("missing_slots"),
                    at(F.col("slot") - 1).cast("date").alias("last_missing")))
    periods = workbooks.where("period_start <= period_end").select("plant_id", "file_id", "period_start", "period_end")
    claims = (gaps.join(periods, "plant_id")
              .where("period_start <= last_missing AND period_end >= to_date(gap_start)")
              .groupBy(*key, "gap_start").agg(F.countDistinct("file_id").alias("claimed_by")))
    return gaps.drop("last_missing").join(claims, [*key, "gap_start"], "left").fillna(0, "claimed_by")
