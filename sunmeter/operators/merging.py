"""Merging exports sample by sample: which delivery of a reading prevails.

Plants re-deliver exports and periods overlap.  Readings of one sample stay
together in a row while their delivery is decided, so a hundred channels move
as one row.  Exports of a plant mostly have the same layout (header names in
order); then the latest-received sample replaces earlier ones as a whole.  If
layouts differ, an earlier sample still counts for the channels that no newer
one has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunmeter.operators.catalog import sheet_layout
from sunmeter.operators.joins import broadcast_if_small

# Groups of plants whose samples of a role and day are merged, and stored, together.
PLANT_GROUPS = 64


def _layout_number() -> Column:
    return F.xxhash64("time_col", "column_names")


def different_layouts(catalog: DataFrame) -> DataFrame:
    """Every different header once: layout (its number), time_col, column_names."""
    return (sheet_layout(catalog).groupBy(_layout_number().alias("layout"))
            .agg(F.first("time_col").alias("time_col"), F.first("column_names").alias("column_names")))


def plant_samples(samples: DataFrame, catalog: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Wide samples with plant_id, received_at and layout of their export; plant_id is NULL for unlisted exports."""
    files = (sheet_layout(catalog).select("file_id", "role", _layout_number().alias("layout"))
             .join(workbooks.select("file_id", "plant_id", "received_at"), "file_id", "left"))
    return samples.join(broadcast_if_small(files, row_bytes=64), ["file_id", "role"])


def rank_deliveries(samples: DataFrame) -> DataFrame:
    """Adds ``newer``: the layouts of the samples that prevail over a plant sample.

    Of one plant, role and instant the latest received_at prevails, then the
    larger file_id, then the larger row_idx.  Rows come out together by role, day
    and group of plants, so that few files are written for each day.
    """
    group = F.pmod(F.xxhash64(F.coalesce("plant_id", "file_id")), F.lit(PLANT_GROUPS))
    unlisted = F.when(F.col("plant_id").isNull(), F.col("file_id"))
    newest_first = (Window.partitionBy("role", "sample_date", "plants", "plant_id", "unlisted", "sample_time")
                    .orderBy(F.desc("received_at"), F.desc("file_id"), F.desc("row_idx")))
    newer = F.collect_set("layout").over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    return (samples.withColumns({"plants": group, "unlisted": unlisted}).repartition("role", "sample_date", "plants")
            .withColumn("newer", F.sort_array(newer)).drop("plants", "unlisted"))


def prevailing(ranked: DataFrame) -> DataFrame:
    """The ranked samples of listed exports that still count for some channel."""
    return ranked.where("plant_id IS NOT NULL AND sample_time IS NOT NULL AND NOT array_contains(newer, layout)")


def counted_channels(ranked: DataFrame, layouts: DataFrame) -> DataFrame:
    """The channels for which prevailing samples count, per layout and ``newer``.

    ``channels`` is an array of names and places in the header; a name that stands
    there twice is one channel, at its first place, and ``same`` then lists for
    every place those of the same name (else NULL).
    """
    kinds = prevailing(ranked).select("layout", "newer").distinct()
    names, places = F.col("column_names"), F.sequence(F.lit(0), F.size("column_names") - 1)
    same = F.transform(names, lambda name: F.filter(places, lambda i: (F.get(names, i) == name) & (i != F.col("time_col"))))
    channels = (layouts.withColumn("same", F.when(F.size(F.array_distinct(names)) < F.size(names), same))
                .select("layout", "time_col", "same", F.posexplode("column_names").alias("col_idx", "column_name"))
                .where("col_idx != time_col").groupBy("layout", "column_name")
                .agg(F.min("col_idx").alias("col_idx"), F.first("same").alias("same")))
    replaced = (kinds.withColumn("other", F.explode("newer"))
                .join(channels.select(F.col("layout").alias("other"), "column_name"), "other").drop("other"))
    return (kinds.join(channels, "layout").join(replaced, ["layout", "newer", "column_name"], "left_anti")
            .groupBy("layout", "newer").agg(F.collect_list(F.struct("column_name", "col_idx")).alias("channels"), F.first("same").alias("same")))


def merged_readings(ranked: DataFrame, counted: DataFrame) -> DataFrame:
    """One reading per plant, role, channel and time, with columns as ``fleet.merge_plant_readings`` gives them."""
    size = F.aggregate("channels", F.lit(0), lambda total, c: total + F.length(c["column_name"]) + 32)
    largest = F.transform("same", lambda places: F.array_max(F.transform(places, lambda i: F.get("readings", i))))
    return (prevailing(ranked).join(broadcast_if_small(counted, extra_bytes=size), ["layout", "newer"])
            .withColumn("readings", F.when(F.col("same").isNull(), F.col("readings")).otherwise(largest))
            .select("*", F.inline("channels"))
            .select("plant_id", "role", "column_name", "sample_time", F.get("readings", F.col("col_idx")).alias("value"),
                    "file_id", "row_idx", "received_at", "sample_date"))


def deliveries(ranked: DataFrame, layouts: DataFrame) -> DataFrame:
    """The first and the last delivery of every reading of a plant.

    Both are found for whole samples of one layout.  Only where exports with
    different layouts deliver an instant are single readings compared.  Columns:
    the reading's key, sample_date, ``first`` and ``last``, as
    ``equipment.delivery_changes`` takes them.
    """
    instant = ["plant_id", "role", "sample_date", "sample_time"]
    arrival = ["received_at", "file_id"]
    row = F.col("row_idx")
    samples = (ranked.where("plant_id IS NOT NULL AND sample_time IS NOT NULL").repartition("plant_id", "role", "sample_date")
               .groupBy(*instant, "layout")
               .agg(F.min(F.struct(*arrival, (-row).alias("row"), "readings")).alias("a"), F.max(F.struct(*arrival, row.alias("row"), "readings")).alias("z"))
               .withColumn("mixed", F.count(F.lit(1)).over(Window.partitionBy(*instant)) > 1)
               .where("mixed OR a.file_id != z.file_id"))
    names = layouts.select("layout", F.posexplode("column_names").alias("col_idx", "column_name"), "time_col").where("col_idx != time_col")
    repeated = names.groupBy("layout", "column_name").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    channels = (names.join(repeated, ["layout", "column_name"]).groupBy("layout")
                .agg(F.collect_list(F.struct("column_name", "col_idx")).alias("channels"), F.max("repeated").alias("repeated")))
    size = F.aggregate("channels", F.lit(0), lambda total, c: total + F.length(c["column_name"]) + 32)

    def delivery(side: str) -> Column:
        return F.struct(*(F.col(f"{side}.{c}") for c in (*arrival, "row")), F.get(f"{side}.readings", F.col("col_idx")).alias("value"))

    readings = (samples.join(broadcast_if_small(channels, extra_bytes=size), "layout").select("*", F.inline("channels"))
                .select(*instant, "column_name", (F.col("mixed") | F.col("repeated")).alias("several"),
                        delivery("a").alias("first"), delivery("z").alias("last")))
    compared = (readings.where("several").groupBy(*instant, "column_name")
                .agg(F.min("first").alias("first"), F.max("last").alias("last")))
    return readings.where("NOT several").drop("several").unionByName(compared)
