"""Reports on subscribers from the keyed call-record table.

All functions take the last write per row key as row_key and ``cells``, with the layout of
the cells; ``PROFILE_CELLS`` and ``MOVEMENT_CELLS`` name those they read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.layout import Layout
from recordflow.operators.traffic import cell, exact_time

START_CELLS = ["event_start_date", "event_start_time"]
MOVEMENT_CELLS = ["subscriber_msisdn", "first_lac", *START_CELLS]
PROFILE_CELLS = [*MOVEMENT_CELLS, "called_calling", "pre_post_ind", "network_type"]


def _filled(layout: Layout, name: str) -> Column:
    return F.nullif(cell(layout, name), F.lit(""))


def profiles(latest: DataFrame, layout: Layout) -> DataFrame:
    """One row per subscriber: how much, when and from where they call, and their latest tariff.

    ``pre_post_ind`` and ``network_type`` come from the latest row with a known start that
    fills them.  Every figure is an aggregation with a partial step, so a subscriber with
    very many rows is reduced on all tasks.
    """
    rows = latest.select(
        "row_key", cell(layout, "subscriber_msisdn").alias("subscriber_msisdn"),
        exact_time(*[cell(layout, c) for c in START_CELLS]).alias("start"),
        *[_filled(layout, c).alias(c) for c in ("called_calling", "first_lac", "pre_post_ind", "network_type")])

    def newest(name: str) -> Column:
        known = F.col("start").isNotNull() & F.col(name).isNotNull()
        return F.max(F.when(known, F.struct("start", "row_key", name)))[name].alias(name)

    return rows.groupBy("subscriber_msisdn").agg(
        F.count(F.lit(1)).alias("events"), F.min("start").alias("first_start"), F.max("start").alias("last_start"),
        F.count_distinct(F.col("start").cast("date")).alias("active_days"), F.count_distinct("called_calling").alias("contacts"),
        F.mode("first_lac", True).alias("home_lac"), newest("pre_post_ind"), newest("network_type"))


def area_movements(sightings: DataFrame) -> DataFrame:
    """How often subscribers move from one location area to another, and how many do.

    ``sightings`` has row_key, subscriber_msisdn, lac and start (see :func:`seen`).  They are
    ordered inside each day, and days are linked by their last areas, so no task sorts all
    sightings of a busy subscriber.
    """
    order = F.struct("start", "row_key")
    days = sightings.withColumn("day", F.col("start").cast("date"))
    inside = days.select("subscriber_msisdn", F.lag("lac").over(Window.partitionBy("subscriber_msisdn", "day").orderBy("start", "row_key")).alias("from_lac"),
                         F.col("lac").alias("to_lac"))
    ends = days.groupBy("subscriber_msisdn", "day").agg(F.min_by("lac", order).alias("to_lac"), F.max_by("lac", order).alias("last"))
    between = ends.select("subscriber_msisdn", F.lag("last").over(Window.partitionBy("subscriber_msisdn").orderBy("day")).alias("from_lac"), "to_lac")
    return (inside.unionByName(between).where("from_lac <> to_lac").groupBy("from_lac", "to_lac", "subscriber_msisdn").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("from_lac", "to_lac").agg(F.sum("n").alias("movements"), F.count(F.lit(1)).alias("subscribers")))


def seen(latest: DataFrame, layout: Layout) -> DataFrame:
    """Where and when subscribers were seen; rows without number, area or known start are left out."""
    rows = latest.select("row_key", _filled(layout, "subscriber_msisdn").alias("subscriber_msisdn"), _filled(layout, "first_lac").alias("lac"),
                         exact_time(*[cell(layout, c) for c in START_CELLS]).alias("start"))
    return rows.dropna()
