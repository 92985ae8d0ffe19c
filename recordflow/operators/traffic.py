"""Traffic figures from the keyed call-record table.

The table holds one row per call event with its latest values, so retries and
corrections count once.  All functions take it as row_key and ``cells``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.layout import Layout

NO_AREA = ["", "n/a"]
# cells that the reports below read
USAGE_CELLS = ["subscriber_msisdn", "event_start_date", "event_duration", "event_type_key"]
CALL_CELLS = ["event_start_date", "event_start_time", "event_end_date", "event_end_time", "type_of_service", "msc_id"]
AREA_CELLS = ["first_lac"]


def cell(layout: Layout, name: str) -> Column:
    return F.col("cells")[layout.columns.index(name)]


def exact_date(text: Column) -> Column:
    """yyyyMMdd as a date; null unless the text is 8 ASCII digits of a real date."""
    return F.when(text.rlike(r"\A[0-9]{8}\z"), F.try_to_timestamp(text, F.lit("yyyyMMdd"))).cast("date")


def exact_time(date: Column, time: Column) -> Column:
    """yyyyMMdd and HHmmss as a time without zone; null unless both are real."""
    digits = date.rlike(r"\A[0-9]{8}\z") & time.rlike(r"\A[0-9]{6}\z")
    seconds = time.substr(1, 2).cast("int") * 3600 + time.substr(3, 2).cast("int") * 60 + time.substr(5, 2).cast("int")
    real = (time.substr(1, 2) < "24") & (time.substr(3, 2) < "60") & (time.substr(5, 2) < "60")
    start = exact_date(date).cast("timestamp_ntz")
    return F.when(digits & real, start + F.make_dt_interval(secs=seconds))


def daily_usage(latest: DataFrame, layout: Layout) -> DataFrame:
    """Events and seconds per subscriber, day and event type.  Days that are no date
    are null; durations of other than 1 to 9 digits add nothing."""
    duration = cell(layout, "event_duration")
    kind = F.translate(cell(layout, "event_type_key"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return (latest.select(cell(layout, "subscriber_msisdn").alias("subscriber_msisdn"),
                          exact_date(cell(layout, "event_start_date")).alias("day"), kind.alias("event_type"),
                          F.when(duration.rlike(r"\A[0-9]{1,9}\z"), duration.cast("long")).otherwise(0).alias("seconds"))
            .groupBy("subscriber_msisdn", "day", "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("seconds").alias("seconds")))


def peak_calls(latest: DataFrame, layout: Layout, service: str = "VOICE") -> DataFrame:
    """Most calls in progress at once per switching centre, and the first second of it.

    Starts add one and ends take one away.  They are summed per second first, then
    run up inside each day, and the days' sums carry over, so a busy centre is not
    sorted as a whole.
    """
    start = exact_time(cell(layout, "event_start_date"), cell(layout, "event_start_time"))
    end = exact_time(cell(layout, "event_end_date"), cell(layout, "event_end_time"))
    calls = (latest.where(cell(layout, "type_of_service") == service)
             .select(cell(layout, "msc_id").alias("msc_id"), start.alias("start"), end.alias("end")).where("start < end"))
    changes = (calls.select("msc_id", F.explode(F.array(
                   F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
                   F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")))).alias("x"))
               .groupBy("msc_id", "x.at").agg(F.sum("x.change").alias("change"), F.sum("x.starts").alias("starts"))
               .withColumn("day", F.col("at").cast("date")))
    inside = Window.partitionBy("msc_id", "day").orderBy("at")
    days = (changes.withColumn("level", F.sum("change").over(inside)).groupBy("msc_id", "day")
            .agg(F.sum("change").alias("change"), F.sum("starts").alias("calls"), F.max("level").alias("peak"),
                 F.min_by("at", F.struct(-F.col("level"), "at")).alias("at")))
    before = Window.partitionBy("msc_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (days.withColumn("peak", F.col("peak") + F.coalesce(F.sum("change").over(before), F.lit(0)))
            .groupBy("msc_id").agg(F.sum("calls").alias("calls"), F.max("peak").alias("peak_calls"),
                                   F.min_by("at", F.struct(-F.col("peak"), "at")).alias("peak_at")))


def area_load(latest: DataFrame, layout: Layout, sites: DataFrame) -> DataFrame:
    """Events per location area beside the sites and active capacity registered there."""
    events = (latest.select(cell(layout, "first_lac").alias("lac")).where(~F.col("lac").isin(NO_AREA))
              .groupBy("lac").agg(F.count(F.lit(1)).alias("events")))
    active = F.coalesce("active", F.lit(False))
    places = (sites.where(~F.col("lac").isin(NO_AREA)).groupBy("lac")
              .agg(F.count(F.lit(1)).alias("sites"), F.count_if(active).alias("active_sites"),
                   F.sum(F.when(active, F.col("capacity"))).alias("capacity")))
    zero = F.lit(0).cast("long")
    return events.join(places, "lac", "full").select(
        "lac", F.coalesce("events", zero).alias("events"), F.coalesce("sites", zero).alias("sites"),
        F.coalesce("active_sites", zero).alias("active_sites"), "capacity",
        F.try_divide(F.coalesce("events", zero).cast("double"), "capacity").alias("events_per_capacity"))
