"""How long queued files wait for a download attempt.

Every task is matched to the next attempt of its URL. A few URLs have a large share of all tasks and
attempts, so times are cut into hours: within an hour, tasks and attempts of a URL are sorted together,
and where no attempt follows in the same hour, the first one of a later hour is looked up. The median
is found in two steps, by the minute and then within it, so no day is sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.paths import full_url, is_valid_path
from ..schemas import DEFAULT_BASE_URL

MICROS = 1_000_000
HOUR = 3600 * MICROS


def next_attempts(tasks: DataFrame, fetch_log: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Each distinct task (path, queued_at) with its URL's next attempt at or after that time.

    Columns: url, queued_at, attempted_at (null if there is none). Paths under two characters are left out.
    """
    no_time = F.lit(None).cast("timestamp")
    queued = tasks.where(is_valid_path(F.col("path"))).select(
        full_url(F.col("path"), base_url).alias("url"), F.col("queued_at").alias("at"), no_time.alias("attempt")
    )
    attempts = fetch_log.select("url", F.col("fetched_at").alias("at"), F.col("fetched_at").alias("attempt"))
    both = queued.distinct().unionByName(attempts.distinct()).withColumn("hour", F.floor(F.unix_micros("at") / HOUR))
    # From the last time backwards; times that are equal see each other.
    within = Window.partitionBy("url", "hour").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("url").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("url", "hour").agg(F.min("attempt").alias("first")).select(
        "url", "hour", F.min("first").over(after).alias("later")
    )
    found = both.withColumn("soon", F.min("attempt").over(within)).where(F.col("attempt").isNull())
    return found.join(hours, ["url", "hour"]).select(
        "url", F.col("at").alias("queued_at"), F.coalesce("soon", "later").alias("attempted_at")
    )


def daily_waits(tasks: DataFrame, fetch_log: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Per day of queueing: day, tasks, attempted, median_wait and longest_wait in seconds.

    The median is the least wait that at least half of the attempted tasks don't exceed.
    """
    wait = F.unix_micros("attempted_at") - F.unix_micros("queued_at")
    day = F.date_from_unix_date(F.floor(F.unix_micros("queued_at") / (24 * HOUR)).cast("int"))
    waits = next_attempts(tasks, fetch_log, base_url).select(day.alias("day"), wait.alias("wait"))
    days = waits.groupBy("day").agg(
        F.count(F.lit(1)).alias("tasks"), F.count("wait").alias("attempted"), F.max("wait").alias("longest")
    )
    # How many waits are to be passed, first over minutes, then over the waits of one minute.
    waits = waits.where(F.col("wait").isNotNull()).withColumn("minute", F.floor(F.col("wait") / (60 * MICROS)))
    goal = days.select("day", F.ceil(F.col("attempted") / 2).alias("goal"))
    minutes = _reached(waits.groupBy("day", "minute").agg(F.count(F.lit(1)).alias("n")).join(goal, "day"), "minute")
    exact = waits.join(minutes.select("day", "minute", "goal"), ["day", "minute"])
    median = _reached(exact.groupBy("day", "goal", "wait").agg(F.count(F.lit(1)).alias("n")), "wait")
    return days.join(median.select("day", "wait"), "day", "left").select(
        "day", "tasks", "attempted",
        (F.col("wait") / MICROS).alias("median_wait"), (F.col("longest") / MICROS).alias("longest_wait"),
    )


def _reached(counts: DataFrame, value: str) -> DataFrame:
    """Per day the `value` at which the running sum of `n` reaches `goal`, and what is then left of the goal."""
    running = F.sum("n").over(Window.partitionBy("day").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    summed = counts.withColumn("before", running - F.col("n"))
    reached = (F.col("before") < F.col("goal")) & (F.col("before") + F.col("n") >= F.col("goal"))
    return summed.where(reached).select("day", value, (F.col("goal") - F.col("before")).alias("goal"))
