"""Metadata as it stood at a given time: beside each model answer, and as periods of creator profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.ids import lenient_long
from reelscope.operators.current import latest_per_key

PROFILE = ("user", "user_nickname", "user_signature", "user_followers", "user_videos")
AT_SCORING = ("scraped_at", "user_id", "lang", "duration", "user_followers", "video_plays", "video_likes", "video_shares",
              "video_comments", "video_bookmarks")


def metadata_at_scoring(classified: DataFrame, metadata: DataFrame) -> DataFrame:
    """Each accepted answer with the last scrape of its video that is not later than the answer.

    Answers and scrapes of a video are put in one order of time, where each answer looks back at the scrape
    before it. So no row is multiplied, however often a video was scraped, and both sides move only once.
    """
    answers = classified.where("status = 'accepted'").select(
        "video_id", F.col("scored_at").alias("at"), F.lit(1).alias("kind"), F.lit("").alias("id"), "response_id",
        F.lit(None).cast(metadata.select(F.struct(*AT_SCORING)).schema[0].dataType).alias("scrape"))
    scrapes = metadata.select(
        lenient_long("id").alias("video_id"), F.col("scraped_at").alias("at"), F.lit(0).alias("kind"), "id",
        F.lit(None).cast("bigint").alias("response_id"), F.struct(*AT_SCORING).alias("scrape")).where("video_id is not null")
    so_far = Window.partitionBy("video_id").orderBy("at", "kind", "id").rowsBetween(Window.unboundedPreceding, 0)
    joined = answers.unionByName(scrapes).withColumn("scrape", F.last("scrape", ignorenulls=True).over(so_far))
    return joined.where("kind = 1").select("response_id", "video_id", F.col("at").alias("scored_at"), "scrape.*")


def _with_neighbour(rows: DataFrame, value: str, name: str, forward: bool = False) -> DataFrame:
    """Add ``value`` of a creator's row before (or after) each one by ``scraped_at``; NULL if there is none.

    Rows are ordered within days; between days, a table of one row per creator and day carries the value
    on. So a creator with a large share of all rows is spread over as many tasks as there are days.
    ``value`` must not be NULL.
    """
    beside, edge = (F.lead, F.min_by) if forward else (F.lag, F.max_by)
    day = Window.partitionBy("user_id", "day").orderBy("scraped_at")
    days = rows.groupBy("user_id", "day").agg(edge(value, "scraped_at").alias("edge"))
    days = days.select("user_id", "day", beside("edge").over(Window.partitionBy("user_id").orderBy("day")).alias("carried"))
    return rows.withColumn(name, beside(value).over(day)).join(days, ["user_id", "day"]).withColumn(
        name, F.coalesce(name, "carried")).drop("carried")


def creator_history(metadata: DataFrame) -> DataFrame:
    """Each creator's profile with the period in which it held: ``valid_from`` up to, not including, ``valid_to``.

    Consecutive scrapes with equal profiles form a period, which lasts until the next one begins; the current
    one has no end. ``scrapes`` counts the scrapes of the period, one per creator and instant. Late rows take
    their place by ``scraped_at``.
    """
    scrapes = latest_per_key(metadata.select("user_id", "scraped_at", "id", *PROFILE), ["user_id", "scraped_at"], ["id"])
    scrapes = scrapes.select("user_id", "scraped_at", F.to_date("scraped_at").alias("day"), F.struct(*PROFILE).alias("profile"))
    counts = scrapes.groupBy("user_id", "day").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("user_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                           F.sum("n").over(Window.partitionBy("user_id")).alias("total"))
    place = F.row_number().over(Window.partitionBy("user_id", "day").orderBy("scraped_at")) + F.col("before")
    ordered = _with_neighbour(scrapes, "profile", "previous").join(counts, ["user_id", "day"]).withColumn("place", place)
    starts = ordered.where(~F.col("profile").eqNullSafe(F.col("previous"))).withColumn("start", F.struct("scraped_at", "place"))
    periods = _with_neighbour(starts, "start", "next", forward=True)
    return periods.select(
        "user_id", F.col("scraped_at").alias("valid_from"), F.col("next.scraped_at").alias("valid_to"), "profile.*",
        (F.coalesce("next.place", F.col("total") + 1) - F.col("place")).cast("bigint").alias("scrapes"))
