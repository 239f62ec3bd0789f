"""How many viewing sessions run at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of a day, and so of the longest session that counts.
DAY = 86_400


def peak_sessions(sessions: DataFrame) -> DataFrame:
    """Per calendar day and ``type``: ``sessions`` that ran, the greatest number at once and its first moment.

    ``sessions`` has ``type``, the end ``received_at`` (excluded) and the length ``TotalDuration`` in seconds; rows without
    an end or with a length outside 1 to 86,400 don't count. A session over midnight runs on both days.
    Starts and ends are summed per moment, then put in order minute by minute, so that no task orders a whole day;
    the minutes, 1,440 a day, are then added up.
    """
    known = sessions.where(F.col("received_at").isNotNull() & F.col("TotalDuration").between(1, DAY))
    length = F.make_dt_interval(secs=F.when(F.col("TotalDuration").between(1, DAY), F.col("TotalDuration")))
    spans = known.select("type", (F.col("received_at") - length).alias("start"), F.col("received_at").alias("end"))
    first, last = F.to_date("start"), F.to_date("end")
    midnight = last.cast("timestamp_ntz")
    change = lambda day, at, began, ended: F.struct(day.alias("day"), at.alias("at"), F.lit(began).alias("began"), F.lit(ended).alias("ended"))
    over = (first < last) & (F.col("end") > midnight)
    # A session needs no end on a day that it outlasts.
    changes = F.array_compact(F.array(
        change(first, F.col("start"), 1, 0),
        F.when(over, change(last, midnight, 1, 0)),
        F.when(over | (first == last), change(last, F.col("end"), 0, 1))))
    moments = (spans.select("type", F.inline(changes)).groupBy("day", "type", "at")
               .agg(F.sum("began").alias("began"), F.sum("ended").alias("ended")))
    minute = F.hour("at") * 60 + F.minute("at")
    inside = Window.partitionBy("day", "type", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    minutes = (moments.withColumn("minute", minute).withColumn("running", F.sum(F.col("began") - F.col("ended")).over(inside))
               .groupBy("day", "type", "minute").agg(
                   F.sum("began").alias("began"), F.sum(F.col("began") - F.col("ended")).alias("change"),
                   F.min(F.struct((-F.col("running")).alias("less"), "at")).alias("top")))
    earlier = Window.partitionBy("day", "type").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    tops = minutes.withColumn("top", F.struct((F.col("top.less") - before).alias("less"), F.col("top.at").alias("at")))
    return (tops.groupBy("day", "type").agg(F.sum("began").alias("sessions"), F.min("top").alias("top"))
            .select("day", "type", "sessions", (-F.col("top.less")).alias("peak"), F.col("top.at").alias("peak_at")))
