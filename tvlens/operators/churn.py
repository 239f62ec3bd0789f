"""Which contracts are about to stop watching.

Contracts are put in groups by how many days they were active and in which week last; a contract's
risk is the share of its group's training contracts that fell silent. Small groups lean to the average.
Everything comes from whole numbers, so the same input gives the same risks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlens.operators.models import holdout_flag
from tvlens.operators.profiles import active_days_agg

#: How many contracts of average risk each group counts in addition to its own.
PRIOR = 10


def silence_risk(views: DataFrame, start: dt.date, until: dt.date) -> DataFrame:
    """``Contract``, ``split``, ``silent`` and ``risk`` of every contract with a view up to ``until``.

    ``views`` has ``Contract`` and ``file_date`` from ``start`` on. ``silent`` tells whether no view follows.
    About a fifth of the contracts, by their text alone, are held out: the risk is not learned from them.
    """
    early = F.when(F.col("file_date") <= F.lit(until), F.col("file_date"))
    habits = (views.withColumn("early", early).groupBy("Contract")
              .agg(active_days_agg("early", start, until).alias("days"), F.max("early").alias("last"), F.max("file_date").alias("end"))
              .where("last is not null")
              .select("Contract", F.when(holdout_flag(F.col("Contract")), "holdout").otherwise("train").alias("split"),
                      (F.col("end") <= F.lit(until)).alias("silent"), "days", F.floor(F.datediff(F.lit(until), "last") / 7).alias("weeks")))
    trained = F.col("split") == "train"
    groups = habits.groupBy("days", "weeks").agg(F.count_if(trained).alias("n"), F.count_if(trained & F.col("silent")).alias("quiet"))
    # One row for each number of days and weeks: a bounded broadcast.
    mean = groups.agg((F.sum("quiet") / F.nullif(F.sum("n"), F.lit(0))).alias("mean"))
    risks = groups.join(F.broadcast(mean)).select(
        "days", "weeks", ((F.col("quiet") + PRIOR * F.coalesce("mean", F.lit(0.5))) / (F.col("n") + PRIOR)).alias("risk"))
    return habits.join(F.broadcast(risks), ["days", "weeks"]).select("Contract", "split", "silent", "risk")


def holdout_errors(risks: DataFrame) -> dict:
    """Mean squared error over the held-out contracts, and that of the training contracts' average."""
    silent = F.col("silent").cast("int")
    mean = risks.where("split = 'train'").agg(F.avg(silent)).first()[0]
    held = risks.where("split = 'holdout'").agg(
        F.avg((F.col("risk") - silent) ** 2).alias("error"), F.avg((F.lit(mean) - silent) ** 2).alias("baseline")).first()
    return held.asDict()
