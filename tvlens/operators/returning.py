"""Contracts active in two ranges of days, estimated from one small stored summary per day.

A summary is a theta sketch: the smallest hashes of the day's contracts. Its size is bounded however many
contracts watch, and sketches can be united and intersected, so any two ranges can be compared
without reading the log again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the hashes kept: 16,384, or 128 KB a day, for a standard error of 0.8% of the united ranges.
SIZE_LOG = 14


def daily_summaries(valid: DataFrame, size_log: int = SIZE_LOG) -> DataFrame:
    """``file_date`` and the ``summary`` of that day's contracts; days can be added to a stored table one by one."""
    return valid.groupBy("file_date").agg(F.theta_sketch_agg("Contract", size_log).alias("summary"))


def returning(summaries: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]], size_log: int = SIZE_LOG) -> DataFrame:
    """For each two of the ``ranges`` (first and last day): contracts in either and in both, estimated.

    Ranges are numbered from 1 in the order given. Days without a summary count as days without contracts.
    """
    within = lambda first, last: F.when(F.col("file_date").between(F.lit(first), F.lit(last)), F.col("summary"))
    united = summaries.agg(*[F.theta_union_agg(within(*r), size_log).alias(f"range_{i}") for i, r in enumerate(ranges, 1)])
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    pairs = [F.struct(F.lit(a).alias("week_a"), F.lit(b).alias("week_b"),
                      estimate(F.theta_union(f"range_{a}", f"range_{b}", size_log)).alias("either_est"),
                      estimate(F.theta_intersection(f"range_{a}", f"range_{b}")).alias("both_est"))
             for a in range(1, len(ranges) + 1) for b in range(a + 1, len(ranges) + 1)]
    return united.select(F.inline(F.array(*pairs)))
