"""Technical report numbers: finding unnumbered requests and numbering them.

Numbers come from one counter shared by all companies, formatted as 'ITM',
the counter zero-padded to eight digits, '-' and the local year. The counter
has no gaps and does not depend on how the data is partitioned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdesk.functions import expressions as X
from fleetdesk.operators.ranking import consecutive_numbers


def unnumbered_requests(requests: DataFrame) -> DataFrame:
    """Requests whose report number is null, '' or exactly '/'."""
    return requests.filter(X.unnumbered("report_number"))


def local_year_of(as_of: dt.datetime, tz: str) -> int:
    """The calendar year of a UTC instant in ``tz``, computed on the driver."""
    from zoneinfo import ZoneInfo

    return as_of.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(tz)).year


def report_numbering(
    rows: DataFrame,
    next_number: int | Callable[[int], int] | None,
    as_of: dt.datetime,
    tz: str,
) -> tuple[DataFrame, DataFrame]:
    """Number the unnumbered rows in request_id order.

    Returns (rows with ``report_number`` filled and ``assigned``, the one-row
    table holding the counter's next value). Supplied numbers stay and use no
    counter value. Without a sequence (``next_number`` None) assigned rows get
    '/', which a later insert retries. ``next_number`` may be a function that reserves
    so many numbers and gives the first.
    """
    need = X.unnumbered("report_number")
    todo = rows.filter(need)
    done = rows.filter(~need).withColumn("assigned", F.lit(False))
    if next_number is None:
        filled = todo.withColumn("report_number", F.lit(X.NO_NUMBER)).withColumn("assigned", F.lit(True))
        counter = rows.sparkSession.range(1).select(F.lit(None).cast("long").alias("next_number"))
        return done.unionByName(filled), counter
    year = local_year_of(as_of, tz)
    numbered = consecutive_numbers(todo, ["request_id"], "_counter", start=next_number)
    filled = numbered.withColumn(
        "report_number", X.format_report_number(F.col("_counter"), F.lit(year))
    ).withColumn("assigned", F.lit(True))
    unused = None if callable(next_number) else next_number
    counter = numbered.agg(F.coalesce(F.max("_counter") + 1, F.lit(unused)).cast("long").alias("next_number"))
    return done.unionByName(filled.drop("_counter")), counter
