"""A counter that carries on between runs, for numbers that must never be issued twice."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetdesk.sources.tables import list_folder, publish

#: A repeated run is recognised among this many latest reservations.
REMEMBERED = 1000


class NumberSequence:
    """Reservations are small files with consecutive names in ``folder``, each put there whole
    and only if no other run has taken its name first. So runs side by side get separate
    ranges. A run that failed and is repeated under its name gets its range again, which
    leaves no gap."""

    def __init__(self, spark: SparkSession, folder: str, first: int = 1):
        self.spark, self.folder, self.first = spark, folder.rstrip("/"), first

    def reserve(self, run: str, count: int) -> int:
        """The first of ``count`` consecutive numbers for ``run``."""
        while True:
            taken = sorted(n for n in list_folder(self.spark, self.folder) if n.startswith("range-"))
            start = self.first
            if taken:
                paths = [f"{self.folder}/{n}" for n in taken[-REMEMBERED:]]
                ranges = self.spark.read.schema("run string, first long, next long").json(paths)
                own = F.when((F.col("run") == run) & (F.col("next") - F.col("first") == count), F.col("first"))
                start, mine = ranges.agg(F.max("next"), F.max(own)).first()
                if mine is not None:
                    return mine
            text = json.dumps({"run": run, "first": start, "next": start + count})
            if publish(self.spark, f"{self.folder}/range-{len(taken) + 1:012d}", text):
                return start

    def for_run(self, run: str):
        """A function from a count to the first number, as the numbering operators take it."""
        return lambda count: self.reserve(run, count)
