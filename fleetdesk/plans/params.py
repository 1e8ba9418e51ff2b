"""Default run parameters of the desk's jobs.

Jobs take these as arguments; the defaults are the desk's standard settings:
the billing clock, the local time zone of the desk (Lima), the next value of
the technical report sequence, and the instant used for history snapshots.
"""

from __future__ import annotations

import datetime as dt

# The "now" of a batch billing run, in UTC.
AS_OF = dt.datetime(2025, 1, 1, 3, 0, 0)
# The desk's local time zone: charge dates and report-number years are local.
TZ = "America/Lima"
# Next value of the technical report sequence.
NEXT_NUMBER = 1000001
# Instant at which history snapshots are reconstructed, in UTC.
SNAPSHOT_AT = dt.datetime(2024, 7, 1, 0, 0, 0)
# Requests whose id is divisible by this are deleted by the deletion job.
DELETE_EVERY = 37
# Rentals that haven't ended count up to this day.
RENTED_UNTIL = dt.date(2024, 12, 31)
