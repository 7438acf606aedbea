"""Default run timestamps for the named queries, fixed so that results are reproducible."""

from kerbline.clock import to_utc

# Scheduled runs for 1 March 2026.
DAILY_RUN = to_utc("2026-03-01T00:00")
RETRY_RUN = to_utc("2026-03-01T00:02")
MONTHLY_RUN = to_utc("2026-03-01T00:10")
RETENTION_RUN = to_utc("2026-03-01T01:00")
CHECK_RUN = to_utc("2026-03-01T12:00")
FRESHNESS_RUNS = (CHECK_RUN, to_utc("2026-03-01T21:30"), to_utc("2026-03-03T00:00"))

# The previous monthly run, and a landing zone sweep two weeks after the 1 March run.
EARLIER_MONTHLY_RUN = to_utc("2026-02-01T00:10")
SWEEP_RUN = to_utc("2026-03-15T00:10")

# Last build time of the incremental tables; the next incremental run processes later data.
LAST_BUILD = to_utc("2026-02-15T00:00")
# The month that the monthly run covers.
LAST_MONTH = "2026-02"
