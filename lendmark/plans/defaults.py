"""Default job parameters.

Jobs never read the system clock, so a run is reproducible for any date. Only the CLI defaults the
run date to today.
"""

from datetime import date

RUN_DATE = date(2026, 5, 4)

# The current quarterly vintage of the loan files and its first pull date.
LOAN_AS_OF = date(2025, 12, 31)
LOAN_FIRST_PULL = date(2026, 2, 3)

BACKFILL_START = date(2026, 5, 3)
BACKFILL_END = date(2026, 5, 6)

QUARTER_ENDS = (date(2025, 12, 31), date(2026, 3, 31))

# Warehouse directory for new input tables, unless a job is given another target to extend.
TARGET = "tables"
