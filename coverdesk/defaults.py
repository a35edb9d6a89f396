"""Default values for job parameters.

Jobs never read the system clock. The run date is always an argument, so past runs are reproducible.
"""

from datetime import UTC, date, datetime, time

RUN_DATE = date(2024, 3, 5)
RUN_TIME = datetime.combine(RUN_DATE, time.min, UTC)
RUN_ID = "first"
LEAD_ANALYST = "analyst0@example.com"
LINK_PREFIX = "https://reports.example.com/"
