"""Default job parameters for the standard reporting period, January to April 2024."""

from datetime import date, datetime

PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2024, 4, 30)
FINAL_MONTH = date(2024, 4, 1)

# A fixed audit timestamp keeps reloads deterministic. Pass ``load_time=None`` for the current time.
LOAD_TIME = datetime(2024, 7, 1)
