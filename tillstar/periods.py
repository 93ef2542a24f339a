"""Default reporting periods."""

from datetime import date

REPORT_YEARS = (2022, 2023, 2024)
CURRENT_YEAR = REPORT_YEARS[-1]

# Reference date for recency: the first day after the reporting period.
AS_OF = date(CURRENT_YEAR + 1, 1, 1)
