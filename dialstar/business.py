"""Business defaults shared across jobs."""

from datetime import date

# Default as-of date for reports. All other default dates are derived from it.
BUSINESS_DATE = date(2025, 9, 10)

# Range of the date dimension. Facts dated outside it are rejected.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2026, 12, 31)

# The fiscal year starts in April and is named for the year in which it ends.
FISCAL_START_MONTH = 4

# Customer and product types.
PREPAID = "Prepaid"
POSTPAID = "Postpaid"

# Units of measure for calls, data and messages.
MINUTES = "MIN"
MEGABYTES = "MB"
MESSAGES = "MSG"
