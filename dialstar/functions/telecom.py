"""Row-level business rules shared across jobs."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lower

from dialstar.business import MEGABYTES, MINUTES
from dialstar.functions.columns import first_matching_label

SERVICE_CATEGORIES = ("voice", "data", "roaming", "other")


def is_active_on(day: date) -> Column:
    """Check whether a customer is active on ``day``. The deactivation date is exclusive."""
    end_date = col("deactivation_date")
    return (col("activation_date") <= day) & (end_date.isNull() | (end_date > day))


def payment_status() -> Column:
    """Classify an invoice as 'Paid', 'Unpaid' or 'Partial'. A credit note with 0 paid is 'Paid'."""
    paid = col("amount_paid")
    return first_matching_label(
        Paid=paid >= col("total_charge"), Unpaid=paid <= 0, otherwise="Partial"
    )


def is_roaming() -> Column:
    """Check whether a service is roaming. The service name is the only available indicator."""
    return lower("service_name").contains("roaming")


def classify_service() -> Column:
    """Map a service to one of :data:`SERVICE_CATEGORIES`."""
    unit = col("unit_of_measure")
    return first_matching_label(
        roaming=is_roaming(),
        voice=unit == MINUTES,
        data=unit == MEGABYTES,
        otherwise="other",
    )
