"""Row-level column expressions for claims."""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, unix_date, weekday

# Drug classes that are billed as specialty drugs, and the opioid analgesic class.
SPECIALTY_CLASSES = ("BIOLOGIC_IMMUNOLOGY", "ONCOLOGY", "HEPATITIS_C")
OPIOID_CLASS = "OPIOID_ANALGESIC"

# Normal business hours, inclusive at both ends.
BUSINESS_START_HOUR = 8
BUSINESS_END_HOUR = 18

SATURDAY = 5


def is_controlled() -> Column:
    """Return whether the drug is controlled: any DEA schedule other than exactly ``NONE``, including null."""
    return ~col("dea_schedule").eqNullSafe("NONE")


def is_weekend() -> Column:
    """Return whether the claim was filled on a Saturday or Sunday."""
    return weekday("service_date") >= SATURDAY


def is_after_hours() -> Column:
    """Return whether the claim was submitted outside business hours."""
    return ~col("submit_hour").between(BUSINESS_START_HOUR, BUSINESS_END_HOUR)


def has_status(status: str) -> Column:
    """Return whether the claim status exactly matches ``status``."""
    return col("claim_status") == status


def total_mme() -> Column:
    """Return the total morphine milligram equivalents (MME) of the fill."""
    return col("mme_factor") * col("quantity")


def service_day_number() -> Column:
    """Return the service date as days since the epoch, cast to long so that adding days' supply cannot overflow."""
    return unix_date(col("service_date").cast("date")).cast("long")


def day_number_to_date(day_number: Column) -> Column:
    """Convert days since the epoch to a date."""
    return date_from_unix_date(day_number.cast("int"))
