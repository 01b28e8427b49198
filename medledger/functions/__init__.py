"""Column expressions used by the operators.

Every function takes and returns ``pyspark.sql.Column`` and is built from
Spark's own functions, so it runs inside whole-stage code generation with no
Python in the data path.
"""

from .text import (
    strip, title_case, digits_only, us_phone, email_is_valid, comparison_form, upper_stripped,
)
from .dates import iso_date, weekday_name, age_in_365_day_years, month_start
from .money import coverage_ratio, payment_status
from .keys import unified_id, stable_uuid

__all__ = [
    "strip", "title_case", "digits_only", "us_phone", "email_is_valid", "comparison_form",
    "upper_stripped", "iso_date", "weekday_name", "age_in_365_day_years", "month_start",
    "coverage_ratio", "payment_status", "unified_id", "stable_uuid",
]
