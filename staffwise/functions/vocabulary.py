"""The HR vocabulary: category spellings, orderings and the tests reports share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Employee statuses, in their declared spelling.
EMPLOYEE_STATUSES = (
    "Active",
    "Voluntarily Terminated",
    "Terminated for Cause",
    "Terminated",
    "Leave of Absence",
    "Future Start",
)

# Training outcomes and types, in their declared spelling.
TRAINING_OUTCOMES = ("Passed", "Completed", "Failed", "Incomplete")
SUCCESSFUL_OUTCOMES = ("Passed", "Completed")
UNSUCCESSFUL_OUTCOMES = ("Failed", "Incomplete")
TRAINING_TYPES = ("Internal", "External")

# Performance tiers, best first; their position is the tier order (1 = best).
PERFORMANCE_TIERS = ("Exceeds", "Fully Meets", "Needs Improvement", "PIP")

# Pay zones, lowest pay first; their position is the zone order.
PAY_ZONES = ("Zone A", "Zone B", "Zone C")

# Declared column widths in characters, per clean table.
COLUMN_WIDTHS = {
    "employees": {
        "DepartmentType": 60,
        "PayZone": 10,
        "EmployeeStatus": 40,
        "PerformanceScore": 30,
    },
    "training": {
        "TrainingProgramName": 100,
        "TrainingType": 20,
        "TrainingOutcome": 20,
    },
    "recruitment": {
        "FirstName": 60,
        "LastName": 60,
        "PhoneNumber": 30,
        "ZipCode": 10,
        "EducationLevel": 40,
        "JobTitle": 120,
        "Status": 30,
    },
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordinal(c, values) -> Column:
    """1-based position of ``c`` among ``values``; NULL when absent."""
    col = _col(c)
    expr = None
    for i, v in enumerate(values, start=1):
        expr = F.when(col == v, F.lit(i)) if expr is None else expr.when(col == v, F.lit(i))
    return expr.cast("bigint")


def perf_order(c="PerformanceScore") -> Column:
    """Exceeds 1, Fully Meets 2, Needs Improvement 3, PIP 4, otherwise NULL."""
    return ordinal(c, PERFORMANCE_TIERS)


def zone_order(c="PayZone") -> Column:
    """Zone A 1, Zone B 2, Zone C 3, otherwise NULL."""
    return ordinal(c, PAY_ZONES)


def is_attrited(c="EmployeeStatus") -> Column:
    """The status names a termination of any kind (case-insensitive); never NULL."""
    return F.coalesce(_col(c).ilike("%terminated%"), F.lit(False))


def is_active(c="EmployeeStatus") -> Column:
    return F.coalesce(_col(c) == "Active", F.lit(False))


def is_successful(c="TrainingOutcome") -> Column:
    return F.coalesce(_col(c).isin(*SUCCESSFUL_OUTCOMES), F.lit(False))


def is_unsuccessful(c="TrainingOutcome") -> Column:
    return F.coalesce(_col(c).isin(*UNSUCCESSFUL_OUTCOMES), F.lit(False))


def count_where(pred: Column) -> Column:
    """Number of rows where ``pred`` holds, as bigint (0 for no rows)."""
    return F.coalesce(F.sum(F.when(pred, 1).otherwise(0)), F.lit(0)).cast("bigint")
