"""Payment predicates. A payment with a null ``declined`` flag is neither accepted nor declined."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORTING_DEADLINE = timedelta(hours=24)


def is_accepted() -> Column:
    return F.col("declined") == 0


def is_declined() -> Column:
    return F.col("declined") != 0


def is_reported_late() -> Column:
    return F.col("received_at") - F.col("paid_at") > F.lit(REPORTING_DEADLINE)
