"""HTTP status classification. A null status indicates a connection failure or timeout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_ERROR_STATUS = 400
THROTTLED_STATUS = 429
# Retryable status codes.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)


def is_success(status: str = "status") -> Column:
    return F.col(status).isNotNull() & (F.col(status) < FIRST_ERROR_STATUS)


def is_transient_failure(status: str = "status") -> Column:
    return F.col(status).isNull() | F.col(status).isin(*TRANSIENT_STATUSES)


def is_throttled(status: str = "status") -> Column:
    return F.col(status).eqNullSafe(THROTTLED_STATUS)
