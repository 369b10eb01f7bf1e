"""Row-level flags and text normalisation used by several jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def late_delivery_flag(delivered="delivered_at", promised="promised_at") -> Column:
    """1 when delivered strictly after the promised time; 0 otherwise, nulls included."""
    d = F.col(delivered) if isinstance(delivered, str) else delivered
    p = F.col(promised) if isinstance(promised, str) else promised
    return F.when(d > p, F.lit(1)).otherwise(F.lit(0)).cast("int")


def normalized_status(col="status") -> Column:
    """Status text trimmed and lower-cased, for comparing feed and order statuses."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def zero_fill(col) -> Column:
    """A missing count becomes 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0).cast("long"))
