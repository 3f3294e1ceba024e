"""Order records from a CSV feed: time parsing and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.text import as_column

# Order times are written M/d/yyyy H:mm:ss in UTC, without zero padding.
ORDER_TIME_SHAPE = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"
ORDER_TIME_FORMAT = "M/d/yyyy H:mm:ss Z"


def parse_order_time(col: Column | str) -> Column:
    """The UTC timestamp of an order time, or null if it is not a real time.

    The zone is appended explicitly, so the result does not depend on the
    session time zone.
    """
    text = as_column(col)
    return F.when(text.rlike(ORDER_TIME_SHAPE),
                  F.try_to_timestamp(F.concat(text, F.lit(" +0000")),
                                     F.lit(ORDER_TIME_FORMAT)))


def normalise_side(col: Column | str) -> Column:
    """Side with surrounding spaces removed and lower-cased."""
    return F.lower(F.trim(as_column(col)))


def value_cents(qty: Column | str, price: Column | str) -> Column:
    """Order value in cents: qty times price*100 rounded half away from zero."""
    cents = F.round(as_column(price).cast("double") * 100).cast("bigint")
    return as_column(qty).cast("bigint") * cents
