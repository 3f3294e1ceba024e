"""Key/value records from message brokers and shard streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.messages import json_integer, json_string, parse_once
from streamlens.functions.text import as_column


def decode_utf8(col: Column | str) -> Column:
    """The whole binary value as text, or null if null or not valid UTF-8."""
    text = as_column(col).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decoded_records(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Records with a non-null, valid UTF-8 value, with the text in ``line``."""
    return (df.withColumn("line", decode_utf8(value_col))
            .where(F.col("line").isNotNull()))


def parse_actions(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``action`` (text) and ``at`` (integer) from JSON action records; null when absent or malformed."""
    parsed = parse_once(df, line_col, "action", "at")
    return parsed.select(*df.columns, json_string(F.col("msg.action")).alias("action"),
                         json_integer(F.col("msg.at")).alias("at"))


def encode_json(*cols: Column | str) -> Column:
    """Serialize columns as one JSON object per row."""
    return F.to_json(F.struct(*cols))
