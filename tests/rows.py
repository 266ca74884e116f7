"""Build small DataFrames for tests from dicts, filling unnamed columns with NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def frame(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str | int | float) -> Decimal:
    return Decimal(str(text)).quantize(Decimal("0.0001"))
