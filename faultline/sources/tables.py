"""Read the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from faultline.schemas import TABLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Project ``df`` onto ``declared``; raise before any output when a column is
    missing or typed differently. Extra columns are dropped."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[df[f.name] for f in declared.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` and validate it against its declared schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    declared = TABLES.get(name)
    if declared is None:
        return df
    return check_schema(df, declared, name)
