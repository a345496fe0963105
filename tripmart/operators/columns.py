"""Schema validation, casting and column projection helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.errors import SchemaError
from tripmart.functions.numbers import finite_or_null


class TypeOverride(NamedTuple):
    """Replace ``column`` with ``convert(column)``, renamed to ``new_name``, in the same position."""

    column: str
    new_name: str
    convert: Callable[[Column], Column]

    def apply(self, df: DataFrame) -> DataFrame:
        converted = df.withColumn(self.column, self.convert(F.col(self.column)))
        return converted.withColumnRenamed(self.column, self.new_name)

    def loses_value(self) -> Column:
        return F.isnotnull(self.column) & F.isnull(self.convert(F.col(self.column)))


def require_columns(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the schema's columns in order; raise ``SchemaError`` if any is missing or mistyped."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType:
            expected_type = field.dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(
            f"table {table_name} does not fit its schema: {'; '.join(errors)}"
        )
    return df.select(*schema.names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to ``schema``, dropping extra columns. Missing columns and failed casts become null."""
    existing_cols = {name.lower() for name in df.columns}

    def source_expr(name: str) -> str:
        return f"`{name}`" if name.lower() in existing_cols else "NULL"

    return df.selectExpr(
        *[
            f"try_cast({source_expr(c.name)} AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in schema
        ]
    )


def select_as(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and alias columns; ``column_mapping`` maps each output name to its source column."""
    return df.selectExpr(
        *[f"`{source}` AS `{name}`" for name, source in column_mapping.items()]
    )


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column, evaluating an expensive expression (such as parsing a body) once per row.

    Spark inlines a projected expression into every downstream filter and join condition that
    references it. It does not inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def cast_all_to_string(df: DataFrame, fill_value: str | None = None) -> DataFrame:
    """Cast every column to string. Nulls are preserved unless ``fill_value`` is given."""
    string_df = df.selectExpr(
        *[f"CAST(`{name}` AS string) AS `{name}`" for name in df.columns]
    )
    return string_df if fill_value is None else string_df.fillna(fill_value)


def non_finite_to_null(df: DataFrame, count_col: str | None = None) -> DataFrame:
    """Replace NaN and infinities in float columns with null, optionally counting them per row."""
    float_cols = {
        name: F.col(name) for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    updates = {name: finite_or_null(col) for name, col in float_cols.items()}
    if count_col:
        non_finite_flags = [
            (col.isNotNull() & finite_or_null(col).isNull())
            for col in float_cols.values()
        ]
        updates[count_col] = sum(
            (flag.cast("int") for flag in non_finite_flags), F.lit(0)
        )
    return df.withColumns(updates)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union a small number of DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
