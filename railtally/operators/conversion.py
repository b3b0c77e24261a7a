"""Cast raw columns to their declared types, so that an invalid value affects only its own row.

Numbers may arrive in a wider type than declared, and any value may arrive as a string. Decimals are
rounded to the declared scale (half away from zero) and must then fit the declared precision.
Integers must have no fractional part. Values are never clamped, truncated or wrapped on overflow.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    lit,
    nanvl,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StructType,
)

CONVERTED = "converted"
MISSING_VALUE = "missing_value"
OUT_OF_RANGE = "out_of_range"
MALFORMED = "malformed"

# Fits any 64-bit integer, with enough scale to detect a fractional part.
_EXACT_DECIMAL = DecimalType(38, 18)


def needs_conversion(raw_df: DataFrame, schema: StructType) -> bool:
    """Return whether any column in ``schema`` is missing from the input or has a different type."""
    source_types = dict(raw_df.dtypes)
    return any(
        source_types.get(field.name) != field.dataType.simpleString()
        for field in schema
    )


def convert_to_schema(
    raw_df: DataFrame, schema: StructType, required: Collection[str] = ()
) -> DataFrame:
    """Cast the input to ``schema``, adding a ``status`` and the original row as ``delivered``.

    The status is ``converted`` or the error for the first failing column, which is recorded in
    ``column_name``: ``out_of_range``, ``malformed``, or ``missing_value`` for a null in a
    ``required`` column. Invalid values and columns missing from the input become null.
    """
    source_types = {field.name.lower(): field.dataType for field in raw_df.schema}
    value_cols, error_cols = [], []
    for field in schema:
        raw = (
            col(field.name)
            if field.name in source_types
            else lit(None).cast(field.dataType)
        )
        value, error = _convert_value(
            raw, source_types.get(field.name, field.dataType), field.dataType
        )
        if field.name in required:
            error = when(raw.isNull(), MISSING_VALUE).otherwise(error)
        error_struct = struct(
            error.alias("status"), lit(field.name).alias("column_name")
        )
        value_cols.append(value.alias(field.name))
        error_cols.append(when(error.isNotNull(), error_struct))
    return raw_df.select(
        *value_cols,
        coalesce(*error_cols).alias("finding"),
        struct("*").alias("delivered"),
    ).select(
        *schema.names,
        coalesce("finding.status", lit(CONVERTED)).alias("status"),
        "finding.column_name",
        "delivered",
    )


def fitting(converted_df: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`convert_to_schema`, keeping only the declared columns."""
    return converted_df.where(col("status") == CONVERTED).drop(
        "status", "column_name", "delivered"
    )


def get_unconverted_rows(converted_df: DataFrame) -> DataFrame:
    """Return the original rows that failed conversion, with ``status`` and ``column_name``."""
    annotated_row = col("delivered")
    for name in ("status", "column_name"):
        annotated_row = annotated_row.withField(name, col(name))
    return (
        converted_df.where(col("status") != CONVERTED)
        .select(annotated_row.alias("row"))
        .select("row.*")
    )


def _convert_value(
    raw: Column, source_type: DataType, target_type: DataType
) -> tuple[Column, Column]:
    """Return ``(value, error)`` columns. The error is set when a non-null input fails to cast."""
    if source_type.simpleString() == target_type.simpleString():
        return raw, lit(None).cast("string")
    if isinstance(target_type, ArrayType):
        return _convert_array(raw, source_type, target_type)
    if isinstance(target_type, NumericType):
        return _convert_number(raw, source_type, target_type)
    value = raw.cast("string").try_cast(target_type)
    return value, when(raw.isNotNull() & value.isNull(), MALFORMED)


def _convert_array(
    raw: Column, source_type: DataType, target_type: ArrayType
) -> tuple[Column, Column]:
    if not isinstance(source_type, ArrayType):
        return lit(None).cast(target_type), when(raw.isNotNull(), MALFORMED)
    element_types = source_type.elementType, target_type.elementType
    errors = array_compact(
        transform(raw, lambda element: _convert_value(element, *element_types)[1])
    )
    values = transform(raw, lambda element: _convert_value(element, *element_types)[0])
    return when(size(errors) == 0, values), get(errors, 0)


def _convert_number(
    raw: Column, source_type: DataType, target_type: NumericType
) -> tuple[Column, Column]:
    number, is_number = raw, raw.isNotNull()
    if not isinstance(source_type, IntegralType | DecimalType):
        # Cast floats via their shortest string representation, so 1.005 is a tie and rounds up.
        text = raw.cast("string")
        approx_value = nanvl(text.try_cast("double"), lit(None).cast("double"))
        # Treat tiny values as zero: rounding a decimal with a huge negative exponent is very slow.
        number = when(F.abs(approx_value) < 1e-40, "0").when(
            approx_value.isNotNull(), text
        )
        is_number = (F.abs(approx_value) >= 1e19) | number.try_cast(
            _EXACT_DECIMAL
        ).isNotNull()
    if isinstance(target_type, IntegralType) and not isinstance(
        source_type, IntegralType
    ):
        exact_value = number.try_cast(_EXACT_DECIMAL)
        is_fractional = (exact_value % 1 != 0).eqNullSafe(True)
        number = when(~is_fractional, exact_value)
        is_number = is_number & ~is_fractional
    value = number.try_cast(target_type)
    error = when(is_number, OUT_OF_RANGE).otherwise(MALFORMED)
    return value, when(raw.isNotNull() & value.isNull(), error)
