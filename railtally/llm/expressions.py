"""Column expression helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    try_divide,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not ensure this in lambdas."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def or_empty(text_col: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(text_col), lit(""))


def to_utf8_bytes(text_col: str) -> Column:
    """Encode a text column as UTF-8. Null becomes empty, and malformed sequences become U+FFFD."""
    return make_valid_utf8(or_empty(text_col)).cast("binary")


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace; 0 for null."""
    return regexp_count(or_empty(text_col), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def prose_ratio(text: Column) -> Column:
    """Return the fraction of characters that are letters, marks or whitespace; 0 for empty text."""
    non_prose_chars = length(regexp_replace(text, r"[\p{L}\s\p{M}]+", ""))
    return coalesce(1 - try_divide(non_prose_chars, length(text)), lit(0.0))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
