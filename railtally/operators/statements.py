"""Build the ridership statement and format it as fixed-width text."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    date_add,
    format_string,
    lit,
    lpad,
    row_number,
    rpad,
    when,
)

from railtally.functions.times import DateLike, parse_date, is_in_date_range
from railtally.operators.subtotals import TOTAL, with_calendar
from railtally.operators.traffic import METRICS, traffic_report

# Fixed-width layout: the metric order, the field separator, and the widths of the label and metric
# columns for each level.
REPORT_METRICS = ("passengers", "rides", "distance")
SEPARATOR = " | "
COLUMN_WIDTHS = {
    "day": (15, 15, 15, 15),
    "quarter": (10, 10, 15, 15),
    "year": (10, 15, 10, 15),
}


def build_calendar(spark: SparkSession, first: DateLike, last: DateLike) -> DataFrame:
    """Return one row per ``date`` in an inclusive range, or no rows if the range is reversed."""
    first, last = parse_date(first), parse_date(last)
    offsets = spark.range(0, max((last - first).days + 1, 0), numPartitions=1)
    return offsets.select(date_add(lit(first), col("id").cast("int")).alias("date"))


def traffic_statement(
    daily: DataFrame, first: DateLike, last: DateLike, every_day: bool
) -> DataFrame:
    """Return the traffic report for a date range, with a ``line_no`` and without the grand total.

    Each subtotal follows its period. Totals start at ``first``, even if it falls mid-quarter. With
    ``every_day``, days without tickets are included too.
    """
    daily = daily.where(is_in_date_range("date", first, last))
    if every_day:
        calendar = with_calendar(build_calendar(daily.sparkSession, first, last))
        daily = daily.unionByName(calendar.withColumns(dict.fromkeys(METRICS, lit(0))))
    # An unpartitioned window is safe here: the statement has only about one row per day.
    line_window = Window.orderBy(*map(asc_nulls_last, ("year", "quarter", "date")))
    lines = traffic_report(daily).where(col("level") != TOTAL)
    return lines.select(row_number().over(line_window).alias("line_no"), "*")


def _format_line(level: str) -> Column:
    label_width, *metric_widths = COLUMN_WIDTHS[level]
    pad_label = lpad if level == "day" else rpad
    padded_metrics = [
        lpad(col(metric).cast("string"), width, " ")
        for metric, width in zip(REPORT_METRICS, metric_widths)
    ]
    line = concat_ws(SEPARATOR, pad_label("label", label_width, " "), *padded_metrics)
    return when(col("level") == level, line)


def format_statement(statement: DataFrame) -> DataFrame:
    """Add a ``label`` and a fixed-width ``line`` to each statement row."""
    label = (
        when(col("level") == "quarter", format_string("Q%d", "quarter"))
        .when(col("level") == "year", format_string("Y%d", "year"))
        .otherwise(col("date").cast("string"))
    )
    labelled = statement.select(
        "line_no", "level", label.alias("label"), *REPORT_METRICS
    )
    return labelled.withColumn("line", coalesce(*map(_format_line, COLUMN_WIDTHS)))


def to_text_lines(formatted: DataFrame) -> DataFrame:
    """Return the lines sorted in one partition, ready to be written as a single text file."""
    return formatted.repartition(1).sortWithinPartitions("line_no").select("line")
