"""Tests for casting input data to the declared schema. All edge-case values are synthetic."""

from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from railtally.operators import conversion
from railtally.plans import checks, loading
from railtally.sources.schemas import SCHEMAS
from tests import railways
from tests.compare import assert_rows
from tests.stopping import run_with_restarts

RANGE = conversion.OUT_OF_RANGE
FORM = conversion.MALFORMED
CENT = Decimal("0.01")


def round_price(price: Decimal) -> Decimal | str:
    rounded = price.quantize(CENT, ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**8 else RANGE


BOUNDARY_PRICES = [
    Decimal(text)
    for text in ("0.005", "0.00499", "99999999.99499", "99999999.995", "1e14")
]
CASES = {
    "decimal(20,5) decimal(10,2)": [
        (p, round_price(p)) for price in BOUNDARY_PRICES for p in (price, -price)
    ],
    "double decimal(10,2)": [
        (1.005, Decimal("1.01")),
        (1e300, RANGE),
        (float("-inf"), RANGE),
        (float("nan"), FORM),
    ],
    "float decimal(10,2)": [(1.005, Decimal("1.01"))],
    "string decimal(10,2)": [
        (" -12.345 ", Decimal("-12.35")),
        ("1e3", Decimal(1000)),
        ("1e-999999999", Decimal(0)),
        ("1e999999999", RANGE),
        ("100000000", RANGE),
        ("12,50", FORM),
        ("12d", FORM),
        ("", FORM),
    ],
    "long int": [(2**31 - 1, 2**31 - 1), (2**31, RANGE), (None, None)],
    "string long": [
        (str(2**63 - 1), 2**63 - 1),
        (str(2**63), RANGE),
        ("7.0", 7),
        ("7.5", FORM),
    ],
    "double int": [(3.0, 3), (3.5, FORM), (3e10, RANGE)],
    "boolean int": [(True, FORM)],
    "string timestamp_ntz": [("2023-02-30 10:00", FORM)],
    "array<long> array<int>": [
        ([1, None], [1, None]),
        ([1, 2**40], RANGE),
        (None, None),
    ],
    "string array<int>": [("1 2", FORM)],
}


@pytest.mark.parametrize("types", CASES)
def test_values_are_converted_exactly_or_rejected(spark, types):
    source_type, target_type = types.split()
    rows = [(row_id, raw) for row_id, (raw, _) in enumerate(CASES[types])]
    input_df = spark.createDataFrame(rows, f"ID int, value {source_type}")
    converted_df = conversion.convert_to_schema(
        input_df, StructType.fromDDL(f"id long, value {target_type}")
    )
    assert_rows(
        converted_df.select("id", "value", "status"),
        [
            (
                (row_id, None, expected)
                if expected in (RANGE, FORM)
                else (row_id, expected, "converted")
            )
            for row_id, (_, expected) in enumerate(CASES[types])
        ],
    )


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    """Write the small dataset with string ticket IDs and ``decimal(12,2)`` prices."""
    data_dir = railways.write(tmp_path_factory.mktemp("wide"), **railways.small())
    prices = [Decimal(900), Decimal(10**9), Decimal(10**9), None, Decimal(5)]
    tickets = {
        "id": ["1", "2", "2", "3", "four"],
        "ride_id": [1] * 5,
        "start_station_order": [1] * 5,
        "end_station_order": [2.0] * 5,
        "price": pa.array(prices, pa.decimal128(12, 2)),
    }
    pq.write_table(pa.table(tickets), Path(data_dir) / "tickets.parquet")
    return data_dir


def test_invalid_tickets_are_quarantined_with_raw_values(spark, wide_dir, out, written):
    run_with_restarts(
        lambda: loading.convert_ticket_delivery(spark, wide_dir, output_dir=out), 2
    )
    assert written("tickets").schema == SCHEMAS["tickets"]
    assert_rows(written("tickets"), [(1, None, None, 1, 1, 2, None, Decimal(900))])
    assert_rows(
        written("quarantine").select("id", "price", "status", "column_name"),
        [
            ("2", Decimal(10**9), RANGE, "price"),
            ("3", None, "missing_value", "price"),
            ("four", Decimal(5), FORM, "id"),
        ],
    )


def test_invalid_price_does_not_fail_load(spark, wide_dir, out, written):
    for _ in range(2):
        load_statuses = loading.load_tickets(spark, wide_dir, out)
    expected = [
        (1, 1, "loaded"),
        (2, 2, RANGE),
        (3, 1, "missing_value"),
        (None, 1, FORM),
    ]
    assert_rows(load_statuses, expected)
    assert_rows(written("tickets").select("id", "price"), [(1, Decimal(900))])
    unconverted_df = written("unconverted").select("id", "price")
    assert_rows(unconverted_df, [("2", "1000000000.00"), ("four", "5.00")])


def test_database_load_and_checks_report_invalid_rows(spark, wide_dir):
    summary = loading.load_database(spark, wide_dir).where("table_name = 'tickets'")
    assert_rows(summary, [("tickets", 5, 1, 3, 1)])
    assert_rows(
        checks.check_value_domains(spark, wide_dir, types=True),
        [("tickets", "price", "2", RANGE), ("tickets", "id", "four", FORM)],
    )
