"""Constraint definitions shared by the data quality checks and the loaders."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, length

from railtally.functions.columns import first_matching_reason
from railtally.functions.passports import is_valid_json
from railtally.functions.travel import FORWARD, REVERSE
from railtally.sources.railway import Railway
from railtally.sources.schemas import OPTIONAL_TABLES, SCHEMAS, STOP_KEY

EMAIL_LENGTH = 50
PHONE_LENGTH = 15
TYPE_NAME_LENGTH = 50


class RuleKind(StrEnum):
    """The category of a validation rule."""

    KEY = "key"
    REQUIRED = "required"
    LENGTH = "length"
    LABEL = "label"
    JSON = "json"
    ROW = "row"


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule.

    ``subject`` is the column name, or the rule name for a cross-column rule. A row violates the
    rule only when ``broken`` evaluates to true, so nulls pass unless a value is required.
    Loaders enforce every rule; the checks report ``on_request`` rules only when asked to.
    """

    table: str
    kind: RuleKind
    subject: str
    broken: Callable[[], Column]
    on_request: bool = False

    @property
    def reason(self) -> str:
        """The rejection reason recorded for rows that violate this rule."""
        return (
            self.subject if self.kind is RuleKind.ROW else f"{self.subject}_{self.kind}"
        )


@dataclass(frozen=True)
class ForeignKey:
    """A nullable column that references a row of the parent table."""

    table: str
    column: str
    parent: str


def required(table: str, column: str, kind: RuleKind = RuleKind.REQUIRED) -> Rule:
    """Build a NOT NULL rule for a column."""
    return Rule(table, kind, column, lambda: isnull(column))


def max_length(table: str, column: str, limit: int) -> Rule:
    """Build a rule that limits a string column to ``limit`` code points."""
    return Rule(table, RuleKind.LENGTH, column, lambda: length(column) > limit)


def row_rule(table: str, name: str, condition: str) -> Rule:
    """Build a CHECK-style rule that fails when the SQL condition is false. Null passes."""
    return Rule(table, RuleKind.ROW, name, lambda: ~expr(condition))


# The primary key is the first column; routes and timetable also include the station order.
PRIMARY_KEYS = {name: schema.names[:1] for name, schema in SCHEMAS.items()} | {
    "routes": ["route_id", "station_order"],
    "timetable": STOP_KEY,
}

# Uniqueness constraints. Staging tables are checked against the key of their target table.
UNIQUE_KEYS = PRIMARY_KEYS | {
    "route_drafts": ["route_id"],
    "timetable_changes": STOP_KEY,
}

RULES = (
    *[
        required(table, column, RuleKind.KEY)
        for table, key in PRIMARY_KEYS.items()
        for column in key
    ],
    required("stations", "station_name"),
    max_length("stations", "station_name", 100),
    max_length("positions", "name", 50),
    required("categories", "category_name"),
    max_length("categories", "category_name", 50),
    Rule(
        "passengers",
        RuleKind.JSON,
        "passport_info",
        lambda: ~is_valid_json("passport_info"),
    ),
    max_length("passengers", "email", EMAIL_LENGTH),
    max_length("passengers", "phone_number", PHONE_LENGTH),
    required("employees", "first_name"),
    required("employees", "last_name"),
    max_length("employees", "first_name", 50),
    max_length("employees", "last_name", 50),
    max_length("employees", "email", EMAIL_LENGTH),
    max_length("employees", "phone_number", PHONE_LENGTH),
    required("routes", "distance"),
    row_rule("routes", "order_positive", "station_order > 0"),
    required("wagons", "wagon_type_id"),
    Rule(
        "wagons",
        RuleKind.REQUIRED,
        "type_name",
        lambda: isnull("type_name"),
        on_request=True,
    ),
    max_length("wagons", "type_name", TYPE_NAME_LENGTH),
    required("trains", "train_number"),
    max_length("trains", "train_number", 50),
    Rule(
        "ride_info",
        RuleKind.LABEL,
        "direction",
        lambda: ~col("direction").isin(FORWARD, REVERSE),
    ),
    required("tickets", "start_station_order"),
    required("tickets", "end_station_order"),
    required("tickets", "price"),
    row_rule("tickets", "start_before_end", "start_station_order < end_station_order"),
    row_rule(
        "timetable", "planned_dwell", "planned_departure_time > planned_arrival_time"
    ),
    row_rule(
        "timetable", "actual_dwell", "actual_departure_time > actual_arrival_time"
    ),
    required("timetable_changes", "ride_id"),
    required("timetable_changes", "station_order"),
)

FOREIGN_KEYS = (
    ForeignKey("crews", "head_station_id", "stations"),
    ForeignKey("employees", "position_id", "positions"),
    ForeignKey("employees", "assigned_station_id", "stations"),
    ForeignKey("employees", "crew_id", "crews"),
    ForeignKey("employees", "manager_id", "employees"),
    ForeignKey("routes", "route_id", "routes_info"),
    ForeignKey("routes", "station_id", "stations"),
    ForeignKey("trains", "category_id", "categories"),
    ForeignKey("trains", "head_station_id", "stations"),
    ForeignKey("ride_info", "route_id", "routes_info"),
    ForeignKey("ride_info", "crew_id", "crews"),
    ForeignKey("ride_info", "train_id", "trains"),
    ForeignKey("timetable", "ride_id", "ride_info"),
    ForeignKey("tickets", "ride_id", "ride_info"),
    ForeignKey("tickets", "passenger_id", "passengers"),
)


def get_rules(*kinds: RuleKind, on_request: bool = False) -> list[Rule]:
    """Return the rules of the given kinds, including opt-in rules if ``on_request`` is true."""
    return [
        rule
        for rule in RULES
        if rule.kind in kinds and (on_request or not rule.on_request)
    ]


def get_active_tables(db: Railway) -> list[str]:
    """Return all table names, excluding optional tables that are absent from ``db``."""
    return [name for name in SCHEMAS if name not in OPTIONAL_TABLES or name in db]


def get_active_foreign_keys(db: Railway) -> list[ForeignKey]:
    """Return the foreign keys whose child and parent tables are both active."""
    tables = get_active_tables(db)
    return [fk for fk in FOREIGN_KEYS if fk.table in tables and fk.parent in tables]


def rejection_reason(table: str) -> Column:
    """Return a column with the reason for the first rule a row violates, or null if it is valid."""
    conditions_by_reason = {
        rule.reason: rule.broken() for rule in RULES if rule.table == table
    }
    return first_matching_reason(**conditions_by_reason)


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return validated_df.where(col("reason").isNull()).drop("reason")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that have a rejection ``reason``."""
    return validated_df.where(col("reason").isNotNull())
