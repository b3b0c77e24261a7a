"""Data quality checks. Each returns its violations, or an empty DataFrame if the data is valid."""

from pyspark.sql import DataFrame, SparkSession

from railtally.operators import checks
from railtally.operators.constraints import RuleKind, get_rules
from railtally.sources.railway import Railway


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the tables and incoming batches."""
    return checks.check_unique_keys(Railway(spark, data_dir))


def check_required_values(
    spark: SparkSession, data_dir: str, keys: bool = False, wagon_types: bool = False
) -> DataFrame:
    """Find nulls in required columns.

    ``keys`` also checks every table's key, and ``wagon_types`` each wagon's type name.
    """
    rule_kinds = [RuleKind.REQUIRED, RuleKind.KEY] if keys else [RuleKind.REQUIRED]
    violations = checks.find_violations(
        Railway(spark, data_dir), get_rules(*rule_kinds, on_request=wagon_types)
    )
    return violations.withColumnRenamed("subject", "column_name").drop("kind")


def check_references(
    spark: SparkSession, data_dir: str, wagon_types: bool = False
) -> DataFrame:
    """Find foreign key values with no matching parent row.

    ``wagon_types`` also reports wagons whose type name is missing, too long or duplicated.
    """
    db = Railway(spark, data_dir)
    violations = checks.check_references(db)
    return (
        violations.unionByName(checks.find_wagons_with_invalid_type(db.wagons))
        if wagon_types
        else violations
    )


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that violate a row-level check constraint."""
    violations = checks.find_violations(
        Railway(spark, data_dir), get_rules(RuleKind.ROW)
    )
    return violations.withColumnRenamed("subject", "rule_name").drop("kind")


def check_value_domains(
    spark: SparkSession, data_dir: str, types: bool = False
) -> DataFrame:
    """Find values that violate their column's maximum length, allowed values or JSON type.

    ``types`` reads the tables with their source data types and also reports values that do not fit
    the declared types, such as a price with more than ten digits.
    """
    db, type_violations = Railway(spark, data_dir), []
    if types:
        db, type_violations = checks.convert_tables(db)
    rules = get_rules(RuleKind.LENGTH, RuleKind.LABEL, RuleKind.JSON)
    violations = checks.union_all([checks.find_violations(db, rules), *type_violations])
    return violations.withColumnsRenamed(
        {"subject": "column_name", "kind": "rule_name"}
    )
