"""Job that deletes unreferenced rows."""

from pyspark.sql import DataFrame, SparkSession

from railtally.operators import deletion
from railtally.operators.deletion import RowSelector
from railtally.sources.outputs import OutputFolder, fingerprint_dataframe
from railtally.sources.railway import Railway

# Unused stations, routes and passengers, plus stops of routes with no rides and staff with no crew.
DEFAULT_DELETE_CONDITIONS = {
    "stations": "true",
    "routes_info": "true",
    "passengers": "true",
    "employees": "crew_id IS NULL",
    "routes": """NOT EXISTS (
        SELECT 1 FROM (SELECT DISTINCT route_id FROM ride_info) run
        WHERE run.route_id = routes.route_id
    )""",
}


def delete_unreferenced_rows(
    spark: SparkSession,
    data_dir: str,
    requests: dict[str, RowSelector] = DEFAULT_DELETE_CONDITIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Delete the requested rows that no remaining row references, and report what blocks the rest.

    ``requests`` maps table names to a SQL condition or a DataFrame of keys. Every table with
    deleted rows is written, child tables before parents, followed by the returned ``deletions``.
    """
    db = Railway(spark, data_dir)
    request_fingerprints = {
        table: (
            selector if isinstance(selector, str) else fingerprint_dataframe(selector)
        )
        for table, selector in requests.items()
    }
    out = OutputFolder(
        spark,
        output_dir,
        "delete_unreferenced_rows",
        data_dir=data_dir,
        rows=request_fingerprints,
    )

    def run_deletions() -> DataFrame:
        results = []
        for batch in deletion.delete_rows(db, requests):
            out.tables(
                **{
                    table: result.remaining
                    for table, result in batch.items()
                    if result.losses
                }
            )
            results += batch.values()
        return deletion.build_deletion_report(db, results)

    return out.table("deletions", run_deletions)
