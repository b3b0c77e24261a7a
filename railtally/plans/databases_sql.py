"""DuckDB reference queries for the database jobs."""

DATABASE_ROUND_TRIP = "SELECT DISTINCT * FROM passengers"
