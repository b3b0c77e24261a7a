"""Default arguments shared by several jobs."""

# Reporting period for the printed statements.
STATEMENT_START_DATE = "2022-10-11"
STATEMENT_END_DATE = "2025-05-20"

# Service date for delay absorption, and the start date for journey planning.
SERVICE_DAY = "2023-04-16"

# Train/test split: models train on data before this date and predict the rest.
CUTOFF = "2024-10-01"

SEED = 42
