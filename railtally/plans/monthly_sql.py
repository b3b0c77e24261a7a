"""DuckDB reference query for the monthly timetable's update summaries."""


def _update(update_no: int, source_table: str, date_predicate: str) -> str:
    return f"""update_{update_no} AS (
    SELECT {update_no} AS update_no, actual_arrival_time, absorbed,
           if(absorbed, actual_arrival_time, arrival) AS planned_arrival_time,
           date_trunc('month', arrival)::DATE AS old,
           date_trunc('month', if(absorbed, actual_arrival_time, arrival))::DATE AS new
    FROM (
        SELECT planned_arrival_time AS arrival, actual_arrival_time,
               coalesce({date_predicate} AND actual_arrival_time <> arrival, false) AS absorbed
        FROM {source_table}
    )
)"""


MONTHLY_UPDATE_ACCOUNTS = f"""
WITH {_update(1, "timetable", "arrival::DATE = '2023-04-16'")},
{_update(2, "update_1", "quarter(arrival) <> quarter(arrival + INTERVAL 1 DAY)")},
stop AS (
    SELECT *, unnest([old, new]) AS month, unnest([false, true]) AS afterwards
    FROM (FROM update_1 UNION ALL FROM update_2)
)
SELECT update_no, month,
       count(*) FILTER (NOT afterwards AND absorbed) AS absorbed,
       count(*) FILTER (NOT afterwards AND old <> new) AS moved_out,
       count(*) FILTER (afterwards AND old <> new) AS moved_in,
       count(*) FILTER (afterwards) AS stops,
       count(*) FILTER (afterwards AND planned_arrival_time <> actual_arrival_time) AS off_schedule,
       bool_or(absorbed) AS rewritten
FROM stop
GROUP BY update_no, month
"""
