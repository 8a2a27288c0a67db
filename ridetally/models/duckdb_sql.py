"""DuckDB reference queries for the models expressible in SQL, used to test the Spark jobs."""

from ridetally.feeds.duckdb_sql import PARSED_CTES

IMPUTE_MISSING_TERMINAL = f"""
WITH {PARSED_CTES},
sides(seq, site_id, missing_terminal, x, y) AS (
    SELECT seq, site_id, 'stgeorge_terminal', whitehall, stgeorge FROM terminals
    UNION ALL SELECT seq, site_id, 'whitehall_terminal', stgeorge, whitehall FROM terminals
),
fitted AS (
    SELECT *, coalesce(
        sum(x * y) OVER site / nullif(sum(x * x) FILTER (y IS NOT NULL) OVER site, 0),
        sum(x * y) OVER network / nullif(sum(x * x) FILTER (y IS NOT NULL) OVER network, 0)
    ) AS slope
    FROM sides
    WINDOW site AS (PARTITION BY missing_terminal, site_id),
        network AS (PARTITION BY missing_terminal)
)
SELECT seq, site_id, missing_terminal, x AS known, slope, slope * x AS estimate,
    x + slope * x AS ridership
FROM fitted WHERE x IS NOT NULL AND y IS NULL
"""

FORECAST_TEST_DAYS = """
SELECT site_id, transport_type, date, ridership AS actual,
    avg(ridership) FILTER (NOT is_test) OVER series AS baseline
FROM (
    SELECT *, date > max(date) OVER (PARTITION BY site_id, transport_type) - 28 AS is_test
    FROM daily_ridership WHERE ridership IS NOT NULL
)
WINDOW series AS (PARTITION BY site_id, transport_type)
QUALIFY is_test AND count(*) FILTER (NOT is_test) OVER series >= 56
"""

FILL_MISSING_DAYS = """
WITH observed AS (
    SELECT site_id, transport_type, date, isodow(date) AS weekday, ridership
    FROM daily_ridership WHERE ridership IS NOT NULL
),
gaps AS (
    SELECT earlier.*, later.ridership AS next_ridership, later.date - earlier.date AS days,
        unnest(range(7, later.date - earlier.date, 7)) AS passed
    FROM observed earlier ASOF JOIN observed later
        ON earlier.site_id = later.site_id AND earlier.transport_type = later.transport_type
        AND earlier.weekday = later.weekday AND earlier.date < later.date
)
SELECT site_id, transport_type, date, CAST(ridership AS DOUBLE) AS ridership, false AS estimated
FROM observed
UNION ALL
SELECT site_id, transport_type, date + CAST(passed AS INT),
    (ridership * days + (next_ridership - ridership) * passed) / days, true
FROM gaps
"""
