"""DuckDB reference queries that the tests compare the end-to-end jobs' results against."""

from ridetally.dashboard.duckdb_sql import DASHBOARD_PUBLISH
from ridetally.feeds.duckdb_sql import (
    CSV_PAGE_CTES,
    EXTRACT_FERRY_FEED,
    EXTRACT_SUBWAY_BUS_FEED,
    JSON_PAGE_CTES,
    LENIENT_CTES,
    RESPONSE_CTES,
    STRICT_CTES,
)
from ridetally.warehouse.duckdb_sql import (
    RIDERSHIP_AS_DECIMAL,
    RIDERSHIP_IN_RANGE,
    FACT_KEY_SQL,
    YEARLY_TOTALS_SELECT,
)

_STORED_CTES = f"""
stored AS (
    SELECT {FACT_KEY_SQL}, {RIDERSHIP_AS_DECIMAL} AS ridership, year FROM clean WHERE {RIDERSHIP_IN_RANGE}
    QUALIFY row_number() OVER (PARTITION BY {FACT_KEY_SQL} ORDER BY seq) = 1
)"""

# Alias the extracted records as the raw tables, because the cleaning CTEs read from those names.
_BATCH_FACTS = f"""
WITH raw_subway_bus AS (SELECT *, [page_id, record_no] AS seq FROM ({EXTRACT_SUBWAY_BUS_FEED})),
raw_ferry AS (SELECT *, [page_id, record_no] AS seq FROM ({EXTRACT_FERRY_FEED})),
{STRICT_CTES},{_STORED_CTES}
SELECT * FROM stored
"""

ETL_END_TO_END = f"SELECT {YEARLY_TOTALS_SELECT} FROM ({_BATCH_FACTS}) GROUP BY ALL"

REFRESH_FROM_FEEDS = f"""
WITH {JSON_PAGE_CTES},
tidied AS (
    SELECT [page_id, record_no] AS seq, site_id, json_extract_string(item, '$.*') AS texts,
        [replace(lower(trim(name)), ' ', '_') FOR name IN json_keys(item)] AS names
    FROM json_records
),
raw_subway_bus(
    seq, site_id, date, subways_total_estimated_ridership, buses_total_estimated_ridersip
) AS (
    SELECT seq, site_id, texts[list_position(names, 'date')],
        texts[list_position(names, 'subways_total_estimated_ridership')],
        texts[list_position(names, 'buses_total_estimated_ridersip')]
    FROM tidied
),
raw_ferry AS (SELECT *, [page_id, record_no] AS seq FROM ({EXTRACT_FERRY_FEED})),
{LENIENT_CTES},{_STORED_CTES}
SELECT * FROM stored
"""


def _dashboard_panels_sql(stage: str, facts_sql: str) -> str:
    return f"""(
    WITH daily_ridership AS MATERIALIZED ({facts_sql}),
    transport_types AS (SELECT DISTINCT transport_type FROM daily_ridership)
    SELECT '{stage}' AS stage, * FROM ({DASHBOARD_PUBLISH})
    UNION ALL
    SELECT '{stage}', 'yearly', transport_type, CAST(year AS VARCHAR), sum(ridership)
    FROM daily_ridership GROUP BY ALL
)"""


DASHBOARD_FROM_LOADED_WAREHOUSE = f"{_dashboard_panels_sql('loaded', _BATCH_FACTS)} UNION ALL {_dashboard_panels_sql('refreshed', REFRESH_FROM_FEEDS)}"

_REFRESH_FROM_USED_PAGES = REFRESH_FROM_FEEDS.replace(
    "FROM subway_bus_pages", "FROM used WHERE feed = 'subway_bus'"
).replace("FROM ferry_pages", "FROM used WHERE feed = 'ferry'")

FETCH_AND_REFRESH_SITES = f"""
WITH {RESPONSE_CTES},{JSON_PAGE_CTES},{CSV_PAGE_CTES},
good(feed, page_id, good_id) AS (
    SELECT 'subway_bus', page_id, page_id FROM json_pages WHERE status = 'ok'
    UNION ALL SELECT 'ferry', page_id, page_id FROM headers
),
tried AS (
    SELECT *, min(good_id) OVER (PARTITION BY feed, site_id, page_offset) AS answer
    FROM responses LEFT JOIN good USING (feed, page_id)
    QUALIFY answer IS NULL OR page_id <= answer
),
asked AS (
    SELECT site_id, count(*) AS attempts,
        count(DISTINCT (feed, page_offset)) FILTER (answer IS NULL) AS unanswered
    FROM tried GROUP BY ALL
),
whole AS (FROM asked WHERE unanswered = 0),
used AS (FROM tried SEMI JOIN whole USING (site_id) WHERE page_id = answer),
afterwards AS (
    SELECT site_id, count(*) AS stored_rows, sum(ridership) AS stored_total
    FROM (
        SELECT site_id, ridership FROM ({_REFRESH_FROM_USED_PAGES})
        UNION ALL SELECT site_id, ridership FROM daily_ridership ANTI JOIN whole USING (site_id)
    )
    GROUP BY ALL
)
SELECT site_id,
    CASE WHEN unanswered = 0 THEN 'refreshed' WHEN unanswered > 0 THEN 'feed_down'
        ELSE 'not_asked' END AS outcome,
    coalesce(attempts, 0) AS attempts, coalesce(unanswered, 0) AS unanswered,
    coalesce(stored_rows, 0) AS stored_rows,
    CAST(coalesce(stored_total, 0) AS DECIMAL(22,2)) AS stored_total
FROM asked FULL JOIN afterwards USING (site_id)
"""
