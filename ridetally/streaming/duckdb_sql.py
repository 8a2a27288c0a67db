"""DuckDB reference queries that give the expected final output of the streaming jobs in tests."""

from ridetally.feeds.duckdb_sql import (
    JSON_PAGE_CTES,
    LENIENT_CTES,
    PARSED_CTES,
    RESPONSE_CTES,
)
from ridetally.warehouse.duckdb_sql import (
    BATCH_CTES,
    FACT_KEY_SQL,
    YEARLY_TOTALS_SELECT,
)

STREAM_LOAD_NEW_FILES = f"""
WITH {BATCH_CTES}
SELECT site_id, year, transport_type, count(*) AS days, count(*) FILTER (is_new) AS new_days,
    CAST(sum(ridership) AS DECIMAL(15,2)) AS total_ridership
FROM loaded GROUP BY ALL
"""

STREAM_EXTRACT_PAGES = f"""
WITH {JSON_PAGE_CTES}
SELECT page_id, site_id, status, if(status = 'ok', len(items), 0) AS records FROM json_pages
"""

STREAM_FEED_HEALTH = f"""
WITH {RESPONSE_CTES}
SELECT feed, CAST(fetched_at AS DATE) AS fetch_day, count(*) AS responses,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (http_status IS NULL) AS timeouts, 100 * failures / count(*) AS failure_pct
FROM responses GROUP BY 1, 2
"""

STREAM_CLEAN_FEEDS = (
    f"WITH {LENIENT_CTES} SELECT DISTINCT {FACT_KEY_SQL}, ridership, year FROM clean"
)

STREAM_LATEST_FIGURES = f"""
WITH {PARSED_CTES}
SELECT site_id, day AS date, max(seq) AS seq, arg_max(subway, seq) AS subway,
    arg_max(bus, seq) AS bus, count(*) AS sendings
FROM wide WHERE year(day) BETWEEN 2020 AND 2024 AND subway IS NOT NULL AND bus IS NOT NULL
GROUP BY site_id, day
"""

STREAM_YEARLY_TOTALS = f"SELECT {YEARLY_TOTALS_SELECT}, max(date) AS last_date FROM daily_ridership GROUP BY ALL"

STREAM_RECORD_DAYS = """
SELECT id, site_id, transport_type, date, ridership,
    max(ridership) OVER (
        PARTITION BY site_id, transport_type ORDER BY id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_peak
FROM daily_ridership WHERE ridership IS NOT NULL
QUALIFY previous_peak IS NULL OR ridership > previous_peak
"""
