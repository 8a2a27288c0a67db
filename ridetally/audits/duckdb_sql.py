"""DuckDB SQL reference queries for the audits. The tests compare the Spark results against them."""

from ridetally.feeds.duckdb_sql import (
    CSV_PAGE_CTES,
    DAY,
    JSON_PAGE_CTES,
    MISSING,
    PARSED_CTES,
    RESPONSE_CTES,
    TRANSFORM_LENIENT,
    TRANSFORM_STRICT,
)
from ridetally.warehouse.duckdb_sql import RIDERSHIP_AS_DECIMAL, FACT_KEY_SQL

PAGES_TO_REFETCH = f"""
WITH {RESPONSE_CTES},{JSON_PAGE_CTES},{CSV_PAGE_CTES},
good AS (
    SELECT 'subway_bus' AS feed, page_id FROM json_pages WHERE status = 'ok'
    UNION ALL SELECT 'ferry', page_id FROM headers
)
SELECT feed, site_id, page_offset, count(*) AS responses,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (http_status = 200) AS malformed, CAST(max(fetched_at) AS DATE) AS last_tried
FROM responses
ANTI JOIN (FROM responses SEMI JOIN good USING (feed, page_id)) USING (feed, site_id, page_offset)
GROUP BY ALL
"""

FEED_FIELD_SPELLINGS = f"""
WITH {RESPONSE_CTES},{JSON_PAGE_CTES},{CSV_PAGE_CTES},
used AS (
    SELECT 'subway_bus' AS feed, page_id, unnest(json_keys(item)) AS spelling,
        ['date', 'subways_total_estimated_ridership', 'buses_total_estimated_ridersip'] AS wanted
    FROM json_records
    UNION
    SELECT 'ferry', page_id, unnest(spellings),
        ['date', 'whitehall_terminal', 'stgeorge_terminal', 'sailings']
    FROM headers
)
SELECT feed, spelling, count(*) AS pages, CAST(min(fetched_at) AS DATE) AS first_seen,
    CAST(max(fetched_at) AS DATE) AS last_seen,
    CASE WHEN NOT list_contains(wanted, replace(lower(trim(spelling)), ' ', '_')) THEN 'none'
        WHEN feed = 'ferry' OR list_contains(wanted, spelling) THEN 'all'
        ELSE 'refresh_only' END AS read_by
FROM used JOIN responses USING (feed, page_id) WHERE spelling IS NOT NULL
GROUP BY ALL
"""

CLEANING_FUNNEL = f"""
WITH {PARSED_CTES},
sent AS (
    SELECT 'subway_bus' AS feed, seq, site_id, day, subway AS a, bus AS b,
        [date, subway_text, bus_text] AS texts, texts AS identity
    FROM wide
    UNION ALL
    SELECT 'ferry', seq, site_id, day, whitehall, stgeorge,
        [date, whitehall_terminal, stgeorge_terminal, sailings], [sailings]
    FROM terminals
),
judged AS (
    SELECT *, CASE
        WHEN len([t FOR t IN texts IF t IS NULL OR t IN {MISSING}]) > 0 THEN 'missing_value'
        WHEN day IS NULL THEN 'bad_date'
        WHEN a IS NULL OR b IS NULL THEN 'bad_count'
        WHEN year(day) NOT BETWEEN 2020 AND 2024 THEN 'outside_years' END AS loss
    FROM sent
)
SELECT feed, site_id, coalesce(loss, if(copy = 1, 'kept', 'repeat')) AS outcome,
    count(*) AS row_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, site_id, loss, day, a, b, identity) AS copy
    FROM judged
)
GROUP BY ALL
"""

CLEANING_POLICY_DIFF = f"""
SELECT {FACT_KEY_SQL}, if(strictly.seq IS NULL, 'lenient_only', 'value_differs') AS status,
    strictly.ridership AS strict_ridership, leniently.ridership AS lenient_ridership
FROM (SELECT DISTINCT ON ({FACT_KEY_SQL}) * FROM ({TRANSFORM_LENIENT}) ORDER BY seq) leniently
LEFT JOIN (SELECT DISTINCT ON ({FACT_KEY_SQL}) * FROM ({TRANSFORM_STRICT}) ORDER BY seq) strictly
    USING ({FACT_KEY_SQL})
WHERE strictly.seq IS NULL OR strictly.ridership IS DISTINCT FROM leniently.ridership
"""

FEED_REVISIONS = f"""
WITH {PARSED_CTES}
SELECT site_id, day AS date, count(*) AS sendings, count(DISTINCT (subway, bus)) AS versions,
    arg_min(subway, seq) AS first_subway, arg_min(bus, seq) AS first_bus,
    arg_max(subway, seq) AS last_subway, arg_max(bus, seq) AS last_bus
FROM wide WHERE day IS NOT NULL AND subway IS NOT NULL AND bus IS NOT NULL
GROUP BY site_id, day HAVING versions > 1
"""

_ARRIVAL_CTES = f"""
arrivals AS (
    SELECT 'subway_bus' AS feed, seq, site_id, {DAY} AS day, received_at FROM raw_subway_bus
    UNION ALL SELECT 'ferry', seq, site_id, {DAY}, received_at FROM raw_ferry
)"""

FEED_LATENESS = f"""
WITH {_ARRIVAL_CTES}
SELECT feed, site_id, count(*) AS row_count, count(*) FILTER (delay > 1) AS late_rows,
    median(delay) AS median_delay, CAST(max(delay) AS INT) AS max_delay,
    count(*) FILTER (day < latest_so_far) AS out_of_order_rows
FROM (
    SELECT *, CAST(received_at AS DATE) - day AS delay,
        max(day) OVER (PARTITION BY feed, site_id ORDER BY seq) AS latest_so_far
    FROM arrivals WHERE year(day) BETWEEN 2020 AND 2024
)
GROUP BY ALL
"""

EXACT_FEED_COVERAGE = f"""
WITH {_ARRIVAL_CTES}
SELECT feed, period, count(*) AS row_count, count(DISTINCT site_id) AS sites,
    count(DISTINCT (site_id, day)) AS site_days
FROM (SELECT *, unnest([CAST(year(day) AS VARCHAR), 'all']) AS period FROM arrivals)
WHERE day IS NOT NULL GROUP BY ALL
"""

EQUAL_FILE_VERSIONS = """
SELECT version_no, row_count, min(version_no) OVER (PARTITION BY sorted) AS same_rows_as,
    min(version_no) OVER (PARTITION BY listed) AS same_order_as
FROM (
    SELECT version_no, count(*) AS row_count,
        list((site_id, date, ridership, transport_type, year) ORDER BY line_no) AS listed,
        list_sort(listed) AS sorted
    FROM file_versions GROUP BY version_no
)
"""

_VERSION_SEQUENCE_CTES = """
succession AS (
    SELECT version_no, count(*) AS row_count,
        lag(version_no) OVER (ORDER BY version_no) AS previous_no,
        lag(count(*)) OVER (ORDER BY version_no) AS previous_rows
    FROM file_versions GROUP BY version_no
),
earlier AS (
    SELECT succession.version_no, lines.* EXCLUDE (version_no)
    FROM file_versions lines JOIN succession ON lines.version_no = previous_no
),
later AS (FROM file_versions JOIN succession USING (version_no) WHERE previous_no IS NOT NULL)"""

_FIRST_VALUES = f"""DISTINCT ON (version_no, {FACT_KEY_SQL}) version_no, {FACT_KEY_SQL}, line_no,
    if(isnan(ridership), NULL, ridership) AS ridership"""

FILE_VERSION_DIFF = f"""
WITH {_VERSION_SEQUENCE_CTES}
SELECT version_no, {FACT_KEY_SQL},
    CASE WHEN a.line_no IS NULL THEN 'added' WHEN b.line_no IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    a.ridership AS old_ridership, b.ridership AS new_ridership
FROM (SELECT {_FIRST_VALUES} FROM earlier ORDER BY line_no) a
FULL JOIN (SELECT {_FIRST_VALUES} FROM later ORDER BY line_no) b USING (version_no, {FACT_KEY_SQL})
WHERE change <> 'changed' OR a.ridership IS DISTINCT FROM b.ridership
"""

TAIL_LOAD_MISSED_ROWS = f"""
WITH {_VERSION_SEQUENCE_CTES}
SELECT version_no, {FACT_KEY_SQL}, min(place) AS row_position, bool_and(place <= previous_rows) AS missed
FROM (
    SELECT *, row_number() OVER (PARTITION BY version_no ORDER BY line_no) AS place
    FROM later WHERE row_count > previous_rows
)
ANTI JOIN earlier USING (version_no, {FACT_KEY_SQL})
GROUP BY ALL
"""

FEED_WAREHOUSE_RECONCILIATION = f"""
SELECT site_id, CAST(year(date) AS INT) AS year, transport_type,
    count(*) FILTER (sent = ridership) AS matching,
    count(*) FILTER (seq IS NOT NULL AND id IS NOT NULL AND coalesce(sent <> ridership, true))
        AS differing,
    count(*) FILTER (id IS NULL) AS feed_only, count(*) FILTER (seq IS NULL) AS stored_only
FROM (
    SELECT DISTINCT ON ({FACT_KEY_SQL}) {FACT_KEY_SQL}, seq, {RIDERSHIP_AS_DECIMAL} AS sent FROM ({TRANSFORM_STRICT}) ORDER BY seq
)
FULL JOIN daily_ridership USING ({FACT_KEY_SQL})
WHERE transport_type IN ('subway', 'bus') AND year(date) BETWEEN 2020 AND 2024
GROUP BY 1, 2, 3
"""

WAREHOUSE_FRESHNESS = f"""
WITH {PARSED_CTES},
sent AS (
    SELECT site_id, day, received_at, unnest(['subway', 'bus']) AS transport_type
    FROM wide JOIN (SELECT seq, received_at FROM raw_subway_bus) USING (seq)
    WHERE subway + bus IS NOT NULL
    UNION ALL
    SELECT site_id, day, received_at, 'ferry'
    FROM terminals JOIN (SELECT seq, received_at FROM raw_ferry) USING (seq)
    WHERE whitehall + stgeorge IS NOT NULL AND sailings NOT IN {MISSING}
)
SELECT *, CAST(if(last_stored > last_sent, 0, last_sent - last_stored) AS INT) AS days_behind
FROM (
    SELECT site_id, transport_type, max(day) AS last_sent FROM sent
    WHERE day <= received_at GROUP BY ALL
)
LEFT JOIN (
    SELECT site_id, transport_type, max(date) AS last_stored FROM daily_ridership GROUP BY ALL
) USING (site_id, transport_type)
"""

SUMMARY_DRIFT = """
SELECT site_id, year, transport_type,
    CASE WHEN id IS NULL THEN 'missing' WHEN days IS NULL THEN 'orphan' ELSE 'stale' END AS status,
    total_ridership AS stored_total, actual_total,
    CAST(actual_total - total_ridership AS DECIMAL(23,2)) AS difference
FROM yearly_ridership
FULL JOIN (
    SELECT site_id, year, transport_type, count(*) AS days,
        CAST(sum(ridership) AS DECIMAL(22,2)) AS actual_total
    FROM daily_ridership GROUP BY ALL
) USING (site_id, year, transport_type)
WHERE status <> 'stale' OR total_ridership IS DISTINCT FROM actual_total
"""

MISSING_DAY_GAPS = """
WITH spans AS (
    SELECT site_id, transport_type, date + 1 AS gap_start,
        lead(date) OVER (PARTITION BY site_id, transport_type ORDER BY date) - 1 AS gap_end
    FROM daily_ridership WHERE ridership IS NOT NULL
)
SELECT spans.*, CAST(gap_end - gap_start + 1 AS INT) AS gap_days,
    CAST(count(id) AS INT) AS null_rows
FROM spans
LEFT JOIN (FROM daily_ridership WHERE ridership IS NULL) blank
    ON blank.site_id = spans.site_id AND blank.transport_type = spans.transport_type
    AND blank.date BETWEEN gap_start AND gap_end
WHERE gap_start <= gap_end
GROUP BY ALL
"""
