"""DuckDB reference queries for the dashboard metrics, used by tests to validate the Spark jobs."""

from ridetally.functions.dates import MONTH_LABELS

_FACT = "site_id, date, transport_type, ridership"
_SUM = "CAST(coalesce(sum(ridership), 0) AS DECIMAL(22,2))"
_DAY_TYPE = "if(isodow(date) >= 6, 'Weekend', 'Weekday')"


def _quantile_sql(p: float) -> str:
    """Build the SQL for quantile `p` of the ascending list column `sorted`, as an exact decimal."""
    rank = f"CAST(least(greatest(len(sorted) * {p} + 0.5, 1), len(sorted)) AS DECIMAL(14,2))"
    lower, upper = (
        f"sorted[CAST({round_fn}({rank}) AS BIGINT)]" for round_fn in ("floor", "ceil")
    )
    return f"CAST({lower} + ({upper} - {lower}) * ({rank} - floor({rank})) AS DECIMAL(20,4))"


def _quartiles_sql(group_cols: str, table: str = "daily_ridership") -> str:
    return f"""(
    SELECT {group_cols}, len(sorted) AS value_count,
        {_quantile_sql(0.25)} AS q1, {_quantile_sql(0.5)} AS median, {_quantile_sql(0.75)} AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (
        SELECT {group_cols}, list(ridership ORDER BY ridership) AS sorted FROM {table}
        WHERE ridership IS NOT NULL GROUP BY ALL
    )
)"""


_SITE_KPI_CTES = f"""
site_kpis AS (
    SELECT site_id, total_riders, days, CAST(total_riders AS DOUBLE) / days AS avg_daily_riders,
        peak_date, peak_mode, peak_riders, top_mode
    FROM (
        SELECT site_id, {_SUM} AS total_riders, count(DISTINCT date) AS days FROM facts GROUP BY ALL
    )
    LEFT JOIN (
        SELECT DISTINCT ON (site_id) site_id, date AS peak_date, transport_type AS peak_mode,
            ridership AS peak_riders
        FROM facts WHERE ridership IS NOT NULL ORDER BY ridership DESC, date, transport_type
    ) USING (site_id)
    JOIN (
        SELECT DISTINCT ON (site_id) site_id, transport_type AS top_mode
        FROM facts GROUP BY site_id, transport_type ORDER BY {_SUM} DESC, transport_type
    ) USING (site_id)
)"""

SITE_KPIS = (
    f"WITH facts AS (FROM daily_ridership),{_SITE_KPI_CTES} SELECT * FROM site_kpis"
)

HEADLINE_KPIS = f"""
WITH facts AS (SELECT * REPLACE (0 AS site_id) FROM daily_ridership),{_SITE_KPI_CTES},
network AS (
    SELECT coalesce(total_riders, 0) AS total_riders,
        coalesce(avg_daily_riders, 0) AS avg_daily_riders,
        peak_date, peak_mode, peak_riders, top_mode
    FROM (SELECT 0 AS site_id) LEFT JOIN site_kpis USING (site_id)
)
SELECT *,
    printf('%.2fB', round_even(total_riders / 1e7, 0) / 100 + 0.0) AS total_label,
    printf('%.2fM', round_even(avg_daily_riders / 1e4, 0) / 100 + 0.0) AS avg_label,
    coalesce(strftime(peak_date, '%b %d, %Y'), '\N{EM DASH}') AS peak_label,
    coalesce(upper(top_mode[1]) || lower(top_mode[2:]), 'N/a') AS top_mode_label
FROM network
"""

KPIS_FOR_EVERY_FILTER = f"""
WITH choices AS (
    SELECT [y FOR y IN range(2020, 2025) IF (n >> (y - 2020)) & 1 = 1] AS year_list,
        list_where(['bus', 'ferry', 'subway'], [n & 32 > 0, n & 64 > 0, n & 128 > 0]) AS mode_list,
        array_to_string(year_list, ',') AS years, array_to_string(mode_list, ',') AS modes
    FROM range(256) numbers(n) WHERE n & 31 > 0 AND n >= 32
),
chosen AS (
    SELECT years, modes, date, transport_type, ridership, peak
    FROM (
        SELECT years, modes, year, unnest(mode_list) AS transport_type
        FROM (SELECT *, unnest(year_list) AS year FROM choices)
    )
    JOIN (
        SELECT year, transport_type, date, sum(ridership) AS ridership, max(ridership) AS peak
        FROM daily_ridership GROUP BY ALL
    ) USING (year, transport_type)
)
SELECT years, modes, coalesce(total, 0) AS total_riders,
    coalesce(CAST(total AS DOUBLE) / days, 0) AS avg_daily_riders, peak_date, peak_riders, top_mode
FROM choices
LEFT JOIN (
    SELECT years, modes, {_SUM} AS total, count(DISTINCT date) AS days, max(peak) AS peak_riders,
        first(date ORDER BY peak DESC, date) FILTER (peak IS NOT NULL) AS peak_date
    FROM chosen GROUP BY ALL
) USING (years, modes)
LEFT JOIN (
    SELECT DISTINCT ON (years, modes) years, modes, transport_type AS top_mode
    FROM chosen GROUP BY years, modes, transport_type ORDER BY {_SUM} DESC, transport_type
) USING (years, modes)
"""

DASHBOARD_PUBLISH = f"""
WITH facts AS (FROM daily_ridership SEMI JOIN transport_types USING (transport_type)),
points(panel, series, label, value) AS (
    SELECT 'kpi', 'all', 'total_riders', CAST({_SUM} AS DOUBLE) FROM facts
    UNION ALL
    SELECT 'kpi', 'all', 'avg_daily_riders', coalesce(avg(riders), 0)
    FROM (SELECT {_SUM} AS riders FROM facts GROUP BY date)
    UNION ALL
    SELECT 'kpi', 'all', 'peak_riders', max(ridership) FROM facts
    UNION ALL
    SELECT 'heatmap', CAST(year AS VARCHAR), strftime(date, '%b'), {_SUM} FROM facts GROUP BY 2, 3
    UNION ALL
    SELECT 'trend', transport_type, CAST(date AS VARCHAR), {_SUM} FROM facts GROUP BY 2, 3
    UNION ALL
    SELECT 'day_type', transport_type, {_DAY_TYPE}, avg(ridership) FROM facts GROUP BY 2, 3
    UNION ALL
    SELECT 'share', transport_type, 'percent', 100 * {_SUM} / nullif(sum({_SUM}) OVER (), 0)
    FROM facts GROUP BY 2
    UNION ALL
    SELECT 'variability', transport_type, unnest(['q1', 'median', 'q3']), unnest([q1, median, q3])
    FROM (SELECT DISTINCT transport_type FROM facts)
    LEFT JOIN {_quartiles_sql("transport_type", "facts")} USING (transport_type)
)
SELECT * FROM points
"""

YEARLY_TOTALS = """
SELECT year, transport_type, CAST(sum(ridership) AS DECIMAL(22,2)) AS total_ridership,
    count(*) AS fact_rows
FROM daily_ridership WHERE year BETWEEN 2020 AND 2024 GROUP BY ALL
"""

YEARLY_BY_MODE = """
SELECT year, transport_type, count(*) AS sites,
    CAST(sum(total_ridership) AS DECIMAL(25,2)) AS total_ridership
FROM yearly_ridership
WHERE year BETWEEN 2020 AND 2024 AND transport_type IN ('subway', 'bus', 'ferry') GROUP BY ALL
"""

YEAR_OVER_YEAR_CHANGE = """
WITH totals AS (
    SELECT transport_type, year, CAST(sum(total_ridership) AS DECIMAL(25,2)) AS total
    FROM yearly_ridership GROUP BY ALL
)
SELECT later.transport_type, later.year, later.total AS total_ridership,
    earlier.total AS previous_total,
    100 * (later.total - earlier.total) / nullif(earlier.total, 0) AS change_pct
FROM totals later
LEFT JOIN totals earlier
    ON earlier.transport_type = later.transport_type AND earlier.year = later.year - 1
"""

DAILY_TREND = f"SELECT date, transport_type, {_SUM} AS ridership FROM daily_ridership GROUP BY ALL"

WEEKDAY_WEEKEND_AVERAGE = f"""
SELECT transport_type, {_DAY_TYPE} AS day_type, count(ridership) AS value_count,
    avg(ridership) AS avg_ridership
FROM daily_ridership GROUP BY ALL
"""

MONTHLY_AVERAGE = """
SELECT transport_type, CAST(month(date) AS INT) AS month, strftime(date, '%b') AS month_label,
    count(ridership) AS value_count, avg(ridership) AS avg_ridership
FROM daily_ridership GROUP BY ALL
"""

_MONTH_CELLS = ", ".join(
    f"CAST(sum(coalesce(ridership, 0)) FILTER (month(date) = {month}) AS DECIMAL(22,2))"
    f' AS "{label.lower()}"'
    for month, label in enumerate(MONTH_LABELS, start=1)
)

MONTHLY_HEATMAP = f"SELECT year, {_MONTH_CELLS} FROM daily_ridership GROUP BY year"

MODE_SHARE = f"""
SELECT transport_type, {_SUM} AS total_ridership,
    100 * {_SUM} / nullif(sum({_SUM}) OVER (), 0) AS share_pct
FROM daily_ridership GROUP BY transport_type
"""

BUSIEST_SITES = f"""
SELECT year, transport_type,
    CAST(row_number() OVER (peers ORDER BY total_ridership DESC, site_id) AS INT) AS place,
    site_id, total_ridership,
    100 * total_ridership / nullif(sum(total_ridership) OVER peers, 0) AS share_pct
FROM (
    SELECT year, transport_type, site_id, {_SUM} AS total_ridership
    FROM daily_ridership GROUP BY ALL
)
WINDOW peers AS (PARTITION BY year, transport_type)
QUALIFY place <= 10
"""

VARIABILITY_BOX_STATS = f"""
SELECT transport_type, value_count, CAST(q1 AS DOUBLE) AS q1, CAST(median AS DOUBLE) AS median,
    CAST(q3 AS DOUBLE) AS q3,
    min(ridership) FILTER (ridership BETWEEN low AND high) AS lower_whisker,
    max(ridership) FILTER (ridership BETWEEN low AND high) AS upper_whisker,
    count(*) FILTER (ridership NOT BETWEEN low AND high) AS outlier_count
FROM daily_ridership JOIN {_quartiles_sql("transport_type")} USING (transport_type)
GROUP BY ALL
"""

VARIABILITY_OUTLIERS = f"""
SELECT {_FACT}, if(ridership < low, 'low', 'high') AS side
FROM daily_ridership JOIN {_quartiles_sql("transport_type")} USING (transport_type)
WHERE ridership NOT BETWEEN low AND high
"""

SITE_VOLATILITY_RANKING = f"""
SELECT *, CASE WHEN spread IS NOT NULL
    THEN CAST(rank() OVER (PARTITION BY site_id ORDER BY spread) AS INT) END AS stability_rank
FROM (
    SELECT site_id, transport_type, value_count, CAST(median AS DOUBLE) AS median,
        CAST(q3 - q1 AS DOUBLE) AS iqr,
        CASE WHEN median > 0
            THEN CAST((q3 - q1) * 10000 AS BIGINT) / CAST(median * 10000 AS BIGINT) END AS spread
    FROM {_quartiles_sql("site_id, transport_type")}
)
"""

ROLLING_AVERAGE_TREND = f"""
SELECT {_FACT}, avg(ridership) OVER week AS avg_7d, avg(ridership) OVER four_weeks AS avg_28d,
    CAST(count(ridership) OVER four_weeks AS INT) AS values_28d
FROM daily_ridership
WINDOW week AS (
        PARTITION BY site_id, transport_type ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
    four_weeks AS (
        PARTITION BY site_id, transport_type ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING)
"""

LIKE_FOR_LIKE_GROWTH = """
SELECT transport_type, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS pairs,
    count(DISTINCT site_id) AS sites, CAST(sum(ridership) AS DECIMAL(22,2)) AS current_total,
    CAST(sum(earlier) AS DECIMAL(22,2)) AS previous_total,
    100 * (sum(ridership) - sum(earlier)) / nullif(sum(earlier), 0) AS change_pct
FROM daily_ridership
JOIN (SELECT site_id, transport_type, date + 364 AS date, ridership AS earlier FROM daily_ridership)
    USING (site_id, transport_type, date)
WHERE ridership IS NOT NULL AND earlier IS NOT NULL
GROUP BY ALL
"""

UNUSUAL_DAYS = f"""
WITH history AS (
    SELECT site_id, transport_type, date + 7 * CAST(unnest(range(1, 9)) AS INT) AS date,
        CAST(ridership * 100 AS BIGINT) AS cents
    FROM daily_ridership WHERE ridership IS NOT NULL
)
SELECT {_FACT}, usual / 100 AS baseline, if(ridership * 100 > usual, 'high', 'low') AS side
FROM daily_ridership
JOIN (
    SELECT site_id, transport_type, date, median(cents) AS usual
    FROM history GROUP BY ALL HAVING count(*) >= 4
) USING (site_id, transport_type, date)
WHERE usual > 0 AND (ridership * 100 > 2 * usual OR ridership * 100 < usual / 2)
"""

FILTER_OPTIONS = """
SELECT 'year' AS kind, CAST(year AS VARCHAR) AS choice, count(*) AS fact_rows
FROM daily_ridership GROUP BY year
UNION ALL
SELECT 'mode', transport_type, count(id)
FROM transport_types LEFT JOIN daily_ridership USING (transport_type) GROUP BY transport_type
"""

SELECT_SLICE = f"""
SELECT {_FACT}, year,
    if((SELECT count(*) FROM transport_types) = 2, 'All Modes Combined', 'Subway, Ferry')
        AS selection_label
FROM daily_ridership WHERE year IN (2021, 2023, 2024) AND transport_type IN ('subway', 'ferry')
"""

DATE_RANGE_SLICE = f"""
SELECT {_FACT}, year FROM daily_ridership WHERE date BETWEEN DATE '2021-11-15' AND DATE '2023-02-28'
"""

# Row order within a date is implementation-defined, so row numbers are tested separately.
SEARCH_AND_BROWSE_WITHOUT_NUMBERS = f"""
SELECT {_FACT}, year, format('{{:,}} rows shown', count(*) OVER ()) AS caption
FROM daily_ridership WHERE regexp_matches(transport_type, '^S|RR', 'i')
"""

SELECTION_DRILLDOWN_WITHOUT_NUMBERS = f"""
WITH selected AS (
    FROM daily_ridership WHERE year IN (2021, 2023, 2024) AND transport_type IN ('subway', 'ferry')
)
SELECT 'outliers' AS panel, id, {_FACT}, year, if(ridership < low, 'low', 'high') AS side
FROM selected JOIN {_quartiles_sql("transport_type", "selected")} USING (transport_type)
WHERE ridership NOT BETWEEN low AND high
UNION ALL
SELECT 'table', id, {_FACT}, year, NULL FROM selected WHERE transport_type ILIKE '%b%'
"""
