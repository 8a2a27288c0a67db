"""DuckDB reference queries for the feed stages. Tests compare the Spark output against them.

Constants ending in `_CTES` are common table expressions shared by several queries.
"""

MISSING = "('', 'NA', 'N/A', 'NaN', 'null')"

DAY = r"""CAST(CASE
    WHEN date LIKE '0000-%' OR date LIKE '%/0000' THEN NULL
    WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN try_strptime(date, '%Y-%m-%d')
    WHEN regexp_full_match(date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
        THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S.%g')
    WHEN regexp_full_match(date, '\d\d/\d\d/\d{4}') THEN try_strptime(date, '%m/%d/%Y')
END AS DATE)"""


def _parse_number_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim({column}, ' '), '[+-]?[0-9]+([.][0-9]+)?')
        THEN TRY_CAST(trim({column}, ' ') AS DOUBLE) END"""


PARSED_CTES = f"""
wide AS (
    SELECT seq, site_id, date, {DAY} AS day,
        subways_total_estimated_ridership AS subway_text,
        buses_total_estimated_ridersip AS bus_text,
        {_parse_number_sql("subways_total_estimated_ridership")} AS subway,
        {_parse_number_sql("buses_total_estimated_ridersip")} AS bus
    FROM raw_subway_bus
),
terminals AS (
    SELECT seq, site_id, date, {DAY} AS day, whitehall_terminal, stgeorge_terminal, sailings,
        {_parse_number_sql("whitehall_terminal")} AS whitehall, {_parse_number_sql("stgeorge_terminal")} AS stgeorge
    FROM raw_ferry
)"""

_LONG_CTES = """
clean AS (
    SELECT transport_type, seq, site_id, day AS date, ridership, CAST(year(day) AS INT) AS year
    FROM (
        SELECT 'subway' AS transport_type, seq, site_id, day, subway AS ridership FROM kept_wide
        UNION ALL SELECT 'bus', seq, site_id, day, bus FROM kept_wide
        UNION ALL SELECT 'ferry', seq, site_id, day, ferry FROM kept_terminals
    )
    WHERE year(day) BETWEEN 2020 AND 2024
)"""

STRICT_CTES = f"""{PARSED_CTES},
kept_wide AS (
    SELECT * FROM wide WHERE subway IS NOT NULL AND bus IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, date, subway_text, bus_text ORDER BY seq) = 1
),
kept_terminals AS (
    SELECT *, whitehall + stgeorge AS ferry FROM terminals
    WHERE whitehall IS NOT NULL AND stgeorge IS NOT NULL AND sailings NOT IN {MISSING}
    QUALIFY row_number() OVER (
        PARTITION BY site_id, day, whitehall, stgeorge, sailings ORDER BY seq) = 1
),{_LONG_CTES}"""

LENIENT_CTES = f"""{PARSED_CTES},
kept_wide AS (
    SELECT * FROM wide WHERE subway_text IS NOT NULL AND bus_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, date, subway_text, bus_text ORDER BY seq) = 1
),
kept_terminals AS (
    SELECT *, coalesce(whitehall, 0) + coalesce(stgeorge, 0) AS ferry FROM terminals
    QUALIFY row_number() OVER (PARTITION BY site_id, day, ferry ORDER BY seq) = 1
),{_LONG_CTES}"""

JSON_PAGE_CTES = """
json_pages AS (
    SELECT page_id, site_id, items,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items) THEN 'ok'
            ELSE 'malformed' END AS status
    FROM (
        SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
            THEN json_extract(TRY_CAST(body AS JSON), '$[*]') END AS items
        FROM (SELECT DISTINCT * FROM subway_bus_pages)
    )
),
json_records AS (
    SELECT page_id, site_id, CAST(generate_subscripts(items, 1) AS INT) AS record_no,
        unnest(items) AS item
    FROM json_pages WHERE status = 'ok'
)"""

EXTRACT_SUBWAY_BUS_FEED = f"""
WITH {JSON_PAGE_CTES}
SELECT page_id, record_no, site_id, item ->> 'date' AS date,
    item ->> 'subways_total_estimated_ridership' AS subways_total_estimated_ridership,
    item ->> 'buses_total_estimated_ridersip' AS buses_total_estimated_ridersip
FROM json_records
"""

CSV_PAGE_CTES = r"""
bodies AS (
    SELECT page_id, site_id,
        [line FOR line IN regexp_split_to_array(body, '\r?\n') IF line <> ''] AS lines
    FROM (SELECT DISTINCT * FROM ferry_pages) WHERE http_status = 200
),
lines AS (
    SELECT page_id, site_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
    FROM bodies
),
split AS (
    SELECT page_id, site_id, record_no,
        [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
         FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines
),
headers AS (
    SELECT page_id, fields AS spellings,
        [replace(lower(trim(name)), ' ', '_') FOR name IN fields] AS names
    FROM split
    WHERE record_no = 0 AND list_has_all(names, ['date', 'whitehall_terminal', 'stgeorge_terminal'])
)"""

EXTRACT_FERRY_FEED = f"""
WITH {CSV_PAGE_CTES}
SELECT page_id, CAST(record_no AS INT) AS record_no, site_id,
    fields[list_position(names, 'date')] AS date,
    fields[list_position(names, 'whitehall_terminal')] AS whitehall_terminal,
    fields[list_position(names, 'stgeorge_terminal')] AS stgeorge_terminal,
    fields[list_position(names, 'sailings')] AS sailings,
    'ferry' AS transport_type
FROM split JOIN headers USING (page_id)
WHERE record_no > 0
"""

TRANSFORM_STRICT = f"WITH {STRICT_CTES} SELECT * FROM clean"

TRANSFORM_LENIENT = f"WITH {LENIENT_CTES} SELECT * FROM clean"

RESPONSE_CTES = """
responses AS (
    SELECT 'subway_bus' AS feed, * FROM subway_bus_pages UNION SELECT 'ferry', * FROM ferry_pages
)"""

PAGED_FEED_FETCH = f"""
WITH {RESPONSE_CTES},
tried AS (
    SELECT *, coalesce(http_status = 200, false) AS ok,
        row_number() OVER (PARTITION BY feed, site_id, page_offset ORDER BY page_id) AS attempts
    FROM responses
)
SELECT feed, site_id, page_offset, attempts, ok, page_id, http_status, length(body) AS body_chars
FROM tried
QUALIFY row_number() OVER (
    PARTITION BY feed, site_id, page_offset ORDER BY ok DESC, if(ok, attempts, -attempts)) = 1
"""

FEED_FIRST_ROWS = """
SELECT feed, CAST(row_number() OVER (PARTITION BY feed ORDER BY seq) AS INT) AS row_no,
    seq, site_id, date, greatest(count(*) OVER (PARTITION BY feed) - 6000, 0) AS rows_cut
FROM (
    SELECT 'subway_bus' AS feed, seq, site_id, date FROM raw_subway_bus
    UNION ALL SELECT 'ferry', seq, site_id, date FROM raw_ferry
)
QUALIFY row_no <= 6000
"""

CSV_WRITE_AND_SCAN = f"""
SELECT seq, site_id,
    if(date IN {MISSING}, NULL, date) AS date,
    if(subway IN {MISSING}, NULL, subway) AS subways_total_estimated_ridership,
    if(bus IN {MISSING}, NULL, bus) AS buses_total_estimated_ridership,
    if(notes IN {MISSING}, NULL, notes) AS notes
FROM (
    SELECT *, subways_total_estimated_ridership AS subway, buses_total_estimated_ridersip AS bus
    FROM raw_subway_bus
)
"""
