"""Reference implementations of the loads in DuckDB SQL, used by tests to verify the Spark jobs.

New ids may take any unused value, so statements ending in `_WITHOUT_IDS` omit them.
"""

# Cast via VARCHAR so that 1.005 rounds up as written, not down as the nearest double would.
RIDERSHIP_AS_DECIMAL = "TRY_CAST(CAST(ridership AS VARCHAR) AS DECIMAL(12,2))"
RIDERSHIP_IN_RANGE = (
    f"(ridership IS NULL OR isnan(ridership) OR {RIDERSHIP_AS_DECIMAL} IS NOT NULL)"
)
FACT_KEY_SQL = "site_id, date, transport_type"

BATCH_CTES = f"""
valid AS (
    SELECT line_no, {FACT_KEY_SQL}, {RIDERSHIP_AS_DECIMAL} AS ridership, year FROM load_batch
    WHERE date IS NOT NULL AND year IS NOT NULL AND length(transport_type) <= 20 AND {RIDERSHIP_IN_RANGE}
),
winners AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY {FACT_KEY_SQL} ORDER BY line_no) = 1
),
unseen AS (SELECT * FROM winners ANTI JOIN daily_ridership USING ({FACT_KEY_SQL})),
loaded AS (
    SELECT {FACT_KEY_SQL}, ridership, year, false AS is_new FROM daily_ridership
    UNION ALL SELECT {FACT_KEY_SQL}, ridership, year, true FROM unseen
)"""

YEARLY_TOTALS_SELECT = """site_id, year, transport_type, count(*) AS days,
    CAST(sum(ridership) AS DECIMAL(15,2)) AS total_ridership"""

LOAD_FIRST_RUN_WITHOUT_IDS = (
    f"WITH {BATCH_CTES} SELECT {FACT_KEY_SQL}, ridership, year FROM winners"
)

LOAD_INCREMENTAL_WITHOUT_IDS = f"WITH {BATCH_CTES} SELECT * FROM loaded"

LOAD_FULL_RELOAD = f"""
WITH {BATCH_CTES}
SELECT fresh.*, old.total_ridership AS previous_total
FROM (SELECT {YEARLY_TOTALS_SELECT} FROM winners GROUP BY ALL) fresh
LEFT JOIN yearly_ridership old USING (site_id, year, transport_type)
"""

LOAD_RESTART_AFTER_FAILURE = f"""
WITH {BATCH_CTES}
SELECT {YEARLY_TOTALS_SELECT} FROM loaded GROUP BY ALL
UNION ALL
SELECT site_id, year, transport_type, 0, total_ridership
FROM yearly_ridership ANTI JOIN loaded USING (site_id, year, transport_type)
"""

LOAD_ALL_OR_NOTHING = f"""
WITH {BATCH_CTES},
sizes(table_name, stored, grown) AS (
    SELECT 'transport_types', (SELECT count(*) FROM transport_types), (
        SELECT count(*) FROM (
            SELECT transport_type FROM transport_types UNION SELECT transport_type FROM valid))
    UNION ALL
    SELECT 'daily_ridership', (SELECT count(*) FROM daily_ridership), (SELECT count(*) FROM loaded)
    UNION ALL
    SELECT 'yearly_ridership', (SELECT count(*) FROM yearly_ridership), (
        SELECT count(*) FROM (
            SELECT site_id, year, transport_type FROM yearly_ridership
            UNION SELECT site_id, year, transport_type FROM loaded))
),
checked AS (
    SELECT *, (SELECT count(*) FROM load_batch) - (SELECT count(*) FROM valid) AS invalid FROM sizes
)
SELECT 1 AS attempt, table_name, if(invalid > 0, 'rolled_back', 'committed') AS outcome,
    invalid AS invalid_rows, stored AS rows_before, if(invalid > 0, stored, grown) AS rows_after
FROM checked
UNION ALL
SELECT 2, table_name, 'committed', 0, if(invalid > 0, stored, grown), grown FROM checked
"""

DAILY_CORRECTIONS_UPSERT = f"""
WITH {BATCH_CTES},
newest AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY {FACT_KEY_SQL} ORDER BY line_no DESC) = 1
)
SELECT {FACT_KEY_SQL}, if(line_no IS NULL, old.ridership, newest.ridership) AS ridership,
    coalesce(old.year, newest.year) AS year,
    CASE WHEN id IS NULL THEN 'inserted'
        WHEN line_no IS NOT NULL AND old.ridership IS DISTINCT FROM newest.ridership THEN 'updated'
        ELSE 'unchanged' END AS action
FROM daily_ridership old FULL JOIN newest USING ({FACT_KEY_SQL})
"""

YEARLY_SUMMARY_UPSERT_WITHOUT_IDS = f"""
SELECT site_id, year, transport_type,
    if(days IS NULL, old.total_ridership, fresh.total_ridership) AS total_ridership,
    CASE WHEN id IS NULL THEN 'inserted' WHEN days IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM yearly_ridership old
FULL JOIN (SELECT {YEARLY_TOTALS_SELECT} FROM daily_ridership GROUP BY ALL) fresh
    USING (site_id, year, transport_type)
"""

RELOAD_ONE_YEAR = f"""
WITH {BATCH_CTES}
SELECT {FACT_KEY_SQL}, ridership, year FROM daily_ridership WHERE year(date) <> 2023
UNION ALL SELECT {FACT_KEY_SQL}, ridership, year FROM winners WHERE year(date) = 2023
"""

REGISTER_TRANSPORT_TYPES_WITHOUT_IDS = """
SELECT transport_type, false AS is_new FROM transport_types
UNION ALL
SELECT DISTINCT transport_type, true
FROM load_batch ANTI JOIN transport_types USING (transport_type)
WHERE length(transport_type) <= 20
"""

ASSIGN_FACT_IDS = f"""
WITH {BATCH_CTES}
SELECT line_no,
    (SELECT coalesce(max(id), 0) FROM daily_ridership) + row_number() OVER (ORDER BY line_no) AS id,
    {FACT_KEY_SQL}
FROM unseen
"""

# `era` groups each full load with the runs that follow it, up to the next full load.
_RUN_CTES = """
files AS (
    SELECT version_no, count(*) AS file_rows,
        list((line_no, site_id, date, ridership, transport_type, year) ORDER BY line_no) AS content
    FROM file_versions GROUP BY ALL
),
decided AS (
    SELECT version_no, file_rows, lag(file_rows) OVER turn AS previous_rows,
        CASE WHEN content IS NOT DISTINCT FROM lag(content) OVER turn THEN 'skip'
            WHEN file_rows > lag(file_rows) OVER turn THEN 'incremental'
            ELSE 'full' END AS decision
    FROM files WINDOW turn AS (ORDER BY version_no)
),
runs AS (SELECT *, count_if(decision = 'full') OVER (ORDER BY version_no) AS era FROM decided),
run_lines AS (
    SELECT *, row_number() OVER (PARTITION BY version_no ORDER BY line_no) AS place
    FROM file_versions JOIN runs USING (version_no)
)"""

_INSERTED_CTES = f"""
inserted AS (
    SELECT era, {FACT_KEY_SQL}, {RIDERSHIP_AS_DECIMAL} AS ridership, year, version_no FROM offered
    WHERE length(transport_type) <= 20 AND {RIDERSHIP_IN_RANGE}
    QUALIFY row_number() OVER (PARTITION BY era, {FACT_KEY_SQL} ORDER BY version_no, line_no) = 1
)"""

LOAD_CHANGED_FILES = f"""
WITH {_RUN_CTES},
offered AS (
    SELECT * FROM run_lines
    WHERE decision = 'full' OR (decision = 'incremental' AND place > previous_rows)
),{_INSERTED_CTES}
SELECT version_no, decision, file_rows, coalesce(lines, 0) AS offered,
    coalesce(facts, 0) AS inserted,
    CAST(coalesce(sum(facts) OVER so_far, 0) AS BIGINT) AS stored_rows,
    CAST(coalesce(sum(riders) OVER so_far, 0) AS DECIMAL(22,2)) AS stored_total
FROM runs
LEFT JOIN (SELECT version_no, count(*) AS lines FROM offered GROUP BY ALL) USING (version_no)
LEFT JOIN (
    SELECT version_no, count(*) AS facts, sum(ridership) AS riders FROM inserted GROUP BY ALL
) USING (version_no)
WINDOW so_far AS (PARTITION BY era ORDER BY version_no)
"""

LOAD_CHANGED_FILES_BY_KEY = f"""
WITH {_RUN_CTES},
offered AS (SELECT * FROM run_lines WHERE decision <> 'skip'),{_INSERTED_CTES}
SELECT * EXCLUDE (era) FROM inserted WHERE era = (SELECT max(era) FROM runs)
"""

NORMALIZE_MODE_TEXT = r"""
SELECT line_no, tidy AS transport_type, upper(tidy[1]) || tidy[2:] AS mode_label,
    coalesce(tidy <> given, false) AS changed
FROM (
    SELECT line_no, transport_type AS given,
        lower(regexp_replace(transport_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS tidy
    FROM load_batch
)
"""

CONSTRAINT_VIOLATIONS = f"""
SELECT line_no, 'null_key' AS rule FROM load_batch WHERE date IS NULL OR transport_type IS NULL
UNION ALL
SELECT line_no, 'repeated_key' FROM load_batch WHERE date IS NOT NULL AND transport_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {FACT_KEY_SQL} ORDER BY line_no) > 1
UNION ALL
SELECT line_no, 'stored_key' FROM load_batch SEMI JOIN daily_ridership USING ({FACT_KEY_SQL})
UNION ALL
SELECT line_no, 'unknown_mode' FROM load_batch ANTI JOIN transport_types USING (transport_type)
WHERE transport_type IS NOT NULL
UNION ALL
SELECT line_no, 'mode_too_long' FROM load_batch WHERE length(transport_type) > 20
UNION ALL
SELECT line_no, 'ridership_overflow' FROM load_batch WHERE NOT {RIDERSHIP_IN_RANGE}
UNION ALL
SELECT line_no, 'bad_year' FROM load_batch WHERE year IS NULL OR year <> year(date)
"""

VERIFY_WAREHOUSE = """
WITH stored(table_name, transport_type, measure) AS (
    SELECT 'transport_types', transport_type, 0 FROM transport_types
    UNION ALL SELECT 'daily_ridership', transport_type, ridership FROM daily_ridership
    UNION ALL SELECT 'yearly_ridership', transport_type, total_ridership FROM yearly_ridership
)
SELECT table_name, count(transport_type) AS row_count, count(DISTINCT transport_type) AS modes,
    count(transport_type) - count(transport_type_id) AS unknown_mode_rows,
    count(transport_type) - count(measure) AS null_measure_rows
FROM (VALUES ('transport_types'), ('daily_ridership'), ('yearly_ridership')) names(table_name)
LEFT JOIN stored USING (table_name)
LEFT JOIN transport_types USING (transport_type)
GROUP BY ALL
"""

DATABASE_WRITE_AND_SCAN = """
SELECT 'daily_ridership' AS table_name, site_id, date, year, transport_type,
    CAST(ridership AS DECIMAL(15,2)) AS ridership
FROM daily_ridership
UNION ALL
SELECT 'yearly_ridership', site_id, NULL, year, transport_type, total_ridership
FROM yearly_ridership
UNION ALL
SELECT 'transport_types', NULL, NULL, NULL, transport_type, NULL FROM transport_types
"""

DATABASE_SYNC_CHANGES = f"""
WITH corrected AS ({DAILY_CORRECTIONS_UPSERT}),
measured(sync_no, table_name, site_id, period, transport_type, year, measure) AS (
    SELECT 1, 'daily_ridership', site_id, CAST(date AS VARCHAR), transport_type, year, ridership
    FROM daily_ridership
    UNION ALL
    SELECT 1, 'yearly_ridership', site_id, CAST(year AS VARCHAR), transport_type, year,
        total_ridership
    FROM yearly_ridership
    UNION ALL
    SELECT unnest([2, 3]), 'daily_ridership', site_id, CAST(date AS VARCHAR), transport_type, year,
        ridership
    FROM corrected
    UNION ALL
    SELECT unnest([2, 3]), 'yearly_ridership', site_id, CAST(year AS VARCHAR), transport_type, year,
        total_ridership
    FROM (SELECT {YEARLY_TOTALS_SELECT} FROM corrected GROUP BY ALL)
),
modes AS (
    SELECT transport_type, min(sync_no) AS since
    FROM (FROM measured UNION ALL BY NAME SELECT 1 AS sync_no, transport_type FROM transport_types)
    GROUP BY ALL
),
held AS (
    FROM measured UNION ALL
    SELECT CAST(unnest(range(since, 4)) AS INT), 'transport_types', 0, '', transport_type, 0, NULL
    FROM modes
),
compared AS (
    SELECT sync_no, table_name, now.measure, now.year IS NOT NULL AS is_held,
        before.year IS NOT NULL AS was_held,
        (now.year, now.measure) IS DISTINCT FROM (before.year, before.measure) AS differs
    FROM held now FULL JOIN (SELECT * REPLACE (sync_no + 1 AS sync_no) FROM held) before
        USING (sync_no, table_name, site_id, period, transport_type)
)
SELECT sync_no, table_name, count(*) FILTER (NOT was_held) AS inserted,
    count(*) FILTER (was_held AND is_held AND differs) AS updated,
    count(*) FILTER (NOT is_held) AS deleted, count(*) FILTER (is_held) AS row_count,
    CAST(sum(measure) AS DECIMAL(25,2)) AS total
FROM (
    SELECT sync_no, unnest(['transport_types', 'daily_ridership', 'yearly_ridership']) AS table_name
    FROM (VALUES (1), (2), (3)) syncs(sync_no)
)
LEFT JOIN compared USING (sync_no, table_name)
GROUP BY ALL
"""
