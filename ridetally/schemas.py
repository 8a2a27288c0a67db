"""Keys, schemas, data types and limits shared by all jobs.

A *fact* is the ridership for one site, date and transport mode. A *series* is all facts for one
site and mode. The fact key is unique in the warehouse, so a series has at most one row per calendar
day regardless of table size. Jobs on stored facts can therefore hold a series in one window
partition or array. Feeds and batches have no such bound, and are always aggregated first.
"""

FACT_KEY = ["site_id", "date", "transport_type"]
SERIES_KEY = ["site_id", "transport_type"]
SUMMARY_KEY = ["site_id", "year", "transport_type"]
FACT_COLUMNS = [*FACT_KEY, "ridership", "year"]

RIDERSHIP_TYPE = "decimal(12,2)"
YEARLY_TOTAL_TYPE = "decimal(15,2)"
SUM_TYPE = "decimal(22,2)"
MODE_MAX_CHARS = 20

# Default site ID for a network that reports only network-wide totals.
SINGLE_SITE = 0

# First and last year, inclusive.
YearSpan = tuple[int, int]
REPORTING_YEARS: YearSpan = (2020, 2024)

LINE_SCHEMA = "line_no bigint, site_id bigint, date date, ridership double, transport_type string, year int"
MODE_SCHEMA = "transport_type_id bigint, transport_type string"
FACT_SCHEMA = (
    f"id bigint, site_id bigint, date date, ridership {RIDERSHIP_TYPE}, transport_type string, "
    "year int"
)
SUMMARY_SCHEMA = (
    "id bigint, site_id bigint, year int, transport_type string, "
    f"total_ridership {YEARLY_TOTAL_TYPE}"
)
PAGE_SCHEMA = (
    "page_id bigint, site_id bigint, page_offset bigint, fetched_at timestamp_ntz, "
    "http_status int, body string"
)
