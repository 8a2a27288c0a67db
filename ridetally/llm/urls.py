"""Column expressions for parsing URLs. Malformed input is accepted; null is parsed as empty."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    url_encode,
    when,
)

from ridetally.functions import ColumnOrName

# Captures the host, port, path and query, but not the scheme, user info or fragment.
_AUTHORITY = r"(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:\d*)?"
_URL_PATTERN = rf"^\s*(?:{_AUTHORITY})?([^?#]*)\??([^#]*)"


def percent_encode(url: ColumnOrName) -> Column:
    """Percent-encode whitespace, control and non-ASCII characters in the URL. Null stays null."""
    runs = regexp_extract_all(url, lit("[!-~]+|[^!-~]+"), 0)

    def encode_run(run: Column) -> Column:
        encoded = replace(url_encode(run), lit("+"), lit("%20"))
        return when(run.rlike("^[!-~]"), run).otherwise(encoded)

    return array_join(transform(runs, encode_run), "")


def host(url: ColumnOrName) -> Column:
    """Return the lowercase host without a leading `www.` or trailing dot; empty if there is none."""
    return regexp_replace(lower(_extract_url_part(url, 1)), r"^www\.|\.$", "")


def path_and_query(url: ColumnOrName) -> Column:
    """Return the path and query string, with the query parameters sorted."""
    sorted_query = array_join(array_sort(split(_extract_url_part(url, 4), "&")), "&")
    path = coalesce(nullif(_extract_url_part(url, 3), lit("")), lit("/"))
    return concat_ws("?", path, nullif(sorted_query, lit("")))


def sort_key(url: ColumnOrName) -> Column:
    """Return a SURT-style key with the host reversed, e.g. `com,example,blog)/a?b=1`.

    Sorting by this key groups the pages of a domain and all its subdomains together.
    """
    port = regexp_replace(_extract_url_part(url, 2), "^:(80|443)?$", "")
    return concat(reversed_host(host(url)), port, lit(")"), path_and_query(url))


def reversed_host(hostname: Column) -> Column:
    """Reverse the labels of a hostname, e.g. `blog.example.com` becomes `com,example,blog`."""
    return array_join(reverse(split(hostname, r"\.")), ",")


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
