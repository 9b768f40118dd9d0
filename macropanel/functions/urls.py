"""Lenient parsing of user-entered URLs.

Spark's ``parse_url`` fails on spaces and on hosts with underscores, both of which occur in
working links, so the generic syntax of RFC 3986 is matched directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File naming: the default name, and the characters that are replaced by '_'.
FALLBACK_NAME = "downloaded"
UNSAFE_CHARACTER = r"[^A-Za-z0-9._-]"

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*:"


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def clean_url(url: Column) -> Column:
    """Strip leading spaces and all tabs and line breaks, as browsers do. Null becomes an empty string."""
    return F.ltrim(F.translate(F.coalesce(url, F.lit("")), "\t\r\n", ""))


def is_web_url(url: Column) -> Column:
    return url.rlike(r"\A(?i:https?):")


def url_host(url: Column) -> Column:
    """Extract the lowercase host without user info, port or IPv6 brackets; null if there is no host."""
    host_and_port = F.regexp_extract(url, rf"\A{_SCHEME}//(?:[^/?#]*@)?([^/?#]*)", 1)
    host = F.regexp_replace(host_and_port, r"(?s)\A(?:\[([^\]]*)|([^:]*)).*", "$1$2")
    return _null_if_empty(F.lower(host))


def url_path(url: Column) -> Column:
    """Extract the path, dropping the scheme, authority, query and fragment."""
    return F.regexp_extract(url, rf"\A(?:{_SCHEME})?(?://[^/?#]*)?([^?#]*)", 1)


def safe_file_name(url: Column, override: Column) -> Column:
    """Return a sanitized file name that is never empty or hidden and is safe from path traversal.

    Uses ``override`` if provided, otherwise the URL's last path segment without parameters.
    """
    segment = F.substring_index(F.substring_index(url_path(url), "/", -1), ";", 1)
    raw_name = F.coalesce(
        _null_if_empty(override), _null_if_empty(segment), F.lit(FALLBACK_NAME)
    )
    sanitized_name = F.regexp_replace(raw_name, UNSAFE_CHARACTER, "_")
    return F.regexp_replace(sanitized_name, r"\A\.+", f"{FALLBACK_NAME}_")
