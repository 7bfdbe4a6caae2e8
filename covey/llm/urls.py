"""Extract URL components used to group pages. A null URL or missing component yields an empty string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)[^/?#]*([^?#]*)"


def url_host(url: Column) -> Column:
    """Return the lowercase host, without user info or port."""
    return lower(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Return the path, without the query string or fragment."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def url_section(url: Column) -> Column:
    """Return the top-level directory of the path."""
    return regexp_extract(url_path(url), "^/([^/]*)/", 1)
