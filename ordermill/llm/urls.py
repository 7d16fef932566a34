"""URL parsing helpers. Components are extracted by position without validation, so any string has a host and path."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, translate

from ordermill.llm.frames import coalesce_empty

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`. Empty if null or missing `://`."""
    return ascii_lower(regexp_extract(coalesce_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to `?` or `#`. Empty if the URL is null or missing `://`."""
    return regexp_extract(coalesce_empty(url), _HOST_AND_PATH, 2)
