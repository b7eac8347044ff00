"""Extract the URL components used for filtering. Accepts any string; URLs are not validated, decoded or resolved."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH_PATTERN = "://([^/?#]*+)([^?#]*+)"
# Matches hex digests and UUIDs.
_IDENTIFIER_PATTERN = r"\p{XDigit}[\p{XDigit}-]{15,}+"


def extract_host_and_path(url: Column | str) -> list[Column]:
    """Return the ASCII-lowercased ``host`` and the ``path``. Both are empty if the URL is null or lacks ``://``."""
    sanitized_url = F.coalesce(F.make_valid_utf8(url), F.lit(""))
    host, path = (
        F.regexp_extract(sanitized_url, _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def segment_shapes(path: Column | str, max_depth: int) -> Column:
    """Split a path into normalized segments: directories with a trailing slash, then a possibly empty file name.

    Identifiers become ``{id}`` and numbers become ``{n}``. If the path has more than ``max_depth`` directories, the
    remainder is collapsed into a single ``**`` segment.
    """
    normalized = F.regexp_replace(
        F.regexp_replace(F.substr(path, F.lit(2)), _IDENTIFIER_PATTERN, "{id}"),
        "[0-9]+",
        "{n}",
    )
    truncated = F.regexp_replace(
        normalized, f"(?s)^((?:[^/]*+/){{{max_depth}}})[^/]*+/.*", "$1**"
    )
    return F.split(truncated, "(?<=/)")


def wildcard(shape: Column | str) -> Column:
    """Return the wildcard for a segment: ``*/`` for a directory or ``*`` for a file name."""
    return F.when(F.endswith(shape, F.lit("/")), "*/").otherwise("*")
