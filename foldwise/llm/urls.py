"""Column expressions for parsing and normalizing URLs. Malformed URLs never raise an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    substr,
    substring_index,
    when,
)

from foldwise.functions.columns import let
from foldwise.llm.text import ascii_lower, null_to_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that track the traffic source and don't affect which page is served.
TRACKING_PARAM_PATTERN = r"^(utm_\w+|ref|fbclid|gclid|msclkid)(=|$)"


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host (first ``://`` up to ``/``, ``?`` or ``#``), or ``""``."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Return the path: everything after the host, up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column | str) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Return null if it has no host.

    Strips the scheme, default port, trailing slashes, tracking parameters and fragment.
    """

    def normalize(raw_url: Column) -> Column:
        host = regexp_replace(extract_host(raw_url), r":(80|443)$", "")
        query_params = F.filter(
            split(regexp_extract(raw_url, _URL_PARTS_PATTERN, 3), "&"),
            lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
        )
        query = nullif(array_join(query_params, "&"), lit(""))
        path_and_query = concat_ws("?", rtrim(extract_path(raw_url), lit("/")), query)
        return when(host != "", concat(host, path_and_query))

    return let(null_to_empty(url), normalize)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, greatest(size(segments) - 1, lit(1)))
        resolved = when(segment == "..", parent).when(segment == ".", segments)
        return resolved.otherwise(array_append(segments, segment))

    segments = aggregate(split(path, "/"), array().cast("array<string>"), apply_segment)
    return concat(array_join(segments, "/"), regexp_extract(path, r"(/)\.\.?$", 1))


def resolve_url(link: Column, base_url: Column) -> Column:
    """Resolve a possibly relative ``link`` against ``base_url``."""
    origin = regexp_extract(base_url, r"^.*?://[^/?#]*", 0)
    base_dir = regexp_extract(extract_path(base_url), r"^(.*)/", 1)
    link_path = regexp_extract(link, r"^[^?#]*", 0)
    query_and_fragment = substr(link, length(link_path) + 1)
    path = (
        when(link_path == "", extract_path(base_url))
        .when(link_path.startswith("/"), link_path)
        .otherwise(concat(base_dir, lit("/"), link_path))
    )
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(substring_index(base_url, "//", 1), link))
        .when((link == "") | link.startswith("#"), base_url)
        .otherwise(concat(origin, _remove_dot_segments(path), query_and_fragment))
    )
