"""Remove boilerplate: lines that appear in too large a fraction of a host's pages.

Only 64-bit line hashes are shuffled, after map-side aggregation, so a dominant host or line does not become a hot
key. A host's boilerplate line count is bounded by its average lines per page divided by the ratio threshold. That
bound lets each page be joined to its host's full list and filtered in place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from nearpass.llm.columns import (
    left_join_lookup,
    text_or_empty,
    with_results,
    with_temp_column,
)
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.rows import named
from nearpass.sources.scratch import materialize_to_parquet

# Sites rotate their menus, ads and footers, so one variant may be on only about one page in fifty.
MAX_RATIO = 0.01
# On a small host, a single page already exceeds the ratio threshold.
MIN_PAGES = 3

_AUTHORITY = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_NON_CONTENT_HTML = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
# The HTML elements that start a new line.
_BLOCK_ELEMENTS = (
    "address article aside blockquote br dd div dl dt figcaption footer form h[1-6] header hr li main nav ol p pre "
    "section table td th title tr ul"
)
_BLOCK_TAG = rf"(?i)</?(?:{'|'.join(_BLOCK_ELEMENTS.split())})\b[^<>]*>"
_OTHER_TAG = r"<[/!?]?[A-Za-z][^<>]*>"
_PADDING = " \t\r\x0b\x0c"


def url_host(url: str) -> Column:
    """Extract the lowercase host from a URL, without user info or port; null if there is no host."""
    return nullif(lower(regexp_extract(url, _AUTHORITY, 1)), lit(""))


def strip_page_boilerplate(
    pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Derive ``host`` from ``url``, replace ``html`` with its extracted ``text``, and apply :func:`strip_boilerplate`.

    Pages are split into non-blank lines at block tags and line breaks. Other tags, scripts, styles and comments
    are removed. HTML character references are not decoded.
    """
    markup = regexp_replace(
        regexp_replace(text_or_empty("html"), _NON_CONTENT_HTML, ""), _BLOCK_TAG, "\n"
    )
    lines = F.filter(
        split(regexp_replace(markup, _OTHER_TAG, ""), "\n"),
        lambda line: _trim_line(line) != "",
    )
    extracted = with_results(
        pages, pages.drop("html"), host=url_host("url"), text=array_join(lines, "\n")
    )
    return strip_boilerplate(materialize_to_parquet(extracted)[0], max_ratio, min_pages)


def strip_boilerplate(
    pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Remove the host's boilerplate from each row's ``text``, and add ``n_lines`` and ``n_dropped``.

    A line is dropped if it appears in strictly more than ``max_ratio`` of the pages of its ``host``, and in at
    least ``min_pages``. Lines are trimmed for comparison, and blank lines are kept. Remaining lines keep their
    order and formatting, in pages of any length. Every row counts as a page, including duplicate and empty ones.
    Null text becomes empty, pages with a null host keep all their lines, and empty input gives empty output.
    """
    boilerplate = boilerplate_lines(pages, max_ratio, min_pages)
    per_host = boilerplate.groupBy("host").agg(
        sort_array(collect_list("line_key")).alias("line_keys")
    )
    joined, host_match = left_join_lookup(
        pages, prepare_lookup(per_host), host=col("host")
    )
    with_lines, lines = with_temp_column(joined, _split_lines())
    content = F.filter(
        lines, lambda line: ~_sorted_contains(host_match["line_keys"], _line_key(line))
    )
    cleaned, content_lines = with_temp_column(with_lines, content)
    text = array_join(content_lines, "\n")
    n_lines = size(lines).cast("long")
    return with_results(
        cleaned,
        pages,
        text=text,
        n_lines=n_lines,
        n_dropped=n_lines - size(content_lines),
    )


def boilerplate_lines(
    pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Return the ``host`` and ``line_key`` of each boilerplate line, with the ``ratio`` of pages that contain it."""
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    with_host = pages.select("host", "text").filter(col("host").isNotNull())
    totals = (
        with_host.groupBy("host")
        .agg(count("*").alias("host_pages"))
        .filter(col("host_pages") >= min_pages)
    )
    occurrences = with_host.select(
        "host",
        explode(array_distinct(transform(_split_lines(), _line_key))).alias("line_key"),
    )
    counts = (
        occurrences.dropna()
        .groupBy("host", "line_key")
        .count()
        .filter(col("count") >= min_pages)
    )
    joined = counts.join(prepare_lookup(totals), "host")
    line_ratios = joined.select(
        "host", "line_key", *named(ratio=col("count") / col("host_pages"))
    )
    return line_ratios.filter(col("ratio") > max_ratio)


def _split_lines() -> Column:
    return when(text_or_empty() == "", array().cast("array<string>")).otherwise(
        split("text", "\n")
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_PADDING))


def _line_key(line: Column) -> Column:
    return when(_trim_line(line) != "", xxhash64(_trim_line(line)))


def _sorted_contains(values: Column, target: Column) -> Column:
    """Test membership in a sorted array by binary search, avoiding O(page lines * boilerplate lines) work per page."""

    def search_step(state: Column, bit: Column) -> Column:
        probe = state["at"] + F.pow(lit(2), bit).cast("int")
        index = when(get(values, probe) <= state["sought"], probe).otherwise(
            state["at"]
        )
        return struct(*named(sought=state["sought"], at=index))

    bits = sequence(ceil(log2(array_size(values))), lit(0))
    initial_state = struct(*named(sought=target, at=lit(0)))
    found = aggregate(
        bits,
        initial_state,
        search_step,
        lambda state: get(values, state["at"]) == state["sought"],
    )
    return coalesce(found, lit(False))
