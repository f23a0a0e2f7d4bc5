"""Main text extraction for web pages by removing subtrees that recur across a host's pages.

Each page is parsed once, and every element's subtree is hashed. Spark counts the hashes per host,
and recurring subtrees are removed as the site template. Comments and rotating ads do not recur,
so remaining blocks that the markup identifies as such are removed as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from forgelens.llm.html_blocks import outline
from forgelens.llm.tasks import make_text_udf
from forgelens.operators.joins import join_lookup
from forgelens.sources.scratch import StagedResult, stage

_OUTLINE_SCHEMA = (
    "struct<blocks array<string>, marked array<int>, "
    "subtrees array<struct<subtree long, first int, end int, prose boolean>>, content long>"
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)"
)


def extract_host(url_col: str = "url") -> Column:
    """Return the lowercase host, or null if the URL has none."""
    return nullif(lower(regexp_extract(url_col, _HOST_PATTERN, 1)), lit(""))


def find_recurring_subtrees(pages: DataFrame, min_pages: int) -> StagedResult:
    """Find subtrees that appear on at least ``min_pages`` distinct pages of a site.

    The result includes distinct page counts per subtree (``pages``) and per site (``site_pages``).
    """
    site_counts = pages.groupBy("site").agg(
        count_distinct("content").alias("site_pages")
    )
    recurring = (
        pages.select("site", "content", explode("subtrees.subtree").alias("subtree"))
        .groupBy("site", "subtree")
        .agg(count_distinct("content").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    return stage(join_lookup(stage(recurring).frame, stage(site_counts), ["site"]))


def extract_main_text(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and removed block counts by reason.

    A subtree is part of the template if it appears on at least ``min_pages`` pages of the host,
    regardless of the host's size. Because articles quote each other, a subtree inside the article
    must also appear on most of the host's pages. Duplicate pages count once, so their content is not
    mistaken for a template. ``template_blocks`` counts blocks removed as template, and
    ``marked_blocks`` counts those removed only because a tag or full class name marks them as
    boilerplate. Tag and class rules never remove an element containing the article, or text within
    a block.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
    Null, empty or textless HTML yields an empty string, and malformed or very long HTML is parsed
    as far as possible. Pages without a host have no template. Duplicate rows are preserved, other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    site = when(extract_host().isNotNull(), xxhash64(extract_host())).alias("site")
    parsed = pages.select(
        "page_id",
        "url",
        site,
        make_text_udf(outline, _OUTLINE_SCHEMA)("html").alias("page"),
    )
    with_row_ids = parsed.select(
        "*", "page.*", monotonically_increasing_id().alias("row")
    )
    outlines = stage(with_row_ids.drop("page"), codec="zstd").frame
    pages_with_host = outlines.dropna(subset="site")
    subtrees = pages_with_host.select("row", "site", inline("subtrees"))
    template_blocks = (
        join_lookup(
            subtrees,
            find_recurring_subtrees(pages_with_host, min_pages),
            ["site", "subtree"],
        )
        .filter("NOT prose OR 2 * pages > site_pages")
        .select("row", explode(sequence("first", col("end") - 1)).alias("block"))
    )
    removed = stage(
        template_blocks.groupBy("row").agg(collect_set("block").alias("removed"))
    )
    joined = join_lookup(outlines.drop("subtrees"), removed, ["row"], "left")
    template_indices = coalesce("removed", array().cast("array<int>"))
    block_indices = transform("blocks", lambda _, index: index)
    content_indices = array_except(
        array_except(block_indices, template_indices), "marked"
    )
    return joined.select(
        "page_id",
        "url",
        array_join(
            transform(content_indices, lambda index: col("blocks")[index]), " "
        ).alias("text"),
        size(template_indices).alias("template_blocks"),
        size(array_except("marked", template_indices)).alias("marked_blocks"),
    )
