"""Extract the main text of web pages by removing each site's template.

Each page is parsed once into text blocks and hashed subtrees. Spark counts the subtrees per host and removes those
that appear on many of its pages. This catches boilerplate that no tag or class name identifies. Menus and adverts that
vary between pages cannot be detected by frequency, so elements that the markup labels as boilerplate are removed too.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.html_outline import parse_outline
from martwright.llm.tasks import stored, text_function
from martwright.operators.joins import lookup_join

HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
OUTLINE_SCHEMA = "blocks ARRAY<STRING>, subtrees ARRAY<STRUCT<hash: BIGINT, first: INT, stop: INT>>, in_article BOOLEAN"
SUBTREE_ARROW_TYPE = pa.struct(
    {"hash": pa.int64(), "first": pa.int32(), "stop": pa.int32()}
)
OUTLINE_ARROW_TYPE = pa.struct(
    {
        "blocks": pa.list_(pa.string()),
        "subtrees": pa.list_(SUBTREE_ARROW_TYPE),
        "in_article": pa.bool_(),
    }
)
PAGE_GROUP_KEYS = ("host", "in_article")


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count (``pages``) and fraction (``share``) of a host's distinct pages that a template subtree appears on.

    Appearing on at least ``plenty`` pages is sufficient regardless of the fraction, as large hosts use several layouts.
    """

    pages: int
    share: float
    plenty: float = math.inf

    def reached(self) -> Column:
        """Return whether a subtree found on ``pages`` out of ``host_pages`` meets the threshold."""
        page_count = F.col("pages")
        return (page_count >= self.pages) & (
            (page_count >= self.share * F.col("host_pages"))
            | (page_count >= self.plenty)
        )


def extract_main_text(
    pages: DataFrame,
    threshold: TemplateThreshold = TemplateThreshold(3, 0.5, plenty=50),
    article_threshold: TemplateThreshold = TemplateThreshold(6, 0.9),
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html``, one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed. Subtrees inside an ``<article>`` must
    meet the stricter ``article_threshold``, since articles quote each other. A host's pages with and without an article
    are counted separately. Pages with identical text count once, so duplicate pages or rows are not mistaken for a
    template; each still produces an output row.

    Null, empty or textless pages yield empty text. Malformed HTML of any length or depth is parsed on a best-effort
    basis. Template removal is skipped if ``url`` is null or has no host. Null ids are passed through, empty input
    returns no rows, and other columns are ignored.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", HOST_PATTERN, 1)), F.lit(""))
    parsed_df = pages.select(
        "page_id",
        "url",
        host.alias("host"),
        text_function(_parse_outlines, OUTLINE_SCHEMA, "html").alias("page"),
    )
    outlines_df = stored(
        parsed_df.select(
            "page_id",
            "url",
            "host",
            "page.*",
            F.xxhash64("page.blocks").alias("content"),
        )
    )
    templates_df = stored(
        _detect_templates(
            outlines_df.filter("host IS NOT NULL"), threshold, article_threshold
        )
    )

    template_subtrees = F.filter(
        "subtrees", lambda subtree: F.array_contains("template", subtree["hash"])
    )
    template_indices = F.flatten(
        F.transform(
            template_subtrees,
            lambda subtree: F.sequence(subtree["first"], subtree["stop"] - 1),
        )
    )
    content_indices = F.array_except(
        F.transform("blocks", lambda _, index: index), template_indices
    )
    text = F.array_join(
        F.transform(content_indices, lambda index: F.get("blocks", index)), "\n"
    )
    joined_df = lookup_join(
        outlines_df,
        templates_df,
        [*PAGE_GROUP_KEYS, "content"],
        "left",
        spread_by=["page_id", "url"],
    )
    return joined_df.select("page_id", "url", text.alias("text"))


def _detect_templates(
    outlines_df: DataFrame,
    threshold: TemplateThreshold,
    article_threshold: TemplateThreshold,
) -> DataFrame:
    """Collect ``template`` hashes per ``content`` hash, so array size does not grow with a host's number of layouts."""
    host_counts_df = outlines_df.groupBy(*PAGE_GROUP_KEYS).agg(
        F.count_distinct("content").alias("host_pages")
    )
    subtrees_df = outlines_df.select(
        *PAGE_GROUP_KEYS, "content", F.explode("subtrees.hash").alias("hash")
    )
    subtree_counts_df = subtrees_df.groupBy(*PAGE_GROUP_KEYS, "hash").agg(
        F.count_distinct("content").alias("pages")
    )
    candidates_df = stored(
        subtree_counts_df.filter(
            F.col("pages") >= min(threshold.pages, article_threshold.pages)
        )
    )
    is_template = F.when(F.col("in_article"), article_threshold.reached()).otherwise(
        threshold.reached()
    )
    template_hashes_df = stored(
        lookup_join(candidates_df, stored(host_counts_df), PAGE_GROUP_KEYS)
        .filter(is_template)
        .select(*PAGE_GROUP_KEYS, "hash")
    )
    matched_df = lookup_join(
        subtrees_df, template_hashes_df, [*PAGE_GROUP_KEYS, "hash"], "left_semi"
    )
    return matched_df.groupBy(*PAGE_GROUP_KEYS, "content").agg(
        F.collect_set("hash").alias("template")
    )


def _parse_outlines(pages: pa.Array) -> pa.Array:
    return pa.array(
        [parse_outline(html) for html in pages.to_pylist()], OUTLINE_ARROW_TYPE
    )
