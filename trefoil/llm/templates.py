"""Extract the main text of web pages by removing site templates (Bar-Yossef and Rajagopalan 2002).

Each page is parsed once into text blocks and subtree hashes. Spark counts the pages containing each
hash per host, then removes subtrees that recur across many of the host's pages.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    xxhash64,
)

from trefoil.llm.batches import Columns, as_bytes, map_rows
from trefoil.llm.outline import Zone, outline_page
from trefoil.llm.rows import pack_columns, unpack_columns
from trefoil.runtime.aggregates import aggregate, repartition_for_collect
from trefoil.runtime.joins import NO_HOT_KEYS, skew_join, stage_with_hot_keys
from trefoil.runtime.staging import Staged, materialize, stage

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"

_OUTLINE_FIELDS = {
    "blocks": "array<string>",
    "furniture": "array<int>",
    "subtrees": "array<struct<hash:bigint, first:int, last:int, zone:tinyint>>",
    "content": "bigint",
}


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    body_share: float = 0.5,
    use_hints: bool = True,
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract the main text from each `(url, html)` row.

    Returns the `keep` columns, `text`, its length `n_chars`, and `template_chars`, the number of
    template characters removed.

    A subtree is part of the template if it appears on at least `min_pages` distinct pages of its
    host; duplicate pages and rows count once. Inside the element containing most of a page's prose,
    it must also appear on a `body_share` fraction of the host's pages. Inside an `<article>` or
    `<main>`, it must appear on `min_pages` more pages than that. With `use_hints`, boilerplate
    identified by the markup (menus, notices, comments, etc.) is also dropped, as is all text
    outside an explicitly marked article.

    Character references are decoded. Runs of ASCII whitespace and block boundaries collapse to one
    space. Null or empty HTML yields empty text. A page whose URL has no host has no template.
    """
    if min_pages < 2:
        raise ValueError(f"min_pages must be at least 2, not {min_pages}")
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    with_host = pages.select(pack_columns(keep), host.alias("host"), "html")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _OUTLINE_FIELDS.items()
    )
    parsed = map_rows(
        with_host,
        ["html"],
        partial(_outline_pages, use_hints),
        schema,
        ["_kept", "host"],
    )
    outlines = materialize(parsed.withColumn("page", monotonically_increasing_id()))

    templates = _template_blocks(
        outlines.where("host IS NOT NULL"), min_pages, body_share
    )
    with_templates = skew_join(outlines, templates, ["page"], "left", hot=NO_HOT_KEYS)
    boilerplate_indices = "concat(furniture, nvl(template, array()))"
    content_indices = (
        f"array_except(transform(blocks, (block, i) -> i), {boilerplate_indices})"
    )
    extracted = with_templates.selectExpr(
        "_kept",
        f"array_join(transform({content_indices}, i -> blocks[i]), ' ') AS text",
        "nvl(aggregate(template, 0L, (n, i) -> n + length(blocks[i])), 0) AS template_chars",
    )
    with_length = extracted.withColumn("n_chars", length("text").cast("bigint"))
    return unpack_columns(with_length, keep, "text", "n_chars", "template_chars")


def _template_blocks(outlines: DataFrame, min_pages: int, body_share: float) -> Staged:
    """Return, per page, the indices of blocks inside template subtrees as a `template` array."""
    with_site = outlines.withColumn("site", xxhash64("host"))
    site_counts = stage(
        aggregate(with_site, ["site"], site_pages="count(DISTINCT content)")
    )
    subtrees = with_site.selectExpr("page", "site", "content", "inline(subtrees)")
    join_keys = ["site", "hash"]
    subtree_counts = aggregate(
        subtrees, join_keys, pages="count(DISTINCT content)", uses="count(*)"
    )
    recurring = skew_join(
        subtree_counts.where(f"pages >= {min_pages}"), site_counts, ["site"]
    )
    recurring, hot_keys = stage_with_hot_keys(recurring, join_keys, "uses")

    required_pages = f"""CASE zone WHEN {Zone.MARGIN} THEN 0
                           WHEN {Zone.GUESSED_BODY} THEN {body_share}D * site_pages
                           ELSE {body_share}D * site_pages + {min_pages} END"""
    matched = skew_join(subtrees.drop("content"), recurring, join_keys, hot=hot_keys)
    ranges = repartition_for_collect(
        matched.where(f"pages >= {required_pages}").select("page", "first", "last"),
        ["page"],
    )
    page_window = Window.partitionBy("page").orderBy("first", desc("last"))
    prev_max_end = F.max("last").over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost = ranges.withColumn("reached", prev_max_end).where(
        "last > nvl(reached, -1)"
    )
    block_indices = "flatten(collect_list(sequence(first, last)))"
    return stage(aggregate(outermost, ["page"], template=block_indices))


def _outline_pages(use_hints: bool, pages: pa.Array) -> Columns:
    texts = (html.decode(errors="replace") for html in as_bytes(pages).to_pylist())
    outlines = [outline_page(html, use_hints) for html in texts]
    return {name: [outline[name] for outline in outlines] for name in _OUTLINE_FIELDS}
