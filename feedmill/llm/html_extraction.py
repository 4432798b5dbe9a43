"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

Pages from the same host are merged into one tree, where each node represents the same DOM path
across pages. Nodes with constant text and layout are boilerplate; nodes that vary are content.
Variation in both is measured by entropy, and low-importance branches are pruned from each page.

Menus, adverts and user comments can vary as much as articles, so entropy cannot distinguish them.
Branches that the markup identifies as such, or that consist mostly of links, are always excluded.

The tree is a DataFrame built by two aggregations over hashes, so no task has to load a whole host.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm import arrays
from feedmill.llm.dom import hash_text, parse_page
from feedmill.llm.frames import (
    join_on_expressions,
    materialize_lookup_table,
    temp_column_name,
    with_fields,
)
from feedmill.operators.keyed import null_safe_join
from feedmill.session import configure
from feedmill.sources.folders import Scratch

# Controls how quickly a node's presentation weight approaches 1 as its number of distinct layouts grows.
ATTENUATION = 0.9
# Importance floor when selecting a page's main region, so text repeated on every page still has some weight.
MIN_IMPORTANCE = 0.05
HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)

OUTLINE_SCHEMA = "array<struct<node: long, style: long, blocks: array<struct<feature: long, n_chars: long>>>>"
BLOCK_TYPE = pa.struct({"feature": pa.int64(), "n_chars": pa.int64()})
OUTLINE_TYPE = pa.list_(
    pa.struct({"node": pa.int64(), "style": pa.int64(), "blocks": pa.list_(BLOCK_TYPE)})
)


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, url: str = "url", html: str = "html"
) -> DataFrame:
    """Extract each page's main content into ``text``, with its length in code points as ``n_chars``.

    A region is kept if its importance is at least ``threshold`` times that of the page's main region.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order, separated by a blank line.

    No rows are dropped and the HTML is never truncated; null or empty HTML yields an empty string.
    Duplicate pages count once in the tree. A page with no host, or the only page on its host, is
    classified by its markup alone. Existing columns with the output names are overwritten.
    """
    scores_col = temp_column_name()
    with Scratch(configure(pages.sparkSession)) as scratch:
        nodes = scratch.keep(_extract_page_nodes(pages, url, html))
        node_scores = (
            _aggregate_node_scores(nodes)
            .filter("importance < 1")
            .select("node", "importance")
        )
        scored_nodes = null_safe_join(
            nodes.filter(F.size("blocks") > 0).select("page", "node"),
            node_scores,
            ["node"],
        )
        scores_by_page = scored_nodes.groupBy("page").agg(
            F.collect_list(F.struct("node", "importance")).alias(scores_col)
        )
        scores_by_page = materialize_lookup_table(
            scores_by_page, 32 + 32 * F.size(scores_col)
        )
    prune_udf = arrays.make_text_udf(
        partial(_prune_boilerplate, threshold), "text string, n_chars long"
    )
    scored_pages = join_on_expressions(
        pages, scores_by_page, {"page": _page_key(url, html)}, "left"
    )
    return with_fields(
        scored_pages, prune_udf(F.make_valid_utf8(html), _extract_host(url), scores_col)
    ).drop(scores_col)


def build_site_style_tree(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return one row per ``node`` in each host's tree, with ``n_pages``, ``n_styles`` and three scores in [0, 1].

    ``presentation`` is the entropy of the node's layouts. ``content`` is 1 minus the mean entropy of its
    text blocks' distribution across pages, or null if it has no text. ``importance`` combines the two.
    """
    configure(pages.sparkSession)
    return _aggregate_node_scores(_extract_page_nodes(pages, url, html))


def _extract_host(url: str) -> Column:
    return F.coalesce(
        F.lower(F.regexp_extract(F.make_valid_utf8(url), HOST_PATTERN, 1)), F.lit("")
    )


def _page_key(url: str, html: str) -> Column:
    return F.xxhash64(_extract_host(url), html)


def _extract_page_nodes(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Return one row per node for each distinct page that has a host."""
    outline = arrays.make_text_udf(_parse_outlines, OUTLINE_SCHEMA)(
        F.make_valid_utf8(html), _extract_host(url)
    )
    outlines = pages.filter(_extract_host(url) != "").select(
        _page_key(url, html).alias("page"), outline.alias("outline")
    )
    return outlines.dropDuplicates(["page"]).select("page", F.inline("outline"))


def _aggregate_node_scores(nodes: DataFrame) -> DataFrame:
    # Count layouts in the same aggregation as text blocks, using n_chars = 0 to distinguish them.
    layout = F.struct(
        F.col("style").alias("feature"), F.lit(0).cast("long").alias("n_chars")
    )
    features = nodes.select("node", F.inline(F.array_append("blocks", layout)))
    feature_counts = features.groupBy("node", "feature", "n_chars").agg(
        F.count("*").alias("n")
    )
    totals = feature_counts.groupBy("node").agg(
        F.expr("sum(n) filter (where n_chars = 0) as n_pages"),
        F.expr("count_if(n_chars = 0) as n_styles"),
        F.expr("sum(n * ln(n)) filter (where n_chars = 0) as sameness"),
        F.expr("try_divide(sum(n * n_chars * ln(n)), sum(n * n_chars)) as spread"),
    )
    # Entropies use log base n_pages + 1, so a small sample never conclusively marks a node as boilerplate.
    scored = totals.selectExpr(
        "node",
        "n_pages",
        "n_styles",
        "(ln(n_pages) - sameness / n_pages) / ln(n_pages + 1) as presentation",
        "1 - spread / ln(n_pages + 1) as content",
    )
    layout_score = (1 - F.pow(F.lit(ATTENUATION), "n_styles")) * F.col("presentation")
    content = F.zeroifnull("content")
    return scored.withColumn(
        "importance", F.round(content + (1 - content) * layout_score, 9)
    )


def _parse_outlines(htmls: pa.Array, hosts: pa.Array) -> pa.Array:
    def parse_outline(html: str | None, host: str) -> list[tuple]:
        return [
            (
                region.key,
                region.style,
                [
                    (hash_text(block), len(block))
                    for block in dict.fromkeys(region.blocks)
                ],
            )
            for region in parse_page(html, host).regions
            if not region.furniture
        ]

    return pa.array(
        list(map(parse_outline, htmls.to_pylist(), hosts.to_pylist())), OUTLINE_TYPE
    )


def _prune_boilerplate(
    threshold: float, htmls: pa.Array, hosts: pa.Array, scores: pa.Array
) -> pa.Array:
    def extract_text(
        html: str | None, host: str, node_scores: list[dict] | None
    ) -> str:
        page = parse_page(html, host)
        score_by_node = {
            score["node"]: score["importance"] for score in node_scores or []
        }
        importance = {
            region: score_by_node.get(region.key, 1.0)
            for region, _ in page.blocks
            if not region.furniture
        }
        if not importance:
            return ""
        main_region = max(
            importance,
            key=lambda region: region.n_chars * max(importance[region], MIN_IMPORTANCE),
        )
        content_regions = {
            region
            for region, score in importance.items()
            if score >= threshold * importance[main_region]
        }
        return "\n\n".join(
            block for region, block in page.blocks if region in content_regions
        )

    texts = list(
        map(extract_text, htmls.to_pylist(), hosts.to_pylist(), scores.to_pylist())
    )
    return arrays.to_struct_array(
        text=pa.array(texts, pa.string()),
        n_chars=pa.array(list(map(len, texts)), pa.int64()),
    )
