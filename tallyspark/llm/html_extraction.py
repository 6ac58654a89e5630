"""Extract the main text of web pages using per-host wrapper induction.

1. Reduce each page to its DOM layout and a text fingerprint per node.
2. Use each host's most common layout as its wrapper, and align its pages to it using simple tree
   matching. The wrapper's nodes and the optional subtrees attached to them form the slots.
3. Classify a slot as template if its text is constant across articles or rotates among a few
   values. All other slots are variable.
4. Extract each page's text from its variable slots.

Reader comments and ads vary as much as articles do, and single-page hosts offer no basis for
comparison. Variable text is therefore also dropped if the markup identifies it as boilerplate, it
has high link density, or it is outside the article. The article is the element marked as such or,
as a fallback, the lowest common ancestor of the headline and the longest text.

Duplicate articles count once, so they are never mistaken for template. Null or empty HTML yields
empty text, and malformed or truncated HTML is parsed on a best-effort basis. Pages whose URL is
null or has no host are processed using markup alone. Each input row produces one output row,
regardless of `page_id`. Layout frequency ties are broken by the layout string. Other input columns
are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import broadcast_or_salted_lookup, map_texts, stored
from tallyspark.llm.kernels import dom
from tallyspark.llm.kernels.batches import iter_text_chunks
from tallyspark.operators.frames import get_top_row_per_key, salted_join, union_by_name

# Minimum ratio of distinct articles to distinct texts for a slot to be classified as rotating.
ARTICLES_PER_TEMPLATE_TEXT = 2

# Inside a marked article, a slot is template only if it has a single distinct text and appears in
# at least this many articles.
ARTICLES_PER_CONSTANT = 3

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"
_ALIGNMENT_CACHE_SIZE = 256


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce a wrapper and its template slots for each `host`.

    Each host has one row with its `wrapper` layout and one row per template `slot`, where
    `is_constant` distinguishes constant slots from those that only rotate.
    """
    return _build_wrappers(_materialize_outlines(pages))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and `n_template_blocks` removed.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
    Pass `wrappers` to reuse those from an earlier crawl instead of inducing new ones.
    """
    outlines = _materialize_outlines(pages)
    nodes = _find_template_nodes(
        outlines, _build_wrappers(outlines) if wrappers is None else wrappers
    )
    # Recomputing layouts is cheaper than shuffling the pages to join them with their outlines.
    prepared = _prepare_pages(pages)
    with_layouts = map_texts(
        prepared, _with_layouts, f"{prepared.schema.toDDL()}, layout string"
    )
    keyed = with_layouts.withColumn("layout_key", _layout_key()).drop("layout")
    return broadcast_or_salted_lookup(keyed, nodes, "layout_key", "page").mapInArrow(
        _extract_text_batches,
        "page_id bigint, url string, text string, n_template_blocks bigint",
    )


def _materialize_outlines(pages: DataFrame) -> DataFrame:
    outline_schema = (
        "host string, page bigint, layout string, article bigint, texts array<bigint>"
    )
    with_host = (
        _prepare_pages(pages)
        .filter(F.col("host").isNotNull())
        .select("host", "page", "text")
    )
    return stored(map_texts(with_host, _extract_outlines, outline_schema))


def _build_wrappers(outlines: DataFrame) -> DataFrame:
    layout_counts = outlines.groupBy("host", F.col("layout").alias("wrapper")).count()
    wrappers = get_top_row_per_key(
        layout_counts, ["host"], ["count", "wrapper"], ["wrapper"]
    )

    page_slots = broadcast_or_salted_lookup(
        outlines, wrappers, "host", "page"
    ).mapInArrow(_fill_slots, "host string, article bigint, slots map<bigint, bigint>")
    n_texts = F.col("texts")
    n_articles = F.col("articles")
    is_constant = (n_texts == 1) & (n_articles >= ARTICLES_PER_CONSTANT)
    template_slots = (
        page_slots.select("*", F.explode("slots").alias("slot", "text"))
        .groupBy("host", "slot")
        .agg(
            F.count_distinct("text").alias("texts"),
            F.count_distinct("article").alias("articles"),
        )
        .filter(n_articles >= ARTICLES_PER_TEMPLATE_TEXT * n_texts)
        .select("host", "slot", is_constant.alias("is_constant"))
    )
    return stored(union_by_name(wrappers, template_slots))


def _find_template_nodes(outlines: DataFrame, wrappers: DataFrame) -> DataFrame:
    """List `rotating` and `constant` nodes per `layout_key`. Lists are bounded by layout size."""
    layouts = (
        outlines.select("host", "layout")
        .distinct()
        .withColumn("layout_key", _layout_key())
    )
    wrapper_layouts = wrappers.filter(F.isnull("slot")).select("host", "wrapper")
    template_slots = wrappers.filter(F.isnotnull("slot")).select(
        "host", "slot", "is_constant"
    )
    aligned = broadcast_or_salted_lookup(
        layouts, wrapper_layouts, "host", "layout_key"
    ).mapInArrow(
        _align_nodes_to_slots, "host string, layout_key string, slots array<bigint>"
    )
    nodes = (
        stored(aligned)
        .select("*", F.posexplode("slots").alias("node", "slot"))
        .drop("slots")
    )
    return (
        salted_join(nodes, template_slots, ["host", "slot"], "layout_key", "inner")
        .groupBy("layout_key")
        .agg(
            F.collect_list("node").alias("rotating"),
            F.collect_list(F.when(F.col("is_constant"), F.col("node"))).alias(
                "constant"
            ),
        )
    )


def _layout_key() -> Column:
    return F.sha2(F.concat("host", F.lit("/"), "layout"), 256)


def _prepare_pages(pages: DataFrame) -> DataFrame:
    return pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "url",
        F.col("html").alias("text"),
        F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit("")).alias(
            "host"
        ),
        F.xxhash64("page_id", "url").alias("page"),
    )


def _extract_outlines(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Extract each page's layout and per-node text fingerprints (`texts`).

    The fingerprint of the content node with the most non-link text identifies the `article`.
    """
    layouts = []
    article_fingerprints = []
    page_fingerprints = []
    for html in chunk["text"].to_pylist():
        page = dom.Page(html)
        digests = defaultdict(hashlib.sha1)
        content_lengths = [0] * len(page.labels)
        for node, text, link_chars in page.blocks:
            digests[node].update(text.encode())
            if page.zones[node] <= dom.ARTICLE:
                content_lengths[node] += len(text) - link_chars
        node_fingerprints: list[int | None] = [None] * len(page.labels)
        for node, digest in digests.items():
            node_fingerprints[node] = int.from_bytes(
                digest.digest()[:8], "big", signed=True
            )
        layouts.append(page.layout())
        article_fingerprints.append(
            node_fingerprints[content_lengths.index(max(content_lengths))]
        )
        page_fingerprints.append(node_fingerprints)
    return pa.record_batch(
        {
            "host": chunk["host"],
            "page": chunk["page"],
            "layout": layouts,
            "article": pa.array(article_fingerprints, pa.int64()),
            "texts": pa.array(page_fingerprints, pa.list_(pa.int64())),
        }
    )


def _fill_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_slots = functools.lru_cache(_ALIGNMENT_CACHE_SIZE)(dom.slots)

    def map_slots(
        layout: str, wrapper: str, texts: list[int | None]
    ) -> list[tuple[int, int]]:
        return [
            pair
            for pair in zip(get_slots(layout, wrapper), texts)
            if pair[1] is not None
        ]

    for batch in batches:
        entries = [
            map_slots(**row)
            for row in batch.select(["layout", "wrapper", "texts"]).to_pylist()
        ]
        slots = pa.array(entries, pa.map_(pa.int64(), pa.int64()))
        yield batch.select(["host", "article"]).append_column("slots", slots)


def _align_nodes_to_slots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.select(["layout", "wrapper"]).to_pylist()
        aligned = [dom.slots(**row) if row["wrapper"] else [] for row in rows]
        slots = pa.array(aligned, pa.list_(pa.int64()))
        yield batch.select(["host", "layout_key"]).append_column("slots", slots)


def _with_layouts(chunk: pa.RecordBatch) -> pa.RecordBatch:
    layouts = [dom.Page(html).layout() for html in chunk["text"].to_pylist()]
    return chunk.append_column("layout", pa.array(layouts, pa.string()))


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts, removed_counts = [], []
        for row in chunk.select(["text", "rotating", "constant"]).to_pylist():
            page = dom.Page(row["text"])
            rotating, constant = row["rotating"] or (), set(row["constant"] or ())
            template_nodes = {
                node for node in rotating if _is_template(page, node, constant)
            }
            candidates = [
                block for block in page.blocks if block.node not in template_nodes
            ]
            texts.append(
                " ".join(
                    block.text for block in _select_article_blocks(candidates, page)
                )
            )
            removed_counts.append(len(page.blocks) - len(candidates))
        output_cols = {"text": texts, "n_template_blocks": removed_counts}
        yield pa.record_batch(
            {"page_id": chunk["page_id"], "url": chunk["url"]} | output_cols
        )


def _is_template(page: dom.Page, rotating_node: int, constant_nodes: set[int]) -> bool:
    if page.zones[rotating_node] != dom.ARTICLE:
        return True
    # Keep constant headlines, since revisions of the same article share a headline.
    return rotating_node in constant_nodes and not page.is_headline(rotating_node)


def _select_article_blocks(blocks: list[dom.Block], page: dom.Page) -> list[dom.Block]:
    """Select the marked article's blocks, falling back to the content around the headline."""
    content_zone = max(zone for zone in page.zones if zone <= dom.ARTICLE)
    zone_blocks = [block for block in blocks if page.zones[block.node] == content_zone]
    if content_zone == dom.ARTICLE:
        return zone_blocks

    content_blocks = [
        block for block in zone_blocks if 2 * block.link_chars <= len(block.text)
    ]
    lengths: Counter[int] = Counter()
    for block in content_blocks:
        lengths[block.node] += len(block.text)
    headline_nodes = [node for node in lengths if page.is_headline(node)]
    body_nodes = [
        node for node, _ in lengths.most_common() if not page.is_headline(node)
    ]
    if not (headline_nodes and body_nodes):
        return content_blocks
    container = max(
        set.intersection(*map(page.ancestors, [*headline_nodes, body_nodes[0]]))
    )
    return [
        block for block in content_blocks if container in page.ancestors(block.node)
    ]
