"""Extract the main text of web pages using per-host wrapper induction.

A host's most common layout becomes its template. Every page is aligned with it by simple tree
matching, which assigns each text block to a *slot*. Aggregating over all pages identifies the
boilerplate: constant texts, and slots that only rotate through a few texts or mostly hold links.
The slots that vary are content, and the article is the region containing most of their text.

Ads and comments vary too. They are excluded because they fall outside the article's region, or
based on the page's own markup (see :mod:`ipcensus.llm.html_tree`).
"""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcensus.llm.batches import map_batches
from ipcensus.llm.html_tree import (
    PROSE_TAGS,
    Block,
    Node,
    Page,
    match_trees,
    iter_slot_names,
)
from ipcensus.llm.rows import null_to_empty
from ipcensus.operators.joins import Lookup, join_lookup
from ipcensus.workspace import materialize, materialized

# A text is constant if this fraction of a host's distinct pages has it in the same slot. At least
# two pages are required, or more if the markup declares the text part of the article.
CONSTANT_SHARE = 0.9
MIN_PAGES_TO_OVERRIDE_MARKUP = 5
# A slot is classified only if it appears on JUDGED_SHARE of the pages. It is rotating if its texts
# average ROTATING_USES occurrences, and a menu if MENU_LINK_SHARE of its text is link text.
JUDGED_SHARE = 0.05
ROTATING_USES = 3
MENU_LINK_SHARE = 0.8

_BLOCK_FIELDS = "digest: bigint, chars: int, link_chars: int, is_prose: boolean, in_article: boolean"
_OUTLINE_SCHEMA = (
    "host string, story bigint, shape string, "
    f"blocks array<struct<slot: int, region: int, weight: double, {_BLOCK_FIELDS}>>"
)
_ALIGNMENT_CACHE_SIZE = 4096


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (the article's blocks in order) for each input row.

    Whitespace within a block is collapsed, and blocks are joined with a single space. Null or empty
    ``html`` yields empty text, and malformed markup is parsed as a browser would. Pages whose
    ``url`` is null or has no host are grouped as one host. Ids may be null; duplicate rows are
    preserved but do not count as evidence of a template. Pages are never truncated, extra columns
    are ignored, and empty input yields no rows.
    """
    return apply_wrappers(pages, induce_wrappers(pages))


@materialized
def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Learn each ``host``'s ``template``, article ``region`` and boilerplate ``constants``.

    A constant is a slot name, optionally followed by a text digest. Every step is an aggregation,
    so a host may have any number of pages.
    """
    outlines = materialize(
        map_batches(_with_host(pages), _extract_outlines, _OUTLINE_SCHEMA)
    )
    layouts = outlines.groupBy("host", "shape").agg(
        F.count_distinct("story").alias("stories")
    )
    layouts = materialize(layouts)
    most_common_shape = F.max_by(
        "shape", F.struct("stories", F.length("shape"), "shape")
    )
    templates = Lookup.of(
        layouts.groupBy("host").agg(most_common_shape.alias("template"))
    )
    host_counts = Lookup.of(
        outlines.groupBy("host").agg(F.count_distinct("story").alias("stories"))
    )

    slot_texts = host_counts.join(
        _count_slot_texts(outlines, templates.join(layouts, ["host"])), ["host"]
    )
    min_pages = F.when(F.col("in_article"), MIN_PAGES_TO_OVERRIDE_MARKUP).otherwise(2)
    is_constant = F.col("uses") >= F.greatest(
        min_pages, CONSTANT_SHARE * F.col("stories")
    )
    slots = _classify_slots(slot_texts.withColumn("is_constant", is_constant))
    constants = F.flatten(F.collect_list("constants")).alias("constants")
    wrappers = (
        slots.groupBy("host", "region")
        .agg(F.sum("weight").alias("weight"), constants)
        .groupBy("host")
        .agg(
            F.max_by("region", F.struct("weight", "region")).alias("region"), constants
        )
    )
    return templates.join(wrappers, ["host"])


def apply_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Like :func:`extract_main_text`, but using wrappers that may be induced from other pages.

    If the host is unknown or its region is missing, a page uses its own highest-weight region.
    """
    aligner = _Aligner()

    def extract_batch(batch: pa.RecordBatch) -> Iterator[list]:
        texts = [_extract_page_text(aligner, row) for row in batch.to_pylist()]
        yield [batch["page_id"], batch["url"], texts]

    pages_with_wrappers = join_lookup(_with_host(pages), wrappers, ["host"], "left")
    return map_batches(
        pages_with_wrappers, extract_batch, "page_id bigint, url string, text string"
    )


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL, or an empty string if there is none."""
    pattern = r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:]*)"
    return null_to_empty(F.lower(F.regexp_extract(url, pattern, 1)))


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        extract_host(F.col("url")).alias("host"),
        null_to_empty("html").alias("html"),
    )


class _Aligner:
    """Maps layout nodes to slot names. Results are cached, as most pages of a host share a layout."""

    def __init__(self) -> None:
        self.known: dict[tuple[str, str], list[str]] = {}

    def __call__(self, template: str, shape: str) -> list[str]:
        if (template, shape) not in self.known:
            if len(self.known) >= _ALIGNMENT_CACHE_SIZE:
                self.known.clear()
            _, alignment = match_trees(json.loads(template), tree := json.loads(shape))
            self.known[template, shape] = list(iter_slot_names(tree, alignment))
        return self.known[template, shape]


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _tag(node: Node) -> str:
    return node.label.partition(" ")[0]


def _get_weighted_region(block: Block) -> tuple[Node, float]:
    """Return the container that a block is attributed to and the weight it contributes.

    A repeated container, such as a comment or a section, contributes its average text length to
    its parent, so that many comments do not outweigh one article.
    """
    node = block.node
    if node.parent and (_tag(node) in PROSE_TAGS or not node.children):
        node = node.parent
    weight = max(0, len(block.text) - block.link_chars) / node.repeats
    while node.parent and (
        node.repeats > 1 or _tag(node) in ("ul", "ol", "dl", "blockquote")
    ):
        node = node.parent
    return node, weight


def _extract_outlines(batch: pa.RecordBatch) -> Iterator[list]:
    """Reduce each page to its layout and block statistics, dropping the text.

    ``story`` is a deduplication key: a hash of the headline, or of the full text if there is none.
    """
    story_hashes, shapes, blocks = [], [], []
    for markup in batch["html"].to_pylist():
        page = Page(markup)
        node_ids = {node: index for index, node in enumerate(page.root.walk())}
        headlines = [b for b in page.blocks if b.article and _tag(b.node) == "h1"]
        story_hashes.append(
            _digest("\n".join(b.text for b in headlines or page.blocks))
        )
        shapes.append(json.dumps(page.root.shape()))
        blocks.append([])
        for block in page.blocks:
            (node, text, link_chars, article), (region, weight) = (
                block,
                _get_weighted_region(block),
            )
            is_prose = _tag(node) in PROSE_TAGS or _tag(node) in ("td", "th")
            features = (
                _digest(text),
                len(text),
                link_chars,
                is_prose,
                article is not None,
            )
            blocks[-1].append((node_ids[node], node_ids[region], weight, *features))
    yield [batch["host"], story_hashes, shapes, blocks]


def _count_slot_texts(outlines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Count the distinct stories per slot and text, aligning each layout only once."""
    aligner = _Aligner()

    def align_batch(batch: pa.RecordBatch) -> Iterator[list]:
        slot_names = [
            aligner(row["template"], row["shape"]) for row in batch.to_pylist()
        ]
        yield [batch["host"], batch["shape"], slot_names]

    aligned = map_batches(
        layouts, align_batch, "host string, shape string, names array<string>"
    )
    feature_cols = ["region", "weight", "chars", "link_chars", "is_prose", "in_article"]
    return (
        join_lookup(outlines, aligned, ["host", "shape"])
        .select("host", "story", "names", F.inline("blocks"))
        .withColumns({name: F.col("names")[F.col(name)] for name in ("slot", "region")})
        .groupBy("host", "slot", "digest")
        .agg(
            F.count_distinct("story").alias("uses"),
            *[F.max(name).alias(name) for name in feature_cols],
        )
    )


def _classify_slots(slot_texts: DataFrame) -> DataFrame:
    """Return each slot's boilerplate ``constants`` and the total ``weight`` of its other texts."""
    total_uses = F.sum("uses")
    is_constant = F.col("is_constant")
    is_rotating = ~F.max("is_prose") & (total_uses >= ROTATING_USES * F.count("*"))
    is_menu = ~F.max("in_article") & (
        F.sum("link_chars") >= MENU_LINK_SHARE * F.sum("chars")
    )
    is_template = (is_rotating | is_menu) & (
        total_uses >= JUDGED_SHARE * F.max("stories")
    )
    constant_texts = F.collect_list(F.when(is_constant, F.concat("slot", "digest")))
    return slot_texts.groupBy("host", "slot").agg(
        F.max("region").alias("region"),
        F.when(is_template, F.array("slot"))
        .otherwise(constant_texts)
        .alias("constants"),
        F.when(~is_template, F.sum(F.when(~is_constant, F.col("weight")))).alias(
            "weight"
        ),
    )


def _extract_page_text(aligner: _Aligner, row: dict) -> str:
    page = Page(row["html"])
    shape = json.dumps(page.root.shape())
    slot_names = dict(zip(page.root.walk(), aligner(row["template"] or shape, shape)))
    constants = set(row["constants"] or ())
    content_blocks = [
        block
        for block in page.blocks
        if constants.isdisjoint(
            (slot := slot_names[block.node], f"{slot}{_digest(block.text)}")
        )
    ]
    weights = Counter()
    for node, weight in map(_get_weighted_region, content_blocks):
        weights[slot_names[node]] += weight
    top_region = max(weights, key=weights.get, default="")
    region = row["region"] if row["region"] in weights else top_region
    region_blocks = [
        block for block in content_blocks if slot_names[block.node].startswith(region)
    ]
    # If the region is inside or contains a declared article, use that element's exact boundaries.
    if articles := {block.article for block in region_blocks if block.article}:
        return " ".join(
            block.text for block in content_blocks if block.article in articles
        )
    return " ".join(
        block.text
        for block in content_blocks
        if slot_names[block.node].startswith(region) or _tag(block.node) == "h1"
    )
