"""Extract the main text of web pages with a site style tree.

The outlines of a host's pages are merged into one tree. A node is important if its presentation
(the sequence of its children) or its content (its text blocks) varies from page to page; a subtree
with no important nodes is part of the site's template, and is removed from each page. See Yi, Liu
and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003).

Ads and notices rotate, so a small host may show each only once. They do recur on other hosts, so
the entropy of text outside the main content is also measured over the whole corpus.

Neither pages nor trees are grouped by host. Pages are scanned twice and only hash counts are
shuffled, unless a host's template is too large to attach to each of its pages. Those pages are
scanned once more and joined with only the template nodes they contain.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    greatest,
    least,
    lit,
    log,
    posexplode,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tripyard.llm.page_outline import Element, Outline, OutlineParser, node_id
from tripyard.llm.texts import blocks, text_digest, to_valid_utf8, unpack_row
from tripyard.llm.url_filter import extract_host
from tripyard.operators.joins import lookup_join
from tripyard.storage import materialize, temporary_folder, new_work_folder

# Templates with more nodes than this are joined per page instead of per host, with the same result.
LISTED_NODES = 1000

# Label of the leaf node that holds an element's text.
_TEXT = "#text"
_NODE_KEY = ("host", "node", "parent", "label")
_HOST_JOIN_KEYS = {"host": "host"}
_NODE_JOIN_KEYS = {"host": "host", "node": "node"}
_PAGE_NODE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "node": pa.int64(),
        "parent": pa.int64(),
        "label": pa.string(),
        "variants": pa.list_(pa.int64()),
        "is_aside": pa.bool_(),
        "share": pa.float64(),
    }
)
_EXTRACTION_SCHEMA = pa.schema(
    {"text": pa.string(), "template_blocks": pa.int64(), "marked_blocks": pa.int64()}
)


@dataclass(frozen=True)
class StyleTreeConfig:
    """Settings for classifying style tree nodes as template or content.

    A subtree is template if none of its nodes has an importance above ``threshold``. A node found
    on only one page cannot be compared, so it gets maximum importance and no subtree containing it
    is template. A text found on ``template_pages`` pages is scored as if it were on every page,
    which catches rotating ads. Pages of other hosts count towards that limit, except where the text
    is in their longest element or in an ``article`` or ``main``, as with a syndicated story.
    ``attenuation`` is the weight of the children of a node whose presentation never varies.
    """

    threshold: float = 0.3
    template_pages: int = 10
    attenuation: float = 0.9


def extract_main_text(
    pages: DataFrame,
    config: StyleTreeConfig = StyleTreeConfig(),
    trust_markup: bool = True,
) -> DataFrame:
    """Add the main ``text`` of each page (``url``, ``html``) as newline-separated blocks.

    ``template_blocks`` counts the blocks removed by the host's style tree. Entropy cannot detect
    reader comments, or any boilerplate on a single-page host, so ``trust_markup`` also removes
    blocks marked up as navigation, ads and the like, counted in ``marked_blocks``. Template removal
    is skipped if it would leave no text, so a host of duplicate pages keeps its article.

    Null or empty pages yield empty text, and pages without a host are not merged into any tree.
    Pages are parsed in full, duplicate rows are each counted, and all rows are preserved. Existing
    columns with the three output names are overwritten.
    """
    template_nodes = (
        style_tree(pages, config).where("is_template").select("host", "node")
    )
    pages_with_host = pages.select(
        struct("*").alias("row"), extract_host("url").alias("host")
    )

    @arrow_udf(from_arrow_schema(_EXTRACTION_SCHEMA))
    def extract(hosts: pa.Array, htmls: pa.Array, templates: pa.Array) -> pa.Array:
        parse = OutlineParser().read
        results = (
            _main_text(
                parse(host.as_py(), html.as_py()),
                set(nodes.as_py() or ()),
                trust_markup,
            )
            for host, html, nodes in zip(hosts, htmls, templates)
        )
        return pa.array(results, pa.struct(_EXTRACTION_SCHEMA), size=len(hosts))

    joined = _with_templates(pages_with_host, template_nodes)
    return unpack_row(joined, extract("host", to_valid_utf8("row.html"), "template"))


def style_tree(
    pages: DataFrame, config: StyleTreeConfig = StyleTreeConfig()
) -> DataFrame:
    """Return the style tree nodes of each host, with ``importance`` and ``is_template`` columns."""
    spark = pages.sparkSession
    sources = pages.select(
        extract_host("url").alias("host"), to_valid_utf8("html").alias("html")
    )
    page_nodes = sources.where("host != ''").mapInArrow(
        _page_nodes, from_arrow_schema(_PAGE_NODE_SCHEMA)
    )
    with temporary_folder(spark, "style-nodes") as folder:
        variants = materialize(_variant_counts(page_nodes), f"{folder}/variants")
        cross_host_texts = materialize(
            _find_cross_host_texts(variants), f"{folder}/roaming"
        )
        nodes = _node_entropies(
            lookup_join(variants, cross_host_texts, {"variant": "variant"}), config
        )
        tree = _with_importance(materialize(nodes, f"{folder}/nodes"), config, folder)
        return materialize(tree, new_work_folder(spark, "style-tree"))


def _with_templates(pages: DataFrame, template_nodes: DataFrame) -> DataFrame:
    """Add a ``template`` array with at least the host's template nodes that occur in each page."""
    folder = new_work_folder(pages.sparkSession, "templates")
    template_agg = collect_set("node").alias("template")
    large_hosts = (
        template_nodes.groupBy("host").count().where(col("count") > LISTED_NODES)
    )
    large_hosts = materialize(large_hosts.select("host"), f"{folder}/large")
    host_templates = (
        lookup_join(template_nodes, large_hosts, _HOST_JOIN_KEYS, "left_anti")
        .groupBy("host")
        .agg(template_agg)
    )
    host_templates = materialize(host_templates, f"{folder}/hosts")
    if large_hosts.isEmpty():
        return lookup_join(pages, host_templates, _HOST_JOIN_KEYS)

    @arrow_udf("array<long>")
    def get_leaf_ids(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        """Return the IDs of each page's text leaves.

        Matching on leaves is enough, because every leaf of a template subtree is itself template.
        """
        parse = OutlineParser().read
        outlines = (
            parse(host.as_py(), html.as_py()) for host, html in zip(hosts, htmls)
        )
        leaf_ids = (
            [node_id(e.node, _TEXT) for e in outline.elements if e.texts]
            for outline in outlines
        )
        return pa.array(leaf_ids, pa.list_(pa.int64()), size=len(hosts))

    html = to_valid_utf8("row.html")
    keyed_pages = lookup_join(
        pages, large_hosts, _HOST_JOIN_KEYS, "left_semi"
    ).withColumn("digest", text_digest(html))
    nodes = keyed_pages.select(
        "host", "digest", explode_outer(get_leaf_ids("host", html)).alias("node")
    )
    nodes = lookup_join(
        materialize(nodes, f"{folder}/leaves"),
        template_nodes,
        _NODE_JOIN_KEYS,
        "left_semi",
    )
    page_templates = materialize(
        nodes.groupBy("host", "digest").agg(template_agg), f"{folder}/pages"
    )
    by_page = lookup_join(
        keyed_pages, page_templates, {**_HOST_JOIN_KEYS, "digest": "digest"}
    ).drop("digest")
    by_host = lookup_join(
        lookup_join(pages, large_hosts, _HOST_JOIN_KEYS, "left_anti"),
        host_templates,
        _HOST_JOIN_KEYS,
    )
    return by_host.unionByName(by_page)


def _page_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per page and node, with the hashes of the node's presentation or texts."""
    parse = OutlineParser().read
    for block in (
        batch[block_slice] for batch in batches for block_slice in blocks(batch["html"])
    ):
        rows = [
            (host, *node)
            for host, html in zip(block["host"].to_pylist(), block["html"].to_pylist())
            for node in _iter_outline_nodes(parse(host, html), host)
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_PAGE_NODE_SCHEMA))
        )


def _iter_outline_nodes(outline: Outline, host: str) -> Iterator[tuple]:
    """Yield the ``_PAGE_NODE_SCHEMA`` fields after ``host`` for each node with text in its subtree.

    Each text is hashed with its element's label. The host name is removed first, because templates
    interpolate it.
    """
    longest = max(outline.elements, key=lambda element: sum(map(len, element.texts)))
    children_by_parent: dict[Element | None, list[tuple]] = defaultdict(list)
    for element in reversed(outline.elements):
        children = children_by_parent.pop(element, [])
        if element.texts:
            label_hash = node_id(0, element.label)
            text_hashes = list(
                {node_id(label_hash, text.replace(host, "")) for text in element.texts}
            )
            is_aside = element is not longest and not element.is_content
            children.append(
                (
                    node_id(element.node, _TEXT),
                    element.node,
                    _TEXT,
                    text_hashes,
                    is_aside,
                )
            )
        if children:
            yield from ((*child, 1 / len(children)) for child in children)
            style_hash = node_id(0, "/".join(label for _, _, label, *_ in children))
            parent_id = element.parent and element.parent.node
            children_by_parent[element.parent].append(
                (element.node, parent_id, element.label, [style_hash], False)
            )
    yield from ((*root, 1.0) for root in children_by_parent[None])


def _variant_counts(page_nodes: DataFrame) -> DataFrame:
    """Count the pages per node and variant as ``n``.

    ``pages`` and ``share`` count each page only once per node, however many variants it has.
    """
    is_first_variant = (col("place") == 0).cast("long")
    exploded = page_nodes.select("*", posexplode("variants").alias("place", "variant"))
    return exploded.groupBy(*_NODE_KEY, "variant").agg(
        count("*").alias("n"),
        count_if("is_aside").alias("asides"),
        F.sum(is_first_variant).alias("pages"),
        F.sum(is_first_variant * col("share")).alias("share"),
    )


def _find_cross_host_texts(variants: DataFrame) -> DataFrame:
    """Return the texts found outside the main content on multiple hosts, with their page counts."""
    aggregations = F.sum("asides").alias("everywhere"), (
        F.min("host") < F.max("host")
    ).alias("roams")
    return (
        variants.where("asides > 0")
        .groupBy("variant")
        .agg(*aggregations)
        .where("roams")
        .drop("roams")
    )


def _node_entropies(variants: DataFrame, config: StyleTreeConfig) -> DataFrame:
    """Compute each node's ``pages``, ``variants``, summed ``share`` and ``own`` importance.

    An element's own importance is the entropy of its presentations. A text leaf's is one minus the
    mean entropy of its texts, over the host's pages or the whole corpus, whichever is higher. Both
    are normalized to [0, 1].
    """
    page_cap = lit(config.template_pages)
    nodes = variants.groupBy(*_NODE_KEY).agg(
        F.sum("pages").alias("pages"),
        F.sum("share").alias("share"),
        count("*").alias("variants"),
        F.sum(col("n") * log("n")).alias("concentration"),
        avg(log(least("n", page_cap))).alias("spread"),
        avg(log(least(greatest("n", "everywhere"), page_cap))).alias("corpus_spread"),
    )
    host_entropy = try_divide("spread", log(least("pages", page_cap)))
    content_similarity = greatest(
        host_entropy, try_divide("corpus_spread", log(page_cap))
    )
    presentation_similarity = try_divide("concentration", col("pages") * log("pages"))
    similarity = when(col("label") == _TEXT, content_similarity).otherwise(
        presentation_similarity
    )
    return nodes.select(
        *_NODE_KEY, "pages", "variants", "share", (1 - similarity).alias("own")
    )


def _with_importance(
    nodes: DataFrame, config: StyleTreeConfig, folder: str
) -> DataFrame:
    """Combine each node's own importance with its children's, bottom-up, and flag template nodes.

    The computation uses a noise score, defined as one minus importance. A node's score is its own
    noise times ``1 - weight``, plus each child's score times ``weight`` and the child's mean share
    of the node.
    """
    is_single_page = col("pages") == 1
    attenuation = F.pow(lit(config.attenuation), "variants")
    weight = when(col("label") == _TEXT, 0.0).otherwise(attenuation)
    own_noise = when(is_single_page, 0.0).otherwise((1 - weight) * (1 - col("own")))
    parents = nodes.select("host", "node", (weight / col("pages")).alias("per_share"))
    with_parents = lookup_join(nodes, parents, {**_HOST_JOIN_KEYS, "parent": "node"})
    noise_scores = _compute_subtree_sums(
        with_parents, own_noise, col("share") * col("per_share"), f"{folder}/dullness"
    )
    scored = lookup_join(nodes, noise_scores, _NODE_JOIN_KEYS).withColumn(
        "importance", 1 - col("total")
    )
    scored = materialize(
        scored.select(*_NODE_KEY, "pages", "importance"), f"{folder}/rated"
    )

    is_important = is_single_page | (col("importance") > config.threshold)
    important_counts = _compute_subtree_sums(
        scored, is_important.cast("long"), lit(1), f"{folder}/important"
    )
    with_counts = lookup_join(scored, important_counts, _NODE_JOIN_KEYS)
    return with_counts.withColumn("is_template", col("total") == 0).drop("total")


def _compute_subtree_sums(
    nodes: DataFrame, value: Column, factor: Column, folder: str
) -> DataFrame:
    """Compute each node's ``total``: its ``value`` plus each child's ``total * factor``.

    Uses pointer jumping: in each iteration, a node adds its partial sum to the ancestor in
    ``above`` and then points twice as far up. Trees of depth ``d`` take ``log2(d)`` iterations, and
    no task has to hold a whole tree.
    """
    initial_cols = (
        col("parent").alias("above"),
        value.alias("total"),
        factor.alias("factor"),
    )
    sums = materialize(nodes.select("host", "node", *initial_cols), f"{folder}/1")
    distance = 1
    while not (active := sums.where("above IS NOT NULL")).isEmpty():
        next_hops = active.selectExpr(
            "host", "node", "above AS next", "factor AS next_factor"
        )
        advanced = lookup_join(
            sums, next_hops, {**_HOST_JOIN_KEYS, "above": "node"}
        ).selectExpr(
            "host", "node", "next AS above", "total", "factor * next_factor AS factor"
        )
        contributions = active.selectExpr(
            "host", "above AS node", "total * factor AS total"
        )
        combined = advanced.unionByName(contributions, allowMissingColumns=True)
        aggregated = combined.groupBy("host", "node").agg(
            F.max("above").alias("above"),
            F.sum("total").alias("total"),
            F.max("factor").alias("factor"),
        )
        distance *= 2
        sums = materialize(aggregated, f"{folder}/{distance}")
    return sums.select("host", "node", "total")


def _main_text(
    outline: Outline, template_ids: set[int], trust_markup: bool
) -> tuple[str, int, int]:
    pruned = set()
    for element in outline.elements:
        if element.node in template_ids or element.parent in pruned:
            pruned.add(element)
    pruned.update(e for e in outline.elements if node_id(e.node, _TEXT) in template_ids)

    def get_unmarked_texts(text_blocks: list[tuple[Element, str]]) -> list[str]:
        return [
            text
            for element, text in text_blocks
            if not (trust_markup and element.is_furniture)
        ]

    remaining = [block for block in outline.blocks if block[0] not in pruned]
    if not get_unmarked_texts(remaining):
        remaining = outline.blocks
    main_texts = get_unmarked_texts(remaining)
    return (
        "\n".join(main_texts),
        len(outline.blocks) - len(remaining),
        len(remaining) - len(main_texts),
    )
