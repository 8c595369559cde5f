"""Extract the main text of web pages using a minimum cut on the graph of their text blocks.

A classifier scores each block with its log-odds of being content, which sets its source and sink capacities.
Edges connect adjacent blocks and blocks that share a container. This smooths the labels: a short line between
paragraphs is kept as content, while a long teaser among links is dropped as boilerplate.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, struct, xxhash64

from popatlas.functions.sql import double, literal
from popatlas.kernels.ragged import list_lengths, build_list_array
from popatlas.llm.columns import (
    text_as_bytes,
    map_values,
    quoted,
    unwrap_columns,
    expand_struct,
    wrap_columns,
)
from popatlas.llm.html_blocks import BLOCK_SCHEMA, extract_blocks
from popatlas.llm.min_cut import find_source_side
from popatlas.operators.grouping import aggregate
from popatlas.runtime import repartition_if_small

SAMPLE_PAGES = 2000

# Edge capacities are log-odds scaled by 100 and stored as integers.
NEIGHBOUR_CAPACITY = 400
SIBLING_CAPACITY = 60

# Log-odds contributed by the markup surrounding a block.
REGION_LOG_ODDS = {
    "article": 6.0,
    "unmarked": -2.5,
    "outside": -8.0,
    "furniture": -30.0,
}
CORE_LOG_ODDS = 5.0

# Prior log-odds contributed by each feature of the block itself, before fitting.
TRAIT_LOG_ODDS = {
    "tiny": -1.5,
    "short": -0.7,
    "medium": 0.3,
    "long": 1.2,
    "unlinked": 0.0,
    "linked": -1.5,
    "link": -12.0,
    "heading": 0.5,
    "paragraph": 0.7,
    "item": -0.3,
    "other": -0.3,
}
# Fitting shifts a weight by at most MAX_SHIFT. A feature seen in PRIOR_BLOCKS blocks gets half of its shift.
MAX_SHIFT, PRIOR_BLOCKS = 0.5, 200

_TRAIT_EXPRS = (
    "CASE WHEN length(b.text) < 20 THEN 'tiny' WHEN length(b.text) < 60 THEN 'short' "
    "WHEN length(b.text) < 160 THEN 'medium' ELSE 'long' END",
    "CASE WHEN b.link_chars = 0 OR b.link_chars < 0.3 * length(b.text) THEN 'unlinked' "
    "WHEN b.link_chars < 0.8 * length(b.text) OR b.kind IN ('heading', 'paragraph') THEN 'linked' ELSE 'link' END",
    "b.kind",
)


def fit_block_classifier(
    pages: DataFrame, html_column: str = "html", sample_pages: int = SAMPLE_PAGES
) -> dict[str, float]:
    """Fit the naive Bayes weights of block features to a crawl, using markup as weak labels.

    Blocks in article regions are positive examples and those in boilerplate regions are negative. They come from a
    hash-based sample of at most ``sample_pages`` distinct pages. The weights matter most on pages without such markup.
    """
    fraction = sample_pages / max(pages.count(), 1)
    candidates = pages.selectExpr(f"{text_as_bytes(quoted(html_column))} AS html")
    candidates = candidates.filter(
        f"pmod(xxhash64(html), {2**40}) < {double(fraction * 2**40)}"
    ).distinct()
    sample = (
        candidates.orderBy(xxhash64("html")).limit(sample_pages).repartition("html")
    )
    blocks = sample.select(explode(_parse_html_column()).alias("b")).filter(
        "b.region IN ('article', 'furniture')"
    )
    examples = blocks.selectExpr(
        "b.region = 'article' AS is_content",
        f"explode(array({', '.join(_TRAIT_EXPRS)})) AS trait",
    )
    counts = aggregate(
        examples, ["trait"], "count_if(is_content)", "count_if(NOT is_content)"
    ).collect()

    total_pos, total_neg = (sum(row[column] for row in counts) for column in (1, 2))
    weights = dict(TRAIT_LOG_ODDS)
    for feature, n_pos, n_neg in counts if total_pos and total_neg else ():
        shift = (
            math.log((n_pos + 1) / total_pos * total_neg / (n_neg + 1))
            - weights[feature]
        )
        weights[feature] += (
            max(-MAX_SHIFT, min(MAX_SHIFT, shift))
            * (n_pos + n_neg)
            / (n_pos + n_neg + PRIOR_BLOCKS)
        )
    return weights


def extract_main_text(
    pages: DataFrame,
    weights: Mapping[str, float] = TRAIT_LOG_ODDS,
    html_column: str = "html",
) -> DataFrame:
    """Add or replace ``text`` with all content blocks of the page, one per line, with whitespace collapsed.

    Also adds ``n_blocks`` and ``n_content_blocks``. Each page is processed independently. Null HTML and pages
    without content produce an empty string. Malformed markup is parsed much as a browser would parse it.
    """
    parsed = wrap_columns(
        repartition_if_small(pages), f"{text_as_bytes(quoted(html_column))} AS html"
    ).select("given", _parse_html_column().alias("blocks"))
    log_odds_terms = [
        _lookup_weight("b.region", REGION_LOG_ODDS),
        *(_lookup_weight(expr, weights) for expr in _TRAIT_EXPRS),
    ]
    gain_expr = f"CAST(100 * ({' + '.join(log_odds_terms)} + if(b.in_core, {double(CORE_LOG_ODDS)}, 0)) AS INT)"
    graph_expr = f"transform(blocks, b -> struct({gain_expr} AS gain, b.parent AS parent, b.hops AS hops))"
    labels = map_values(graph_expr, lambda: _label_blocks, "array<boolean>")
    content_expr = "filter(blocks.text, (text, i) -> is_content[i])"
    return unwrap_columns(
        expand_struct(parsed, struct(labels.alias("is_content"))),
        rf"array_join({content_expr}, '\n') AS text",
        "size(blocks) AS n_blocks",
        f"size({content_expr}) AS n_content_blocks",
    )


def _parse_html_column():
    return map_values("html", lambda: _parse_pages, f"array<{BLOCK_SCHEMA}>")


def _lookup_weight(key_expr: str, weights: Mapping[str, float]) -> str:
    return f"map({', '.join(f'{literal(key)}, {double(value)}' for key, value in weights.items())})[{key_expr}]"


def _parse_pages(pages: pa.Array) -> pa.Array:
    fields = {
        "text": pa.string(),
        "link_chars": pa.int32(),
        "kind": pa.string(),
        "region": pa.string(),
    }
    block_type = pa.struct(
        fields | {"in_core": pa.bool_(), "parent": pa.int32(), "hops": pa.int32()}
    )
    return pa.array(
        [
            extract_blocks(html.decode("utf-8-sig", "replace"))
            for html in pages.to_pylist()
        ],
        pa.list_(block_type),
    )


def _label_blocks(graphs: pa.Array) -> pa.Array:
    gains, parents, hops = (
        field.to_numpy().tolist() for field in graphs.flatten().flatten()
    )
    labels = []
    for n_blocks in list_lengths(graphs).tolist():
        offset, last_child, edges = len(labels), {}, []
        for block in range(n_blocks):
            if block:
                edges.append(
                    (block - 1, block, NEIGHBOUR_CAPACITY // (1 + hops[offset + block]))
                )
            if (parent := parents[offset + block]) in last_child:
                edges.append((last_child[parent], block, SIBLING_CAPACITY))
            last_child[parent] = block
        labels += find_source_side(gains[offset : offset + n_blocks], edges)
    return build_list_array(list_lengths(graphs), pa.array(labels, pa.bool_()))
