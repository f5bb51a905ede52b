"""Extract articles from web pages by inferring each host's template from equivalence classes.

Based on Arasu and Garcia-Molina (2003). A token is an element or a text block, identified by its
DOM path. Its occurrence vector holds its count on each page of the host. Tokens with the same
vector come from the same part of the template and form an equivalence class. The classes nest, and
the variable content lies in their slots.

Vectors are never materialized. Each is represented by a sum of per-page hashes that is partially
aggregated before the shuffle, so even a host with a third of all pages causes no task skew.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
)

from tripgauge.errors import SettingsError
from tripgauge.llm.markup import hash_int64, parse_page
from tripgauge.llm.page_templates import (
    MARKUP,
    Token,
    TokenClass,
    extract_article_blocks,
    layout_of,
    build_class_tree,
    page_tokens,
)
from tripgauge.llm.shipping import limit_arrow_batch_bytes
from tripgauge.llm.texts import sanitize_text
from tripgauge.operators.lookups import lookup_join
from tripgauge.sources.scratch import checkpoint

_PAGES_PER_BATCH = 500
_PAGE_FIELDS = "token parent kind position count prose page content layout".split()
# Sentinel for all of a host's layouts combined. Real layout hashes are never negative.
_HOST_WIDE_LAYOUT = -1


def infer_templates(
    pages: DataFrame, min_contents: int = 3, min_support: float = 0.05
) -> DataFrame:
    """Infer a JSON ``template`` per ``host`` and ``layout`` from all rows of ``url`` and ``html``.

    Each layout's template is inferred from its own pages, however small their share of the host.
    Layout -1 is inferred from all of the host's pages, as a fallback for layouts with no template.

    An equivalence class is kept if it includes markup, occurs on at least a ``min_support`` fraction
    of its layout's pages, and those pages have at least ``min_contents`` distinct texts, so that
    duplicates of one page do not form a template. The support threshold also caps a template's size
    at ``1 / min_support`` times the token count of an average page.
    """
    if not (0 < min_support <= 1 and 1 <= min_contents <= 32):
        raise SettingsError(
            "min_support must be above 0 and at most 1, min_contents from 1 to 32"
        )
    limit_arrow_batch_bytes()
    host_pages = pages.select(_url_host(), sanitize_text("html").alias("html")).filter(
        isnotnull("host")
    )
    schema = ", ".join(["host string", *(f"{name} long" for name in _PAGE_FIELDS)])
    token_stats = (
        host_pages.mapInArrow(_tokenize_pages, schema)
        .withColumn("layout", explode(array("layout", lit(_HOST_WIDE_LAYOUT))))
        .groupBy("host", "layout", "token", "parent", "kind")
        .agg(
            F.sum(F.hash("page", "count")).alias("vector"),
            count("*").alias("pages"),
            F.sum("prose").alias("prose"),
            F.min("position").alias("earliest"),
            avg("position").alias("mean_position"),
            F.max("position").alias("latest"),
            expr("bit_count(bit_or(shiftleft(1L, int(content & 63))))").alias(
                "contents"
            ),
        )
        .filter(col("contents") >= min_contents)
    )
    # All tokens of a class occur together on a page, which bounds the size of the collected list.
    token_classes = checkpoint(
        token_stats.groupBy(_template_key(), "vector", "pages")
        .agg(
            collect_list(struct(*Token._fields)).alias("tokens"),
            F.min("kind").alias("kind"),
        )
        .filter(col("kind") <= MARKUP)
    )

    @arrow_udf("string")
    def build_template_json(scopes: pa.Array) -> pa.Array:
        parsed = (
            [[Token(**token) for token in tokens] for tokens in scope.as_py()]
            for scope in scopes
        )
        return pa.array(
            [json.dumps(build_class_tree(classes)) for classes in parsed], pa.string()
        )

    # The root element's class occurs on every page, so the maximum is the scope's page count.
    page_counts = token_classes.groupBy("scope").agg(F.max("pages").alias("count"))
    return (
        lookup_join(token_classes, page_counts, "scope", "inner")
        .filter(col("pages") >= min_support * col("count"))
        .groupBy("scope")
        .agg(build_template_json(collect_list("tokens")).alias("template"))
        .select("scope.*", "template")
    )


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``blocks``, its article text in document order.

    Character references are decoded and whitespace is collapsed. Menus, ads and comments vary
    between pages just as articles do, so they are detected by their markup or by being outside the
    main slot. Null html yields no blocks. If the url is null or the host has too few distinct pages,
    extraction uses only the page's own structure. By default, ``templates`` are inferred from
    ``pages``.
    """
    templates = checkpoint(infer_templates(pages) if templates is None else templates)

    @arrow_udf("long")
    def hash_layouts(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (layout_of(parse_page(html.as_py())) for html in htmls), pa.int64()
        )

    @arrow_udf("array<string>")
    def extract_blocks(htmls: pa.Array, template_json: pa.Array) -> pa.Array:
        encoded = template_json.fill_null("[]").dictionary_encode()
        decoded = map(json.loads, encoded.dictionary.to_pylist())
        distinct_templates = [
            [TokenClass(*fields) for fields in classes] for classes in decoded
        ]
        articles = (
            extract_article_blocks(parse_page(html.as_py()), distinct_templates[index])
            for html, index in zip(htmls, encoded.indices.to_pylist())
        )
        return pa.array(articles, pa.list_(pa.string()))

    limit_arrow_batch_bytes()
    is_host_wide = col("layout") == _HOST_WIDE_LAYOUT
    template = nullif("template", lit("[]"))
    host_templates = templates.filter(is_host_wide).select(
        "host", template.alias("general")
    )
    layout_templates = templates.filter(~is_host_wide).select(
        _template_key(), template.alias("own")
    )
    host_pages = lookup_join(
        pages.select("page_id", "url", "html", _url_host()), host_templates, "host"
    )
    keyed_pages = host_pages.withColumn(
        "layout", hash_layouts(sanitize_text("html"))
    ).select("*", _template_key())
    blocks = extract_blocks(sanitize_text("html"), coalesce("own", "general"))
    return lookup_join(keyed_pages, layout_templates, "scope").select(
        "page_id", "url", blocks.alias("blocks")
    )


def _template_key() -> Column:
    return struct("host", "layout").alias("scope")


def _url_host() -> Column:
    hostname = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    return nullif(lower(hostname), lit("")).alias("host")


def _tokenize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            chunk, rows, page_indices = batch.slice(start, _PAGES_PER_BATCH), [], []
            for page_index, html in enumerate(chunk["html"].to_pylist()):
                page = parse_page(html)
                content = " ".join(
                    block.text for block in page.blocks if not block.element.furniture
                )
                hashes, tokens = [
                    hash_int64(html),
                    hash_int64(content),
                    layout_of(page),
                ], page_tokens(page)
                rows += [token + hashes for token in tokens]
                page_indices += [page_index] * len(tokens)
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.record_batch(
                [chunk["host"].take(page_indices), *columns], ["host", *_PAGE_FIELDS]
            )
