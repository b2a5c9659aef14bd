"""Main text extraction from web pages by per-site template inference (Arasu and Garcia-Molina, 2003).

A token's *occurrence vector* holds its count on each page of a host. Tokens generated by the same part of a template
have equal vectors and form an *equivalence class*. A class is valid if its tokens always appear in the same order and
each repetition lies within a single gap of the enclosing classes. The nested valid classes make up the template. The
template's own text is boilerplate, and the article is in one of its slots.

A host's pages are never collected in one place: vectors are compared by a hash that is aggregated page by page.
"""

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spanledger.llm.batches import map_texts, iter_text_slices
from spanledger.llm.html_slots import (
    TemplateToken,
    extract_article_text,
    count_prose_by_slot,
)
from spanledger.llm.html_tokens import Page, is_text
from spanledger.llm.url_filter import url_host
from spanledger.operators.joins import join_lookup
from spanledger.operators.ranking import first_per_key
from spanledger.sources.workspace import scratch_folder, stage, create_staging_dir

# Minimum support for a class, as a count of distinct pages and as a fraction of its host's pages. The fraction bounds
# template size: at 0.2, a template has at most five times as many distinct tokens as an average page.
MIN_PAGES = 4
MIN_PAGE_SHARE = 0.2

# A class must have the same order and parent on this fraction of its pages, which tolerates some malformed pages.
_MIN_AGREEMENT = 0.9

_TOKEN_TYPE = pa.struct({"role": pa.int64(), "times": pa.int32(), "prose": pa.int64()})
_OUTLINE_TYPE = pa.struct(
    {"roles": pa.list_(pa.int64()), "tokens": pa.list_(_TOKEN_TYPE)}
)
_PLACEMENTS_TYPE = pa.list_(
    pa.struct({"class_id": pa.int64(), "parent_id": pa.int64(), "order": pa.int64()})
)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract articles from ``pages`` (``page_id``, ``url``, ``html``), returning ``page_id``, ``url`` and ``text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by blank lines.
    Null or empty HTML produces empty text. Pages without a host, or whose host has too few pages for a template,
    fall back to their own markup. Null ids and duplicate rows pass through, other columns are ignored, and empty
    input returns no rows. ``templates`` may come from running ``infer_templates`` on an earlier crawl.
    """
    templates = infer_templates(pages) if templates is None else templates
    host_templates = stage(
        templates.groupBy("host").agg(
            F.flatten(F.collect_list("tokens")).alias("template")
        )
    )
    with_host = pages.select("page_id", "url", "html", url_host("url").alias("host"))
    text = F.arrow_udf(_extract_text_batch, "string")(
        "html", "template.role", "template.times", "template.prose"
    )
    return join_lookup(with_host, host_templates, ["host"]).select(
        "page_id", "url", text.alias("text")
    )


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_page_share: float = MIN_PAGE_SHARE
) -> DataFrame:
    """Return one row per valid template class: ``host``, ``class_id``, ``parent_id``, ``support`` and ``tokens``.

    Pages with identical tokens are deduplicated. Recurring text with no markup of its own is treated as content
    and excluded from the template.
    """
    result_folder = create_staging_dir(pages.sparkSession)
    with scratch_folder(pages.sparkSession):
        with_host = pages.select(url_host("url").alias("host"), "html").where(
            "host != ''"
        )
        parsed = with_host.select(
            "host", map_texts(_build_outlines, _OUTLINE_TYPE, "html").alias("own")
        ).select("host", "own.*")
        outlines = stage(
            first_per_key(
                parsed.withColumn("page", F.xxhash64("roles")),
                ["host", "page"],
                ["tokens"],
            )
        )
        classes = stage(_find_equivalence_classes(outlines, min_pages, min_page_share))
        return stage(_filter_valid_classes(outlines, classes), result_folder)


def _build_outlines(pages: list[str]) -> list[tuple]:
    def build_outline(page: Page) -> tuple:
        prose = count_prose_by_slot(page)
        return page.roles, [
            (role, count, prose.get(role, 0))
            for role, count in Counter(page.roles).items()
        ]

    return [build_outline(Page(html)) for html in pages]


def _find_equivalence_classes(
    outlines: DataFrame, min_pages: int, min_page_share: float
) -> DataFrame:
    occurrences = outlines.select("host", "page", F.inline("tokens"))
    # A token that occurs exactly n times on every page containing it is treated as n tokens that each occur once.
    has_fixed_count = F.min("times") == F.max("times")
    tokens = occurrences.groupBy("host", "role").agg(
        F.when(has_fixed_count, F.bit_xor("page"))
        .otherwise(F.bit_xor(F.xxhash64("page", "times")))
        .alias("vector"),
        F.count("*").alias("support"),
        F.when(has_fixed_count, F.max("times")).otherwise(0).alias("times"),
        (F.sum("prose") / F.sum("times")).alias("prose"),
    )
    page_counts = outlines.groupBy("host").agg(F.count("*").alias("pages"))
    recurring = join_lookup(
        tokens.where(F.col("support") >= min_pages),
        page_counts,
        ["host"],
        like=outlines,
    )
    frequent = recurring.where(F.col("support") >= min_page_share * F.col("pages"))
    class_tokens = F.sort_array(
        F.collect_list(F.struct("role", "times", "prose"))
    ).alias("tokens")
    classes = frequent.groupBy("host", "vector", "support").agg(
        F.min("role").alias("class_id"), class_tokens
    )
    return classes.where(F.exists("tokens.role", lambda role: ~is_text(role))).drop(
        "vector"
    )


def _filter_valid_classes(outlines: DataFrame, classes: DataFrame) -> DataFrame:
    repetition_roles = F.expr(
        "flatten(transform(tokens, token -> array_repeat(token.role, greatest(token.times, 1))))"
    )
    host_classes = classes.groupBy("host").agg(
        F.collect_list(repetition_roles).alias("classes")
    )
    with_classes = join_lookup(
        outlines.select("host", "roles"), host_classes, ["host"], "inner"
    )
    placements = F.arrow_udf(
        _find_placements_batch, from_arrow_type(_PLACEMENTS_TYPE)
    ).asNondeterministic()("roles", "classes")
    placement_counts = (
        with_classes.select("host", F.inline(placements))
        .groupBy("host", "class_id", "parent_id", "order")
        .count()
    )
    most_common = placement_counts.groupBy("host", "class_id").agg(
        F.max(F.struct("count", "parent_id")).alias("usual")
    )
    valid_classes = classes.join(most_common, ["host", "class_id"]).where(
        F.col("usual.count") >= _MIN_AGREEMENT * F.col("support")
    )
    return valid_classes.select(
        "host", "class_id", "usual.parent_id", "support", "tokens"
    )


def _find_placements_batch(roles: pa.Array, classes: pa.Array) -> pa.Array:
    pages = zip(roles, classes)
    return pa.array(
        [
            list(
                find_class_nesting(
                    _list_scalar_to_list(page_roles),
                    [*map(_list_scalar_to_list, host_classes)],
                )
            )
            for page_roles, host_classes in pages
        ],
        _PLACEMENTS_TYPE,
    )


def _list_scalar_to_list(row: pa.ListScalar) -> list:
    return row.values.to_numpy().tolist() if row.is_valid else []


def find_class_nesting(
    roles: list[int], classes: list[list[int]]
) -> Iterator[tuple[int, int | None, int]]:
    """Yield (class id, parent id, token order hash) for each class that is consistently ordered and nested on a page.

    Each class is given as the roles of one repetition, and its id is the smallest role. Classes are processed from
    outermost to innermost, and any class that interleaves with an already accepted one is skipped.
    """
    class_by_role = {
        role: min(class_roles) for class_roles in classes for role in class_roles
    }
    class_sizes = {min(class_roles): len(class_roles) for class_roles in classes}
    positions_by_class = defaultdict(list)
    for position, role in enumerate(roles):
        if role in class_by_role:
            positions_by_class[class_by_role[role]].append(position)

    enclosing_class_after: dict[int, int | None] = {-1: None}
    for class_id, positions in positions_by_class.items():
        boundaries, repetitions = sorted(enclosing_class_after), list(
            batched(positions, class_sizes[class_id])
        )
        orders = {
            tuple(roles[position] for position in repetition)
            for repetition in repetitions
        }
        gaps = [
            (bisect(boundaries, repetition[0]), bisect(boundaries, repetition[-1]))
            for repetition in repetitions
        ]
        parents = {enclosing_class_after[boundaries[first - 1]] for first, _ in gaps}
        if len(orders) == len(parents) == 1 and all(
            first == last for first, last in gaps
        ):
            parent_id = parents.pop()
            enclosing_class_after |= dict.fromkeys(positions, class_id) | {
                repetition[-1]: parent_id for repetition in repetitions
            }
            yield class_id, parent_id, hash(orders.pop())


def _extract_text_batch(
    pages: pa.Array, roles: pa.Array, times: pa.Array, prose: pa.Array
) -> pa.Array:
    def extract_text(html: str, *template: pa.ListScalar) -> str:
        template_roles, *token_fields = map(_list_scalar_to_list, template)
        return extract_article_text(
            Page(html), dict(zip(template_roles, map(TemplateToken, *token_fields)))
        )

    text_chunks = (
        map(extract_text, htmls, roles[row_slice], times[row_slice], prose[row_slice])
        for row_slice, htmls in iter_text_slices(pages)
    )
    return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in text_chunks])
