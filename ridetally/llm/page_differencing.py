"""Extract the main text of web pages by diffing each against the nearest page on the same host.

Pages with similar paths share a template, so each page is paired with a neighbour in (host, path)
order, their lines are aligned, and the common lines are removed. Only line hashes are sorted and
compared, in fixed-size blocks, so very large sites do not cause partition skew.
"""

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    unhex,
)
from xxhash import xxh3_64_intdigest

from ridetally.llm import urls
from ridetally.llm.alignment import find_lcs_indices
from ridetally.llm.batches import (
    Batches,
    Columns,
    map_batches,
    iter_sorted_groups,
    spread,
    iter_text_blocks,
)
from ridetally.llm.html_lines import Role, extract_text_lines
from ridetally.llm.page_partners import (
    Neighbourhood,
    PageRangeSummary,
    find_nearest_distinct_pages,
)
from ridetally.operators.joins import join_lookup
from ridetally.operators.ordering import with_position
from ridetally.runtime import materialize

_OUTLINE_SCHEMA = (
    "capture binary, host string, path string,"
    " hashes array<bigint>, lengths array<int>, roles array<tinyint>"
)
_SHARED_LINES_SCHEMA = "capture binary, shared array<int>"
# Overlap between adjacent blocks, in pages. Lets most pages avoid a cross-block search.
_BLOCK_OVERLAP = 4


def extract_main_text(
    pages: DataFrame, use_markup: bool = True, block_pages: int = 256
) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text` and the number of `shared_lines` removed.

    Diffing alone misses boilerplate that varies between pages, such as adverts and comments, and
    removes paragraphs quoted by both articles. With `use_markup`, prose inside an `<article>` is
    always preserved, and boilerplate identified by the markup is removed after the diff.

    Each page is compared with the neighbour that has the longest common path prefix, with ties
    going to the earlier page. Any number of near-duplicates and other captures of the same URL are
    skipped. Two pages are near-duplicates if each contains nearly all of the other's text. A longer
    page containing nearly all of this page's text may be the same article with additions, so the
    neighbour on the other side is preferred unless it also contains that text.

    No shared lines are removed from a page that is the only one on its host, or whose URL is null
    or has no host. Null HTML produces empty text. Duplicate rows get the same text, empty input
    produces empty output, and other columns are ignored.
    """
    html = coalesce("html", lit(""))
    capture_key = unhex(md5(concat_ws(" ", urls.sort_key("url"), html))).alias(
        "capture"
    )
    keyed_pages = spread(pages).select(
        "page_id", "url", capture_key, html.alias("html")
    )
    url_columns = urls.host("url").alias("host"), urls.path_and_query("url").alias(
        "path"
    )
    with_url_parts = keyed_pages.select("capture", *url_columns, "html")
    outlines = map_batches(
        with_url_parts.filter("host != ''"),
        partial(_build_outlines, use_markup),
        _OUTLINE_SCHEMA,
    )
    deduplicated = outlines.filter(size("hashes") > 0).dropDuplicates(["capture"])
    ordered = with_position(deduplicated, ["host", "path", "capture"])
    # Replicate pages near a block boundary into the adjacent block, as comparison candidates only.
    position = col("position")
    first_block, primary_block, last_block = (
        floor((position + n) / block_pages)
        for n in (-_BLOCK_OVERLAP, 0, _BLOCK_OVERLAP)
    )
    blocks = (
        ordered.withColumn("block", explode(sequence(first_block, last_block)))
        .withColumn("at_home", col("block") == primary_block)
        .repartition("block")
        .sortWithinPartitions("block", "position")
    )
    compared = materialize(
        map_batches(
            blocks, _find_shared_lines, f"position bigint, {_SHARED_LINES_SCHEMA}"
        ),
        "shared",
    )
    shared_lines = compared.filter("shared IS NOT NULL").drop("position")
    unresolved = compared.filter("shared IS NULL").select("position")
    if not unresolved.isEmpty():
        pairs = find_nearest_distinct_pages(
            ordered, unresolved, fan_out=max(block_pages, 2)
        )
        shared_lines = shared_lines.union(
            map_batches(
                _with_candidate_pages(ordered, pairs),
                _find_shared_lines_across_blocks,
                _SHARED_LINES_SCHEMA,
            )
        )
    with_shared_lines = join_lookup(
        keyed_pages, shared_lines, ["capture"], "left"
    ).drop("capture")
    schema = "page_id bigint, url string, text string, shared_lines int"
    return map_batches(
        with_shared_lines, partial(_remove_boilerplate, use_markup), schema
    )


def _build_outlines(use_markup: bool, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for rows, block in iter_text_blocks(batch["html"]):
            pages = [extract_text_lines(html, use_markup) for html in block.to_pylist()]
            yield (
                *batch[rows].columns[:3],
                [
                    [xxh3_64_intdigest(text.encode()) >> 1 for text, _ in lines]
                    for lines in pages
                ],
                [[len(line.text) for line in lines] for lines in pages],
                [[line.role for line in lines] for lines in pages],
            )


def _find_shared_lines(batches: Batches) -> Iterator[Columns]:
    """Yield each page's shared lines, or null if its nearest candidate may be outside its block."""
    for _, block_batches in iter_sorted_groups(batches, "block"):
        pages = {
            page["position"]: page
            for page in pa.Table.from_batches(block_batches).to_pylist()
        }
        neighbourhood, results = (
            Neighbourhood(
                {
                    position: PageRangeSummary.of_page(page)
                    for position, page in pages.items()
                }
            ),
            [],
        )
        for position, page in pages.items():
            if not page["at_home"]:
                continue
            candidate_positions = [
                neighbourhood.skip_repeats(
                    neighbourhood.stretches[position], position + step, step
                )
                for step in (-1, 1)
            ]
            if any(
                pos not in pages and 1 <= pos <= page["group_rows"]
                for pos in candidate_positions
            ):
                results.append((position, page["capture"], None))
            elif shared_indices := _find_template_lines(
                page, [pages[pos] for pos in candidate_positions if pos in pages]
            ):
                results.append((position, page["capture"], shared_indices))
        yield list(zip(*results))


def _with_candidate_pages(pages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the page at each `position` in `pairs`, with its sorted candidates in `others`."""
    outline = struct("position", "host", "path", "hashes", "lengths", "roles").alias(
        "outline"
    )
    outlines = pages.select(col("position").alias("other"), outline)
    candidates = outlines.join(pairs.select("other").distinct(), "other", "semi")
    sorted_outlines = sort_array(collect_list("outline")).alias("others")
    candidates_by_position = (
        join_lookup(pairs, candidates, ["other"])
        .groupBy("position")
        .agg(sorted_outlines)
    )
    return pages.join(candidates_by_position, "position")


def _find_shared_lines_across_blocks(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        pages = (row.as_py() for row in batch.to_struct_array())
        yield batch["capture"], [
            _find_template_lines(page, page["others"]) for page in pages
        ]


def _find_template_lines(page: dict, candidates: list[dict]) -> list[int]:
    """Return the indices of the non-prose lines that a page shares with its nearest candidate."""
    path = page["path"]
    roles = np.array(page["roles"])
    same_host = [other for other in candidates if other["host"] == page["host"]]
    if not same_host:
        return []
    summary = PageRangeSummary.of_page(page)
    non_covering = [
        other
        for other in same_host
        if not PageRangeSummary.of_page(other).covers(summary)
    ]
    nearest = max(
        non_covering or same_host,
        key=lambda other: len(commonprefix([path, other["path"]])),
    )
    shared_indices = find_lcs_indices(
        np.array(page["hashes"]), np.array(nearest["hashes"])
    )
    return shared_indices[roles[shared_indices] != Role.PROSE].tolist()


def _remove_boilerplate(use_markup: bool, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for rows, block in iter_text_blocks(batch["html"]):
            shared_by_page = [
                set(indices or ()) for indices in batch["shared"][rows].to_pylist()
            ]
            texts = []
            for html, shared_indices in zip(block.to_pylist(), shared_by_page):
                lines = enumerate(extract_text_lines(html, use_markup))
                remaining_lines = [
                    line for index, line in lines if index not in shared_indices
                ]
                texts.append(
                    "\n".join(
                        [
                            text
                            for text, role in remaining_lines
                            if role != Role.FURNITURE
                        ]
                    )
                )
            yield batch["page_id"][rows], batch["url"][rows], texts, list(
                map(len, shared_by_page)
            )
