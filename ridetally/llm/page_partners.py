"""Find each page's nearest neighbours in URL order, skipping duplicates.

A duplicate is a near-identical page or another capture of the same URL. Runs of duplicates can be
arbitrarily long, so page ranges are summarised in a segment tree. A search skips a range if its
summary proves that it contains only duplicates, and descends into it otherwise.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, floor, lit, struct

from ridetally.llm.batches import Batches, Columns, map_batches, iter_sorted_groups
from ridetally.llm.html_lines import Role
from ridetally.operators.joins import join_lookup
from ridetally.runtime import materialize

# Two pages are near-duplicates if each shares more than this fraction of its characters.
_DUPLICATE_THRESHOLD = 0.95

_NODE_SCHEMA = (
    "level int, index bigint, host string, path string,"
    " lines map<bigint, bigint>, text map<bigint, bigint>, size bigint"
)
# Search state: the query page, direction and next node to visit. A negative level means finished.
_SEARCH_SCHEMA = f"position bigint, step int, {_NODE_SCHEMA}"


class PageRangeSummary(NamedTuple):
    """The content common to a range of pages, and the `size` of the longest page's text.

    `lines` maps line hashes to character counts. `text` does the same, excluding boilerplate.
    """

    host: str | None
    path: str | None
    lines: Counter
    text: Counter
    size: int

    @classmethod
    def of_page(cls, page: dict) -> Self:
        """Build the summary of a single page from its outline."""
        lines, text = Counter(), Counter()
        for line_hash, length, role in zip(
            page["hashes"], page["lengths"], page["roles"]
        ):
            lines[line_hash] += length
            if role != Role.FURNITURE:
                text[line_hash] += length
        return cls(page["host"], page["path"], lines, text, text.total())

    @classmethod
    def of_row(cls, row: dict) -> Self:
        """Read the summary stored in a node or search row."""
        lines = Counter(dict(row["lines"]))
        text = Counter(dict(row["text"]))
        return cls(row["host"], row["path"], lines, text, row["size"])

    def joined(self, other: Self) -> Self:
        """Merge two summaries into one that describes both ranges."""
        host = self.host if self.host == other.host else None
        path = self.path if self.path == other.path else None
        size = max(self.size, other.size)
        return PageRangeSummary(
            host, path, self.lines & other.lines, self.text & other.text, size
        )

    def repeats(self, page: Self) -> bool:
        """Return whether all pages in this range provably duplicate `page` by URL or content."""
        if self.host != page.host:
            return False
        return self.path == page.path or (self.covers(page) and page.covers(self))

    def covers(self, other: Self) -> bool:
        """Return whether every page provably contains nearly all text of each page in `other`."""
        return (other.text & self.lines).total() > _DUPLICATE_THRESHOLD * other.size


class Neighbourhood:
    """Summaries of consecutive page ranges, keyed by index."""

    def __init__(self, summaries: dict[int, PageRangeSummary]):
        self.stretches = summaries
        self._whole = reduce(PageRangeSummary.joined, summaries.values())
        self._beyond = {-1: min(summaries) - 1, 1: max(summaries) + 1}

    def skip_repeats(self, page: PageRangeSummary, index: int, step: int) -> int:
        """Advance `index` until it is out of bounds or may contain a non-duplicate of `page`."""
        if self._whole.repeats(page):
            return self._beyond[step]
        while index in self.stretches and self.stretches[index].repeats(page):
            index += step
        return index


def find_nearest_distinct_pages(
    pages: DataFrame, query_positions: DataFrame, fan_out: int
) -> DataFrame:
    """Pair each query `position` with the nearest non-duplicate on each side, as `other`.

    `pages` must contain outlines with consecutive `position` values. The matched page may be on a
    different host. A side with only duplicates up to the end of the table produces no row.
    """
    nodes = _build_segment_tree(pages, fan_out)
    join_keys = ["level", "parent"]
    parent = floor(col("index") / fan_out).alias("parent")
    searches = (
        nodes.filter("level = 0")
        .withColumn("position", col("index"))
        .join(query_positions, "position", "semi")
        .withColumn("step", explode(lit([-1, 1])))
        .withColumn("index", col("position") + col("step"))
    )
    children = nodes.select("level", parent, struct(*nodes.columns).alias("node"))
    matches = searches.select("position", "index").limit(0)
    while not searches.isEmpty():
        # Also group by starting block, so a long run of duplicates cannot produce one huge row.
        origin_block = floor(col("position") / fan_out).alias("home")
        grouped_searches = searches.groupBy("level", parent, origin_block).agg(
            collect_list(struct(*searches.columns)).alias("searches")
        )
        active_nodes = children.join(
            searches.select("level", parent).distinct(), join_keys, "semi"
        )
        siblings = active_nodes.groupBy(*join_keys).agg(
            collect_list("node").alias("nodes")
        )
        search_groups = join_lookup(grouped_searches, siblings, join_keys)
        advanced = materialize(
            map_batches(
                search_groups, partial(_advance_searches, fan_out), _SEARCH_SCHEMA
            ),
            "searches",
        )
        matches = matches.union(
            advanced.filter("level < 0").select("position", "index")
        )
        searches = advanced.filter("level >= 0")
    return matches.withColumnRenamed("index", "other")


def _build_segment_tree(pages: DataFrame, fan_out: int) -> DataFrame:
    """Build a tree with one leaf per page at level 0 and up to `fan_out` children per parent."""
    nodes = level_nodes = materialize(
        map_batches(pages, _leaves, _NODE_SCHEMA), "stretches"
    )
    max_index = level_nodes.count()
    while max_index := max_index // fan_out:
        children = level_nodes.withColumn("parent", floor(col("index") / fan_out))
        children = children.repartition("parent").sortWithinPartitions("parent")
        level_nodes = materialize(
            map_batches(children, _merge_child_nodes, _NODE_SCHEMA), "stretches"
        )
        nodes = nodes.union(level_nodes)
    return nodes


def _leaves(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            pages = batch.slice(start, 256).to_pylist()
            yield list(
                zip(
                    *[
                        (0, page["position"], *PageRangeSummary.of_page(page))
                        for page in pages
                    ]
                )
            )


def _merge_child_nodes(batches: Batches) -> Iterator[Columns]:
    for (level, parent), child_batches in iter_sorted_groups(
        batches, "level", "parent"
    ):
        children = map(
            PageRangeSummary.of_row, pa.Table.from_batches(child_batches).to_pylist()
        )
        yield [
            [value]
            for value in (level + 1, parent, *reduce(PageRangeSummary.joined, children))
        ]


def _advance_searches(fan_out: int, batches: Batches) -> Iterator[Columns]:
    """Descend each search into the first sibling that may hold a match, or ascend if none does."""
    for batch in batches:
        for row_index in range(len(batch)):
            (group,), advanced = batch.slice(row_index, 1).to_pylist(), []
            level, parent = group["level"], group["parent"]
            siblings = Neighbourhood(
                {
                    node["index"]: PageRangeSummary.of_row(node)
                    for node in group["nodes"]
                }
            )
            for search in group["searches"]:
                page = PageRangeSummary.of_row(search)
                step = search["step"]
                index = siblings.skip_repeats(page, search["index"], step)
                if index in siblings.stretches:
                    child = (
                        index * fan_out + (fan_out - 1) * (step < 0) if level else index
                    )
                    advanced.append((search["position"], step, level - 1, child, *page))
                elif index // fan_out != parent:
                    advanced.append(
                        (search["position"], step, level + 1, parent + step, *page)
                    )
            yield list(zip(*advanced))
