"""Extract the main text of web pages by diffing each page against its nearest neighbour on the host.

Pages with adjacent URL paths are built from the same template. The text lines of two such pages are
aligned by their longest common subsequence, and the shared lines are removed. Diffing duplicates
reveals no template, so all pages in a run of near-duplicates are diffed against the nearest page
outside the run. Near-duplicates are detected from their unshared content only, so template size
does not affect the result. If a page shares most of its text with its neighbour, other pages on the
host are used to distinguish template from a duplicated article.

Semantic markup handles the two cases that a diff cannot. Boilerplate that varies between pages,
such as adverts and reader comments, is removed if it is marked up as such. Paragraphs inside an
``<article>`` are kept even if the neighbour also quotes them.

Only hashes are sorted and paired. The text is joined to the template flags once, at the end.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, spark_partition_id

from courtcast.functions import to_aliased_columns
from courtcast.llm.markup import Block, text_blocks
from courtcast.llm.text import make_text_udf
from courtcast.session import written

# Size of the bottom-k sketch of a line's bigram hashes. Changing a word replaces at most two of them.
SKETCH_SIZE = 8

# The page, the neighbour it is diffed against, and one other page.
_MIN_PAGES_FOR_TEMPLATE_CHECK = 3

# In scripts that are written without spaces, each character counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = re.compile(
    rf"[^\W{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
)

_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_OUTLINE_SCHEMA = """STRUCT<lines: ARRAY<INT>, content: ARRAY<INT>, stays: ARRAY<BOOLEAN>,
    undeclared: ARRAY<INT>, sketches: ARRAY<ARRAY<INT>>>"""
_DIFF_SCHEMA = (
    "STRUCT<template: ARRAY<BOOLEAN>, own_content: BIGINT, doubtful: BOOLEAN>"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row, with a blank line between blocks.

    ``n_template_lines`` counts the lines removed by the diff. Null HTML is treated as empty and
    yields empty text. Pages with no URL, or whose only neighbours are near-duplicates, are cleaned
    using markup alone. Duplicate rows get the same result, and ids may be null.
    """
    keyed_pages = pages.selectExpr(
        "struct(page_id, xxhash64(url, html) AS version) AS page",
        "url",
        "make_valid_utf8(coalesce(html, '')) AS html",
    )
    outlines = keyed_pages.select(
        "page",
        *to_aliased_columns(
            host=f"nullif(lower(regexp_extract(trim(url), r'{_URL_PATTERN}', 1)), '')",
            path=f"regexp_extract(trim(url), r'{_URL_PATTERN}', 2)",
        ),
        make_text_udf(_build_outlines, _OUTLINE_SCHEMA)("html").alias("outline"),
    )
    marked_pages = _mark_duplicate_run_boundaries(
        _partition_pages_by_path(written(outlines.filter("host IS NOT NULL")))
    )
    template_flags = _refine_template_flags(
        _flag_template_lines(marked_pages), marked_pages
    )
    content_col = make_text_udf(_extract_content_lines, "ARRAY<STRING>")("html").alias(
        "content"
    )
    main_lines_expr = (
        "filter(content, (line, number) -> get(template, number) IS NOT TRUE)"
    )
    return (
        keyed_pages.select("page", "url", content_col)
        .join(template_flags, "page", "left")
        .selectExpr(
            "page.page_id",
            "url",
            rf"array_join({main_lines_expr}, '\n\n') AS text",
            "bigint(coalesce(array_size(filter(template, line -> line)), 0)) AS n_template_lines",
        )
    )


def _build_outlines(pages: pa.Array) -> pa.Array:
    """Compute each line's hash, content length, and whether it is kept even when shared.

    A diff can only remove ``undeclared`` lines, so sketches are skipped for pages that have none.
    """

    def build_outline(blocks: list[Block]) -> dict:
        line_hashes = [zlib.crc32(block.text.encode()) - 2**31 for block in blocks]
        content = ["" if b.furniture or b.linked else b.text for b in blocks]
        is_protected = [
            b.article_prose and not b.furniture and not b.linked for b in blocks
        ]
        undeclared_hashes = [
            line_hashes[i]
            for i, b in enumerate(blocks)
            if not b.furniture and not is_protected[i]
        ]
        return {
            "lines": line_hashes,
            "content": list(map(len, content)),
            "stays": is_protected,
            "undeclared": undeclared_hashes,
            "sketches": (
                list(map(_compute_line_sketch, content)) if undeclared_hashes else []
            ),
        }

    return pa.array([build_outline(text_blocks(page)) for page in pages.to_pylist()])


def _compute_line_sketch(line: str) -> list[int]:
    words = ["", *(_WORD_PATTERN.findall(line) or [line]), ""] if line else []
    bigram_hashes = {
        zlib.crc32(" ".join(bigram).encode()) for bigram in pairwise(words)
    }
    return [bigram_hash - 2**31 for bigram_hash in sorted(bigram_hashes)[:SKETCH_SIZE]]


def _extract_content_lines(pages: pa.Array) -> pa.Array:
    """Return the text of each line, or null for lines marked up as boilerplate."""
    page_blocks = map(text_blocks, pages.to_pylist())
    return pa.array(
        [[None if b.furniture else b.text for b in blocks] for blocks in page_blocks]
    )


def _partition_pages_by_path(outlines: DataFrame) -> DataFrame:
    """Range-partition the non-empty pages by host and path, and deduplicate them.

    ``own`` holds the page, and ``slice`` its partition id, which increases in path order.
    """
    return written(
        outlines.filter("size(outline.lines) > 0")
        .repartitionByRange("host", "path", "page")
        .withColumn("slice", spark_partition_id())
        .dropDuplicates(["host", "path", "page"])
        .selectExpr("host", "slice", "struct(path, page, outline.*) AS own")
    )


def _with_neighbours(
    pages: DataFrame, prev_condition: str = "true", next_condition: str = "true"
) -> DataFrame:
    """Add ``before`` and ``after``, the nearest pages on the same host that meet each condition.

    A host may span many partitions. Each partition is therefore padded with the last matching page
    of all preceding partitions and the first matching page of all following ones.
    """
    prev_expr = f"if({prev_condition}, own, NULL)"
    next_expr = f"if({next_condition}, own, NULL)"
    host_window = "IGNORE NULLS OVER (PARTITION BY host ORDER BY slice)"
    boundary_pages = (
        pages.groupBy("host", "slice")
        .agg(*to_aliased_columns(first=f"min({next_expr})", last=f"max({prev_expr})"))
        .selectExpr(
            "host",
            "slice",
            f"array(lag(last) {host_window}, lead(first) {host_window}) AS ends",
        )
        .selectExpr(
            "host", "slice", "explode(array_compact(ends)) AS own", "true AS borrowed"
        )
    )
    path_window = (
        "IGNORE NULLS OVER (PARTITION BY host, slice ORDER BY own.path, own.page)"
    )
    return (
        pages.unionByName(boundary_pages, allowMissingColumns=True)
        .select(
            "*",
            *to_aliased_columns(
                before=f"lag({prev_expr}) {path_window}",
                after=f"lead({next_expr}) {path_window}",
            ),
        )
        .filter("borrowed IS NULL")
    )


def _mark_duplicate_run_boundaries(pages: DataFrame) -> DataFrame:
    """Set ``opens`` on the first page and ``closes`` on the last of each run of adjacent near-duplicates.

    The value is the length of the path prefix shared with the adjacent page outside the run.
    """

    def get_boundary_marker(left: dict | None, right: dict | None) -> int | None:
        if left is None or right is None:
            return 0
        if _are_near_duplicates(left, right):
            return None
        return len(commonprefix([left["path"], right["path"]]))

    @arrow_udf("ARRAY<INT>")
    def compute_boundary_markers(
        prev_pages: pa.Array, current_pages: pa.Array, next_pages: pa.Array
    ) -> pa.Array:
        markers = [
            [get_boundary_marker(a, b), get_boundary_marker(b, c)]
            for a, b, c in _iter_rows(prev_pages, current_pages, next_pages)
        ]
        return pa.array(markers, pa.list_(pa.int32()))

    marked_pages = _with_neighbours(pages).withColumn(
        "marks", compute_boundary_markers("before", "own", "after")
    )
    page_col = (
        col("own")
        .withField("opens", marked_pages.marks[0])
        .withField("closes", marked_pages.marks[1])
    )
    return written(marked_pages.select("host", "slice", page_col.alias("own")))


def _are_near_duplicates(a: dict, b: dict) -> bool:
    """Return whether the unshared content, if any, is mostly edited versions of the other page's lines."""
    if not any(a["content"] + b["content"]):
        return a["lines"] == b["lines"]
    only_a = _get_unshared_content(a, b)
    only_b = _get_unshared_content(b, a)
    edited_chars = 0
    for lines, other_lines in (only_a, only_b), (only_b, only_a):
        other_hashes = {
            bigram_hash for _, sketch in other_lines for bigram_hash in sketch
        }
        edited_chars += sum(
            length
            for length, sketch in lines
            if 2 * len(sketch & other_hashes) >= len(sketch) > 0
        )
    return 2 * edited_chars >= sum(length for length, _ in only_a + only_b)


def _get_unshared_content(page: dict, other_page: dict) -> list[tuple[int, set[int]]]:
    """Return the length and sketch of each content line that is missing from the other page."""
    other_hashes = set(other_page["lines"])
    return [
        (length, set(page["sketches"] and page["sketches"][i]))
        for i, length in enumerate(page["content"])
        if length and page["lines"][i] not in other_hashes
    ]


def _flag_template_lines(marked_pages: DataFrame) -> DataFrame:
    """Flag as ``template`` the lines that a page shares with the nearest page outside its run.

    ``own_content`` counts the unshared characters. A page is ``doubtful`` if the diff would remove
    more content characters than that.
    """

    def diff_page(page: dict, other_lines: list[int]) -> dict:
        shared_indices = set(longest_common_subsequence(page["lines"], other_lines))
        is_template = [
            i in shared_indices and not is_protected
            for i, is_protected in enumerate(page["stays"])
        ]
        unshared_chars = sum(
            length
            for i, length in enumerate(page["content"])
            if i not in shared_indices
        )
        is_ambiguous = sum(compress(page["content"], is_template)) > unshared_chars
        return {
            "template": is_template,
            "own_content": unshared_chars,
            "doubtful": is_ambiguous,
        }

    @arrow_udf(_DIFF_SCHEMA)
    def diff_pages(pages: pa.Array, neighbour_lines: pa.Array) -> pa.Array:
        return pa.array([diff_page(*row) for row in _iter_rows(pages, neighbour_lines)])

    marked_pages = marked_pages.withColumn(
        "own", col("own").dropFields("undeclared", "sketches")
    )
    paired_pages = _with_neighbours(
        marked_pages, "own.closes IS NOT NULL", "own.opens IS NOT NULL"
    )
    nearest_lines_col = expr(
        "if(before IS NULL OR after.opens > before.closes, after.lines, before.lines)"
    )
    ambiguous_lines_expr = (
        "if(found.doubtful, arrays_zip(own.lines, own.content, found.template), NULL)"
    )
    return written(
        paired_pages.filter(nearest_lines_col.isNotNull())
        .withColumn("found", diff_pages("own", nearest_lines_col))
        .select(
            "host",
            "own.page",
            "found.*",
            *to_aliased_columns(lines=ambiguous_lines_expr),
        )
    )


def _refine_template_flags(page_diffs: DataFrame, marked_pages: DataFrame) -> DataFrame:
    """Return the final ``template`` flags for each ``page`` that has lines to remove.

    On a ``doubtful`` page, a shared line is template if it also appears on a third distinct page of
    the host. The remaining shared lines are treated as a duplicated article if they are longer than
    the page's unshared content, and otherwise as the template of a two-page section. If the host
    has no third page, the diff result is unchanged.
    """
    representative_pages = marked_pages.filter("own.opens IS NOT NULL").select(
        "host",
        "own.undeclared",
        *to_aliased_columns(
            text="xxhash64(filter(own.lines, (line, n) -> own.content[n] > 0))"
        ),
    )

    def find_frequent_keys(df: DataFrame, *keys: str) -> DataFrame:
        agg_cols = to_aliased_columns(
            further=f"count(DISTINCT text) >= {_MIN_PAGES_FOR_TEMPLATE_CHECK}"
        )
        return written(df.groupBy(*keys).agg(*agg_cols).filter("further"))

    eligible_hosts = find_frequent_keys(representative_pages, "host").withColumnRenamed(
        "further", "has_further"
    )
    frequent_lines = find_frequent_keys(
        representative_pages.withColumn("line", explode("undeclared")), "host", "line"
    )
    template_expr = (
        "transform(flags, line -> line.template AND coalesce(line.further, NOT copied))"
    )
    refined_flags = (
        page_diffs.selectExpr(
            "host", "page", "own_content", "posexplode(lines) AS (number, at)"
        )
        .withColumn("line", col("at.lines"))
        .join(frequent_lines, ["host", "line"], "left")
        .groupBy("host", "page", "own_content")
        .agg(
            *to_aliased_columns(
                flags="sort_array(collect_list(struct(number, at.template, further)))",
                rare="sum(if(at.template AND further IS NULL, at.content, 0))",
            )
        )
        .join(eligible_hosts, "host", "left")
        .selectExpr(
            "page", "flags", "has_further IS TRUE AND rare > own_content AS copied"
        )
        .selectExpr("page", template_expr)
    )
    template_flags = (
        page_diffs.filter("NOT doubtful")
        .select("page", "template")
        .union(refined_flags)
    )
    return written(template_flags.filter("array_contains(template, true)"))


def _iter_rows(*columns: pa.Array) -> Iterator[list]:
    return ([value.as_py() for value in row] for row in zip(*columns))


def longest_common_subsequence(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """Return the indices in ``a`` of a longest common subsequence, using linear memory (Hirschberg)."""
    common_lines = set(a) & set(b)
    indices = [i for i, line in enumerate(a) if line in common_lines]
    a, b = [a[i] for i in indices], [line for line in b if line in common_lines]
    if a == b or len(a) == 1:
        return indices
    mid = len(a) // 2
    split = int(
        np.argmax(
            _compute_lcs_lengths(a[:mid], b)
            + _compute_lcs_lengths(a[mid:][::-1], b[::-1])[::-1]
        )
    )
    left = longest_common_subsequence(a[:mid], b[:split])
    right = longest_common_subsequence(a[mid:], b[split:])
    return [indices[i] for i in left] + [indices[mid + i] for i in right]


def _compute_lcs_lengths(a: Sequence[int], b: Sequence[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of ``a`` and each prefix of ``b``."""
    b, lengths = np.array(b), np.zeros(len(b) + 1, np.int32)
    for line in a:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (b == line))
        )
    return lengths
