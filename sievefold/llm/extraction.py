"""Main text extraction by per-host boilerplate detection, using one suffix array per shard of hosts.

Each page is tokenized into a stream of tags and words. The streams are concatenated and suffix-sorted
to find every long substring shared by different pages of the same host. Blocks covered by such
substrings are boilerplate, and the run of unique blocks around the page's body is its main text.

Repetition alone would keep unique ads and comments, and would remove quoted paragraphs from
articles. Markup that identifies boilerplate or an article is therefore used as well, and inside
the body only text repeated on nearly every page of the host is removed.

A host that fits in one slice is processed in a single task. A larger host is suffix-sorted slice by
slice, so task size does not grow with host size, and Spark aggregates the counts over the whole host
before any block is classified. Both code paths produce the same output.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sievefold.functions.columns import column
from sievefold.llm.host_windows import (
    Windows,
    find_common_windows,
    find_unique_windows,
    iter_page_chunks,
    iter_page_windows,
    with_windows,
)
from sievefold.llm.html_blocks import (
    Block,
    BlockParser,
    Element,
    Zone,
    serialize_layout,
    serialize_parts,
    deserialize_blocks,
)
from sievefold.llm.rows import (
    text_as_bytes,
    group_by_shard,
    array_or_empty,
    text_or_empty,
    get_column_type,
)
from sievefold.llm.suffix_arrays import find_repeated_substrings
from sievefold.llm.urls import url_host
from sievefold.llm.winnowing import sliding_window_min
from sievefold.llm.words import (
    as_list,
    lengths_to_bounds,
    iter_text_slices,
    split_words,
    segment_sum,
)
from sievefold.session import broadcast_if_small, stored, write_temp_table

MIN_REPEAT_TOKENS = 6
PAGES_PER_SLICE = 128
SLICE_BYTES = 4 << 20
SHARD_BYTES = 1 << 20
# Minimum fraction of a block's words that must be covered for the block to count as covered.
MIN_BLOCK_COVERAGE = 0.8
# Minimum number and fraction of a host's distinct pages that must contain a substring for it to be template text.
TEMPLATE_PAGES, TEMPLATE_SHARE = 6, 0.9
MAX_LINK_DENSITY = 0.5


@dataclass
class _Page:
    """A page's blocks, each flagged if it appears on other pages (`repeated`) or on nearly all (`template`).

    `stale` holds, for each block, the fraction of the host's blocks at the same tag path that are repeated.
    """

    blocks: list[Block]
    host: int
    repeated: Sequence[bool] = ()
    template: Sequence[bool] = ()
    stale: Sequence[float] = ()

    def is_prose(self, index: int) -> bool:
        block = self.blocks[index]
        return bool(block.element.zone) and block.linked <= MAX_LINK_DENSITY * len(
            block.text
        )

    def is_unique_prose(self, index: int) -> bool:
        """Check for non-repeated prose, excluding tag paths that mostly hold repeated text, such as ad slots."""
        return (
            self.is_prose(index)
            and not self.repeated[index]
            and self.stale[index] < MIN_BLOCK_COVERAGE
        )


@dataclass
class _TagPathStats:
    """Statistics for one tag path, aggregated over a host's distinct pages.

    `containers` counts elements that directly contain text on pages without article markup, and `unique` is
    that text's length in hundredths of a character. All fields are integers, so sums are order-independent.
    """

    blocks: int = 0
    repeats: int = 0
    containers: int = 0
    unique: int = 0

    def stale(self) -> float:
        return self.repeats / max(self.blocks, 1)

    def richness(self) -> float:
        return self.unique / max(self.containers, 1)


# Keyed by (host, tag path).
_StatsByTagPath = defaultdict[tuple[int, int], _TagPathStats]


def extract_main_text(
    pages: DataFrame,
    id: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_repeat_tokens: int = MIN_REPEAT_TOKENS,
    pages_per_slice: int = PAGES_PER_SLICE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each page's `id`, `url` and main `text`, with one content block per line in page order.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Null
    or empty HTML yields empty text. Pages without a host are grouped as one host. Duplicate rows and
    other exact copies count as one page, so they never mark each other's text as boilerplate, and a
    host's only page is classified by its markup alone. Empty input yields an empty result.
    `pages_per_slice` and `shard_bytes` only control partitioning and do not affect the output.
    """
    pages_with_host = pages.select(
        column(id).alias("id"),
        column(url).cast("string").alias("url"),
        text_as_bytes(html),
        F.xxhash64(url_host(text_or_empty(url))).alias("host"),
    )
    # Add a fixed per-page overhead, since even empty pages use task memory.
    host_bytes = F.sum(F.length("data") + 256)
    is_large = (F.count("*") > pages_per_slice) | (host_bytes > SLICE_BYTES)
    hosts = stored(
        pages_with_host.groupBy("host").agg(
            host_bytes.alias("bytes"), is_large.alias("is_large")
        ),
        "hosts",
    )
    small_bytes, n_large = hosts.selectExpr(
        "sum(bytes) FILTER (WHERE NOT is_large)", "count_if(is_large)"
    ).first()
    n_shards = max(1, math.ceil((small_bytes or 0) / shard_bytes))

    def extract_shard(shard: pa.Table) -> pa.Table:
        texts = _extract_main_texts(
            as_list(shard["data"].combine_chunks()),
            shard["host"].to_pylist(),
            min_repeat_tokens,
        )
        return shard.select(["id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    large_hosts = broadcast_if_small(hosts.where("is_large").select("host"))
    schema = f"id {get_column_type(pages_with_host, 'id')}, url string, text string"
    texts = group_by_shard(
        pages_with_host.join(large_hosts, "host", "anti"), F.col("host"), n_shards
    ).applyInArrow(extract_shard, schema)
    if n_large:
        large_host_texts = _extract_large_host_texts(
            pages_with_host.join(large_hosts, "host", "semi"),
            schema,
            min_repeat_tokens,
            pages_per_slice,
        )
        texts = texts.union(large_host_texts) if small_bytes else large_host_texts
    return texts.toDF(id, url, "text")


def _extract_large_host_texts(
    pages_with_host: DataFrame, schema: str, window_size: int, pages_per_slice: int
) -> DataFrame:
    """Extract main text for hosts too large for one task, with the same results as `_extract_main_texts`."""
    pages = _parse_pages(pages_with_host)
    canonical_rows = pages.groupBy("host", "digest").agg(
        F.min(F.struct("source", "row"))["row"].alias("row")
    )
    duplicate_rows = stored(
        pages.select("row").join(canonical_rows.hint("merge"), "row", "anti"), "copies"
    )
    distinct_pages = pages.join(broadcast_if_small(duplicate_rows), "row", "anti")
    min_pages = F.ceil(
        F.greatest(F.lit(TEMPLATE_PAGES), TEMPLATE_SHARE * F.count("*"))
    ).alias("least")
    host_counts = distinct_pages.groupBy("host").agg(
        F.count("*").alias("n_pages"), min_pages
    )
    template_windows = find_common_windows(
        distinct_pages,
        broadcast_if_small(stored(host_counts, "hosts")),
        window_size,
        pages_per_slice,
    )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, streams in iter_page_chunks(batches):
            texts = []
            for row, (page, _) in enumerate(
                _deserialize_pages(chunk, streams, window_size)
            ):
                path_stats = defaultdict(_TagPathStats)
                if "tallies" in chunk.schema.names:
                    page.repeated = chunk["repeated"][row].as_py()
                    for stats in chunk["tallies"][row].as_py():
                        path = stats.pop("path")
                        path_stats[page.host, path] = _TagPathStats(**stats)
                texts.append(_text(page, path_stats))
            yield chunk.select(["id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    def extract_texts(df: DataFrame, *extra_columns: str) -> DataFrame:
        projected = df.select(
            "id", "url", "host", "bytes", "parts", "layout", *extra_columns
        )
        return with_windows(projected, template_windows, "template").mapInArrow(
            extract_batches, schema
        )

    # When the markup identifies the body, only template text is removed, so less frequent repeats are irrelevant.
    texts = extract_texts(pages.where("NOT unmarked"))
    unmarked_pages = pages.where("unmarked")
    unmarked_hosts = stored(unmarked_pages.select("host").distinct(), "hosts")
    if unmarked_hosts.isEmpty():
        return texts

    unmarked_host_pages = distinct_pages.join(
        broadcast_if_small(unmarked_hosts), "host", "semi"
    )
    repeat_flags = _compute_repeat_flags(
        unmarked_host_pages, template_windows, window_size, pages_per_slice
    )
    stat_names = [field.name for field in fields(_TagPathStats)]
    by_path = repeat_flags.select("host", F.inline("tallies")).groupBy("host", "path")
    path_totals = stored(
        by_path.agg(*(F.sum(name).alias(name) for name in stat_names)), "tallies"
    )
    page_path_stats = unmarked_pages.selectExpr(
        "row", "host", "explode(paths) AS path"
    ).join(broadcast_if_small(path_totals), ["host", "path"])
    stats_by_page = page_path_stats.groupBy("row").agg(
        F.collect_list(F.struct("path", *stat_names)).alias("tallies")
    )
    enriched_pages = unmarked_pages.join(
        repeat_flags.drop("tallies"), ["host", "digest"]
    ).join(stats_by_page, "row")
    return texts.union(extract_texts(enriched_pages, "repeated", "tallies"))


def _parse_pages(pages_with_host: DataFrame) -> DataFrame:
    """Parse each page's HTML once into a temporary table. Duplicates share a `digest` and are ranked by `source`."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sources in iter_text_slices(batches):
            parser, rows = BlockParser(), []
            for source in sources:
                blocks = parser.read(source.decode(errors="replace"))
                parts = serialize_parts(blocks)
                paths = {
                    element.path
                    for block in blocks
                    for element in (block.element, block.element.parent)
                    if element
                }
                is_unmarked = (
                    max((block.element.zone for block in blocks[:-1]), default=None)
                    is Zone.UNDECLARED
                )
                digest = xxhash.xxh3_128_digest(b"\n".join(parts))
                rows.append(
                    (
                        digest,
                        _source_rank(source),
                        len(source) + 256,
                        is_unmarked,
                        parts,
                        serialize_layout(blocks),
                        list(paths),
                    )
                )
            yield batch.select(["id", "url", "host"]).append_column(
                "page", pa.array(rows, page_arrow_type)
            )

    page_schema = StructType.fromDDL(
        "digest binary, source binary, bytes long, unmarked boolean, "
        "parts array<binary>, layout string, paths array<long>"
    )
    page_arrow_type = to_arrow_type(page_schema)
    spark = pages_with_host.sparkSession
    parsed = pages_with_host.mapInArrow(
        parse_batches,
        f"id {get_column_type(pages_with_host, 'id')}, url string, host long, page {page_schema.simpleString()}",
    )
    flattened = parsed.select(
        "id", "url", "host", "page.*", F.monotonically_increasing_id().alias("row")
    )
    path = write_temp_table(
        spark, flattened.write.option("compression", "zstd"), "pages"
    )
    return spark.read.schema(flattened.schema).parquet(path)


def _compute_repeat_flags(
    pages: DataFrame,
    template_windows: DataFrame,
    window_size: int,
    pages_per_slice: int,
) -> DataFrame:
    """Compute each distinct page's `repeated` block flags and its share of the host's tag path stats (`tallies`)."""
    stats_schema = StructType.fromDDL(
        ", ".join(
            ["path long", *(f"{field.name} long" for field in fields(_TagPathStats))]
        )
    )
    stats_arrow_type = pa.list_(to_arrow_type(stats_schema))

    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, streams in iter_page_chunks(batches):
            repeated, page_stats = [], []
            for (page, windows), unique_hashes in zip(
                _deserialize_pages(chunk, streams, window_size),
                chunk["lone"],
                strict=True,
            ):
                page.repeated = _flag_covered_blocks(
                    ~windows.among(unique_hashes), windows.bounds, window_size
                )
                repeated.append(page.repeated)
                page_stats.append(
                    [
                        {"path": path, **vars(stats)}
                        for (_, path), stats in _compute_tag_path_stats([page]).items()
                    ]
                )
            flagged = chunk.select(["host", "digest"]).append_column(
                "repeated", pa.array(repeated)
            )
            yield flagged.append_column(
                "tallies", pa.array(page_stats, stats_arrow_type)
            )

    joined = pages.join(
        find_unique_windows(pages, window_size, pages_per_slice), "row", "left"
    )
    projected = joined.select(
        "host", "digest", "bytes", "parts", "layout", array_or_empty("lone")
    )
    schema = f"host long, digest binary, repeated array<boolean>, tallies array<{stats_schema.simpleString()}>"
    return stored(
        with_windows(projected, template_windows, "template").mapInArrow(
            flag_batches, schema
        ),
        "marks",
    )


def _deserialize_pages(
    chunk: pa.RecordBatch, streams: list[list[bytes]], window_size: int
) -> Iterator[tuple[_Page, Windows]]:
    """Yield each deserialized page, with its template blocks flagged, and its windows."""
    records = zip(
        streams,
        as_list(chunk["layout"]),
        as_list(chunk["host"]),
        chunk["template"],
        strict=True,
    )
    for (parts, layout, host, template_hashes), windows in zip(
        records, iter_page_windows(streams, window_size), strict=True
    ):
        template_flags = _flag_covered_blocks(
            windows.among(template_hashes), windows.bounds, window_size
        )
        yield _Page(
            deserialize_blocks(parts, layout), host, template=template_flags
        ), windows


def _flag_covered_blocks(
    window_mask: np.ndarray, bounds: np.ndarray, window_size: int
) -> list[bool]:
    """Return whether each block of a page is covered by the windows selected in `window_mask`."""
    covered = np.zeros(bounds[-1], bool)
    covered[np.flatnonzero(window_mask)[:, None] + np.arange(window_size)] = True
    return (
        segment_sum(covered, bounds)[1::2] >= MIN_BLOCK_COVERAGE * np.diff(bounds)[1::2]
    ).tolist()


def _source_rank(source: bytes) -> bytes:
    """Rank duplicates, which can differ in links and hidden content. The lowest-ranked one is canonical."""
    return xxhash.xxh3_64_digest(source)


def _extract_main_texts(
    sources: list[bytes], hosts: list[int], min_repeat_tokens: int
) -> list[str]:
    parser = BlockParser()
    host_indices = {host: index for index, host in enumerate(set(hosts))}
    pages_by_key = {}
    parsed_rows = [None] * len(sources)
    for row in sorted(range(len(sources)), key=lambda row: _source_rank(sources[row])):
        blocks = parser.read(sources[row].decode(errors="replace"))
        parsed_rows[row] = (
            pages_by_key.setdefault(
                (hosts[row], *serialize_parts(blocks)),
                _Page(blocks, host_indices[hosts[row]]),
            ),
            blocks,
        )
    pages = list(pages_by_key.values())
    _mark_repeats(
        pages, [part for key in pages_by_key for part in key[1:]], min_repeat_tokens
    )
    path_stats = _compute_tag_path_stats(pages)
    return [
        _text(replace(page, blocks=blocks), path_stats) for page, blocks in parsed_rows
    ]


def _mark_repeats(pages: list[_Page], parts: list[bytes], window_size: int) -> None:
    """Set each page's `repeated` and `template` flags in place. `parts` alternates each block's markup and text."""
    tokens = split_words(parts)
    block_bounds = lengths_to_bounds(len(page.blocks) for page in pages)
    page_bounds = tokens.bounds[2 * block_bounds]
    hosts = np.array([page.host for page in pages])
    starts, substring_ids = find_repeated_substrings(tokens.codes, window_size)
    page_indices = np.searchsorted(page_bounds, starts, "right") - 1
    within_page = starts + window_size <= page_bounds[page_indices + 1]
    starts = starts[within_page]
    substring_ids = substring_ids[within_page]
    page_indices = page_indices[within_page]

    host_substring_ids = np.unique(
        substring_ids * len(pages) + hosts[page_indices], return_inverse=True
    )[1]
    substring_page_pairs = np.unique(host_substring_ids * len(pages) + page_indices)
    page_counts = np.zeros(len(tokens.codes) + window_size - 1, np.int32)
    page_counts[starts + window_size - 1] = np.bincount(
        substring_page_pairs // len(pages)
    )[host_substring_ids]
    # For each token, the maximum page count of any substring that covers it.
    max_page_counts = -sliding_window_min(-page_counts, window_size)

    template_thresholds = np.maximum(
        TEMPLATE_PAGES, TEMPLATE_SHARE * np.bincount(hosts)
    )[hosts]
    min_covered_tokens = MIN_BLOCK_COVERAGE * np.diff(tokens.bounds)[1::2]
    repeated, template = (
        (
            segment_sum(max_page_counts >= min_pages, tokens.bounds)[1::2]
            >= min_covered_tokens
        ).tolist()
        for min_pages in (2, np.repeat(template_thresholds, np.diff(page_bounds)))
    )
    for page, (start, stop) in zip(pages, pairwise(block_bounds), strict=True):
        page.repeated, page.template = repeated[start:stop], template[start:stop]


def _count_unique_chars(page: _Page) -> Counter[Element]:
    """Count the characters of unique text directly in each container; repeated text only breaks ties."""
    char_counts: Counter[Element] = Counter()
    for block, is_repeated, is_template in zip(
        page.blocks, page.repeated, page.template, strict=True
    ):
        if block.element.zone and not is_template:
            container = (
                block.element
                if block.element.tag in ("div", "td", "body", "")
                else block.element.parent
            )
            char_counts[container] += (len(block.text) - block.linked) * (
                0.01 if is_repeated else 1
            )
    return +char_counts


def _compute_tag_path_stats(pages: Iterable[_Page]) -> _StatsByTagPath:
    path_stats = defaultdict(_TagPathStats)
    for page in pages:
        for block, is_repeated in zip(page.blocks, page.repeated, strict=True):
            stats = path_stats[page.host, block.element.path]
            stats.blocks += 1
            stats.repeats += is_repeated
        if _best_zone(page) is not Zone.ARTICLE:
            for element, n_chars in _count_unique_chars(page).items():
                stats = path_stats[page.host, element.path]
                stats.containers += 1
                stats.unique += round(100 * n_chars)
    return path_stats


def _text(page: _Page, path_stats: _StatsByTagPath) -> str:
    return "\n".join(
        page.blocks[index].text for index in _select_content_blocks(page, path_stats)
    )


def _best_zone(page: _Page) -> Zone:
    return max(block.element.zone for block in page.blocks)


def _select_content_blocks(page: _Page, path_stats: _StatsByTagPath) -> list[int]:
    zone = _best_zone(page)
    candidates = [
        index
        for index, block in enumerate(page.blocks[:-1])
        if block.element.zone is zone
    ]
    if zone is not Zone.UNDECLARED:
        non_template = [index for index in candidates if not page.template[index]]
        # If most of the article is flagged as template, the host's pages are near-duplicates of one article.
        total_chars, non_template_chars = (
            sum(len(page.blocks[index].text) for index in indices)
            for indices in (candidates, non_template)
        )
        return (
            non_template
            if non_template_chars >= (1 - MIN_BLOCK_COVERAGE) * total_chars
            else candidates
        )

    if not candidates or not (char_counts := _count_unique_chars(page)):
        return []
    page.stale = [
        path_stats[page.host, block.element.path].stale() for block in page.blocks
    ]
    body = max(
        char_counts,
        key=lambda element: (
            path_stats[page.host, element.path].richness(),
            char_counts[element],
        ),
    )
    body_range = range(body.first, body.stop or len(page.blocks))
    start, stop = body_range.start, body_range.stop
    while start > 0 and page.is_unique_prose(start - 1):
        start -= 1
    while stop < len(page.blocks) and page.is_unique_prose(stop):
        stop += 1

    def is_content(index: int) -> bool:
        element = page.blocks[index].element
        is_paragraph = element.parent is body and element.tag in ("p", "h1")
        if is_paragraph or index in body_range and page.stale[index] < 0.5:
            return page.is_prose(index) and not page.template[index]
        return page.is_unique_prose(index) and (
            start <= index < stop or element.tag == "h1"
        )

    return list(filter(is_content, candidates))
