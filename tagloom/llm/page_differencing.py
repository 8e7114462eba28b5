"""Extract the main text of web pages by diffing each page against the nearest URL on the same host.

Pages with similar paths share a template. Their lines are aligned by longest common subsequence (LCS), and the
shared lines are removed. The remaining lines also identify the element that contains the article.

Within the article, a shared line is treated as boilerplate if all neighbouring pages have it, and as a quotation if
only some do. A shared heading is kept with the text below it. Diffing cannot detect boilerplate that varies between
pages, such as ads and comments, so markup heuristics remove it. Class and form hints never remove the element that
contains the article.
"""

import os.path
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh32_digest

from tagloom.llm.batches import prepare_session, utf8_bytes, iter_values
from tagloom.llm.html_lines import NO_HINT, Hint, Line, DomContext, extract_lines
from tagloom.operators.joins import salted_left_join
from tagloom.operators.ranking import BUCKET_COL, with_position
from tagloom.runtime import Scratch, shuffle_partitions, stage

_URL = r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_URL_VARIANTS = (
    r"(?<=[?&])(?:utm_\w+|fbclid|gclid|ref)=[^&]*&?|(?:/index)?\.html?(?=\?|$)"
)
_HASH = re.compile(b".{4}", re.DOTALL)

# A neighbour with the same title and headline is a near-duplicate if it shares at least this fraction of the text.
_COPY_SHARE = 0.8
# Number of URLs on each side of a page, in path order, to compare it with.
_REACH = 2
# Shared paragraphs longer than this are treated as quotations, no matter how many neighbours contain them.
_NOTICE_CHARS = 200
# Text weight multipliers for locating the article: inside a content element, and under a boilerplate hint.
_CONTENT_FACTOR, _HINT_FACTOR = 4, 0.05

# Headings that start a comment section.
_COMMENTS = re.compile(
    r"(\d+ |leave a |reader )?(comments?|reply|replies|kommentare|commentaires|comentarios)( \(\d+\))?:?",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url``, article ``text`` and ``n_shared_lines`` (lines removed by diffing).

    Blocks are separated by blank lines. Null or empty ``html`` gives empty text. A page whose ``url`` is null or has
    no host has no neighbours. Pages with the same normalized URL, including duplicate rows, are never paired with
    each other; the one with the smallest id represents that URL. Ties between equally close paths go to the one that
    sorts first. There is one output row per input row, so empty input gives an empty result. HTML is never truncated.
    Other columns are ignored, regardless of name.

    Pairing shuffles only line hashes. No task has to process a whole host, and pages are shuffled once, compressed.
    """
    prepare_session(pages.sparkSession)
    host, path = _normalize_url(coalesce("url", lit("")))
    rows = pages.select(
        "page_id",
        "url",
        host.alias("host"),
        path.alias("path"),
        utf8_bytes("html").alias("html"),
    )
    compressed = rows.withColumn("html", arrow_udf(_compress, "binary")("html"))
    paired = salted_left_join(
        compressed, _find_neighbour_pages(rows), ["host", "path"], "page_id"
    )
    article = arrow_udf(
        _extract_articles, "struct<text: string, n_shared_lines: bigint>"
    )("html", "path", "neighbours")
    return paired.select("page_id", "url", article.alias("article")).select(
        "page_id", "url", "article.*"
    )


def _normalize_url(url: Column) -> tuple[Column, Column]:
    """Return the host and the path with query, dropping fragment, tracking parameters, ``.html`` and trailing slash."""
    path = regexp_replace(regexp_extract(url, _URL, 2), _URL_VARIANTS, "")
    return lower(regexp_extract(url, _URL, 1)), rtrim(path, lit("/?&"))


def _find_neighbour_pages(rows: DataFrame) -> DataFrame:
    """For each URL, collect the paths and line hashes of the ``_REACH`` URLs before and after it on the same host."""
    spark = rows.sparkSession
    hashed = rows.filter(col("host") != "").withColumn(
        "hashes", arrow_udf(_hash_pages, "binary")("html")
    )
    with Scratch(spark, "page-order") as scratch:
        first_page_hashes = F.min(struct("page_id", "hashes"))["hashes"].alias("hashes")
        has_single_version = (
            F.min(xxhash64("hashes")) == F.max(xxhash64("hashes"))
        ).alias("is_only")
        url_hashes = scratch.stage(
            hashed.groupBy("host", "path").agg(first_page_hashes, has_single_version)
        )
        partitioned = url_hashes.repartitionByRange(
            shuffle_partitions(spark), "host", "path"
        )
        ranked = with_position(
            scratch.stage(partitioned.withColumn(BUCKET_COL, spark_partition_id())),
            [],
            ["host", "path"],
        )
        targets = sequence(col("position") - _REACH, col("position") + _REACH)
        exploded = ranked.withColumn("target", explode(targets))
        is_self = col("target") == col("position")
        grouped = exploded.groupBy("host", "target").agg(
            F.max(when(is_self, col("path"))).alias("path"),
            F.max(when(is_self & col("is_only"), col("hashes"))).alias("own"),
            collect_list(when(~is_self, struct("path", "hashes"))).alias("neighbours"),
        )
        pruned = arrow_udf(
            _prune_neighbour_hashes, grouped.schema["neighbours"].dataType
        )("own", "neighbours").alias("neighbours")
        return stage(
            grouped.filter(col("path").isNotNull()).select("host", "path", pruned),
            "page-neighbours",
        )


def _prune_neighbour_hashes(own_hashes: pa.Array, neighbours: pa.Array) -> pa.Array:
    """For URLs with a single page version, drop neighbour hashes that cannot match, to reduce shuffle size."""
    rows = neighbours.to_pylist()
    for page_hashes, page_neighbours in zip(iter_values(own_hashes), rows):
        if page_hashes is not None:
            page_hash_set = set(_HASH.findall(page_hashes))
            for neighbour in page_neighbours:
                neighbour["hashes"] = b"".join(
                    [
                        h
                        for h in _HASH.findall(neighbour["hashes"])
                        if h in page_hash_set
                    ]
                )
    return pa.array(rows, neighbours.type)


def _compress(pages: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, iter_values(pages)), pa.binary()
    )


def line_hashes(lines: Sequence[Line]) -> bytes:
    return b"".join([xxh32_digest(line.text.encode()) for line in lines])


def _hash_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            line_hashes(extract_lines(html.decode(errors="replace")))
            for html in iter_values(pages)
        ],
        pa.binary(),
    )


def _extract_articles(
    pages: pa.Array, paths: pa.Array, neighbours: pa.Array
) -> pa.Array:
    decompressor = zstandard.ZstdDecompressor()
    articles = []
    for html, path, page_neighbours in zip(
        iter_values(pages), iter_values(paths), iter_values(neighbours)
    ):
        lines = extract_lines(decompressor.decompress(html).decode(errors="replace"))
        articles.append(
            extract_article(lines, sort_by_path_similarity(path, page_neighbours or ()))
        )
    return pa.array(
        articles, pa.struct({"text": pa.string(), "n_shared_lines": pa.int64()})
    )


def sort_by_path_similarity(path: str, neighbours: Sequence[dict]) -> list[bytes]:
    """Return each neighbour's ``hashes``, ordered by descending length of its common prefix with ``path``."""
    ordered = sorted(
        neighbours,
        key=lambda page: (
            -len(os.path.commonprefix([path, page["path"]])),
            page["path"],
        ),
    )
    return [page["hashes"] for page in ordered]


def extract_article(
    lines: Sequence[Line], neighbours: Sequence[bytes]
) -> tuple[str, int]:
    """Return the article text and the number of shared lines removed, given the neighbours' hashes, nearest first."""
    alignments = _alignments(lines, neighbours)
    shared = next(alignments, set())
    candidates = _drop_comment_sections(lines)
    unique_lines = {
        i: line
        for i, line in candidates.items()
        if i not in shared and _content_weight(line)
    }
    if not unique_lines:
        return "", len(shared)
    body, ignored_hints = _locate_article_body(list(unique_lines.values()))
    candidates = {
        i: line
        for i, line in candidates.items()
        if _may_be_content(line.place, ignored_hints)
    }
    body_indices = {
        i for i, line in candidates.items() if line.place.container == body.container
    }
    if not body.in_article and (
        unique_body_indices := body_indices.intersection(unique_lines)
    ):
        body_indices.intersection_update(
            range(min(unique_body_indices), max(unique_body_indices) + 1)
        )

    boilerplate = _find_template_paragraphs(lines, body_indices, shared, alignments)
    content_indices = set()
    next_context = None
    for i in sorted(candidates.keys() - boilerplate, reverse=True):
        _, context, is_link = lines[i]
        if i not in shared:
            is_content = i in body_indices or (
                not is_link and (not body.in_article or context.block == "h1")
            )
        elif context.is_heading and not (i in body_indices and context.block == "h1"):
            is_content = next_context and (
                next_context.container == context.container
                or context.in_main
                and not body.in_article
            )
        else:
            is_content = i in body_indices and context.is_prose and not is_link
        next_context = context if is_content else None
        if is_content:
            content_indices.add(i)
    return "\n\n".join(lines[i].text for i in sorted(content_indices)), len(
        shared - content_indices
    )


def _content_weight(line: Line) -> int:
    return 0 if line.is_link or line.place.is_furniture else len(line.text)


def _alignments(
    lines: Sequence[Line], neighbours: Sequence[bytes]
) -> Iterator[set[int]]:
    """Yield the indices of the lines shared with each neighbour, skipping near-duplicates of the page."""
    hashes = np.frombuffer(line_hashes(lines), np.int32).tolist()
    weights = list(map(_content_weight, lines))
    # Duplicates can still have different ads, so ignore lines with boilerplate hints unless there is no other text.
    unhinted_weights = [
        weight * (line.place.hint.number < line.place.container)
        for weight, line in zip(weights, lines)
    ]
    titles, headlines = (
        [i for i, line in enumerate(lines) if line.place.block == tag]
        for tag in ("title", "h1")
    )
    for neighbour_hashes in neighbours:
        shared = set(
            common_subsequence(
                hashes, np.frombuffer(neighbour_hashes, np.int32).tolist()
            )
        )
        has_same_title = titles and shared.issuperset(titles + headlines)
        effective_weights, threshold = (
            (unhinted_weights if any(unhinted_weights) else weights, _COPY_SHARE)
            if has_same_title
            else (weights, 1)
        )
        if (
            sum(effective_weights[i] for i in shared)
            < sum(effective_weights) * threshold
        ):
            yield shared


def _drop_comment_sections(lines: Sequence[Line]) -> dict[int, Line]:
    """Return the lines outside comment sections, keyed by index.

    A comment section runs from a heading such as "Comments" to the next heading of the same or a higher level.
    """
    filtered_lines, comment_heading_tag = {}, None
    for i, line in enumerate(lines):
        if line.place.is_heading and line.place.block <= (comment_heading_tag or "h6"):
            is_candidate = (
                line.place.block != "h1"
                and _content_weight(line)
                and line.place.hint.number < line.place.container
            )
            comment_heading_tag = (
                line.place.block
                if is_candidate and _COMMENTS.fullmatch(line.text)
                else None
            )
        if not comment_heading_tag:
            filtered_lines[i] = line
    return filtered_lines


def _locate_article_body(own: Sequence[Line]) -> tuple[DomContext, set[Hint]]:
    """Return the DOM context with the most page-specific text by weight, and the boilerplate hints to ignore.

    Hints that enclose this context or the headline are false positives.
    """
    headline_hints = (
        line.place.hint
        for line in own
        if line.place.block == "h1" and not line.place.in_header
    )
    ignored_hints = min(
        headline_hints, key=lambda hint: hint.depth, default=NO_HINT
    ).with_outer_ones()
    weights, contexts = Counter(), {}
    for text, context, _ in own:
        boost = _CONTENT_FACTOR if context.in_article or context.in_main else 1
        penalty = (
            1 if context.hint in ignored_hints else _HINT_FACTOR**context.hint.depth
        )
        weights[context.container, context.hint] += len(text) * boost * penalty
        contexts[context.container, context.hint] = context
    body = contexts[max(weights, key=weights.get)]
    return body, ignored_hints | body.hint.with_outer_ones()


def _may_be_content(where: DomContext, ignored_hints: set[Hint]) -> bool:
    return (
        where.hint in ignored_hints
        and not where.is_furniture
        and (where.is_prose or not where.in_header)
    )


def _find_template_paragraphs(
    lines: Sequence[Line],
    body_indices: set[int],
    nearest_alignment: set[int],
    other_alignments: Iterator[set[int]],
) -> set[int]:
    """Return the indices of short article paragraphs that every neighbour shares as part of the site template."""
    paragraphs = {
        i: lines[i].text
        for i in body_indices & nearest_alignment
        if lines[i].place.block == "p"
    }
    if not (
        candidates := {
            i
            for i, text in paragraphs.items()
            if len(text) <= _NOTICE_CHARS and re.search(r"\w", text)
        }
    ):
        return candidates
    non_body_indices = {
        i for i, line in enumerate(lines) if line.place.block != "title"
    } - body_indices
    headlines = {i for i in body_indices if lines[i].place.block == "h1"}
    alignments = [nearest_alignment, *other_alignments]
    # A neighbour sharing nothing outside the article uses another template; one sharing the headline is the same story.
    has_same_template = not non_body_indices or not any(
        map(non_body_indices.isdisjoint, alignments)
    )
    return (
        candidates.intersection(*alignments)
        if has_same_template and any(map(headlines.isdisjoint, alignments))
        else set()
    )


def common_subsequence(own: Sequence[int], other: Sequence[int]) -> list[int]:
    """Return the indices in ``own`` of a longest common subsequence of ``own`` and ``other``."""
    common_items = set(own).intersection(other)
    indices = [i for i, item in enumerate(own) if item in common_items]
    aligned = _align(
        [own[i] for i in indices], [item for item in other if item in common_items], 0
    )
    return [indices[i] for i in aligned]


def _align(own: list[int], other: list[int], offset: int) -> Iterator[int]:
    """Yield LCS indices, running Hirschberg's linear-space algorithm between the common prefix and suffix."""
    n_prefix = len(os.path.commonprefix([own, other]))
    n_suffix = len(os.path.commonprefix([own[n_prefix:][::-1], other[n_prefix:][::-1]]))
    stop = offset + len(own)
    yield from range(offset, offset + n_prefix)
    own = own[n_prefix : len(own) - n_suffix]
    other = other[n_prefix : len(other) - n_suffix]
    offset = offset + n_prefix
    if len(own) == 1 and own[0] in other:
        yield offset
    elif len(own) > 1 and other:
        mid = len(own) // 2
        lengths = (
            _common_lengths(own[:mid], other)
            + _common_lengths(own[mid:][::-1], other[::-1])[::-1]
        )
        split = int(lengths.argmax())
        yield from _align(own[:mid], other[:split], offset)
        yield from _align(own[mid:], other[split:], offset + mid)
    yield from range(stop - n_suffix, stop)


def _common_lengths(own: list[int], other: list[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of ``own`` and each prefix of ``other``."""
    items = np.array(other)
    lengths = np.zeros(len(other) + 1, np.int32)
    for item in own:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (items == item))
        )
    return lengths
