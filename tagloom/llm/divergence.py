"""Vocabulary divergence between the sources of a language, and the most overrepresented terms in each source.

Summing over all terms for every pair of sources would require a self-join of the counts. Instead, each source's counts
are stored in a hash-consed segment tree over term ids, and the trees are traversed in pairs (see ``count_trees``).
A traversal against the tree of the whole language finds a source's overrepresented terms.

Terms are hash-partitioned into *blocks* and sorted by descending frequency within each, which groups the rare terms
and their few distinct count patterns. A task holds one block's subtrees for two *bands* of sources, and Spark sums
over the blocks. Task size therefore stays bounded for large vocabularies, many sources or a single huge source.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tagloom.llm.batches import (
    to_byte_rows,
    chunk_by_weight,
    run_bounds,
    slice_batches,
    utf8_bytes,
)
from tagloom.llm.count_trees import CountTrees
from tagloom.llm.skew import lookup_join
from tagloom.llm.words import split_words
from tagloom.runtime import Scratch, ship_package, shuffle_partitions, stage

SCALE = 1_000_000_000

_GROUP = ["lang", "source"]
_TILE = ["lang", "block", "low_band", "high_band"]
_COUNTED_BYTES = 3 << 20
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_TERM_BYTE = np.array(
    [byte >= 0x80 or bytes([byte]).isalpha() for byte in range(256)]
)
_ITEM = [*_GROUP, "part", "item"]
_ITEM_TYPE = pa.struct(
    dict.fromkeys(_ITEM, pa.string()) | {"item": pa.binary(), "value": pa.int64()}
)


@dataclass(frozen=True)
class AuditConfig:
    """Source audit settings. ``block_terms`` and ``band_sources`` control task size and do not affect the results."""

    min_documents: int = 3
    top_terms: int = 200
    block_terms: int = 15_000
    band_sources: int = 32

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"all settings of an audit must be positive: {self}")


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return two rankings of ``item`` by ``value`` for each ``lang`` and ``source``, distinguished by ``part``.

    Terms are runs of lower-cased ASCII letters and non-ASCII characters. A language's vocabulary is the V terms that
    occur in at least ``min_documents`` of its rows. In a group with N such occurrences, a term's smoothed frequency is
    ``p = 1 + SCALE * (count + 1) // (N + V)``. Its distance from a frequency q is ``(p - q) ** 2 // q``. Both use exact
    integer arithmetic.

    Part ``pair`` lists every other source in the language, with the distances from its frequencies summed over all
    terms. Part ``term`` lists the ``top_terms`` that occur in the source and are most overrepresented relative to its
    language. ``rank`` starts at 1 and orders by descending value, breaking ties by item in UTF-8 order.

    A null text, lang or source is treated as empty. Sources without terms are still compared, and all values are 0 in
    a language without terms. Texts are not truncated and rows are not deduplicated. Other columns are ignored
    regardless of their names, and empty input returns an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(
        *[coalesce(name, lit("")).alias(name) for name in _GROUP],
        utf8_bytes("text").alias("text"),
    )
    with Scratch(docs.sparkSession, "divergence") as scratch:
        counts = scratch.stage(_kept_counts(rows, config.min_documents))
        groups = scratch.stage(_group_stats(rows, counts, config))
        items = scratch.stage(
            _score_items(
                lookup_join(counts, groups, _GROUP, "term"), groups, config.top_terms
            )
        )
        terms = _rank_items(items, "term").filter(col("rank") <= config.top_terms)
        return stage(_rank_items(items, "pair").union(terms), "source-divergence")


def _kept_counts(rows: DataFrame, min_documents: int) -> DataFrame:
    """Count vocabulary terms per group (``count``) and language (``lang_count``).

    ``is_first`` flags one row per language and term.
    """
    partials = rows.mapInArrow(
        _count_terms,
        "lang string, source string, term binary, count bigint, n_rows bigint",
    )
    counts = partials.groupBy(*_GROUP, "term").agg(
        F.sum("count").alias("count"), F.sum("n_rows").alias("n_rows")
    )
    # After aggregation a term has one row per source, so frequent terms do not skew this window.
    term_window = Window.partitionBy("lang", "term")
    lang_columns = {
        "lang_count": F.sum("count").over(term_window),
        "n_rows": F.sum("n_rows").over(term_window),
        "is_first": col("source") == F.min("source").over(term_window),
    }
    return (
        counts.withColumns(lang_columns)
        .filter(col("n_rows") >= min_documents)
        .drop("n_rows")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts and document frequencies per group, processing a few megabytes at a time."""
    for chunk in chunk_by_weight(
        slice_batches(batches, "text", _COUNTED_BYTES // 8),
        lambda part: part.nbytes,
        _COUNTED_BYTES,
    ):
        rows = pa.concat_batches(chunk).sort_by(
            [(name, "ascending") for name in _GROUP]
        )
        group_sizes = np.diff(
            run_bounds(
                *[rows[name].dictionary_encode().indices.to_numpy() for name in _GROUP]
            )
        )
        group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
        texts = to_byte_rows(rows["text"])
        words = split_words(texts.with_values(_LOWER_CASE[texts.values]), _IS_TERM_BYTE)

        occurrences = np.sort(words.ids.values * len(rows) + words.ids.row_of_values())
        row_bounds = run_bounds(occurrences)
        term_ids, row_ids = np.divmod(occurrences[row_bounds[:-1]], len(rows))
        group_bounds = run_bounds(term_ids, group_ids[row_ids])
        yield pa.record_batch(
            {
                **{
                    name: rows[name].take(row_ids[group_bounds[:-1]]) for name in _GROUP
                },
                "term": words.distinct.take(term_ids[group_bounds[:-1]]).cast(
                    pa.binary()
                ),
                "count": np.diff(row_bounds[group_bounds]),
                "n_rows": np.diff(group_bounds),
            }
        )


def _group_stats(rows: DataFrame, counts: DataFrame, config: AuditConfig) -> DataFrame:
    """Return each group's frequency denominators, its index within the language, and the language's tile layout."""
    sums = counts.groupBy(*_GROUP).agg(
        F.sum("count").alias("n"), count_if("is_first").alias("n_firsts")
    )
    lang_window = Window.partitionBy("lang")
    n_terms = F.sum("n_firsts").over(lang_window)
    source_index = row_number().over(lang_window.orderBy("source")) - 1
    return (
        rows.select(*_GROUP)
        .distinct()
        .join(sums, _GROUP, "left")
        .fillna(0)
        .select(
            *_GROUP,
            source_index.alias("member"),
            floor(source_index / config.band_sources).alias("band"),
            n_terms.alias("n_terms"),
            (col("n") + n_terms).alias("total"),
            (F.sum("n").over(lang_window) + n_terms).alias("lang_total"),
            greatest(ceil(n_terms / config.block_terms), lit(1)).alias("n_blocks"),
            ceil(count("*").over(lang_window) / config.band_sources).alias("n_bands"),
        )
    )


def _score_items(
    term_counts: DataFrame, groups: DataFrame, top_terms: int
) -> DataFrame:
    """Compute the distance for every pair of sources, and each source's ``top_terms`` in every block."""

    def score_tile(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        (lang, block, low_band, high_band), tile = (
            part.as_py() for part in key
        ), _Tile(rows)
        items = list(tile.distances(low_band, high_band, is_first_block=block == 0))
        if low_band == high_band:
            items += tile.favoured_terms(top_terms)
        return pa.Table.from_struct_array(
            pa.array([(lang, *item) for item in items], _ITEM_TYPE)
        )

    def explode_range(stop_col: str) -> Column:
        return explode(sequence(lit(0), col(stop_col) - 1))

    # Replicate source metadata to every block: a source needs a tree there even if it uses none of the block's terms.
    cols = "lang", "member", "band", "n_bands"
    sources = groups.select(
        *cols,
        "source",
        "total",
        "lang_total",
        "n_terms",
        explode_range("n_blocks").alias("block"),
    )
    block = pmod(xxhash64("term"), col("n_blocks")).alias("block")
    return (
        term_counts.select(*cols, "term", "count", "lang_count", block)
        .unionByName(sources, allowMissingColumns=True)
        .withColumn("other_band", explode_range("n_bands"))
        .withColumns(
            {
                "low_band": least("band", "other_band"),
                "high_band": greatest("band", "other_band"),
            }
        )
        .drop("n_bands", "other_band")
        .repartition(shuffle_partitions(term_counts.sparkSession), *_TILE)
        .groupBy(*_TILE)
        .applyInArrow(
            score_tile,
            "lang string, source string, part string, item binary, value bigint",
        )
        .withColumn("item", col("item").cast("string"))
        .groupBy(*_ITEM)
        .agg(F.sum("value").alias("value"))
    )


class _Tile:
    """Count trees for one block: one per source in two bands, followed by one for the whole language."""

    def __init__(self, rows: pa.Table):
        sources = rows.filter(rows["term"].is_null()).sort_by("member")
        entries = rows.filter(rows["term"].is_valid()).sort_by(
            [("lang_count", "descending"), ("member", "ascending")]
        )
        terms = entries["term"].combine_chunks().dictionary_encode()
        counts = np.zeros((len(sources) + 1, len(terms.dictionary)), np.int64)
        term_ids = terms.indices.to_numpy()
        counts[np.searchsorted(sources["member"], entries["member"]), term_ids] = (
            entries["count"].to_numpy()
        )
        counts[-1, term_ids] = entries["lang_count"].to_numpy()

        self._trees = CountTrees(counts)
        self._terms = terms.dictionary
        self._n_terms = sources["n_terms"][0].as_py()
        self._sources = sources["source"].to_pylist()
        self._bands = sources["band"].to_numpy()
        self._totals = np.maximum(
            [*sources["total"].to_pylist(), sources["lang_total"][0].as_py()], 1
        ).astype(object)

    def distances(
        self, low_band: int, high_band: int, is_first_block: bool
    ) -> Iterator[tuple[str, str, str, int]]:
        """Yield this block's contribution to the distances between the sources of two bands, in both directions.

        Terms are scored relative to the baseline of a term that neither source uses. The first block adds that
        baseline back for the whole vocabulary.
        """
        for tree in np.flatnonzero(self._bands == low_band):
            others = np.flatnonzero(
                (self._bands == high_band) & (np.arange(len(self._bands)) > tree)
            )
            sums = self._trees.pair_sums(tree, others, partial(self._excess, tree))
            sums += (
                is_first_block
                * self._n_terms
                * self._both_ways(tree, others, 0 * others, 0 * others)
            )
            for other, (forward, reverse) in zip(others, sums.tolist()):
                yield self._sources[tree], "pair", self._sources[other], forward
                yield self._sources[other], "pair", self._sources[tree], reverse

    def favoured_terms(self, top_terms: int) -> Iterator[tuple[str, str, bytes, int]]:
        """Yield each source's most overrepresented terms in this block, relative to its language."""
        for tree, source in enumerate(self._sources):
            ids, values = self._trees.dearest_terms(
                tree, len(self._sources), partial(self._favour, tree), top_terms
            )
            candidates = pa.table({"term": self._terms.take(ids), "value": values})
            top_k = candidates.sort_by(
                [("value", "descending"), ("term", "ascending")]
            )[:top_terms]
            yield from (
                (source, "term", *item) for item in zip(*top_k.to_pydict().values())
            )

    def _shares(self, trees: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
        """Compute smoothed frequencies with Python ints, as the product overflows int64 at counts of ~9 billion."""
        return (1 + SCALE * (counts.astype(object) + 1) // self._totals[trees]).astype(
            np.int64
        )

    def _both_ways(
        self, tree: int, other: np.ndarray, counts: np.ndarray, other_counts: np.ndarray
    ) -> np.ndarray:
        p = self._shares(tree, counts)
        q = self._shares(other, other_counts)
        return np.column_stack([(p - q) ** 2 // q, (p - q) ** 2 // p])

    def _excess(
        self, tree: int, other: np.ndarray, counts: np.ndarray, other_counts: np.ndarray
    ) -> np.ndarray:
        sources = np.arange(len(self._sources))
        baseline = self._both_ways(tree, sources, 0 * sources, 0 * sources)
        return self._both_ways(tree, other, counts, other_counts) - baseline[other]

    def _favour(
        self,
        tree: int,
        lang_tree: np.ndarray,
        counts: np.ndarray,
        lang_counts: np.ndarray,
    ) -> np.ndarray:
        p = self._shares(tree, counts)
        q = self._shares(lang_tree, lang_counts)
        return np.where((counts > 0) & (p > q), (p - q) ** 2 // q, -1)


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    """Rank one part's items per group. Filtering on ``rank`` lets tasks keep just their top items before shuffling."""
    rank = row_number().over(Window.partitionBy(*_GROUP).orderBy(desc("value"), "item"))
    return items.filter(col("part") == part).withColumn("rank", rank)
