"""Small test tables. All texts, labels and pages in this directory are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagloom.runtime import create_summary_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words ",
    "nul\0byte and no-break space\u0085 here",
    "ÉTÉ Été été İstanbul ß ﬁ",
    "日本語のテキスト、空白なし。😀👩‍👩‍👧 \U000e0001",
    "it's   a\n\n\nline.\n Next, 12,345.60!? <|endoftext|> ok",
    "a" * 700,
    " " * 300 + "x",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "size",
    "key",
    "row",
    "salt",
    "cell",
    "score",
    "copies",
    "fingerprint",
    "component_id",
    "document",
    "kept",
    "start",
    "length",
    "ids",
    "position",
    "digest",
    "host",
    "path",
    "band",
    "covered",
    "cut",
    "shard",
    "giant",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate random words, such that texts with different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnorstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions and extra columns that expose column name collisions in operators."""
    return (
        create_summary_frame(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
