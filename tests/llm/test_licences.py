from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest

from tagloom.llm import queries
from tagloom.llm.licence_texts import TEMPLATES, Template
from tagloom.llm.licences import (
    LicenceIndex,
    inverse_document_frequencies,
    scan_licences,
    words_of,
)
from tagloom.sources.tables import get_table_path
from tests.helpers import assert_same_table
from tests.llm.rows import EDGE_CASE_TEXTS, documents, random_text


def assert_matches_sql(spark, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.register(
            "documents", queries.read_table(spark, data_dir, "documents").toArrow()
        )
        expected = pa.table(connection.sql(queries.LICENCE_FAMILY_MENTIONS_SQL))
    actual = queries.licence_mentions(spark, data_dir).toArrow()
    assert_same_table(actual.drop_columns(["labels", "score"]), expected)
    for row in actual.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def match_labels(text: str) -> dict[str, float]:
    index = LicenceIndex(TEMPLATES, defaultdict(lambda: 1.0))
    return {
        label: score for _, label, _, score in index.matches(words_of(text.encode()))
    }


def test_corpus_matches_reference_sql(spark, small_dir):
    assert_matches_sql(spark, small_dir)


def test_edge_case_and_long_texts_match_reference_sql(spark, tmp_path):
    texts = [
        "CC-BY cc_by\ncc cc by by",
        "mit license",
        "MIT",
        "license mit",
        "transmit license",
        "ＭＩＴ license",
    ]
    texts += [
        "gnu general public\tLICENSE; Apache/License",
        "gnu general license",
        f"{random_text(1, 50_000)} MIT license",
    ]
    documents(spark, enumerate([*EDGE_CASE_TEXTS, *texts])).write.parquet(
        get_table_path(tmp_path, "documents")
    )
    assert_matches_sql(spark, str(tmp_path))


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.label)
def test_every_template_is_found_inside_other_text(template):
    assert (
        match_labels(
            f"{random_text(1, 30)}\n# {template.text.upper()}. {random_text(2, 30)}"
        )[template.label]
        == 1
    )


def test_reworded_notice_matches_only_with_key_phrases_intact():
    notice = next(
        template.text
        for template in TEMPLATES
        if template.text.startswith("Permission is hereby")
    )
    reworded = notice.replace("hereby", "now and for ever").replace("a copy", "copies")
    assert 0.75 < match_labels(reworded)["mit"] < 1
    assert not match_labels(notice.replace("free of charge", "for a charge"))
    assert not match_labels(" ".join(reversed(notice.split())))
    assert match_labels("Licensed under CC BY-NC 4.0.").keys() == {"cc-by", "cc-by-nc"}


def test_indexes_only_highest_idf_words(spark):
    docs = documents(
        spark, enumerate(["the public", "the the", "The zebra public", None])
    )
    idf = inverse_document_frequencies(
        docs, frozenset([b"the", b"zebra", b"public", b"deed"])
    )
    index = LicenceIndex([Template("zebra", "the Zebra Public Deed")], idf)
    assert index.postings == {b"deed": [(0, 3)], b"zebra": [(0, 1)]}


def test_duplicate_rows_and_empty_table(spark):
    rows = scan_licences(
        documents(
            spark, [(1, "MIT license"), (1, "MIT license"), (None, "MIT license")]
        )
    ).collect()
    assert [[match.label for match in row.matches] for row in rows] == [["mit"]] * 3
    assert scan_licences(documents(spark, [])).count() == 0
