import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tagloom.llm import queries, simhash
from tagloom.runtime import create_summary_frame
from tests.helpers import read_rows, sorted_rows
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    documents,
    random_text,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def reference_simhash_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    return reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in pairs
            if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
        ],
    )


def test_corpus_components_match_brute_force_reference(spark, medium_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(medium_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in sorted(
            reference_simhash_components(fingerprints).items()
        )
    ]
    assert sorted_rows(queries.simhash_duplicates(spark, medium_dir)) == expected


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    long_text = random_text(1, 80_000)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, long_text, long_text.upper(), long_text + " more"]
        ),
        (4, "one"),
    ]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    components = reference_simhash_components(fingerprints)
    docs = documents(spark, [*rows, (None, "one")])
    actual = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in sorted_rows(
            simhash.simhash_components(docs)
        )
    ]
    assert actual == sorted(
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id, _ in rows
    )

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in sorted_rows(deduplicated_df)] == [
        None,
        *sorted(set(components.values())),
    ]


def test_duplicate_doc_id_does_not_link_or_drop_distinct_texts(spark):
    text_a = random_text(1, 20_000)
    text_b = random_text(2, 20_000)
    unique_text = random_text(3, 50)
    rows = [
        (1, text_a),
        (2, f"{text_a} {random_text(4, 40)}"),
        (2, text_b),
        (2, unique_text),
        (3, f"{text_b} {random_text(5, 40)}"),
    ]
    assert [
        row[:2]
        for row in sorted_rows(simhash.drop_near_duplicates(documents(spark, rows * 2)))
    ] == sorted([(1, text_a), (2, text_b), (2, unique_text)])

    fingerprints_df = create_summary_frame(
        spark, [(1, 0), (2, 1), (2, -1), (3, -2)], "doc_id bigint, fingerprint bigint"
    )
    assert sorted_rows(simhash.link_fingerprints(fingerprints_df)) == [
        (1, 0, 1),
        (2, -1, 2),
        (2, 1, 1),
        (3, -2, 2),
    ]


def test_handles_empty_input(spark):
    assert simhash.simhash_components(documents(spark, [])).count() == 0


def test_single_bit_flip_decodes_to_nearby_codeword():
    words = np.random.default_rng(0).integers(0, 1 << 23, 20_000)
    indices, codewords, is_nearest = simhash.nearby_codewords(words)
    assert is_nearest.sum() == len(words) and set(np.bincount(indices)) == {1, 6}
    for bit in range(23):
        _, flipped_codewords, is_nearest = simhash.nearby_codewords(words ^ 1 << bit)
        assert np.isin(
            np.arange(len(words)) << 12 | flipped_codewords[is_nearest],
            indices << 12 | codewords,
        ).all()


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(4, 4096), (5, 16), (4, 1), (0, 4096)]
)
def test_tiling_and_longer_bucket_keys_preserve_components(
    spark, distance, bucket_rows
):
    rng, values = random.Random(distance), []
    for cluster_size in [2] * 400 + [30]:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(0, 6 if cluster_size == 2 else 3))
            for _ in range(cluster_size - 1)
        )
        values += [
            centre,
            *(centre ^ sum(1 << bit for bit in bits) for bits in bit_flips),
        ]
    fingerprints = {
        doc_id: value - 2**63
        for doc_id, value in enumerate(rng.sample(values, len(values)))
    }
    fingerprints_df = create_summary_frame(
        spark, fingerprints.items(), "doc_id bigint, fingerprint bigint"
    )
    components_df = simhash.link_fingerprints(
        fingerprints_df, distance, bucket_rows, tile_rows=bucket_rows
    ).drop("fingerprint")
    assert dict(sorted_rows(components_df)) == reference_simhash_components(
        fingerprints, distance
    )
