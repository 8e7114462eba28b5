"""Tests for column expressions against Python's built-in parsers. The malformed inputs are synthetic."""

import csv
import io
import json
import math
import random

import pytest
from pyspark.sql.functions import lit, size, transform

from tagloom.functions import csv_text, labels, scores, text
from tagloom.functions.requests import request_text, text_status
from tests import awkward
from tests.helpers import evaluate_expression


def test_word_and_char_counts_match_python(spark):
    rng = random.Random(1)
    texts = ["", " ", *(awkward.text(rng) for _ in range(500))]
    texts += [
        f"a{chr(codepoint)}b"
        for codepoint in range(0x3100)
        if chr(codepoint).isspace() or codepoint in (0x180E, 0x200B)
    ]
    assert evaluate_expression(spark, texts, "string", text.word_count) == [
        len(value.split()) for value in texts
    ]
    assert evaluate_expression(spark, texts, "string", text.char_count) == [
        len(value) for value in texts
    ]


def test_text_digest_distinguishes_null_empty_and_near_duplicates(spark):
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        awkward.E_ACUTE,
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    digests = evaluate_expression(spark, texts, "string", text.text_digest)
    assert None not in digests and len(set(digests)) == len(texts)


def test_label_lists_preserve_order_duplicates_and_embedded_punctuation(spark):
    raw_lists = ["[]", """ [ 'Zeta [A]' , "Kid's, b] [M]",'Zeta [A]', 'plain', '' ] """]
    names = [[], ["Zeta [A]", "Kid's, b] [M]", "Zeta [A]", "plain", ""]]
    assert evaluate_expression(spark, raw_lists, "string", labels.label_names) == names
    assert evaluate_expression(spark, names, "array<string>", labels.name_codes) == [
        [],
        ["A", "M", "A", "plai", ""],
    ]
    assert (
        evaluate_expression(
            spark,
            names,
            "array<string>",
            lambda col: labels.label_names(labels.print_names(col)),
        )
        == names
    )


def test_malformed_label_lists_parse_to_null(spark):
    raw_lists = [*awkward.MALFORMED_LABEL_LISTS, "__import__('os').getcwd()"]
    assert evaluate_expression(spark, raw_lists, "string", labels.label_names) == [
        None
    ] * len(raw_lists)


def test_large_label_list_does_not_overflow_stack(spark):
    raw_list = str(["Name [A]"] * 50_000)
    assert evaluate_expression(
        spark,
        [raw_list, raw_list[:-1]],
        "string",
        lambda col: size(labels.label_names(col)),
    ) == [50_000, None]


def test_label_vector_serialization_round_trips(spark):
    vectors = [[0, 1, 0] * 400, [1] * 1200]
    serialized = evaluate_expression(
        spark, vectors, "array<int>", labels.print_label_vector
    )
    assert evaluate_expression(
        spark, serialized, "string", lambda col: labels.is_label_vector(col, 1200)
    ) == [True, True]
    assert (
        evaluate_expression(spark, serialized, "string", labels.vector_bits) == vectors
    )


def test_is_label_vector_accepts_only_complete_binary_vectors(spark):
    valid = ["[0 1 0]", "'[ 0\n1  0 ]'", "0 1 0"]
    invalid = [None, "[0 1]", "[0, 1, 0]", "[0 ... 0]", "[0 2 0]", "[01 0]"]
    results = evaluate_expression(
        spark, valid + invalid, "string", lambda col: labels.is_label_vector(col, 3)
    )
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_decision_threshold_is_exclusive_and_nan_is_negative(spark):
    logits = [[1e-30, 0.0, -0.0, math.nan, None, math.inf, -math.inf]]
    assert evaluate_expression(spark, logits, "array<double>", scores.decisions) == [
        [1, 0, 0, 0, 0, 1, 0]
    ]
    assert evaluate_expression(
        spark, [[2.1, 2.3]], "array<double>", lambda col: scores.decisions(col, 0.9)
    ) == [[0, 1]]
    with pytest.raises(ValueError):
        scores.threshold_logit(1)


def test_cross_entropy_is_finite_for_extreme_logits(spark):
    losses = evaluate_expression(
        spark,
        [-800.0, 0.0, 800.0],
        "double",
        lambda logit: scores.cross_entropy(logit, lit(1)),
    )
    assert losses == pytest.approx([800, math.log(2), 0])


def reference_request_text(body: str | None) -> str | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        request = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return (
        request["texts"]
        if isinstance(request, dict) and isinstance(request.get("texts"), str)
        else None
    )


def test_request_bodies_are_parsed_as_strict_json(spark):
    rng = random.Random(2)
    fragments = [
        *'{}[],:" \n\\',
        '"texts"',
        '"a"',
        "1",
        "01",
        "NaN",
        "null",
        "'",
        "/**/",
    ]
    fragments += ['"seal"', '{"texts":"b"}', '"\\n"']
    bodies = awkward.MALFORMED_BODIES + awkward.EDGE_CASE_BODIES
    for _ in range(5000):
        tokens = ["{", '"x"', ":", "[", "1", "]", ",", '"texts"', ":", '"a"', "}"]
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(tokens) + 1)
            tokens[index : index + rng.randrange(2)] = rng.choices(
                fragments, k=rng.randrange(3)
            )
        bodies.append("".join(tokens))
    assert evaluate_expression(spark, bodies, "string", request_text) == [
        reference_request_text(body) for body in bodies
    ]


def test_whitespace_only_text_is_scorable(spark):
    assert evaluate_expression(spark, [None, "", " ", "a"], "string", text_status) == [
        "missing",
        "empty",
        "ok",
        "ok",
    ]


def test_csv_parsing_matches_python_csv_reader(spark):
    rng = random.Random(3)
    contents = [
        "".join(rng.choices('"",,\r\n ab\\', k=rng.randrange(14))) for _ in range(5000)
    ]
    contents.append('"' + 'a""\n' * 50_000 + '",b')

    def parse_csv(content):
        return transform(
            csv_text.split_records(content),
            lambda record: transform(csv_text.raw_fields(record), csv_text.field_value),
        )

    csv.field_size_limit(max(map(len, contents)))
    expected = [
        [
            [field or None for field in record]
            for record in csv.reader(io.StringIO(content, newline=""))
            if record
        ]
        for content in contents
    ]
    assert evaluate_expression(spark, contents, "string", parse_csv) == expected
