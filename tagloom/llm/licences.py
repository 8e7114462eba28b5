"""Licence detection using a positional inverted index of rare words.

One pass over the corpus computes the IDF of every word in the licence templates. Only each template's rarest words
are indexed, along with their offsets. When an indexed word occurs in a document, its postings give the candidate
templates and start positions. A candidate supported by enough postings is aligned with its template. It matches if
every key phrase is present and the aligned words account for enough of the template's IDF weight.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tagloom.functions.tokens import map_batches
from tagloom.llm.batches import prepare_session, utf8_bytes, iter_values
from tagloom.llm.licence_texts import TEMPLATES, Template
from tagloom.runtime import TooLargeError, collect_with_limit

MAX_TEMPLATE_WORDS = 2_000_000
MIN_SCORE = 0.75

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

# Maximum distance, in words, that insertions or deletions may shift a word from its expected position.
_MAX_WORD_DRIFT = 4
_INDEXED_WORDS, _AGREEING_WORDS = 5, 2
_SCAN_TYPE = "struct<n_words: bigint, matches: array<struct<template: int, label: string, first_word: bigint, score: double>>>"


def words_of(text: bytes) -> list[bytes]:
    """Tokenize ``text`` into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_BYTES).split()


class _CompiledTemplate(NamedTuple):
    """A tokenized template with normalized IDF weights and the offsets of its key phrases."""

    label: str
    words: list[bytes]
    shares: list[float]
    phrases: list[tuple[int, list[bytes]]]
    drift: int

    def score_at(self, words: list[bytes], start: int) -> float:
        """Return the weight of the words found near their offsets from ``start``, or 0 if a key phrase is missing."""

        def get_window(offset: int, length: int) -> list[bytes]:
            return words[
                max(start + offset - self.drift, 0) : max(
                    start + offset + length + self.drift, 0
                )
            ]

        if any(
            _find_phrase(phrase, get_window(offset, len(phrase))) is None
            for offset, phrase in self.phrases
        ):
            return 0.0
        missing_weights = (
            weight
            for i, weight in enumerate(self.shares)
            if self.words[i] not in get_window(i, 1)
        )
        return 1.0 - sum(missing_weights)


def _find_phrase(phrase: list[bytes], words: list[bytes]) -> int | None:
    return next(
        (
            start
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ),
        None,
    )


class LicenceIndex:
    """An inverted index of each template's rarest words, ranked by corpus IDF."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: Mapping[bytes, float],
        min_score: float = MIN_SCORE,
    ):
        self.min_score = min_score
        self.patterns = []
        self.postings = {}
        for template_id, template in enumerate(templates):
            words = words_of(template.text.encode())
            phrases = [
                words_of(phrase.encode()) for phrase in template.key_phrases
            ] or [words]
            phrase_offsets = [
                (_find_phrase(phrase, words), phrase) for phrase in phrases
            ]
            if any(offset is None for offset, _ in phrase_offsets):
                raise ValueError(
                    f"a template must have words and hold its key phrases: {template}"
                )
            total_idf = sum(idf[word] for word in words)
            weights = [idf[word] / total_idf for word in words]
            self.patterns.append(
                _CompiledTemplate(
                    template.label,
                    words,
                    weights,
                    phrase_offsets,
                    _MAX_WORD_DRIFT if template.key_phrases else 0,
                )
            )
            # Licence names must match exactly, so they need no extra postings to tolerate changed words.
            n_indexed = _INDEXED_WORDS if template.key_phrases else _AGREEING_WORDS
            for offset in sorted(
                range(len(words)), key=lambda offset: -weights[offset]
            )[:n_indexed]:
                self.postings.setdefault(words[offset], []).append(
                    (template_id, offset)
                )

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, str, int, float]]:
        """Yield the template index, label, start position and score of each match in a document."""
        for template_id, starts in self._agreed_starts(words):
            pattern = self.patterns[template_id]
            next_allowed_start = -math.inf
            for start in starts:
                if (
                    start >= next_allowed_start
                    and (score := pattern.score_at(words, start)) >= self.min_score
                ):
                    yield template_id, pattern.label, max(start, 0), score
                    next_allowed_start = start + 2 * pattern.drift + 1

    def _agreed_starts(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Intersect the postings and yield, per template, the sorted start positions supported by enough words."""
        matched_words = self.postings.keys() & words
        votes = Counter(
            template_id
            for word in matched_words
            for template_id, _ in self.postings[word]
        )
        candidates = {
            template_id: []
            for template_id in sorted(votes)
            if votes[template_id] >= self._quorum(template_id)
        }
        active_postings = defaultdict(list)
        for word in matched_words:
            for template_id, offset in self.postings[word]:
                if template_id in candidates:
                    active_postings[word].append((candidates[template_id], offset))
        for position in (
            [i for i, word in enumerate(words) if word in active_postings]
            if active_postings
            else ()
        ):
            for starts, offset in active_postings[words[position]]:
                starts.append(position - offset)
        for template_id, starts in candidates.items():
            starts.sort()
            spans = zip(starts, starts[self._quorum(template_id) - 1 :])
            yield template_id, [
                first
                for first, last in spans
                if last - first <= self.patterns[template_id].drift
            ]

    def _quorum(self, template_id: int) -> int:
        return min(_AGREEING_WORDS, len(self.patterns[template_id].words))


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: frozenset[bytes]
) -> dict[bytes, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents. Each task emits one count per word."""
    prepare_session(docs.sparkSession)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words are never empty, so the empty string is a safe sentinel key for the total document count.
        counts = Counter({b"": 0})
        for batch in batches:
            counts[b""] += len(batch)
            for text in iter_values(batch["text"]):
                counts.update(vocabulary.intersection(words_of(text)))
        yield pa.record_batch({"word": list(counts), "n_docs": list(counts.values())})

    partial_counts = docs.select(utf8_bytes("text").alias("text")).mapInArrow(
        count_documents, "word binary, n_docs bigint"
    )
    totals = collect_with_limit(
        partial_counts.groupBy("word").sum("n_docs"),
        len(vocabulary) + 1,
        "the licence vocabulary",
    )
    counts = Counter(dict(zip(*totals.to_pydict().values())))
    return {
        word: 1 + math.log((1 + counts[b""]) / (1 + counts[word]))
        for word in vocabulary
    }


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Scan each row's full text for licences and return its ``doc_id``, ``n_words`` and ``matches``.

    Matches are ordered by template, then position. Each has the ``template`` index, its ``label``, the zero-based
    ``first_word`` and a ``score`` of at most 1. Null or empty text has no words and no matches. There is one output
    row per input row, regardless of id, so empty input gives an empty result. Other columns are ignored, regardless
    of name. The text is read twice and never shuffled.
    """
    if not 0 < min_score <= 1:
        raise ValueError("the least score must be above 0 and at most 1")
    template_words = [
        word for template in templates for word in words_of(template.text.encode())
    ]
    if len(template_words) > MAX_TEMPLATE_WORDS:
        raise TooLargeError(
            f"the templates have more than {MAX_TEMPLATE_WORDS:,} words"
        )
    index = LicenceIndex(
        templates,
        inverse_document_frequencies(docs, frozenset(template_words)),
        min_score,
    )
    arrow_type = to_arrow_type(StructType.fromDDL(_SCAN_TYPE))

    def find_licences(index: LicenceIndex, texts: pa.Array) -> pa.Array:
        tokenized_docs = map(words_of, iter_values(texts))
        return pa.array(
            [(len(words), list(index.matches(words))) for words in tokenized_docs],
            arrow_type,
        )

    scan = map_batches(utf8_bytes("text"), index, find_licences, _SCAN_TYPE)
    return docs.select("doc_id", scan.alias("scan")).select("doc_id", "scan.*")
