"""Cased tokenizers that operate on a whole Arrow batch of texts.

Tokens never span a space, so Arrow splits the batch on spaces and deduplicates the chunks, Python
tokenizes each distinct chunk once, and array lookups reassemble the tokens of each text.
"""

from __future__ import annotations

import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property, lru_cache
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tagloom.models.ragged import Ragged
from tagloom.runtime import TooLargeError

# The special tokens of a subword vocabulary, ordered by the ids they are assigned in a new vocabulary.
SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")
PAD, UNKNOWN, START, END = SPECIAL_TOKENS[:4]

# Prefix for hash bucket tokens. Terms never contain a space, so they cannot collide with these tokens.
TERM_BUCKET_PREFIX = "bucket "

# The default sequence length and the maximum an encoder accepts, both including [CLS] and [SEP].
DEFAULT_MAX_LENGTH = 100
MODEL_LENGTH_LIMIT = 512

MAX_VOCABULARY_SIZE = 2_000_000

# Each Python worker has its own cache, at about 300 bytes per chunk. Chunks too rare to stay cached seldom recur.
_CHUNK_CACHE_SIZE = 1 << 16
_MAX_WORD_LENGTH = 100
_CONTINUATION_PREFIX = "##"

# The CJK ideograph blocks. As with punctuation and ASCII symbols, each character is treated as a separate word.
_IDEOGRAPHS = (
    r"\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
    r"\U00020000-\U0002a6df\U0002a700-\U0002ceaf\U0002f800-\U0002fa1f"
)
_STANDALONE_CHARS = rf"\p{{P}}$+<=>^`|~{_IDEOGRAPHS}"
_CONTROL_CHAR_PATTERN = regex.compile(r"(?![\t\n\r])[\p{Cc}\p{Cf}\p{Co}\ufffd]")
_WORD_PATTERN = regex.compile(
    rf"[{_STANDALONE_CHARS}]|[^\p{{White_Space}}{_STANDALONE_CHARS}]+"
)
_TERM_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+|\P{White_Space}")


def _tokenize_texts(
    texts: pa.Array, tokenize_chunk: Callable[[str], list[int]]
) -> Ragged:
    return _tokenize_chunks(pc.split_pattern(texts.fill_null(""), " "), tokenize_chunk)


def _tokenize_chunks(
    chunks: pa.ListArray, tokenize_chunk: Callable[[str], list[int]]
) -> Ragged:
    encoded = chunks.flatten().dictionary_encode()
    chunk_tokens = [
        tokenize_chunk(chunk)
        for chunk in encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    tokens = pa.array(chunk_tokens, pa.list_(pa.int32())).take(encoded.indices)
    return Ragged(
        tokens.offsets.take(chunks.offsets).to_numpy().astype("int64"),
        tokens.values.to_numpy(),
    )


def extract_terms(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct terms of a batch, and each text encoded as indices into those terms.

    A term is a run of letters, marks and numbers, or any other single non-whitespace character.
    """
    index: dict[str, int] = {}
    encoded = _tokenize_texts(
        texts,
        lambda chunk: [
            index.setdefault(term, len(index)) for term in _TERM_PATTERN.findall(chunk)
        ],
    )
    return pa.array(list(index), pa.string()), encoded


class Tokenizer(ABC):
    """Converts texts to token indices: positions in the vocabulary, which is sorted by ``token_id``.

    Models look up their weights by index, so ids need not be contiguous. ``token_ids`` maps indices to ids.
    """

    scheme: ClassVar[str]

    def __init__(self, vocabulary: pa.Table):
        if vocabulary.num_rows > MAX_VOCABULARY_SIZE:
            raise TooLargeError(
                f"the vocabulary has more than {MAX_VOCABULARY_SIZE:,} tokens"
            )
        self.vocabulary = vocabulary.select(["token_id", "token"]).sort_by("token_id")
        self.token_ids = self.vocabulary["token_id"].to_numpy().astype("int64")
        self.index = {
            token: i for i, token in enumerate(self.vocabulary["token"].to_numpy())
        }
        if missing := {PAD, UNKNOWN, START, END} - self.index.keys():
            raise ValueError(f"the vocabulary lacks {', '.join(sorted(missing))}")

    def __len__(self) -> int:
        return len(self.token_ids)

    def __reduce__(self):
        return type(self), (self.vocabulary,)

    def token_id(self, token: str) -> int:
        return int(self.token_ids[self.index[token]])

    def tokenize(self, texts: pa.Array) -> Ragged:
        """Tokenize each text in full, without adding special tokens. A null text produces no tokens."""
        return _tokenize_texts(texts, self._cached_cut)

    def leading_tokens(self, texts: pa.Array, count: int) -> Ragged:
        """Return the first ``count`` tokens of each text.

        A text is tokenized in full only if its leading chunks produce too few tokens.
        """
        chunks = pc.split_pattern(texts.fill_null(""), " ", max_splits=count)
        tokens = _tokenize_chunks(pc.list_slice(chunks, 0, count), self._cached_cut)
        short_rows = np.flatnonzero(
            (tokens.lengths < count) & (chunks.value_lengths().to_numpy() > count)
        )
        if len(short_rows):
            rows = np.arange(len(texts))
            rows[short_rows] = len(texts) + np.arange(len(short_rows))
            combined = pa.concat_arrays(
                [tokens.to_arrow(), self.tokenize(texts.take(short_rows)).to_arrow()]
            )
            tokens = Ragged.from_arrow(combined.take(rows))
        return tokens.truncated(count)

    def inputs(self, texts: pa.Array, max_length: int | None) -> Ragged:
        """Tokenize each text and build its model input with ``frame``."""
        return self.frame(
            (
                self.leading_tokens(texts, max_length)
                if max_length
                else self.tokenize(texts)
            ),
            max_length,
        )

    def frame(self, tokens: Ragged, max_length: int | None) -> Ragged:
        """Wrap each row in ``[CLS]`` and ``[SEP]``, truncating its tokens so the result fits ``max_length``."""
        if max_length is not None:
            tokens = tokens.truncated(max_content_tokens(max_length))
        return tokens.prepended(self.index[START]).appended(self.index[END])

    @cached_property
    def _cached_cut(self):
        cached = lru_cache(maxsize=_CHUNK_CACHE_SIZE)(self._cut)
        return lambda chunk: (
            cached(chunk) if len(chunk) <= _MAX_WORD_LENGTH else self._cut(chunk)
        )

    @abstractmethod
    def _cut(self, chunk: str) -> list[int]:
        """Return the token indices for one chunk of text."""


class WordPieceTokenizer(Tokenizer):
    """Splits each word into subwords by greedy, left-to-right longest match (Wu et al., 2016)."""

    scheme = "wordpiece"

    def _cut(self, chunk: str) -> list[int]:
        if chunk.isascii() and chunk.isalnum():
            return self._pieces(chunk)
        return [
            piece
            for word in _WORD_PATTERN.findall(_CONTROL_CHAR_PATTERN.sub("", chunk))
            for piece in self._pieces(word)
        ]

    def _pieces(self, word: str) -> list[int]:
        if len(word) > _MAX_WORD_LENGTH:
            return [self.index[UNKNOWN]]
        pieces, prefix = [], ""
        while word:
            length = len(word)
            while length and prefix + word[:length] not in self.index:
                length -= 1
            if not length:
                return [self.index[UNKNOWN]]
            pieces.append(self.index[prefix + word[:length]])
            word, prefix = word[length:], _CONTINUATION_PREFIX
        return pieces


class TermTokenizer(Tokenizer):
    """Looks up whole terms, split as in ``extract_terms``.

    Out-of-vocabulary terms map to the vocabulary's hash buckets, or to ``[UNK]`` if it has none.
    """

    scheme = "terms"

    @cached_property
    def _buckets(self) -> list[int]:
        return [
            i for token, i in self.index.items() if token.startswith(TERM_BUCKET_PREFIX)
        ] or [self.index[UNKNOWN]]

    def _cut(self, chunk: str) -> list[int]:
        return [
            (
                self.index[term]
                if term in self.index
                else self._buckets[zlib.crc32(term.encode()) % len(self._buckets)]
            )
            for term in _TERM_PATTERN.findall(chunk)
        ]


def max_content_tokens(max_length: int) -> int:
    """Return how many tokens fit in ``max_length`` after reserving room for ``[CLS]`` and ``[SEP]``."""
    if max_length < 2:
        raise ValueError("max_length must leave room for [CLS] and [SEP]")
    return max_length - 2
