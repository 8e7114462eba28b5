"""Batch encoder for a ``tokenizers`` file that produces the same ids as the library, several times faster."""

import json
import string
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tagloom.llm.batches import to_byte_rows
from tagloom.llm.word_cache import WordCache
from tagloom.models.ragged import Ragged

_WORD_ENDS = " \n.,;:!?"
# In UTF-8, 0xC3 is the lead byte of the Latin-1 letters and of the multiplication and division signs.
_LATIN_LEAD, _LATIN_SIGNS = 0xC3, (0x97, 0xB7)
_LATIN_WORD = r"^ ?(?:[A-Za-z]|\xc3[^\x97\xb7])+$"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = [
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]


class TokenizerFile:
    """Encodes full texts without adding special tokens, truncating or padding.

    A standard byte-level BPE never merges across word boundaries, so texts are split into words and each word's
    ids are cached. For any other tokenizer type, texts are encoded without splitting.
    """

    def __init__(self, content: str):
        self._content, self._cache = content, WordCache()
        self._is_wordwise = _splits_at_word_ends(json.loads(content))
        self._is_cut = np.zeros((256, 256), bool)
        self._is_cut[0x21:0x7F, list(b" \n")] = self._is_wordwise
        self._is_cut[
            np.ix_(list(string.ascii_letters.encode()), list(_WORD_ENDS.encode()))
        ] = self._is_wordwise

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. The column must not contain nulls."""
        return self._cache.encode(texts, self._cuts, self._encode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = self._is_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        if self._is_wordwise:
            letter_ends = np.flatnonzero(data[:-2] == _LATIN_LEAD) + 1
            letter_ends = letter_ends[~np.isin(data[letter_ends], _LATIN_SIGNS)]
            is_boundary[letter_ends] = self._is_cut[ord("a"), data[letter_ends + 1]]
            # A single newline between two visible characters is a separate token.
            newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
            is_boundary[newlines] = (
                is_boundary[newlines - 1]
                & (data[newlines + 1] > 0x20)
                & (data[newlines + 1] < 0x7F)
            )
        return is_boundary

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode each word. Latin-letter words need no pre-tokenization, so they go directly to the BPE model."""
        rows = to_byte_rows(words)
        apply_bpe = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        byte_level_text = (
            rows.values.tobytes().decode("latin-1").translate(_BYTE_ALPHABET)
        )
        latin_mask = (
            pc.match_substring_regex(words, _LATIN_WORD).to_numpy(zero_copy_only=False)
            & self._is_wordwise
        )
        for (start, stop), use_fast_path in zip(
            pairwise(rows.offsets.tolist()), latin_mask.tolist()
        ):
            if use_fast_path:
                ids += [token.id for token in apply_bpe(byte_level_text[start:stop])]
            else:
                word = rows.values[start:stop].tobytes().decode(errors="replace")
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return Ragged(np.array(offsets), np.array(ids, np.int32))


def _splits_at_word_ends(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and model.get("type") == "BPE"
        and not (config.get("normalizer") or model.get("dropout"))
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(_WORD_ENDS)
            for token in config.get("added_tokens", ())
        )
    )
