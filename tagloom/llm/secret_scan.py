"""Detect credentials in documents using pattern matching and structural validation of keys and tokens.

Three inexpensive regexes report matches without validation. In addition, every base64 or hex block, dot-separated
token and JSON Web Key is a candidate, reported only if it decodes to a private key or a signed token. Validation
neither requires nor trusts PEM armor lines or variable names. Formatting that source code and email insert between
the digits, such as quotes, comment markers and ``0x``, is ignored.
"""

import base64
import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    count,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tagloom.functions.arrays import explode_unfiltered
from tagloom.llm import key_formats
from tagloom.llm.batches import utf8_bytes
from tagloom.runtime import ship_package

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, *key_formats.KINDS)

# Each pattern kind maps to a regex and the minimum length of its last group, which captures the secret.
_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT, re.ASCII), 12),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile("([0-9a-f]{16,})"), 16),
}
# A base64-encoded JSON object starts with "ew" or "ey". Only the header is consumed, so later segments can also match.
_TOKEN = re.compile(r"(?<![\w-])(e[wy][\w-]{14,}+)(?=((?:\.[\w-]*+){2,4}))", re.ASCII)
_FLAT_OBJECT = re.compile(r"\{[^{}]*+\}")
_CIPHER_TEXT = re.compile(
    r"DEK-Info: *([A-Z0-9-]++),([0-9A-Fa-f]++)((?:\s++[A-Za-z0-9+/]++)++={0,2})",
    re.ASCII,
)
_PUTTY_SECTION = r"-Lines: \d++\s++([\sA-Za-z0-9+/=]+?)(?<!\s)\s++Private"
_PUTTY_FILE = re.compile(f"Public{_PUTTY_SECTION}{_PUTTY_SECTION}-MAC", re.ASCII)
_PADDING = re.compile("={0,2}")
_PLAIN_TEXT = re.compile(rb"(?:[\t-\r -~]|[\xc2-\xf4][\x80-\xbf]{1,3}){48,}+")
_WRAPPING = re.compile(
    r"""
      \\[nr]                                                       # an escaped line break
    | ["'] [ ]*+ [+,.&\\]? [ \r]*+ \n \s*+ (?: [+.] [ ]*+ )? b? ["']  # a string literal that goes on in the next line
    | ^ (?: [ \t]*+ (?: [#>*;] | (?: //++ | -- ) [ ] ) )++         # comment and quotation marks
    """,
    re.ASCII | re.MULTILINE | re.VERBOSE,
)
_BYTE_PREFIX = re.compile(r"(?:,\s*+)?(?:\b0x|\\x)(?=[0-9A-Fa-f]{2}\b)", re.ASCII)

# Prefilter: text matching none of these has no detectable secrets, so one combined regex skips it without decoding.
_EIGHT_HEX_BYTES = (
    r"""(?:[0-9A-Fa-f]{2}(?:[\t-\r :,.+&#>*;/"'\\-]|\\[nrx]|0x|b["'])*){8}"""
)
_ANY_CANDIDATE = "|".join(
    [
        _ASSIGNMENT,
        "AKIA",
        _EIGHT_HEX_BYTES,
        r"[A-Za-z0-9+/\\]{32}",
        r"e[wy][\w-]{14,}\.",
        '"kty"',
        "Public-Lines",
    ]
)

_SECRETS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, fingerprint: string>>"
)


class Secret(NamedTuple):
    """A finding at code point offsets ``[start, end)``. ``fingerprint`` is a SHA-256 stored instead of the secret."""

    kind: str
    start: int
    end: int
    fingerprint: str


class _Encoding(NamedTuple):
    """An encoding: ``block`` matches encoded data, ``piece`` one segment (e.g. a line), and ``bits`` is per digit."""

    block: re.Pattern
    piece: re.Pattern
    bits: int
    decode: Callable[[str], bytes]


_BASE64 = _Encoding(
    re.compile(r"(?:[A-Za-z0-9+/\\]{32,}+\s*+)++[A-Za-z0-9+/\\]*+", re.ASCII),
    re.compile("[A-Za-z0-9+/]+"),
    6,
    lambda digits: base64.b64decode(digits + "A" * (-len(digits) % 4))[
        : len(digits) * 6 // 8
    ],
)
_HEX = _Encoding(
    re.compile(r"(?:[0-9A-Fa-f]{2}[\s:]*+){32,}+", re.ASCII),
    re.compile("[0-9A-Fa-f]+"),
    4,
    bytes.fromhex,
)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``Secret`` sorted by start, then by ``KINDS`` order.

    ``PATTERN_KINDS`` covers assignments to names such as password, access key IDs and long hex strings. Their matches
    are leftmost and non-overlapping within a kind. All other kinds are structurally validated. Matches of different
    kinds may overlap.

    Null text is treated as empty and has no secrets. Texts of any length are scanned in full, in linear time. Rows are
    scanned independently, including duplicates, with no shuffle. Other columns are ignored regardless of name, and
    empty input returns an empty result.
    """
    secrets = _map_candidate_texts("text", find_secrets, _SECRETS_SCHEMA)
    return docs.select("doc_id", coalesce(secrets, array()).alias("secrets"))


def leaked_secrets(docs: DataFrame) -> DataFrame:
    """Return one row per distinct secret, with its ``kind``, ``fingerprint``, ``n_rows`` and ``first_doc``.

    A key's fingerprint is independent of its encoding. Counts are partially aggregated before the shuffle, so a sample
    key that appears throughout the corpus causes no skew. See ``scan_secrets`` for edge cases.
    """
    distinct_secrets = array_distinct(
        transform("secrets", lambda secret: secret.dropFields("start", "end"))
    )
    return (
        scan_secrets(docs)
        .select("doc_id", explode_unfiltered(distinct_secrets).alias("secret"))
        .groupBy("secret.kind", "secret.fingerprint")
        .agg(count("*").alias("n_rows"), F.min("doc_id").alias("first_doc"))
    )


def redact_secrets(
    docs: DataFrame, kinds: tuple[str, ...] = KINDS, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret of the given ``kinds`` with ``mask``, using a single mask for overlapping secrets.

    Texts without matching secrets (including nulls) and all other columns are unchanged.
    """

    def redact_text(text: str) -> str | None:
        segments, redacted_end = [], 0
        for secret in find_secrets(text):
            if secret.kind in kinds:
                if secret.start >= redacted_end:
                    segments.append(text[redacted_end : secret.start])
                redacted_end = max(redacted_end, secret.end)
        return mask.join([*segments, text[redacted_end:]]) if segments else None

    return docs.withColumn(
        "text", coalesce(_map_candidate_texts("text", redact_text, "string"), "text")
    )


def _map_candidate_texts(
    text: Column | str, func: Callable[[str], object], return_type: str
) -> Column:
    """Apply ``func`` to texts that may contain a secret, returning null for the rest."""
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def scan_for_secrets(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, _ANY_CANDIDATE)
        ).to_pylist():
            results[row_idx] = func(texts[row_idx].as_py().decode(errors="replace"))
        return pa.array(results, arrow_type)

    return arrow_udf(scan_for_secrets, return_type)(utf8_bytes(text))


def find_secrets(text: str) -> list[Secret]:
    """Return the secrets in a single text, sorted as in ``scan_secrets``."""
    pattern_secrets = [
        Secret(kind, *match.span(), _fingerprint(match[1].encode()))
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return sorted(
        {*pattern_secrets, *_find_validated_secrets(text)},
        key=lambda secret: (secret.start, KINDS.index(secret.kind), secret),
    )


def _fingerprint(value: bytes | memoryview) -> str:
    return hashlib.sha256(value).hexdigest()


def _mask_matches(pattern: re.Pattern, text: str) -> str:
    """Replace each match with the same number of spaces to preserve offsets."""
    return pattern.sub(lambda match: " " * len(match[0]), text)


def _find_validated_secrets(text: str) -> Iterator[Secret]:
    cleaned_text = _mask_matches(_WRAPPING, text)
    yield from _find_jwks(text)
    yield from _tokens(cleaned_text)
    yield from _find_keys_with_headers(cleaned_text)
    for encoding, search_text in (
        (_BASE64, cleaned_text),
        (_HEX, _mask_matches(_BYTE_PREFIX, cleaned_text)),
    ):
        for block in encoding.block.finditer(search_text):
            yield from _find_keys_in_block(
                search_text,
                list(encoding.piece.finditer(search_text, *block.span())),
                encoding,
            )


def _find_jwks(text: str) -> Iterator[Secret]:
    for match in _FLAT_OBJECT.finditer(text):
        if '"kty"' in match[0] and (
            key_material := key_formats.extract_jwk_secret(match[0])
        ):
            yield Secret("web_key", *match.span(), _fingerprint(key_material))


def _tokens(text: str) -> Iterator[Secret]:
    for match in _TOKEN.finditer(text):
        segments = (match[1] + match[2]).split(".")
        if token_info := key_formats.detect_jwt(segments):
            kind = token_info[0]
            token = ".".join(segments[: token_info[1]])
            yield Secret(
                kind,
                match.start(),
                match.start() + len(token),
                _fingerprint(token.encode()),
            )


def _find_keys_with_headers(text: str) -> Iterator[Secret]:
    """Find keys whose body may be raw ciphertext by validating it against the preceding header lines."""

    def decode_base64(lines: str) -> bytes:
        return _BASE64.decode("".join(_BASE64.piece.findall(lines)))

    for match in _CIPHER_TEXT.finditer(text):
        if key_formats.matches_cipher_block_size(
            match[1], match[2], body := decode_base64(match[3])
        ):
            yield Secret(
                "encrypted_key",
                match.end() - len(match[3].lstrip()),
                match.end(),
                _fingerprint(body),
            )
    for match in _PUTTY_FILE.finditer(text):
        if key_formats.is_putty_key(
            decode_base64(match[1]), private_key := decode_base64(match[2])
        ):
            yield Secret("putty_key", *match.span(2), _fingerprint(private_key))


def _find_keys_in_block(
    text: str, segments: list[re.Match], encoding: _Encoding
) -> Iterator[Secret]:
    """Find keys starting at a segment boundary. Each key's encoded length sets its end; trailing data is ignored."""
    digits = "".join(segment[0] for segment in segments)
    offsets = [0, *accumulate(len(segment[0]) for segment in segments[:-1])]
    # Four digits always decode to whole bytes, so four cached alignments cover any number of segments.
    decode_from = cache(lambda shift: memoryview(encoding.decode(digits[shift:])))

    def get_text_end(digit_end: int) -> int:
        segment_idx = bisect_left(offsets, digit_end) - 1
        return _PADDING.match(
            text, segments[segment_idx].start() + digit_end - offsets[segment_idx]
        ).end()

    def get_encoded_length(n_bytes: int) -> int:
        return math.ceil(8 * n_bytes / encoding.bits)

    key_end = plaintext_end = 0
    for segment, offset in zip(segments, offsets):
        data = decode_from(offset % 4)[offset // 4 * encoding.bits // 2 :]
        if offset >= key_end and (key_info := key_formats.detect_private_key(data)):
            kind, n_bytes = key_info
            key_end = offset + get_encoded_length(n_bytes)
            yield Secret(
                kind,
                segment.start(),
                get_text_end(key_end),
                _fingerprint(data[:n_bytes]),
            )
        # Config files often re-encode an entire key file. In that case, report the span of the outer encoding.
        elif offset >= plaintext_end and (plaintext_match := _PLAIN_TEXT.match(data)):
            plaintext_end = offset + get_encoded_length(plaintext_match.end())
            for secret in _find_validated_secrets(plaintext_match[0].decode("latin-1")):
                yield secret._replace(
                    start=segment.start(), end=get_text_end(plaintext_end)
                )
