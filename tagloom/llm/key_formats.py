"""Structural validation that distinguishes private keys and signed tokens from other encoded data.

Every nested length must fit its enclosing field exactly, which rules out random bytes, images and digests.
Certificates and public keys are also well-formed, but they have different fields and are not secrets.
"""

import base64
import json
from contextlib import suppress

KINDS = (
    "rsa_key",
    "dsa_key",
    "ec_key",
    "pkcs8_key",
    "encrypted_key",
    "pkcs12_store",
    "openssh_key",
    "pgp_key",
    "putty_key",
    "web_key",
    "signed_token",
    "encrypted_token",
)

# DER tags, and the OID prefix 1.2.840.113549.1 shared by the PKCS standards.
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_PKCS = bytes.fromhex("2a864886f70d01")
_MAX_DER_FIELDS = 10

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP (RFC 9580): tags of the secret key packet and the packets that may follow it, elliptic curve algorithm IDs,
# and the number of integers in each algorithm's public key.
_PGP_SECRET_KEY = 5
_PGP_FOLLOWERS = (2, 7, 13, 14, 17)
_PGP_CURVE_ALGORITHMS = (18, 19, 22)
_PGP_INTEGERS = {1: 2, 2: 2, 3: 2, 16: 3, 17: 4} | dict.fromkeys(
    _PGP_CURVE_ALGORITHMS, 1
)

# Valid signature sizes in bytes for each JSON Web Algorithm (RFC 7518 and 8037).
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049, 64)
    ),
}

# Size in bytes of the private key and of a coordinate for each JSON Web Key curve (RFC 7518, 8037 and 8812).
_CURVE_BYTES = {
    "P-256": 32,
    "P-384": 48,
    "P-521": 66,
    "secp256k1": 32,
    "Ed25519": 32,
    "Ed448": 57,
    "X25519": 32,
    "X448": 56,
}
_MIN_SYMMETRIC_BYTES = 16

# Block sizes of the cipher families that may appear in a PEM header (RFC 1421), and the minimum DER key size.
_BLOCK_BYTES = {"AES": 16, "CAMELLIA": 16, "DES": 8}
_MIN_KEY_BYTES = 48


class _ByteReader:
    """Reads fields sequentially from a byte buffer. Raises ``ValueError`` if a field is truncated."""

    def __init__(self, data: memoryview):
        self.rest = data

    def take(self, n_bytes: int) -> memoryview:
        _require(n_bytes <= len(self.rest))
        chunk, self.rest = self.rest[:n_bytes], self.rest[n_bytes:]
        return chunk

    def number(self, n_bytes: int) -> int:
        return int.from_bytes(self.take(n_bytes))

    def sized(self, length_bytes: int) -> memoryview:
        return self.take(self.number(length_bytes))

    def der_field(self) -> tuple[int, memoryview]:
        tag, length = self.take(2)
        return tag, self.take(length) if length < 0x80 else self.sized(length - 0x80)

    def pgp_packet(self) -> tuple[int, memoryview]:
        _require((header := self.number(1)) >= 0x80)
        if header < 0xC0:
            return header >> 2 & 0x0F, self.sized(1 << (header & 3))
        length = self.number(1)
        if 192 <= length < 224:
            return header & 0x3F, self.take((length - 192 << 8) + self.number(1) + 192)
        return header & 0x3F, self.take(length) if length < 192 else self.sized(4)


def _require(condition: object) -> None:
    if not condition:
        raise ValueError("malformed")


def detect_private_key(data: memoryview) -> tuple[str, int] | None:
    """Return the kind and byte length of the private key at the start of ``data``, or None if there is none."""
    for parse in (_parse_der_key, _parse_openssh_key, _parse_pgp_key):
        with suppress(ValueError):
            reader = _ByteReader(data)
            return parse(reader), len(data) - len(reader.rest)
    return None


def _parse_der_fields(
    data: memoryview,
) -> tuple[tuple[int, ...], tuple[memoryview, ...]]:
    """Parse all of ``data`` as at most ``_MAX_DER_FIELDS`` DER fields and return their tags and contents."""
    reader, fields = _ByteReader(data), []
    while reader.rest or not fields:
        _require(len(fields) < _MAX_DER_FIELDS)
        fields.append(reader.der_field())
    return tuple(zip(*fields))


def _pkcs_number(sequence: memoryview) -> int | None:
    """Return the PKCS standard number of a sequence's leading OID, or None if it is not a PKCS OID."""
    tags, (oid, *_) = _parse_der_fields(sequence)
    _require(tags[0] == _OID)
    return oid[len(_PKCS)] if oid[:-1][: len(_PKCS)] == _PKCS else None


def _parse_der_key(reader: _ByteReader) -> str:
    tag, body = reader.der_field()
    _require(tag == _SEQUENCE)
    tags, fields = _parse_der_fields(body)
    version = fields[0][0] if tags[0] == _INTEGER and len(fields[0]) == 1 else None
    if version in (0, 1) and tags[:9] == (_INTEGER,) * 9:
        return "rsa_key"
    if version == 0 and tags == (_INTEGER,) * 6:
        return "dsa_key"
    if version == 1 and tags[1:2] == (_OCTETS,) and 20 <= len(fields[1]) <= 72:
        return "ec_key"
    if version in (0, 1) and tags[1:3] == (_SEQUENCE, _OCTETS):
        _require(
            _parse_der_fields(fields[1])[0][0] == _OID
            and len(_parse_der_fields(fields[2])[0]) == 1
        )
        return "pkcs8_key"
    if tags == (_SEQUENCE, _OCTETS) and _pkcs_number(fields[0]) in (5, 12):
        return "encrypted_key"
    _require(
        version == 3 and tags[1:2] == (_SEQUENCE,) and _pkcs_number(fields[1]) == 7
    )
    return "pkcs12_store"


def _parse_openssh_key(reader: _ByteReader) -> str:
    _require(reader.take(len(_OPENSSH_MAGIC)) == _OPENSSH_MAGIC)
    cipher, _kdf_name, _kdf_options = (reader.sized(4) for _ in range(3))
    _require(reader.number(4) == 1)
    public = _ByteReader(reader.sized(4))
    private = _ByteReader(reader.sized(4))
    key_type = public.sized(4)
    if cipher == b"none":
        _require(
            private.number(4) == private.number(4) and private.sized(4) == key_type
        )
    return "openssh_key"


def _parse_pgp_key(reader: _ByteReader) -> str:
    tag, body = reader.pgp_packet()
    key_reader = _ByteReader(body)
    version = key_reader.number(1)
    _created_at = key_reader.number(4)
    algorithm = key_reader.number(1)
    _require(tag == _PGP_SECRET_KEY and version == 4 and algorithm in _PGP_INTEGERS)
    if algorithm in _PGP_CURVE_ALGORITHMS:
        key_reader.sized(1)
    for _ in range(_PGP_INTEGERS[algorithm]):
        n_bits = key_reader.number(2)
        _require(n_bits and key_reader.number((n_bits + 7) // 8).bit_length() == n_bits)
    _require(key_reader.rest)
    with suppress(ValueError):
        while (lookahead := _ByteReader(reader.rest)).pgp_packet()[0] in _PGP_FOLLOWERS:
            reader.rest = lookahead.rest
    return "pgp_key"


def matches_cipher_block_size(cipher: str, iv_hex: str, body: bytes) -> bool:
    """Check that an encrypted PEM key's IV is one cipher block and its body is a whole number of blocks."""
    block = _BLOCK_BYTES.get(cipher.partition("-")[0])
    return (
        bool(block)
        and len(iv_hex) == 2 * block
        and len(body) >= _MIN_KEY_BYTES
        and len(body) % block == 0
    )


def _count_ssh_strings(data: bytes) -> int:
    """Count the length-prefixed strings in ``data``. Return 0 if it does not parse completely."""
    reader = _ByteReader(memoryview(data))
    n_strings = 0
    with suppress(ValueError):
        while reader.rest:
            _require(reader.sized(4))
            n_strings += 1
        return n_strings
    return 0


def is_putty_key(public_blob: bytes, private_blob: bytes) -> bool:
    """Check that the public blob holds a key type and integers, and the private blob integers or whole AES blocks."""
    is_encrypted = (
        len(private_blob) > 0 and len(private_blob) % _BLOCK_BYTES["AES"] == 0
    )
    return _count_ssh_strings(public_blob) >= 2 and (
        is_encrypted or _count_ssh_strings(private_blob) > 0
    )


def _from_base64url(encoded: str) -> bytes:
    return base64.urlsafe_b64decode(f"{encoded}==")


def extract_jwk_secret(jwk_json: str) -> bytes | None:
    """Return the secret of a JSON Web Key (RFC 7517), or None if it is missing or the wrong size for the key."""

    def decode_member(name: str) -> bytes:
        _require(isinstance(jwk.get(name), str))
        return _from_base64url(jwk[name])

    with suppress(ValueError, RecursionError):
        jwk = json.loads(jwk_json)
        if jwk.get("kty") == "oct":
            _require(len(decode_member("k")) >= _MIN_SYMMETRIC_BYTES)
            return decode_member("k")
        if jwk.get("kty") == "RSA":
            _require(
                _MIN_KEY_BYTES
                <= len(decode_member("n")) // 2
                < len(decode_member("d"))
                <= len(decode_member("n"))
            )
        else:
            _require(
                len(decode_member("d"))
                == len(decode_member("x"))
                == _CURVE_BYTES.get(str(jwk.get("crv")))
            )
        return decode_member("d")
    return None


def detect_jwt(parts: list[str]) -> tuple[str, int] | None:
    """Return the kind and part count of the JSON Web Token at the start of the dot-separated ``parts``, if any.

    The header must specify an algorithm, and the signature size must match it. Unsigned tokens are ignored because
    they grant no access.
    """

    def decode_part(index: int) -> bytes:
        return _from_base64url(parts[index])

    with suppress(ValueError, RecursionError):
        header = json.loads(decode_part(0))
        _require(isinstance(header, dict) and isinstance(header.get("alg"), str))
        if (
            "enc" in header
            and len(parts) == 5
            and len(decode_part(2)) in (12, 16)
            and len(decode_part(4)) in (16, 24, 32)
        ):
            return "encrypted_token", 5
        if len(decode_part(2)) in _SIGNATURE_BYTES.get(
            header["alg"], ()
        ) and decode_part(1):
            return "signed_token", 3
    return None
