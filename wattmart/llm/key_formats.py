"""Detect private keys and signed tokens by their structure."""

import base64
import json
import re
from collections.abc import Iterator

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Encoded object identifiers of the password-based encryption schemes: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_ENCRYPTION_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

# Signature lengths in bytes for the RFC 7518 and RFC 8037 algorithms; RSA signature length equals the key size.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | {
    f"{family}{bits}": range(128, 2049)
    for family in ("RS", "PS")
    for bits in (256, 384, 512)
}


def decode_base64(encoded: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring a trailing character that does not complete a byte."""
    trimmed = encoded[:-1] if len(encoded) % 4 == 1 else encoded
    return base64.urlsafe_b64decode(trimmed + "=" * (-len(trimmed) % 4))


def declared_der_length(header: bytes) -> int:
    """Return the total length in bytes declared by a DER element's ``header``, including the header itself."""
    length_field = header[1] & 0x7F
    return (
        2
        + length_field
        + (int.from_bytes(header[2 : 2 + length_field]) if header[1] & 0x80 else 0)
    )


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and length of the private key at the start of ``data``, or ``None`` if there is none."""
    try:
        return (
            _detect_openssh_key(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_key(data)
        )
    except (ValueError, RecursionError):
        return None


def is_signed_token(header: str, signature: str) -> bool:
    """Return whether the signature length is valid for the algorithm in a JSON Web Signature header."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return isinstance(algorithm, str) and len(
        decode_base64(signature)
    ) in _SIGNATURE_BYTES.get(algorithm, ())


def _detect_der_key(data: bytes) -> tuple[str, int] | None:
    tag, body, end = _parse_der_element(data, 0)
    if tag != _SEQUENCE:
        return None
    fields = list(_iter_der_fields(body))
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    has_version = tags[:1] == [_INTEGER] and values[0] in (b"\0", b"\1")
    if has_version and tags[1:9] == [_INTEGER] * 8:
        return "rsa_key", end
    if has_version and tags[1:] == [_INTEGER] * 5:
        return "dsa_key", end
    if has_version and tags[1:2] == [_OCTETS] and len(values[1]) >= 20:
        return "ec_key", end
    if (
        has_version
        and tags[1:3] == [_SEQUENCE, _OCTETS]
        and _parse_algorithm_oid(values[1])
    ):
        return "pkcs8_key", end
    if tags == [_SEQUENCE, _OCTETS] and _parse_algorithm_oid(values[0]).startswith(
        _ENCRYPTION_SCHEMES
    ):
        return "encrypted_key", end
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tag, value, _ = _parse_der_element(identifier, 0)
    return value if tag == _OBJECT_ID else b""


def _iter_der_fields(body: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield (tag, value) for each DER element in ``body``, recursively checking that elements fill their parent."""
    offset = 0
    while offset < len(body):
        tag, value, offset = _parse_der_element(body, offset)
        if tag & _CONSTRUCTED:
            list(_iter_der_fields(value))
        yield tag, value


def _parse_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    tag, length = _read_bytes(data, offset, 2)
    offset += 2
    if length & 0x80:
        length_bytes = _read_bytes(data, offset, length & 0x7F)
        length = int.from_bytes(length_bytes)
        offset = offset + len(length_bytes)
        if length < 0x80 or length_bytes[0] == 0:
            raise ValueError("a length is not in its shortest form")
    return tag, _read_bytes(data, offset, length), offset + length


def _detect_openssh_key(data: bytes) -> tuple[str, int] | None:
    def skip_string(offset: int) -> int:
        return (
            offset
            + 4
            + len(
                _read_bytes(
                    data, offset + 4, int.from_bytes(_read_bytes(data, offset, 4))
                )
            )
        )

    cipher_end = skip_string(len(_OPENSSH_MAGIC))
    options_end = skip_string(skip_string(cipher_end))
    num_keys = int.from_bytes(_read_bytes(data, options_end, 4))
    end = options_end + 4
    # Skip one string per public key, then the single string holding all private keys.
    for _ in range(num_keys + 1):
        end = skip_string(end)
    cipher_name_match = re.fullmatch(
        rb"[\w@.-]+", data[len(_OPENSSH_MAGIC) + 4 : cipher_end]
    )
    return ("openssh_key", end) if num_keys and cipher_name_match else None


def _read_bytes(data: bytes, offset: int, length: int) -> bytes:
    if offset + length > len(data):
        raise ValueError("a length reaches past the end")
    return data[offset : offset + length]
