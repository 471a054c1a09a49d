"""Test secret scanning. All keys, tokens and passwords here are synthetic and grant no access."""

import base64
import hashlib
import json
import random
import textwrap

import pytest

from tests.llm.corpora import frame
from wattmart.llm.key_formats import detect_private_key

random_bytes = random.Random(0).randbytes


def encode_der(tag, *parts):
    body = b"".join(parts)
    length_bytes = len(body).to_bytes((len(body).bit_length() + 7) // 8)
    return (
        bytes([tag])
        + (
            bytes([len(body)])
            if len(body) < 128
            else bytes([128 + len(length_bytes)]) + length_bytes
        )
        + body
    )


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_base64(data):
    return base64.b64encode(data).decode()


def make_jwt(header, signature):
    parts = json.dumps(header).encode(), b'{"sub":"nobody"}', signature
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ED25519 = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *[encode_der(2, b"\1" + random_bytes(64)) for _ in range(8)]
    ),
    "dsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *[encode_der(2, b"\1" + random_bytes(40)) for _ in range(5)]
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, random_bytes(80)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(random_bytes(51), random_bytes(136)),
}


@pytest.mark.parametrize("kind", KEYS)
def test_truncated_key_is_not_detected(kind):
    assert not any(
        detect_private_key(KEYS[kind][:length]) for length in range(len(KEYS[kind]))
    )
