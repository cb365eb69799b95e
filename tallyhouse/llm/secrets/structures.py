"""Identify private keys and signed tokens by validating their structure.

Encoded certificates, public keys, digests and images look just as random as private keys. A private
key is recognised by its consistent nested lengths and known field order.
"""

import json
import re

# ASN.1 tags used in key encodings, mapped to the letters used in the tag signatures below.
_TAG_LETTERS = {
    0x02: "i",
    0x04: "o",
    0x06: "d",
    0x30: "s",
    0x81: "1",
    0xA0: "0",
    0xA1: "1",
}
_SEQUENCE = 0x30
_VERSION_HEADER = b"\x02\x01"
_CONSTRUCTED = 0x20
_MAX_NESTING_DEPTH = 16

# Key kind, tag signature pattern of the outer sequence, and versions allowed in the first field.
_VERSIONED_KEYS = (
    ("rsa_key", "i{9}s?", (b"\0", b"\1")),  # RFC 8017
    ("dsa_key", "i{6}", (b"\0",)),
    ("ec_key", "io0?1?", (b"\1",)),  # RFC 5915
    ("pkcs8_key", "iso0?1?", (b"\0", b"\1")),  # RFC 5958
    ("pkcs12_store", "iss?", (b"\3",)),  # RFC 7292
)
# OID prefixes for password-based encryption: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.1.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_MIN_KEY_BYTES = 16

_OPENSSH_MAGIC = b"openssh-key-v1\0"
# The OpenSSH format has no total length field. Its largest keys (16,384 bits) are about 9 kB.
_MAX_OPENSSH_KEY_BYTES = 1 << 15

# Valid signature lengths in bytes for each algorithm in RFC 7518 and RFC 8037.
_SIGNATURE_LENGTHS = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{scheme}{bits}": range(128, 2049)
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def max_key_length(prefix: bytes) -> int:
    """Return the maximum byte length of a key starting with ``prefix``, or 0 if no key can."""
    if prefix.startswith(_OPENSSH_MAGIC):
        return _MAX_OPENSSH_KEY_BYTES
    try:
        tag, length, offset = _read_der_header(prefix, 0)
        first_tag, _, inner_offset = _read_der_header(prefix, offset)
    except ValueError:
        return 0
    is_encrypted = first_tag == _SEQUENCE and prefix.startswith(
        _PASSWORD_SCHEMES, inner_offset + 2
    )
    is_plausible = tag == _SEQUENCE and (
        is_encrypted or prefix.startswith(_VERSION_HEADER, offset)
    )
    return offset + length if is_plausible else 0


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the kind and length of the private key at the start of ``data``, or ``None``."""
    try:
        return (
            _detect_openssh_key(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_key(data)
        )
    except ValueError:
        return None


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Check whether ``header`` is a JSON object whose ``alg`` matches the ``signature`` length."""
    try:
        fields = json.loads(header.decode())
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return isinstance(algorithm, str) and len(signature) in _SIGNATURE_LENGTHS.get(
        algorithm, ()
    )


def _read_bytes(data: bytes, start: int, length: int) -> tuple[bytes, int]:
    if start + length > len(data):
        raise ValueError("a length reaches past its container")
    return data[start : start + length], start + length


def _read_der_header(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return the tag, content length and content offset of the DER element at ``offset``."""
    (tag, length), offset = _read_bytes(data, offset, 2)
    if length & 0x80:
        length_bytes, offset = _read_bytes(data, offset, length & 0x7F)
        length = int.from_bytes(length_bytes)
        if length < 0x80 or length_bytes[0] == 0:
            raise ValueError("a length isn't in its shortest form")
    return tag, length, offset


def _read_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    """Return the tag, content and end offset of the DER element at ``offset``."""
    tag, length, offset = _read_der_header(data, offset)
    return tag, *_read_bytes(data, offset, length)


def _parse_der_fields(content: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse ``content`` into DER elements, recursively checking that their lengths fit exactly."""
    if depth > _MAX_NESTING_DEPTH:
        raise ValueError("nested deeper than any key")
    fields, offset = [], 0
    while offset < len(content):
        tag, value, offset = _read_der_element(content, offset)
        if tag & _CONSTRUCTED:
            _parse_der_fields(value, depth + 1)
        fields.append((tag, value))
    return fields


def _tag_signature(fields: list[tuple[int, bytes]]) -> str:
    return "".join(_TAG_LETTERS.get(tag, "?") for tag, _ in fields)


def _parse_algorithm_oid(sequence: bytes) -> bytes:
    fields = _parse_der_fields(sequence)
    if not _tag_signature(fields).startswith("d"):
        raise ValueError("no algorithm is named")
    return fields[0][1]


def _detect_der_key(data: bytes) -> tuple[str, int] | None:
    tag, content, end = _read_der_element(data, 0)
    fields = _parse_der_fields(content) if tag == _SEQUENCE else []
    field_tags = _tag_signature(fields)
    values = [value for _, value in fields]
    if max(map(len, values), default=0) < _MIN_KEY_BYTES:
        return None
    if field_tags == "so" and _parse_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "encrypted_key", end
    for kind, pattern, versions in _VERSIONED_KEYS:
        if re.fullmatch(pattern, field_tags) and values[0] in versions:
            return (
                (kind, end)
                if field_tags[1] != "s" or _parse_algorithm_oid(values[1])
                else None
            )
    return None


def _read_ssh_string(data: bytes, offset: int) -> tuple[bytes, int]:
    length_bytes, offset = _read_bytes(data, offset, 4)
    return _read_bytes(data, offset, int.from_bytes(length_bytes))


def _detect_openssh_key(data: bytes) -> tuple[str, int] | None:
    cipher, offset = _read_ssh_string(data, len(_OPENSSH_MAGIC))
    _kdf_name, offset = _read_ssh_string(data, offset)
    _kdf_options, offset = _read_ssh_string(data, offset)
    key_count, offset = _read_bytes(data, offset, 4)
    public, offset = _read_ssh_string(data, offset)
    private, end = _read_ssh_string(data, offset)
    key_type = _read_ssh_string(public, 0)[0]
    if (
        int.from_bytes(key_count) != 1
        or len(private) < _MIN_KEY_BYTES
        or len(private) % 8
    ):
        return None
    # An unencrypted private section starts with two equal check integers followed by the key type.
    if cipher == b"none" and (private[:4], key_type) != (
        private[4:8],
        _read_ssh_string(private, 8)[0],
    ):
        return None
    return "openssh_key", end
