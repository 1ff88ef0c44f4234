"""Find secrets in text: by pattern, and by decoding what looks encoded.

Patterns report assignments of passwords and tokens, access key ids and long hexadecimal runs.
Encoded candidates are reported only when their structure confirms them:

* ``private_key``: base64 (with or without PEM lines around it) or hexadecimal text whose bytes
  parse as a private key: a DER sequence whose nested lengths fill it exactly and whose members
  are those of a PKCS#1, PKCS#8 (encrypted or not), SEC1 or DSA key, or an OpenSSH key with its
  length-prefixed fields. Base64 may be wrapped over lines, whose breaks may be escaped as in
  JSON. What PEM headers declare encrypted has no structure, so whole cipher blocks suffice;
* ``signed_token``: three dotted base64url parts whose first is a JSON header naming an
  algorithm and whose second is a JSON object.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from lethe.llm.frames import map_batches, texts
from lethe.llm.spans import Span, digest, listed

KINDS = ("assign", "access", "hex", "private_key", "signed_token")
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # a shorter run fails wherever it begins
PEM = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----((?:\s*[A-Za-z0-9-]+:[^\r\n]*[\r\n])*)([A-Za-z0-9+/=\s]+)"
    r"-----END [A-Z0-9 ]*PRIVATE KEY-----")
ESCAPED_BREAK = re.compile(r"\\+[nr]")
BREAK = re.compile(r"[\x20\t]*[\r\n][\x20\t\r\n]*")
LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
HEX_ANY_CASE = re.compile(r"[0-9A-Fa-f]{64,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(e[wy][A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{2,})\.[A-Za-z0-9_-]*")
OPENSSH = b"openssh-key-v1\0"
PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))  # PKCS#5 and PKCS#12
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30  # DER tags


def pattern_secrets(text: str) -> list[Span]:
    """Matches of the three patterns, leftmost first and without overlap within a kind."""
    spans: list[Span] = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def decoded(text: str) -> bytes | None:
    """The bytes of standard or URL-safe base64, padded or not; None if it is not base64."""
    body = re.sub(r"[\s=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except binascii.Error:
        return None


def der_members(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of each DER element in ``data``; None unless lengths fill it exactly."""
    members, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            more = size & 0x7F
            if not 0 < more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at : at + more], "big"), at + more
        if at + size > len(data):
            return None
        members.append((tag, data[at : at + size]))
        at += size
    return members


def is_private_key(data: bytes | None) -> bool:
    if not data:
        return False
    if data.startswith(OPENSSH):
        return _is_openssh(data[len(OPENSSH) :])
    outer = der_members(data) if data[0] == SEQUENCE else None
    if not outer or len(outer) != 1 or not (key := der_members(outer[0][1])):
        return False
    tags = [tag for tag, _ in key]
    if tags == [SEQUENCE, OCTETS]:  # encrypted
        algorithm = der_members(key[0][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID and algorithm[0][1].startswith(PASSWORD_BASED)
    if tags[0] != INTEGER or len(tags) < 2 or key[0][1] not in (b"\0", b"\1"):
        return False
    if tags in ([INTEGER] * 9, [INTEGER] * 6):  # RSA, DSA
        return True
    if tags[1] == OCTETS:  # elliptic curve
        return key[0][1] == b"\1" and len(key[1][1]) >= 20
    if tags[1:3] == [SEQUENCE, OCTETS]:  # any algorithm, named by an object id
        algorithm = der_members(key[1][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID
    return False


def _is_openssh(data: bytes) -> bool:
    """Cipher, key derivation and its options, then the number of keys and the keys."""
    at, fields = 0, []
    for _ in range(3):
        size = int.from_bytes(data[at : at + 4], "big")
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    keys = int.from_bytes(data[at : at + 4], "big")
    at += 4
    for _ in range(min(keys, 16) + 1):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return bool(fields[0]) and 0 < keys <= 16 and at == len(data)


def _key_size(head: bytes) -> int:
    """The bytes of the key that begins with ``head``, as its first lengths tell; 0 if none does."""
    if head[:1] != bytes([SEQUENCE]) or len(head) < 6:
        return 0
    more = head[1] & 0x7F if head[1] >= 0x80 else 0
    return 2 + more + int.from_bytes(head[2 : 2 + more], "big") if 0 < more <= 4 else 2 + head[1] * (not more)


def _wrapped_key(text: str, start: int) -> int:
    """Where the private key ends whose base64 begins at ``start`` and goes on over lines; 0 if none does."""
    head = decoded(text[start : start + 24]) or b""
    openssh, size = head.startswith(OPENSSH), _key_size(head)
    if not openssh and not size:
        return 0
    parts, held, at, before = [], 0, start, 0
    while line := LINE.match(text, at):
        parts.append(line[0])
        held += len(line[0].rstrip("="))
        # A key of another kind says how long it is; an OpenSSH key ends with a shorter line or
        # before one.
        last = len(line[0]) < len(parts[0]) or "=" in line[0] if openssh else 3 * held // 4 >= size
        step = BREAK.match(text, line.end())
        if last or not step or not LINE.match(text, step.end()):
            if is_private_key(decoded("".join(parts))):
                return line.end()
            return before if openssh and is_private_key(decoded("".join(parts[:-1]))) else 0
        at, before = step.end(), line.end()
    return 0


def is_signed_token(header: str, payload: str) -> bool:
    try:
        first, second = (json.loads(decoded(part) or b"") for part in (header, payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(first, dict) and isinstance(first.get("alg"), str) and isinstance(second, dict)


def encoded_secrets(text: str) -> list[Span]:
    """Candidates whose decoded structure is that of a key or a signed token."""
    spans: list[Span] = []
    # Escaped line breaks become real ones of the same length, so places stay the same.
    plain = ESCAPED_BREAK.sub(lambda m: "\n" * len(m[0]), text) if "\\" in text else text
    if "PRIVATE KEY-----" in plain:
        for m in PEM.finditer(plain):
            data = decoded(m[2])
            if is_private_key(data) or ("ENCRYPTED" in m[1] and data and len(data) % 8 == 0):
                spans.append(("private_key", *m.span()))
    pem, done = list(spans), 0
    for m in BASE64.finditer(plain):
        if m.start() < done or any(a <= m.start() < b for _, a, b in pem):
            continue
        if is_private_key(decoded(m[0])):
            spans.append(("private_key", *m.span()))
        elif end := _wrapped_key(plain, m.start()):
            spans.append(("private_key", m.start(), end))
            done = end
        elif (run := HEX_ANY_CASE.search(m[0])) and len(run[0]) % 2 == 0 and is_private_key(bytes.fromhex(run[0])):
            spans.append(("private_key", m.start() + run.start(), m.start() + run.end()))
    if "ey" in text or "ew" in text:
        spans += [("signed_token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    return spans


def secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for every row of ``documents``.

    ``spans`` lists all spans, ``base_sha256`` is the digest of the list of those found by
    pattern. A null text is empty.
    """

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column(1).to_pylist():
            base = pattern_secrets(text)
            counts = [sum(k == kind for k, _, _ in base) for kind in KINDS[:3]]
            rows.append((*counts, digest(listed(base, KINDS)), listed(base + encoded_secrets(text), KINDS)))
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return map_batches(
        texts(documents), make,
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
