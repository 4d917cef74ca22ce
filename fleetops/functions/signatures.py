"""RS256 signature checks (RSASSA-PKCS1-v1_5 with SHA-256, RFC 8017 section 8.2.2).

Verification needs only modular exponentiation and SHA-256: the signature
is raised to the public exponent modulo n and compared, as a whole encoded
message, with the encoding of the SHA-256 digest of the signing input.
It runs as an Arrow-batched pandas UDF on the executors, for every row it is
applied to.
"""

from __future__ import annotations

import base64
import binascii
import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

# DER prefix of the DigestInfo for SHA-256 (RFC 8017, section 9.2, note 1).
SHA256_DIGEST_INFO = bytes.fromhex("3031300d060960864801650304020105000420")


def b64url_bytes(text: str) -> bytes | None:
    """Bytes of a base64url text with optional padding, or None when invalid."""
    body = text.rstrip("=")
    if len(body) % 4 == 1 or any(c not in _B64URL_ALPHABET for c in body):
        return None
    try:
        return base64.urlsafe_b64decode(body + "=" * (-len(body) % 4))
    except (binascii.Error, ValueError):
        return None


_B64URL_ALPHABET = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_")


def is_b64url_number(text: Column) -> Column:
    """Whether a text is a non-empty base64url number."""
    return F.coalesce(text.rlike(r"^[A-Za-z0-9_-]+=*\z"), F.lit(False))


def rs256_valid(signing_input: str, signature: str, n_b64: str, e_b64: str) -> bool | None:
    """Whether ``signature`` is a valid RS256 signature of ``signing_input``.

    ``n`` and ``e`` are the key's modulus and exponent as base64url big-endian
    integers (the JWK form).  None when the key or signature cannot be read.
    """
    n_raw, e_raw, sig = b64url_bytes(n_b64), b64url_bytes(e_b64), b64url_bytes(signature)
    if not n_raw or not e_raw or sig is None:
        return None
    n, e = int.from_bytes(n_raw, "big"), int.from_bytes(e_raw, "big")
    k = (n.bit_length() + 7) // 8
    s = int.from_bytes(sig, "big")
    if len(sig) != k or s >= n:
        return False
    em = pow(s, e, n).to_bytes(k, "big")
    t = SHA256_DIGEST_INFO + hashlib.sha256(signing_input.encode("utf-8")).digest()
    if k < len(t) + 11:
        return False
    expected = b"\x00\x01" + b"\xff" * (k - len(t) - 3) + b"\x00" + t
    return em == expected


@pandas_udf(BooleanType())
def rs256_valid_udf(signing_input: pd.Series, signature: pd.Series, n: pd.Series,
                    e: pd.Series) -> pd.Series:
    """Column form of :func:`rs256_valid`; null inputs give null."""
    out = []
    for m, s, nn, ee in zip(signing_input, signature, n, e):
        if m is None or s is None or nn is None or ee is None:
            out.append(None)
        else:
            out.append(rs256_valid(m, s, nn, ee))
    return pd.Series(out, dtype="object")
