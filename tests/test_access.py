"""Client attribution, token decoding and the token audit with real RS256 signatures."""

import base64
import datetime as dt
import hashlib
import json
import random

from fleetops.functions.signatures import SHA256_DIGEST_INFO, rs256_valid
from fleetops.functions.tokens import decode_tokens
from fleetops.operators import access as A

TOKENS = "token_id bigint, expected_issuer string, token string, seen_at timestamp"
KEYS = "issuer string, kid string, alg string, n string, e string"
T0 = dt.datetime(2024, 1, 1)


def b64(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def test_client_ip_takes_first_non_empty_header_whole(spark):
    log = spark.createDataFrame(
        [(1, T0, "/", 200, "192.0.2.1, 192.0.2.2", "x", "r:1"), (2, T0, "/", 200, "", "", "r:1"),
         (3, T0, "/", 200, None, " 1.2.3.4", "r:1"), (4, T0, "/", 200, "", None, ""),
         (5, T0, "/", 200, None, None, "r:1")],
        "request_id bigint, ts timestamp, path string, status int, x_forwarded_for string, "
        "x_real_ip string, remote_addr string")
    got = sorted(tuple(r) for r in A.client_request_counts(log).collect())
    assert got == [("", 1), (" 1.2.3.4", 1), ("192.0.2.1, 192.0.2.2", 1), ("r:1", 2)]


def token(header: dict, claims: dict, sig: str = "c2ln") -> str:
    return ".".join([b64(json.dumps(header).encode()), b64(json.dumps(claims).encode()), sig])


def test_token_claims_and_verdicts(spark):
    # Tokens below are made up for the test; none is a real credential.
    h = {"alg": "RS256", "kid": "k1"}
    rows = [(1, "iss-a", token(h, {"iss": "iss-a", "sub": "ü", "exp": 2000000000}), T0),
            (2, "iss-a", token(h, {"iss": "iss-b", "exp": 1}), T0),
            (3, "iss-a", token(h, {"iss": "iss-a", "exp": 1}), T0),
            (4, "iss-a", token(h, {"iss": "iss-a", "exp": 1.5}), T0),
            (5, "iss-a", "Bearer " + token(h, {"iss": "iss-a"}), T0),
            (6, "iss-a", "a.b", T0), (7, "iss-a", None, T0),
            (8, "iss-a", b64(b"[1]") + "." + b64(b"{}") + ".s", T0),
            (9, "iss-a", b64(b"{}") + "." + b64(b"\xff") + ".s", T0)]
    tokens = spark.createDataFrame(rows, TOKENS)
    claims = {r["token_id"]: r for r in A.token_claims(tokens).collect()}
    assert claims[1]["iss"] == "iss-a" and claims[1]["sub"] == "ü" and claims[1]["exp"] == 2000000000
    assert claims[1]["signature"] == "c2ln" and claims[1]["error"] is None
    assert json.loads(claims[1]["header"]) == h
    assert claims[4]["exp"] is None
    for bad in (5, 6, 7, 8, 9):
        assert claims[bad]["error"] is not None and claims[bad]["claims"] is None
    verdicts = {r["token_id"]: r["verdict"] for r in A.token_issuer_expiry(
        tokens, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)).collect()}
    assert verdicts == {1: "ok", 2: "wrong_issuer", 3: "expired", 4: "no_expiry",
                        5: "malformed", 6: "malformed", 7: "malformed", 8: "malformed",
                        9: "malformed"}


def _prime(bits: int, rng: random.Random) -> int:
    while True:
        c = rng.getrandbits(bits) | (1 << (bits - 1)) | 1
        d, r = c - 1, 0
        while d % 2 == 0:
            d, r = d // 2, r + 1
        for _ in range(20):
            x = pow(rng.randrange(2, c - 1), d, c)
            if x in (1, c - 1):
                continue
            for _ in range(r - 1):
                x = pow(x, 2, c)
                if x == c - 1:
                    break
            else:
                break
        else:
            return c


def rsa_key(rng):
    e = 65537
    while True:
        p, q = _prime(512, rng), _prime(512, rng)
        phi = (p - 1) * (q - 1)
        if p != q and phi % e:
            return p * q, e, pow(e, -1, phi)


def sign(message: str, n: int, d: int) -> str:
    k = (n.bit_length() + 7) // 8
    t = SHA256_DIGEST_INFO + hashlib.sha256(message.encode()).digest()
    em = b"\x00\x01" + b"\xff" * (k - len(t) - 3) + b"\x00" + t
    return b64(pow(int.from_bytes(em, "big"), d, n).to_bytes(k, "big"))


def test_token_audit_checks_rs256_signatures(spark):
    rng = random.Random(7)
    n, e, d = rsa_key(rng)
    n_b64, e_b64 = b64(n.to_bytes((n.bit_length() + 7) // 8, "big")), b64(e.to_bytes(3, "big"))

    # Made-up tokens signed with a key generated above.
    def signed(claims, kid="k1", alg="RS256"):
        head = b64(json.dumps({"alg": alg, "kid": kid}).encode())
        body = b64(json.dumps(claims).encode())
        return f"{head}.{body}.{sign(head + '.' + body, n, d)}"

    good = signed({"iss": "i", "exp": 2000000000})
    tampered = good.rsplit(".", 2)
    tampered = ".".join([tampered[0], b64(json.dumps({"iss": "i", "exp": 2100000000}).encode()),
                         tampered[2]])
    rows = [(1, "i", good, T0), (2, "i", tampered, T0), (3, "i", signed({"iss": "i"}, kid="k9"), T0),
            (4, "i", signed({"iss": "i"}, alg="HS256"), T0), (5, "i", signed({"iss": "i"}), T0),
            (6, "i", signed({"iss": "other", "exp": 2000000000}), T0), (7, "i", "x", T0)]
    keys = spark.createDataFrame([("i", "k1", "RS256", n_b64, e_b64)], KEYS)
    audit = A.token_audit(spark.createDataFrame(rows, TOKENS), keys,
                          dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    got = {r["token_id"]: (r["signature"], r["claims"]) for r in audit.collect()}
    assert got == {1: ("valid", "ok"), 2: ("invalid", got[2][1]), 3: ("no_key", "no_expiry"),
                   4: ("unsupported", "no_expiry"), 5: ("valid", "no_expiry"),
                   6: ("valid", "wrong_issuer"), 7: ("malformed", "malformed")}
    assert [r["token_id"] for r in audit.where("accepted").collect()] == [1]
    assert sum(r["tokens"] for r in A.audit_counts(audit).collect()) == 7
    assert rs256_valid("m", "!!", n_b64, e_b64) is None


def test_claims_may_repeat_a_name(spark):
    """A made-up token that names its issuer twice: the last one counts."""
    text = ".".join([b64(b'{"alg":"none"}'), b64(b'{"iss":"x","iss":"y"}'), "s"])
    row = decode_tokens(spark.createDataFrame([(text,)], "token string")).first()
    assert (row.iss, row.error) == ("y", None)
