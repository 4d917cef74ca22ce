"""Access analytics: client attribution of web requests and token audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetops.functions.signatures import is_b64url_number, rs256_valid_udf
from fleetops.functions.times import epoch_seconds
from fleetops.functions.tokens import claim_string, decode_tokens, let


def client_ip(xff: Column, real_ip: Column, remote: Column) -> Column:
    """First non-empty of the forwarded-for, real-ip and remote address, taken whole."""
    return F.coalesce(F.nullif(xff, F.lit("")), F.nullif(real_ip, F.lit("")),
                      F.nullif(remote, F.lit("")), F.lit(""))


def client_request_counts(log: DataFrame) -> DataFrame:
    """Requests per client address (partial aggregation absorbs hot clients)."""
    ip = client_ip(F.col("x_forwarded_for"), F.col("x_real_ip"), F.col("remote_addr"))
    return log.groupBy(ip.alias("client_ip")).agg(F.count(F.lit(1)).alias("requests"))


def token_claims(tokens: DataFrame) -> DataFrame:
    """Header, claims and signature of every token, decoded but not verified."""
    return decode_tokens(tokens.select("token_id", "token")).select(
        "token_id", "header", "claims", "signature", "iss", "sub", "exp", "error")


def issuer_expiry_verdict(claims: DataFrame, as_of) -> Column:
    now = epoch_seconds(as_of)
    return (F.when(F.col("error").isNotNull(), F.lit("malformed"))
            .when(~F.coalesce(F.col("iss") == F.col("expected_issuer"), F.lit(False)),
                  F.lit("wrong_issuer"))
            .when(F.col("exp").isNotNull() & (F.col("exp") <= F.lit(now)), F.lit("expired"))
            .when(F.col("exp").isNull(), F.lit("no_expiry"))
            .otherwise(F.lit("ok")))


def token_issuer_expiry(tokens: DataFrame, as_of) -> DataFrame:
    """Verdict per token: malformed, wrong_issuer, expired, no_expiry or ok."""
    decoded = decode_tokens(tokens.select("token_id", "expected_issuer", "token"))
    return decoded.select("token_id", issuer_expiry_verdict(decoded, as_of).alias("verdict"))


def _with_head(decoded: DataFrame) -> DataFrame:
    """Decoded tokens with the algorithm and key that their header names."""
    return decoded.withColumn("head", let(F.try_parse_json(F.col("header")), lambda v: F.struct(
        claim_string(v, "alg").alias("alg"), claim_string(v, "kid").alias("kid"),
        F.variant_get(v, "$.kid", "variant").isNotNull().alias("names_key"))))


def _checked(tokens: DataFrame, keys: DataFrame) -> DataFrame:
    """Each token with each key that fits it, and whether the key verifies it (``ok``).

    Only tokens with a fitting key reach the Python function.
    """
    usable = keys.where((F.col("alg") == "RS256") & is_b64url_number(F.col("n")) & is_b64url_number(F.col("e")))
    fitting = (tokens.where(F.col("error").isNull() & (F.col("head.alg") == "RS256"))
               .join(usable.select(F.col("issuer").alias("expected_issuer"), F.col("kid").alias("key_id"), "n", "e"), "expected_issuer")
               .where(~F.col("head.names_key") | (F.col("head.kid") == F.col("key_id"))))
    ok = rs256_valid_udf(F.substring_index("token", ".", 2), F.substring_index("token", ".", -1), F.col("n"), F.col("e"))
    return fitting.select(*tokens.columns, "key_id", F.coalesce(ok, F.lit(False)).alias("ok"))


def token_audit(tokens: DataFrame, keys: DataFrame, as_of) -> DataFrame:
    """Signature and claims verdict of every token, and whether both accept it.

    ``keys`` lists the issuers' public keys: issuer, kid, alg, and the RSA
    modulus ``n`` and exponent ``e`` in base64url.  A key fits a token of its
    issuer if the token's header names its ``kid`` or names none.

    ``signature`` is ``malformed`` (the token cannot be decoded),
    ``unsupported`` (its algorithm is not RS256), ``no_key``, ``valid`` (a
    fitting key verifies it) or ``invalid``.  ``claims`` is the issuer and
    expiry verdict.  A token that is presented many times is checked once.
    """
    rows = tokens.select(*[c for c in tokens.columns if c in ("log", "token_id")], "expected_issuer", "token")
    decoded = _with_head(decode_tokens(rows.select("expected_issuer", "token").distinct()))
    verdicts = decoded.select("expected_issuer", "token", "error", "head", issuer_expiry_verdict(decoded, as_of).alias("claims"))
    checked = _checked(verdicts, keys).groupBy("expected_issuer", "token").agg(F.max("ok").alias("ok"))
    both = ["expected_issuer", "token"]
    signature = (F.when(F.col("error").isNotNull(), "malformed")
                 .when(~F.coalesce(F.col("head.alg") == "RS256", F.lit(False)), "unsupported")
                 .when(F.col("ok").isNull(), "no_key").when(F.col("ok"), "valid").otherwise("invalid"))
    told = verdicts.join(checked, both, "left").select(*both, signature.alias("signature"), "claims")
    same = [rows[c].eqNullSafe(told[c]) for c in both]
    return rows.join(told, same[0] & same[1]).select(
        *[rows[c] for c in rows.columns if c not in both], "signature", "claims",
        ((F.col("signature") == "valid") & (F.col("claims") == "ok")).alias("accepted"))


def audit_counts(audit: DataFrame) -> DataFrame:
    """Tokens per verdict."""
    return audit.groupBy("signature", "claims").agg(F.count(F.lit(1)).alias("tokens"))


def key_retirement(tokens: DataFrame, keys: DataFrame, as_of) -> DataFrame:
    """Per issuer key: tokens it verified, when it last did, and those that still depend on it.

    ``live_tokens`` counts distinct tokens that have not expired at ``as_of``;
    at 0 the key can be withdrawn.  ``needed_until`` is their latest expiry in
    epoch seconds, null if one never expires.  A token is decoded and checked
    once however often it is presented.
    """
    shown = tokens.groupBy("expected_issuer", "token").agg(F.count(F.lit(1)).alias("shown"), F.max("seen_at").alias("seen"))
    decoded = _with_head(decode_tokens(shown)).select("expected_issuer", "token", "shown", "seen", "exp", "error", "head")
    live = F.col("exp").isNull() | (F.col("exp") > epoch_seconds(as_of))
    forever = F.count_if(F.col("exp").isNull()) > 0
    used = (_checked(decoded, keys).where("ok").groupBy(F.col("expected_issuer").alias("issuer"), F.col("key_id").alias("kid"))
            .agg(F.sum("shown").alias("presented"), F.count(F.lit(1)).alias("tokens"), F.max("seen").alias("last_seen"),
                 F.count_if(live).alias("live_tokens"), F.when(~forever, F.max(F.when(live, F.col("exp")))).alias("needed_until")))
    return keys.select("issuer", "kid").join(used, ["issuer", "kid"], "left").select(
        "issuer", "kid", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("presented", "tokens")], "last_seen",
        F.coalesce("live_tokens", F.lit(0)).cast("long").alias("live_tokens"), "needed_until")
