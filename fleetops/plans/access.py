"""Access jobs: request attribution and token decoding and verdicts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.operators import access as A
from fleetops.sources.tables import read_table

# Reference time of the standard token expiry audit.
TOKENS_AS_OF = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


# Date of the planned key rotation.
ROTATION = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _both_logs(spark: SparkSession, tables: str) -> DataFrame:
    logs = [read_table(spark, tables, name).withColumn("log", F.lit(name)) for name in ("auth_tokens", "signed_tokens")]
    return logs[0].unionByName(logs[1])


def token_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Signature and claims verdict of every token of both gateways' logs."""
    return A.token_audit(_both_logs(spark, tables), read_table(spark, tables, "issuer_keys"), TOKENS_AS_OF)


def key_retirement(spark: SparkSession, tables: str) -> DataFrame:
    """Which issuer keys unexpired tokens still depend on at the ``ROTATION``."""
    return A.key_retirement(_both_logs(spark, tables), read_table(spark, tables, "issuer_keys"), ROTATION)


def client_request_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per client address."""
    return A.client_request_counts(read_table(spark, tables, "access_log"))


def token_claims(spark: SparkSession, tables: str) -> DataFrame:
    """Every logged token decoded without verification."""
    return A.token_claims(read_table(spark, tables, "auth_tokens"))


def token_issuer_expiry(spark: SparkSession, tables: str) -> DataFrame:
    """Issuer and expiry verdict of every logged token as of ``TOKENS_AS_OF``."""
    return A.token_issuer_expiry(read_table(spark, tables, "auth_tokens"), TOKENS_AS_OF)


CLIENT_REQUEST_COUNTS_SQL = """
SELECT coalesce(nullif(x_forwarded_for, ''), nullif(x_real_ip, ''), nullif(remote_addr, ''), '') AS client_ip,
       count(*) AS requests
FROM access_log GROUP BY 1
"""

_SEG = ("CASE WHEN regexp_full_match({0}, '[A-Za-z0-9_-]*={{0,2}}') AND length(rtrim({0}, '=')) % 4 <> 1 "
        "THEN try(decode(from_base64(rpad(translate(rtrim({0}, '='), '-_', '+/'), "
        "CAST(ceil(length(rtrim({0}, '=')) / 4) * 4 AS INTEGER), '=')))) END")

DECODED_TOKENS_SQL = f"""
t AS (SELECT token_id, expected_issuer, token, string_split(token, '.') AS p FROM auth_tokens),
s AS (SELECT token_id, expected_issuer, token, p,
             CASE WHEN len(p) = 3 THEN {_SEG.format('p[1]')} END AS h,
             CASE WHEN len(p) = 3 THEN {_SEG.format('p[2]')} END AS c
      FROM t),
v0 AS (SELECT *, coalesce(try(json_type(h)) = 'OBJECT', false)
                  AND coalesce(try(json_type(c)) = 'OBJECT', false) AS ok FROM s),
v AS (SELECT token_id, expected_issuer, token, p, ok, h AS h0, c AS c0, CASE WHEN ok THEN h END AS h,
             CASE WHEN ok THEN c END AS c FROM v0),
d AS (SELECT token_id, expected_issuer, token, p, h0 AS h, c0 AS c,
             CASE WHEN ok THEN h END AS header, CASE WHEN ok THEN c END AS claims,
             CASE WHEN ok THEN p[3] END AS signature,
             CASE WHEN ok AND json_type(c, '$.iss') = 'VARCHAR' THEN json_extract_string(c, '$.iss') END AS iss,
             CASE WHEN ok AND json_type(c, '$.sub') = 'VARCHAR' THEN json_extract_string(c, '$.sub') END AS sub,
             CASE WHEN ok AND json_type(c, '$.exp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(c, '$.exp') AS BIGINT)
                  WHEN ok AND json_type(c, '$.exp') = 'DOUBLE'
                       AND CAST(json_extract_string(c, '$.exp') AS DOUBLE) = floor(CAST(json_extract_string(c, '$.exp') AS DOUBLE))
                  THEN TRY_CAST(CAST(json_extract_string(c, '$.exp') AS DOUBLE) AS BIGINT) END AS exp,
             ok
      FROM v)"""

TOKEN_CLAIMS_SQL = f"""
WITH {DECODED_TOKENS_SQL}
SELECT token_id, header, claims, signature, iss, sub, exp,
       CASE WHEN ok THEN NULL WHEN token IS NULL THEN 'null token'
            WHEN len(p) <> 3 THEN 'token must have three parts'
            WHEN h IS NULL OR c IS NULL THEN 'bad base64url or UTF-8'
            ELSE 'header or claims is not a JSON object' END AS error
FROM d
"""

TOKEN_ISSUER_EXPIRY_SQL = f"""
WITH {DECODED_TOKENS_SQL}
SELECT token_id,
       CASE WHEN NOT ok THEN 'malformed'
            WHEN iss IS DISTINCT FROM expected_issuer THEN 'wrong_issuer'
            WHEN exp IS NOT NULL AND exp <= {int(TOKENS_AS_OF.timestamp())} THEN 'expired'
            WHEN exp IS NULL THEN 'no_expiry' ELSE 'ok' END AS verdict
FROM d
"""


def token_verdict_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens per signature and claims verdict."""
    return A.audit_counts(token_audit(spark, tables))
