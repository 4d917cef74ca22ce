"""Decoding of signed tokens (header.claims.signature) without verification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_B64URL = r"^[A-Za-z0-9_-]*={0,2}\z"


def let(value: Column, body) -> Column:
    """``body(v)`` where ``v`` is ``value`` evaluated once per row.

    A lambda variable cannot be inlined by the optimizer, so a value used
    several times (or a filter on a result pushed down past it) never
    multiplies the work or the generated code.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def b64url_text(part: Column) -> Column:
    """UTF-8 text of a base64url segment (padding optional), else null."""
    def from_body(body: Column) -> Column:
        ok = part.rlike(_B64URL) & ((F.length(body) % 4) != 1)
        padded = F.rpad(F.translate(body, "-_", "+/"),
                        ((F.length(body) + 3) / 4).cast("int") * 4, "=")
        return let(F.try_to_binary(padded, F.lit("base64")), lambda raw: let(
            raw.cast("string"), lambda text: F.when(
                ok & raw.isNotNull() & F.is_valid_utf8(text), text)))

    return let(F.regexp_replace(part, "=+$", ""), from_body)


def whole_json(text: Column) -> Column:
    """The text parsed as a variant when it is exactly one JSON value, else null.

    A JSON object may repeat a name; its last value counts, if the session
    allows that (``allow_repeated_names``).
    """
    # The text is one value with nothing behind it if an array holds just that, and one more value put after it.
    # A bracket in the text that ends the array would hide the second one.
    alone = ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
             & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2))
    return F.when(alone, F.try_parse_json(text))


def json_object(text: Column) -> Column:
    """The text parsed as a variant when it is one JSON object, else null."""
    return let(whole_json(text), lambda v: F.when(F.schema_of_variant(v).startswith("OBJECT"), v))


def allow_repeated_names(spark: SparkSession) -> None:
    """Let JSON objects repeat a name.  Spark has only a session setting for that, which stays on."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def claim_string(v: Column, name: str) -> Column:
    """A claim's value when it is a JSON string, else null."""
    c = F.variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(c) == "STRING", F.variant_get(c, "$", "string"))


def claim_whole_seconds(v: Column, name: str) -> Column:
    """A numeric claim that is a whole number, as a long; else null."""
    c = F.variant_get(v, f"$.{name}", "variant")
    kind = F.schema_of_variant(c)
    as_dec = F.try_variant_get(c, "$", "decimal(38,6)")
    numeric = kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$")
    whole = as_dec == F.floor(as_dec)
    return F.when(numeric & whole, F.try_variant_get(c, "$", "bigint"))


def decode_tokens(df: DataFrame, token: str = "token") -> DataFrame:
    """Add header, claims, signature, iss, sub, exp and error columns.

    Every intermediate (the parts, both decoded texts, both JSON values) is
    bound once with :func:`let`, and the result is one struct, so a filter
    on ``error`` pushed down by the optimizer repeats the decoding at most
    once instead of inlining it many times over.

    A JSON object may repeat a name; its last value counts.  This turns on a
    session setting (``allow_repeated_names``).
    """
    allow_repeated_names(df.sparkSession)
    t = F.col(token)

    def decoded(parts: Column) -> Column:
        three = F.coalesce(F.size(parts) == 3, F.lit(False))
        return let(F.struct(
            F.when(three, b64url_text(parts.getItem(0))).alias("h"),
            F.when(three, b64url_text(parts.getItem(1))).alias("c")), lambda hc: let(
            F.struct(json_object(hc.getField("h")).alias("hv"),
                     json_object(hc.getField("c")).alias("cv")), lambda j: fields(
                parts, three, hc.getField("h"), hc.getField("c"), j.getField("hv"),
                j.getField("cv"))))

    def fields(parts, three, h, c, hv, cv) -> Column:
        valid = three & hv.isNotNull() & cv.isNotNull()
        error = (F.when(t.isNull(), F.lit("null token"))
                 .when(~three, F.lit("token must have three parts"))
                 .when(h.isNull() | c.isNull(), F.lit("bad base64url or UTF-8"))
                 .when(~valid, F.lit("header or claims is not a JSON object")))

        def ok(x: Column) -> Column:
            return F.when(valid, x)

        return F.struct(ok(h).alias("header"), ok(c).alias("claims"),
                        ok(parts.getItem(2)).alias("signature"),
                        ok(claim_string(cv, "iss")).alias("iss"),
                        ok(claim_string(cv, "sub")).alias("sub"),
                        ok(claim_whole_seconds(cv, "exp")).alias("exp"),
                        error.alias("error"))

    out = df.withColumn("_d", let(F.split(t, r"\.", -1), decoded))
    names = ["header", "claims", "signature", "iss", "sub", "exp", "error"]
    return out.select(*[c for c in df.columns if c not in names],
                      *[F.col(f"_d.{n}").alias(n) for n in names])
