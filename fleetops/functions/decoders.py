"""Small per-value decoders run inside Arrow-batched pandas UDFs.

Spark has no YAML reader, EXIF parser or byte-width line cutter, so these
few functions run in Python on the executors, one Arrow batch at a time.
Everything around them (reading, filtering, exploding, joining) stays in
Spark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType


# ---------------------------------------------------------------- YAML server lists


class Whole(str):
    """Text of a YAML integer."""


def _tagged_loader():
    """A loader that keeps scalars as written, but tells nulls and integers."""
    import yaml

    class Loader(yaml.SafeLoader):
        pass

    for tag in ("bool", "float", "timestamp"):
        Loader.add_constructor(f"tag:yaml.org,2002:{tag}", lambda _, node: node.value)
    Loader.add_constructor("tag:yaml.org,2002:int", lambda _, node: Whole(node.value))
    return Loader


def parse_server_list(text: str | None) -> str:
    """JSON of {schema_version, prefix_md, servers: [{name, ssh}], error}.

    Scalars are loaded as strings (no implicit typing, so version 1.10
    stays '1.10') and cast by the expected shape: optional
    Meta.SchemaVersion (integer), Page.PrefixMD (string) and Servers (a
    list of mappings with Name and SSH).  Other keys are ignored; missing
    strings are '' and a missing SchemaVersion is 0.
    """
    import yaml

    def bad(msg: str) -> str:
        return json.dumps({"error": msg})

    if text is None:
        return bad("file is not UTF-8 text")
    try:
        doc = yaml.load(text, Loader=_tagged_loader())
    except yaml.YAMLError as exc:
        return bad(f"invalid YAML: {str(exc).splitlines()[0]}")
    if doc is None:
        doc = {}
    if not isinstance(doc, dict):
        return bad("top level is not a mapping")

    def section(name: str) -> dict:
        v = doc.get(name)
        if v is None or v == "":
            return {}
        if not isinstance(v, dict):
            raise ValueError(f"{name} is not a mapping")
        return v

    def text_of(m: dict, name: str) -> str:
        v = m.get(name)
        if v is None:
            return ""
        if not isinstance(v, str):
            raise ValueError(f"{name} is not a string")
        return v

    try:
        meta, page = section("Meta"), section("Page")
        sv = meta.get("SchemaVersion")
        if sv is None or sv == "":
            version = 0
        elif isinstance(sv, Whole) and sv.lstrip("+-").isdigit():
            version = int(sv)
            if not -2**31 <= version < 2**31:
                raise ValueError("SchemaVersion out of range")
        else:
            raise ValueError("SchemaVersion is not an integer")
        prefix = text_of(page, "PrefixMD")
        raw_servers = doc.get("Servers")
        if raw_servers is None or raw_servers == "":
            raw_servers = []
        if not isinstance(raw_servers, list):
            raise ValueError("Servers is not a list")
        servers = []
        for s in raw_servers:
            if s is None or s == "":
                s = {}
            if not isinstance(s, dict):
                raise ValueError("a server is not a mapping")
            servers.append({"name": text_of(s, "Name"), "ssh": text_of(s, "SSH")})
    except ValueError as exc:
        return bad(str(exc))
    return json.dumps({"schema_version": version, "prefix_md": prefix, "servers": servers,
                       "error": None})


@pandas_udf(StringType())
def server_list_json(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: parse_server_list(None if pd.isna(t) else t))


# ---------------------------------------------------------------- EXIF GPS


def _tiff_has_latitude(t: bytes) -> str:
    if len(t) < 8 or t[:2] not in (b"II", b"MM"):
        return "error"
    order = "little" if t[:2] == b"II" else "big"

    def u16(i: int) -> int:
        if i < 0 or i + 2 > len(t):
            raise IndexError
        return int.from_bytes(t[i:i + 2], order)

    def u32(i: int) -> int:
        if i < 0 or i + 4 > len(t):
            raise IndexError
        return int.from_bytes(t[i:i + 4], order)

    def entries(off: int):
        n = u16(off)
        for k in range(n):
            e = off + 2 + 12 * k
            yield u16(e), e

    try:
        if u16(2) != 42:
            return "error"
        gps_off = None
        for tag, e in entries(u32(4)):
            if tag == 0x8825:
                gps_off = u32(e + 8)
        if gps_off is None:
            return "absent"
        return "found" if any(tag == 0x0002 for tag, _ in entries(gps_off)) else "absent"
    except IndexError:
        return "error"


def gps_status(data: bytes | None) -> str:
    """'found', 'absent' or 'error' for the GPS latitude tag of a JPEG's EXIF."""
    if data is None or len(data) < 4 or data[:2] != b"\xff\xd8":
        return "error"
    i, n = 2, len(data)
    while i + 4 <= n:
        if data[i] != 0xFF:
            return "error"
        marker = data[i + 1]
        if marker == 0xFF:
            i += 1
            continue
        if marker == 0x01 or 0xD0 <= marker <= 0xD8:
            i += 2
            continue
        if marker in (0xDA, 0xD9):
            return "error"
        length = int.from_bytes(data[i + 2:i + 4], "big")
        if length < 2 or i + 2 + length > n:
            return "error"
        seg = data[i + 4:i + 2 + length]
        if marker == 0xE1 and seg[:6] == b"Exif\x00\x00":
            return _tiff_has_latitude(seg[6:])
        i += 2 + length
    return "error"


@pandas_udf(StringType())
def gps_status_udf(contents: pd.Series) -> pd.Series:
    return contents.map(lambda b: gps_status(None if b is None else bytes(b)))


# ---------------------------------------------------------------- byte-width chunks


def chunk_text(text: str | None, width: int) -> list[str]:
    """Cut each '\\n'-separated line into chunks of at least ``width`` UTF-8 bytes.

    Characters are appended one at a time; right after an append that
    brings the chunk to ``width`` bytes or more, the chunk is emitted.  A
    non-empty rest ends the line's chunks; empty lines give none.

    Worked on the UTF-8 bytes: the character that brings a chunk starting
    at byte ``b`` to ``width`` bytes is the one holding byte
    ``b + width - 1``, so each cut is that index moved past the character's
    continuation bytes (at most three), one step per chunk.
    """
    if text is None:
        return []
    out: list[str] = []
    for line in text.encode("utf-8").split(b"\n"):
        n = len(line)
        if line.isascii():
            out.extend(line[i:i + width].decode("ascii") for i in range(0, n, width))
            continue
        start = 0
        while start < n:
            end = start + width
            if end >= n:
                out.append(line[start:].decode("utf-8"))
                break
            while end < n and (line[end] & 0xC0) == 0x80:
                end += 1
            out.append(line[start:end].decode("utf-8"))
            start = end
    return out


def chunk_udf(width: int):
    """A pandas UDF cutting a text column into an array of chunks."""

    @pandas_udf(ArrayType(StringType()))
    def chunks(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: chunk_text(None if pd.isna(t) else t, width))

    return chunks
