"""Licences of files: notices matched by TF-IDF cosine, then inherited from directories."""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetops.functions.tokens import let
from fleetops.session import work_path
from fleetops.sinks.tables import write_table

_GNU = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, " \
       "or (at your option) any later version"

_CREATIVE_COMMONS = {"": "", "-SA": "-ShareAlike", "-NC": "-NonCommercial", "-NC-SA": "-NonCommercial-ShareAlike",
                     "-ND": "-NoDerivatives", "-NC-ND": "-NonCommercial-NoDerivatives"}

# Customary notices, file headers and titles of licence texts, by licence identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-1.0", _GNU.format("General Public License", "1")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.0", _GNU.format("Library General Public License", "2")),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-2-Clause", "provided with the distribution. This software is provided by the copyright holders and contributors "
                     "\"as is\" and any express or implied warranties"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software"),
    *((f"CC-BY{short}-4.0", text) for short, long in _CREATIVE_COMMONS.items()
      for text in (f"Licensed under CC BY{short} 4.0.", f"Creative Commons Attribution{long} 4.0 International Public License")),
)
LEAST_COSINE = 0.7
# Terms that tell similar licences apart, version numbers included: a notice and a text must agree in them.
MARKS = r"affero|lesser|library|nc|sa|nd|noncommercial|sharealike|noderivatives|distribution|endorse|[0-9](\.[0-9]+)*"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)(\.[^/]*)?$"


def terms_of(text: Column) -> Column:
    """Lower-case words and numbers of a text; a dot inside a number stays."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _terms(text: str) -> list[str]:
    return re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", text.lower())


def _marks(terms: list[str]) -> list[str]:
    """The different marks among some terms; 2.0 is 2."""
    return sorted({re.sub(r"(\.0)+$", "", t) for t in terms if re.fullmatch(MARKS, t)})


def _weight(count: Column, total: int) -> Column:
    """Inverse document frequency of a term that ``count`` of ``total`` texts hold."""
    return 1 + F.log((1 + total) / (1 + count))


def notice_vectors(counts: DataFrame, total: int, notices: tuple[tuple[str, str], ...], least: float) -> list[dict]:
    """Each notice's number of words, share of every term in its length, and telling terms.

    A stretch of text must hold one of the telling terms to reach the cosine
    ``least``: the other terms together are too small a part of the notice.
    """
    terms = sorted({t for _, text in notices for t in _terms(text)})
    weights = dict.fromkeys(terms, 1 + math.log(1 + total))
    weights |= {r.term: r.weight for r in
                counts.where(F.col("term").isin(terms)).select("term", _weight(F.col("n"), total).alias("weight")).collect()}
    vectors = []
    for i, (_, text) in enumerate(notices):
        words = _terms(text)
        parts = sorted((words.count(t) * weights[t], t) for t in set(words))
        length, passed, telling = math.sqrt(sum(w * w for w, _ in parts)), 0.0, []
        for w, t in parts:
            passed += (w / length) ** 2
            if passed >= least ** 2 - 1e-9:
                telling.append(t)
        vectors.append({"notice": i, "words": len(words), "telling": telling, "marks": _marks(_terms(text)),
                        "parts": [{"term": t, "share": w / length} for w, t in parts]})
    return vectors


def notice_matches(files: DataFrame, path_col: str, text_col: str, notices: tuple[tuple[str, str], ...],
                   least: float) -> DataFrame:
    """``(path, licence, score)``: the notice that a stretch of each file is closest to.

    A notice is compared with every stretch of as many words as it has, so line
    breaks, comment marks and the words around it make no difference.  Both
    must agree in the version and in other ``MARKS``; without such a notice a
    text has no licence.
    """
    spark = files.sparkSession
    texts = files.select(F.col(path_col).alias("path"), terms_of(F.col(text_col)).alias("terms"))
    counts = write_table(texts.select(F.explode_outer(F.array_distinct("terms")).alias("term")).where("term is not null")
                         .groupBy("term").agg(F.count(F.lit(1)).alias("n")), work_path(spark, "term-counts"))
    total = files.count()
    vectors = notice_vectors(counts, total, notices, least)
    told = F.from_json(F.lit(json.dumps(vectors)), "array<struct<notice:int,words:int,telling:array<string>,marks:array<string>,"
                                                   "parts:array<struct<term:string,share:double>>>>")
    vocabulary = F.array(*map(F.lit, sorted({p["term"] for v in vectors for p in v["parts"]})))

    def possible(terms: Column) -> Column:
        """Notices of which a text holds enough terms, wherever they stand."""
        def held(found: Column) -> Column:
            return F.filter(told, lambda v: F.aggregate(
                v["parts"], F.lit(0.0), lambda s, p: s + F.when(F.array_contains(found, p["term"]), p["share"] * p["share"])
                .otherwise(0.0)) >= least ** 2 - 1e-9)
        return F.transform(let(F.array_intersect(vocabulary, terms), held), lambda v: v["notice"])

    pairs = let(F.col("terms"), lambda t: F.filter(F.array(F.struct(t.alias("terms"), possible(t).alias("notices"))),
                                                   lambda x: F.size(x["notices"]) > 0))
    near = write_table(texts.select("path", F.explode_outer(pairs).alias("x")).where("x is not null")
                       .select(F.monotonically_increasing_id().alias("row"), "path", "x.*"), work_path(spark, "licence-texts"))
    mark = F.when(F.col("term").rlike(f"^({MARKS})$"), F.regexp_replace("term", r"(\.0)+$", "")).alias("mark")
    words = (near.select("row", F.posexplode("terms").alias("at", "term")).join(counts, "term")
             .select("row", F.struct("at", "term", _weight(F.col("n"), total).alias("weight"), mark).alias("word"))
             .groupBy("row").agg(F.sort_array(F.collect_list("word")).alias("words")))

    def stretches(text: Column, vector: Column) -> Column:
        """Every stretch of the notice's length that holds one of its telling terms and agrees in its marks."""
        marks = F.filter(text, lambda w: F.array_contains(vector["telling"], w["term"]))
        starts = F.array_distinct(F.flatten(F.transform(
            marks, lambda w: F.sequence(F.greatest(F.lit(0), w["at"] - vector["words"] + 1), w["at"]))))
        cut = F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice(text, s + 1, vector["words"]).alias("words")))
        return F.filter(cut, lambda x: F.array_sort(F.array_distinct(F.array_compact(
            F.transform(x["words"], lambda w: w["mark"])))) == vector["marks"])

    found = let(F.element_at(told, F.col("notice") + 1), lambda v: stretches(F.col("words"), v))
    terms = (words.join(near.select("row", F.explode("notices").alias("notice")), "row")
             .select("row", "notice", F.explode_outer(found).alias("x")).where("x is not null")
             .select("row", "notice", "x.start", F.explode("x.words").alias("word"))
             .groupBy("row", "notice", "start", "word.term").agg((F.count(F.lit(1)) * F.first("word.weight")).alias("weight")))
    # The notices' vectors are a few hundred rows.
    shares = spark.createDataFrame([(v["notice"], notices[v["notice"]][0], p["term"], p["share"]) for v in vectors
                                    for p in v["parts"]], "notice int, licence string, term string, share double")
    scored = (terms.join(F.broadcast(shares), ["notice", "term"], "left").groupBy("row", "notice", "start")
              .agg(F.max("licence").alias("licence"),
                   F.round(F.sum(F.col("weight") * F.coalesce("share", F.lit(0.0)))
                           / F.sqrt(F.sum(F.col("weight") * F.col("weight"))), 6).alias("score"))
              .where(F.col("score") >= least))
    return (scored.join(near.select("row", "path"), "row").groupBy("path")
            .agg(F.max(F.struct("score", (-F.col("notice")).alias("rank"), "licence")).alias("best"))
            .select("path", "best.licence", "best.score"))


def directory_of(path: Column) -> Column:
    """The path before its last '/', or '' at the top."""
    name = F.substring_index(path, "/", -1)
    return F.substring(path, F.lit(1), F.greatest(F.lit(0), F.length(path) - F.length(name) - 1))


def file_licences(files: DataFrame, path_col: str = "path", text_col: str = "text",
                  notices: tuple[tuple[str, str], ...] = NOTICES, least: float = LEAST_COSINE) -> DataFrame:
    """``licence``, ``score`` and ``licensed_by`` of every file.

    A file whose own text has a stretch close enough to a notice has that
    licence, and ``licensed_by`` is its own path.  Other files take the
    licence of the nearest directory above them that holds a licence file.
    ``licensed_by`` then names that file; of several, the closest match counts.
    Files with neither have nulls.

    Every word of every text is looked at.  Null and empty texts match
    nothing but inherit; a null path has no directory and inherits nothing.
    Paths should be unique: rows that repeat one share the best match of their
    texts.  Other columns are ignored.
    """
    spark = files.sparkSession
    matched = write_table(notice_matches(files, path_col, text_col, notices, least), work_path(spark, "notices"))
    offers = (matched.where(F.col("path").rlike(LICENCE_FILE)).withColumn("directory", directory_of(F.col("path")))
              .groupBy("directory").agg(F.max(F.struct("score", "licence", "path")).alias("offer")))
    paths = files.select(F.col(path_col).alias("path")).withColumn("directory", directory_of(F.col("path")))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (paths.select("directory").where("directory is not null").distinct()
                 .withColumn("above", F.explode(F.array_distinct(above)))
                 .join(offers.withColumnRenamed("directory", "above"), "above")
                 .groupBy("directory").agg(F.max_by("offer", F.length("above")).alias("offer")))
    own = F.col("licence").isNotNull()
    return (paths.join(matched, "path", "left").join(inherited, "directory", "left")
            .select(F.col("path").alias(path_col),
                    F.when(own, F.col("licence")).otherwise(F.col("offer.licence")).alias("licence"),
                    F.when(own, F.col("score")).otherwise(F.col("offer.score")).alias("score"),
                    F.when(own, F.col("path")).otherwise(F.col("offer.path")).alias("licensed_by")))
