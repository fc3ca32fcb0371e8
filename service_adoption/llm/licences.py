"""Licence scan: notices and licence texts found by TF-IDF cosine, then inherited from the nearest licence file.

Short notices (one sentence) are compared word by word, with each line of a file and with each run
of neighbouring words as long as one of the notices, across line breaks. A line or run can only
reach the threshold with a notice if it has one of that notice's telling terms: by the
Cauchy-Schwarz inequality, a notice's other terms together stay below it. Each different line or
run is scored once, however many files repeat it.

Longer templates, which are the usual headers and whole licence texts, are compared by their word
triples, which say more than single words about a long text. The similarity is the cosine between a
template and the part of it that the file has, so code or other text around it doesn't count.

A file without a notice takes the licence of the closest directory above it that has a licence
file, and none if that file's licence is unknown. Directories, not files, are joined to their
ancestors, so a directory with a third of all files is resolved once. All work is DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Short notices as they stand in file headers and licence files, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
]
TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
#: Program and data files can have such a name too, but hold no directory's licence.
LICENCE_FILE = (r"(?i)(^|/)(licen[cs]es?|copying|unlicense)([-_. ][^/]*)?"
                r"(?<!\.(c|cc|cpp|cs|css|go|h|hpp|java|js|json|jsx|kt|php|pl|py|rb|rs|scala|sh|sql|swift|ts|tsx|xml|ya?ml))$")
THRESHOLD = 0.8
#: Terms of no template weigh like a term of all: words around a notice dilute it only slowly.
OTHER_IDF = 1.0
#: Every header and licence text says one of these; a text without them and without telling terms isn't compared.
MENTION = "licen[cs]e|copyright"
#: The words from each word on, in a text of terms with single spaces.
TRIPLE = r"(?<![^ ])(?=([^ ]+ [^ ]+ [^ ]+))"

GNU = [("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
       ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
       ("AGPL-3.0", "Affero General Public License", "3")]
GNU_HEADERS = [
    "under the terms of the GNU {0} as published by the Free Software Foundation; either version {1} of the License, or"
    " (at your option) any later version",
    "under the terms of the GNU {0} as published by the Free Software Foundation, version {1} of the License",
    "under the terms of the GNU {0} version {1} as published by the Free Software Foundation",
    "under the terms of version {1} of the GNU {0} as published by the Free Software Foundation",
]
#: Headers as source files have them, by SPDX identifier.
HEADERS = [(name, header.format(title, version)) for name, title, version in GNU for header in GNU_HEADERS] + [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
                   " compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "licenses this file to you under the Apache License, Version 2.0 (the \"License\"); you may not use this"
                   " file except in compliance with the License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
                " was not distributed with this file, You can obtain one at"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
]


def long_templates() -> list[tuple[str, str]]:
    """Headers, whole licence texts and the SPDX tags of their licences."""
    texts = licence_texts()
    return HEADERS + texts + [(name, f"SPDX-License-Identifier: {name}") for name, _ in texts]


def licence_texts() -> list[tuple[str, str]]:
    """The whole licence texts of this package, by SPDX identifier."""
    found = [f for f in package_files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in found)


class Templates:
    """Unit TF-IDF vectors of the templates, and the terms without which no line can match."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        counts = [Counter(re.findall(TERM, text.lower())) for _, text in templates]
        spread = Counter(term for c in counts for term in c)
        self.names = [name for name, _ in templates]
        self.idf = {t: math.log((1 + len(counts)) / (1 + n)) + 1 for t, n in spread.items()}
        self.vectors, self.telling = [], set()
        for c in counts:
            size = math.sqrt(sum((n * self.idf[t]) ** 2 for t, n in c.items()))
            vector = {t: n * self.idf[t] / size for t, n in c.items()}
            self.vectors.append(vector)
            rest = 1.0
            # Rare terms first and long ones next, as other text has these least.
            for term, weight in sorted(vector.items(), key=lambda x: (-self.idf[x[0]], -len(x[0]), x[0])):
                if rest >= threshold ** 2:
                    self.telling.add(term)
                    rest -= weight ** 2

        self.lengths = sorted({sum(c.values()) for c in counts})
        self.pattern = rf"(?<![a-z0-9])(?:{'|'.join(map(re.escape, sorted(self.telling)))})(?![a-z0-9])"

    def may_match(self, line: str | Column) -> Column:
        """Whether the column has a telling term; no other line can reach the threshold."""
        return F.lower(line).rlike(self.pattern)

    def runs(self, words: str) -> Column:
        """All runs of neighbouring words as long as a template, from places shortly before a telling term."""
        most = self.lengths[-1]
        near = rf"(?<![^ ])(?=(?:[^ ]+ ){{0,{most - 1}}}?[^ ]*{self.pattern})(?=((?:[^ ]+ ){{0,{most - 1}}}[^ ]+))"
        longest = F.regexp_extract_all(words, F.lit(near), F.lit(1))
        return F.flatten(F.transform(longest, lambda run: F.array(*[F.substring_index(run, " ", n) for n in self.lengths])))


def triple_weights(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """Each template's word triples: triple, template, licence, share of the squared length, and that square."""
    triples = []
    for _, text in templates:
        terms = re.findall(TERM, text.lower())
        triples.append({" ".join(terms[i:i + 3]) for i in range(len(terms) - 2)})
    spread = Counter(t for own in triples for t in own)
    square = {t: (math.log((1 + len(templates)) / (1 + n)) + 1) ** 2 for t, n in spread.items()}
    rows = []
    for number, ((name, _), own) in enumerate(zip(templates, triples)):
        whole = sum(square[t] for t in own)
        rows += [(t, number, name, square[t] / whole, whole) for t in sorted(own)]
    return spark.createDataFrame(pa.table(list(map(pa.array, zip(*rows))), ["triple", "template", "licence", "share", "whole"]))


def long_notices(texts: DataFrame, templates: list[tuple[str, str]], threshold: float) -> DataFrame:
    """Headers and licence texts in ``texts`` (path, words): path, evidence, similarity, licence.

    ``evidence`` grows with the similarity and with the template's length, so that a licence that
    contains another one's text goes before it.
    """
    weights = F.broadcast(triple_weights(texts.sparkSession, templates))
    return (texts.withColumn("file", F.monotonically_increasing_id())
            .select("path", "file", F.explode(F.array_distinct(F.regexp_extract_all("words", F.lit(TRIPLE), F.lit(1)))).alias("triple"))
            .join(weights, "triple")
            .groupBy("path", "file", "template", "licence").agg(F.sum("share").alias("share"), F.max("whole").alias("whole"))
            .where(F.col("share") >= threshold ** 2)
            .select("path", (F.col("share") ** 2 * F.col("whole")).alias("evidence"),
                    F.least(F.sqrt("share"), F.lit(1.0)).alias("similarity"), "licence"))


def notices(lines: DataFrame, templates: Templates, threshold: float) -> DataFrame:
    """The best template of each different ``line`` that reaches the threshold: line, licence, similarity."""
    idf = F.create_map(*[F.lit(x) for pair in templates.idf.items() for x in pair])
    terms = (lines.where(templates.may_match("line")).select("line").distinct()
             .select("line", F.explode(F.regexp_extract_all(F.lower("line"), F.lit(TERM), 0)).alias("term"))
             .groupBy("line", "term").count()
             .withColumn("weight", F.col("count") * F.coalesce(F.try_element_at(idf, F.col("term")), F.lit(OTHER_IDF))))
    products = []
    for name, vector in zip(templates.names, templates.vectors):
        own = F.create_map(*[F.lit(x) for pair in vector.items() for x in pair])
        products.append(F.sum(F.col("weight") * F.coalesce(F.try_element_at(own, F.col("term")), F.lit(0.0))).alias(name))
    best = F.greatest(*[F.struct(F.col(f"`{name}`").alias("product"), F.lit(name).alias("licence")) for name in templates.names])
    return (terms.groupBy("line").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"), *products)
            .select("line", best.alias("best"), "size")
            .select("line", "best.licence", (F.col("best.product") / F.col("size")).alias("similarity"))
            .where(F.col("similarity") >= threshold))


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``files`` (doc_id, path, text): doc_id, path, licence, origin, similarity.

    ``origin`` is 'notice' for a file with a notice of its own and 'inherited' for one below a
    licence file; otherwise it and the licence are null, as they are where the closest licence file
    is not recognised. A header or licence text goes before a short notice (``templates``), and the
    most similar short notice before others; ties go to the alphabetically last licence. Files that
    share a path share their notices. Null texts have no notice, and rows with a null path get no
    licence. Other columns are not read.
    """
    known = Templates(templates, threshold)
    text = F.lower("text")
    texts = (files.where(text.rlike(f"{MENTION}|{known.pattern}"))
             .select("path", "text", F.array_join(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), " ").alias("words")))
    lines = (texts.select("path", F.explode(F.array_distinct(F.concat(F.split("text", "\n"), known.runs("words")))).alias("line"))
             .where(known.may_match("line")))
    short = lines.join(notices(lines, known, threshold), "line").select("path", F.lit(0.0).alias("evidence"), "similarity", "licence")
    own = (short.union(long_notices(texts, long_templates(), threshold))
           .groupBy("path").agg(F.max(F.struct("evidence", "similarity", "licence")).alias("own")))
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    licensed = (files.select("path").where(F.col("path").rlike(LICENCE_FILE)).join(own, "path", "left")
                .groupBy(directory.alias("above")).agg(F.max("own").alias("inherited")))
    rows = files.select("doc_id", "path", directory.alias("directory"))
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (rows.select("directory").distinct().select("directory", F.posexplode(ancestors).alias("depth", "above"))
               .join(licensed, "above")
               .groupBy("directory").agg(F.max_by("inherited", "depth").alias("inherited")))
    found = F.coalesce("own", "inherited")
    return (rows.join(own, "path", "left").join(nearest, "directory", "left")
            .select("doc_id", "path", found["licence"].alias("licence"),
                    F.when(F.col("own").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "inherited").alias("origin"),
                    found["similarity"].alias("similarity")))
