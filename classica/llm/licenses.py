"""Find the licence of every file of a source tree.

The passages of a file that speak of licences are compared with licence
templates by the cosine of their sparse TF-IDF vectors. Passages are the
comment at the head of the file, a licence file as a whole, and the paragraphs
and lines of every file, all without comment marks. The file has the licence of
its best passage; an SPDX line states one outright. A file without a licence
inherits from the nearest directory above it that holds a licence file. All
steps are DataFrame operations.

Defined results for unusual input: a null text has no licence of its own; a
null path belongs to no directory; of several licence files in one directory
the one most similar to its template counts, then the first licence by name;
repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classica.llm.storage import field, stored

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA,
OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

# Licence identifiers with the notices, titles and phrases by which files and licence texts name them.
TEMPLATES = [
    ("AGPL-3.0", GNU_NOTICE.format(work="program", name="Affero ", version=3)),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_NAMES} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "CC0 1.0 Universal public domain dedication"),
    ("GPL-2.0", GNU_NOTICE.format(work="program", name="", version=2)),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", GNU_NOTICE.format(work="program", name="", version=3)),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""),
    ("LGPL-2.1", GNU_NOTICE.format(work="library", name="Lesser ", version=2.1)),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", GNU_NOTICE.format(work="library", name="Lesser ", version=3)),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
        use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
        the Software is furnished to do so, subject to the following conditions:"""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
]
LICENCE_LINE = r"(?i)licen[cs]|copyright|permission is hereby|redistribution|public domain|\bSPDX\b"
SPDX = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[A-Za-z0-9.+-]+)*)"
COMMENT_MARK = r"^\s*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--)"
COMMENT_EDGES = rf"{COMMENT_MARK}|\s*(?:\*+/|-->)?\s*$"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"


def _terms(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{N}.]+|\.(?=\s|$)"), "")


def passages(text: Column, path: Column) -> Column:
    """Distinct passages of a text that speak of licences, without comment marks."""
    lines = F.split(text, r"\r\n|[\r\n]")
    plain = F.transform(lines, lambda line: F.regexp_replace(line, COMMENT_EDGES, ""))
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(rf"{COMMENT_MARK}|^\s*$")), True)
    head = F.array_join(F.when(code > 0, F.slice(plain, 1, F.greatest(code - 1, F.lit(0)).cast("int"))).otherwise(plain), " ")
    whole = F.when(path.rlike(LICENCE_FILE), F.array_join(plain, " "))
    paragraphs = F.split(F.array_join(F.transform(plain, lambda line: F.when(F.trim(line) == "", "\n").otherwise(line)), " "), "\n")
    every = F.transform(F.concat(F.array(head, whole), paragraphs, plain), F.trim)
    return F.when(text.rlike(LICENCE_LINE), F.array_distinct(F.filter(every, lambda x: x.rlike(LICENCE_LINE))))


def line_licences(lines: DataFrame, least_cosine: float) -> DataFrame:
    """Best template per distinct passage `line`: `line, licence, cosine`; a licence stated by SPDX has a cosine of 2."""
    spark = lines.sparkSession
    templates = spark.createDataFrame([(i, *t) for i, t in enumerate(TEMPLATES)], "template int, licence string, line string")
    distinct = stored(lines.groupBy("line").agg(F.count("*").alias("copies")).withColumn("passage", F.md5("line")), "licence-passages")
    in_lines = stored(distinct.select("passage", "copies", F.explode(_terms(F.col("line"))).alias("term"))
                      .groupBy("passage", "copies", "term").count(), "licence-terms")
    in_templates = templates.select("template", "licence", F.explode(_terms(F.col("line"))).alias("term")).groupBy(
        "template", "licence", "term").count()
    # every term weighs by how few of all lines, templates included, hold it
    holding = (in_lines.select("term", "copies").unionByName(in_templates.select("term", F.lit(1).cast("long").alias("copies")))
               .groupBy("term").agg(F.sum("copies").alias("holding")))
    total = float((distinct.agg(F.sum("copies")).first()[0] or 0) + len(TEMPLATES))
    weights = holding.select("term", (F.log(F.lit(total) / F.col("holding")) + 1).alias("idf"))
    weighted = in_lines.join(weights, "term").withColumn("weight", F.col("count") * F.col("idf"))
    of_template = in_templates.join(weights, "term").withColumn("template_weight", F.col("count") * F.col("idf"))
    norms = weighted.groupBy("passage").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    template_norms = of_template.groupBy("template").agg(F.sqrt(F.sum(F.col("template_weight") ** 2)).alias("template_norm"))
    products = (weighted.join(of_template.select("template", "licence", "term", "template_weight"), "term")
                .groupBy("passage", "template", "licence").agg(F.sum(F.col("weight") * F.col("template_weight")).alias("product")))
    cosines = (products.join(norms, "passage").join(template_norms, "template")
               .withColumn("cosine", F.round(F.col("product") / (F.col("norm") * F.col("template_norm")), 6)))
    best = cosines.groupBy("passage").agg(F.min(F.struct((-F.col("cosine")).alias("key"), "licence")).alias("best"))
    similar = best.join(distinct, "passage").select("line", F.col("best.licence").alias("licence"), (-F.col("best.key")).alias("cosine"))
    stated = F.regexp_extract("line", SPDX, 1)
    named = distinct.select("line", stated.alias("licence"), F.lit(2.0).alias("cosine")).where("licence != ''")
    return stored(similar.where(F.col("cosine") >= least_cosine).unionByName(named), "licence-matches")


def find_licences(files: DataFrame, least_cosine: float = 0.6) -> DataFrame:
    """Licence of every file of `file_id, path, text`.

    Returns `file_id, path, licence, cosine, origin`, where `origin` is
    `own text`, `directory` or null, and `from_directory` for inherited ones.
    """
    parent = F.regexp_extract(field("path"), r"^(.*/)[^/]*$", 1)
    named = stored(files.select(
        field("file_id").alias("file_id"), field("path").alias("path"), parent.alias("directory"),
        passages(field("text"), F.coalesce(field("path"), F.lit(""))).alias("lines")), "licence-lines")
    lines = named.select("file_id", "path", F.explode("lines").alias("line"))
    licences = line_licences(lines, least_cosine)
    own = (lines.join(licences, "line").groupBy(F.col("file_id").alias("of_id"), F.col("path").alias("of_path"))
           .agg(F.min(F.struct((-F.col("cosine")).alias("key"), "licence")).alias("own")))
    found = named.drop("lines").join(own, F.col("file_id").eqNullSafe(F.col("of_id")) & F.col("path").eqNullSafe(F.col("of_path")), "left")
    declared = (found.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy(F.col("directory").alias("above"))
                .agg(F.min("own").alias("inherited")))
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)),
                        lambda n: F.when(n == 1, F.lit("")).otherwise(F.concat(F.array_join(F.slice(steps, 1, n - 1), "/"), F.lit("/"))))
    nearest = (named.where("directory is not null").select("directory").distinct()
               .select(F.col("directory").alias("below"), F.explode(F.array_distinct(above)).alias("above"))
               .join(declared, "above").groupBy("below")
               .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("nearest")))
    joined = found.join(nearest, F.col("directory") == F.col("below"), "left")
    source = F.coalesce("own", "nearest.inherited")
    origin = F.when(F.col("own").isNotNull(), "own text").when(F.col("nearest").isNotNull(), "directory")
    return joined.select("file_id", "path", source["licence"].alias("licence"), F.least(-source["key"], F.lit(1.0)).alias("cosine"), origin.alias("origin"),
                         F.when(F.col("own").isNull(), F.col("nearest.above")).alias("from_directory"))
