"""Licences of a small source tree made for the test."""

import math
import re
from collections import Counter

from classica.llm.licenses import BSD_CONDITIONS, BSD_DISCLAIMER, BSD_NAMES, GNU_NOTICE, TEMPLATES, find_licences, line_licences

MIT = "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software\n"


def test_own_and_inherited_licences(spark):
    files = [("LICENSE", "Apache License Version 2.0, January 2004\n"), ("a.py", "x = 1"), ("lib/b.py", "y = 2"),
             ("lib/gpl.py", "# licensed under the GNU General Public License, version 3\nz"), ("vendor/LICENSE.txt", MIT),
             ("vendor/deep/er/c.c", "int c;"), ("vendor/notes.txt", "A licence to kill is what the agent had in that film"),
             ("vendors/d.c", None), (None, "text"), ("a.py", "x = 1")]
    table = spark.createDataFrame([(i, p, t) for i, (p, t) in enumerate(files)], "file_id long, path string, text string")
    got = {r["file_id"]: (r["licence"], r["origin"], r["from_directory"]) for r in find_licences(table).collect()}
    apache = ("Apache-2.0", "directory", "")
    assert got == {0: ("Apache-2.0", "own text", None), 1: apache, 2: apache, 3: ("GPL-3.0", "own text", None),
                   4: ("MIT", "own text", None), 5: ("MIT", "directory", "vendor/"), 6: ("MIT", "directory", "vendor/"), 7: apache,
                   8: (None, None, None), 9: apache}
    assert find_licences(table.limit(0)).count() == 0


def comment(text, mark):
    return "".join(f"{mark} {line}\n" for line in ["Copyright 2020 Some Author", "", *text.splitlines()])


def test_headers_of_common_licences(spark):
    warranty = "\n\nThis program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."
    headers = {
        "GPL-2.0": comment(GNU_NOTICE.format(work="program", name="", version=2).replace(":", ";") + warranty, "#"),
        "GPL-3.0": comment(GNU_NOTICE.format(work="program", name="", version=3) + warranty, "//"),
        "AGPL-3.0": comment(GNU_NOTICE.format(work="program", name="Affero ", version=3) + warranty, " *"),
        "LGPL-2.1": comment(GNU_NOTICE.format(work="library", name="Lesser ", version=2.1) + warranty, "--"),
        "ISC": comment(dict(TEMPLATES)["ISC"], "#"),
        "BSD-2-Clause": comment(f"{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}", "#"),
        "BSD-3-Clause": f"/*\n{comment(f'{BSD_CONDITIONS} {BSD_NAMES} {BSD_DISCLAIMER}', ' *')} */\n",
        "Apache-2.0 OR MIT": "/* SPDX-License-Identifier: Apache-2.0 OR MIT */\n",
        "GPL-2.0-only": "# SPDX-License-Identifier: GPL-2.0-only\n# Released under the MIT License\n",
    }
    files = [(name, f"src/{i}.c", header + "int licence = 1;\n") for i, (name, header) in enumerate(headers.items())]
    got = find_licences(spark.createDataFrame(files, "file_id string, path string, text string")).collect()
    assert {r["file_id"]: r["licence"] for r in got} == {name: name for name in headers}


def test_cosines_equal_a_plain_computation(spark):
    lines = ["Released under the MIT License, by us", "This licence is version 3 of the General Public License", "Licensed under CC BY 4.0",
             "Released under the MIT License, by us", "a licence for fishing"]

    def terms(text):
        return Counter(t for t in re.split(r"[^\w.]+|\.(?=\s|$)", text.lower()) if t)

    texts = [terms(t) for t in lines] + [terms(t) for _, t in TEMPLATES]
    idf = {t: math.log(len(texts) / sum(t in other for other in texts)) + 1 for text in texts for t in text}

    def cosine(a, b):
        def dot(x, y):
            return sum(n * y[t] * idf[t] ** 2 for t, n in x.items() if t in y)
        return round(dot(a, b) / math.sqrt(dot(a, a) * dot(b, b)), 6)

    expected = {line: min((-cosine(terms(line), terms(t)), name) for name, t in TEMPLATES) for line in lines}
    got = line_licences(spark.createDataFrame([(line,) for line in lines], "line string"), 0.01).collect()
    assert {r["line"]: (r["licence"], round(r["cosine"], 5)) for r in got} == {
        line: (name, round(-key, 5)) for line, (key, name) in expected.items()}
