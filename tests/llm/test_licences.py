import math
import re
from collections import Counter

import pytest

from service_adoption.llm import licences

#: Made-up source tree.
FILES = [
    ("LICENSE", "Released under the MIT License."),
    ("a/one.py", "code\nmore code"),
    ("a/COPYING.txt", "Some words first.\nLicensed under the GNU General Public License, version 3."),
    ("a/b/two.py", "# Licensed under the Apache License, Version 2.0\nimport this"),
    ("a/b/c/three.py", None),
    ("a/b/c/four.py", "the license of this work is discussed below, and version 2.0 of the text too"),
    ("d/LICENSE.md", "no notice at all"),
    ("d/five.py", ""),
    ("d/five.py", ""),
    (None, "Released under the MIT License"),
]


def test_notices_and_inheritance(spark):
    rows = [(i, p, t, "clash") for i, (p, t) in enumerate(FILES)]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string, licence string")
    got = {r.doc_id: (r.licence, r.origin) for r in licences.scan_licences(files).collect()}
    assert got == {0: ("MIT", "notice"), 1: ("GPL-3.0", "inherited"), 2: ("GPL-3.0", "notice"), 3: ("Apache-2.0", "notice"),
                   4: ("GPL-3.0", "inherited"), 5: ("GPL-3.0", "inherited"), 6: (None, None),
                   7: (None, None), 8: (None, None), 9: (None, None)}


def found(spark, texts):
    """The licence of each text, each as a source file of its own."""
    files = spark.createDataFrame([(i, f"{i}/main.c", t) for i, t in enumerate(texts)], "doc_id long, path string, text string")
    return [r.licence for r in licences.scan_licences(files).orderBy("doc_id").collect()]


def test_whole_licence_texts_are_told_apart(spark):
    texts = licences.licence_texts()
    assert found(spark, [f"Copyright (c) 2020 A. Name\n\n{text}\nint main() {{}}" for _, text in texts]) == [name for name, _ in texts]


def test_headers_and_notices_across_lines_and_in_long_lines(spark):
    mit = dict(licences.licence_texts())["MIT"]
    gpl = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version. */"""
    other = "some quite different words that stand around it on the very same long line of this file"
    cases = [(gpl.format("", 3), "GPL-3.0"), (gpl.format("", 2), "GPL-2.0"), (gpl.format("Lesser ", 3), "LGPL-3.0"),
             ("# Licensed under the GNU General\n# Public License, version 3", "GPL-3.0"),
             (f"{other} Released under the MIT License {other}", "MIT"), (mit[:mit.index("THE SOFTWARE IS")] + mit[-500:], "MIT"),
             ("// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), ("// SPDX-License-Identifier: EPL-2.0", None),
             (f"{other}: license, copyright, version 2.0 of the public terms", None)]
    assert found(spark, [text for text, _ in cases]) == [name for _, name in cases]


def test_only_licence_files_stop_inheritance(spark):
    rows = [("LICENSE", "Released under the MIT License"), ("a/license.py", "import this"), ("a/x.py", ""),
            ("b/LICENSE-OURS", "All rights reserved"), ("b/c/x.py", "")]
    files = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, path string, text string")
    assert [r.licence for r in licences.scan_licences(files).orderBy("doc_id").collect()] == ["MIT", "MIT", "MIT", None, None]


def plain_cosines(line):
    """Cosine of a line with every template, over all terms and without any prefilter."""
    vectors = [Counter(re.findall(licences.TERM, text.lower())) for _, text in licences.TEMPLATES]
    n = len(vectors)
    spread = lambda term: sum(term in v for v in vectors)
    idf = lambda term: math.log((1 + n) / (1 + spread(term))) + 1 if spread(term) else 1.0
    size = lambda v: math.sqrt(sum((c * idf(t)) ** 2 for t, c in v.items()))
    own = Counter(re.findall(licences.TERM, line.lower()))
    return {name: sum(c * v[t] * idf(t) ** 2 for t, c in own.items()) / (size(own) * size(v))
            for (name, _), v in zip(licences.TEMPLATES, vectors)} if own else {}


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_lines_match_as_by_brute_force(spark, threshold):
    lines = [text for _, text in licences.TEMPLATES] + ["licensed under the", "the license version 2", "MIT", "public domain", "",
             "Copyright: licensed under the GNU General Public License, v2 or later", "BY-NC 4.0", "under the terms of 2.0"]
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    templates = licences.Templates(licences.TEMPLATES, threshold)
    got = {r.line: (r.licence, r.similarity) for r in licences.notices(frame, templates, threshold).collect()}
    expected = {}
    for line in lines:
        score, name = max(((s, n) for n, s in plain_cosines(line).items()), default=(0, None))
        if score >= threshold:
            expected[line] = (name, pytest.approx(score))
    assert got == expected


def test_no_files(spark):
    assert licences.scan_licences(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0
