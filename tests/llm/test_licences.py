import math
import re
from collections import Counter

from tagstream.llm.licences import LEAST_COSINE, Wordings, file_licences
from tagstream.llm.wordings import WORDINGS

SCHEMA = "doc_id int, path string, text string, licence string, score int"


def test_notices_and_nearest_folder(spark):
    rows = [
        ("LICENSE", "Released under the MIT License."),
        ("a/b/COPYING.txt", "intro\n\nThis work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/d/file.py", "no notice"),
        ("a/bc/file.py", None),
        ("a/b/own.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
        ("top.txt", ""),
        (None, "text"),
        ("a/b/x.txt", "a licence to say whatever comes to mind in a long line about nothing"),
        ("a/b/x.txt", "word " * 200_000),
    ]
    df = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], SCHEMA)
    got = {r.doc_id: (r.licence, r.inherited_from) for r in file_licences(df).collect()}
    assert got == {
        0: ("MIT", None), 1: ("GPL-3.0", None), 2: ("GPL-3.0", "a/b"), 3: ("MIT", ""), 4: ("Apache-2.0", None),
        5: ("MIT", ""), 6: (None, None), 7: ("GPL-3.0", "a/b"), 8: ("GPL-3.0", "a/b"),
    }
    assert file_licences(df.limit(0)).collect() == []


def test_every_wording_is_told_from_the_others(spark):
    df = spark.createDataFrame([(i, f"{i}/f", t, "", 0) for i, (_, t) in enumerate(WORDINGS)], SCHEMA)
    assert {r.doc_id: r.licence for r in file_licences(df).collect()} == {i: n for i, (n, _) in enumerate(WORDINGS)}


GPL_HEADER = """#!/usr/bin/python
# Copyright (C) 2020 The Authors
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {title} as published by
# the Free Software Foundation, either version {version} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {title} for more details.

import os
"""
APACHE_HEADER = """/*
 * Copyright 2020 The Authors
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 */
package a;
"""
MPL_HEADER = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""


def bsd(clauses):
    full = next(text for name, text in WORDINGS if name == f"BSD-{clauses}-Clause" and len(text) > 500)
    return "Copyright (c) 2020, The Authors\nAll rights reserved.\n\n" + re.sub(r" (?=[123T][.H])", "\n\n", full)


def test_standard_headers_and_licence_files(spark):
    cases = [
        ("GPL-3.0", GPL_HEADER.format(title="General Public License", version=3)),
        ("GPL-2.0", GPL_HEADER.format(title="General Public License", version=2)),
        ("AGPL-3.0", GPL_HEADER.format(title="Affero General Public License", version=3)),
        ("LGPL-2.1", GPL_HEADER.format(title="Lesser General Public License", version=2.1)),
        ("Apache-2.0", APACHE_HEADER),
        ("MPL-2.0", MPL_HEADER),
        ("BSD-2-Clause", bsd(2)),
        ("BSD-3-Clause", bsd(3)),
        ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n" + "terms and conditions " * 2000),
        ("Apache-2.0", "    Apache License\n  Version 2.0, January 2004\n http://www.apache.org/licenses/\n\n" + "terms and conditions " * 2000),
        ("MIT", "// SPDX-License-Identifier: MIT\nint main;"),
        ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
        (None, "# SPDX-License-Identifier: EUPL-1.2"),
        (None, "Copyright 2020 The Authors. All rights reserved."),
        (None, "You need a driving license to drive a car under the terms of the law."),
    ]
    df = spark.createDataFrame([(None, f"{i}/f", text, "", 0) for i, (_, text) in enumerate(cases)], SCHEMA)
    assert {int(r.path[:-2]): r.licence for r in file_licences(df).collect()} == {i: name for i, (name, _) in enumerate(cases)}


def test_cosine_equals_plain_formula():
    terms = [Counter(re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", text.lower())) for _, text in WORDINGS]
    weight = lambda t: math.log(1 + len(terms)) + 1 - (math.log(1 + n) if (n := sum(t in c for c in terms)) else 0)
    vector = lambda c: {t: n * weight(t) for t, n in c.items()}
    size = lambda v: math.sqrt(sum(x * x for x in v.values()))
    for text in ("licensed under some mit terms", "unknown words under version 2.0", GPL_HEADER.lower()):
        own = vector(Counter(re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", text)))
        best = max(sum(x * own.get(t, 0) for t, x in v.items()) / size(v) / size(own) for v in map(vector, terms))
        assert math.isclose(Wordings().closest(text)[0], best)
    assert Wordings().licence([]) == (None, None) and LEAST_COSINE < 1
