"""Operators that find equal or similar texts, against brute force on made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from reelwise.llm import decontaminate, licenses, near_duplicates
from reelwise.llm.components import connected_components

WORDS = [f"w{i}" for i in range(60)]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def test_benchmark_phrases_equal_a_brute_force_search(spark, texts):
    rng = random.Random(1)
    items = [(1, sentence(rng, 25)), (2, sentence(rng, 4)), (3, None), (4, "--"), (5, sentence(rng, 10))]
    items.append((6, items[0][1]))
    docs = [(i, sentence(rng, 30)) for i in range(20)]
    docs += [(30, f"a {items[0][1].upper()}! b"), (31, items[1][1]), (32, f"{items[4][1]} {items[4][1]}"), (33, None), (34, ""),
             (35, " ".join(items[0][1].split()[:9])), (36, "é" + items[4][1])]
    docs.append(docs[20])
    phrases = {}
    for item, text in items:
        w = words(text)
        for s in range(max(1, len(w) - 9) if w else 0):
            phrases.setdefault(tuple(w[s:s + 10]), set()).add(str(item))
    expected = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for phrase, ids in phrases.items():
            for s in range(len(w) - len(phrase) + 1):
                if tuple(w[s:s + len(phrase)]) == phrase:
                    hit |= set(range(s, s + len(phrase)))
                    found |= ids
        if hit:
            expected[doc] = (len(hit), sorted(found))
    got = decontaminate.contaminated_documents(texts(docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r["items"]) for r in got.collect()} == expected


def test_slack_finds_phrases_with_an_added_word(spark, texts):
    phrase = [f"r{i}" for i in range(10)]
    docs = texts([(1, " ".join(phrase)), (2, " ".join(phrase[:1] + ["new"] + phrase[1:]))])
    phrases = decontaminate.item_phrases(spark.createDataFrame([(1, " ".join(phrase))], "item_id long, text string"))
    anchors = decontaminate.rarest_terms(docs, phrases)
    index = decontaminate.positional_index(docs, anchors.select("term").distinct())
    near = decontaminate.find_phrases(index, anchors, slack=1)
    assert {r.doc_id for r in near.collect()} == {1, 2}
    assert {r.doc_id for r in decontaminate.exact_phrases(docs, near).collect()} == {1}
    assert [r.doc_id for r in decontaminate.find_phrases(index, anchors).collect()] == [1]


def test_large_benchmarks_are_searched_without_shuffling_texts(spark, texts, monkeypatch, capsys):
    rng = random.Random(9)
    items = spark.createDataFrame([(i, sentence(rng, 14)) for i in range(9)] + [(None, "w1")], "item_id long, text string")
    passages = [r.text for r in items.collect()]
    docs = texts([(i % 17 or None, f"{sentence(rng, 20)} {passages[i % 10]} {sentence(rng, 5)}") for i in range(40)])

    def found():
        return sorted((str(r.doc_id), r.n_hit, r["items"]) for r in decontaminate.contaminated_documents(docs, items).collect())

    expected = found()
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(decontaminate, "small", lambda table: table.hint("merge"))
    assert found() == expected and expected
    phrases = decontaminate.item_phrases(items)
    anchors = decontaminate.rarest_terms(docs, phrases)
    index = decontaminate.positional_index(docs, anchors.select("term").distinct())
    for plan in (anchors, index, decontaminate.find_phrases(index, anchors)):
        capsys.readouterr()
        plan.explain("formatted")
        exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
        assert exchanges and not any(re.search(r"\b(text|words)#", columns) for columns in exchanges)


def test_near_duplicates_equal_a_brute_force_join(texts):
    rng = random.Random(2)
    base = [[f"{g}x{rng.randrange(10 ** 6)}" for _ in range(120)] for g in range(4)]
    docs = []
    for g, w in enumerate(base):
        for k in range(15):
            copy = list(w)
            for _ in range(k % 5):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10 ** 6)}"
            docs.append((100 * g + k, " ".join(copy)))
    docs += [(900, None), (901, ""), (902, "!"), (903, "One two"), (904, "one, two"), (905, "one two three"), (906, sentence(rng, 5000))]
    docs.append(docs[3])

    def shingles(text):
        w = words(text)
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in docs}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = dict.fromkeys(sets, 0)
    distinct = {i: tuple(words(t)) for i, t in docs}
    for a in sets:
        partners = set()
        for b in sets:
            if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
                if distinct[a] != distinct[b]:
                    partners.add(distinct[b])
        links[a] = len(partners)
    rows = near_duplicates.near_duplicate_classes(texts(docs)).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: r.class_id for r in rows} == {i: root(i) for i in sets}
    assert {r.doc_id: r.n_links for r in rows} == links


def test_blocks_of_a_large_group_find_the_same_links(texts, monkeypatch):
    rng = random.Random(3)
    w = [f"b{i}" for i in range(200)]
    docs = []
    for k in range(24):
        copy = list(w)
        copy[rng.randrange(200)] = f"n{k}"
        docs.append((k, " ".join(copy)))
    whole = sorted(map(tuple, near_duplicates.near_duplicate_classes(texts(docs)).collect()))
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 5)
    assert sorted(map(tuple, near_duplicates.near_duplicate_classes(texts(docs)).collect())) == whole


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_licences_follow_ordered_rules(texts):
    mit = [licenses.SENTENCES[s][0] for s in ("mit-grant", "mit-notice", "as-is")]
    docs = [(1, "Text. " + "\n".join(mit)), (2, "\n".join(mit[::-1])), (3, " ".join(mit).replace(" to ", "\nto ")), (4, None), (5, ""),
            (6, "words\nreleased UNDER the MIT license.\nLicensed under CC BY-NC 4.0."), (6, "again")]
    rows = licenses.recognise_licenses(texts(docs)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.licenses) for r in rows] == [(1, ["MIT"]), (2, []), (3, ["MIT"]), (4, []), (5, []), *[(6, ["CC-BY-NC-4.0", "MIT"])] * 2]


MIT = """MIT License

Copyright (c) 2024 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
GPL = """Copyright (C) 2024 Some Author

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""


def test_wrapped_notices_under_a_copyright_line(texts):
    forms = [lambda t: t, lambda t: t.replace("\n", "\r\n"), lambda t: t.replace("Author\n\n", "Author\n"),
             lambda t: "".join(f"# {line}".rstrip() + "\n" for line in t.splitlines()), lambda t: t[t.index("\n\n") + 2:].replace("\n", "\n\n")]
    docs = [(i, form(notice)) for i, (notice, form) in enumerate((n, f) for n in (MIT, GPL) for f in forms)]
    rows = licenses.recognise_licenses(texts(docs)).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [["MIT"]] * 5 + [["GPL-3.0-or-later"]] * 5


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
"""
ENDORSE = """3. Neither the name of Some Company Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

"""
GNU = """Some Tool is free software; you can redistribute it and/or
modify it under the terms of the GNU {} General Public
License as published by the Free Software Foundation; either
version {} of the License, or (at your option) any later version.
"""


ASF = """Licensed to the Apache Software Foundation (ASF) under one
or more contributor license agreements.  See the NOTICE file
distributed with this work for additional information
regarding copyright ownership.  The ASF licenses this file
to you under the Apache License, Version 2.0 (the
"License"); you may not use this file except in compliance
with the License.  You may obtain a copy of the License at
"""
APACHE = """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
"""
GPL3 = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
"""


@pytest.mark.parametrize("text,expected", [
    (ASF, ["Apache-2.0"]), (APACHE, ["Apache-2.0"]), (GPL3, ["GPL-3.0-only"]),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]), ("license: GPL-2.0 or later", ["GPL-2.0-or-later"]),
    ("Licensed under either of the Apache License, Version 2.0 or the MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("Photo by A. B., licensed under CC BY 4.0, taken in May.", ["CC-BY-4.0"]),
    ("Drivers licensed under the rules of the state may go.", []),
])
def test_headers_choices_and_notices_within_sentences(texts, text, expected):
    assert licenses.recognise_licenses(texts([(1, text)])).first().licenses == expected


NOTICES = [
    (BSD.format(""), "BSD-2-Clause"), (BSD.format(ENDORSE), "BSD-3-Clause"),
    (GNU.format("Lesser", "2.1"), "LGPL-2.1-or-later"), (GNU.format("Affero", "3"), "AGPL-3.0-or-later"),
    (GNU.format("", "2"), "GPL-2.0-or-later"),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
     "copyright notice and this permission notice appear in all copies.", "ISC"),
    ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed */", "MPL-2.0"),
    ("To the extent possible under law, Some Author has waived all copyright\nand related or neighboring rights to Some Work.", "CC0-1.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details", "MIT"),
    ("// SPDX-License-Identifier: GPL-2.0", "GPL-2.0-only"), ("# SPDX-License-Identifier: GPL-2.0+", "GPL-2.0-or-later"),
    ("Released under the GPLv3+.", "GPL-3.0-or-later"), ("Distributed under the BSD 3-Clause License.", "BSD-3-Clause"),
    ("Released under the licence of the house.", None),
]


def test_common_licences(texts):
    rows = licenses.recognise_licenses(texts([(i, notice) for i, (notice, _) in enumerate(NOTICES)])).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [[licence] if licence else [] for _, licence in NOTICES]


def test_empty_tables(spark, texts):
    none = texts([(1, "a")]).filter("false")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontaminate.contaminated_documents(none, items).count() == 0
    assert decontaminate.contaminated_documents(texts([(1, "a b")]), items.filter(F.lit(False))).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert licenses.recognise_licenses(none).count() == 0
