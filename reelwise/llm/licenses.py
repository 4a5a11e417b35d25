"""Licence recognition from sentences.

Each sentence of a text is normalised and looked up among known licence sentences. What
remains is the text's sequence of sentence identifiers, in which ordered rules find
licences. A rule matches when its identifiers follow one another with no other licence
sentence between them. Texts are read in three ways, since notices stand on lines of
their own, run over several, or lie in texts with a blank line after each line: ``READINGS``
says where a sentence ends in each.

Defined cases: a text that is null, empty or without licence sentences has an empty
result, and so has one under a licence that ``RULES`` does not name. A choice of licences names
each of them, and a notice that stands twice names its licence once. The whole text of a GNU
licence alone names that version. Rows under one document id are one document.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.sources.tables import read_table

FREE = "you can redistribute it and/or modify it under the terms of"
FSF = "as published by the Free Software Foundation"

# Sentences of public licences and of the notices that their stewards recommend, by identifier.
SENTENCES = {
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                  "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                  "subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial "
                   "portions of the Software."],
    "as-is": ["THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
              "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."],
    "apache2-grant": ["Licensed under the Apache License, Version 2.0 (the \"License\");",
                      "The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\");"],
    "apache2-title": ["Version 2.0, January 2004", "Apache License Version 2.0, January 2004"],
    "apache2-terms": ["you may not use this file except in compliance with the License."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                  "that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                   "following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                   "the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-advertising": ["All advertising materials mentioning features or use of this software must display the following "
                        "acknowledgement:"],
    "isc-grant": [f"Permission to use, copy, modify, {word} distribute this software for any purpose with or without fee is "
                  "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
                  for word in ("and/or", "and")],
    "0bsd-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                   "hereby granted."],
    "mpl2-grant": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "gpl-grant": ["This program is free software:"],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, "
                   "and to alter it and redistribute it freely, subject to the following restrictions:"],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
}
# Sentences that name a holder or a work are known by the part that never changes.
PARTS = {
    "bsd-endorsement": "used to endorse or promote products derived from this software without",
    "bsd-as-is": "\"as is\" and any express or implied warranties, including, but not limited to, the implied warranties of "
                 "merchantability and fitness for a particular purpose are disclaimed",
    "cc0-waiver": "has waived all copyright and related or neighboring rights to",
}
# What short notices call a licence after "licensed under the"; its SPDX identifier is always known too.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0"],
    "BSD-2-Clause": ["BSD 2-Clause \"Simplified\" License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause \"New\" or \"Revised\" License", "3-Clause BSD License", "New BSD License",
                     "Modified BSD License"],
    "BSD-4-Clause": ["4-Clause BSD License"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0",
                "Mozilla Public License v2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": [],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "CC0"],
}
# Which sentences, in order, make which licence.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("Apache-2.0", ["apache2-grant", "apache2-terms"]),
    ("Apache-2.0", ["apache2-title"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement", "bsd-as-is"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement", "bsd-as-is"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("MPL-2.0", ["mpl2-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("CC0-1.0", ["cc0-waiver"]),
]

# The title lines of the GNU licences' own texts.
for licence, title, date in (("GPL-2.0", "General", "Version 2, June 1991"), ("GPL-3.0", "General", "Version 3, 29 June 2007"),
                             ("LGPL-2.1", "Lesser General", "Version 2.1, February 1999"), ("LGPL-3.0", "Lesser General", "Version 3, 29 June 2007"),
                             ("AGPL-3.0", "Affero General", "Version 3, 19 November 2007")):
    title_id, date_id = f"gnu-{title.lower().replace(' ', '-')}-title", "-".join(date.lower().replace(",", "").split())
    SENTENCES |= {title_id: [f"GNU {title} Public License"], date_id: [date]}
    RULES.append((f"{licence}-only", [title_id, date_id]))

for short, title, versions in (("GPL", "GNU General Public License", ("2", "3")), ("AGPL", "GNU Affero General Public License", ("3",)),
                               ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
                               ("LGPL", "GNU Library General Public License", ("2",))):
    family = short.lower()
    SENTENCES.setdefault(f"{family}-terms", []).append(f"{FREE} the {title} {FSF};")
    for version in versions:
        full = version if "." in version else f"{version}.0"
        later, only = f"{short}-{full}-or-later", f"{short}-{full}-only"
        SENTENCES |= {
            f"{family}{version}-terms": [f"{FREE} the {title} {FSF}, either version {version} of the License, or (at your option) any later version."],
            f"{family}{version}-only-terms": [f"{FREE} the {title} {FSF}, version {version} of the License.", f"{FREE} the {title} {FSF}, version {version}.",
                                              f"{FREE} the {title} version {version} {FSF}.", f"{FREE} version {version} of the {title} {FSF}."],
            f"gnu{version}-or-later": [f"either version {version} of the License, or (at your option) any later version."],
            f"gnu{version}-only": [f"version {version} of the License."],
        }
        # Programs put their own name before "is free software", so the terms alone decide.
        RULES += [(later, [f"{family}{version}-terms"]), (later, [f"{family}-terms", f"gnu{version}-or-later"]),
                  (only, [f"{family}{version}-only-terms"]), (only, [f"{family}-terms", f"gnu{version}-only"])]
        names = [f"{name}{sign}{number}" for number in dict.fromkeys((version, full))
                 for name in (title, f"GNU {short}", short) for sign in (" version ", " v", "v", " ")]
        NAMES[only] = [*names, *[f"{name} only" for name in names]]
        NAMES[later] = [name + end for name in names for end in ("+", " or later", " or any later version", " or (at your option) any later version")]

for code, title in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for version, area in (("4.0", "International"), ("3.0", "Unported")):
        whole = f"Creative Commons {title} {version}"
        NAMES[f"CC-{code}-{version}"] = [whole, f"{whole} {area}", f"{whole} {area} (CC {code} {version})"]

for licence, names in NAMES.items():
    name_id = re.sub(r"-(\d)", r"\1", licence.lower()).replace(".0", "").removesuffix("-only") + "-name"
    SENTENCES[name_id] = [f"Licensed under the {name}" for name in (licence, *names)]
    RULES.append((licence, [name_id]))

# The ways to say under which licence a work stands; all are read as "under" and the licence's name.
NOTICE = (r"\A(?:spdx license identifier|(?:(?:this|the) [a-z]+ (?:is|are) )?(?:licensed|released|distributed|published|(?:made )?available) "
          r"under(?: the terms of)?)(?: the| an?)? (.+?)(?: license)?(?: see (?:the )?(?:accompanying )?(?:file )?(?:license|copying)\b.*)?\z")

# Where a licence's name begins in a sentence, and what stands between the names of a choice.
NAMED = (r"(?:\A(?:under|license)|\b(?:licensed|released|distributed|published|available) under(?: the terms of)?)"
         r"(?: either(?: of)?)?(?: the| an?)? (.+)")
CHOICE = r" or (?!later\b|any\b|at your\b)(?:the )?"
NAME_WORDS = 16

STOP = r"(?<=[.;:!?])(?<!\bv\.|SPDX-License-Identifier:|[Ll]icense:)\s+"
# A wrapped notice may follow a title or a copyright line that no blank line closes.
OPENING = r"\n(?=[^\w\n]{0,20}(?:Permission |Redistribution and use |Licensed under |This (?:program|library|software|file|work) is ))"
# Sentences end at full stops and also at line ends, at blank lines (of comments too), or at neither.
READINGS = [rf"{STOP}|\n", rf"{STOP}|\n[^\p{{L}}\p{{N}}]*\n|{OPENING}", f"{STOP}|{OPENING}"]


def normalised(sentence: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one blank.

    A plus after a digit stays, as it means "or later". Short notices are cut to the licence's name.
    """
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}](?<!\d\+)[^\p{L}\p{N}]*", " "))
    return F.regexp_replace(words, NOTICE, "under $1")


def known_part(sentence: Column) -> Column:
    """A normalised sentence, or the part by which it is known."""
    parts = [normalised(F.lit(part)) for part in PARTS.values()]
    return F.coalesce(*[F.when(sentence.contains(part), part) for part in parts], sentence)


def known_forms(sentence: Column) -> Column:
    """What may be known of a normalised sentence: for each licence of a choice its name, longest reading first.

    The name of a licence may stand anywhere in a sentence, and nothing tells where it ends.
    """
    def readings(name: Column) -> Column:
        words = F.split(name, " ")
        return F.transform(F.sequence(F.least(F.size(words), F.lit(NAME_WORDS)), F.lit(1), F.lit(-1)),
                           lambda n: F.concat(F.lit("under "), F.array_join(F.slice(words, F.lit(1), n), " ")))

    names = F.when(sentence.rlike("under |^license "), F.regexp_extract(sentence, NAMED, 1))
    return F.when(names != "", F.concat(F.array(F.array(sentence)), F.transform(F.split(names, CHOICE), readings))).otherwise(
        F.array(F.array(known_part(sentence))))


def sentence_ids(spark: SparkSession) -> DataFrame:
    rows = [(name, text) for name, texts in SENTENCES.items() for text in texts] + list(PARTS.items())
    return (spark.createDataFrame(rows, "sentence_id string, text string")
            .select("sentence_id", normalised(F.col("text")).alias("sentence")).distinct())


def recognise_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``licenses`` and ``license_sentences`` (their identifiers) of every document."""
    text = F.coalesce("text", F.lit(""))
    readings = F.array(*[F.split(text, ends) for ends in READINGS])
    sentences = (documents.select("doc_id", F.posexplode(readings).alias("reading", "parts"))
                 .select("doc_id", "reading", F.posexplode("parts").alias("place", "part"))
                 .filter(F.length("part") >= min(len(t) for texts in SENTENCES.values() for t in texts) // 2)
                 .select("doc_id", "reading", "place", normalised(F.col("part")).alias("sentence"))
                 .select("doc_id", "reading", "place", F.posexplode(known_forms(F.col("sentence"))).alias("choice", "forms"))
                 .select("doc_id", "reading", "place", "choice", F.posexplode("forms").alias("rank", "sentence")))
    # The table of known sentences is a constant of this module, so its size is fixed.
    found = (sentences.join(F.broadcast(sentence_ids(documents.sparkSession)), "sentence")
             .groupBy("doc_id", "reading", "place", "choice").agg(F.min(F.struct("rank", "sentence_id"))["sentence_id"].alias("sentence_id"))
             .groupBy("doc_id", "reading")
             .agg(F.array_distinct(F.sort_array(F.collect_list(F.struct("place", "choice", "sentence_id"))))["sentence_id"].alias("ids")))
    line = F.concat(F.lit(" "), F.array_join("ids", "  "), F.lit(" "))
    matched = F.array_compact(F.array(*[
        F.when(line.contains(" " + "  ".join(ids) + " "), F.lit(name)) for name, ids in RULES]))
    per_document = (found.select("doc_id", "ids", matched.alias("names")).groupBy("doc_id")
                    .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("names")))).alias("licenses"),
                         F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("license_sentences")))
    none = F.array().cast("array<string>")
    return (documents.select(F.col("doc_id").alias("id"))
            .join(per_document, F.col("id").eqNullSafe(F.col("doc_id")), "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("licenses", none).alias("licenses"),
                    F.coalesce("license_sentences", none).alias("license_sentences")))


def document_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return recognise_licenses(read_table(spark, folder, "documents"))
