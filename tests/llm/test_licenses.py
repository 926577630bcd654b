import re

from pyspark.sql import functions as F

from shelfwatch.llm.licenses import BASE, rules, scan_licenses, words_before
from shelfwatch.llm.text import words

TEXTS = [
    None, "", "no notice", "Released under the MIT License.", "é UNDER--the mit\nlicense, under the MIT licenses", "xunder the mit license",
    "Apache License, Version 2.0 (CC BY-NC 4.0) cc by nc cc by nc", "cc by ncé", "SPDX-License-Identifier: BSD-3-Clause",
    "licensed under the GNU General Public License, version 3.", "See https://creativecommons.org/licenses/by-sa/3.0/ and the BSD license",
    "Licensed under the Mozilla Public License 2.0\nLicensed under CC BY-NC-SA 4.0",
]


def brute(text):
    own, found = words(text), []
    for phrase, label in BASE.items():
        parts = phrase.encode().split()
        found += [(i, label) for i in range(len(own)) if own[i : i + len(parts)] == parts]
    return len(own), sorted(found)


def test_base_phrases_and_detections(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], None)], "doc_id long, text string, hits string")
    text = F.coalesce("text", F.lit(""))
    rows = scan_licenses(docs).withColumn("at", F.transform("base", lambda b: words_before(text, b["start"]))).collect()
    assert len(rows) == len(TEXTS) + 1
    labels = {}
    for r in rows:
        got = r.words, sorted((at, b.label) for at, b in zip(r["at"], r.base))
        assert got == brute(TEXTS[3 if r.doc_id is None else r.doc_id])
        labels[r.doc_id] = {h.label for h in r.hits}
    assert labels[2] == labels[0] == labels[1] == set()
    assert labels[3] == {"mit"} and labels[8] == {"bsd-3"} and labels[9] == {"gpl-3"}
    assert labels[10] == {"cc-by-sa-3.0", "bsd"} and labels[11] == {"mpl-2", "cc-by-nc-sa-4.0"}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_notices_without_the_word_license_and_across_lines(spark):
    notices = {
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\n"
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.": {"mpl-2"},
        " * the terms of the Mozilla Public\n * License, v. 2.0": {"mpl-2"},
        "see mozilla.org/MPL/2.0": {"mpl-2"}, "https://www.eclipse.org/legal/epl-v10.html": {"epl-1"}, "http://www.wtfpl.net/": {"wtfpl"},
        "https://scripts.sil.org/OFL": {"ofl"}, "Released under MIT.": {"mit"}, "Released\nunder the\r\n# terms of ISC": {"isc"},
        "   Apache License\n   Version 2.0, January 2004": {"apache-2"}, "Apache License\n2. Grant": set(), "Creative\nCommons Attribution 4.0": {"cc-by-4.0"},
        "Eclipse Public License - v 2.0": {"epl-2"}, "understand the limit": set(),
    }
    rows = scan_licenses(spark.createDataFrame([(t,) for t in notices], "text string")).collect()
    assert {r.text: {h.label for h in r.hits} for r in rows} == notices


def test_every_rule_compiles_and_there_are_hundreds():
    table = rules()
    assert len(table) > 200 and all(re.compile(r.pattern) and r.keyword == r.keyword.lower() for r in table)
