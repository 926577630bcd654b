"""License notices in texts, by ordered signature rules.

Rules are regular expressions made from a table of licences and the forms that
notices take: an SPDX identifier, the licence's address, its name after "licensed
under", its name alone.  A notice may wrap, also within a comment whose lines start
with marks.  A rule is tried on every text that holds its keywords.  Where detections overlap, one that
lies within another of the same or a higher rank is dropped.  Three base phrases
are always reported.  All of it is column expressions on the rows where they lie.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .matches import match_spans

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Between two words of a notice; lines of a comment may start with marks.
BLANK = r"(?:\s+|[ \t]*\r?\n[ \t]*(?:[#*;%]+|//+|--+)[ \t]+)"
# Before a version's number, which is not that of a list's item on the next line.
BEFORE_NUMBER = rf"(?:[ \t]|{BLANK}(?!\d[.)]\s))?"

# Phrases whose words must stand consecutively, and their labels.
BASE = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# What is done to a work under a license, besides licensing it.
GIVEN = ("released", "distributed", "available", "published")
# label: keyword (lower case, in every form of the name) | name | SPDX identifier | part of its address.
LICENSES = {
    "mit": r"mit|mit|MIT|opensource\.org/licenses/mit",
    "apache-1": r"apache|apache(?: software)? license,?(?: version| v\.?)? ?1(?:\.[01])?|Apache-1\.[01]|apache\.org/licenses/license-1",
    "apache-2": r"apache|apache(?: software)? license,?(?: version| v\.?)? ?2(?:\.0)?|Apache-2\.0|apache\.org/licenses/license-2",
    "gpl-1": r"gnu|gnu general public license,?(?: version| v\.?) ?1|GPL-1\.0(?:-only|-or-later|\+)?|gnu\.org/licenses/(?:old-licenses/)?gpl-1",
    "gpl-2": r"gnu|gnu general public license,?(?: version| v\.?) ?2|GPL-2\.0(?:-only|-or-later|\+)?|gnu\.org/licenses/(?:old-licenses/)?gpl-2",
    "gpl-3": r"gnu|gnu general public license,?(?: version| v\.?) ?3|GPL-3\.0(?:-only|-or-later|\+)?|gnu\.org/licenses/gpl-3",
    "gpl": r"gnu|gnu general public license|GPL|gnu\.org/licenses/gpl\.",
    "lgpl-2": r"gnu|gnu (?:lesser|library) general public license,?(?: version| v\.?) ?2(?:\.[01])?|LGPL-2\.[01](?:-only|-or-later|\+)?|gnu\.org/licenses/(?:old-licenses/)?lgpl-2",
    "lgpl-3": r"gnu|gnu lesser general public license,?(?: version| v\.?) ?3|LGPL-3\.0(?:-only|-or-later|\+)?|gnu\.org/licenses/lgpl-3",
    "agpl-3": r"affero|gnu affero general public license|AGPL-3\.0(?:-only|-or-later|\+)?|gnu\.org/licenses/agpl",
    "gfdl": r"gnu|gnu free documentation license|GFDL-1\.[1-3]|gnu\.org/licenses/fdl",
    "bsd-2": r"bsd|(?:2-clause|simplified) bsd|BSD-2-Clause|opensource\.org/licenses/bsd-2",
    "bsd-3": r"bsd|(?:3-clause|new|modified) bsd|BSD-3-Clause|opensource\.org/licenses/bsd-3",
    "bsd": r"bsd|bsd|BSD|opensource\.org/licenses/bsd-lic",
    "mpl-1": r"mozilla|mozilla public license,?(?: version| v\.?)? ?1\.[01]|MPL-1\.[01]|mozilla\.org/mpl/1",
    "mpl-2": r"mozilla|mozilla public license,?(?: version| v\.?)? ?2(?:\.0)?|MPL-2\.0|mozilla\.org/mpl/2",
    "epl-1": r"eclipse|eclipse public license(?: -|-|,)?(?: ?version| ?v\.?)? ?1(?:\.0)?|EPL-1\.0|eclipse\.org/legal/epl-v10",
    "epl-2": r"eclipse|eclipse public license(?: -|-|,)?(?: ?version| ?v\.?)? ?2(?:\.0)?|EPL-2\.0|eclipse\.org/legal/epl-(?:v20|2)",
    "cddl": r"development|common development and distribution license|CDDL-1\.[01]|opensource\.org/licenses/cddl",
    "isc": r"isc|isc|ISC|opensource\.org/licenses/isc",
    "zlib": r"zlib|zlib(?:/libpng)?|Zlib|opensource\.org/licenses/zlib",
    "boost": r"boost|boost software license|BSL-1\.0|boost\.org/license_1_0",
    "artistic": r"artistic|artistic license(?: 2\.0)?|Artistic-[12]\.0|opensource\.org/licenses/artistic",
    "unlicense": r"unlicense|the unlicense|Unlicense|unlicense\.org",
    "wtfpl": r"fuck|do what the fuck you want to public license|WTFPL|wtfpl\.net",
    "ofl": r"sil|sil open font license|OFL-1\.[01]|scripts\.sil\.org/ofl",
    "python": r"python|python software foundation license|PSF-2\.0|docs\.python\.org/3/license",
    "postgresql": r"postgresql|postgresql|PostgreSQL|opensource\.org/licenses/postgresql",
    "ms-pl": r"microsoft|microsoft public license|MS-PL|opensource\.org/licenses/ms-pl",
    "eupl": r"european|european union public licen[cs]e|EUPL-1\.[0-2]|joinup\.ec\.europa\.eu/.{0,60}eupl",
    "odbl": r"database|open (?:data commons open )?database license|ODbL-1\.0|opendatacommons\.org/licenses/odbl",
    "ncsa": r"ncsa|university of illinois/ncsa open source|NCSA|opensource\.org/licenses/ncsa",
    "cc0": r"cc0|cc0(?: 1\.0)?(?: universal)?|CC0-1\.0|creativecommons\.org/publicdomain/zero",
}
# Creative Commons licences: their terms in words, for each combination and version.
TERMS = {"by": "attribution", "nc": "non-?commercial", "nd": "no-?deriv(?:ative|ativ)?s?(?: works)?", "sa": "share-?alike"}
COMBINATIONS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


@dataclass(frozen=True)
class Rule:
    """A signature: lower ``rank`` wins where detections overlap; ``certainty`` is what a match is worth.

    Every match holds ``keyword`` and ``sign``, both lower case.
    """

    label: str
    keyword: str
    sign: str
    pattern: str
    rank: int
    certainty: float


def _literal(pattern: str) -> str:
    """The plain characters that a pattern starts with, in lower case."""
    return re.match(r"(?:\\\.|[\w/-])*", pattern)[0].replace("\\", "").lower()


def _forms(label: str, keyword: str, name: str, spdx: str, address: str, sign: str = "licen") -> list[Rule]:
    end = r"(?![0-9A-Za-z])"
    named = rf"(?:{name})" if "licen" in name else rf"(?:{name}){BLANK}licen[cs]e"
    under = rf"(?:licen[cs]ed|{'|'.join(GIVEN)}){BLANK}under{BLANK}(?:the{BLANK})?(?:terms{BLANK}of{BLANK}(?:the{BLANK})?)?"
    return [
        Rule(label, _literal(spdx), "spdx-license-identifier:", rf"(?i)spdx-license-identifier:\s*{spdx}(?![0-9A-Za-z.-])", 0, 1.0),
        Rule(label, _literal(address), "/" if "/" in address else ".", rf"(?i){address}", 1, 0.95),
        Rule(label, keyword, "under", rf"(?i){under}(?:{name})(?:{BLANK}licen[cs]e)?{end}", 2, 0.9),
        Rule(label, keyword, sign, rf"(?i)(?<![0-9A-Za-z]){named}{end}", 3, 0.7),
    ]


def rules() -> list[Rule]:
    """All signatures, most telling forms first."""
    out = []
    for label, row in LICENSES.items():
        keyword, rest = row.split("|", 1)
        # Names hold alternatives in brackets, so the last two bars part the fields.
        depth, cuts = 0, []
        for at, character in enumerate(rest):
            depth += (character in "([") - (character in ")]")
            if character == "|" and not depth:
                cuts.append(at)
        name = rest[: cuts[0]].replace(" ?", BEFORE_NUMBER.replace(" ", r"\x20")).replace(" ", BLANK).replace(r"\x20", " ")
        out += _forms(label, keyword, name, rest[cuts[0] + 1 : cuts[1]], rest[cuts[1] + 1 :])
    for terms in COMBINATIONS:
        words = r"[\s#*/-]*".join(TERMS[t] for t in terms.split("-"))
        codes = r"[\s#*/-]+".join(terms.split("-"))
        for version in VERSIONS:
            number = version.replace(".", r"\.")
            name = rf"(?:cc[\s#*/-]+{codes}|creative{BLANK}commons{BLANK}{words})(?:{BLANK}licen[cs]e)?[\s,#*/-]*(?:v\.?\s*|version{BLANK})?{number}"
            address = rf"creativecommons\.org/licenses/{terms}/{number}"
            out += _forms(f"cc-{terms}-{version}", version, name, rf"CC-{terms}-{number}", address, sign="c")
    return sorted(out, key=lambda r: r.rank)


HITS = "array<struct<start:int,end:int,rank:int,label:string,certainty:double>>"


def _may_hold_notice(lowered: Column, table: list[Rule]) -> Column:
    """Whether any rule can match: most hold "licen", the others an address, "released under" or a Creative Commons name."""
    addresses = sorted({r.keyword for r in table if r.rank == 1 and "licen" not in r.keyword})
    given = rf"(?:{'|'.join(GIVEN)}){BLANK}under"
    return (
        reduce(or_, [lowered.contains(part) for part in ("licen", *addresses)])
        | (lowered.contains("under") & lowered.rlike(given))
        | lowered.rlike(rf"cc[\s#*/-]+by|creative{BLANK}commons")
    )


def detections(text: Column, lowered: Column, table: list[Rule]) -> Column:
    """What the rules find in ``text``, without what lies within another detection of no lower rank."""
    signatures = F.array(*[
        F.struct(F.lit(r.keyword).alias("keyword"), F.lit(r.sign).alias("sign"), F.lit(r.pattern).alias("pattern"), F.lit(r.rank).alias("rank"),
                 F.lit(r.label).alias("label"), F.lit(r.certainty).alias("certainty")) for r in table])
    tried = F.filter(signatures, lambda r: F.contains(lowered, r["keyword"]) & F.contains(lowered, r["sign"]) & F.regexp_like(text, r["pattern"]))
    found = F.flatten(F.transform(tried, lambda r: F.transform(
        match_spans(text, r["pattern"]),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), r["rank"].alias("rank"), r["label"].alias("label"),
                           r["certainty"].alias("certainty")))))

    def standing(hits: Column) -> Column:
        def hidden(h: Column) -> Column:
            return F.exists(hits, lambda o: (o["start"] <= h["start"]) & (o["end"] >= h["end"]) & (o["rank"] <= h["rank"])
                            & ((o["end"] - o["start"] > h["end"] - h["start"]) | (o["rank"] < h["rank"])))

        return F.filter(hits, lambda h: ~hidden(h))

    # As the only element of an array, the detections are found once and not for each comparison.
    return F.flatten(F.transform(F.array(found), standing)).cast(HITS)


def scan_licenses(docs: DataFrame, table: list[Rule] | None = None) -> DataFrame:
    """``docs`` with columns words, base, hits: number of words, base phrases' places (label, span), rule detections.

    A null text is empty; columns of these names are replaced, others pass through.
    """
    text, lowered = F.coalesce(F.col("text"), F.lit("")), F.col("lowered text")
    places = []
    for phrase, label in BASE.items():
        pattern = rf"(?i)(?<!{WORD}){GAP.join(phrase.split())}(?!{WORD})"
        spans = F.transform(match_spans(text, pattern), _labelled(label))
        kind = "array<struct<start:int,end:int,label:string>>"
        places.append(F.when(reduce(and_, [lowered.contains(word) for word in phrase.split()]), spans).otherwise(F.array().cast(kind)))
    table = table or rules()
    hits = F.when(_may_hold_notice(lowered, table), detections(text, lowered, table)).otherwise(F.array().cast(HITS))
    return docs.withColumn("lowered text", F.lower(text)).withColumns({
        "words": F.regexp_count(text, F.lit(f"{WORD}+")).cast("long"),
        "base": F.array_sort(F.concat(*places)),
        "hits": hits,
    }).drop("lowered text")


def _labelled(label: str):
    return lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(label).alias("label"))


def words_before(text: Column, at: Column) -> Column:
    """Number of words in ``text`` before character ``at``, where a word starts."""
    return F.regexp_count(F.substring(text, F.lit(1), at), F.lit(f"{WORD}+")).cast("long")
