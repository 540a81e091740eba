"""License scans with ordered signature rules, entirely in Spark SQL expressions.

A text is reduced to its words.  A keyword test picks the rules worth running.
Every rule that matches gives detections, intervals of the text with a label
and a priority.  A detection that lies inside another of higher priority, or
of equal priority and greater length, is suppressed: "GNU Lesser General
Public License" is not also a plain "General Public License".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import read

# Phrases whose places are counted, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label: how the license's name is written, as a regular expression over lower-case words.
NAMES = {
    "0bsd": r"(?:0bsd|zero clause bsd|bsd zero clause)",
    "afl-3.0": r"academic free license(?: version| v)? ?3(?: 0)?",
    "agpl-3.0": r"(?:gnu )?(?:affero general public license|agpl)(?: version| v)? ?v?3(?: 0)?",
    "apache-1.1": r"apache(?: software)?(?: license)?(?: version| v)? ?v?1 1",
    "apache-2.0": r"apache(?: software)?(?: license)?(?: version| v)? ?v?2(?: 0)?",
    "artistic-1.0": r"artistic(?: license)?(?: version)? ?1(?: 0)?",
    "artistic-2.0": r"artistic(?: license)?(?: version)? ?2(?: 0)?",
    "beerware": r"beer ?ware",
    "blueoak-1.0.0": r"blue ?oak(?: model license)?(?: 1 0 0)?",
    "bsd-2-clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)",
    "bsd-3-clause": r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)",
    "bsd-4-clause": r"(?:bsd 4 clause|4 clause bsd|original bsd)",
    "bsl-1.0": r"boost software(?: license)?(?: version)?(?: 1 0)?",
    "busl-1.1": r"business source(?: license)?(?: version)?(?: 1 1)?",
    "cc0-1.0": r"(?:cc0|cc zero|creative commons zero)(?: 1 0)?",
    "cddl-1.0": r"(?:cddl|common development and distribution license)(?: version)?(?: 1 0)?",
    "cecill-2.1": r"cecill(?: version)?(?: 2 1)?",
    "cpl-1.0": r"common public license(?: version)?(?: 1 0)?",
    "ecl-2.0": r"educational community(?: license)?(?: version)?(?: 2 0)?",
    "epl-1.0": r"(?:epl|eclipse public license)(?: version| v)? ?v?1(?: 0)?",
    "epl-2.0": r"(?:epl|eclipse public license)(?: version| v)? ?v?2(?: 0)?",
    "eupl-1.2": r"(?:eupl|european union public license)(?: version| v)?(?: 1 2)?",
    "gfdl-1.3": r"(?:gfdl|gnu free documentation license)(?: version)?(?: 1 3)?",
    "gpl-1.0": r"(?:gnu )?(?:general public license|gpl)(?: version| v)? ?v?1(?: 0)?",
    "gpl-2.0": r"(?:gnu )?(?:general public license|gpl)(?: version| v)? ?v?2(?: 0)?",
    "gpl-3.0": r"(?:gnu )?(?:general public license|gpl)(?: version| v)? ?v?3(?: 0)?",
    "isc": r"isc",
    "lgpl-2.1": r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?: version| v)? ?v?2(?: 1)?",
    "lgpl-3.0": r"(?:gnu )?(?:lesser general public license|lgpl)(?: version| v)? ?v?3(?: 0)?",
    "lppl-1.3c": r"(?:lppl|latex project public license)(?: version)?(?: 1 3c?)?",
    "mit": r"(?:mit|expat|x11)",
    "mit-0": r"(?:mit 0|mit no attribution)",
    "mpl-1.1": r"(?:mpl|mozilla public license)(?: version| v)? ?v?1(?: 1)?",
    "mpl-2.0": r"(?:mpl|mozilla public license)(?: version| v)? ?v?2(?: 0)?",
    "ms-pl": r"(?:ms pl|microsoft public)",
    "ms-rl": r"(?:ms rl|microsoft reciprocal)",
    "ncsa": r"(?:ncsa|university of illinois)(?: open source)?",
    "odbl-1.0": r"(?:odbl|open database license|odc open database license)(?: version| v)?(?: 1 0)?",
    "ofl-1.1": r"(?:ofl|sil open font|open font)(?: license)?(?: version)?(?: 1 1)?",
    "openssl": r"openssl",
    "osl-3.0": r"(?:osl|open software license)(?: version| v)?(?: 3 0)?",
    "php-3.01": r"php(?: license)?(?: version)? ?3(?: 01)?",
    "postgresql": r"postgresql",
    "python-2.0": r"(?:psf|python software foundation)(?: license)?(?: version)?(?: 2)?",
    "qpl-1.0": r"(?:qpl|q public)(?: license)?(?: version)?(?: 1 0)?",
    "ruby": r"ruby",
    "sspl-1.0": r"(?:sspl|server side public license)(?: version| v)?(?: 1)?",
    "unlicense": r"unlicense",
    "upl-1.0": r"(?:upl|universal permissive)(?: license)?(?: version)?(?: 1 0)?",
    "vim": r"vim",
    "w3c": r"w3c(?: software)?(?: notice and)?",
    "wtfpl": r"(?:wtfpl|do what the fuck you want to public license)",
    "zlib": r"(?:zlib|zlib libpng)",
    "zpl-2.1": r"(?:zpl|zope public license)(?: version)?(?: 2 1)?",
}
# Creative Commons labels follow one scheme: terms, then a version.
CC_TERMS = {
    "by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s",
    "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}
for _terms, _spelled in CC_TERMS.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        _short = _terms.replace("-", " ")
        NAMES[f"cc-{_terms}-{_version}"] = rf"(?:cc {_short}|creative commons {_spelled})(?: version| v)? {_version.replace('.', ' ')}"

# The words before a license's name that grant it; the keyword "under" stands for them.
GRANTED = "(?:licensed|released|distributed|available|published|provided) under "
# How a license is granted: keyword that must occur, pattern around the name, priority.
FORMS = (
    ("spdx", "spdx license identifier {name}", 100),
    ("under", GRANTED + "(?:the )?(?:terms of (?:the )?)?{name}(?: license)?", 90),
    ("licen", "{name} licen[sc]e", 70),
)
# Full names that need no further wording beside their version: label, keyword, name, version.
TITLES = (
    ("afl-3.0", "academic free", "academic free licen[sc]e", "3 0"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public licen[sc]e", "3 0"),
    ("apache-1.1", "apache", "apache(?: software)? licen[sc]e", "1 1"),
    ("apache-2.0", "apache", "apache(?: software)? licen[sc]e", "2 0"),
    ("artistic-1.0", "artistic", "artistic licen[sc]e", "1 0"),
    ("artistic-2.0", "artistic", "artistic licen[sc]e", "2 0"),
    ("bsl-1.0", "boost", "boost software licen[sc]e", "1 0"),
    ("busl-1.1", "business source", "business source licen[sc]e", "1 1"),
    ("cddl-1.0", "common development", "common development and distribution licen[sc]e(?: cddl)?", "1 0"),
    ("cpl-1.0", "common public", "common public licen[sc]e", "1 0"),
    ("ecl-2.0", "educational community", "educational community licen[sc]e", "2 0"),
    ("epl-1.0", "eclipse", "eclipse public licen[sc]e", "1 0"),
    ("epl-2.0", "eclipse", "eclipse public licen[sc]e", "2 0"),
    ("eupl-1.2", "european union", "european union public licen[sc]e", "1 2"),
    ("gfdl-1.3", "free documentation", "(?:gnu )?free documentation licen[sc]e", "1 3"),
    ("gpl-1.0", "general public", "(?:gnu )?general public licen[sc]e", "1 0"),
    ("gpl-2.0", "general public", "(?:gnu )?general public licen[sc]e", "2 0"),
    ("gpl-3.0", "general public", "(?:gnu )?general public licen[sc]e", "3 0"),
    ("lgpl-2.1", "general public", "(?:gnu )?(?:lesser|library) general public licen[sc]e", "2 1"),
    ("lgpl-3.0", "general public", "(?:gnu )?lesser general public licen[sc]e", "3 0"),
    ("mpl-1.1", "mozilla", "mozilla public licen[sc]e", "1 1"),
    ("mpl-2.0", "mozilla", "mozilla public licen[sc]e", "2 0"),
    ("odbl-1.0", "open database", "(?:odc )?open database licen[sc]e", "1 0"),
    ("ofl-1.1", "open font", "(?:sil )?open font licen[sc]e", "1 1"),
    ("osl-3.0", "open software", "open software licen[sc]e", "3 0"),
    ("php-3.01", "php", "php licen[sc]e", "3 01"),
    ("sspl-1.0", "server side public", "server side public licen[sc]e", "1 0"),
    ("upl-1.0", "universal permissive", "universal permissive licen[sc]e", "1 0"),
    ("zpl-2.1", "zope", "zope public licen[sc]e", "2 1"),
)
# A version before or after the name; a single number counts only after "version" or "v", so a list's numbers do not.
# The Free Software Foundation's header puts its own name between the two.
TITLED = (
    "(?:version {major}(?: {minor})? of the {name}|"
    "{name}(?: as published by the free software foundation)?(?: either)?(?: (?:version |v ?)+{major}(?: {minor})?| {major} {minor}))"
)
# Standard notices and names without a version: label, keyword, pattern, priority.
NOTICES = (
    ("all-rights-reserved", "rights reserved", "all rights reserved", 50),
    ("public-domain", "public domain", "(?:dedicated to|released into|placed in|is in) the public domain", 60),
    ("proprietary", "proprietary", "proprietary and confidential", 60),
    ("no-warranty", "warranty", "(?:provided as is without|without any|with absolutely no) warranty", 40),
    ("bsd-style", "redistribution", "redistribution and use in source and binary forms", 65),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy", 80),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose", 80),
    ("bsd-3-clause", "neither the name", "neither the names? of (?:[^ ]+ ){1,20}?may be used to endorse or promote products", 80),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain", 80),
    ("zlib", "warranty", "without any express or implied warranty in no event will the authors be held liable", 80),
    ("cc0-1.0", "waived all copyright", "waived all copyright and related or neighboring rights", 80),
    ("mpl", "mozilla", "mozilla public licen[sc]e", 60),
    ("epl", "eclipse", "eclipse public licen[sc]e", 60),
    ("gpl", "licen", "(?:gnu )?general public licen[sc]e", 60),
    ("lgpl", "licen", "(?:gnu )?(?:lesser|library) general public licen[sc]e", 61),
    ("agpl", "licen", "(?:gnu )?affero general public licen[sc]e", 61),
    ("creative-commons", "creative commons", "creative commons", 45),
)


def signature_rules():
    """(label, keyword, pattern, priority) of every rule; patterns match whole words of space-separated text."""
    named = [(label, key, form.format(name=name), priority) for label, name in NAMES.items() for key, form, priority in FORMS]
    for label, key, name, version in TITLES:
        major, minor = version.split()
        named.append((label, key, TITLED.format(name=name, major=major, minor=minor), 75))
    for label, name in NAMES.items():
        if label.startswith("cc-"):  # these names always have their version
            named.extend((label, key, name, 75) for key in (" cc ", "creative commons"))
    return [(label, key, f"(?<= ){pattern}(?= )", priority) for label, key, pattern, priority in [*named, *NOTICES]]


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _rules_sql(rules) -> str:
    rows = ", ".join(f"struct({_quoted(a)} AS label, {_quoted(k)} AS key, {_quoted(p)} AS pattern, {n} AS priority)" for a, k, p, n in rules)
    return f"array({rows})"


# Every match of one rule as an interval: the pieces between matches give the positions.
INTERVALS_SQL = """
aggregate(
  zip_with(regexp_extract_all(plain, r.pattern, 0), split(plain, r.pattern, -1), (m, gap) -> struct(length(m) AS size, length(gap) AS gap)),
  struct(0 AS at, CAST(array() AS array<struct<label: string, priority: int, start: int, stop: int>>) AS found),
  (s, x) -> struct(
    s.at + x.gap + coalesce(x.size, 0) AS at,
    IF(x.size IS NULL, s.found, array_append(s.found,
      named_struct('label', r.label, 'priority', r.priority, 'start', s.at + x.gap, 'stop', s.at + x.gap + x.size))) AS found),
  s -> s.found)
"""
KEPT_SQL = """
filter(found, d -> NOT exists(found, o -> o.start <= d.start AND o.stop >= d.stop AND
  (o.priority > d.priority OR (o.priority = d.priority AND o.stop - o.start > d.stop - d.start))))
"""


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: phrase counts and places, and the labels of all detections.

    Columns: doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score and detections (label, priority and interval in the text's
    words joined by single spaces).  A-Z are lower-cased; words are runs of
    letters, digits and non-ASCII characters.  A null or empty text has no
    words, null places, empty labels and score 0; the score is the highest priority
    of a detection over 100, and at least 0.7 with a counted phrase.
    Repeated rows are scanned alike.  Other columns are not read.
    """
    lowered = F.lower(F.coalesce("text", F.lit("")))
    spaced = F.trim(F.regexp_replace(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    rows = docs.select("doc_id", F.concat(F.lit(" "), spaced, F.lit(" ")).alias("plain"))
    rules = signature_rules()
    keywords = sorted({r[1] for r in rules})
    keys = ", ".join(_quoted(k) for k in keywords)
    # plain searches, of which few texts pass any, come before the pattern for the word "under"
    granted = F.col("plain").contains(" under ") & F.col("plain").rlike(GRANTED)
    anything = F.col("granted")
    for keyword in keywords:
        if keyword != "under":
            anything = anything | F.col("plain").contains(keyword)
    chosen = f"filter(array({keys}), k -> IF(k = 'under', granted, contains(plain, k)))"
    found = F.expr(f"flatten(transform(filter({_rules_sql(rules)}, r -> array_contains(keys, r.key)), r -> {INTERVALS_SQL}))")
    none = "CAST(array() AS array<struct<label: string, priority: int, start: int, stop: int>>)"
    rows = rows.withColumn("granted", granted).withColumn("anything", anything).withColumn("keys", F.when(F.col("anything"), F.expr(chosen)))
    rows = rows.withColumn("found", F.when(F.size("keys") > 0, found).otherwise(F.expr(none)))

    def words_before(text):  # every word is followed by one space and the text starts with one
        return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))

    # each word gets spaces of its own, so phrases that follow each other do not share one
    wide = F.replace("plain", F.lit(" "), F.lit("  "))
    rows = rows.withColumn("wide", F.when(F.col("anything"), wide))
    count, first, last, labels = F.lit(0), [], [], []
    n_words = F.when(F.length("plain") > 2, words_before(F.col("plain")) - 1).otherwise(0)
    for phrase, label in PHRASES.items():
        mark = " " + phrase.replace(" ", "  ") + " "
        times = ((F.length("wide") - F.length(F.replace("wide", F.lit(mark), F.lit("")))) / len(mark)).cast("bigint")
        times = F.coalesce(times, F.lit(0))
        size = len(phrase.split())
        count = count + times
        first.append(F.when(times > 0, (words_before(F.substring_index("wide", mark, 1)) / 2).cast("bigint")))
        last.append(F.when(times > 0, n_words - size - (words_before(F.substring_index("wide", mark, -1)) / 2).cast("bigint")))
        labels.append(F.when(times > 0, F.lit(label)))
    base = F.array_compact(F.array(*labels))
    detections = F.expr(KEPT_SQL)
    rows = rows.select(
        "doc_id", n_words.cast("bigint").alias("n_words"), count.cast("bigint").alias("n_base"),
        F.least(*first).alias("first_word"), F.greatest(*last).alias("last_word"), F.array_sort(base).alias("base"), detections.alias("detections"),
    )
    best = F.coalesce(F.array_max(F.transform("detections", lambda d: d["priority"])), F.lit(0)) / 100
    return rows.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.transform("detections", lambda d: d["label"]))), ",").alias("labels"),
        F.greatest(best, F.when(F.col("n_base") > 0, 0.7).otherwise(0.0)).alias("score"),
        "detections",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License detections of the whole ``documents`` table."""
    return scan_licenses(read(spark, folder, "documents"))
