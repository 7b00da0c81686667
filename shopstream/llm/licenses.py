"""License scans: ordered signature rules over the words of a text.

Every rule is a regular expression over the text's words (A-Z lower-cased, one
space between words), with two keywords that must occur before the expression is
tried, and a priority.  A detection inside another of the same or a higher
priority is dropped, so "Apache License, Version 2.0" is not also reported as a
bare "Apache License".

The rules come from a table of licences and a table of phrasings.  Keywords are
taken from the expressions themselves: the longest text that every match of the
phrasing, and of the licence's name in it, holds.  Everything runs in built-in
functions.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always count, whatever else is found around them.
BASE_PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Label: the licence's name, and its identifier in file headers.
LICENSES = {
    "0bsd": ("(?:zero clause|0 clause) bsd", "0bsd"),
    "afl": ("academic free", "afl [0-9] [0-9]"),
    "agpl": ("(?:gnu )?affero general public", "agpl ?v?3(?: 0)?(?: only| or later)?"),
    "apache": ("apache", "apache"),
    "apache-1.1": ("apache software", "apache 1 [01]"),
    "apache-2.0": ("apache(?: license)?(?: version)? 2 0", "apache 2 0"),
    "apsl": ("apple public source", "apsl [0-9] [0-9]"),
    "artistic": ("(?:perl )?artistic", "artistic [0-9] [0-9]"),
    "beerware": ("beer ?ware", "beerware"),
    "bsd": ("bsd(?: style)?", "bsd"),
    "bsd-2-clause": ("(?:simplified|freebsd|2 clause|two clause) bsd", "bsd 2 clause"),
    "bsd-3-clause": ("(?:new|modified|revised|3 clause|three clause) bsd", "bsd 3 clause"),
    "bsl": ("boost software", "bsl 1 0"),
    "cc-by": ("creative commons attribution(?: [0-9] [0-9])?(?: international| unported)?", "cc by(?: [0-9] [0-9])?"),
    "cc-by-nc": ("creative commons attribution non ?commercial", "cc by nc(?: [0-9] [0-9])?"),
    "cc-by-nc-nd": ("creative commons attribution non ?commercial no ?deriv(?:atives|s|ative works)", "cc by nc nd(?: [0-9] [0-9])?"),
    "cc-by-nc-sa": ("creative commons attribution non ?commercial share ?alike", "cc by nc sa(?: [0-9] [0-9])?"),
    "cc-by-nd": ("creative commons attribution no ?deriv(?:atives|s|ative works)", "cc by nd(?: [0-9] [0-9])?"),
    "cc-by-sa": ("creative commons attribution share ?alike", "cc by sa(?: [0-9] [0-9])?"),
    "cc0": ("creative commons zero", "cc0(?: 1 0)?"),
    "cddl": ("common development and distribution", "cddl 1 [01]"),
    "cecill": ("cecill(?: [abc])?", "cecill [0-9] [0-9]"),
    "cpl": ("common public", "cpl 1 0"),
    "epl": ("eclipse public", "epl [12] 0"),
    "eupl": ("european union public", "eupl 1 [0-2]"),
    "gfdl": ("(?:gnu )?free documentation", "gfdl 1 [0-3]"),
    "gpl": ("(?:gnu )?general public", "(?:gnu )?gpl"),
    "gpl-2.0": ("gnu general public license(?: as published by the free software foundation)?(?: either)? version 2(?: of the)?", "gpl ?v?2(?: 0)?(?: only| or later)?"),
    "gpl-3.0": ("gnu general public license(?: as published by the free software foundation)?(?: either)? version 3(?: of the)?", "gpl ?v?3(?: 0)?(?: only| or later)?"),
    "isc": ("isc", "isc"),
    "lgpl": ("(?:gnu )?lesser general public", "lgpl(?: ?v?[23])?(?: [01])?(?: only| or later)?"),
    "lppl": ("latex project public", "lppl 1 [0-3]"),
    "mit": ("mit", "mit"),
    "mpl": ("mozilla public", "mpl ?v?[12](?: [01])?"),
    "ms-pl": ("microsoft public", "ms pl"),
    "ms-rl": ("microsoft reciprocal", "ms rl"),
    "ncsa": ("university of illinois(?: ncsa)? open source", "ncsa"),
    "odbl": ("open (?:data commons open )?database", "odbl 1 0"),
    "ofl": ("(?:sil )?open font", "ofl 1 [01]"),
    "openssl": ("openssl", "openssl"),
    "osl": ("open software", "osl [0-9] [0-9]"),
    "php": ("php", "php 3 0"),
    "psf": ("python software foundation", "psf 2 0"),
    "unlicense": ("the unlicense", "unlicense"),
    "wtfpl": ("do what the fuck you want to public", "wtfpl"),
    "x11": ("(?:mit )?x11", "x11"),
    "zlib": ("zlib(?: libpng)?", "zlib"),
    "zpl": ("zope public", "zpl 2 [01]"),
}

#: Priority and wording; ID stands for a licence's identifier, EITHER for its name or its identifier.
PHRASINGS = (
    (4, "spdx licen[sc]e identifier ID"),
    (3, "(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the |an? )?(?:terms of )?(?:the |an? )?EITHER(?: licen[sc]e)?"),
    (3, "subject to (?:the )?(?:terms of )?(?:the )?EITHER(?: licen[sc]e)?"),
    (3, "governed by (?:the )?(?:terms of )?(?:the )?EITHER(?: licen[sc]e)?"),
    (3, "covered by (?:the )?(?:terms of )?(?:the )?EITHER(?: licen[sc]e)?"),
    (3, "(?:copy of|terms of|conditions of) the EITHER licen[sc]e"),
    (2, "EITHER licen[sc]e(?: agreement)?(?: version [0-9]+(?: [0-9]+)?)?"),
    (2, "licen[sc]e ID"),
)

#: Notices that name no licence of the table above: label, priority, wording.
NOTICES = (
    ("public-domain", 3, "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", 3, "proprietary (?:software )?licen[sc]e"),
    ("commercial", 2, "commercial licen[sc]e"),
    ("copyleft", 1, "copyleft"),
    ("all-rights-reserved", 2, "all rights reserved"),
    ("mit", 3, "permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", 3, "redistribution and use in source and binary forms with or without modification are permitted"),
    # Opening or telling words of licences that do not name themselves.
    ("isc", 3, "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", 3, "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("bsl", 3, "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("unlicense", 4, "this is free and unencumbered software released into the public domain"),
    ("0bsd", 4, "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("gpl", 3, "this program is free software you can redistribute it and or modify it"),
    ("lgpl", 3, "this library is free software you can redistribute it and or modify it"),
    ("wtfpl", 3, "you just do what the fuck you want to"),
    ("beerware", 3, "you can buy me a beer in return"),
    ("cc0", 3, "waived all copyright and related or neighboring rights"),
    ("ofl", 3, "the font software may be modified altered or added to"),
    ("postgresql", 3, "permission to use copy modify and distribute this software and its documentation for any purpose without fee"),
    ("artistic", 3, "the intent of this document is to state the conditions under which a package may be copied"),
    ("proprietary", 3, "unauthori[sz]ed copying of this (?:file|software|document)"),
)

#: Confidence of a detection by its priority.
CONFIDENCE = {1: 0.4, 2: 0.7, 3: 0.9, 4: 1.0}


#: Parts of an expression that a match may lack or word differently.
_VARIABLE = re.compile(r"EITHER|ID|\(\?:[^)]*\)\??|\[[^]]*\]\+?|.\?")


class Rule(NamedTuple):
    """One signature; ``base`` marks those whose places are counted whether or not another detection covers them."""

    label: str
    phrase_keyword: str
    name_keyword: str
    pattern: str
    priority: int
    base: bool = False


def _keyword(pattern: str) -> str:
    """The longest text that every match of ``pattern``, between spaces, holds."""
    return max(_VARIABLE.split(f" {pattern} "), key=len)


def signature_rules() -> list[Rule]:
    """All rules in order: base phrases, notices, then every licence in every phrasing."""
    rules = [Rule(label, _keyword(phrase), "", phrase, 1, True) for label, phrase in BASE_PHRASES.items()]
    rules += [Rule(label, _keyword(pattern), "", pattern, priority) for label, priority, pattern in NOTICES]
    for label, (name, identifier) in LICENSES.items():
        for priority, wording in PHRASINGS:
            for term in dict.fromkeys((name, identifier)) if "EITHER" in wording else (identifier,):
                rules.append(Rule(label, _keyword(wording), _keyword(term), wording.replace("EITHER", term).replace("ID", term), priority))
    return rules


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _table(rows: list[dict], fields: str) -> Column:
    """A constant array of structs."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")


def _places(words: Column, rules: list[Rule]) -> Column:
    """For every match of every rule: the rule's number, the match's number, words since the last match, its length."""
    phrasings: dict[str, list[dict]] = {}
    for i, r in enumerate(rules):
        phrasings.setdefault(r.phrase_keyword, []).append({"rule": i, "keyword": r.name_keyword, "pattern": f"(?<= )(?:{r.pattern})(?= )"})
    table = _table([{"keyword": k, "rules": v} for k, v in phrasings.items()], "keyword string, rules array<struct<rule int, keyword string, pattern string>>")

    def of_rule(rule: Column) -> Column:
        found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
        between = F.split(words, rule["pattern"], -1)
        return F.transform(
            found,
            lambda match, i: F.struct(rule["rule"].alias("rule"), i.alias("nth"), _spaces(F.get(between, i)).alias("gap"), _spaces(match).alias("inner")),
        )

    holding = lambda entries: F.filter(entries, lambda e: F.contains(words, e["keyword"]))
    return F.flatten(F.transform(F.flatten(F.transform(holding(table), lambda phrasing: holding(phrasing["rules"]))), of_rule))


def scan_licenses(documents: DataFrame, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels``, ``score``.

    A word is a run of letters, digits and non-ASCII characters; first_word and
    last_word are the outermost starts of base phrases, counted in words from 0.
    Labels are distinct, sorted and comma-joined; the score is the confidence of
    the surest detection, 0 without any.  A null text counts as empty.  Rows with
    equal keys stay separate.
    """
    rules = signature_rules()
    text = F.coalesce(F.col(text_col), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_replace(F.concat(F.lit(" "), F.translate(text, upper, upper.lower()), F.lit(" ")), SEPARATOR, " ")

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key_col).alias("key"), words.alias("words"))
    rows = rows.withColumn("n_words", (_spaces(F.col("words")) - 1).cast("long"))
    rows = rows.select("row", "key", "n_words", F.explode_outer(_places(F.col("words"), rules)).alias("m"))

    matches = Window.partitionBy("row", "m.rule").orderBy("m.nth")
    start = F.sum(F.col("m.gap") + F.col("m.inner")).over(matches) - F.col("m.inner") - 1
    info = _table([{"label": r.label, "priority": r.priority, "base": r.base} for r in rules], "label string, priority int, base boolean")
    found = rows.withColumn("start", start).withColumn("end", F.col("start") + F.col("m.inner")).withColumn("rule", F.get(info, F.col("m.rule")))

    earlier = Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("rule.priority"), "m.rule").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.lit(False)
    for priority in CONFIDENCE:
        covered = F.max(F.when(F.col("rule.priority") >= priority, F.col("end"))).over(earlier) >= F.col("end")
        inside = inside | ((F.col("rule.priority") == priority) & F.coalesce(covered, F.lit(False)))
    found = found.withColumn("counts", F.col("rule").isNotNull() & (F.col("rule.base") | ~inside))

    base, label = F.coalesce(F.col("rule.base"), F.lit(False)), F.col("rule.label")
    confidence = F.element_at(F.create_map(*(F.lit(x) for pair in CONFIDENCE.items() for x in pair)), F.col("rule.priority"))
    joined = lambda chosen: F.array_join(F.array_sort(F.collect_set(F.when(chosen, label))), ",")
    return found.groupBy("row").agg(
        F.first("key").alias("key"), F.first("n_words").alias("n_words"), F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"), F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("counts")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("counts"), confidence)), F.lit(0.0)).alias("score"),
    ).drop("row")
