"""Licences of documents, recognised sentence by sentence.

Licence texts travel in pieces: a one-line notice at the end of an article, or
the paragraphs of a full text with other sentences in between, often wrapped
into short lines.  A known sentence is found where it fills whole lines or
sentences of the normalised text, over single line breaks too; what remains is
the document's sequence of sentence identifiers, and a licence is present where
its rule, an ordered list of identifiers, stands in it.

A document is judged on its own, so the job is one pass without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LATER = "of the license or at your option any later version"
_FSF = "as published by the free software foundation"


def _gnu_terms(name: str) -> str:
    return f"you can redistribute it and or modify it under the terms of the gnu {name} {_FSF}"


# Known sentences, cut as ``split_sentences`` cuts them and in the form that ``normalise_sentence`` gives them.
# An asterisk stands for a name of up to 100 characters.
SENTENCES = {
    "mit-notice": ["released under the mit license", "licensed under the mit license",
                   "this project is licensed under the mit license", "the mit license", "mit license"],
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions"],
    "mit-condition": ["the above copyright notice and this permission notice shall be included in all copies or "
                      "substantial portions of the software",
                      "the above copyright notice and this permission notice including the next paragraph shall be "
                      "included in all copies or substantial portions of the software"],
    "apache-notice": ["licensed under the apache license version 2 0",
                      "licensed under the apache license version 2 0 the license", "apache license version 2 0",
                      "apache license version 2 0 january 2004"],
    "apache-compliance": ["you may not use this file except in compliance with the license"],
    "apache-copy": ["you may obtain a copy of the license at"],
    "gpl3-notice": ["this work is licensed under the gnu general public license version 3",
                    "licensed under the gnu general public license version 3",
                    "gnu general public license version 3",
                    "gnu general public license version 3 29 june 2007"],
    "gpl-free-software": [f"{start}{_gnu_terms('general public license')} either version 3 {_LATER}"
                          for start in ("", "this program is free software ")],
    "gpl-terms": [_gnu_terms("general public license")],
    "lgpl-terms": [_gnu_terms("lesser general public license")],
    "lgpl3-terms": [f"{_gnu_terms('lesser general public license')} either version 3 {_LATER}"],
    "agpl3-terms": [f"{_gnu_terms('affero general public license')} either version 3 {_LATER}"],
    "agpl-terms": [_gnu_terms("affero general public license")],
    "version-2": [f"either version 2 {_LATER}", "version 2 of the license"],
    "version-2.1": [f"either version 2 1 {_LATER}", "version 2 1 of the license"],
    "version-3": [f"either version 3 {_LATER}", "version 3 of the license"],
    "gpl2-notice": ["this work is licensed under the gnu general public license version 2",
                    "licensed under the gnu general public license version 2", "gnu general public license version 2",
                    "gnu general public license version 2 june 1991"],
    "lgpl2.1-notice": ["licensed under the gnu lesser general public license version 2 1",
                       "gnu lesser general public license version 2 1",
                       "gnu lesser general public license version 2 1 february 1999"],
    "lgpl3-notice": ["licensed under the gnu lesser general public license version 3",
                     "gnu lesser general public license version 3",
                     "gnu lesser general public license version 3 29 june 2007"],
    "agpl3-notice": ["licensed under the gnu affero general public license version 3",
                     "gnu affero general public license version 3",
                     "gnu affero general public license version 3 19 november 2007"],
    "mpl-terms": ["this source code form is subject to the terms of the mozilla public license v"],
    "mpl-copy": [f"if a copy of the mpl was not distributed with this file you can obtain one at {at} mozilla org mpl 2 0"
                 for at in ("http", "https")],
    "mpl-notice": ["licensed under the mozilla public license version 2 0", "mozilla public license version 2 0"],
    "isc-grant": [f"permission to use copy modify {and_}distribute this software for any purpose with or without fee is "
                  "hereby granted provided that the above copyright notice and this permission notice appear in all copies"
                  for and_ in ("and or ", "and ")],
    "isc-notice": ["released under the isc license", "licensed under the isc license", "the isc license", "isc license"],
    "unlicense-dedication": ["this is free and unencumbered software released into the public domain"],
    "unlicense-grant": ["anyone is free to copy modify publish use compile sell or distribute this software either in source "
                        "code form or as a compiled binary for any purpose commercial or non commercial and by any means"],
    "gpl-no-warranty": ["this program is distributed in the hope that it will be useful but without any warranty",
                        "this program is distributed in the hope that it will be useful but without any warranty "
                        "without even the implied warranty of merchantability or fitness for a particular purpose"],
    "cc-by-nc-notice": ["licensed under cc by nc 4 0", "this work is licensed under cc by nc 4 0",
                        "licensed under a creative commons attribution noncommercial 4 0 international license"],
    "cc-by-notice": ["licensed under cc by 4 0", "this work is licensed under cc by 4 0",
                     "licensed under a creative commons attribution 4 0 international license"],
    "cc0-notice": ["released under cc0 1 0", "this work is dedicated to the public domain under cc0 1 0"],
    "bsd-redistribution": ["redistribution and use in source and binary forms with or without modification are "
                           "permitted provided that the following conditions are met"],
    "bsd-advertising": ["all advertising materials mentioning features or use of this software must display the following "
                        "acknowledgement", "all advertising materials mentioning features or use of this software must "
                        "display the following acknowledgment"],
    "bsd-endorsement": [f"neither the {name} * nor the names of its contributors may be used to endorse or promote products "
                        "derived from this software without specific prior written permission" for name in ("name of", "names of")],
    "bsd-disclaimer": ["this software is provided by * as is and any express or implied warranties including but not limited "
                       "to the implied warranties of merchantability and fitness for a particular purpose are disclaimed"],
}

# Licence, rule and the sentences that must follow each other. Of the rules of one licence the first that holds counts,
# and sentences that belong to a longer rule of another licence don't count for a shorter one.
RULES = [
    ("MIT", "full text", ["mit-grant", "mit-condition"]),
    ("MIT", "notice", ["mit-notice"]),
    ("MIT", "partial text", ["mit-grant"]),
    ("Apache-2.0", "file header", ["apache-notice", "apache-compliance", "apache-copy"]),
    ("Apache-2.0", "notice", ["apache-notice"]),
    ("GPL-3.0", "program header", ["gpl-free-software", "gpl-no-warranty"]),
    ("GPL-3.0", "notice", ["gpl3-notice"]),
    ("GPL-3.0", "partial header", ["gpl-free-software"]),
    ("GPL-3.0", "partial header", ["gpl-terms", "version-3"]),
    ("GPL-2.0", "program header", ["gpl-terms", "version-2"]),
    ("GPL-2.0", "notice", ["gpl2-notice"]),
    ("LGPL-2.1", "program header", ["lgpl-terms", "version-2.1"]),
    ("LGPL-2.1", "notice", ["lgpl2.1-notice"]),
    ("LGPL-3.0", "program header", ["lgpl3-terms"]),
    ("LGPL-3.0", "program header", ["lgpl-terms", "version-3"]),
    ("LGPL-3.0", "notice", ["lgpl3-notice"]),
    ("AGPL-3.0", "program header", ["agpl3-terms"]),
    ("AGPL-3.0", "program header", ["agpl-terms", "version-3"]),
    ("AGPL-3.0", "notice", ["agpl3-notice"]),
    ("MPL-2.0", "file header", ["mpl-terms", "mpl-copy"]),
    ("MPL-2.0", "notice", ["mpl-notice"]),
    ("ISC", "full text", ["isc-grant"]),
    ("ISC", "notice", ["isc-notice"]),
    ("Unlicense", "full text", ["unlicense-dedication", "unlicense-grant"]),
    ("Unlicense", "partial text", ["unlicense-dedication"]),
    ("CC-BY-NC-4.0", "notice", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", "notice", ["cc-by-notice"]),
    ("CC0-1.0", "notice", ["cc0-notice"]),
    ("BSD-4-Clause", "full text", ["bsd-redistribution", "bsd-advertising", "bsd-endorsement"]),
    ("BSD-3-Clause", "full text", ["bsd-redistribution", "bsd-endorsement"]),
    ("BSD-2-Clause", "full text", ["bsd-redistribution", "bsd-disclaimer"]),
    ("BSD-2-Clause", "partial text", ["bsd-redistribution"]),
]

# Between two words of a sentence: a space or one line break.
GAP = r"(?: \n?|\n) ?"


def split_sentences(text: Column) -> Column:
    """Sentences end at a line break, or at a full stop or the like before white space."""
    return F.split(text, r"[.!?:;]+\s+|\n", -1)


def normalise_sentence(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces between words."""
    return F.btrim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _normalise_lines(text: Column) -> Column:
    """The normalised text with every break of ``split_sentences`` as a line break, after a bar where a sentence ends."""
    marked = F.regexp_replace(F.translate(F.lower(text), "|", ","), r"[.!?:;]+\s+", "|\n")
    return F.regexp_replace(marked, r"[^\p{L}\p{N}\n|]+", " ")


def _pattern(form: str) -> str:
    return GAP.join(form.split(" ")).replace("*", r"[\s\S]{1,100}?")


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sentences: dict[str, list[str]] = SENTENCES, rules: list = RULES) -> DataFrame:
    """One row per document and licence: (id, license, rule, sentence, occurrences).

    ``sentence`` is the place of the first sentence that fulfils the rule,
    counted from 0 in ``split_sentences``, and ``occurrences`` how often the
    rule holds.  Unknown sentences may stand between those of a rule.  NULL and
    empty texts, and documents without a known licence, give no row; repeated
    documents give their rows again.
    """
    codes = {name: i for i, name in enumerate(sentences)}
    forms = {form: codes[name] for name, forms in sentences.items() for form in forms}
    known = F.create_map(*[F.lit(x) for form, code in forms.items() if "*" not in form for x in (form, code)])
    longest_first = sorted(forms, key=len, reverse=True)
    pattern = r"(?<![^\n]) ?(?:" + "|".join(map(_pattern, longest_first)) + r")(?= ?\|?(?:\n|\z))"

    def code(found: Column) -> Column:
        plain = F.btrim(F.regexp_replace(found, r"[ \n|]+", " "))
        named = [F.when(plain.rlike("^" + re.sub(r"\*", ".+", form) + "$"), F.lit(forms[form])) for form in forms if "*" in form]
        return F.coalesce(F.element_at(known, plain), *named)

    found = docs.select(F.col(id_col), _normalise_lines(F.col(text_col)).alias("__lines"))
    found = found.where(F.col("__lines").rlike(pattern)).withColumns({
        "__found": F.regexp_extract_all("__lines", F.lit(pattern), F.lit(0)), "__between": F.split("__lines", pattern, -1)})
    found = found.withColumn("__codes", F.concat(
        F.lit(" "), F.array_join(F.transform("__found", lambda s: code(s).cast("string")), "  "), F.lit(" ")))
    by_license: dict[str, list[Column]] = {}
    for license_, rule, names in rules:
        wanted = "".join(f" {codes[name]} " for name in names)
        rest = F.col("__codes")
        for other, _, longer in rules:
            sequence = "".join(f" {codes[name]} " for name in longer)
            if other != license_ and len(longer) > len(names) and wanted in sequence:
                rest = F.replace(rest, F.lit(sequence), F.lit(" - " * len(longer)))
        at = F.instr(rest, F.lit(wanted))
        before = F.size(F.split(F.substring(rest, F.lit(1), at), "  ")) - 1
        passed = F.concat(F.array_join(F.slice("__between", F.lit(1), before + 1), ""),
                          F.array_join(F.slice("__found", F.lit(1), before), ""))
        place = F.length(passed) - F.length(F.replace(passed, F.lit("\n")))
        times = (F.length(rest) - F.length(F.replace(rest, F.lit(wanted)))) / len(wanted)
        by_license.setdefault(license_, []).append(F.when(at > 0, F.struct(
            F.lit(license_).alias("license"), F.lit(rule).alias("rule"), place.alias("sentence"),
            times.cast("int").alias("occurrences"))))
    first = F.array(*[F.coalesce(*matches) for matches in by_license.values()])
    return (found.select(id_col, F.explode(F.array_compact(first)).alias("__match"))
                 .select(id_col, "__match.*"))
