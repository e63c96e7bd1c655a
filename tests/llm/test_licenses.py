from leadline.llm.licenses import RULES, SENTENCES, find_licenses, normalise_sentence
from pyspark.sql import functions as F
from tests.llm.texts import ODD_TEXTS, table

# Made-up documents around real licence notices.
CASES = {
    "Some prose.\nLicensed under the Apache License, Version 2.0.": [("Apache-2.0", "notice", 1, 1)],
    "released under the MIT license\nMore.\nReleased under the MIT License.": [("MIT", "notice", 0, 2)],
    "Licensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 3.":
        [("CC-BY-NC-4.0", "notice", 0, 1), ("GPL-3.0", "notice", 1, 1)],
    "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance "
    "with the License.\nAn odd remark.\nYou may obtain a copy of the License at\nhttp://example.org":
        [("Apache-2.0", "file header", 0, 1)],
    "You may obtain a copy of the license at\nLicensed under the Apache License, Version 2.0.": [("Apache-2.0", "notice", 1, 1)],
    "He asked about the MIT License and the permission granted.": [],
}

# Published texts, wrapped as they are published; names are made up.
PUBLISHED = {
    """MIT License

Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""": [("MIT", "full text", 4, 1)],
    """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
""": [("GPL-3.0", "program header", 1, 1)],
    """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.
""": [("GPL-2.0", "program header", 1, 1)],
    """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
""": [("LGPL-2.1", "program header", 1, 1)],
    """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
""": [("AGPL-3.0", "program header", 1, 1)],
    """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""": [("MPL-2.0", "file header", 0, 1)],
    """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""": [("ISC", "full text", 0, 1)],
    """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means.
""": [("Unlicense", "full text", 0, 1)],
}
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
%s
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
"""
PUBLISHED[BSD % ""] = [("BSD-2-Clause", "full text", 0, 1)]
PUBLISHED[BSD % """
3. Neither the name of Somebody Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""] = [("BSD-3-Clause", "full text", 0, 1)]


def test_published_texts_are_found_over_line_breaks(spark):
    found = find_licenses(table(spark, list(PUBLISHED))).collect()
    for i, (text, wanted) in enumerate(PUBLISHED.items()):
        assert sorted(tuple(r)[1:] for r in found if r.doc_id == i) == wanted, text


def test_rules_find_their_licences_and_nothing_else(spark):
    found = find_licenses(table(spark, [*CASES, *ODD_TEXTS])).collect()
    for i, (text, wanted) in enumerate(CASES.items()):
        assert sorted(tuple(r)[1:] for r in found if r.doc_id == i) == wanted, text
    assert all(r.doc_id < len(CASES) for r in found)


def test_known_sentences_are_normalised_and_rules_name_them(spark):
    forms = spark.createDataFrame([(f,) for forms in SENTENCES.values() for f in forms], "form string")
    forms = forms.select(F.replace("form", F.lit("*"), F.lit("somebody")).alias("form"))
    assert forms.where(normalise_sentence(F.col("form")) != F.col("form")).count() == 0
    assert {name for _, _, names in RULES for name in names} <= set(SENTENCES)


def test_no_documents(spark):
    assert find_licenses(table(spark, ["x"]).limit(0)).count() == 0
