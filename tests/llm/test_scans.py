"""Licence, secret and personal-data scans on made-up texts."""

import random
import re

from hypothesis import given
from hypothesis import strategies as st

from leadfunnel.llm import licences, personal_data, secrets
from leadfunnel.llm.spans import summarise_spans


def table(spark, texts, **more):
    rows = [(n, text, *more.values()) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"{name} string" for name in more]]))


def test_licences(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files (the \"Software\"), to deal\n# in the Software without restriction, including without limitation the rights\n# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n# copies of the Software, and to permit persons to whom the Software is\n# furnished to do so, subject to the following conditions:\n#\n# The above copyright notice and this permission notice shall be included in all\n# copies or substantial portions of the Software."
    texts = [None, "", "No word of it.", "Prose first.\nLicensed under the Apache License, Version 2.0.\nAll rights reserved.", mit, "Released under the MIT License.\nReleased under the MIT License.", "This licence is our own.", "Licensed under CC BY-NC 4.0."]
    got = {row.doc_id: (row.licences, row.n_known, row.n_unknown) for row in licences.scan_licences(table(spark, texts, ids="clash")).collect()}
    assert got == {0: ("", 0, 0), 1: ("", 0, 0), 2: ("", 0, 0), 3: ("Apache-2.0", 2, 0), 4: ("MIT", 2, 0), 5: ("MIT", 2, 0), 6: ("", 0, 1), 7: ("CC-BY-NC-4.0", 1, 0)}
    assert licences.scan_licences(table(spark, ["x"]).limit(0)).count() == 0


def gnu_notice(name, version, colon=":", comma=",", work="program"):
    return f"""# This {work} is free software{colon} you can redistribute it and/or modify
# it under the terms of the {name} as published by
# the Free Software Foundation{comma} either version {version} of the License, or
# (at your option) any later version.
#
# This {work} is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# {name} for more details.
#
# You should have received a copy of the {name}
# along with this {work}.  If not, see <https://www.gnu.org/licenses/>."""


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ENDORSE = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
KERNEL = """/*
 * This program is free software; you can redistribute it and/or modify it
 * under the terms of the GNU General Public License as published by the Free
 * Software Foundation; either version 2 of the License, or (at your option)
 * any later version.
 */"""
LESSER = """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version."""
NOTICES = [
    ("GPL-3.0-or-later", gnu_notice("GNU General Public License", "3")),
    ("GPL-3.0-or-later", gnu_notice("GNU General Public License", "3", ";").replace("This program is free", "Frobnicate is free")),
    ("GPL-2.0-or-later", gnu_notice("GNU General Public License", "2", ";", ";")),
    ("GPL-2.0-or-later", KERNEL),
    ("GPL-2.0-only", "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License version 2 as\npublished by the Free Software Foundation."),
    ("GPL-2.0-only", KERNEL.replace("either version 2 of the License, or (at your option)\n * any later version.", "version 2 of the License.")),
    ("GPL-3.0-only", "it is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, version 3."),
    ("LGPL-3.0-or-later", gnu_notice("GNU Lesser General Public License", "3")),
    ("LGPL-2.1-or-later", LESSER),
    ("LGPL-2.1-only", LESSER.replace("either\n * version 2.1 of the License, or (at your option) any later version.", "\n * version 2.1 of the License.")),
    ("LGPL-2.0-or-later", gnu_notice("GNU Library General Public License", "2", ";", ";", "library")),
    ("AGPL-3.0-or-later", gnu_notice("GNU Affero General Public License", "3")),
    ("AGPL-3.0-only", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License, version 3,\nas published by the Free Software Foundation."),
    ("EPL-2.0", "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-1.0", " * This program and the accompanying materials\n * are made available under the terms of the Eclipse Public License v1.0\n * which accompanies this distribution, and is available at\n * http://www.eclipse.org/legal/epl-v10.html"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.\n\nFor more information, please refer to <https://unlicense.org>"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License."),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + ENDORSE),
    ("BSD-3-Clause", "Copyright (c) 2020, A. Writer\nAll rights reserved.\n\n" + BSD + ENDORSE),
    ("Proprietary", "Copyright (c) 2020, A. Writer. All rights reserved."),
    ("BSL-1.0", "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt or copy at\n// http://www.boost.org/LICENSE_1_0.txt)"),
    ("Zlib", "This software is provided 'as-is', without any express or implied\nwarranty.\n\nPermission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following restrictions:"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted."),
    ("WTFPL", "This program is free software. You can redistribute it and/or modify it under the\nterms of the Do What The Fuck You Want To Public License, Version 2,\nas published by Sam Hocevar."),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2 or – as soon they will be approved by\nthe European Commission - subsequent versions of the EUPL (the \"Licence\");\nYou may not use this work except in compliance with the Licence."),
    ("CDDL-1.0", " * The contents of this file are subject to the terms of the\n * Common Development and Distribution License (the \"License\").\n * You may not use this file except in compliance with the License."),
    ("MPL-1.1", " * The contents of this file are subject to the Mozilla Public License Version\n * 1.1 (the \"License\"); you may not use this file except in compliance with\n * the License."),
    ("AFL-3.0", "Licensed under the Academic Free License version 3.0"),
    ("OSL-3.0", "Licensed under the Open Software License version 3.0"),
    ("CC-BY-SA-4.0", "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/by-sa/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."),
    ("CC-BY-NC-ND-3.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License."),
    ("CC-BY-2.5", "This work is licensed under a Creative Commons Attribution 2.5 Generic License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
]


def test_standard_notices(spark):
    found = {row.doc_id: (row.licences, row.n_unknown) for row in licences.scan_licences(table(spark, [text for _, text in NOTICES])).collect()}
    assert [found[n] for n in range(len(NOTICES))] == [(name, 0) for name, _ in NOTICES]


def test_each_rule_has_its_sentences(spark):
    known = dict(licences.SENTENCES)
    texts = [". ".join(known[name] for name in ids.split()) + "." for _, ids in licences.RULES]
    found = {row.doc_id: row.licences for row in licences.scan_licences(table(spark, texts)).collect()}
    assert [found[n] for n in range(len(texts))] == [name for name, _ in licences.RULES]


def test_secret_spans():
    # Values made up for the test.
    text = 'é API_KEY = "abcdefgh1"; token:short; AKIA' + "Q" * 12 + " AKIA12 " + "0a" * 16 + " ſecret=abcdefghi"
    assert [(kind, text[a:b]) for kind, a, b, _ in secrets.find_secrets(text)] == [
        ("assign", 'API_KEY = "abcdefgh1'), ("access", "AKIA" + "Q" * 12), ("hex", "0a" * 16)
    ]


def test_secret_owners(spark):
    # Values made up for the test: one that four owners publish, one of a single owner, one random token.
    texts = ["password=changeme123"] * 4 + ["token=0123456789", None, "", "see Xq7Lm2Vt9Rk4Wz8Bn5Hd now"]
    docs = table(spark, texts).selectExpr("*", "concat('owner', doc_id) source", "1 digest")
    found = secrets.secret_findings(docs.union(docs.where("doc_id = 0")))
    assert sorted((row.doc_id, row.kind, row.n_owners, row.status) for row in found.collect()) == [
        *[(n, "assign", 4, "example") for n in range(4)], (4, "assign", 1, "live"), (7, "random", 1, "live")
    ]
    rows = summarise_spans(docs, found, secrets.KINDS[:3], False).collect()
    assert {row.doc_id: (row.n_assign, row.spans) for row in rows}[0] == (1, "assign:0:20") and len(rows) == 8


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def strict_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"\D", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")))
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, m.start(), m.end()


def test_strict_personal_data_equals_plain_patterns(spark):
    rng = random.Random(8)
    # Made-up fragments that touch and overlap in every order.
    parts = ["a.b@c-d.ef", "x@y", "@", "_", ".", " ", "-", "é", "𝔘", "1.2.3.4", "300.1.1.1", "007.0.0.1", "4111 1111 1111 1111", "4111111111111112", "+49 (30) 123-4567", "+1", "55", "mail: ", "call "]
    texts = [None, "", "1" * 40_000, "a" * 40_000, "a@b." * 9_000] + ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(600)]
    found = personal_data.personal_data(table(spark, texts, match="clash")).where("kind in ('email', 'ip', 'card', 'phone')")
    got = sorted((row.doc_id, row.kind, row.start, row.end) for row in found.collect())
    assert got == sorted((n, *span) for n, text in enumerate(texts) for span in strict_spans(text))


def test_classifier_adds_plain_phone_numbers(spark):
    # Made-up contacts and order numbers.
    texts = [f"Phone: +1 (415) 555-{n:04d} or mail a{n}@example.com" for n in range(60)]
    texts += [f"Please call 415-555-{n:04d} today" for n in range(5)] + [f"order 115-555-{n:04d} shipped" for n in range(5)]
    found = personal_data.personal_data(table(spark, texts)).where("kind = 'number'").collect()
    assert sorted(row.doc_id for row in found) == list(range(60, 65))
    assert personal_data.personal_data(table(spark, ["nothing here"])).count() == 0


@given(st.dictionaries(st.tuples(*[st.sampled_from([-1, 0, 1])] * 3), st.integers(1, 1000), min_size=1))
def test_labels_are_probabilities(counts):
    assert all(0 <= p <= 1 for p in personal_data.label_votes(counts).values())
