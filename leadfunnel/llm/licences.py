"""Licence scan by sentence rules.

Sentences of a text are normalised and looked up among known licence sentences.  The sequence
of identifiers this gives is then matched against ordered licence rules; a rule that matches
consumes its identifiers, so a long licence is not reported again by a shorter rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier, licence, name in its notice, and versions of each GNU licence.
GNU = [
    ("gpl", "GPL", "gnu general public license", ("3", "2")),
    ("lgpl", "LGPL", "gnu lesser general public license", ("3", "2.1")),
    ("lgpl-library", "LGPL", "gnu library general public license", ("2",)),
    ("agpl", "AGPL", "gnu affero general public license", ("3",)),
]


def gnu_sentences() -> list[tuple[str, str]]:
    """The sentences of the GNU notices.

    A notice begins "This program is free software: you can redistribute it", often with the
    program's own name, so it is known by what follows the colon.  Where a semicolon stands before
    the version, the version is a sentence of its own.
    """
    modify = "you can redistribute it and or modify it under the terms of the"
    published = "as published by the free software foundation"
    found = []
    for version in sorted({version for *_, versions in GNU for version in versions}):
        found += [(f"later-{version}", f"either version {version}{of} or at your option any later version") for of in (" of the license", "")]
        found.append((f"only-{version}", f"version {version} of the license"))
    for key, _, name, versions in GNU:
        found.append((f"{key}-terms", f"{modify} {name} {published}"))
        found.append(("gnu-details", f"see the {name} for more details"))
        found += [("gnu-copy", f"you should have received a copy of the {name} along with this {work}") for work in ("program", "library")]
        for version in versions:
            found += [(f"{key}-{version}-later", f"{modify} {name} {published} {text}") for at, text in found if at == f"later-{version}"]
            found += [(f"{key}-{version}-only", f"{modify} {name} {published} version {version}{of}") for of in (" of the license", "")]
            found.append((f"{key}-{version}-only", f"{modify} {name} version {version} {published}"))
    return found + [("gnu-copy", f"if not see {scheme} www.gnu.org licenses") for scheme in ("http", "https")]


def gnu_rules() -> list[tuple[str, str]]:
    """Licence and identifiers for each GNU licence and version."""
    return [
        (f"{licence}-{version if '.' in version else version + '.0'}-{'or-later' if kind == 'later' else kind}", ids)
        for key, licence, _, versions in GNU
        for version in versions
        for kind in ("later", "only")
        for ids in (f"{key}-{version}-{kind}", f"{key}-terms {kind}-{version}")
    ]


#: Parts of each Creative Commons licence and the word that names them; and its versions.
COMMONS = {"by": "attribution", "nc": "noncommercial", "nd": "noderivatives", "sa": "sharealike"}
COMMONS_KINDS = ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
COMMONS_VERSIONS = {"4.0": "international", "3.0": "unported", "2.5": "generic"}


def commons_sentences() -> list[tuple[str, str]]:
    """The sentences of the Creative Commons notices."""
    found = []
    for kind in COMMONS_KINDS:
        for version, scope in COMMONS_VERSIONS.items():
            name = " ".join(COMMONS[part] for part in kind.split("-"))
            if version != "4.0":
                name = name.replace("noderivatives", "noderivs")
            key = f"cc-{kind}-{version}"
            found.append((key, f"licensed under cc {kind.replace('-', ' ')} {version}"))
            found += [(key, f"this work is licensed under {article} creative commons {name} {version} {scope} license") for article in ("the", "a")]
            for scheme in ("http", "https"):
                view = f"to view a copy of this license visit {scheme} creativecommons.org licenses {kind.replace('-', ' ')} {version}"
                letter = "or send a letter to creative commons po box 1866 mountain view ca 94042 usa"
                found += [("cc-copy", view), ("cc-copy", f"{view} {letter}")]
    return found


#: Identifier and normalised text of each known licence sentence.
SENTENCES = [
    ("reserved", "all rights reserved"),
    ("mit-name", "released under the mit license"),
    ("mit-name", "licensed under the mit license"),
    ("mit-name", "this project is licensed under the mit license"),
    ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"),
    ("mit-notice", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc-grant", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd-grant", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-source", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd-binary", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd-endorse", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("apache-2", "licensed under the apache license version 2.0"),
    ("apache-2", "licensed under the apache license version 2.0 the license"),
    ("apache-2-use", "you may not use this file except in compliance with the license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v. 2.0"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl-2", "this work is licensed under the gnu general public license version 2"),
    *gnu_sentences(),
    ("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public license 2.0 which is available at https www.eclipse.org legal epl 2.0"),
    ("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public license v. 2.0 which is available at http www.eclipse.org legal epl 2.0"),
    ("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public license v2.0 which accompanies this distribution and is available at https www.eclipse.org legal epl v20.html"),
    ("epl-1", "this program and the accompanying materials are made available under the terms of the eclipse public license v1.0 which accompanies this distribution and is available at http www.eclipse.org legal epl v10.html"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("unlicense-more", "for more information please refer to http unlicense.org"),
    ("unlicense-more", "for more information please refer to https unlicense.org"),
    ("boost-1", "distributed under the boost software license version 1.0"),
    ("boost-copy", "see accompanying file license 1 0.txt or copy at http www.boost.org license 1 0.txt"),
    ("boost-copy", "see accompanying file license 1 0.txt or copy at https www.boost.org license 1 0.txt"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions"),
    ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("wtfpl-2", "you can redistribute it and or modify it under the terms of the do what the fuck you want to public license version 2 as published by sam hocevar"),
    ("eupl-1.2", "licensed under the eupl version 1.2 or as soon they will be approved by the european commission subsequent versions of the eupl the licence"),
    ("eupl-use", "you may not use this work except in compliance with the licence"),
    ("cddl-1", "the contents of this file are subject to the terms of the common development and distribution license the license"),
    ("cddl-1", "the contents of this file are subject to the terms of the common development and distribution license version 1.0 only the license"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1.1 the license"),
    ("afl-3", "licensed under the academic free license version 3.0"),
    ("osl-3", "licensed under the open software license version 3.0"),
    *commons_sentences(),
    ("cc0-1", "licensed under cc0 1.0"),
]

#: Licence and the identifiers it needs, in this order and next to each other.
RULES = [
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"),
    ("MIT", "mit-grant mit-notice"),
    ("Apache-2.0", "apache-2 apache-2-use"),
    *gnu_rules(),
    ("GPL-3.0-only", "gpl-3"),
    ("GPL-2.0-only", "gpl-2"),
    ("Apache-2.0", "apache-2"),
    ("MIT", "mit-name"),
    ("ISC", "isc-grant"),
    ("MPL-2.0", "mpl-2"),
    ("EPL-2.0", "epl-2"),
    ("EPL-1.0", "epl-1"),
    ("Unlicense", "unlicense"),
    ("BSL-1.0", "boost-1"),
    ("Zlib", "zlib"),
    ("0BSD", "0bsd"),
    ("WTFPL", "wtfpl-2"),
    ("EUPL-1.2", "eupl-1.2"),
    ("CDDL-1.0", "cddl-1"),
    ("MPL-1.1", "mpl-1.1"),
    ("AFL-3.0", "afl-3"),
    ("OSL-3.0", "osl-3"),
    *[(f"CC-{kind.upper()}-{version}", f"cc-{kind}-{version}") for kind in COMMONS_KINDS for version in COMMONS_VERSIONS],
    ("CC0-1.0", "cc0-1"),
    ("Proprietary", "reserved"),
]
#: Found only where no other licence is: open licences reserve all other rights too.
WITHOUT_LICENCE = "Proprietary"

#: Every known sentence holds one of these; other texts need no closer look.
TELLING = r"(?i)licen|unencumbered|permi|redistribut|reserved|copyright"
UNKNOWN = "unknown"
#: A line that ends in one of these goes on in the next, even if that starts with a capital or a digit.
OPEN_ENDS = "the|of|by|GNU|Free|Software|Lesser|Library|Affero|General|Public|Mozilla|Eclipse|Apache|Version"


def sentences(text: Column) -> Column:
    """The normalised sentences of a text: lower-case words and version numbers, single spaces.

    A sentence ends at punctuation before white space and at a line end, except that a line goes
    on where the next one starts in lower case, or where it breaks off within a licence's name.
    Comment signs at line starts are skipped.
    """
    line_end = r"[ \t]*\r?\n[ \t]*(?:[#*/%;]+[ \t]*)?"
    unwrapped = F.regexp_replace(text, rf"(?<![.:;!?\s]){line_end}(?=[a-z(])|(?<=\b(?:{OPEN_ENDS})){line_end}(?=[A-Z0-9])", " ")
    split = F.split(unwrapped, r"(?<=[^v][.:;!?])\s+|[\r\n]+")
    plain = lambda s: F.regexp_replace(F.regexp_replace(F.lower(s), r"[^a-z0-9.]+", " "), r"^[ .]+|[ .]+$", "")
    return F.transform(split, plain)


def scan_licences(documents: DataFrame) -> DataFrame:
    """(doc_id, licences, sentence_ids, n_known, n_unknown) for each document.

    ``licences`` lists the licences found, comma-joined in rule order, each once; "All rights
    reserved" means ``Proprietary`` only in a text without any other.  ``sentence_ids``
    is the sequence of identifiers, with ``unknown`` for a sentence that speaks of a licence but
    is not known.  Null and empty texts have none.  Each text is scanned whole, in one pass and
    without a shuffle, and a repeated row gives a repeated result.
    """
    known = F.create_map(*[F.lit(x) for name, sentence in SENTENCES for x in (sentence, name)])
    identify = lambda s: F.coalesce(known[s], F.when(s.rlike("licen[cs]e"), UNKNOWN))
    ids = F.when(F.col("text").rlike(TELLING), F.array_compact(F.transform(sentences(F.col("text")), identify)))
    found = documents.select("doc_id", F.coalesce(ids, F.array().cast("array<string>")).alias("ids"))

    # Identifiers stand between spaces, two between neighbours, so that no rule matches half of one.
    sequence = F.concat_ws("", F.transform("ids", lambda x: F.concat(F.lit(" "), x, F.lit(" "))))
    rules = F.array(*[F.struct(F.lit(f" {ids.replace(' ', '  ')} ").alias("ids"), F.lit(name).alias("name")) for name, ids in RULES])
    start = F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("names"))
    apply = lambda state, rule: F.struct(
        F.replace(state["rest"], rule["ids"], F.lit("|")).alias("rest"),
        F.when(F.contains(state["rest"], rule["ids"]), F.array_append(state["names"], rule["name"]))
        .otherwise(state["names"])
        .alias("names"),
    )
    names = F.when(F.size("ids") > 0, F.array_distinct(F.aggregate(rules, start, apply)["names"]))
    found = found.withColumn("names", names)
    names = F.when(F.size("names") > 1, F.array_remove("names", WITHOUT_LICENCE)).otherwise(F.col("names"))
    unknown = F.size(F.filter("ids", lambda x: x == UNKNOWN))
    return found.select(
        "doc_id",
        F.coalesce(F.concat_ws(",", names), F.lit("")).alias("licences"),
        F.concat_ws(" ", "ids").alias("sentence_ids"),
        (F.size("ids") - unknown).cast("long").alias("n_known"),
        unknown.cast("long").alias("n_unknown"),
    )
