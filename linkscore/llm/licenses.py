"""License notices by ordered signature rules.

Rules are regular expressions over a text's words.  A rule only runs on texts
that hold one of its keywords.  Where detections overlap, one that lies inside another
of the same or a higher priority is suppressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscore.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Licenses: label, then how texts write its name, in words without punctuation.
NAMES = """
    mit: mit|expat
    apache-1.1: apache (software )?(license )?(version |v)?1 1
    apache-2.0: apache (software )?(license )?(version |v)?2( 0)?
    bsd-2-clause: (bsd 2 clause|simplified bsd|freebsd)
    bsd-3-clause: (bsd 3 clause|new bsd|modified bsd|revised bsd)
    bsd-4-clause: (bsd 4 clause|original bsd)
    isc: isc|internet systems consortium
    zlib: zlib|zlib libpng
    gpl-1.0: (gnu )?(gpl|general public license) (version |v)?1( 0)?
    gpl-2.0: (gnu )?(gpl|general public license) ?(version |v)?2( 0)?
    gpl-3.0: (gnu )?(gpl|general public license) ?(version |v)?3( 0)?
    lgpl-2.0: (gnu )?(lgpl|library general public license) ?(version |v)?2( 0)?
    lgpl-2.1: (gnu )?(lgpl|lesser general public license) ?(version |v)?2 1
    lgpl-3.0: (gnu )?(lgpl|lesser general public license) ?(version |v)?3( 0)?
    agpl-3.0: (gnu )?(agpl|affero general public license) ?(version |v)?3( 0)?
    gfdl-1.3: (gnu )?(gfdl|free documentation license)( version)?( 1 [123])?
    mpl-1.1: (mozilla public license|mpl) (version |v)?1 1
    mpl-2.0: (mozilla public license|mpl) (version |v)?2( 0)?
    epl-1.0: (eclipse public license|epl) (version |v)?1( 0)?
    epl-2.0: (eclipse public license|epl) (version |v)?2( 0)?
    cddl-1.0: (common development and distribution license|cddl)( 1 0)?
    cpl-1.0: common public license( version)?( 1 0)?
    artistic-1.0: artistic license 1( 0)?
    artistic-2.0: artistic license 2( 0)?
    bsl-1.0: boost software license( version)?( 1 0)?
    busl-1.1: business source license( 1 1)?
    sspl-1.0: (server side public license|sspl)
    elastic-2.0: elastic license( 2 0)?
    eupl-1.2: (european union public licen[cs]e|eupl)( 1 [012])?
    cecill-2.1: cecill( [abc])?
    ms-pl: (microsoft public license|ms pl)
    ms-rl: (microsoft reciprocal license|ms rl)
    osl-3.0: open software license( 3 0)?
    afl-3.0: academic free license( 3 0)?
    ofl-1.1: (sil )?open font license( 1 1)?
    python-2.0: (python software foundation|psf)
    php-3.01: php license( 3 01?)?
    ruby: ruby license
    postgresql: postgresql license
    openssl: openssl license
    ncsa: (university of illinois|ncsa)
    unlicense: unlicense
    wtfpl: (wtfpl|do what the fuck you want to public license)
    0bsd: (0bsd|zero clause bsd)
    odbl-1.0: (open database license|odbl)
    odc-by-1.0: (open data commons attribution|odc by)
    pddl-1.0: public domain dedication and license
    cc0-1.0: (cc0|cc zero|creative commons zero)
    cc-by-3.0: (cc by|creative commons attribution) 3 0
    cc-by-4.0: (cc by|creative commons attribution) 4 0
    cc-by-sa-3.0: (cc by sa|creative commons attribution share ?alike) 3 0
    cc-by-sa-4.0: (cc by sa|creative commons attribution share ?alike) 4 0
    cc-by-nc-4.0: (cc by nc|creative commons attribution non ?commercial) 4 0
    cc-by-nd-4.0: (cc by nd|creative commons attribution no ?deriv(ative)?s) 4 0
    cc-by-nc-sa-4.0: (cc by nc sa|creative commons attribution non ?commercial share ?alike) 4 0
    cc-by-nc-nd-4.0: (cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s) 4 0
"""

# Titles and characteristic clauses of the license texts themselves, in words without punctuation.
CLAUSES = """
    mit: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
    mit: permission is hereby granted free of charge
    mit: the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
    mit-0: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided as is
    x11: shall not be used in advertising or otherwise to promote the sale use or other dealings in this software without prior written authorization
    apache-1.0: redistributions of any form whatsoever must retain the following acknowledgment this product includes software developed by the apache group
    apache-1.1: the apache software license version 1 1
    apache-1.1: this product includes software developed by the apache software foundation http www apache org
    apache-1.1: products derived from this software may not be called apache
    apache-2.0: apache license version 2 0 january 2004
    apache-2.0: apache license version 2 0
    apache-2.0: www apache org licenses license 2 0
    apache-2.0: terms and conditions for use reproduction and distribution
    apache-2.0: each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
    apache-2.0: you must cause any modified files to carry prominent notices stating that you changed the files
    apache-2.0: unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
    bsd: redistribution and use in source and binary forms with or without modification are permitted
    bsd: redistribution and use in source and binary forms
    bsd: redistributions of source code must retain the above copyright notice
    bsd: redistributions in binary form must reproduce the above copyright notice
    bsd-3-clause: may be used to endorse or promote products derived from this software without specific prior written permission
    bsd-4-clause: all advertising materials mentioning features or use of this software must display the following acknowledgement
    isc: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
    isc: permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
    0bsd: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
    hpnd: permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
    zlib: this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
    zlib: the origin of this software must not be misrepresented you must not claim that you wrote the original software
    zlib: altered source versions must be plainly marked as such and must not be misrepresented as being the original software
    gpl-1.0: gnu general public license version 1 february 1989
    gpl-2.0: gnu general public license version 2 june 1991
    gpl-3.0: gnu general public license version 3 29 june 2007
    gpl-3.0: the gnu general public license is a free copyleft license for software and other kinds of works
    lgpl-2.0: gnu library general public license version 2 june 1991
    lgpl-2.1: gnu lesser general public license version 2 1 february 1999
    lgpl-2.1: either version 2 1 of the license or at your option any later version
    lgpl-2.1: this is the first released version of the lesser gpl it also counts as the successor of the gnu library public license
    lgpl-3.0: gnu lesser general public license version 3 29 june 2007
    lgpl-3.0: this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license
    agpl-3.0: gnu affero general public license version 3 19 november 2007
    agpl-3.0: remote network interaction use with the gnu general public license
    gfdl-1.1: gnu free documentation license version 1 1 march 2000
    gfdl-1.2: gnu free documentation license version 1 2 november 2002
    gfdl-1.3: gnu free documentation license version 1 3 3 november 2008
    gfdl: with no invariant sections no front cover texts and no back cover texts
    mpl-1.0: mozilla public license version 1 0
    mpl-1.1: mozilla public license version 1 1
    mpl-1.1: the contents of this file are subject to the mozilla public license version 1 1
    mpl-2.0: mozilla public license version 2 0
    mpl-2.0: this source code form is subject to the terms of the mozilla public license v 2 0
    mpl-2.0: if a copy of the mpl was not distributed with this file you can obtain one at
    epl-1.0: eclipse public license v 1 0
    epl-1.0: the accompanying program is provided under the terms of this eclipse public license
    epl-2.0: eclipse public license v 2 0
    cpl-1.0: the accompanying program is provided under the terms of this common public license
    cddl-1.0: common development and distribution license cddl version 1 0
    cddl-1.1: common development and distribution license cddl version 1 1
    artistic-1.0: the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control
    artistic-2.0: this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
    bsl-1.0: boost software license version 1 0 august 17th 2003
    bsl-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
    busl-1.1: the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
    sspl-1.0: server side public license version 1 october 16 2018
    elastic-2.0: you may not provide the software to third parties as a hosted or managed service
    eupl-1.1: european union public licence v 1 1
    eupl-1.2: european union public licence v 1 2
    cecill-2.1: contrat de licence de logiciel libre cecill
    cecill-2.1: cecill free software license agreement
    ms-rl: reciprocal grants for any file you distribute that contains code from the software
    ofl-1.1: sil open font license version 1 1 26 february 2007
    ofl-1.1: the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects
    ofl-1.1: permission is hereby granted free of charge to any person obtaining a copy of the font software
    unicode: permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
    python-2.0: python software foundation license version 2
    php-3.01: the php license version 3 01
    postgresql: permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
    openssl: this product includes software developed by the openssl project for use in the openssl toolkit
    ncsa: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction
    unlicense: this is free and unencumbered software released into the public domain
    unlicense: anyone is free to copy modify publish use compile sell or distribute this software
    wtfpl: do what the fuck you want to public license
    wtfpl: you just do what the fuck you want to
    beerware: if we meet some day and you think this stuff is worth it you can buy me a beer in return
    json: the software shall be used for good not evil
    cc0-1.0: cc0 1 0 universal
    cc0-1.0: has waived all copyright and related or neighboring rights
    cc0-1.0: creativecommons org publicdomain zero 1 0
    cc-by-3.0: creativecommons org licenses by 3 0
    cc-by-4.0: creativecommons org licenses by 4 0
    cc-by-4.0: attribution 4 0 international
    cc-by-sa-3.0: creativecommons org licenses by sa 3 0
    cc-by-sa-4.0: creativecommons org licenses by sa 4 0
    cc-by-sa-4.0: attribution sharealike 4 0 international
    cc-by-nc-4.0: creativecommons org licenses by nc 4 0
    cc-by-nc-4.0: attribution noncommercial 4 0 international
    cc-by-nd-4.0: creativecommons org licenses by nd 4 0
    cc-by-nd-4.0: attribution noderivatives 4 0 international
    cc-by-nc-sa-4.0: creativecommons org licenses by nc sa 4 0
    cc-by-nc-sa-4.0: attribution noncommercial sharealike 4 0 international
    cc-by-nc-nd-4.0: creativecommons org licenses by nc nd 4 0
    cc-by-nc-nd-4.0: attribution noncommercial noderivatives 4 0 international
    odbl-1.0: open database license odbl v1 0
    odc-by-1.0: open data commons attribution license odc by v1 0
    pddl-1.0: open data commons public domain dedication and license
"""

# How a notice uses a name: keywords, one of which every match holds, wording, priority, confidence.
WORDINGS = (
    ("spdx", "spdx license identifier ({name})", 4, 1.0),
    ("licensed", "licensed (to you )?under (the )?(terms of the )?({name})( license)?", 3, 0.95),
    ("released distributed", "(released|distributed) under (the )?(terms of the )?({name})( license)?", 3, 0.95),
    ("license licence", "({name}) licen[cs]e", 2, 0.8),
    ("terms", "terms of (the )?({name})", 2, 0.8),
)

# Short phrases that are always reported, wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Signature:
    label: str
    keywords: frozenset[str]
    pattern: re.Pattern
    priority: int
    confidence: float
    base: bool = False


def signature(label: str, keywords: str, words: str, priority: int, confidence: float, base: bool = False) -> Signature:
    return Signature(label, frozenset(keywords.split()), re.compile(f"(?<![^ ])(?:{words})(?![^ ])"), priority, confidence, base)


def signatures() -> list[Signature]:
    """All rules: the fixed phrases, every license name in every wording, and the clauses of license texts."""
    rules = [signature(label, phrase.split()[0], phrase, 1, 0.5, base=True) for phrase, label in PHRASES.items()]
    for line in NAMES.strip().splitlines():
        label, name = line.strip().split(": ")
        rules += [signature(label, keywords, wording.format(name=name), priority, confidence)
                  for keywords, wording, priority, confidence in WORDINGS]
    for line in CLAUSES.strip().splitlines():
        label, clause = line.strip().split(": ")
        # The longest word of a clause is seldom a common one.
        rules.append(signature(label, max(clause.split(), key=len), clause, 3, 0.9))
    return rules


RULES = signatures()
KEYWORDS = frozenset().union(*(rule.keywords for rule in RULES))


def detections(found: list[str], rules: list[Signature] = RULES) -> list[dict]:
    """Detections in a text given as its words, by position; ``end`` is exclusive."""
    held = KEYWORDS.intersection(found)
    if not held:
        return []
    text = " ".join(found)
    hits = sorted(((match.start(), match.end(), rule) for rule in rules if rule.keywords & held
                   for match in rule.pattern.finditer(text)), key=lambda hit: (hit[0], -hit[1], -hit[2].priority))
    kept: list[tuple[int, int, Signature]] = []
    open_hits: list[tuple[int, int, Signature]] = []  # those that reach past the current start
    for hit in hits:
        open_hits = [other for other in open_hits if other[1] > hit[0]]
        inside = any(other[1] >= hit[1] and other[2].priority >= hit[2].priority for other in open_hits)
        if hit[2].base or not inside:
            kept.append(hit)
        open_hits.append(hit)
    result, at, word = [], 0, 0
    for start, end, rule in kept:
        word += text.count(" ", at, start)
        at = start
        result.append({"label": rule.label, "start": word, "end": word + text.count(" ", start, end) + 1,
                       "confidence": rule.confidence, "base": rule.base})
    return result


def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    upper = {i: i + 32 for i in range(65, 91)}
    for batch in batches:
        found = [WORD.findall((text or "").translate(upper)) for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": [len(f) for f in found],
                            "notices": [detections(f) for f in found]})


def license_notices(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``notices`` for every row of ``docs``.

    A null or empty text has no words and no notices.  Repeated rows are
    scanned each; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_words long, "
        "notices array<struct<label:string,start:long,end:long,confidence:double,base:boolean>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document: counts, places, labels and confidence."""
    base = F.filter("notices", lambda notice: notice["base"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return license_notices(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda n: n["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda n: n["start"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.confidence"), F.lit(0.0)).alias("score"))
