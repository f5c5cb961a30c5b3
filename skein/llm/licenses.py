"""License notices in texts: exact phrases and ordered signature rules.

A text is reduced to its lower-cased words.  Every signature rule has a keyword, a word
that each of its matches holds, and is tried wherever that stands.  The rule with the
smallest priority number wins at a keyword; a winner that lies inside another one's
interval is dropped.  Everything is a column expression, so texts without a keyword cost
one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.columns import let, longs

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Words looked at on either side of a keyword.
REACH = 10

# Label, keyword, and the name as notices write it.
LICENSES = [
    ("gpl-3.0", "general", r"gnu general public license (?:version |v )?3(?: 0)?"),
    ("gpl-2.0", "general", r"gnu general public license (?:version |v )?2(?: 0)?"),
    ("gpl-3.0", "gplv3", r"(?:gnu )?gplv3"),
    ("gpl-2.0", "gplv2", r"(?:gnu )?gplv2"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl", "library", r"(?:gnu )?library general public license"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("gpl", "general", r"(?:gnu )?general public license"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("apache-2.0", "apache", r"apache(?: software)? license version 2(?: 0)?"),
    ("apache-2.0", "apache", r"apache 2(?: 0)?"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("mit", "mit", r"mit(?: x11)? licen[sc]e"),
    ("mit", "expat", r"expat licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:3|three) clause bsd"),
    ("bsd-2-clause", "bsd", r"(?:2|two) clause bsd"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause"),
    ("bsd", "bsd", r"bsd licen[sc]e"),
    ("mpl-2.0", "mozilla", r"mozilla public license (?:version |v )?2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl", "eclipse", r"eclipse public license"),
    ("eupl", "european", r"european union public licen[sc]e"),
    ("cddl", "distribution", r"common development and distribution license"),
    ("isc", "isc", r"isc license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("bsl-1.0", "boost", r"boost software license"),
    ("artistic", "artistic", r"artistic license"),
    ("psf", "python", r"python software foundation license"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("ofl", "font", r"(?:sil )?open font license"),
    ("odbl", "database", r"open database license"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation license"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: \d 0)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: \d 0)?"),
    ("cc-by-nc", "cc", r"cc by nc(?: \d 0)?"),
    ("cc-by-nd", "cc", r"cc by nd(?: \d 0)?"),
    ("cc-by-sa", "cc", r"cc by sa(?: \d 0)?"),
    ("cc-by", "cc", r"cc by(?: \d 0)?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("cc-by-nc", "attribution", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", "attribution", r"creative commons attribution share ?alike"),
    ("cc-by", "attribution", r"creative commons attribution"),
    ("cc", "creative", r"creative commons"),
]

# How a notice uses a name: a pattern around it and the confidence it gives.
USES = [
    (r"spdx license identifier {0}", 1.0),
    (r"(?:is |are )?(?:licensed|released|distributed|available|published) under"
     r"(?: the)?(?: terms of)?(?: the)? {0}", 0.95),
    (r"(?:subject to|under|see|accept) (?:the )?(?:terms (?:and conditions )?of )?"
     r"(?:the )?{0}", 0.85),
    (r"copyright .{{0,60}}{0}", 0.8),
    (r"{0}", 0.7),
]

# Sentences of the license texts themselves: label, keyword, pattern, confidence.
SENTENCES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining", 0.95),
    ("bsl-1.0", "hereby", r"permission is hereby granted free of charge to any person or "
                          r"organization obtaining", 0.95),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived", 0.9),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms", 0.9),
    ("isc", "granted", r"software for any purpose with or without fee is hereby granted", 0.9),
    ("lgpl", "redistribute", r"this library is free software you can redistribute it", 0.9),
    ("gpl", "redistribute", r"(?:this program )?is free software you can redistribute it", 0.9),
    ("zlib", "misrepresented", r"origin of this software must not be misrepresented", 0.9),
    ("unlicense", "unencumbered", r"free and unencumbered software", 0.95),
    ("apache-2.0", "irrevocable", r"perpetual worldwide non exclusive no charge royalty free "
                                  r"irrevocable copyright license", 0.9),
]

# Notices that name no license: label, keyword, pattern, confidence.
NOTICES = [
    ("all-rights-reserved", "reserved", r"all rights reserved", 0.9),
    ("some-rights-reserved", "reserved", r"some rights reserved", 0.6),
    ("public-domain", "domain", r"(?:dedicated|released) to the public domain", 0.9),
    ("proprietary", "proprietary", r"proprietary (?:and confidential|licen[sc]e)", 0.8),
    ("no-warranty", "warranty", r"without warranty of any kind", 0.4),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d", 0.5),
]


def default_rules() -> list[tuple[int, str, str, str, float]]:
    """``(priority, label, keyword, pattern, confidence)``: every license in every use,
    then sentences of their texts and other notices.  Names come before uses, so that a more exact name wins."""
    named = [(label, word, use.format(f"(?:{name})"), confidence)
             for label, word, name in LICENSES for use, confidence in USES]
    return [(i, label, word, rf"\b{pattern}\b", confidence)
            for i, (label, word, pattern, confidence) in enumerate(named + SENTENCES + NOTICES)]


def _words_before(text: Column, position: Column) -> Column:
    head = F.substring(text, F.lit(1), position - 1)
    return F.length(head) - F.length(F.replace(head, F.lit(" "), F.lit("")))


def _detections(words: Column, rules: Column, keywords: list[str]) -> Column:
    """The winning rule at each keyword, as ``(priority, start, end, label, confidence)``."""
    anchors = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*keywords), i)),
                       lambda i: i.isNotNull())

    def at(i: Column) -> Column:
        word = F.get(words, i)
        first = F.greatest(i - REACH, F.lit(0))
        # Start behind the keyword's last place, so that the first match is the one here.
        back = F.array_position(F.reverse(F.slice(words, first + 1, i - first)), word)
        return let(F.when(back > 0, i - back + 1).otherwise(first).cast("int"),
                   lambda first: around(i, word, first))

    def around(i: Column, word: Column, first: Column) -> Column:
        near = F.array_join(F.slice(words, first + 1, i - first + REACH + 1), " ")

        def winner(text: Column) -> Column:
            hits = F.filter(rules, lambda r: (r["word"] == word)
                            & F.rlike(text, r["pattern"]))
            placed = F.transform(hits, lambda r: let(
                _words_before(text, F.regexp_instr(text, r["pattern"])),
                lambda before: F.struct(
                    r["priority"].alias("priority"),
                    (first + before).cast("int").alias("start"),
                    (first + before + F.size(F.split(
                        F.regexp_substr(text, r["pattern"]), " "))).cast("int").alias("end"),
                    r["label"].alias("label"), r["confidence"].alias("confidence"))))
            return F.array_min(F.filter(placed, lambda d: (d["start"] <= i) & (d["end"] > i)))

        return let(near, winner)

    def outermost(found: Column) -> Column:
        # Two intervals meet only if their keywords are at most 2 * REACH + 1 words apart,
        # so it is enough to compare that many neighbours.
        def kept(d: Column, k: Column) -> Column:
            around = F.slice(found, F.greatest(k - 2 * REACH, F.lit(1)), 4 * REACH + 3)
            return ~F.exists(around, lambda e: (e["start"] <= d["start"]) & (e["end"] >= d["end"])
                             & ((e["end"] - e["start"] > d["end"] - d["start"])
                                | (e["priority"] < d["priority"])))
        return F.filter(found, kept)

    found = F.filter(F.transform(anchors, at), lambda d: d.isNotNull())
    return F.array_distinct(let(found, outermost))


def scan_licenses(docs: DataFrame, phrases: dict[str, str],
                  rules: list[tuple[int, str, str, str, float]] | None = None,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, places, detections)`` of every row.

    ``places`` has ``(start, label)`` wherever the words of one of ``phrases`` (phrase to
    label) stand consecutively; ``detections`` has ``(priority, start, end, label,
    confidence)`` of the signature rules.  Positions count words from 0.  NULL and empty
    texts have no words; repeated rows are scanned each and a NULL ``doc_id`` stays NULL.
    """
    rules = rules or default_rules()
    keywords = sorted({word for _, _, word, _, _ in rules})
    table = F.array(*[F.struct(F.lit(p).alias("priority"), F.lit(label).alias("label"),
                               F.lit(word).alias("word"), F.lit(pattern).alias("pattern"),
                               F.lit(float(c)).alias("confidence"))
                      for p, label, word, pattern, c in rules])
    plain = F.btrim(F.regexp_replace(F.lower(F.coalesce(docs[text], F.lit(""))),
                                     NOT_WORD, " "))
    frame = docs.select(docs[doc_id].alias("doc_id"), plain.alias("plain"))
    plain = F.col("plain")
    words = F.split(plain, " ")
    no_places = F.array().cast("array<struct<start:int,label:string>>")

    def places_of(phrase: str, label: str, ws: Column) -> Column:
        parts = phrase.split()

        def stands_at(i: Column) -> Column:
            hit = F.lit(True)
            for k, part in enumerate(parts):
                hit &= F.get(ws, i + k).eqNullSafe(part)
            return hit

        return F.when(F.contains(plain, F.lit(phrase)), F.transform(
            F.filter(longs(0, F.size(ws)), stands_at),
            lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))
        ).otherwise(no_places)

    def any_of(parts: list[str], text: Column = plain) -> Column:
        hit = F.lit(False)
        for part in parts:
            hit |= F.contains(text, F.lit(part))
        return hit

    no_rules = F.array().cast(
        "array<struct<priority:int,start:int,end:int,label:string,confidence:double>>")
    return frame.select(
        "doc_id",
        F.when(plain == "", 0).otherwise(
            F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit(""))) + 1)
        .cast("bigint").alias("n_words"),
        F.when(any_of(list(phrases)), let(
            words, lambda ws: F.concat(*[places_of(p, label, ws)
                                         for p, label in phrases.items()])))
        .otherwise(no_places).alias("places"),
        F.when(let(F.concat(F.lit(" "), plain, F.lit(" ")),
                   lambda padded: any_of([f" {word} " for word in keywords], padded)),
               let(words, lambda ws: _detections(ws, table, keywords))).otherwise(no_rules)
        .alias("detections"))
