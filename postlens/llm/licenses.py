"""License statements in texts: licenses named as such, and passages of their own texts.

A named license is read word by word, so the words that tell one license from its
siblings (version, NonCommercial, ShareAlike, Affero, Lesser) decide its identifier. It
counts as a statement if words of licensing stand near it.

Passages are found though some words differ. A text's overlapping windows of six words
are sketched by MinHash: for each of several orders, the first of the window's word
pairs. A window that holds a share s of a template's pairs agrees with it in one of b
bands of one hash each with probability 1 - (1 - s) ** b. Windows that agree with any
template's windows are then checked: how many of the template's word pairs stand around
them, exactly, and whether a pair is there that its siblings lack.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

#: Passages of license texts by SPDX identifier; BSD stands for the opening that all BSD licenses share.
TEMPLATES = {
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED AS IS",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BSD-2-Clause": "in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS",
    "BSD-3-Clause": "with the distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "BSD-4-Clause": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MIT-0": "and to permit persons to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "Zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
}
#: Word pairs of which a passage must hold one, as sibling licenses share the rest.
TELLING = {
    "0BSD": ("granted the",),
    "BSD-2-Clause": ("distribution this",),
    "BSD-3-Clause": ("distribution neither", "3 neither", "iii neither", "c neither"),
    "ISC": ("granted provided",),
    "MIT-0": ("so the",),
}

LICENSE = "licen[cs]e"
VERSION = r"(?:(?: as published by the free software foundation)?(?: either)?(?: version| ver| v)? v?\d(?:\.\d)?(?= ))"
#: What stands right before a license that is named by a common word alone.
AFTER = rf"(?<=\b(?:under|under the|under an|under a|{LICENSE}|{LICENSE}s|{LICENSE}d|identifier|\d or|\d and|clause or|later or|only or) )"
CREATIVE_COMMONS = rf"(?:cc|creative \S+|c\S+ commons|creativecommons org {LICENSE}s)"
CC_TERMS = r"(?: (?:nc|non ?commercial|sa|share ?alike|nd|no ?deriv(?:ative)?s?(?: works?)?)(?= ))"


class Named(NamedTuple):
    """How a license is named in lower-case words, and its identifier without the version."""

    pattern: str
    name: str


#: A version follows its name or, in "version 3 of the ...", leads it.
NAMED = [
    Named(rf"(?:gnu (?:(?:affero|lesser|library) )?(?:general public \S+|general \S+ {LICENSE}|\S+ public {LICENSE})|(?:(?:affero|lesser|library) )?general public {LICENSE}|(?:gnu )?[al]?gpl(?:v?\d(?:\.\d)?)?(?= )){VERSION}?", "GPL"),
    Named(rf"{CREATIVE_COMMONS} (?:by|attribution){CC_TERMS}*+(?! (?:nonc|share|noder))(?: international| unported)?{VERSION}?", "CC-BY"),
    Named(rf"(?:cc0|cc zero|creative commons zero|creativecommons org publicdomain zero)(?= ){VERSION}?", "CC0"),
    Named(rf"apache(?: software)?(?: {LICENSE}| org {LICENSE}s {LICENSE})?(?: version| ver| v)? v?(?:1\.[01]|2(?:\.0)?)(?= )|apache(?: software)? {LICENSE}|(?=apache ){AFTER}apache(?= )", "Apache"),
    Named(rf"(?:mit|expat)(?: x11| 0| no attribution)? {LICENSE}d?|(?=mit ){AFTER}mit(?: 0)?(?= )", "MIT"),
    Named(rf"(?:(?:[0234]|zero|two|three|four) clause|new|modified|revised|simplified|original) bsd(?= )|bsd (?:[0234]|zero|two|three|four) clause|bsd {LICENSE}d?|(?=0?bsd ){AFTER}0?bsd(?= )", "BSD"),
    Named(rf"(?:mozilla public {LICENSE}|mpl(?= )){VERSION}?", "MPL"),
    Named(rf"(?:eclipse public {LICENSE}|epl(?= )){VERSION}?", "EPL"),
    Named(rf"(?:european union public {LICENSE}|eupl(?= )){VERSION}?", "EUPL"),
    Named(rf"(?:common development and distribution {LICENSE}|cddl(?= ))(?: cddl)?{VERSION}?", "CDDL"),
    Named(rf"(?:gnu free documentation {LICENSE}|gfdl(?= )){VERSION}?", "GFDL"),
    Named(rf"(?:(?:sil )?open font {LICENSE}|ofl(?= )){VERSION}?", "OFL"),
    Named(rf"(?:boost software {LICENSE}|bsl(?= 1\.0 )){VERSION}?", "BSL"),
    Named(rf"artistic {LICENSE}{VERSION}?|(?=artistic ){AFTER}artistic{VERSION}", "Artistic"),
    Named(rf"(?:open database {LICENSE}|odbl(?= ))(?: odbl)?{VERSION}?", "ODbL"),
    Named(rf"(?:open data commons attribution {LICENSE}|odc by(?= )){VERSION}?", "ODC-By"),
    Named(rf"open government {LICENSE}{VERSION}?|ogl uk{VERSION}?", "OGL-UK"),
    Named(rf"isc {LICENSE}d?|(?=isc ){AFTER}isc(?= )", "ISC"),
    Named(rf"zlib {LICENSE}d?|(?=zlib ){AFTER}zlib(?= )", "Zlib"),
    Named(rf"the unlicense(?= )|(?=unlicense ){AFTER}unlicense(?= )", "Unlicense"),
    Named(r"wtfpl(?= )", "WTFPL"),
]
ANY_NAME = r"(?<= )(?:version \d(?:\.\d)? of the )?(?:" + "|".join(n.pattern for n in NAMED) + ")"
#: Words of licensing before a name, and those that follow the title of a license text.
BEFORE_NAME = r"\b(?:licen[cs]\S*|under|spdx|terms|released|distributed|published|available)\b"
AFTER_TITLE = r"\b(?:copyright|terms|permission|preamble)\b"
#: So many words around a name are searched for them.
NEAR = 12

#: Word pairs in a window, and the distance of two windows.
WINDOW, STRIDE = 5, 2
BANDS = 8
CONTAINED = 0.8


def with_word_pairs(texts: DataFrame, text: Column) -> DataFrame:
    """Add ``pairs``: a hash of every two neighbouring words, in order; case and punctuation don't count."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashed = texts.withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
    both = F.zip_with(
        "_hashes", F.slice("_hashes", 2, F.size("_hashes")), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))
    )
    return hashed.withColumn("pairs", F.filter(both, lambda h: h.isNotNull())).drop("_hashes")


def _order(band: int) -> int:
    """Pairs are ordered by their hash xor this number."""
    return (0x9E3779B97F4A7C15 * (2 * band + 1)) % 2**64 - 2**63


class Template(NamedTuple):
    name: str
    pairs: list[int]
    #: One of these must be there, if there are any.
    telling: list[int]
    #: Pairs that don't consist of two short words, which any text may hold ("of the").
    rare: list[int]

    def sketches(self) -> set[tuple[int, int]]:
        """(band, hash) of its windows."""
        windows = [self.pairs[i : i + WINDOW] for i in range(max(1, len(self.pairs) - WINDOW + 1))]
        return {(b, min(p ^ _order(b) for p in w)) for w in windows for b in range(BANDS)}


def hashed(spark: SparkSession, templates: dict[str, str]) -> list[Template]:
    texts = [(name, text, False) for name, text in templates.items()]
    texts += [(name, pair, True) for name in templates for pair in TELLING.get(name, ())]
    short = F.regexp_extract_all("text", F.lit(r"(?<!\w)(?=(\w{1,4}\W+\w{1,4})(?!\w))"), F.lit(1))
    rows = with_word_pairs(
        spark.createDataFrame(texts, "name string, text string, telling boolean").withColumn("short", short), F.col("text")
    ).collect()
    pairs = sorted({pair for r in rows for pair in r.short})
    common = with_word_pairs(spark.createDataFrame([(p,) for p in ["", *pairs]], "text string"), F.col("text")).collect()
    common = {p for r in common for p in r.pairs}
    return [
        Template(
            r.name, r.pairs, [p for t in rows if t.telling and t.name == r.name for p in t.pairs],
            [p for p in r.pairs if p not in common] or r.pairs,
        )
        for r in rows if not r.telling
    ]


def identifier(named: Column) -> Column:
    """The SPDX identifier of a license from the words that name it; without a version if they have none."""
    number = F.regexp_extract(named, r"(\d(?:\.\d)?)(?: |$)", 1)
    version = F.when(number == "", "").when(F.length(number) == 1, F.concat(F.lit("-"), number, F.lit(".0"))).otherwise(F.concat(F.lit("-"), number))

    def part(pattern: str, name: str) -> Column:
        return F.when(named.rlike(pattern), name).otherwise("")

    special = {
        "GPL": F.concat(
            F.when(named.rlike("affero|agpl"), "AGPL").when(named.rlike("lesser|library|lgpl"), "LGPL").otherwise("GPL"), version
        ),
        "CC-BY": F.concat(
            F.lit("CC-BY"), part(r" nc\b|non ?comm", "-NC"), part(r" nd\b|no ?deriv", "-ND"), part(r" sa\b|share ?alike", "-SA"), version
        ),
        "CC0": F.lit("CC0-1.0"),
        "MIT": F.when(named.rlike("mit (?:0|no attribution)"), "MIT-0").otherwise("MIT"),
        "BSD": F.when(named.rlike("0|zero"), "0BSD")
        .when(named.rlike("2|two|simplified"), "BSD-2-Clause")
        .when(named.rlike("3|three|new|modified|revised"), "BSD-3-Clause")
        .when(named.rlike("4|four|original"), "BSD-4-Clause")
        .otherwise("BSD"),
    }
    found = F.lit(None).cast("string")
    for pattern, name in reversed(NAMED):
        whole = rf"^ ?(?:version \d(?:\.\d)? of the )?(?:{pattern.replace(AFTER, '')})"
        found = F.when(F.concat(named, F.lit(" ")).rlike(whole), special.get(name, F.concat(F.lit(name), version))).otherwise(found)
    return found


def with_named_licenses(texts: DataFrame, text: Column) -> DataFrame:
    """Add ``named``: license, containment (1) and word of the first statement of each license that ``text`` names."""
    # a full stop stays between digits only, so that "2.0" is one version
    plain = F.regexp_replace(F.lower(text), r"(?:[^\p{L}\p{N}.]|\.(?!\p{N})|(?<!\p{N})\.)+", " ")
    split = texts.withColumn("_plain", F.concat(F.lit(" "), plain, F.lit(" ")))
    split = split.withColumn("_names", F.regexp_extract_all("_plain", F.lit(ANY_NAME), F.lit(0)))
    split = split.withColumn("_gaps", F.when(F.size("_names") > 0, F.split("_plain", ANY_NAME)).otherwise(F.array().cast("array<string>")))
    split = split.withColumn("_ends", F.transform("_gaps", lambda g: F.substring_index(g, " ", -NEAR - 1)))

    def stated(name: Column, i: Column) -> Column:
        # names in a row share the words before the first
        first = F.greatest(i + 2 - NEAR, F.lit(1))
        before = F.array_join(F.slice("_ends", first, i + 2 - first), " ")
        after = F.substring_index(F.get("_gaps", i + 1), " ", NEAR + 1)
        near = F.substring_index(before, " ", -2 * NEAR).rlike(BEFORE_NAME) | after.rlike(AFTER_TITLE) | name.rlike(f"{LICENSE}d$|^creativecommons org|org {LICENSE}s")
        return F.when(near, identifier(name))

    split = split.withColumn("_ids", F.transform("_names", stated))

    def place(license: Column) -> Column:
        at = F.array_position("_ids", license).cast("int")
        passed = F.concat(F.slice("_gaps", F.lit(1), at), F.slice("_names", F.lit(1), at - 1))
        word = F.aggregate(passed, F.lit(0), lambda n, part: n + F.regexp_count(part, F.lit(r"[\p{L}\p{N}]+")))
        return F.struct(license.alias("license"), F.lit(1.0).cast("double").alias("containment"), word.alias("word"))

    firsts = F.transform(F.array_distinct(F.filter("_ids", lambda i: i.isNotNull())), place)
    return split.withColumn("named", firsts).drop("_plain", "_names", "_gaps", "_ends", "_ids")


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, contained: float = CONTAINED) -> DataFrame:
    """License statements in ``docs`` (doc_id, text): doc_id, license, word (where it is best matched), containment.

    A row for each license that a document names, or of whose passage at least
    ``contained`` of the word pairs stand together. A license that is named without its
    version, or a BSD text without its last clauses, is reported without them, unless the
    document states one with them. Null and empty texts have none; a repeated row gives
    its rows again; null doc_ids stay; other columns are ignored; an empty table gives no
    rows.
    """
    known = hashed(docs.sparkSession, templates)
    rare = sorted({p for t in known for p in t.rare})
    sketches = {s for t in known for s in t.sketches()}
    reach = max(len(t.pairs) for t in known)

    def retrieved(window: Column) -> Column:
        agrees = F.lit(False)
        for band in range(BANDS):
            order = F.lit(_order(band))
            first = F.array_min(F.transform(window, lambda p: p.bitwiseXOR(order)))
            agrees |= first.isin(*(h for b, h in sketches if b == band))
        return agrees

    def around(start: Column, pairs: Column) -> Column:
        low = F.greatest(start - reach, F.lit(0))
        return F.struct(start.alias("word"), F.slice(pairs, low + 1, F.lit(2 * reach + WINDOW)).alias("pairs"))

    def share(at: Column, t: Template) -> Column:
        held = F.size(F.array_intersect(at["pairs"], F.array(*map(F.lit, t.pairs)))) / len(set(t.pairs))
        told = F.arrays_overlap(at["pairs"], F.array(*map(F.lit, t.telling))) if t.telling else F.lit(True)
        return F.struct(F.lit(t.name).alias("license"), F.when(told, held).otherwise(0.0).alias("containment"), at["word"].alias("word"))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # most windows hold no rare pair of a template and need no sketch; a passage has many that do
    windows = F.filter(
        F.sequence(F.lit(0), F.greatest(F.size("pairs") - 1, F.lit(0)), F.lit(STRIDE)),
        lambda i: F.exists(F.slice("pairs", i + 1, WINDOW), lambda p: p.isin(*rare)) & retrieved(F.slice("pairs", i + 1, WINDOW)),
    )
    rows = docs.select("doc_id", text.alias("text"))
    paired = with_named_licenses(with_word_pairs(rows, F.col("text")), F.col("text"))
    places = F.when(F.arrays_overlap("pairs", F.array(*map(F.lit, rare))), F.transform(windows, lambda i: around(i, F.col("pairs"))))
    passages = F.flatten(F.transform(places, lambda at: F.filter(F.array(*(share(at, t) for t in known)), lambda s: s["containment"] >= contained)))
    found = F.concat("named", F.coalesce(passages, F.array().cast("array<struct<license:string,containment:double,word:int>>")))
    # the row number beside ``found`` keeps Spark from finding all of it twice, first to drop rows without any
    best = (
        paired.select("doc_id", F.monotonically_increasing_id().alias("row"), found.alias("found"))
        .select("doc_id", "row", F.explode("found").alias("found"))
        .groupBy("doc_id", "row", "found.license")
        .agg(F.max(F.struct("found.containment", (-F.col("found.word")).alias("back"))).alias("best"))
    )
    in_row = best.groupBy("doc_id", "row").agg(F.collect_list(F.struct("license", "best")).alias("all"))

    def in_full(license: Column, other: Column) -> Column:
        return other.startswith(F.concat(license, F.lit("-"))) & F.substring(other, F.length(license) + 2, F.lit(1)).rlike("[0-9]")

    told = F.filter("all", lambda f: ~F.exists("all", lambda o: in_full(f["license"], o["license"])))
    return in_row.select("doc_id", F.explode(told).alias("f")).select(
        "doc_id", "f.license", (-F.col("f.best.back")).alias("word"), F.col("f.best.containment").alias("containment")
    )


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licenses stated in the documents of ``documents``."""
    return find_licenses(spark.read.parquet(table_path(base, "documents")))
