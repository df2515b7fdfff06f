"""Licence notices in documents, found by ordered signature rules in Spark SQL functions.

The rules read a text as lower-case words with one space between them. Each
licence family is a row of ``FAMILIES``; ``rules`` writes its signatures in six
forms, from the machine-readable tag to the bare name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_analytics.llm.line_dedup import UPPER

#: Characters between words, once as they stand in a text and once after lower-casing.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always give their label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Families in order of priority, narrower names before the names that they contain:
#: label; keyword that a text must hold; names; SPDX identifiers; address of the text.
FAMILIES = """
agpl; affero; gnu affero general public licen[cs]e|affero gpl; agpl 3 0|agpl 1 0; gnu org licenses agpl
lgpl; lesser; gnu (?:lesser|library) general public licen[cs]e; lgpl (?:2|2 1|3) ?0?; gnu org licenses lgpl
gfdl; documentation; gnu free documentation licen[cs]e; gfdl 1 [123]; gnu org licenses fdl
gpl; general; gnu general public licen[cs]e|gnu gpl; gpl [123] 0; gnu org licenses gpl
cc-by-nc-sa; cc; cc by nc sa; cc by nc sa [1-4] [05]; creativecommons org licenses by nc sa
cc-by-nc-nd; cc; cc by nc nd; cc by nc nd [1-4] [05]; creativecommons org licenses by nc nd
cc-by-nc; cc; cc by nc; cc by nc [1-4] [05]; creativecommons org licenses by nc
cc-by-nd; cc; cc by nd; cc by nd [1-4] [05]; creativecommons org licenses by nd
cc-by-sa; cc; cc by sa; cc by sa [1-4] [05]; creativecommons org licenses by sa
cc-by; cc; cc by; cc by [1-4] [05]; creativecommons org licenses by
cc-by-sa; commons; creative commons attribution share ?alike; cc by sa; creativecommons org licenses by sa
cc-by-nc; commons; creative commons attribution non ?commercial; cc by nc; creativecommons org licenses by nc
cc-by; commons; creative commons attribution; cc by; creativecommons org licenses by
cc0; cc0; cc0|cc0 1 0 universal; cc0 1 0; creativecommons org publicdomain zero
apache; apache; apache (?:software )?licen[cs]e; apache (?:1 [01]|2 0); apache org licenses
mit; mit; mit licen[cs]e|expat licen[cs]e; mit(?: 0)?; opensource org licenses mit
bsd; bsd; (?:(?:new|modified|simplified|revised|[0234] clause) )?bsd(?: [0234] clause)? licen[cs]e; bsd [0234] clause; opensource org licenses bsd
mpl; mozilla; mozilla public licen[cs]e; mpl [12] [01]; mozilla org mpl
epl; eclipse; eclipse public licen[cs]e; epl [12] 0; eclipse org legal epl
edl; eclipse; eclipse distribution licen[cs]e; bsd 3 clause; eclipse org org documents edl
eupl; european; european union public licen[cs]e; eupl 1 [012]; joinup ec europa eu
cddl; distribution; common development and distribution licen[cs]e; cddl 1 [01]; opensource org licenses cddl
cpl; common; common public licen[cs]e; cpl 1 0; opensource org licenses cpl
isc; isc; isc licen[cs]e; isc; opensource org licenses isc
zlib; zlib; zlib(?: libpng)? licen[cs]e; zlib; opensource org licenses zlib
boost; boost; boost software licen[cs]e; bsl 1 0; boost org license
artistic; artistic; (?:perl )?artistic licen[cs]e; artistic [12] 0; opensource org licenses artistic
wtfpl; wtfpl; wtfpl; wtfpl; wtfpl net
unlicense; unlicense; the unlicense; unlicense; unlicense org
ofl; sil; sil open font licen[cs]e; ofl 1 [01]; scripts sil org ofl
odbl; database; open database licen[cs]e; odbl 1 0; opendatacommons org licenses odbl
odc-by; commons; open data commons attribution licen[cs]e; odc by 1 0; opendatacommons org licenses by
pddl; domain; public domain dedication and licen[cs]e; pddl 1 0; opendatacommons org licenses pddl
psf; python; python software foundation licen[cs]e; psf 2 0; docs python org license
postgresql; postgresql; postgresql licen[cs]e; postgresql; opensource org licenses postgresql
ms-pl; microsoft; microsoft public licen[cs]e; ms pl; opensource org licenses ms pl
ms-rl; microsoft; microsoft reciprocal licen[cs]e; ms rl; opensource org licenses ms rl
openssl; openssl; openssl licen[cs]e; openssl; openssl org source license
upl; universal; universal permissive licen[cs]e; upl 1 0; opensource org licenses upl
"""

_VERSION = r"(?: v(?:ersion)? ?[0-9]+(?: [0-9]+)*| [0-9]+ [0-9]+)?(?: or later| or any later version| only)?"

#: What a notice says ahead of "under" and the licence's name.
VERBS = "(?:licensed|released|distributed|published|available|provided)"

#: Forms of a signature, surest first, with the confidence that a match gives.
FORMS = (
    (0.99, "spdx license identifier (?:{spdx})(?: or later| only)?"),
    (0.95, VERBS + " under (?:the )?(?:terms of (?:the )?)?(?:{name})" + _VERSION),
    (0.95, "(?:subject to|governed by|covered by) (?:the )?(?:terms of (?:the )?)?(?:{name})" + _VERSION),
    (0.90, "(?:https? )?(?:www )?{url}"),
    (0.85, "(?:see|read) (?:the )?(?:{name})" + _VERSION + " for (?:more )?details"),
    (0.70, "(?:{name})" + _VERSION),
)


#: Stands for the colon or equals sign after the name of a licence field.
FIELD = "\ue000"

#: Short names, which count after "under" or in a licence field: label; keyword; names.
SHORT = """
agpl; agpl; agpl
lgpl; lgpl; lgpl
gfdl; gfdl; gfdl
gpl; gpl; gpl
apache; apache; apache
mit; mit; mit|expat
bsd; bsd; (?:[0234] clause )?bsd(?: [0234] clause)?
mpl; mpl; mpl
epl; epl; epl
eupl; eupl; eupl
cddl; cddl; cddl
isc; isc; isc
zlib; zlib; zlib
boost; bsl; bsl 1 0
artistic; artistic; artistic
unlicense; unlicense; unlicense
ofl; ofl; ofl
odbl; odbl; odbl
psf; psf; psf
postgresql; postgresql; postgresql
"""

#: Names and sentences that say the licence by themselves: label; keyword; words.
TEXTS = """
bsd; clause; bsd [0234] clause|[234] clause bsd
agpl; agpl; agpl ?v?3(?: 0)?
lgpl; lgpl; lgpl ?v?[23](?: [01])?
gpl; gpl; gpl ?v?[23](?: 0)?
mpl; mpl; mpl ?v?[12] [01]
mit; hereby granted; permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
boost; hereby granted; permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
upl; hereby granted; permission is hereby granted free of charge and under any and all copyright rights in the software|permission is hereby granted to any person obtaining a copy of this software associated documentation and or data
isc; hereby granted; permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
postgresql; hereby granted; permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
bsd; redistribution; redistribution and use in source and binary forms with or without modification are permitted
zlib; held liable; in no event will the authors be held liable for any damages arising from the use of this software
unlicense; unencumbered; this is free and unencumbered software released into the public domain
"""


def rows(table: str) -> list[list[str]]:
    return [[f.strip() for f in line.split(";")] for line in table.strip().splitlines()]


def rules() -> list[tuple[str, str, str, float]]:
    """(label, keyword, pattern, confidence) of every signature, highest priority first."""
    families = rows(FAMILIES)
    under = VERBS + " under (?:the )?(?:terms of (?:the )?)?"
    short = [(label, keyword, f"(?<= )(?:(?:{under}|licen[cs]es? {FIELD} )(?:{name}){_VERSION})(?= )", 0.95) for label, keyword, name in rows(SHORT)]
    texts = [(label, keyword, f"(?<= )(?:{words})(?= )", 0.9) for label, keyword, words in rows(TEXTS)]
    needs = lambda form, keyword, url: keyword if "{name}" in form else url.split(" ")[0] if "{url}" in form else "license"
    return [
        (label, needs(form, keyword, url), f"(?<= )(?:{form.format(name=name, spdx=spdx, url=url)})(?= )", sure)
        for sure, form in FORMS for label, keyword, name, spdx, url in families
    ] + short + texts


def phrase_starts(words: Column, phrase: str) -> Column:
    """Numbers of the words at which ``phrase`` starts."""
    parts = phrase.split(" ")
    every = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.filter(every, lambda i: reduce(
        lambda a, b: a & b, [F.get(words, i + k) == F.lit(p) for k, p in enumerate(parts)]))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences that each document names.

    One pass over the text looks for any licence keyword; only texts that have one
    are split into words and read by the rules whose own keyword they hold. A
    match that lies inside a longer one is not reported; of equal ones, the rule with
    the higher priority counts. The phrases of
    ``PHRASES`` are counted on the whole text and are never suppressed.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases),
    ``first_word`` and ``last_word`` (the first and last such place, else null),
    ``base_labels`` and ``labels`` (arrays, distinct and sorted) and ``score`` (the
    confidence of the surest match, 0 without any). A null text is empty. Each row
    is scanned by itself, so repeated rows repeat; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    gate = rf"(?i)licen[cs]e|creative{BETWEEN}*commons|(?:mozilla|eclipse|sil){BETWEEN}+org|joinup{BETWEEN}+ec|(?<![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?:cc{BETWEEN}+by|cc0|wtfpl|[al]?gpl|bsd|mpl|hereby{BETWEEN}+granted|redistribution|held{BETWEEN}+liable|unencumbered|{VERBS}{BETWEEN}+under)"
    spaced = lambda t: F.concat(F.lit(" "), F.btrim(F.regexp_replace(F.translate(t, UPPER, UPPER.lower()), F.lit(BETWEEN + "+"), F.lit(" "))), F.lit(" "))
    fields = F.regexp_replace(text, F.lit(r"""(?i)(licen[cs]es?)["']?[ \t]*[:=]"""), F.lit(f"$1 {FIELD} "))
    signatures = F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"), F.lit(sure).alias("sure"), F.lit(rank).alias("rank"))
        for rank, (label, keyword, pattern, sure) in enumerate(rules())])

    named = (
        docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                    F.when(text.rlike(gate), spaced(text)).alias("plain"),
                    F.when(text.rlike(gate), spaced(fields)).alias("scanned"))
        .withColumn("words", F.split(F.btrim("plain"), " "))
        .withColumn("places", F.when(F.col("plain").isNotNull(), F.array(*[phrase_starts(F.col("words"), p) for p in PHRASES])))
        .withColumn("row", F.monotonically_increasing_id())
    )
    matched = F.filter(signatures, lambda r: F.contains(F.col("scanned"), r["keyword"]) & F.regexp_like("scanned", r["pattern"]))
    every = F.flatten("places")
    none = F.array().cast("array<string>")
    base = F.array_compact(F.array(*[F.when(F.size(F.col("places")[i]) > 0, F.lit(label)) for i, label in enumerate(PHRASES.values())]))
    counted = named.withColumn("base", F.coalesce(F.when(F.col("places").isNotNull(), base), none)).select(
        "row", "scanned",
        F.struct(
            "doc_id", "n_words",
            F.when(F.col("places").isNull(), 0).otherwise(F.size(every)).cast("long").alias("n_base"),
            F.array_min(every).cast("long").alias("first_word"),
            F.array_max(every).cast("long").alias("last_word"),
            F.array_sort("base").alias("base_labels")).alias("doc"))
    found = surest(match_places(counted.withColumn("rule", F.explode_outer(matched))))
    return found.select(
        "doc.*", F.array_sort(F.array_union("doc.base_labels", "found_labels")).alias("labels"),
        F.greatest("found_score", F.when(F.size("doc.base_labels") > 0, 0.7).otherwise(0.0)).alias("score"))


def match_places(scanned: DataFrame) -> DataFrame:
    """One row for every match of every row's ``rule``, with ``start`` and ``until``; without a match a row stays, with nulls.

    A text is cut at the matches; the lengths of the parts and of the matches add up to the places.
    """
    between, hits = F.split("scanned", F.col("rule.pattern"), -1), F.regexp_extract_all("scanned", F.col("rule.pattern"), F.lit(0))
    parts = F.transform(F.arrays_zip(between.alias("gap"), hits.alias("hit")),
                        lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("hit")))
    so_far = Window.partitionBy("row", "rank").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    return (
        scanned.select("row", "doc", "rule.label", "rule.sure", "rule.rank", F.posexplode_outer(parts).alias("part", "length"))
        .withColumn("until", F.sum(F.col("length.gap") + F.coalesce("length.hit", F.lit(0))).over(so_far))
        # What follows the last match is no match.
        .where(F.col("length.hit").isNotNull() | (F.coalesce("part", F.lit(0)) == 0))
        .withColumn("start", F.when(F.col("length.hit").isNotNull(), F.col("until") - F.col("length.hit")))
    )


def surest(matches: DataFrame) -> DataFrame:
    """Per ``row`` its ``doc``, the labels of its matches and their highest confidence.

    In order of start, longest first, a match lies inside another one if an earlier match ends no sooner.
    """
    earlier = Window.partitionBy("row").orderBy("start", F.desc("until"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    counts = F.col("start").isNotNull() & (F.col("until") > F.coalesce(F.max(F.when(F.col("start").isNotNull(), F.col("until"))).over(earlier), F.lit(0)))
    return matches.withColumn("counts", counts).groupBy("row").agg(
        F.first("doc").alias("doc"), F.collect_set(F.when(F.col("counts"), F.col("label"))).alias("found_labels"),
        F.coalesce(F.max(F.when(F.col("counts"), F.col("sure"))), F.lit(0.0)).alias("found_score"))
