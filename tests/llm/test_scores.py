"""Quality, toxicity, likelihood and licences of documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from re._parser import parse

import brute_force as plain
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from campaign_analytics.llm import language_model as lm
from campaign_analytics.llm import licenses
from campaign_analytics.llm.quality_rules import score_quality
from campaign_analytics.llm.toxicity import marks_of, score_toxicity, sentence_kinds, train


def test_surface_counts_and_verdict(corpus, texts):
    trusted = corpus.where("doc_id % 3 = 0").select("doc_id")
    rows = score_quality(corpus, trusted).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} \
        == {i: plain.surface_counts(t) for i, t in texts.items()}
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert set(rows) == set(score_quality(corpus.repartition(2), trusted).collect())


def test_text_unlike_the_trusted_is_rejected(spark):
    """Half the trusted language's documents are known to be good; the other language is garbled text, made up for the test."""
    rng = random.Random(1)
    good, bad = ([f"{p}{i}" for i in range(50)] for p in ("word", "x#q"))
    rows = [(i, " ".join(rng.choices(bad if i % 10 == 0 else good, k=200))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.kept for r in score_quality(docs, docs.where("doc_id % 10 in (1, 2, 3, 4)")).collect()}
    assert found == {i: i % 10 != 0 for i in range(400)}


def test_sentences_are_found_from_labels_of_documents(spark):
    """The offensive words are invented for the test."""
    rng = random.Random(2)
    calm, rude = [f"calm{chr(97 + i)}" for i in range(26)], ["grobnak", "zwirfel", "plonkhead"]
    rows = []
    for i in range(1200):
        sentences = [" ".join(rng.choices(calm, k=8)) for _ in range(rng.randint(1, 12))]
        if i % 4 == 0:
            at = rng.randrange(len(sentences))
            sentences[at] = " ".join([*rng.choices(calm, k=4), rng.choice(rude), *rng.choices(calm, k=3)])
        rows.append((i, ". ".join(sentences), int(i % 4 == 0)))
    rows += [(5000, None, 0), (5001, "", 1), (5002, "...", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(docs, docs.where("doc_id % 3 != 1").select("doc_id", "toxic"))
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    held_out = [r for r in rows if r[0] % 3 == 1 and r[0] < 5000]
    assert np.mean([(found[i].score >= 0.7) == bool(toxic) for i, _, toxic in held_out]) > 0.98
    blamed = [any(w in found[i].worst_sentence for w in rude) for i, _, toxic in held_out if toxic]
    assert np.mean(blamed) > 0.98
    assert all(found[i].score == 0 and found[i].worst_sentence is None for i in (5000, 5001, 5002))


def test_sentences_with_the_same_marks_are_one_kind(spark):
    """So a text of very many sentences gives the fit a few numbers, and never more marks than allowed."""
    marks = np.sort(marks_of(pa.array(["vile rude"]))[1][:2])
    texts = ["Vile one. So rude! RUDE, vile. Fine day\nVile vile", "vile thing. nice. " * 50_000, "", None, "All fine."]
    df = spark.createDataFrame([(i % 2, t) for i, t in enumerate(texts)], "toxic int, text string").coalesce(1)
    rows = sentence_kinds(df, marks, max_marks=100).collect()
    assert [(r.plain, sorted(zip(r.times, r.sizes)), len(r.marks)) for r in rows] \
        == [(1, [(1, 1), (1, 2), (2, 1)], 4), (50_000, [(50_000, 1)], 1), (0, [], 0), (0, [], 0), (1, [], 0)]
    assert all(sum(r.sizes) == len(r.marks) <= 2 for r in sentence_kinds(df, marks, max_marks=2).collect())


def test_toxicity_without_labels_or_documents(corpus, no_documents):
    model = train(corpus, corpus.select("doc_id", F.lit(None).cast("int").alias("toxic")))
    assert all(0 <= r.score < 0.01 for r in score_toxicity(corpus, model).collect())
    assert score_toxicity(no_documents, train(no_documents, no_documents.select("doc_id", F.lit(1).alias("toxic")))).count() == 0


@pytest.mark.parametrize("share", [lm.LOOKUP_SHARE, 0.01])
def test_base_score_and_counts(corpus, texts, share, monkeypatch):
    """With a large share, most words are looked up by a join instead of in memory."""
    monkeypatch.setattr(lm, "LOOKUP_SHARE", share)
    tokens = {i: [*plain.words(plain.lower(t or "")), None] for i, t in texts.items()}
    seen = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total, distinct = sum(seen.values()), len(seen)
    rows = lm.score_texts(corpus, corpus.where("doc_id % 5 != 0")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ws = tokens[r.doc_id]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(seen[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and math.isfinite(r.score) and r.score < 0


def test_network_is_normalised_and_learns_order():
    """In the counts made for the test, class 3 follows class 2 and class 2 follows class 3."""
    counts = np.zeros((lm.CLASSES ** 2, lm.CLASSES), np.float32)
    counts[2 * lm.CLASSES + 3, 2] = counts[3 * lm.CLASSES + 2, 3] = 1000
    p = np.exp(lm.train_network(counts).log_probabilities())
    assert np.allclose(p.sum(axis=1), 1, atol=1e-4)
    assert p[2 * lm.CLASSES + 3, 2] > 0.8 and p[3 * lm.CLASSES + 2, 3] > 0.8


def test_held_out_text_is_likelier_than_under_word_shares(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    found = lm.score_texts(docs, docs.where("doc_id % 5 != 1")).where("doc_id % 5 = 1").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > found[1]


@pytest.mark.parametrize("share", [lm.LOOKUP_SHARE, 0.01])
def test_infrequent_words_follow_their_contexts(spark, share, monkeypatch):
    """In the text made up for the test, 400 things follow "the" and 400 deeds follow "to"; each is rarer than the frequent words."""
    monkeypatch.setattr(lm, "LOOKUP_SHARE", share)
    rng = random.Random(6)
    common = [f"common{i}" for i in range(130)]
    rows = [(i, " ".join(f"{rng.choice(common)} the thing{rng.randrange(400)} is {rng.choice(common)} to deed{rng.randrange(400)} it" for _ in range(40)))
            for i in range(200)]
    rows += [(i, " ".join(f"the {rng.choice(common[::2])} to {rng.choice(common[1::2])}" for _ in range(80))) for i in range(200, 300)]
    asked = [(1000, "common1 the thing7 is common2 to deed7 it"), (1001, "common1 the deed7 is common2 to thing7 it")]
    docs = spark.createDataFrame(rows + asked, "doc_id long, text string")
    found = {r.doc_id: r for r in lm.score_texts(docs, docs.where("doc_id < 1000")).where("doc_id >= 1000").collect()}
    assert found[1000].base_score == pytest.approx(found[1001].base_score)
    assert found[1000].score > found[1001].score + 1


def test_likelihood_without_documents(corpus, no_documents):
    assert lm.score_texts(no_documents, no_documents).count() == 0
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in lm.score_texts(corpus, no_documents).collect())


def test_licence_phrases_by_word(spark):
    notices = {
        1: "MIT License\n\nApache--License, see the MIT license", 2: "mit licenses", 3: "cc by 4.0 and CC-BY-SA", 4: None, 5: "",
        6: "GNU General Public License v3", 7: "summit license", 8: "mit", 9: "éMIT License", 10: "the apache  licensé",
    }
    docs = spark.createDataFrame(list(notices.items()), "doc_id long, text string").withColumns({"words": F.lit(1), "plain": F.lit(None)})
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for i, text in notices.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain.lower(text or ""))
        at = [(j, label) for phrase, label in licenses.PHRASES.items() for j in range(len(words)) if words[j:j + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(at), sorted({label for _, label in at}))
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert set(r.base_labels) <= set(r.labels) and (r.score > 0) == bool(r.labels)


def test_narrow_licence_suppresses_the_name_inside_it(spark):
    notices = [(1, "Released under the GNU Affero General Public License, version 3 or later."), (2, "SPDX-License-Identifier: BSD-3-Clause"),
               (3, "under the GNU Lesser General Public License"), (4, "see https://www.mozilla.org/MPL/ for the license"), (5, "a driving license")]
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(notices, "doc_id long, text string")).collect()}
    assert found == {1: ["agpl"], 2: ["bsd"], 3: ["lgpl"], 4: ["mpl"], 5: []}


def test_address_of_a_licence_is_enough(spark):
    notices = {"https://mozilla.org/MPL/2.0/": "mpl", "https://www.eclipse.org/legal/epl-2.0/": "epl", "https://scripts.sil.org/OFL": "ofl",
               "https://creativecommons.org/publicdomain/zero/1.0/": "cc0", "http://www.eclipse.org/org/documents/edl-v10.php": "edl",
               "https://joinup.ec.europa.eu/page/eupl": "eupl", "http://www.wtfpl.net/": "wtfpl", "https://www.gnu.org/licenses/gpl-3.0.html": "gpl"}
    docs = spark.createDataFrame([(i, f"Terms: {url} apply") for i, url in enumerate(notices)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()} == {i: [label] for i, label in enumerate(notices.values())}


def test_short_names_fields_and_licence_texts(spark):
    notices = [
        ("Licensed under Apache 2.0.", ["apache"]), ("Released under the MIT", ["mit"]), ("published under EPL 2.0", ["epl"]), ("released under the GPL v3", ["gpl"]), ('{"license": "MIT"}', ["mit"]), ("BSD-3-Clause", ["bsd"]),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files", ["mit"]),
        ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted", ["bsd"]),
        ("eine License mit Apache 2.0", []), ("CC BY-NC-SA 4.0, then ISC license", ["cc-by", "cc-by-nc-sa", "isc"]),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(notices)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()} == {i: labels for i, (_, labels) in enumerate(notices)}


def shortest(pattern) -> str:
    """The shortest text of first alternatives that a parsed pattern matches."""
    out = ""
    for kind, held in pattern:
        match str(kind):
            case "LITERAL":
                out += chr(held)
            case "IN":
                out += chr(held[0][1] if isinstance(held[0][1], int) else held[0][1][0])
            case "MAX_REPEAT":
                out += shortest(held[2]) * held[0]
            case "SUBPATTERN":
                out += shortest(held[3])
            case "BRANCH":
                out += shortest(held[1][0])
    return out


def test_every_signature_gives_its_label(spark):
    signatures = licenses.rules()
    notices = [(i, f"Word. {shortest(parse(pattern)).replace(licenses.FIELD, ':')}, end") for i, (_, _, pattern, _) in enumerate(signatures)]
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(notices, "doc_id long, text string")).collect()}
    # The Eclipse Distribution License shares its identifier with the BSD licence, which comes first.
    expected = {i: "bsd" if "bsd 3 clause" in notices[i][1] else label for i, (label, *_) in enumerate(signatures)}
    assert {i: label for i, label in expected.items() if label not in found[i]} == {}


def test_time_grows_with_the_notices_of_one_text(spark):
    text = "This part: MIT License. That part: Apache License 2.0.\n" * 20_000
    found = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (found.n_base, found.labels) == (40_000, ["apache", "mit"])


def test_scans_without_documents(no_documents):
    assert licenses.scan_licenses(no_documents).count() == 0
    assert score_quality(no_documents, no_documents).count() == 0
