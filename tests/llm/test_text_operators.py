"""Encoding, licences, near duplicates and the classifiers on small made-up texts."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from dwellscope.llm import byte_bpe, near_text, toxicity
from dwellscope.llm.labelled import hash_fold, isotonic
from dwellscope.llm.license_texts import LICENSES
from dwellscope.llm.licenses import license_notices
from dwellscope.llm.near_text import near_duplicate_texts
from dwellscope.llm.quality import quality_scores
from dwellscope.llm.toxicity import toxicity_scores

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def odd_texts() -> list:
    rng = random.Random(3)
    parts = ["a", "th", "in", "ß", "é", "日本", "한", " ", "  ", "\n", "!", "$", "0", "12", "😀", "́", "aaaa", "'s"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)] + [
        "", " ", "a b", "a  b", " a", "a ", "x" * 50_000, "ab" * 20_000, " " * 9_000, "<|endoftext|>"]


def test_encoding_equals_merging_by_rank(spark, ranks_path):
    with open(ranks_path, "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate([*texts, None])], DOCS + ", token_ids string")
    encoded = byte_bpe.encode_documents(docs, ranks_path, decoded="again")
    rows = {r.doc_id: r for r in byte_bpe.decode_documents(encoded, ranks_path).collect()}
    for i, text in enumerate([*texts, ""]):
        ids = known.encode_ordinary(text)
        assert rows[i].token_ids == b"".join(n.to_bytes(4, "little") for n in ids)
        assert rows[i].n_tokens == len(ids) and rows[i].decoded == rows[i].again == text.encode()
    assert byte_bpe.encode_documents(docs.where("false"), ranks_path).count() == 0


def test_notices_are_found_with_changed_words_and_nothing_else(spark):
    filler = "some words before it that say nothing of the kind. "
    mit = LICENSES["MIT"][1]
    rows = [(1, filler + "licensed UNDER the Apache License version 2.0 and more"), (2, filler * 50), (3, None), (4, ""),
            (5, filler + mit.replace("merge, publish", "blend and publish") + " " + filler),
            (6, "Licensed under CC BY-NC 4.0.\n" * 3)]
    docs = spark.createDataFrame(rows, DOCS)
    found = license_notices(docs, LICENSES).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "Apache-2.0"), (5, "MIT")] + [(6, "CC-BY-NC-4.0")] * 3
    assert rows[0][1][found[0].start:found[0].end] == "licensed UNDER the Apache License version 2.0"
    assert 0.9 < found[1].coverage < 1 and found[2].coverage == 1
    assert license_notices(docs.where("false"), LICENSES).count() == 0


def test_notices_broken_up_by_other_words_are_found_whole(spark):
    """Made-up words stand in the middle of a notice, or in two places of it."""
    words, before = LICENSES["MIT"][1].replace("{", "").replace("}", "").split(), "\u0130 nothing here of any kind. "
    third, half, put_in = len(words) // 3, len(words) // 2, [7, 20, 50, 150]
    texts = [before + " ".join(words[:half] + ["filler"] * n + words[half:]) for n in put_in]
    texts.append(before + " ".join(words[:third] + ["some"] * 40 + words[third:2 * third] + ["more"] * 60 + words[2 * third:]))
    texts.append(" ".join(words) + " and then " + texts[2])
    texts.append(before + " ".join(words[half:] + ["filler"] * 20 + words[:half]))
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), DOCS), LICENSES).collect()
    whole = [(r.doc_id, texts[r.doc_id][r.start:r.end]) for r in found if r.license == "MIT" and r.coverage == 1]
    end = " ".join(words).rstrip(".")
    want = [(i, t[len(before):].rstrip(".")) for i, t in enumerate(texts[:5])] + [(5, end), (5, texts[2][len(before):].rstrip("."))]
    assert sorted(whole) == sorted(want) and len(found) == len(want)


def notices(spark, texts: list[str]) -> list[list[str]]:
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), DOCS), LICENSES).collect()
    return [[r.license for r in sorted(found, key=lambda r: r.start) if r.doc_id == i] for i in range(len(texts))]


def test_related_licences_are_told_apart(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation; either version {} of the License, or (at your option) "
           "any later version.")
    bsd = " ".join(LICENSES["BSD-4-Clause"][0].split()).replace("{", "").replace("}", "")
    two, three = bsd[:bsd.index(" All advertising")], bsd[bsd.index("Neither the name"):]
    cases = {
        gnu.format("program", "General", "2"): ["GPL-2.0"], gnu.format("program", "General", "3"): ["GPL-3.0"],
        gnu.format("library", "General", "2"): ["GPL-2.0"], gnu.format("library", "Library General", "2"): ["LGPL-2.0"],
        gnu.format("library", "Lesser General", "2.1"): ["LGPL-2.1"],
        gnu.format("library", "Lesser General", "3"): ["LGPL-3.0"],
        gnu.format("program", "Affero General", "3"): ["AGPL-3.0"], gnu.format("program", "General", "9"): [],
        two: ["BSD-2-Clause"], f"{two} {three}": ["BSD-3-Clause"], bsd: ["BSD-4-Clause"],
        "This work is licensed under the GNU General Public License v3": ["GPL-3.0"],
        "This work is licensed under the GNU Free Documentation License, version 3.": [],
        "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"], "Licensed under CC BY 3.0": ["CC-BY-3.0"],
        "Licensed under the Apache License, Version 1.1": [], "Released under the BSD License": []}
    assert dict(zip(cases, notices(spark, list(cases)))) == cases


def test_short_notices_are_found_with_a_changed_word_and_side_by_side(spark):
    cases = {
        "Released under MIT License": ["MIT"], "Published under the MIT License": ["MIT"],
        "Released under the MIT terms": ["MIT"], "Released with the MIT License": ["MIT"],
        "Published under CC BY 4.0": ["CC-BY-4.0"], "Licensed as CC BY 4.0": ["CC-BY-4.0"],
        "Released under the MIT License. " * 3: ["MIT"] * 3, "Licensed under CC BY 4.0.\n" * 4: ["CC-BY-4.0"] * 4}
    assert dict(zip(cases, notices(spark, list(cases)))) == cases


def near_texts() -> list:
    """Made-up texts: copies, near copies on both sides of the threshold, and odd ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    texts = [None, "", "  ", "one", "one", "ONE", "two words", "a b c d e", "a b c d e"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(30, 300))
        texts += [" ".join(base)] * 2
        for _ in range(6):
            copy = list(base)
            for at in rng.sample(range(len(copy)), rng.randint(1, max(len(copy) // 30, 1))):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("settings", [{}, {"recall": 0.99999}])
def test_near_duplicates_equal_brute_force(spark, settings):
    texts = near_texts()
    sets = [frozenset(tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))) if (w := (t or "").lower().split()) else frozenset()
            for t in texts]
    linked = [[j for j, b in enumerate(sets) if j != i and (a == b or len(a & b) >= 0.8 * len(a | b))]
              for i, a in enumerate(sets)]
    group = list(range(len(sets)))
    for _ in group:
        group = [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(sets))]
    # Extra columns with the names used inside must not disturb.
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], DOCS + ", id int, size int")
    rows = {r.doc_id: r for r in near_duplicate_texts(docs, **settings).collect()}
    assert len(rows) == len(texts)
    assert [(rows[i].n_links, rows[i].class_id, rows[i].kept) for i in range(len(texts))] == [
        (len(linked[i]), group[i], group[i] == i) for i in range(len(texts))]
    assert near_duplicate_texts(docs.where("false")).count() == 0


def test_prefix_is_the_longest_that_reaches_the_recall():
    depth = near_text.prefix_depth(20, 0.8, 0.995)
    chance = [1 - (1 - 0.8 ** d) ** 20 for d in (depth, depth + 1)]
    assert chance[0] >= 0.995 > chance[1]


def labelled_texts(spark):
    """Made-up documents: label 1 repeats itself in capitals or holds an invented insult."""
    rng = random.Random(9)
    syllables = ["ta", "re", "mi", "lo", "ven", "sor", "pa", "ki", "du", "ne"]
    rows, marks = [], []
    for i in range(400):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(20, 200))]
        bad, rude = i % 4 == 0, i % 3 == 0
        if rude:
            words[rng.randrange(len(words))] = rng.choice(["zwoggle", "zwoggler", "fribbex"])
        text = " ".join(words) + "."
        rows.append((i, (text.upper() + "!! ") * 3 if bad else text))
        marks.append((i, int(not bad), int(rude)))
    marks += [(7, None, None), (8, 0, 0), (8, 1, 1), (None, 1, 1), (9999, 1, 1)]
    return (spark.createDataFrame(rows + [(1000, None), (1001, "")], DOCS),
            spark.createDataFrame(marks, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("label, scorer", [("quality", quality_scores), ("toxic", toxicity_scores)])
def test_classifiers_on_held_out_documents(spark, label, scorer):
    docs, labels = labelled_texts(spark)
    fold = hash_fold("doc_id", 3)
    scores = scorer(docs, labels, fold != 1)
    assert scores.count() == 402 and scores.where("score between 0 and 1").count() == 402
    held = scores.where(fold == 1).join(labels.where("doc_id not in (7, 8)"), "doc_id")
    right = held.where((F.col("score") >= 0.5) == (F.col(label) == 1)).count()
    assert right >= 0.95 * held.count() > 0
    for marks in (labels.where("false"), labels.where(f"{label} = 1 and doc_id <> 8")):
        assert scorer(docs, marks, fold != 1).where("score is null").count() == 0
    assert scorer(docs.where("false"), labels, fold != 1).count() == 0


def test_insults_with_signs_or_letters_put_in_are_found(spark):
    """The insults are made up.  Only their plain forms are in the documents to learn from."""
    rng = random.Random(4)
    plain = ["grobnikar", "zwaddelfink", "pluttermook"]
    harmless = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 9))) for _ in range(400)]

    def text(*extra):
        return " ".join(rng.choices(harmless, k=20) + list(extra) + rng.choices(harmless, k=20)) + "."

    rows = [(i, text(*[rng.choice(plain)] * (i % 2))) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic long")
    hidden = [f(w) for w in plain for f in ("-".join, "--".join, "._.".join, " ".join, lambda w: w[:4] + "x" + w[4:], str.upper)]
    clean = ["e-mail", "U.S.A.", "a-b-c", "x - y - z", "well-known", ""]
    rows += [(1000 + i, text(w)) for i, w in enumerate(hidden)] + [(2000 + i, text(w)) for i, w in enumerate(clean)]
    scores = toxicity_scores(spark.createDataFrame(rows, DOCS), labels, F.lit(True))
    found = {r.doc_id for r in scores.where("score >= 0.7 and doc_id >= 1000").collect()}
    assert found == set(range(1000, 1000 + len(hidden)))


def test_long_sentences_are_learned_from_in_parts(spark):
    words = [f"word{i}" for i in range(3000)] + ["x" * 4500, "end"]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "short one. another")], DOCS)
    marked = spark.createDataFrame([(1, 1.0), (2, 0.0)], "doc_id long, y double")
    sample = toxicity.training_sentences(docs, marked, "doc_id", "text", 10, 1000)
    assert sorted(sample[0.0]) == ["another", "short one"] and max(map(len, sample[1.0])) <= 2000
    assert set(words[:3000]) | {"end"} <= {w for s in sample[1.0] for w in s.split()}


def test_isotonic_rates_never_fall():
    centres, rates = isotonic([0, 1, 2, 3], [10, 10, 10, 10], [0, 6, 4, 10])
    assert centres.tolist() == [0, 1.5, 3] and (rates[1:] >= rates[:-1]).all() and rates[1] == 11 / 22
