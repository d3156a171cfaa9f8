"""Repeated passages, collocations and hard negatives against brute force on small made-up tables."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellscope.llm.hard_negatives import hard_negatives
from dwellscope.llm.phrases import collocations
from dwellscope.llm.repeats import repeated_passages, repeats_in, without_repeats


def made_texts():
    rng = random.Random(1)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(n))
    base = [words(rng.randint(3, 120)) for _ in range(40)]
    texts = base + base[:5] + [base[3][:100] + base[7][20:180] + base[9][5:90] for _ in range(3)]
    for _ in range(40):
        text = rng.choice(base)
        at = rng.randrange(len(text))
        texts.append(text[:at] + "#" + text[at:])
    return texts + ["x" * 3000, "ab" * 900, None, "", "the same line\n" * 200]


def uncovered(texts: list[bytes], least: int):
    """(removed, stretches, kept) for every text, from counts of all strings of ``least`` bytes."""
    counts = Counter(t[i:i + least] for t in texts for i in range(len(t) - least + 1))
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - least + 1):
            if counts[t[i:i + least]] > 1:
                gone[i:i + least] = True
        yield int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum()), np.frombuffer(t, np.uint8)[~gone].tobytes()


def test_texts_without_repeats_against_counts(spark):
    texts = made_texts()
    # Columns with names that the work uses itself do no harm.
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, ref int, data string")
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, least=40, gram=8).collect()}
    assert [found[i] for i in range(len(texts))] == list(uncovered([(t or "").encode() for t in texts], 40))
    assert without_repeats(docs.where("false")).count() == 0


def test_texts_that_repeat_only_themselves(spark):
    """Made-up texts of one short pattern each, which no other text shares, some between other words."""
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    texts = [letters(p) * (150 // p + 1) for p in (1, 2, 3, 7, 20, 39, 41)]
    texts += [letters(60) + (letters(p) * 60)[:n] + letters(60) for p in (1, 2, 5, 30) for n in (39, 40, 41, 45, 60, 75)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, least=40, gram=8).collect()}
    want = list(uncovered([t.encode() for t in texts], 40))
    assert [found[i] for i in range(len(texts))] == want and sum(n > 0 for n, _, _ in want) > 10


def test_crowded_blocks_are_dealt_out_again(spark):
    texts = [t.encode() for t in made_texts() if t]
    rows = spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)], "ref long, copies long, data binary")
    gone = [np.zeros(len(t), bool) for t in texts]
    for r in repeats_in(rows, 40, (8, 24, 40), crowd=3).collect():
        gone[r.ref][r.start:r.start + r.n_bytes] = True
    assert [int(g.sum()) for g in gone] == [n for n, _, _ in uncovered(texts, 40)]


def test_every_occurrence_of_a_passage_is_listed(spark):
    passage = "a passage of some length that three of the texts share "
    texts = [f"one {passage}!", f"two: {passage}?", f"{passage}", "another text, which has nothing in common with them"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "null keys are texts of their own, and equal rows repeat"),
                                  (None, "null keys are texts of their own, and equal rows repeat")], "doc_id long, text string")
    rows = repeated_passages(docs, least=30, gram=8).collect()
    groups, around = {}, {r.repeat: r.around for r in rows}
    for r in rows:
        repeat = r.repeat
        while repeat is not None:
            groups.setdefault(repeat, []).append(r)
            repeat = around[repeat]
    size = {r.repeat: r.n_bytes for r in rows}
    for repeat, same in groups.items():
        strings = {texts[r.doc_id][r.start:r.start + size[repeat]] for r in same if r.doc_id is not None}
        assert len(same) > 1 and len(strings) <= 1
    shared = [sorted({r.doc_id for r in same}) for same in groups.values() if same[0].doc_id is not None]
    assert [0, 1, 2] in shared and all(set(ids) <= {0, 1, 2} for ids in shared)
    assert any(r.doc_id is None for r in rows)


def test_removal_keeps_repeated_and_null_keys_apart(spark):
    twice = "this row is stored twice, so all of it occurs somewhere else too"
    rows = [(1, twice), (1, twice), (None, "a text of its own under a null key, found nowhere else at all"), (1, "short")]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), least=30, gram=8)
    assert sorted((r.n_bytes, r.n_removed) for r in found.collect()) == sorted(
        [(len(twice), len(twice))] * 2 + [(len(rows[2][1]), 0), (5, 0)])


def counted_collocations(rows, least, top):
    """Every rule of the ranking, on all phrases of all texts."""
    counts, total, out = {}, Counter(), []
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + m] for p, a in frequent.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                 if a >= own[p[i:i + m]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("share", [2, 50])
def test_collocations_against_all_phrases(spark, share):
    """With one text in fifty the sample proposes next to nothing, and the border opens up the rest."""
    rng = random.Random(6)
    words = ["new", "york", "New", "city", "hall", "of", "the", "état", "x y", "a", "a"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n"]) for _ in range(rng.randint(1, 60))),
             rng.choice(["en", "en", "fr", None])) for _ in range(300)]
    rows += [("one very long phrase that always stays whole", "en")] * 30 + [(None, "en"), ("", None), (" ,. ", "de")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit("clash")).withColumn("n", F.lit(1))
    found = collocations(docs, least=12, top=40, share=share)
    assert sorted(map(tuple, found.collect())) == counted_collocations(rows, 12, 40)
    assert collocations(docs.where("false")).count() == 0


def test_hard_negatives_against_all_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    made = [(i, (centres[i % 6] + rng.normal(scale=0.7, size=16)).astype(np.float32).tolist(), int(i % 6) // 2) for i in range(400)]
    made += [(400 + i, made[i][1], made[i][2]) for i in range(0, 40, 5)]
    odd = [(900, None, 1), (950, [float("nan")] * 16, 1), (1000, [None] * 16, 1), (1050, [1.0] * 16, None), (1100, [1.0, 2.0], 1),
           (None, [1.0] * 16, 1)]
    rows = spark.createDataFrame(made + odd, "vec_id long, embedding array<float>, label int")
    found = hard_negatives(rows, F.col("vec_id") % 50 == 0, candidates_per_block=100, anchors_per_block=3)
    ids, label = np.array([r[0] for r in made]), np.array([r[2] for r in made])
    x = np.floor(256 * np.array([r[1] for r in made])).astype(int)
    true = []
    for a in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if label[i] == label[a] and i != a][:5]:
            fits = [i for i in order if label[i] != label[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            true += [(ids[a], ids[p], n, ids[i], scores[p], scores[i]) for n, i in enumerate(fits, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(true) != []
    assert hard_negatives(rows.where("false"), F.lit(True)).count() == 0
