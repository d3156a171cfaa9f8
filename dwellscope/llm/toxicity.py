"""A toxicity classifier: a support vector machine on a string-subsequence kernel.

The kernel compares two words by the runs of four characters that they share in order.  Other characters
may stand between the four, at a discount, so an insult with letters put in or left out stays close
to the plain one.  Nystroem landmarks turn the kernel into a short vector per word.  The machine learns
from sentences that carry their document's label: of a sentence only its worst word counts, so the words
around an insult do not become suspect.  Since the kernel is an inner product over such runs, the finished
machine is one weight per run, and scoring a text takes one look at each of its runs.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from .labelled import label_rows, score_counts, sigmoid_fit

#: Steps between the four characters of a subsequence: in a row, one put in between, one between any two.
STEPS = [(1, 1, 1), (2, 1, 1), (1, 2, 1), (1, 1, 2), (2, 2, 2)]
#: What a subsequence's weight is multiplied by for each character it reaches over.
DISCOUNT = 0.7
#: About the share of its decision value that an insult keeps when a character is put in.
DISGUISED = 0.6
#: Subsequences are hashed to this many cells.
CELLS = 1 << 20
#: Parts of a sentence that end at white space; only a longer word is cut.
PIECES = r"(?s)\S(?:.{0,1998}\S)?(?!\S)|\S{2000}"
#: Letters written apart, such as "a b c d", are read as one word.
SPACED = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")
#: Letters with one to three signs between any two, such as "a-b--c", are read as one word as well.
DIVIDED = re.compile(r"(?<![^\W_])[^\W\d_](?:(?:[^\w\s]|_){1,3}[^\W\d_]){2,}(?![^\W_])")
SIGNS = re.compile(r"[\W_]+")
START, END = "\x02", "\x03"


def words_of(text: str | None) -> list[str]:
    """Lower-case words of a text, and words whose letters are spaced out or divided by signs."""
    text = (text or "").lower()
    return (text.split() + ["".join(m.split()) for m in SPACED.findall(text)]
            + [SIGNS.sub("", m) for m in DIVIDED.findall(text)])


def subsequences(words: list[str]):
    """For each pair of steps: (number of the word, cell, weight) of every subsequence of every word."""
    sizes = np.array([len(w) + 2 for w in words])
    letters = np.frombuffer("".join([START + w + END for w in words]).encode("utf-32-le", "replace"), "<u4")
    letters = letters.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    owner = np.repeat(np.arange(len(words)), sizes)
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))  # characters left in the word
    for a, b, c in STEPS:
        at = np.flatnonzero(room > a + b + c)
        key = letters[at] ^ (letters[at + a] >> np.uint64(7)) ^ (letters[at + a + b] >> np.uint64(17))
        key = (key ^ (letters[at + a + b + c] >> np.uint64(27))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(44)
        yield owner[at], key.astype(np.int64), np.full(len(at), DISCOUNT ** (a + b + c))


def norms(words: list[str]) -> np.ndarray:
    """The length of each word's vector of subsequences."""
    owner, cell, value = (np.concatenate(x) for x in zip(*subsequences(words)))
    key, place = np.unique(owner * CELLS + cell, return_inverse=True)
    return np.sqrt(np.bincount(key // CELLS, np.bincount(place, value) ** 2, len(words))) + 1e-9


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The decision value of each word, without the offset."""
    total = np.zeros(len(words))
    for owner, cell, value in subsequences(words) if words else ():
        total += np.bincount(owner, weights[cell] * value, len(words))
    # No vector is shorter than that of a word without repeats, so most words need no exact length.
    sizes = np.array([len(w) + 2 for w in words])
    out = total / np.sqrt(sum(np.maximum(sizes - sum(s), 0) * DISCOUNT ** (2 * sum(s)) for s in STEPS) + 1e-9)
    high = np.flatnonzero(out > 0.4)
    if len(high):
        out[high] = total[high] / norms([words[i] for i in high])
    return out


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of ``words`` (rows) against ``landmarks`` (columns)."""
    parts = [np.concatenate(x) for x in zip(*subsequences(landmarks))]
    cells, place = np.unique(parts[1], return_inverse=True)
    table = np.zeros((len(cells), len(landmarks)), np.float32)
    np.add.at(table, (place, parts[0]), parts[2])
    table /= norms(landmarks)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for k in range(0, len(words), 5000):
        for owner, cell, value in subsequences(words[k:k + 5000]):
            at = np.minimum(np.searchsorted(cells, cell), len(cells) - 1)
            hit = np.flatnonzero(cells[at] == cell)
            if len(hit):
                first = np.flatnonzero(np.diff(owner[hit], prepend=-1))
                out[k + owner[hit][first]] += np.add.reduceat(table[at[hit]] * value[hit, None], first)
        out[k:k + 5000] /= norms(words[k:k + 5000])[:, None]
    return out


def support_vectors(x: np.ndarray, y: np.ndarray, cost: float = 300.0) -> np.ndarray:
    """Weights and offset of a linear machine with squared hinge loss; both classes weigh the same."""
    z = np.column_stack([x, np.ones(len(x), x.dtype)])
    share = cost * np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(x.dtype)
    w = np.zeros(z.shape[1])
    for _ in range(12):
        on = y * (z @ w) < 1
        a = z[on] * share[on, None]
        new = np.linalg.solve(a.T @ z[on] + np.eye(len(w)), a.T @ y[on])
        if np.abs(new - w).max() < 1e-3:
            break
        w = new
    return w


def machine(marks: list[str], positive: list[str], negative: list[str]) -> np.ndarray:
    """A support vector machine on Nystroem features, folded into one weight per cell."""
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype(float))
    keep = values > 1e-3 * values.max()
    root = (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32)
    w = support_vectors(kernel(positive + negative, marks) @ root,
                        np.r_[np.ones(len(positive)), -np.ones(len(negative))])
    folded, share = np.zeros(CELLS), root @ w[:-1] / norms(marks)
    for owner, cell, value in subsequences(marks):
        np.add.at(folded, cell, share[owner] * value)
    return folded


def learn_weights(toxic: list[str], clean: list[str], rounds: int = 6) -> np.ndarray | None:
    """One weight per cell of subsequences, learned from sentences of toxic and of clean documents.

    The machine starts from words that only toxic documents use, most of which are harmless.  In each
    round it keeps, of each toxic sentence, the worst word, if that is worse than nearly all words that
    the first half of the clean sentences lacks and the second half has.  Landmarks are the words that
    stand out on either side.
    """
    half = len(clean) // 2
    first, second = ({w for s in part for w in words_of(s)} for part in (clean[:half], clean[half:]))
    bags = [b for s in toxic if (b := sorted(set(words_of(s)) - first - second))]
    counts = Counter(w for bag in bags for w in bag)
    if not first or not counts:
        return None
    harmless = np.random.default_rng(11).permutation(sorted(first | second)).tolist()
    fresh = np.array([w not in first for w in harmless])
    words = sorted(counts)
    chosen = [w for b in bags for w in b if counts[w] > 1] or words
    common, hard = sorted(words, key=lambda w: (-counts[w], w))[:200], []
    for _ in range(rounds):
        marks = common + hard[:200] + harmless[:50]
        weights = machine(marks, chosen, harmless[:8000] + hard)
        usual = word_scores(harmless, weights)
        hard = [harmless[i] for i in np.argsort(-usual, kind="stable")[:2000]]
        limit = np.quantile(usual[fresh], 0.999) if fresh.any() else -np.inf
        scores = dict(zip(words, word_scores(words, weights).tolist()))
        worst = [max(b, key=scores.__getitem__) for b in bags]
        chosen = [w for w in worst if scores[w] > limit] or worst
    return weights


def sampled(marked: DataFrame, key: str, y: float, documents: int) -> DataFrame:
    """At most ``documents`` documents with label ``y``, picked by hash."""
    return marked.where(F.col("y") == y).orderBy(F.xxhash64(key), key).limit(documents)


def training_sentences(docs: DataFrame, marked: DataFrame, key: str, text: str, documents: int,
                       sentences: int) -> dict[float, list[str]]:
    """At most ``sentences`` sentences of at most ``documents`` documents for each label, picked by hash.

    A sentence of over 2000 characters counts as several, cut at white space.
    """
    out = {}
    for y in (0.0, 1.0):
        found = (docs.join(F.broadcast(sampled(marked, key, y, documents).select(key)), key)
                 .select(F.explode(F.split(text, r"[.!?\n]+")).alias("s"))
                 .select(F.explode(F.regexp_extract_all("s", F.lit(PIECES), F.lit(0))).alias("s")).distinct())
        out[y] = [r.s for r in found.orderBy(F.xxhash64("s"), "s").limit(sentences).collect()]
    return out


def toxicity_model(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", documents: int = 3000, sentences: int = 15000):
    """A function from a text column to a score column; higher means that label 1 is likelier.

    ``learn`` says by its key which labelled documents the model may learn from.  It learns from a
    bounded sample: at most ``documents`` documents and ``sentences`` sentences of each label, where one of
    over 2000 characters counts as several.  The scores of the same documents are turned into probabilities.  Every text
    is scored whole; null and empty texts count as harmless.  Without documents of both labels every score is
    the share of label 1 (one half if there are no labels).
    """
    marked = label_rows(labels.where(learn), key, label).join(docs.select(key), key, "left_semi").checkpoint()
    rows, rate = marked.agg(F.count("*"), F.avg("y")).first()
    weights = None
    if rows and 0 < rate < 1:
        sample = training_sentences(docs, marked, key, text, documents, sentences)
        weights = learn_weights(sample[1.0], sample[0.0])
    if weights is None:
        return lambda text: F.lit(0.5 if not rows else rate)
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @pandas_udf("double")
    def worst_word(texts: pd.Series) -> pd.Series:
        out = []
        for k in range(0, len(texts), 500):
            found = [words_of(t) for t in texts.iloc[k:k + 500]]
            distinct = list(set().union(*found))
            known = dict(zip(distinct, word_scores(distinct, shared.value).tolist()))
            out += [max(map(known.__getitem__, words), default=-2.0) for words in found]
        return pd.Series(out, dtype=float)

    picked = sampled(marked, key, 0.0, documents).union(sampled(marked, key, 1.0, documents))
    seen = docs.join(F.broadcast(picked), key).select(worst_word(text).alias("raw"), "y").checkpoint()
    # Few documents to learn from hide their insults.  The limit is set as if all did.
    seen = seen.withColumn("raw", F.when((F.col("y") == 1) & (F.col("raw") > 0), F.col("raw") * DISGUISED).otherwise(F.col("raw")))
    slope, offset = sigmoid_fit(*score_counts(seen, "raw", "y", -3.0, 5.0))
    # The sample may hold a larger share of label 1 than all labelled documents do.
    toxic, clean = rate * rows, (1 - rate) * rows
    offset += np.log(toxic / min(toxic, documents)) - np.log(clean / min(clean, documents))
    return lambda text: 1 / (1 + F.exp(-(worst_word(text) * float(slope) + float(offset))))


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
                    score: str = "score", **options) -> DataFrame:
    """(key, score) for every document, by :func:`toxicity_model`, whose options it takes."""
    model = toxicity_model(docs, labels, learn, key, text, **options)
    return docs.select(key, model(text).alias(score))
