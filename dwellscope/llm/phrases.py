"""Collocations: phrases whose words occur together more often than apart, mined by Toivonen's method.

A sample of the texts proposes phrases.  One pass over all texts counts the proposed phrases and their
negative border: phrases that were not proposed, though all their parts were.  If one of the border turns
out to be frequent, longer phrases may be as well, so further passes count what it opens up, until nothing new
is frequent.  Phrases are counted by hashes of 61 bits, and a last pass finds the words of the frequent ones.
Which phrases are proposed is known to tasks through a filter of fixed size, and a phrase that it lets through
by mistake is only counted in vain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 5
FACTORS = np.random.default_rng(3).integers(1 << 62, size=4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTES = np.random.default_rng(4).integers(1 << 63, size=256, dtype=np.uint64)
#: 0 for bytes of words, 1 for spaces and tabs, 2 for the marks and line ends that no phrase crosses.
KINDS = np.zeros(256, np.uint8)
KINDS[[9, 32]] = 1
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2
#: The filter has a bit for every value of a hash's first 25 bits: 4 MB.
FILTER_BITS = 25


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of texts in one language, and hashes of all phrases of up to ``LONGEST`` words."""

    def __init__(self, texts: list[str | None], lang: str):
        parts = [(t or "").encode("utf-8", "replace").lower() for t in texts]
        self.data = b"\n".join(parts)
        data = np.frombuffer(self.data, np.uint8)
        kinds = KINDS[data]
        edge = np.diff(np.r_[False, kinds == 0, False].astype(np.int8))
        self.start, self.end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        self.hashes, self.whole = [], []
        if not len(self.start):
            return
        piece = np.cumsum(kinds == 2)[self.start]
        # Texts fall into 256 spots by hash; a phrase is named from the texts of one spot.
        own = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), self.start, "right")
        self.spot = np.array([xxhash.xxh3_64_intdigest(p) & 255 for p in parts], np.uint64)[own]
        # How far each byte lies behind the start of the word before it.
        opens = np.r_[0, self.start]
        place = np.arange(len(data)) - np.repeat(opens, np.diff(np.r_[opens, len(data)]))
        value = BYTES[data] * FACTORS[place % len(FACTORS)]
        value[kinds != 0] = 0
        words = mixed(np.add.reduceat(value, self.start))
        total = np.full(len(words), xxhash.xxh3_64_intdigest(lang), np.uint64)
        for n in range(1, LONGEST + 1):
            count = max(len(words) - n + 1, 0)
            total = total[:count] + words[n - 1:] * FACTORS[n]
            # The last three bits say how many words.
            self.hashes.append(mixed(total) & ~np.uint64(7) | np.uint64(n))
            self.whole.append(piece[:count] == piece[n - 1:])

    def text(self, first: int, n: int) -> str:
        return b" ".join(self.data[self.start[first]:self.end[first + n - 1]].split()).decode()

    def open_phrases(self, known: np.ndarray) -> list[np.ndarray]:
        """By number of words: where a phrase starts whose parts are all in the filter ``known``."""
        out, parts = [], None
        for h, whole in zip(self.hashes, self.whole):
            parts = whole if parts is None else whole & parts[:-1] & parts[1:]
            out.append(parts)
            parts = parts & passes(h, known)
        return out


def passes(h: np.ndarray, known: np.ndarray) -> np.ndarray:
    cell = h >> np.uint64(64 - FILTER_BITS)
    return known[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1 > 0


def filter_of(phrases: DataFrame) -> np.ndarray:
    """The filter that lets the hashes ``h`` through; at most 1024 rows of 4 KB reach the caller."""
    cell = F.shiftrightunsigned("h", 64 - FILTER_BITS)
    rows = phrases.groupBy(F.shiftright(cell, 15).alias("part")).agg(
        F.bitmap_construct_agg(cell % 32768).alias("bits")).collect()
    out = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for r in rows:
        out[r.part] = np.frombuffer(r.bits, np.uint8)
    return out.reshape(-1)


def by_language(batches, size: int = 2_000_000):
    """(language, words) for texts of one language at a time, about ``size`` characters each."""
    for batch in batches:
        for lang, part in batch.groupby("lang"):
            texts = part.text.tolist()
            sizes = np.cumsum([len(t or "") for t in texts]) // size
            cuts = np.r_[0, np.flatnonzero(np.diff(sizes)) + 1, len(texts)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield lang, Words(texts[a:b], lang)


def counted(texts: DataFrame, known: np.ndarray, before: np.ndarray | None, sizes: range) -> DataFrame:
    """(h, n, spot) for phrases of these ``sizes`` that ``known`` opens and the filter ``before`` did not.

    ``n`` is how often a phrase occurs, and ``spot`` is one that some text with it falls into.
    """
    spark = texts.sparkSession.sparkContext
    shared = spark.broadcast((known, before))

    def count(batches):
        new, old = shared.value
        for _, words in by_language(batches):
            take = words.open_phrases(new)
            if old is not None:
                take = [a & ~b for a, b in zip(take, words.open_phrases(old))]
            if not take:
                continue
            at = [np.flatnonzero(take[n - 1]) for n in sizes]
            h, first, n = np.unique(np.concatenate([words.hashes[n - 1][i] for n, i in zip(sizes, at)]),
                                    return_index=True, return_counts=True)
            yield pd.DataFrame({"h": h.view(np.int64), "n": n, "spot": words.spot[np.concatenate(at)[first]].astype(np.int64)})

    return texts.mapInPandas(count, "h long, n long, spot long").groupBy("h").agg(F.sum("n").alias("n"), F.min("spot").alias("spot"))


def named(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """(lang, phrase, words, n) for the phrases ``frequent`` (h, n, spot); a null phrase counts all words."""
    at_spot = F.col("h").bitwiseXOR(F.shiftleft("spot", 56))
    shared = texts.sparkSession.sparkContext.broadcast(
        (filter_of(frequent), filter_of(frequent.select(at_spot.alias("h")))))

    def name(batches):
        known, spots = shared.value
        for lang, words in by_language(batches):
            rows = [(0, lang, None, 0, len(words.start))]
            for n, (h, take) in enumerate(zip(words.hashes, words.open_phrases(known)), 1):
                at = np.flatnonzero(take)
                at = at[passes(h[at] ^ (words.spot[at] << np.uint64(56)), spots) & passes(h[at], known)]
                found, first = np.unique(h[at], return_index=True)
                rows += [(own, lang, words.text(i, n), n, 0) for own, i in zip(found.view(np.int64).tolist(), at[first].tolist())]
            yield pd.DataFrame(rows, columns=["h", "lang", "phrase", "words", "n"])

    rows = texts.mapInPandas(name, "h long, lang string, phrase string, words int, n long").checkpoint()
    names = rows.where("phrase is not null").groupBy("h").agg(F.min(F.struct("lang", "phrase", "words")).alias("name"))
    total = rows.where("phrase is null").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return names.join(frequent, "h").select("name.*", "n").union(total)


def frequent_phrases(texts: DataFrame, least: int, share: int) -> DataFrame:
    """(lang, phrase, words, n) for all phrases that occur ``least`` times or more, and a null phrase for all words.

    ``texts`` has (lang, text).  One text in ``share`` is in the sample.
    """
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
    # A lower limit in the sample lets few frequent phrases slip through.
    limit, known = 0.6 * least / share, np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for size in range(1, LONGEST):
        known = known | filter_of(counted(sample, known, None, range(size, size + 1)).where(F.col("n") >= limit))
    frequent = counted(texts, known, None, range(1, LONGEST + 1)).where(F.col("n") >= least).checkpoint()
    news = frequent
    while True:
        more = known | filter_of(news.where(F.col("h").bitwiseAND(7) < LONGEST))
        if (more == known).all():
            break
        news = counted(texts, more, known, range(2, LONGEST + 1)).where(F.col("n") >= least).checkpoint()
        frequent, known = frequent.union(news), more
    return named(texts, frequent)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, top: int = 2000,
                 whole: int = 100, share: int = 8) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` collocations of each language.

    Phrases have two to five words and stay between punctuation marks and line ends; A to Z count as lower case.
    ``a`` is how often a phrase occurs, at least ``least`` times, and ``n`` counts all words of the language.  A
    phrase is cut where its parts, occurring ``l`` and ``r`` times, hold together least: where
    floor(1000 * a * n / (l * r)) is smallest, at the first such place.  That is its score.  A phrase inside a
    longer one that occurs ``whole`` percent as often, or more, is left out.  Equal scores are ranked by ``a``, then
    by the phrase in byte order.  A null language counts as ``und``; null and empty texts have no words.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    table = frequent_phrases(texts, least, share).checkpoint()
    counts = table.where("phrase is not null").select("lang", "phrase", "words", F.col("n").alias("a"))
    found = counts.where("words > 1").withColumn("w", F.split("phrase", " "))

    inner = (found.where("words > 2").select("lang", "a", "words", "w", F.explode(F.expr("sequence(2, words - 1)")).alias("m"))
             .select("lang", "a", "w", "m", F.explode(F.expr("sequence(1, words - m + 1)")).alias("i"))
             .groupBy("lang", F.array_join(F.slice("w", F.col("i"), F.col("m")), " ").alias("phrase"))
             .agg(F.max("a").alias("longer")))
    kept = found.join(inner, ["lang", "phrase"], "left").where(
        F.isnull("longer") | (100 * F.col("longer") < whole * F.col("a"))).drop("longer")

    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
    big = lambda c: F.col(c).cast("decimal(19, 0)")
    cuts = (kept.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("first"),
                    F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest"))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .join(table.where("phrase is null").select("lang", "n"), "lang")
            .withColumn("over", big("a") * big("n") * 1000).withColumn("under", big("l") * big("r"))
            .withColumn("score", F.expr("over div under")))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # Ranked within parts of a language first, so that no task sorts all its phrases.
    order = F.desc("score"), F.desc("a"), "phrase"
    best = (scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top))
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
