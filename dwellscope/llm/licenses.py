"""Finding licence notices in texts.

Winnowing picks fingerprints (hashes of three words in a row) from every stretch of a template, and an
inverted index lists where each occurs.  Of a short template every two words in a row are listed.  A text's
own fingerprints, all of them, are looked up there.  Each hit suggests where the template would start; a
banded alignment around that place counts the template words found in order, allowing for words put in, left
out or changed.  Where that fails, the band is widened to hold all hits that lie near enough to belong to the same
notice, so it follows a notice that was broken up by other text.  Words that tell a licence from its relatives have to be among those found.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The v of a version such as v3 is a word of its own.
WORD = re.compile(r"v(?=\d)|[^\W_]+")
#: Where every fifth word is changed, four in a row stay in a text of more than SHORT words, and two in a shorter one.
#: Four words hold two fingerprints in a row, of which winnowing by WINDOW keeps one.
SHORT, WINDOW = 20, 2
#: What a telling word counts in an alignment: more than all other words.
TELLING = 1 << 20
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def grams(h: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` words in a row, given the hash of each word."""
    n = max(len(h) - size + 1, 0)
    return sum((h[i:i + n] * FACTORS[i] for i in range(size)), np.zeros(n, np.uint64))


def hashes(words: list[str], codes: dict[str, int]) -> np.ndarray:
    return np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))


def codes_of(words) -> dict[str, int]:
    return {w: xxhash.xxh3_64_intdigest(w) for w in set(words)}


def template_words(template: str) -> list[tuple[str, int]]:
    """The words of a template and what each counts; those in braces are telling."""
    return [(word, TELLING + 1 if k % 2 else 1) for k, part in enumerate(re.split("[{}]", template.lower()))
            for word in WORD.findall(part)]


def align(template: list[tuple[str, int]], text: list[str], start: int, band: int, free: int, wider: int = 0,
          until: int | None = None) -> tuple[int, int, int]:
    """(count, first, last) for ``template`` laid along ``text`` from ``start``, at most ``band`` words off.

    ``wider`` allows for as many words more after ``start``.  ``first`` and ``last`` are the places in ``text`` of the
    first and last matched word, none before ``free`` or from ``until`` on.
    """
    until, widest = len(text) if until is None else until, 2 * band + wider
    # By shift from the diagonal: count so far, minus the place of the last match, the place of the first.
    row = [(0, 0, 0)] * (widest + 1)
    for i, (word, value) in enumerate(template):
        new = []
        for d in range(widest + 1):
            at = start + i + d - band
            best = max(row[d], row[d + 1] if d < widest else row[d], new[-1] if new else row[d])
            if free <= at < until and text[at] == word:
                n, _, first = row[d]
                best = max(best, (n + value, -at, first if n else at))
            new.append(best)
        row = new
    count, last, first = max(row)
    return count, first, -last


class LicenseIndex:
    """Fingerprints of templates, and the search for these templates in texts."""

    def __init__(self, templates: dict[str, list[str]], coverage: float, band: int, put_in: int):
        self.texts = [(name, template_words(t)) for name, texts in templates.items() for t in texts]
        self.telling = [{w for w, value in template if value > 1} for _, template in self.texts]
        self.coverage, self.band, self.put_in = coverage, band, put_in
        self.places = {2: defaultdict(list), 3: defaultdict(list)}
        for number, (_, template) in enumerate(self.texts):
            words = [w for w, _ in template]
            size, window = (2, 1) if len(words) <= SHORT else (3, WINDOW)
            h = grams(hashes(words, codes_of(words)), size)
            for i in sorted({i + int(np.argmin(h[i:i + window])) for i in range(len(h) - window + 1)}):
                self.places[size][int(h[i])].append((number, i))
        self.known = {size: np.array(sorted(places), np.uint64) for size, places in self.places.items() if places}

    def starts(self, words: list[str], codes: dict[str, int]) -> dict[int, set[int]]:
        """By number of the template, where in the text it would start."""
        found, coded = defaultdict(set), hashes(words, codes)
        for size, known in self.known.items():
            h = grams(coded, size)
            at = np.minimum(np.searchsorted(known, h), len(known) - 1)
            for i in np.flatnonzero(known[at] == h).tolist():
                for number, place in self.places[size][int(h[i])]:
                    found[number].add(i - place)
        return found

    def notices(self, number: int, places: list[int], words: list[str]) -> list[tuple[int, int, int]]:
        """(matched words, first, last) of every notice of one template that starts near one of ``places``."""
        (_, template), telling = self.texts[number], self.telling[number]
        least, told_by = self.coverage * len(template), sum(value > 1 for _, value in template)
        found: list[tuple[int, int, int]] = []

        def tried(start: int, free: int, wider: int, until: int) -> int:
            """Looks for a notice at ``start``; the place from which the search goes on."""
            # Most places lack the words, in whatever order, and need no alignment.
            near = set(words[max(start - self.band, free):max(min(start + len(template) + self.band + wider, until), 0)])
            if telling <= near and sum(w in near for w, _ in template) >= least:
                count, first, last = align(template, words, start, self.band, free, wider, until)
                told, matched = divmod(count, TELLING)
                if matched >= least and told >= told_by:
                    found.append((matched, first, last))
                    return last + 1
            return free

        free = 0
        for start in places:
            free = tried(start, free, 0, len(words))
        # What is left between these notices may hold others that were broken up.
        gaps = list(zip([0, *[last + 1 for _, _, last in found]], [*[first for _, first, _ in found], len(words)]))
        for free, until in gaps:
            inside = places[bisect_left(places, free - len(template)):bisect_left(places, until)]
            for start in inside:
                wider = inside[bisect_right(inside, start + self.put_in) - 1] - start
                if wider:
                    free = tried(start, free, wider, until)
        return found

    def search(self, text: str, words: list[str], codes: dict[str, int]) -> list[tuple]:
        """(license, coverage, matched words, start, end) of every notice; places are characters of ``text``."""
        starts = self.starts(words, codes)
        own = set(words) if starts else set()
        found, spans = [], None
        for number, places in starts.items():
            (name, template), telling = self.texts[number], self.telling[number]
            if not telling <= own:
                continue
            for matched, first, last in self.notices(number, sorted(places), words):
                spans = spans or [m.span() for m in WORD.finditer(text)]
                found.append((name, matched / len(template), matched, spans[first][0], spans[last][1]))
        # Of notices in one place, the one with the most words is meant.
        found.sort(key=lambda f: (-f[2], -f[1], f[0]))
        kept: list[tuple] = []
        for f in found:
            if all(f[4] <= k[3] or k[4] <= f[3] for k in kept):
                kept.append(f)
        return kept


def license_notices(docs: DataFrame, templates: dict[str, list[str]], key: str = "doc_id", text: str = "text",
                    coverage: float = 0.8, band: int = 6, put_in: int = 200) -> DataFrame:
    """(key, license, coverage, matched_words, start, end), one row per notice found in a text.

    ``coverage`` is the share of a template's words that have to be found in order; words in braces all have
    to be found.  Up to ``put_in`` other words may stand between the parts of a notice, or up to ``band`` where the parts
    are too short to be recognised.  ``start`` and ``end`` are the notice's place in the text, in characters.  Case and
    punctuation do not matter.  Null and empty texts hold no notices.  Templates of one word are never found.
    """
    index = LicenseIndex(templates, coverage, band, put_in)

    def scan(batches):
        for batch in batches:
            rows = []
            for k in range(0, len(batch), 200):
                # This capital alone would become two characters and move all places after it.
                texts = [(t or "").replace("\u0130", "i").lower() for t in batch.text.iloc[k:k + 200]]
                split = [WORD.findall(t) for t in texts]
                codes = codes_of(w for words in split for w in words)
                for own, t, words in zip(batch.id.iloc[k:k + 200], texts, split):
                    rows += [(own, *found) for found in index.search(t, words, codes)]
            yield pd.DataFrame(rows, columns=["id", "license", "coverage", "matched_words", "start", "end"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInPandas(
        scan, f"id {kind}, license string, coverage double, matched_words long, start long, end long"
    ).withColumnRenamed("id", key)
