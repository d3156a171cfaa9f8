"""Byte-level BPE encoding and decoding by a file of merge ranks.

A text is split by the vocabulary's pattern and every piece is encoded on its own.  Within a piece,
an Aho-Corasick automaton finds the longest vocabulary entry at a byte, and the next one after it.  The
encoder takes these greedily and backtracks where two neighbours could not stand side by side in a merged text.  Whether
two entries can is looked up once and remembered, so a piece takes time in proportion to its length,
however long it is, and the result equals merging by rank.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import re
from collections import defaultdict
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Split pattern of the 50k vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words, pairs of entries and merge histories that a worker remembers; a bound on memory only.
WORDS, PAIRS, HISTORIES = 1 << 18, 1 << 18, 1 << 15

#: The rank of what never merges.
NEVER = float("inf")

#: Finds a space beside other white space.
WIDER_SPACE = re.compile(r" \s|\s ").search


class ByteBpe:
    """One vocabulary: ``encode`` gives the ids of a text, ``decode`` the bytes of ids.

    Inside, bytes are written as Latin-1 text: one character each, which is what the automaton works on.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.entries = {i: token for token, i in ranks.items()}
        self.ranks = {token.decode("latin-1"): i for token, i in ranks.items()}
        self.packed = {token: i.to_bytes(4, "little") for token, i in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.trie = ahocorasick.Automaton()
        for token in self.ranks:
            self.trie.add_word(token, token)
        self.trie.make_automaton()
        self.history = lru_cache(HISTORIES)(self._history)
        #: After an entry, by the longest match there: the entry that follows; and how many are known.
        self.followers: dict[str, dict[str, str]] = defaultdict(dict)
        self.known = 0
        self.words: dict[str, bytes] = {}

    def _history(self, token: str) -> list[tuple[float, str, str]]:
        """How merging by rank builds ``token``: (rank of the next merge, first part, last part) at each step.

        Empty if merging stops before the parts are one.
        """
        parts, steps = list(token), []
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            least = min(ranks)
            if least == NEVER:
                return []
            steps.append((least, parts[0], parts[-1]))
            i = ranks.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [*steps, (NEVER, token, token)]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends in these two entries.

        Both are built side by side in the order of their merges.  They stay apart unless, at some
        step, the parts that touch would merge before anything else does.
        """
        before, after, i, j = self.history(left), self.history(right), 0, 0
        while True:
            (one, _, last), (two, first, _) = before[i], after[j]
            across = self.ranks.get(last + first, NEVER)
            if across < one and across <= two:
                return False
            if one == two == NEVER:
                return True
            if one <= two:
                i += 1
            else:
                j += 1

    def next_entry(self, left: str, start: str) -> str:
        """The longest entry that ``start`` begins with and that can follow ``left``; empty if none."""
        token = start
        while token and not (token in self.ranks and self.history(token) and (not left or self.fits(left, token))):
            token = token[:-1]
        if self.known >= PAIRS:
            self.followers.clear()
            self.known = 0
        self.followers[left][start] = token
        self.known += 1
        return token

    def tokens(self, piece: str) -> list[str]:
        """The entries that merging ``piece`` by rank ends in."""
        if piece in self.ranks:
            return [piece]
        matches, followers, next_entry = self.trie.iter_long, self.followers, self.next_entry
        out, dead, at, left, size = [], set(), 0, "", len(piece)
        while at < size:
            for _, longest in matches(piece, at):
                token = followers[left].get(longest)
                if token is None:
                    token = next_entry(left, longest)
                while dead and token and at + len(token) in dead:
                    token = next_entry(left, token[:-1])
                if not token:  # nothing fits here: what stands to the left has to be shorter
                    dead.add(at)
                    at -= len(out.pop())
                    left = out[-1] if out else ""
                    break
                out.append(token)
                at, left = at + len(token), token
                if token != longest:  # the matches go on from the end of the longest one
                    break
        return out

    def _piece(self, piece: str) -> bytes:
        """The ids of one match of the split pattern."""
        return b"".join(map(self.packed.__getitem__, self.tokens(piece.encode().decode("latin-1"))))

    def _word(self, word: str) -> bytes:
        """The ids of a space and ``word``, remembered unless it is long."""
        ids = self.words.get(word)
        if ids is None:
            if word.isalpha():
                ids = self._piece(" " + word)
            else:
                ids = self._pieces(" " + word)
            if len(word) <= 64:
                if len(self.words) >= WORDS:
                    self.words.clear()
                self.words[word] = ids
        return ids

    def _pieces(self, text: str) -> bytes:
        return b"".join([self._word(p[1:]) if p[0] == " " and p[1:].isalpha() else self._piece(p)
                         for p in self.split(text)])

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers.

        A piece always starts at a single space between two other characters.  A text whose spaces
        are all of this kind is cut there, so that the ids of a word are remembered with its space.
        """
        if not text or text[0] == " " or text[-1] == " " or WIDER_SPACE(text):
            return self._pieces(text)
        first, *words = text.split(" ")
        known, word_ids = self.words.get, self._word
        return b"".join([self._pieces(first), *[known(w) or word_ids(w) for w in words]])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.entries.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from a file of lines ``<base64 token> <rank>``."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}


@lru_cache(2)
def _vocabulary(content: bytes, pattern: str) -> ByteBpe:
    """A worker builds each vocabulary once and keeps it for later tasks.

    Workers serve one job after another, so what earlier ones left unused goes back to the machine first.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    return ByteBpe(parse_ranks(content), pattern)


def _bpe_udf(spark, ranks_path: str, pattern: str, returned: str, work):
    """A column function that hands each batch and the vocabulary to ``work``.

    The rank file (under a megabyte) is read where the job is planned and travels to the tasks as a
    broadcast value, so executors need no copy of it.
    """
    with open(ranks_path, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def run(values: pd.Series):
        return work(_vocabulary(shared.value, pattern), values)

    kind = pd.DataFrame if returned.startswith("struct") else pd.Series
    run.__annotations__ = {"values": pd.Series, "return": kind}
    # Marked so that a result used by several columns is worked out once.
    return pandas_udf(run, returned).asNondeterministic()


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids",
                     count: str = "n_tokens", decoded: str | None = None, digest: str | None = None,
                     pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    ``count`` is the number of ids.  With ``decoded``, a column of that name holds the bytes that the ids
    decode to, for checking; with ``digest``, one holds only their SHA-256 in hexadecimal, which takes workers less
    memory.  A null text counts as empty and has no ids.  Every other column is kept;
    columns already named like the new ones are replaced.
    """
    def work(bpe: ByteBpe, texts: pd.Series) -> pd.DataFrame:
        rows = [bpe.encode(t or "") for t in texts]
        out = {"ids": rows} | ({"decoded": [bpe.decode(r) for r in rows]} if decoded else {})
        if digest:
            out["digest"] = [hashlib.sha256(bpe.decode(r)).hexdigest() for r in rows]
        return pd.DataFrame(out, dtype=object)

    udf = _bpe_udf(docs.sparkSession, ranks_path, pattern, 
                   f"struct<ids: binary{', decoded: binary' * bool(decoded)}{', digest: string' * bool(digest)}>", work)
    out = docs.withColumn("_bpe", udf(text)).withColumn(ids, F.col("_bpe.ids"))
    if decoded:
        out = out.withColumn(decoded, F.col("_bpe.decoded"))
    if digest:
        out = out.withColumn(digest, F.col("_bpe.digest"))
    return out.withColumn(count, (F.length("_bpe.ids") / 4).cast("long")).drop("_bpe")


def decode_documents(encoded: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded",
                     pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encoded`` with the UTF-8 bytes of its packed token ids in column ``decoded``; null counts as no ids."""
    def work(bpe: ByteBpe, rows: pd.Series) -> pd.Series:
        return pd.Series([bpe.decode(r or b"") for r in rows], dtype=object)

    return encoded.withColumn(decoded, _bpe_udf(encoded.sparkSession, ranks_path, pattern, "binary", work)(ids))
