"""Passages that occur at several places of a corpus, and texts without them.

Repeated passages are the left-diverse intervals of an enhanced suffix array.  One array over a whole corpus
does not fit a machine, so the array is dealt out first.  Every window of ``least`` bytes belongs to the
smallest hash among its short grams; equal windows have the same one.  Neighbouring windows with the same
smallest hash form a block, and blocks that share it meet in one task.  There their suffixes are sorted, and
a stack scan over common prefixes walks the tree of intervals.  An interval whose suffixes differ in the byte
before them is a maximal repeat, and it is returned with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..session import new_work_dir

FACTOR = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64)
#: Texts are measured in pieces of this many bytes.
PIECE = 1 << 19
#: A block holds this many windows at most, which bounds its length.
WINDOWS = 512
#: So many different blocks are compared in one task; where more meet, they are dealt out again.
CROWD = 5000


def powers(factor: int) -> np.ndarray:
    out = np.full(PIECE + CROWD * 2 * WINDOWS, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSE = powers(FACTOR), powers(pow(FACTOR, -1, 1 << 64))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any stretch follows: (h[end] - h[start]) * INVERSE[start]."""
    h = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * POWERS[:len(data)], out=h[1:])
    return h


def pieces(texts: list[bytes], least: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """(numbers of texts, offsets, parts): all windows of all texts, each once, in pieces of bounded size."""
    held, size = ([], [], []), 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - least + 1, PIECE - least + 1):
            part = text[at:at + PIECE]
            if size + len(part) > PIECE:
                yield held
                held, size = ([], [], []), 0
            for column, value in zip(held, (number, at, part)):
                column.append(value)
            size += len(part)
    if size:
        yield held


def cut_blocks(texts: list[bytes], least: int, gram: int) -> Iterator[pd.DataFrame]:
    """The blocks of texts: (text, start, size, meet, content, within); ``meet`` is the smallest hash of a gram.

    ``within`` is 1 for a block that holds one of its own windows twice, as one of periodic text may, else 0.
    """
    for numbers, offsets, parts in pieces(texts, least):
        sizes = np.array([len(p) for p in parts])
        h = prefix_hashes(np.frombuffer(b"".join(parts), np.uint8))
        v = (h[gram:] - h[:-gram]) * INVERSE[:len(h) - gram]
        v ^= v >> np.uint64(31)
        v *= np.uint64(0xD6E8FEB86659FD93)
        v ^= v >> np.uint64(32)
        width, have, grams = least - gram + 1, 1, v
        while have < width:
            step = min(have, width - have)
            v = np.minimum(v[:-step], v[step:])
            have += step
        owner = np.repeat(np.arange(len(parts)), sizes)[:len(v)]
        first = np.cumsum(sizes) - sizes
        inside = np.arange(len(v)) + least <= (first + sizes)[owner]
        turn = (v[1:] != v[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
        start = np.r_[0, np.flatnonzero(turn) + 1]
        runs = np.diff(np.r_[start, len(v)])
        if runs.max() > WINDOWS:
            more = -(-runs // WINDOWS)
            within = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
            start, runs = np.repeat(start, more) + within * WINDOWS, np.minimum(
                np.repeat(runs, more) - within * WINDOWS, WINDOWS)
        start, runs = start[inside[start]], runs[inside[start]]
        # A window can repeat in a block only if the gram it belongs to does.
        last = start + runs - 1
        before = np.r_[0, np.cumsum(grams[:len(v)] == v)]
        often = before[last] - before[start] + (
            grams[last[:, None] + np.arange(width)] == v[last, None]).sum(axis=1) > 1
        within = np.zeros(len(start), np.int64)
        for b in np.flatnonzero(often & (runs > 1)):
            at = np.arange(start[b], start[b] + runs[b])
            within[b] = len(np.unique((h[at + least] - h[at]) * INVERSE[at])) < len(at)
        end, own = start + runs + least - 1, owner[start]
        content = (h[end] - h[start]) * INVERSE[start] ^ (end - start).astype(np.uint64) << np.uint64(48)
        yield pd.DataFrame({"text": np.array(numbers)[own], "start": start - first[own] + np.array(offsets)[own],
                            "size": end - start, "meet": v[start].view(np.int64), "content": content.view(np.int64),
                            "within": within})


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    other = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (other.bit_length() + 7) // 8


def interval_tree(suffixes: list[tuple[bytes, int]], least: int) -> Iterator[tuple[int, int, list[int]]]:
    """(length, length of the repeat around it or 0, places) of every maximal repeat among sorted suffixes.

    A suffix is (text, byte before it).  A stack holds the open intervals of the common-prefix tree.  The byte
    before is -1 where it counts as different from all others; an interval has that value once its suffixes
    differ to the left.  Places are listed at the longest repeat that begins there, and one at least for each.
    """
    stack: list[list] = []
    for i, (text, left) in enumerate(suffixes):
        shared = common_prefix(text, suffixes[i + 1][0]) if i + 1 < len(suffixes) else 0
        places = [i]
        while stack and stack[-1][0] > shared:
            length, other, before = stack.pop()
            left = left if left == other else -1
            before += places
            places = before
            if left < 0:
                around = max(shared, stack[-1][0] if stack else 0)
                yield length, around if around >= least else 0, places or [i]
                places = []
        if stack and stack[-1][0] == shared:
            stack[-1][1] = left if left == stack[-1][1] else -1
            stack[-1][2] += places
        elif shared >= least:
            stack.append([shared, left, places])


def maximal_repeats(blocks: list[bytes], copies: np.ndarray, least: int) -> Iterator[tuple]:
    """(repeat, its length, the repeat around it, number of the block, offset) of maximal repeats in blocks.

    Only suffixes whose first ``least`` bytes occur again, not always after the same byte, are sorted: the
    others begin no maximal repeat.  A block with copies is listed twice, since it repeats as a whole.
    """
    sizes = np.array([len(b) for b in blocks])
    data = np.frombuffer(b"".join(blocks), np.uint8)
    h, end = prefix_hashes(data), np.cumsum(sizes)
    at = np.arange(len(data) - least + 1)
    owner = np.repeat(np.arange(len(blocks)), sizes)[:len(at)]
    at = at[at + least <= end[owner]]
    owner = owner[at]
    key = (h[at + least] - h[at]) * INVERSE[at]
    order = np.argsort(key, kind="stable")
    key, at, owner = key[order], at[order], owner[order]
    opens = at == (end - sizes)[owner]
    left = np.where(opens, -1, data[at - 1].astype(np.int64))
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    members = np.diff(np.r_[first, len(key)])
    differ = (np.minimum.reduceat(left, first) < np.maximum.reduceat(left, first)) | np.logical_or.reduceat(opens, first)
    again = (members > 1) | np.logical_or.reduceat(opens & (copies[owner] > 1), first)
    for g in np.flatnonzero(differ & again):
        rows = []
        for k in range(first[g], first[g] + members[g]):
            own, offset = int(owner[k]), int(at[k] - end[owner[k]] + sizes[owner[k]])
            row = blocks[own][offset:], int(left[k]), own, offset
            rows += [row, row] if offset == 0 and copies[own] > 1 else [row]
        rows.sort()
        name = lambda i, length: xxhash.xxh3_64_intdigest(rows[i][0][:length]) - (1 << 63) if length else None
        for length, around, places in interval_tree([r[:2] for r in rows], least):
            repeat, outer = name(places[0], length), name(places[0], around)
            for own, offset in {rows[i][2:] for i in places}:
                yield repeat, length, outer, own, offset


def _block_repeats(least: int):
    """The reader of sorted blocks (meet, content, copies, block): maximal repeats of all that meet."""
    def found(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["meet", "content"], ignore_index=True)
        out = pd.DataFrame(maximal_repeats(rows.block.tolist(), rows.copies.to_numpy(), least),
                           columns=["repeat", "n_bytes", "around", "own", "at"]).astype({"around": "Int64"})
        return pd.DataFrame({"meet": rows.meet.to_numpy()[out.own], "content": rows.content.to_numpy()[out.own],
                             "at": out["at"], "n_bytes": out.n_bytes, "repeat": out["repeat"],
                             "around": out.around})

    def scan(batches):
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            turns = np.flatnonzero(np.diff(rows.meet.to_numpy())) + 1
            weight = np.cumsum(rows.block.map(len).to_numpy())
            start = 0
            while len(turns) and turns[-1] > start:
                # As many whole groups as fit a piece, one at least.
                fit = np.searchsorted(weight[turns - 1], PIECE + (weight[start - 1] if start else 0), "right") - 1
                end = int(turns[max(fit, np.searchsorted(turns, start, "right"))])
                yield found(rows.iloc[start:end])
                start = end
            rest = rows.iloc[start:]
        if rest is not None and len(rest):
            yield found(rest)

    return scan


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back: packed, where a checkpoint is not."""
    path = new_work_dir(df.sparkSession, "repeats")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeats_in(texts: DataFrame, least: int, grams: tuple[int, ...], crowd: int = CROWD) -> DataFrame:
    """(ref, start, n_bytes, repeat, around) of all occurrences of repeats in ``texts`` (ref, copies, data).

    Blocks meet by the first of ``grams``.  Those that meet too many others are texts of their own for the
    next, longer one.  The last is ``least``: then only equal windows meet.
    """
    def cut(batches):
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.iloc[k:k + 1000]
                for found in cut_blocks(part.data.tolist(), least, grams[0]):
                    own = found.pop("text")
                    yield found.assign(ref=part.ref.to_numpy()[own], copies=part.copies.to_numpy()[own])

    places = texts.mapInPandas(cut, "ref long, copies long, start int, size int, meet long, content long, within long")
    often = places.groupBy("meet").agg(F.sum(F.col("copies") + F.col("within")).alias("n")).where("n > 1").select("meet")
    met = stored(places.drop("within").join(often, "meet", "left_semi"))
    classes = stored(met.groupBy("meet", "content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("ref", "start", "size")).alias("first")))
    cuts = classes.groupBy("first.ref").agg(F.collect_list(
        F.struct("meet", "content", "copies", "first.start", "first.size")).alias("cuts"))
    blocks = texts.join(cuts, "ref").select(F.inline(F.transform("cuts", lambda x: F.struct(
        x.meet.alias("meet"), x.content.alias("content"), x.copies.alias("copies"),
        F.substring("data", x.start + 1, x.size).alias("block")))))
    keys, found = ["meet", "content"], []
    crowded = classes.groupBy("meet").count().where(F.col("count") > crowd).select("meet").checkpoint()
    if len(grams) > 1 and not crowded.isEmpty():
        blocks = blocks.checkpoint()
        again = blocks.join(crowded, "meet", "left_semi").withColumn("ref", F.xxhash64(*keys))
        inner = repeats_in(again.select("ref", "copies", F.col("block").alias("data")), least, grams[1:], crowd)
        found = [inner.join(again.select("ref", *keys), "ref").select(*keys, F.col("start").alias("at"), "n_bytes", "repeat", "around")]
        blocks = blocks.join(crowded, "meet", "left_anti")
    found.append(blocks.repartition("meet").sortWithinPartitions(*keys).mapInPandas(
        _block_repeats(least), "meet long, content long, at int, n_bytes int, repeat long, around long"))
    found = found[0] if len(found) == 1 else found[0].unionByName(found[1])
    return met.join(found, keys).select("ref", (F.col("start") + F.col("at")).alias("start"), "n_bytes", "repeat", "around")


def referred(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, ref, data): the text of every row in bytes and a number for the row, the same for equal rows."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.select(F.col(key).alias("key"), F.xxhash64(F.col(key), data).alias("ref"), data.alias("data"))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 200,
                      gram: int = 32) -> DataFrame:
    """(repeat, n_bytes, around, key, start): passages of ``least`` bytes or more that repeat, and all their places.

    Places and sizes are in bytes of UTF-8; ``repeat`` is the same for all occurrences of a passage, and they
    may lie in one text.  No occurrence crosses texts.  A place is listed at the longest passage that begins there;
    ``around`` names the next shorter one, which all places of the longer passage share.  So a passage occurs at
    its own places and at those of the passages that name it, and the list grows with the texts, not with
    the pairs in them.  A passage longer than about 250 bytes comes as several that
    overlap, since a task sees blocks of texts; together they cover exactly the bytes that a string of
    ``least`` bytes with a second occurrence covers.  Null texts count as empty.  Rows may repeat, and keys may
    be null: each row is a text of its own, and the occurrences of equal rows are listed once for each of them.
    """
    rows = referred(docs, key, text)
    found = repeats_in(rows.select("ref", F.lit(1).cast("long").alias("copies"), "data"), least, (gram, (gram + least) // 2, least))
    return found.distinct().join(rows.select("ref", "key"), "ref").select(
        "repeat", "n_bytes", "around", F.col("key").alias(key), "start")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 200,
                    gram: int = 32) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept): every text without its repeated passages, in bytes.

    Removes each byte that a string of ``least`` bytes covers which also starts anywhere else, in the same
    text or another; all such strings are looked for in the texts as given.  ``n_spans`` counts the stretches
    removed.  There is one row per row of ``docs``; null texts count as empty.
    """
    rows = referred(docs, key, text)
    found = repeats_in(rows.select("ref", F.lit(1).cast("long").alias("copies"), "data"), least, (gram, (gram + least) // 2, least))
    # One stretch for each place, the longest.
    spans = (found.groupBy("ref", "start").agg(F.max("n_bytes").alias("size")).groupBy("ref")
             .agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("spans"))
             .select("ref", "spans.start", "spans.size"))

    @pandas_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def removed(data: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        out = []
        for whole, start, size in zip(data, starts, sizes):
            if start is None:
                out.append((0, 0, whole))
                continue
            # A stretch begins where a passage starts behind all bytes covered so far.
            reach = np.maximum.accumulate(start + size)
            opens = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
            ends = np.r_[reach[opens[1:] - 1], reach[-1]]
            kept = b"".join(whole[a:b] for a, b in zip([0, *ends], [*start[opens], len(whole)]))
            out.append((len(whole) - len(kept), len(opens), kept))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    return (rows.join(spans, "ref", "left").select("key", F.octet_length("data").cast("long").alias("n_bytes"),
                                                   removed("data", "start", "size").alias("r"))
            .select(F.col("key").alias(key), "n_bytes", "r.*"))
