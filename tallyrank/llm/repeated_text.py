"""Removal of long passages that occurred earlier in a collection, by suffix sorting.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier (in a
document with a smaller id, or further left in the same one) is removed. The
work is dealt out by content, so that no task ever needs the whole collection:

1. Each string of ``LENGTH`` bytes is assigned to an *anchor* inside it, the
   40-byte piece with the least hash. Equal strings have equal anchors, at the
   same place. Neighbouring strings share an anchor and form one *block*.
2. Blocks are compared by anchor. Of identical blocks only the earliest is kept;
   the strings of the others are repeats. A block whose anchor occurs nowhere
   else holds no repeat.
3. What remains are variants: blocks that agree around an anchor and differ
   further off. Their bytes are fetched and their suffixes sorted, a few hundred
   blocks at a time. Strings that are equal lie side by side in that order, and
   all but the earliest are repeats.
4. A passage that very many documents share, each with other text beside it, has
   *crowded* anchors, with more variants than one task should sort. They are sorted
   where they are cut, some hundred at a time. The strings that are left, one for each
   task and content at most, are dealt out by their whole content.
5. The repeats found are joined back to the documents and cut out.
"""

from __future__ import annotations

import gc
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.llm.scratch import partitions, saved
from tallyrank.llm.suffixes import suffix_array

LENGTH = 100
PIECE = 40  # bytes of an anchor
WINDOW = LENGTH - PIECE + 1  # anchor positions inside one string
SIDE = 30  # bytes that variants must share beside the anchor, on one side at least
WORD = 8  # suffixes are sorted as sequences of words of this many bytes
SHARED_WORDS = LENGTH // WORD - 1  # whole words inside a string, wherever it starts
SLICE = 1 << 18  # positions hashed at once: arrays of this length stay in cache
BATCH = 4 << 20  # bytes of text within which identical blocks are collapsed before the shuffle
SYMBOLS = 6_000  # words sorted at once, unless one group has more
CROWD = 4_000  # blocks of one anchor from which on it is crowded
SAMPLE = 10_000  # documents searched for common anchors
COMMON = 100  # blocks in the sample that make an anchor common
SHARES = 256  # tasks to which the blocks of a common anchor are dealt
REPEAT, STRING = -1, -2  # in place of ``lead``: ranges known to be repeats, and single strings of crowded anchors

BLOCKS = "anchor bigint, content bigint, doc bigint, start int, n int, lead smallint"

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _blocks(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of concatenated documents: anchor hash, block hash, first start, starts, bytes before the anchor.

    ``ends`` holds, in ascending order, where each document ends in ``data``.
    """
    up = _powers(_BASE, SLICE + LENGTH)
    down = _powers(pow(_BASE, -1, 2**64), SLICE + LENGTH)
    low = np.uint64(0xFFFFFFFF)
    place = np.arange(SLICE + LENGTH, dtype=np.uint64)
    for at in range(0, max(len(data) - LENGTH + 1, 0), SLICE):
        part = data[at : at + SLICE + LENGTH - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * up[: len(part)], out=sums[1:])
        piece = _mixed((sums[PIECE:] - sums[:-PIECE]) * down[: len(part) - PIECE + 1])
        least = (piece & ~low) | place[: len(piece)]
        span = 1
        while span < WINDOW:
            step = min(span, WINDOW - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        owner = (least & low).astype(np.int64)
        end = ends[np.searchsorted(ends, at, side="right") :]
        whole = np.ones(len(owner), bool)  # False where a string would run into the next document
        for e in end[: np.searchsorted(end, at + len(part))].tolist():
            whole[max(e - at - LENGTH + 1, 0) : max(e - at, 0)] = False
        starts = np.flatnonzero(whole)
        if not len(starts):
            continue
        new = np.flatnonzero((np.diff(owner[starts]) != 0) | (np.diff(starts) != 1)) + 1
        first = starts[np.r_[0, new]]
        last = starts[np.r_[new - 1, len(starts) - 1]]
        anchor = owner[first]
        lead = anchor - first
        content = _mixed((sums[last + LENGTH] - sums[first]) * down[first])
        yield piece[anchor], content ^ _mixed(lead.astype(np.uint64) + np.uint64(1)), first + at, last - first + 1, lead


def _runs(doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of starts sorted by document and start, with adjacent ones joined."""
    if not len(doc):
        return doc, start, n
    new = np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + n[:-1])]
    first = np.flatnonzero(new)
    return doc[first], start[first], np.add.reduceat(n, first)


def _find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order = np.argsort(batch.column(0).to_numpy(), kind="stable")
        ids = batch.column(0).to_numpy()[order]
        texts = batch.column(1).cast(pa.binary())
        i = 0
        while i < len(order):
            held, size = [], 0
            while i < len(order) and size < BATCH:
                held.append(texts[int(order[i])].as_py())
                size += len(held[-1])
                i += 1
            ends = np.cumsum([len(x) for x in held])
            found = list(_blocks(np.frombuffer(b"".join(held), np.uint8), ends))
            if not found:
                continue
            anchor, content, start, n, lead = (np.concatenate(x) for x in zip(*found))
            which = np.searchsorted(ends, start, side="right")
            doc = ids[i - len(held) : i][which]
            start = start - np.r_[0, ends][which]
            # Identical blocks of this batch: all but the first are repeats already.
            by = np.lexsort((np.arange(len(anchor)), content, anchor))
            again = np.zeros(len(anchor), bool)
            again[by[1:]] = (
                (anchor[by[1:]] == anchor[by[:-1]])
                & (content[by[1:]] == content[by[:-1]])
                & ~((doc[by[1:]] == doc[by[:-1]]) & (start[by[1:]] == start[by[:-1]]))
            )
            known = _runs(doc[again], start[again], n[again])
            one = ~again
            spread = _mixed(known[0].astype(np.uint64) * np.uint64(_BASE) + known[1].astype(np.uint64))
            yield pa.record_batch(
                [
                    pa.array(np.r_[anchor[one], spread].view(np.int64)),
                    pa.array(np.r_[content[one].view(np.int64), np.zeros(len(spread), np.int64)]),
                    pa.array(np.r_[doc[one], known[0]]),
                    pa.array(np.r_[start[one], known[1]].astype(np.int32)),
                    pa.array(np.r_[n[one], known[2]].astype(np.int32)),
                    pa.array(np.r_[lead[one], np.full(len(spread), -1)].astype(np.int16)),
                ],
                names=["anchor", "content", "doc", "start", "n", "lead"],
            )


def _deal_strings(blocks: list[tuple[int, int, int, int, bytes]]) -> Iterator[tuple]:
    """Repeats among blocks (document, start, strings, lead, bytes), and their other strings by content, as rows of ``_cut_variants``."""
    doc, start, n, lead = (np.array(c, np.int64) for c in list(zip(*blocks))[:4])
    d, p = repeated_starts(doc, start, n, lead, [b[4] for b in blocks])
    again = set(zip(d.tolist(), p.tolist()))
    for at, first, count in zip(*(x.tolist() for x in _runs(d, p, np.ones(len(d), np.int64)))):
        yield hash((at, first)), at, first, count, REPEAT, None
    for at, first, count, _, text in blocks:
        for i in range(count):
            if (at, first + i) not in again:
                digest = hashlib.blake2b(text[i : i + LENGTH], digest_size=16).digest()
                yield int.from_bytes(digest[:8], "little", signed=True), at, first + i, 1, STRING, digest[8:]


def _cut_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted blocks, keyed by the anchor and the ``SIDE`` bytes to one side of it; crowded ones as strings."""
    most = SYMBOLS * WORD // LENGTH
    for batch in batches:
        out: list[tuple] = []
        crowded: list[tuple[int, int, int, int, bytes]] = []
        for doc, text, wanted in zip(*(c.to_pylist() for c in (batch["doc"], batch["text"].cast(pa.binary()), batch["wanted"]))):
            for w in wanted:
                start, end, anchor = w["start"], w["start"] + w["n"], w["start"] + w["lead"]
                if w["crowded"]:
                    crowded.append((doc, start, w["n"], w["lead"], text[start : end + LENGTH - 1]))
                    continue
                middle = min(max(anchor - SIDE, start), end)
                for lo, hi, core in (
                    (start, middle, text[anchor - SIDE : anchor + PIECE]),
                    (middle, end, text[anchor : anchor + PIECE + SIDE]),
                ):
                    if lo < hi:
                        key = hashlib.blake2b(core, digest_size=8, salt=b"left" if hi == middle else b"right").digest()
                        out.append((int.from_bytes(key, "little", signed=True), doc, lo, hi - lo, anchor - lo, text[lo : hi + LENGTH - 1]))
        for i in range(0, len(crowded), most):
            out += _deal_strings(crowded[i : i + most])
        if out:
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int16(), pa.binary())
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["key", "doc", "start", "n", "lead", "bytes"]
            )


def repeated_starts(
    doc: np.ndarray, start: np.ndarray, n: np.ndarray, lead: np.ndarray, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Documents and positions of the strings that occur earlier among these blocks.

    Block ``i`` is ``texts[i]``, found at ``start[i]`` of ``doc[i]``; ``n[i]`` strings
    start in it, and its anchor lies ``lead[i]`` bytes in. Equal strings lie alike
    around their anchors, so suffixes are sorted as words counted from the anchor;
    the bytes before the first and after the last shared word are compared after.
    """
    raw = np.frombuffer(b"".join(texts) + bytes(WORD), np.uint8)
    size = np.array([len(t) for t in texts])
    at = np.cumsum(size) - size
    grid = lead % WORD
    words = (size - grid) // WORD
    first = np.cumsum(words + 1) - words - 1  # in the sorted text, which has a separator after each block
    block = np.repeat(np.arange(len(texts)), words)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(words) - words, words)
    every = np.ndarray((len(raw) - WORD + 1,), np.dtype("<u8"), raw.tobytes(), strides=(1,))
    symbols = np.zeros(len(block) + len(texts), np.int64)
    symbols[first[block] + nth] = np.unique(every[(at + grid)[block] + nth * WORD], return_inverse=True)[1] + 1

    order = np.array(suffix_array(symbols.tolist()))
    room = np.zeros(len(symbols), np.int64)
    room[first[block] + nth] = words[block] - nth
    order = order[room[order] >= SHARED_WORDS]
    differ = np.zeros(len(order) - 1, bool)
    for k in range(SHARED_WORDS):
        differ |= symbols[order[1:] + k] != symbols[order[:-1] + k]
    shared = np.full(len(symbols), -1)
    shared[order] = np.r_[0, np.cumsum(differ)]

    owner = np.repeat(np.arange(len(texts)), n)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    head = (grid[owner] - offset) % WORD
    group = shared[first[owner] + (offset + head - grid[owner]) // WORD]
    keep = np.bincount(group)[group] > 1
    owner, offset, head, group = owner[keep], offset[keep], head[keep], group[keep]
    ends = np.arange(LENGTH - SHARED_WORDS * WORD)
    place = (at[owner] + offset)[:, None] + np.where(ends < head[:, None], ends, ends + SHARED_WORDS * WORD)
    rest = np.zeros((len(owner), 16), np.uint8)
    rest[:, : len(ends)] = raw[place]
    rest = rest.view(np.uint64)
    d, p = doc[owner], start[owner] + offset
    by = np.lexsort((p, d, rest[:, 0], rest[:, 1], head, group))
    same = np.ones(max(len(by) - 1, 0), bool)
    for column in (group, head, rest[:, 0], rest[:, 1]):
        same &= column[by[1:]] == column[by[:-1]]
    lead_row = np.maximum.accumulate(np.where(np.r_[True, ~same], np.arange(len(by)), 0)) if len(by) else by
    earliest = by[lead_row]
    again = (d[by] != d[earliest]) | (p[by] != p[earliest])
    d, p = d[by][again], p[by][again]
    by = np.lexsort((p, d))
    return d[by], p[by]


def _judge_strings(rows: pa.Table) -> pa.RecordBatch:
    """Repeats among rows that hold no block: those known before, and all but the earliest of equal strings."""
    key, doc, start, n, lead = (rows[c].to_numpy() for c in ("key", "doc", "start", "n", "lead"))
    rest = np.frombuffer(b"".join(b or bytes(8) for b in rows["bytes"].to_pylist()), np.int64)
    by = np.lexsort((start, doc, rest, key, lead))
    key, doc, start, n, lead, rest = (c[by] for c in (key, doc, start, n, lead, rest))
    new = np.r_[True, (key[1:] != key[:-1]) | (rest[1:] != rest[:-1]) | (lead[1:] != lead[:-1])]
    earliest = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    again = (lead == REPEAT) | (doc != doc[earliest]) | (start != start[earliest])
    return pa.record_batch([pa.array(doc[again]), pa.array(start[again]), pa.array(n[again])], names=["doc", "start", "n"])


def _sort_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among blocks that arrive sorted by key; groups of one key are sorted together."""

    def sort(rows: pa.Table) -> pa.RecordBatch:
        doc, start, n, lead = (rows[c].to_numpy() for c in ("doc", "start", "n", "lead"))
        d, p = repeated_starts(doc, start.astype(np.int64), n, lead.astype(np.int64), rows["bytes"].to_pylist())
        d, p, count = _runs(d, p, np.ones(len(d), np.int64))
        return pa.record_batch([pa.array(d), pa.array(p.astype(np.int32)), pa.array(count.astype(np.int32))], names=["doc", "start", "n"])

    def pieces(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        whole = rows["lead"].to_numpy() >= 0
        if not whole.all():
            yield _judge_strings(rows.filter(pa.array(~whole)))
            rows = rows.filter(pa.array(whole))
        key = rows["key"].to_numpy()
        bounds = np.r_[0, np.flatnonzero(key[1:] != key[:-1]) + 1, len(key)]
        several = np.diff(bounds) > 1
        rows = rows.filter(pa.array(np.repeat(several, np.diff(bounds))))
        bounds = np.r_[0, np.cumsum(np.diff(bounds)[several])]
        most = SYMBOLS * WORD // LENGTH
        i = 0
        while i < len(bounds) - 1:
            j = max(int(np.searchsorted(bounds, bounds[i] + most, side="right")) - 1, i + 1)
            yield sort(rows.slice(bounds[i], bounds[j] - bounds[i]).combine_chunks())
            i = j

    gc.disable()  # suffix sorting makes many small lists and no cycles
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch["key"].to_numpy()
        cut = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
        if cut or (held and held[-1]["key"][0].as_py() != key[0]):
            held.append(batch.slice(0, cut))
            yield from pieces(pa.Table.from_batches(held))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield from pieces(pa.Table.from_batches(held))
    gc.enable()


def _common_anchors(texts: DataFrame, docs: int) -> list[int]:
    """Anchors of very many documents, from a sample. They decide how the work is dealt out, not what is found."""
    some = texts.where(F.pmod(F.xxhash64("doc"), F.lit(max(docs // SAMPLE, 1))) == 0)
    counts = some.mapInArrow(_find_blocks, BLOCKS).where("lead >= 0").groupBy("anchor").count()
    return [r.anchor for r in counts.where(F.col("count") >= COMMON).collect()]


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where repeated strings start: ``doc``, ``start``, ``n`` (that many starts in a row), as bytes of the UTF-8 text.

    Rows without id or text take no part. Rows with the same id count as one document.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text")).where(
        F.col("doc").isNotNull() & (F.octet_length("text") >= LENGTH)
    )
    parts = partitions(docs)
    common = F.col("anchor").isin(_common_anchors(texts, docs.count()))
    # Identical blocks of a common anchor meet in one of several tasks.
    blocks = texts.mapInArrow(_find_blocks, BLOCKS).withColumn("share", F.when(common, F.pmod("content", F.lit(SHARES))).otherwise(F.lit(-1)))
    group = Window.partitionBy("anchor", "share").orderBy("content", "doc", "start")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.lag(F.struct("content", "doc", "start")).over(group)
    judged = saved(
        blocks.select(
            "*",
            before.alias("before"),
            ((F.col("share") >= 0) | (F.min("content").over(whole) != F.max("content").over(whole))).alias("varies"),
            ((F.col("share") >= 0) | (F.count(F.lit(1)).over(whole) > CROWD)).alias("crowded"),
        )
        .withColumn("known", (F.col("lead") < 0) | F.coalesce(
            (F.col("before.content") == F.col("content"))
            & ((F.col("before.doc") != F.col("doc")) | (F.col("before.start") != F.col("start"))),
            F.lit(False),
        ))
        .where("known or varies")
        .select("doc", "start", "n", "lead", "known", "crowded"),
        "repeated_text",
    )
    wanted = judged.where("not known").groupBy("doc").agg(F.collect_set(F.struct("start", "n", "lead", "crowded")).alias("wanted"))
    found = (
        texts.join(wanted, "doc")
        .select("doc", "text", "wanted")
        .mapInArrow(_cut_variants, "key bigint, doc bigint, start int, n int, lead smallint, bytes binary")
        .repartition(parts, "key")
        .sortWithinPartitions("key", "doc", "start")
        .mapInArrow(_sort_variants, "doc bigint, start int, n int")
    )
    return judged.where("known").select("doc", "start", "n").unionByName(found)


def _remaining(text: bytes, starts: np.ndarray, counts: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes removed, runs of removed bytes, and the bytes kept, given where repeated strings start."""
    data = np.frombuffer(text, np.uint8)
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, np.minimum(starts, len(data)), 1)
    np.add.at(change, np.minimum(starts + counts + LENGTH - 1, len(data)), -1)
    gone = np.cumsum(change[:-1]) > 0
    return int(gone.sum()), int(np.count_nonzero(np.diff(np.r_[False, gone].view(np.int8)) == 1)), data[~gone].tobytes()


def _each_cut(text: pa.Array, starts: pa.Array, counts: pa.Array) -> Iterator[tuple[int, int, bytes] | None]:
    for t, s, n in zip(text.cast(pa.binary()), starts, counts):
        yield _remaining(t.as_py(), s.values.to_numpy(), n.values.to_numpy()) if t.is_valid and s.is_valid else None


def _cut(text: pa.Array, starts: pa.Array, counts: pa.Array) -> pa.Array:
    kind = pa.struct([("removed", pa.int64()), ("spans", pa.int64()), ("kept", pa.binary())])
    return pa.array([c and dict(zip(("removed", "spans", "kept"), c)) for c in _each_cut(text, starts, counts)], kind)


def _cut_text(text: pa.Array, starts: pa.Array, counts: pa.Array) -> pa.Array:
    return pa.array([c and c[2].decode("utf-8", "ignore") for c in _each_cut(text, starts, counts)], pa.string())


def _with_ranges(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with the repeated ranges of each document as the lists ``__starts`` and ``__counts``, null if none."""
    ranges = repeated_ranges(docs, id_col, text_col).groupBy(F.col("doc").alias("__doc")).agg(
        F.collect_list("start").alias("__starts"), F.collect_list("n").alias("__counts")
    )
    return docs.join(ranges, F.col(id_col).cast("bigint") == F.col("__doc"), "left").drop("__doc")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``repeats``: bytes removed, runs of removed bytes, and the bytes kept.

    ``repeats`` is a struct of ``removed``, ``spans`` and ``kept`` (binary, as a cut may
    fall inside a character). Every row stays, in any order. A null text counts as
    empty, a row without id keeps its whole text, and rows with the same id count as
    one document, cut alike. A column of ``docs`` named ``repeats`` is replaced.
    """
    cut = F.arrow_udf(_cut, "struct<removed: bigint, spans: bigint, kept: binary>")
    text = F.when(F.col("__starts").isNotNull(), F.col(text_col))
    whole = F.struct(
        F.lit(0).cast("bigint").alias("removed"),
        F.lit(0).cast("bigint").alias("spans"),
        F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("kept"),
    )
    found = _with_ranges(docs, id_col, text_col)
    return found.withColumn("repeats", F.coalesce(cut(text, "__starts", "__counts"), whole)).drop("__starts", "__counts")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text; a character that a cut splits goes with it. Null texts stay null."""
    cut = F.arrow_udf(_cut_text, "string")
    text = F.when(F.col("__starts").isNotNull(), F.col(text_col))
    found = _with_ranges(docs, id_col, text_col)
    return found.withColumn(text_col, F.coalesce(cut(text, "__starts", "__counts"), text_col)).select(docs.columns)
