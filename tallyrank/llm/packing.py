"""Packing of documents into training sequences by multiway number partitioning.

Documents are cut into pieces, and the pieces of a batch are shared out over as few
sequences as hold them. The pieces start as partial partitions with one filled
sequence each; the two partitions with the greatest imbalance are merged, fullest sequence on
emptiest, until one is left. Its sequences are nearly equal in length. Where one
exceeds the capacity, the partition is made again with one more sequence.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.tokens import by_bytes, definition, encoder

CAPACITY = 2048
GROUP = 4 << 20  # bytes of text packed together
PIECES = 4  # a document's rest is cut at multiples of CAPACITY / PIECES


def balanced(sizes: np.ndarray, bins: int) -> tuple[np.ndarray, int]:
    """A bin for each size, with nearly equal sums, and the greatest sum (largest differencing method)."""
    sums = [np.array([s]) for s in sizes.tolist()]
    nodes = [np.array([i]) for i in range(len(sizes))]
    merged: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    total = len(sizes)
    heap = [(-int(s), i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        if len(sums[a]) < len(sums[b]):
            a, b = b, a
        # Both are in descending order; only filled bins are listed.
        both = max(len(sums[a]) + len(sums[b]) - bins, 0)
        alone = len(sums[b]) - both
        s, n = sums[a], nodes[a]
        if both:
            s, n = s.copy(), n.copy()
            s[len(s) - both :] += sums[b][:both][::-1]
            new = np.arange(total, total + both)
            merged.append((new, n[len(n) - both :].copy(), nodes[b][:both][::-1]))
            n[len(n) - both :] = new
            total += both
        s, n = np.r_[s, sums[b][len(sums[b]) - alone :]], np.r_[n, nodes[b][len(sums[b]) - alone :]]
        order = np.argsort(-s, kind="stable")
        sums[a], nodes[a] = s[order], n[order]
        spread = sums[a][0] - (sums[a][-1] if len(s) == bins else 0)
        heapq.heappush(heap, (-int(spread), a))
    where = np.zeros(total, np.int64)
    last = heap[0][1]
    where[nodes[last]] = np.arange(len(nodes[last]))
    for new, left, right in reversed(merged):
        where[left] = where[new]
        where[right] = where[new]
    return where[: len(sizes)], int(sums[last][0])


def share_out(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """A sequence for each piece so that none exceeds the capacity."""
    bins = max(-(-int(sizes.sum()) // capacity), 1)
    while True:
        where, most = balanced(sizes, bins)
        if most <= capacity:
            return where
        bins += 1


def _pieces(length: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and size of all pieces: full sequences first, then what is left in smaller cuts."""
    step = max(capacity // PIECES, 1)
    full = length // capacity
    rest = -(-(length - full * capacity) // step)
    count = full + rest
    doc = np.repeat(np.arange(len(length)), count)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    start = np.where(nth < full[doc], nth * capacity, full[doc] * capacity + (nth - full[doc]) * step)
    size = np.where(nth < full[doc], capacity, np.minimum(length[doc] - start, step))
    return doc, start, size


def packed(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = 1,
    with_ids: bool = False,
) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``capacity`` tokens.

    Columns: the id column, ``start`` and ``length`` of the piece in its document's
    tokens, ``ids_crc32`` of its token ids as little-endian 32-bit integers,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and with ``with_ids`` the
    ``ids``. Each document ends with the token ``end_id``; a null text has that token only. Neighbouring
    pieces of a document that meet in a sequence are one piece. Documents are packed in
    batches where they are read, so nothing is shuffled.
    """
    tokenizer = definition(tokenizer_path)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for group in by_bytes((t.as_py() for t in batch.column(1).cast(pa.binary())), GROUP):
                ids = [np.r_[x, np.uint32(end_id)].astype("<u4") for part in by_bytes(group) for x in own.encode(part)]
                length = np.array([len(x) for x in ids])
                doc, start, size = _pieces(length, capacity)
                where = np.zeros(len(doc), np.int64)
                full = size == capacity
                where[~full] = share_out(size[~full], capacity) if (~full).any() else 0
                where[full] = np.arange(full.sum()) + (where[~full].max() + 1 if (~full).any() else 0)
                order = np.lexsort((start, doc, where))
                doc, start, size, where = doc[order], start[order], size[order], where[order]
                new = np.r_[True, (where[1:] != where[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != (start + size)[:-1])]
                size = np.add.reduceat(size, np.flatnonzero(new))
                doc, start, where = doc[new], start[new], where[new]
                before = np.cumsum(size) - size
                offset = before - before[np.searchsorted(where, where)]
                parts = [ids[d][s : s + n] for d, s, n in zip(doc.tolist(), start.tolist(), size.tolist())]
                columns = [
                    batch.column(0).take(pa.array(doc + at)),
                    start,
                    size,
                    np.array([zlib.crc32(p) for p in parts], np.int64),
                    length[doc],
                    sequence + where,
                    offset,
                ]
                names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
                if with_ids:
                    columns.append(pa.array(parts, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)
                sequence += int(where.max()) + 1
                at += len(group)

    return docs.select(F.col(id_col), F.col(text_col).alias("__text")).mapInArrow(pack, schema + ", ids array<int>" * with_ids)
