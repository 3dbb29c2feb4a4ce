"""Groups of near-duplicate documents: a Jaccard join on word shingles, with every link checked exactly.

Two documents link when their sets of word shingles overlap by at least a given
percentage of their union. The join finds the groups without comparing
all documents, or all copies within a group:

* Sets are put into *size bands*. Sets whose bands are neither equal nor neighbours cannot link.
* Within a band, sets that share several least hashes of their shingles meet in a *tile*. There are so many
  tiles that a pair that links is missed by all of them about once in 10^9 times.
* The members of a tile are compared with its *pivot*, the member with the
  smallest id. Bitmaps of hashed shingles bound the overlap from above by a bit count;
  only pairs that pass are intersected exactly.
* Members that do not link with their pivot may still link with one another. Few of them
  are compared directly, which the distances to the pivot narrow down. Where they are many, as with
  pages that share a template, they are dealt to finer tiles, whose members share more least hashes.

Links end in stars and pairs, from which the groups follow as connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.scratch import partitions, saved
from tallyrank.llm.shingles import in_batches, mixed, shingle_sets
from tallyrank.operators.components import connected_components

BITS = 1024  # of a bitmap signature
ROWS = (5, 10)  # least hashes that the members of a tile share, at first and in finer tiles
FEW = 500  # members beside a pivot that are compared directly
MARKS = 1 << 26  # bits of the table of documents with a candidate; 8 MB at most
MISSED = 1e-9  # probability that two sets that just link meet in no tile; it falls fast with their overlap


def _band(n: int, percent: int) -> int:
    return int(math.log(n) / -math.log(percent / 100) + 1e-9) if percent < 100 else n


@lru_cache(maxsize=None)
def _seeds(percent: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Random numbers for the least hashes; enough of them that a link is missed with a probability below ``MISSED``."""
    tiles = math.ceil(math.log(MISSED) / math.log1p(-((min(percent, 99) / 100) ** rows)))
    draw = np.random.default_rng(percent).integers(0, 2**64, (2, tiles * rows), dtype=np.uint64)
    return draw[0], draw[1] | np.uint64(1)


def _tile_keys(values: np.ndarray, percent: int, shared: int) -> np.ndarray:
    """Keys of the tiles of one set of shingles, in its own size band and the next one."""
    flip, factor = _seeds(percent, shared)
    least = np.full(len(flip), 2**64 - 1, np.uint64)
    for at in range(0, len(values), 256):
        np.minimum(least, ((values[at : at + 256, None] ^ flip) * factor).min(0), out=least)
    rows = np.zeros(len(flip) // shared, np.uint64)
    for column in least.reshape(-1, shared).T:
        rows = mixed(rows + column)
    rows += np.arange(len(rows), dtype=np.uint64)
    band = _band(len(values), percent)
    return np.concatenate([mixed(rows ^ mixed(np.array([b], np.uint64))) for b in (band, band + 1)])


def _find_tiles(words: int, percent: int, shared: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            seen: set[bytes] = set()
            texts = batch.column(1).cast(pa.binary())
            for first, group in in_batches(t.as_py() for t in texts):
                keys, sizes, names = [], [], []
                for values in shingle_sets(group, words):
                    n = np.uint64(len(values))
                    sizes.append(len(values))
                    names.append(np.array([values.sum(), mixed(values ^ n).sum()], np.uint64).tobytes())
                    # Equal sets are grouped by name; one of them is enough in the tiles.
                    new = sizes[-1] and names[-1] not in seen
                    keys.append(_tile_keys(values, percent, shared) if new else values[:0])
                    seen.add(names[-1])
                own = ids[first : first + len(group)]
                key = np.concatenate(keys)
                doc = np.repeat(own, [len(k) for k in keys])
                for row in (
                    [mixed(own.view(np.uint64)).view(np.int64), own, np.array(sizes, np.int32), names],
                    [key.view(np.int64), doc, np.full(len(key), -1, np.int32), pa.nulls(len(key), pa.binary())],
                ):
                    yield pa.record_batch([pa.array(c) for c in row], names=["key", "doc", "n", "whole"])

    return find


def _pair_with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and document: each tile's members with its first one, and the rows on whole sets."""
    last_key, pivot = None, None
    for batch in batches:
        n = batch["n"].to_numpy()
        whole = batch.filter(pa.array(n >= 0))
        key, doc = batch["key"].to_numpy()[n < 0], batch["doc"].to_numpy()[n < 0]
        pairs = np.zeros((0, 2), np.int64)
        if len(key):
            new = np.r_[key[0] != last_key, key[1:] != key[:-1]]
            at = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            first = np.where(at >= 0, doc[at], pivot if pivot is not None else 0)
            last_key, pivot = key[-1], first[-1]
            pairs = np.stack([first, doc], 1)[first != doc]
            if len(pairs):
                pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
                pairs = pairs[np.r_[True, (pairs[1:] != pairs[:-1]).any(1)]]
        yield pa.record_batch(
            [
                pa.concat_arrays([whole["doc"], pa.array(pairs[:, 1])]),
                pa.concat_arrays([pa.nulls(len(whole), pa.int64()), pa.array(pairs[:, 0])]),
                pa.concat_arrays([whole["n"], pa.nulls(len(pairs), pa.int32())]),
                pa.concat_arrays([whole["whole"], pa.nulls(len(pairs), pa.binary())]),
            ],
            names=["doc", "pivot", "n", "whole"],
        )


def bitmap(values: np.ndarray) -> int:
    """A signature of a set: bit h mod ``BITS`` is set for each shingle hash h."""
    flags = np.zeros(BITS, np.uint8)
    flags[(values & np.uint64(BITS - 1)).astype(np.int64)] = 1
    return int.from_bytes(np.packbits(flags).tobytes(), "big")


class Shingled:
    """A set of shingles with its signature."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.bits = bitmap(values)
        self.count = self.bits.bit_count()

    def most_shared(self, other: Shingled) -> int:
        """An upper bound on the overlap: each bit set on one side only is a shingle the other side lacks."""
        common = (self.bits & other.bits).bit_count()
        return min(len(self.values) - (self.count - common), len(other.values) - (other.count - common))

    def shared(self, other: Shingled) -> int:
        place = np.searchsorted(self.values, other.values)
        place[place == len(self.values)] = 0
        return int(np.count_nonzero(self.values[place] == other.values))


def overlap(a: Shingled, b: Shingled, percent: int) -> int:
    """Shingles that two sets share, or -1 if the signatures show that they cannot link."""
    total = len(a.values) + len(b.values)
    if (100 + percent) * a.most_shared(b) < percent * total:
        return -1
    return a.shared(b)


def links(a: Shingled, b: Shingled, shared: int, percent: int) -> bool:
    return shared >= 0 and 100 * shared >= percent * (len(a.values) + len(b.values) - shared)


def _check_pivots(words: int, percent: int):
    """Whether member and pivot link, and their exact distance, 1 - shared / union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_id, pivot = None, None
        for batch in batches:
            ids = batch["pivot"].to_pylist()
            linked, distance = [], []
            for first, group in in_batches(t.as_py() for t in batch["text"].cast(pa.binary())):
                for i, values in enumerate(shingle_sets(group, words), first):
                    if ids[i] != pivot_id:
                        pivot_id = ids[i]
                        text = batch["pivot_text"][i].cast(pa.binary()).as_py()
                        pivot = Shingled(next(shingle_sets([text], words)))
                    member = Shingled(values)
                    shared = overlap(member, pivot, percent)
                    linked.append(links(member, pivot, shared, percent))
                    shared = member.shared(pivot) if shared < 0 else shared
                    distance.append(1 - shared / (len(values) + len(pivot.values) - shared))
            yield pa.record_batch(
                [batch["doc"], batch["pivot"], pa.array(linked, pa.bool_()), pa.array(distance, pa.float64())],
                names=["doc", "pivot", "linked", "distance"],
            )

    return check


def _check_rest(words: int, percent: int):
    """Links among the members of a pivot's tiles of which one at least does not link with the pivot."""
    reach = 1 - percent / 100 + 1e-9

    def check(keys: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("linked", "ascending"), ("distance", "ascending"), ("doc", "ascending")])
        doc, linked, far = rows["doc"].to_numpy(), rows["linked"].to_numpy(), rows["distance"].to_numpy()
        texts = rows["text"].cast(pa.binary())
        sets: list[Shingled] = []
        for _, group in in_batches(t.as_py() for t in texts):
            sets += [Shingled(values) for values in shingle_sets(group, words)]
        root = np.arange(len(doc))
        root[linked] = len(doc)  # these are one group already, through the pivot
        found = []
        for i in np.flatnonzero(~linked).tolist():
            # Jaccard distance obeys the triangle inequality, so linked sets are about equally far from the pivot.
            near = np.flatnonzero((np.abs(far - far[i]) <= reach) & (linked | (np.arange(len(doc)) > i)))
            for j in near.tolist():
                if root[i] != root[j] and links(sets[i], sets[j], overlap(sets[i], sets[j], percent), percent):
                    found.append((doc[i], doc[j]))
                    root[root == root[i]] = root[j]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"src": pa.array(a, pa.int64()), "dst": pa.array(b, pa.int64())})

    return check


def _tiles(texts: DataFrame, words: int, percent: int, shared: int) -> DataFrame:
    """Members of tiles with their pivots, and each document's number of shingles and the name of its set."""
    return saved(
        texts.mapInArrow(_find_tiles(words, percent, shared), "key bigint, doc bigint, n int, whole binary")
        .repartition(partitions(texts), "key")
        .sortWithinPartitions("key", "doc")
        .mapInArrow(_pair_with_pivots, "doc bigint, pivot bigint, n int, whole binary"),
        "shingle_tiles",
    )


def _marked(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """``texts`` of the ids in ``docs``, and few others, found without a shuffle.

    The ids set bits in a table of fixed size, which is broadcast. The more documents there are, the
    more of the others stay.
    """
    place = F.pmod(F.xxhash64("doc"), F.lit(MARKS))
    table = docs.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = texts.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(table), "bucket")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(texts.columns)


def _compare(texts: DataFrame, pairs: DataFrame, words: int, percent: int, last: bool) -> tuple[DataFrame, DataFrame | None]:
    """Links (``src``, ``dst``) found through ``pairs`` of members and pivots, and the texts that finer tiles have to compare."""
    paired = saved(pairs.select("doc").unionByName(pairs.select(F.col("pivot").alias("doc"))).distinct(), "shingle_paired")
    texts = saved(_marked(texts, paired).join(paired, "doc", "left_semi"), "shingle_texts")
    checked = saved(
        pairs.join(texts, "doc")
        .join(texts.select(F.col("doc").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
        .select("doc", "pivot", "text", "pivot_text")
        .mapInArrow(_check_pivots(words, percent), "doc bigint, pivot bigint, linked boolean, distance double"),
        "shingle_pairs",
    )
    reach = 1 - percent / 100 + 1e-9
    apart = checked.where("not linked").groupBy("pivot").agg(F.min("distance").alias("nearest"))
    rest = checked.join(apart, "pivot").where(~F.col("linked") | (F.col("distance") >= F.col("nearest") - reach))
    rest = saved(rest.select("doc", "pivot", "linked", "distance"), "shingle_rest")
    sizes = saved(rest.groupBy("pivot").count().where("count > 1"), "shingle_rest_sizes")
    many = sizes.where(F.lit(False) if last else F.col("count") > FEW).select("pivot")
    few = rest.join(sizes.join(many, "pivot", "left_anti"), "pivot").join(texts, "doc")
    few = few.groupBy("pivot").applyInArrow(_check_rest(words, percent), "src bigint, dst bigint")
    links = checked.where("linked").select(F.col("doc").alias("src"), F.col("pivot").alias("dst")).unionByName(few)
    if many.isEmpty():
        return links, None
    return links, saved(texts.join(rest.join(many, "pivot").select("doc").distinct(), "doc", "left_semi"), "shingle_many")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``doc``, ``n`` (distinct shingles) and ``component`` (least id reachable by links) for each id in ``docs``.

    Texts of less than ``words`` words count as one shingle; those without words, null
    texts included, link with nothing. Rows without id are left out. Rows that share
    an id count as one document, whose text is then that of any one of them.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    rows = _tiles(texts, words, percent, ROWS[0])
    sets = rows.where("n is not null").groupBy("doc").agg(F.max(F.struct("n", "whole")).alias("set")).select("doc", "set.*")
    first = sets.where("n > 0").groupBy("whole").agg(F.min("doc").alias("first"))
    equal = saved(sets.join(first, "whole", "left").select("doc", "n", F.coalesce("first", "doc").alias("first")), "equal_sets")
    lead = equal.where("first <> doc").select("doc", "first")
    pairs = saved(
        rows.where("pivot is not null")
        .select("doc", "pivot")
        .distinct()
        .join(lead, "doc", "left")
        .select(F.coalesce("first", "doc").alias("doc"), "pivot")
        .join(lead.withColumnRenamed("doc", "pivot"), "pivot", "left")
        .select("doc", F.coalesce("first", "pivot").alias("pivot"))
        .where("doc <> pivot")
        .distinct(),
        "shingle_candidates",
    )
    edges, many = _compare(texts, pairs, words, percent, last=False)
    if many is not None:
        finer = saved(_tiles(many, words, percent, ROWS[1]).where("pivot is not null").select("doc", "pivot").distinct(), "shingle_candidates")
        edges = edges.unionByName(_compare(many, finer, words, percent, last=True)[0])
    groups = connected_components(edges)
    return (
        equal.join(groups, equal["first"] == groups["node"], "left")
        .select("doc", "n", F.coalesce("component", "first").alias("component"))
    )
