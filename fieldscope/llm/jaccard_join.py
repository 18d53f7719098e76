"""Exact Jaccard similarity grouping of texts through PartEnum signatures.

A text is its set of distinct word shingles, and two texts link when their
sets' Jaccard similarity reaches the threshold. The hash range of shingles is
cut into more parts than two linked sets of one size band can differ in, so
some parts hold the same shingles in both. A part's content is a signature:
texts that share none cannot link. Small sets, and all sets at low thresholds,
use the finest parts, of one shingle each. Texts that share one are compared first by
parity sketches, which can only understate how much two sets differ, and then
by their whole sets.

Rows to expect: a null or empty text, or one without words, has no shingles
and links with nothing. Repeated rows and equal texts are one class from the
start, whatever their ids. No link is lost to a limit: linked sets share more
signatures than each passes over, and all pass over the most crowded first, so
the least crowded one they share always remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldscope.llm.components import connected_components
from fieldscope.llm.words import SPACES, WordHasher, class_table, mix, shingle_sets, split_words, text_blocks
from fieldscope.session import stage_table

# Sets up to this size give each shingle as a signature: their parts could be empty.
SINGLES = 16
# So do all sets below this threshold. Their parts would hold about two shingles
# each, so larger parts save no signatures, and parts of one shingle let a set
# pass over far more of its crowded ones.
COARSE_PARTS_FROM = 0.85
BAND_RATIO = 1.8
# Words of 64 bits in the short sketch that travels with a class's signatures.
MARK_WORDS = 8
_FLUSH = 2_000_000


def size_bands(largest: int) -> np.ndarray:
    """Smallest set size of each band above the single-shingle sizes, past ``largest``."""
    lows = [SINGLES + 1]
    while lows[-1] <= largest * 2:
        lows.append(int(lows[-1] * BAND_RATIO) + 1)
    return np.array(lows)


def largest_difference(highs: np.ndarray, threshold: float) -> np.ndarray:
    """In how many shingles two linked sets of at most ``highs`` shingles can differ."""
    return np.floor(2 * highs * (1 - threshold) / (1 + threshold) + 1e-9).astype(np.int64)


def spare_parts(highs: np.ndarray, threshold: float) -> np.ndarray:
    """How many parts a band has beyond those that two linked sets can differ in, less one."""
    return largest_difference(highs, threshold) // 3 + 4


def set_classes(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One hash per set, equal for equal sets; 0 for the empty set."""
    out = np.zeros(len(bounds) - 1, np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = mix(np.add.reduceat(mix(values + np.uint64(1)), bounds[full]) + np.diff(bounds)[full].astype(np.uint64))
    return out


def signatures(values: np.ndarray, bounds: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of every set, the set each belongs to, and how many each set can spare.

    A set near the next band's lower end also signs as a member of that band,
    where its larger partners are. Linked sets share at least one signature
    more than either can spare; parts that hold nothing give no signature and
    count as spared already.
    """
    sizes = np.diff(bounds)
    lows = size_bands(int(sizes.max(initial=0)))
    band = np.searchsorted(lows, sizes, side="right")  # 0: each shingle signs for itself
    if threshold < COARSE_PARTS_FROM:
        band[:] = 0
    spare = np.maximum(np.ceil(threshold * sizes - 1e-9).astype(np.int64) - 1, 0)
    small = np.flatnonzero((sizes > 0) & (band == 0))
    found, owners = [mix(values[_ranges(bounds[small], sizes[small])])], [np.repeat(small, sizes[small])]
    for extra in (0, 1) if threshold >= COARSE_PARTS_FROM else ():
        level = band + extra
        own = (level > 0) & (sizes > 0)
        if extra:
            own &= sizes >= np.floor(threshold * lows[level - 1])
        rows = np.flatnonzero(own)
        if not len(rows):
            continue
        highs = lows[level[rows]] - 1
        parts = largest_difference(highs, threshold) + 1 + spare_parts(highs, threshold)
        held = values[_ranges(bounds[rows], sizes[rows])]
        owner = np.repeat(np.arange(len(rows)), sizes[rows])
        part = ((held >> np.uint64(32)) * parts.astype(np.uint64)[owner]) >> np.uint64(32)
        new = np.ones(len(held), bool)
        new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(new)
        sums = np.add.reduceat(mix(held), at)
        found.append(mix(sums + level[rows][owner[at]].astype(np.uint64)))
        owners.append(rows[owner[at]])
        left = np.maximum(spare_parts(highs, threshold) - (parts - np.bincount(owner[at], minlength=len(rows))), 0)
        spare[rows] = np.minimum(spare[rows], left)
    return np.concatenate(found), np.concatenate(owners), spare


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start .. start + size - 1 of each range, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    hasher, in_word = WordHasher(), class_table(SPACES)
    for rows, data, bounds in text_blocks(batches):
        starts, ends, firsts = split_words(data, bounds, in_word)
        values, cuts = shingle_sets(hasher(data, starts, ends), firsts, width)
        yield rows, values, cuts


def parity_sketches(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """One bit string per set, two to four bits a shingle: each bit is the parity of the shingles that hash to it."""
    sizes = np.diff(bounds)
    widths = np.left_shift(1, np.ceil(np.log2(np.maximum(2 * sizes, 64))).astype(np.int64))
    cuts = np.r_[0, np.cumsum(widths)]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = (values & (widths[owner] - 1).astype(np.uint64)).astype(np.int64) + cuts[owner]
    bits = np.packbits((np.bincount(at, minlength=cuts[-1]) & 1).astype(bool), bitorder="little").tobytes()
    return [bits[a // 8:b // 8] if n else b"" for a, b, n in zip(cuts[:-1], cuts[1:], sizes)]


def parity_marks(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A parity sketch of fixed length per set, as ``MARK_WORDS`` numbers."""
    width, owner = 64 * MARK_WORDS, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = (values & np.uint64(width - 1)).astype(np.int64) + owner * width
    bits = np.packbits((np.bincount(at, minlength=(len(bounds) - 1) * width) & 1).astype(bool))
    return pa.ListArray.from_arrays(np.arange(0, len(bounds) * MARK_WORDS, MARK_WORDS, dtype=np.int32), pa.array(bits.view(np.int64)))


def sketch_difference(x: bytes, y: bytes) -> int:
    """A lower bound of the number of shingles in which two sketched sets differ."""
    u, v = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    while len(u) > len(v):
        u = u[:len(u) // 2] ^ u[len(u) // 2:]
    while len(v) > len(u):
        v = v[:len(v) // 2] ^ v[len(v) // 2:]
    return int(np.bitwise_count(u ^ v).sum())


def text_classes(docs: DataFrame, threshold: float = 0.75, width: int = 5) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``class``, ``sketch``, ``mark`` (a short sketch) and ``spare`` (signatures) of each row.

    Equal shingle sets have equal classes; the empty set has none.
    """
    def run(batches):
        for rows, values, cuts in _sets(batches, width):
            sizes = np.diff(cuts)
            yield pa.RecordBatch.from_arrays([
                rows.column(0), rows.column(2), pa.array(sizes, pa.int64()),
                pa.array(set_classes(cuts, values).view(np.int64), pa.int64(), mask=sizes == 0),
                pa.array(parity_sketches(values, cuts), pa.binary()), parity_marks(values, cuts),
                pa.array(signatures(values, cuts, threshold)[2]),
            ], names=["doc_id", "text_hash", "n_shingles", "class", "sketch", "mark", "spare"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text, F.xxhash64(text).alias("text_hash")).mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, class long, sketch binary, mark array<bigint>, spare long")


def shared_signatures(docs: DataFrame, threshold: float = 0.75, width: int = 5) -> DataFrame:
    """Groups of classes that share signatures: ``bucket``, ``class`` and how many (``shared``).

    Signatures travel as packed arrays, one row per part and several blocks of
    text, and each part is sorted on its own. Signatures shared by the very
    same classes make one bucket.
    """
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sign(batches):
        held: list[np.ndarray] = []

        def packed():
            table = np.concatenate(held)
            held.clear()
            part = (table[:, 0] >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)
            table = table[np.argsort(part.astype(np.uint32), kind="stable")]
            cuts = np.r_[0, np.cumsum(np.bincount(part.astype(np.int64), minlength=n_parts))]
            rows = [(p, table[cuts[p]:cuts[p + 1]].tobytes()) for p in range(n_parts) if cuts[p] < cuts[p + 1]]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in rows], pa.int32()),
                                              pa.array([b for _, b in rows], pa.binary())], names=["part", "packed"])

        for _, values, cuts in _sets(batches, width):
            found, owners, _ = signatures(values, cuts, threshold)
            held.append(np.stack([found, set_classes(cuts, values)[owners]], axis=1))
            if sum(map(len, held)) > _FLUSH:
                yield from packed()
        if held:
            yield from packed()

    def meet(batches):
        blocks = [np.frombuffer(x.as_buffer(), np.uint64).reshape(-1, 2)
                  for batch in batches for x in batch.column(1)]
        if not blocks:
            return
        table = np.concatenate(blocks)
        del blocks
        table = table[np.argsort(table[:, 0])]
        again = table[1:, 0] == table[:-1, 0]
        table = table[np.r_[again, False] | np.r_[False, again]]
        if not len(table):
            return
        table = table[np.lexsort((table[:, 1], table[:, 0]))]
        new_bucket = np.r_[True, table[1:, 0] != table[:-1, 0]]
        table, new_bucket = (x[new_bucket | np.r_[True, table[1:, 1] != table[:-1, 1]]] for x in (table, new_bucket))
        at = np.flatnonzero(new_bucket)
        sizes = np.diff(np.r_[at, len(table)])
        name = np.add.reduceat(mix(table[:, 1]), at)
        _, first, shared = np.unique(name, return_index=True, return_counts=True)
        first, shared = first[sizes[first] > 1], shared[sizes[first] > 1]
        rows = _ranges(at[first], sizes[first])
        name, shared = np.repeat(name[first], sizes[first]), np.repeat(shared, sizes[first])
        for i in range(0, len(rows), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(name[i:i + 100_000].view(np.int64)),
                                              pa.array(table[rows[i:i + 100_000], 1].view(np.int64)),
                                              pa.array(shared[i:i + 100_000])],
                                             names=["bucket", "class", "shared"])

    packed = docs.select(F.col("text").cast("string")).mapInArrow(sign, "part int, packed binary")
    return (packed.repartitionById(n_parts, F.col("part"))
            .mapInArrow(meet, "bucket long, class long, shared long")
            .groupBy("bucket", "class").agg(F.sum("shared").alias("shared")))


def without_crowded(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Buckets in which each class passes over its most crowded signatures, as many as it can spare.

    All classes go by one order, so the least crowded signature that two
    linked classes share stays for both. ``passed`` counts the signatures of
    the class up to and with this one: if it is the least crowded that a pair
    shares, the pair shares no more than that.
    """
    crowd = buckets.groupBy("bucket").agg(F.count("*").alias("crowd"))
    order = Window.partitionBy("class").orderBy(F.desc("crowd"), "bucket").rowsBetween(Window.unboundedPreceding, 0)
    kept = (buckets.join(crowd, "bucket").join(classes.select("class", "n_shingles", "spare"), "class")
            .withColumn("passed", F.sum("shared").over(order)).where("passed > spare")
            .select("bucket", "class", "n_shingles", "passed"))
    several = kept.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return kept.join(several, "bucket").join(classes.select("class", "mark"), "class")


def class_sets(docs: DataFrame, classes: DataFrame, width: int = 5, filter_bits: int = 1 << 23) -> DataFrame:
    """``class`` and its shingle hashes ``shingles`` for the given classes.

    A bitmap of fixed size tells most other texts apart before anything is
    shuffled; texts that pass by chance are dropped by the join.
    """
    slot = F.pmod(F.col("class"), F.lit(filter_bits)) + 1
    maps = (classes.select(slot.alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("at"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bits = np.zeros((filter_bits // 32768 + 1, 4096), np.uint8)
    for row in maps:
        bits[row["at"] - 1] = np.frombuffer(row["bits"], np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def run(batches):
        for _, values, cuts in _sets(batches, width):
            own = set_classes(cuts, values).view(np.int64)
            at = own % filter_bits
            _, first = np.unique(own, return_index=True)
            keep = first[((wanted.value[at[first] >> 3] >> (at[first] & 7)) & 1).astype(bool) & (np.diff(cuts)[first] > 0)]
            if len(keep):
                sizes = np.diff(cuts)[keep]
                yield pa.RecordBatch.from_arrays([
                    pa.array(own[keep]),
                    pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32),
                                             pa.array(values[_ranges(cuts[keep], sizes)].view(np.int64))),
                ], names=["class", "shingles"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "class long, shingles array<bigint>")
    return found.join(classes, "class", "left_semi").dropDuplicates(["class"])


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets' exact Jaccard similarity reaches the threshold."""
    percent = round(threshold * 100)
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("sb"))
    sized = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("sa", "sb")))
    return sized.where(100 * F.col("common") >= percent * (F.size("sa") + F.size("sb") - F.col("common"))).select("a", "b")


def other_class() -> list[Column]:
    """A class's columns, named as the other one of a pair."""
    return [F.col("class").alias("other"), F.col("n_shingles").alias("n_other"), F.col("mark").alias("mark_other")]


def sized_pairs(met: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` of classes that met (a class and :func:`other_class`) and whose sizes and short sketches
    allow a link, each once, with the ``size`` of both sets together."""
    size = F.col("n_shingles") + F.col("n_other")
    apart = reduce(add, [F.bit_count(F.get("mark", F.lit(i)).bitwiseXOR(F.get("mark_other", F.lit(i)))) for i in range(MARK_WORDS)])
    return (met.where((F.least("n_shingles", "n_other") >= F.lit(threshold - 1e-9) * F.greatest("n_shingles", "n_other"))
                      & (apart <= size * F.lit((1 - threshold) / (1 + threshold)) + 1e-6))
            .select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b"), size.alias("size")).distinct())


def possible_pairs(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` of :func:`sized_pairs` that sketches cannot rule out; every linked pair is among them."""
    def run(batches):
        for batch in batches:
            a, b, size, sa, sb = batch.columns
            most = np.floor(size.to_numpy() * (1 - threshold) / (1 + threshold) + 1e-9)
            keep = pa.array([sketch_difference(x, y) <= m for x, y, m in zip(sa.to_pylist(), sb.to_pylist(), most)], pa.bool_())
            yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], names=["a", "b"])

    bits = sketches.select("class", "sketch")
    return (pairs.join(bits.toDF("a", "sa"), "a").join(bits.toDF("b", "sb"), "b")
            .select("a", "b", "size", "sa", "sb").mapInArrow(run, "a long, b long"))


def mixed_buckets(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """The buckets that hold several components, each row with its class's component (``root``)
    and the largest one of its bucket (``main``)."""
    placed = buckets.join(roots.withColumnRenamed("node", "class"), "class", "left").select(
        "bucket", "class", "n_shingles", "mark", "passed", F.coalesce("root", "class").alias("root"))
    main = (placed.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket")
            .agg(F.count("*").alias("roots"), F.max_by("root", F.struct("n", "root")).alias("main")).where("roots > 1"))
    return stage_table(placed.join(main.select("bucket", "main"), "bucket"), "mixed")


def pairs_with_a_member(mixed: DataFrame, threshold: float) -> DataFrame:
    """Each class outside its bucket's largest component with one class inside, another one in every bucket.

    A class close to many members of a large group so meets some of them, at one pair a bucket.
    """
    drawn = F.min_by(F.struct(*other_class()), F.xxhash64("bucket", "class"))
    members = mixed.where("root = main").groupBy("bucket").agg(drawn.alias("member")).select("bucket", "member.*")
    return sized_pairs(mixed.where("root <> main").join(members, "bucket"), threshold)


def pairs_between(mixed: DataFrame, threshold: float) -> DataFrame:
    """Pairs of classes that share a bucket but lie in different components, each once.

    One class of every such pair is outside its bucket's largest component, so
    only those few are paired with the rest of the bucket. Where signatures are
    single shingles, a bucket pairs two classes only if they could link with
    this signature as the least crowded they share.
    """
    needed = F.lit(threshold / (1 + threshold) if threshold < COARSE_PARTS_FROM else 0.0)
    outside = mixed.where("root != main").select("bucket", *other_class(), F.col("root").alias("other_root"), F.col("passed").alias("p"))
    met = outside.join(mixed.select("bucket", "class", "root", "n_shingles", "mark", "passed", "main"), "bucket")
    return sized_pairs(met.where((F.col("other_root") != F.col("root")) & ((F.col("root") == F.col("main")) | (F.col("other") < F.col("class")))
                                 & (F.least("p", "passed") >= needed * (F.col("n_other") + F.col("n_shingles")) - 1e-6)), threshold)


def link_classes(docs: DataFrame, classes: DataFrame, threshold: float = 0.75, width: int = 5) -> DataFrame:
    """``node`` and ``root``: the component of every class that links with another one.

    Each bucket's classes are first compared with its smallest class, which
    joins most copies, and those left over with one member of the bucket's
    largest component. Both rounds test whole sets. Then classes are compared
    only across components: no link between components is missed, and linked
    copies are not compared pair by pair.
    """
    found = stage_table(shared_signatures(docs, threshold, width), "signatures")
    sketches = stage_table(classes.join(found.select("class").distinct(), "class", "left_semi")
                           .dropDuplicates(["class"]), "sketches")
    buckets = stage_table(without_crowded(found, sketches), "buckets")
    shared = stage_table(class_sets(docs, buckets.select("class").distinct(), width), "sets")

    def linked(pairs: DataFrame) -> DataFrame:
        return stage_table(similar_pairs(possible_pairs(pairs, sketches, threshold), shared, threshold), "links")

    lead = buckets.groupBy("bucket").agg(F.min(F.struct(*other_class())).alias("lead"))
    links = linked(sized_pairs(buckets.join(lead.select("bucket", "lead.*"), "bucket").where("class > other"), threshold))
    links = links.union(linked(pairs_with_a_member(mixed_buckets(buckets, connected_components(links)), threshold)))
    roots = connected_components(links)
    rest = linked(pairs_between(mixed_buckets(buckets, roots), threshold))
    return connected_components(links.union(rest)) if rest.head(1) else roots


def grouped_rows(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    """Each row's ``doc_id``, ``text_hash`` and ``n_shingles``, with the ``root`` class of its group (null: no words)."""
    members = stage_table(text_classes(docs, threshold, width), "classes")
    linked = members.where("class is not null").drop("doc_id", "text_hash")
    roots = link_classes(docs, linked, threshold, width).withColumnRenamed("node", "class")
    return members.join(roots, "class", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("root", "class").alias("root"))


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.75, width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included. Rows without an id can link others but are never
    named; where a whole group has no id, ``component_id`` is null.
    """
    rows = stage_table(grouped_rows(docs, threshold, width), "groups")
    named = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(named, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, threshold: float = 0.75, width: int = 5) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row with the smallest ``doc_id`` stays.

    Texts that link with nothing stay, empty ones included, also where several
    texts share an id. Rows of equal id and text are cut to one; rows without an
    id cannot be told apart and stay.
    """
    rows = stage_table(grouped_rows(docs, threshold, width).where("doc_id is not null"), "groups")
    first = rows.where("root is not null").groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*")
    kept = first.union(rows.where("root is null").select("doc_id", "text_hash")).distinct()
    own = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                      F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    return (own.join(kept, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
            .unionByName(docs.where("doc_id is null")))
