"""Near-duplicate documents by compressed MinHash registers and exact verification.

1. Each text becomes its set of word shingles. Every shingle is hashed once: part of the hash picks
   a register, which keeps the smallest rest as a leading-zero count and some mantissa bits.
   Texts with equal sets are one class from here on.
2. Bands of registers find classes that may be similar. Inside a band's bucket, similarity is
   estimated from all registers, corrected for chance collisions, against a few leaders only. That
   links every class to its surroundings without forming pairs, and gives families: sets of classes
   that hold all links of their members.
3. Inside each family the full sets decide which classes are linked. Large families are
   verified in blocks and pairs of blocks, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ..operators.graph import link_components
from ..operators.joins import lookup_join
from ..runtime import materialize
from .arrays import BLANKS, mix, runs, slices, text_bytes, windows

#: Five registers a band, 25 bands: two sets of similarity 0.85 share a band in all but one of 2 million cases.
BAND, BANDS = 5, 25
REGISTERS = BAND * BANDS
MANTISSA_BITS = 10
#: Chance that two different minima look equal after compression: about 0.17 of the mantissa's resolution.
COLLISION = 0.17 / 2**MANTISSA_BITS
#: An estimate from 125 registers is this close to the truth, at more than four standard deviations.
SLACK = 0.15
#: Classes verified together in one task.
BLOCK = 1000
PIVOTS = 20


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word shingles of all texts: the text's place in the column, the hash, and bounds by text.

    A text of fewer than ``width`` words has one shingle, all its words; a text without words has none.
    """
    data, bounds = text_bytes(texts)
    starts, _, words = runs(data, bounds, BLANKS, fold_case=True)
    first = np.searchsorted(starts, bounds)
    owner = np.searchsorted(bounds, starts, "right") - 1
    at, keys = windows(words, first, width)
    found = [(owner[at], keys)]
    for n in range(1, width):
        short = np.diff(first) == n
        at, keys = windows(words, first, n)
        mine = short[owner[at]]
        found.append((owner[at][mine], mix(keys[mine] + np.uint64(n))))
    text, keys = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    text, keys = text[new], keys[new]
    return text, keys, np.searchsorted(text, np.arange(len(texts) + 1))


def registers(text: np.ndarray, keys: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, the smallest hash in every register as leading zeros and mantissa; 0 if it has none."""
    keys = mix(keys)
    place = (keys >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)
    lowest = np.full(n_texts * REGISTERS, np.iinfo(np.uint64).max)
    rest = mix(keys) >> np.uint64(2)
    np.minimum.at(lowest, text * REGISTERS + place.astype(np.int64), rest)
    fraction, exponent = np.frexp(lowest.astype(np.float64))
    packed = ((62 - exponent + 1) << MANTISSA_BITS) + ((fraction * 2 - 1) * 2**MANTISSA_BITS).astype(np.int64)
    packed[lowest == np.iinfo(np.uint64).max] = 0
    return packed.astype("<u2").reshape(n_texts, REGISTERS)


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one set's registers with those of others, without chance collisions."""
    filled = (many > 0) | (one > 0)
    same = ((many == one) & filled).sum(axis=1) / np.maximum(filled.sum(axis=1), 1)
    return (same - COLLISION) / (1 - COLLISION)


def _sketch(width: int):
    @F.arrow_udf("struct<n_shingles:long,set_id:binary,registers:binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            text, keys, bounds = shingles(part, width)
            low, high = (np.concatenate([np.zeros(1, np.uint64), np.cumsum(k, dtype=np.uint64)])
                         for k in (keys, mix(keys + np.uint64(1))))
            ids = np.stack([low[bounds[1:]] - low[bounds[:-1]], high[bounds[1:]] - high[bounds[:-1]]], axis=1)
            out += zip(np.diff(bounds).tolist(), map(bytes, ids), map(bytes, registers(text, keys, len(part))))
        sizes, ids, packed = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(packed, pa.binary())],
            names=["n_shingles", "set_id", "registers"])

    return sketch


class _Leaders:
    """Leaders of one bucket, and which of them are linked already."""

    def __init__(self, bucket: int):
        self.bucket, self.ids, self.registers, self.parent = bucket, [], [], []

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            i = self.parent[i]
        return i

    def add(self, id_: int, packed: np.ndarray) -> None:
        self.parent.append(len(self.ids))
        self.ids.append(id_)
        self.registers.append(packed)


def _surroundings(similarity: float):
    """For rows sorted by bucket: links (a, b) that hold together what may be linked.

    Jaccard distance obeys the triangle inequality. A class within the link
    distance of a leader follows it, any other becomes a leader. Two linked
    classes lie within twice that distance of the leader that one of them
    follows, so it is enough to hold each class to the leaders within twice the
    distance. A class is linked to the first of them, and those to each other
    once, so a bucket gives fewer links than it has rows. Only leaders are kept in memory.
    """
    near, wide = similarity, 2 * similarity - 1 - SLACK

    def place(ids: np.ndarray, rows: np.ndarray, leaders: _Leaders, links: list) -> None:
        first, following, n = np.full(len(ids), -1), np.zeros(len(ids), bool), 0
        while True:
            for k in range(n, len(leaders.ids)):
                like = estimate(leaders.registers[k], rows)
                close = like >= wide
                for other in np.unique(first[close & (first >= 0)]).tolist():
                    one, two = leaders.root(other), leaders.root(k)
                    if one != two:
                        leaders.parent[two] = one
                        links.append((leaders.ids[k], leaders.ids[other]))
                new = close & (first < 0)
                first[new] = k
                links += [(i, leaders.ids[k]) for i in ids[new].tolist()]
                following |= like >= near
            n = len(leaders.ids)
            if following.all():
                return
            next_ = int(np.argmin(following))
            leaders.add(int(ids[next_]), rows[next_])
            following[next_] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = None
        for batch in batches:
            buckets, ids = (batch.column(c).to_numpy() for c in ("bucket", "class"))
            packed = np.frombuffer(b"".join(batch.column("registers").to_pylist()), "<u2").reshape(-1, REGISTERS)
            cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(buckets)]
            links: list[tuple[int, int]] = []
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if start == stop:
                    continue
                if leaders is None or leaders.bucket != buckets[start]:
                    leaders = _Leaders(buckets[start])
                place(ids[start:stop], packed[start:stop], leaders, links)
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return run


def linked(keys: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Group sets whose links form a chain: for each set, the place of the first set of its group.

    A link is 100 * intersection >= percent * union. Sets are visited along
    their links; an index from shingle to the sets not yet reached gives all
    intersections with one set at once, so no list of pairs arises.
    """
    n = len(bounds) - 1
    sizes = np.diff(bounds)
    shingle = np.unique(keys, return_inverse=True)[1]
    group = np.full(n, -1)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(shingle, kind="stable")
    indexed, live = owner[order], n
    first = np.searchsorted(shingle[order], np.arange(shingle.max(initial=-1) + 2))
    for start in range(n):
        if group[start] >= 0:
            continue
        group[start], waiting = start, [start]
        while waiting:
            one = waiting.pop()
            mine = shingle[bounds[one]:bounds[one + 1]]
            lengths = first[mine + 1] - first[mine]
            at = np.arange(lengths.sum()) + np.repeat(first[mine] - np.cumsum(lengths) + lengths, lengths)
            common = np.bincount(indexed[at], minlength=n)
            near = (100 * common >= percent * (sizes + sizes[one] - common)) & (group < 0) & (common > 0)
            reached = np.flatnonzero(near)
            group[reached] = start
            waiting += reached.tolist()
            left = int((group < 0).sum())
            if not left:
                return group
            if left < 0.7 * live:  # forget the sets that were reached
                keep = group[indexed] < 0
                kept = np.concatenate([[0], np.cumsum(keep)])
                indexed, first, live = indexed[keep], kept[first], left
    return group


_VERIFIED = ["family", "block", "blocks"]


def _verify(members: DataFrame, width: int, percent: int) -> DataFrame:
    """For every row of ``members``, which has a ``class`` and its ``text``: the first class ``b`` of the group that
    links form around class ``a`` inside its (family, block)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, keys, sizes = None, [], [], []

        def links() -> pa.RecordBatch:
            group = linked(np.concatenate(keys), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), percent)
            a = np.concatenate(ids)
            where = [pa.array(np.full(len(a), value)) for value in now]
            return pa.RecordBatch.from_arrays([*where, pa.array(a), pa.array(a[group])], names=[*_VERIFIED, "a", "b"])

        for batch in batches:
            groups = np.stack([batch.column(c).to_numpy() for c in _VERIFIED], axis=1)
            cuts = [0, *(np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1).tolist(), len(groups)]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if start == stop:
                    continue
                if tuple(groups[start]) != now:
                    if ids:
                        yield links()
                    now, ids, keys, sizes = tuple(groups[start]), [], [], []
                rows = batch.slice(start, stop - start)
                ids.append(rows.column("class").to_numpy())
                for part in slices(rows.column("text")):
                    _, found, bounds = shingles(part, width)
                    keys.append(found)
                    sizes.append(np.diff(bounds))
        if ids:
            yield links()

    n = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (members.select(*_VERIFIED, "class", "text").repartition(n, "family", "block")
            .sortWithinPartitions("family", "block")
            .mapInArrow(run, "family long, block long, blocks long, a long, b long"))


def _around_one_pivot(verified: DataFrame, pivots: DataFrame) -> DataFrame:
    """Per family, the classes that some block links to one and the same pivot: the one with the most of them."""
    group = ["family", "block", "b"]
    sizes = verified.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    held = verified.join(pivots.select(F.col("class").alias("a")), "a").join(sizes, group)
    best = held.groupBy("family", "a").agg(F.sum("n").alias("n")).groupBy("family").agg(
        F.max_by("a", F.struct("n", "a")).alias("a"))
    return verified.join(held.join(best, ["family", "a"], "left_semi").select(*group), group, "left_semi").select(
        F.col("a").alias("class")).distinct()


def _typical(rows: pa.Table) -> pa.Table:
    """The most common value of every register among the rows of one family."""
    packed = np.frombuffer(b"".join(rows.column("registers").to_pylist()), "<u2").reshape(-1, REGISTERS)
    common = [values[np.argmax(n)] for values, n in (np.unique(c, return_counts=True) for c in packed.T)]
    return pa.table({"family": rows.column("family").slice(0, 1), "typical": [np.array(common, "<u2").tobytes()]})


def _central(large: DataFrame, classes: DataFrame) -> DataFrame:
    """``family, class`` of the ``PIVOTS`` classes of every family that are most like the rest of it.

    The text that most others were made from has their most common registers, which one block shows well enough.
    """
    @F.arrow_udf("double")
    def likeness(*packed: pa.Array) -> pa.Array:
        return pa.array(estimate(*(np.frombuffer(b"".join(p.to_pylist()), "<u2").reshape(-1, REGISTERS) for p in packed)))

    packed = lookup_join(classes.select("class", "registers"), large.select("class", "family", "block"),
                         "class", "class", how="inner")
    first = packed.join(packed.groupBy("family").agg(F.min("block").alias("block")), ["family", "block"], "left_semi")
    typical = materialize(first.select("family", "registers").groupBy("family")
                          .applyInArrow(_typical, "family long, typical binary"), "typical")
    like = lookup_join(packed, typical, "family", "family", how="inner").select(
        "family", "class", likeness("typical", "registers").alias("like"))
    return like.withColumn("rank", F.row_number().over(
        Window.partitionBy("family").orderBy(F.desc("like"), "class"))).where(F.col("rank") <= PIVOTS)


def _block_pairs(large: DataFrame, held: DataFrame) -> DataFrame:
    """Members of large families in pairs of blocks, so that every class that is not ``held`` meets all others.

    Blocks of other classes come first and are paired with every block, blocks of held ones only with those.
    """
    placed = materialize(large.select("family", "class").join(held.withColumn("held", F.lit(True)), "class", "left")
                         .select("family", "class", F.col("held").isNotNull().alias("held")), "placed")
    blocks = lambda which: F.ceil(F.count_if(which) / BLOCK)
    counts = placed.groupBy("family").agg(blocks(~F.col("held")).alias("free"), blocks(F.col("held")).alias("rest"))
    deal = lambda n: F.pmod(F.xxhash64("class", F.lit(2)), F.col(n))
    placed = lookup_join(placed, counts.where("free > 0"), "family", "family", how="inner").select(
        "class", (F.col("free") + F.col("rest")).alias("all"),
        F.when(F.col("held"), F.col("free") + deal("rest")).otherwise(deal("free")).alias("place"),
        F.when(F.col("held"), F.col("free")).otherwise(F.col("free") + F.col("rest")).alias("partners"))
    return lookup_join(large, materialize(placed, "placed"), "class", "class", how="inner").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))).where("partner != place").withColumn(
        "block", F.least("place", "partner") * F.col("all") + F.greatest("place", "partner")).select(large.columns)


def _groups(families: DataFrame, texts: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """``class, label`` of all members of ``families``: classes that links hold together share a label.

    A family of up to ``BLOCK`` classes is verified as a whole. A larger one is
    dealt into blocks that all hold the same few pivots. The classes linked to one
    of the pivots are one group, whatever other links they have. All others may
    have links in any block, so a second pass verifies them in pairs of blocks.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = materialize(families.join(sizes, "family"), "members")
    # a few documents in a hundred have relatives: as long as their list is short, it goes to the texts
    members = lookup_join(texts, members, "class", "class", how="inner").withColumn(
        "block", F.pmod(F.xxhash64("class"), F.col("blocks")))
    members = materialize(members, "families")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return _verify(members, width, percent).select(F.col("a").alias("class"), F.col("b").alias("label"))
    pivots = materialize(_central(large, classes), "pivots")
    everywhere = large.join(pivots, "class", "left_semi").withColumn("home", F.col("block")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("block != home").select(members.columns)
    verified = materialize(_verify(members.unionByName(everywhere), width, percent), "links")
    whole = verified.where("blocks = 1").select(F.col("a").alias("class"), F.col("b").alias("label"))
    verified = verified.where("blocks > 1")
    pairs = _block_pairs(large, _around_one_pivot(verified, pivots))
    links = verified.select("a", "b").union(_verify(pairs, width, percent).select("a", "b"))
    return whole.union(link_components(links).select(F.col("node").alias("class"), "label"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80, numbered: bool = False) -> DataFrame:
    """For every row: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when their sets of ``width``-word shingles (A-Z as
    a-z, words without ASCII white space) have a Jaccard similarity of at least
    ``percent`` / 100. ``component_id`` is the smallest key that links lead to,
    the row's own included; the row with that key is kept. Texts without words
    and null texts have no links and are kept. Null keys come first; of rows
    that share the smallest key of a component, one is kept. An empty table
    gives an empty result. Other columns are not read.

    Texts are read twice, so rows are stored with a number first. ``numbered`` says
    that ``docs`` is stored already and its keys are different whole numbers.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       (F.col(key) if numbered else F.monotonically_increasing_id()).alias("class"))
    if not numbered:
        rows = materialize(rows, "texts")
    sketches = materialize(rows.select("key", "class", _sketch(width)("text").alias("s"))
                           .select("key", F.col("class").alias("row"), "s.*"), "sketches")
    classes = materialize(
        sketches.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("row").alias("class"), F.min(F.struct("key", "row")).alias("first"),
             F.min("registers").alias("registers")), "classes")
    empty_band = F.lit(bytes(2 * BAND))
    part = lambda i: F.substring("registers", i * 2 * BAND + 1, 2 * BAND)
    bands = classes.select("class", F.explode(F.array_compact(F.array(*(
        F.when(part(i) != empty_band, F.xxhash64(F.lit(i), part(i))) for i in range(BANDS))))).alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = (bands.join(shared, "bucket", "left_semi").join(classes.select("class", "registers"), "class")
            .select("bucket", "class", "registers").repartition(n, "bucket").sortWithinPartitions("bucket", "class")
            .mapInArrow(_surroundings(percent / 100), "a long, b long"))
    families = link_components(near).select(F.col("node").alias("class"), F.col("label").alias("family"))
    groups = _groups(families, rows.select("class", "text"), classes, width, percent)
    # the smallest key of a component, for every class
    joined = classes.select("set_id", "class", "first").join(groups, "class", "left").withColumn(
        "label", F.coalesce("label", "class"))
    firsts = joined.groupBy("label").agg(F.min("first").alias("component"))
    found = joined.join(firsts, "label").select("set_id", "component")
    return sketches.join(found, "set_id", "left").select(
        F.col("key").alias(key), "n_shingles",
        F.when(F.col("component").isNull(), F.col("key")).otherwise(F.col("component.key")).alias("component_id"),
        F.coalesce(F.col("component.row") == F.col("row"), F.lit(True)).alias("kept"))
