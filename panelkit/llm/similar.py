"""Groups of documents that share at least four fifths of their word 5-grams (Jaccard).

Documents with equal n-gram sets count as one.  The others meet where their smallest n-gram
codes agree: each document has up to KEYS of them, and two documents at the threshold share
none with probability 0.2**24, far below that of two codes colliding.  First their bitmaps
meet, a few bits per n-gram, and only documents with a possible partner bring their n-grams.
A signature tree compares those: nodes hold the OR of their members' n-gram bitmaps and their
range of sizes, both trees are walked at once, and a pair of nodes is dropped when even its
largest possible overlap is too small.  The sets of what remains are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.copies import fold_case
from panelkit.llm.words import run_codes, word_codes
from panelkit.session import reliable_checkpoint
from panelkit.sources import Tables

GRAM = 5
KEYS = 24
LEAF = 64
FAN = 4
MEETING_ROWS = 2000
# Texts whose n-grams a worker holds at once.
PIECE = 500
BLOCK_BITS = 1 << 23
# Bits of the filter that lets only wanted documents pass a scan: 8 MB, whatever their number.
FILTER_BITS = 1 << 26
FILTER_PART = 1 << 15


def gram_set(codes: np.ndarray) -> np.ndarray:
    """Sorted distinct n-gram codes; a shorter text is one n-gram, one without words has none."""
    if not len(codes):
        return codes
    return np.unique(run_codes(codes, min(GRAM, len(codes))))


def sign(grams: np.ndarray) -> bytes:
    """Bitmap of a set of n-grams, with two to four bits for each of them."""
    width = 1 << max(8, int(2 * len(grams) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[(grams & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def may_overlap(left: np.ndarray, sizes: np.ndarray, right: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """For each pair of a left and a right bitmap whether their sets may be similar enough.
    Shared n-grams set a bit in both, but for those that share a bit with another one."""
    left, right = left.astype(np.float32), right.astype(np.float32)
    spare = np.minimum.outer(sizes - left.sum(axis=1), others - right.sum(axis=1))
    return (100 + percent) * (left @ right.T + spare) >= percent * np.add.outer(sizes, others)


def possible_partners(table: pa.Table, percent: int) -> pa.Table:
    """The rows (key, member, component) whose bitmap may be similar enough to that of a row
    of another component."""
    table = table.sort_by([("n_shingles", "ascending"), ("member", "ascending")])
    sizes, component = table["n_shingles"].to_numpy(), table["component"].to_numpy()
    signs = [np.frombuffer(x.as_buffer(), np.uint8) for x in table["bits"]]
    widths = np.array([8 * len(x) for x in signs])
    # Wider bitmaps belong to larger sets, so blocks of one width follow each other by size.
    blocks, at = [], 0
    while at < len(signs):
        end = min(int(np.searchsorted(widths, widths[at], side="right")), at + max(1, BLOCK_BITS // int(widths[at])))
        blocks.append(slice(at, end))
        at = end
    found = np.zeros(len(signs), bool)
    for k, low in enumerate(blocks):
        left = np.unpackbits(np.stack(signs[low]), axis=1)
        for high in blocks[k:]:
            if 100 * sizes[low.stop - 1] < percent * sizes[high.start]:
                break
            # A bitmap folds to a narrower one's width, since both use the codes' lowest bits.
            right = np.unpackbits(np.stack(signs[high]), axis=1).reshape(high.stop - high.start, -1, left.shape[1]).max(axis=1)
            near = may_overlap(left, sizes[low], right, sizes[high], percent) & np.not_equal.outer(component[low], component[high])
            found[low] |= near.any(axis=1)
            found[high] |= near.any(axis=0)
    return table.select(["key", "member", "component"]).filter(pa.array(found))


def filter_place(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)).cast("int")


def filter_of(members: DataFrame) -> np.ndarray:
    """A bit for the hash of each ``member``.  Others may share a bit, but no member lacks its own."""
    part, bit = F.floor(F.col("place") / FILTER_PART).cast("int"), F.col("place") % FILTER_PART
    parts = members.select(filter_place("member").alias("place")).groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    marks = np.zeros((FILTER_BITS // FILTER_PART, FILTER_PART // 8), np.uint8)
    for row in parts.collect():
        marks[row.part] = np.frombuffer(row.bits, np.uint8)
    return marks.ravel()


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for at in range(0, len(batch), PIECE):
            yield batch.slice(at, PIECE)


class Node:
    """Members of a signature tree with equal or adjacent sizes."""

    def __init__(self, bits: np.ndarray, least: int, most: int, doubled: int, members: np.ndarray | None = None, children: list[Node] | None = None):
        self.bits, self.least, self.most, self.doubled, self.members, self.children = bits, least, most, doubled, members, children or []

    def may_link(self, other: Node, percent: int) -> bool:
        """Whether the largest possible overlap is enough for the smallest sizes.  A shared
        n-gram sets a bit in both bitmaps; ``doubled`` counts n-grams that share a bit."""
        if 100 * min(self.most, other.most) < percent * max(self.least, other.least):
            return False
        common = int(np.bitwise_count(self.bits & other.bits).sum()) + min(self.doubled, other.doubled)
        return (100 + percent) * common >= percent * (self.least + other.least)


class SignatureTree:
    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.sizes = sets, np.array([len(x) for x in sets])
        self.width = 1 << max(10, int(2 * self.sizes.max()).bit_length())
        order = np.argsort(self.sizes, kind="stable")
        level = [self.leaf(order[at : at + LEAF]) for at in range(0, len(order), LEAF)]
        while len(level) > 1:
            level = [self.join(level[at : at + FAN]) for at in range(0, len(level), FAN)]
        self.root = level[0]

    def bitmap(self, member: int) -> np.ndarray:
        bits = np.zeros(self.width, bool)
        bits[(self.sets[member] & np.uint64(self.width - 1)).astype(np.int64)] = True
        return bits

    def leaf(self, members: np.ndarray) -> Node:
        bits, doubled = np.zeros(self.width, bool), 0
        for member in members:
            own = self.bitmap(member)
            doubled = max(doubled, int(self.sizes[member] - own.sum()))
            bits |= own
        return Node(np.packbits(bits).view(np.uint64), int(self.sizes[members[0]]), int(self.sizes[members[-1]]), doubled, members)

    @staticmethod
    def join(nodes: list[Node]) -> Node:
        return Node(np.bitwise_or.reduce([n.bits for n in nodes]), nodes[0].least, nodes[-1].most, max(n.doubled for n in nodes), children=nodes)

    def pairs(self, percent: int) -> Iterator[tuple[int, int]]:
        """Pairs of members that the bitmaps can't tell apart."""
        todo = [(self.root, self.root)]
        while todo:
            a, b = todo.pop()
            if a is not b and not a.may_link(b, percent):
                continue
            if a.members is not None and b.members is not None:
                yield from self.leaf_pairs(a, b, percent)
            elif a is b:
                todo += [(x, y) for at, x in enumerate(a.children) for y in a.children[at:]]
            elif b.members is not None or a.members is None and len(a.members or a.children) >= len(b.children):
                todo += [(x, b) for x in a.children]
            else:
                todo += [(a, y) for y in b.children]

    def leaf_pairs(self, a: Node, b: Node, percent: int) -> Iterator[tuple[int, int]]:
        left = np.stack([self.bitmap(m) for m in a.members])
        right = left if a is b else np.stack([self.bitmap(m) for m in b.members])
        near = may_overlap(left, self.sizes[a.members], right, self.sizes[b.members], percent)
        for x, y in zip(*np.nonzero(np.triu(near, 1) if a is b else near)):
            yield int(a.members[x]), int(b.members[y])


def link_members(table: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) between the groups of documents that meet: enough of them to connect all
    groups that hold documents over the threshold."""
    groups = table["component"].to_pylist()
    root = {group: group for group in groups}

    def find(group: int) -> int:
        while root[group] != group:
            root[group] = group = root[root[group]]
        return group

    links = []
    if len(root) > 1:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["grams"]]
        for x, y in SignatureTree(sets).pairs(percent):
            a, b = find(groups[x]), find(groups[y])
            if a == b:
                continue
            shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if 100 * shared >= percent * (len(sets[x]) + len(sets[y]) - shared):
                root[max(a, b)] = min(a, b)
                links.append((a, b))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def similar_groups(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row: the size of its set of distinct 5-word
    n-grams, and the smallest id that it reaches over links between documents whose sets share
    at least ``percent`` of their union.

    Words are runs of characters other than space, tab and line breaks, with A-Z lower-cased.
    A text of fewer than five words is one n-gram; without words it is linked with nothing.
    Rows that repeat an id count as one document if their texts are equal; null ids have no
    component.  Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), fold_case(F.col(text)).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_codes()
        for batch in pieces(batches):
            sets = [gram_set(known.of(value.as_py().encode().split())) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets], pa.binary()),
                    pa.array([x[:KEYS].view(np.int64) for x in sets], pa.list_(pa.int64())),
                    pa.array([sign(x) for x in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest", "keys", "bits"],
            )

    def gram_sets(wanted: DataFrame) -> DataFrame:
        """(member, grams) of the wanted documents and of a few others, which joins drop.  Texts that
        aren't wanted end in the scan, so none is shuffled."""
        marks = docs.sparkSession.sparkContext.broadcast(filter_of(wanted))

        def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = word_codes()
            for batch in pieces(batches):
                places = batch.column(2).to_numpy()
                batch = batch.filter(pa.array(marks.value[places >> 3] >> (places & 7) & 1 > 0))
                grams = [gram_set(known.of(value.as_py().encode().split())).tobytes() for value in batch.column(1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.binary())], ["member", "grams"])

        return rows.withColumn("place", filter_place("doc_id")).mapInArrow(collect, "member bigint, grams binary").dropDuplicates(["member"])

    sketches = reliable_checkpoint(rows.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>, bits binary"))
    usable = sketches.where("digest is not null and doc_id is not null")
    classes = usable.groupBy("digest").agg(F.min("doc_id").alias("member"), F.first("keys").alias("keys"))
    keys = reliable_checkpoint(classes.select("member", F.explode("keys").alias("key")))
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    keys = reliable_checkpoint(keys.join(shared, "key"))
    signs = usable.select(F.col("doc_id").alias("member"), "n_shingles", "bits")

    def deal(places: DataFrame, all_pairs: bool) -> DataFrame:
        """Crowded keys are dealt into lanes; with ``all_pairs`` every two lanes meet as well."""
        crowds = places.groupBy("key").agg(F.count("*").alias("crowd")).where("crowd > 1")
        lanes = crowds.select("key", F.ceil(F.col("crowd") / MEETING_ROWS).alias("lanes"))
        dealt = places.join(lanes, "key").withColumn("lane", F.pmod(F.xxhash64("member"), "lanes"))
        other = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)) if all_pairs else F.col("lane")
        dealt = dealt.withColumn("other", other)
        return dealt.select("key", "member", "component", F.least("lane", "other").alias("low"), F.greatest("lane", "other").alias("high"))

    def meet(places: DataFrame, all_pairs: bool) -> DataFrame:
        """Links found among the members (key, member, component) of each key."""
        signed = deal(places, all_pairs).join(signs, "member").groupBy("key", "low", "high")
        hopeful = signed.applyInArrow(lambda table: possible_partners(table, percent), "key bigint, member bigint, component bigint")
        hopeful = reliable_checkpoint(hopeful.distinct())
        full = deal(hopeful, all_pairs).join(gram_sets(hopeful), "member").select("key", "low", "high", "component", "grams")
        return full.groupBy("key", "low", "high").applyInArrow(lambda table: link_members(table, percent), "a bigint, b bigint")

    # Most groups come together where their smallest key agrees, with one row per document.
    first = keys.groupBy("member").agg(F.min("key").alias("key")).withColumn("component", F.col("member"))
    links = reliable_checkpoint(meet(first, all_pairs=False))
    found = connected_components(links)
    named = keys.join(found.withColumnRenamed("node", "member"), "member", "left")
    named = reliable_checkpoint(named.withColumn("component", F.coalesce("component", "member")))
    # What is still apart meets at every key that joins different groups.
    apart = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    more = meet(named.join(apart.select("key"), "key"), all_pairs=True)
    found = connected_components(links.unionByName(reliable_checkpoint(more)))

    members = classes.select("digest", "member").join(found.withColumnRenamed("node", "member"), "member", "left")
    members = reliable_checkpoint(members.select("digest", "member", F.coalesce("component", "member").alias("component")))
    smallest = members.groupBy("component").agg(F.min("member").alias("component_id"))
    named = members.join(smallest, "component").select("digest", "component_id")
    alone = F.coalesce("component_id", "doc_id").alias("component_id")
    return sketches.join(named, "digest", "left").select("doc_id", "n_shingles", alone)


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_groups(Tables(spark, folder).documents)
