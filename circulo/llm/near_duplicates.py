"""Exact n-gram Jaccard join with prefix filters under several token orders.

A document is the set of its distinct word shingles. Two documents link when
``100 * |A & B| >= percent * |A | B|``. Linked documents must share a shingle among
the first few of each set under *any* common order of all shingles. One order
proposes pairs, at positions that still leave room for the needed overlap; a
pair must then share a prefix shingle under every other order too, and only
what is left is compared in full.

How large groups stay cheap, with every link between different texts kept:

* equal sets count once, as a class represented by its smallest id;
* all orders put shingles last that many documents share, so passages and
  frequent phrases seldom propose a pair. The list of frequent shingles has a
  fixed size; any list gives the same result, only slower or faster;
* per shared shingle, documents are first compared with one hub, the one with
  the fewest shingles of its own. Afterwards only pairs whose components are
  still apart are proposed, so a group of near copies needs about one pair per
  member;
* texts from one template may share most shingles without being near enough to
  link. Such pairs are told apart while they are proposed: a bit per bucket of
  shingles says whether the bucket holds an odd number of them, and two sets
  differ in at least as many shingles as these bits differ. Only pairs that may
  still link leave that join. Shingles with few members propose few pairs, so these
  are looked at afterwards and the members go without the bits.

Defined cases: texts are lower-cased in ``A-Z``; null, empty and blank texts have
no shingle and link with nothing; a text shorter than a shingle is one
shingle; texts under one repeated id count as versions of one document; a
null id is returned with a null component unless its text has an equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulo.llm.components import components
from circulo.llm.shingles import mix, shingle_sets, small_batches
from circulo.sources.storage import Scratch

FREQUENT_FROM = 20
FREQUENT_LIMIT = 100_000
FILTER_BITS = 1 << 29
BLOCK_ROWS = 2000
FEW_MEMBERS = 16  # so many members propose pairs that take less room than their parities
ORDER_SALTS = (0x5851F42D4C957F2D, 0x14057B7EF767814F)

Batches = Iterator[pa.RecordBatch]


def _prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def _prefix(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of an ascending set, frequent ones counting as last."""
    late = np.zeros(len(shingles), dtype=bool)
    if len(frequent):
        late = frequent[np.searchsorted(frequent, shingles).clip(max=len(frequent) - 1)] == shingles
    need = _prefix_length(len(shingles), percent)
    return np.concatenate([shingles[~late][:need], shingles[late]])[:need]


def _reordered(shingles: np.ndarray, salt: int) -> np.ndarray:
    return np.sort(mix(shingles ^ np.uint64(salt)))


def _under_order(shingles: np.ndarray, frequent: np.ndarray, percent: int, salt: int) -> np.ndarray:
    """Prefix under another order, as 32-bit codes: equal shingles keep equal codes.

    ``frequent`` is given in that order, as it is much longer than most sets.
    """
    codes = _prefix(_reordered(shingles, salt), frequent, percent)
    return (codes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Whether each bucket of hashes holds an odd number of shingles, two to four buckets a shingle."""
    buckets = 1 << max(6, int(2 * len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.uint64)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(f"i{kind.bit_width // 8}"), kind))


def _count_repeats(size: int) -> Callable[[Batches], Batches]:
    """Shingles that occur in two or more different texts of a batch, with their number."""

    def run(batches: Batches) -> Batches:
        for batch in small_batches(batches):
            distinct = {(len(s), int(s.sum())): s for s in shingle_sets(batch.column("text"), size) if len(s)}
            if distinct:
                found, counts = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
                twice = counts > 1
                columns = [pa.array(found[twice].view(np.int64)), pa.array(counts[twice])]
                yield pa.RecordBatch.from_arrays(columns, ["shingle", "n"])

    return run


def _frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """At most ``FREQUENT_LIMIT`` shingles that the most documents share, ascending."""
    counts = docs.select("text").mapInArrow(_count_repeats(size), "shingle long, n long")
    totals = counts.groupBy("shingle").agg(F.sum("n").alias("n")).filter(F.col("n") >= FREQUENT_FROM)
    rows = totals.orderBy(F.desc("n"), "shingle").limit(FREQUENT_LIMIT).select("shingle").toArrow()
    return np.sort(rows["shingle"].to_numpy().view(np.uint64))


def _describe(size: int, percent: int, frequent: np.ndarray) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in small_batches(batches):
            sets = shingle_sets(batch.column("text"), size)
            sums = [np.array([s.sum() for s in part], np.uint64).view(np.int64) for part in (sets, map(mix, sets))]
            prefixes = [_prefix(s, frequent, percent) if len(s) else s for s in sets]
            columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums)]
            columns += [_lists(prefixes, pa.int64()), _lists([_parity(s) for s in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "f1", "f2", "prefix", "parity"])

    return run


def _fetch(size: int, percent: int, frequent: np.ndarray, wanted: np.ndarray) -> Callable[[Batches], Batches]:
    """Whole sets and their prefixes under the other orders, for documents whose slot is wanted."""

    def run(batches: Batches) -> Batches:
        late = {salt: _reordered(frequent, salt) for salt in ORDER_SALTS}
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            asked = (wanted[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1)
            for part in small_batches([batch.filter(pa.array(asked.astype(bool)))]):
                sets = shingle_sets(part.column("text"), size)
                orders = [[_under_order(s, late[salt], percent, salt) for s in sets] for salt in ORDER_SALTS]
                lists = [_lists(sets, pa.int64()), *[_lists(o, pa.int32()) for o in orders]]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lists], ["id", "shingles", "order1", "order2"])

    return run


def _slot(doc_id: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(slots)).cast("long")


def _wanted_slots(pairs: DataFrame) -> np.ndarray:
    """A bit per slot of ids in ``pairs``, eight slots an id and at most ``FILTER_BITS`` (64 MB).

    It keeps texts out of the shuffle that no pair asks for; slots shared by
    chance only let a few more through.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    number = ids.agg(F.approx_count_distinct("id")).first()[0]
    size = min(FILTER_BITS, 1 << max(16, (8 * number).bit_length()))
    slots = ids.select(_slot(F.col("id"), size).alias("slot"))
    bits = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")
    )
    rows = bits.toArrow()
    wanted = np.zeros(size // 64, np.uint64)
    wanted[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return wanted


def _may_link(percent: int, a: str, b: str) -> Column:
    """Whether a shared shingle at both positions leaves room for the needed overlap."""
    need = F.ceil(percent * (F.col(f"{a}.n") + F.col(f"{b}.n")) / F.lit(100.0 + percent) - 1e-9)
    return (F.col(f"{a}.pos") <= F.col(f"{a}.n") - need) & (F.col(f"{b}.pos") <= F.col(f"{b}.n") - need)


def _near_enough(percent: int, a: str, b: str) -> Column:
    """Whether the parities of two sets differ in no more buckets than linked sets may differ in shingles."""
    x, y = F.col(f"{a}.parity"), F.col(f"{b}.parity")
    size = F.least(F.size(x), F.size(y))

    def at_size(parity: Column) -> Column:
        halves = F.slice(parity, F.lit(1), size), F.slice(parity, size + 1, size)
        return F.when(F.size(parity) == size, parity).otherwise(F.zip_with(*halves, lambda p, q: p.bitwiseXOR(q)))

    bits = F.zip_with(at_size(x), at_size(y), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    near = differ * (100 + percent) <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * (100 - percent)
    return F.when(F.greatest(F.size(x), F.size(y)) <= 2 * size, near).otherwise(True)


def _linked(docs: DataFrame, pairs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """The pairs (a, b) that pass the other orders and the full comparison.

    A pair comes more than once if rows repeat an id. Removing that here would keep
    Spark from splitting the pairs of one hub over tasks.
    """
    wanted = _wanted_slots(pairs)
    texts = docs.select("doc_id", "text", _slot(F.col("doc_id"), 64 * len(wanted)).alias("slot"))
    sets = texts.mapInArrow(
        _fetch(size, percent, frequent, wanted), "id long, shingles array<long>, order1 array<int>, order2 array<int>"
    )
    both = pairs.join(sets.alias("x"), F.col("a") == F.col("x.id")).join(sets.alias("y"), F.col("b") == F.col("y.id"))
    shares = F.arrays_overlap("x.order1", "y.order1") & F.arrays_overlap("x.order2", "y.order2")
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    union = F.size("x.shingles") + F.size("y.shingles") - common
    return both.filter(shares).filter(100 * common >= percent * union).select("a", "b")


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that can be reached over links (itself included)."""
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequent = _frequent_shingles(docs, size)
    described = docs.mapInArrow(
        _describe(size, percent, frequent), "doc_id long, n long, f1 long, f2 long, prefix array<long>, parity array<long>"
    )
    described = scratch.write(described, "described")
    classes = described.filter("n > 0").groupBy("n", "f1", "f2").agg(F.min("doc_id").alias("class_id"))
    # Joined from its written copy, so that Spark can split the rows of a very large class over tasks.
    classes = scratch.write(classes, "classes")
    members = described.select("doc_id", "n", "f1", "f2").join(classes, ["n", "f1", "f2"], "left")
    members = scratch.write(members.select("doc_id", "n", "f1", "f2", "class_id"), "members")

    leaders = members.filter("doc_id = class_id").select("doc_id", "f1", "f2").distinct()
    postings = described.join(leaders, ["doc_id", "f1", "f2"], "left_semi").select(
        "doc_id", "n", F.posexplode("prefix").alias("pos", "shingle")
    )
    repeated = postings.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    shared = scratch.write(postings.join(repeated, "shingle").drop("holders"), "shared")
    hubs = shared.groupBy("shingle").agg(F.min(F.struct("pos", "doc_id", "n")).alias("hub"))
    shared = scratch.write(shared.join(hubs, "shingle"), "with-hubs")

    near_hub = shared.select(F.struct("doc_id", "n", "pos").alias("x"), F.col("hub").alias("y"))
    near_hub = near_hub.filter((F.col("x.doc_id") != F.col("y.doc_id")) & _may_link(percent, "x", "y"))
    pairs = near_hub.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    links = _linked(docs, scratch.write(pairs, "hub-pairs"), size, percent, frequent)
    versions = members.groupBy("doc_id").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b"))
    versions = versions.filter("a < b").join(members, "doc_id").select("a", F.col("class_id").alias("b"))
    groups = components(links.unionByName(versions), scratch, "groups")

    pairs = scratch.write(_pairs_apart(shared, described, groups, scratch, percent), "other-pairs")
    links = _linked(docs, pairs, size, percent, frequent)
    merged = components(groups.toDF("a", "b").unionByName(links), scratch, "merged")
    found = members.join(merged.withColumnRenamed("node", "class_id"), "class_id", "left")
    component = F.coalesce("root", "class_id", "doc_id")
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def _pairs_apart(shared: DataFrame, described: DataFrame, groups: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """Pairs that share a shingle, lie in different components so far and may link.

    One side is always outside the hub's component, so the members that have
    joined the hub are never paired with each other. The other side of a shingle
    with many members is cut into blocks, which Spark compares in different tasks.
    """
    placed = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("root", F.coalesce("root", "doc_id"))
    of_hub = groups.select(F.col("node").alias("hub_id"), F.col("root").alias("hub_root"))
    placed = placed.join(of_hub, F.col("hub.doc_id") == F.col("hub_id"), "left")
    placed = scratch.write(placed.withColumn("hub_root", F.coalesce("hub_root", "hub.doc_id")), "placed")
    members = placed.groupBy("shingle").agg(F.count("*").alias("members"), F.max(F.col("root") != F.col("hub_root")).alias("open"))
    blocks = members.filter("open").select("shingle", F.ceil(F.col("members") / BLOCK_ROWS).cast("int").alias("blocks"), "members")
    placed = scratch.write(placed.join(blocks, "shingle"), "open")
    crowded = placed.filter(F.col("members") > FEW_MEMBERS)
    few = scratch.write(_proposed(placed.filter(F.col("members") <= FEW_MEMBERS), percent).select(*_ids()).distinct(), "few-pairs")

    wanted = few.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(crowded.select("doc_id")).distinct()
    parity = described.select("doc_id", "n", "parity").join(wanted, "doc_id", "left_semi").distinct()
    parity = scratch.write(parity, "parity")
    few = few.join(parity.alias("x"), F.col("a") == F.col("x.doc_id")).join(parity.alias("y"), F.col("b") == F.col("y.doc_id"))
    near = _near_enough(percent, "x", "y")
    many = _proposed(crowded.join(parity, ["doc_id", "n"]), percent).filter(near).select(*_ids())
    return few.filter(near).select("a", "b").unionByName(many).distinct()


def _ids() -> list[Column]:
    return [F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")]


def _proposed(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (x, y) of members of one shingle that lie apart and whose positions leave room for a link."""
    outside = placed.filter("root != hub_root").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    others = placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    apart = (F.col("x.root") != F.col("y.root")) & (
        (F.col("x.doc_id") < F.col("y.doc_id")) | (F.col("y.root") == F.col("y.hub_root"))
    )
    tested = F.col("y.doc_id") == F.col("x.hub.doc_id")
    same = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.block") == F.col("y.block"))
    return outside.alias("x").join(others.alias("y"), same & apart & ~tested & _may_link(percent, "x", "y"))


def one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates, columns unchanged.

    Of each component the document with the smallest id stays, one without an id only
    if no other has one. Different texts under one id are different documents; of rows that
    repeat both id and text one stays. Texts without words all stay.
    """
    key = F.xxhash64("doc_id", "text")
    linked = link_documents(docs.select(key.alias("doc_id"), "text"), size, percent).filter("n_shingles > 0")
    linked = linked.groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("component"), F.count("*").alias("n_rows"))
    ids = docs.select(key.alias("key"), "doc_id").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    linked = scratch.write(linked.join(ids, "key"), "keys")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"]
    chosen = linked.groupBy("component").agg(first.alias("chosen")).select(F.col("chosen").alias("key"), F.lit(True).alias("stays"))
    marks = linked.join(chosen, "key", "left").filter("stays is null or n_rows > 1")
    marks = scratch.write(marks.select(F.col("key").alias("__key"), "stays"), "marks")
    keyed = docs.withColumn("__key", key)
    single = keyed.join(marks.select("__key"), "__key", "left_anti").select(docs.columns)
    repeated = keyed.join(marks.filter("stays"), "__key", "left_semi")
    row = F.struct(*[repeated[c] for c in docs.columns])
    one = repeated.groupBy("__key").agg(F.max_by(row, F.to_json(row)).alias("row"))
    return single.unionByName(one.select("row.*"))
