"""Join similar documents: sets of word n-grams whose Jaccard similarity reaches a threshold, without losing a link.

Each set is ordered rarest first. Two similar sets then share one of their first few n-grams, so only these prefixes
are joined. Sizes and positions bound what a pair can share, and so do bitmaps of one or two bits per n-gram; the pairs
that pass are verified on their full sets, once.

Copies of one text would make a number of pairs that grows with the square of their count. Equal sets are therefore
one node from the start, and the others are joined in two rounds: first each node with the one that has the fewest
rarer n-grams (of a text and its edited copies, that is the text itself), then only nodes that the first round has
left in different components.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import WHITESPACE_WORDS, slices, split_words
from .components import connected_components
from .storage import free_name, read_table, stored, with_row_keys

#: Words in an n-gram, and the similarity of a link in percent.
WORDS, PERCENT = 5, 75
#: The most frequent n-grams that are ordered by their count; all rarer ones come before them, ordered by hash.
#: This sets how many candidates there are, never which pairs are found.
COMMON = 1 << 18
#: Common n-grams that a task reports.
REPORTED = 1 << 14

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Set sizes of one bin differ by up to this factor.
_BIN = 1.05
#: Slots of the bitmap that marks the documents to verify.
_SLOTS, _APART = 1 << 25, 1_000_003
_SLICE_BYTES = 4 << 20


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct n-grams; a shorter text has one of all its words, or none."""
    split = split_words(texts, WHITESPACE_WORDS)
    hashes = split.hashes()[split.codes]
    grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        grams = (grams ^ hashes[i:i + len(grams)]) * _MIX
        grams ^= grams >> np.uint64(29)
    for start, end in zip(split.offsets[:-1].tolist(), split.offsets[1:].tolist()):
        if end - start >= words:
            yield np.unique(grams[start:end - words + 1])
        else:  # the count keeps short texts apart from n-grams
            whole = np.full(min(1, end - start), end - start, np.uint64)
            for h in hashes[start:end]:
                whole = (whole ^ h) * _MIX
            yield whole


def _node(grams: np.ndarray) -> int:
    """An identity of the set."""
    mixed = (grams ^ (grams >> np.uint64(31))) * _MIX
    total = mixed.sum(dtype=np.uint64, keepdims=True) * _MIX
    return int((total ^ np.bitwise_xor.reduce(mixed) ^ np.uint64(len(grams))).view(np.int64)[0])


def parity_bits(grams: np.ndarray) -> bytes:
    """Whether an odd number of the set's n-grams falls into each slot; the slots are the power of two from the set's size on.

    Bits that differ between two sets count n-grams that only one of them has, though not all of these.
    """
    slots = max(64, 1 << (len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """A lower bound of how many n-grams only one of two sets has, from their parity bits."""
    x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)))).sum())


def _describe(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, node, size, bits) of documents, and rows (gram, n) of n-grams that a task has seen in several documents."""
    schema = "doc_id long, node long, size int, bits binary, gram long, n long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, seen = ["doc_id", "node", "size", "bits", "gram", "n"], Counter()
        for part in slices(batches, limit=_SLICE_BYTES):
            sets = list(shingle_sets(part.column("text")))
            grams, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts > 1
            seen.update(dict(zip(grams[often].view(np.int64).tolist(), counts[often].tolist())))
            if len(seen) > 8 * REPORTED:
                seen = Counter(dict(seen.most_common(2 * REPORTED)))
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([_node(s) for s in sets], pa.int64()),
                                              pa.array(list(map(len, sets)), pa.int32()),
                                              pa.array(map(parity_bits, sets), pa.binary()), none, none], names)
        top = seen.most_common(REPORTED)
        none = pa.nulls(len(top), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none.cast(pa.int32()), pa.nulls(len(top), pa.binary()),
                                          pa.array([g for g, _ in top], pa.int64()), pa.array([n for _, n in top], pa.int64())], names)

    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema))


def _prefixes(docs: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """The rarest n-grams of each set: gram, node, size, and place (how many of the set's n-grams are rarer)."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, done = shared.value, set()
        order = np.argsort(known)
        ranked, rank = known[order], (order + 1).astype(np.int32)
        for part in slices(batches, limit=_SLICE_BYTES):
            grams, nodes, sizes = [np.zeros(0, np.uint64)], [], []
            for own in shingle_sets(part.column("text")):
                node, n = _node(own), len(own)
                if n and node not in done:
                    done.add(node)
                    if len(ranked):
                        at = np.searchsorted(ranked, own).clip(max=len(ranked) - 1)
                        own = own[np.argsort(np.where(ranked[at] == own, rank[at], 0), kind="stable")]
                    grams.append(own[:n - -(-percent * n // 100) + 1])
                    nodes.append(node)
                    sizes.append(n)
            lengths = np.array([len(g) for g in grams[1:]], np.int64)
            place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), lengths)),
                 pa.array(np.repeat(np.array(sizes, np.int32), lengths)), pa.array(place.astype(np.int32))],
                ["gram", "node", "size", "place"])

    return docs.select("text").mapInArrow(run, "gram long, node long, size int, place int")


def _needed(a: Column, b: Column, percent: int) -> Column:
    """How many n-grams two sets of these sizes share at least if they are similar."""
    return F.ceil((a + b) * percent / F.lit(100.0 + percent) - 1e-9)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filter, for two sets whose first common n-gram is this row's."""
    size, place = (lambda x: F.col(f"{x}size")), (lambda x: F.col(f"{x}place"))
    return ((size(a) * 100 >= size(b) * percent) & (size(b) * 100 >= size(a) * percent)
            & (F.least(size(a) - place(a), size(b) - place(b)) >= _needed(size(a), size(b), percent)))


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that are similar. ``nodes`` maps each node to one of its documents, its size and its bits."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            sizes = part.column("a_size").to_numpy().astype(np.int64) + part.column("b_size").to_numpy()
            least = [least_difference(x, y) for x, y in zip(part.column("a_bits").to_pylist(), part.column("b_bits").to_pylist())]
            most = sizes * (100 - percent) / (100 + percent) + 1e-6
            yield part.select(["a", "b", "a_doc", "b_doc"]).filter(pa.array(np.array(least, np.int64) <= most))

    first = lambda end: nodes.select(F.col("node").alias(end), *(F.col(c).alias(f"{end}_{n}") for c, n in (
        ("doc_id", "doc"), ("size", "size"), ("bits", "bits"))))
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                   .join(first("a"), "a").join(first("b"), "b").mapInArrow(near, "a long, b long, a_doc long, b_doc long"))
    # A bitmap of fixed size keeps most documents without a candidate pair out; the joins below drop the rest.
    # Row keys count from 0 in each partition, whose number is in the upper bits; the factor sets partitions apart.
    slot = lambda doc: F.pmod(F.pmod(doc, F.lit(_SLOTS)) + F.pmod(F.shiftright(doc, 33), F.lit(_SLOTS)) * _APART, F.lit(_SLOTS)).cast("int")
    slots = pairs.select(F.explode(F.array(slot("a_doc"), slot("b_doc"))).alias("slot")).distinct().toArrow().column("slot").to_numpy()
    bitmap = np.zeros(_SLOTS, bool)
    bitmap[slots] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bitmap, bitorder="little"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for part in slices(batches, limit=_SLICE_BYTES):
            doc = part.column("doc_id").to_numpy()
            slot = (doc % _SLOTS + (doc >> 33) % _SLOTS * _APART) % _SLOTS
            part = part.filter(pa.array((bits[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            own = [s.view(np.int64) for s in shingle_sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([int((s < 0).sum()) for s in own], pa.int32()),
                                              pa.array(own, pa.list_(pa.int64()))], ["doc_id", "low", "grams"])

    found = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sets, "doc_id long, low int, grams array<long>"))
    side = lambda end: found.select(F.col("doc_id").alias(f"{end}_doc"), F.col("low").alias(f"{end}_low"), F.col("grams").alias(end))
    n, m = F.size("x"), F.size("y")
    # Suffix filter: what lies on either side of a value in the middle bounds the overlap.
    most = F.least("x_low", "y_low") + F.least(n - F.col("x_low"), m - F.col("y_low"))
    pairs = pairs.withColumnsRenamed({"a_doc": "x_doc", "b_doc": "y_doc"}).join(side("x"), "x_doc").join(side("y"), "y_doc")
    return stored(pairs.where(most >= _needed(n, m, percent)).where(F.size(F.array_intersect("x", "y")) >= _needed(n, m, percent)).select("a", "b"))


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents that links connect: doc_id, n_shingles (the set's size) and component_id.

    Two documents link if their sets' similarity is ``percent`` or more. ``component_id`` is the smallest ``doc_id``
    that a document reaches over links, itself included. Documents without words, null or empty, link with nothing.
    Rows without ``doc_id`` are left out; rows that repeat one must repeat the text too.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    described = _describe(docs)
    frequent = (described.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "gram").limit(COMMON).toArrow())
    common = frequent.column("gram").to_numpy().view(np.uint64)[::-1]  # rarest first
    own = described.where("gram is null").select("doc_id", "node", "size")
    nodes = stored(described.where("size > 0").groupBy("node").agg(F.min(F.struct("doc_id", "size", "bits")).alias("first"))
                   .select("node", "first.*"))

    by_gram = Window.partitionBy("gram")
    rows = (_prefixes(docs, common, percent)
            .withColumn("several", F.min("node").over(by_gram) != F.max("node").over(by_gram)).where("several").drop("several"))
    rows = stored(rows)
    hub = F.first(F.struct("node", "size", "place")).over(by_gram.orderBy("place", "size", "node"))
    starred = rows.withColumn("hub", hub).where("hub.node != node").select(
        F.col("node").alias("a"), F.col("hub.node").alias("b"), "size", "place",
        F.col("hub.size").alias("hub_size"), F.col("hub.place").alias("hub_place"))
    links = _verified(starred.where(_may_link("", "hub_", percent)), nodes, docs, percent)

    component = connected_components(links)
    placed = rows.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = placed.withColumn("main", F.first("component").over(by_gram.orderBy("place", "size", "node")))
    placed = placed.withColumn("split", F.min("component").over(by_gram) != F.max("component").over(by_gram)).where("split")
    # Nodes that share the gram before, too, meet there already.
    before = F.lag("gram").over(Window.partitionBy("node").orderBy("place"))
    placed = stored(placed.select("gram", "node", "size", "place", "component", "main", before.alias("before")))
    size_bin = lambda size: F.floor(F.log(size) / F.log(F.lit(_BIN)))
    # A partner shares what comes from this place on at most; that bounds its size.
    most = F.least(F.col("size") * 100 / percent, (F.col("size") - F.col("place")) * (100 + percent) / percent - F.col("size"))
    least = F.col("size") * percent / 100
    others = (placed.where("component != main").where(most >= least - 1e-6)
              .withColumn("bin", F.explode(F.sequence(size_bin(least - 1e-6), size_bin(most + 1e-6)))))
    left = others.select("gram", "bin", F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("place").alias("a_place"),
                         F.col("component").alias("a_component"), F.col("before").alias("a_before"))
    right = placed.select("gram", size_bin(F.col("size")).alias("bin"), F.col("node").alias("b"), F.col("size").alias("b_size"),
                          F.col("place").alias("b_place"), F.col("component").alias("b_component"), F.col("before").alias("b_before"))
    first_met = F.coalesce(F.col("a_before") != F.col("b_before"), F.lit(True))
    crossing = left.join(right, ["gram", "bin"]).where("a_component != b_component").where(first_met & _may_link("a_", "b_", percent))
    links = links.unionByName(_verified(crossing, nodes, docs, percent))

    first = lambda end: nodes.select(F.col("node").alias(end), F.col("doc_id").alias(f"{end}_doc"))
    edges = links.join(first("a"), "a").join(first("b"), "b").select(F.col("a_doc").alias("a"), F.col("b_doc").alias("b"))
    reached = connected_components(edges).withColumnRenamed("node", "doc_id")
    grouped = nodes.join(reached, "doc_id", "left").select("node", F.coalesce("component", "doc_id").alias("component_id"))
    return own.join(grouped, "node", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of similar documents that it belongs to."""
    return similar_groups(read_table(spark, folder, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without those that are similar to another one; of each group, the smallest ``doc_id`` stays.

    Rows count one by one: one of several equal rows stays, and rows without ``doc_id`` stay unless a similar one does.
    """
    key = free_name(docs, "row_key")
    keyed = with_row_keys(docs, key)
    groups = similar_groups(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key")))
    kept = groups.join(keyed.select(key, "doc_id"), key).groupBy("component_id").agg(first.alias("first")).select(F.col("first.key").alias(key))
    return keyed.join(kept, key, "left_semi").select(docs.columns)
