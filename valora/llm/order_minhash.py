"""Fingerprints of documents that are sensitive to the order of their words, with DataFrame functions alone.

Order MinHash: a text's k-mers of words are numbered by occurrence, so that repeats count. Hashing deals the numbered
k-mers to slots; each slot keeps its smallest few, puts them back in text order and hashes them together. Two texts
agree in a slot only if they share those k-mers in the same order.

A text with few or very long words, such as a title or a text written without spaces, has too few k-mers of words to show
an edit. It gets slots for its k-mers of characters as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import read_table, shuffle_partitions

#: Words or characters in a k-mer, slots for each kind of k-mer (a power of two), and k-mers in a slot.
UNITS, SLOTS, PICKED = 3, 32, 2
#: Texts of fewer words, or of more characters a word, get slots for characters too.
FEW_WORDS, LONG_WORDS = 32, 16

#: A bigint holds a hash in its upper bits and a word's position in its lower ones.
_POSITION_BITS = 30


def _position(item: Column) -> Column:
    return item.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))


def _hash(item: Column) -> Column:
    return item.bitwiseAND(F.lit(-(1 << _POSITION_BITS)))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` needs it in a lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def count_while(holds: Callable[[Column], Column], bits: int) -> Column:
    """The largest n below 2^bits for which ``holds(n)`` is true, where it holds for all smaller n too; else 0."""
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(bits))))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(holds(n + step), n + step).otherwise(n))


def _numbered(kmers: Column) -> Column:
    """Hashes of k-mers and their occurrence number, from sorted k-mers that carry their position."""

    def number(kmer: Column, i: Column) -> Column:
        earlier = lambda n: F.shiftrightunsigned(F.get(kmers, i - n).bitwiseXOR(kmer), _POSITION_BITS) == 0  # null: none
        occurrence = F.when(earlier(F.lit(1)), count_while(earlier, _POSITION_BITS)).otherwise(0)
        return _hash(F.xxhash64(_hash(kmer), occurrence)).bitwiseOR(_position(kmer))

    return F.transform(kmers, number)


def _slot(item: Column) -> Column:
    return F.shiftrightunsigned(item, 64 - (SLOTS.bit_length() - 1))


def _picked(items: Column) -> Column:
    """The smallest ``PICKED`` items of each slot, from sorted items."""
    return F.filter(items, lambda v, i: F.coalesce(_slot(F.get(items, i - PICKED).bitwiseXOR(v)) != 0, F.lit(True)))


def _tuples(picked: Column, kind: Column) -> Column:
    """For each slot with items: its number and the hash of its items in text order, as ten hexadecimal digits.

    Slots of words (kind 0) are numbered from 0, slots of characters (kind 1) from ``SLOTS``.
    """

    def entry(v: Column, i: Column) -> Column:
        others = [F.when(_slot(F.get(picked, i + n)) == _slot(v), F.get(picked, i + n)) for n in range(1, PICKED)]
        by_place = lambda x: F.struct(_position(x).alias("at"), _hash(x).alias("hash"))
        members = F.sort_array(F.transform(F.filter(F.array(v, *others), lambda x: x.isNotNull()), by_place))
        digits = F.lower(F.hex(F.xxhash64(F.transform(members, lambda m: m["hash"]))))
        first = (i == 0) | (_slot(F.get(picked, i - 1)) != _slot(v))
        return F.when(first, F.concat(F.lpad(F.hex(_slot(v) + kind * SLOTS), 2, "0"), F.lpad(F.right(digits, F.lit(8)), 8, "0")))

    return F.filter(F.transform(picked, entry), lambda e: e.isNotNull())


def _entries(units: Column, kind: Column) -> Column:
    """A fingerprint's entries for the k-mers of hashed words or characters."""
    kmers = F.transform(units, lambda x, i: _hash(F.xxhash64(x, *(F.get(units, i + n) for n in range(1, UNITS)))).bitwiseOR(i.cast("long")))
    return let(F.sort_array(let(F.sort_array(kmers), _numbered)), lambda items: let(_picked(items), lambda p: _tuples(p, kind)))


def signature(text: Column) -> Column:
    """The fingerprint's entries. Words end at white space; null texts are empty, and an empty text is one empty word."""
    text = F.coalesce(text, F.lit(""))
    hashes = lambda pattern: F.transform(F.split(text, pattern), lambda unit: F.xxhash64(unit))

    def kinds(words: Column) -> Column:
        sparse = (F.size(words) < FEW_WORDS) | (F.length(text) > LONG_WORDS * F.size(words))
        return F.array(words, F.when(sparse, hashes("")).otherwise(F.array().cast("array<bigint>")))

    return F.flatten(F.transform(let(hashes(r"\s+"), kinds), _entries))


def likeness(a: Column, b: Column) -> Column:
    """The share of slots in which two fingerprints agree, of those that either fills: of words or characters, whichever is larger."""
    slots = lambda entries: F.transform(entries, lambda e: F.left(e, F.lit(2)))
    of_words = lambda entries: F.filter(entries, lambda e: e < f"{SLOTS:02X}")
    of_characters = lambda entries: F.filter(entries, lambda e: e >= f"{SLOTS:02X}")
    share = lambda a, b: F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(slots(a), slots(b))))
    return F.greatest(*(share(kind(a), kind(b)) for kind in (of_words, of_characters)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``: the given columns of the row with the next larger ``doc_id``; of the first row, for the last one.

    Rows are dealt to ranges of keys, and each range also gets the first row of the range after it, so that no task
    orders the whole table. Rows without a key are left out.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    parts = 4 * shuffle_partitions(docs.sparkSession)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 10 * parts)).first()[0] or []

    def part(bounds: list[int]) -> Column:
        known = F.array(*(F.lit(b).cast("long") for b in bounds))
        return count_while(lambda n: F.coalesce(F.get(known, n - 1) <= F.col("doc_id"), F.lit(False)), len(bounds).bit_length())

    cuts = sorted(set(cuts)) or [0]
    starts = sorted(r[0] for r in docs.groupBy(part(cuts).alias("part")).agg(F.min("doc_id")).select("min(doc_id)").collect()) or [0]
    first = F.col("doc_id").isin(starts)
    before = F.when(F.col("part") == 1, len(starts)).otherwise(F.col("part") - 1)
    place = lambda p, guest: F.struct(p.cast("int").alias("part"), F.lit(guest).alias("guest"))
    dealt = (docs.withColumn("part", part(starts))
             .withColumn("place", F.explode(F.when(first, F.array(place(F.col("part"), False), place(before, True)))
                                            .otherwise(F.array(place(F.col("part"), False))))))
    order = Window.partitionBy("place.part").orderBy("place.guest", "doc_id")
    return (dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).where(~F.col("place.guest")).drop("part", "place"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited text ends with the beginning of the next document in place of its own last quarter.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("entries", signature(F.col("text"))), ["text", "entries"])
    n, quarter = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.left("text", n - quarter), F.left("next.text", quarter))
    both = pairs.select("doc_id", n.cast("long").alias("n_chars"), "entries", F.col("next.entries").alias("next_entries"),
                        edited.alias("edited"))
    both = both.withColumn("edited_entries", signature(F.col("edited")))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.array_join("entries", "").alias("fingerprint"),
        F.array_join("edited_entries", "").alias("edited_fingerprint"),
        likeness(F.col("entries"), F.col("edited_entries")).alias("near_edited"),
        likeness(F.col("entries"), F.col("next_entries")).alias("near_next"))
