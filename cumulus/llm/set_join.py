"""Groups of documents whose sets of word runs are nearly the same.

Two documents link when their sets have a Jaccard similarity of 0.8 or more; a
group is what links reach. The join treats sets by their size:

* Small sets list all of their subsets that a partner could have in common with
  them. Equal subsets prove a link, so no pair of small sets is compared.
* Large sets enter the lists of their rarest elements. Linked sets meet in at
  least one list; what meets there is compared element by element.

The border between small and large is where listing subsets would cost more than
reading lists. Before all that, most sets leave: an element that no other set
has cannot be shared, and too many of those rule a partner out.

Members of a list are first compared with one member only. Whoever is connected
by then needs no further comparison, so large groups of near copies cost little
more than their number. Only members outside of a list's largest group go on to
meet the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.llm.columns import free_name, with_free_names
from cumulus.llm.components import components
from cumulus.llm.membership_filter import may_hold, membership_filter
from cumulus.llm.storage import stored
from cumulus.llm.text_arrays import mixed, shingles, slices, split_words

SHINGLE_WORDS = 5
#: Elements with hashes in this share of all values are looked up to find sets without partners.
LOOKED_UP = 0.3
#: Smaller sets skip that; chance would decide for them.
LEAST_LOOKED_UP = 30
#: Subsets leave out two elements at most, which is enough up to this size.
LARGEST_SMALL = 14
#: Frequent elements whose counts order the others; a bound of their table, not of the join.
FREQUENT = 1 << 17


def text_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's set size and set hash; then all elements and where each text's begin and end."""
    found, owner = shingles(split_words(texts), SHINGLE_WORDS)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(found), dtype=np.uint64)])
    return np.diff(bounds), (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64), found, bounds


def _memberships(names: tuple[str, str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n, sets, _, _ = text_sets(batch.column("text"))
            yield pa.record_batch({c: batch.column(c) for c in batch.schema.names} | {names[0]: pa.array(n, pa.int64()), names[1]: pa.array(sets)})

    return run


def _looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An element with the set that has it; 0 stands for several sets."""
    below = np.uint64(int(LOOKED_UP * 2**64))
    for batch in slices(batches):
        _, sets, found, bounds = text_sets(batch.column("text"))
        own = np.repeat(sets, np.diff(bounds))[found < below]
        found = found[found < below]
        order = np.lexsort((own, found))
        found, own = found[order], own[order]
        first = np.flatnonzero(np.diff(found, prepend=~found[:1]) != 0)
        last = np.append(first[1:], len(found))[: len(first)] - 1
        yield pa.record_batch({"element": pa.array(found[first].view(np.int64)), "set": pa.array(np.where(own[first] == own[last], own[first], 0))})


def _elements(bits: np.ndarray):
    """The sets that pass the filter, with their elements."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n, sets, found, bounds = text_sets(batch.column("text"))
            which = np.flatnonzero((n > 0) & may_hold(bits, sets))
            which = which[np.unique(sets[which], return_index=True)[1]]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.view(np.int64)))
            yield pa.record_batch({"set": pa.array(sets[which]), "n": pa.array(n[which], pa.int64()), "elements": lists.take(pa.array(which))})

    return run


def candidate_sets(docs: DataFrame, memberships: DataFrame) -> DataFrame:
    """``set``, ``n`` and ``elements`` of the different sets that may have a partner."""
    single = (
        docs.select("text").mapInArrow(_looked_up, "element long, set long").groupBy("element").agg(F.min("set").alias("set"), F.max("set").alias("other"))
        .where((F.col("set") == F.col("other")) & (F.col("set") != 0)).groupBy("set").agg(F.count("*").alias("alone"))
    )
    sets = memberships.where("n > 0").groupBy("set").agg(F.first("n").alias("n"))
    left = stored(sets.join(single, "set", "left").where((F.col("n") < LEAST_LOOKED_UP) | (5 * F.coalesce("alone", F.lit(0)) <= F.col("n"))).select("set"))
    found = docs.select("text").mapInArrow(_elements(membership_filter(left, "set")), "set long, n long, elements array<long>")
    return stored(found.join(left, "set", "left_semi").dropDuplicates(["set"]))


def frequent_elements(sets: DataFrame, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Elements that many sets have, in order, and how many."""

    def count(batches):
        for batch in batches:
            found, n = np.unique(batch.column("elements").flatten().to_numpy(), return_counts=True)
            yield pa.record_batch({"element": pa.array(found[n > 2]), "n": pa.array(n[n > 2].astype(np.int64))})

    top = sets.select("elements").mapInArrow(count, "element long, n long").groupBy("element").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "element").limit(most).toArrow()
    order = np.argsort(top["element"].to_numpy())
    return top["element"].to_numpy()[order], top["n"].to_numpy()[order]


def _rarest(elements: np.ndarray, counts: np.ndarray):
    """The list entries of each set: so many of its rarest elements that a partner must have one of them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, sets = batch.column("n").to_numpy(), batch.column("set").to_numpy()
            found, owner = batch.column("elements").flatten().to_numpy(), np.repeat(np.arange(len(n)), n)
            at = np.minimum(np.searchsorted(elements, found), max(0, len(elements) - 1))
            often = np.where(elements[at] == found, counts[at], 0) if len(elements) else np.zeros(len(found), np.int64)
            order = np.lexsort((found, often, owner))
            place = np.arange(len(found)) - np.repeat(np.cumsum(n) - n, n)
            kept = place <= n[owner] // 5
            yield pa.record_batch({"element": pa.array(found[order][kept]), "set": pa.array(sets[owner[kept]]), "n": pa.array(n[owner[kept]]), "place": pa.array(place[kept])})

    return run


def _subsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and size of all subsets that leave out a fifth of a set at most."""
    for batch in batches:
        rows = []
        for own, n, elements in zip(*(batch.column(c).to_pylist() for c in ("set", "n", "elements")), strict=True):
            parts = mixed(np.array(elements, np.int64).view(np.uint64))
            whole = parts.sum(dtype=np.uint64)
            for out in range(n // 5 + 1):
                left = [parts[list(c)].sum(dtype=np.uint64) for c in combinations(range(n), out)] if out else [np.uint64(0)]
                rows += [(int(h), n - out, own, n) for h in (whole - np.array(left, np.uint64)).view(np.int64)]
        yield pa.record_batch([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], names=["subset", "size", "set", "n"])


def largest_small_size(sets: DataFrame, entries: DataFrame) -> int:
    """Up to which size listing subsets costs less than reading the lists that a set is in."""
    lists = entries.groupBy("element").agg(F.count("*").alias("length"))
    reads = {r["n"]: r["reads"] for r in entries.where(F.col("n") <= LARGEST_SMALL).join(lists, "element").groupBy("n").agg(F.sum("length").alias("reads")).collect()}
    sizes = {r["n"]: r["count"] for r in sets.where(F.col("n") <= LARGEST_SMALL).groupBy("n").count().collect()}
    subsets = lambda n: 1 + (n >= 5) * n + (n >= 10) * n * (n - 1) // 2
    cost = {x: sum(sizes.get(n, 0) * subsets(n) if n <= x else reads.get(n, 0) for n in range(1, LARGEST_SMALL + 1)) for x in range(4, LARGEST_SMALL + 1)}
    return min(cost, key=lambda x: (cost[x], x))


def small_links(sets: DataFrame) -> DataFrame:
    """Edges between small sets. Of all sets with a subset, the smallest is linked with all that have a link there."""
    keys = sets.mapInArrow(_subsets, "subset long, size long, set long, n long")
    least = keys.groupBy("subset", "size").agg(F.min(F.struct("n", "set")).alias("least"), F.count("*").alias("members")).where("members > 1")
    return keys.join(least, ["subset", "size"]).where("4 * (n + least.n) <= 9 * size and set != least.set").select(F.col("set").alias("a"), F.col("least.set").alias("b")).distinct()


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs a, b of sets that link: 100 times the common elements reach 80 times all elements."""
    left = sets.select(F.col("set").alias("a"), F.col("n").alias("n_a"), F.col("elements").alias("of_a"))
    right = sets.select(F.col("set").alias("b"), F.col("n").alias("n_b"), F.col("elements").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").where(9 * common >= 4 * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def can_link(n, place, other_n, other_place):
    """Whether two sets can link whose first common element has these places in their orders."""
    return 9 * F.least(n - place, other_n - other_place) >= 4 * (n + other_n)


def set_links(sets: DataFrame) -> DataFrame:
    """Edges a, b between sets, enough to connect all sets that links connect."""
    entries = stored(sets.mapInArrow(_rarest(*frequent_elements(sets)), "element long, set long, n long, place long"))
    border = largest_small_size(sets, entries)
    # A large set's partner has four fifths of its size at least.
    entries = entries.where(5 * F.col("n") >= 4 * (border + 1))
    # The member with the fewest rare elements is the closest to all others.
    first = F.min(F.struct("place", "n", "set")).alias("first")
    lists = entries.groupBy("element").agg(first, F.count("*").alias("members")).where("members > 1").drop("members")
    shared = stored(entries.join(lists, "element"))
    pairs = shared.where(F.col("set") != F.col("first.set")).where(can_link(F.col("n"), F.col("place"), F.col("first.n"), F.col("first.place")))
    edges = stored(small_links(sets.where(F.col("n") <= border)).union(compared(pairs.select(F.col("set").alias("a"), F.col("first.set").alias("b")).distinct(), sets)))

    roots = components(edges)
    members = shared.drop("first").join(roots, F.col("set") == F.col("node"), "left").select("element", "set", "n", "place", F.coalesce("root", "set").alias("root"))
    by_root = stored(members.groupBy("element", "root").agg(F.count("*").alias("members")))
    largest = by_root.groupBy("element").agg(F.max(F.struct("members", "root")).alias("most"), F.count("*").alias("groups")).where("groups > 1").select("element", F.col("most.root").alias("largest"))
    members = stored(members.join(largest, "element"))
    outside = members.where("root != largest").select("element", *(F.col(c).alias(f"{c}_a") for c in ("set", "n", "place", "root", "largest")))
    meets = (F.col("root") != F.col("root_a")) & ((F.col("root") == F.col("largest_a")) | (F.col("set") > F.col("set_a")))
    rest = outside.join(members.drop("largest"), "element").where(meets & can_link(F.col("n"), F.col("place"), F.col("n_a"), F.col("place_a")))
    return edges.union(compared(rest.select(F.col("set_a").alias("a"), F.col("set").alias("b")).distinct(), sets))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Documents with ``n_shingles``, the size of their set, and ``component_id``, the smallest ``doc_id`` of their group.

    ``docs`` needs ``doc_id`` and ``text``. Words lie between white space, A to Z count as a to z, and the
    set holds every run of five words; a text of one to four words has one element. A text without words,
    or null, is in no group but its own. A group of which all ids are null has a null ``component_id``.
    The other columns of ``docs`` stay, except for ``text``; those called as the new ones are replaced.
    """
    new = ("n_shingles", "component_id")
    grouped = with_free_names(docs.drop(*new), ("n", "set", "root", "node"), lambda rows: _grouped(rows).withColumn("n_shingles", F.col("n")))
    return grouped.select(*(c for c in docs.columns if c not in ("text", *new)), *new)


def _with_roots(docs: DataFrame) -> DataFrame:
    """The documents without ``text``, with the size ``n`` of their ``set`` and the ``root`` of its group."""
    kept = docs.drop("n_shingles", "component_id", "n", "set", "root", "node")
    schema = T.StructType([*kept.schema.fields, T.StructField("n", T.LongType()), T.StructField("set", T.LongType())])
    rows = stored(kept.mapInArrow(_memberships(("n", "set")), schema).drop("text"))
    roots = components(set_links(candidate_sets(docs, rows)))
    return rows.join(roots, F.col("set") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set"))


def _grouped(docs: DataFrame) -> DataFrame:
    rows = _with_roots(docs)
    least = rows.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = rows.where("n > 0").join(least, "root").select(*rows.columns, "component_id")
    return found.unionByName(rows.where("n = 0").withColumn("component_id", F.col("doc_id")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies: the row with the smallest id of each group, texts without words included.

    Of several rows with that id, the one with the smallest hash of its text stays.
    """
    digest, copies = free_name(docs, "digest"), free_name(docs, "copies")
    keyed = docs.withColumn(digest, F.xxhash64("text"))
    rows = _with_roots(keyed.select("doc_id", "text", F.col(digest).alias("digest")))
    each = rows.where("n > 0").groupBy("root", "doc_id", "digest").agg(F.count("*").alias("copies"))
    first = each.groupBy("root").agg(F.min(F.struct("doc_id", "digest", "copies")).alias("first")).select("first.*")
    wordless = rows.where("n = 0").select("doc_id", "digest", F.lit(1).cast("long").alias("copies")).distinct()
    kept = stored(first.union(wordless).toDF("kept_id", "kept_digest", copies))
    found = keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["kept_id"]) & (keyed[digest] == kept["kept_digest"])).drop("kept_id", "kept_digest")
    repeated = found.where(F.col(copies) > 1).dropDuplicates(["doc_id", digest])
    return found.where(F.col(copies) == 1).unionByName(repeated).select(*docs.columns)
