"""Near duplicates: an exact Jaccard join of word n-grams that looks at groups before documents.

All n-grams are put in one order, rare ones first. Two similar documents then share an n-gram
among the first few of each, their prefixes. The join has three steps:

1. Each document is compared with the one that looks most typical of its shared n-grams. Those
   that are similar form a group around it.
2. A matrix of n-grams and groups holds the union of the prefixes in each group, with bounds on
   its members. A document that isn't in the group queries the matrix; if the bounds show that
   no member can share enough with it, the group stays closed.
3. Groups that qualify are opened: their members are compared with the document, block by block.

A large set of near copies so becomes one row per n-gram, not one for each pair of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlytics.llm.common import NumberFilter, add_arrays, in_parts, materialize, read_documents, small_parts
from playerlytics.llm.components import connected_components
from playerlytics.llm.shingles import least_difference, parity_bits, set_number, shingle_sets

#: Size of the table of n-gram counts, and the number of parts in which it is added up.
COUNTERS, PARTS = 1 << 20, 64
#: Members of a group that are compared with a query at once.
BLOCK = 256


def commonness(docs: DataFrame, n: int) -> np.ndarray:
    """For each residue of an n-gram's hash, how common the n-grams with it are, in steps of sqrt(2).

    All documents count. The table has a fixed size; sharing a counter only makes an n-gram
    look more common, which changes the order of n-grams but not the result of the join.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for part in small_parts(batches):
            items = np.concatenate(shingle_sets(part["text"], n)) & np.uint64(COUNTERS - 1)
            total += np.bincount(items.astype(np.int64), minlength=COUNTERS)
        yield in_parts(total.astype("<u4"), PARTS)

    counts = add_arrays(docs.select("text").mapInPandas(count, "part int, numbers binary"), PARTS, "<u4")
    if not len(counts):
        counts = np.zeros(COUNTERS)
    return np.round(2 * np.log2(counts + 1)).astype(np.uint8)


def _ceil_share(size, top: int, bottom: int):
    """ceil(size * top / bottom) in whole numbers."""
    return -(-size * top // bottom)


def summarize(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: ``doc_id``, ``sig``, ``size`` and ``node`` of its n-gram set, its prefix and parity bits.

    Equal sets have the same ``node``. The prefix has ``size - ceil(percent % of size) + 1`` n-grams.
    """
    common = docs.sparkSession.sparkContext.broadcast(commonness(docs, n))

    def summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in small_parts(batches):
            rows = []
            for doc_id, sig, items in zip(part["doc_id"], part["sig"], shingle_sets(part["text"], n)):
                k = len(items)
                order = np.lexsort((items, common.value[(items & np.uint64(COUNTERS - 1)).astype(np.int64)]))
                prefix = items[order[: k - _ceil_share(k, percent, 100) + 1]].astype(np.int64)
                rows.append((doc_id, sig, k, set_number(items), prefix, parity_bits(items) if k else b""))
            yield pd.DataFrame(rows, columns=["doc_id", "sig", "size", "node", "prefix", "bits"]).astype({"doc_id": "Int64"})

    schema = "doc_id long, sig long, size long, node long, prefix array<long>, bits binary"
    return keyed(docs).mapInPandas(summary, schema)


def row_hash() -> Column:
    """A hash of ``doc_id`` and ``text``, the same for equal rows only."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), row_hash().alias("sig"), "text")


@F.pandas_udf(T.ArrayType(T.LongType()))
def possible_members(bits: pd.Series, size: pd.Series, members: pd.Series, percent: pd.Series) -> pd.Series:
    """The nodes of those ``members`` that the parity bits don't rule out as similar to a set."""
    out = []
    for own, n, others, t in zip(bits, size, members, percent):
        # |A - B| + |B - A| <= (1 - t) / (1 + t) * (|A| + |B|)
        out.append([
            m["node"] for m in others
            if 100 * min(n, m["size"]) >= t * max(n, m["size"]) and (100 + t) * least_difference(own, m["bits"]) <= (100 - t) * (n + m["size"])
        ])
    return pd.Series(out, dtype=object)


def similar_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) of nodes whose Jaccard similarity is at least ``percent`` %.

    Parity bits rule out most others. For the rest, the n-grams are taken from the texts again.
    ``sets`` has one row per node, with the ``sig`` of one row that has this set.
    """

    @F.pandas_udf(T.BooleanType())
    def possible(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        # |A - B| + |B - A| <= (1 - t) / (1 + t) * (|A| + |B|)
        most = (100 - percent) * (size_a + size_b)
        return pd.Series([(100 + percent) * least_difference(x, y) <= m for x, y, m in zip(a, b, most)], dtype=bool)

    @F.pandas_udf(T.BooleanType())
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    side = lambda c: sets.select(F.col("node").alias(c), F.col("size").alias(f"size_{c}"), F.col("bits").alias(f"bits_{c}"))
    left = pairs.join(side("a"), "a").join(side("b"), "b").filter(possible("bits_a", "bits_b", "size_a", "size_b"))
    left = materialize(left.select("a", "b"), "possible-pairs")

    nodes = left.select(F.col("a").alias("node")).union(left.select("b")).distinct()
    wanted = NumberFilter(sets.join(nodes, "node", "left_semi").select("sig"))

    def items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in small_parts(batches):
            texts = part["text"][wanted.may_hold(part["sig"])]
            yield pd.DataFrame([(set_number(x), x.tobytes()) for x in shingle_sets(texts, n)], columns=["node", "items"])

    found = keyed(docs).mapInPandas(items, "node long, items binary")
    found = found.join(nodes, "node", "left_semi").dropDuplicates(["node"])
    both = left.join(found.select(F.col("node").alias("a"), F.col("items").alias("items_a")), "a")
    both = both.join(found.select(F.col("node").alias("b"), F.col("items").alias("items_b")), "b")
    return both.filter(similar("items_a", "items_b")).select("a", "b")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents linked by a Jaccard similarity of at least ``percent`` % of their word n-grams.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``sig`` (see
    ``row_hash``), ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links reach, and
    ``first``, true for the rows with this ``doc_id`` and, of those, the smallest ``sig``. No link
    is missed. Words and n-grams are those of ``shingle_sets``. Documents without words, missing
    texts included, are linked with nothing. A missing ``doc_id`` ranks last.
    """
    every = materialize(summarize(docs, n, percent), "ngram-summaries")
    one = F.min(F.struct("doc_id", "sig", "size")).alias("one")
    sets = every.filter("size > 0").groupBy("node").agg(one, F.first("prefix").alias("prefix"), F.first("bits").alias("bits"))
    sets = materialize(sets.select("node", "one.*", "prefix", "bits"), "distinct-sets")

    # Prefix n-grams that several sets have, each with the set in which it comes first: one
    # whose other n-grams are as common, so probably the source of the copies.
    prefix = sets.select("node", F.posexplode("prefix").alias("pos", "item"))
    typical = F.min(F.struct("pos", "node")).alias("typical")
    several = prefix.groupBy("item").agg(F.count("*").alias("n"), typical).filter("n > 1")
    several = materialize(several.select("item", F.col("typical.node").alias("typical")), "shared-ngrams")
    known = NumberFilter(several.select("item"))

    @F.pandas_udf("array<struct<pos:int,item:long>>")
    def often(prefixes: pd.Series) -> pd.Series:
        at = [np.flatnonzero(known.may_hold(x)) for x in prefixes]
        return pd.Series([list(zip(k.tolist(), x[k].tolist())) for k, x in zip(at, prefixes)], dtype=object)

    rows = sets.select("node", "size", F.explode(often("prefix")).alias("at")).select("node", "size", "at.*")
    shared = materialize(rows.join(several, "item"), "ngram-holders")

    # Each set is first compared with the one that is typical of most of its shared n-grams.
    votes = shared.groupBy("node", "typical").count()
    closest = F.max_by("typical", F.struct("count", "typical")).alias("b")
    pairs = votes.groupBy(F.col("node").alias("a")).agg(closest).filter("a <> b")
    near = materialize(similar_pairs(pairs, sets, docs, n, percent), "near-pairs")
    groups = near.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("group"))
    member = shared.join(groups, "node", "left").select(
        "item", "node", "size", "pos", F.coalesce("group", "node").alias("group"), (F.col("size") - F.col("pos")).alias("rest")
    )
    member = materialize(member, "grouped-ngrams")

    # The smaller of two similar sets also shares an n-gram within a shorter prefix.
    short = F.col("size") - F.ceil(F.col("size") * (2 * percent) / (100 + percent) - 1e-9) + 1
    stored = member.filter(F.col("pos") < short)
    matrix = stored.groupBy("item", "group").agg(
        F.min("size").alias("least_size"), F.max("size").alias("most_size"), F.max("rest").alias("most_rest")
    )
    q, g = member.alias("q"), matrix.alias("g")
    enough = lambda shared, a, b: (100 + percent) * shared >= percent * (a + b)
    qualifies = (
        (F.col("q.item") == F.col("g.item"))
        & (F.col("q.group") != F.col("g.group"))
        & (F.col("g.least_size") <= F.col("q.size"))
        & (100 * F.col("g.most_size") >= percent * F.col("q.size"))
        & enough(F.least("q.rest", "g.most_rest"), F.col("q.size"), F.col("g.least_size"))
    )
    opened = q.join(g, qualifies).select("q.node", F.col("g.group").alias("group")).distinct()

    # The members of a group, in blocks, so that a query meets one row for many members.
    bits = sets.select("node", "size", "bits")
    inside = stored.select("node", "group").distinct()
    blocks = inside.groupBy("group").agg(F.floor(F.count("*") / BLOCK + 1).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks")
    blocks = inside.join(bits, "node").join(blocks, "group").groupBy("group", block.alias("block")).agg(
        F.collect_list(F.struct("node", "size", "bits")).alias("members")
    )
    near_enough = F.explode(possible_members("bits", "size", "members", F.lit(percent))).alias("b")
    others = opened.join(bits, "node").join(blocks, "group").select(F.col("node").alias("a"), near_enough).filter("a <> b")
    others = others.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = near.union(similar_pairs(others, sets, docs, n, percent))

    component = connected_components(links)
    named = every.select("doc_id", "sig", "size", "node").join(component, "node", "left").withColumn(
        "component", F.when(F.col("size") > 0, F.coalesce("component", "node"))
    )
    named = materialize(named, "named-documents")
    order = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "sig")
    firsts = named.filter("size > 0").groupBy("component").agg(F.min(order).alias("least"), F.count("*").alias("members")).filter("members > 1")
    return named.join(firsts, "component", "left").select(
        "doc_id",
        "sig",
        F.col("size").alias("n_shingles"),
        F.when(F.col("least").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        F.coalesce(F.col("least") == order, F.lit(True)).alias("first"),
    )


def similar_documents(spark, sf_dir: str) -> DataFrame:
    """The group of near duplicates, by four-word shingles, that each document of the corpus is in."""
    found = near_duplicates(read_documents(spark, sf_dir).select("doc_id", "text"), n=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")
