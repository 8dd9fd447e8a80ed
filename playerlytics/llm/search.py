"""Ranked lexical search: for each query the documents that hold most of its rare terms.

Bit-sliced Bloom signatures bound every document's score from above; only documents that the bounds do not
exclude are read again and scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlytics.llm.common import add_arrays, in_parts, materialize, read_documents, small_parts

#: UTF-8 bytes of terms, A-Z as a-z, and a space for ASCII signs that separate terms.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))

#: Bits that each term sets in a document's signature, and how many bits there are for each entry.
HASHES, BITS = 4, 16
#: Documents of a block, bits of all its signatures together, and bits of one signature, at most.
BLOCK, CELLS, WIDEST = 512, 1 << 22, 1 << 20
#: Queries that are answered together. They and their terms are held by the driver and sent to every task.
QUERIES = 2048
#: Up to so many pairs of queries and documents are sent to the texts; with more, texts move to the pairs.
SENT = 1 << 18


def split_terms(text: str | None) -> list[bytes]:
    """Maximal runs of letters, digits and characters beyond ASCII, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERMS).split()


def slots(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """Where hashed terms set their bits for one level, in a row for each term."""
    x = terms ^ np.uint64((level * 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    step = (x >> np.uint64(32)) | np.uint64(1)
    return ((x[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]) & np.uint64(width - 1)).astype(np.int64)


def term_entries(texts: list[str | None]) -> tuple[list[int], list[list[np.ndarray]]]:
    """How many terms each text has, and its distinct terms' hashes by level.

    Level k lists the terms that occur 2 ** k times or more.
    """
    terms = [split_terms(t) for t in texts]
    sizes = [len(own) for own in terms]
    codes, distinct = pd.factorize(np.array([*chain.from_iterable(terms), b""], dtype=object))
    hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in distinct], np.uint64)
    pairs, times = np.unique(np.repeat(np.arange(len(texts)), sizes) * len(distinct) + codes[:-1], return_counts=True)
    doc, code = np.divmod(pairs, len(distinct))
    levels: list[list[np.ndarray]] = [[] for _ in texts]
    while len(doc):
        for own, found in zip(levels, np.split(hashes[code], np.searchsorted(doc, np.arange(1, len(texts))))):
            own.append(found)
        often = times >= 1 << len(levels[0])
        doc, code, times = doc[often], code[often], times[often]
    return sizes, levels


def signature_blocks(docs: DataFrame) -> DataFrame:
    """The index: documents with signatures of equal width, in blocks, one row for each block.

    ``docs`` has ``key`` and ``text``. A block has ``width``, ``keys`` and ``sizes`` (64-bit integers) and
    ``bits``: for each bit of the signatures, in which documents it is set.
    """

    def block(width: int, held: list[tuple[int, int, list[np.ndarray]]]) -> pd.DataFrame:
        bits = np.zeros((width, len(held)), bool)
        for k, (_, _, levels) in enumerate(held):
            for level, terms in enumerate(levels):
                bits[slots(terms, level, width), k] = True
        numbers = [np.array(x, "<i8").tobytes() for x in ([k for k, *_ in held], [n for _, n, _ in held])]
        return pd.DataFrame([(width, *numbers, np.packbits(bits, axis=1).tobytes())], columns=["width", "keys", "sizes", "bits"])

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = defaultdict(list)
        for part in small_parts(batches):
            for key, size, levels in zip(part["key"], *term_entries(part["text"].tolist())):
                if size:
                    width = min(WIDEST, 1 << (BITS * sum(map(len, levels)) - 1).bit_length())
                    held[width].append((key, size, levels))
                    if len(held[width]) >= min(BLOCK, CELLS // width):
                        yield block(width, held.pop(width))
        for width, own in held.items():
            yield block(width, own)

    return docs.select("key", "text").mapInPandas(index, "width int, keys binary, sizes binary, bits binary")


class Queries:
    """Some queries as numbers of their distinct terms, with the weight of each term in the corpus."""

    def __init__(self, texts: list[str | None]):
        terms = [split_terms(t) for t in texts]
        self.number = {t: k for k, t in enumerate(dict.fromkeys(chain.from_iterable(terms)))}
        self.terms = [[self.number[t] for t in own] for own in terms]
        self.hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in self.number], np.uint64)

    def weigh(self, docs: DataFrame) -> None:
        """Counts the documents, their terms, and in how many documents each of the queries' terms occurs."""
        number = self.number

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            holders, filled, total = Counter(), 0, 0
            for text in chain.from_iterable(b["text"] for b in batches):
                own = split_terms(text)
                holders.update(number.keys() & own)
                filled, total = filled + bool(own), total + len(own)
            yield in_parts(np.array([filled, total, *(holders[t] for t in number)], "<i8"), 1)

        counts = add_arrays(docs.select("text").mapInPandas(count, "part int, numbers binary"), 1, "<i8").tolist()
        self.filled, self.total, *holders = counts or [0, 0]
        self.weights = [math.floor(1000 * math.log((2 * self.filled + 2) / (2 * n + 1))) for n in holders]

    def norm(self, size):
        """What long documents lose: 100 for one of mean length."""
        return 25 + 75 * size * self.filled // self.total

    def score(self, text: str, queries: list[int]) -> list[int]:
        """The exact scores of a document for some of the queries."""
        terms = split_terms(text)
        times, norm = Counter(terms), self.norm(len(terms))
        value = {self.number[t]: self.weights[self.number[t]] * (10**9 * n // (1000 * n + 8 * norm)) for t, n in times.items() if t in self.number}
        return [sum(value.get(t, 0) for t in self.terms[q]) for q in queries]

    def bounds(self, width: int, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """An upper bound for the score of every query (row) in every document of a block (column).

        A term whose bits are set for level k but not for the next occurs less than 2 ** (k + 1) times.
        """
        times = np.zeros((len(self.hashes), len(sizes)), np.int64)
        rows, level = np.arange(len(self.hashes)), 0
        held = np.ones(times.shape, bool)
        while len(rows) and 1 << level <= sizes.max():
            set_ = np.bitwise_and.reduce(bits[slots(self.hashes[rows], level, width)], axis=1)
            held = held & np.unpackbits(set_, axis=1, count=len(sizes)).astype(bool)
            times[rows] = np.where(held, (2 << level) - 1, times[rows])
            some = held.any(axis=1)
            rows, held, level = rows[some], held[some], level + 1
        term, doc = times.nonzero()
        n = np.minimum(times[term, doc], sizes[doc])
        times[term, doc] = np.array(self.weights)[term] * (10**9 * n // (1000 * n + 8 * self.norm(sizes)[doc]))
        return np.array([times[own].sum(axis=0) for own in self.terms]).reshape(len(self.terms), len(sizes))


def best_documents(docs: DataFrame, index: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``query`` (its place in ``texts``), ``rank``, ``doc_id`` and ``score`` of the best ``k`` documents for each query."""
    queries = Queries(texts)
    queries.weigh(docs)
    tries = 2 * k

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for width, keys, sizes, bits in chain.from_iterable(b.itertuples(index=False) for b in batches):
            sizes = np.frombuffer(sizes, "<i8")
            yield np.frombuffer(keys, "<i8"), queries.bounds(width, sizes, np.frombuffer(bits, np.uint8).reshape(width, -1))

    def promising(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each query the documents with the highest bounds that a task sees."""
        best, own = np.zeros((len(texts), tries), np.int64), np.zeros((len(texts), tries), np.int64)
        for keys, bound in bounds(batches):
            best, own = np.hstack([best, bound]), np.hstack([own, np.broadcast_to(keys, bound.shape)])
            top = np.argpartition(-best, tries - 1, axis=1)[:, :tries]
            best, own = np.take_along_axis(best, top, 1), np.take_along_axis(own, top, 1)
        query, at = best.nonzero()
        yield pd.DataFrame({"query": query, "key": own[query, at], "bound": best[query, at]})

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in small_parts(batches):
            rows = [(q, i, s) for i, text, own in part.itertuples(index=False) for q, s in zip(own, queries.score(text, own)) if s]
            yield pd.DataFrame(rows, columns=["query", "doc_id", "score"]).astype({"doc_id": "Int64"})

    def scored(found: DataFrame) -> DataFrame:
        """Exact scores of documents that are listed in a written table with the queries for which they are wanted."""
        wanted = found.groupBy("key").agg(F.collect_set("query").alias("queries"))
        own = docs.join(F.broadcast(wanted) if found.count() <= SENT else wanted, "key")
        return own.select("doc_id", "text", "queries").mapInPandas(score, "query int, doc_id long, score long")

    def first(rows: DataFrame, n: int, *order) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= n)

    seeds = materialize(first(index.mapInPandas(promising, "query int, key long, bound long"), tries, F.desc("bound"), "key"), "seeds")
    least = first(scored(seeds), k, F.desc("score")).filter(F.col("rank") == k).select("query", "score").collect()
    floor = np.ones(len(texts), np.int64)
    for query, value in least:
        floor[query] = value

    def left(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """All documents whose bound reaches the score of the ``k``-th best known one."""
        for keys, bound in bounds(batches):
            query, at = (bound >= floor[:, None]).nonzero()
            yield pd.DataFrame({"query": query, "key": keys[at]})

    candidates = materialize(index.mapInPandas(left, "query int, key long"), "candidates")
    return first(scored(candidates), k, F.desc("score"), F.asc_nulls_last("doc_id")).select("query", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. A document scores for every term of the query
    that it holds, more for rare terms, for repeated ones and for shorter documents. Documents without
    any of the terms are left out, so missing and empty texts are never found and queries without
    terms find nothing. Repeated rows are documents of their own; of equal scores the least
    ``doc_id`` comes first and a missing one last. Repeated queries are answered each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("key", F.xxhash64("doc_id", "text"))
    index = materialize(signature_blocks(docs), "signatures")
    item = f"item_id {queries.schema['item_id'].dataType.simpleString()}"
    found = docs.sparkSession.createDataFrame([], f"{item}, rank int, doc_id long, score long")
    for some in batched(queries.select("item_id", "text").toLocalIterator(), QUERIES):
        best = best_documents(docs, index, [x.text for x in some], k)
        names = docs.sparkSession.createDataFrame([(n, x.item_id) for n, x in enumerate(some)], f"query int, {item}")
        found = found.union(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_matches(spark, sf_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item, to find where the corpus gives answers away."""
    return search(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))
