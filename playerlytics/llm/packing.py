"""Packs tokenised documents into as few fixed-length training sequences as it can."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlytics.llm.common import materialize, read_documents

CAPACITY = 1024
#: The id that ends every document.
END = 2

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def fast_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """A faster encoder with the ids of a byte-level tokenizer whose ids follow its order of merges."""
    model = json.loads(tokenizer_json)
    special = {x["content"]: x["id"] for x in model["added_tokens"]}
    # In such files, bytes that can't be printed stand as characters from number 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in token): k for token, k in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    """The ids of ``text`` as little-endian unsigned 32-bit integers."""
    return np.array(encoding.encode(text or "", allowed_special="all"), "<u4").tobytes()


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document is the ids of its text and then ``end``; a missing text counts as empty. Only
    documents over ``capacity`` ids are cut, into full pieces after a first one with the rest.
    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers. ``tokenizer`` is
    the path of a byte-level tokenizer's JSON file, read on the driver.
    """
    with open(tokenizer, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = fast_encoding(shared.value)
        for batch in batches:
            for low in range(0, len(batch), 500):
                rows = []
                for doc_id, text in batch.iloc[low : low + 500].itertuples(index=False):
                    ids = encode(encoding, text) + last
                    n = len(ids) // 4
                    starts = [0, *range(n % capacity or capacity, n, capacity), n]
                    rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(starts, starts[1:]))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def best_pattern(values: np.ndarray) -> Counter:
    """The most valuable set of lengths that fits a sequence, by dynamic programming.

    ``values[n]`` is the value of one piece of length n, 0 if there is none left.
    """
    capacity = len(values) - 1
    best, pick = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        total = best[room - 1 :: -1][:room] + values[1 : room + 1]
        n = int(total.argmax())
        best[room], pick[room] = (total[n], n + 1) if total[n] > best[room - 1] else (best[room - 1], 0)
    pattern, room = Counter(), capacity
    while room:
        pattern[int(pick[room])] += pick[room] > 0
        room -= int(pick[room]) or 1
    return +pattern


def fractional_patterns(counts: np.ndarray, portions: int = 4, rate: float = 2.0) -> Counter:
    """An approximate solution of the configuration linear program: patterns and their shares.

    Minimises the number of sequences under the condition that the patterns cover every length
    as often as it occurs. Multiplicative weights price the lengths: the more of a length is
    covered, the less it is worth. Each round adds the most valuable pattern, as often as covers
    1 / ``portions`` of its scarcest length.
    """
    capacity = len(counts) - 1
    covered, chosen = np.zeros(len(counts)), Counter()
    size = np.arange(capacity + 1) / capacity
    while True:
        share = covered / np.maximum(counts, 1)
        open_ = (counts > 0) & (share < 1 - 1e-9)
        if not open_.any():
            return chosen
        pattern = best_pattern(np.where(open_, size * np.exp(-rate * share), 0))
        lengths, times = np.array(list(pattern)), np.array(list(pattern.values()))
        step = np.minimum(counts[lengths] / portions, counts[lengths] - covered[lengths]) / times
        covered[lengths] += step.min() * times
        chosen[tuple(sorted(pattern.elements(), reverse=True))] += float(step.min())


def best_fit(counts: np.ndarray) -> Counter:
    """Packs the lengths from the longest down, each into the fullest sequence with room for it."""
    capacity = len(counts) - 1
    by_room: list[list[tuple[int, ...]]] = [[] for _ in counts]
    rooms = 0  # bit r is set if a sequence has room for r more
    for n in range(capacity, 0, -1):
        for _ in range(int(counts[n])):
            room, own = capacity, ()
            if fits := rooms >> n:
                room = n + (fits & -fits).bit_length() - 1
                own = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            by_room[room - n].append((*own, n))
            rooms |= 1 << (room - n)
    return Counter(x for own in by_room for x in own)


def pack_lengths(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each, using every piece exactly once.

    ``counts[n]`` pieces have length n. The shares of patterns that fill a sequence are rounded
    down, and best fit packs what that leaves.
    """
    left, packed = counts.astype(np.int64).copy(), Counter()
    for pattern, share in fractional_patterns(counts).items():
        if sum(pattern) == len(counts) - 1 and (copies := int(share + 1e-6)):
            need = np.bincount(pattern, minlength=len(counts))
            copies = min(copies, *(int(left[n] // need[n]) for n in set(pattern)))
            left -= copies * need
            packed[pattern] += copies
    return sorted(((p, c) for p, c in (packed + best_fit(left)).items() if p and c), reverse=True)


def number_pieces(pieces: DataFrame, capacity: int, slice_rows: int) -> DataFrame:
    """Writes ``pieces`` with ``_place``: a ``slice`` of the table, and the piece's ``number`` among those of its length there.

    Each task numbers its own pieces as they come, in slices of at least ``slice_rows``, so no piece is moved for it.
    """

    @F.pandas_udf("slice long, number long")
    def number(lengths: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own, seen = TaskContext.get().partitionId() << 32, np.zeros(capacity + 1, np.int64)
        for length in lengths:
            if seen.sum() >= slice_rows:
                own, seen = own + 1, np.zeros(capacity + 1, np.int64)
            yield pd.DataFrame({"slice": own, "number": length.groupby(length).cumcount() + seen[length]})
            seen += np.bincount(length, minlength=capacity + 1)

    return materialize(pieces.withColumn("_place", number.asNondeterministic()("length")), "numbered-pieces")


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY, slice_rows: int = 500_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, the place of each piece, to ``pieces``.

    ``pieces`` has a ``length`` from 1 to ``capacity``; all its columns are kept. Only the number of
    pieces of each length reaches the driver. Pieces of one length are numbered (see ``number_pieces``), and
    the numbers are dealt out to the places for that length. What is moved is counts, never the pieces.
    """
    numbered = number_pieces(pieces, capacity, slice_rows)
    sizes = numbered.groupBy("length", "_place.slice").count()
    counts = np.zeros(capacity + 1, np.int64)
    for n, count in sizes.groupBy("length").agg(F.sum("count")).collect():
        counts[n] = count
    # One entry for each length in each pattern: the first number placed there, and where.
    first, entries = np.cumsum(counts) - counts, []
    taken, sequences = first.copy(), 0
    for pattern, copies in pack_lengths(counts) if counts.any() else []:
        offset = 0
        for n, times in sorted(Counter(pattern).items(), reverse=True):
            entries.append((taken[n], times, sequences, offset))
            taken[n] += times * copies
            offset += n * times
        sequences += copies
    begins, times, sequence, offset = np.array(sorted(entries) or [(0, 1, 0, 0)], np.int64).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = number.to_numpy() + first[length.to_numpy()]
        k = np.searchsorted(begins, at, "right") - 1
        copy, nth = np.divmod(at - begins[k], times[k])
        return pd.DataFrame({"sequence_id": sequence[k] + copy, "offset": offset[k] + nth * length.to_numpy()})

    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("length").alias("_length"), F.col("slice").alias("_slice"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    # At most a row for each length and slice.
    found = numbered.join(F.broadcast(offsets), (F.col("length") == F.col("_length")) & (F.col("_place.slice") == F.col("_slice")))
    return found.withColumn("_at", place("length", F.col("_place.number") + F.col("_before"))).select(
        *pieces.columns, "_at.sequence_id", "_at.offset"
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_corpus(spark, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed corpus, with a checksum of its ids."""
    pieces = cut_documents(read_documents(spark, sf_dir), default_tokenizer())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place_pieces(digests)
