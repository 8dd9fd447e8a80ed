"""Packs tokenised documents into training sequences that take about the same time to train on.

Attention costs grow with the square of a document's length, so sequences of equal length
can differ much in cost. Documents are therefore dealt out by estimated cost, not by length alone.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlytics.llm.common import read_documents

CAPACITY = 4096
#: The id that ends every document.
END = 2
#: Tokens that are packed together. More of them even out the costs better and take more memory.
BLOCK_TOKENS = 1 << 22
#: Cost of a document of n tokens: n + ATTENTION * n ** 2, as in a model with 2048 numbers a layer.
ATTENTION = 1 / (6 * 2048)

#: What stands apart from the letters around it: endings after an apostrophe, single digits, other signs.
APART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+")
#: Unicode's white space, but for the space itself.
WHITE = "\t\n\x0b\x0c\r\x85\xa0                　"


def word_encoder(tokenizer_json: str) -> Callable[[str | None], np.ndarray]:
    """A fast encoder for tokenizers that merge lower-case words whose last sign carries ``</w>``.

    It gives the ids of the tokenizers library. A space after each word stands for the end mark:
    words hold no spaces, and the ids of signs with an end mark come before all merges, so the mark
    joins its sign first.
    """
    model = json.loads(tokenizer_json)
    special = {x["content"]: x["id"] for x in model["added_tokens"]}
    # In such files, bytes that can't be printed stand as characters from number 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {}
    for token, number in model["model"]["vocab"].items():
        if token not in special:
            sign = token.removesuffix("</w>")
            ranks[bytes(byte[c] for c in sign) + b" " * (sign != token)] = number
    words = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
    parts = re.compile("(" + "|".join(map(re.escape, special)) + ")")

    def encode(text: str | None) -> np.ndarray:
        ids: list[int] = []
        for part in parts.split(text or ""):
            if part in special:
                ids.append(special[part])
                continue
            part = unicodedata.normalize("NFC", part)
            for sign in WHITE:
                part = part.replace(sign, " ")
            part = part.replace("Σ", "σ").lower()  # lower() has another sigma at the end of words
            ids += words.encode_ordinary(APART.sub(r" \g<0> ", part) + " ")
        return np.array(ids, "<u4")

    return encode


def balance(sizes: list[int], capacity: int = CAPACITY, attention: float = ATTENTION) -> list[tuple[int, int, int, int, int]]:
    """Deals documents out to sequences: (document, start, length, sequence, offset) of each piece.

    The longest piece goes next, to the sequence of lowest cost that has room for it. A piece for
    which none has room is cut where the cheapest open sequence is full. All sequences get full: as many as the
    tokens fill have ``capacity``, and the rest goes to shorter ones whose lengths are powers of two,
    which need no padding either.
    """
    full, rest = divmod(sum(sizes), capacity)
    room = np.array([capacity] * full + [1 << k for k in range(rest.bit_length())[::-1] if rest >> k & 1], np.int64)
    used, cost, pieces = np.zeros(len(room), np.int64), np.zeros(len(room)), []
    waiting = [(-min(capacity, n - at), k, at) for k, n in enumerate(sizes) for at in range(0, n, capacity)]
    heapq.heapify(waiting)
    while waiting:
        length, k, start = heapq.heappop(waiting)
        fits = room >= -length
        at = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
        taken = min(-length, int(room[at]))
        pieces.append((k, start, taken, at, int(used[at])))
        room[at] -= taken
        used[at] += taken
        cost[at] += taken + attention * taken**2
        if taken < -length:
            heapq.heappush(waiting, (length + taken, k, start + taken))
    return pieces


def balanced_sequences(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END, attention: float = ATTENTION, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens and similar cost.

    Returns one row per piece: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``.
    A document is the ids of its text and then ``end``; a missing text counts as empty. Rows
    without ``doc_id`` and repeated rows are packed like others; further columns are left out.

    Documents are spread over the tasks at random but the same way each time, so each block of
    ``block_tokens`` has a fair mixture, whatever the order of the input. ``tokenizer`` is the path of the
    tokenizer's JSON file, read on the driver.
    """
    with open(tokenizer, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(shared.value)
        first = TaskContext.get().partitionId() << 40

        def packed(block: list[tuple[int | None, np.ndarray]]) -> Iterator[pd.DataFrame]:
            nonlocal first
            pieces = balance([len(ids) for _, ids in block], capacity, attention)
            for low in range(0, len(pieces), 500):
                rows = [
                    (block[k][0], start, n, block[k][1][start : start + n].tobytes(), len(block[k][1]), first + at, offset)
                    for k, start, n, at, offset in pieces[low : low + 500]
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]).astype({"doc_id": "Int64"})
            first += 1 + max(at for *_, at, _ in pieces)

        block, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                block.append((doc_id, np.append(encode(text), np.uint32(end))))
                tokens += len(block[-1][1])
                if tokens >= block_tokens:
                    yield from packed(block)
                    block, tokens = [], 0
        if block:
            yield from packed(block)

    spread = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return spread.repartition("row").sortWithinPartitions("row").select("doc_id", "text").mapInPandas(pack, schema)


def balanced_corpus(spark, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of similar cost, with a checksum of its ids."""
    pieces = balanced_sequences(read_documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
