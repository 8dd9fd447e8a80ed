"""Finds secrets in texts: by their form, and by how many guesses it takes to find them."""

from __future__ import annotations

import base64
import math
import os
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlytics.llm.common import read_documents

KINDS = ["assign", "access", "hex", "guess"]

_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_KEYWORD = r"(?:password|passwd|passphrase|passcode|pwd|secret|token|api[ _-]?key|credential)"
#: A name with a word that announces a credential, and the value after a colon, an equals sign, an arrow or "is".
#: The name is read on from its last such word, so that long names take no more than one pass.
_CONTEXT = re.compile(
    rf"""(?ai){_KEYWORD}(?:(?!{_KEYWORD}|->)[A-Z0-9_.-])*+["']?"""
    r"""(?:[ \t]*+\s{0,3}(?:=>|->|[:=])|\s{1,3}is:?\s)[ \t]*+\s{0,3}(["'`]?)([^\s"'`]+)"""
)
_DATE = re.compile(r"(?:(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d)")
_LONGEST_DATE = 10
#: Rows of a keyboard and the usual orders of letters and digits.
_WALKS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz"]
_NEXT = {a + b for row in _WALKS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}


def ranked_words(vocabulary: str) -> dict[str, int]:
    """Words of three letters or more with their rank by frequency, from a file of byte-pair ranks."""
    words: dict[str, int] = {}
    with open(vocabulary, "rb") as f:
        for line in f:
            word = base64.b64decode(line.split()[0]).decode("utf-8", "ignore").strip().lower()
            if len(word) > 2 and word.isalpha():
                words.setdefault(word, len(words) + 1)
    return words


def _char_cost(c: str) -> float:
    """Decimal logarithm of the number of characters one would try for ``c``."""
    return 1.0 if c.isdigit() else math.log10(26) if c.isalpha() else math.log10(33)


def guess_cost(value: str, words: dict[str, int]) -> float:
    """Decimal logarithm of the guesses for ``value``, split in the way that takes fewest.

    The value is cut into known words, dates, repeats of one character, walks over the keyboard
    or the alphabet, and single characters to be tried one by one. ``best[i]`` is the least
    cost of the first i characters. Each segment beyond the first doubles the guesses.
    """
    low, n = value.lower(), len(value)
    join, longest = math.log10(2), 24
    best = [0.0] * (n + 1)
    dates: dict[int, list[int]] = {}
    for start in range(n):
        if value[start].isdigit() and (m := _DATE.match(value, start)):
            dates.setdefault(m.end(), []).append(start)
    same = walk = 0  # where the repeat and the walk that reach this character began
    for i in range(1, n + 1):
        if i > 1 and value[i - 1] != value[i - 2]:
            same = i - 1
        if i > 1 and low[i - 2 : i] not in _NEXT:
            walk = i - 1
        options = [(best[i - 1], _char_cost(value[i - 1]))]
        for start in range(max(0, i - longest), i - 2):
            if rank := words.get(low[start:i]):
                capitals = value[start:i] != low[start:i]
                options.append((best[start] + join * (start > 0), math.log10(rank + 1) + join * capitals))
        options += [(best[start] + join * (start > 0), math.log10(365 * 100)) for start in dates.get(i, ())]
        for begin, cost in ((same, _char_cost(value[i - 1])), (walk, math.log10(4 * len(_WALKS) * 10))):
            # A word may end inside the repeat or walk; no word that lies in it whole is worth a segment.
            for start in range(begin, min(begin + longest, i - 3) + 1):
                options.append((best[start] + join * (start > 0), cost + math.log10(i - start)))
        best[i] = min(a + b for a, b in options)
    return best[n]


def find_in_text(text: str | None, words: dict[str, int], least: float) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, cost) of each secret by start and kind; None has none."""
    text = text or ""
    found = [("assign", *m.span(), None) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span(), None) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in _HEX.finditer(text)]
    known = [(a, b) for _, a, b, _ in found]
    for m in _CONTEXT.finditer(text):
        value = m[2].rstrip(".,;:!?)]}>")
        start, end = m.start(2), m.start(2) + len(value)
        if len(value) >= 6 and not any(a <= start and end <= b for a, b in known):
            if (cost := guess_cost(value, words)) >= least:
                found.append(("guess", start, end, cost))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(docs: DataFrame, vocabulary: str, least: float = 10.0) -> DataFrame:
    """Adds ``secrets``, a list of (``kind``, ``start``, ``end``, ``cost``), to each document.

    ``assign``, ``access`` and ``hex`` are secrets by their form. ``guess`` is the value after a
    name with a word such as "password" in it that would take at least 10 ** ``least`` guesses and is none of
    the others. Places count characters, the end excluded. ``vocabulary`` is the path of a file
    of byte-pair ranks, whose words are the known ones; it is read on the driver. Missing and
    empty texts have no secrets; an input column named ``secrets`` is replaced.
    """
    words = docs.sparkSession.sparkContext.broadcast(ranked_words(vocabulary))

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,cost:double>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([find_in_text(t, words.value, least) for t in texts], dtype=object)

    return docs.withColumn("secrets", search("text"))


def corpus_secrets(spark, sf_dir: str) -> DataFrame:
    """Number and places of the secrets in every document of the corpus."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = find_secrets(read_documents(spark, sf_dir).select("doc_id", "text"), vocabulary)
    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        number("guess").alias("n_guess"),
    )
