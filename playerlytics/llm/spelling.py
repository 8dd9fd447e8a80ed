"""Groups spelling variants: words that differ by one letter from a much commoner word."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlytics.llm.common import materialize

#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 1 << 18

#: Latin-1 bytes of letters, A-Z as a-z, and a space for everything else.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def count_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in the column ``text``, for all words that are long and common enough.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with only A-Z lower-cased.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()

        def partial() -> pd.DataFrame:
            return pd.DataFrame({"word": pd.Series([w.decode("latin-1") for w in found], dtype=object), "n": list(found.values())})

        for batch in batches:
            for text in batch["text"].dropna():
                found.update(w for w in text.encode("latin-1", "replace").translate(LETTERS).split() if len(w) >= min_letters)
                if len(found) > HELD_WORDS:
                    yield partial()
                    found.clear()
        yield partial()

    counts = docs.select("text").mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def prefix_and_pivots(word: str, rank: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Positions of a word's rarest bigrams, and of the two pivots among them.

    ``rank`` gives each bigram its place in the order of frequency. The rarest bigrams are the first three in that order
    and those equal to the third. The pivots are the rarest two that have no letter in common.
    One edit changes at most two neighbouring bigrams, so it leaves one of the pivots whole.
    """
    ranks = [rank[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[2]
    prefix = [i for i, r in enumerate(ranks) if r <= last]
    # For each end: the rarest bigram two or more places before it, and the best pair that ends there.
    rarest, best = {}, (float("inf"), (0, 0))
    for i in range(len(word) - 1):
        before = rarest.get(i - 2)
        if ranks[i] <= last and before:
            best = min(best, (ranks[i] + before[0], (before[1], i)))
        own = (ranks[i], i) if ranks[i] <= last else None
        rarest[i] = min(filter(None, (own, rarest.get(i - 1))), default=None)
    return prefix, best[1]


def near_pairs(words: DataFrame) -> DataFrame:
    """Every two words with one letter inserted, deleted or replaced, in both directions.

    ``words`` is a written table of distinct ``word`` of at least four letters, with ``n``. Returns ``word``,
    ``n``, ``near`` and ``near_n``. Of two such words, that with the rarer last prefix bigram has a
    pivot that the edit leaves whole and that is in the other's prefix, with the same letters
    before it or after it. That side of the word is the key on which pivots meet prefixes, which fixes the position of both.
    """
    bigrams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("bigram"))
    # At most 90 * 90 bigrams can be made of the letters that words have.
    counts = sorted((x["count"], x["bigram"]) for x in bigrams.groupBy("bigram").count().collect())
    rank = words.sparkSession.sparkContext.broadcast({bigram: k for k, (_, bigram) in enumerate(counts)})

    @F.pandas_udf("prefix array<int>, pivots array<int>")
    def choose(word: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([prefix_and_pivots(w, rank.value) for w in word], columns=["prefix", "pivots"])

    chosen = materialize(words.select("word", "n", choose("word").alias("at")).select("word", "n", "at.*"), "bigrams")

    def keyed(positions: str, prefix: str) -> DataFrame:
        """A row for each bigram and side: the word up to the bigram's end, or from its start."""
        sides = F.expr(f"flatten(transform({positions}, i -> array(concat('<', left(word, i + 2)), concat('>', substring(word, i + 1)))))")
        letters = F.expr("aggregate(split(word, ''), 0L, (bits, c) -> bits | shiftleft(1L, ascii(c) & 63))")
        return chosen.select(F.explode(sides).alias("side"), F.struct("word", "n").alias(prefix), letters.alias(f"{prefix}_letters"))

    def close(a: Column, b: Column) -> Column:
        """Cheap tests first: lengths, then which letters occur, then the distance itself."""
        other = F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters"))) <= 2
        return (F.abs(F.length(a) - F.length(b)) <= 1) & other & (F.levenshtein(a, b, 1) == 1)

    met = keyed("pivots", "a").join(keyed("prefix", "b"), "side").filter(close(F.col("a.word"), F.col("b.word")))
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    return met.select(ends).distinct().select("pair.a.word", "pair.a.n", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n"))


def follow(links: DataFrame) -> DataFrame:
    """The end of every chain of links from ``word`` to ``form``, as ``word`` and ``root``.

    Chains must not be circular. Each round doubles the steps taken, so few rounds suffice.
    """
    ends = materialize(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = materialize(moved, "roots")
        ends = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return ends


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``docs`` needs the column ``text``; missing and empty texts have no words, and repeated rows
    count again. ``n`` is how often the word occurs and ``n_near`` how many words are one letter away. ``form`` is the
    commonest of those (of equals, the first in code-point order) if it occurs at least ``ratio`` times as often, else null.
    ``root`` is the last word on the way from form to form, or the word itself.
    """
    words = materialize(count_words(docs, max(min_letters, 4), min_count), "words")
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near = words.join(near, "word", "left").withColumn("form_n", -F.col("best.col1"))
    found = near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("form_n") >= ratio * F.col("n"), F.struct("best.near", "form_n")).alias("form")
    )
    found = materialize(found, "near-words")
    roots = follow(found.filter("form is not null").select("word", F.col("form.near").alias("form")))
    return found.join(roots, "word", "left").select(
        "word", F.col("form.near").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.form_n").alias("form_n")
    )
