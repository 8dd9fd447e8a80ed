"""Scores documents by how well a small network predicts every word from both sides."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlytics.llm.common import add_arrays, in_parts, materialize, read_documents, small_parts

#: Words have numbers in GROUPS of MEMBERS each: common ones by frequency, all others share those of the last groups by their hash.
GROUPS, MEMBERS, RARE = 64, 64, 4
WORDS = GROUPS * MEMBERS
COMMON = WORDS - RARE * MEMBERS
#: Words seen on each side, and the length of a word's vector.
REACH, WIDTH = 3, 16
SHAPES = {
    "vectors": (WORDS + 1, WIDTH),
    "places": (2 * REACH, WIDTH),
    "to_group": (WIDTH, GROUPS),
    "group_bias": (GROUPS,),
    "group_vectors": (GROUPS, WIDTH),
    "to_member": (WIDTH, MEMBERS),
    "member_bias": (GROUPS, MEMBERS),
}
_PARTS = 16
_SIZE = sum(int(np.prod(s)) for s in SHAPES.values())
#: Words predicted at once when scoring, and those between two steps of training.
SCORED, TRAINED = 4096, 1024


def split_words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in small_parts(batches, 5000):
            codes, words = pd.factorize(np.array([w for t in part["text"] for w in split_words(t)], dtype=object))
            yield pd.DataFrame({"word": words, "n": np.bincount(codes, minlength=len(words))})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_numbers(texts, common: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers of all words, with gaps of ``REACH`` around each text, where each text begins, and hashes.

    A gap is filled with ``WORDS``, which stands for no word. Words outside ``common`` share
    numbers; for them the last array has a hash of the word, as Spark's ``xxhash64`` gives it.
    """
    split = [split_words(t) for t in texts]
    codes, words = pd.factorize(np.array([w for own in split for w in own], dtype=object))
    known = np.array([common.get(w, -1) for w in words], np.int64)
    digests = [0 if k >= 0 else xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass"), 42) for w, k in zip(words, known)]
    digests = np.array(digests, np.uint64).view(np.int64)
    numbers = np.where(known < 0, COMMON + (digests & (WORDS - COMMON - 1)), known)
    sizes = np.array([len(own) for own in split], np.int64)
    starts = REACH + np.cumsum(sizes + REACH) - (sizes + REACH)
    places = np.arange(len(codes)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    ids = np.full(REACH + int((sizes + REACH).sum()), WORDS)
    hashes = np.zeros(len(ids), np.int64)
    ids[places], hashes[places] = numbers[codes], digests[codes]
    return ids, starts, hashes


def number_documents(docs: DataFrame, common: dict[str, int]) -> DataFrame:
    """One row per row, with a number of its own as ``row``: ``doc_id``, the ``numbers`` of its words
    (16 bits each) and the ``hashes`` of those that are not common (64 bits each)."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in small_parts(batches):
            ids, starts, hashes = word_numbers(part["text"], shared.value)
            own = [slice(a, b - REACH) for a, b in zip(starts, [*starts[1:], len(ids)])]
            part = part.drop(columns="text").astype({"doc_id": "Int64"})
            yield part.assign(
                numbers=[ids[k].astype("<i2").tobytes() for k in own],
                hashes=[hashes[k][ids[k] >= COMMON].tobytes() for k in own],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return materialize(rows.mapInPandas(number, "row long, doc_id long, numbers binary, hashes binary"), "word-numbers")


def spaced(numbers) -> np.ndarray:
    """The numbers of all words of some documents, with gaps as in ``word_numbers``."""
    gap = np.full(REACH, WORDS, "<i2").tobytes()
    return np.frombuffer(gap + b"".join(own + gap for own in numbers), "<i2")


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the parameters named in ``SHAPES`` in one array."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        out[name] = flat[at : at + size].reshape(shape)
        at += size
    return out


def first_parameters(counts: np.ndarray, seed: int = 5) -> np.ndarray:
    """Small random vectors, and biases that give each word its frequency."""
    flat = np.random.default_rng(seed).normal(0, 0.1, _SIZE).astype(np.float32)
    p, n = unpack(flat), (counts + 1.0).reshape(GROUPS, MEMBERS)
    p["group_bias"][:] = np.log(n.sum(1) / n.sum())
    p["member_bias"][:] = np.log(n / n.sum(1, keepdims=True))
    p["places"][:] += 1
    p["vectors"][WORDS] = 0
    return flat


_AROUND = np.array([*range(-REACH, 0), *range(1, REACH + 1)])


def _choose(scores: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the ``chosen`` row in each column of ``scores``, which turns into all rows' probabilities."""
    scores -= scores.max(0)
    picked = scores[chosen, np.arange(len(chosen))]
    np.exp(scores, out=scores)
    total = scores.sum(0)
    scores /= total
    return picked - np.log(total), scores


def predict(p: dict[str, np.ndarray], ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Log-probability of the word at each place ``at``, given only the words around it.

    It is that of the word's group plus that of the word within its group, so the probabilities
    of all words add up to one. The other results are what ``gradient`` needs. Arrays have one
    column for each place, so that NumPy works along the long side.
    """
    near = ids[at + _AROUND[:, None]]
    vectors = np.take(p["vectors"], near, 0)
    hidden = np.tanh((vectors * p["places"][:, None]).sum(0).T, order="C")
    group, member = np.divmod(ids[at], MEMBERS)
    by_group, groups = _choose(p["to_group"].T @ hidden + p["group_bias"][:, None], group)
    mixed = hidden + p["group_vectors"].T[:, group]
    by_member, members = _choose(p["to_member"].T @ mixed + p["member_bias"][group].T, member)
    return by_group + by_member, near, vectors, hidden, group, member, groups, mixed, members


def gradient(p: dict[str, np.ndarray], ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slope of the summed log-probability: words around the places, the slopes of their vectors, and those of all other parameters."""
    _, near, vectors, hidden, group, member, up_group, mixed, up_member = predict(p, ids, at)
    k = np.arange(len(at))
    for up, chosen in ((up_group, group), (up_member, member)):
        np.negative(up, out=up)
        up[chosen, k] += 1
    in_group = np.zeros((len(at), GROUPS), up_group.dtype)
    in_group[k, group] = 1
    up_mixed = p["to_member"] @ up_member
    up = np.ascontiguousarray(((up_mixed + p["to_group"] @ up_group) * (1 - hidden**2)).T)
    others = {
        "places": np.ones(len(at), up.dtype) @ (vectors * up),
        "to_group": hidden @ up_group.T,
        "group_bias": up_group.sum(1),
        "group_vectors": (up_mixed @ in_group).T,
        "to_member": mixed @ up_member.T,
        "member_bias": (up_member @ in_group).T,
    }
    # The slopes of one word's vector stand together once sorted by word.
    near = near.ravel().astype(np.int16)
    order = np.argsort(near, kind="stable")
    near = near[order]
    first = np.flatnonzero(np.append(True, near[1:] != near[:-1]))
    slopes = np.add.reduceat(np.take((up * p["places"][:, None]).reshape(-1, WIDTH), order, 0), first, 0)
    words = near[first]
    slopes[words == WORDS] = 0
    return words, slopes, np.concatenate([others[name].ravel() for name in SHAPES if name != "vectors"])


def climb(values: np.ndarray, squares: np.ndarray, where, slope: np.ndarray, rate: float) -> None:
    """Moves ``values[where]`` up their slope, by less the steeper it was so far; the rest has no slope and stays."""
    seen = squares[where] + slope**2
    squares[where] = seen
    values[where] += rate * slope / np.sqrt(seen)


def train(numbered: DataFrame, flat: np.ndarray, masked: float, rate: float, seed: int) -> np.ndarray:
    """One round over all documents: every task trains a copy of the network, and the copies are averaged.

    A share ``masked`` of all words is to be predicted; copies count by their words. The network
    never sees the word that it predicts, so all words can be.
    """
    shared = numbered.sparkSession.sparkContext.broadcast(flat)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flat, slopes, seen = shared.value.copy(), np.full(_SIZE, 1e-6, np.float32), 0
        vectors, squares = unpack(flat)["vectors"], unpack(slopes)["vectors"]
        for part in small_parts(batches):
            ids = spaced(part["numbers"])
            at = np.flatnonzero(ids < WORDS)
            r = np.random.default_rng([seed, len(at)])
            at = r.permutation(at[r.random(len(at)) < masked])
            for low in range(0, len(at), TRAINED):
                now = at[low : low + TRAINED]
                words, by_word, others = gradient(unpack(flat), ids, now)
                climb(vectors, squares, words, by_word / len(now), rate)
                climb(flat, slopes, slice(vectors.size, None), others / len(now), rate)
            seen += len(at)
        padded = np.zeros(-(-(_SIZE + 1) // _PARTS) * _PARTS, np.float32)
        padded[:_SIZE], padded[_SIZE] = flat * np.float32(seen), seen
        yield in_parts(padded, _PARTS)

    total = add_arrays(numbered.select("numbers").mapInPandas(fit, "part int, numbers binary"), _PARTS, "<f4")
    return (total[:_SIZE] / total[_SIZE]).astype(np.float32) if len(total) and total[_SIZE] else flat


def score_documents(docs: DataFrame, rounds: int = 2, masked: float = 1.0, rate: float = 0.15) -> DataFrame:
    """Trains the network on the texts of ``docs`` and scores each of them.

    Returns one row per row: ``doc_id``, ``n_words``, ``log_prob``, the sum over all words of the
    log-probability of the word given those around it, and ``mean_log_prob``. A text without
    words, or a missing one, has a sum of 0 and no mean. Word counts and training take in every
    document; only the common words and the network, both of fixed size, reach the driver.

    The network predicts the shared number of a word that is not common. Its probability is
    multiplied by the word's share of all words with that number, from the counts of all words.
    A word that was not counted has the share of a word that occurs once.
    """
    counts = materialize(count_words(docs), "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON).collect()
    common = {x["word"]: k for k, x in enumerate(top)}
    key, n = F.xxhash64("word"), np.zeros(WORDS)
    for number, total in counts.groupBy(key.bitwiseAND(WORDS - COMMON - 1)).agg(F.sum("n")).collect():
        n[COMMON + number] = total
    for x, number in zip(top, word_numbers([x["word"] for x in top], {})[0][REACH :: REACH + 1]):
        n[number] -= x["n"]
    n[: len(top)] = [x["n"] for x in top]
    flat, numbered = first_parameters(n), number_documents(docs, common)
    for k in range(rounds):
        flat = train(numbered, flat, masked, rate, k)
    shared = docs.sparkSession.sparkContext.broadcast((flat, np.log(n + 1)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each text, and one with ``n_words`` -1 for each word in it that is not common."""
        flat, log_totals = shared.value
        p = unpack(flat)
        for part in small_parts(batches):
            ids, sizes = spaced(part["numbers"]), part["numbers"].str.len().to_numpy(np.int64) // 2
            starts = REACH + np.cumsum(sizes + REACH) - (sizes + REACH)
            log_prob, at = np.zeros(len(ids)), np.flatnonzero(ids < WORDS)
            for low in range(0, len(at), SCORED):
                log_prob[at[low : low + SCORED]] = predict(p, ids, at[low : low + SCORED])[0]
            rare = np.flatnonzero((ids >= COMMON) & (ids < WORDS))
            log_prob[rare] -= log_totals[ids[rare]]
            row, none = part["row"].to_numpy(), np.zeros(len(rare))
            columns = {
                "row": np.append(row, row[np.searchsorted(starts, rare, "right") - 1]),
                "key": np.append(row, np.frombuffer(b"".join(part["hashes"]), np.int64)),
                "doc_id": pd.concat([part["doc_id"].astype("Int64"), pd.Series(pd.NA, range(len(rare)), "Int64")]).array,
                "n_words": np.append(sizes, none.astype(np.int64) - 1),
                "log_prob": np.append(np.add.reduceat(log_prob, starts), none),
            }
            yield pd.DataFrame(columns)

    parts = numbered.mapInPandas(score, "row long, key long, doc_id long, n_words long, log_prob double")
    often = counts.groupBy(key.alias("key")).agg(F.log(F.sum("n")).alias("log_n")).filter("log_n > 0")
    weighed = parts.join(often, (parts["key"] == often["key"]) & (parts["n_words"] < 0), "left")
    scored = weighed.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.sum(F.col("log_prob") + F.coalesce("log_n", F.lit(0.0))).alias("log_prob"),
    )
    return scored.select("doc_id", "n_words", "log_prob", F.try_divide("log_prob", "n_words").alias("mean_log_prob"))


def corpus_scores(spark, sf_dir: str) -> DataFrame:
    """How predictable each document of the corpus is to a network trained on all of them."""
    return score_documents(read_documents(spark, sf_dir).select("doc_id", "text"))
