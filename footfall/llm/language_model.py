"""A hashed maximum-entropy language model with a class-factored softmax.

A token's probability is that of its class in its context times that of the token in its class and
context. Both factors are softmaxes over hashed n-gram and skip features of the preceding tokens,
trained by averaging the gradient updates of all partitions. The second one deals the words of a
class to ``CLASSES`` outcomes by their hash; words that share an outcome are told apart by their counts.
Counts of common words travel with the tasks, all other words are joined with the count table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored
from footfall.llm.words import _LOWER, mix, text_blocks, word_hashes, word_spans

CLASSES = 32
BUCKETS = 1 << 14  # a power of two
FEATURES = 7
RATE = 0.5
MINIBATCH = 1 << 12
COMMON_WORDS = 200_000
PART = 256  # buckets in one row of weights
END = np.uint64(0x1D8AF0C3B5E7926F)
END_CLASS = 0
_SEEDS = mix(np.arange(1, FEATURES + 1, dtype=np.uint64))
_CLASS_SEEDS = mix(np.arange(101, 101 + CLASSES, dtype=np.uint64))


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, class, text, place in the text) of every token of a block; each text has an end token.

    A word's class depends on its last two bytes, which tell languages and word forms apart.
    """
    spans = word_spans(data, offsets)
    words, first = word_hashes(data, offsets, spans)
    ends = spans[1]
    n_texts = len(offsets) - 1
    text = np.repeat(np.arange(n_texts), np.diff(first) + 1)
    begin = first[:-1] + np.arange(n_texts)
    last = first[1:] + np.arange(n_texts)
    is_word = np.ones(len(text), dtype=bool)
    is_word[last] = False
    token = np.full(len(text), END, dtype=np.uint64)
    token[is_word] = words
    kind = np.full(len(text), END_CLASS, dtype=np.int64)
    if len(words):
        tail = _LOWER[data[ends - 1]].astype(np.uint64) * np.uint64(256) + _LOWER[data[np.maximum(ends - 2, 0)]]
        kind[is_word] = (mix(tail) % np.uint64(CLASSES - 1)).astype(np.int64) + 1
    return token, kind, text, np.arange(len(text)) - begin[text]


def features(token: np.ndarray, kind: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Hashed weights' rows of every token's contexts: none, the last one, two and three words, the
    word before the last, the last two classes, and the classes two and three back."""
    def back(values: np.ndarray, k: int) -> np.ndarray:
        out = np.zeros(len(values), dtype=np.uint64)
        out[k:] = values[:-k].astype(np.uint64) + np.uint64(1)
        out[place < k] = 0
        return out
    w1, w2, w3 = (back(token, i) for i in (1, 2, 3))
    k1, k2, k3 = (back(kind, i) for i in (1, 2, 3))
    pair = mix(w1) + w2
    contexts = (np.zeros_like(w1), w1, pair, mix(pair) + w3, w2, k1 * np.uint64(64) + k2, k2 * np.uint64(64) + k3)
    return np.stack([(mix(c ^ s) & np.uint64(BUCKETS - 1)).view(np.int64) for c, s in zip(contexts, _SEEDS)])


def word_features(rows: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Weights' rows of the same contexts together with the token's class, for its outcome there."""
    shift = np.uint64(64 - (BUCKETS - 1).bit_length())
    return ((_CLASS_SEEDS[kind] ^ rows.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) >> shift).view(np.int64)


def outcomes(token: np.ndarray) -> np.ndarray:
    """Every token's outcome within its class."""
    return ((token >> np.uint64(20)) % np.uint64(CLASSES)).astype(np.int64)


def class_probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = weights.take(rows[0], axis=0)
    for r in rows[1:]:
        logits += weights.take(r, axis=0)
    # Far from what training reaches, and safe for exponentials of 32 bits.
    np.clip(logits, -60, 60, out=logits)
    np.exp(logits, out=logits)
    logits /= (logits @ np.ones(CLASSES, dtype=np.float32))[:, None]
    return logits


def chosen_probabilities(weights: np.ndarray, rows: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """The probability of each token's own class or outcome."""
    return np.concatenate([
        class_probabilities(weights, rows[:, a:a + MINIBATCH])[np.arange(len(kind[a:a + MINIBATCH])), kind[a:a + MINIBATCH]]
        for a in range(0, len(kind), MINIBATCH)])


def learn(weights: np.ndarray, rows: np.ndarray, kind: np.ndarray) -> None:
    """One gradient step for each minibatch, in place; a row's step is its summed gradient over the
    square root of its uses."""
    # Two 32-bit weights at a time, as the parts of a complex number, halve the additions.
    pairs, columns = weights.reshape(-1).view(np.complex64), np.arange(CLASSES // 2)
    for a in range(0, len(kind), MINIBATCH):
        part = rows[:, a:a + MINIBATCH]
        error = class_probabilities(weights, part)
        error[np.arange(part.shape[1]), kind[a:a + MINIBATCH]] -= 1.0
        for r in part:
            rate = (RATE / FEATURES / np.sqrt(np.bincount(r)[r])).astype(np.float32)
            step = (error * rate[:, None]).view(np.complex64)
            np.subtract.at(pairs, (r[:, None] * len(columns) + columns).reshape(-1), step.reshape(-1))


def train(docs: DataFrame) -> np.ndarray:
    """One pass over all training texts: every partition updates its own copy of the weights, and
    the copies are averaged, first in groups of partitions and then over the groups."""
    schema = "part int, branch int, n double, weights binary"

    def updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n = np.zeros((BUCKETS, CLASSES), dtype=np.float32), 0
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch["text"]):
                token, kind, _, place = tokens_of(data, offsets)
                rows = features(token, kind, place)
                learn(weights, rows, kind)
                learn(weights, word_features(rows, kind), outcomes(token))
                n += len(kind)
        if n:
            count = BUCKETS // PART
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(count), pa.int32()), pa.array([TaskContext.get().partitionId() % 64] * count, pa.int32()),
                 pa.array([float(n)] * count), pa.array([weights[i * PART:(i + 1) * PART].tobytes() for i in range(count)])],
                names=["part", "branch", "n", "weights"])

    def average(group: pd.DataFrame) -> pd.DataFrame:
        n = group["n"].sum()
        total = sum(np.frombuffer(w, np.float32) * np.float32(k / n) for w, k in zip(group["weights"], group["n"]))
        return pd.DataFrame({"part": group["part"][:1], "branch": 0, "n": n, "weights": total.tobytes()})

    rows = docs.select("text").mapInArrow(updates, schema).groupBy("part", "branch").applyInPandas(average, schema) \
        .groupBy("part").applyInPandas(average, schema).collect()
    weights = np.zeros((BUCKETS, CLASSES), dtype=np.float32)
    for row in rows:
        weights[row["part"] * PART:(row["part"] + 1) * PART] = np.frombuffer(row["weights"], np.float32).reshape(PART, CLASSES)
    return weights


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often every token occurs: token (its hash), kind (its class and outcome as one number), n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens_of(data, offsets)[:2] for _, _, data, offsets in text_blocks(batch["text"])]
            token, kind = (np.concatenate(x) for x in zip(*found))
            token, first, n = np.unique(token, return_index=True, return_counts=True)
            kind = kind[first] * CLASSES + outcomes(token)
            yield pa.RecordBatch.from_arrays(
                [pa.array(token.view(np.int64)), pa.array(kind.astype(np.int32)), pa.array(n)],
                names=["token", "kind", "n"])
    return docs.select("text").mapInArrow(count, "token long, kind int, n long") \
        .groupBy("token").agg(F.min("kind").alias("kind"), F.sum("n").alias("n"))


def common_words(counts: DataFrame) -> DataFrame:
    """The most frequent tokens and their counts, ``COMMON_WORDS`` at most: those in the highest
    steps of frequency that fit together."""
    step = F.floor(F.log2("n") * 8).cast("int")
    total, lowest = 0, 10_000
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += row["count"]
        if total > COMMON_WORDS:
            break
        lowest = row["step"]
    return counts.where(step >= lowest).select("token", "n")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row's whole text after learning from the ``training`` texts.

    Tokens are words in lower case and one end for each text. Returns doc_id, n_tokens, n_known
    (tokens met in training), train_tokens, base_score (log10 probability with add-one unigrams)
    and score (with this model). A NULL or empty text is its end alone. Rows that share a doc_id,
    NULL included, add up to one document.
    """
    weights = train(training)
    counts = stored(count_tokens(training), "token-counts")
    totals = {r["kind"]: (r["types"], r["tokens"]) for r in counts.groupBy("kind").agg(
        F.count("*").alias("types"), F.sum("n").alias("tokens")).collect()}
    n_types, n_tokens = (sum(t[i] for t in totals.values()) for i in (0, 1))
    mass = np.log10([sum(totals.get(k, (0, 0))) + 1.0 for k in range(CLASSES * CLASSES)])
    common = common_words(counts).toPandas().sort_values("token")
    shared = docs.sparkSession.sparkContext.broadcast(
        (weights, np.append(common["token"].to_numpy(np.int64), np.int64(2**63 - 1)), np.append(common["n"].to_numpy(np.int64), 0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, words, n_of = shared.value
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                token, kind, text, place = tokens_of(data, offsets)
                rows, size, outcome = features(token, kind, place), end - first, outcomes(token)
                chosen = chosen_probabilities(weights, rows, kind)
                within = chosen_probabilities(weights, word_features(rows, kind), outcome)
                within[kind == END_CLASS] = 1.0  # The end is alone in its class.
                context = np.bincount(text, np.log10(np.maximum(chosen, 1e-30)) + np.log10(np.maximum(within, 1e-30))
                                      - mass[kind * CLASSES + outcome], size)
                key = token.view(np.int64)
                at = np.searchsorted(words[:-1], key)
                hit = words[at] == key
                known = np.bincount(text[hit], minlength=size)
                logs = np.bincount(text[hit], np.log10(n_of[at[hit]] + 1.0), size)
                # What is left is looked up in the count table: one row for each text and word.
                order = np.lexsort((key[~hit], text[~hit]))
                rare, of = key[~hit][order], text[~hit][order]
                new = np.ones(len(rare), dtype=bool)
                new[1:] = (rare[1:] != rare[:-1]) | (of[1:] != of[:-1])
                start = np.flatnonzero(new)
                repeats = np.diff(np.append(start, len(rare)))
                ids = batch["doc_id"].slice(first, size)
                none = np.zeros(len(start))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([ids, ids.take(pa.array(of[start]))]),
                     pa.array(np.concatenate([np.zeros(size, bool), np.ones(len(start), bool)])),
                     pa.array(np.concatenate([mix(np.arange(size, dtype=np.uint64)).view(np.int64), rare[start]])),
                     pa.array(np.concatenate([np.bincount(text, minlength=size), repeats]).astype(np.int32)),
                     pa.array(np.concatenate([known, none]).astype(np.int32)),
                     pa.array(np.concatenate([logs, none])), pa.array(np.concatenate([context, none]))],
                    names=["doc_id", "rare", "token", "n_tokens", "n_known", "logs", "context"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, rare boolean, token long, n_tokens int, n_known int, logs double, context double")
    found = scored.join(counts.select("token", F.lit(True).alias("rare"), "n"), ["token", "rare"], "left")
    n = F.col("n_tokens")
    met = F.col("rare") & F.col("n").isNotNull()
    return found.groupBy("doc_id").agg(
        F.sum(F.when(~F.col("rare"), n).otherwise(0)).alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(met, n).otherwise(0)).alias("n_known"),
        F.sum(F.col("logs") + F.when(met, n * F.log10(F.col("n") + 1.0)).otherwise(0.0)).alias("logs"),
        F.sum("context").alias("context")) \
        .select("doc_id", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
                (F.col("logs") - F.col("n_tokens") * F.lit(float(np.log10(n_tokens + n_types + 1)))).alias("base_score"),
                (F.col("logs") + F.col("context")).alias("score"))
