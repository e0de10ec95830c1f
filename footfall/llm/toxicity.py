"""Toxicity of texts by a support vector machine over letter subsequences.

Two words are alike if they share subsequences of three letters; letters that lie apart count less.
So ``i-d-i-o-t``, ``idixot`` and an insult with an unusual ending stay close to the plain word. A
text is as toxic as its worst word. The machine is trained on sentences of labelled texts in the
space that a few landmark words span (Nyström), and folds into one weight per subsequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import stored

#: Letters of a subsequence lie within this many characters.
SPAN = 8
DECAY = 0.8
KINDS = 64
LANDMARKS = 600
PENALTY = 0.02
ROWS = 256
#: Letters that stand alone, one after the other.
SPELLED = re.compile(r"(?<!\S)[^\W\d_](?: [^\W\d_]){2,}(?!\S)")


def words_of(text: str) -> set[str]:
    """Distinct lower-cased words without outer punctuation; letters spelled out one by one are one word."""
    spelled = SPELLED.sub(lambda m: m.group().replace(" ", "."), text.lower())
    return {w.strip(punctuation) for w in spelled.split()} - {""}


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, subsequence of three letters, weight) of every occurrence.

    A word begins and ends with a mark that counts as a letter; other characters only widen gaps.
    A word's weights have a sum of squares of 1.
    """
    codes = np.frombuffer("".join(f"^{w}^" for w in words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    length = np.array([len(w) + 2 for w in words], dtype=np.int64)
    word = np.repeat(np.arange(len(words)), length)
    mark = np.zeros(len(codes), dtype=bool)
    mark[np.cumsum(length) - length] = mark[np.cumsum(length) - 1] = True
    plain = (codes >= 97) & (codes <= 122)
    letter = plain | mark | (codes >= 0xC0) & ((codes < 0x2000) | (codes > 0x206F))
    kind = np.where(mark, 0, np.where(plain, codes - 96, 27 + codes % (KINDS - 27)))[letter]
    place, word = np.flatnonzero(letter), word[letter]
    found = []
    for b in range(2, SPAN):
        near = np.flatnonzero((word[b:] == word[:-b]) & (place[b:] - place[:-b] < SPAN)) if len(word) > b else place[:0]
        weight = DECAY ** (place[near + b] - place[near] - 2)
        for a in range(1, b):
            found.append((word[near], (kind[near] * KINDS + kind[near + a]) * KINDS + kind[near + b], weight))
    word, triple, weight = (np.concatenate(c) for c in zip(*found))
    norm = np.sqrt(np.bincount(word, weight ** 2, len(words)))
    return word, triple, weight / norm[word]


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    slope: float = 4.0
    middle: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        """The machine's decision for each word: above 0 is toxic."""
        if not words:
            return np.zeros(0)
        word, triple, weight = subsequences(words)
        return np.bincount(word, weight * self.weights[triple], len(words)) + self.bias


def fit_machine(words: list[str], toxic: np.ndarray, cost: np.ndarray, landmarks: list[str]) -> ToxicityModel:
    """A linear machine with squared hinge loss in the space of the landmarks' kernel."""
    mark, triple, weight = subsequences(landmarks)
    used, column = np.unique(triple, return_inverse=True)
    basis = np.bincount(mark * len(used) + column, weight, len(landmarks) * len(used)).reshape(len(landmarks), -1)
    place = np.full(KINDS ** 3, -1)
    place[used] = np.arange(len(used))
    values, vectors = np.linalg.eigh(basis @ basis.T)
    strong = values > 1e-6 * values[-1]
    project = vectors[:, strong] / np.sqrt(values[strong])
    to_space = (basis.T @ project).astype(np.float32)
    parts = []
    for i in range(0, len(words), 250):
        some = words[i:i + 250]
        word, triple, weight = subsequences(some)
        known = place[triple] >= 0
        cells = np.bincount(word[known] * len(used) + place[triple[known]], weight[known], len(some) * len(used))
        parts.append(cells.astype(np.float32).reshape(len(some), -1) @ to_space)
    x = np.hstack([np.concatenate(parts), np.ones((len(words), 1), np.float32)])
    y = np.where(toxic, 1.0, -1.0)
    ridge = PENALTY * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    solution = np.zeros(x.shape[1])
    active = np.ones(len(x), dtype=bool)
    for _ in range(30):
        square, product = ridge.copy(), np.zeros(len(ridge))
        for i in range(0, len(x), 4096):
            near = np.flatnonzero(active[i:i + 4096]) + i
            rows = x[near] * cost[near, None].astype(np.float32)
            square += rows.T @ x[near]
            product += rows.T @ y[near]
        solution = np.linalg.solve(square, product)
        now = y * (x @ solution) < 1
        if (now == active).all():
            break
        active = now
    weights = np.zeros(KINDS ** 3)
    weights[used] = to_space @ solution[:-1]
    return ToxicityModel(weights, float(solution[-1]))


def disguises(word: str) -> list[str]:
    """The word with its letters spelled out, and with a foreign letter inside."""
    middle = len(word) // 2
    return [".".join(word), f"{word[:middle]}x{word[middle:]}", f"{word[:middle]}*{word[middle:]}"]


def train(bags: dict[int, list[tuple[str, int]]], clean: list[str], chance: int, rounds: int = 4) -> ToxicityModel:
    """Learn from toxic texts' suspicious words (with the number of sentences that hold them) and
    from words of clean texts. The usual insults are learned in disguise as well.

    Words found in at least ``chance`` sentences count as insults at once. Of a toxic text without
    any, the word that the last machine finds worst joins them if it is on the toxic side; the
    other labels are taken for errors. Without any such word each text's most frequent one counts.
    """
    insults = {w: n for bag in bags.values() for w, n in bag if n >= chance}
    if not insults:
        insults = dict(max(bag, key=lambda w: (w[1], w[0])) for bag in bags.values())
    every = sorted({w for bag in bags.values() for w, _ in bag})
    # The machine depends on the words near its border only: others join when they come close.
    near, hard = clean[:5000], []
    for _ in range(rounds):
        names = sorted(insults, key=lambda w: (-insults[w], w))
        hidden = [(d, insults[w] / 3) for w in names[:LANDMARKS // 6] for d in disguises(w)]
        words = [*names, *(d for d, _ in hidden), *near]
        toxic = np.arange(len(words)) < len(words) - len(near)
        weight = np.sqrt([*(insults[w] for w in names), *(n for _, n in hidden)])
        cost = np.append(weight / weight.sum(), np.full(len(near), 4 / len(clean))) * 1000
        # Insults, the clean words that looked worst so far, and others drawn from all.
        marks = names[:LANDMARKS // 3] + hard[:LANDMARKS // 3]
        machine = fit_machine(words, toxic, cost, list(dict.fromkeys(marks + clean[:LANDMARKS - len(marks)])))
        looks = machine.margins(clean)
        worst = [clean[i] for i in np.argsort(-looks, kind="stable")[:5000] if looks[i] > -1]
        near, hard = list(dict.fromkeys(near + worst)), list(dict.fromkeys(hard + worst[:LANDMARKS // 6]))
        margin = dict(zip(every, machine.margins(every).tolist()))
        for bag in bags.values():
            if not any(w in insults for w, _ in bag):
                word, n = max(bag, key=lambda w: (margin[w[0]], w[0]))
                if margin[word] > 0:
                    insults[word] = n
    return machine


def fit(docs: DataFrame, labels: DataFrame, toxic_texts: int = 6000, clean_texts: int = 18_000,
        suspects: int = 40, clean_words: int = 50_000) -> ToxicityModel | None:
    """Fit on at most ``toxic_texts`` and ``clean_texts`` labelled texts, those with the smallest id hashes.

    Of each toxic text at most ``suspects`` words that no clean sentence holds reach the driver,
    and ``clean_words`` words of the others. None unless both kinds occur.
    """
    marks = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("toxic")) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    usable = marks.join(docs.where("text IS NOT NULL").select("doc_id").distinct(), "doc_id") \
        .withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(2**40)))
    # Every task keeps its smallest hashes only, however many labels there are.
    chosen = usable.where("toxic").orderBy("draw", "doc_id").limit(toxic_texts) \
        .union(usable.where("NOT toxic").orderBy("draw", "doc_id").limit(clean_texts))
    # A bounded number of ids: small enough for every task.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    sentences = sample.where("draw % 4 > 0 AND text IS NOT NULL") \
        .select("doc_id", "toxic", F.explode(F.split("text", r"(?<=[.!?])\s+|\n+")).alias("sentence"))
    seen = stored(sentences.select("doc_id", "toxic", F.xxhash64("sentence").alias("sentence"), F.explode(F.array_distinct(
        F.split(F.lower("sentence"), r"\P{L}*\s+\P{L}*|^\P{L}+|\P{L}+$"))).alias("word")).where("word != ''"), "labelled-words")
    words = seen.groupBy("word").agg(F.bool_and("toxic").alias("toxic"), F.count_distinct("sentence").alias("n"))
    # Half of the clean words are the most frequent ones, the others are drawn from all.
    usual, drawn = (words.where("NOT toxic").orderBy(*order).limit(clean_words // 2).select("word").collect()
                    for order in ([F.desc("n"), "word"], [F.xxhash64("word")]))
    clean = list(dict.fromkeys(r["word"] for r in [*drawn, *usual]))
    rank = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.xxhash64("word"))
    rows = seen.where("toxic").select("doc_id", "word").distinct().join(words.where("toxic").select("word", "n"), "word") \
        .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= suspects).collect()
    bags: dict[int, list[tuple[str, int]]] = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["rank"])):
        bags.setdefault(r["doc_id"], []).append((r["word"], r["n"]))
    if not bags or not clean:
        return None
    # A word without meaning is in as many toxic sentences only, by chance, once among all words.
    share, distinct = sentences.agg(F.avg(F.col("toxic").cast("int"))).first()[0], words.count()
    model = train(bags, clean, int(np.ceil(np.log(20 * distinct) / -np.log(share)) if share < 1 else distinct))
    # The texts left out of training say which margins mean toxic.
    tested = worst_margins(sample.where("draw % 4 = 0").select(F.struct("toxic").alias("doc_id"), "text"), model).collect()
    margin = np.array([r["margin"] for r in tested])
    toxic = np.array([r["doc_id"]["toxic"] for r in tested], dtype=bool)
    if toxic.any() and not toxic.all():
        # The border with the fewest errors, in the middle of those that are equally good.
        borders = np.unique(margin)
        borders = (borders[1:] + borders[:-1]) / 2 if len(borders) > 1 else borders
        order = np.sort(margin[toxic]), np.sort(margin[~toxic])
        errors = np.searchsorted(order[0], borders) / len(order[0]) + 1 - np.searchsorted(order[1], borders) / len(order[1])
        model.middle = float(np.median(borders[errors <= errors.min() + 1e-9]))
    return model


def worst_margins(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the margin of the worst word of each row's whole text; -2 without any word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for batch in (whole.slice(i, ROWS) for i in range(0, whole.num_rows, ROWS)):
                texts = [words_of(t or "") for t in batch["text"].to_pylist()]
                words = list(set().union(*texts))
                margin = dict(zip(words, model.margins(words).tolist()))
                worst = [max(map(margin.__getitem__, ws), default=-2.0) for ws in texts]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(worst, pa.float64())], names=["doc_id", "margin"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, margin double")


def score_texts(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.7) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold`` on) of every row's whole text.

    A NULL text is an empty one; texts without words get the lowest scores. Without a model every
    score is 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    # The border that training found lies at the threshold.
    shift = np.log(threshold / (1 - threshold))
    score = 1 / (1 + F.exp(-F.lit(model.slope) * (F.col("margin") - model.middle) - float(shift)))
    return worst_margins(docs, model).select("doc_id", score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
