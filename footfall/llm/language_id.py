"""Language identification with unigram pieces summed over all segmentations.

Each language has its own probabilities over the pieces of one fixed public vocabulary. A word's
probability in a language is the sum over every way to cut it into pieces, computed with the
forward algorithm; a text's score adds up its words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

START = "▁"
LONGEST_WORD = 32
KNOWN_WORDS = 300_000
ROWS = 256
UNDETERMINED = "und"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether the checksum of the id's text falls in fold 0; ids that are NULL never do."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def training_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """The ``per_language`` labelled texts of each language with the smallest hashes."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()) \
        .select("lang", "text", F.xxhash64("doc_id", "text").alias("draw"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    last = labelled.select("lang", "draw").withColumn("place", place) \
        .where(F.col("place") <= per_language).groupBy("lang").agg(F.max("draw").alias("last"))
    # One row a language: every task gets them, and no text moves.
    return labelled.join(F.broadcast(last), "lang").where(F.col("draw") <= F.col("last")).select("lang", "text")


def _hash(codes: np.ndarray) -> np.ndarray:
    """Hash of every prefix of rows of code points, column by column."""
    out = np.zeros(codes.shape, dtype=np.uint64)
    h = np.zeros(len(codes), dtype=np.uint64)
    for j in range(codes.shape[1]):
        h = (h + codes[:, j] + np.uint64(1)) * _BASE
        h ^= h >> np.uint64(29)
        out[:, j] = h
    return out


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32) \
        .reshape(len(words), length).astype(np.uint64)


class LanguageModel:
    """Piece probabilities for each language; ``total`` pseudo-counts smooth unseen pieces."""

    def __init__(self, counts: dict[tuple[str, str], int], pieces: list[str], smoothing: float = 0.1):
        self.languages = sorted({lang for lang, _ in counts})
        self.longest = max(map(len, pieces))
        place = {p: i for i, p in enumerate(pieces)}
        table = np.full((len(pieces), len(self.languages)), float(smoothing))
        for (lang, piece), n in counts.items():
            table[place[piece], self.languages.index(lang)] += n
        table /= table.sum(axis=0)
        keys = np.array([_hash(_codes([p], len(p)))[0, -1] for p in pieces], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.table = np.vstack([table[order], np.zeros(len(self.languages))])
        # A character outside the vocabulary counts the same in every language.
        self.unknown = 1e-7

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Natural log probability of each word by language."""
        scores = np.zeros((len(words), len(self.languages)))
        marked = [START + w for w in words]
        lengths = np.array([len(w) for w in marked])
        for row in np.flatnonzero(lengths > LONGEST_WORD):
            scores[row] = self._long_word_score(marked[row])
        for length in np.unique(lengths[lengths <= LONGEST_WORD]):
            rows = np.flatnonzero(lengths == length)
            codes = _codes([marked[r] for r in rows], length)
            forward = np.zeros((length + 1, len(rows), len(self.languages)))
            forward[0] = 1.0
            for start in range(length):
                hashes = _hash(codes[:, start:start + self.longest])
                for j in range(hashes.shape[1]):
                    at = np.searchsorted(self.keys[:-1], hashes[:, j])
                    hit = self.keys[at] == hashes[:, j]
                    p = self.table[np.where(hit, at, -1)]
                    if j == 0:
                        p = np.where(hit[:, None], p, self.unknown)
                    forward[start + j + 1] += forward[start] * p
            scores[rows] = np.log(np.maximum(forward[length], 1e-300))
        return scores

    def _long_word_score(self, word: str) -> np.ndarray:
        """The same sum for one word of any length, rescaled on the way so that it stays above 0."""
        codes = np.append(_codes([word], len(word))[0], np.zeros(self.longest, dtype=np.uint64))
        starts = np.lib.stride_tricks.sliding_window_view(codes, self.longest)
        forward = np.zeros((len(word) + self.longest + 1, len(self.languages)))
        forward[0], shift = 1.0, 0.0
        for begin in range(0, len(word), 4096):
            hashes = _hash(starts[begin:min(begin + 4096, len(word))])
            at = np.searchsorted(self.keys[:-1], hashes)
            hit = self.keys[at] == hashes
            pieces = self.table[np.where(hit, at, -1)]
            pieces[:, 0] = np.where(hit[:, 0, None], pieces[:, 0], self.unknown)
            for start, p in enumerate(pieces, begin):
                if forward[start].max() < 1e-100:
                    forward[start:start + self.longest] *= 1e100
                    shift -= np.log(1e100)
                forward[start + 1:start + 1 + self.longest] += forward[start] * p
        return np.log(np.maximum(forward[len(word)], 1e-300)) + shift


def count_pieces(sample: DataFrame, model_file: str) -> DataFrame:
    """How often each vocabulary piece occurs in each language's lower-cased sample texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            seen: dict[tuple[str, int], int] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                ids, n = np.unique(pieces.encode(text.lower(), num_threads=1), return_counts=True)
                for i, c in zip(ids.tolist(), n.tolist()):
                    seen[lang, int(i)] = seen.get((lang, int(i)), 0) + c
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([k[0] for k in seen], pa.string()),
                "piece": pa.array([pieces.id_to_piece(k[1]) for k in seen], pa.string()),
                "n": pa.array(list(seen.values()), pa.int64())})
    return sample.select("lang", "text").mapInArrow(count, "lang string, piece string, n long") \
        .groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, model_file: str, per_language: int = 1000) -> LanguageModel | None:
    """Fit on at most ``per_language`` labelled texts of each language; None without any.

    What reaches the driver is one count per language and vocabulary piece.
    """
    from sentencepiece import SentencePieceProcessor
    vocabulary = SentencePieceProcessor(model_file=model_file)
    pieces = {vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())
              if not vocabulary.is_control(i) and not vocabulary.is_byte(i) and not vocabulary.is_unknown(i)}
    pieces = sorted(p for p in pieces if p == p.lower())
    known = set(pieces)
    rows = count_pieces(training_sample(docs, per_language), model_file).collect()
    if not rows:
        return None
    counts = {(r["lang"], r["piece"]): r["n"] for r in rows if r["piece"] in known}
    counts.update({(lang, pieces[0]): counts.get((lang, pieces[0]), 0) for lang in {r["lang"] for r in rows}})
    return LanguageModel(counts, pieces)


def identify(docs: DataFrame, model: LanguageModel | None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, lang_pred and score (the posterior probability, 0 to 1) of every row's
    whole text.

    A text that is NULL, empty or without a letter is ``und`` with score 0, as is every text if
    there is no model. Equal probabilities resolve to the alphabetically first language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages) if model else 0))
        for whole in batches:
            for batch in (whole.slice(i, ROWS) for i in range(0, whole.num_rows, ROWS)):
                texts = [t if t and any(map(str.isalpha, t)) else "" for t in batch["text"].to_pylist()]
                best, sure = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                words = [t.lower().split() if model else [] for t in texts]
                if len(known) > KNOWN_WORDS:
                    known, scores = {}, scores[:0]
                fresh = sorted(w for w in set().union(*words) if w not in known)
                if fresh:
                    known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
                    scores = np.vstack([scores, model.word_scores(fresh)])
                for i, ws in enumerate(words):
                    if ws:
                        total = scores[np.fromiter(map(known.__getitem__, ws), np.int64, len(ws))].sum(axis=0)
                        best[i] = model.languages[int(total.argmax())]
                        sure[i] = 1.0 / np.exp(total - total.max()).sum()
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in keep), pa.array(best, pa.string()), pa.array(sure)],
                    names=[*keep, "lang_pred", "score"])
    schema = StructType([docs.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double")
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(predict, schema)
