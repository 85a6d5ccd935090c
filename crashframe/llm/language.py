"""Language identification by words, backing off to shorter character n-grams.

A known word is scored by its logarithmic frequency in each language.  A word
never seen in training is scored by the longest of its character n-grams that
were, first with four characters, then with three, and so on.  A text gets
the language with the largest sum over all of its words.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.llm.batches import per_worker
from crashframe.llm.tables import stored

#: Labelled documents of a language that training reads at most, about.
MAX_TRAINING_DOCS = 10_000
#: Words seen less often are left to their n-grams, in which they are counted.
MIN_COUNT = 2
LONGEST_NGRAM = 4
UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
#: Unseen words whose scores a Python worker keeps.
KEPT_SCORES = 50_000


class LanguageModel:
    """Word and n-gram frequencies per language, as rows of one table of log probabilities."""

    def __init__(self, words: dict[str, dict[str, int]], ngrams: dict[str, dict[str, int]]):
        """How often each lower-case word, and each n-gram of words, occurs in each language."""
        self.languages = sorted(ngrams)
        self.words, self.word_scores = self._table([Counter(words.get(x)) for x in self.languages])
        self.ngrams, scores = [], []
        for size in range(LONGEST_NGRAM, 0, -1):
            index, table = self._table([Counter({p: n for p, n in ngrams[x].items() if len(p) == size}) for x in self.languages])
            self.ngrams.append((size, index))
            scores.append(table)
        self._ngram_scores = scores

    @staticmethod
    def _table(counters: list[Counter]) -> tuple[dict[str, int], np.ndarray]:
        """Log frequencies with half an occurrence added everywhere."""
        index = {item: i for i, item in enumerate(sorted(set().union(*counters)))}
        table = np.full((len(index), len(counters)), 0.5)
        for column, counter in enumerate(counters):
            for item, n in counter.items():
                table[index[item], column] += n
        return index, np.log(table / np.maximum(table.sum(axis=0), 1)).astype(np.float32)

    def score_unseen(self, words: list[str]) -> np.ndarray:
        """Mean score of each word's longest n-grams that are known; zero if none is."""
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        left = range(len(words))
        for (size, index), table in zip(self.ngrams, self._ngram_scores):
            rows: list[int] = []
            found, starts, missed = [], [], []
            for at in left:
                known = [row for row in map(index.get, _ngrams(words[at], size)) if row is not None]
                if known:
                    found.append(at)
                    starts.append(len(rows))
                    rows += known
                else:
                    missed.append(at)
            if found:
                sizes = np.diff([*starts, len(rows)])[:, None]
                scores[found] = np.add.reduceat(table[rows], starts, axis=0) / sizes
            left = missed
        return scores


class _Rows(dict):
    """Row of each word; an unseen word gets the next row and is noted."""

    def __init__(self, known: dict[str, int]):
        super().__init__(known)
        self.unseen: list[str] = []

    def __missing__(self, word: str) -> int:
        self.unseen.append(word)
        self[word] = row = len(self)
        return row


class Scorer:
    """Applies a model to texts and remembers the scores of unseen words."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._rows = _Rows(model.words)
        self._scores = np.vstack([model.word_scores, np.zeros((2 * KEPT_SCORES, len(model.languages)), np.float32)])

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability among the known ones; ``und`` and zero without letters."""
        words = LETTERS.findall((text or "").lower())
        if not self._model.languages or not any(c.isalpha() for word in words for c in word):  # "½" alone is no letter
            return UNKNOWN, 0.0
        total = np.zeros(len(self._model.languages))
        for start in range(0, len(words), KEPT_SCORES):
            if len(self._rows) > len(self._scores) - KEPT_SCORES:
                self._rows = _Rows(self._model.words)
            part = words[start:start + KEPT_SCORES]
            rows = np.fromiter(map(self._rows.__getitem__, part), np.int64, len(part))
            if self._rows.unseen:
                end = len(self._rows)
                self._scores[end - len(self._rows.unseen):end] = self._model.score_unseen(self._rows.unseen)
                self._rows.unseen = []
            total += self._scores[rows].sum(axis=0, dtype=np.float64)
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self._model.languages[best], float(odds[best] / odds.sum())


def _ngrams(word: str, size: int) -> list[str]:
    padded = f" {word} " if size > 1 else word
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


def _ngram_column(word: Column) -> Column:
    """All n-grams that ``_ngrams`` gives for the sizes of the model."""
    def of_size(size: int) -> Column:
        text = F.concat(F.lit(" "), word, F.lit(" ")) if size > 1 else word
        places = F.filter(F.sequence(F.lit(1), F.char_length(text)), lambda i: i <= F.char_length(text) - size + 1)
        return F.transform(places, lambda i: F.substring(text, i, F.lit(size)))

    return F.concat(*[of_size(size) for size in range(1, LONGEST_NGRAM + 1)])


def train(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of ``docs``.

    Reads all labelled documents of a language if there are at most
    ``max_docs``, and else a hash sample of about that many, spread over the
    table, so that rare languages are learned in tables of any size.  Spark counts
    all of their words and n-grams; only these counts come to the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull())
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    share = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(10**12)) < 10**12 * max_docs / F.col("size")
    found = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    words = stored(labelled.join(F.broadcast(sizes), "lang").where(share).select("lang", found.alias("item"))
                   .groupBy("lang", "item").agg(F.count(F.lit(1)).alias("n")), "language-words")
    pieces = words.select("lang", "n", F.explode(_ngram_column(F.col("item"))).alias("item")).groupBy("lang", "item").agg(F.sum("n").alias("n"))

    def counts(table: DataFrame) -> dict[str, dict[str, int]]:
        by_language: dict[str, dict[str, int]] = {}
        for row in table.toLocalIterator():
            by_language.setdefault(row["lang"], {})[row["item"]] = row["n"]
        return by_language

    return LanguageModel(counts(words.where(F.col("n") >= MIN_COUNT)), counts(pieces))


def predicted(model: LanguageModel, text: Column, docs: DataFrame) -> Column:
    """Column with the struct ``lang``, ``score`` for each whole text of ``docs``."""
    shared = per_worker(docs.sparkSession, Scorer, model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        scorer = shared.value.get()
        return pd.DataFrame([scorer.predict(t) for t in texts], columns=["lang", "score"])

    return predict.asNondeterministic()(text)  # so that a filter on the result doesn't run it twice


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Predict every document's language from its text, by what the rows outside ``held_out`` teach.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` (``und`` for null texts and
    texts without letters, and for all texts if nothing is labelled) and
    ``score``.
    """
    rows = docs.select(F.col("doc_id"), F.col("text").cast("string"), F.col("lang").cast("string"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train(rows.where(~F.col("held_out")))
    return (rows.select("doc_id", "held_out", predicted(model, F.col("text"), rows).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")))
