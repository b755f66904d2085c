"""Tell the language of a text by its words, backing off to character n-grams.

Known words are scored by their log frequency in each language. An unknown word is scored by the
longest of its character n-grams that are known: five letters, else four, and so on. Words and
n-grams are counted by Spark on a bounded sample of the texts of each language; only the most frequent of
each language go into the model, whose size is therefore fixed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import compress, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Texts that each language is learned from, about; all of them if it has fewer.
TRAINING_DOCS = 10_000
WORDS_PER_LANGUAGE = 20_000
NGRAMS_PER_LANGUAGE = 20_000
LONGEST_NGRAM = 5
#: Unknown words whose n-grams a task remembers at most, and the letters that such a word may have.
REMEMBERED = 50_000
REMEMBERED_LENGTH = 40
UNDETERMINED = "und"

WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Rows of ``word_scores`` and ``ngram_scores`` hold a score for each language."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    ngrams: dict[str, int]
    ngram_scores: np.ndarray
    remembered: dict[str, list[int]] = field(default_factory=dict)

    def _ngrams(self, word: str) -> list[int]:
        """Rows of the longest known n-grams of an unknown word."""
        known = self.remembered.get(word)
        if known is None:
            padded = f" {word} "
            for n in range(min(LONGEST_NGRAM, len(padded)), 0, -1):
                known = [row for i in range(len(padded) - n + 1) if (row := self.ngrams.get(padded[i : i + n])) is not None]
                if known:
                    break
            if len(word) <= REMEMBERED_LENGTH:
                if len(self.remembered) >= REMEMBERED:
                    self.remembered.clear()
                self.remembered[word] = known
        return known

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        counts = Counter(WORD.findall(text.lower()))
        uses = np.fromiter(counts.values(), float, len(counts))
        rows = np.fromiter(map(self.words.get, counts, repeat(-1)), int, len(counts))
        known = rows >= 0
        ngrams, shares = [], []
        for word in compress(counts, ~known):
            if found := self._ngrams(word):
                ngrams += found
                shares += [counts[word] / len(found)] * len(found)
        total = uses[known] @ self.word_scores[rows[known]] + np.array(shares, float) @ self.ngram_scores[ngrams]
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(np.minimum(total - total[best], 0)).sum())


def _most_frequent(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """``lang, key, n`` for each language's most frequent keys; rows may bring their own ``n``."""
    weight = F.col("n") if "n" in rows.columns else F.lit(1)
    counts = rows.groupBy("lang", key).agg(F.sum(weight).alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), key))
    return counts.withColumn("_rank", rank).filter(F.col("_rank") <= limit).drop("_rank")


def _scores(counts: DataFrame, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """The row of each key, and rows of its log frequency in each language, relative to their mean."""
    table = counts.toPandas().pivot(columns="lang", index=counts.columns[1], values="n").reindex(columns=languages).fillna(0)
    logs = np.log((table + 0.5) / (table.sum() + 0.5 * len(table))).to_numpy()
    scores = logs - logs.mean(axis=1, keepdims=True)
    return {key: row for row, key in enumerate(table.index)}, scores.astype(np.float32)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", limit: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from rows whose text and language are not null.

    About ``limit`` texts of each language are taken, chosen by their hash, so that rare languages are
    learned in any table. Copies of a text count once, however many there are.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    texts = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("_texts"))
    place = F.shiftrightunsigned(F.xxhash64("text"), 1) / 2.0**63
    sample = rows.join(F.broadcast(texts), "lang").filter((F.col("_texts") <= limit) | (place * F.col("_texts") < limit)).select("text", "lang").distinct()
    words = _most_frequent(
        sample.select("lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word")).filter("word <> ''"), "word", WORDS_PER_LANGUAGE
    ).checkpoint()
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST_NGRAM), F.length(padded)))
    grams = F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), F.length(padded) - n + 1), lambda i: F.substr(padded, i, n))))
    ngrams = _most_frequent(words.select("lang", "n", F.explode(grams).alias("ngram")), "ngram", NGRAMS_PER_LANGUAGE)

    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    return LanguageModel(languages, *_scores(words, languages), *_scores(ngrams, languages))


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for each text.

    Texts that are null or have no letter are ``und`` with score 0, as are all texts if the model
    has learned no language. Of equally likely languages, the first in the alphabet is taken.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([model.predict(text) for text in batch], columns=["lang_pred", "score"])

    return predict(F.coalesce(text, F.lit("")))
