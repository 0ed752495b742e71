"""Language identification: known words first, shorter and shorter character n-grams for the rest."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.textwork import computed_once

UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
_MEMO = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language: ``words`` and ``grams`` name the rows of ``word_logs`` and ``gram_logs``.

    The terms are Arrow strings, a fraction of the size of Python's; only tasks that look terms up build the mappings.
    """

    languages: list[str]
    words: pa.Array
    word_logs: np.ndarray
    grams: pa.Array
    gram_logs: np.ndarray
    longest: int

    @cached_property
    def word_rows(self) -> dict[str, int]:
        return {word: i for i, word in enumerate(self.words.to_pylist())}

    @cached_property
    def gram_rows(self) -> dict[str, int]:
        return {gram: i for i, gram in enumerate(self.grams.to_pylist())}

    def unseen(self, word: str) -> np.ndarray:
        """Score of a word outside the vocabulary: the mean over its longest known n-grams."""
        marked = f"^{word}$"
        for n in range(self.longest, 0, -1):
            known = [row for i in range(len(marked) - n + 1) if (row := self.gram_rows.get(marked[i: i + n])) is not None]
            if known:
                return self.gram_logs[known].mean(0)
        return np.zeros(len(self.languages))


def words_of(text: str) -> Counter:
    """Runs of letters in lower case with their counts; fractions and raised digits are no letters."""
    words = Counter(_LETTERS.findall(text.lower()))
    for mixed in [word for word in words if not word.isalpha()]:
        times = words.pop(mixed)
        for word in "".join(c if c.isalpha() else " " for c in mixed).split():
            words[word] += times
    return words


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         docs_per_language: int = 4000, longest: int = 4) -> LanguageModel:
    """Count words and character n-grams per language.

    The model is fitted on a bounded sample: about ``docs_per_language`` texts of each language, chosen by
    a hash of the text, with all of their words and n-grams.  Rows without text or label teach nothing.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {lang: n for lang, n in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        nothing = pa.array([], pa.string()), np.zeros((0, 0))
        return LanguageModel([], *nothing, *nothing, longest)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, docs_per_language / sizes[lang])])[F.col("lang")]
    sample = rows.where(F.shiftrightunsigned(F.xxhash64("text"), 1) / float(2**63) < share)

    words = (
        sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("term"))
        .where("term <> ''").groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n"))
    )
    # Each distinct word gives its n-grams once for every time that it occurs.
    letters = computed_once(words, letters=F.split(F.concat(F.lit("^"), F.col("term"), F.lit("$")), ""))
    grams = F.flatten(F.transform(
        F.sequence(F.lit(1), F.lit(longest)),
        lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.size("letters") - n + 1, F.lit(1))),
                              lambda i: F.concat_ws("", F.slice("letters", i, n))),
    ))

    def table(counts: DataFrame) -> tuple[pa.Array, np.ndarray]:
        found = counts.select("lang", "term", "n").toArrow()  # bounded by the sample
        terms = found.column("term").combine_chunks().dictionary_encode()
        n = np.zeros((len(terms.dictionary), len(languages)))
        n[terms.indices.to_numpy(), pc.index_in(found.column("lang"), pa.array(languages)).to_numpy()] = found.column("n").to_numpy()
        return terms.dictionary, np.log((n + 0.5) / (n.sum(0) + 0.5 * len(n)))

    known_words, word_logs = table(words)
    known_grams, gram_logs = table(
        letters.select("lang", "n", F.explode(grams).alias("term")).groupBy("lang", "term").agg(F.sum("n").alias("n")))
    return LanguageModel(languages, known_words, word_logs, known_grams, gram_logs, longest)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc`` (the input row as a struct), ``lang_pred`` and ``score``, the probability of that
    language given the text's words (ties go to the first language by name).  A text that is NULL or has
    no letter is ``und`` with score 0, as is every text if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        memo: dict[str, np.ndarray] = {}

        def logs(word: str) -> np.ndarray:
            if (found := memo.get(word)) is None:
                if len(memo) >= _MEMO:
                    memo.clear()
                found = memo[word] = m.unseen(word)
            return found

        for batch in batches:
            languages, scores = [], []
            for text in batch.column(1):
                words = words_of(text.as_py() or "")
                if not words or not m.languages:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                n = np.fromiter(words.values(), float, len(words))
                rows = np.fromiter((m.word_rows.get(w, -1) for w in words), int, len(words))
                total = n[rows >= 0] @ m.word_logs[rows[rows >= 0]]
                for word, row, times in zip(words, rows, n):
                    if row < 0:
                        total = total + times * logs(word)
                best = int(np.argmax(total))
                languages.append(m.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores)],
                                             names=["doc", "lang_pred", "score"])

    doc_type = docs.schema.simpleString()
    return docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        predict, f"doc {doc_type}, lang_pred string, score double"
    )
