"""Language identification using cross-parsing entropy (Ziv and Merhav, 1993).

Each text is parsed into the longest phrases that occur in a training sample of each language. A longer
sample yields longer phrases but needs more bits to encode an offset, so phrase counts are weighted by that
cost. The language with the lowest total encoding cost is predicted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from hashlib import blake2b
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.alphabet import Alphabet
from tripmill.llm.corpus import bounded_sample
from tripmill.llm.runtime import ship_package, slice_texts
from tripmill.llm.suffix_automaton import Lanes, PhraseParser

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 300
CHARACTERS_PER_LANGUAGE = 50_000

_ALPHABET_SIZE = 96
_PHRASE_LENGTH_BITS = 4
_SEGMENT_WORDS = 4
_LETTERS = regex.compile(r"\p{L}{1,64}")


class LanguageModel:
    """Language classifier with one phrase parser per language, each built from a text sample."""

    def __init__(self, samples: Mapping[str, str]) -> None:
        self.languages = sorted(samples)
        self._alphabet = Alphabet(
            "".join(samples[language] for language in self.languages), _ALPHABET_SIZE
        )
        encoded = [
            self._alphabet.spell(pa.array([samples[language]])).symbols
            for language in self.languages
        ]
        self._parsers = [
            PhraseParser(symbols, self._alphabet.size) for symbols in encoded
        ]
        self._bits_per_phrase = (
            np.log2([len(symbols) + 1 for symbols in encoded]) + _PHRASE_LENGTH_BITS
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        symbols, offsets, *_ = self._alphabet.spell(texts)
        lengths = np.diff(offsets)
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            lanes = Lanes(symbols, offsets)
            has_letters = lengths > 0
            bits = (
                np.column_stack(
                    [parser.count_phrases(lanes) for parser in self._parsers]
                )
                * self._bits_per_phrase
            )
            # Random differences between languages grow with the square root of the text length.
            cost_gap = (bits - bits.min(axis=1, keepdims=True)) / np.sqrt(
                np.maximum(lengths, 1)
            )[:, None]
            best_idx[has_letters] = bits.argmin(axis=1)[has_letters]
            score[has_letters] = 1 / np.exp2(-cost_gap).sum(axis=1)[has_letters]
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays([labels, pa.array(score)], ["lang", "score"])


def fit_language_model(
    docs: DataFrame,
    per_language: int = DOCUMENTS_PER_LANGUAGE,
    characters: int = CHARACTERS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on up to ``per_language`` documents per ``lang``, sampled by hash for reproducibility.

    Each language's sample is drawn from all parts of those documents and capped at ``characters``. The
    model uses under 800 bytes per character. Rows with a null language or no letters are ignored, and
    repeated segments are deduplicated.
    """
    ship_package(docs.sparkSession)
    labelled_df = docs.select("doc_id", "lang", "text").filter(
        F.col("lang").isNotNull()
    )
    sampled_df = bounded_sample(
        labelled_df.filter(F.col("text").rlike(r"\p{L}")),
        "lang",
        per_language,
        "doc_id",
        "text",
    )

    def build_sample(rows: pa.Table) -> pa.Table:
        texts = rows.sort_by("place")["text"].to_pylist()
        return pa.table(
            {
                "lang": rows["lang"][:1],
                "text": [_build_diverse_sample(texts, characters)],
            }
        )

    return LanguageModel(
        dict(
            sampled_df.groupBy("lang")
            .applyInArrow(build_sample, "lang string, text string")
            .collect()
        )
    )


def predicted_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct column with each text's predicted ``lang`` and a confidence ``score`` from 0 to 1.

    Each row is classified independently from its full text. Ties are broken by ascending language name.
    Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages.
    """
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.predict(texts[chunk])
                for chunk in slice_texts(texts)
            ]
        )

    return predict(text)


def _build_diverse_sample(texts: Iterable[str], max_length: int) -> str:
    """Interleave distinct word segments round-robin so that no long or repetitive text dominates the sample.

    Each text's segments are ordered by hash to avoid biasing the sample towards the start of the text.
    """
    segments = [
        sorted(
            {
                " ".join(words[i : i + _SEGMENT_WORDS])
                for i in range(0, len(words), _SEGMENT_WORDS)
            },
            key=_hash_segment,
        )
        for words in map(_LETTERS.findall, texts)
    ]
    return " ".join(
        dict.fromkeys(filter(None, chain.from_iterable(zip_longest(*segments))))
    )[:max_length]


def _hash_segment(stretch: str) -> bytes:
    return blake2b(stretch.encode(), digest_size=16).digest()
