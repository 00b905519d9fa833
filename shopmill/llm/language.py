"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) over hashed character n-grams. Each
second-stage SVM is trained on only two related languages, so its weights focus on their differences.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, desc, floor, lit, pmod, xxhash64

from shopmill.llm.svm import Features, OneVersusOne
from shopmill.llm.tasks import repartition_if_small, map_rows, per_row, sanitize_text

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted labels are grouped into an "other" family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 14
_FEATURES = 2**_FEATURE_BITS
_PACKED = np.dtype([("position", np.uint16), ("value", np.float16)])
_MAX_NGRAM_LENGTH = 4
_SPACE = ord(" ")
# Lengths in words of the excerpts that augment each sampled text, so the model handles short texts.
_EXCERPT_WORDS = (2, 8)


class _Featurizer:
    """Encodes the character n-grams of a text's words as a unit vector of square-root frequencies."""

    @cached_property
    def _is_letter(self) -> np.ndarray:
        return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))

    def __call__(self, text: str) -> Features | None:
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        is_letter = self._is_letter.take(code_points)
        if not is_letter.any():
            return None
        follows_letter = np.concatenate(([True], is_letter[:-1]))
        code_points = np.where(is_letter, code_points, np.uint32(_SPACE))[
            is_letter | follows_letter
        ]

        counts = 0
        ngram_hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            ngram_hashes = (ngram_hashes[:-1] + code_points[offset:]) * np.uint32(
                0x9E3779B1
            )
            counts += np.bincount(
                ngram_hashes >> (32 - _FEATURE_BITS), minlength=_FEATURES
            )
        indices = np.flatnonzero(counts > 0)
        nonzero_counts = counts[indices]
        return indices, np.sqrt(nonzero_counts / nonzero_counts.sum(), dtype=np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier plus one language classifier per family."""

    families: OneVersusOne | None
    languages: dict[str, OneVersusOne]

    def predict(self, text: Column | str) -> Column:
        """Return a struct column with the predicted ``lang`` of the whole text and a ``score``.

        The score is 0 on a decision boundary and approaches 1 far from all boundaries. Text that is
        null or has no letters gets ``und`` with score 0, as does all text if the model is empty.
        """
        featurize = _Featurizer()

        def classify(content: str) -> tuple[str, float]:
            if not self.languages or (features := featurize(content)) is None:
                return UNDETERMINED, 0.0
            family, family_margin = self.families.predict(features)
            language, margin = self.languages[family].predict(features)
            return language, math.tanh(2 * max(min(family_margin, margin), 0))

        return per_row(classify, "lang string, score double")(sanitize_text(text))


def fit_language_model(
    labelled_documents: DataFrame,
    max_training_rows: int = 4000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_training_rows`` documents.

    Rows are sampled by a hash of ``doc_id``, evenly across languages. Rows with a null ``lang`` or
    no letters are ignored. The SVMs are fitted on an executor, from feature vectors of bounded size,
    and only their weights are collected to the driver.
    """
    family_of = {
        language: family for family, members in families.items() for language in members
    }
    fitted = map_rows(
        _sample_training_rows(labelled_documents, max_training_rows),
        partial(_fit_svms, family_of=family_of),
        "family string, labels array<string>, weights binary",
    )
    classifiers = {
        family: OneVersusOne(
            labels, np.frombuffer(weights, np.float32).reshape(-1, _FEATURES)
        )
        for family, labels, weights in fitted.collect()
    }
    return LanguageModel(classifiers.pop(None, None), classifiers)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, based only on its ``text``."""
    predictions = repartition_if_small(documents).select(
        "doc_id", model.predict("text").alias("language")
    )
    return predictions.select(
        "doc_id", col("language.lang").alias("lang_pred"), "language.score"
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.05
) -> DataFrame:
    """Return the rows that score above ``min_score``, unchanged.

    If the model is empty, only rows whose text is null or has no letters are dropped.
    """
    if not model.languages:
        return documents.filter(sanitize_text("text").rlike(r"\p{L}"))
    return documents.filter(model.predict("text")["score"] > min_score)


def _sample_training_rows(documents: DataFrame, max_rows: int) -> DataFrame:
    """Return a single-partition sample of ``order`` (sort hash), ``lang`` and ``views`` (packed features)."""
    rows = documents.select("doc_id", "text", col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    lang_counts = (
        rows.groupBy("lang").count().orderBy(desc("count"), "lang").take(max_rows)
    )
    lang_counts = lang_counts or [(UNDETERMINED, 0)]
    lang_count = create_map(*(lit(value) for pair in lang_counts for value in pair))[
        col("lang")
    ]
    # Approximate zero-based rank of the row in a random ordering of its language's rows.
    rank = floor(pmod(xxhash64("doc_id"), lit(2**52)) / 2**52 * lang_count)
    sample = rows.withColumn("place", rank).filter(
        col("place") < max_rows // len(lang_counts)
    )

    featurize = _Featurizer()

    def featurize_with_excerpts(text: str) -> list[bytes]:
        words = text.split()
        middle = len(words) // 2
        texts = [text, *(" ".join(words[middle : middle + n]) for n in _EXCERPT_WORDS)]
        return [
            np.rec.fromarrays(x, _PACKED).tobytes() for x in map(featurize, texts) if x
        ]

    featurized = sample.select(
        "place",
        xxhash64("text").alias("order"),
        "lang",
        per_row(featurize_with_excerpts, "array<binary>")(sanitize_text("text")).alias(
            "views"
        ),
    )
    return (
        featurized.orderBy("place", "order").limit(max_rows).drop("place").coalesce(1)
    )


def _fit_svms(sample: Iterator[tuple], family_of: Mapping[str, str]) -> Iterator[tuple]:
    """Yield (family, labels, weights) per classifier, with family None for the family classifier."""
    examples: dict[str | None, list[tuple[str, Features]]] = defaultdict(list)
    for _, language, vectors in sorted(sample):
        family = family_of.get(language, "other")
        for vector in vectors:
            packed = np.frombuffer(vector, _PACKED)
            features = packed["position"].astype(np.intp), packed["value"].astype(
                np.float32
            )
            examples[None].append((family, features))
            examples[family].append((language, features))
    for family, training_set in examples.items():
        classifier = OneVersusOne.fit(training_set, _FEATURES)
        yield family, classifier.labels, classifier.weights.tobytes()
