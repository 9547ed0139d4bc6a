"""Hierarchical language identification: predict the family, then the language within it.

Each stage uses one-vs-one linear support vector machines (SVMs). A classifier for two closely
related languages is trained on only those two, so its weights focus on what distinguishes them.
The only features are character n-grams of one to three letters.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, xxhash64

from remitscope.llm.documents import Fields, with_text_metrics
from remitscope.llm.texts import Texts, as_lists, char_class_mask, sizes_to_offsets
from remitscope.operators.ordered import top_rows_per_group
from remitscope.sources.scratch import scratch_table

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "semitic": "am ar he mt",
    "austronesian": "id jv ms tl",
}
FAMILY_OF = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}

_FEATURE_BITS = 13
FEATURES = 2**_FEATURE_BITS
# Caps the model size at 64 MB, since the model is sent to every task.
MAX_CLASSIFIERS = 2048

_PENALTY = 10.0
_TOLERANCE = 0.01
_MAX_EPOCHS = 50
# Sigmoid slope that maps an SVM margin of 1 to 98% confidence.
_MARGIN_SLOPE = 4.0


class PairwiseClassifier(NamedTuple):
    """A binary classifier for two languages in ``family``, or for two families if it is None."""

    family: str | None
    first: str
    second: str


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: languages by family, and one ``weights`` row per classifier in ``duels``."""

    families: Mapping[str, list[str]]
    duels: list[PairwiseClassifier]
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        per_language: int = 1000,
        family_of: Mapping[str, str] = FAMILY_OF,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, using at most ``per_language`` texts per language.

        Distinct texts are sampled by hash, so duplicates, ids and row order do not affect the
        result. Rows with no label or no letters are ignored. Each classifier is fitted in its own
        task.
        """
        examples = scratch_table(_sample_training_examples(docs, per_language))
        families: dict[str, list[str]] = {}
        for (lang,) in sorted(examples.select("lang").distinct().collect()):
            families.setdefault(family_of.get(lang, lang), []).append(lang)
        classifiers = [
            PairwiseClassifier(family, *pair)
            for family, labels in {None: families, **families}.items()
            for pair in combinations(labels, 2)
        ]
        if len(classifiers) > MAX_CLASSIFIERS:
            raise ValueError(
                f"{len(classifiers)} machines are too many; group languages into families"
            )

        # Split a family's quota across its languages so family classifiers get no extra examples.
        assignments = [
            (lang, classifier_id, sign, -(-per_language // len(class_langs)))
            for classifier_id, classifier in enumerate(classifiers)
            for sign, label in ((1, classifier.first), (-1, classifier.second))
            for class_langs in [
                families[label] if classifier.family is None else [label]
            ]
            for lang in class_langs
        ]
        schema = "lang string, duel int, side int, quota int"
        assignments = docs.sparkSession.createDataFrame(assignments, schema)
        fitted = (
            examples.join(broadcast(assignments), "lang")
            .filter("rank <= quota")
            .groupBy("duel")
            .applyInArrow(_fit_linear_svm, "duel int, weights binary")
        )
        weights = b"".join(row.weights for row in sorted(fitted.collect()))
        return cls(
            families,
            classifiers,
            np.frombuffer(weights, np.float32).reshape(-1, FEATURES),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``family_pred`` and a ``score`` from 0 to 1, based on the full text.

        The score increases with the predicted labels' minimum margins; it is not a calibrated
        probability. Texts that are null or have no letters get ``und`` with score 0, as do all
        texts if the model had no training data. Ties go to the first label, and duplicate rows get
        identical predictions. Other columns are preserved unless their names collide with the new
        ones. Empty input yields empty output.
        """
        schema = "lang_pred string, score double, family_pred string"
        return with_text_metrics(docs, self._judge, schema)

    def _judge(self, texts: pa.Array) -> Fields:
        features = _extract_features(texts)
        margins = features @ self.weights.T
        langs = np.full(len(texts), UNDETERMINED, object)
        families = np.full(len(texts), None)
        scores = np.zeros(len(texts))
        has_features = features.any(axis=1)
        if self.families:
            families[has_features], scores[has_features] = self._winner(
                None, list(self.families), margins[has_features]
            )
        for family, family_langs in self.families.items():
            in_family = families == family
            langs[in_family], confidence = self._winner(
                family, family_langs, margins[in_family]
            )
            scores[in_family] *= confidence
        return {
            "lang_pred": pa.array(langs, pa.string()),
            "score": scores.round(6),
            "family_pred": pa.array(families, pa.string()),
        }

    def _winner(
        self, family: str | None, labels: list[str], margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-voted label and its confidence.

        Ties are broken by the largest minimum margin.
        """
        votes = np.zeros((len(labels), len(margins)))
        min_margins = np.full(votes.shape, np.inf)
        for classifier, margin in zip(self.duels, margins.T):
            if classifier.family == family:
                for label, signed_margin in (
                    (classifier.first, margin),
                    (classifier.second, -margin),
                ):
                    index = labels.index(label)
                    votes[index] += signed_margin > 0
                    min_margins[index] = np.minimum(min_margins[index], signed_margin)
        confidence = (1 + np.tanh(_MARGIN_SLOPE / 2 * min_margins)) / 2
        best = (votes + confidence / 2).argmax(axis=0)
        return np.array(labels, object)[best], confidence[best, np.arange(len(best))]


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's hashed character n-gram relative frequencies.

    Each row is a unit vector, or all zeros if the text has no letters.
    """
    code_points, offsets = Texts.of(pc.utf8_lower(texts)).code_points()
    is_letter = char_class_mask(code_points, np.strings.isalpha)
    letter_indices = np.flatnonzero(is_letter)
    letter_counts = np.diff(np.searchsorted(letter_indices, offsets))
    # Non-letters map to 0, so the n-grams also capture word boundaries.
    padded = np.pad(code_points * is_letter, 1)
    row_offsets = np.repeat(np.arange(len(texts)) * FEATURES, letter_counts)
    hashes = np.zeros(len(letter_indices), np.uint32)
    buckets = np.empty((3, len(letter_indices)), np.int64)
    for i, shifted in enumerate((padded[1:], padded, padded[2:])):
        hashes = ((hashes >> 15 ^ hashes) + shifted.take(letter_indices)) * np.uint32(
            0x9E3779B1
        )
        np.add(row_offsets, hashes >> 32 - _FEATURE_BITS, out=buckets[i])
    ngram_counts = np.bincount(
        buckets.ravel(), minlength=len(texts) * FEATURES
    ).reshape(-1, FEATURES)
    return np.sqrt(ngram_counts / np.maximum(3 * letter_counts, 1)[:, None])


def _extract_sparse_features(texts: pa.Array) -> Fields:
    features = _extract_features(texts)
    rows, columns = features.nonzero()
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    return {
        "features": as_lists(columns.astype(np.int16), offsets),
        "values": as_lists(features[rows, columns].astype(np.float32), offsets),
    }


def _sample_training_examples(docs: DataFrame, per_language: int) -> DataFrame:
    """Return features and ``rank`` for each language's distinct texts with the lowest hashes."""
    labelled = docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        col("lang").cast("string"),
        "text",
        (xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
    )
    # Prefilter with a loose hash threshold so only a few times the sample size is shuffled and ranked.
    threshold = (2 * per_language + 20) / approx_count_distinct("draw")
    thresholds = labelled.groupBy("lang").agg(threshold).take(MAX_CLASSIFIERS + 1)
    if len(thresholds) > MAX_CLASSIFIERS:
        raise ValueError(f"lang has more than {MAX_CLASSIFIERS} values")
    thresholds = docs.sparkSession.createDataFrame(
        thresholds, "lang string, cut double"
    )
    sampled = (
        labelled.join(broadcast(thresholds), "lang").filter("draw <= cut").distinct()
    )
    featurized = with_text_metrics(
        sampled, _extract_sparse_features, "features array<short>, values array<float>"
    )
    return top_rows_per_group(
        featurized.drop("text"), ["lang"], ["draw"], per_language, "rank"
    )


def _fit_linear_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("lang", "ascending"), ("rank", "ascending")])
    rows = [
        (
            indices.values.to_numpy().astype(np.intp),
            sign.as_py() * values.values.to_numpy(),
        )
        for indices, values, sign in zip(
            *examples.select(["features", "values", "side"])
        )
    ]
    weights = np.zeros(FEATURES)
    duals = np.zeros(len(rows))
    ridge = 0.5 / _PENALTY
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            gradient = weights[indices] @ values - 1 + ridge * duals[i]
            step = max(-gradient / (1 + ridge), -duals[i])
            if step:
                duals[i] += step
                weights[indices] += step * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table(
        {"duel": examples["duel"][:1], "weights": [np.float32(weights).tobytes()]}
    )
