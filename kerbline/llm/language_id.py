"""Language identification by sparse multinomial logistic regression on character n-grams.

Document frequencies are counted over all labelled texts. The weights are fitted on a bounded
sample by FTRL-Proximal (McMahan et al., 2013): shards are trained in parallel, and their states
are averaged after each epoch. Temperature scaling is then fitted on a held-out calibration set.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.frames import (
    alias_columns,
    as_valid_utf8,
    quoted_col,
    uniform,
    unnest_columns,
    nest_columns,
)
from kerbline.llm.optimize import minimize
from kerbline.sources.scratch import Scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 500
FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 4

_NUM_FEATURES = 1 << FEATURE_BITS
_CHARACTERS_AT_ONCE = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXCERPT_WORDS = 4
_PREDICTION_TYPE = pa.struct({"language": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and follow-the-regularised-leader (FTRL) hyperparameters.

    The sample is capped at roughly `texts_per_language` distinct texts per language. `alpha` and
    `beta` control the per-weight learning rate, and `l1` and `l2` are the elastic-net penalties.
    """

    texts_per_language: int = 4000
    texts_per_shard: int = 2000
    calibration_share: float = 0.2
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A linear language classifier over TF-IDF features of hashed n-grams.

    `offsets` restore the class priors of languages that were downsampled for training.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    offsets: np.ndarray | float = 0.0

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated score for each language."""
        features, values = _tf_idf(text, self.idf)
        return (values @ self.weights.take(features, axis=0)).astype(float)

    def guess(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language and its probability."""
        if not (self.languages and text and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        probabilities = _softmax(self.logits(text) / self.temperature + self.offsets)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the language predicted from the full text, and its probability `score`.

    Texts that are null or contain no letters get `und` with a score of 0, as do all texts if the
    model has no languages. Ties go to the language that sorts first. Rows are neither shuffled
    nor merged. Output columns overwrite input columns with the same names.
    """

    @F.arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array([model.guess(text.as_py()) for text in texts], _PREDICTION_TYPE)

    predictions = nest_columns(
        documents, guess=predict_language(as_valid_utf8(text_column))
    )
    return unnest_columns(
        predictions, lang_pred=F.col("guess.language"), score=F.col("guess.score")
    )


def fit_language_model(
    documents: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the labelled rows whose text contains a letter; there may be none.

    Duplicate texts count towards document frequencies but are deduplicated in the sample. Raises
    `ValueError` for more than `MAX_LANGUAGES` labels, as each adds a megabyte to the model.
    """
    labelled = documents.select(
        *alias_columns(
            text=as_valid_utf8(text_column),
            language=quoted_col(language_column).cast("string"),
        )
    ).where(F.isnotnull("language") & F.col("text").rlike(r"\p{L}"))
    language_counts = dict(labelled.groupBy("language").count().take(MAX_LANGUAGES + 1))
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} holds more than {MAX_LANGUAGES} languages."
        )
    languages = tuple(sorted(language_counts))
    idf = _compute_idf(labelled, sum(language_counts.values()))
    state = np.zeros((2, _NUM_FEATURES, len(languages)), np.float32)
    if len(languages) < 2:
        return LanguageModel(languages, idf, _compute_ftrl_weights(state, config))

    with Scratch(documents.sparkSession) as scratch:
        sample = scratch.keep(_sample_training_texts(labelled, language_counts, config))
        for epoch in range(config.epochs):
            state = _run_epoch(
                sample.where("not calibrates"), state, idf, config, epoch
            )
        downsampling_factors = [
            max(language_counts[language] / config.texts_per_language, 1)
            for language in languages
        ]
        model = LanguageModel(
            languages,
            idf,
            _compute_ftrl_weights(state, config),
            offsets=np.log(downsampling_factors),
        )
        return replace(
            model, temperature=_calibrate_temperature(sample.where("calibrates"), model)
        )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-cased text's hashed n-grams and counts; ASCII non-letters delimit words."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    in_word = (code_points > 127) | (code_points - np.uint32(ord("a")) < 26)
    code_points = np.where(in_word, code_points, np.uint32(32))[
        np.append(True, in_word[1:] | in_word[:-1])
    ]
    if len(code_points) <= _CHARACTERS_AT_ONCE:
        return np.unique(_hash_ngrams(code_points), return_counts=True)
    chunk_starts = range(0, len(code_points), _CHARACTERS_AT_ONCE)
    counts = sum(
        np.bincount(_hash_ngrams(code_points[start:]), minlength=_NUM_FEATURES)
        for start in chunk_starts
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return the feature indices of all n-grams that start in the first chunk of characters."""
    hashes = np.ones(min(len(code_points), _CHARACTERS_AT_ONCE), np.uint32)
    hashes_by_length = []
    for offset in range(MAX_NGRAM_LENGTH):
        next_chars = code_points[offset : offset + _CHARACTERS_AT_ONCE]
        hashes = (hashes[: len(next_chars)] + next_chars) * _HASH_MULTIPLIER
        hashes_by_length.append(hashes)
    return np.concatenate(hashes_by_length) >> np.uint32(32 - FEATURE_BITS)


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = count_ngrams(text)
    # Unlike a logarithm, the square root dampens counts equally in short and very long texts.
    values = np.sqrt(counts, dtype=np.float32) * idf.take(features)
    return features, values / (np.sqrt(values @ values) or 1)


def _compute_idf(labelled: DataFrame, texts: int) -> np.ndarray:
    def count_document_frequencies(batches):
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_freqs[count_ngrams(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partition_counts = labelled.select("text").mapInArrow(
        count_document_frequencies, "feature long, texts long"
    )
    totals = (
        partition_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    # Unseen n-grams carry no signal, so their IDF stays zero to avoid diluting the other features.
    idf = np.zeros(_NUM_FEATURES, np.float32)
    idf[totals["feature"].to_numpy()] = 1 + np.log(
        (1 + texts) / (1 + totals["texts"].to_numpy())
    )
    return idf


def _sample_training_texts(
    labelled: DataFrame, language_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Sample distinct texts per language, adding a `label`, a `shard` and a `calibrates` flag."""
    languages = sorted(language_counts)
    sample_sizes = [
        min(language_counts[language], config.texts_per_language)
        for language in languages
    ]
    label = (F.array_position(F.lit(languages), F.col("language")) - 1).cast("int")
    class_size = F.get(
        F.lit([float(language_counts[language]) for language in languages]), label
    )
    # Languages with very few texts need all of them for training, so none are held out.
    can_hold_out = class_size * config.calibration_share >= 4
    is_calibration = can_hold_out & (
        uniform("text", F.lit("calibration")) < config.calibration_share
    )
    shard = F.pmod(
        F.xxhash64("text"), math.ceil(sum(sample_sizes) / config.texts_per_shard)
    )
    return (
        labelled.where(
            uniform("text", F.lit("sample")) * class_size < config.texts_per_language
        )
        .select(
            "text", *alias_columns(label=label, shard=shard, calibrates=is_calibration)
        )
        .distinct()
    )


def _run_epoch(
    sample: DataFrame,
    state: np.ndarray,
    idf: np.ndarray,
    config: TrainingConfig,
    epoch: int,
) -> np.ndarray:
    """Train each shard for one pass starting from `state`, and average the resulting states."""

    def train_shards(batches):
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, examples in groupby(rows, itemgetter(0)):
            delta = (
                _ftrl_update(state.copy(), _with_excerpts(examples), idf, config)
                - state
            )
            changed_indices = np.flatnonzero(delta)
            yield pa.record_batch(
                {"cell": changed_indices, "moved": delta.ravel()[changed_indices]}
            )

    mean_deltas = (
        sample.select("shard", "label", "text")
        .repartition(
            num_shards := max(1, sample.select("shard").distinct().count()), "shard"
        )
        .sortWithinPartitions("shard", F.xxhash64("text", "label", F.lit(epoch)))
        .mapInArrow(train_shards, "cell long, moved float")
        .groupBy("cell")
        .agg((F.sum("moved") / num_shards).alias("moved"))
        .toArrow()
    )
    mean_state = state.copy()
    mean_state.ravel()[mean_deltas["cell"].to_numpy()] += mean_deltas[
        "moved"
    ].to_numpy()
    return mean_state


def _with_excerpts(rows: Iterable[tuple[int, int, str]]) -> Iterator[tuple[str, int]]:
    """Yield each text plus a short excerpt from its middle, to improve accuracy on short texts."""
    for _, label, text in rows:
        yield text, label
        if words := text[len(text) // 2 :].split(maxsplit=_EXCERPT_WORDS + 1)[1:-1]:
            yield " ".join(words), label


def _ftrl_update(
    state: np.ndarray,
    examples: Iterable[tuple[str, int]],
    idf: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Update `state` in place: each weight's adjusted gradient sum and sum of squared gradients."""
    for text, label in examples:
        features, values = _tf_idf(text, idf)
        grad_sums, sq_grad_sums = active_state = state[:, features]
        weights = _compute_ftrl_weights(active_state, config)
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        new_sq_grad_sums = sq_grad_sums + gradient**2
        sigma = (np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums)) / config.alpha
        state[:, features] = grad_sums + gradient - sigma * weights, new_sq_grad_sums
    return state


def _compute_ftrl_weights(state: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Compute FTRL weights. Each is exactly zero unless its absolute gradient sum exceeds `l1`."""
    grad_sums, sq_grad_sums = state
    soft_thresholded = grad_sums - np.clip(grad_sums, -config.l1, config.l1)
    return -soft_thresholded / (
        (config.beta + np.sqrt(sq_grad_sums)) / config.alpha + config.l2
    )


def _calibrate_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss on the held-out texts."""

    @F.arrow_udf("array<double>")
    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.logits(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    scored = holdout.select(compute_logits("text").alias("logits"), "label").collect()
    if not scored:
        return 1.0
    logits, labels = map(np.array, zip(*sorted(scored)))
    # Smooth the labels, as in Platt scaling, so perfect accuracy cannot drive the temperature to 0.
    num_classes = len(model.languages)
    targets = (np.eye(num_classes)[labels] * len(labels) + 1) / (
        len(labels) + num_classes
    )

    def loss_and_gradient(
        log_inverse_temperature: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        scaled_logits = logits * np.exp(log_inverse_temperature)
        log_probs = scaled_logits - np.logaddexp.reduce(
            scaled_logits, axis=1, keepdims=True
        )
        gradient = ((np.exp(log_probs) - targets) * scaled_logits).sum()
        return -(targets * log_probs).sum(), np.array([gradient])

    return math.exp(-minimize(loss_and_gradient, np.zeros(1))[0][0])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
