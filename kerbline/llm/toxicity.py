"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar works without training. Labelled data improves it in three ways: it extends the lexicon
with corpus-specific insults, selects the context rules that hold for the corpus, and calibrates
the mapping from match weight to probability.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kerbline.llm.frames import (
    alias_columns,
    as_valid_utf8,
    quoted_col,
    unnest_columns,
    nest_columns,
)
from kerbline.llm.optimize import minimize
from kerbline.llm.toxicity_grammar import (
    INSULTS,
    MATCHES,
    STEM_LENGTHS,
    STEM_MARKER,
    Grammar,
    RuleWeights,
)
from kerbline.operators.ranking import first_per_key, top_per_key
from kerbline.sources.scratch import Scratch
from kerbline.sources.values import compute_aggregates

THRESHOLD = 0.7
MAX_LABELLED = 50_000

# Minimum ratio of a cue's frequency in toxic texts to its frequency in clean texts.
_MIN_RATE_RATIO = 25
# Each toxic text votes only for its top words. Otherwise duplicates would make all its words cues.
_VOTES_PER_TEXT = 4
# Log-likelihood penalties for choosing a stem over a whole word and for disabling a rule.
_STEM_PENALTY = 3.0
_RULE_PENALTY = 2.0
_CONTEXT_RULES = ("aimed", "negated", "reported")
# Above roughly this total weight, additional matches have little effect on the score.
_SATURATION_WEIGHT = 4.0
_REFERENCE_LENGTH = 2000
_PRIOR_PRECISION = np.array([0.25, 0.25, 1.0])


@dataclass(frozen=True)
class ToxicityModel:
    """The grammar's cues and rule weights, plus the logistic regression that scores its matches.

    `coefficients` holds the intercept and the coefficients for match weight and text length.
    """

    cues: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    rules: RuleWeights = RuleWeights()
    coefficients: tuple[float, ...] = (-3.5, 3.0, 0.0)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    text_column: str = "text",
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the matched `clauses` to each row.

    Each clause has `start` and `end` offsets in code points, a `kind` (insult or threat) and a
    `weight`. Scoring uses the full text and no other column. Null or empty text gets the same
    score as any text without a match. Rows are not shuffled or deduplicated, and duplicates get
    the same score. Output columns overwrite input columns of the same name. Empty input returns
    an empty DataFrame.
    """
    return unnest_columns(_score(documents, model, text_column), "score", "clauses")


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    return unnest_columns(
        _score(documents, model, text_column).where(F.col("score") < threshold)
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the model on at most `max_labelled` documents, sampled from `labels` by id hash.

    Labels other than 0 and 1 are ignored, as are null ids and texts. Labels are deduplicated by
    id, and an id is toxic if any of its labels is 1. Returns the default model unless the sample
    contains words from both toxic and clean texts.
    """
    id_col = quoted_col(id_column).alias("id")
    sampled_labels = (
        labels.select(id_col, quoted_col(label_column).try_cast("int").alias("toxic"))
        .where(F.col("toxic").isin(0, 1))
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_labelled)
    )
    texts = documents.select(id_col, as_valid_utf8(text_column).alias("text")).dropna()
    labelled = texts.join(F.broadcast(sampled_labels), "id")
    with Scratch(documents.sparkSession) as scratch:
        sample = scratch.keep(first_per_key(labelled, ["id"], [F.col("text")]))
        cues = _learn_cues(sample, scratch)
        return _calibrate(sample, cues) if cues else ToxicityModel()


def _score(documents: DataFrame, model: ToxicityModel, text_column: str) -> DataFrame:
    text = as_valid_utf8(text_column)
    nested = nest_columns(
        documents,
        clauses=_clauses(text, model.cues, model.rules),
        length=F.length(text),
    )
    features = _features(F.col("clauses"), F.col("length"))
    logit = sum(feature * coef for feature, coef in zip(features, model.coefficients))
    return nested.withColumn("score", 1 / (1 + F.exp(-logit)))


def _clauses(text: Column, cues: Mapping[str, float], rules: RuleWeights) -> Column:
    grammar = Grammar(cues, rules)

    @F.arrow_udf(from_arrow_type(MATCHES))
    def match_clauses(texts: pa.Array) -> pa.Array:
        return grammar.match(texts)

    return match_clauses(text)


def _features(clauses: Column, length: Column) -> list[Column]:
    total_weight = F.aggregate(clauses["weight"], F.lit(0.0), lambda acc, x: acc + x)
    # Longer texts are more likely to contain a false positive match.
    exposure = F.when(
        F.size(clauses) > 0, F.log1p(length / _REFERENCE_LENGTH)
    ).otherwise(0.0)
    return [
        F.lit(1.0),
        F.tanh(total_weight / _SATURATION_WEIGHT) * _SATURATION_WEIGHT,
        exposure,
    ]


def _learn_cues(sample: DataFrame, scratch: Scratch) -> dict[str, float] | None:
    """Return the built-in insults and the learned toxic words and stems, weighted by precision."""
    distinct_words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    )
    words = sample.select("id", "toxic", F.explode(distinct_words).alias("word"))
    count_exprs = alias_columns(
        in_toxic=F.sum("toxic"), in_clean=F.sum(1 - F.col("toxic"))
    )
    vocabulary = scratch.keep(words.groupBy("word").agg(*count_exprs))
    sum_exprs = {name: F.sum(name) for name in ("in_toxic", "in_clean")}
    totals = compute_aggregates(vocabulary, words=F.count("*"), **sum_exprs)
    if not (totals.in_toxic and totals.in_clean):
        return None

    n_toxic = F.col("in_toxic")
    n_clean = F.col("in_clean")
    toxic_share = totals.in_toxic / (totals.in_toxic + totals.in_clean)
    log_likelihood_ratio = sum(
        F.when(
            count > 0, count * F.log(count / ((n_toxic + n_clean) * share))
        ).otherwise(0.0)
        for count, share in ((n_toxic, toxic_share), (n_clean, 1 - toxic_share))
    )
    gain = log_likelihood_ratio - F.when(
        F.col("cue").endswith(STEM_MARKER), _STEM_PENALTY
    ).otherwise(0.0)
    # About one word in the whole vocabulary would reach this gain by chance.
    is_significant = F.col("gain") >= math.log(totals.words)
    meets_rate_ratio = (
        n_toxic / totals.in_toxic >= n_clean / totals.in_clean * _MIN_RATE_RATIO
    )
    is_builtin = F.col("cue").isin(INSULTS)
    candidates = scratch.keep(
        _explode_cues(vocabulary)
        .groupBy("cue")
        .agg(*alias_columns(**sum_exprs))
        .withColumns(
            {"gain": gain, "precision": (n_toxic + 1) / (n_toxic + n_clean + 1)}
        )
        .where(is_builtin | (is_significant & meets_rate_ratio))
    )

    cue_order = [F.desc("gain"), F.desc(F.length("cue")), F.col("cue")]
    word_cues = _explode_cues(words.where("toxic = 1")).join(candidates, "cue")
    best_cue_per_word = first_per_key(word_cues, ["id", "word"], cue_order)
    top_cues = top_per_key(
        best_cue_per_word, ["id"], cue_order, _VOTES_PER_TEXT, "place"
    )
    cues = top_cues.select(candidates.columns).union(candidates.where(is_builtin))
    return ToxicityModel().cues | dict(
        sorted(cues.select("cue", "precision").distinct().collect())
    )


def _explode_cues(words: DataFrame) -> DataFrame:
    """Explode each `word` into one row per matching `cue`: the word itself and its stems."""
    word = F.col("word")
    stems = [
        F.when(
            F.length(word) >= length,
            F.concat(word.substr(1, length), F.lit(STEM_MARKER)),
        )
        for length in STEM_LENGTHS
    ]
    return words.withColumn("cue", F.explode(F.array(word, *stems))).where(
        F.isnotnull("cue")
    )


def _calibrate(sample: DataFrame, cues: Mapping[str, float]) -> ToxicityModel:
    """Fit a model per subset of disabled context rules and return the best by penalized loss."""
    rule_subsets = [
        disabled
        for size in range(len(_CONTEXT_RULES) + 1)
        for disabled in combinations(_CONTEXT_RULES, size)
    ]
    variants = [
        replace(RuleWeights(), **dict.fromkeys(disabled, 1.0))
        for disabled in rule_subsets
    ]
    text = F.col("text")
    features = [
        F.array(*_features(_clauses(text, cues, rules), F.length(text))).alias(
            str(index)
        )
        for index, rules in enumerate(variants)
    ]
    table = sample.select("id", "toxic", *features).toArrow().sort_by("id")
    labels, fits = table["toxic"].to_numpy(), []
    for disabled, rules, column in zip(rule_subsets, variants, table.columns[2:]):
        matrix = column.combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        coefficients, loss = _fit_logistic(matrix, labels)
        model = ToxicityModel(cues, rules, tuple(coefficients.tolist()))
        fits.append((loss + _RULE_PENALTY * len(disabled), model))
    return min(fits, key=lambda fit: fit[0])[1]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a logistic regression, L2-regularized toward the defaults to handle small samples."""
    prior = np.array(ToxicityModel.coefficients)

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        penalty_grad = _PRIOR_PRECISION * (coefficients - prior)
        log_normalizers = np.logaddexp(0, logits)
        loss = (log_normalizers - labels * logits).sum() + penalty_grad @ (
            coefficients - prior
        ) / 2
        return (
            loss,
            features.T @ (np.exp(logits - log_normalizers) - labels) + penalty_grad,
        )

    return minimize(loss_and_gradient, prior)
