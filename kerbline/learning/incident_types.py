"""Clustering of free-text descriptions into incident types, since the source has no category."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.text import words
from kerbline.learning import UNBOUNDED_MAX_ITER
from kerbline.operators.ranking import top_per_key
from kerbline.sources.scratch import materialize

MAX_TYPES = 20
# A word is informative if at least this fraction of its occurrences is in opening sentences.
MIN_OPENING_SHARE = 0.9
# Weight of an informative word; all other words have weight 1.
INFORMATIVE_WORD_WEIGHT = 30
LABEL_WORDS = 3
UNKNOWN_TYPE = "unknown"

_NUM_FEATURES = 2**14
# English stop words, which carry no information about the incident type.
_STOP_WORDS = (
    "a an and are as at by for from in is its of off on out the to under with".split()
)


def cluster_incident_types(current: DataFrame, max_types: int = MAX_TYPES) -> DataFrame:
    """Assign each incident a `type_id` and a `type_label` built from that type's top words.

    Descriptions state what happened, followed by lane closures and work status. The later parts
    are similar across types, so words typical of opening sentences get a much higher weight.
    Descriptions are clustered by k-means on hashed term frequencies, weighted by incident count.
    Only descriptions with no words get a null ID and the label `unknown`.
    """
    descriptions = current.groupBy("description").agg(F.count("*").alias("incidents"))
    weighted_words = materialize(_compute_word_weights(materialize(descriptions)))
    incidents = current.select("incident_id", "description")
    if weighted_words.isEmpty():
        clustered = incidents.withColumns(
            {"type_id": F.lit(None), "type_label": F.lit(None)}
        )
    else:
        assignments = materialize(_cluster_descriptions(weighted_words, max_types))
        # Safe to broadcast: there are at most `max_types` labels.
        labels = F.broadcast(
            _build_type_labels(weighted_words.join(assignments, "description"))
        )
        clustered = incidents.join(assignments, "description", "left").join(
            labels, "type_id", "left"
        )
    label = F.coalesce("type_label", F.lit(UNKNOWN_TYPE)).alias("type_label")
    return clustered.select("incident_id", F.col("type_id").cast("int"), label)


def _compute_word_weights(descriptions: DataFrame) -> DataFrame:
    """Return one row per description and distinct `word`, with that word's `weight`."""
    opening_words = words(F.regexp_extract("description", r"\p{L}[^.!?\n]*", 0))
    tokens = descriptions.withColumn("opening", opening_words).withColumn(
        "word", F.explode(words("description"))
    )
    opening_count = F.sum(
        F.when(F.array_contains("opening", F.col("word")), F.col("incidents"))
    )
    is_informative = opening_count >= F.sum("incidents") * MIN_OPENING_SHARE
    weight = F.when(
        is_informative & ~F.col("word").isin(_STOP_WORDS), INFORMATIVE_WORD_WEIGHT
    ).otherwise(1)
    weights = materialize(tokens.groupBy("word").agg(weight.alias("weight")))
    return tokens.drop("opening").join(weights, "word")


def _cluster_descriptions(weighted_words: DataFrame, max_types: int) -> DataFrame:
    """Assign each description a `type_id` using k-means."""
    terms = F.flatten(F.collect_list(F.array_repeat("word", F.col("weight")))).alias(
        "terms"
    )
    documents = materialize(
        weighted_words.groupBy("description", "incidents").agg(terms)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=_NUM_FEATURES
    )
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    vectors = normalizer.transform(hashing_tf.transform(documents))
    kmeans = KMeans(
        k=max_types,
        weightCol="incidents",
        maxIter=UNBOUNDED_MAX_ITER,
        seed=0,
        solver="row",
    )
    model = kmeans.setPredictionCol("type_id").fit(vectors)
    return model.transform(vectors).select("description", "type_id")


def _build_type_labels(clustered_words: DataFrame) -> DataFrame:
    totals = clustered_words.groupBy("type_id", "word").agg(
        F.sum(F.col("incidents") * F.col("weight")).alias("total")
    )
    top_words = top_per_key(
        totals, ["type_id"], [F.desc("total"), F.col("word")], LABEL_WORDS, "at"
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("at", "word")))["word"]
    return top_words.groupBy("type_id").agg(
        F.array_join(ranked_words, " ").alias("type_label")
    )
