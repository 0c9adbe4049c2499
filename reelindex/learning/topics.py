"""Topic modelling with MLlib's online latent Dirichlet allocation (Hoffman, Blei and Bach 2010)."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    explode,
    size,
)

from reelindex.operators.ranking import collect_in_rank_order, top_n_per_group
from reelindex.storage.scratch import materialize

_MIN_PARTITIONS = 8
_TEXTS_PER_PARTITION = 200_000
_TOP_TERMS_PER_TOPIC = 8


def assign_topics(
    texts: DataFrame,
    topics: int = 20,
    num_features: int = 1 << 14,
    iterations: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Return the dominant ``topic`` of each text (``id``, ``terms``), with its ``weight`` and ``topic_terms``.

    Every iteration uses the full corpus, without subsampling. Terms are hashed into ``num_features`` buckets,
    which bounds the model size. Results are null only for texts with no terms. They depend only on the texts,
    not on the input partitioning or the cluster size.
    """
    texts = materialize(texts.select("id", coalesce("terms", array()).alias("terms")))
    non_empty = texts.filter(size("terms") > 0)
    if not (num_texts := non_empty.count()):
        return texts.selectExpr(
            "id",
            "int(NULL) AS topic",
            "double(NULL) AS weight",
            "CAST(NULL AS array<string>) AS topic_terms",
        )

    # LDA seeds each partition separately, so partitioning and row order must depend only on the data.
    partitioned = non_empty.repartition(
        _MIN_PARTITIONS + num_texts // _TEXTS_PER_PARTITION, "id"
    ).sortWithinPartitions("id")
    term_counts = HashingTF(
        numFeatures=num_features, inputCol="terms", outputCol="features"
    ).transform(partitioned)
    model = LDA(
        k=topics, maxIter=iterations, seed=seed, subsamplingRate=1.0, learningOffset=1.0
    ).fit(term_counts)

    mixtures = model.transform(term_counts).select(
        "id", vector_to_array("topicDistribution").alias("mixture")
    )
    weight = array_max("mixture")
    topic = (array_position("mixture", weight) - 1).cast("int")
    assignments = materialize(
        mixtures.select("id", topic.alias("topic"), F.round(weight, 6).alias("weight"))
    )
    # Safe to broadcast: the terms table has only one row per topic.
    with_terms = assignments.join(
        broadcast(_get_distinctive_terms(non_empty.join(assignments, "id"))), "topic"
    )
    return texts.select("id").join(with_terms, "id", "left")


def _get_distinctive_terms(assignments: DataFrame) -> DataFrame:
    """Return the terms that are frequent within each ``topic`` and rare outside it."""
    occurrences = assignments.select(
        "topic", explode(array_distinct("terms")).alias("term")
    )
    topic_counts = materialize(occurrences.groupBy("topic", "term").count())
    total_counts = topic_counts.groupBy("term").agg(F.sum("count").alias("overall"))
    order_by = [(col("count") / col("overall") * col("count")).desc(), "term"]
    top_terms = top_n_per_group(
        topic_counts.join(total_counts, "term"),
        ["topic"],
        order_by,
        _TOP_TERMS_PER_TOPIC,
    )
    return top_terms.groupBy("topic").agg(
        collect_in_rank_order(col("term")).alias("topic_terms")
    )
