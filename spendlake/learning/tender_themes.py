"""Topic modeling of free-text tender descriptions (``objeto``)."""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.errors import EmptyTrainingSetError
from spendlake.functions.text import words
from spendlake.learning.vectors import sparse_vector
from spendlake.model import BID_KEY, TENDER
from spendlake.operators.joins import lookup
from spendlake.operators.ordering import with_row_number
from spendlake.runtime import materialize, materialize_with_metric

# Words above this document frequency are boilerplate and do not describe the purchase.
BOILERPLATE_SHARE = 0.2
MIN_TOPIC_WEIGHT = 0.2
LABEL_WORDS = 5
LDA_ITERATIONS = 20
WORDS_PER_POOL = 10_000
POOLS_PER_PARTITION = 100_000


def assign_tender_topics(
    tenders: DataFrame,
    bids: DataFrame,
    n_themes: int = 10,
    seed: int = 0,
    n_features: int | None = None,
) -> DataFrame:
    """Return each tender's dominant topic (``theme``, ``label``, ``weight``) and its top topics (``themes``).

    A description is too short to capture word co-occurrence, but suppliers bid on similar purchases. The
    topic model (LDA) is therefore trained on the pooled words of each bidder's tenders, and then applied to each
    description separately. A tender with no informative words has no topic.

    By default each word is a separate feature, so the model stores ``n_themes`` weights per word. If that is too
    large, set ``n_features`` to hash the words into that many features instead.
    """
    docs = tenders.select(
        *TENDER.key, F.array_distinct(words(F.col("objeto"))).alias("words")
    )
    docs, n_docs = materialize_with_metric(docs, "objects", F.count("*"))
    doc_freqs = docs.select(F.explode("words").alias("word")).groupBy("word").count()
    informative_words = materialize(
        doc_freqs.filter(_is_informative_word(n_docs)), "word-counts"
    )
    if n_features:
        vocabulary = informative_words.withColumn(
            "feature", F.pmod(F.xxhash64("word"), F.lit(n_features))
        )
    else:
        vocabulary = with_row_number(informative_words, [], ["word"], "feature")
        n_features = informative_words.count() + 1
    docs = materialize(_encode_words(docs, vocabulary), "numbered-objects")
    features = sparse_vector(
        n_features, F.sort_array("words"), F.array_repeat(F.lit(1.0), F.size("words"))
    )
    model = _fit_lda(
        _pool_words_by_bidder(docs, bids), features.alias("features"), n_themes, seed
    )
    labels = _build_topic_labels(model, vocabulary)
    dominant_topic = F.get("themes", 0)
    return (
        model.transform(docs.withColumn("features", features))
        .withColumn("themes", _top_topics(F.col("mixture")))
        .select(
            *TENDER.key,
            dominant_topic["theme"].alias("theme"),
            F.get(F.lit(labels), dominant_topic["theme"]).alias("label"),
            dominant_topic["weight"].alias("weight"),
            "themes",
        )
    )


def _fit_lda(pools: DataFrame, features: Column, n_themes: int, seed: int) -> LDAModel:
    """Fit variational LDA, using all pooled documents in every iteration."""
    pools, n_pools = materialize_with_metric(pools, "pools", F.count("*"))
    if not n_pools:
        raise EmptyTrainingSetError("no tender has a telling word")
    key = ["pool", "part"]
    train_df = pools.repartition(
        n_pools // POOLS_PER_PARTITION + 8, *key
    ).sortWithinPartitions(*key)
    return LDA(
        k=n_themes,
        seed=seed,
        maxIter=LDA_ITERATIONS,
        subsamplingRate=1.0,
        learningOffset=1.0,
        optimizeDocConcentration=False,
        topicDistributionCol="mixture",
    ).fit(train_df.select(features))


def _encode_words(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace each document's ``words`` with their feature indices, dropping out-of-vocabulary words."""
    exploded = docs.select(*TENDER.key, F.explode_outer("words").alias("word"))
    return (
        lookup(exploded, vocabulary, ["word"])
        .groupBy(*TENDER.key)
        .agg(F.collect_set("feature").alias("words"))
    )


def _build_topic_labels(model: LDAModel, vocabulary: DataFrame) -> list[str]:
    """Label each topic with the most frequent word for each of its top features."""
    topics = [
        row.termIndices for row in sorted(model.describeTopics(LABEL_WORDS).collect())
    ]
    top_terms = vocabulary.filter(
        F.col("feature").isin([index for topic in topics for index in topic])
    )
    word_by_feature = dict(
        top_terms.groupBy("feature")
        .agg(F.max(F.struct("count", "word"))["word"])
        .collect()
    )
    return [
        " ".join(word_by_feature[index] for index in topic if index in word_by_feature)
        for topic in topics
    ]


def _top_topics(topic_distribution: Column) -> Column:
    """Return the dominant topic and any others meeting ``MIN_TOPIC_WEIGHT``, as ``(weight, theme)``, descending."""
    weighted = F.transform(
        vector_to_array(topic_distribution),
        lambda weight, topic: F.struct(
            F.round(weight, 4).alias("weight"), topic.alias("theme")
        ),
    )
    ranked = F.sort_array(
        F.filter(weighted, lambda entry: entry["weight"] > 0), asc=False
    )
    return F.filter(
        ranked,
        lambda entry, index: (index == 0) | (entry["weight"] >= MIN_TOPIC_WEIGHT),
    )


def _is_informative_word(n_docs: int) -> Column:
    """Check that ``word`` is neither a stop word nor boilerplate, given its document frequency ``count``."""
    stop_words = words(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("portuguese")))
    )
    return (F.col("count") <= max(1, BOILERPLATE_SHARE * n_docs)) & ~F.array_contains(
        stop_words, F.col("word")
    )


def _pool_words_by_bidder(docs: DataFrame, bids: DataFrame) -> DataFrame:
    """Collect the distinct words per bidder, or per tender if it has no bids. Oversized pools are split by hash."""
    bid_docs = lookup(bids.select(*BID_KEY), docs, TENDER.key).select(
        F.array("doc_fornecedor").alias("pool"), "words"
    )
    no_bid_docs = docs.join(
        bids.select(*TENDER.key).distinct(), list(TENDER.key), "left_anti"
    )
    pooled = bid_docs.unionByName(
        no_bid_docs.select(F.array(*TENDER.key).alias("pool"), "words")
    )
    pooled = pooled.select("pool", F.explode("words").alias("word")).distinct()
    part_counts = pooled.groupBy("pool").agg(
        F.ceil(F.count("*") / WORDS_PER_POOL).alias("n_parts")
    )
    part = F.pmod(F.xxhash64("word"), F.col("n_parts")).alias("part")
    return (
        lookup(pooled, part_counts, ["pool"])
        .groupBy("pool", part)
        .agg(F.collect_list("word").alias("words"))
    )
