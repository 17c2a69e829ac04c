"""Topics of the forums' posts, from the words that they use."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.operators.ranking import top_n_per_group
from tickermood.session import settled

TOPICS, TOPIC_WORDS = 20, 10
#: Words are hashed to so many features, so centres stay small whatever the vocabulary.
FEATURES = 1 << 13


def post_topics(posts: DataFrame, topics: int = TOPICS, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Every post with its ``words`` and its ``topic``, a number from 0 to below ``topics``.

    Posts are grouped by k-means on their words' frequencies, rare words weighing more, each
    post with the same length.  Case, white space and punctuation don't matter.  A text
    without a letter or digit has no topic.
    """
    # Upper case first, as some letters have two lower-case forms.
    words = F.regexp_extract_all(F.lower(F.upper(F.coalesce(text_col, F.lit("")))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    rows = settled(posts.select(F.col(id_col).alias("id"), words.alias("words")))
    some = rows.where(F.size("words") > 0)
    if some.isEmpty():
        return rows.withColumn("topic", F.lit(None).cast("int"))
    counted = HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES).transform(some)
    weighed = IDF(inputCol="counts", outputCol="weights").fit(counted).transform(counted)
    points = settled(Normalizer(inputCol="weights", outputCol="features").transform(weighed).select("id", "words", "features"))
    found = KMeans(k=topics, seed=1, initSteps=5).fit(points).transform(points).select("id", "words", F.col("prediction").alias("topic"))
    return found.unionByName(rows.where(F.size("words") == 0).withColumn("topic", F.lit(None).cast("int")))


def topic_words(found: DataFrame, most: int = TOPIC_WORDS) -> DataFrame:
    """The ``most`` words that set each topic apart, best first: those that its posts hold
    often, and more often than other posts do.  One row per topic, with its ``n_posts``."""
    held = found.where("topic is not null").select("topic", F.explode(F.array_distinct("words")).alias("word"))
    held = held.groupBy("topic", "word").agg(F.count("*").alias("n"))
    sizes = found.where("topic is not null").groupBy("topic").agg(F.count("*").alias("n_posts"))
    total = sizes.agg(F.sum("n_posts")).first()[0] or 0
    every = held.groupBy("word").agg(F.sum("n").alias("n_all"))
    scored = held.join(every, "word").join(F.broadcast(sizes), "topic").withColumn(  # a row per topic
        "score", F.col("n") * F.log(F.col("n") * total / (F.col("n_posts") * F.col("n_all"))))
    best = top_n_per_group(scored, "topic", [F.col("score").desc(), F.col("word")], most, most, "word")
    return best.groupBy("topic").agg(F.first("n_posts").alias("n_posts"), F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda x: x["word"]).alias("words"))


def topic_months(found: DataFrame, scored: DataFrame) -> DataFrame:
    """Number of posts and mean positive score of each topic by the month of creation.
    ``scored`` has each post's ``id``, ``month`` and ``positive_score``."""
    return found.where("topic is not null").select("id", "topic").join(scored, "id").groupBy("topic", "month").agg(
        F.count("*").alias("n_posts"), F.avg("positive_score").alias("mean_positive"))
