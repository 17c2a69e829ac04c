"""Prediction of the next day's direction of prices from the market panel."""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickermood.functions.time import SECONDS_PER_DAY
from tickermood.session import settled

SIGNALS = ("daily_return", "index_value", "mean_positive", "n_posts")
TRAIN_SHARE = 0.8
TREES, DEPTH, BINS, STEP = 12, 3, 64, 0.3
#: The training rows are always dealt alike, so that other days' rows can't change what is learned.
TRAIN_PARTS = 32


def predict_direction(panel: DataFrame, signals: tuple[str, ...] = SIGNALS) -> tuple[DataFrame, DataFrame]:
    """(predictions, accuracy) for the days after the first ``TRAIN_SHARE`` of the panel's days.

    A prediction has ``p_up``, the chance that the symbol's close rises by the next day, and
    ``went_up``, whether it did (null without that day's return).  Boosted trees learn it from
    the training days' rows whose next return is known; a missing signal is a signal of its
    own.  When these rows went one way only, or there are none, ``p_up`` is the share of rises
    among them, or 0.5.

    ``accuracy`` has one row: the number of predictions whose outcome is known, the share of
    right ones, and the share that always naming the training days' more frequent outcome
    would get right.
    """
    day = SECONDS_PER_DAY * 1_000_000
    next_day = Window.partitionBy("symbol").orderBy(F.unix_micros("open_time")).rangeBetween(day, day)
    values = [F.coalesce(F.col(s).cast("double"), F.lit(0.0)).alias(f"value_{s}") for s in signals]
    known = [F.col(s).isNotNull().cast("double").alias(f"known_{s}") for s in signals]
    rows = settled(panel.select("symbol", "open_time", "day", (F.first("daily_return").over(next_day) > 0).alias("went_up"), *values, *known))

    days = rows.select("day").distinct()
    n_train = math.floor(TRAIN_SHARE * days.count())
    last = days.orderBy("day").limit(n_train).agg(F.max("day")).first()[0]
    is_train = F.coalesce(F.col("day") <= F.lit(last), F.lit(False))
    features = VectorAssembler(inputCols=[c for c in rows.columns if c.startswith(("value_", "known_"))], outputCol="features")
    train = rows.where(is_train & F.col("went_up").isNotNull()).withColumn("label", F.col("went_up").cast("double"))
    up, n = train.agg(F.sum("label"), F.count("*")).first()
    test = rows.where(~is_train)
    if n and 0 < up < n:
        dealt = features.transform(train.repartition(TRAIN_PARTS, "symbol").sortWithinPartitions("symbol", "open_time"))
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=STEP, seed=1).fit(dealt.select("features", "label"))
        test = trees.transform(features.transform(test)).withColumn("p_up", vector_to_array("probability")[1])
    else:
        test = test.withColumn("p_up", F.lit(up / n if n else 0.5))
    found = settled(test.select("symbol", "open_time", "day", "p_up", "went_up"))
    usual = F.lit(bool(n and 2 * up > n))
    accuracy = found.agg(F.count("went_up").alias("n_known"), F.avg(((F.col("p_up") > 0.5) == F.col("went_up")).cast("double")).alias("share_right"),
                         F.avg((usual == F.col("went_up")).cast("double")).alias("share_right_by_habit"))
    return found, accuracy
