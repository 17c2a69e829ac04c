"""Text scoring with a pluggable binary classifier.

``score_text`` runs a caller-supplied scorer over a text column in an iterator
pandas UDF: Arrow batches of texts stream through each Python worker, the scorer is
built once per task, and texts go to it in batches of ``batch_size``.  When a
batch raises, its rows are retried one by one, so a failure marks only the rows
whose own text fails (label ``Unknown``, confidence 0.0, ``failed`` true) and
batch boundaries never change a row's result.  No row is dropped.

A scorer factory is a picklable callable returning ``texts -> [(label, confidence)]``.
The classifier's labels are ``LABEL_1`` (positive) and ``LABEL_0`` (negative).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

UNKNOWN = "Unknown"
POSITIVE_LABEL = "LABEL_1"
NEGATIVE_LABEL = "LABEL_0"

Scorer = Callable[[Sequence[str]], Sequence[tuple[str, float]]]
ScorerFactory = Callable[[], Scorer]


class TextLengthScorer:
    """Deterministic stand-in classifier for offline runs and plumbing checks.

    For a text of ``L`` code points it fails when ``L mod 13 == 0``; otherwise
    ``p = (L mod 101) / 100`` and it answers ``LABEL_1`` with ``p`` when
    ``p >= 0.5``, else ``LABEL_0`` with ``1 - p``.  It says nothing about
    sentiment; it exists so that every row's expected result is known.
    """

    def __call__(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        out = []
        for t in texts:
            n = len(t)
            if n % 13 == 0:
                raise ValueError("stand-in scorer rejects this text length")
            p = (n % 101) / 100
            out.append((POSITIVE_LABEL, p) if p >= 0.5 else (NEGATIVE_LABEL, 1 - p))
        return out


def text_length_scorer() -> Scorer:
    return TextLengthScorer()


def onnx_scorer_factory(model_path: str, tokenizer_path: str, max_length: int = 512) -> ScorerFactory:
    """A factory for an exported sequence-classification model (ONNX) and its
    tokenizer file.  Texts are truncated to ``max_length`` tokens and padded per
    batch; the label is the arg-max class and the confidence its softmax."""

    def build() -> Scorer:
        import numpy as np
        import onnxruntime
        from tokenizers import Tokenizer

        tok = Tokenizer.from_file(tokenizer_path)
        tok.enable_truncation(max_length)
        tok.enable_padding()
        session = onnxruntime.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        wanted = {i.name for i in session.get_inputs()}

        def score(texts: Sequence[str]) -> list[tuple[str, float]]:
            enc = tok.encode_batch(list(texts))
            feeds = {"input_ids": np.array([e.ids for e in enc], dtype=np.int64),
                     "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64),
                     "token_type_ids": np.array([e.type_ids for e in enc], dtype=np.int64)}
            logits = session.run(None, {k: v for k, v in feeds.items() if k in wanted})[0]
            z = logits - logits.max(axis=1, keepdims=True)
            probs = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
            best = probs.argmax(axis=1)
            return [(f"LABEL_{int(b)}", float(probs[i, b])) for i, b in enumerate(best)]

        return score

    return build


def _score_batch(scorer: Scorer, texts: list) -> list[tuple[str, float, bool]]:
    try:
        if any(t is None for t in texts):
            raise ValueError("null text")
        return [(str(lbl), float(conf), False) for lbl, conf in scorer(texts)]
    except Exception:
        if len(texts) == 1:
            return [(UNKNOWN, 0.0, True)]
        out = []
        for t in texts:
            out.extend(_score_batch(scorer, [t]))
        return out


def score_text(df: DataFrame, text_col: str, scorer_factory: ScorerFactory = text_length_scorer,
               batch_size: int = 32, label_col: str = "label", confidence_col: str = "confidence",
               failed_col: str = "failed", pass_through_on_error: bool = False) -> DataFrame:
    """Add label, confidence and failed columns from the scorer; every row is kept.

    Only the text goes to Python.  Filters on other columns and column pruning
    pass below the scoring, so a report on a few days scores those days alone.

    A scorer that cannot be built (the model fails to load) fails the job.
    With ``pass_through_on_error`` the task's rows pass through unscored
    instead: null label and confidence, ``failed`` true.
    """

    @F.pandas_udf("label string, confidence double, failed boolean")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        try:
            scorer = scorer_factory()
        except Exception:
            if not pass_through_on_error:
                raise
            for texts in batches:
                yield pd.DataFrame({"label": [None] * len(texts), "confidence": [None] * len(texts), "failed": True})
            return
        for texts in batches:
            texts = texts.tolist()
            rows = [row for start in range(0, len(texts), batch_size)
                    for row in _score_batch(scorer, texts[start:start + batch_size])]
            yield pd.DataFrame(rows, columns=["label", "confidence", "failed"])

    base = df.drop(label_col, confidence_col, failed_col)
    scored = base.withColumn("_scored", score(text_col))
    return scored.select(*base.columns, F.col("_scored.label").alias(label_col),
                         F.col("_scored.confidence").alias(confidence_col), F.col("_scored.failed").alias(failed_col))


def sentiment_columns(label: Column, confidence: Column) -> list[Column]:
    """sentiment, sentiment_score, positive_score, negative_score from a label and confidence.

    ``LABEL_1`` is Positive and ``LABEL_0`` Negative; ``Unknown`` stays; other
    labels give a null sentiment.  The class scores are null unless the
    sentiment is Positive or Negative.
    """
    sentiment = (F.when(label == POSITIVE_LABEL, F.lit("Positive"))
                 .when(label == NEGATIVE_LABEL, F.lit("Negative"))
                 .when(label == UNKNOWN, F.lit(UNKNOWN)))
    positive = (F.when(sentiment == "Positive", confidence)
                .when(sentiment == "Negative", F.lit(1.0) - confidence))
    return [sentiment.alias("sentiment"), confidence.alias("sentiment_score"),
            positive.alias("positive_score"), (F.lit(1.0) - positive).alias("negative_score")]


def sentiment_scores(scored: DataFrame, keep: Sequence[str], label_col: str = "label",
                     confidence_col: str = "confidence") -> DataFrame:
    """Map labels and confidences to the four sentiment columns, keeping ``keep``."""
    return scored.select(*keep, *sentiment_columns(F.col(label_col), F.col(confidence_col)))


def observe_failures(df: DataFrame, failed_col: str = "failed", name: str = "scoring") -> tuple[DataFrame, Observation]:
    """Attach a failed-row counter; read it with ``observation.get`` after an action.

    Each call gets its own metric name, so a plan may combine several scored frames.
    """
    import uuid
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count_if(F.col(failed_col)).alias("failed_rows"),
                      F.count(F.lit(1)).alias("scored_rows")), obs


SENTIMENT_NAMES = ("sentiment", "sentiment_score", "positive_score", "negative_score")


def enrich_with_sentiment(posts: DataFrame, scorer_factory: ScorerFactory = text_length_scorer,
                          text_col: str = "title_body", batch_size: int = 32) -> DataFrame:
    """Posts plus the four sentiment columns (replacing any from an earlier run).

    Keeps the hidden ``failed`` flag as ``_failed`` for reporting.
    """
    base = posts.drop(*[c for c in SENTIMENT_NAMES if c in posts.columns])
    scored = score_text(base, text_col, scorer_factory, batch_size, "_label", "_confidence", "_failed")
    return scored.select(*base.columns, *sentiment_columns(F.col("_label"), F.col("_confidence")), "_failed")


def report_failures(observation: Observation, what: str) -> int:
    """Warn of the rows that an observed scoring marked as failed, and return their number."""
    metrics = observation.get
    failed = int(metrics.get("failed_rows") or 0)
    log.log(logging.WARNING if failed else logging.INFO, "%s: %s of %s texts could not be scored", what, failed,
            metrics.get("scored_rows"))
    return failed
