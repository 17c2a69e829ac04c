"""Scoring harness: batching never changes a row's result, failures stay on their
own rows, nothing is dropped, and model-load errors fail the job."""

from __future__ import annotations

import pytest

from tickermood.operators import sentiment as S


def texts(spark):
    # Made-up texts of chosen lengths: 13 and 26 characters fail the stand-in scorer.
    lengths = [1, 13, 50, 26, 70, 99, 100, 101, 0, 3]
    rows = [(i, "x" * n) for i, n in enumerate(lengths)] + [(99, None)]
    return spark.createDataFrame(rows, "id int, text string").repartition(3)


def expected(text):
    if text is None or len(text) % 13 == 0:
        return ("Unknown", 0.0, True)
    p = (len(text) % 101) / 100
    return ("LABEL_1", p, False) if p >= 0.5 else ("LABEL_0", 1 - p, False)


@pytest.mark.parametrize("batch", [1, 4, 32])
def test_batches_do_not_change_results(spark, batch):
    df = texts(spark)
    got = {r.id: (r.label, r.confidence, r.failed)
           for r in S.score_text(df, "text", batch_size=batch).collect()}
    want = {r.id: expected(r.text) for r in df.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-12 and got[k][2] == want[k][2]


def test_failures_are_counted(spark):
    scored, obs = S.observe_failures(S.score_text(texts(spark), "text"))
    assert scored.count() == 11
    assert obs.get["failed_rows"] == 4


def test_sentiment_scores(spark):
    df = spark.createDataFrame([("LABEL_0", 0.9), ("LABEL_1", 0.7), ("Unknown", 0.0), ("weird", 0.5)],
                               "label string, confidence double")
    got = S.sentiment_scores(df, []).collect()
    assert tuple(got[0]) == ("Negative", 0.9, pytest.approx(0.1), pytest.approx(0.9))
    assert tuple(got[1]) == ("Positive", 0.7, 0.7, pytest.approx(0.3))
    assert tuple(got[2]) == ("Unknown", 0.0, None, None)
    assert tuple(got[3]) == (None, 0.5, None, None)


def broken_factory():
    raise RuntimeError("model weights unavailable")


def test_model_load_error_fails_the_job(spark):
    with pytest.raises(Exception, match="model weights unavailable"):
        S.score_text(texts(spark), "text", broken_factory).collect()


def test_rerun_replaces_sentiment_columns(spark):
    posts = spark.createDataFrame([("t1", "abc")], "title string, title_body string")
    once = S.enrich_with_sentiment(posts).drop("_failed")
    twice = S.enrich_with_sentiment(once).drop("_failed")
    assert twice.columns == once.columns
    assert twice.collect() == once.collect()


def test_pass_through_when_the_model_cannot_load(spark):
    out = S.score_text(texts(spark), "text", broken_factory, pass_through_on_error=True).collect()
    assert len(out) == 11
    assert all(r.label is None and r.confidence is None and r.failed for r in out)
