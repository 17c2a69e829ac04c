"""Language, toxicity and URL classifiers: held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import documents, frame
from tickermood.llm import language_id, toxicity, url_filter
from tickermood.llm.url_examples import EXAMPLES


def test_code_lengths_are_probabilities():
    model = language_id.LanguageModel({"a": ["the cat sat on the mat", "the hat"], "b": ["le chat noir", ""]})
    for context in ("the ", "the c", "xyz", "", "cha"):
        data = [np.frombuffer(language_id.BEFORE + context.encode() + bytes([b]), np.uint8) for b in range(256)]
        grams = np.array([language_id._grams(d, language_id.ORDER + 1)[-1] for d in data])
        assert np.exp2(-model._bits(grams, language_id.ORDER).astype(float)).sum(axis=0) == pytest.approx([1, 1], abs=1e-4)


def test_code_length_is_the_same_in_slices(monkeypatch):
    model = language_id.LanguageModel({"a": ["the cat sat on the mat"], "b": ["le chat noir"]})
    texts = ["the mat", "", "un chat " * 20, "é"]
    whole = model.code_lengths(texts)
    monkeypatch.setattr(language_id, "SLICE", 7)
    assert model.code_lengths(texts) == pytest.approx(whole) and (whole[1] == 0).all()


def test_languages_held_out(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("held_out", F.col("doc_id") % 4 == 2)
    model = language_id.train_language_model(docs.where("not held_out"))
    got = language_id.identify_languages(docs.where("held_out"), model)
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95


def test_languages_of_odd_rows(spark):
    rows = documents()
    model = language_id.train_language_model(frame(spark, rows))
    docs = frame(spark, rows).withColumn("score", F.lit("replaced"))
    got = language_id.identify_languages(docs, model).collect()
    assert len(got) == len(rows)
    for r in got:
        no_letter = not any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] == "und") == no_letter and 0 <= r["score"] <= 1 and (r["score"] == 0) == no_letter
    nothing = language_id.train_language_model(frame(spark, []))
    assert {r["lang_pred"] for r in language_id.identify_languages(frame(spark, rows), nothing).collect()} == {"und"}
    assert language_id.identify_languages(frame(spark, []).selectExpr("*", "1 as Score"), model).count() == 0


def test_training_texts_are_few_and_none_is_too_long(spark, monkeypatch):
    gathered = {}
    monkeypatch.setattr(language_id, "LanguageModel", gathered.update)
    rows = [(1, "en", f"same id {k}") for k in range(300)] + [(None, "en", "no id")] + [(k, "de", "ab" * k) for k in range(2, 90)]
    docs = spark.createDataFrame([*rows, (500, None, "none"), (501, "fr", None), (502, "es", "long " * 900)], "doc_id long, lang string, text string")
    language_id.train_language_model(docs, texts=40, chars=100)
    assert set(gathered) == {"en", "de", "es"} and gathered["es"] == ["long " * 20]
    assert len(gathered["de"]) == 40 and max(map(len, gathered["de"])) <= 100
    assert set(gathered["en"]) <= {"same id 0", "no id"}


def test_a_filter_on_the_language_scores_texts_once(spark):
    docs = frame(spark)
    found = language_id.identify_languages(docs, language_id.train_language_model(docs)).where("lang_pred = 'en' and score > 0.5")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


@pytest.fixture(scope="module")
def toxic_model(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return docs, labels, toxicity.train_toxicity(docs, labels.where("doc_id % 5 != 0"))


def test_toxicity_held_out(spark, toxic_model):
    docs, labels, model = toxic_model
    scored = toxicity.score_toxicity(docs.join(labels.where("doc_id % 5 = 0"), "doc_id"), model).select("toxic", "predicted").toPandas()
    hit = scored[scored.toxic == 1].predicted.mean()
    false_alarm = scored[scored.toxic == 0].predicted.mean()
    assert hit > 0.9 and false_alarm < 0.01


def test_gapped_insults_and_odd_texts(toxic_model):
    _, _, model = toxic_model
    toxic = model.scores(["what an idiot", "what an i.d.i.o.t", "what an i d i o t", "what an idiiot", "such id*iots"])
    clean = model.scores(["", " \n", "a table by the window", "x" * 100_000, "... !!"])
    assert (toxic >= 0.5).all() and (clean < 0.5).all() and (clean >= 0).all()


def test_word_of_any_length_has_the_margin_of_its_strongest_window(toxic_model):
    window = toxicity.WINDOW // 2
    word = "".join(chr(97 + k * k % 26) for k in range(20_000 * window))  # made up for the test
    windows = [word[at:at + 2 * window] for at in range(0, len(word) - window, window)]
    model = toxic_model[2]
    assert abs(model.margins([word])[0] - model.margins(sorted(set(windows))).max()) < 1e-5


def test_toxicity_without_examples_of_both_labels(spark):
    docs = frame(spark)
    labels = spark.createDataFrame([(0, 0), (7, 0), (None, 1)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()
    assert len(got) == docs.count() and {r["predicted"] for r in got} == {0}


def test_string_kernel_matches_its_definition():
    from itertools import combinations

    def features(word):
        out = {}
        for at in combinations(range(len(word)), toxicity.LETTERS):
            if at[-1] - at[0] < toxicity.SPAN:
                key = "".join(word[k] for k in at)
                out.setdefault(key, []).append(toxicity.DECAY ** (at[-1] - at[0] + 1))
        return out

    words = ["clown", "crown", "clxown", "brown", "owl"]
    length = {w: np.sqrt(sum(x * x for v in features(w).values() for x in v)) for w in words}
    want = [[sum(sum(v) * sum(features(b).get(k, [])) for k, v in features(a).items()) / length[a] / length[b] for b in words] for a in words]
    assert toxicity.kernel(words, words) == pytest.approx(np.array(want), abs=1e-5)


RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def test_url_rules_and_parts(spark):
    model = url_filter.train_url_model(spark.createDataFrame(EXAMPLES, "url string, blocked boolean"))
    urls = {
        "https://A.Example.NET/en/1?x=/de/#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/de": ("a.example.net", "/de", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, None),
        "http://example.com/de": ("example.com", "/de", None, None),
        "x://example.com/de/?u=a://b.net/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://q.org/fr/": ("q.org", "/fr/", "org/fr/", "allow"),
        "https://w.net?a/b": ("w.net", "", None, None),
        "no scheme.net/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "https://www.cheap-casino.example/en/5": ("www.cheap-casino.example", "/en/5", None, "block"),
        "https://blog.rivers.example/en/5": ("blog.rivers.example", "/en/5", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "kept", "gone") for k, u in enumerate(urls)], "page_id long, url string, row string, host string")
    got = {r["url"]: r for r in url_filter.judge_urls(pages, RULES, model).collect()}
    for url, (host, path, rule, verdict) in urls.items():
        r = got[url]
        assert (r["host"], r["path"], r["rule"], r["row"]) == (host, path, rule, "kept")
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), RULES, model).count() == 0


# Made-up hosts of shapes and with words that the training table lacks.
UNWANTED = """casinoroyale pokerstarz win-jackpots hotporntube cheapviagrapills torrentz2 warezfiles vegasslots777 sexcamslive
    free-lottery-prizes onlinepharmacyrx replicawatches paydaycashloans spamlinks bettingtips adservers.net""".split()
WANTED = """smithfamily lakeviewschool gardeners-corner springfield oxfordhistory trainspotting birdwatch mathhelp thinking stadtbibliothek
    openstreetmaps quantumphysics grandmasrecipes bostonmarathon kindergarten localnewspaper musiclessons coffeehouse danielsblog""".split()


def test_url_model_on_hosts_of_another_shape():
    model = url_filter.fit_urls([tuple(url.split("://")[1].split("/", 1)) for url, _ in EXAMPLES], [b for _, b in EXAMPLES])
    hosts = [f"{name}.test" for name in UNWANTED + WANTED]
    wrong = (model.scores(hosts, ["news/x"] * len(hosts)) >= 0.5) != np.array([True] * len(UNWANTED) + [False] * len(WANTED))
    assert wrong.sum() < 0.1 * len(hosts)


def test_long_and_repeated_urls(spark):
    model = url_filter.UrlModel(np.zeros(url_filter.FEATURES), -1.0)
    rows = [("https://a.example/" + "x/" * 100_000, 1), ("https://b.net/en/", 2), ("https://b.net/en/", 2)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "url string, Host int"), RULES, model).collect()
    assert len(got) == 3 and got[0].asDict().keys() == {"url", "host", "path", "rule", "verdict"}
    assert [r["verdict"] for r in got if r["url"].startswith("https://b")] == ["block", "block"]
