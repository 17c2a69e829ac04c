"""Filtering of pages by their URL: rules for hosts and paths, and a classifier for the rest."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import without

#: Lengths of the character n-grams and the number of features they are hashed to.
GRAMS, FEATURES = (3, 4, 5), 1 << 16


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path; both empty without ``://``."""
    found = F.when(url.contains("://"), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1))
    path = F.when(url.contains("://"), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(found, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of ``verdict`` and ``rule``: the longest rule that fits, or null.

    A rule like ``example.org/en/`` fits its host and all subdomains, where the path starts
    with the rule's.
    """
    whole = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        value = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        whole = F.when(fits, value) if whole is None else whole.when(fits, value)
    return whole if whole is not None else F.lit(None).cast("struct<verdict:string,rule:string>")


def _features(host: str, path: str) -> np.ndarray:
    """Hashed n-grams of the host and of the path, kept apart; the grams of a URL count once.
    Numbers name single pages, so all of them read alike."""
    host, path = (re.sub("[0-9]+", "0", part) for part in (host, path))
    found = set()
    for mark, part in (("h", f".{host}."), ("p", path)):
        found.update(zlib.crc32((mark + part[i:i + n]).encode()) % FEATURES for n in GRAMS for i in range(len(part) - n + 1))
    return np.fromiter(found, np.int64, len(found))


class UrlModel:
    """Logistic regression on hashed n-grams."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def scores(self, hosts: Iterable[str], paths: Iterable[str]) -> np.ndarray:
        """Chance that each URL should be left out."""
        margins = []
        for host, path in zip(hosts, paths):
            found = _features(host, path)
            margins.append(self.weights[found].sum() / np.sqrt(max(len(found), 1)) + self.bias)
        return 1 / (1 + np.exp(-np.array(margins, float)))


def fit_urls(parts: Sequence[tuple[str, str]], blocked: Sequence[bool], rounds: int = 1_000, penalty: float = 0.002) -> UrlModel:
    """Fit to hosts and paths and their labels by gradient descent.  Without any, the model
    blocks nothing."""
    weights, bias, y = np.zeros(FEATURES), 0.0, np.array(blocked, float)
    if not len(y):
        return UrlModel(weights, -10.0)
    found = [_features(host, path) for host, path in parts]
    column, row = np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])
    value = 1 / np.sqrt(np.bincount(row, minlength=len(found)).clip(1))[row]
    for _ in range(rounds):
        margin = np.bincount(row, weights[column] * value, len(found)) + bias
        error = y - 1 / (1 + np.exp(-margin))
        weights += 4 / len(found) * (np.bincount(column, error[row] * value, FEATURES) - penalty * weights)
        bias += error.mean()
    return UrlModel(weights, bias)


def train_url_model(examples: DataFrame) -> UrlModel:
    """Learn from a small table of ``url`` and ``blocked`` (boolean); rows with a null teach nothing."""
    host, path = url_parts(F.col("url"))
    rows = examples.where("url is not null and blocked is not null").select(
        host.alias("host"), path.alias("path"), "blocked").toPandas().sort_values(["host", "path"])
    return fit_urls(list(zip(rows["host"], rows["path"])), rows["blocked"].tolist())


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], model: UrlModel, url_col: str = "url") -> DataFrame:
    """All pages with their own columns, ``host``, ``path``, ``rule`` (the longest that fits,
    or null) and ``verdict``: allow or block, by that rule or else by the model.

    Null URLs and those without ``://`` have an empty host and path, fit no rule, and are
    judged by the model like any other.  Input columns of the same names are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(hosts, paths))

    host, path = url_parts(F.col(url_col))
    parted = pages.select(F.struct(*without(pages, "host", "path", "rule", "verdict")).alias("row"), host.alias("host"), path.alias("path"))
    ruled = parted.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("found"), score("host", "path").alias("score"))
    judged = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return ruled.select("row.*", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", judged).alias("verdict"))
