"""What the stored candles and the mood index say about trading: risk, returns after days of
fear or greed, moving averages as signals, and markets that move together.

Windows go over one symbol's daily candles, whose number the calendar bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickermood.functions.time import SECONDS_PER_DAY, timestamp_to_day
from tickermood.operators.panels import daily_return
from tickermood.session import settled

MOOD_HORIZONS = (1, 7, 30)
MARKET = "BTCUSDT"
CROSSOVER_PERIODS = (3, 5, 7, 8, 10, 12, 13, 14, 20, 21, 26, 30, 34, 50, 55, 60, 89, 100, 120, 144, 200, 233, 365)
#: A short average leads when it is above the long one by more than rounding can explain.
LEAD = 1 + 1e-9
PEERS, PEER_DAYS = 5, 60
#: Symbols whose returns are compared with those of as many others in one task.
PEER_BLOCK = 512


def returns_after_mood(candles: DataFrame, index: DataFrame, horizons: Sequence[int] = MOOD_HORIZONS) -> DataFrame:
    """How each symbol's close changed within ``horizons`` days after days of each mood:
    number of returns, their mean and the share of rises.

    The mood is the index classification of the close's day in lower case.  A return needs
    the symbol's candle exactly that many days later.  Groups without a return have no row.
    """
    order = Window.partitionBy("symbol").orderBy(F.unix_micros("open_time"))
    later = [F.struct(F.lit(days).alias("horizon"), F.first("close").over(order.rangeBetween(us, us)).alias("later"))
             for days, us in ((d, d * SECONDS_PER_DAY * 1_000_000) for d in horizons)]
    rows = candles.select("symbol", "close", timestamp_to_day(F.col("close_time")).alias("day"), F.array(*later).alias("later"))
    moods = index.where("classification is not null").select(F.col("date").alias("day"), F.lower("classification").alias("mood"))
    returns = rows.join(moods, "day").select("symbol", "mood", "close", F.inline("later")).select(
        "symbol", "mood", "horizon", (F.try_divide("later", "close") - 1).alias("r")).where("r is not null")
    return returns.groupBy("symbol", "mood", "horizon").agg(
        F.count("*").alias("n_days"), F.avg("r").alias("mean_return"), F.avg((F.col("r") > 0).cast("double")).alias("share_up"))


def risk_profile(candles: DataFrame, market: str = MARKET) -> DataFrame:
    """Each symbol's risk: the volatility of its daily returns, its beta against ``market``,
    and its worst fall from an earlier close with the days of both closes.

    Of equal falls the one that ended first counts, from its earliest peak.  A symbol with
    too few values for a figure has a null there.
    """
    rows = settled(candles.select("symbol", "open_time", "close", daily_return().alias("r")))
    base = rows.where((F.col("symbol") == market) & F.col("r").isNotNull()).select("open_time", F.col("r").alias("market_r"))
    both = F.col("r").isNotNull() & F.col("market_r").isNotNull()
    own, other = F.when(both, F.col("r")), F.when(both, F.col("market_r"))
    moves = rows.join(base, "open_time", "left").groupBy("symbol").agg(
        F.count("r").alias("n_returns"), F.stddev_samp("r").alias("volatility"),
        F.when((F.count(own) > 1) & (F.min(other) < F.max(other)), F.covar_samp(own, other) / F.var_samp(other)).alias("beta"))

    so_far = Window.partitionBy("symbol").orderBy("open_time").rowsBetween(Window.unboundedPreceding, 0)
    time = F.unix_micros("open_time")
    falls = rows.where("close > 0").withColumn("peak", F.max(F.struct("close", (-time).alias("since"))).over(so_far))
    falls = falls.withColumn("fall", (F.col("peak.close") - F.col("close")) / F.col("peak.close"))
    worst = falls.groupBy("symbol").agg(F.max(F.struct("fall", (-time).alias("ended"), F.col("peak.since").alias("since"))).alias("w"))
    when = lambda column: F.when(F.col("w.fall") > 0, F.timestamp_micros(-F.col(column)))
    return moves.join(worst, "symbol", "left").select(
        *moves.columns, F.col("w.fall").alias("max_drawdown"), when("w.since").alias("peak_time"), when("w.ended").alias("trough_time"))


def crossover_returns(candles: DataFrame, periods: Sequence[int] = CROSSOVER_PERIODS) -> DataFrame:
    """For every symbol and two ``periods``, the return of holding only after closes at which
    the short moving average leads the long one, and that of holding throughout.

    Closes that are null or not above 0 are skipped.  Steps go from one close to the next
    and begin once the long average is full.  Averages are differences of running totals, so
    long periods cost no more than short ones.
    """
    order = Window.partitionBy("symbol").orderBy("open_time")
    closes = candles.where("close > 0").select(
        "symbol", "open_time", "close", F.lead("close").over(order).alias("next"), F.row_number().over(order).alias("n"),
        F.sum("close").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("total"))
    means = {p: (F.col("total") - F.lag("total", p, 0.0).over(order)) / p for p in periods}
    steps = closes.select("symbol", "n", (F.col("next") / F.col("close")).alias("growth"),
                          *[mean.alias(f"mean_{p}") for p, mean in means.items()]).where("growth is not null")
    # A step is repeated for each long period only; the short ones are columns of the totals.
    longs = [F.struct(F.lit(p).alias("long"), F.col(f"mean_{p}").alias("mean")) for p in means]
    steps = steps.select("*", F.inline(F.array(*longs))).where(F.col("n") >= F.col("long"))
    rules = {}
    for p in means:
        held = F.col(f"mean_{p}") > F.col("mean") * LEAD
        rules[f"rule_{p}"] = F.struct(F.lit(p).alias("short"), F.count_if(held).alias("n_held"),
                                      (F.product(F.when(held, F.col("growth")).otherwise(1.0)) - 1).alias("rule_return"))
    totals = steps.groupBy("symbol", "long").agg(
        F.count("*").alias("n_steps"), (F.product("growth") - 1).alias("hold_return"), *[rule.alias(name) for name, rule in rules.items()])
    return totals.select("*", F.inline(F.array(*rules))).where("short < long").select(
        "symbol", "short", "long", "n_steps", "n_held", "rule_return", "hold_return")


def _correlations(left: np.ndarray, right: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every row of ``left`` with every one of ``right`` over the
    columns that both have, to nine decimals (-inf where they have too few or don't vary),
    and the number of these columns."""
    a, b = ~np.isnan(left), ~np.isnan(right)
    x, y, a, b = np.nan_to_num(left), np.nan_to_num(right), a.astype(float), b.astype(float)
    n = a @ b.T
    many = np.maximum(n, 1)
    mean_x, mean_y = x @ b.T / many, a @ y.T / many
    square_x, square_y = (x * x) @ b.T / many, a @ (y * y).T / many
    var_x, var_y = square_x - mean_x ** 2, square_y - mean_y ** 2
    usable = (n >= least) & (var_x > 1e-12 * square_x) & (var_y > 1e-12 * square_y)
    spread = np.sqrt(np.where(usable, var_x * var_y, 1.0))
    return np.where(usable, np.round((x @ y.T / many - mean_x * mean_y) / spread, 9), -np.inf), n.astype(np.int64)


def price_peers(candles: DataFrame, peers: int = PEERS, least_days: int = PEER_DAYS, block: int = PEER_BLOCK) -> DataFrame:
    """The ``peers`` other symbols whose daily returns correlate most with each symbol's own,
    over ``least_days`` common days or more.

    Every two symbols are compared.  Symbols are dealt to blocks, and each task compares two
    blocks by matrix products and returns only the best partners in them.
    """
    rows = candles.select("symbol", F.unix_micros("open_time").alias("time"), daily_return().alias("r")).where("r is not null")
    series = settled(rows.groupBy("symbol").agg(F.collect_list("time").alias("times"), F.collect_list("r").alias("returns")))
    blocks = max(1, -(-series.count() // block))
    own, other = F.pmod(F.xxhash64("symbol"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.select("*", own.alias("own"), other.alias("other")).select(
        "symbol", "times", "returns", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("symbol")
        days = np.unique(np.concatenate(group["times"].to_list()))
        table = np.full((len(group), len(days)), np.nan)
        for row, (times, returns) in enumerate(zip(group["times"], group["returns"])):
            # In units of its own spread, so that large and small returns are summed alike well.
            table[row, np.searchsorted(days, times)] = (returns - returns.mean()) / (returns.std() or 1.0)
        names = group["symbol"].to_numpy()
        low, high = (np.flatnonzero(group["own"] == group[side].iloc[0]) for side in ("low", "high"))
        r, n = _correlations(table[low], table[high], least_days)
        ways = [(low, high, r, n), (high, low, r.T, n.T)]
        if group["low"].iloc[0] == group["high"].iloc[0]:
            r[np.tril_indices(len(r))] = -np.inf  # each pair once, and no symbol with itself
            ways = [(low, high, np.maximum(r, r.T), n)]
        found = []
        for mine, theirs, rs, ns in ways:
            best = np.argsort(-rs, axis=1, kind="stable")[:, :peers]  # equal ones stay in the order of their names
            row = np.repeat(np.arange(len(mine)), best.shape[1])
            found.append(pd.DataFrame({"symbol": names[mine[row]], "peer": names[theirs[best.ravel()]],
                                       "r": rs[row, best.ravel()], "n_days": ns[row, best.ravel()]}))
        found = pd.concat(found)
        return found[np.isfinite(found["r"])]

    found = dealt.groupBy("low", "high").applyInPandas(compare, "symbol string, peer string, r double, n_days long")
    place = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("r").desc(), "peer"))
    return found.withColumn("position", place).where(F.col("position") <= peers).select("symbol", "peer", "position", "r", "n_days")
