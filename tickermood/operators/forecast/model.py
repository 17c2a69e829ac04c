"""The per-series model, in NumPy.

``y(t) = m + k*t + sum_j delta_j * max(t - s_j, 0) + Fourier terms + noise``

with ``t`` the time scaled to [0, 1] over the fitted history and ``y`` divided
by its largest magnitude.  Priors: normal(0, 5) on ``k`` and ``m``, Laplace(0,
changepoint_prior_scale) on each ``delta``, normal(0, seasonality_prior_scale)
on the Fourier weights.  The MAP fit is a least-squares problem with L1 and L2
penalties, solved on the small Gram matrix with the noise variance re-estimated
on the way, and certified by its duality gap.  The Gram matrix depends only on
the rows, so many prior settings reuse one (``fit_many``), and one path of
solutions tells which changepoints each of them uses.

Based on the model of Taylor and Letham, *Forecasting at Scale* (2018); the
numbers are not meant to equal any particular library's.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SECONDS_PER_DAY = 86400.0
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
WEEKLY_PERIOD, WEEKLY_ORDER, WEEKLY_MIN_DAYS = 7.0, 3, 14
YEARLY_PERIOD, YEARLY_ORDER, YEARLY_MIN_DAYS = 365.25, 10, 730
TREND_PRIOR_SCALE = 5.0
DEFAULT_CHANGEPOINT_PRIOR = 0.05
DEFAULT_SEASONALITY_PRIOR = 10.0
BAND_Z = 1.2815515655446004  # two-sided 80% normal interval
# Rounds are a safeguard: nearly all settings meet the tolerance (in units of log posterior) within 60.
_ROUNDS, _TOLERANCE = 500, 1e-4
# Wrong signs are rare after the path, so a setting that keeps some for long is left to the slower method.
_SIGN_ROUNDS = 8
_EPS = 1e-8


@dataclass
class Layout:
    """Everything fixed by the history's times, before any fitting."""

    t0: float          # first time, epoch seconds
    span: float        # last minus first time, seconds (1 when a single time)
    cp_index: np.ndarray
    cp_t: np.ndarray   # changepoints on the scaled axis
    weekly: bool
    yearly: bool

    @property
    def n_seasonal(self) -> int:
        return 2 * WEEKLY_ORDER * self.weekly + 2 * YEARLY_ORDER * self.yearly


def changepoint_positions(n: int) -> np.ndarray:
    """Row positions of the changepoints: evenly over the first 80% of rows."""
    h = int(np.floor(CHANGEPOINT_RANGE * n))
    c = min(MAX_CHANGEPOINTS, h - 1)
    if c <= 0:
        return np.zeros(0, dtype=int)
    return np.rint(np.arange(1, c + 1) * (h - 1) / c).astype(int)


def layout(times: np.ndarray) -> Layout:
    """Layout of a history given its sorted epoch-second times."""
    t0 = float(times[0]) if len(times) else 0.0
    span = float(times[-1] - times[0]) if len(times) > 1 else 0.0
    days = span / SECONDS_PER_DAY
    scale = span if span > 0 else 1.0
    idx = changepoint_positions(len(times))
    cp_t = (times[idx] - t0) / scale if len(idx) else np.zeros(0)
    return Layout(t0, scale, idx, cp_t, days >= WEEKLY_MIN_DAYS, days >= YEARLY_MIN_DAYS)


def fourier(times: np.ndarray, period: float, order: int) -> np.ndarray:
    """Columns sin(2*pi*i*d/period), cos(...) for i = 1..order, d in days since the epoch."""
    d = times / SECONDS_PER_DAY
    cols = []
    for i in range(1, order + 1):
        arg = 2.0 * np.pi * i * d / period
        cols.append(np.sin(arg))
        cols.append(np.cos(arg))
    return np.column_stack(cols) if cols else np.zeros((len(times), 0))


def design(times: np.ndarray, lay: Layout) -> np.ndarray:
    """Design matrix: [1, t, hinge per changepoint, weekly terms, yearly terms]."""
    t = (times - lay.t0) / lay.span
    parts = [np.ones((len(times), 1)), t[:, None]]
    if len(lay.cp_t):
        parts.append(np.maximum(t[:, None] - lay.cp_t[None, :], 0.0))
    if lay.weekly:
        parts.append(fourier(times, WEEKLY_PERIOD, WEEKLY_ORDER))
    if lay.yearly:
        parts.append(fourier(times, YEARLY_PERIOD, YEARLY_ORDER))
    return np.hstack(parts)


@dataclass
class Fit:
    k: float
    m: float
    deltas: np.ndarray
    seasonal: np.ndarray
    sigma: float       # noise standard deviation, scaled units
    converged: bool    # whether the fit is certified to be within the tolerance of the best one


def _solve_all(gram: np.ndarray, xty: np.ndarray, yty: float, n: int, n_cp: int,
               priors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """MAP coefficients for every prior setting at once.

    ``priors`` is (C, 2): changepoint and seasonality prior scales.  Nearly all settings
    are solved from the changepoints that one path gives them; those that can't be
    certified so are left to the interior-point method.

    Returns (C, p) coefficients, (C,) noise standard deviations and (C,) whether each is done.
    """
    beta, sigma, done = np.zeros((len(priors), len(gram))), np.zeros(len(priors)), np.zeros(len(priors), bool)
    if n_cp:
        signs, variance = _follow_path(gram, xty, yty, n, n_cp, priors)
        at = np.flatnonzero(variance)
        beta[at], sigma[at], done[at] = _solve_signs(gram, xty, yty, n, priors[at], signs[at], variance[at])
    if not done.all():
        beta[~done], sigma[~done], done[~done] = _solve_inside(gram, xty, yty, n, n_cp, priors[~done])
    return beta, sigma, done


def _follow_path(gram: np.ndarray, xty: np.ndarray, yty: float, n: int, n_cp: int,
                 priors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which changepoints bend the trend up (1), down (-1) or not (0) in each setting, and
    its noise variance (0 if not found): a start that is exact but for the L2 penalties.

    The changes of slope depend on a setting through its penalty alone, the noise variance
    over the changepoint prior scale.  As the penalty falls from where no changepoint is
    used, they are linear in it until one of them starts or ends (Osborne, Presnell and
    Turlach, 2000), and the squared residuals are quadratic.  A setting stops where these give its variance.
    """
    cp, rest = slice(2, 2 + n_cp), np.r_[0:2, 2 + n_cp:len(gram)]
    # The L2 penalties hardly matter here, so they are those of a noise of a thousandth of the mean square.
    ridge = np.full(len(rest), np.median(priors[:, 1]) ** -2.0)
    ridge[:2] = TREND_PRIOR_SCALE ** -2.0
    cross = np.column_stack([gram[rest, cp], xty[rest]])
    out = np.linalg.solve(gram[np.ix_(rest, rest)] + np.diag(_EPS + ridge * yty / n * 1e-3), cross)
    a, right = gram[cp, cp] - cross[:, :-1].T @ out[:, :-1], xty[cp] - cross[:, :-1].T @ out[:, -1]
    unexplained = max(yty - xty[rest] @ out[:, -1], _EPS * n)

    # Sweeping a changepoint (Goodnight, 1979) in or out of use updates all that a step needs in one matrix.
    table = np.block([[a, right[:, None]], [right, unexplained]])
    sign, kinds = np.zeros(n_cp), np.array([[0.0], [1.0], [-1.0]])
    one = int(np.abs(right).argmax())
    kind, penalty = 1 if right[one] > 0 else 2, abs(right[one])
    # Each step's signs and squared residuals, and the largest changepoint prior scale that stops there.
    steps, reach = [(sign.copy(), unexplained, 0.0)], [unexplained / n / penalty if penalty > 0 else np.inf]
    with np.errstate(all="ignore"):
        for _ in range(_ROUNDS):
            column, pivot = table[one].copy(), table[one, one]
            if not reach[-1] < priors[:, 0].max() or abs(pivot) < 1e-12 * a[one, one]:
                break
            # What has just happened to a changepoint can't be the next event too.
            last = one if kind else (n_cp if sign[one] > 0 else 2 * n_cp) + one
            sign[one] = (0, 1, -1)[kind]
            if not sign.any():
                break
            share = column / pivot
            table -= column[:, None] * share
            table[one] = table[:, one] = share if kind else -share
            table[one, one] = -1 / pivot
            # Penalties at which a change of slope ends, or starts upwards or downwards.
            drift = table[:-1, :-1] @ sign
            events = table[:-1, -1] / (kinds - drift)
            possible = events < penalty
            possible[0] &= sign != 0
            possible[1:] &= sign == 0
            possible.flat[last] = False
            events = np.where(possible, events, 0)
            kind, one = divmod(int(events.argmax()), n_cp)
            penalty = max(events[kind, one], 0.0)
            fixed, growing = max(table[-1, -1], _EPS * n), -(drift @ sign)
            steps.append((sign.copy(), fixed, growing))
            reach.append((fixed + growing * penalty ** 2) / n / penalty if penalty > 0 else np.inf)

    stops = np.searchsorted(np.maximum.accumulate(reach), priors[:, 0])
    found = stops < len(steps)
    sign, fixed, growing = (np.array(part)[stops[found]] for part in zip(*steps))
    root = np.sqrt(np.maximum(n * n - 4 * fixed * growing / priors[found, 0] ** 2, 0))
    signs, variance = np.zeros((len(priors), n_cp)), np.zeros(len(priors))
    signs[found], variance[found] = sign, 2 * fixed / (n + root)
    return signs, variance


def _solve_signs(gram: np.ndarray, xty: np.ndarray, yty: float, n: int, priors: np.ndarray, signs: np.ndarray,
                 variance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients, noise standard deviations and whether each setting is done, from the
    signs of the changes of slope and a first variance.

    With known signs the coefficients are linear in the variance, and the variance that
    equals that of the residuals is the root of a quadratic.  A setting is done when its
    duality gap, what its equations are off and the change of its log variance are within
    the tolerance.  Otherwise signs that turn out wrong are changed and it is solved again.

    Settings that use the same changepoints share one inverse, that of the first of them.
    Their L2 penalties are nearly equal, so two refinements make up for the difference.
    """
    c, p, n_cp = len(priors), len(gram), signs.shape[1]
    cp, rest, diagonal = slice(2, 2 + n_cp), np.r_[0:2, 2 + n_cp:p], np.arange(p)
    ridge = np.repeat(priors[:, 1:] ** -2.0, p, axis=1)
    ridge[:, :2], ridge[:, cp] = TREND_PRIOR_SCALE ** -2.0, 0
    beta, done, rows = np.zeros((c, p)), np.zeros(c, bool), np.arange(c)
    group, inverses, shared, changed = np.zeros(c, int), np.zeros((0, p, p)), np.zeros((0, p)), rows
    for _ in range(min(_ROUNDS, _SIGN_ROUNDS)):
        if len(changed):
            _, first, kind = np.unique((signs[changed] != 0) @ (1 << np.arange(n_cp)), return_index=True, return_inverse=True)
            first, group[changed] = changed[first], len(shared) + kind
            used, penalty = np.ones((len(first), p)), variance[first, None] * ridge[first]
            used[:, cp] = signs[first] != 0
            system = gram * (used[:, :, None] * used[:, None, :])
            system[:, diagonal, diagonal] += penalty + 1 - used
            try:
                inverses, shared = np.concatenate([inverses, np.linalg.inv(system)]), np.concatenate([shared, penalty])
            except np.linalg.LinAlgError:
                break
        sign, scale, before, inverse = signs[rows], priors[rows, :1], variance[rows, None], inverses[group[rows]]
        right = np.zeros((len(rows), p, 2))
        right[:, :, 0], right[:, cp, 0], right[:, cp, 1] = xty, xty[cp] * (sign != 0), sign / scale
        penalty = before * ridge[rows]
        excess, both = (penalty - shared[group[rows]])[:, :, None], inverse @ right
        for _ in range(2):
            both = inverse @ (right - excess * both)
        start, turn = both[:, :, 0], both[:, :, 1]
        start_fit, turn_fit = start @ gram, turn @ gram
        fixed = np.maximum(yty - 2 * start @ xty + (start * start_fit).sum(axis=1), 0)
        linear = n - 2 * (turn @ xty - (turn * start_fit).sum(axis=1))
        root = np.sqrt(np.maximum(linear ** 2 - 4 * (turn * turn_fit).sum(axis=1) * fixed, 0))
        now = np.maximum(2 * fixed / (linear + root), _EPS)[:, None]
        new, pull = start - now * turn, xty - start_fit + now * turn_fit
        lost = ((pull - penalty * new)[:, rest] ** 2 / (penalty[:, rest] * now)).sum(axis=1) / 2  # by inexact refinement
        change, pull = new[:, cp], pull[:, cp] / now * scale  # pulls are within -1 and 1 at the best
        gap = ((np.abs(change) - pull * change) / scale).sum(axis=1) + lost
        off = np.maximum(np.abs(pull) - 1, 0).max(axis=1)
        ready = np.maximum(np.maximum(gap, off), np.abs(np.log(now / before))[:, 0]) <= _TOLERANCE
        beta[rows], variance[rows], done[rows] = new, now[:, 0], ready
        signs[rows] = np.where(sign != 0, sign * (change * sign >= 0), np.sign(pull) * (np.abs(pull) > 1))
        changed, rows = rows[~ready & (signs[rows] != sign).any(axis=1)], rows[~ready]
        if not len(rows):
            break
    return beta, np.sqrt(variance), done


def _solve_inside(gram: np.ndarray, xty: np.ndarray, yty: float, n: int, n_cp: int,
                  priors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``_solve_all`` by an interior-point method, which needs no start.

    Only the noise variance changes between rounds, so the coefficients without an L1
    penalty are diagonalized once and eliminated, which leaves a system in the changepoints alone.

    That system is solved by a primal-dual interior-point method.  Each changepoint's
    change of slope is ``up - down``, both positive, and each of the two has a positive
    multiplier.  A round takes one Newton step towards products of the pairs that are
    equal and smaller than before, then moves the variance as far towards that of the
    residuals.  The products add up to the duality gap: no coefficients have a log
    posterior better by more than that for this variance.  A setting is done when its gap,
    what its equations are off and the change of its log variance are within the tolerance.
    """
    c, p = len(priors), len(gram)
    cp, diagonal = slice(2, 2 + n_cp), np.arange(n_cp)
    rest = np.r_[0:2, 2 + n_cp:p]
    scale = np.repeat(priors[:, 1:], len(rest), axis=1)
    scale[:, :2] = TREND_PRIOR_SCALE
    values, vectors = np.linalg.eigh(gram[np.ix_(rest, rest)] * scale[:, :, None] * scale[:, None, :])
    values, basis = np.maximum(values, 0.0), scale[:, :, None] * vectors
    link, target = gram[cp][:, rest] @ basis, xty[rest] @ basis

    least = _TOLERANCE / (4 * max(n_cp, 1))  # smaller products would leave no room for a change of variance
    log_variance = np.full(c, np.log(max(yty / max(n, 1), _EPS)))
    up = np.repeat(priors[:, :1], n_cp, axis=1)
    pairs = np.stack([up, up, 1 / up, 1 / up])
    shrinking, beta, done = np.full((c, 1), 0.1), np.zeros((c, p)), np.zeros(c, bool)
    rows = np.arange(c)
    for _ in range(_ROUNDS):
        variance, own = np.exp(log_variance[rows])[:, None], link[rows]
        shrink = 1.0 / (values[rows] + variance)
        a = (gram[cp, cp] - (own * shrink[:, None, :]) @ own.transpose(0, 2, 1)) / variance[:, :, None]
        right = (xty[cp] - np.einsum("ckr,cr->ck", own, shrink * target[rows])) / variance
        up, down, low, high = pairs[:, rows]
        slope = np.einsum("ckl,cl->ck", a, up - down) - right
        off_low, off_high = 1 / priors[rows, :1] + slope - low, 1 / priors[rows, :1] - slope - high
        goal = np.maximum((up * low + down * high).sum(axis=1, keepdims=True) / (2 * max(n_cp, 1)) * shrinking[rows], least)
        room = up / low + down / high
        wanted = (goal - up * off_low) / low - up - (goal - down * off_high) / high + down
        system = a.copy()
        system[:, diagonal, diagonal] += 1 / room
        try:
            step = np.linalg.solve(system, (wanted / room)[:, :, None])[:, :, 0]
        except np.linalg.LinAlgError:
            step = np.stack([np.linalg.lstsq(one, r, rcond=None)[0] for one, r in zip(system, wanted / room)])
        turn = np.einsum("ckl,cl->ck", a, step)
        to_low, to_high = turn + off_low, off_high - turn
        moves = np.stack([(goal - up * to_low) / low - up, (goal - down * to_high) / high - down, to_low, to_high])
        steepest = (-moves / pairs[:, rows]).max(axis=(0, 2), initial=0.99)
        length = (0.99 / steepest)[:, None]
        moved = pairs[:, rows] + length * moves

        new = np.empty((len(rows), p))
        new[:, cp] = moved[0] - moved[1]
        new[:, rest] = np.einsum("cij,cj->ci", basis[rows], shrink * (target[rows] - np.einsum("ckr,ck->cr", own, new[:, cp])))
        rss = yty - 2.0 * new @ xty + np.einsum("cp,cp->c", new @ gram, new)
        change = np.log(np.maximum(rss / max(n, 1), _EPS)) - log_variance[rows]
        gap = (moved[0] * moved[2] + moved[1] * moved[3]).sum(axis=1)
        off = (1 - length[:, 0]) * np.maximum(np.abs(off_low), np.abs(off_high)).max(axis=1, initial=0) * priors[rows, 0]

        sound = np.isfinite(new).all(axis=1) & np.isfinite(moved).all(axis=(0, 2))
        at = rows[sound]
        pairs[:, at], beta[at] = moved[:, sound], new[sound]
        log_variance[at] += (length[:, 0] * change)[sound]
        shrinking[at] = np.select([length[sound] > 0.9, length[sound] > 0.5], [0.01, 0.1], 0.4)
        done[at] = (np.maximum(np.maximum(gap, np.abs(change)), off) <= _TOLERANCE)[sound]
        rows = at[~done[at]]  # a setting that has left the range of numbers keeps its last sound coefficients
        if not len(rows):
            break
    return beta, np.exp(log_variance / 2), done


def _solve_history(times: np.ndarray, y: np.ndarray, priors: list[tuple[float, float]]):
    """Layout and y scale of one history, and what ``_solve_all`` returns for it.

    The Gram matrix is built once and shared by all settings.
    """
    lay = layout(times)
    y_scale = float(np.max(np.abs(y))) if len(y) else 1.0
    y_scale = y_scale if y_scale > 0 else 1.0
    ys = y / y_scale
    x = design(times, lay)
    gram, xty, yty = x.T @ x, x.T @ ys, float(ys @ ys)
    return lay, y_scale, _solve_all(gram, xty, yty, len(ys), len(lay.cp_t), np.asarray(priors, dtype=float).reshape(-1, 2))


def fit_many(times: np.ndarray, y: np.ndarray, priors: list[tuple[float, float]]):
    """Fit one history under several (changepoint, seasonality) prior scales.

    Returns the layout, the y scale and one ``Fit`` per prior setting.
    """
    lay, y_scale, (betas, sigmas, done) = _solve_history(times, y, priors)
    n_cp = len(lay.cp_t)
    fits = [Fit(k=float(b[1]), m=float(b[0]), deltas=b[2:2 + n_cp].copy(), seasonal=b[2 + n_cp:].copy(),
                sigma=float(sg), converged=bool(ok)) for b, sg, ok in zip(betas, sigmas, done)]
    return lay, y_scale, fits


def fit_coefficients(times: np.ndarray, y: np.ndarray, priors: list[tuple[float, float]]):
    """``fit_many`` for predictions alone: the layout, the y scale and the ``coefficient_matrix``."""
    lay, y_scale, (betas, _, _) = _solve_history(times, y, priors)
    return lay, y_scale, betas.T


def coefficient_matrix(fits: list[Fit]) -> np.ndarray:
    """(p, C) coefficients of several fits of one layout, in design-matrix order."""
    return np.stack([np.concatenate([[f.m, f.k], f.deltas, f.seasonal]) for f in fits], axis=1)


def predict(times: np.ndarray, lay: Layout, y_scale: float, fit: Fit) -> np.ndarray:
    """Point predictions (original units) at the given epoch-second times."""
    beta = np.concatenate([[fit.m, fit.k], fit.deltas, fit.seasonal])
    return design(times, lay) @ beta * y_scale
