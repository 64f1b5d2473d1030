"""Regression models fitted with Spark aggregates.

Every pass over the rows is one Spark aggregate that returns O(p^2) numbers; only the
p x p algebra runs on the driver.  Design columns are built as plain double expressions so
the aggregates stay inside whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alpenglow.functions.columns import correlation
from alpenglow.functions.stats import Z_975, chi2_sf, normal_two_sided_p
from alpenglow.runtime import cut_lineage

COEF_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()), T.StructField("std_error", T.DoubleType()),
    T.StructField("z_value", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
    T.StructField("ci_low", T.DoubleType()), T.StructField("ci_high", T.DoubleType()),
    T.StructField("stars", T.StringType())])

COLLINEAR_TOL = 1e-10
FULL_LEVERAGE = 1e-10  # a row whose leverage is this close to 1 determines its own fit


@dataclass
class Design:
    """Named design columns, as double expressions over a DataFrame."""
    names: list[str]
    columns: list[Column]

    def extend(self, names: list[str], columns: list[Column]) -> "Design":
        return Design(self.names + names, self.columns + columns)


@dataclass
class Fit:
    model: str
    names: list[str]
    beta: np.ndarray
    cov: np.ndarray
    n: int
    log_likelihood: float | None = None
    r2: float | None = None
    adj_r2: float | None = None
    pseudo_r2: float | None = None
    extra_params: int = 0
    converged: bool = True
    info: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.names) + self.extra_params

    def se(self) -> np.ndarray:
        variance = np.diag(self.cov)
        return np.sqrt(np.where(variance >= 0, variance, np.nan))


def design(terms: list[str], intercept: bool = True) -> Design:
    names = (["Intercept"] if intercept else []) + list(terms)
    cols = ([F.lit(1.0)] if intercept else []) + [F.col(t).cast("double") for t in terms]
    return Design(names, cols)


def dummy_levels(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct text levels of a category (model-sized, so fetched to the driver)."""
    return sorted(r[0] for r in df.select(F.col(column).cast("string")).distinct().collect()
                  if r[0] is not None)


def add_dummies(d: Design, column: str, levels: list[str], prefix: str | None = None) -> Design:
    """One 0/1 column per level except the first in text order."""
    p = prefix or column
    names = [f"{p}[{lv}]" for lv in levels[1:]]
    cols = [F.when(F.col(column).cast("string") == lv, 1.0).otherwise(0.0) for lv in levels[1:]]
    return d.extend(names, cols)


def _gram_sums(cols: list[Column], y: Column | None, w: Column) -> list[Column]:
    """Sums that make up n, X'WX, X'Wy, y'Wy and sum(y)."""
    p = len(cols)
    exprs = [F.count(F.lit(1)).alias("n")]
    exprs += [F.sum(w * cols[i] * cols[j]).alias(f"g{i}_{j}") for i in range(p) for j in range(i, p)]
    if y is not None:
        exprs += [F.sum(w * cols[i] * y).alias(f"b{i}") for i in range(p)]
        exprs += [F.sum(w * y * y).alias("yy"), F.sum(w * y).alias("sy")]
    return exprs


def _gram_matrix(row: Row, p: int) -> np.ndarray:
    g = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            g[i, j] = g[j, i] = row[f"g{i}_{j}"] or 0.0
    return g


def _gram(df: DataFrame, cols: list[Column], y: Column | None = None,
          weights: Column | None = None) -> dict:
    """n, X'WX, X'Wy, y'Wy and sum(y) in one aggregate."""
    r = df.agg(*_gram_sums(cols, y, weights if weights is not None else F.lit(1.0))).first()
    out = {"n": int(r["n"]), "gram": _gram_matrix(r, len(cols))}
    if y is not None:
        out["xy"] = np.array([r[f"b{i}"] or 0.0 for i in range(len(cols))])
        out["yy"] = float(r["yy"] or 0.0)
        out["sy"] = float(r["sy"] or 0.0)
    return out


def independent_columns(gram: np.ndarray, tol: float = COLLINEAR_TOL,
                        scale: np.ndarray | None = None,
                        order: list[int] | None = None) -> list[int]:
    """Columns kept by a sequential pass in ``order`` (default: design order).

    A column is dropped when its residual sum of squares on the columns kept before it is
    at most ``tol`` times its ``scale`` (default: its own sum of squares).  Pass the
    centred sums of squares of the raw columns as ``scale`` when ``gram`` is built from
    transformed columns, so that a column wiped out by the transform counts as collinear.
    """
    keep: list[int] = []
    for j in (order if order is not None else range(gram.shape[0])):
        ref = gram[j, j] if scale is None else scale[j]
        if gram[j, j] <= 0 or ref <= 0:
            continue
        if keep:
            a = gram[np.ix_(keep, keep)]
            v = gram[keep, j]
            try:
                resid = gram[j, j] - v @ np.linalg.solve(a, v)
            except np.linalg.LinAlgError:
                continue
        else:
            resid = gram[j, j]
        if resid > tol * ref:
            keep.append(j)
    return sorted(keep)


def _quad(cols: list[Column], m: np.ndarray) -> Column:
    """x' M x as a column expression."""
    p = len(cols)
    terms = []
    for i in range(p):
        for j in range(p):
            if m[i, j] != 0.0:
                terms.append(F.lit(float(m[i, j])) * cols[i] * cols[j])
    out = F.lit(0.0)
    for t in terms:
        out = out + t
    return out


def _lin(cols: list[Column], v: np.ndarray) -> Column:
    out = F.lit(0.0)
    for c, b in zip(cols, v):
        if b != 0.0:
            out = out + F.lit(float(b)) * c
    return out


def ols_hc3(df: DataFrame, y: str, d: Design, model: str,
            leverage_offset: Column | None = None, drop_collinear: bool = True,
            scale: np.ndarray | None = None, order: list[int] | None = None,
            centred_tss: bool = True) -> Fit:
    """Least squares with HC3 errors B * sum(e^2 / (1 - h)^2 x x') * B, B = (X'X)^-1.

    Two aggregates over the rows: the Gram matrix, then residual sums and the HC3 meat
    with the estimates as literals.  ``leverage_offset`` adds a per-row term to the
    leverage h = x'Bx (1 / group size for absorbed group effects).  Collinear columns are
    dropped (see :func:`independent_columns`).
    """
    yc = F.col(y).cast("double")
    gm = _gram(df, d.columns, yc)
    n, g, b = gm["n"], gm["gram"], gm["xy"]
    keep = (independent_columns(g, scale=scale, order=order) if drop_collinear
            else list(range(len(d.names))))
    names = [d.names[i] for i in keep]
    cols = [d.columns[i] for i in keep]
    g = g[np.ix_(keep, keep)]
    b = b[keep]
    inv = np.linalg.inv(g)
    beta = inv @ b
    e = yc - _lin(cols, beta)
    h = _quad(cols, inv)
    if leverage_offset is not None:
        h = h + leverage_offset
    one_minus_h = F.lit(1.0) - h
    wgt = F.try_divide(e * e, one_minus_h * one_minus_h)
    p = len(cols)
    exprs = [F.sum(e * e).alias("rss"), F.count_if(one_minus_h <= FULL_LEVERAGE).alias("_lev1")]
    for i in range(p):
        for j in range(i, p):
            exprs.append(F.sum(wgt * cols[i] * cols[j]).alias(f"m{i}_{j}"))
    r = df.agg(*exprs).first()
    meat = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            meat[i, j] = meat[j, i] = r[f"m{i}_{j}"] or 0.0
    cov = inv @ meat @ inv
    if r["_lev1"]:
        # a row with leverage 1 makes its HC3 weight 0/0: the robust covariance is undefined
        cov = np.full((p, p), float("nan"))
    rss = float(r["rss"] or 0.0)
    tss = gm["yy"] - (gm["sy"] ** 2 / n if centred_tss and n else 0.0)
    k = p
    r2 = 1.0 - rss / tss if tss > 0 else None
    adj = 1.0 - (1.0 - r2) * (n - 1) / (n - k) if (r2 is not None and n > k) else None
    ll = (-n / 2.0 * (math.log(2 * math.pi) + math.log(rss / n) + 1.0)
          if rss > 0 and n > 0 else None)
    return Fit(model, names, beta, cov, n, ll, r2, adj, None,
               info={"rss": rss, "tss": tss, "gram": g, "inverse": inv, "columns": cols})


class TermTest(NamedTuple):
    """Estimate, robust error and two-sided normal p-value of one term; None where undefined."""

    estimate: float | None = None
    std_error: float | None = None
    p_value: float | None = None

    @classmethod
    def of(cls, estimate: float, variance: float | None) -> "TermTest":
        if variance is None or not math.isfinite(variance):
            return cls(float(estimate))
        error = math.sqrt(max(variance, 0.0))
        return cls(float(estimate), error, normal_two_sided_p(estimate / error) if error else None)


def term_test(fit: Fit, d: Design, term: str) -> TermTest:
    """The test of one term; undefined if the rows don't determine all coefficients of ``d``."""
    if fit.names != d.names:
        return TermTest()
    at = fit.names.index(term)
    return TermTest.of(fit.beta[at], fit.cov[at, at])


def leave_one_group_out(df: DataFrame, group: str, y: str, d: Design, term: str
                        ) -> dict[str, tuple[int, TermTest]]:
    """Refit least squares without each group in turn: rows left out and the test of ``term``.

    Two passes serve all refits.  The first sums X'X and X'y per group; a refit takes the sums of all
    other groups.  The second adds up, for every refit, the HC3 variance of the term over the rows it
    keeps, so the work is rows times groups; one row of numbers per group passes through the driver.
    """
    p, yc = len(d.names), F.col(y).cast("double")
    sums = df.groupBy(F.col(group).alias("_group")).agg(*_gram_sums(d.columns, yc, F.lit(1.0))).collect()
    if not sums:
        return {}
    moments = np.array([np.column_stack([_gram_matrix(r, p), [r[f"b{i}"] for i in range(p)]]) for r in sums])
    none = np.zeros((1, p, p + 1))
    before = np.concatenate([none, np.cumsum(moments, axis=0)[:-1]])
    behind = np.concatenate([np.cumsum(moments[::-1], axis=0)[::-1][1:], none])
    at, refits, found = d.names.index(term), [], {}
    for r, rest in zip(sums, before + behind):
        found[r["_group"]] = (r["n"], TermTest())
        if len(independent_columns(rest[:, :p])) == p:
            inverse = np.linalg.inv(rest[:, :p])
            refits.append((r["_group"], (inverse @ rest[:, p]).tolist(), inverse.ravel().tolist()))
    if not refits:
        return found
    refit = df.sparkSession.createDataFrame(refits, "_left_out string, _beta array<double>, _inverse array<double>")
    rows = df.select(F.col(group).cast("string").alias("_group"), yc.alias("_y"),
                     *[c.alias(f"_x{i}") for i, c in enumerate(d.columns)])
    x = [F.col(f"_x{i}") for i in range(p)]
    share = [sum((F.col("_inverse")[i * p + j] * x[j] for j in range(p)), F.lit(0.0)) for i in range(p)]
    rows = rows.join(refit, F.col("_group") != F.col("_left_out")).select(
        "_left_out", (F.col("_y") - sum((F.col("_beta")[i] * x[i] for i in range(p)), F.lit(0.0))).alias("_e"),
        (F.lit(1.0) - sum((share[i] * x[i] for i in range(p)), F.lit(0.0))).alias("_free"),
        share[at].alias("_share"))
    variance = F.sum(F.try_divide(F.col("_e") * F.col("_share"), F.col("_free")) ** 2)
    parts = {r["_left_out"]: r["v"] for r in rows.groupBy("_left_out").agg(
        F.when(F.min("_free") > FULL_LEVERAGE, variance).alias("v")).collect()}
    for name, beta, _ in refits:
        found[name] = (found[name][0], TermTest.of(beta[at], parts.get(name)))
    return found


def within_transform(df: DataFrame, group: str, d: Design, y: str) -> tuple[DataFrame, Design]:
    """Subtract group means from the target and every design column, absorbing the group
    effects (Frisch-Waugh-Lovell).  Adds ``_group_size``: the absorbed dummies add
    1 / group size to each row's leverage."""
    base = df.select(group, F.col(y).cast("double").alias("_y"),
                     *[c.alias(f"_d{i}") for i, c in enumerate(d.columns)])
    means = base.groupBy(group).agg(F.count(F.lit(1)).alias("_group_size"),
                                    F.avg("_y").alias("_my"),
                                    *[F.avg(f"_d{i}").alias(f"_m{i}") for i in range(len(d.columns))])
    j = base.join(means, group)
    out = j.select(group, "_group_size", F.col("_y").alias("_y_raw"),
                   (F.col("_y") - F.col("_my")).alias(y),
                   *[(F.col(f"_d{i}") - F.col(f"_m{i}")).alias(f"_w{i}")
                     for i in range(len(d.columns))])
    return out, Design(list(d.names), [F.col(f"_w{i}") for i in range(len(d.columns))])


def centred_squares(df: DataFrame, d: Design) -> np.ndarray:
    """Centred sum of squares of each design column, one aggregate."""
    r = df.agg(*[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(d.columns)],
               F.count(F.lit(1)).alias("n")).first()
    return np.array([(r[f"v{i}"] or 0.0) * r["n"] for i in range(len(d.columns))])


# ---------------------------------------------------------------------------------------
# Maximum likelihood by Newton steps; one aggregate per step.

def _with_params(df: DataFrame, values: list[float]) -> tuple[DataFrame, list[Column]]:
    """Attach the current estimates as columns of a broadcast one-row table.

    Iterative fits change only these numbers between steps; as columns (not literals) they
    leave the generated code of the step's aggregate unchanged, so Spark compiles it once.
    """
    names = [f"_theta{i}" for i in range(len(values))]
    row = df.sparkSession.createDataFrame([tuple(float(v) for v in values)],
                                          ", ".join(f"{n} double" for n in names))
    return df.crossJoin(F.broadcast(row)), [F.col(n) for n in names]


def _lin_cols(cols: list[Column], coefs: list[Column]) -> Column:
    out = F.lit(0.0)
    for c, b in zip(cols, coefs):
        out = out + b * c
    return out


def count_exceedances(df: DataFrame, y: Column) -> DataFrame:
    """(j, c_j): the number of rows whose count exceeds j, for j = 0 .. max(y) - 1.

    For integer counts, sum_i sum_{j < y_i} f(j) = sum_j c_j f(j), so the NB2 terms that
    depend only on the counts reduce to a table sized by the largest count, not by the
    rows: a histogram of y, then a suffix sum done as a join on the small histogram.
    """
    hist = (df.select(y.cast("long").alias("y")).filter(F.col("y") > 0)
            .groupBy("y").agg(F.count(F.lit(1)).alias("n_y")))
    top = hist.agg(F.max("y").alias("_m"))
    js = top.select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("_m") - 1)).alias("j"))
    return (js.join(hist, F.col("y") > F.col("j")).groupBy("j")
            .agg(F.sum("n_y").alias("c")).select(F.col("j").cast("double").alias("j"),
                                                 F.col("c").cast("double").alias("c")))


def _nb_moments(df: DataFrame, cols: list[Column], y: Column, beta: np.ndarray,
                alpha: float, exceed: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and Hessian of NB2 in (beta, alpha).

    One job: the row aggregate cross-joined with the one-row aggregate of the count
    table (see :func:`count_exceedances`).
    """
    p = len(cols)
    df, theta = _with_params(df, list(beta) + [alpha])
    # x, eta and mu are computed once per row in their own projections, so each of the
    # O(p^2) sums below is a small expression over plain columns
    xs = [F.col(f"_x{i}") for i in range(p)]
    rows = df.select(*[c.alias(f"_x{i}") for i, c in enumerate(cols)], y.alias("_y"),
                     theta[p].alias("_a"), *[t.alias(f"_t{i}") for i, t in enumerate(theta[:p])])
    rows = rows.select(*[f"_x{i}" for i in range(p)], "_y", "_a",
                       _lin_cols(xs, [F.col(f"_t{i}") for i in range(p)]).alias("_eta"))
    rows = rows.select("*", F.exp("_eta").alias("_mu"))
    yv, a, eta, mu = F.col("_y"), F.col("_a"), F.col("_eta"), F.col("_mu")
    rows = rows.select("*", (F.lit(1.0) + a * mu).alias("_d"))
    d1 = F.col("_d")
    rows = rows.select(
        *[f"_x{i}" for i in range(p)],
        (-(F.lit(1.0) / a + yv) * F.log(d1) + yv * eta).alias("_ll"),
        (F.log(d1) / (a * a) - (F.lit(1.0) / a + yv) * mu / d1).alias("_ga"),
        (-mu * (F.lit(1.0) + a * yv) / (d1 * d1)).alias("_hbb"),
        (-(yv - mu) * mu / (d1 * d1)).alias("_hba"),
        ((yv - mu) / d1).alias("_gb"),
        (-F.lit(2.0) * F.log(d1) / (a * a * a) + F.lit(2.0) * mu / (a * a * d1)
         + (F.lit(1.0) / a + yv) * mu * mu / (d1 * d1)).alias("_haa"))
    ll, ga, haa = F.col("_ll"), F.col("_ga"), F.col("_haa")
    gb, hba, hbb = F.col("_gb"), F.col("_hba"), F.col("_hbb")
    cols = xs
    df = rows
    exprs = [F.sum(ll).alias("ll"), F.sum(ga).alias("ga"), F.sum(haa).alias("haa")]
    exprs += [F.sum(gb * c).alias(f"gb{i}") for i, c in enumerate(cols)]
    exprs += [F.sum(hba * c).alias(f"hba{i}") for i, c in enumerate(cols)]
    for i in range(p):
        for j in range(i, p):
            exprs.append(F.sum(hbb * cols[i] * cols[j]).alias(f"h{i}_{j}"))
    exceed, (ea,) = _with_params(exceed, [alpha])
    a = ea
    jj, cc = F.col("j"), F.col("c")
    per_count = exceed.agg(
        F.coalesce(F.sum(cc * F.log1p(jj * a)), F.lit(0.0)).alias("s_log"),
        F.coalesce(F.sum(cc * jj / (F.lit(1.0) + jj * a)), F.lit(0.0)).alias("s_1"),
        F.coalesce(F.sum(cc * (jj / (F.lit(1.0) + jj * a)) ** 2), F.lit(0.0)).alias("s_2"),
        F.coalesce(F.sum(cc * F.log(jj + F.lit(1.0))), F.lit(0.0)).alias("lfact"))
    r = df.agg(*exprs).crossJoin(per_count).first()
    grad = np.array([r[f"gb{i}"] for i in range(p)] + [r["ga"] + r["s_1"]], dtype=float)
    hess = np.zeros((p + 1, p + 1))
    for i in range(p):
        for j in range(i, p):
            hess[i, j] = hess[j, i] = r[f"h{i}_{j}"]
        hess[i, p] = hess[p, i] = r[f"hba{i}"]
    hess[p, p] = r["haa"] - r["s_2"]
    return float(r["ll"] + r["s_log"] - r["lfact"]), grad, hess


class ConvergenceError(RuntimeError):
    """A likelihood maximum was not reached within the allowed steps."""


def negative_binomial(df: DataFrame, y: str, d: Design, model: str, max_iter: int = 100,
                      tol: float = 1e-9) -> Fit:
    """NB2 regression (variance mu + alpha mu^2, log link) by maximum likelihood.

    Newton steps on (beta, ln alpha) with step halving, started from the intercept-only
    mean and a moment estimate of alpha; errors from the inverse negative Hessian in
    (beta, alpha).
    """
    yc = F.col(y).cast("double")
    m = df.agg(F.avg(yc).alias("m"), F.var_samp(yc).alias("v"), F.count(F.lit(1)).alias("n")).first()
    n = int(m["n"])
    mean = max(float(m["m"] or 0.0), 1e-8)
    var = float(m["v"] or 0.0)
    p = len(d.columns)
    beta = np.zeros(p)
    if d.names and d.names[0] == "Intercept":
        beta[0] = math.log(mean)
    alpha = max((var - mean) / (mean * mean), 0.05)
    exceed = cut_lineage(count_exceedances(df, yc))
    ll, grad, hess = _nb_moments(df, d.columns, yc, beta, alpha, exceed)
    converged = False
    for it in range(max_iter):
        # Work in tau = ln(alpha) so every step keeps alpha positive.
        jac = np.ones(p + 1)
        jac[p] = alpha
        g_t = grad * jac
        h_t = hess * np.outer(jac, jac)
        h_t[p, p] += grad[p] * alpha
        try:
            step = np.linalg.solve(h_t, -g_t)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(h_t, -g_t, rcond=None)[0]
        if g_t @ step <= 0:
            step = g_t / max(np.abs(np.diag(h_t)).max(), 1.0)
        t = 1.0
        while True:
            nb = beta + t * step[:p]
            na = alpha * math.exp(t * step[p])
            nll, ngrad, nhess = _nb_moments(df, d.columns, yc, nb, na, exceed)
            if math.isfinite(nll) and nll >= ll - 1e-12 * abs(ll):
                break
            t /= 2.0
            if t < 1e-10:
                break
        done = np.max(np.abs(t * step)) < tol
        # when the maximum lies at the boundary alpha -> 0 (no overdispersion), ln(alpha)
        # drifts without end while the likelihood stops changing: stop there
        stalled = it >= 30 and abs(nll - ll) <= 1e-12 * max(1.0, abs(ll))
        done = done or stalled
        beta, alpha, ll, grad, hess = nb, na, nll, ngrad, nhess
        if done:
            converged = True
            break
    if not converged:
        raise ConvergenceError(f"model {model}: no maximum after {max_iter} steps")
    cov = np.linalg.inv(-hess)
    return Fit(model, list(d.names) + ["alpha"], np.append(beta, alpha), cov, n, ll,
               extra_params=0, converged=converged)


def _logit_moments(df: DataFrame, cols: list[Column], y: Column, beta: np.ndarray):
    p = len(cols)
    df, theta = _with_params(df, list(beta))
    xs = [F.col(f"_x{i}") for i in range(p)]
    rows = df.select(*[c.alias(f"_x{i}") for i, c in enumerate(cols)], y.alias("_y"),
                     *[t.alias(f"_t{i}") for i, t in enumerate(theta)])
    rows = rows.select(*[f"_x{i}" for i in range(p)], "_y",
                       _lin_cols(xs, [F.col(f"_t{i}") for i in range(p)]).alias("_eta"))
    rows = rows.select("*", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_eta")))).alias("_pr"))
    eta, prob, y = F.col("_eta"), F.col("_pr"), F.col("_y")
    ll = y * eta - (F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta))))
    wts = prob * (F.lit(1.0) - prob)
    cols = xs
    df = rows
    exprs = [F.sum(ll).alias("ll"), F.min((2 * y - 1) * eta).alias("margin"),
             F.count(F.lit(1)).alias("n")]
    exprs += [F.sum((y - prob) * c).alias(f"g{i}") for i, c in enumerate(cols)]
    for i in range(p):
        for j in range(i, p):
            exprs.append(F.sum(wts * cols[i] * cols[j]).alias(f"h{i}_{j}"))
    r = df.agg(*exprs).first()
    grad = np.array([r[f"g{i}"] for i in range(p)], dtype=float)
    info = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            info[i, j] = info[j, i] = r[f"h{i}_{j}"]
    return float(r["ll"] or 0.0), grad, info, float(r["margin"] or 0.0), int(r["n"])


class SeparationError(RuntimeError):
    """The logit likelihood has no finite maximum (complete or quasi-complete separation)."""


def logistic(df: DataFrame, y: str, d: Design, model: str, max_iter: int = 100,
             tol: float = 1e-10) -> Fit:
    """Unpenalised logistic regression by Newton-Raphson; raises SeparationError when the
    maximum does not exist: some estimate puts every row on its own side of the boundary, or
    the steps never settle.  Extreme but valid probabilities are no reason to give up."""
    yc = F.col(y).cast("double")
    p = len(d.columns)
    beta = np.zeros(p)
    ll, grad, info, margin, n = _logit_moments(df, d.columns, yc, beta)
    if n == 0:
        raise SeparationError("no rows")
    converged = False
    for _ in range(max_iter):
        try:
            step = np.linalg.solve(info, grad)
        except np.linalg.LinAlgError as exc:
            raise SeparationError("singular information matrix") from exc
        t = 1.0
        while True:
            nb = beta + t * step
            nll, ngrad, ninfo, nmargin, _ = _logit_moments(df, d.columns, yc, nb)
            if nll >= ll - 1e-12 * abs(ll) or t < 1e-10:
                break
            t /= 2.0
        beta, ll, grad, info, margin = nb, nll, ngrad, ninfo, nmargin
        if margin > 0:
            raise SeparationError("the classes are separated")
        if np.max(np.abs(t * step)) < tol:
            converged = True
            break
    if not converged:
        raise SeparationError("no convergence")
    cov = np.linalg.inv(info)
    return Fit(model, list(d.names), beta, cov, n, ll, converged=True)


def coefficient_rows(fit: Fit, terms: list[str] | None = None) -> list[tuple]:
    """(model, term, estimate, se, z, p, ci_low, ci_high, stars) per kept term."""
    se = fit.se()
    rows = []
    for name, b, s in zip(fit.names, fit.beta, se):
        if terms is not None and name not in terms:
            continue
        z = b / s if s > 0 else float("nan")
        pv = normal_two_sided_p(z)
        stars = "***" if pv < 0.001 else "**" if pv < 0.01 else "*" if pv < 0.05 else ""
        rows.append((fit.model, name, float(b), float(s), float(z), float(pv),
                     float(b - Z_975 * s), float(b + Z_975 * s), stars))
    return rows


def coefficient_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, COEF_SCHEMA)


def breusch_pagan(df: DataFrame, fit: Fit, y: str) -> tuple[float, int, float]:
    """n * R^2 of squared OLS residuals on the model's regressors, with its chi2 p-value."""
    cols = fit.info["columns"]
    e = F.col(y).cast("double") - _lin(cols, fit.beta)
    e2 = e * e
    gm = _gram(df, cols, e2)
    n = gm["n"]
    beta2 = np.linalg.solve(gm["gram"], gm["xy"])
    mean = gm["sy"] / n
    resid2 = df.agg(F.sum((e2 - _lin(cols, beta2)) ** 2).alias("r"),
                    F.sum((e2 - F.lit(mean)) ** 2).alias("t")).first()
    r2 = 1.0 - resid2["r"] / resid2["t"] if resid2["t"] else 0.0
    dof = len(cols) - 1
    lm = n * r2
    return lm, dof, chi2_sf(lm, dof)


def variance_inflation(df: DataFrame, predictors: list[str]) -> list[tuple[str, float | None]]:
    """1 / (1 - R^2) of each predictor on the others, from one aggregate of correlations.

    A predictor that the others determine has no factor; that leaves the rest unaffected."""
    k = len(predictors)
    exprs = [correlation(a, b).alias(f"c{i}_{j}")
             for i, a in enumerate(predictors) for j, b in enumerate(predictors) if j > i]
    r = df.agg(*exprs).first() if exprs else None
    c = np.eye(k)
    for i in range(k):
        for j in range(i + 1, k):
            c[i, j] = c[j, i] = r[f"c{i}_{j}"] if r[f"c{i}_{j}"] is not None else float("nan")
    out = []
    for i, name in enumerate(predictors):
        others = [j for j in range(k) if j != i and np.isfinite(c[i, j])]
        inner = c[np.ix_(others, others)]
        known = np.isfinite(c[i]).all() and np.isfinite(inner).all()
        r2 = float(c[i, others] @ np.linalg.pinv(inner, rcond=1e-12) @ c[i, others]) if known else 1.0
        out.append((name, 1.0 / (1.0 - r2) if r2 < 1.0 - 1e-12 else None))
    return out
