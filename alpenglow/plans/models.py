"""Regression, count and classification models on the modelling sample, and their reports.

All models read the complete-case modelling sample, which is written once to the reliable
checkpoint folder: the fits make several passes (Newton steps, HC3 meat), and each pass is a
Spark aggregate over those stored rows that returns O(p^2) numbers.  Coefficient tables are
created from those numbers; per-row outputs (fitted values, scores, splits) stay
distributed as column expressions with the estimates as literals.
"""

from __future__ import annotations

import math
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alpenglow.functions.columns import is_finite
from alpenglow.operators import evaluation as ev
from alpenglow.operators import regression as rg
from alpenglow.plans.panel import PanelBuild, build
from alpenglow.runtime import cut_lineage

PREDICTORS = ["snowfall", "log_gdp", "log_population"]
MAIN_TERMS = ["Intercept"] + PREDICTORS
COUNT = "total_medals"
LOG_COUNT = "log_total_medals"
WINNER = "won_any_medal"

FIT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("k", T.IntegerType()), T.StructField("log_likelihood", T.DoubleType()),
    T.StructField("aic", T.DoubleType()), T.StructField("r2", T.DoubleType()),
    T.StructField("adj_r2", T.DoubleType()), T.StructField("pseudo_r2", T.DoubleType())])


def _f(x) -> float | None:
    if x is None:
        return None
    x = float(x)
    return x if math.isfinite(x) else None


class ModelSuite:
    """Fits of Models A, B, C, D, F and G on one modelling sample, computed on demand."""

    def __init__(self, spark: SparkSession, frame: DataFrame):
        self.spark = spark
        self.frame = frame

    @cached_property
    def year_levels(self) -> list[str]:
        return rg.dummy_levels(self.frame, "year_fe")

    def _year_design(self, levels: list[str]) -> rg.Design:
        return rg.add_dummies(rg.design(PREDICTORS), "year_fe", levels, prefix="year_fe")

    # ---- least squares -------------------------------------------------------------
    @cached_property
    def model_a(self) -> rg.Fit:
        return rg.ols_hc3(self.frame, LOG_COUNT, rg.design(["snowfall"]), "A")

    @cached_property
    def model_b(self) -> rg.Fit:
        return rg.ols_hc3(self.frame, LOG_COUNT, rg.design(PREDICTORS), "B")

    @cached_property
    def model_c(self) -> rg.Fit:
        return rg.ols_hc3(self.frame, LOG_COUNT, self._year_design(self.year_levels), "C")

    @cached_property
    def model_d(self) -> rg.Fit:
        """Two-way effects: country effects absorbed by demeaning, year dummies explicit.

        Countries seen once are removed first (their leverage is 1).  By Frisch-Waugh-Lovell
        the slopes, residuals and HC3 errors equal those of the full dummy regression, and
        the absorbed dummies add 1 / group size to each row's leverage.  Dummies are tested
        for collinearity before the predictors, so a predictor explained by them is dropped.
        """
        sizes = self.frame.groupBy("country").agg(F.count(F.lit(1)).alias("_size"))
        kept = self.frame.join(sizes.filter(F.col("_size") >= 2), "country", "left_semi")
        levels = rg.dummy_levels(kept, "year_fe")
        raw = rg.add_dummies(rg.design(PREDICTORS, intercept=False), "year_fe", levels,
                             prefix="year_fe")
        scale = rg.centred_squares(kept, raw)
        within, d = rg.within_transform(kept, "country", raw, LOG_COUNT)
        p = len(PREDICTORS)
        order = list(range(p, len(d.names))) + list(range(p))
        return rg.ols_hc3(within, LOG_COUNT, d, "D",
                          leverage_offset=F.lit(1.0) / F.col("_group_size"),
                          scale=scale, order=order, centred_tss=False)

    # ---- likelihood models ---------------------------------------------------------
    @cached_property
    def model_f(self) -> rg.Fit:
        return rg.negative_binomial(self.frame, COUNT, self._year_design(self.year_levels), "F")

    @cached_property
    def model_f_null(self) -> rg.Fit:
        return rg.negative_binomial(self.frame, COUNT, rg.design([]), "F0")

    @cached_property
    def model_g(self) -> rg.Fit | None:
        try:
            return rg.logistic(self.frame, WINNER, rg.design(PREDICTORS), "G")
        except rg.SeparationError:
            return None

    @cached_property
    def model_g_null_ll(self) -> float | None:
        r = self.frame.agg(F.count(F.lit(1)).alias("n"),
                           F.avg(F.col(WINNER).cast("double")).alias("p")).first()
        n, p = r["n"], r["p"]
        if not n or p is None or p <= 0 or p >= 1:
            return None
        return n * (p * math.log(p) + (1 - p) * math.log(1 - p))

    # ---- tables --------------------------------------------------------------------
    def coefficients(self, fits: list[rg.Fit | None], terms: list[str] | None = None) -> DataFrame:
        rows = []
        for fit in fits:
            if fit is not None:
                rows += rg.coefficient_rows(fit, terms)
        return rg.coefficient_table(self.spark, rows)

    def fit_statistics(self) -> DataFrame:
        rows = []
        for fit in (self.model_a, self.model_b, self.model_c):
            ll = _f(fit.log_likelihood)
            rows.append((fit.model, fit.n, fit.k, ll, None if ll is None else -2 * ll + 2 * fit.k,
                         _f(fit.r2), _f(fit.adj_r2), None))
        f, f0 = self.model_f, self.model_f_null
        ll, ll0 = _f(f.log_likelihood), _f(f0.log_likelihood)
        rows.append(("F", f.n, f.k, ll, None if ll is None else -2 * ll + 2 * f.k, None, None,
                     None if (ll is None or not ll0) else 1 - ll / ll0))
        g, g0 = self.model_g, self.model_g_null_ll
        if g is not None:
            ll = _f(g.log_likelihood)
            rows.append(("G", g.n, g.k, ll, None if ll is None else -2 * ll + 2 * g.k, None, None,
                         None if (ll is None or not g0) else 1 - ll / g0))
        return self.spark.createDataFrame(rows, FIT_SCHEMA)


@cache
def panel_suite(panel: PanelBuild) -> ModelSuite:
    """The fits on one panel, each made once."""
    return ModelSuite(panel.spark, panel.model_frame)


def suite(spark: SparkSession, root: str) -> ModelSuite:
    return panel_suite(build(spark, root))


def _design_value(fit: rg.Fit) -> F.Column:
    """x'b for a fit whose terms are Intercept, named predictors and year_fe dummies."""
    out = F.lit(0.0)
    for name, b in zip(fit.names, fit.beta):
        if name == "alpha":
            continue
        if name == "Intercept":
            term = F.lit(1.0)
        elif name.startswith("year_fe["):
            level = name[len("year_fe["):-1]
            term = F.when(F.col("year_fe") == level, 1.0).otherwise(0.0)
        else:
            term = F.col(name).cast("double")
        out = out + F.lit(float(b)) * term
    return out


# ---- jobs ----------------------------------------------------------------------------
def ols_snowfall_models(spark: SparkSession, root: str) -> DataFrame:
    """Models A and B: log medals on snowfall, then adding log GDP and log population."""
    s = suite(spark, root)
    return s.coefficients([s.model_a, s.model_b])


def ols_year_effects(spark: SparkSession, root: str) -> DataFrame:
    """Model C: Model B plus edition dummies; dummy terms are not reported."""
    s = suite(spark, root)
    return s.coefficients([s.model_c], MAIN_TERMS)


def ols_two_way_effects(spark: SparkSession, root: str) -> DataFrame:
    """Model D: Model C plus country effects (robustness check)."""
    s = suite(spark, root)
    return s.coefficients([s.model_d], PREDICTORS)


def negative_binomial_medals(spark: SparkSession, root: str) -> DataFrame:
    """Model F: NB2 count model with edition dummies, plus the dispersion alpha."""
    s = suite(spark, root)
    return s.coefficients([s.model_f], MAIN_TERMS + ["alpha"])


def logistic_any_medal(spark: SparkSession, root: str) -> DataFrame:
    """Model G: logit of winning any medal; no rows when the maximum does not exist."""
    s = suite(spark, root)
    return s.coefficients([s.model_g])


def model_fit_statistics(spark: SparkSession, root: str) -> DataFrame:
    """n, k, log-likelihood, AIC and (pseudo) R-squared of Models A, B, C, F and G."""
    return suite(spark, root).fit_statistics()


def breusch_pagan_test(spark: SparkSession, root: str) -> DataFrame:
    """Breusch-Pagan test on Model B's residuals."""
    s = suite(spark, root)
    lm, dof, p = rg.breusch_pagan(s.frame, s.model_b, LOG_COUNT)
    schema = "lm_stat double, df int, p_value double, heteroskedastic boolean"
    return spark.createDataFrame([(_f(lm), dof, _f(p), bool(p < 0.05))], schema)


def variance_inflation(spark: SparkSession, root: str) -> DataFrame:
    """VIF of Model B's predictors, flagged above 10."""
    s = suite(spark, root)
    rows = [(name, v, bool(v is not None and v > 10))
            for name, v in rg.variance_inflation(s.frame, PREDICTORS)]
    return spark.createDataFrame(rows, "predictor string, vif double, collinear boolean")


def effect_ratios(spark: SparkSession, root: str) -> DataFrame:
    """exp(coefficient) of the predictors: rate ratios (F) and odds ratios (G)."""
    s = suite(spark, root)
    coef = s.coefficients([s.model_f, s.model_g], PREDICTORS)
    kind = F.when(F.col("model") == "F", "rate_ratio").otherwise("odds_ratio")
    return coef.select("model", "term", kind.alias("kind"), F.exp("estimate").alias("ratio"),
                       F.exp("ci_low").alias("ratio_low"), F.exp("ci_high").alias("ratio_high"),
                       "p_value")


def count_fit_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Model F's fitted counts and residuals per modelling row (finite rows only)."""
    s = suite(spark, root)
    fitted = F.exp(_design_value(s.model_f))
    out = s.frame.select("country", "year", COUNT, fitted.alias("fitted"))
    out = out.withColumn("residual", F.col(COUNT) - F.col("fitted"))
    return out.filter(is_finite("fitted") & is_finite("residual"))


def residual_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Forty-bin histogram of Model F's residuals."""
    return ev.histogram(count_fit_residuals(spark, root), "residual", 40)


def stratified_holdout_split(spark: SparkSession, root: str, seed: int = ev.DEFAULT_SEED) -> DataFrame:
    """Seeded 80/20 split keeping the share of medal winners."""
    return holdout_split(suite(spark, root), seed)


def holdout_split(s: ModelSuite, seed: int = ev.DEFAULT_SEED) -> DataFrame:
    return ev.stratified_split(s.frame, WINNER, ["country", "year"], seed=seed).select(
        "country", "year", WINNER, "split")


class _Holdout:
    def __init__(self, s: ModelSuite):
        split = holdout_split(s).select("country", "year", "split")
        tagged = s.frame.join(split, ["country", "year"])
        self.tagged = cut_lineage(tagged)
        train = self.tagged.filter(F.col("split") == "train")
        try:
            self.fit = rg.logistic(train, WINNER, rg.design(PREDICTORS), "G_train")
        except rg.SeparationError:
            self.fit = None


@cache
def _holdout(s: ModelSuite) -> _Holdout:
    return _Holdout(s)


def holdout_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Logit refitted on the training rows, scoring the test rows at a 0.5 cut."""
    h = _holdout(suite(spark, root))
    test = h.tagged.filter(F.col("split") == "test")
    if h.fit is None:
        return spark.createDataFrame([], "country string, year int, actual int, "
                                         "probability double, predicted int")
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-_design_value(h.fit)))
    out = test.select("country", "year", F.col(WINNER).alias("actual"), prob.alias("probability"))
    return out.withColumn("predicted", F.when(F.col("probability") >= 0.5, 1).otherwise(0))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the test rows, with averages."""
    return ev.classification_report(holdout_scoring(spark, root))


def roc_curve_points(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve of the held-out probabilities."""
    return ev.roc_points(ev.score_counts(holdout_scoring(spark, root)))


def roc_auc_summary(spark: SparkSession, root: str) -> DataFrame:
    """Held-out AUC with its rating."""
    return ev.rank_auc(ev.score_counts(holdout_scoring(spark, root)))


def youden_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Threshold maximising tpr - fpr on the held-out ROC curve."""
    return ev.youden_point(roc_curve_points(spark, root))


def snowfall_effect_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The snowfall coefficient of Models A, B, C, F and G side by side."""
    s = suite(spark, root)
    coef = s.coefficients([s.model_a, s.model_b, s.model_c, s.model_f, s.model_g], ["snowfall"])
    est = F.col("estimate")
    direction = F.when(est > 0, "positive").when(est < 0, "negative").otherwise("zero")
    return coef.select("model", "estimate", "p_value", "stars", direction.alias("direction"),
                       (F.col("p_value") < 0.05).alias("significant"))


def snowfall_effect_influence(spark: SparkSession, root: str) -> DataFrame:
    """Model B's snowfall effect without each country in turn, against the fit on all rows."""
    s = suite(spark, root)
    d = rg.design(PREDICTORS)
    full = rg.term_test(s.model_b, d, "snowfall")
    rows = []
    for country, (n, test) in rg.leave_one_group_out(s.frame, "country", LOG_COUNT, d, "snowfall").items():
        known = None not in (full.estimate, full.p_value, test.estimate, test.p_value)
        changes = known and (math.copysign(1, full.estimate) != math.copysign(1, test.estimate)
                             or (full.p_value < 0.05) != (test.p_value < 0.05))
        rows.append((country, n, *test, full.estimate, changes if known else None))
    return spark.createDataFrame(rows, "country string, rows_left_out bigint, estimate double, std_error double, "
                                       "p_value double, full_estimate double, verdict_changes boolean")


def hypothesis_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Do snowier countries win more medals (H1), also at equal wealth and size (H2), also per head (H3)?"""
    panel = build(spark, root)
    s = panel_suite(panel)
    alone, controlled = rg.design(["snowfall"]), rg.design(PREDICTORS)
    per_head = panel.master.select("country", "year", "medals_per_million")
    rates = s.frame.join(per_head, ["country", "year"])
    tests = {"H1": rg.term_test(s.model_a, alone, "snowfall"),
             "H2": rg.term_test(s.model_b, controlled, "snowfall"),
             "H3": rg.term_test(rg.ols_hc3(rates, "medals_per_million", alone, "H3"), alone, "snowfall")}
    rows = []
    for name, test in tests.items():
        supported = None if None in (test.estimate, test.p_value) else test.estimate > 0 and test.p_value < 0.05
        if name == "H2" and supported is not None:
            raw = tests["H1"].estimate
            supported = None if raw is None else supported and test.estimate < raw
        rows.append((name, *test, supported))
    return spark.createDataFrame(rows, "hypothesis string, estimate double, std_error double, p_value double, "
                                       "supported boolean")
