"""Classifier evaluation and residual summaries, all as Spark aggregates.

Running sums over a sorted score (the ROC curve, the rank-based AUC) and the stratified split add
up the totals of ranges first, so no window ever runs over the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alpenglow.operators.ordering import by_range, running_totals

HASH_BUCKET_BITS = 12
TEST_SHARE = 0.2
DEFAULT_SEED = 42


# ---- stratified split ------------------------------------------------------------------
def stratified_split(frame: DataFrame, label: str, keys: list[str], test_share: float = TEST_SHARE,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded train/test split with exact per-class test quotas.

    n_test = ceil(test_share * n); class c gets floor(n_test * n_c / n) test rows, and the
    remaining rows go one each to the classes with the largest fractional parts (ties to
    the smaller label).  Within a class the test rows are those with the smallest
    ``xxhash64(seed, keys)``, ties broken by the keys, so the split depends only on the
    seed and the data, never on partitioning or row order.

    The per-class cut is found without a class-wide window: rows are counted per
    (class, hash bucket), cumulative counts over that small table locate the bucket holding
    each class's cut, and only rows of that one bucket are ranked.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    bucket = F.shiftright(h, 64 - HASH_BUCKET_BITS)
    rows = frame.select(*keys, F.col(label).alias("_cls"), h.alias("_h"),
                        bucket.alias("_b"))
    per_bucket = rows.groupBy("_cls", "_b").agg(F.count(F.lit(1)).alias("_nb"))
    per_class = per_bucket.groupBy("_cls").agg(F.sum("_nb").alias("_nc"))
    total = per_class.agg(F.sum("_nc").alias("_n"))
    q = per_class.crossJoin(total).withColumn(
        "_ntest", F.ceil(F.lit(test_share) * F.col("_n")).cast("bigint"))
    exact = F.col("_ntest") * F.col("_nc") / F.col("_n")
    q = q.withColumns({"_floor": F.floor(exact).cast("bigint"),
                       "_frac": exact - F.floor(exact)})
    # classes are few (one row each), so this window is over a tiny table
    order = Window.orderBy(F.desc("_frac"), F.asc("_cls"))
    q = q.withColumn("_extra_rank", F.row_number().over(order))
    q = q.withColumn("_left", F.col("_ntest") - F.sum("_floor").over(Window.partitionBy()))
    q = q.select("_cls", (F.col("_floor") + F.when(F.col("_extra_rank") <= F.col("_left"), 1)
                          .otherwise(0)).alias("_quota"))
    # cumulative counts per class over hash buckets (one row per non-empty bucket)
    w = Window.partitionBy("_cls").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = per_bucket.withColumn("_before", F.coalesce(F.sum("_nb").over(w), F.lit(0)))
    cum = cum.join(F.broadcast(q), "_cls")
    cum = cum.select("_cls", "_b", "_before", "_nb", "_quota")
    tagged = rows.join(F.broadcast(cum), ["_cls", "_b"])
    all_in = F.col("_before") + F.col("_nb") <= F.col("_quota")
    none_in = F.col("_before") >= F.col("_quota")
    sure = tagged.filter(all_in | none_in).select(
        *keys, "_cls", F.when(all_in, "test").otherwise("train").alias("split"))
    edge = tagged.filter(~(all_in | none_in))
    rank = F.row_number().over(Window.partitionBy("_cls", "_b").orderBy("_h", *keys))
    edge = edge.withColumn("_r", rank).select(
        *keys, "_cls",
        F.when(F.col("_before") + F.col("_r") <= F.col("_quota"), "test")
        .otherwise("train").alias("split"))
    return sure.unionByName(edge).withColumnRenamed("_cls", label)


# ---- classification report ---------------------------------------------------------------
def classification_report(scored: DataFrame, actual: str = "actual",
                          predicted: str = "predicted", labels: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    One aggregate builds the confusion counts; the rest is arithmetic on that one row.
    0/0 gives 0.
    """
    a, p = F.col(actual), F.col(predicted)
    exprs = [F.count(F.lit(1)).alias("_n"), F.count_if(a == p).alias("_ok")]
    for lb in labels:
        exprs += [F.count_if((a == lb) & (p == lb)).alias(f"_tp{lb}"),
                  F.count_if(p == lb).alias(f"_pp{lb}"),
                  F.count_if(a == lb).alias(f"_ap{lb}")]
    agg = scored.agg(*exprs)

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))

    per = {}
    for lb in labels:
        prec = ratio(F.col(f"_tp{lb}"), F.col(f"_pp{lb}"))
        rec = ratio(F.col(f"_tp{lb}"), F.col(f"_ap{lb}"))
        f1 = F.when(prec + rec > 0, F.lit(2.0) * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
        per[lb] = (prec, rec, f1, F.col(f"_ap{lb}"))
    rows = [F.struct(F.lit(str(lb)).alias("label"), pr.alias("precision"), rc.alias("recall"),
                     f1.alias("f1"), sup.cast("bigint").alias("support"))
            for lb, (pr, rc, f1, sup) in per.items()]
    acc = ratio(F.col("_ok"), F.col("_n"))
    rows.append(F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"),
                         acc.alias("recall"), acc.alias("f1"),
                         F.col("_n").cast("bigint").alias("support")))
    k = float(len(labels))
    macro = [sum((per[lb][i] for lb in labels), F.lit(0.0)) / F.lit(k) for i in range(3)]
    rows.append(F.struct(F.lit("macro avg").alias("label"), macro[0].alias("precision"),
                         macro[1].alias("recall"), macro[2].alias("f1"),
                         F.col("_n").cast("bigint").alias("support")))
    weighted = [ratio(sum((per[lb][i] * per[lb][3] for lb in labels), F.lit(0.0)), F.col("_n"))
                for i in range(3)]
    rows.append(F.struct(F.lit("weighted avg").alias("label"), weighted[0].alias("precision"),
                         weighted[1].alias("recall"), weighted[2].alias("f1"),
                         F.col("_n").cast("bigint").alias("support")))
    return agg.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


# ---- ROC ---------------------------------------------------------------------------------
def score_counts(scored: DataFrame, actual: str = "actual", score: str = "probability") -> DataFrame:
    """Per distinct score: positives, negatives and the cumulative counts of rows scoring
    at least that much (tp, fp), plus class totals and the score range ``_part``."""
    per = (scored.groupBy(F.col(score).alias("score"))
           .agg(F.count_if(F.col(actual) == 1).alias("pos"),
                F.count_if(F.col(actual) != 1).alias("neg")))
    down = F.desc("score")
    ranged = by_range(per, down)
    classes = ranged.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return running_totals(ranged, down, {"tp": "pos", "fp": "neg"}).crossJoin(classes)


def roc_points(counts: DataFrame) -> DataFrame:
    """ROC points from :func:`score_counts`: the origin at +infinity, then one point per
    distinct score in descending order; a score is dropped when the steps in (fp, tp) before
    and after it are equal, unless it is the highest or lowest.  ``position`` numbers the kept points.

    The step before a point is its own counts; the step after it belongs to the next score, which
    for the last score of a range is the first one of the next range."""
    inside = Window.partitionBy("_part").orderBy(F.desc("score"))
    heads = counts.groupBy("_part").agg(F.max_by(F.struct("pos", "neg"), "score").alias("_head"))
    heads = heads.select("_part", F.lead("_head").over(Window.orderBy("_part")).alias("_border"))
    pts = counts.join(heads, "_part").withColumn(
        "_next", F.coalesce(F.lead(F.struct("pos", "neg")).over(inside), F.col("_border")))
    highest = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    even = F.col("_next").eqNullSafe(F.struct("pos", "neg"))
    kept = pts.filter(highest | ~even).withColumn("_one", F.lit(1))
    kept = running_totals(kept, F.desc("score"), {"position": "_one"})

    def rate(count: str, total: str) -> Column:
        return F.when(F.col(total) > 0, F.col(count) / F.col(total))

    origin = counts.agg(F.lit(0).alias("position"), F.lit(float("inf")).alias("threshold"),
                        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(kept.select(
        F.col("position").cast("int"), F.col("score").alias("threshold"), rate("fp", "n_neg").alias("fpr"),
        rate("tp", "n_pos").alias("tpr")))


def rank_auc(counts: DataFrame) -> DataFrame:
    """P(random positive scores above a random negative), ties counting one half.

    Sum over distinct scores of pos * (negatives strictly below + neg / 2), divided by
    n_pos * n_neg; NULL when a class is absent.
    """
    below = F.col("n_neg") - F.col("fp")
    agg = counts.agg(
        F.sum(F.col("pos") * (below + F.col("neg") / F.lit(2.0))).alias("_s"),
        F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_s") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(
        (F.coalesce(F.col("n_pos"), F.lit(0)) + F.coalesce(F.col("n_neg"), F.lit(0)))
        .cast("bigint").alias("n_test"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_positive"),
        auc.alias("auc"),
        F.when(auc > 0.8, "Good").otherwise("Moderate").alias("rating"))


def youden_point(points: DataFrame) -> DataFrame:
    """The ROC point with the largest tpr - fpr, ties to the highest threshold."""
    j = F.col("tpr") - F.col("fpr")
    best = points.agg(F.max_by(F.struct("threshold", "tpr", "fpr", j.alias("j")),
                               F.struct(j, F.col("threshold"))).alias("_b"))
    return best.select("_b.threshold", "_b.tpr", "_b.fpr", "_b.j")


# ---- histogram ---------------------------------------------------------------------------
def histogram(values: DataFrame, column: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram over [min, max]; the last bin is closed; empty bins kept.

    When all values are equal the range is widened by 0.5 on each side.  The bounds are a
    one-row aggregate joined back, and the bin frame comes from ``spark.range``.
    """
    x = F.col(column)
    bounds = values.agg(F.min(x).alias("_mn"), F.max(x).alias("_mx")).select(
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn"))
        .alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx"))
        .alias("_hi")).filter(F.col("_lo").isNotNull())
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = values.select(x.alias("_x")).crossJoin(F.broadcast(bounds)).select(
        F.least(F.floor((F.col("_x") - F.col("_lo")) / width), F.lit(bins - 1)).cast("int")
        .alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    frame = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    frame = frame.crossJoin(F.broadcast(bounds)).select(
        "bin", (F.col("_lo") + F.col("bin") * width).alias("bin_low"),
        (F.col("_lo") + (F.col("bin") + 1) * width).alias("bin_high"))
    return frame.join(counts, "bin", "left").select(
        "bin", "bin_low", "bin_high", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
