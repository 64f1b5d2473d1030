"""Document quality scores from a sparse ensemble of rules.

Each text is reduced to a fixed set of statistics in one pass over its bytes.  Small decision
trees grown on labelled rows yield conjunctive rules ("share of capitals > 0.4 and ..."), a
lasso logistic fit keeps the few that matter, and the kept rules become ordinary Spark column
expressions, so scoring is plain arithmetic on the statistics table.

Null and empty texts have all-zero statistics and get a score like any other row; an empty
table gives no rows.  Without labels of both kinds every score is the share of label 1 (0.5
when there are no labels).  Only id, text, and the label columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alpenglow.llm.words import blocks, id_remainder, words
from alpenglow.runtime import cut_lineage

STATISTICS = ["log_words", "word_length", "upper_share", "digit_share", "symbol_share",
              "comma_share", "stop_share", "line_share", "capital_words", "symbol_tails",
              "bare_symbols", "distinct_share", "top_word_share"]
BYTE_KINDS = np.zeros(256, np.uint8)
for _kind, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                b"#$%&*+/<=>@[\\]^_`{|}~!?", b",;:", b".", b"\n"), start=1):
    BYTE_KINDS[list(_chars)] = _kind


def text_statistics(column: pa.Array) -> np.ndarray:
    """Statistics of every whole text of an Arrow column, one row each."""
    out = []
    for block in blocks(column):
        found = words(block)
        n = len(found.count)
        length = np.diff(block.bounds)
        owner = np.repeat(np.arange(n), length)
        kinds = BYTE_KINDS[block.data]
        share = np.bincount(owner * 8 + kinds, minlength=8 * n).reshape(n, 8) \
            / np.maximum(length, 1)[:, None]
        total = np.maximum(found.count, 1)

        def per_text(flags: np.ndarray) -> np.ndarray:
            return np.bincount(found.text, weights=flags, minlength=n) / total

        if len(found.hash):
            upper = np.concatenate([[0], np.cumsum(kinds == 1)])
            uppers = upper[found.end] - upper[found.start]
            tail, head = kinds[found.end - 1], kinds[found.start]
            size = found.end - found.start
            order = np.lexsort((found.hash, found.text))
            text, value = found.text[order], found.hash[order]
            first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (value[1:] != value[:-1])])
            repeats = np.diff(np.r_[first, len(text)])
            top = np.zeros(n)
            np.maximum.at(top, text[first], repeats)
            distinct = np.bincount(text[first], minlength=n) / total
        else:
            uppers = tail = head = size = np.zeros(0)
            top = distinct = np.zeros(n)
        out.append(np.column_stack([
            np.log1p(found.count), per_text(size), share[:, 1], share[:, 2], share[:, 3],
            share[:, 4], share[:, 5], share[:, 6], per_text((uppers >= 2) & (2 * uppers >= size)),
            per_text((tail == 3) & (size > 1)), per_text((head == 3) & (size == 1)),
            distinct, top / total]))
    return np.concatenate(out) if out else np.zeros((0, len(STATISTICS)))


def with_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and its text statistics as columns."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = text_statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(table[:, i]) for i in range(table.shape[1]))],
                ["doc_id", *STATISTICS])

    schema = f"doc_id {kind}, " + ", ".join(f"{s} double" for s in STATISTICS)
    return docs.select(doc_id, text).mapInArrow(measure, schema)


Rule = tuple[tuple[int, bool, float], ...]


def tree_rules(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3,
               seed: int = 7) -> list[Rule]:
    """Grow shallow trees on random halves of the rows and columns; return all their paths.

    A rule is a tuple of (column, is greater, threshold) conditions that all must hold.
    """
    rng = np.random.default_rng(seed)
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0.02, 0.98, 49))) for j in range(x.shape[1])]
    binned = np.column_stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)])
    rules: dict[Rule, None] = {}

    def grow(rows: np.ndarray, columns: np.ndarray, path: Rule) -> None:
        if path:
            rules[tuple(sorted(path))] = None
        positive = y[rows].sum()
        if len(path) == depth or len(rows) < 20 or positive in (0, len(rows)):
            return
        best = (1e-9, 0, 0)
        for j in columns:
            count = np.cumsum(np.bincount(binned[rows, j], minlength=len(cuts[j]) + 1))[:-1]
            ones = np.cumsum(np.bincount(binned[rows, j], y[rows], len(cuts[j]) + 1))[:-1]
            with np.errstate(invalid="ignore", divide="ignore"):
                gain = (ones ** 2 / count + (positive - ones) ** 2 / (len(rows) - count)
                        - positive ** 2 / len(rows))
            gain[(count < 5) | (count > len(rows) - 5)] = 0
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), j, int(gain.argmax()))
        if best[0] > 1e-9:
            _, j, cut = best
            above = binned[rows, j] > cut
            for side in (True, False):
                grow(rows[above == side], columns, (*path, (int(j), side, float(cuts[j][cut]))))

    for _ in range(trees):
        rows = rng.choice(len(y), max(1, len(y) // 2), replace=False)
        grow(rows, rng.choice(x.shape[1], max(1, x.shape[1] // 2), replace=False), ())
    return list(rules)


def rule_values(x: np.ndarray, rules: list[Rule]) -> np.ndarray:
    return np.column_stack([
        np.all([(x[:, j] > t) == above for j, above, t in rule], axis=0) for rule in rules
    ]).astype(float) if rules else np.zeros((len(x), 0))


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3,
                   steps: int = 300) -> tuple[float, np.ndarray]:
    """Fit intercept and weights by accelerated proximal gradient steps."""
    bias, weights = float(np.log(y.mean() / (1 - y.mean()))), np.zeros(x.shape[1])
    ahead, bias_ahead, pace = weights, bias, 1.0
    ones = np.column_stack([np.ones(len(x)), x])
    probe = np.ones(ones.shape[1])
    for _ in range(30):
        probe = ones.T @ (ones @ probe)
        probe /= np.linalg.norm(probe)
    rate = 4 * len(x) / np.linalg.norm(ones @ probe) ** 2 / 1.05
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead + bias_ahead))) - y
        moved = ahead - rate * (x.T @ error) / len(x)
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        new_bias = bias_ahead - rate * error.mean()
        new_pace = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead = new + (pace - 1) / new_pace * (new - weights)
        bias_ahead = new_bias + (pace - 1) / new_pace * (new_bias - bias)
        weights, bias, pace = new, new_bias, new_pace
    return bias, weights


def fit_rules(sample: np.ndarray) -> tuple[float, list[tuple[Rule, float]]]:
    """Fit the ensemble on rows of statistics followed by a 0/1 label."""
    if not len(sample):
        return 0.0, []
    x, y = sample[:, :-1], sample[:, -1]
    if y.min() == y.max():
        return (30.0 if y[0] else -30.0), []
    rules = tree_rules(x, y)
    bias, weights = lasso_logistic(rule_values(x, rules), y)
    return bias, [(r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6]


def score_column(bias: float, rules: list[tuple[Rule, float]]) -> Column:
    """Compile fitted rules into one Spark expression: the probability of label 1."""
    total = F.lit(bias)
    for rule, weight in rules:
        holds = F.lit(True)
        for column, above, threshold in rule:
            value = F.col(STATISTICS[column])
            holds = holds & (value > threshold if above else value <= threshold)
        total = total + F.when(holds, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, label: str = "quality",
                  max_training_rows: int = 20_000, threshold: float = 0.7) -> DataFrame:
    """Score every document; rows where ``training`` holds may lend their labels to the fit.

    At most about ``max_training_rows`` labelled rows, chosen by a hash of their id, are used
    for fitting.  Returns ``doc_id, score, predicted``.
    """
    statistics = cut_lineage(with_statistics(docs))
    known = statistics.join(
        labels.select("doc_id", F.col(label).cast("double").alias("label"))
        .filter(F.col("label").isin(0.0, 1.0) & F.col("doc_id").isNotNull()).filter(training),
        "doc_id")
    share = min(1.0, max_training_rows / max(1, known.count()))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = sample.orderBy("doc_id").select(*STATISTICS, "label").toPandas().to_numpy(float)
    score = score_column(*fit_rules(rows))
    return statistics.select("doc_id", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labelled ones."""
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    scored = score_quality(spark.read.parquet(f"{root}/documents.parquet"),
                           spark.read.parquet(f"{root}/labels.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
