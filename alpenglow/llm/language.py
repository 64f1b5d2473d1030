"""Language identification with a small bidirectional gated recurrent network over bytes.

Two GRU passes, one from each side, read a text in windows of 64 bytes; every byte position gets
a probability per language and a document's probabilities are the mean over all its positions.
The network is trained here in numpy by backpropagation through time on a bounded sample of
labelled windows, and the few thousand weights travel to the tasks.

Null texts and texts without any letter are ``und`` with score 0.  An empty table gives no rows;
without any labelled text every document is ``und``.  Only the id, text and label columns are
read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alpenglow.llm.words import blocks, id_remainder

WINDOW = 64
HIDDEN = 8
BATCH = 8192
Weights = dict[str, np.ndarray]


def new_weights(languages: int, rng: np.random.Generator) -> Weights:
    """Random weights: byte inputs, recurrence and output for the two directions."""
    out = {"bias": np.zeros(languages)}
    for side in ("ahead", "back"):
        out[f"input_{side}"] = rng.normal(0, 0.3, (256, 3 * HIDDEN))
        out[f"state_{side}"] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
        out[f"output_{side}"] = rng.normal(0, 0.1, (HIDDEN, languages))
    return {k: v.astype(np.float32) for k, v in out.items()}


def three(table: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split the columns for keep gate, reset gate and candidate into contiguous tables."""
    return tuple(np.ascontiguousarray(x) for x in np.split(table, 3, axis=1))


def gate(total: np.ndarray) -> np.ndarray:
    """Piecewise-linear sigmoid, in place."""
    total *= 0.25
    total += 0.5
    return np.clip(total, 0, 1, out=total)


def gru_step(inputs: tuple[np.ndarray, ...], letters: np.ndarray, state: np.ndarray,
             recur: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """One GRU step for a batch of rows; returns the new state and what backprop needs.

    Gates and candidate are piecewise linear (clipped), which costs a fraction of exp and tanh.
    """
    keep, reset, fresh = (np.take(x, letters, axis=0, mode="clip") for x in inputs)
    mixed = state @ recur[2]
    keep += state @ recur[0]
    reset += state @ recur[1]
    keep, reset = gate(keep), gate(reset)
    fresh += reset * mixed
    np.clip(fresh, -1, 1, out=fresh)
    new = state - fresh
    new *= keep
    new += fresh
    return new, keep, reset, fresh, mixed


def both_ways(steps: int) -> tuple[tuple[str, range], tuple[str, range]]:
    return ("ahead", range(steps)), ("back", range(steps - 1, -1, -1))


def position_logits(weights: Weights, data: np.ndarray) -> np.ndarray:
    """Language logits (time, window, language) for bytes laid out as (time, window)."""
    steps, width = data.shape
    states = np.empty((steps, width, 2 * HIDDEN), np.float32)
    for side, order in both_ways(steps):
        state = np.zeros((width, HIDDEN), np.float32)
        units = slice(0, HIDDEN) if side == "ahead" else slice(HIDDEN, None)
        inputs, recur = three(weights[f"input_{side}"]), three(weights[f"state_{side}"])
        for t in order:
            state = gru_step(inputs, data[t], state, recur)[0]
            states[t, :, units] = state
    to_out = np.concatenate([weights["output_ahead"], weights["output_back"]])
    logits = (states.reshape(-1, 2 * HIDDEN) @ to_out).reshape(steps, width, -1)
    logits += weights["bias"]
    return logits


def softmax(logits: np.ndarray) -> np.ndarray:
    out = np.exp(logits)
    out /= out @ np.ones((out.shape[-1], 1), np.float32)
    return out


def gradients(weights: Weights, data: np.ndarray, length: np.ndarray, label: np.ndarray) -> Weights:
    """Gradient of the mean cross-entropy over all real positions, by backprop through time."""
    steps, width = data.shape
    h = HIDDEN
    traces = {}
    logits = np.tile(weights["bias"], (steps, width, 1))
    for side, order in both_ways(steps):
        state, trace = np.zeros((width, h), np.float32), []
        inputs, recur = three(weights[f"input_{side}"]), three(weights[f"state_{side}"])
        for t in order:
            step = gru_step(inputs, data[t], state, recur)
            trace.append((t, state, *step))
            state = step[0]
            logits[t] += state @ weights[f"output_{side}"]
        traces[side] = trace
    error = softmax(logits)
    error[:, np.arange(width), label] -= 1
    error *= ((np.arange(steps)[:, None] < length) / length.sum())[:, :, None]
    out: Weights = {"bias": error.sum(axis=(0, 1))}
    order_by_byte = np.argsort(data.ravel(), kind="stable")
    firsts = np.flatnonzero(np.diff(data.ravel()[order_by_byte].astype(int), prepend=-1))
    for side, trace in traces.items():
        recur, to_out = weights[f"state_{side}"], weights[f"output_{side}"]
        d_recur, d_out = np.zeros_like(recur), np.zeros_like(to_out)
        d_input = np.zeros((steps, width, 3 * h), np.float32)
        later = np.zeros((width, h), np.float32)
        for t, before, after, keep, reset, fresh, mixed in reversed(trace):
            d_out += after.T @ error[t]
            d_state = error[t] @ to_out.T + later
            d_fresh = d_state * (1 - keep) * (np.abs(fresh) < 1)
            d_gates = np.concatenate(
                [d_state * (before - fresh) * 0.25 * ((keep > 0) & (keep < 1)),
                 d_fresh * mixed * 0.25 * ((reset > 0) & (reset < 1)), d_fresh], axis=1)
            d_input[t] = d_gates
            d_gates[:, 2 * h:] *= reset
            d_recur += before.T @ d_gates
            later = d_state * keep + d_gates @ recur.T
        table = np.zeros_like(weights[f"input_{side}"])
        table[data.ravel()[order_by_byte][firsts]] = np.add.reduceat(
            d_input.reshape(-1, 3 * h)[order_by_byte], firsts)
        out |= {f"state_{side}": d_recur, f"output_{side}": d_out, f"input_{side}": table}
    return out


def train(texts: list[bytes], labels: np.ndarray, languages: int, steps: int = 500,
          batch: int = 128, seed: int = 11) -> Weights:
    """Fit the network to labelled byte windows with Adam; batches draw languages evenly."""
    rng = np.random.default_rng(seed)
    weights = new_weights(languages, rng)
    data = np.zeros((WINDOW, len(texts)), np.uint8)
    length = np.array([min(WINDOW, len(t)) for t in texts])
    for i, t in enumerate(texts):
        data[:length[i], i] = np.frombuffer(t[:WINDOW], np.uint8)
    odds = 1 / np.bincount(labels, minlength=languages)[labels]
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        rows = rng.choice(len(texts), batch, p=odds / odds.sum())
        rate = 0.02 * min(1, 2 * (1 - (step - 1) / steps))
        for k, g in gradients(weights, data[:, rows], length[rows], labels[rows]).items():
            np.clip(g, -1, 1, out=g)
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step))
                           / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return weights


def document_probabilities(weights: Weights, column: pa.Array) -> np.ndarray:
    """Mean language probabilities over all byte positions of every text of a column."""
    languages, out = len(weights["bias"]), []
    for block in blocks(column):
        size = np.diff(block.bounds)
        windows = -(-size // WINDOW)
        owner = np.repeat(np.arange(len(size)), windows)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = block.bounds[owner] + place * WINDOW
        length = np.minimum(WINDOW, block.bounds[owner + 1] - start)
        padded = np.r_[block.data, np.zeros(WINDOW, np.uint8)]
        total = np.zeros((len(size), languages))
        for low in range(0, len(owner), BATCH):
            part = slice(low, low + BATCH)
            real = np.arange(WINDOW)[:, None] < length[part]
            data = (padded[start[part] + np.arange(WINDOW)[:, None]] * real).astype(np.intp)
            chance = softmax(position_logits(weights, data))
            np.add.at(total, owner[part], np.einsum("twk,tw->wk", chance, real.astype(np.float32)))
        out.append(total / np.maximum(size, 1)[:, None])
    return np.concatenate(out) if out else np.zeros((0, languages))


def training_windows(known: DataFrame, windows: int) -> tuple[list[bytes], list[str]]:
    """Pick about ``windows`` text windows per language, from anywhere in the texts."""
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, windows / n))])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003))
    start = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW, F.lit(1)))
    rows = (known.filter(draw < share[F.col("lang")] * 1_000_003)
            .select("lang", F.substring("text", start, F.lit(WINDOW)).alias("part"))
            .filter(F.col("part").rlike(r"\p{L}")).orderBy("lang", "part").collect())
    return [r["part"].encode() for r in rows], [r["lang"] for r in rows]


def identify_languages(docs: DataFrame, training: Column, windows: int = 3000) -> DataFrame:
    """Predict the language of every text, learning from the labelled rows where ``training``.

    About ``windows`` windows per language are drawn by a hash of the row.  Returns
    ``doc_id, lang_pred, score``.
    """
    known = docs.filter(training & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts, langs = training_windows(known, windows)
    names = sorted(set(langs))
    if not names:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    weights = train(texts, np.array([names.index(x) for x in langs]), len(names))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = document_probabilities(weights, batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([names[i] for i in chance.argmax(axis=1)], pa.string()),
                 pa.array(np.clip(chance.max(axis=1), 0, 1)), batch.column(2)],
                ["doc_id", "lang_pred", "score", "readable"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select("doc_id", "text", readable.alias("readable"))
            .mapInArrow(label, f"doc_id {kind}, lang_pred string, score double, readable boolean")
            .select("doc_id", F.when(F.col("readable"), F.col("lang_pred")).otherwise("und")
                    .alias("lang_pred"),
                    F.when(F.col("readable"), F.col("score")).otherwise(0.0).alias("score")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    found = identify_languages(spark.read.parquet(f"{root}/documents.parquet"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
