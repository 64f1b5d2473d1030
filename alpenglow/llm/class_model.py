"""Class-based n-gram language model that scores texts.

Words are counted over all training texts, and every one of them gets a class.  Exchange clustering
starts with the ``CORE`` most frequent words: each in turn moves to the class that raises the
likelihood of the class bigrams most, until little changes.  Every other word then joins the class
whose members have the likeliest neighbours for it, judged by the core words around all its
occurrences.  The number of classes grows with the cube root of the vocabulary.

A text's probability is a chain of class transitions and word emissions, both smoothed.  A word that
no training text holds has the same small share after every context and leaves the context as it is.

The ``LOOKUP`` most frequent words travel to the tasks and the others are joined by hash, so no table
in memory grows with the vocabulary; both ways give the same classes and counts.  A word is told by
a 64-bit hash of its lower-cased bytes.  Null and empty texts consist of their end alone; rows that
repeat are scored alike; with no training text every token has probability one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alpenglow.llm.words import blocks, id_remainder, words
from alpenglow.runtime import cut_lineage

CORE = 1024
LOOKUP = 1 << 18
GROUP_WORDS = 1 << 18
SLICES = 16
ADD = 0.1


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` for every distinct word of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, total, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            every = np.concatenate([word, *(w for w, _ in waiting)])
            one, back = np.unique(every, return_inverse=True)
            weight = np.concatenate([total, *(c for _, c in waiting)])
            return one, np.bincount(back, weight, len(one)).astype(np.int64)

        for batch in batches:
            for block in blocks(batch.column(0)):
                waiting.append(np.unique(words(block).hash, return_counts=True))
                if len(waiting) == 16:
                    word, total = merged()
                    waiting = []
        word, total = merged()
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(total)],
                                         ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def find(sorted_hash: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Index of every value in a sorted array, -1 where it is missing."""
    if not len(sorted_hash):
        return np.full(len(value), -1)
    at = np.minimum(np.searchsorted(sorted_hash, value), len(sorted_hash) - 1)
    return np.where(sorted_hash[at] == value, at, -1)


def contexts(symbol: np.ndarray, count: np.ndarray, open_symbol: int, end: int) -> tuple[np.ndarray, ...]:
    """Insert text ends; return all symbols and, before each, the last one with a class."""
    bounds = np.r_[0, np.cumsum(count)]
    full = np.insert(symbol, bounds[1:], end)
    place = np.arange(len(full))
    starts = np.repeat((bounds + np.arange(len(bounds)))[:-1], count + 1)
    last = np.maximum.accumulate(np.where(full != open_symbol, place, -1))
    last = np.r_[-1, last[:-1]]
    return full, np.where(last >= starts, full[last], end)


def pair_counts(docs: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Counts of (last classed word, next symbol) over all texts, one row and column per word.

    After the words come the open class and the text end.
    """
    n = len(hashes)
    order = np.argsort(hashes)
    width = n + 2
    part = -(-width * width // SLICES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(part * SLICES, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = words(block)
                at = find(hashes[order], found.hash)
                symbol = np.where(at >= 0, order[at] if n else 0, n)
                now, before = contexts(symbol, found.count, n, n + 1)
                total += np.bincount(before * width + now, minlength=len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES), pa.int32()),
             pa.array([total[i * part:(i + 1) * part].tobytes() for i in range(SLICES)])],
            ["slice", "counts"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in group["counts"])
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "counts": [total.tobytes()]})

    kind = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, kind).groupBy("slice").applyInPandas(add, kind)
    out = np.zeros((SLICES, part), np.int64)
    for row in rows.collect():
        out[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return out.ravel()[:width * width].reshape(width, width)


def entropy_term(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int, passes: int = 12) -> np.ndarray:
    """Assign words to classes by exchange; ``pairs`` are word bigrams, open class and end last.

    The open class and the end keep symbols of their own behind the word classes.
    """
    n = len(pairs) - 2
    classes = min(classes, n)
    symbol = np.r_[np.arange(n) % max(classes, 1), classes, classes + 1]
    width = classes + 2
    member = np.zeros((n + 2, width))
    member[np.arange(n + 2), symbol] = 1
    table = member.T @ pairs @ member
    g = entropy_term
    for _ in range(passes if classes > 1 else 0):
        moved = 0
        for w in range(n):
            right, left, both = pairs[w] @ member, pairs[:, w] @ member, float(pairs[w, w])
            old = symbol[w]
            right[old] -= both
            left[old] -= both
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= both
            member[w, old] = 0
            k = np.arange(classes)
            gain = (g(table[:classes] + right) - g(table[:classes])).sum(axis=1) \
                + (g(table[:, :classes] + left[:, None]) - g(table[:, :classes])).sum(axis=0)
            own = table[k, k]
            gain += g(own + right[:classes] + left[:classes] + both) + g(own) \
                - g(own + right[:classes]) - g(own + left[:classes])
            rows, columns = table.sum(axis=1)[:classes], table.sum(axis=0)[:classes]
            gain -= g(rows + right.sum() + both) - g(rows) + g(columns + left.sum() + both) - g(columns)
            best = int(gain.argmax())
            if gain[best] <= gain[old] + 1e-6:
                best = old
            moved += best != old
            symbol[w] = best
            member[w, best] = 1
            table[best] += right
            table[:, best] += left
            table[best, best] += both
        if moved <= n // 200:
            break
    return symbol


def frequent_words(vocabulary: DataFrame) -> pd.DataFrame:
    """The most frequent words, ``LOOKUP`` at most, in descending order of their counts.

    A histogram of the counts' logarithms tells from which count on all words fit.
    """
    level = F.floor(32 * F.log2("n"))
    sizes = np.array(sorted(vocabulary.groupBy(level.alias("level")).count().collect(), reverse=True))
    if not len(sizes):
        return vocabulary.limit(0).toPandas()
    fits = sizes[np.cumsum(sizes[:, 1]) <= LOOKUP, 0]
    lowest = int(fits.min()) if len(fits) else int(sizes[0, 0]) + 1
    return vocabulary.filter(level >= lowest).toPandas().sort_values(
        ["n", "word"], ascending=[False, True], ignore_index=True)


def by_class(pairs: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Add up word bigrams to class bigrams."""
    member = np.eye(symbol.max() + 1)[symbol]
    return member.T @ pairs @ member


def likeliest_class(left: np.ndarray, right: np.ndarray, word: np.ndarray, before: np.ndarray,
                    after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every distinct word with its number of occurrences and its best class.

    ``left`` and ``right`` hold the log-probability of each neighbour (row) beside each class (column).
    """
    around = before.astype(np.int64) * len(right) + after
    order = np.lexsort((around, word))
    word, around = word[order], around[order]
    kind = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (around[1:] != around[:-1])][:len(word)])
    times = np.diff(np.r_[kind, len(word)])
    word, around = word[kind], around[kind]
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][:len(word)])
    cuts = np.unique(np.r_[np.searchsorted(first, np.arange(0, len(word), 1 << 14)), len(first)])
    ends = np.r_[first, len(word)]
    best = [np.zeros(0, np.int64)]
    for low, high in zip(cuts[:-1], cuts[1:]):
        rows = slice(ends[low], ends[high])
        fit = (left[around[rows] // len(right)] + right[around[rows] % len(right)]) * times[rows, None]
        best.append(np.add.reduceat(fit, first[low:high] - ends[low]).argmax(axis=1))
    return word[first], np.add.reduceat(times, first) if len(first) else first, np.concatenate(best)


def classed_words(training: DataFrame, vocabulary: DataFrame, tokens: int, types: int) -> DataFrame:
    """``word, n, symbol``: the class of every word of the vocabulary."""
    core = vocabulary.orderBy(F.desc("n"), "word").limit(CORE).toPandas()
    hashes = core["word"].to_numpy(np.int64).view(np.uint64)
    pairs = pair_counts(training, hashes)
    symbol = exchange_classes(pairs, max(2, round(types ** (1 / 3))))
    core["symbol"] = symbol[:-2]
    rest, end = int(symbol[-2]), int(symbol[-1])
    table = by_class(pairs, symbol) + ADD
    table[rest], table[:, rest] = 1, 1
    left = np.log(table / table.sum(axis=0))[:, :rest].astype(np.float32)
    right = np.log(table.T / table.sum(axis=1))[:, :rest].astype(np.float32)
    order = np.argsort(hashes)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = words(block)
                at = find(hashes[order], found.hash)
                full, before = contexts(np.where(at >= 0, symbol[order[at]], rest), found.count, rest, end)
                known = np.where(full != rest, np.arange(len(full)), len(full))
                after = full[np.minimum.accumulate(known[::-1])[::-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.hash[at < 0].view(np.int64)), pa.array(before[full == rest].astype(np.int16)),
                     pa.array(after[full == rest].astype(np.int16))], ["word", "before", "after"])

    def assign(group: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("word", "n", "symbol"), likeliest_class(
            left, right, *(group[c].to_numpy() for c in ("word", "before", "after"))))))

    kind = "word long, n long, symbol long"
    core = training.sparkSession.createDataFrame(core, kind)
    if types <= CORE:
        return core
    part = F.pmod("word", F.lit(tokens // GROUP_WORDS + 1)).alias("part")
    return core.union(training.select("text").mapInArrow(surroundings, "word long, before short, after short")
                      .groupBy(part).applyInArrow(assign, kind))


def owners(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and the row that each belongs to."""
    return (column.flatten().to_numpy(zero_copy_only=False),
            pc.list_parent_indices(column).to_numpy(zero_copy_only=False))


def class_sequences(docs: DataFrame, vocabulary: DataFrame, unseen: int) -> DataFrame:
    """``doc_id, learnt, n_words, n_known, logs, symbols``: every text as the classes of its words.

    ``logs`` adds up the logarithms of the smoothed word counts.
    """
    top = frequent_words(vocabulary).sort_values("word")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(top[c].to_numpy(np.int64) for c in ("word", "n", "symbol")))
    id_kind = docs.schema["doc_id"].dataType.simpleString()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Classes of frequent words; of others ``-1 - i``, where i is their place in ``word``."""
        hashes, counts, classes = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for block in blocks(batch.column(2)):
                found = words(block)
                n, value = len(found.count), found.hash.view(np.int64)
                at = find(hashes, value)
                seen = at >= 0
                symbol = classes[at] if len(classes) else at.copy()
                text, value = found.text[~seen], value[~seen]
                order = np.lexsort((value, text))
                new = np.r_[True, (np.diff(text[order]) != 0) | (np.diff(value[order]) != 0)][:len(text)]
                first = order[new]
                bounds = np.searchsorted(text[first], np.arange(n + 1))
                place = np.empty(len(text), np.int64)
                place[order] = np.cumsum(new) - 1 - bounds[text[order]]
                symbol[~seen] = -1 - place
                ends = np.r_[0, np.cumsum(found.count)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), batch.column(0).slice(block.first, n),
                     batch.column(1).slice(block.first, n), pa.array(found.count),
                     pa.array(np.bincount(found.text[seen], minlength=n)),
                     pa.array(np.bincount(found.text[seen], np.log10(counts[at[seen]] + ADD), n) + 0.0),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(symbol.astype(np.int32))),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(value[first]))],
                    ["row", "doc_id", "learnt", "n_words", "n_known", "logs", "symbols", "word"])
                row += n

    def fill_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            symbol, text = owners(batch.column("symbols"))
            symbol = symbol.copy()
            starts = np.r_[0, np.cumsum(batch.column("n_rare").to_numpy())]
            count, classes = np.zeros(starts[-1], np.int64), np.full(starts[-1], unseen)
            found, row = owners(batch.column("places"))
            at = starts[row] + found
            count[at] = owners(batch.column("counts"))[0]
            classes[at] = owners(batch.column("classes"))[0]
            rare = symbol < 0
            at, text = starts[text[rare]] - 1 - symbol[rare], text[rare]
            symbol[rare] = classes[at]
            known = batch.column("n_known").to_numpy() + np.bincount(text[count[at] > 0], minlength=n)
            logs = batch.column("logs").to_numpy() + np.bincount(text, np.log10(count[at] + ADD), n)
            ends = np.r_[0, np.cumsum(batch.column("n_words").to_numpy())].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "learnt", "n_words")), pa.array(known), pa.array(logs),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(symbol))],
                ["doc_id", "learnt", "n_words", "n_known", "logs", "symbols"])

    kind = f"doc_id {id_kind}, learnt boolean, n_words long, n_known long, logs double, symbols array<int>"
    stored = cut_lineage(docs.mapInArrow(look_up, f"row long, {kind}, word array<long>"))
    rare = (stored.select("row", F.posexplode("word").alias("place", "word")).join(vocabulary, "word")
            .groupBy("row").agg(F.collect_list(F.struct("place", "n", "symbol")).alias("x")))
    none = F.array().cast("array<long>")
    return (stored.withColumn("n_rare", F.size("word").cast("long")).drop("word").join(rare, "row", "left")
            .select("doc_id", "learnt", "n_words", "n_known", "logs", "symbols", "n_rare",
                    F.coalesce(F.col("x.place").cast("array<long>"), none).alias("places"),
                    F.coalesce("x.n", none).alias("counts"), F.coalesce("x.symbol", none).alias("classes"))
            .mapInArrow(fill_in, kind))


def transition_counts(sequences: DataFrame, unseen: int) -> np.ndarray:
    """How often each class or text end follows each, over all sequences."""
    end, width = unseen + 1, unseen + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width, np.int64)
        for batch in batches:
            now, before = contexts(batch.column(1).flatten().to_numpy(), batch.column(0).to_numpy(), unseen, end)
            total += np.bincount(before * width + now, minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    cells = (sequences.select("n_words", "symbols").mapInArrow(count, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    return np.bincount(cells["cell"], cells["n"], width * width).reshape(width, width)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text; the rows where ``training`` holds are what the model learns from.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    """
    docs = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("learnt"), "text")
    learnt = docs.filter("learnt")
    vocabulary = cut_lineage(word_counts(learnt))
    texts = learnt.count()
    n_words, types = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    vocabulary = cut_lineage(classed_words(learnt, vocabulary, n_words, types))
    sizes = vocabulary.groupBy("symbol").agg(
        (F.sum("n") + ADD * F.count(F.lit(1))).alias("size")).orderBy("symbol").toPandas()
    unseen = int(sizes["symbol"].max()) + 1 if len(sizes) else 0
    sequences = cut_lineage(class_sequences(docs, vocabulary, unseen))

    tokens = n_words + texts
    scale = float(np.log10(tokens + ADD * (types + (texts > 0) + 1)))
    table = transition_counts(sequences.filter("learnt"), unseen)
    share = table.sum(axis=0) + ADD
    share[unseen] = 0
    new = ADD / 10 ** scale
    weight = (1 - new) * (table + 10 * share / share.sum()) / (table.sum(axis=1, keepdims=True) + 10)
    weight[:, unseen] = new
    size = np.ones(unseen + 2)
    size[sizes["symbol"]] = sizes["size"]
    size[unseen] = ADD
    if not texts:
        weight[:] = 1
    step = np.log10(weight / size)
    end_log = float(np.log10(texts + ADD))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, logs = batch.column("n_words").to_numpy(), batch.column("logs").to_numpy()
            now, before = contexts(batch.column("symbols").flatten().to_numpy(), count, unseen, unseen + 1)
            steps = np.bincount(np.repeat(np.arange(len(count)), count + 1), step[before, now], len(count))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count + 1),
                 pa.array(batch.column("n_known").to_numpy() + (texts > 0)), pa.array(np.full(len(count), tokens)),
                 pa.array(logs + end_log - (count + 1) * scale), pa.array(logs + steps)],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return sequences.mapInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, "
                                       "base_score double, score double")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model learnt from nine tenths of them."""
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    found = score_texts(spark.read.parquet(f"{root}/documents.parquet"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")
