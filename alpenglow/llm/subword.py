"""SentencePiece encoding and decoding by shortest paths through a weighted transducer.

The model file is compiled into one transducer of three layers: the normaliser (a space in front,
spaces kept as the piece mark), one arc per piece from any text position to the position behind
it, and byte arcs for characters no piece covers.  Composing it with a text gives a lattice; the
encoding is the tropical shortest path.  In a unigram model an arc weighs minus the piece's score.
In a merge (BPE) model the weight sits on pairs of neighbouring arcs: 0 where the two pieces are
what the merge order leaves side by side, infinite elsewhere, so exactly one path is finite.

Pieces never run over a word start, so each distinct word of a block of texts is composed once.
Null texts give null ids, empty texts an empty list; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from alpenglow.llm.bitmaps import sliced
from alpenglow.llm.words import BYTE_CODE, blocks, mix, powers

MARK = "\u2581"
RAW_CODE = mix(BYTE_CODE + np.arange(256, dtype=np.uint64))
FILTER_BITS = 20
PAIR_BITS = 21
WORD_BITS = 19
WORD_IDS = 12


def merge_order(pieces: dict[bytes, float], word: bytes) -> list[bytes]:
    """Merge a word's characters, best-scored neighbour pair first, leftmost on ties."""
    parts: list[bytes | None] = [c.encode() for c in word.decode()]
    right = list(range(1, len(parts) + 1))
    left = list(range(-1, len(parts) - 1))
    queue = []

    def offer(i: int, j: int) -> None:
        if 0 <= i and j < len(parts) and (whole := parts[i] + parts[j]) in pieces:
            heapq.heappush(queue, (-pieces[whole], i, j, whole))

    for i in range(len(parts) - 1):
        offer(i, i + 1)
    while queue:
        _, i, j, whole = heapq.heappop(queue)
        if parts[i] is None or parts[j] is None or right[i] != j or parts[i] + parts[j] != whole:
            continue
        parts[i], parts[j] = whole, None
        right[i] = right[j]
        if right[j] < len(parts):
            left[right[j]] = i
        offer(left[i], i)
        offer(i, right[i])
    return [p for p in parts if p is not None]


class PieceTransducer:
    """Arcs and weights of one SentencePiece model, as arrays searched by hash."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only models whose normaliser keeps every character are supported")
        self.prefix = b" " if rules.add_dummy_prefix else b""
        self.merges = proto.trainer_spec.model_type == 2
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.byte_ids = np.full(256, self.unknown, np.int32)
        self.surface = [b""] * len(proto.pieces)
        score = np.zeros(len(proto.pieces) + 1)
        usable = []
        for i, piece in enumerate(proto.pieces):
            score[i] = piece.score
            if piece.type == kinds.BYTE:
                byte = int(piece.piece[3:5], 16)
                self.byte_ids[byte] = i
                self.surface[i] = bytes([byte])
            elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                self.surface[i] = piece.piece.replace(MARK, " ").encode()
                usable.append(i)
        if any(b" " in self.surface[i].lstrip(b" ") for i in usable):
            raise ValueError("models with pieces that cross a word start are not supported")
        self.fallback = len(proto.pieces)
        score[self.fallback] = score[usable].min() - 10
        self.cost = -score
        self.size = np.array([len(s) for s in self.surface])
        self.text_data = np.frombuffer(b"".join(self.surface), np.uint8)
        self.text_start = np.cumsum(self.size) - self.size
        hashes = np.array([self.hash_of(self.surface[i]) for i in usable], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(usable, np.int32)[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True
        self.lengths = np.unique(self.size[usable])
        self.raw = np.zeros(self.fallback + 1, np.uint64)
        for i in usable:
            self.raw[i] = self.raw_sum(self.surface[i])
        if self.merges:
            self.learn_merges(usable, score)
        self.pair_key = np.full(1 << PAIR_BITS, -1, np.int64)
        self.pair_fits = np.zeros(1 << PAIR_BITS, bool)
        self.word_key = np.zeros(1 << WORD_BITS, np.uint64)
        self.word_size = np.zeros(1 << WORD_BITS, np.int64)
        self.word_ids = np.zeros((1 << WORD_BITS, WORD_IDS), np.int32)

    @staticmethod
    def raw_sum(word: bytes) -> int:
        codes = RAW_CODE[np.frombuffer(word, np.uint8)]
        return int((codes * powers(len(word))[0][:len(word)]).sum(dtype=np.uint64))

    def hash_of(self, word: bytes) -> int:
        return int(mix(np.array([self.raw_sum(word)], np.uint64))[0])

    def learn_merges(self, usable: list[int], score: np.ndarray) -> None:
        """For every piece: when it is formed, the two pieces it is formed from, if ever."""
        table = {self.surface[i]: float(score[i]) for i in usable}
        by_surface = {self.surface[i]: i for i in usable}
        joined = [i for i in usable if len(self.surface[i].decode()) > 1]
        self.rank = np.full(self.fallback + 1, -1, np.int64)
        self.rank[sorted(joined, key=lambda i: (-score[i], i))] = np.arange(len(joined))
        self.left, self.right = (np.full(self.fallback + 1, -1, np.int64) for _ in range(2))
        self.formed = np.ones(self.fallback + 1, bool)
        for i in joined:
            word = self.surface[i]
            best = table.pop(word)
            parts = merge_order(table, word)
            table[word] = best
            self.formed[i] = len(parts) == 2 and merge_order(table, word) == [word]
            if len(parts) == 2:
                self.left[i], self.right[i] = (by_surface.get(p, self.fallback) for p in parts)

    def find(self, value: np.ndarray) -> np.ndarray:
        """Piece ids for substring hashes; -1 where there is no such piece."""
        at = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
        return np.where(self.hashes[at] == value, self.ids[at], -1)

    def neighbours(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """True where the merge order can leave ``first`` and ``second`` side by side.

        Undo the merges inside both pieces, latest first; the pair is broken if at any moment
        the two pieces then at the border would have merged before the merge just undone.
        """
        fits = self.formed[first] & self.formed[second]
        live = np.flatnonzero(fits & (first != self.fallback) & (second != self.fallback))
        a, b = first[live].astype(np.int64), second[live].astype(np.int64)
        limit = np.full(len(live), np.iinfo(np.int64).max)
        up = powers(int(self.size.max()) + 1)[0]
        while len(live):
            whole = self.find(mix(self.raw[a] + self.raw[b] * up[self.size[a]]))
            broken = (whole >= 0) & (self.rank[whole] < limit)
            fits[live[broken]] = False
            latest_left = self.rank[a] > self.rank[b]
            done = broken | ((self.rank[a] < 0) & (self.rank[b] < 0))
            limit = np.where(latest_left, self.rank[a], self.rank[b] + 1)
            a, b = np.where(latest_left, self.right[a], a), np.where(latest_left, b, self.left[b])
            more = ~done & (a != self.fallback) & (b != self.fallback)
            live, a, b, limit = live[more], a[more], b[more], limit[more]
        return fits

    def pair_weight(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """0 where two arcs may follow each other, infinity elsewhere; answers are remembered."""
        key = first.astype(np.int64) * (self.fallback + 1) + second
        slot = (mix(key.astype(np.uint64)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        fits = self.pair_fits[slot]
        new = np.flatnonzero(self.pair_key[slot] != key)
        if len(new):
            _, one, back = np.unique(key[new], return_index=True, return_inverse=True)
            answer = self.neighbours(first[new[one]], second[new[one]])
            fits[new] = answer[back]
            self.pair_key[slot[new[one]]] = key[new[one]]
            self.pair_fits[slot[new[one]]] = answer
        return np.where(fits, 0.0, np.inf)

    def arcs(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """All arcs (start, end, piece) of the composed lattice of the words in ``data``."""
        up, down = powers(len(data) + 1)
        sums = np.r_[np.uint64(0), np.cumsum(RAW_CODE[data] * up[:len(data)], dtype=np.uint64)]
        limit = np.repeat(bounds[1:], np.diff(bounds))
        heads = (data & 0xC0) != 0x80
        starts, ends, pieces = [], [], []
        covered = np.zeros(len(data), bool)
        places = np.flatnonzero(heads)
        char_end = np.r_[places[1:], len(data)]
        for length in self.lengths:
            begin = places[places + length <= limit[places]]
            value = mix((sums[begin + length] - sums[begin]) * down[begin])
            maybe = self.filter[value >> np.uint64(64 - FILTER_BITS)]
            begin, piece = begin[maybe], self.find(value[maybe])
            begin, piece = begin[piece >= 0], piece[piece >= 0]
            starts.append(begin)
            ends.append(begin + length)
            pieces.append(piece)
            covered[begin[begin + length == char_end[np.searchsorted(places, begin)]]] = True
        bare = ~covered[places]
        starts.append(places[bare])
        ends.append(char_end[bare])
        pieces.append(np.full(bare.sum(), self.fallback))
        return np.concatenate(starts), np.concatenate(ends), np.concatenate(pieces)

    def shortest_paths(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids along the shortest path of every word, flat, and the bounds of each word's ids."""
        if not len(data):
            return np.zeros(0, np.int32), bounds
        start, end, piece = self.arcs(data, bounds)
        word = np.searchsorted(bounds, start, side="right") - 1
        depth = end - bounds[word]
        order = np.lexsort((start, end, depth))
        start, end, piece, word = start[order], end[order], piece[order], word[order]
        steps = np.r_[np.flatnonzero(np.diff(depth[order], prepend=-1)), len(order)]
        cost = np.full(len(data) + 1, np.inf)
        via, back = np.full(len(data) + 1, -1, np.int64), np.zeros(len(data) + 1, np.int64)
        first = start == bounds[word]
        for low, high in zip(steps[:-1], steps[1:]):
            s, e, p, new = start[low:high], end[low:high], piece[low:high], first[low:high]
            before = np.where(new, 0.0, cost[s])
            if self.merges:
                total = before + np.where(new, np.where(self.formed[p], 0.0, np.inf), np.inf)
                inner = np.flatnonzero(~new & np.isfinite(before))
                total[inner] = self.pair_weight(via[s[inner]], p[inner])
            else:
                total = before + self.cost[p]
            best = np.lexsort((total, e))
            best = best[np.r_[True, np.diff(e[best]) > 0]]
            best = best[np.isfinite(total[best])]
            cost[e[best]], via[e[best]], back[e[best]] = total[best], p[best], s[best]
        return self.trace(data, bounds, via, back)

    def trace(self, data: np.ndarray, bounds: np.ndarray, via: np.ndarray,
              back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the best arcs from the end of every word to its start, all words at once."""
        on_path = np.zeros(len(data) + 1, bool)
        at, low = bounds[1:], bounds[:-1]
        while len(at):
            on_path[at] = True
            at = back[at]
            going = at > low
            at, low = at[going], low[going]
        ends = np.flatnonzero(on_path)
        piece = via[ends]
        width = np.where(piece == self.fallback, ends - back[ends], 1)
        ids = np.repeat(piece, width)
        loose = np.flatnonzero(ids == self.fallback)
        first = np.repeat(back[ends], width) + np.arange(len(ids)) - np.repeat(
            np.cumsum(width) - width, width)
        ids[loose] = self.byte_ids[data[first[loose]]]
        counts = np.bincount(np.searchsorted(bounds, ends, side="left") - 1, width,
                             len(bounds) - 1).astype(np.int64)
        return ids.astype(np.int32), np.r_[0, np.cumsum(counts)]

    def encode(self, column: pa.Array) -> pa.Array:
        """Ids of every text of a string column."""
        out = []
        for block in blocks(column, 1 << 19):
            ids, counts = self.encode_block(block.data, block.bounds)
            missing = np.array(column.slice(block.first, len(counts)).is_null())
            out.append(pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(ids),
                mask=pa.array(missing)))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    def encode_block(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        full = np.diff(bounds) > 0
        if self.prefix:
            data = np.insert(data, bounds[:-1][full], 32)
            bounds = bounds + np.r_[0, np.cumsum(full)]
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(full), np.int64)
        space = data == 32
        head = space & ~np.r_[False, space[:-1]]
        head[bounds[:-1][full]] = True
        start = np.flatnonzero(head)
        size = np.diff(np.r_[start, len(data)])
        up, down = powers(len(data) + 1)
        sums = np.r_[np.uint64(0), np.cumsum(RAW_CODE[data] * up[:len(data)], dtype=np.uint64)]
        value = mix((sums[start + size] - sums[start]) * down[start])
        _, one, which = np.unique(value, return_index=True, return_inverse=True)
        ids, id_bounds = self.word_paths(data, start[one], size[one], value[one])
        width = np.diff(id_bounds)[which]
        owner = np.searchsorted(bounds, start, side="right") - 1
        counts = np.bincount(owner, width, len(full)).astype(np.int64)
        return ids[ragged(id_bounds[:-1][which], width)], counts

    def word_paths(self, data: np.ndarray, start: np.ndarray, size: np.ndarray,
                   value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words; a fixed-size table remembers words of earlier blocks."""
        slot = (value >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        known = self.word_key[slot] == value
        new = np.flatnonzero(~known)
        known = np.flatnonzero(known)
        found, bounds = self.shortest_paths(data[ragged(start[new], size[new])],
                                            np.r_[0, np.cumsum(size[new])])
        width = np.zeros(len(value), np.int64)
        width[new], width[known] = np.diff(bounds), self.word_size[slot[known]]
        out_bounds = np.r_[0, np.cumsum(width)]
        ids = np.empty(out_bounds[-1], np.int32)
        ids[ragged(out_bounds[new], width[new])] = found
        row = np.repeat(slot[known], width[known])
        ids[ragged(out_bounds[known], width[known])] = self.word_ids[
            row, ragged(np.zeros(len(known), np.int64), width[known])]
        brief = new[width[new] <= WORD_IDS]
        _, last = np.unique(slot[brief], return_index=True)
        brief = brief[last]
        self.word_key[slot[brief]], self.word_size[slot[brief]] = value[brief], width[brief]
        self.word_ids[np.repeat(slot[brief], width[brief]),
                      ragged(np.zeros(len(brief), np.int64), width[brief])] = ids[
            ragged(out_bounds[brief], width[brief])]
        return ids, out_bounds

    def decode(self, column: pa.Array) -> pa.Array:
        """Texts of a column of id lists; bytes that form no character become U+FFFD."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        ids = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        counts = np.array(column.value_lengths().fill_null(0))
        data = self.text_data[ragged(self.text_start[ids], self.size[ids])].tobytes()
        ends = np.r_[0, np.cumsum(self.size[ids])][np.r_[0, np.cumsum(counts)]]
        cut = len(self.prefix)
        return pa.array([data[low + cut:high].decode(errors="replace") if valid else None
                         for low, high, valid in zip(ends[:-1], ends[1:],
                                                     column.is_valid().to_pylist())], pa.string())


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices start..start+size for every pair, concatenated."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def model_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add a column of piece ids for ``text``; ``model`` is a SentencePiece model file."""
    return _with_columns(docs, model, [(text, ids, "array<int>", PieceTransducer.encode)])


def decode_pieces(docs: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add a column with the text that a column of piece ids stands for."""
    return _with_columns(docs, model, [(ids, text, "string", PieceTransducer.decode)])


def _with_columns(docs: DataFrame, model: str, made: list[tuple]) -> DataFrame:
    """Add columns ``(source, target, type, method)`` one after the other, in one pass."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceTransducer(model_bytes(model)))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            columns = dict(zip(batch.schema.names, batch.columns))
            for source, target, _, method in made:
                columns[target] = method(shared.value, columns[source])
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    for _, target, kind, _ in made:
        kinds.pop(target, None)
        kinds[target] = kind
    names = list(kinds)
    return docs.mapInArrow(convert, ", ".join(f"`{n}` {kind}" for n, kind in kinds.items()))


def default_model() -> str:
    """The model file ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Encode every document and decode it again.

    Returns ``doc_id, ids, n_ids, restored``; the last says whether decoding gave the text back.
    """
    model = model or default_model()
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    both = _with_columns(docs, model, [("text", "ids", "array<int>", PieceTransducer.encode),
                                       ("ids", "decoded", "string", PieceTransducer.decode)])
    return both.select("doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).alias("n_ids"),
                       F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))
