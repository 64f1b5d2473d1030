"""Byte-level BPE encoding and decoding, each word merged along a segment tree of pair ranks.

A text is cut at special tokens and then into words (letters, digits, other signs, each with the
space before it, and white space).  The leaves of a word's tree hold the merge ranks of its
neighbouring symbols, so the root names the leftmost pair of the lowest rank.  A merge changes
three leaves and the nodes above them; the word is done when the root holds no rank.  Trees of
equal width are worked on together, a word's ids are remembered within a task, and texts are
handled in parts of about a megabyte, so memory does not grow with the length of a text.

Null texts give null ids, empty texts an empty list; an empty table gives no rows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from alpenglow.llm.arrow_columns import add_columns
from alpenglow.llm.subword import ragged

# The public split pattern of byte-level vocabularies: endings, letters, digits, signs, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Code points whose class (letter, digit, white space) is the same in every Unicode version since 2018.
SETTLED_RANGES = [(0x0, 0x557), (0x2010, 0x2070), (0x20A0, 0x20BF), (0x2100, 0x214B), (0x2190, 0x2BFF),
                  (0x3000, 0x30FF), (0x3400, 0x4DB5), (0x4E00, 0x9FEA), (0xAC00, 0xD7A3),
                  (0xFF00, 0xFFEF), (0x1F000, 0x1FAFF)]
SETTLED = regex.compile("[" + "".join(f"{chr(low)}-{chr(high)}" for low, high in SETTLED_RANGES) + "]*+")
WORD_START = regex.compile(r"(?<=\S)\s")
PART_CHARS = 1 << 20
TREE_CELLS = 1 << 20
KNOWN_WORDS = 1 << 18
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The bytes behind the letters of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Numbers(dict):
    """Number words in the order in which they first appear, and list the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class BytePairs:
    """Vocabulary and merges of one tokenizer file, with the ids of the words met so far."""

    def __init__(self, spec: str, specials: bool = True) -> None:
        """``spec``: the file's JSON.  Without ``specials`` their strings are ordinary text."""
        spec = json.loads(spec)
        model, letters = spec["model"], byte_letters()
        if (model["type"] != "BPE" or spec["normalizer"] or model.get("ignore_merges")
                or spec["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False,
                                             "trim_offsets": True, "use_regex": True}):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t[flag] for t in spec["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("special tokens that take in their surroundings are not supported")
        ids = model["vocab"]
        surface = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for token, i in ids.items():
            surface[i] = bytes(letters[c] for c in token)
        for token, i in added.items():
            surface[i] = token.encode()
        self.size = np.array([len(s) for s in surface])
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(surface), np.uint8)
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        self.blank = len(surface)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] * (self.blank + 1) + ids[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.specials = added if specials else {}
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))))
        self.forget()

    def forget(self) -> None:
        """Start again with the special tokens as the only known words."""
        self.numbers = Numbers()
        self.word_ids = np.array(list(self.specials.values()), np.int32)
        self.word_size = np.ones(len(self.specials), np.int64)
        for token in self.specials:
            self.numbers[(token,)]
        self.numbers.new = []

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of ids; pairs that never merge have NO_RANK."""
        key = left * (self.blank + 1) + right
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[place] == key, self.ranks[place], NO_RANK)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge rows of symbols, padded with ``blank`` to a power of two and one more column."""
        rows, width = symbols.shape[0], symbols.shape[1] - 1
        place = np.arange(width)

        def leaf(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank == NO_RANK, NO_RANK, np.where(rank == NO_RANK, 0, rank) * width + at)

        tree = np.empty((rows, 2 * width), np.int64)
        tree[:, width:] = leaf(self.rank(symbols[:, :-1], symbols[:, 1:]), place)
        low = width
        while low > 1:
            tree[:, low // 2:low] = np.minimum(tree[:, low:2 * low:2], tree[:, low + 1:2 * low:2])
            low //= 2
        after = np.tile(np.arange(1, width + 2), (rows, 1))
        before = after - 2
        live = np.flatnonzero(tree[:, 1] != NO_RANK)
        while len(live):
            rank, at = np.divmod(tree[live, 1], width)
            gone = after[live, at]
            follower = after[live, gone]
            symbols[live, at], symbols[live, gone] = self.merged[rank], self.blank
            after[live, at], before[live, follower] = follower, at
            first = np.where(before[live, at] < 0, at, before[live, at])
            changed = np.stack([first, at])
            tree[live, width + gone] = NO_RANK
            tree[live, width + changed] = leaf(
                self.rank(symbols[live, changed], symbols[live, after[live, changed]]), changed)
            node = np.stack([first, at, gone]) + width
            for _ in range(width.bit_length() - 1):
                node >>= 1
                tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
            live = live[tree[live, 1] != NO_RANK]
        return symbols

    def learn(self) -> None:
        """Encode the words numbered since the last call."""
        raw = [word.encode() for word in self.numbers.new]
        self.numbers.new = []
        if not raw:
            return
        size = np.array([len(word) for word in raw])
        start = np.cumsum(size) - size
        data = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        width = 1 << np.ceil(np.log2(size)).astype(np.int64)
        ids, count = np.zeros(len(data), np.int32), np.zeros(len(raw), np.int64)
        for wide in np.unique(width):
            group = np.flatnonzero(width == wide)
            step = max(1, TREE_CELLS // int(wide))
            for low in range(0, len(group), step):
                part = group[low:low + step]
                symbols = np.full((len(part), int(wide) + 1), self.blank, np.int64)
                row = np.repeat(np.arange(len(part)), size[part])
                symbols[row, ragged(np.zeros(len(part), np.int64), size[part])] = data[
                    ragged(start[part], size[part])]
                symbols = self.merge(symbols)
                left = symbols != self.blank
                count[part] = left.sum(axis=1)
                ids[ragged(start[part], count[part])] = symbols[left]
        self.word_ids = np.concatenate([self.word_ids, ids[ragged(start, count)]])
        self.word_size = np.concatenate([self.word_size, count])

    def words(self, text: str) -> Iterator[list]:
        """The words of a text, part by part; a special token is a tuple of its string."""
        low = 0
        for cut in self.cut.finditer(text) if self.specials else ():
            yield from plain_words(text[low:cut.start()])
            yield [(cut.group(),)]
            low = cut.end()
        yield from plain_words(text[low:] if low else text)

    def encode(self, column: pa.Array) -> pa.Array:
        """Lists of ids for a column of texts."""
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        numbers, count = [], np.zeros(len(column), np.int64)
        for i, text in enumerate(column):
            for words in self.words(text.as_py() or ""):
                numbers.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
                count[i] += len(words)
        self.learn()
        numbers = np.concatenate([*numbers, np.zeros(0, np.int32)])
        size = self.word_size[numbers]
        start = (np.cumsum(self.word_size) - self.word_size)[numbers] if len(numbers) else size
        ids = self.word_ids[ragged(start, size)]
        ends = np.r_[0, np.cumsum(size)][np.r_[0, np.cumsum(count)]]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()),
                                        mask=column.is_null())

    def decode(self, column: pa.Array) -> pa.Array:
        """Texts of a column of id lists; bytes that form no character become U+FFFD."""
        ids = column.flatten().to_numpy(zero_copy_only=False)
        count = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        data = self.data[ragged(self.start[ids], self.size[ids])].tobytes()
        ends = np.r_[0, np.cumsum(self.size[ids])][np.r_[0, np.cumsum(count)]]
        return pa.array([data[low:high].decode(errors="replace") if valid else None for low, high, valid
                         in zip(ends[:-1], ends[1:], column.is_valid().to_pylist())], pa.string())


def plain_words(text: str) -> Iterator[list[str]]:
    """Words of a text without special tokens; long texts are cut where a word must start."""
    low = 0
    while low < len(text):
        cut = WORD_START.search(text, low + PART_CHARS)
        high = cut.start() if cut else len(text)
        part = text[low:high]
        if SETTLED.fullmatch(part):
            yield WORD.findall(part)
        else:
            splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
            yield [part[a:b] for _, (a, b) in splitter.pre_tokenize_str(part)]
        low = high


def packed_ids(_: BytePairs, column: pa.Array) -> pa.Array:
    """Each list of ids as little-endian 32-bit integers."""
    data = column.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
    ends = np.r_[0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))] * 4
    return pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())


def default_vocabulary() -> str:
    """The file ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str, specials: bool = True) -> BytePairs:
    with open(path, encoding="utf-8") as file:
        return BytePairs(file.read(), specials)


def encode_texts(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add a column with the token ids of ``text`` by the tokenizer file at ``path``."""
    return add_columns(docs, read_vocabulary(path), [(text, ids, "array<int>", BytePairs.encode)])


def decode_ids(docs: DataFrame, path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add a column with the text that a column of token ids stands for."""
    return add_columns(docs, read_vocabulary(path), [(ids, text, "string", BytePairs.decode)])


def document_round_trips(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Encode every document and decode it again.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``: the digests of the ids as
    little-endian 32-bit integers and of the decoded text.  A null text counts as empty.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = add_columns(docs, read_vocabulary(path or default_vocabulary()), [
        ("text", "ids", "array<int>", BytePairs.encode), ("ids", "text", "string", BytePairs.decode),
        ("ids", "packed", "binary", packed_ids)])
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2("packed", 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
