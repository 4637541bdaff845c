"""Byte-level BPE encoding and decoding of whole texts with a published vocabulary.

The distinct words of a batch form a trie. One walk from its root gives every prefix its *last
token*: the only token that ends there and may follow the last token of what stands before it.
A word's encoding is read off by following the last tokens back from its end, and words with a
common prefix share the work for that prefix. All prefixes of a length are done at once, as NumPy
arrays. The walk keeps the longest beginning of a token that a prefix ends with, which tells the
tokens that end there. Words seen before are looked up, and so are the stretches between spaces,
with their punctuation.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_text_table

# How byte-level BPE splits text into words before encoding them.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same cuts, but words without white space between them stay together. The class has what
# ``\s`` means above.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STRETCHES = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
# A space between two other characters always begins a word, so a text may be cut before it.
CUT = regex.compile(r"(?<=\S)(?= \S)")
PIECE_CHARS = 1 << 20
REMEMBERED_STRETCHES = 150_000
REMEMBERED_CHARS = 40
REMEMBERED_STEPS = 300_000
BATCH_BYTES = 1 << 21
NEVER = 1 << 60
LOW = (1 << 32) - 1


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: printable bytes stand for
    themselves, the others are numbered from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Decoder:
    """The bytes of every token of a vocabulary file of the tokenizers library."""

    def __init__(self, data: dict):
        as_byte = _printable_bytes()
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.token_bytes = {i: bytes([as_byte[c] for c in token]) for token, i in data["model"]["vocab"].items()
                            if token not in self.special}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}

    def decode(self, packed: pa.Array) -> pa.Array:
        """The text of each list of packed ids; bytes that are no UTF-8 become replacement marks."""
        if not hasattr(self, "by_id"):
            self.by_id = pa.array([self.token_bytes.get(i) for i in range(max(self.token_bytes) + 1)], pa.binary())
        bounds = np.frombuffer(packed.buffers()[1], np.int32, len(packed) + 1, packed.offset * 4)
        ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
        tokens = self.by_id.take(pa.array(ids))
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        ends = np.frombuffer(tokens.buffers()[1], np.int32, len(ids) + 1)[(bounds - bounds[0]) // 4]
        texts = pa.Array.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(ends), tokens.buffers()[2]])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


class Remembered:
    """The answers of a function from number to number, sorted so that many are looked up at once."""

    def __init__(self, function: Callable[[int], int], most: int):
        self.function, self.most = function, most
        self.asked, self.answers = np.array([NEVER]), np.array([0])

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.asked, numbers)
        unknown = self.asked[at] != numbers
        if unknown.any():
            if len(self.asked) > self.most:
                self.__init__(self.function, self.most)
                unknown[:] = True
            new = np.unique(numbers[unknown])
            place = np.searchsorted(self.asked, new)
            self.answers = np.insert(self.answers, place, [self.function(x) for x in new.tolist()])
            self.asked = np.insert(self.asked, place, new)
            at = np.searchsorted(self.asked, numbers)
        return self.answers[at]


class Encoder(Decoder):
    """Encodes with the same file, and remembers what it learns about words."""

    def __init__(self, data: dict):
        super().__init__(data)
        vocabulary = data["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        # Pairs of tokens are kept as one number each, in sorted order, with the ranks of their merges.
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges] + [NEVER])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], np.append(np.arange(len(merges)), NEVER)[order]
        # The parts of each token and the rank of the merge that makes it.
        self.left, self.right, self.made = np.full((3, max(self.token_bytes) + 1), -1)
        result = np.array([vocabulary[a + b] for a, b in merges], np.int64)[::-1]
        self.left[result], self.right[result] = pairs[-2::-1] >> 32, pairs[-2::-1] & LOW
        self.made[result] = np.arange(len(merges))[::-1]
        # A token that its own bytes do not encode to can never come out.
        kept = (self.made < 0) | self._stay_apart(self.left, self.right, self.made)
        self.tokens = {self.token_bytes[i]: i for i in vocabulary.values() if kept[i]}
        self.beginnings = {token[:end] for token in self.tokens for end in range(len(token) + 1)}
        self.sizes = np.array([len(self.token_bytes.get(i, b"")) for i in range(max(self.token_bytes) + 1)])
        # The states of the walk; the first is the beginning of a word.
        self.names = [b""]
        self.states = {b"": 0}
        self.steps = Remembered(self._step, REMEMBERED_STEPS)
        self.shorter = Remembered(lambda token: self._longest_token(self.token_bytes[token][1:]), len(self.tokens))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                             or r"(?!)")

    def _stay_apart(self, x: np.ndarray, y: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Which neighbouring tokens do not merge across their border before the rank ``until``.

        At each moment one part of either token touches the border. The two merge if their
        merge ranks before those that use them up; of equal merges the left one goes first. The
        moments are gone through backwards, by taking apart the token that was made last.
        """
        apart, rows, x_until, y_until = np.ones(len(x), bool), np.arange(len(x)), until, until
        while len(rows):
            pair = x << 32 | y
            at = np.searchsorted(self.pairs, pair)
            merge = np.where(self.pairs[at] == pair, self.ranks[at], NEVER)
            merges = (merge < x_until) & (merge <= y_until)
            apart[rows[merges]] = False
            x_made, y_made = self.made[x], self.made[y]
            on = np.flatnonzero(~merges & (np.maximum(x_made, y_made) >= 0))
            rows, x, y, x_made, y_made, x_until, y_until = (v[on] for v in (rows, x, y, x_made, y_made, x_until, y_until))
            first = x_made > y_made
            x, x_until = np.where(first, self.right[x], x), np.where(first, x_made, x_until)
            y, y_until = np.where(first, y, self.left[y]), np.where(first, y_until, y_made)
        return apart

    def _longest_token(self, name: bytes) -> int:
        """The longest token that ``name`` ends with."""
        return next((self.tokens[name[k:]] for k in range(len(name)) if name[k:] in self.tokens), 0)

    def _step(self, step: int) -> int:
        """The state after a state and one more byte, with the longest token that ends there. A
        state is the longest end of the prefix that begins a token."""
        name = self.names[step >> 8] + bytes([step & 255])
        while name not in self.beginnings:
            name = name[1:]
        if name not in self.states:
            self.states[name] = len(self.names)
            self.names.append(name)
        return self.states[name] << 32 | self._longest_token(name)

    def learn(self, words: set[str]) -> None:
        """Encode words that were not met before. Those of similar length form a trie together."""
        names = sorted(words)
        contents = [name.encode("utf-8", "surrogatepass") for name in names]
        size = np.maximum(6, np.ceil(np.log2([len(content) for content in contents])))
        for group in np.unique(size):
            rows = np.flatnonzero(size == group).tolist()
            self.known |= zip([names[row] for row in rows], self._walk([contents[row] for row in rows]))

    def _walk(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of sorted words, by one walk over their trie from the root.

        A node of the trie is the first word that has its prefix; ``shared`` tells how much of
        a word belongs to nodes of earlier ones. ``last`` holds the last token of every prefix.
        """
        length = np.array([len(word) for word in words])
        width = int(length.max())
        text = np.frombuffer(b"".join([word.ljust(width, b"\0") for word in words]), np.uint8).reshape(-1, width)
        shared = np.zeros(len(words), np.int64)
        shared[1:] = np.minimum(np.logical_and.accumulate(text[1:] == text[:-1], axis=1).sum(axis=1), length[:-1])
        last = np.zeros((len(words), width), np.int64)
        state = np.zeros(len(words), np.int64)
        for end in range(width):
            rows = np.flatnonzero(length > end)
            fresh = shared[rows] <= end
            nodes = rows[fresh]
            found = self.steps(state[nodes] << 8 | text[nodes, end])
            token = found & LOW
            # A token that doesn't reach back to the root has to fit the last token before it.
            check = np.flatnonzero(self.sizes[token] <= end)
            while len(check):
                before = last[nodes[check], end - self.sizes[token[check]]]
                check = check[~self._stay_apart(before, token[check], np.full(len(check), NEVER))]
                token[check] = self.shorter(token[check])
                check = check[self.sizes[token[check]] <= end]
            node = np.cumsum(fresh) - 1
            state[rows], last[rows, end] = (found >> 32)[node], token[node]
        # From the ends of the words back to their beginnings, the ids fill each row from the right.
        ids, begin, end = np.zeros((len(words), width), "<u4"), np.full(len(words), width), length.copy()
        while len(rows := np.flatnonzero(end)):
            begin[rows] -= 1
            ids[rows, begin[rows]] = last[rows, end[rows] - 1]
            end[rows] -= self.sizes[last[rows, end[rows] - 1]]
        packed = ids.tobytes()
        return [packed[(row * width + first) * 4:(row + 1) * width * 4] for row, first in enumerate(begin.tolist())]

    def _pieces(self, text: str) -> Iterator[str]:
        """``text`` cut around special tokens and, if long, before words."""
        at = 0
        while at < len(text):
            special = self.special_pattern.match(text, at)
            if special:
                yield special[0]
                at = special.end()
                continue
            found = self.special_pattern.search(text, at)
            upto = found.start() if found else len(text)
            cut = CUT.search(text, at + PIECE_CHARS, upto) if upto - at > PIECE_CHARS else None
            upto = cut.start() if cut else upto
            yield text[at:upto]
            at = upto

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text as little-endian unsigned 32-bit integers.

        The new words of all the texts are learned together.
        """
        rows, pieces = [], []
        for row, text in enumerate(texts.to_pylist()):
            for piece in self._pieces(text):
                rows.append(row)
                pieces.append([piece] if piece in self.special else STRETCHES.findall(piece))
        if len(self.known) > REMEMBERED_STRETCHES:
            # What is still in use moves on from the older ones.
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        known |= {word: np.uint32(i).tobytes() for word, i in self.special.items()}
        new = set().union(*pieces).difference(known)
        known |= {stretch: older[stretch] for stretch in new if stretch in older}
        split = {stretch: WORDS.findall(stretch) for stretch in new.difference(known)}
        words = set().union(*split.values()).difference(known)
        known |= {word: older[word] for word in words if word in older}
        self.learn(words.difference(known))
        known |= {stretch: b"".join([known[word] for word in words]) for stretch, words in split.items() if len(words) > 1}
        out: list[list[bytes]] = [[] for _ in texts]
        for row, stretches in zip(rows, pieces):
            out[row].append(b"".join(map(known.__getitem__, stretches)))
        # Long ones seldom come again.
        for stretch in [*split, *words]:
            if len(stretch) > REMEMBERED_CHARS:
                known.pop(stretch, None)
        return pa.array([b"".join(x) for x in out], pa.binary())


def _apply(coder: type[Decoder], content: str, source: str, target: str, method: str, keep: list[str]):
    """Make the column ``target`` from ``source``, some megabytes at a time, beside the columns to ``keep``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made for each partition, so that an idle worker holds no words.
        change = getattr(coder(json.loads(content)), method)
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(source)).to_numpy(zero_copy_only=False))
            begin = 0
            while begin < len(batch):
                before = sizes[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(sizes, before + BATCH_BYTES, "right")))
                part = batch.slice(begin, end - begin)
                yield pa.record_batch([*map(part.column, keep), change(part.column(source))], names=[*keep, target])
                begin = end
    return run


def read_vocabulary(path: str) -> str:
    """Content of a vocabulary file, which is handed to the tasks with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: the id column and ``tokens``, packed little-endian unsigned
    32-bit ids, as training loaders map them into memory.

    The strings of special tokens in a text become those tokens. A null or empty text has no
    tokens. Other columns are ignored; each input row gives one row, whatever its id.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(_apply(Encoder, vocabulary, "text", "tokens", "encode", ["id"]), f"id {kind}, tokens binary")
    return out.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """Turn ``tokens`` back into text: the id column, ``tokens`` and ``text``. Null counts as no
    tokens; an id outside the vocabulary is an error."""
    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce("tokens", F.lit(b"")).alias("tokens"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(_apply(Decoder, vocabulary, "tokens", "text", "decode", ["id", "tokens"]),
                          f"id {kind}, tokens binary, text string")
    return out.withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts of every document, and digests of its tokens and of the text decoded from
    them. ``vocabulary_path`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = read_vocabulary(path)
    both = decode(encode(read_text_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return both.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                       F.sha2("tokens", 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
