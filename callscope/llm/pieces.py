"""SentencePiece encoding and decoding of whole texts.

Words carry their leading space mark and no piece crosses from a word into the next mark, so a
text's ids are those of its words in turn. Each task sorts the distinct words it has not met yet,
which is a depth-first walk of their trie, and runs the forward pass of the segmentation: a word
takes over the forward states of the prefix it shares with the word before it.

For unigram models a forward state is the best score of the prefix and its last piece (Viterbi).
Byte-pair models have no additive score. There the state is the last piece of the prefix's own
encoding: the one piece that ends there and that merging leaves apart from the piece before it.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: What a Python worker remembers before it starts afresh: bytes of words and their ids, and pairs of pieces.
REMEMBERED_BYTES = 100_000_000
REMEMBERED_PAIRS = 1_000_000
#: Characters of text that a task splits into words at once.
SLICE_CHARS = 1_000_000
#: Stands for a character without a piece where the last piece of a prefix is noted.
NO_PIECE = -1


class Pieces:
    """Vocabulary of a SentencePiece model file and its segmentation of single words.

    The forward state of a word's prefix is the id of its last piece, and in unigram models its best
    score. A word's ids are read back from its end, so a state stays small however long the word.
    """

    def __init__(self, model: bytes, unigram: bool = False):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.text = [library.id_to_piece(i) for i in range(size)]
        self.unknown = library.unk_id()
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.text) if library.is_byte(i)}
        special = {i for i in range(size) if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        self.score = {p: library.get_score(i) for i, p in enumerate(self.text) if i not in special}
        self.codes = {p: i for i, p in enumerate(self.text) if i not in special}
        self.sizes = [len(p) for p in self.text]
        self.longest = max(map(len, self.codes), default=1)
        self.unigram = unigram
        self.worst = min(self.score.values(), default=0.0) - 10.0
        self.normalize = library.normalize
        self.after: dict[int, dict[int, bool]] = defaultdict(dict)
        self.pairs = 0
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self.plain = [b"" if i in special else p.replace(MARK, " ").encode() for i, p in enumerate(self.text)]
        for byte, i in self.bytes.items():
            self.plain[i] = bytes([byte])
        if self.unknown >= 0:
            self.plain[self.unknown] = " ⁇ ".encode()

    def merged(self, word: str) -> list[str]:
        """Pieces of ``word`` by merging, again and again, the neighbours that form the best piece."""
        parts, score = list(word), self.score.get
        scores = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -np.inf:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], -np.inf)
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
        return parts

    def fits(self, before: int, piece: int) -> bool:
        """Whether merging leaves ``piece`` whole and apart from the piece before it, if any."""
        self.pairs += 1
        parts = [self.text[i] for i in (before, piece) if i != NO_PIECE]
        return self.merged("".join(parts)) == parts

    def merge_on(self, word: str, last: list[int], scores: list[float]) -> None:
        """Note the last piece of each further prefix of ``word`` in a byte-pair model: the one piece that fits."""
        codes, after, longest = self.codes.get, self.after, self.longest
        for end in range(len(last), len(word) + 1):
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                piece = codes(word[start:end])
                if piece is not None:
                    before = last[start]
                    fits = after[before].get(piece)
                    if fits is None:
                        fits = after[before][piece] = self.fits(before, piece)
                    if fits:
                        last.append(piece)
                        break
            else:
                last.append(NO_PIECE)

    def score_on(self, word: str, last: list[int], scores: list[float]) -> None:
        """Note the last piece and the score of the best segmentation of each further prefix of ``word``
        in a unigram model."""
        for end in range(len(last), len(word) + 1):
            found = [(scores[start] + self.score[piece], self.codes[piece])
                     for start in range(max(0, end - self.longest), end) if (piece := word[start:end]) in self.codes]
            if word[end - 1] not in self.codes:
                found.append((scores[end - 1] + self.worst, NO_PIECE))
            score, piece = max(found)
            scores.append(score)
            last.append(piece)

    def read_back(self, word: str, last: list[int]) -> bytes:
        """The ids of ``word`` as packed 32-bit integers. A character without a piece gives its bytes,
        or else one unknown id for all such characters in a row."""
        ids, end, sizes = [], len(word), self.sizes
        while end:
            piece = last[end]
            if piece != NO_PIECE:
                ids.append(piece)
                end -= sizes[piece]
                continue
            end -= 1
            if self.bytes:
                ids.extend(self.bytes[b] for b in reversed(word[end].encode()))
            elif not end or last[end] != NO_PIECE:
                ids.append(self.unknown)
        return array("i", ids[::-1]).tobytes()

    def encode_words(self, words: Iterable[str], mark: str = MARK) -> Iterator[tuple[str, bytes]]:
        """Each of the distinct words with the ids that it has after ``mark``, as packed 32-bit integers."""
        go_on = self.score_on if self.unigram else self.merge_on
        before, last, scores = "", [NO_PIECE], [0.0]
        for unmarked in sorted(words):
            word, shared = mark + unmarked, 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], scores[shared + 1:]
            go_on(word, last, scores)
            before = word
            yield unmarked, self.read_back(word, last)

    @staticmethod
    def split(text: str) -> tuple[str, list[str]]:
        """What comes before the first mark, and all words less the one mark each begins with."""
        if MARK * 2 not in text:
            start, *words = text.split(MARK)
            return start, words
        start = text[:text.index(MARK)]
        return start, [word[1:] for word in WORDS.findall(text[len(start):])]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as packed 32-bit integers."""
        split = [self.split(text) for text in map(self.normalize, texts)]
        if self.known_bytes > REMEMBERED_BYTES:
            self.known, self.known_bytes = {}, 0
        if self.pairs > REMEMBERED_PAIRS:
            self.after, self.pairs = defaultdict(dict), 0
        for word, ids in self.encode_words(set().union(*(words for _, words in split)) - self.known.keys()):
            self.known[word] = ids
            self.known_bytes += len(word) + len(ids) + 200
        for start, words in split:
            first = b"".join(ids for _, ids in self.encode_words([start] if start else [], ""))
            yield first + b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        """The text of ids. Ids outside the vocabulary raise IndexError."""
        return b"".join(map(self.plain.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _pieces(model: bytes, unigram: bool) -> Pieces:
    """One vocabulary per Python worker, with what it has learned from earlier tasks."""
    return Pieces(model, unigram)


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size > SLICE_CHARS:
            yield held
            held, size = [], 0
    yield held


def read_model(path: str) -> bytes:
    """A model file's content, read once by the driver and sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def packed_lists(ids: list[bytes]) -> pa.ListArray:
    """Lists of packed 32-bit integers as an array<int>."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def encode(text: Column, model: bytes, unigram: bool = False) -> Column:
    """Piece ids of a text as array<int>, equal to the library's encoding without added ids.

    ``unigram`` names the model's kind: False for byte-pair models, True for unigram ones. NULL
    and empty texts give an empty array; texts are never cut, however long.
    """
    def run(texts: pa.Array) -> pa.Array:
        pieces = _pieces(model, unigram)
        return packed_lists([x for part in _slices(texts) for x in pieces.encode(part)])
    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of piece ids: bytes are joined, marks become spaces and the added first space goes.
    NULL ids give NULL, an empty array an empty text."""
    def run(lists: pa.Array) -> pa.Array:
        pieces = _pieces(model, False)
        ends, values = lists.offsets.to_pylist(), lists.values.to_numpy(zero_copy_only=False)
        found = (pieces.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:]))
        return pa.array([text if there else None for text, there in zip(found, lists.is_valid().to_pylist())],
                        pa.string())
    return F.arrow_udf(run, "string")(ids)


def encode_and_decode(text: Column, model: bytes, unigram: bool = False) -> Column:
    """The piece ids of a text and the text restored from them, as struct<ids: array<int>, text: string>.

    One call, because Spark would encode again for a ``decode`` of ``encode``'s result. NULL counts as empty.
    """
    def run(texts: pa.Array) -> pa.Array:
        pieces = _pieces(model, unigram)
        ids, restored = [], []
        for part in _slices(texts):
            for packed in pieces.encode(part):
                ids.append(packed)
                restored.append(pieces.decode(np.frombuffer(packed, np.int32).tolist()))
        return pa.StructArray.from_arrays([packed_lists(ids), pa.array(restored, pa.string())], ["ids", "text"])
    return F.arrow_udf(run, "ids array<int>, text string")(text)
