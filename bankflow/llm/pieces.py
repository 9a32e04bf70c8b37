"""Encoding texts with a SentencePiece vocabulary, and decoding them."""

from __future__ import annotations

import hashlib
import math
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from bankflow.llm.arrow_text import map_texts, slices

MARK = "▁"  # stands for a space, and for the start of the text
LITERAL = "\n" + MARK  # the word for a real "▁" in a text; no other word holds a line break and more
_WORDS = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
#: Distinct words whose pieces a task remembers.
MEMORY = 500_000
#: Characters of a word up to which the next word can go on from it.
SHARED = 64


@dataclass
class Vocabulary:
    """Pieces with scores, and one piece per byte for what no piece covers."""

    key: str
    scores: dict[str, tuple[float, int]]
    byte_ids: list[int]
    piece_bytes: dict[int, bytes]
    byte_score: float
    seen: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.children: dict[str, dict] = {}
        for piece, found in self.scores.items():
            node = self.children
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = found

    def __reduce__(self):
        return _in_this_process, (self.key, self.scores, self.byte_ids, self.piece_bytes, self.byte_score)


_loaded: dict[str, Vocabulary] = {}


def _in_this_process(key: str, *parts) -> Vocabulary:
    """The vocabulary with this key; tasks of one worker share it."""
    if key not in _loaded:
        _loaded[key] = Vocabulary(key, *parts)
    return _loaded[key]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file with byte pieces.

    A merge-based model scores a piece by minus its rank, which is no log-probability.
    Its ranks are turned into Zipf's law, log(1 / rank).  Scores of a unigram model are
    kept.  Pieces that reach across the start of a word or a line can't be used.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte pieces, so not every text could be read back")
    normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ranks = all(model.get_score(i).is_integer() for i in normal)
    scores = {}
    for rank, i in enumerate(normal):
        piece = model.id_to_piece(i)
        if _WORDS.fullmatch(piece):
            scores[piece] = (-math.log(rank + 2) if ranks else model.get_score(i), i)
    if MARK not in scores:
        raise ValueError(f"{path} has no piece for a space")
    piece_bytes = {i: p.replace(MARK, " ").encode() for p, (_, i) in scores.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
    key = hashlib.sha256(repr(sorted(scores.items())).encode()).hexdigest()
    return Vocabulary(key, scores, byte_ids, piece_bytes, min(s for s, _ in scores.values()) - 10)


def encode_words(words: Iterable[str], vocabulary: Vocabulary) -> dict[str, array]:
    """The pieces of each word with the highest sum of scores.

    The sorted words are a trie walked depth first.  ``best`` holds the best score of
    every prefix of the current word, ``open_`` the vocabulary nodes that can still grow
    there.  Both depend on the prefix alone, so the next word starts behind the prefix
    that it shares with this one.  Nodes are kept for the first ``SHARED`` characters only:
    text without spaces is one long word, which then takes about 20 bytes a character.
    """
    best, starts, pieces, open_ = array("d", [0.0]), array("i", [0]), array("i", [0]), [[(0, vocabulary.children)]]
    found, last = {}, ""
    for word in sorted(words):
        keep = 0
        for a, b in zip(last, word[:SHARED]):
            if a != b:
                break
            keep += 1
        del best[keep + 1 :], starts[keep + 1 :], pieces[keep + 1 :], open_[keep + 1 :]
        growing = open_[keep]
        for end, char in enumerate(islice(word, keep, None), keep + 1):
            grown, score, start_, piece_ = [], best[end - 1] + vocabulary.byte_score * len(char.encode()), end - 1, -1
            for start, node in growing:
                node = node.get(char)
                if node is not None:
                    grown.append((start, node))
                    piece = node.get("")
                    if piece and best[start] + piece[0] > score:
                        score, start_, piece_ = best[start] + piece[0], start, piece[1]
            grown.append((end, vocabulary.children))
            growing = grown
            best.append(score)
            starts.append(start_)
            pieces.append(piece_)
            if end <= SHARED:
                open_.append(growing)
        ids, end = array("i"), len(word)
        while end:
            start, piece = starts[end], pieces[end]
            ids.extend([piece] if piece >= 0 else [vocabulary.byte_ids[b] for b in reversed(word[start].encode())])
            end = start
        found[word] = ids[::-1]
        last = word
    return found


def encode_texts(texts: list[str | None], vocabulary: Vocabulary) -> list[np.ndarray]:
    """The piece ids of every text; none for null or empty text."""
    split = [_split(t) if t else [] for t in texts]
    vocabulary.seen[LITERAL] = np.array([vocabulary.byte_ids[b] for b in MARK.encode()], np.int32).tobytes()
    new = {w for words in split for w in words if w not in vocabulary.seen}
    if len(vocabulary.seen) + len(new) > MEMORY:
        vocabulary.seen = {LITERAL: vocabulary.seen[LITERAL]}
        new = {w for words in split for w in words if w != LITERAL}
    vocabulary.seen.update((w, ids.tobytes()) for w, ids in encode_words(new, vocabulary).items())
    seen = vocabulary.seen
    return [np.frombuffer(b"".join(map(seen.__getitem__, words)), np.int32) for words in split]


def _split(text: str) -> list[str]:
    """The words of a text, each with the spaces before it."""
    first, *others = text.split(MARK)
    words = _WORDS.findall(MARK + first.replace(" ", MARK))
    for part in others:
        words += [LITERAL, *_WORDS.findall(part.replace(" ", MARK))]
    return words


def decode_lists(token_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The texts that were encoded; empty for null."""
    ids = np.array(sorted(vocabulary.piece_bytes))
    sizes, begins = np.zeros(ids[-1] + 1, np.int64), np.zeros(ids[-1] + 1, np.int64)
    sizes[ids] = [len(vocabulary.piece_bytes[i]) for i in ids.tolist()]
    begins[ids] = np.cumsum(sizes[ids]) - sizes[ids]
    letters = np.frombuffer(b"".join(vocabulary.piece_bytes[i] for i in ids.tolist()), np.uint8)
    flat, counts = token_ids.flatten().to_numpy(), pc.fill_null(pc.list_value_length(token_ids), 0).to_numpy(zero_copy_only=False)
    size = sizes[flat]
    ends = np.append(0, np.cumsum(size))
    data = letters[np.repeat(begins[flat] - ends[:-1], size) + np.arange(ends[-1])]
    texts = ends[np.append(0, np.cumsum(counts))]
    # The space that marks the start of each text isn't part of it.
    kept = np.ones(len(data), bool)
    kept[texts[:-1][counts > 0]] = False
    offsets = (texts - np.append(0, np.cumsum(counts > 0))).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data[kept])]).cast(pa.string())


Batches = Iterator[pa.RecordBatch]


def _encoded(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in slices(batches):
        ids = encode_texts(batch.column("text").to_pylist(), vocabulary)
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        yield batch.append_column("token_ids", pa.ListArray.from_arrays(ends, np.concatenate(ids)))
    vocabulary.seen.clear()


def _decoded(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in slices(batches, "token_ids", 1 << 18):
        yield batch.append_column("decoded", decode_lists(batch.column("token_ids"), vocabulary))


IDS, DECODED = StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` to the rows of ``docs``, from ``text``.

    Each task splits its texts into words and encodes each distinct word once.  Null and
    empty texts have no tokens.  A ``token_ids`` column that exists is replaced.
    """
    docs = docs.drop("token_ids")
    return map_texts(docs, lambda batches: _encoded(batches, vocabulary), StructType([*docs.schema.fields, IDS]))


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``; no or null ids give an empty text."""
    tokens = tokens.drop("decoded")
    return map_texts(tokens, lambda batches: _decoded(batches, vocabulary), StructType([*tokens.schema.fields, DECODED]))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """:func:`encode` and :func:`decode` in one pass over the texts."""
    docs = docs.drop("token_ids", "decoded")
    return map_texts(docs, lambda batches: _decoded(_encoded(batches, vocabulary), vocabulary), StructType([*docs.schema.fields, IDS, DECODED]))
