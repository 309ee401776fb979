"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over all pieces reads a text once. At each position its
output links name the pieces that end there, and a Viterbi step keeps the best way
to that position. In unigram models the best way has the highest sum of piece
scores. In merge models (BPE) scores are merge ranks that do not add up. There a
piece may follow another only if merging would have left the two apart, which
one way alone fulfils: the one that merging by rank ends with.
"""

from __future__ import annotations

import functools
import math
import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from strata.llm.tables import read_table

SPACE = "▁"
#: No piece has a space mark after another character, so these units are encoded one by one.
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LATIN = "A-Za-zÀ-ɏḀ-ỿ"
#: Smaller units, for models without pieces that join Latin letters to anything else.
SHORT_UNIT = re.compile(f"{SPACE}*[{LATIN}]+|{SPACE}*[^{SPACE}{LATIN}]+|{SPACE}+")
#: Units a worker remembers before it starts afresh, and the longest that is worth it.
REMEMBERED_UNITS = 500_000
LONGEST_REMEMBERED = 64
UNKNOWN_PENALTY = 10.0


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbers and values of a protocol buffer's fields."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield field, message[at : at + size]
            at += size


def is_merge_model(model: bytes) -> bool:
    """Whether a model file names merging (BPE, 2) as its type; unigram models (1) are the default."""
    settings = b"".join(value for field, value in _fields(model) if field == 2)
    kind = dict(_fields(settings)).get(3, 1)
    if kind not in (1, 2):
        raise ValueError("only unigram and merge models are supported")
    return kind == 2


class _Units(dict):
    """The ids of every short unit met so far."""

    def __init__(self, segment: Callable[[str], bytes]):
        super().__init__()
        self.segment = segment

    def __missing__(self, unit: str) -> bytes:
        ids = self.segment(unit)
        if len(unit) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_UNITS:
                self.clear()
            self[unit] = ids
        return ids


class Pieces:
    """The pieces of a unigram or merge (BPE) model file."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.model.vocab_size())
        self.names = [self.model.id_to_piece(i) for i in every]
        self.bytes = {int(self.names[i][3:5], 16): i for i in every if self.model.is_byte(i)}
        self.contents = [b"" if self.model.is_control(i) else self.names[i].replace(SPACE, " ").encode() for i in every]
        for value, i in self.bytes.items():
            self.contents[i] = bytes([value])
        plain = [i for i in every if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))]
        if any(SPACE in self.names[i].lstrip(SPACE) for i in plain):
            raise ValueError("pieces that reach over a space are not supported")
        self.scores = {i: self.model.get_score(i) for i in plain}
        self.unknown_score = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.merges = is_merge_model(model)
        self.automaton = ahocorasick.Automaton()
        if self.merges:
            self._undo_merges(plain)
            plain = [i for i in plain if self.names[i] in self.lefts]
        # The automaton looks through a node's branches one by one, so single characters are kept out of its root.
        self.characters = {self.names[i]: i for i in plain if len(self.names[i]) == 1}
        for i in plain:
            if len(self.names[i]) > 1:
                self.automaton.add_word(self.names[i], (len(self.names[i]), i))
        self.automaton.make_automaton()
        self.apart = functools.lru_cache(maxsize=1_000_000)(lambda a, b: self._apart(self.names[a], self.names[b]))
        self.unit = SHORT_UNIT if all(SHORT_UNIT.fullmatch(self.names[i]) for i in plain) else UNIT
        self.known = _Units(self._segment)

    def _undo_merges(self, plain: list[int]) -> None:
        """For each piece, the parts at its left and right edge while it was being merged.

        ``lefts`` and ``rights`` list (part, rank at which it was made, rank of
        the merge that used it up), from the piece itself inwards.
        """
        self.rank: dict[str, float] = {}
        self.lefts: dict[str, list[tuple[str, float, float]]] = {}
        self.rights: dict[str, list[tuple[str, float, float]]] = {}
        for i in sorted(plain, key=lambda i: (len(self.names[i]) > 1, -self.scores[i], len(self.names[i]))):
            name, rank = self.names[i], -self.scores[i] if len(self.names[i]) > 1 else -math.inf
            cut = next((k for k in range(len(name) - 1, 0, -1) if self._apart(name[:k], name[k:])), None)
            if len(name) > 1 and cut is None:
                continue  # no order of merges makes this piece
            self.lefts[name] = [(name, rank, math.inf)]
            self.rights[name] = [(name, rank, math.inf)]
            if cut:
                for edges, part in ((self.lefts, name[:cut]), (self.rights, name[cut:])):
                    (_, made, _), *inner = edges[part]
                    edges[name] += [(part, made, rank), *inner]
            if len(name) > 1:
                self.rank[name] = rank

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` as they are when they stand side by side."""
        if left not in self.rights or right not in self.lefts:
            return False
        for a, a_made, a_used in self.rights[left]:
            for b, b_made, b_used in self.lefts[right]:
                if max(a_made, b_made) <= min(a_used, b_used):
                    rank = self.rank.get(a + b)
                    # Of equal ranks the leftmost merge comes first.
                    if rank is not None and rank < a_used and rank <= b_used:
                        return False
        return True

    def _segment(self, unit: str) -> bytes:
        """The ids of one unit, as 32-bit numbers."""
        before, piece = self._merged_way(unit) if self.merges else self._best_way(unit)
        ids, end = [], len(unit)
        while end:
            start = before[end]
            if piece[end] >= 0:
                ids.append(piece[end])
            elif self.bytes:
                ids += [self.bytes[b] for b in reversed(unit[start:end].encode())]
            else:
                ids.append(self.model.unk_id())
            end = start
        return struct.pack(f"={len(ids)}i", *reversed(ids))

    def _merged_way(self, unit: str) -> tuple[list[int], list[int]]:
        """For each position of a merge model: where the piece that ends there begins, and which it is."""
        characters, apart = self.characters, self.apart
        piece = [-1, *(characters.get(character, -1) for character in unit)]
        before, found = list(range(-1, len(unit))), -1
        for last, (length, i) in self.automaton.iter(unit):
            if last != found:
                start = last + 1 - length
                if piece[start] < 0 or apart(piece[start], i):
                    piece[last + 1], before[last + 1], found = i, start, last
        return before, piece

    def _best_way(self, unit: str) -> tuple[list[int], list[int]]:
        """The same for a unigram model, by the highest sum of scores."""
        size, scores = len(unit), self.scores
        best, before, piece = [-math.inf] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
        best[0], settled = 0.0, 0

        def settle(until: int) -> None:
            """Try the single character that ends at each position, known or not."""
            for end in range(settled + 1, until + 1):
                i = self.characters.get(unit[end - 1], -1)
                score = best[end - 1] + (scores[i] if i >= 0 else self.unknown_score)
                if score > best[end]:
                    best[end], before[end], piece[end] = score, end - 1, i

        for last, (length, i) in self.automaton.iter(unit):
            if settled < last:
                settle(last)
                settled = last
            start = last + 1 - length
            if best[start] + scores[i] > best[last + 1]:
                best[last + 1], before[last + 1], piece[last + 1] = best[start] + scores[i], start, i
        settle(size)
        return before, piece

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. Without byte pieces, a run of unknown characters has one id."""
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, self.unit.findall(self.model.normalize(text)))), np.int32)
        if self.bytes or not len(ids):
            return ids
        unknown = ids == self.model.unk_id()
        return ids[~unknown | ~np.concatenate([[False], unknown[:-1]])]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the ids, without the space that encoding puts first.

        Bytes that are not valid UTF-8 become replacement characters; control
        pieces are left out.
        """
        return b"".join(map(self.contents.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=2)
def load(model: bytes) -> Pieces:
    """The worker's pieces for a model file's content, kept between tasks."""
    return Pieces(model)


def encode_pieces(df: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row: id, ``piece_ids``, and ``round_trip``: whether decoding gives the text back.

    Whole texts are encoded, without begin or end pieces. A null or empty text
    has no pieces. A text may fail the round trip where the model normalises
    it or where it holds the space mark itself. Null ids and repeated rows are
    returned as they are; other columns are ignored. Nothing is shuffled.
    """
    shared = df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())  # its size is fixed

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(shared.value)
        for batch in batches:
            ids, same = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                ids.append(pieces.encode(text))
                same.append(pieces.decode(ids[-1]) == text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(same)], names=["id", "piece_ids", "round_trip"])

    schema = StructType(
        [
            StructField("id", df.schema[id_column].dataType),
            StructField("piece_ids", ArrayType(IntegerType())),
            StructField("round_trip", BooleanType()),
        ]
    )
    rows = df.select(df[id_column].alias("id"), df[text_column].cast("string").alias("text"))
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def decode_pieces(df: DataFrame, model_path: str, id_column: str = "doc_id", ids_column: str = "piece_ids") -> DataFrame:
    """For every row: id and ``text``, decoded from piece ids. Null ids give a null text."""
    shared = df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(shared.value)
        for batch in batches:
            texts = [None if ids is None else pieces.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    rows = df.select(df[id_column].alias("id"), df[ids_column].alias("ids"))
    schema = StructType([StructField("id", df.schema[id_column].dataType)]).add("text", "string")
    return rows.mapInArrow(decode, schema).withColumnRenamed("id", id_column)


def document_pieces(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids and whether they decode to its text."""
    return encode_pieces(read_table(spark, base, "documents"), model_path or default_path())


def default_path() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
