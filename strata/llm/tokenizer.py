"""Token ids of whole texts, as the tokenizers library gives them."""

from __future__ import annotations

import functools
import os
import re
import struct
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Words whose ids a worker remembers before it starts afresh, and the longest that is worth it, in bytes.
REMEMBERED_WORDS = 900_000
LONGEST_REMEMBERED = 64
#: ASCII letters and the marks after them. Apostrophes are left out, as they begin endings such as 's.
PLAIN_WORD = re.compile(rb"([A-Za-z]+)([^A-Za-z'\x80-\xff]*)")


def default_path() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def share(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text for every task. Its size is fixed; no table adds to it."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class _Words(dict):
    """The ids of every short word met so far, as little-endian unsigned 32-bit numbers.

    A word of ASCII letters, with or without marks after it, is lower-cased and
    merged right away: the tokenizer's own normalising and splitting would
    do no more, at several times the cost. All other words take the whole way.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > LONGEST_REMEMBERED:
            return whole_ids(self.tokenizer, word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.letters.clear()
        if plain := PLAIN_WORD.fullmatch(word):
            letters, marks = plain[1].lower(), plain[2]
            ids = self.letters.get(letters)
            if ids is None:
                ids = self.letters[letters] = _packed([token.id for token in self.model.tokenize(letters.decode())])
            if marks:
                ids += self[marks]
        else:
            ids = whole_ids(self.tokenizer, word)
        self[word] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def whole_ids(tokenizer: Tokenizer, text: bytes) -> bytes:
    """The tokenizer's ids of a whole UTF-8 text."""
    return _packed(tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids)


class Encoder:
    """Encodes texts, without added special tokens, truncation or padding.

    With ``by_word`` texts are cut at ASCII white space and each distinct word
    is encoded once. That gives the library's own ids for tokenizers that drop
    white space, lower-case, and part letters from the marks after them before
    they merge, such as ``word_bpe_49k.json``. Others need ``by_word=False``.
    """

    def __init__(self, spec: str, by_word: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = by_word
        self.words = _Words(self.tokenizer)

    def ids(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit numbers."""
        if not self.by_word:
            return whole_ids(self.tokenizer, text)
        return b"".join(map(self.words.__getitem__, text.split()))


@functools.lru_cache(maxsize=2)
def encoder(spec: str, by_word: bool = True) -> Encoder:
    """The worker's encoder for a tokenizer file's text, kept between tasks."""
    return Encoder(spec, by_word)
