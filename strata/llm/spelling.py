"""Groups of spelling variants: rare words one letter away from a much more frequent one.

Every word has a vector of letter counts. One inserted, deleted or replaced
letter raises at most one count and lowers at most one, so near words lie close
together in a trie whose levels are the counts of one letter group after the
other. A depth-first search through the trie may spend one surplus and one
deficit; the words in the leaves that it reaches are compared letter by letter.

The trie is dealt out by its first levels. A word is stored in its own branch
and searched for in every branch that the budget can reach, so no task needs
the whole vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored

#: Maximal runs of letters are words. All of them fit in one byte of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A word is a variant of a near word at least this many times as frequent.
RATIO = 5
#: Letters fall into 32 groups by their last five bits: those of ASCII each have one of their own.
GROUPS = 32
#: Order of the groups in the trie: common letters first, as they tell most words apart.
LEVELS = [ord(c) % GROUPS for c in "etaoinsrhldcumfpgwybvkxjqz"]
LEVELS += [g for g in range(GROUPS) if g not in LEVELS]
#: Levels that name the branch a word is dealt to.
BRANCH_LEVELS = 5
#: A pair of nodes with no more pairs of words than this is a leaf.
LEAF_PAIRS = 2048
#: Pairs of words compared at once, and distinct words counted at once, to bound memory.
COMPARED_AT_ONCE = 1 << 20
COUNTED_LETTERS = 1 << 24
#: Letters at either end of two words that are compared before the whole words are.
COMPARED_LETTERS = 32
WORDS = "word string, n long"
PAIRS = "word string, near string, near_n long"


def word_counts(df: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, for every word of the texts that is long and frequent enough.

    Only A-Z are lower-cased. Null and empty texts have no words.
    """
    pattern = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, letters = Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                before = len(counts)
                counts.update(pattern.findall(text.as_py().lower().decode("utf-8", "replace")))
                letters += 16 * (len(counts) - before) + len(text.as_py()) // 64
                if letters > COUNTED_LETTERS:
                    yield _table(counts)
                    counts, letters = Counter(), 0
        yield _table(counts)

    def _table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    texts = df.select(F.coalesce(df[text_column].cast("string").cast("binary"), F.lit(b"")).alias("text"))
    return texts.mapInArrow(count, WORDS).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_vectors(words: list[bytes]) -> np.ndarray:
    """The letter counts of Latin-1 words, one row for each word and one column for each level of the trie."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64) % GROUPS
    cells = np.repeat(np.arange(len(words)), lengths) * GROUPS + letters
    return np.bincount(cells, minlength=len(words) * GROUPS).reshape(-1, GROUPS)[:, LEVELS]


def _branch(counts: np.ndarray) -> np.ndarray:
    """A number for each row of counts. Branches that share one by chance are searched together."""
    number = np.zeros(len(counts), np.uint64)
    for column in counts.T:
        number = number * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64) + np.uint64(1)
    return number.view(np.int64)


def _reachable_branches(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and branches in which a search may end that spends a surplus first, then a deficit."""
    top, rows = vectors[:, :BRANCH_LEVELS].copy(), np.arange(len(vectors))
    yield rows, _branch(top)
    for more in range(BRANCH_LEVELS):
        top[:, more] += 1
        yield rows, _branch(top)
        for less in range(more + 1, BRANCH_LEVELS):
            some = top[:, less] > 0
            top[:, less] -= 1
            yield rows[some], _branch(top[some])
            top[:, less] += 1
        top[:, more] -= 1


def differ_by_one_letter(a: bytes, b: bytes) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


class _Branch:
    """Words in trie order, with what the comparison of two words needs."""

    def __init__(self, words: list[bytes], counts: np.ndarray):
        vectors = letter_vectors(words)
        order = np.lexsort(vectors.T[::-1])
        self.vectors, self.counts = vectors[order], counts[order]
        self.words = [words[i] for i in order.tolist()]
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))[order]
        self.forwards = np.array(self.words, f"S{COMPARED_LETTERS}")
        self.backwards = np.array([w[::-1] for w in self.words], f"S{COMPARED_LETTERS}")
        self.start, self.end = (w.astype("S8").view("<u8") for w in (self.forwards, self.backwards))

    def children(self, level: int, start: int, end: int) -> dict[int, tuple[int, int]]:
        """The ranges of words below a node, by their count at ``level``."""
        column = self.vectors[start:end, level]
        borders = np.flatnonzero(column[1:] != column[:-1]) + 1
        edges = [0, *borders.tolist(), end - start]
        return {int(column[a]): (start + a, start + b) for a, b in zip(edges, edges[1:])}


def _leaves(seekers: _Branch, members: _Branch) -> Iterator[tuple[int, int, int, int]]:
    """Ranges of seekers and members whose letter counts differ by at most a surplus and then a deficit."""
    stack = [(0, 0, len(seekers.words), 0, len(members.words), 0)]
    while stack:
        level, a, b, c, d, spent = stack.pop()
        if level == GROUPS or (b - a) * (d - c) <= LEAF_PAIRS:
            yield a, b, c, d
            continue
        below = members.children(level, c, d)
        for count, (start, end) in seekers.children(level, a, b).items():
            if count in below:
                stack.append((level + 1, start, end, *below[count], spent))
            change = (1, -1)[spent] if spent < 2 else 0
            if change and count + change in below:
                stack.append((level + 1, start, end, *below[count + change], spent + 1))


def _near_pairs(seekers: _Branch, members: _Branch) -> Iterator[tuple[int, int]]:
    """Seekers and members that differ by one letter; of two words, the one earlier in the trie is the seeker."""
    left, right, size = [], [], 0
    for a, b, c, d in _leaves(seekers, members):
        for start in range(a, b, max(1, COMPARED_AT_ONCE // (d - c))):  # a full leaf may hold many anagrams
            end = min(b, start + max(1, COMPARED_AT_ONCE // (d - c)))
            left.append(np.repeat(np.arange(start, end), d - c))
            right.append(np.tile(np.arange(c, d), end - start))
            size += len(left[-1])
            if size >= COMPARED_AT_ONCE:
                yield from _compared(seekers, members, np.concatenate(left), np.concatenate(right))
                left, right, size = [], [], 0
    if size:
        yield from _compared(seekers, members, np.concatenate(left), np.concatenate(right))


def _shared(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """How many letters each pair of words shares at the start; all of them if no difference is in sight."""
    differs = (ours.view(np.uint8) != theirs.view(np.uint8)).reshape(-1, COMPARED_LETTERS)
    first = differs.argmax(axis=1)
    return np.where(differs[np.arange(len(first)), first], first, np.iinfo(np.int32).max)


def _compared(seekers: _Branch, members: _Branch, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[int, int]]:
    # One changed letter leaves half of the others as they were, at the start or at the end.
    half = int(min(seekers.lengths.min(), members.lengths.min())) // 2
    mask = np.uint64((1 << 8 * min(half, 8)) - 1)
    alike = ((seekers.start[i] ^ members.start[j]) & mask == 0) | ((seekers.end[i] ^ members.end[j]) & mask == 0)
    alike &= np.abs(seekers.lengths[i] - members.lengths[j]) <= 1
    i, j = i[alike], j[alike]
    shared = _shared(seekers.forwards[i], members.forwards[j]) + _shared(seekers.backwards[i], members.backwards[j])
    close = shared >= np.maximum(seekers.lengths[i], members.lengths[j]) - 1
    for x, y in zip(i[close].tolist(), j[close].tolist()):
        a, b = seekers.words[x], members.words[y]
        if differ_by_one_letter(a, b) and (seekers.vectors[x].tolist(), a) < (members.vectors[y].tolist(), b):
            yield x, y


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of ``words`` (columns ``word``, ``n``) that differ by one letter.

    The columns are ``word``, ``near`` and ``near_n``. Words are distinct and made of :data:`LETTERS`.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = letter_vectors([w.as_py().encode("latin-1") for w in batch.column(0)])
            yield _dealt(batch, np.arange(len(batch)), _branch(vectors[:, :BRANCH_LEVELS]), False)
            for rows, branches in _reachable_branches(vectors):
                yield _dealt(batch, rows, branches, True)

    def _dealt(batch: pa.RecordBatch, rows: np.ndarray, branches: np.ndarray, seeks: bool) -> pa.RecordBatch:
        taken = batch.take(pa.array(rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(branches), pa.array(np.full(len(rows), seeks)), *taken.columns], names=["branch", "seeks", "word", "n"]
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, members = None, [], None
        for batch in batches:
            branches = batch.column(0).to_numpy()
            seeks = batch.column(1).to_numpy(zero_copy_only=False)
            borders = np.flatnonzero((branches[1:] != branches[:-1]) | (seeks[1:] != seeks[:-1])) + 1
            edges = [0, *borders.tolist(), len(batch)] if len(batch) else []
            for a, b in zip(edges, edges[1:]):
                part = batch.slice(a, b - a)
                if branches[a] != at:
                    at, waiting, members = branches[a], [], None
                if not seeks[a]:
                    waiting.append(part)
                    continue
                if members is None and waiting:
                    members = _loaded(waiting)
                if members is not None:
                    yield _found(_loaded([part]), members)

    def _loaded(parts: list[pa.RecordBatch]) -> _Branch:
        words = [w.as_py().encode("latin-1") for part in parts for w in part.column(2)]
        return _Branch(words, np.concatenate([part.column(3).to_numpy() for part in parts]))

    def _found(seekers: _Branch, members: _Branch) -> pa.RecordBatch:
        word, near, count = [], [], []
        for x, y in _near_pairs(seekers, members):
            a, b = seekers.words[x].decode("latin-1"), members.words[y].decode("latin-1")
            word += (a, b)
            near += (b, a)
            count += (members.counts[y], seekers.counts[x])
        return pa.RecordBatch.from_arrays(
            [pa.array(word, pa.string()), pa.array(near, pa.string()), pa.array(count, pa.int64())], names=["word", "near", "near_n"]
        )

    dealt = words.select("word", "n").mapInArrow(deal, "branch long, seeks boolean, word string, n long")
    in_branches = dealt.repartition("branch").sortWithinPartitions("branch", "seeks")
    return in_branches.mapInArrow(search, PAIRS)


def _roots(forms: DataFrame) -> DataFrame:
    """``variant`` and ``root``, the last word that following ``form`` leads to, for each ``word`` with a form.

    Each form is several times as frequent as its word, so the ways are short
    and never closed. Every step doubles how far they have been followed.
    """
    ways = stored(forms.select(F.col("word").alias("variant"), F.col("form").alias("root")), "ways")
    while True:
        onward = ways.select(F.col("variant").alias("stop"), F.col("root").alias("next"))
        joined = ways.join(onward, F.col("root") == F.col("stop"), "left")
        if joined.where("next IS NOT NULL").isEmpty():
            return ways
        ways = stored(joined.select("variant", F.coalesce("next", "root").alias("root")), "ways")


def spelling_variants(
    df: DataFrame,
    text_column: str = "text",
    least_letters: int = LEAST_LETTERS,
    least_count: int = LEAST_COUNT,
    ratio: int = RATIO,
) -> DataFrame:
    """The words of all texts, each with the more frequent word that it is a variant of.

    One row for every word with at least ``least_letters`` letters and
    ``least_count`` occurrences ``n``. ``n_near`` counts the words that differ
    from it by one letter. ``form`` is the most frequent of them (of equals,
    the first in code-point order) if it occurs at least ``ratio`` times as
    often, else null, and ``form_n`` its occurrences. ``root`` is the last word
    reached by following forms, the word itself where it has none. Null texts
    have no words, repeated rows count again, other columns are ignored, and
    an empty table gives no rows.
    """
    if least_letters < 2 or ratio < 2:
        raise ValueError("least_letters and ratio must be 2 or more")
    words = stored(word_counts(df, text_column, least_letters, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("falling"), "near"))
    near = near_words(words).groupBy(F.col("word").alias("of")).agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    variant = -F.col("best.falling") >= ratio * F.col("n")
    judged = stored(
        words.join(near, F.col("word") == F.col("of"), "left").select(
            "word",
            F.when(variant, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(variant, -F.col("best.falling")).alias("form_n"),
        ),
        "variants",
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, F.col("word") == F.col("variant"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
