import random

import pytest

from strata.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int, form string"


def _texts(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0, None) for i, t in enumerate(texts)], SCHEMA)


def _near(a, b):
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))}
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return b in edits or a in {b[:i] + b[i + 1 :] for i in range(len(b))}


def _brute_force(counts, ratio):
    forms, rows = {}, []
    for word, n in counts.items():
        near = sorted((-counts[o], o) for o in counts if _near(word, o))
        forms[word] = (near[0][1] if near and -near[0][0] >= ratio * n else None, len(near))
    for word, n in counts.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        form, n_near = forms[word]
        rows.append((word, form, root, n, n_near, counts.get(form)))
    return sorted(rows)


@pytest.mark.parametrize("letters, leaf", [("abc", 1), ("abcdeéüx", 2048)])
def test_variants_equal_brute_force(spark, letters, leaf, monkeypatch):
    monkeypatch.setattr(spelling, "LEAF_PAIRS", leaf)
    made = random.Random(5)
    words = {"".join(made.choices(letters, k=made.choice((4, 5, 6, 7)))) for _ in range(300)}
    counts = {w: made.choice((2, 3, 9, 11, 50, 250)) for w in sorted(words)}
    texts = [" ".join(w for w, n in counts.items() if i < n) for i in range(250)]
    got = spelling.spelling_variants(_texts(spark, texts), least_letters=4, least_count=3, ratio=4)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == _brute_force({w: n for w, n in counts.items() if n >= 3}, 4)


def test_words_are_runs_of_letters_with_ascii_lowered(spark):
    texts = ["Straße-STRASSE strasse1strasse", None, "", "ÉCOLES écoles Écoles", "short " * 9, "x" * 100_000]
    counts = {r["word"]: r["n"] for r in spelling.word_counts(_texts(spark, texts), least_count=1).collect()}
    assert counts == {"straße": 1, "strasse": 3, "écoles": 1, "Écoles": 2, "x" * 100_000: 1}


def test_very_long_words_and_empty_tables(spark):
    long = "ab" * 40_000
    texts = [f"{long}c"] * 5 + [f"{long[:-1]}xc"] * 25 + [f"{long}"] * 5
    got = {r["word"]: r for r in spelling.spelling_variants(_texts(spark, texts)).collect()}
    assert got[f"{long}c"]["form"] == f"{long[:-1]}xc" and got[f"{long}c"]["n_near"] == 2
    assert got[long]["form"] is None and got[long]["root"] == long
    assert spelling.spelling_variants(_texts(spark, texts).where("false")).collect() == []
