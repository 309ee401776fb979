"""Groups with very many copies, long lists of keys, and rare toxic words, on made-up texts."""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from strata.llm import exact_dedup, secret_scan, tokenizer, toxicity


def test_copies_that_fill_many_ranges_stay_one_group(spark):
    texts = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "Copy").when(F.col("id") % 2000 == 1, "pair").otherwise(F.col("id").cast("string")).alias("text")
    )
    groups = {r.doc_id: r for r in exact_dedup.duplicate_groups(texts.repartition(20)).collect()}
    assert len(groups) == 4000
    assert {(r.keep_id, r.group_size) for i, r in groups.items() if i % 2 == 0} == {(3998, 2000)}
    assert {(r.keep_id, r.group_size) for i, r in groups.items() if i % 2000 == 1} == {(2001, 2)}
    assert sum(r.kept for r in groups.values()) == 2000
    assert sorted(r.doc_id for r in exact_dedup.drop_duplicates(texts).collect()) == sorted(i for i, r in groups.items() if r.kept)


def _plain_spans(text):
    """The three patterns by hand: each run of allowed characters, tested on its own."""
    spans = [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    at = 0
    while (at := text.find("AKIA", at)) >= 0:
        end = at + 4
        while end < len(text) and (text[end].isdigit() or "A" <= text[end] <= "Z"):
            end += 1
        if end - at >= 20:
            spans.append(("access", at, end))
        at = end if end > at + 4 else at + 1
    value, at = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"), 0
    while at < len(text):
        word = next((w for w in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at:].lower().startswith(w)), None)
        i = at + len(word or "")
        i += word is not None and text[i : i + 1] in ('"', "'") and text[i : i + 1] != ""
        while word and text[i : i + 1] == " ":
            i += 1
        if word and text[i : i + 1] in (":", "=") and i < len(text):
            i += 1
            while text[i : i + 1] == " ":
                i += 1
            i += text[i : i + 1] in ('"', "'") and i < len(text)
            end = i
            while end < len(text) and text[end] in value:
                end += 1
            if end > i:
                if end - i >= 6:
                    spans.append(("assign", at, end))
                at = end
                continue
        at += 1
    return sorted(spans, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_known_forms_equal_a_plain_scan():
    rng = random.Random(8)
    pieces = ["password", "Token", "api_key", "APIKEY", '"', "'", " ", ":", "=", "AKIA", "Z9" * 9, "abcdef", "0123456789", "xyz", "é", "\n", "secret=", "AKI"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        assert [s for s in secret_scan.find_secrets(text) if s[0] != "entropy"] == _plain_spans(text), text


def test_long_lists_of_checksums_take_linear_time():
    lines = "\n".join(hashlib.sha256(b"%d" % i).hexdigest() for i in range(60_000))
    start = time.perf_counter()
    assert len(secret_scan.find_secrets(lines)) == 60_000
    assert time.perf_counter() - start < 20


def test_a_word_of_two_toxic_texts_raises_the_score(spark):
    rng = random.Random(4)
    plain, rude = ([f"{kind}{i}" for i in range(60)] for kind in ("calm", "rude"))
    texts = [" ".join(rng.choices(plain, k=40) + (rng.choices(rude, k=6) if i % 4 == 0 else [])) for i in range(300)]
    texts[0] += " blork"
    texts[4] += " blork"
    new = " ".join(plain[:20])
    rows = [*enumerate(texts), (1000, new), (1001, f"{new} blork blork"), (1002, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert score[1001] > score[1000] and all(0 <= s <= 1 for s in score.values())
    assert min(score[i] for i in range(0, 300, 4)) > max(score[i] for i in range(300) if i % 4)


def test_long_words_are_not_remembered():
    """Embedded data, made up here, has very long words that hardly ever come again."""
    with open(tokenizer.default_path(), encoding="utf-8") as file:
        encoder = tokenizer.Encoder(file.read())
    long = "".join(random.Random(1).choices("abcXYZ019+/", k=5000))
    text = f"plain words {long} {'q' * 65} {long}, end"
    assert encoder.ids(text.encode()) == tokenizer.whole_ids(encoder.tokenizer, text.encode())
    assert max(map(len, encoder.words)) <= tokenizer.LONGEST_REMEMBERED
