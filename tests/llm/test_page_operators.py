"""URL filter, archives and toxicity scores on small tables made up here."""

import hashlib
import random
import zlib

import zstandard

from strata import workspace
from strata.llm import toxicity, url_filter, warc


def test_url_rules_and_vocabulary(spark):
    cases = [
        ("https://Shop.Example.com/en/1?x=/fr/", "shop.example.com", "/en/1", "example.com/en/", "block"),
        ("https://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://notexample.com/en/casino", "notexample.com", "/en/casino", "com/", "allow"),
        ("http://a.net/es/", "a.net", "/es/", "net/es/", "block"),
        ("http://a.net/esx", "a.net", "/esx", None, "allow"),
        ("http://a.net#/fr/", "a.net", "", None, "allow"),
        ("http://my-CASINO.org/x", "my-casino.org", "/x", None, "block"),
        ("http://casinos.org/x", "casinos.org", "/x", None, "allow"),
        ("http://free.org/free", "free.org", "/free", None, "allow"),
        ("http://free-pills.org/", "free-pills.org", "/", None, "block"),
        ("no address", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    df = spark.createDataFrame([(i, c[0], "h", "v") for i, c in enumerate(cases)], "page_id long, url string, host string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(df).collect()}
    assert got == {i: c[1:] for i, c in enumerate(cases)}
    assert url_filter.judge_urls(df.limit(0)).count() == 0


def test_archives_give_every_page_back(spark):
    rng = random.Random(2)
    pages = ["<p>" + " ".join(rng.choices(["some", "words", "of", "a", "page"], k=rng.randint(20, 200))) + "</p>" for _ in range(40)]
    pages += [pages[0], pages[0], pages[5], "short", "short", "", None, "é" * 100_000, "a\r\n\r\nb" * 50]
    rows = [(i, None if i == 7 else f"http://a.example/ü {i}\r\n", html, "first") for i, html in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, first string").repartition(3)
    path = workspace.new_folder(spark, "test-archives")
    warc.write_archives(df, path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for i, html in enumerate(pages):
        content, first = (html or "").encode(), pages.index(html)
        again = len(content) >= 100 and first != i
        assert (got[i].record_type, got[i].refers_to) == (("revisit", first) if again else ("response", None))
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(content), hashlib.sha256(content).hexdigest())
        assert got[i].payload == (None if again else content)
    assert got[7].url is None and got[8].url == "http://a.example/%C3%BC%208%0D%0A"

    file = spark.read.format("binaryFile").load(path).where("length > 0").first().content
    size = int.from_bytes(file[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file[8 : 8 + size]))
    assert reader.stream_reader(file, read_across_frames=True).read().startswith(b"WARC/1.1\r\n")

    empty = workspace.new_folder(spark, "test-archives")
    warc.write_archives(df.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_an_id_on_two_payloads_keeps_the_one_of_its_own(spark):
    shared, own = "shared " * 30, "own " * 50
    df = spark.createDataFrame([(1, "u", shared), (5, "u", shared), (5, "u", own)], "page_id long, url string, html string")
    path = workspace.new_folder(spark, "test-archives")
    warc.write_archives(df, path)
    got = {(r.page_id, r.refers_to, r.payload and r.payload.decode()) for r in warc.read_archives(spark, path).collect()}
    assert got == {(1, None, shared), (5, 1, None), (5, None, own)}


def test_toxicity_is_learnt_from_labelled_texts(spark):
    rng = random.Random(4)
    ordinary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(80)]
    rows, labels = [], []
    for i in range(600):
        words, toxic = rng.choices(ordinary, k=rng.randint(5, 60)), i % 4 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["fiend", "wretch"])
        rows.append((i, " ".join(words), 0.5))
        if i % 3:
            labels.append((i, int(toxic)))
    rows += [(1000, None, 0.5), (1001, "", 0.5), (None, "you wretch", 0.5), (1002, "word " * 50_000, 0.5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double")
    known = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(df, known).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    new = [i for i in range(600) if i % 3 == 0]
    assert sum((got[i] >= 0.3) == (i % 4 == 0) for i in new) / len(new) >= 0.95
    assert got[1000] == got[1001] < 0.3 < got[None]
    assert {r.score for r in toxicity.score_toxicity(df, known.limit(0)).collect()} == {0.5}
    assert toxicity.score_toxicity(df.limit(0), known).count() == 0


def test_each_word_has_its_own_toxicity_counts(spark):
    """Made-up words, two of which have checksums that agree in their lowest 20 bits."""
    toxic, ordinary = _words_with_equal_checksum_bits()
    rng = random.Random(5)
    plain = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(80)]
    rows = [(i, " ".join([*rng.choices(plain, k=20), toxic if i % 4 == 0 else ordinary])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    new = [(1000, " ".join([*plain[:20], toxic])), (1001, " ".join([*plain[:20], ordinary])), (1002, "never seen"), (None, None)]
    df = spark.createDataFrame([*rows, *new], "doc_id long, text string")
    held, joined = ({r.doc_id: r.score for r in toxicity.score_toxicity(df, labels, common_words=n).collect()} for n in (1 << 20, 10))
    assert held[1001] < 0.3 < held[1000]
    assert held.keys() == joined.keys() and all(abs(held[i] - joined[i]) < 1e-4 for i in held)


def _words_with_equal_checksum_bits():
    seen = {}
    for i in range(100_000):
        slot = zlib.crc32(f"w{i}".encode()) & 0xFFFFF
        if slot in seen:
            return seen[slot], f"w{i}"
        seen[slot] = f"w{i}"
