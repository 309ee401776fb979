"""The corpus pipeline, stage by stage, on made-up documents."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_act_on_the_rest(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghijklm", k=rng.randint(2, 9))) for _ in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(30)]
    copies = [texts[0], texts[1].upper().lower(), texts[2] + " more"]
    # The credential is made up for the test.
    texts += [*copies, "too short", None, texts[5][:400] + ' token = "' + "0a1b" * 10 + '" ' + " ".join(reversed(texts[5].split()))]
    rows = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, lang string, source string, n_chars long")
    schema, sizes = docs.schema, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.schema.simpleString() == schema.simpleString()
        sizes.append(docs.count())
    assert sizes == [35, 32, 31, 31]
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(range(3, 30)) <= set(kept) and "0a1b" not in kept[35].text and kept[35].n_chars == len(kept[35].text)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == set(kept)
