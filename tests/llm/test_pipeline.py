"""The whole pipeline over a small made-up corpus, stage by stage, against plain Python."""

from __future__ import annotations

import random

import corpus_pipeline

GERMAN = "der die das und ist nicht ein eine mit von auf für wasser bahnhof straße haus über schön".split()
ENGLISH = "the of and is not a with from on for water station street house over nice where they".split()


def text_of(chosen: random.Random, words: list[str], n: int = 80) -> str:
    return " ".join(chosen.choices(words, k=n))


def test_every_stage_keeps_what_it_should(spark, tmp_path):
    chosen = random.Random(1)
    clean = [(i, text_of(chosen, ENGLISH), "en") for i in range(40)] + [(40 + i, text_of(chosen, GERMAN), "de") for i in range(40)]
    item = text_of(chosen, ENGLISH, 30)
    first = clean[0][1]
    unclear = [(200, "12 ½ - 7", None), (201, None, None), (202, "", "en")]
    # Copies with an id of their own, the same id, and none.
    copies = [(100, first, "en"), (100, first, "en"), (None, first, "en"), (None, clean[50][1], None), clean[60]]
    near = [(300, f"{clean[5][1]} end", "en"), (None, f"{clean[45][1]} ende", "de")]
    leaked = [(400, f"{text_of(chosen, ENGLISH)} {' '.join(item.split()[5:18])} {text_of(chosen, ENGLISH)}", "en")]
    rows = [*clean, *unclear, *copies, *near, *leaked]
    docs = spark.createDataFrame([(*r, "web") for r in rows], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = [r["text"] for r in docs.collect()]
    known, distinct, apart, clear = left.values()
    assert sorted(known) == sorted(r[1] for r in rows if r not in unclear)
    assert sorted(distinct) == sorted(set(known))
    texts = {r[1] for r in clean}
    pairs = [{clean[5][1], near[0][1]}, {clean[45][1], near[1][1]}]
    assert all(len(pair.intersection(apart)) == 1 for pair in pairs)
    assert set(apart) | pairs[0] | pairs[1] == texts | {near[0][1], near[1][1], leaked[0][1]}
    assert sorted(clear) == sorted(t for t in apart if t != leaked[0][1])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(clear) == len(clean)
