"""Every stage of the corpus pipeline on invented documents, odd rows included, and the whole of it once."""

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def rows():
    """Prose in two made-up languages, copies, near copies, null and repeated ids."""
    rng, out = random.Random(12), []
    words = {"en": ["the", "thering", "shoth", "whand", "wenth", "ough"], "de": ["der", "schein", "ungkeit", "zwich", "pfau", "ächt"]}
    for i in range(80):
        lang = ["en", "de"][i % 2]
        out.append((i, " ".join(rng.choice(words[lang]) + rng.choice("aeiou") for _ in range(rng.randint(40, 200))), lang, "ab"[i % 2], 0))
    out += [(100 + i, out[i][1] + " \n", None, "a", 0) for i in range(6)]
    long = " ".join(rng.choice(words["en"]) + rng.choice("aeiou") for _ in range(4000))
    out += [(200, long, "en", "b", 0), (201, long + " end", "en", "b", 0)]
    out += [(None, "one of the texts without an id", "en", "a", 0), (None, "another of thering without an id", None, None, 0),
            (7, "shares its id with whand and ough", "en", "a", 0), (300, None, "en", "a", 0), (301, "12 34 !?", None, "a", 0), (302, "Ελληνικά", None, "b", 0)]
    return out


def test_stages_keep_what_they_should(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    known = pipeline.keep_known_languages(spark, docs, "")
    assert sorted(map(str, known.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id not in (300, 301))
    unlabelled = spark.createDataFrame([(1, "text", None, "a", 0), (2, "1", None, "a", 0)], SCHEMA)
    assert [r.doc_id for r in pipeline.keep_known_languages(spark, unlabelled, "").collect()] == [1]
    single = pipeline.drop_exact_copies(spark, known, "")
    texts = [r.text for r in single.collect()]
    bare = {"".join(r[1].split()) for r in rows if r[0] not in (300, 301)}
    assert single.columns == docs.columns and len(texts) == len(bare) and {"".join(t.split()) for t in texts} == bare
    apart = [r.text for r in pipeline.drop_near_copies(spark, single, "").collect()]
    assert len(apart) == len(texts) - 1 and sum(len(t) > 20_000 for t in apart) == 1
    for _, stage in pipeline.STAGES[1:4]:
        assert stage(spark, docs.where("false"), "").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_whole_pipeline(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert len({r.doc_id for r in packed}) > 60 and max(r.offset + r.length for r in packed) <= 2048
