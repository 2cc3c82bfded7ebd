import random

import pytest




@pytest.fixture(scope="session")
def texts():
    """Invented documents: prose in two made-up languages, copies, near copies and odd texts."""
    rng = random.Random(5)
    words = [["the", "and", "thering", "shoth", "whand", "of", "wenth", "ough"], ["der", "und", "schein", "ungkeit", "zwich", "pfau", "ächt"]]
    rows = []
    for i in range(160):
        lang = i % 2
        body = " ".join(rng.choice(words[lang]) + rng.choice(["", "", "a", "er", "el", "is"]) for _ in range(rng.randint(3, 250)))
        rows.append((i, body, ["en", "de"][lang], rng.choice(["a", "b", "é", None])))
    rows += [(200 + i, rows[i % 5][1], "en", "a") for i in range(40)]
    rows += [(300 + i, rows[i][1] + "  \n", "en", "b") for i in range(5)]
    rows += [(400, None, "en", None), (401, "", None, "a"), (402, " \t\n", "de", "b"), (403, "word " * 30_000, "en", "c"),
             (404, "x" * 70_000, None, "c"), (405, "12 34 !?", "en", "c"), (406, "日本語 😀   ÉÀ İ", None, "c")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with columns whose names operators use themselves."""
    rows = [(*row, 1, "x", 2.0, None) for row in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, target string, shard double, row string").repartition(5)


@pytest.fixture(scope="session")
def none(docs):
    return docs.where("false")
