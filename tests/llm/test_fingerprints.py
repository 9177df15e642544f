import hashlib
import random

from pyspark.sql import functions as F

from trafficlens.llm import fingerprints


def made_up_rows():
    """Texts invented for the test, with odd rows among them."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeßé𝄞") for _ in range(rng.randint(2, 6)))
    texts = ["\n".join(" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(rng.randint(1, 5))) for _ in range(60)]
    texts[7], texts[8], texts[9], texts[30] = None, "", "\n\n", texts[3]
    return [(i * 7 % 61, t) for i, t in enumerate(texts)]


def test_edited_texts_and_likeness(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_BLOCK", 9)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, next_text string")
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    by_text = {}
    for at, (i, text) in enumerate(order):
        following = order[(at + 1) % len(order)][1]
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
        assert by_text.setdefault(text, got[i]["fingerprint"]) == got[i]["fingerprint"]
    long = [r for r in got.values() if r["n_chars"] > 200]
    assert sum(r["near_edited"] for r in long) / len(long) > sum(r["near_next"] for r in long) / len(long) + 0.4


def test_order_of_paragraphs_and_incremental_changes(spark):
    rows = spark.createDataFrame([("one two three four\nfive six\nfive six", "five six\none two three four", "five six")], "a string, b string, c string")
    lanes = rows.select(*[fingerprints.paragraphs(c).alias(c) for c in "abc"]).select(*[fingerprints.paragraph_sum(c).alias(c) for c in "abc"])
    same = lanes.select(fingerprints.added("b", "c").alias("sum"), fingerprints.removed("a", "c").alias("rest"), "a", "b").first()
    assert same["sum"] == same["a"] and same["rest"] == same["b"] and same["a"] != same["b"]


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert fingerprints.fingerprint_documents(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, None)], schema)
    assert fingerprints.fingerprint_documents(rows).where(F.col("n_chars") == 5).count() == 2


def test_likeness_of_very_long_texts(spark):
    """Two unrelated made-up texts of 80,000 runs each, in lines of ten words."""
    rng = random.Random(5)
    text = lambda: "\n".join(" ".join(str(rng.randrange(10**6)) for _ in range(10)) for _ in range(10_000))
    docs = spark.createDataFrame([(1, text()), (2, text())], "doc_id long, text string")
    for r in fingerprints.fingerprint_documents(docs).collect():
        assert r["near_next"] < 0.6 and 0.3 < r["near_edited"] < 0.95


def test_every_run_counts(spark):
    text = "\n".join(" ".join(f"w{i}" for i in range(words)) for words in (2, 15, 16, 40))
    lanes = spark.createDataFrame([(text,)], "a string").select(fingerprints.paragraphs("a").alias("a")).select(fingerprints.paragraph_sum("a")).first()[0]
    assert lanes[fingerprints.EXACT] == 1 + 13 + 14 + 38
