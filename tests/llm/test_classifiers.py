import random

import numpy as np
import pandas as pd
import pytest

from trafficlens.llm import quality, toxicity
from trafficlens.llm.labelled import sample_texts
from trafficlens.llm.language import fit_kernel, identify_languages


def made_up_docs(seed=4, count=400):
    """Invented texts in two invented languages; some are junk, some hold an
    invented insult in varying forms."""
    rng = random.Random(seed)
    syllables = {"aa": ["ka", "lo", "mi", "ra"], "bb": ["sté", "unk", "ich", "dur"]}
    rows = []
    for i in range(count):
        lang = rng.choice(["aa", "bb"])
        word = lambda: "".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 3)))
        words = [word() for _ in range(rng.randint(20, 120))]
        bad, rude = rng.random() < 0.4, rng.random() < 0.4
        if rude:
            for _ in range(3):
                words[rng.randrange(len(words))] = "zorgblat" + rng.choice(["", "en", "ka", "ich"])
        rows.append((i, " ".join(w + "###" if bad else w for w in words), lang, int(not bad), int(rude)))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = made_up_docs()
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "123 !?", None), (903, "ka lo mi " * 20_000, "aa"), (1, rows[1][1], "aa")]
    docs = spark.createDataFrame([(i, t, lang, "x") for i, t, lang, _, _ in rows] + [(*r, "x") for r in odd],
                                 "doc_id long, text string, lang string, score string")
    labels = spark.createDataFrame([(i, q, t) for i, _, _, q, t in rows] + [(3, None, None), (5000, 1, 1)], "doc_id long, quality int, toxic int")
    return docs, labels, rows, odd


@pytest.mark.parametrize(("classify", "column"), [(quality.classify_quality, 3), (toxicity.classify_toxicity, 4)])
def test_held_out_accuracy(tables, classify, column):
    docs, labels, rows, odd = tables
    got = classify(docs, labels).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in got)
    truth = {r[0]: r[column] for r in rows}
    tested = [r for r in got if r["held_out"] and r["doc_id"] in truth]
    assert len(tested) > 50
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in tested]) > 0.9


def test_language_accuracy_and_odd_texts(tables):
    docs, _, rows, odd = tables
    got = identify_languages(docs).collect()
    assert len(got) == len(rows) + len(odd)
    truth = {r[0]: r[2] for r in rows}
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in got if r["held_out"] and r["doc_id"] in truth]) > 0.95
    assert {r["doc_id"]: (r["lang_pred"], r["score"]) for r in got if r["doc_id"] in (900, 901, 902)} == dict.fromkeys((900, 901, 902), ("und", 0.0))


def test_without_labels_or_rows(spark, tables):
    docs, labels, rows, _ = tables
    assert quality.classify_quality(docs, labels.limit(0)).where("score = 0.5").count() == docs.count()
    assert toxicity.classify_toxicity(docs, labels.limit(0)).where("score = 0").count() == docs.count()
    assert identify_languages(docs.limit(0)).count() == 0
    assert fit_kernel(pd.DataFrame({"text": [], "label": []})) is None


def test_sample_is_bounded_and_repeatable(spark, tables):
    docs, labels, _, _ = tables
    known = labels.selectExpr("doc_id", "toxic as label")
    sample = sample_texts(docs, known, 20)
    assert sample["label"].value_counts().to_dict() == {0: 20, 1: 20}
    assert sample.equals(sample_texts(docs.repartition(5), known, 20))
    whole = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(whole[i] == text for i, text in zip(sample["doc_id"], sample["text"], strict=True))
    assert sample_texts(docs, known, 20, most_chars=300)["text"].str.len().max() <= 300


def test_small_languages_keep_their_own_ngrams():
    """Invented words of two languages, one with a hundred times the texts."""
    texts = [(f"alo mira {chr(97 + i % 26)}{chr(97 + i // 26)} lomi", "aa") for i in range(400)] + [("dur stunk ich", "bb")] * 4
    model = fit_kernel(pd.DataFrame(texts, columns=["text", "label"]), grams_per_language=20)
    found = model.scores([np.frombuffer(t, np.uint8) for t in (b"ich dur", b"mira alo")]).argmax(axis=1)
    assert [model.languages[i] for i in found] == ["bb", "aa"]


def test_gradient_of_the_recurrent_network():
    """Against differences of the loss."""
    net = {k: v.astype(np.float64) for k, v in toxicity.new_network(size=3, states=2).items()}
    net["triple"][0] = 0
    read = toxicity.read_words([np.frombuffer(t, np.uint8) for t in (b"ab cd, ef", b"gh ab", b"xyz")])
    at, label = toxicity.windows(read["counts"])[0], np.array([1.0, 0.0, 1.0])

    def loss():
        odds = toxicity.forward(net, toxicity.vectors(net, read), at)["odds"]
        return np.mean(np.log1p(np.exp(odds)) - label * odds)

    found = toxicity.gradients(net, read, at, label)
    rng = np.random.default_rng(0)
    for name, value in net.items():
        rows = read["words"] if name == "word" else read["triples"][read["triples"] > 0] if name == "triple" else range(value.shape[0])
        cell = (int(rng.choice(list(rows))), *[int(rng.integers(n)) for n in value.shape[1:]])
        old = value[cell]
        value[cell] = old + 1e-3
        up = loss()
        value[cell] = old - 1e-3
        down = loss()
        value[cell] = old
        assert found[name][cell] == pytest.approx((up - down) / 2e-3, abs=2e-4), name


def test_long_texts_are_read_in_pieces(monkeypatch):
    net = toxicity.new_network()
    words = " ".join(f"w{i}" for i in range(900)).encode()
    whole = toxicity.score_texts(net, [np.frombuffer(words, np.uint8)])
    monkeypatch.setattr(toxicity, "BYTES_AT_ONCE", 700)
    pieces = toxicity.pieces_of(np.frombuffer(words, np.uint8))
    assert len(pieces) > 3 and toxicity.score_texts(net, pieces).max() == pytest.approx(whole[0], rel=1e-5)
