"""The language network: its gradients, and its accuracy on documents held out from training."""

from __future__ import annotations

import numpy as np

from epipulse.llm import language
from epipulse.llm.frames import corpus_table


def test_gradients_match_differences():
    network = language.Network.new(["a", "b", "c"], seed=4)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    letters = np.frombuffer(b"wordandsbyte", dtype=np.uint8).reshape(3, 4)
    labels = np.array([0, 2, 1])

    def loss():
        logs = network.positions(letters)[0]
        return -logs[labels, :, np.arange(3)].mean()

    found = network.gradients(letters, labels)
    for name, at in (("wf", (ord("o"), 3)), ("wb", (ord("d"), 30)), ("uf", (2, 5)), ("ub", (1, 28)), ("bf", (7,)), ("out", (3, 1)), ("bias", (2,))):
        weight, step = network.weights[name], 1e-4
        weight[at] += step
        high = loss()
        weight[at] -= 2 * step
        low = loss()
        weight[at] += step
        assert abs((high - low) / (2 * step) - found[name][at]) < 1e-5


def test_held_out_accuracy(spark, sf001):
    got = {r["doc_id"]: r for r in language.document_languages(spark, sf001).collect()}
    docs = corpus_table(spark, sf001, "documents").collect()
    assert len(got) == len(docs)
    kept = [r for r in docs if got[r["doc_id"]]["held_out"]]
    assert len(kept) > 100
    right = sum(got[r["doc_id"]]["lang_pred"] == r["lang"] for r in kept)
    assert right / len(kept) > 0.95
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_odd_rows(spark, odd):
    got = language.document_languages(spark, odd).collect()
    docs = corpus_table(spark, odd, "documents")
    assert len(got) == docs.count()
    for r in language.document_languages(spark, odd).where("lang_pred = 'und'").join(docs, "doc_id").collect():
        assert not any(map(str.isalpha, r["text"] or "")) or r["score"] == 0
    known = language.in_known_language(docs)
    assert known.columns == docs.columns
    none = docs.limit(0)
    assert language.in_known_language(none).count() == 0


def test_texts_without_letters_are_unknown():
    reader = language.Reader(language.Network.new(["a", "b"]))
    langs, scores = reader.predict([None, "", "12 !? 34", "… 😀", "wort", "é"])
    assert langs[:4] == ["und"] * 4 and scores[:4] == [0.0] * 4
    assert set(langs[4:]) <= {"a", "b"} and min(scores[4:]) > 0


def test_copies_and_nulls_take_no_place_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(language, "ROWS_PER_LANGUAGE", 4)
    seen = []
    monkeypatch.setattr(language.Network, "train", lambda self, words, labels: seen.extend(zip(words, labels.tolist())))
    names = ["alpha", "beta", "gamma", "delta", "omega", "sigma"]
    rows = [(name, lang) for lang in ("aa", "bb", "cc", "dd") for name in names[:3] for _ in range(300)]
    rows += [(None, "ee")] * 2000 + [(name, "ee") for name in names] + [("kappa", None)]
    network = language.trained(spark.createDataFrame(rows, "text string, lang string"))
    assert network.languages == ["aa", "bb", "cc", "dd", "ee"]
    words = [{w.decode() for w, i in seen if i == n} for n in range(5)]
    assert words[:4] == [set(names[:3])] * 4
    assert len(words[4]) == 4 and words[4] < set(names)


def test_documents_stay_where_none_has_a_label(spark):
    rows = [(1, "some words", None), (2, "12 !?", None), (3, None, None), (4, "é", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language.in_known_language(docs)
    assert known.columns == docs.columns and {r["doc_id"] for r in known.collect()} == {1, 4}
