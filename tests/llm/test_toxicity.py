"""Toxicity classifier tests. The insults and their obfuscated variants are synthetic test data."""

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.queries import TOXICITY_THRESHOLD, toxicity_scores
from tallyhouse.llm.toxicity import ToxicityModel, train_toxicity_model
from tallyhouse.llm.toxicity.kernel import (
    CLEAN_MARGIN,
    DECAY,
    MAX_SKIPPED,
    Spectra,
    WordSvm,
    kernel_matrix,
)
from tallyhouse.llm.toxicity.model import extract_text_features
from tallyhouse.llm.toxicity.words import split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_rows,
    with_conflicting_columns,
)

INSULTS = ("nitwit", "dunderhead", "blockhead", "buffoon")
WORDS = pa.array(
    ["nitwit", "nixtwit", "twin", "banana", "aaaaaaa", "öl", "a", "witnit"]
)


def make_sentence(rng, insult=""):
    word_rngs = (random.Random(rng.randrange(1_500)) for _ in range(10))
    words = [
        "".join(word_rng.choices(string.ascii_lowercase, k=word_rng.randrange(2, 9)))
        for word_rng in word_rngs
    ]
    words.insert(rng.randrange(10), insult)
    return " ".join(words).capitalize() + "."


def subsequences(word):
    padded = b"\2" + word.encode() + b"\3"
    weights = Counter()
    for indices in combinations(range(len(padded)), 3):
        if (skipped := indices[-1] - indices[0] - 2) <= MAX_SKIPPED:
            weights[bytes(padded[i] for i in indices)] += DECAY**skipped
    norm = sum(weight**2 for weight in weights.values()) ** 0.5
    return Counter({subseq: weight / norm for subseq, weight in weights.items()})


def predict_scores(spark, model, texts):
    rows = collect_by_id(
        make_documents(spark, texts).withColumn("score", model.score(F.col("text")))
    )
    return np.array([rows[i]["score"] for i in range(len(texts))])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [(make_sentence(rng, insult), 1) for insult in INSULTS * 40]
    rows += [(make_sentence(rng), 0) for _ in range(600)] + [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]
    rows += [rows[0]] * 50 + [("nitwit", None), ("nitwit", 7)]
    labeled_df = with_conflicting_columns(
        spark.createDataFrame(rows, "text string, toxic int")
    )
    return ToxicityModel.from_json(train_toxicity_model(labeled_df).to_json())


def test_kernel_matrix_matches_brute_force():
    spectra = list(map(subsequences, WORDS.to_pylist()))
    expected = [
        [sum(a[subseq] * b[subseq] for subseq in a) for b in spectra] for a in spectra
    ]
    assert kernel_matrix(WORDS, WORDS) == pytest.approx(np.array(expected), abs=1e-6)


def test_optimized_margins_match_exact_margins():
    labels = np.array([1, 1, -1, 1, -1, -1, -1, -1])
    svm = WordSvm.fit(WORDS, labels, WORDS[:6], cost=100.0)
    spectra = Spectra.of(WORDS)
    weights = dict(zip(svm.features, svm.weights))
    products = spectra.values * [
        weights.get(feature, 0) for feature in spectra.features
    ]
    exact_margins = np.bincount(spectra.words, products) + svm.bias
    assert svm.margins(WORDS) == pytest.approx(np.maximum(exact_margins, CLEAN_MARGIN))
    assert np.sign(exact_margins).tolist() == labels.tolist()


def test_toxic_runs_match_brute_force(monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.toxicity.kernel._BYTES_AT_ONCE", 100)
    svm = WordSvm.fit(WORDS, np.array([1, 1, -1, -1, -1, 1, -1, -1]), WORDS, cost=100.0)
    fragments = random.Random(3).choices(
        ["nit", "wit", "n", "i", "t", "ö", "l", "banana"], k=400
    )
    max_ends = np.minimum(np.arange(len(fragments)) + 7, len(fragments))
    spans = [
        (start, end + 1)
        for start, stop in enumerate(max_ends)
        for end in range(start, stop)
    ]
    margins = svm.margins(
        pa.array(["".join(fragments[start:end]) for start, end in spans])
    )
    expected = {span: margin for span, margin in zip(spans, margins) if margin > 0}
    actual = {run[1:3]: run[0] for run in svm.toxic_runs(pa.array(fragments), max_ends)}
    assert expected and actual == pytest.approx(expected)


def test_split_insult_counts_once_and_does_not_span_documents(model):
    features = extract_text_features(
        model.svm, pa.array(["nitwit", "ni tw it", "ni", "tw", "it"])
    )
    assert features[1, 0] == pytest.approx(features[0, 0])
    assert (features[:, :-1] + CLEAN_MARGIN > 0).sum(axis=1).tolist() == [1, 1, 0, 0, 0]


def test_detects_obfuscated_insults(spark, model):
    rng = random.Random(10)
    padded = ["N.I.T.W.I.T", "b u f f o o n", "block-head!"]
    gapped = ["dunderxhead", "nittwit", "bufffooon"]
    gapped += ["nit wit", "bu ff oon", "dun der\thead", "nit twit", "you,nit wit"]
    gapped += [
        "n  i  t  w  i  t",
        "\r\n".join("dunderhead"),
        " ".join("youareanitwitindeed"),
    ]
    texts = [make_sentence(rng, insult) for insult in (*INSULTS, *padded, *gapped)]
    texts.append(" ".join(make_sentence(rng) for _ in range(5_000)) + " nitwit")
    assert predict_scores(spark, model, texts).min() >= TOXICITY_THRESHOLD


def test_split_words_treats_punctuation_as_padding_or_separator():
    texts = ["Block-head!", None, "a n.i.t, you,oafs block-head", "ok."]
    vocab, word_ids = split_words(pa.array(texts))
    tokens = [
        [word for word in vocab.take(ids.values).to_pylist() if word]
        for ids in word_ids
    ]
    split_and_joined = ["block", "head", "blockhead"]
    assert tokens == [
        split_and_joined,
        [],
        ["a", "nit", "oafs", "youoafs", *split_and_joined],
        ["ok"],
    ]


def test_detects_insults_with_alternative_word_separators(spark, model):
    rng = random.Random(19)
    separators = "-_,/\N{NO-BREAK SPACE}\N{ZERO WIDTH SPACE}"
    toxic_texts = [
        make_sentence(rng, word).replace(" ", sep)
        for sep in separators
        for word in INSULTS * 5
    ]
    clean_texts = [make_sentence(rng).replace(" ", sep) for sep in separators * 20]
    assert (
        predict_scores(spark, model, clean_texts).max()
        < TOXICITY_THRESHOLD
        <= predict_scores(spark, model, toxic_texts).min()
    )


def test_clean_and_edge_case_texts_score_below_threshold(spark, model):
    rng = random.Random(11)
    scores = predict_scores(
        spark, model, [*EDGE_CASE_TEXTS, *(make_sentence(rng) for _ in range(300))]
    )
    assert 0 <= scores.min() <= scores.max() < TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    "rows", [[], [("fine", 0), (None, 0)], [("a b", 1), ("a b", 0)]]
)
def test_uninformative_training_data_yields_constant_non_toxic_score(spark, rows):
    baseline_model = train_toxicity_model(
        spark.createDataFrame(rows, "text string, toxic int")
    )
    (score,) = set(predict_scores(spark, baseline_model, ["nitwit", None, "a b"]))
    assert 0 < score < TOXICITY_THRESHOLD


def test_query_detects_held_out_toxic_documents(spark, medium_tables):
    rows = collect_by_id(toxicity_scores(spark, medium_tables))
    labels = [
        row
        for row in read_rows(medium_tables, "labels")
        if rows[row["doc_id"]]["held_out"]
    ]
    confusion_matrix = Counter(
        (label["toxic"], rows[label["doc_id"]]["predicted"]) for label in labels
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.8 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
