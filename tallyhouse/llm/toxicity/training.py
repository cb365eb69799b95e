"""Train a toxicity model from labelled sentences or documents, without word-level labels.

This is multiple-instance learning (Andrews et al., 2002): every word of a clean sentence is clean,
and a toxic sentence has at least one toxic word, its witness. Spark selects the witnesses and the
hard negatives, so only a bounded number of words is collected to the driver.
"""

import math
import random
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import skew_lookup_join
from tallyhouse.functions.text import exact_column
from tallyhouse.llm.batches import to_list_array, map_values, text_or_empty
from tallyhouse.llm.toxicity.gaps import find_split_toxic_words
from tallyhouse.llm.toxicity.kernel import CLEAN_MARGIN, WordSvm
from tallyhouse.llm.toxicity.model import ToxicityModel, logistic, extract_text_features
from tallyhouse.llm.toxicity.words import split_words
from tallyhouse.runtime.scratch import Materializer, short_lived_tables

_TEXTS_PER_TASK = 500
_STEM_LENGTHS = range(3, 9)
# The minimum toxic rate of a witness, on a scale from the base rate (0) to always toxic (1).
_MIN_PURITY = 0.6
_HARD_NEGATIVE_PASSES = 2
_CALIBRATION_RIDGE, _CALIBRATION_STEPS = 0.1, 30


def train_toxicity_model(
    labelled: DataFrame,
    *,
    text: str = "text",
    label: str = "toxic",
    texts_per_class: int = 4_000,
    words_per_class: int = 4_000,
    landmarks: int = 1_000,
    cost: float = 10.0,
) -> ToxicityModel:
    """Fit a model to the rows whose ``label`` is 1 (toxic) or 0 (clean).

    Rows with any other label, including null, are ignored, as are all other columns. Null texts are
    treated as empty, and exact and near duplicates count once. If a class is missing, or no word
    distinguishes the toxic texts, every text gets the same score: roughly the fraction of toxic
    labels, or 0.5 if there are no labels.

    Args:
        texts_per_class: The expected sample size per class. Smaller classes are used in full.
        words_per_class: The maximum number each of toxic words, random negatives and hard negatives.
        landmarks: The number of words, half of them toxic, used for the Nystroem approximation.
        cost: The SVM's C parameter, which weights training loss against margin width.
    """
    rows = labelled.select(text_or_empty(text), exact_column(label).try_cast("int"))
    rows = rows.toDF("text", "toxic").filter(F.col("toxic").isin(0, 1))
    class_counts = dict(rows.groupBy("toxic").count().collect())
    sampling_rates = np.array(
        [
            min(1.0, texts_per_class / class_counts.get(class_id, 1))
            for class_id in (0, 1)
        ]
    )
    hash_fraction = F.pmod(F.xxhash64("text"), 1 << 40) / (1 << 40)
    # The first filter doesn't use the label, so Spark pushes it below any join that supplies labels.
    sampled = rows.filter(hash_fraction < sampling_rates.max()).filter(
        hash_fraction < F.lit(sampling_rates.tolist())[F.col("toxic")]
    )

    # The sample size is bounded, so it needs fewer partitions than the full corpus.
    num_partitions = math.ceil(2 * texts_per_class / _TEXTS_PER_TASK)
    with short_lived_tables(labelled.sparkSession) as materialize:
        bags = materialize(_build_deduplicated_word_bags(sampled, num_partitions))
        witnesses = _select_toxic_words(bags, num_partitions, materialize).orderBy(
            F.desc("texts"), "word"
        )
        toxic_words = _collect_words(witnesses, words_per_class)
        clean_texts = bags.filter(F.col("toxic") == 0)
        clean_tokens = clean_texts.select(F.explode("words").alias("word"))
        clean_words = materialize(clean_tokens.distinct().coalesce(num_partitions))
        svm = _fit_word_svm(
            toxic_words, clean_words, clean_texts, words_per_class, landmarks, cost
        )
        return ToxicityModel(svm, _calibrate(svm, bags, sampling_rates))


def _collect_words(words: DataFrame, limit: int) -> list[str]:
    return [row.word for row in words.select("word").take(limit)]


def _build_deduplicated_word_bags(sample: DataFrame, num_partitions: int) -> DataFrame:
    """Add each text's distinct ``words``, and deduplicate texts by MinHash within each class.

    Otherwise, near-duplicates of one toxic text would make every word in it look toxic.
    """

    def tokenize(texts: pa.Array) -> pa.ListArray:
        words, token_ids = split_words(texts)
        return to_list_array(words.take(token_ids.values), token_ids.value_lengths())

    def hash_shingle(word: Column, index: Column) -> Column:
        return F.xxhash64(word, F.get("words", index + 1), F.get("words", index + 2))

    distinct = sample.distinct().coalesce(num_partitions)
    tokenized = distinct.withColumn(
        "words", map_values(F.col("text"), tokenize, "array<string>")
    )
    bags = tokenized.withColumns(
        {
            "bag": F.xxhash64("text"),
            "lowest": F.array_min(F.transform("words", hash_shingle)),
            "highest": F.array_max(F.transform("words", hash_shingle)),
            "words": F.array_remove(F.array_distinct("words"), ""),
        }
    )
    for signature in ("lowest", "highest"):
        row_number = F.row_number().over(
            Window.partitionBy("toxic", signature).orderBy("bag")
        )
        deduplicated = bags.withColumn("place", row_number).filter(F.col("place") == 1)
        bags = deduplicated.drop("place", signature).coalesce(num_partitions)
    return bags


def _word_prefixes(word: Column) -> Column:
    """Return a word and its prefixes, which pool evidence across rare inflections."""
    full_word = F.concat(word, F.lit(" "))
    return F.array(
        full_word, *(F.left(full_word, F.lit(length)) for length in _STEM_LENGTHS)
    )


def _select_toxic_words(
    bags: DataFrame, num_partitions: int, materialize: Materializer
) -> DataFrame:
    """Select the words that explain the toxic labels, with the number of ``texts`` each explains.

    A stem's evidence is the log-likelihood ratio of its toxic rate against the base rate. A text's
    witnesses are all words whose evidence reaches a significance threshold corrected for multiple
    comparisons. If none does, its top-scoring word qualifies at half the threshold. A word that is
    itself common in clean texts is never a witness, regardless of its prefixes.
    """
    base_rate = bags.agg(
        (F.count_if(F.col("toxic") == 1) + 0.5) / (F.count("*") + 1)
    ).first()[0]
    stems = F.explode(
        F.array_distinct(F.flatten(F.transform("words", _word_prefixes)))
    ).alias("stem")
    stem_stats = bags.select("toxic", stems).groupBy("stem")
    stem_stats = stem_stats.agg(
        F.count("*").alias("texts"), F.avg("toxic").alias("share")
    )

    def kl_term(observed: Column, expected: float) -> Column:
        return F.coalesce(observed * F.log(observed / expected), F.lit(0.0))

    toxic_rate = F.col("share")
    evidence = F.col("texts") * (
        kl_term(toxic_rate, base_rate) + kl_term(1 - toxic_rate, 1 - base_rate)
    )
    toxic_stems = materialize(
        stem_stats.filter(
            toxic_rate >= base_rate + _MIN_PURITY * (1 - base_rate)
        ).coalesce(num_partitions)
    )

    tokens = bags.filter(F.col("toxic") == 1).select(
        "bag", F.explode("words").alias("word")
    )
    threshold = math.log(max(tokens.count(), 1))
    informative_stems = toxic_stems.filter(evidence >= threshold / 2).select(
        "stem", evidence.alias("evidence")
    )
    word_stems = _word_prefixes(F.col("word"))
    eligible = skew_lookup_join(
        tokens.withColumn("stem", word_stems[0]), toxic_stems, ["stem"], "left_semi"
    )
    stemmed = eligible.withColumn("stem", F.explode(word_stems))
    scored_by_bag = skew_lookup_join(
        stemmed, informative_stems, ["stem"], "inner"
    ).groupBy("bag")
    candidates = scored_by_bag.agg(
        F.collect_set(F.struct("evidence", "word")).alias("suspects"),
        F.least(F.max("evidence"), F.lit(threshold)).alias("bar"),
    )
    selected = F.filter(
        "suspects", lambda candidate: candidate["evidence"] >= F.col("bar")
    )["word"]
    witnesses = candidates.coalesce(num_partitions).select(
        F.explode(F.array_distinct(selected)).alias("word")
    )
    return (
        witnesses.groupBy("word")
        .agg(F.count("*").alias("texts"))
        .coalesce(num_partitions)
    )


def _fit_word_svm(
    toxic_words: list[str],
    clean_words: DataFrame,
    clean_texts: DataFrame,
    max_words: int,
    num_landmarks: int,
    cost: float,
) -> WordSvm:
    """Fit the SVM against random clean words, then refit with hard negative mining.

    Hard negatives include adjacent fragments of ``clean_texts`` that only look toxic when joined.
    """
    if not toxic_words:
        return WordSvm(np.empty(0, int), np.empty(0), CLEAN_MARGIN)
    positives = toxic_words + _generate_obfuscations(
        toxic_words, max_words - len(toxic_words)
    )

    def fit(candidate_negatives: list[str]) -> WordSvm:
        negatives = list(dict.fromkeys(positives + candidate_negatives))[
            len(set(positives)) :
        ]
        labels = np.repeat([1, -1], [len(positives), len(negatives)])
        landmark_words = (positives[: num_landmarks // 2] + negatives)[:num_landmarks]
        return WordSvm.fit(
            pa.array(positives + negatives), labels, pa.array(landmark_words), cost
        )

    random_negatives = _collect_words(
        clean_words.orderBy(F.xxhash64("word")), max_words
    )
    hard_negatives = []
    for _ in range(_HARD_NEGATIVE_PASSES):
        svm = fit(hard_negatives + random_negatives)
        words = clean_words.union(_find_false_positives(svm, clean_texts))
        scored = words.withColumn(
            "margin", map_values(F.col("word"), svm.margins, "double")
        )
        hard_negatives += _collect_words(
            scored.orderBy(F.desc("margin"), "word"), max_words // _HARD_NEGATIVE_PASSES
        )
    return fit(hard_negatives + random_negatives)


def _find_false_positives(svm: WordSvm, clean_texts: DataFrame) -> DataFrame:
    def find_matches(texts: pa.Array) -> pa.ListArray:
        toxic_words = find_split_toxic_words(svm, texts)
        return to_list_array(
            toxic_words.words, np.bincount(toxic_words.owners, minlength=len(texts))
        )

    matches = clean_texts.select(
        map_values(F.col("text"), find_matches, "array<string>").alias("words")
    )
    return matches.select(F.explode_outer("words").alias("word")).dropna().distinct()


def _generate_obfuscations(words: list[str], limit: int) -> list[str]:
    """Generate variants of ``words`` with a letter inserted or doubled, so the SVM detects them."""
    rng = random.Random(0)

    def obfuscate(word: str) -> str:
        index = rng.randrange(1, len(word))
        letter = rng.choice([word[index], rng.choice(string.ascii_lowercase)])
        return word[:index] + letter + word[index:]

    eligible_words = [word for word in words if len(word) > 3]
    return [obfuscate(word) for word in (eligible_words * 8)[:limit]]


def _calibrate(
    svm: WordSvm, sample: DataFrame, sampling_rates: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling to each text's top margins, correcting for per-class sampling rates."""

    def extract_features(texts: pa.Array) -> list:
        return extract_text_features(svm, texts).tolist()

    rows = sample.select(
        "toxic", map_values(F.col("text"), extract_features, "array<double>")
    ).collect()
    empty_text_features = extract_text_features(svm, pa.array([""]))[0]
    rows = sorted([*map(tuple, rows), (0.5, empty_text_features.tolist())])
    labels, features = (np.array(column) for column in zip(*rows))
    weights = np.zeros(len(empty_text_features))
    ridge = _CALIBRATION_RIDGE * np.diag(1 - empty_text_features)
    for _ in range(_CALIBRATION_STEPS):
        predicted = logistic(features @ weights)
        hessian = features.T * (predicted * (1 - predicted)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (predicted - labels) + ridge @ weights
        )
    return weights + empty_text_features * math.log(
        sampling_rates[0] / sampling_rates[1]
    )
