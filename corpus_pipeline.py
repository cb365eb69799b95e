"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also contains
the ``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns. All
stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import benchmark_overlaps, drop_contaminated
from tallyhouse.llm.queries import (
    TOXICITY_THRESHOLD,
    count_tokens,
    load_labelled_texts,
    load_piece_coder,
    read_corpus_table,
)
from tallyhouse.llm.secrets import redact_secrets
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import train_toxicity_model
from tallyhouse.runtime.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the labelled documents and drop every document that scores as toxic.

    Null and empty texts are non-toxic. If there are no toxic labels, all documents are kept.
    """
    model = train_toxicity_model(load_labelled_texts(docs, sf_dir))
    return docs.filter(model.score(F.col("text")) < TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and blank texts form one group. Identical rows are deduplicated, and rows with a null id
    are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_overlaps(docs, benchmark))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. All rows are kept, and nulls are preserved."""
    updates = {"text": redact_secrets(F.col("text"))}
    if "n_chars" in docs.columns:
        length_delta = F.zeroifnull(F.length(updates["text"]) - F.length("text"))
        updates["n_chars"] = F.col("n_chars") + length_delta
    return docs.withColumns(updates)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` and ``n_tokens`` per ``doc_id``. Null and empty texts have no tokens."""
    token_ids = load_piece_coder(spark).encode(F.col("text"))
    return count_tokens(docs.select("doc_id", token_ids.alias("token_ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
