"""Training-data operators exposed as ``(spark, data_dir)`` queries with default settings."""

import os
from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import hot_keys, skew_lookup_join
from tallyhouse.llm import warc
from tallyhouse.llm.batches import text_or_empty
from tallyhouse.llm.decontamination import benchmark_overlaps, flag_contaminated
from tallyhouse.llm.neighbours import VectorIndex
from tallyhouse.llm.ngrams import score_texts, train_ngram_model
from tallyhouse.llm.pieces import PieceCoder
from tallyhouse.llm.secrets import PATTERN_KINDS, find_secrets
from tallyhouse.llm.sharding import assign_balanced_shards, link_equal_values
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.toxicity import train_toxicity_model
from tallyhouse.llm.url_filter import ALLOW, BLOCK, filter_urls, create_listed_rules
from tallyhouse.runtime.scratch import materialize, scratch_folder

TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 40
# Storage overhead per document, in addition to its text.
ROW_OVERHEAD_BYTES = 16
# Placeholder, since the pages have no capture timestamp.
CAPTURED_AT = datetime(1970, 1, 1, tzinfo=UTC)
PIECE_MODEL = "piece_bpe_32k.model"
# Host, path and verdict of each listed rule.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_piece_coder(spark: SparkSession, model_dir: str | None = None) -> PieceCoder:
    """Load :data:`PIECE_MODEL` from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return PieceCoder.load(
        spark, f"{model_dir or os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )


def load_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, the DuckDB reference for the exact part of a query's result."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _is_held_out(num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == 1).alias("held_out")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on four fifths of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_ngram_model(
        docs.filter(~_is_held_out(5)), scratch_folder(spark, "ngrams")
    )
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(5),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a hash of the regex-only matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC packages, read them back, and resolve revisits to their payloads."""
    pages = read_corpus_table(spark, data_dir, "pages")
    packages = warc.write_packages(
        pages, scratch_folder(spark, "archives"), CAPTURED_AT
    )
    records = materialize(
        warc.read_records(warc.locate_records(packages)).select(
            "page_id",
            "record_type",
            F.coalesce("refers_to", "record_id").alias("holder"),
            F.struct(
                F.length("payload").cast("bigint").alias("payload_bytes"),
                F.sha1("payload").alias("payload_digest"),
                "page_id",
            ).alias("content"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    contents = responses.select("holder", "content").dropDuplicates(["holder"])
    revisits = records.filter(is_revisit).drop("content")
    revisits = skew_lookup_join(
        revisits, contents, ["holder"], salted=hot_keys(revisits, "holder")
    )
    return responses.unionByName(revisits).select(
        "page_id",
        "content.payload_bytes",
        "content.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("content.page_id")).alias("refers_to"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    content = text_or_empty("text").cast("binary")
    docs = materialize(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.length(content).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.unhex(F.sha2(content, 256)).alias("digest"),
        )
    )
    assignments = assign_balanced_shards(
        docs, link_equal_values(docs, "doc_id", "digest"), NUM_SHARDS
    )
    return (
        docs.join(assignments, "doc_id")
        .dropDuplicates(["doc_id"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            "slot",
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def load_labelled_texts(docs: DataFrame, data_dir: str) -> DataFrame:
    """Inner-join ``docs`` with their labels and return ``doc_id``, ``text`` and ``toxic``."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").select(
        "doc_id", "toxic"
    )
    return docs.select("doc_id", "text").join(labels, "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        load_labelled_texts(docs.filter(~_is_held_out(3)), data_dir)
    )
    scored = docs.select(
        "doc_id", _is_held_out(3), model.score(F.col("text")).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter(F.col("vec_id") % 100 == 0))


def count_tokens(encoded: DataFrame) -> DataFrame:
    """Add ``n_tokens``, the length of each row's ``token_ids``."""
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and report whether its ids round-trip to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = docs.select(
        "doc_id", load_piece_coder(spark).encode_checked(docs.text).alias("encoded")
    )
    return count_tokens(encoded.select("doc_id", "encoded.*"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains most of a benchmark item, in any order."""
    docs = read_corpus_table(spark, data_dir, "documents")
    overlaps = benchmark_overlaps(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return flag_contaminated(docs, overlaps)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block pages by the listed rules, falling back to rules mined from their verdicts."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"),
        create_listed_rules(spark, URL_RULES),
    )
