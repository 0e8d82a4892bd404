"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, struct

from nearpass.llm.bpe import encode_documents, tokenizer_file
from nearpass.llm.corpus import held_out, read_corpus_table
from nearpass.llm.exact_dedup import drop_exact_duplicates
from nearpass.llm.mixing import mix_sources
from nearpass.llm.near_dedup import drop_near_duplicates
from nearpass.llm.quality import fit_quality_model
from nearpass.llm.queries import CLASSIFIER_SPLIT, TOKENIZER
from nearpass.sources.scratch import new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at least 0.5, or all documents if there are no labels. Null text is scored as empty."""
    labels_df = read_corpus_table(spark, sf_dir, "labels")
    return fit_quality_model(
        docs.filter(~held_out(*CLASSIFIER_SPLIT)), labels_df
    ).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the highest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster.

    Documents are linked at a five-word shingle similarity threshold of 80%. Documents with no words are retained.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row per sample. Null is a separate source."""
    return mix_sources(
        docs.select("doc_id", "source", "text", struct("*").alias("document"))
    ).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``ids`` and flag whether it round-trips. Null or empty text produces no tokens."""
    encoded_df = encode_documents(docs, tokenizer_file(TOKENIZER), round_trip=True)
    round_trips = col("decoded") == coalesce("text", lit(""))
    n_tokens = size("ids").cast("long")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        n_tokens.alias("n_tokens"),
        "ids",
        round_trips.alias("round_trips"),
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_filter", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output. Empty input produces empty output.

    Each stage writes Parquet to ``<output_dir>/<stage name>``, which is read back as the next stage's input.
    ``output_dir`` defaults to a new directory under the shared checkpoint directory. Extra columns pass through
    every stage except the last.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
