"""Queries that run each operator on a full table from a corpus directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    format_string,
    sha2,
    size,
)

from nearpass.llm.bpe import encode_documents, tokenizer_file
from nearpass.llm.corpus import held_out, read_corpus_table
from nearpass.llm.exact_dedup import exact_duplicates
from nearpass.llm.language_model import fit_language_model
from nearpass.llm.line_dedup import strip_page_boilerplate
from nearpass.llm.mixing import mix_sources
from nearpass.llm.near_dedup import near_duplicates
from nearpass.llm.quality import fit_quality_model
from nearpass.llm.sketches import SimilarityConfig
from nearpass.llm.top_k import quantise_embedding, top_inner_products
from nearpass.llm.toxicity import fit_toxicity_model
from nearpass.llm.warc import scan_archives, write_archives
from nearpass.sources.scratch import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"

# Each split is (number of folds, index of the held-out fold).
CLASSIFIER_SPLIT = (3, 1)
LANGUAGE_MODEL_SPLIT = (10, 0)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the largest id as the one to keep."""
    return exact_duplicates(read_corpus_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 50th id, find the top five other embeddings by inner product, after quantising to steps of 1/256."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_embedding("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to a component, linking pairs with Jaccard similarity >= 0.8 on four-word shingles."""
    return near_duplicates(
        read_corpus_table(spark, tables_dir, "documents"),
        SimilarityConfig(shingle_words=4),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the training schedule: one row per sampled copy of a document, with its source weight and position."""
    mixed = mix_sources(read_corpus_table(spark, tables_dir, "documents"))
    return mixed.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "block", "position"
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents and return every document's log10 probability."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    is_held_out = held_out(*LANGUAGE_MODEL_SPLIT)
    scores = fit_language_model(documents.filter(~is_held_out)).score(documents)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on two thirds of the documents and score them all, predicting toxic at probability >= 0.7."""
    documents, labels = (
        read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(documents.filter(~held_out(*CLASSIFIER_SPLIT)), labels)
    return _select_predictions(model.score(documents), threshold=0.7)


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's visible text, dropping lines found on over 1% (and at least three) of its host's pages."""
    cleaned = strip_page_boilerplate(
        read_corpus_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    )
    return cleaned.select("page_id", "host", "n_lines", "n_dropped", "text")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back, failing on any corrupt byte range."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, tables_dir, "pages"), archive_dir)
    entries = scan_archives(spark, archive_dir, with_payloads=False)
    error_message = format_string(
        "%s is damaged from byte %d to %d: %s", "path", "start", "end", "fault"
    )
    records = entries.filter(assert_true(col("fault").isNull(), error_message).isNull())
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    return encode_documents(
        documents, tokenizer_file(TOKENIZER), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on two thirds of the documents and score them all, predicting high quality at probability >= 0.5."""
    documents, labels = (
        read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(documents.filter(~held_out(*CLASSIFIER_SPLIT)), labels)
    return _select_predictions(model.score(documents), threshold=0.5)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(*CLASSIFIER_SPLIT).alias("held_out"), "score", predicted
    )
