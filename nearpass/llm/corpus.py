"""Read the corpus tables and split their rows into training and held-out sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, crc32, lit, pmod, xxhash64

from nearpass.operators.lookups import prepare_lookup
from nearpass.sources.scratch import checkpoint_with_metrics
from nearpass.sources.tables import table_path

# Keeps the labels within the default broadcast threshold.
MAX_LABELS = 1_000_000


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` falls in ``fold``. Rows with a null id are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return each document's ``text`` and ``label``, which is null unless ``labels`` has a 0 or 1 for its ``doc_id``.

    Conflicting labels are resolved by majority vote, and a tie leaves the document unlabelled. Above ``max_labels``,
    labels are uniformly downsampled to about that many, so that the join does not need to shuffle the texts.
    """
    votes = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_col).alias("mean"))
    )
    resolved = votes.filter(col("mean") != 0.5).select(
        "doc_id", (col("mean") > 0.5).cast("int").alias("label")
    )
    checkpointed, metrics = checkpoint_with_metrics(resolved, labels=count("*"))
    sample = checkpointed.filter(
        pmod(xxhash64("doc_id"), lit(max(metrics["labels"], 1))) < max_labels
    )
    return (
        documents.select("doc_id", "text")
        .join(prepare_lookup(sample), "doc_id", "left")
        .drop("doc_id")
    )
