"""Build lookup tables from the owner registry and reconcile it with the catalog."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    when,
)

from nearpass.functions.object_types import type_from_name
from nearpass.functions.text import normalize_code
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.rows import named
from nearpass.sources.parquet import overwrite_and_verify
from nearpass.sources.scratch import checkpoint_with_metrics
from nearpass.sources.tables import read_table

log = logging.getLogger(__name__)


def countries(owners: DataFrame) -> DataFrame:
    """Return the minimum non-blank owner per ``satnum`` as ``country``. An ``owner_count`` above 1 marks a conflict."""
    normalized = owners.withColumn("owner", nullif(normalize_code("owner"), lit("")))
    return normalized.groupBy("satnum").agg(
        *named(
            country=F.min("owner"),
            owner_count=count_distinct("owner"),
            source_rows=count("*"),
        )
    )


def with_names_and_owners(
    df: DataFrame, catalog: DataFrame, owners: DataFrame, *id_cols: str
) -> DataFrame:
    """Add ``<id_col>_name`` and ``<id_col>_country`` for each column in ``id_cols``.

    The lookup keeps the minimum raw name and owner per object, so duplicate join keys cannot cause fan-out.
    Rows that reference an object missing from the catalog are dropped; an unknown owner is null.
    """
    combined = catalog.select("satnum", "name", lit(True).alias("tracked")).unionByName(
        owners, allowMissingColumns=True
    )
    objects = combined.groupBy("satnum").agg(
        *named(name=F.min("name"), country=F.min("owner"), tracked=F.max("tracked"))
    )
    lookup = prepare_lookup(
        objects.filter("tracked").select("satnum", "name", "country")
    )
    for id_col in id_cols:
        df = df.join(lookup.toDF(id_col, f"{id_col}_name", f"{id_col}_country"), id_col)
    return df


def compare_types(registry: DataFrame) -> DataFrame:
    """Count objects by the type inferred from their name and the type recorded in the registry."""
    types = {
        "name_type": type_from_name("object_name"),
        "registry_type": coalesce(normalize_code("object_type"), lit("UNK")),
    }
    return (
        registry.filter(col("norad_cat_id").isNotNull())
        .groupBy(*named(**types))
        .agg(
            *named(
                objects=count_distinct("norad_cat_id"),
                example_name=F.min("object_name"),
            )
        )
    )


def reconcile(catalog: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the objects that differ between the catalog and the registry, each with its first matching ``finding``.

    The tables are unioned and aggregated rather than joined, so an id duplicated in both causes no fan-out.
    """

    def align_schema(
        df: DataFrame, id_col: str, name_col: str, in_catalog: int, decay_date: Column
    ) -> DataFrame:
        counts = {"catalog_rows": lit(in_catalog), "registry_rows": lit(1 - in_catalog)}
        return df.select(
            *named(
                satnum=col(id_col),
                name=normalize_code(name_col),
                decay_date=decay_date,
                **counts,
            )
        )

    combined = align_schema(catalog, "satnum", "name", 1, lit(None)).unionByName(
        align_schema(registry, "norad_cat_id", "object_name", 0, col("decay_date"))
    )
    agg_exprs = named(
        catalog_rows=F.sum("catalog_rows"),
        registry_rows=F.sum("registry_rows"),
        decay_date=F.min("decay_date"),
    )
    is_tracked = col("catalog_rows") > 0
    is_registered = col("registry_rows") > 0
    is_decayed = col("decay_date").isNotNull()
    by_name = (
        combined.filter(col("satnum").isNotNull())
        .groupBy("satnum", "name")
        .agg(*agg_exprs)
    )
    objects = by_name.groupBy("satnum").agg(
        bool_or(is_tracked & is_registered & col("name").isNotNull()).alias(
            "names_agree"
        ),
        *agg_exprs,
    )
    finding = (
        when(~is_registered, "unregistered")
        .when(~is_tracked, when(~is_decayed, "untracked"))
        .when(is_decayed, "decayed_but_tracked")
        .when(~col("names_agree"), "name_differs")
    )
    findings = objects.select(
        "satnum",
        finding.alias("finding"),
        "catalog_rows",
        "registry_rows",
        "decay_date",
    )
    return findings.filter(col("finding").isNotNull())


def classification_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit name-based object classification against the registry's types."""
    return compare_types(read_table(spark, tables_dir, "object_registry"))


def registry_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report objects that are unregistered, untracked, decayed but still tracked, or have mismatched names."""
    return reconcile(
        read_table(spark, tables_dir, "tle_catalog"),
        read_table(spark, tables_dir, "object_registry"),
    )
