"""Upsert uploaded titles into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, row_number
from pyspark.sql.types import StructType

from poolsight.functions.frames import allow_skew_join
from poolsight.sources.schemas import BIGINT, DATE, SCHEMAS, STRING, build_schema

# Identifies the upload line that a catalog row came from. These columns also order a title's
# records, and the greatest takes precedence.
LINEAGE_SCHEMA = build_schema(uploaded_on=DATE, file_name=STRING, line_no=BIGINT)
CATALOG_SCHEMA = StructType(
    [*SCHEMAS["titles"], *build_schema(action=STRING), *LINEAGE_SCHEMA]
)


def build_initial_catalog(titles: DataFrame) -> DataFrame:
    """Convert titles to the catalog schema, with `action` set to kept and null lineage."""
    null_lineage = (
        lit(None).cast(field.dataType).alias(field.name) for field in LINEAGE_SCHEMA
    )
    return titles.select(
        *SCHEMAS["titles"].names, lit("kept").alias("action"), *null_lineage
    )


def upsert_titles(catalog: DataFrame, uploads: DataFrame) -> DataFrame:
    """Upsert the uploads into the catalog, setting each row's `action`: kept, updated or inserted.

    A title's latest record fully replaces all its existing rows. Rows retain their lineage, so the
    upsert is idempotent and independent of the order in which uploads are applied.
    """
    valid_uploads = uploads.filter("content_id IS NOT NULL")
    previous_upserts = catalog.filter("action <> 'kept'").drop("action")
    latest_first = Window.partitionBy("content_id").orderBy(
        *map(desc, LINEAGE_SCHEMA.names)
    )
    original_ids = catalog.filter("action <> 'inserted'").selectExpr(
        "content_id", "true AS known"
    )
    # Spark also applies the rank filter before the shuffle, so a frequently updated title does not
    # become a hot key.
    upserted = (
        valid_uploads.unionByName(previous_upserts)
        .withColumn("rank", row_number().over(latest_first))
        .filter("rank = 1")
        .join(original_ids.distinct(), "content_id", "left")
        .withColumn("action", expr("IF(known, 'updated', 'inserted')"))
    )
    uploaded_ids = allow_skew_join(valid_uploads.select("content_id").distinct())
    unchanged = catalog.filter("action = 'kept'").join(
        uploaded_ids, "content_id", "left_anti"
    )
    return unchanged.unionByName(upserted.select(*CATALOG_SCHEMA.names))
