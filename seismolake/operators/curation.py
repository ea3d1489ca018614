"""Deduplicate lake rows and convert them to the warehouse schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.functions.json_values import canonicalize_json, get_integer
from seismolake.functions.records import ingest_date
from seismolake.functions.sql_text import quote_identifier
from seismolake.operators.columns import computed_once
from seismolake.operators.json_schema import with_record
from seismolake.schemas import NESTED_COLUMNS, PARTITION_COLUMNS, RECORD_COLUMNS


def add_missing_record_columns(df: DataFrame) -> DataFrame:
    """Add null columns for record fields missing from the lake's inferred schema."""
    missing = [name for name in RECORD_COLUMNS if name not in df.columns]
    return df.withColumns({name: F.lit(None).cast("string") for name in missing})


def curate(lake_df: DataFrame) -> DataFrame:
    """Deduplicate lake rows and replace their partition columns with ``ingest_date``.

    Rows are compared on all columns, including the arrival hour. Duplicates within an hour are
    removed, while those in different hours are kept even though their output rows are identical.
    ``copies`` is the number of lake rows merged into each output row.
    """
    df = add_missing_record_columns(lake_df)
    columns = [
        F.col(quote_identifier(name)).alias(f"_{i}")
        for i, name in enumerate(df.columns)
    ]
    # An aggregation that spills sorts by its grouping key. A leading hash lets the sort compare
    # numbers instead of whole nested records. Maps are excluded because Spark cannot hash them.
    row_hash = F.xxhash64(
        *(quote_identifier(name) for name, dtype in df.dtypes if "map<" not in dtype)
    )
    deduped_df = df.groupBy(row_hash, ingest_date(), *columns).agg(
        F.count("*").alias("copies")
    )
    record_cols = [
        F.col(f"_{df.columns.index(name)}").alias(name) for name in RECORD_COLUMNS
    ]
    return deduped_df.select(*record_cols, "ingest_date", "copies")


def curate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate raw ``line`` values per partition like :func:`curate`, skipping non-objects.

    Records are compared as JSON values without a schema, so results do not depend on other lines.
    Null and missing fields are equal, as are 1 and 1.0, but 3 and "3" are not. Among duplicates,
    the record whose serialized JSON sorts first is kept, with its original values.
    """
    records = with_record(lines).where(F.isnotnull("record"))
    content_hash = F.unhex(F.sha2(canonicalize_json(F.col("printed")), 256))
    deduped_df = (
        computed_once(records, printed=F.to_json("record"))
        .groupBy(content_hash.alias("content"), *PARTITION_COLUMNS)
        .agg(F.min("printed").alias("printed"), F.count("*").alias("copies"))
    )
    record = F.col("record")
    nested = {
        name: F.try_variant_get(record, f"$.{name}", "variant")
        for name in NESTED_COLUMNS
    }
    fields = {
        name: F.when(~F.is_variant_null(value), value) for name, value in nested.items()
    } | {
        "generated": get_integer(record, "$.generated"),
        "geometry_type": F.try_variant_get(record, "$.geometry_type", "string"),
    }
    curated_df = computed_once(deduped_df, record=F.parse_json("printed")).withColumns(
        fields
    )
    return curated_df.select(*RECORD_COLUMNS, ingest_date(), "copies")
