"""Flatten the warehouse's semi-structured columns into typed columns for analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.functions.json_values import get_number, get_string, get_exact_integer
from seismolake.functions.times import to_instant

# Some publishers use this string as a null placeholder.
NULL_TEXT = "None"


def typed_rows(warehouse: DataFrame) -> DataFrame:
    """Return one typed row per warehouse row. Failed conversions yield null; no row is dropped."""
    properties = F.col("properties")
    position = F.col("geometry_coordinates")
    return warehouse.select(
        "ingest_date",
        to_instant(F.col("generated")).alias("generated_ts"),
        to_instant(get_exact_integer(properties, "$.time")).alias("event_ts"),
        *(
            F.nullif(get_string(properties, f"$.{name}"), F.lit(NULL_TEXT)).alias(name)
            for name in ("net", "code", "place", "alert")
        ),
        *(get_number(properties, f"$.{name}").alias(name) for name in ("mag", "mmi")),
        get_exact_integer(properties, "$.felt").alias("felt"),
        *(
            get_number(position, f"$[{index}]").alias(name)
            for index, name in enumerate(("lon", "lat", "depth"))
        ),
    )
