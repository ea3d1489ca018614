"""The warehouse: a six-column Parquet catalog table, with nested values stored as VARIANT.

Each load writes to a new folder, then updates the location of the table or its date partitions.
Readers never see a partial load, and a failed load needs no cleanup before the next one.
"""

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from seismolake import schemas
from seismolake.functions.json_values import parse_json
from seismolake.functions.sql_text import quote_identifier, quote_literal
from seismolake.operators.curation import add_missing_record_columns
from seismolake.session import SHREDDING_SETTING, session_settings
from seismolake.sources.catalog import create_database
from seismolake.sources.filesystem import glob_paths, make_folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def conform_to_schema(df: DataFrame) -> DataFrame:
    """Conform curated rows to the six-column warehouse schema, regardless of the crawled schema."""
    df = add_missing_record_columns(df)
    variant_columns = {
        name: _to_variant(name, df.schema[name].dataType)
        for name in schemas.NESTED_COLUMNS
    }
    scalar_columns = {
        "generated": F.col("generated").try_cast("bigint"),
        "geometry_type": F.col("geometry_type").cast("string"),
    }
    return df.withColumns(variant_columns | scalar_columns).select(
        *schemas.WAREHOUSE_COLUMNS
    )


def _to_variant(column: str, data_type: DataType) -> Column:
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return F.to_variant_object(column)
    return F.col(column).cast("variant")


def from_json_text(df: DataFrame) -> DataFrame:
    """Parse an export's JSON text columns as VARIANT. Malformed JSON is kept as a string value."""
    return df.withColumns(
        {
            name: F.coalesce(parse_json(name), F.col(name).cast("variant"))
            for name in schemas.NESTED_COLUMNS
        }
    )


@dataclass(frozen=True)
class Warehouse:
    """A warehouse table, loaded by full refresh or, with ``by_date``, by partition overwrite.

    ``shred`` enables VARIANT shredding, which stores each property in its own Parquet column. Loads
    then take about twice as long, and queries on a few properties about half as long.
    """

    spark: SparkSession
    database: str
    table: str
    by_date: bool = False
    shred: bool = False

    @property
    def name(self) -> str:
        return quote_identifier(self.database, self.table)

    def create(self) -> None:
        """Create the database and an empty table if they do not exist."""
        create_database(self.spark, self.database)
        if self.spark.catalog.tableExists(self.name):
            table_info = self.spark.sql(f"DESCRIBE TABLE {self.name}").collect()
            if (
                any(row.col_name == "# Partition Information" for row in table_info)
                != self.by_date
            ):
                raise ValueError(
                    f"{self.name} was not created with by_date={self.by_date}"
                )
            return
        folder = self._new_folder()
        make_folder(self.spark, folder)
        self.spark.sql(f"""
            CREATE TABLE {self.name} ({schemas.WAREHOUSE}) USING parquet
            {"PARTITIONED BY (ingest_date)" if self.by_date else ""}
            LOCATION {quote_literal(folder)}
        """)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace_all(self, df: DataFrame) -> None:
        """Atomically overwrite the whole table with ``df``."""
        if self.by_date:
            raise ValueError(f"{self.name} is loaded date by date")
        folder = self._write(df)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {quote_literal(folder)}")
        self.spark.catalog.refreshTable(self.name)

    def replace_dates(self, df: DataFrame) -> list[int | None]:
        """Overwrite the date partitions present in ``df``, each atomically, and return the dates."""
        if not self.by_date:
            raise ValueError(f"{self.name} is loaded as a whole")
        folder = self._write(df.hint("rebalance", "ingest_date"), "ingest_date")
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        existing_dates = {
            _parse_partition_date(row.partition) for row in partition_rows
        }
        paths_by_date = {
            _parse_partition_date(path): path
            for path in glob_paths(self.spark, folder, "ingest_date=*")
        }
        new_partitions = []
        for date, path in paths_by_date.items():
            partition = f"PARTITION (ingest_date = {'NULL' if date is None else date})"
            location = f"LOCATION {quote_literal(path)}"
            if date in existing_dates:
                self.spark.sql(f"ALTER TABLE {self.name} {partition} SET {location}")
            else:
                new_partitions.append(f"{partition} {location}")
        if new_partitions:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(new_partitions)}")
        self.spark.catalog.refreshTable(self.name)
        return list(paths_by_date)

    def unused_loads(self) -> list[str]:
        """Return the folders of superseded and failed loads, which can be expired between loads."""
        table_info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
        location = table_info.where("col_name = 'Location'").first().data_type
        active_paths = [location, *self.read().inputFiles()]
        active_path_parts = {part for path in active_paths for part in path.split("/")}
        load_folders = glob_paths(
            self.spark, posixpath.dirname(self._new_folder()), "load-*"
        )
        return [
            folder
            for folder in load_folders
            if posixpath.basename(folder) not in active_path_parts
        ]

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        self.create()
        folder = self._new_folder()
        with session_settings(
            df.sparkSession, {SHREDDING_SETTING: str(self.shred).lower()}
        ):
            conform_to_schema(df).write.partitionBy(*partition_by).parquet(folder)
        return folder

    def _new_folder(self) -> str:
        root = self.spark.catalog.getDatabase(
            quote_identifier(self.database)
        ).locationUri
        return f"{root}/{self.table}/load-{uuid.uuid4().hex}"


def _parse_partition_date(partition_path: str) -> int | None:
    value = posixpath.basename(partition_path).removeprefix("ingest_date=")
    return None if value == _NULL_PARTITION else int(value)
