"""Read the plant's input tables with their declared schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linelytics.session import configure_session
from linelytics.sources import database
from linelytics.sources.files import HadoopFolder
from linelytics.sources.schemas import SCHEMAS, declared_columns

FILE_VERSION_COLUMN = "_file_version"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


class Source:
    """Reads input tables from a `jdbc:` URL or a directory with one `<table>.parquet` file or subdirectory per table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure_session(spark)
        self.location = str(location).rstrip("/")
        self.is_database = self.location.startswith("jdbc:")
        self._extra_columns = {}

    def read(self, table: str) -> DataFrame:
        if self.is_database:
            return database.read_table(self._load_over_jdbc, table)
        return self._checked(
            table, self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))
        )

    def read_with_file_versions(self, table: str) -> DataFrame:
        """Read a Parquet table with each row's file version in `FILE_VERSION_COLUMN`. Filtering on it prunes files."""
        modified_at_expr = (
            "date_format(_metadata.file_modification_time, 'yyyy-MM-dd HH:mm:ss.SSS')"
        )
        version_expr = f"concat_ws(' ', {modified_at_expr}, _metadata.file_size, _metadata.file_path) AS {FILE_VERSION_COLUMN}"
        df = self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))
        return self._checked(table, df.selectExpr("*", version_expr))

    def stream(self, table: str, max_files: int | None = None) -> DataFrame:
        """Read the table as a file stream, with at most `max_files` files per micro-batch."""
        if self.is_database:
            raise ValueError(
                "Streams read files; have the collector write its rows to a folder"
            )
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return self._checked(
            table,
            reader.parquet(
                HadoopFolder(self.spark, self.location).stream_path(f"{table}.parquet")
            ),
        )

    def _path(self, table: str) -> str:
        return f"{self.location}/{table}.parquet"

    def _load_over_jdbc(self, **options: str) -> DataFrame:
        return self.spark.read.load(
            format="jdbc",
            **database.connection_options(self.spark, self.location) | options,
        )

    def _checked(self, table: str, df: DataFrame) -> DataFrame:
        """Validate the stored schema once per table, and drop columns added by partition discovery."""
        if table not in self._extra_columns:
            try:
                stored_schema = self.spark.read.parquet(self._path(table)).schema
            except AnalysisException as error:
                # Treat a directory with no files yet as an empty table.
                if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                    return df
                raise
            check_schema(table, stored_schema)
            expected_columns = declared_columns(table)
            self._extra_columns[table] = [
                name
                for name in stored_schema.names
                if name.lower() not in expected_columns
            ]
        return df.drop(*self._extra_columns[table])


def check_schema(table: str, stored_schema: StructType) -> None:
    """Fail fast on a schema mismatch, since Spark would read a missing column as nulls. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString().removesuffix("_ntz")
        for field in stored_schema
    }
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in declared_columns(table).items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
