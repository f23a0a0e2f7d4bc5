"""Names, schemas, partitioning and bucketing of the tables that the jobs read and write."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from forgelens.functions.times import utc_date

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# The column where the ingestion connector writes each event's raw JSON.
PAYLOAD_COLUMN = "_airbyte_data"

# The partition column of every date-partitioned table.
DAY_COLUMN = "event_date"
# Silver's other partition column: the load timestamp in microseconds. No row in the partition
# was loaded later.
LOAD_COLUMN = "load_id"


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def day_label() -> Column:
    """Format the partition date like ``2024-03-01``, or as an empty string if it is null."""
    return coalesce(col(DAY_COLUMN).cast("string"), lit(""))


def quoted(name: str) -> str:
    """Escape and quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its schema and storage layout.

    ``partitions`` holds the partition columns, which are not part of ``schema``, and ``day``
    computes the partition date. ``bucket_key`` buckets the table so joins on it can skip a shuffle.
    """

    name: str
    schema: StructType
    partitions: StructType = field(default_factory=StructType)
    day: Callable[[], Column] | None = None
    bucket_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def with_columns(self, **types: DataType) -> Table:
        """Return a copy of this definition with additional columns."""
        return replace(self, schema=StructType([*self.schema, *columns(**types)]))

    def with_day(self, df: DataFrame) -> DataFrame:
        """Add the date partition column if the table defines one and it is missing."""
        needs_day_column = self.day and DAY_COLUMN not in df.columns
        return df.withColumn(DAY_COLUMN, self.day()) if needs_day_column else df

    def conformed(self, df: DataFrame) -> DataFrame:
        """Cast and order columns to match the schema, keeping any extra columns at the end."""
        column_types = {
            quoted(column.name): column.dataType.simpleString()
            for column in self.schema
        }
        extra_columns = [
            name for name in map(quoted, df.columns) if name not in column_types
        ]
        casts = [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        ]
        return df.selectExpr(*casts, *extra_columns)

    def ddl(
        self,
        name: str,
        buckets: int | None = None,
        location: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> str:
        """Build the ``CREATE TABLE`` statement for this table under the given name."""
        columns_ddl = StructType([*self.schema, *self.partitions]).toDDL()
        clauses = [f"CREATE TABLE {name} ({columns_ddl}) USING parquet"]
        if options:
            option_pairs = [
                f"{option} {to_sql_literal(value)}" for option, value in options.items()
            ]
            clauses.append(f"OPTIONS ({', '.join(option_pairs)})")
        if self.partitions:
            clauses.append(f"PARTITIONED BY ({', '.join(self.partitions.names)})")
        if buckets:
            key = self.bucket_key
            clauses.append(
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
            )
        if location:
            clauses.append(f"LOCATION {to_sql_literal(location)}")
        return " ".join(clauses)


# Partition schemas for tables partitioned by batch number and by date.
BATCH_PARTITIONING = columns(batch_no=LONG)
DAY_PARTITIONING = columns(**{DAY_COLUMN: DATE})

# Fetcher output tables.
FETCH_RUNS = Table(
    "fetch_runs", columns(run_id=LONG, started_at=TIMESTAMP, http_status=INT)
)
DOWNLOADS = Table(
    "archive_downloads",
    columns(download_id=LONG, file_name=STRING, fetched_at=TIMESTAMP, body=BINARY),
)
ARCHIVE_LINES = Table(
    "archive_lines", columns(line_id=LONG, file_name=STRING, line=STRING)
)

# Bronze: one row per record delivery, with the raw payload unchanged.
BRONZE = Table(
    "bronze_events",
    columns(record_id=LONG, emitted_at=TIMESTAMP, **{PAYLOAD_COLUMN: STRING}),
)

# Silver: one typed row per event, with its load timestamp.
_EVENT_COLUMN_TYPES = {
    "event_id": LONG,
    "event_type": STRING,
    "created_at": TIMESTAMP,
    "actor_id": LONG,
    "actor_login": STRING,
    "repo_id": LONG,
    "repo_name": STRING,
    "org_id": LONG,
    "org_login": STRING,
}
EVENT_COLUMNS = list(_EVENT_COLUMN_TYPES)
SILVER = Table(
    "silver_events",
    columns(**_EVENT_COLUMN_TYPES, loaded_at=TIMESTAMP),
    partitions=columns(**{LOAD_COLUMN: LONG, DAY_COLUMN: DATE}),
    day=lambda: utc_date("created_at"),
)

# Gold state: each counter's incremental cursor into silver, and its counts per key.
CURSORS = Table(
    "gold_cursors",
    columns(
        table_name=STRING,
        last_processed_timestamp=TIMESTAMP,
        last_update_time=TIMESTAMP,
    ),
)
_COUNT_COLUMN_TYPES = {"event_count": LONG, "last_updated": TIMESTAMP}
TYPE_COUNTS = Table("type_counts", columns(event_type=STRING, **_COUNT_COLUMN_TYPES))
ACTOR_COUNTS = Table(
    "actor_counts",
    columns(actor_login=STRING, **_COUNT_COLUMN_TYPES),
    bucket_key="actor_login",
)
REPO_COUNTS = Table(
    "repo_counts",
    columns(repo_name=STRING, **_COUNT_COLUMN_TYPES),
    bucket_key="repo_name",
)
TIME_COUNTS = Table(
    "time_counts",
    columns(
        hour_of_day=INT,
        day_of_week_index=INT,
        day_of_week_name=STRING,
        **_COUNT_COLUMN_TYPES,
    ),
)

# Gold results, which the dashboard reads.
SUMMARY = Table(
    "summary_metrics",
    columns(metric_name=STRING, value=LONG, percentage=DOUBLE, last_updated=TIMESTAMP),
)
EVENT_DISTRIBUTION = Table(
    "event_distribution",
    columns(
        event_type=STRING, event_count=LONG, percentage=DOUBLE, last_updated=TIMESTAMP
    ),
)
_LEADERBOARD_COLUMN_TYPES = {
    "event_count": LONG,
    "percentage_of_total": DOUBLE,
    "last_updated": TIMESTAMP,
}
TOP_ACTORS = Table(
    "top_actors", columns(rank=LONG, actor_login=STRING, **_LEADERBOARD_COLUMN_TYPES)
)
TOP_REPOS = Table(
    "top_repos", columns(rank=LONG, repo_name=STRING, **_LEADERBOARD_COLUMN_TYPES)
)

# Manually labeled accounts.
ACTOR_LABELS = Table("actor_labels", columns(actor_id=LONG, automated=BOOLEAN))
