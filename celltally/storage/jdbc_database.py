"""JDBC storage backend for relational databases such as PostgreSQL."""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from celltally.functions.columns import nested_lit
from celltally.functions.time import (
    HOUR,
    MICROS_PER_SECOND,
    time_partition_columns,
    is_in_wrong_partition,
)
from celltally.schemas import FOLDER
from celltally.storage.database import Database, Table
from celltally.storage.hour_folders import (
    HourPartition,
    collect_partitions,
    in_partitions,
)
from celltally.storage.workspace import cached, empty_dataframe

_ROW_NUMBER = "staged_row"
_HEX_DIGITS = "0123456789abcdef"
_DEFAULT_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}


@dataclass(frozen=True)
class _Write:
    """A write that deletes the rows whose keys appear in `matching`, then inserts `rows`."""

    table: Table
    rows: DataFrame
    matching: DataFrame | None = None


class JdbcDatabase(Database):
    """JDBC backend that loads staging tables in parallel and commits them in one transaction.

    Writes are atomic, and a task retried after it has committed (e.g. on executor loss) produces
    no duplicates. `options` are Spark JDBC data source options, including credentials.
    `connections` limits the number of tasks that access the database concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        self._options = {**_DEFAULT_OPTIONS, **(options or {})}

    def create(self, table: Table) -> None:
        try:
            empty_dataframe(self.spark, table.schema).write.jdbc(
                self.url, table.name, None, self._options
            )
        except AnalysisException as error:
            # The JDBC source has no error class for this case, so match on the message.
            if "already exists" not in str(error):
                raise
        else:
            if table.is_timed:
                # Index the timestamp: micro-batches and hourly runs query a growing table by time.
                index_name = f"{table.name.rpartition('.')[2]}_by_time"
                self._transaction(
                    [f'CREATE INDEX {index_name} ON {table.name} ("timestamp")']
                )
        if table.replaced_by_hour:
            self.create(_misfiled_rows_table(table))

    def read(self, table: Table) -> DataFrame:
        predicates = (
            self._id_ranges(table.schema["id"]) if "id" in table.columns else None
        )
        df = self.spark.read.jdbc(
            self.url, table.name, predicates=predicates, properties=self._options
        )
        return df.select(*table.columns)

    def read_hours(self, table: Table, hours: Collection[HourPartition]) -> DataFrame:
        event_hours_df = _filter_by_event_hours(self.read(table), hours)
        if not table.replaced_by_hour:
            return event_hours_df
        misfiled_df = self.read(_misfiled_rows_table(table))
        return event_hours_df.exceptAll(
            _filter_by_event_hours(misfiled_df, hours)
        ).union(misfiled_df.filter(in_partitions(hours)))

    def append(self, table: Table, df: DataFrame) -> None:
        self._commit(_Write(table, df))

    def replace_hours(
        self, table: Table, df: DataFrame, hours: Collection[HourPartition]
    ) -> None:
        misfiled_df = self.read(_misfiled_rows_table(table))
        stale_df = misfiled_df.filter(in_partitions(hours))
        other_hours = set(
            collect_partitions(stale_df.withColumns(time_partition_columns()))
        ).difference(hours)
        retained_target_df = _filter_by_event_hours(
            misfiled_df.filter(~in_partitions(hours)), hours
        )
        retained_other_df = _filter_by_event_hours(
            self.read(table), other_hours
        ).exceptAll(_filter_by_event_hours(stale_df, other_hours))
        epoch_seconds = nested_lit(
            [hour.number * HOUR for hour in other_hours.union(hours)], "array<long>"
        )
        hour_starts = F.explode(
            F.transform(epoch_seconds, lambda x: F.timestamp_seconds(x))
        )
        with cached(df):
            self._commit(
                _Write(
                    table,
                    df.unionByName(retained_target_df).unionByName(retained_other_df),
                    self.spark.range(1).select(hour_starts.alias("timestamp")),
                ),
                _Write(
                    _misfiled_rows_table(table),
                    df.filter(is_in_wrong_partition()),
                    stale_df.select(*FOLDER.names).distinct(),
                ),
            )

    def upsert(
        self, table: Table, df: DataFrame, keys: DataFrame | None = None
    ) -> None:
        self._commit(
            _Write(table, df, (df if keys is None else keys).select(*table.key))
        )

    def _commit(self, *writes: _Write) -> None:
        staging_tables: list[str] = []
        statements = []
        try:
            for write in writes:
                if write.matching is not None:
                    source = self._stage(write.table, write.matching, staging_tables)
                    statements.append(
                        self._delete(write.table, source, write.matching.schema)
                    )
                source = self._stage(
                    write.table, write.rows.select(*write.table.columns), staging_tables
                )
                statements.append(self._insert(write.table, source))
            self._transaction(statements)
        finally:
            if staging_tables:
                self._transaction([f"DROP TABLE {name}" for name in staging_tables])

    def _stage(self, table: Table, df: DataFrame, staging_tables: list[str]) -> str:
        """Load `df` into a new staging table, with row IDs that are stable across task retries."""
        table_name = f"{table.name}_{uuid.uuid4().hex[:12]}"
        numbered_df = (
            df.repartition(self.connections, *df.columns)
            .sortWithinPartitions(*df.columns)
            .withColumn(_ROW_NUMBER, F.monotonically_increasing_id())
        )
        numbered_df.limit(0).write.jdbc(
            self.url, table_name, "errorifexists", self._options
        )
        staging_tables.append(table_name)
        self._load(numbered_df, table_name)
        return table_name

    def _load(self, df: DataFrame, table_name: str) -> None:
        df.write.jdbc(self.url, table_name, "append", self._options)

    def _delete(self, table: Table, source: str, key_schema: StructType) -> str:
        conditions = []
        for field in key_schema:
            left = self._column(field, "s.")
            right = self._column(field, f"{table.name}.")
            conditions.append(f"{left} = {right}")
            if field.dataType == StringType():
                # Standard SQL ignores trailing spaces in string comparisons.
                conditions.append(f"LENGTH({left}) = LENGTH({right})")
        predicate = " AND ".join(conditions)
        return f"DELETE FROM {table.name} WHERE EXISTS (SELECT 1 FROM {source} s WHERE {predicate})"

    def _insert(self, table: Table, source: str) -> str:
        column_list = ", ".join(f'"{name}"' for name in table.columns)
        select_list = ", ".join(
            f'{self._column(field)} AS "{field.name}"' for field in table.schema
        )
        dedup_query = f'SELECT DISTINCT "{_ROW_NUMBER}", {select_list} FROM {source}'
        return f"INSERT INTO {table.name} ({column_list}) SELECT {column_list} FROM ({dedup_query}) s"

    def _column(self, field: StructField, qualifier: str = "") -> str:
        """Render a column as SQL. On Derby, Spark strings are CLOBs and need a cast to compare."""
        column = f'{qualifier}"{field.name}"'
        if field.dataType == StringType() and self.url.startswith("jdbc:derby:"):
            return f"CAST({column} AS VARCHAR(32672))"
        return column

    def _id_ranges(self, field: StructField) -> list[str] | None:
        """Return predicates that cover all IDs and partition UUIDs evenly across connections."""
        num_partitions = min(self.connections, len(_HEX_DIGITS))
        if num_partitions == 1:
            return None
        column = self._column(field)
        bounds = [
            _HEX_DIGITS[i * len(_HEX_DIGITS) // num_partitions]
            for i in range(1, num_partitions)
        ]
        return [
            f"{column} < '{bounds[0]}' OR {column} IS NULL",
            *(
                f"{column} >= '{low}' AND {column} < '{high}'"
                for low, high in pairwise(bounds)
            ),
            f"{column} >= '{bounds[-1]}'",
        ]

    def _transaction(self, statements: list[str]) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


def _misfiled_rows_table(table: Table) -> Table:
    """Return the auxiliary table of rows whose hour partition differs from their event hour.

    Their partition columns are stored here so that the serving table's schema stays unchanged.
    """
    return Table(
        f"{table.name}_misfiled", StructType(table.schema.fields + FOLDER.fields)
    )


def _filter_by_event_hours(
    df: DataFrame, hours: Collection[HourPartition]
) -> DataFrame:
    """Filter to rows whose timestamp falls in `hours` and add the time partition columns."""
    return (
        df.filter(_time_range_predicate(hours))
        .withColumns(time_partition_columns())
        .filter(in_partitions(hours))
    )


def _time_range_predicate(hours: Collection[HourPartition]) -> Column:
    """Return a range filter spanning `hours`, simple enough for JDBC predicate pushdown."""
    if not hours:
        return F.lit(False)
    micros_per_hour = HOUR * MICROS_PER_SECOND
    bounds = (
        min(hours).number * micros_per_hour,
        (max(hours).number + 1) * micros_per_hour - 1,
    )
    return F.col("timestamp").between(
        *(F.timestamp_micros(F.lit(micros)) for micros in bounds)
    )
