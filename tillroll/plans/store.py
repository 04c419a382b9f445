"""Stored tables with safe replacement.

A reload must never leave a reader with an empty or half-written table, and
the three gold tables must change together. Plain Parquet has no
transactions, and an ``INSERT OVERWRITE`` that fails midway leaves the
table empty. So every load writes a new, immutable version folder of each
table and only then publishes it by appending one small row per table to a
publish log; the append of one Spark write job is the commit point, which
makes a set of tables published in one call change together. Readers take
the latest published version of a table. A failed load never reaches the
publish step and the previous versions stay current.

Published tables are also registered in the session catalog as
``database.table`` (databases created if missing) so they can be queried by
name; the log, not the catalog, is the source of truth, and
:meth:`TableStore.register_all` restores the names in a new session.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tillroll.session import remove_folder

log = logging.getLogger(__name__)

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("database", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("publish_id", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)


def within_width(c: Column, name: str, width: int) -> Column:
    """``c`` unchanged, or a query failure when it holds more than ``width`` characters."""
    return F.when(
        F.length(c) > width,
        F.raise_error(F.concat(F.lit(f"value too long for {name} (at most {width} characters): '"), c, F.lit("'"))),
    ).otherwise(c)


def enforce_widths(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    return df.select(*[within_width(F.col(c), c, widths[c]).alias(c) if c in widths else F.col(c) for c in df.columns])


class TableStore:
    """Versioned tables under one root folder, published through an append-only log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_published"
        self._scratch: set[str] = set()
        self._staged: set[str] = set()

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None

    def current_location(self, database: str, table: str) -> str | None:
        entries = self._log()
        if entries is None:
            return None
        latest = (
            entries.where((F.col("database") == database) & (F.col("table") == table))
            .orderBy(F.desc("publish_id"))
            .select("location")
            .limit(1)
            .collect()
        )
        return latest[0]["location"] if latest else None

    def read(self, database: str, table: str) -> DataFrame:
        location = self.current_location(database, table)
        if location is None:
            raise LookupError(f"{database}.{table} has not been published under {self.root}")
        return self.spark.read.parquet(location)

    def read_together(self, *keys: tuple[str, str]) -> list[DataFrame]:
        """Several tables as of one moment: a publish made meanwhile shows in all of them or in none.

        The catalog names change one by one; readers that need tables to agree use this.
        """
        entries = self._log()
        newest: dict[tuple[str, str], str] = {}
        if entries is not None:
            latest = entries.groupBy("database", "table").agg(F.max_by("location", "publish_id").alias("location"))
            newest = {(r["database"], r["table"]): r["location"] for r in latest.collect()}
        missing = [".".join(k) for k in keys if k not in newest]
        if missing:
            raise LookupError(f"{', '.join(missing)} not published under {self.root}")
        return [self.spark.read.parquet(newest[k]) for k in keys]

    def exists(self, database: str, table: str) -> bool:
        return self.current_location(database, table) is not None

    def stage(self, database: str, table: str, df: DataFrame) -> str:
        """Write ``df`` as a new unpublished version and return its location."""
        location = f"{self.root}/{database}/{table}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(location)
        self._staged.add(location)
        return location

    def stored_versions(self, database: str, table: str) -> list[str]:
        """The locations of all published versions of a table that have not been removed."""
        entries = self._log()
        if entries is None:
            return []
        own = entries.where((F.col("database") == database) & (F.col("table") == table)).select("location").distinct()
        return sorted(r["location"] for r in own.collect() if self._is_stored(r["location"]))

    def _is_stored(self, location: str) -> bool:
        try:
            self.spark.read.parquet(location)
            return True
        except AnalysisException:  # removed since it was published
            return False

    def remove_version(self, location: str) -> bool:
        """Remove a version that this store wrote in the current run; any other path is left alone."""
        if location not in self._staged or not remove_folder(self.spark, location):
            return False
        self._staged.discard(location)
        return True

    def scratch(self, df: DataFrame) -> str:
        """Write an intermediate result once so several later jobs read it instead of recomputing it.

        The folder is never published; :meth:`discard` removes it when the run is done.
        """
        location = f"{self.root}/_scratch/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(location)
        self._scratch.add(location)
        return location

    def discard(self, location: str) -> None:
        """Remove a scratch folder this store wrote in the current run; any other path is left alone."""
        if location not in self._scratch:
            return
        if not remove_folder(self.spark, location):
            log.warning("could not remove scratch folder %s", location)
            return
        self._scratch.discard(location)

    def publish(self, locations: dict[tuple[str, str], str]) -> None:
        """Make staged versions current, all in one commit."""
        publish_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        now = dt.datetime.now()
        rows = [(db, tbl, loc, publish_id, now) for (db, tbl), loc in locations.items()]
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        for (db, tbl), loc in locations.items():
            self._register(db, tbl, loc)

    def _register(self, database: str, table: str, location: str) -> None:
        """Point the catalog name at ``location``; best effort, as the log already holds the truth."""
        name = f"`{database}`.`{table}`"
        try:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/{database}'")
            if not self.spark.catalog.tableExists(f"{database}.{table}"):
                try:
                    self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
                    return
                except AnalysisException:
                    pass  # created meanwhile by another job of this session; repoint it below
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        except Exception as error:  # the tables are published; a catalog that is down must not undo that
            log.warning("could not register %s.%s at %s: %s", database, table, location, error)

    def register_all(self) -> None:
        """Register the latest version of every published table in this session's catalog."""
        entries = self._log()
        if entries is None:
            return
        latest = entries.withColumn(
            "_n", F.row_number().over(Window.partitionBy("database", "table").orderBy(F.desc("publish_id")))
        ).where("_n = 1")
        for row in latest.collect():
            self._register(row["database"], row["table"], row["location"])
