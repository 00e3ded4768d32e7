"""Versioned storage for a job's output: Parquet tables that are committed atomically.

Every write goes to a new folder. `commit` then adds a small JSON manifest to `_versions/` listing
the folders of every table, and readers use the latest manifest. A job that stops before committing
leaves no visible changes, a table can be overwritten while it is being read, and no files are ever
deleted. Each location supports only one writer at a time.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesflow.session import run_concurrently
from seriesflow.sources import files
from seriesflow.sources.scratch import new_scratch_path

# Maximum number of similarly sized folders a frequently read table can have before they are compacted.
MAX_FOLDERS = 8
SMALL_FOLDER_BYTES = 64 << 10

NamedColumns = tuple[str, Sequence[str]]


class Store:
    """The latest committed version of an output location, plus this instance's uncommitted writes.

    If no location is given, a new, empty store is created in the shared scratch folder. `notes` holds
    small metadata values, such as job progress, that are committed with the tables.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = files.qualify_path(
            spark, str(location or new_scratch_path(spark, "output"))
        )
        self.version, self.notes, self._tables = 0, {}, {}
        version_files = files.list_names(spark, f"{self.location}/_versions")
        latest_file = max(
            (name for name in version_files if name.endswith(".json")), default=None
        )
        if latest_file:
            manifest = json.loads(
                files.read_text(spark, f"{self.location}/_versions/{latest_file}")
            )
            self.version = manifest["version"]
            self.notes = manifest["notes"]
            self._tables = manifest["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet folders."""
        if name not in self:
            raise FileNotFoundError(
                f"no table '{name}' has been published at {self.location}"
            )
        return [f"{self.location}/{part}" for part in self._parts(name)]

    def partition_column(self, name: str) -> str | None:
        """Return a table's partition column, or None if it is unpartitioned."""
        return self._tables[name].get("partition_column")

    def read(
        self, name: str, partition_filter: Callable[[str], bool] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruning partitions with a predicate on the partition value."""
        folders = self.folders(name)
        if partition_filter:
            folders = [
                folder
                for folder in folders
                if partition_filter(folder.rpartition("=")[2])
            ]
        return self._scan(StructType.fromJson(self._tables[name]["schema"]), folders)

    def unseen(self, df: DataFrame, key: str, *table_names: str) -> DataFrame:
        """Anti-join against the named tables on `key`, so that a rerun skips rows already processed."""
        for name in table_names:
            if name in self:
                df = df.join(self.read(name).select(key), key, "left_anti")
        return df

    def create(self, **tables: DataFrame) -> None:
        """Create each table if it does not already exist."""
        self.replace(**{name: df for name, df in tables.items() if name not in self})

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite each table."""
        self.write(replace=tables, append={})

    def append(self, **tables: DataFrame) -> None:
        """Append rows to each table, creating it if necessary."""
        self.write(replace={}, append=tables)

    def write(
        self, replace: Mapping[str, DataFrame], append: Mapping[str, DataFrame]
    ) -> None:
        """Overwrite the `replace` tables and append to the `append` tables concurrently."""
        tables = {**replace, **append}
        parts = {name: self.new_part(name) for name in tables}

        def write_part(name: str) -> None:
            tables[name].write.parquet(f"{self.location}/{parts[name]}")

        run_concurrently(self.spark, write_part, tables)
        for name, part in parts.items():
            retained_parts = self._parts(name) if name in append else []
            self._record(name, tables[name].schema, [*retained_parts, part])

    def tidy(self, name: str) -> None:
        """Run size-tiered compaction, merging any tier that has more than `MAX_FOLDERS` folders.

        Intended for tables that are read after every append. A row is rewritten only when its folder grows
        several times larger, so a long-running stream's cost per batch doesn't grow with the table.
        """
        if len(self._parts(name)) <= MAX_FOLDERS:
            return
        parts_by_tier = defaultdict(list)
        for part in self._parts(name):
            size = max(
                files.get_size_bytes(self.spark, f"{self.location}/{part}"),
                SMALL_FOLDER_BYTES,
            )
            parts_by_tier[
                math.floor(math.log(size / SMALL_FOLDER_BYTES, MAX_FOLDERS))
            ].append(part)
        for tier_parts in parts_by_tier.values():
            if len(tier_parts) > MAX_FOLDERS:
                df = self._scan(
                    self.read(name).schema,
                    [f"{self.location}/{part}" for part in tier_parts],
                )
                self._record(
                    name,
                    df.schema,
                    [part for part in self._parts(name) if part not in tier_parts],
                )
                self.append(**{name: df.hint("rebalance")})

    def forget(self, name: str) -> None:
        """Drop a table from future versions without deleting its files."""
        self._tables.pop(name, None)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        replaced_values: Collection[str] = (),
    ) -> None:
        """Partition `df` by `column` and overwrite the table's matching partitions.

        Partitions in `replaced_values` are dropped even if `df` has no rows for them. The partition column
        is stored only in the folder names.
        """
        part, subdirs = self._write_partitioned(name, df, column)
        replaced_subdirs = {
            *subdirs,
            *(f"{column}={value}" for value in replaced_values),
        }
        retained_parts = [
            path
            for path in self._parts(name)
            if path.rpartition("/")[2] not in replaced_subdirs
        ]
        self._record(
            name,
            df.drop(column).schema,
            retained_parts + [f"{part}/{subdir}" for subdir in subdirs],
        )
        self._tables[name]["partition_column"] = column

    def sift(
        self, df: DataFrame, condition: Column, good: NamedColumns, bad: NamedColumns
    ) -> tuple[DataFrame, DataFrame]:
        """Append rows matching `condition` to one table and the rest to another, in a single pass.

        `good` and `bad` specify each table's name and columns. Returns the rows appended to each.
        """
        (good_name, good_columns), (bad_name, bad_columns) = good, bad
        routed_df = df.select(
            F.when(condition, good_name).otherwise(bad_name).alias("table"),
            *dict.fromkeys([*good_columns, *bad_columns]),
        )
        # Both tables are written with all columns, so null out reject-only columns (raw text) in valid rows.
        bad_only_columns = [
            column for column in bad_columns if column not in good_columns
        ]
        routed_df = routed_df.withColumns(
            {
                column: F.when(F.col("table") == bad_name, F.col(column))
                for column in bad_only_columns
            }
        )
        part, subdirs = self._write_partitioned(
            f"{good_name}_and_{bad_name}", routed_df, "table"
        )
        appended_dfs = []
        for name, columns in (good, bad):
            schema = routed_df.select(*columns).schema
            new_parts = [
                f"{part}/{subdir}" for subdir in subdirs if subdir == f"table={name}"
            ]
            self._record(name, schema, self._parts(name) + new_parts)
            appended_dfs.append(
                self._scan(schema, [f"{self.location}/{path}" for path in new_parts])
            )
        return appended_dfs[0], appended_dfs[1]

    def commit(self, **notes) -> None:
        """Atomically publish all writes since the last commit, along with the metadata in `notes`."""
        self.notes.update(notes)
        manifest = {
            "version": self.version + 1,
            "notes": self.notes,
            "tables": self._tables,
        }
        path = f"{self.location}/_versions/{manifest['version']:010d}.json"
        files.create_text_file(self.spark, path, json.dumps(manifest))
        self.version += 1

    def publish(self, name: str, df: DataFrame, **other_tables: DataFrame) -> DataFrame:
        """Overwrite the named table and any `other_tables`, commit, and read the named table back."""
        self.replace(**{name: df}, **other_tables)
        self.commit()
        return self.read(name)

    def new_part(self, name: str) -> str:
        """Return a unique folder path for the next version, relative to the store's location."""
        return f"{name}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def _parts(self, name: str) -> list[str]:
        return self._tables[name]["parts"] if name in self else []

    def _record(self, name: str, schema: StructType, parts: list[str]) -> None:
        self._tables[name] = {"schema": schema.jsonValue(), "parts": parts}

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def _write_partitioned(
        self, name: str, df: DataFrame, column: str
    ) -> tuple[str, list[str]]:
        part = self.new_part(name)
        df.write.partitionBy(column).parquet(f"{self.location}/{part}")
        entries = files.list_names(self.spark, f"{self.location}/{part}")
        return part, [entry for entry in entries if entry.startswith(f"{column}=")]
