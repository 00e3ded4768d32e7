"""Discover raw CSV files under a path and read them as input splits, regardless of file size."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators.joins import join_dimension
from seriesflow.operators.ordering import Series, with_unbounded_windows
from seriesflow.sources.scratch import materialize

STATION_IN_PATH = r"/station_id=(-?\d+)/"


@dataclass(frozen=True)
class LooseFiles:
    """The raw `text` of a set of files and a `listing` of their `file_id`, `station_id`, `path` and `version`.

    `file_id` is a hash of the path. `station_id` is parsed from a `station_id=N` directory in the path
    and defaults to 0. `version` holds the file size and modification time.
    """

    text: DataFrame
    listing: DataFrame

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, pattern: str = "*.csv"
    ) -> "LooseFiles":
        """Recursively list files at or under `root` that match `pattern`, without reading their contents."""
        read_options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
        files_df = spark.read.load(root, "binaryFile", **read_options)
        station_id = F.regexp_extract("path", STATION_IN_PATH, 1).try_cast("bigint")
        listing_df = files_df.select(
            F.xxhash64("_metadata.file_path").alias("file_id"),
            F.coalesce(station_id, F.lit(0)).alias("station_id"),
            "path",
            F.struct(
                "length", F.unix_micros("modificationTime").alias("written")
            ).alias("version"),
        )
        return cls(
            spark.read.text(root, lineSep="\n", **read_options), materialize(listing_df)
        )

    def without(self, loaded_df: DataFrame) -> "LooseFiles":
        """Exclude files already listed in `loaded_df`. Raise `ValueError` if any has changed since it was loaded."""
        versions_df = loaded_df.select("file_id", F.col("version").alias("loaded"))
        changed_files = (
            self.listing.join(versions_df, "file_id")
            .filter("version != loaded")
            .select("path")
            .take(5)
        )
        if changed_files:
            paths = ", ".join(file.path for file in changed_files)
            raise ValueError(
                f"changed since it was loaded: {paths}; deliver new lines in a new file, or load afresh"
            )
        return replace(
            self,
            listing=materialize(self.listing.join(versions_df, "file_id", "left_anti")),
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Every non-empty `line` with its `file_id`, `station_id` and 1-based `line_no`.

        Each task numbers the lines of its input split on read, and the result is materialized. Cumulative line
        counts over a file's splits then provide each split's offset, which avoids shuffling the lines.
        """
        return _with_line_numbers(
            self._stored.filter("filled"), self._splits, ["file_id", "split"]
        )

    @cached_property
    def first_lines(self) -> DataFrame:
        """The first non-empty line of each file, with the same schema as `lines`.

        Per-split statistics give the `read_no` range of these lines, so the scan can skip data outside it.
        """
        first_splits_df = self._splits.filter(
            "filled_before = 0 AND first_filled IS NOT NULL"
        )
        first_splits_df = first_splits_df.withColumnRenamed("first_filled", "read_no")
        min_read_no, max_read_no = first_splits_df.agg(
            F.min("read_no"), F.max("read_no")
        ).first()
        candidates_df = self._stored.filter(
            F.col("read_no").between(min_read_no, max_read_no)
        )
        return _with_line_numbers(
            candidates_df, first_splits_df, ["file_id", "split", "read_no"]
        )

    @cached_property
    def _stored(self) -> DataFrame:
        """Materialized raw lines. `filled` flags non-empty lines, and `read_no` is consecutive within a `split`."""
        min_mtime = self.listing.agg(F.min("version.written")).first()[0]
        recent_df = self.text.filter(
            F.unix_micros("_metadata.file_modification_time") >= F.lit(min_mtime)
        )
        lines_df = recent_df.select(
            F.xxhash64("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("read_no"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
        return materialize(lines_df.withColumn("filled", F.col("line") != ""))

    @cached_property
    def _splits(self) -> DataFrame:
        """Line statistics for each input split.

        `first` and `first_filled` are the `read_no` of the split's first line and first non-empty line.
        `before` is the number of lines in earlier splits of the same file.
        """
        splits_df = self._stored.groupBy("file_id", "split").agg(
            F.min("read_no").alias("first"),
            F.min(F.when(F.col("filled"), F.col("read_no"))).alias("first_filled"),
            F.count("*").alias("lines"),
            F.count_if("filled").alias("filled_lines"),
        )
        joined_df = materialize(
            splits_df.join(self.listing.select("file_id", "station_id"), "file_id")
        )
        totals = {"before": F.col("lines"), "filled_before": F.col("filled_lines")}
        return materialize(
            with_unbounded_windows(
                joined_df, Series(("split",), ("file_id",)), totals=totals
            )
        )


def _with_line_numbers(
    lines_df: DataFrame, splits_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    joined_df = join_dimension(lines_df, splits_df, join_keys, ["read_no"], "inner")
    return joined_df.selectExpr(
        "file_id", "station_id", "before + read_no - first + 1 AS line_no", "line"
    )
