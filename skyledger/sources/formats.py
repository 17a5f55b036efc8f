"""Output file formats and the options needed to round-trip data through them."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.parsing import has_unclosed_quote
from skyledger.session import session_settings
from skyledger.sources.filesystem import join_path, create_marker, glob, name_of

_SPLITTABLE_MARKER_PREFIX = "_SPLITTABLE-"
# Spark includes the same UUID in the name of every part file from a single write.
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
# Each task keeps one writer open per partition value to avoid a sort that would spill to disk.
# If a task exceeds this limit, it falls back to sorting the remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*columns).limit(0)


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its options and partition columns."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    def read(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        """Read ``paths`` with ``schema``, or return an empty DataFrame if there are no paths."""
        if not paths:
            return empty_dataframe(spark, schema)
        reader = spark.read.format(self.name).options(**self.options).schema(schema)
        return reader.load(list(paths)).select(*schema.names)

    def write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` to ``folder``, which must not exist."""
        writer = df.write.format(self.name).options(**self.options)
        with session_settings(
            df.sparkSession, _CONCURRENT_WRITER_SETTINGS if self.partition_by else {}
        ):
            writer.partitionBy(*self.partition_by).save(folder)


def _parse_write_id(path: str) -> str | None:
    match = _WRITE_ID_PATTERN.search(name_of(path))
    return match and match[0]


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob metacharacters."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(uri))


class TextFormat(FileFormat, ABC):
    """A text format whose files are splittable unless they contain multiline records.

    Spark splits files at line boundaries, which would corrupt multiline records, so those files are
    read with ``multiLine``. A write with only single-line records leaves a marker identifying its
    files as splittable. Unmarked files are scanned and classified individually.
    """

    @abstractmethod
    def _must_be_read_whole(self) -> Column:
        """Return an aggregate that is true if a file requires ``multiLine`` parsing.

        It is evaluated over one file's lines (``value``), whose order is given by ``place``.
        """

    def _spans_lines(self, df: DataFrame) -> Column:
        return F.lit(False)

    def read(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        return reduce(DataFrame.union, self.read_parts(spark, schema, paths))

    def read_parts(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> list[DataFrame]:
        """Return separate DataFrames for the splittable files and any multiline files."""
        single_line_format = FileFormat(self.name, self.options)
        all_files_df = single_line_format.read(spark, schema, paths)
        markers = [
            marker
            for path in paths
            for marker in glob(spark, join_path(path, f"{_SPLITTABLE_MARKER_PREFIX}*"))
        ]
        splittable_write_ids = set(map(_parse_write_id, markers))
        splittable_files = []
        unmarked_files = []
        multiline_files = []
        for file in map(_escape_glob_path, all_files_df.inputFiles()):
            (
                splittable_files
                if _parse_write_id(file) in splittable_write_ids
                else unmarked_files
            ).append(file)
        if unmarked_files:
            line_position = F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            )
            lines = spark.read.text(unmarked_files).withColumn("place", line_position)
            multiline_flags = lines.groupBy("_metadata.file_path").agg(
                self._must_be_read_whole()
            )
            for file, is_multiline in multiline_flags.collect():
                (multiline_files if is_multiline else splittable_files).append(
                    _escape_glob_path(file)
                )
        if not multiline_files:
            return [all_files_df]
        multiline_format = FileFormat(self.name, {**self.options, "multiLine": "true"})
        file_groups = [
            (single_line_format, splittable_files),
            (multiline_format, multiline_files),
        ]
        return [
            file_format.read(spark, schema, files)
            for file_format, files in file_groups
            if files
        ]

    def write(self, df: DataFrame, folder: str) -> None:
        metrics = Observation()
        super().write(
            df.observe(metrics, F.count_if(self._spans_lines(df)).alias("torn")), folder
        )
        if not metrics.get["torn"]:
            for file in glob(df.sparkSession, join_path(folder, "part-00000-*"))[:1]:
                create_marker(
                    df.sparkSession,
                    join_path(
                        folder, f"{_SPLITTABLE_MARKER_PREFIX}{_parse_write_id(file)}"
                    ),
                )


class CsvFormat(TextFormat):
    """CSV format that supports line breaks in quoted fields."""

    def _must_be_read_whole(self) -> Column:
        return F.bool_or(has_unclosed_quote(F.col("value")))

    def _spans_lines(self, df: DataFrame) -> Column:
        text = F.concat_ws(
            "", *[name for name, dtype in df.dtypes if dtype == "string"]
        )
        return text.contains("\n") | text.contains("\r")


class JsonFormat(TextFormat):
    """JSON Lines format that can also read files containing a single JSON array."""

    def _must_be_read_whole(self) -> Column:
        line = F.col("value")
        opens_array = line.rlike(r"\A\s*\[") & F.try_parse_json(line).isNull()
        return F.min_by(opens_array, F.when(line.rlike(r"\S"), F.col("place")))


PARQUET = FileFormat("parquet")
# Keep row groups small because each open writer buffers one in memory.
PARQUET_BY_YEAR = FileFormat(
    "parquet", {"parquet.block.size": str(16 << 20)}, ("year",)
)

# RFC 4180 quoting. Whitespace and line breaks are preserved; nulls and empty strings are both
# written as empty fields.
CSV = CsvFormat(
    "csv",
    {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)

# Gzip files are not splittable, so cap the records per file to keep reads parallel.
GZIP_CSV = CsvFormat(
    "csv",
    {
        **CSV.options,
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": "500000",
    },
)

JSON = JsonFormat("json", {"mode": "FAILFAST"})
