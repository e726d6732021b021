"""Storage formats available to sources and sinks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from types import MappingProxyType
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json
from pyspark.sql.types import MapType, StructType

from feedsieve.operators.validation import ERRORS_COLUMN, error_keys
from feedsieve.sources.csv_lines import Reader, read_csv_lines, read_strict_csv
from feedsieve.sources.endpoints import Sink, Source
from feedsieve.sources.json_lines import (
    decode_lines,
    case_sensitive_session,
    parse_json_lines,
    read_json_lines,
)
from feedsieve.sources.versioned import VersionedTable
from feedsieve.storage import (
    SCRATCH_PARQUET_OPTIONS,
    StoragePath,
    write_with_metrics,
    scratch_root,
    temporary_folder,
    write_parquet,
    partitioned_write_context,
)

# Writers treat these path characters literally, but readers interpret them as glob syntax.
_WILDCARDS = frozenset("*?[]{}\\")
# Many tasks compress but only one decompresses, and a higher level does not slow decompression.
_COMPRESSED_LINES_OPTIONS = {
    **SCRATCH_PARQUET_OPTIONS,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
}


class FormatUnavailableError(RuntimeError):
    """Raised when a spec uses a format whose Spark package is not installed."""


class Format:
    """A Spark data source, such as ``Format("orc")``. Subclasses add format-specific behavior."""

    #: Whether a path can be overwritten by a job that is reading it.
    transactional = False
    #: Whether caching a source for multiple writes is cheaper than re-reading it.
    worth_caching = False
    #: Whether column names are case-sensitive.
    exact_names = False
    #: Options that override those in the spec.
    fixed_options: Mapping[str, str] = MappingProxyType({})

    def __init__(self, provider: str):
        self.provider = provider

    def is_available(self, spark: SparkSession) -> bool:
        """Return whether this session can read and write the format."""
        return True

    def require(self, spark: SparkSession) -> None:
        """Raise :class:`FormatUnavailableError` unless the format is available."""
        if not self.is_available(spark):
            raise FormatUnavailableError(
                f"Format '{self.provider}' needs a Spark package that this session does not have"
            )

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read the source as a lazy DataFrame. Raises immediately if the path is missing."""
        if not source.expected_fields:
            return self._load(spark, source)
        try:
            df = self._load(spark, source)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            df = spark.range(0).select()
        normalize_name = str if self.exact_names else str.lower
        existing_columns = set(map(normalize_name, df.columns))
        missing_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in StructType.fromDDL(source.expected_fields)
            if normalize_name(field.name) not in existing_columns
        }
        return df.withColumns(missing_columns)

    def read_stream(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read a source with a declared schema as a file stream."""
        return self._parse(self._configured(spark.readStream, source), source)

    def write(self, df: DataFrame, sink: Sink, path: str) -> int | None:
        """Write to one sink path. Return the row count, or None if the save mode skips the write."""
        return self._write(df, sink, path) if self._may_write(df, sink, path) else None

    def write_copy(
        self, df: DataFrame, sink: Sink, path: str, original_path: str
    ) -> int | None:
        """Like :meth:`write`, when the sink's ``original_path`` already holds exactly these records.

        Formats can copy from that path when doing so is cheaper than recomputing the records.
        """
        return self.write(df, sink, path)

    def _may_write(self, df: DataFrame, sink: Sink, path: str) -> bool:
        if sink.save_mode in ("overwrite", "append") or not self._exists(
            df.sparkSession, path
        ):
            return True
        if sink.save_mode == "ignore":
            return False
        raise FileExistsError(
            f"Sink '{sink.name}' may not replace the output at {path}"
        )

    def _write(self, df: DataFrame, sink: Sink, path: str) -> int:
        if sink.num_files:
            # Unlike coalesce, repartition preserves parallelism for upstream reads and validation.
            df = df.repartition(sink.num_files)
        elif sink.partition_by:
            # Rebalance to avoid small files in each partition and to split large partitions.
            df = df.hint("rebalance", *sink.partition_by)
        return write_with_metrics(
            df, lambda output_df: self._save(output_df, sink, path)
        )["rows"]

    def _exists(self, spark: SparkSession, path: str) -> bool:
        return StoragePath(spark, path).exists()

    def _configured(self, reader: Reader, source: Source) -> Reader:
        return (
            reader.format(self.provider)
            .options(**source.options)
            .options(**self.fixed_options)
        )

    def _load(self, spark: SparkSession, source: Source) -> DataFrame:
        return self._parse(self._configured(spark.read, source), source)

    def _parse(self, reader: Reader, source: Source) -> DataFrame:
        return reader.load(source.path, schema=source.schema)

    def _save(self, df: DataFrame, sink: Sink, path: str) -> None:
        writer = df.write.options(**sink.options).options(**self.fixed_options)
        with partitioned_write_context(df.sparkSession, sink.partition_by):
            writer.save(
                path, self.provider, sink.save_mode, list(sink.partition_by) or None
            )


class JsonFormat(Format):
    """JSON Lines, read as exactly one row per non-blank line with case-sensitive keys.

    Strict sources with a declared schema also report each line's state; see ``parse_json_lines``.
    With the ``multiLine`` option, Spark's built-in reader parses each file as a single document.
    """

    worth_caching = True
    exact_names = True

    def write_copy(
        self, df: DataFrame, sink: Sink, path: str, original_path: str
    ) -> int | None:
        if not (
            _is_plain_json_lines_sink(sink) and _WILDCARDS.isdisjoint(original_path)
        ):
            return super().write_copy(df, sink, path, original_path)
        lines_df = df.sparkSession.read.text(original_path)
        return (
            self._write_lines(lines_df, sink, path)
            if self._may_write(df, sink, path)
            else None
        )

    def _load(self, spark: SparkSession, source: Source) -> DataFrame:
        return super()._load(case_sensitive_session(spark), source)

    def _parse(self, reader: Reader, source: Source) -> DataFrame:
        if str(_lowercase_keys(source.options).get("multiline")).lower() == "true":
            return super()._parse(reader, source)
        lines_df = decode_lines(reader.format("text").load(source.path), source.options)
        if source.strict and source.schema:
            return parse_json_lines(lines_df, "value", source.schema, source.options)
        return read_json_lines(lines_df, source.schema, source.options)

    def _write(self, df: DataFrame, sink: Sink, path: str) -> int:
        if not (sink.num_files and _is_plain_json_lines_sink(sink)):
            return super()._write(df, sink, path)
        # Serialize to JSON at full parallelism so the few writer tasks only have to copy lines.
        options = {name: str(value) for name, value in sink.options.items()}
        return self._write_lines(df.select(to_json(struct("*"), options)), sink, path)

    def _write_lines(self, lines_df: DataFrame, sink: Sink, path: str) -> int:
        folder = StoragePath(lines_df.sparkSession, path)
        existing_files = set(folder.children())
        row_count = _write_text(lines_df, sink, path)
        for name in set(folder.children()) - existing_files:
            if name.startswith("part-") and ".txt" in name:
                folder.child(name).move_to(folder.child(name.replace(".txt", ".json")))
        return row_count


def _write_text(lines_df: DataFrame, sink: Sink, path: str) -> int:
    """Write a column of serialized lines as text and return the line count.

    For single-file output, one task has to fetch every line. The lines are staged in scratch
    files that are compressed in parallel and are much smaller than the equivalent shuffle.
    """
    spark = lines_df.sparkSession
    text_format = Format("text")
    if sink.num_files != 1 or not scratch_root(spark):
        return text_format._write(lines_df, sink, path)
    with temporary_folder(spark, "lines") as scratch_path:
        write_parquet(lines_df.toDF("value"), scratch_path, **_COMPRESSED_LINES_OPTIONS)
        staged_df = spark.read.schema("value string").parquet(scratch_path)
        return text_format._write(
            staged_df.coalesce(1), replace(sink, num_files=None), path
        )


def _lowercase_keys(options: Mapping[str, Any]) -> dict[str, Any]:
    return {name.lower(): value for name, value in options.items()}


def _is_plain_json_lines_sink(sink: Sink) -> bool:
    """Return whether a JSON sink writes unpartitioned UTF-8 files with one record per line."""
    formatting_options = {"encoding", "charset", "linesep", "pretty"}
    return not sink.partition_by and formatting_options.isdisjoint(
        _lowercase_keys(sink.options)
    )


class CsvFormat(Format):
    """CSV, always with a header. A strict source drops lines that do not match its schema.

    CSV has no map type, so ``error_keys`` replaces ``validation_errors`` in rejected records.
    """

    worth_caching = True
    fixed_options = MappingProxyType({"header": "true"})

    def _parse(self, reader: Reader, source: Source) -> DataFrame:
        read_csv = read_strict_csv if source.strict else read_csv_lines
        return read_csv(reader, source.path, source.schema, source.options)

    def _save(self, df: DataFrame, sink: Sink, path: str) -> None:
        if ERRORS_COLUMN in df.columns and isinstance(
            df.schema[ERRORS_COLUMN].dataType, MapType
        ):
            df = df.withColumn("error_keys", error_keys()).drop(ERRORS_COLUMN)
        super()._save(df, sink, path)


class DeltaFormat(Format):
    """Delta Lake tables. Requires the Delta package on the cluster."""

    transactional = True

    def is_available(self, spark: SparkSession) -> bool:
        try:
            spark.read.format(self.provider).load()
        except (Py4JJavaError, PySparkException) as error:
            # The load also fails when Delta is installed, but with a missing-path error.
            return "DATA_SOURCE_NOT_FOUND" not in str(error)
        return True


class VersionedParquetFormat(Format):
    """Parquet stored as a :class:`VersionedTable`, with Delta-style ``versionAsOf`` time travel."""

    transactional = True

    def __init__(self) -> None:
        super().__init__("parquet")

    def _exists(self, spark: SparkSession, path: str) -> bool:
        return VersionedTable(spark, path).next_version() > 0

    def _load(self, spark: SparkSession, source: Source) -> DataFrame:
        version = source.options.get("versionAsOf")
        return VersionedTable(spark, source.path).read(
            None if version is None else int(version)
        )

    def _save(self, df: DataFrame, sink: Sink, path: str) -> None:
        table = VersionedTable(df.sparkSession, path)
        commit = table.append if sink.save_mode == "append" else table.overwrite
        commit(df, sink.options)


BUILT_IN_FORMATS: Mapping[str, Format] = MappingProxyType(
    {
        "JSON": JsonFormat("json"),
        "CSV": CsvFormat("csv"),
        "PARQUET": Format("parquet"),
        "DELTA": DeltaFormat("delta"),
    }
)
