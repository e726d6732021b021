"""Source and sink definitions for a dataflow."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any


@dataclass(frozen=True)
class Source:
    """A named input.

    Attributes:
        options: passed to Spark's reader.
        schema: the schema as a DDL string. Providing it skips schema inference.
        expected_fields: DDL string of columns to add as nulls if missing from the files, so
            that an empty or incomplete delivery is validated instead of failing the dataflow.
        strict: enforce the schema by flagging mismatched JSON lines and dropping mismatched CSV
            lines.
        cache: whether to cache this source on executor disks so that multiple writes share one
            read. Enabled by default for text formats, which cost more to re-parse than to cache.
    """

    name: str
    path: str
    format: str = "JSON"
    options: Mapping[str, Any] = field(default_factory=dict)
    schema: str | None = None
    expected_fields: str | None = None
    strict: bool = False
    cache: bool | None = None


@dataclass(frozen=True)
class Sink:
    """A named output, written to each of its paths.

    Attributes:
        options: passed to Spark's writer.
        partition_by: columns to partition the output directories by.
        num_files: the number of write tasks, and therefore of output files. By default each task
            writes its own file, which avoids a shuffle.
    """

    name: str
    input: str
    paths: tuple[str, ...]
    format: str = "JSON"
    save_mode: str = "overwrite"
    options: Mapping[str, Any] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    num_files: int | None = None
