"""Validate a stream and route its records to accepted and rejected outputs."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedsieve.functions.fields import Clock
from feedsieve.operators.add_fields import add_fields
from feedsieve.operators.validation import Validator, split_annotated
from feedsieve.streaming.output import StreamOutput

log = logging.getLogger(__name__)


class BatchCounts(NamedTuple):
    """Accepted and rejected record counts for one micro-batch."""

    batch_id: int
    accepted: int
    rejected: int


def start_validation(
    stream_df: DataFrame,
    validator: Validator,
    output: StreamOutput,
    *,
    stamps: Sequence[Mapping[str, str]] = (),
    time_zone: str | None = None,
    on_batch: Callable[[BatchCounts], None] | None = None,
) -> StreamingQuery:
    """Validate each record and append it to the ``accepted`` or ``discards`` output exactly once.

    One query writes both outputs, so the source is parsed and validated once and they stay in sync.

    Args:
        stamps: fields added to accepted records at processing time; see ``add_fields``.
        on_batch: callback invoked with each batch's counts, which are also logged.
    """

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        split = split_annotated(batch_df)
        enriched_df = add_fields(split.accepted, stamps, clock=Clock.stopped(time_zone))
        accepted_count = output.write("accepted", enriched_df, batch_id)
        rejected_count = output.write("discards", split.rejected, batch_id)
        log.info(
            "Batch %d accepted %d and rejected %d records",
            batch_id,
            accepted_count,
            rejected_count,
        )
        if on_batch:
            on_batch(BatchCounts(batch_id, accepted_count, rejected_count))

    return output.start(validator.annotate(stream_df), route_batch, reuse_batch=True)
