"""Stream deduplication for records duplicated by retried writes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key with no state expiry, assuming rows with the same key are exact duplicates.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all duplicates of a row retried millions
    of times would be shuffled to one task. To avoid this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )
