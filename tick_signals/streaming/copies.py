"""Copies of records across the runs of a stream that catches up and stops.

A stream's own state is loaded into memory as a whole whenever a run starts,
some 200 bytes a record. Stored ids are only compared with the new records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tick_signals.session import list_names

_EARLIER = "_earlier"


def first_copies(batch: DataFrame, batch_id: int, key: Sequence[str], seen: str) -> DataFrame:
    """One row for each ``key`` of a micro-batch that no earlier batch had.

    The batch's ids are stored under ``seen``, one folder per batch. A batch
    that is run again replaces its own and compares itself with earlier ones only.
    """
    ids = batch.select(*key)
    span = Observation()
    ends = [end(name).alias(f"{end.__name__}_{name}") for name in key for end in (F.min, F.max)]
    ids.observe(span, *ends).write.mode("overwrite").parquet(f"{seen}/{_folder(batch_id)}")
    earlier = [f"{seen}/{name}" for name in list_names(batch.sparkSession, seen) if name < _folder(batch_id)]
    if not earlier:
        return batch.dropDuplicates(list(key))
    known = batch.sparkSession.read.schema(ids.schema).parquet(*earlier)
    # Ids mostly grow, so the statistics of the stored files rule out nearly all earlier ones.
    found = span.get
    for name in key:
        known = known.where(F.col(name).between(found[f"min_{name}"], found[f"max_{name}"]) | F.col(name).isNull())
    # Grouping finds copies in the batch and in earlier ones with a single shuffle.
    both = batch.withColumn(_EARLIER, F.lit(False)).unionByName(known.withColumn(_EARLIER, F.lit(True)), allowMissingColumns=True)
    others = [F.first(name).alias(name) for name in batch.columns if name not in key]
    rows = both.groupBy(*key).agg(F.max(_EARLIER).alias(_EARLIER), *others)
    return rows.where(~F.col(_EARLIER)).select(*batch.columns)


def _folder(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"
