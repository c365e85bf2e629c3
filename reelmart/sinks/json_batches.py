"""JSON batch files: each batch of records written as one JSON array file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.json import to_payload


def batch_payloads(df: DataFrame, batch: str, order: str, fields: Sequence[str],
                   groups: Sequence[str] = ()) -> DataFrame:
    """One row per batch (within ``groups``): ``payload`` is the JSON array of
    its records in ``order`` order, with null fields written explicitly.
    Batches are bounded (at most the batch size), so gathering one batch's
    records is safe."""
    records = F.struct(F.col(order).alias("_o"), F.struct(*fields).alias("_r"))
    grouped = df.groupBy(*groups, batch).agg(F.sort_array(F.collect_list(records)).alias("_rs"))
    return grouped.select(*groups, batch, to_payload(F.transform("_rs", lambda x: x["_r"])).alias("payload"))


def write_json_batches(df: DataFrame, path: str, batch: str, order: str, fields: Sequence[str],
                       groups: Sequence[str] = ()) -> None:
    """Write one JSON array file per batch.

    Without ``groups`` the whole of ``path`` is replaced by folders ``<batch>=<n>``. With
    them, files lie in folders ``<group>=<g>``, and each group that the data carries is
    replaced as a whole, so a shorter rerun leaves no batch of an earlier one behind.
    """
    payloads = batch_payloads(df, batch, order, fields, groups).repartition(*groups, batch)
    if groups:
        (payloads.drop(batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", 1).partitionBy(*groups).text(path))
    else:
        payloads.write.mode("overwrite").partitionBy(batch).text(path)
