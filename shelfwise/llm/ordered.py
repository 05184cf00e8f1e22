"""Work on rows in order within a key, also where one key holds much of the table.

Rows are sorted into range partitions once.  A key may span several of them, so
running totals are taken per partition and completed with what earlier
partitions of the same key hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir

#: Bits below the partition's number in an id of ``monotonically_increasing_id``.
_ROW_BITS = 33


def in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``row``, a number that rises in the given order over the whole table (with gaps).

    The sorted rows are checkpointed, so the numbers stay the same after an executor is lost.
    Samples of the order columns reach the driver: keep them short.
    """
    checkpoint_dir(rows.sparkSession)
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()).checkpoint()


def running_totals(rows: DataFrame, key: str, totals: dict[str, tuple[Callable[[Column], Column], Column]]) -> DataFrame:
    """Add the total of each value from the key's first row up to this one.

    ``rows`` come from :func:`in_order`, sorted by ``key`` first.  Each total is a function such
    as ``F.sum`` or ``F.bit_xor``, whose totals of parts add up by the same function, and a value
    that is never NULL.
    """
    parted = rows.withColumn("_part", F.shiftright("row", _ROW_BITS))
    window = Window.partitionBy("_part", key).orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = parted.select("*", *[function(value).over(window).alias(name) for name, (function, value) in totals.items()])
    pieces = parted.groupBy("_part", key).agg(*[function(value).alias(name) for name, (function, value) in totals.items()])
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first key of a partition can have begun before it: one row a partition at most.
    begun = pieces.select(
        F.col("_part").alias("_p"),
        F.col(key).alias("_k"),
        *[function(name).over(earlier).alias(f"_{name}") for name, (function, _) in totals.items()],
        F.count(F.lit(1)).over(earlier).alias("_pieces"),
    ).where("_pieces > 0")
    joined = inside.join(F.broadcast(begun), (F.col("_part") == F.col("_p")) & F.col(key).eqNullSafe(F.col("_k")), "left")
    added = {
        name: F.when(F.col("_pieces").isNull(), F.col(name)).otherwise(
            F.col(name).bitwiseXOR(F.col(f"_{name}")) if function is F.bit_xor else F.col(name) + F.col(f"_{name}")
        )
        for name, (function, _) in totals.items()
    }
    return joined.withColumns(added).select(*rows.columns, *totals)


def joined_digests(rows: DataFrame, key: list[str], order: list[str], value: str, separator: str, out: str) -> DataFrame:
    """SHA-256 (lower-case hex) of each key's values, joined in the given order.

    Values are strings, never NULL.  They pass through the hash one by one and are never
    held together, so a key may have any number of rows; they do meet in one task, as this
    hash can't be put together from parts.
    """
    schema = rows.select(*key).schema
    sorted_rows = rows.select(*key, *order, value).repartition(*key).sortWithinPartitions(*key, *order).select(*key, value)
    mark = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            names, digests = [], []
            *columns, values = (column.to_pylist() for column in batch.columns)
            for name, text in zip(zip(*columns), values):
                if running is None or name != current:
                    if running is not None:
                        names.append(current)
                        digests.append(running.hexdigest())
                    current, running = name, hashlib.sha256(text.encode())
                else:
                    running.update(mark)
                    running.update(text.encode())
            if names:
                yield as_batch(batch, names, digests)
        if running is not None:
            yield as_batch(batch, [current], [running.hexdigest()])

    def as_batch(like: pa.RecordBatch, names: list[tuple], digests: list[str]) -> pa.RecordBatch:
        columns = [pa.array(column, like.column(i).type) for i, column in enumerate(zip(*names))]
        return pa.RecordBatch.from_arrays([*columns, pa.array(digests, pa.string())], names=[*key, out])

    return sorted_rows.mapInArrow(digest, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema) + f", {out} string")
