"""Cuts a corpus into shards of equal bytes by histogram sort.

Rows have an order by key. Exact byte counts below candidate boundaries show
where each shard has to end; the counts are taken again within ever smaller key
ranges, until every boundary is close enough. Rows then move once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.llm.storage import stage

KEY_BITS, STEP_BITS = 62, 10


def splitters(rows: DataFrame, ranges: int, tolerance: float) -> list[int]:
    """Keys that cut the rows (key, size) into ``ranges`` runs, each boundary within ``tolerance`` x a run's bytes.

    Only ranges of keys that hold an unsettled boundary are counted again.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    open_ = {0: (0, [total * i / ranges for i in range(1, ranges)])}
    found, bits = [], KEY_BITS
    while open_ and bits:
        finer = max(0, bits - STEP_BITS)
        some = rows if bits == KEY_BITS else rows.filter(F.shiftright("key", bits).isin(list(open_)))
        counted = some.groupBy(F.shiftright("key", finer).alias("cell")).agg(F.sum("size").alias("size")).orderBy("cell").toLocalIterator()
        cells: dict[int, list] = {}
        for row in counted:
            cells.setdefault(row.cell >> bits - finer, []).append((row.cell, row.size))
        narrower: dict[int, tuple[float, list]] = {}
        for parent, (below, targets) in open_.items():
            pending = sorted(targets)
            for cell, size in cells.get(parent, []):
                while pending and pending[0] <= below + size:
                    target = pending.pop(0)
                    if size <= tolerance * total / ranges or not finer:
                        found.append((cell + (target - below > size / 2)) << finer)
                    else:
                        narrower.setdefault(cell, (below, []))[1].append(target)
                below += size
            found += [parent + 1 << bits for _ in pending]
        open_, bits = narrower, finer
    return sorted(found)


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", range_bytes: int = 4 << 30, tolerance: float = 0.002) -> DataFrame:
    """Every row as the struct ``row``, with size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes (null: none) plus 1. Shards have nearly
    equal sizes; a text longer than a shard's share makes its shard larger.
    Equal texts follow one another, and a group of them is cut only where a
    shard is full. Slots count from 0 within a shard.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    row = F.monotonically_increasing_id()
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 26), 24) + F.pmod(F.xxhash64(F.col(id_col), row), F.lit(1 << 24))
    rows = stage(docs.select(F.struct(*[F.col(f"`{x}`") for x in docs.columns]).alias("row"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), key.alias("key"), row.alias("tie")), "rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    each = 1 + total // shards // range_bytes
    bounds = np.array(splitters(rows, shards * each, tolerance), np.int64)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), "right").astype(np.int32))

    placed = rows.withColumn("range", range_of("key"))
    counts = {x.range: x["count"] for x in placed.groupBy("range").count().toLocalIterator()}
    starts, slot = [], 0
    for number in range(shards * each):
        slot = slot if number % each else 0
        starts.append((number, number // each, slot))
        slot += counts.get(number, 0)
    starts = docs.sparkSession.createDataFrame(starts, "range int, shard int, first long")
    turn = F.row_number().over(Window.partitionBy("range").orderBy("key", "tie")) - 1
    return (placed.repartitionById(shards * each, "range").withColumn("turn", turn).join(F.broadcast(starts), "range")
            .select("row", "size", "text_crc32", "shard", (F.col("first") + F.col("turn")).alias("slot")))
