"""Dealing rows to shards by a consistent-hash ring with bounded loads.

A key's hash falls into one of ``cells`` equal cells of a ring on which every shard has
several virtual nodes; the next node clockwise owns the cell. No shard takes more than its
share of the rows: what finds its shard full continues clockwise to the next shard with
room. Shares differ by at most one row, so the balance holds for any keys, and adding a
shard moves little more than the rows it receives.

The ring and the row counts per cell have a fixed size, so the walk round the ring is
planned from them alone; rows then find their place by a join with that plan.
"""

from __future__ import annotations

import hashlib
from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def ring_owners(shards: int, nodes: int = 64, cells: int = 8192) -> list[tuple[int, int]]:
    """The virtual nodes as (cell, shard), clockwise. A shard's nodes do not depend on the
    number of shards."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        for node in range(nodes):
            cell = int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big") % cells
            taken.setdefault(cell, shard)
    return sorted(taken.items())


def plan_loads(counts: dict[int, int], shards: int, nodes: int = 64, cells: int = 8192) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: (cell, first rank, last rank, shard, first slot)."""
    total, ring = sum(counts.values()), ring_owners(shards, nodes, cells)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, plan = [0] * shards, []
    waiting: dict[int, list[tuple[int, int, int]]] = {}  # by position of the full node

    def place(cell: int, first: int, last: int, shard: int) -> int:
        n = min(last - first + 1, room[shard] - used[shard])
        if n > 0:
            plan.append((cell, first, first + n - 1, shard, used[shard]))
            used[shard] += n
        return first + max(n, 0)

    position = 0
    for cell in range(cells):
        while position < len(ring) and ring[position][0] < cell:
            position += 1
        if counts.get(cell):
            at = position % len(ring)
            first = place(cell, 1, counts[cell], ring[at][1])
            if first <= counts[cell]:
                waiting.setdefault(at, []).append((cell, first, counts[cell]))
    moving: deque[tuple[int, int, int]] = deque()
    lap = 0
    while moving or lap == 0:
        for at, (_, shard) in enumerate(ring):
            while moving and used[shard] < room[shard]:
                cell, first, last = moving.popleft()
                first = place(cell, first, last, shard)
                if first <= last:
                    moving.appendleft((cell, first, last))
            if lap == 0:
                moving.extend(waiting.get(at, ()))
        lap += 1
    return plan


def assign_shards(rows: DataFrame, shards: int, key_col: str = "doc_id", nodes: int = 64, cells: int = 8192) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    NULL is a key like any other and repeated keys are separate rows; equal keys may part
    where a shard fills up. An input without rows stays empty. ``rows`` must not have
    columns of the names added.
    """
    session, mark = rows.sparkSession, F.xxhash64(key_col)
    cell = F.pmod(F.shiftrightunsigned(mark, 16), F.lit(cells)).cast("int")
    counts = {r["cell"]: r["n"] for r in rows.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect()}
    plan = session.createDataFrame(plan_loads(counts, shards, nodes, cells), "__at int, __first long, __last long, shard int, __slot long")
    order = Window.partitionBy("__cell").orderBy("__mark", key_col)
    ranked = rows.withColumns({"__cell": cell, "__mark": mark}).withColumn("__rank", F.row_number().over(order))
    # The plan has at most one row for each cell and each node passed on the way.
    placed = ranked.join(F.broadcast(plan), (F.col("__cell") == F.col("__at")) & F.col("__rank").between(F.col("__first"), F.col("__last")))
    return (placed.withColumn("slot", F.col("__slot") + F.col("__rank") - F.col("__first"))
            .drop("__cell", "__mark", "__rank", "__at", "__first", "__last", "__slot"))
