"""The prefix trie of conversations and totals over its subtrees.

Conversations that begin with the same turns share the nodes of those turns. A node is named
by its depth and the smallest conversation that passes it, so the ancestors of a node are
the nodes its conversation passes at smaller depths.

Totals over subtrees come from a centroid decomposition. A component of the trie is split at
its centroid, the deepest node that still holds over half of the component's turns. The
total of what lies below the centroid goes to every node on the path from it to the
component's top; the parts below it and the rest are components of at most half the weight.
A chain of a million turns thus takes about twenty rounds. Components that fit into a task
are finished there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rainline.llm.tables import NO_ID, as_batch, join_counted, restored_id, stored

NODE = ["conv_id", "depth"]


def _carried(parts: DataFrame, *sums: str) -> DataFrame:
    """For conversations cut by a partition border, what their earlier partitions hold. At
    most one conversation crosses each border, so this has fewer rows than there are partitions."""
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    return F.broadcast(parts.select("conv_id", "part", F.count("*").over(whole).alias("n_parts"), *[F.sum(c).over(before).alias("before_" + c) for c in sums],
                                    *[F.sum(c).over(whole).alias("all_" + c) for c in sums]).where("n_parts > 1").drop("n_parts").fillna(0))


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per conversation and depth: ``conv_id``, ``depth``, ``left`` (turns after it),
    ``n_chars`` (of its last turn) and ``prefix``, which is equal exactly for equal sequences
    of turns.

    Turns are dealt by range, so the longest conversation spreads over many tasks. A prefix
    is named by sums of four 32-bit parts of its turns' hashes, each made with its depth;
    sums can be continued across a partition border.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    own_id = F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id")
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    tops = ids.select(own_id).distinct().select("conv_id", F.lit(0).alias("own"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    rows = tops.union(turns.select(own_id, F.lit(1).alias("own"), F.col("turn").cast("long"), *text))
    order = ["conv_id", "own", "turn", "role", "text"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "own", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"), F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("mark"))
    rows = stored(rows, "ordered_turns")
    counts = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    here = Window.partitionBy("conv_id", "part").orderBy("place")
    rows = rows.withColumns({"at": F.row_number().over(here), "n": F.count("*").over(Window.partitionBy("conv_id", "part"))})
    rows = rows.join(_carried(counts, "n"), ["conv_id", "part"], "left")
    depth = F.col("at") + F.coalesce("before_n", F.lit(0)) - 1
    rows = rows.select("conv_id", "part", "place", "own", "n_chars", "mark", depth.cast("long").alias("depth"), (F.coalesce("all_n", "n") - 1 - depth).cast("long").alias("left"))
    marks = [f"h{k}" for k in range(4)]
    digest = F.sha2(F.concat_ws(":", "depth", "mark"), 256)
    rows = rows.withColumn("digest", digest).withColumns(
        {h: F.when(F.col("own") == 1, F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")).otherwise(0) for k, h in enumerate(marks)})
    rows = stored(rows.drop("own", "mark", "digest"), "placed_turns")
    sums = rows.groupBy("conv_id", "part").agg(*[F.sum(h).alias(h) for h in marks])
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({h: F.sum(h).over(so_far) for h in marks}).join(_carried(sums, *marks), ["conv_id", "part"], "left")
    prefix = F.concat_ws(":", "depth", *[F.col(h) + F.coalesce("before_" + h, F.lit(0)) for h in marks])
    return rows.select("conv_id", "depth", "left", "n_chars", F.unhex(F.md5(prefix)).alias("prefix"))


def _settle(top: int, below: list[list[int]], above: list[int], weight: list[int], totals: list[list[int]], added: list[list[int]]) -> list[int]:
    """Complete ``totals`` of the component under ``top`` by splitting it at centroids; its sum."""
    whole = [0] * len(totals[top])
    while True:
        centre = top
        while (heavy := next((k for k in below[centre] if 2 * weight[k] > weight[top]), None)) is not None:
            centre = heavy
        found = totals[centre]
        for part in below[centre]:
            found = [a + b for a, b in zip(found, _settle(part, below, above, weight, totals, added))]
        totals[centre] = [a + b for a, b in zip(found, added[centre])]
        whole = [a + b for a, b in zip(whole, found)]
        if centre == top:
            return whole
        below[above[centre]].remove(centre)
        step, lost = centre, weight[centre]
        while step != top:
            step = above[step]
            weight[step] -= lost
            added[step] = [a + b for a, b in zip(added[step], found)]


def _finish(nodes: pd.DataFrame, values: list[str]) -> pd.DataFrame:
    """Totals of whole components that fit into memory."""
    nodes = nodes.sort_values("depth", ignore_index=True)
    index = {node: i for i, node in enumerate(zip(nodes.conv_id, nodes.depth))}
    tops = nodes.conv_id.eq(nodes.top_conv) & nodes.depth.eq(nodes.top_depth)
    above = [-1 if t else index[up, d - 1] for t, up, d in zip(tops, nodes.parent, nodes.depth)]
    below: list[list[int]] = [[] for _ in above]
    for i, up in enumerate(above):
        if up >= 0:
            below[up].append(i)
    totals = nodes[values].to_numpy().tolist()
    added = nodes[["added_" + v for v in values]].to_numpy().tolist()
    weight = nodes.weight.tolist()
    for i, up in enumerate(above):
        if up < 0:
            _settle(i, below, above, weight, totals, added)
    return pd.concat([nodes[NODE], pd.DataFrame(totals, columns=values, dtype="int64")], axis=1)


def subtree_totals(nodes: DataFrame, passed: DataFrame, values: list[str], in_task: int = 20_000) -> DataFrame:
    """Sums of the columns ``values`` over every node's subtree, the node included.

    ``nodes`` has ``conv_id``, ``depth``, ``parent`` and ``weight``, the turns its subtree
    holds; ``passed`` names the node (``owner``, ``depth``) that a conversation passes at
    each depth. Components of up to ``in_task`` turns are finished in one task each.
    """
    top = nodes.where("depth = 0").select("conv_id").first()
    if top is None:
        return nodes.select(*NODE, *values)
    state = nodes.select(*NODE, "parent", "weight", *values, *[F.lit(0).cast("long").alias("added_" + v) for v in values],
                         F.lit(top[0]).alias("top_conv"), F.lit(0).cast("long").alias("top_depth"))
    component = ["top_conv", "top_depth"]
    small, done = [], []
    while True:
        whole = state.where("conv_id = top_conv and depth = top_depth").select(*component, F.col("weight").alias("whole"))
        state = stored(state.join(whole, component), "components")
        small.append(state.where(F.col("whole") <= in_task).drop("whole"))
        state = state.where(F.col("whole") > in_task)
        if state.isEmpty():
            break
        centre = (state.where("2 * weight > whole").groupBy(*component)
                  .agg(F.max_by(F.struct(F.col("conv_id").alias("c_conv"), F.col("depth").alias("c_depth"), F.col("weight").alias("c_weight")), "depth").alias("c"))
                  .select(*component, "c.*"))
        # Where each node's own conversation passes the centroid's depth tells whether the
        # node lies below it, and one turn later tells in which of the parts it lies.
        at = passed.select(F.col("conv_id"), F.col("depth").alias("c_depth"), F.col("owner").alias("c_owner"), F.col("next_owner"))
        parted = state.join(centre, component).join(at, ["conv_id", "c_depth"], "left").withColumn(
            "below", F.coalesce(F.col("c_owner") == F.col("c_conv"), F.lit(False)) & (F.col("depth") >= F.col("c_depth")))
        parted = stored(parted.drop("c_owner", "whole"), "parted_components")
        found = parted.where("below").groupBy(*component, "c_conv", "c_depth", "c_weight").agg(*[F.sum(v).alias("found_" + v) for v in values])
        path = (found.join(passed.select(F.col("conv_id").alias("c_conv"), F.col("owner").alias("conv_id"), "depth"), "c_conv")
                .where("depth >= top_depth and depth <= c_depth")
                .select(*NODE, F.col("c_weight").alias("lost"), *["found_" + v for v in values]))
        moved = parted.join(path, NODE, "left")
        centroid = (F.col("conv_id") == F.col("c_conv")) & (F.col("depth") == F.col("c_depth"))
        done.append(moved.where(centroid).select(*NODE, *[(F.col("found_" + v) + F.col("added_" + v)).alias(v) for v in values]))
        part = F.col("below")
        state = moved.where(~centroid).select(
            *NODE, "parent", (F.col("weight") - F.coalesce("lost", F.lit(0))).alias("weight"), *values,
            *[(F.col("added_" + v) + F.coalesce("found_" + v, F.lit(0))).alias("added_" + v) for v in values],
            F.when(part, F.col("next_owner")).otherwise(F.col("top_conv")).alias("top_conv"),
            F.when(part, F.col("c_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"))
    rest = small[0]
    for more in small[1:]:
        rest = rest.union(more)
    groups = 1 + rest.count() // in_task
    schema = "conv_id long, depth long, " + ", ".join(f"{v} long" for v in values)
    out = rest.groupBy(F.pmod(F.xxhash64(*component), F.lit(groups))).applyInPandas(lambda n: _finish(n, values), schema)
    for more in done:
        out = out.union(more)
    return out


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the decimal ids in ``conv_id``, ascending and joined by commas, for each
    node (``owner``, ``depth``).

    The ids are dealt by range and joined to long texts first, so that the one task which
    must hash all of a node's ids reads few rows and holds one text at a time.
    """
    node = ["owner", "depth"]
    piece = pa.schema([("owner", pa.int64()), ("depth", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pandas()
            table["ids"] = table.conv_id.astype(str)
            own = table.groupby(node, sort=False).agg(first=("conv_id", "min"), ids=("ids", ",".join)).reset_index()
            yield pa.RecordBatch.from_pandas(own, schema=piece, preserve_index=False)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        schema = pa.schema([("owner", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
        for batch in batches:
            found = []
            for owner, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("owner", "depth", "ids"))):
                if (owner, depth) == last:
                    state.update(b"," + ids.encode())
                    continue
                if last is not None:
                    found.append((*last, state.hexdigest()))
                last, state = (owner, depth), hashlib.sha256(ids.encode())
            yield as_batch(list(zip(*found)) or [[]] * 3, schema)
        if last is not None:
            yield as_batch([[last[0]], [last[1]], [state.hexdigest()]], schema)

    ordered = ends.repartitionByRange(*node, "conv_id").sortWithinPartitions(*node, "conv_id")
    pieces = ordered.mapInArrow(join, "owner long, depth long, first long, ids string")
    return (pieces.repartition(*node).sortWithinPartitions(*node, "first").mapInArrow(digest, "owner long, depth long, ends_sha256 string"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations (``conv_id``, ``turn``, ``role``, ``text``), a row per node.

    ``conv_id`` is the smallest conversation that begins with the node's turns and ``depth``
    their number (0 for the root); ``parent_conv_id`` names the parent. ``n_convs`` counts
    the conversations that begin so, ``n_children`` the child nodes, ``n_leaves`` the
    childless nodes of the subtree, and ``saved_tokens`` the characters that all turns of the
    subtree need not be repeated. ``ends_sha256`` is a digest of the ids of the conversations
    that end at the node.

    ``conversations`` may name conversations without turns; they end at the root. Turns are
    ordered by ``turn`` (NULL first), then role and text; NULL roles and texts are empty. Rows
    with a NULL ``conv_id`` are one conversation without an id, before all others; the digest
    writes its id as the smallest 64-bit integer. Without any conversation there are no nodes.
    """
    rows = stored(prefixes(turns, conversations), "prefixes")
    nodes = stored(rows.groupBy("prefix").agg(
        F.min("conv_id").alias("owner"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("n_chars").alias("n_chars"),
        F.sum(F.col("left") + 1).alias("weight")), "nodes")
    passed = stored(join_counted(rows.select("prefix", "conv_id", "depth", "left"), nodes.select("prefix", "owner", "n_convs"), "prefix", "n_convs"), "passed_nodes")
    up = passed.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent"))
    after = passed.select("conv_id", (F.col("depth") - 1).alias("depth"), F.col("owner").alias("next_owner"))
    passed = stored(passed.select("conv_id", "depth", "owner", "left").join(after, NODE, "left"), "passed_nodes")
    nodes = nodes.withColumnRenamed("owner", "conv_id").join(up, NODE, "left").withColumns({
        "n_leaves": (F.col("weight") == F.col("n_convs")).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("n_chars")})
    nodes = stored(nodes.drop("prefix", "n_chars"), "nodes")
    totals = subtree_totals(nodes, passed, ["n_leaves", "saved_tokens"])
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    ends = id_digests(passed.where("left = 0").select("owner", "depth", "conv_id")).withColumnRenamed("owner", "conv_id")
    out = (nodes.select(*NODE, F.col("parent").alias("parent_conv_id"), "n_convs").join(children, NODE, "left")
           .join(totals, NODE).join(ends, NODE, "left").fillna({"n_children": 0, "ends_sha256": hashlib.sha256(b"").hexdigest()}))
    return restored_ids(out)


def restored_ids(out: DataFrame) -> DataFrame:
    def real(name: str) -> Column:
        return F.when(F.col(name) != NO_ID, F.col(name)).alias(name)
    return out.select(real("conv_id"), "depth", real("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
