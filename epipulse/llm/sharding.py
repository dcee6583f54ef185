"""Sharding into byte-balanced shards by Karmarkar-Karp differencing.

Documents of equal text form a group that is never divided.  Every group starts
as a partial partition with all its bytes in one shard.  The two partial
partitions with the largest spread are combined again and again, the fullest
shard of one with the emptiest of the other, until one partition is left.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipulse.llm.frames import broadcast_if_small, corpus_table, numbered, stored

SHARDS = 40
ROW_OVERHEAD = 16
# Partial partitions that one task combines.
PARTS_PER_TASK = 20_000


def difference(loads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions, one per row of ``loads`` (bytes per shard), into one.

    Returns the bytes of the combined shards and, for each row and shard, the
    combined shard that it went to.
    """
    n, k = loads.shape
    order = np.argsort(loads, axis=1, kind="stable")  # a node's shards from the emptiest to the fullest
    nodes = list(np.take_along_axis(loads, order, axis=1))
    heap = [(-int(x[-1] - x[0]), i) for i, x in enumerate(nodes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = nodes[a] + nodes[b][::-1]
        rise = np.argsort(both, kind="stable")
        nodes[a] = nodes[b] = None
        nodes.append(both[rise])
        merges.append((a, b, rise))
        heapq.heappush(heap, (-int(nodes[-1][-1] - nodes[-1][0]), len(nodes) - 1))
    place = [None] * len(nodes)
    place[-1] = np.arange(k)
    for i in range(len(merges) - 1, -1, -1):  # from the last combination back to the rows
        a, b, rise = merges[i]
        to = np.empty(k, dtype=np.int64)
        to[rise] = place[n + i]
        place[a], place[b], place[n + i] = to, to[::-1], None
    went = np.empty((n, k), dtype=np.int64)
    np.put_along_axis(went, order, np.stack(place[:n]), axis=1)
    return nodes[-1], went


def _combine(shards: int):
    """Grouped function: rows (task, part, loads) to where each part's shards went."""

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        total, went = difference(np.stack(rows["loads"].to_numpy()))
        return pd.DataFrame({
            "task": rows["task"], "part": rows["part"], "went": list(went), "total": [total] * len(rows),
        })

    return combine


def _place_groups(shards: int):
    """Grouped function: groups (task, id, bytes) to the shard of each group and the task's loads."""

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bytes", "id"])
        loads = np.zeros((len(rows), shards), dtype=np.int64)
        loads[:, 0] = rows["bytes"]
        total, went = difference(loads)
        first = np.arange(len(rows)) == 0
        return pd.DataFrame({
            "task": rows["task"], "id": rows["id"], "shard": went[:, 0],
            "total": [total if x else None for x in first],
        })

    return place


def balanced_groups(groups: DataFrame, shards: int = SHARDS, per_task: int = PARTS_PER_TASK) -> DataFrame:
    """Give each group (``id``, ``bytes``) a ``shard`` so that the shards' bytes are nearly equal.

    Each task combines a bounded number of groups into one partial partition;
    the partial partitions are combined in the same way, level by level, until
    one is left.  So the work is spread over the cluster and no task holds more
    than ``per_task`` groups or partitions, apart from chance.
    """
    tasks = max(1, -(-groups.count() // per_task))
    placed = stored(
        groups.select(F.pmod(F.xxhash64("id"), F.lit(tasks)).alias("task"), "id", "bytes")
        .groupBy("task").applyInPandas(
            _place_groups(shards), "task long, id binary, shard long, total array<long>"),
        "shard-groups")
    # Where each shard of a task's partition ends up, one row per task and shard.
    ends = placed.where("total IS NOT NULL").select(
        "task", F.col("task").alias("part"), F.posexplode("total").alias("from", "load"))
    ends = ends.select("task", "from", "part", F.col("from").alias("shard"))
    level = placed.where("total IS NOT NULL").select(F.col("task").alias("part"), F.col("total").alias("loads"))
    while tasks > 1:
        tasks = -(-tasks // per_task)
        level = stored(
            level.withColumn("task", F.pmod(F.col("part"), F.lit(tasks))).groupBy("task").applyInPandas(
                _combine(shards), "task long, part long, went array<long>, total array<long>"),
            "shard-level")
        moved = level.select(F.col("part").alias("old_part"), "went", F.col("task").alias("new_part"))
        ends = ends.join(moved, F.col("part") == F.col("old_part")).select(
            "task", "from", F.col("new_part").alias("part"),
            F.element_at("went", F.col("shard").cast("int") + 1).alias("shard"))
        level = level.groupBy(F.col("task").alias("part")).agg(F.first("total").alias("loads"))
    ends = broadcast_if_small(stored(ends.select(
        F.col("task").alias("end_task"), F.col("from").alias("end_from"), F.col("shard").alias("end_shard")),
        "shard-ends"))
    return placed.join(ends, (F.col("task") == F.col("end_task")) & (F.col("shard") == F.col("end_from"))).select(
        "id", F.col("end_shard").cast("int").alias("shard"))


def sharded(docs: DataFrame, carry: list[str] | None = None, text: str = "text", shards: int = SHARDS) -> DataFrame:
    """Each document's shard: ``row`` (struct of the columns ``carry``, all by default), ``size`` and ``shard``.

    The size is the text's UTF-8 bytes (null: none) plus a fixed overhead per
    row.  Equal texts go to one shard; null texts form a group with the empty
    ones.  When one group outweighs an even share, its shard is as large as the
    group.  An empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.struct(*(carry or docs.columns)).alias("row"),
        (F.octet_length(body) + ROW_OVERHEAD).cast("long").alias("size"),
        F.unhex(F.sha2(body, 256)).alias("group"),
    )
    groups = stored(rows.groupBy(F.col("group").alias("id")).agg(F.sum("size").alias("bytes")), "groups")
    places = balanced_groups(groups, shards)
    return rows.join(places, F.col("group") == F.col("id")).select("row", "size", "shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's byte-balanced shard and its place there."""
    docs = corpus_table(spark, root, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    rows = sharded(docs, ["doc_id", "text_crc32"]).select("row.*", "size", "shard")
    return numbered(rows, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
