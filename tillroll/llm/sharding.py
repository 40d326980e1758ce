"""Sharding by jump consistent hashing: a row's key and the number of shards decide.

No table of shards is kept. When shards are appended, a row either stays where it is or
moves into a new shard, and only the share that the new shards are due moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import running_start


def jump_shards(key: Column, counts: list[int]) -> Column:
    """Array of the shards of ``key``, from 0, for each number of shards in ``counts``.

    With n shards a key sits in the last bucket below n to which it ever jumped. At each
    bucket the key's own random number says how far the next jump goes, which leaves a
    key in each of n buckets with equal chance. A null key is a key like any other.
    """
    most = max(counts)

    def step(state: Column, bucket: Column) -> Column:
        # Only the bucket just jumped to draws a number; the ones skipped pass by.
        drawn = (F.shiftrightunsigned(F.xxhash64(key, bucket), 33) + 1) / F.lit(float(1 << 31))
        landed = state["next"] == bucket
        jumped = F.least(F.floor((bucket + 1) / drawn), F.lit(most)).cast("int")
        seats = [F.when(landed & (bucket < n), bucket).otherwise(state[f"s{n}"]).alias(f"s{n}") for n in counts]
        return F.struct(F.when(landed, jumped).otherwise(state["next"]).alias("next"), *seats)

    begin = F.struct(F.lit(0).alias("next"), *[F.lit(0).alias(f"s{n}") for n in counts])
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(most - 1)), begin, step, lambda s: F.array(*[s[f"s{n}"] for n in counts])
    )


def assign_shards(rows: DataFrame, key: str, shards: int, grown: int | None = None) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` and ``grown_shard`` added.

    ``slot`` is the row's gapless position in its shard, from 0; ``grown_shard`` is its
    shard if there were ``grown`` shards (one more, unless given). Rows with equal keys,
    nulls included, share a shard and take slots one after the other. Columns of ``rows``
    with the three names are replaced. An empty table gives an empty table.
    """
    grown = grown or shards + 1
    both = jump_shards(F.col(key), [shards, grown])
    placed = rows.withColumn("_both", both).withColumns(
        {"shard": F.col("_both")[0], "grown_shard": F.col("_both")[1]}
    ).drop("_both")
    return running_start(placed, ["shard"], key, F.lit(1), "slot")
