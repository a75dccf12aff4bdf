"""Shards that keep documents of like metadata together.

Each metadata column is quantised into equally filled steps; a Hilbert curve
through the grid of steps gives every document its place, and the sorted table
is cut into runs of equal length.  A shard then covers a compact block of the
grid, so a filter on any of the columns skips most files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prizelake.session import stored


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Place of a grid point on the Hilbert curve of ``bits`` levels."""
    x, top = list(point), 1 << (bits - 1)
    level = top
    while level > 1:
        low = level - 1
        for i in range(len(x)):
            if x[i] & level:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, level = 0, top
    while level > 1:
        if x[-1] & level:
            flip ^= level - 1
        level >>= 1
    place = 0
    for bit in range(bits - 1, -1, -1):
        for value in x:
            place = place << 1 | ((value ^ flip) >> bit & 1)
    return place


def _text_cuts(rows: DataFrame, name: str, steps: int) -> list[str]:
    """The last value of each of ``steps`` nearly equal shares of the rows, in the order of whole values."""
    held = stored(rows.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("held"))
                  .orderBy(name).withColumn("part", F.spark_partition_id()), "shard-values")
    total, starts = 0, []
    for row in held.groupBy("part").agg(F.sum("held").alias("held")).orderBy("part").collect():  # one row per partition
        starts.append((row["part"], total))
        total += row["held"]
    if not total:
        return []
    inside = Window.partitionBy("part").orderBy(name).rowsBetween(Window.unboundedPreceding, 0)
    reached = (held.join(F.broadcast(rows.sparkSession.createDataFrame(starts, "part int, ahead long")), "part")
               .withColumn("upto", F.col("ahead") + F.sum("held").over(inside)))
    ends = reached.where(F.expr(f"upto * {steps} div {total} > (upto - held) * {steps} div {total}"))
    return [row[name] for row in ends.select(name).collect()]  # at most one value a step


def hilbert_shards(docs: DataFrame, columns: tuple[str, ...] = ("lang", "source", "n_chars"), shards: int = 40,
                   bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, text_crc32, law, shard,
    slot, grown_shard, place``.

    Shard row counts are at most one apart (law ``rows``); ``slot`` numbers a
    shard's rows from 0 along the curve, with equal texts side by side.  A null
    in a column counts as lowest, a null text as empty with a size of 16 bytes.
    With fewer rows than shards some shards stay empty.  ``grown_shard`` is
    null: another shard count moves rows between all shards."""
    spark, kinds = docs.sparkSession, dict(docs.dtypes)
    coded = stored(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        *((F.col(c) if kinds[c] == "string" else F.col(c).cast("double")).alias(f"axis{i}") for i, c in enumerate(columns))), "shard-axes")
    steps = 1 << bits
    shares = [k / steps for k in range(1, steps)]
    cuts = [_text_cuts(coded, f"axis{i}", steps) if kinds[c] == "string"
            else coded.agg(F.percentile_approx(f"axis{i}", shares, 10_000)).first()[0] for i, c in enumerate(columns)]
    cell = F.lit(0)
    for i, edges in enumerate(cuts):
        above = [(F.col(f"axis{i}") > edge).cast("int") for edge in sorted(set(edges or []))]
        cell = cell * steps + F.coalesce(sum(above, F.lit(0)), F.lit(0))
    curve = spark.createDataFrame([(c, hilbert_index(tuple(c // steps ** k % steps for k in reversed(range(len(columns)))), bits))
                                   for c in range(steps ** len(columns))], "cell int, place long")
    placed = coded.withColumn("cell", cell).join(F.broadcast(curve), "cell").select("doc_id", "size", "text_crc32", "place")
    # The id of a sorted row holds its partition and its row there.
    ordered = stored(placed.orderBy("place", "text_crc32", "doc_id").withColumn("id", F.monotonically_increasing_id()), "shard-order")
    part = F.shiftright("id", 33)
    ahead, offsets = 0, []
    for row in ordered.groupBy(part.alias("part")).count().orderBy("part").collect():  # one row per partition
        offsets.append((row["part"], ahead))
        ahead += row["count"]
    rows = max(ahead, 1)
    place = F.col("ahead") + F.col("id").bitwiseAND((1 << 33) - 1)
    return (ordered.withColumn("part", part).join(F.broadcast(spark.createDataFrame(offsets, "part long, ahead long")), "part")
            .withColumn("at", place).withColumn("shard", F.expr(f"cast(at * {shards} div {rows} AS int)"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    F.expr(f"at - (shard * {rows}L + {shards - 1}) div {shards}").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "place"))
