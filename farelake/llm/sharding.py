"""Shards of equal row counts that follow a Hilbert curve through the metadata.

Each metadata dimension is cut into levels that hold about as many rows each.
The levels form a grid, and the Hilbert curve visits its cells so that
neighbours on the curve are neighbours in the grid. Shards are equal runs of
rows along the curve: each covers a compact region, so a filter on any
of the dimensions rules out most shards by their minimum and maximum.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.common import level, materialise, numbered

BITS = 4


def curve_tables(dims: int) -> tuple[list[int], list[int]]:
    """The curve as a state machine: digit and next state for each state and corner of a cell.

    A state is the corner where the curve enters a cell and the axis along
    which it leaves; entries stand at ``state * 2**dims + corner``.
    """
    size, mask = 1 << dims, (1 << dims) - 1

    def turn(bits: int, by: int) -> int:
        by %= dims
        return (bits << by | bits >> (dims - by)) & mask

    def trailing_ones(n: int) -> int:
        return (~n & (n + 1)).bit_length() - 1

    position = {i ^ i >> 1: i for i in range(size)}
    digits, following = [], []
    for state in range(size * dims):
        entry, axis = divmod(state, dims)
        for corner in range(size):
            digit = position[turn(corner ^ entry, -(axis + 1))]
            start = 0 if digit == 0 else (lambda i: i ^ i >> 1)(2 * ((digit - 1) // 2))
            along = 0 if digit == 0 else trailing_ones(digit - 1 + digit % 2) % dims
            digits.append(digit)
            following.append((entry ^ turn(start, axis + 1)) * dims + (axis + along + 1) % dims)
    return digits, following


def hilbert_index(levels: list[Column], bits: int = BITS) -> Column:
    """Position on the curve of the cell with these levels, each below ``2**bits``."""
    digits, following = map(F.lit, curve_tables(len(levels)))
    corners = [
        reduce(Column.bitwiseOR, [F.shiftleft(F.shiftright(v, bit).bitwiseAND(1), k) for k, v in enumerate(levels)])
        for bit in reversed(range(bits))
    ]

    def step(walked: Column, corner: Column) -> Column:
        at = walked["state"] * (1 << len(levels)) + corner + 1
        index = walked["index"] * (1 << len(levels)) + F.element_at(digits, at)
        return F.struct(index.alias("index"), F.element_at(following, at).alias("state"))

    start = F.struct(F.lit(0).alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.array(*corners), start, step, lambda walked: walked["index"])


def string_cuts(df: DataFrame, name: str, steps: list[float]) -> list[str]:
    """The values of a string column below which these shares of all rows lie.

    The distinct values are sorted over all tasks; only the cuts leave Spark.
    """
    counts = df.groupBy(F.coalesce(name, F.lit("")).alias("value")).agg(F.count("*").alias("rows"))
    ranged = materialise(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "values")
    sums = ranged.groupBy("range").agg(F.sum("rows").alias("held"))
    before = F.sum("held").over(Window.orderBy("range")) - F.col("held")
    within = F.sum("rows").over(Window.partitionBy("range").orderBy("value"))
    # As many rows as the sort has tasks.
    upto = ranged.withColumn("within", within).join(F.broadcast(sums.select("range", before.alias("before"))), "range")
    upto = upto.select("value", (F.col("before") + F.col("within")).alias("upto"))
    total = df.count()
    cuts = upto.agg(*(F.min(F.when(F.col("upto") >= share * total, F.col("value"))).alias(f"cut{i}") for i, share in enumerate(steps)))
    return [cut for cut in cuts.first() if cut is not None]


def assign_shards(docs: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Deal all rows into ``shards`` runs along the curve, with counts at most one apart.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``cell`` (the position on the curve), ``shard`` and
    ``slot`` (the place there, gapless from 0). ``dimensions`` are columns of
    ``docs``; the text's size is always one more. A null text is empty, null
    metadata sort first, and repeated rows each get their own place.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    keys = [f"key{i}" for i in range(len(dimensions) + 1)]
    size = (F.octet_length(text) + 1).cast("long")
    named = [docs.schema[name].dataType.typeName() == "string" for name in dimensions]
    values = [size, *(F.col(name) if string else F.col(name).cast("long") for name, string in zip(dimensions, named, strict=True))]
    measured = docs.select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"),
        *(v.alias(k) for v, k in zip(values, keys, strict=True)),
    )
    measured = materialise(measured, "measured")

    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    strings = {key for key, string in zip(keys[1:], named, strict=True) if string}
    numbers = [F.percentile_approx(key, steps).alias(key) for key in keys if key not in strings]
    found = measured.agg(F.count("*").alias("total"), *numbers).first()
    total = found.total
    bounds = [string_cuts(measured, key, steps) if key in strings else found[key] for key in keys]
    levels = [level(key, cuts) for key, cuts in zip(keys, bounds, strict=True)]
    celled = measured.withColumn("cell", hilbert_index(levels).cast("long"))

    # The grid bounds the number of cells, however many rows there are.
    cells = celled.groupBy("cell").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("cell")) - F.col("rows")
    ranked = numbered(celled, "cell", ["doc_id", "text_crc32", "size"]).join(
        F.broadcast(cells.select("cell", before.alias("before"))), "cell"
    )
    return (
        ranked.withColumn("rank", F.col("before") + F.col("number"))
        .withColumn("shard", F.expr(f"cast(rank * {shards} div {max(total, 1)} AS int)"))
        .withColumn("slot", F.expr(f"rank - (shard * {total}L + {shards - 1}) div {shards}"))
        .select("doc_id", "size", "text_crc32", "cell", "shard", "slot")
    )


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write ``docs`` as one folder per shard, each sorted along the curve; ``doc_id`` must be unique."""
    placed = docs.join(assigned.select("doc_id", "shard", "slot"), "doc_id").repartition("shard")
    placed.sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path)
