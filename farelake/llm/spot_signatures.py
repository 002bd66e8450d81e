"""Document fingerprints from spots: common words and the content words after them.

A spot is a common word (an anchor) with the chain of content words that
follows it, anchors in between left out. Text that flows has spots all over,
while lists, menus and boilerplate have few. A document's fingerprint is its
set of spots, and two documents are as alike as the Jaccard similarity of
their sets. Sets whose sizes differ too much can't be similar, so similar
documents are sought only among sets of comparable size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.common import level, materialise
from farelake.llm.components import connected_components

CHAIN = 3
MARK = "#"
#: Outlines of a set, a power of two.
OUTLINES = 4
#: Sets that each of a group is compared with first.
CENTRES = 8
#: Size of the table that says how common spots are.
SLOTS = 2**18
#: The commonest words of English, French, German and Spanish.
ANCHORS = (
    "the of and to in is that it was for on are with as at be this by from or an a "
    "le la les des du et une un est que dans pour en de au "
    "der die das und den von zu mit ist ein eine auf im nicht "
    "el los las del y una por con para se su al lo"
).split()


def spots(text: Column, chain: int = CHAIN) -> Column:
    """Distinct hashes of the spots of ``text``, each of ``chain`` content words."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "), F.lit(" "))
    # One mark stands for an anchor, so that runs of any length are skipped.
    marked = F.regexp_replace(words, f" (?:{'|'.join(dict.fromkeys(ANCHORS))})(?= )", MARK)
    following = rf" \p{{L}}++(?:{MARK}*+ \p{{L}}++){{{chain - 1}}}"
    found = F.regexp_extract_all(marked, F.lit(f"{MARK}(?=({following}))"), F.lit(1))
    return F.array_distinct(F.transform(found, lambda spot: F.hash(F.translate(spot, MARK, ""))))


def fingerprint(found: Column) -> Column:
    """The set of spots as one string: their hashes in order, eight hex digits each."""
    return F.array_join(F.transform(F.array_sort(found), lambda h: F.right(F.hex(h), F.lit(8))), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of spots."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def length_cuts(percent: int) -> list[int]:
    """The largest set size of each length partition.

    Sets that are ``percent`` alike are in the same partition or in neighbouring ones.
    """
    cuts = [1]
    while cuts[-1] < 10**8:
        cuts.append(max(cuts[-1] + 1, cuts[-1] * 100 // percent))
    return cuts


def outline(number: int) -> Column:
    """64 of the bits that tell sets apart: each of the ``spots`` flips one bit of one outline."""
    bit = f"shiftleft(if(shiftright(spot, 6) & {OUTLINES - 1} = {number}, 1L, 0L), spot & 63)"
    return F.expr(f"aggregate(spots, 0L, (bits, spot) -> bits ^ {bit})").alias(f"bits{number}")


def may_be_alike(a: str, b: str, percent: int) -> str:
    """SQL condition that holds for all sets that are ``percent`` alike, and for few others.

    The bits in which two outlines differ never outnumber the spots in which
    the sets do.
    """
    bits = " + ".join(f"bit_count({a}.bits{k} ^ {b}.bits{k})" for k in range(OUTLINES))
    return f"{100 + percent} * ({bits}) <= {100 - percent} * ({a}.n + {b}.n) AND 100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n)"


def may_meet_first(a: str, b: str, percent: int) -> str:
    """SQL condition that holds where two sets that are ``percent`` alike have their first spot in common.

    Up to a set's ``place`` they share nothing, so the similarity must come from
    the rest. Sets that share many spots then meet at few of them.
    """
    return f"{100 + percent} * least({a}.n - {a}.place, {b}.n - {b}.place) >= {percent} * ({a}.n + {b}.n)"


def slot(spot: Column) -> Column:
    """Place of a spot in the table of counts."""
    return F.pmod(spot, F.lit(SLOTS))


def rarity(rows: DataFrame) -> bytes:
    """How common the ``spots`` of all rows are: one byte for each slot, that grows with the logarithm of its spots."""
    counted = rows.select(F.explode("spots").alias("spot")).groupBy(slot(F.col("spot")).alias("slot")).agg(F.count("*").alias("n"))
    every = counted.unionByName(rows.sparkSession.range(SLOTS).selectExpr("int(id) AS slot", "0L AS n"))
    levels = every.groupBy("slot").agg(F.lpad(F.hex((4 * F.log2(F.sum("n") + 1)).cast("int")), 2, "0").alias("level"))
    return levels.agg(F.unhex(F.array_join(F.sort_array(F.collect_list(F.struct("slot", "level")))["level"], ""))).first()[0]


def rarest_spots(rows: DataFrame, percent: int) -> Column:
    """So many of the rarest ``spots`` of a row that the others alone can't reach the similarity.

    Spots share slots by hash, so the table of counts has a fixed size. Any
    order that is the same for all sets gives right results; with this one few
    sets have such a spot in common.
    """
    table = F.lit(rarity(rows))
    ranked = F.transform("spots", lambda spot: F.struct(F.substring(table, slot(spot) + 1, F.lit(1)).alias("n"), spot.alias("spot")))
    searched = F.expr(f"int(size(spots) - (size(spots) * {percent} + 99) div 100 + 1)")
    return F.slice(F.sort_array(ranked)["spot"], F.lit(1), searched)


def alike(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` ``a``, ``b`` whose spots are at least ``percent`` alike."""
    pairs = materialise(pairs.distinct(), "pairs")
    for side in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("node").alias(side), F.col("spots").alias(f"spots_{side}")), side)
    shared = F.size(F.array_intersect("spots_a", "spots_b"))
    near = 100 * shared >= percent * (F.size("spots_a") + F.size("spots_b") - shared)
    return materialise(pairs.filter(near).select("a", "b"), "similar")


def similar_sets(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Connected components of the sets that are at least ``percent`` alike: ``node`` and ``component``.

    Two such sets share one of their rarest spots. All sets that have a spot in
    common are first compared with a few of them, which settles groups of near
    copies. Then sets in different components are compared with each other,
    those of a spot's largest component only with sets outside it. So no link
    between components is missed, and no group is compared in all its pairs.
    Of the spots that two sets share, only the first ones bring them together.
    Only sets of the same length partition or of neighbouring ones meet, and
    only pairs whose outlines allow the similarity leave the join.
    """
    outlines = [f"bits{k}" for k in range(OUTLINES)]
    posted = sets.select("node", "n", *outlines, level("n", length_cuts(percent)).alias("part"), F.posexplode("rarest").alias("place", "spot"))
    shared = posted.groupBy("spot").agg(F.count("*").alias("holders")).filter("holders > 1")
    posted = materialise(posted.join(shared.select("spot"), "spot"), "spots")

    dealt = posted.groupBy("spot", "part", F.pmod(F.hash("node"), F.lit(CENTRES)))
    centres = dealt.agg(F.min(F.struct("node", "n", *outlines)).alias("centre")).select("spot", "part", "centre.*")
    stars = posted.alias("a").join(centres.alias("b"), ["spot", "part"]).filter(f"a.node <> b.node AND {may_be_alike('a', 'b', percent)}")
    components = connected_components(alike(in_order(stars), rows, percent))

    # A zone holds one partition and the next.
    own = posted.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    zones = own.withColumn("zone", F.explode(F.array("part", F.col("part") - 1)))
    sizes = zones.groupBy("spot", "zone", "component").agg(F.count("*").alias("members"))
    mixed = sizes.groupBy("spot", "zone").agg(F.max_by("component", "members").alias("largest"), F.count("*").alias("components"))
    open_ = materialise(zones.join(mixed.filter("components > 1"), ["spot", "zone"]), "open")
    across = f"a.component <> b.component AND (a.part = a.zone OR b.part = b.zone) AND {may_meet_first('a', 'b', percent)} AND {may_be_alike('a', 'b', percent)}"
    pairs = open_.filter("component <> largest").alias("a").join(open_.alias("b"), ["spot", "zone"]).filter(across)
    return connected_components(alike(in_order(pairs), rows, percent).union(components.select("component", "node")))


def in_order(pairs: DataFrame) -> DataFrame:
    """The nodes of joined rows ``a`` and ``b``, the smaller one first."""
    return pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))


def with_spots(texts: DataFrame, column: str, name: str) -> DataFrame:
    """``texts`` with the spots of a text column; a text without spots is known by one hash of the whole."""
    found = texts.withColumn(name, spots(F.col(column)))
    return found.withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(F.array(F.hash(column))))


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of spots are at least ``percent`` alike.

    Returns ``doc_id`` and ``group_id`` (the smallest id reachable over such
    likenesses) for every row. Documents with the same fingerprint are compared
    once. A text without spots is like equal texts only, and a null text is
    empty. A row with a null id takes part as a copy only; without a copy its
    group is null.
    """
    found = with_spots(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "spots")
    return with_groups(found.drop("text"), percent).select("doc_id", "group_id")


def with_groups(found: DataFrame, percent: int) -> DataFrame:
    """``found`` (``doc_id``, ``spots`` and any others), stored, with the ``group_id`` of each row."""
    rows = found.withColumn("spots", F.array_sort("spots")).withColumn("key", F.unhex(F.md5(fingerprint(F.col("spots")))))
    # Ids can repeat with another text, so a hash of the set is part of the node.
    rows = materialise(rows.withColumn("node", F.struct("doc_id", F.hash("key").alias("set"))), "fingerprints")
    named = rows.filter("doc_id IS NOT NULL")
    outlines = map(outline, range(OUTLINES))
    sets = named.select("key", "node", F.struct(F.size("spots").alias("n"), rarest_spots(rows, percent).alias("rarest"), *outlines).alias("set"))
    sets = sets.groupBy("key").agg(F.min("node").alias("node"), F.first("set").alias("set"), F.count("*").alias("copies"))
    sets = materialise(sets.select("key", "node", "copies", "set.*"), "sets")

    components = similar_sets(named, sets, percent)
    grouped = sets.select("key", "node", "copies").join(components, "node", "left")
    nameless = rows.filter("doc_id IS NULL").select("key").distinct()
    # Rows outside all groups need no partner in the join.
    members = grouped.filter("copies > 1 OR component IS NOT NULL").unionByName(
        grouped.filter("copies = 1 AND component IS NULL").join(nameless, "key", "left_semi")
    )
    group = F.coalesce("component", "node")["doc_id"].alias("group")
    joined = rows.drop("node").join(members.select("key", group), "key", "left").drop("key")
    return joined.withColumn("group_id", F.coalesce("group", "doc_id")).drop("group")


def with_next(docs: DataFrame, block_rows: int = 2_000) -> DataFrame:
    """Every row with its ``own`` spots and the next document's ``next`` text and ``other`` spots.

    Documents follow each other by descending ``doc_id``; the first follows the last.

    The ids are cut into blocks of about ``block_rows`` rows, at most 4,096
    blocks. Each also gets a copy of the first row of the block that follows,
    so the texts are shuffled once and no task sees more than a block. Null
    ids come last in the lowest block, and rows with equal ids are ordered by
    the text's hash.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = rows.count()
    blocks = max(1, min(4096, total // block_rows))
    steps = [i / blocks for i in range(1, blocks)]
    cuts = rows.agg(F.percentile_approx("doc_id", steps, 10 * blocks)).first()[0] if steps else None
    placed = rows.withColumn("block", level("doc_id", cuts))

    tops = placed.groupBy("block").agg(F.max("doc_id").alias("doc_id"))
    around = Window.orderBy(F.desc("block"))
    everything = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lag("block").over(around), F.last("block").over(everything))
    borders = tops.select("doc_id", before.alias("block"))
    borrowed = rows.join(F.broadcast(borders), "doc_id").withColumn("borrowed", F.lit(True))

    order = Window.partitionBy("block").orderBy("borrowed", F.desc("doc_id"), "tie")
    both = placed.withColumn("borrowed", F.lit(False)).unionByName(borrowed).withColumn("tie", F.xxhash64("text"))
    # Each text's spots are found once and then handed on.
    followed = with_spots(both.withColumn("next", F.lead("text").over(order)), "text", "own")
    followed = followed.withColumn("other", F.lead("own").over(order))
    return followed.filter(~F.col("borrowed")).drop("block", "borrowed", "tie")


def compare_edits(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Fingerprints of each text and of an edited copy, how alike they are, and the text's group.

    The edit replaces the second half of the text by the start of the next
    document's. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both
    fingerprints, and ``near_edited`` and ``near_next``: the likeness to the
    edited copy and to the next document. ``group_id`` is that of
    ``similar_documents`` over the whole table. A null text counts as empty,
    and equal texts have equal fingerprints.
    """
    half = (F.col("n_chars") / 2).cast("int")
    start = F.substring("text", F.lit(1), F.col("n_chars") - half)
    edited = with_next(docs).withColumn("n_chars", F.char_length("text")).withColumn(
        "edited", F.concat(start, F.substring("next", F.lit(1), half))
    )
    found = with_spots(edited, "edited", "changed")
    own, changed, other = map(F.col, ("own", "changed", "other"))
    compared = found.select(
        "doc_id", F.col("n_chars").cast("long"), F.unhex(F.sha2("edited", 256)).alias("edited_sha256"), own.alias("spots"), changed.alias("changed"),
        likeness(own, changed).alias("near_edited"), likeness(own, other).alias("near_next"),
    )
    # The sets are stored as numbers; their longer strings are made last.
    return with_groups(compared, percent).select(
        "doc_id", "n_chars", F.lower(F.hex("edited_sha256")).alias("edited_sha256"),
        fingerprint(F.col("spots")).alias("fingerprint"), fingerprint(F.col("changed")).alias("edited_fingerprint"),
        "near_edited", "near_next", "group_id",
    )
