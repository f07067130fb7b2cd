"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a target in words, so each of its documents is due a
fractional number of copies. The whole part is taken as it is. The rest is a
mass of words between nothing and the whole document, rounded in pairs: of two
documents, one gives mass to the other until one of them is empty or full and
so decided; chance picks the direction, with odds that keep every document's
expected mass. The total mass of a pair never changes, so a source misses its
target by less than one document, however many it has.

Pairing runs as a reduction tree: groups of about ``FAN`` documents are folded
into one undecided document each, those are grouped again, until each source
has one left. No group grows with the source. The odds come from hashes of the
document ids, so a rerun makes the same choices.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlake.llm.tables import word_count, written

FAN = 256
WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, budget: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, documents, source_size, target`` from rows with ``source`` and ``size``.

    The sources in code point order, null last, weigh ``weights`` in turn and
    share ``budget`` times all words. A target stops at ``most`` times its
    source's size; the others share the excess by weight. The windows hold one
    row per source.
    """
    sources = sizes.groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("size").cast("long").alias("source_size")
    )
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))).cast("int") + 1)
    everything = Window.partitionBy(F.lit(1))
    filled = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # Sources fill up in the order of limit by weight; the level is set by the first that stays below its limit.
    return (
        sources.withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_size") * most)
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onward))
        .withColumn("level", F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "level"))).over(everything)["level"])
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source", "documents", "source_size", "target")
    )


def _settled(item: Column, up: Column | bool) -> Column:
    return F.array(F.struct(item["doc_id"].alias("doc_id"), item["size"].alias("size"), item["whole"].alias("whole"), F.lit(up).alias("up")))


def _holding(item: Column, mass: Column) -> Column:
    return F.struct(item["doc_id"].alias("doc_id"), item["size"].alias("size"), item["whole"].alias("whole"), mass.alias("mass"))


def _pair(state: Column, item: Column) -> Column:
    """Move mass between the undecided document and the next until one is empty or full."""
    held = state["held"]
    total = held["mass"] + item["mass"]
    up = F.least(held["size"] - held["mass"], item["mass"])
    down = F.least(held["mass"], item["size"] - item["mass"])
    chance = F.pmod(F.xxhash64(held["doc_id"], item["doc_id"], held["size"], item["size"]), F.lit(1 << 40)) / float(1 << 40)

    def outcome(done: Column, full: bool, left: Column, mass: Column) -> Column:
        return F.struct(_holding(left, mass).alias("held"), F.concat(state["settled"], _settled(done, full)).alias("settled"))

    return F.when(
        chance * (up + down) < down,
        F.when(total >= held["size"], outcome(held, True, item, total - held["size"])).otherwise(outcome(item, False, held, total)),
    ).otherwise(
        F.when(total >= item["size"], outcome(item, True, held, total - item["size"])).otherwise(outcome(held, False, item, total))
    )


def round_copies(items: DataFrame, most_documents: int) -> DataFrame:
    """``source, doc_id, size, whole, up`` for items with ``source, doc_id, size, whole, mass, groups``.

    ``groups`` is the number of first groups of the item's source, and
    ``most_documents`` the largest number of documents of one source.
    """
    level = items.select(
        "source", F.pmod(F.xxhash64("doc_id", "size"), F.col("groups")).alias("part"), F.struct("doc_id", "size", "whole", "mass").alias("item")
    )
    decided, parts = [], -(-most_documents // FAN)
    while True:
        folded = written(
            level.groupBy("source", "part")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .select(
                "source", "part",
                F.aggregate(
                    F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))),
                    F.struct(F.element_at("items", 1).alias("held"), F.slice(_settled(F.element_at("items", 1), False), 1, 0).alias("settled")),
                    _pair,
                ).alias("fold"),
            )
            .select("source", "part", "fold.held", "fold.settled"),
            "mix-level",
        )
        decided.append(folded.select("source", F.inline("settled")))
        if parts <= 1:
            break
        parts = -(-parts // FAN)
        level = folded.select("source", F.floor(F.col("part") / FAN).alias("part"), F.col("held").alias("item"))
    last = folded.select("source", "held.doc_id", "held.size", "held.whole", (F.col("held.mass") * 2 >= F.col("held.size")).alias("up"))
    return reduce(DataFrame.unionByName, [*decided, last])


def mix_sizes(docs: DataFrame, budget: float = 1.5) -> DataFrame:
    """What the mix takes of each document: ``doc_id, size, source_size, target, taken, copies, source``.

    One row per row of ``docs``. ``size`` counts words (null text: 0), ``taken``
    the words taken with repeats: ``copies`` times the size, twice at most.
    Documents without words are taken once at no cost. A null source is a source of its own.
    """
    rows = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size")), "mix-rows")
    targets = written(source_targets(rows, budget), "mix-targets")
    named = targets.select(F.col("source").alias("of"), "documents", "source_size", "target")
    due = rows.join(named, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "doc_id", "size",
        F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0).alias("due"),
        F.ceil(F.col("documents") / FAN).alias("groups"),
    )
    items = due.select("source", "doc_id", F.col("size").cast("double").alias("size"), F.floor("due").alias("whole"), ((F.col("due") - F.floor("due")) * F.col("size")).alias("mass"), "groups")
    most = targets.agg(F.max("documents")).first()[0] or 0
    certain = items.where("mass <= 0").select("source", "doc_id", "size", "whole", F.lit(False).alias("up"))
    rounded = certain.unionByName(round_copies(items.where("mass > 0"), most))
    copies = F.col("whole") + F.col("up").cast("long")
    return rounded.join(named, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", F.col("size").cast("long").alias("size"), "source_size", "target",
        (copies * F.col("size")).cast("long").alias("taken"), copies.cast("int").alias("copies"), "source",
    )


def mix_documents(docs: DataFrame, budget: float = 1.5) -> DataFrame:
    """``docs`` mixed to the targets: each row as often as the mix takes it (0 to 2 times), columns unchanged.

    Rows that share a ``doc_id``, or have none, are decided one by one. Those that
    agree in source and size too may stand in for each other, which changes no total.
    """
    keys = ["doc_id", "source", "size"]
    taken = mix_sizes(docs, budget).groupBy(*keys).agg(F.sort_array(F.collect_list("copies")).alias("copies"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("doc"))
    same = F.lit(True)
    for key in keys:
        same = same & F.col(f"rows.{key}").eqNullSafe(F.col(f"taken.{key}"))
    turn = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("doc.text")))
    return (
        rows.withColumn("turn", turn).alias("rows").join(taken.alias("taken"), same)
        .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.element_at("copies", F.col("turn")))))
        .select("doc.*")
    )
