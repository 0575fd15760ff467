"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end; that line of words is cut into
equal blocks. A schedule of slots assigns blocks to the mix: slot ``i`` takes the point
``i * golden ratio`` (fraction), which falls into one source's share of the cumulative
targets. The slots of a source are ranked, and the slot of rank ``r`` takes block ``r``,
going round again after the last one. Any stretch of the schedule then holds every source
close to its share, and so does the whole.

Blocks must be small against their source, or a small source misses its target. So sources
too small for the blocks of the main schedule share schedules of their own with smaller
blocks. All schedules run side by side from the start of the mix to its end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxshortage.llm.tables import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN = 0.6180339887498949
# Slots of the main schedule.
_SLOTS = 1 << 20
# Blocks that a source has at least, unless they are single words: its target is met to a few of them.
_BLOCKS = 1024
# How many times smaller the blocks of each further schedule are.
_FINER = 8
# Parts that running sums are taken in, so that no task holds a whole source.
_PARTS = 1024


@dataclass
class Mix:
    """A mix of sources.

    ``documents``: id, size, source_size, target and taken words; ``pieces``: id, pass and the
    stretch of words (``from``, ``to``) taken in it; ``schedule``: words per block (``width``), slot
    among those of that width, its place ``at`` in the mix (0 to 1), source_rank, block, pass.
    """

    documents: DataFrame
    pieces: DataFrame
    schedule: DataFrame


def source_targets(sizes: DataFrame, share: float, weights: list[float], most: float) -> DataFrame:
    """``source``, ``source_rank``, ``source_size`` and ``target`` from sizes per source.

    The sources, in code-point order with null last, take ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most`` times its source's words; the
    excess is shared again by weight until no target is above.
    """
    # One row per source from here on.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.pmod(F.col("source_rank"), F.lit(len(weights))) + 1).cast("int"))
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_rank", F.row_number().over(order) - 1).withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * F.lit(float(most))))
    # Sources reach their cap in the order of cap per weight; the level is the words per
    # weight that the others get once all before them are capped.
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "source_rank")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
             - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = ranked.withColumn("level", level)
    open_level = F.min(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "level"))
                       ).over(Window.partitionBy())["level"]
    return levels.withColumn("open", open_level).select(
        "source", "source_rank", "source_size",
        F.least("cap", F.coalesce(F.col("open") * F.col("weight"), "cap")).alias("target"))


def _running_total(rows: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` over the earlier rows of a group, in parts of the group.

    ``part`` must rise with ``order``; parts are summed first, so a group of any size is
    spread over many tasks.
    """
    parts = rows.groupBy(group, "part").agg(F.sum(value).alias("part_sum"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select(group, "part", F.coalesce(F.sum("part_sum").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(bases, [group, "part"]).withColumn(name, F.col(name) + F.col("base")).drop("base"))


def _width(size: Column, widest: int) -> Column:
    """Words per block of a source: ``widest``, or less if that gives it too few blocks."""
    widths = [widest]
    while widths[-1] > 1:
        widths.append(max(1, widths[-1] // _FINER))
    return F.coalesce(*[F.when(size >= F.lit(w * _BLOCKS), F.lit(w)) for w in widths], F.lit(1)).cast("bigint")


def _schedule(targets: DataFrame, most: float) -> DataFrame:
    """``width``, ``slot``, ``at``, ``source_rank``, ``block`` and ``pass`` of every slot of the mix."""
    ends = Window.partitionBy("width").orderBy("source_rank").rowsBetween(Window.unboundedPreceding, 0)
    shares = targets.where("target > 0").withColumn("high", F.sum("target").over(ends)).withColumn(
        "low", F.col("high") - F.col("target")).withColumn("whole", F.sum("target").over(Window.partitionBy("width")))
    # Points meet the sources of their cell of the cumulative targets, one or two as a rule.
    cell = lambda c: F.floor(F.col(c) / F.col("whole") * _PARTS).cast("int")
    shares = shares.select("width", "source_rank", "source_size", "low", "high",
                           F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"))
    slots = targets.sparkSession.createDataFrame([], "slot long, width long, whole double, at double")
    for width, whole in targets.where("target > 0").groupBy("width").agg(F.sum("target")).collect():
        count = round(whole / width)
        slots = slots.union(targets.sparkSession.range(count).select(
            "id", F.lit(width).cast("bigint"), F.lit(whole), (F.col("id") + 0.5) / F.lit(count)))
    slots = slots.withColumn("point", F.col("slot") * F.lit(_GOLDEN) % 1.0 * F.col("whole"))
    chosen = (slots.withColumn("cell", cell("point")).join(shares, ["width", "cell"]).where("point >= low and point < high")
              .select("width", "slot", "at", "source_rank", "source_size", F.lit(1).alias("one"),
                      F.shiftright("slot", 10).alias("part")))
    blocks = F.ceil(F.col("source_size") / F.col("width"))
    ranked = _running_total(chosen, "source_rank", ["slot"], "one", "rank").withColumn("blocks", blocks)
    return ranked.where(F.col("rank") < F.col("blocks") * F.lit(most)).select(
        "width", "slot", "at", "source_rank", (F.col("rank") % F.col("blocks")).alias("block"),
        F.floor(F.col("rank") / F.col("blocks")).alias("pass"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", share: float = 1.5, weights: tuple = (3, 1, 2),
                most: float = 2.0, seed: int = 42, order_column: str | None = None) -> Mix:
    """Chooses which words of each document go into a mix of all sources.

    A document's size is its number of words (runs of characters other than ASCII white
    space); null and blank texts have size 0 and are never taken. Null is a source of its
    own. A document is taken at most ``most`` times. The result depends on ids, sources,
    sizes and ``seed`` alone, so reruns agree; if ids change between runs, ``order_column``
    names a column that does not, to shuffle documents by. Rows that repeat an id count
    once. Other columns of ``docs`` are ignored, whatever their names; an empty table gives
    an empty mix.
    """
    words = F.regexp_count(F.coalesce(docs[text_column], F.lit("")), F.lit(_WORD)).cast("bigint")
    sized = materialize(
        docs.select(docs[id_column].alias("id"), docs[source_column].alias("source"), words.alias("size"),
                    F.xxhash64(F.lit(seed), docs[order_column or id_column]).alias("shuffled"))
        .groupBy("id").agg(F.min(F.struct("source", "size", "shuffled")).alias("d")).select("id", "d.*"), "sizes")
    targets = materialize(source_targets(sized, share, list(weights), most), "targets")
    whole = float(targets.agg(F.sum("target")).first()[0] or 0.0)
    targets = targets.withColumn("width", _width(F.col("source_size"), max(1, -(-int(whole) // _SLOTS))))

    laid = (sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
            .withColumn("part", F.shiftright("shuffled", 54)))
    laid = materialize(_running_total(laid, "source_rank", ["shuffled", "id"], "size", "start")
                       .drop("part", "shuffled", "source"), "line")
    schedule = materialize(_schedule(targets, most), "schedule")

    first, last, width = F.col("start"), F.col("start") + F.col("size"), F.col("width")
    on_blocks = laid.where("size > 0").select(
        "id", "source_rank", "start", "size", "width",
        F.explode(F.sequence(F.floor(first / width), F.floor((last - 1) / width))).alias("block"))
    taken = on_blocks.join(schedule.drop("width"), ["source_rank", "block"]).select(
        "id", "pass", (F.greatest(first, F.col("block") * width) - first).alias("from"),
        (F.least(last, (F.col("block") + 1) * width) - first).alias("to"))
    # The blocks of one pass are neighbours, so a document's words in it are one stretch.
    pieces = materialize(taken.groupBy("id", "pass").agg(F.min("from").alias("from"), F.max("to").alias("to")), "pieces")
    sums = pieces.groupBy("id").agg(F.sum(F.col("to") - F.col("from")).alias("taken"))
    documents = laid.join(sums, "id", "left").select(
        F.col("id").alias(id_column), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
    return Mix(documents, pieces.withColumnRenamed("id", id_column), schedule)


def apply_mix(docs: DataFrame, mix: Mix, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` once for every pass of the mix that takes them, columns unchanged.

    Where the mix takes only some words of a document, its text holds those words, joined
    by single spaces. Ids must be unique; rows without one are never taken.
    """
    pieces = mix.pieces.join(mix.documents.select(id_column, "size"), id_column).select(
        F.col(id_column).alias("_id"), F.col("from").alias("_from"), F.col("to").alias("_to"), F.col("size").alias("_size"))
    words = F.regexp_extract_all(docs[text_column], F.lit(_WORD), F.lit(0))
    length = F.col("_to") - F.col("_from")
    text = F.when(length == F.col("_size"), docs[text_column]).otherwise(
        F.array_join(F.slice(words, (F.col("_from") + 1).cast("int"), length.cast("int")), " "))
    return docs.join(pieces, docs[id_column] == F.col("_id")).select(
        *[text.alias(c) if c == text_column else docs[c] for c in docs.columns])
