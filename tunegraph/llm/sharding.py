"""Sharding with equal texts kept together, by balanced label propagation.

Documents with equal texts are linked. They are dealt to all shards evenly at first; in each round every group
asks for the shard, among those with room, that already holds most of it, and its members
elsewhere move there as far as the shard's quota allows. A move always brings more pairs together,
so rounds end by themselves. Where shards are full, groups that are still cut then exchange places:
all of them are dealt anew, large ones first, to the places they held and those still free, and only
a group that fits nowhere as a whole is cut. Documents without links then fill the shards, and row
counts differ by one at most.

Members of a group are alike, so rounds work on how many of them each shard holds. A group of a
billion copies is a row for each shard it touches. Which member goes where is settled at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.llm.running import running_total
from tunegraph.session import written


def _propagated(held: DataFrame, quota: list[int]) -> DataFrame:
    """group, shard, n after the last round; ``held`` has the same columns."""
    while True:
        used = {r["shard"]: r["n"] for r in held.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = F.array(*(F.lit(q - used.get(s, 0)).cast("long") for s, q in enumerate(quota)))
        best = F.max(F.struct("n", (-F.col("shard")).alias("low")))
        best = held.filter(F.get(room, F.col("shard")) > 0).groupBy("group").agg(best.alias("best")) \
            .select("group", F.col("best.n").alias("most"), (-F.col("best.low")).alias("to"))
        asking = held.join(best, "group").filter("n < most or n = most and shard > to")
        moves = running_total(asking, ["to"], ["group", "shard"], "n", "ahead") \
            .withColumn("moved", F.least("n", F.get(room, F.col("to")) - F.col("ahead"))).filter("moved > 0")
        moves = written(moves.select("group", "shard", "to", "moved"), "shard-moves")
        if moves.isEmpty():
            return held
        change = F.explode(F.array(F.struct(F.col("shard"), (-F.col("moved")).alias("n")),
                                   F.struct(F.col("to").alias("shard"), F.col("moved").alias("n"))))
        held = written(held.unionByName(moves.select("group", change.alias("c")).select("group", "c.*"))
                       .groupBy("group", "shard").agg(F.sum("n").alias("n")).filter("n > 0"), "shard-groups")


def packed(sizes: dict[int, int], room: list[int]) -> dict[int, list[tuple[int, list[tuple[int, int]]]]]:
    """For each size of group (with the number of such groups): from which group on which shards take how many rows.

    A group goes to the shard with the least room that takes it whole. If there is none, it fills the
    shards with most room, so no more groups are cut than there are shards.
    """
    room, plan = list(room), {}
    for size in sorted(sizes, reverse=True):
        plan[size], first = [], 0
        while first < sizes[size]:
            fits = [(r, s) for s, r in enumerate(room) if r >= size]
            if fits:
                most, s = min(fits)
                parts, groups = [(s, size)], min(sizes[size] - first, most // size)
            else:
                parts, groups, rest = [], 1, size
                for s in sorted(range(len(room)), key=lambda s: -room[s]):
                    if rest:
                        parts.append((s, min(rest, room[s])))
                        rest -= parts[-1][1]
            for s, n in parts:
                room[s] -= n * groups
            plan[size].append((first, parts))
            first += groups
    return plan


def _exchanged(held: DataFrame, quota: list[int]) -> DataFrame:
    """``held`` with the cut groups dealt anew, if that brings more pairs together.

    The driver sees the different sizes of these groups, never the groups.
    """
    cut = held.groupBy("group").agg(F.sum("n").alias("size"), F.count("n").alias("shards")).filter("shards > 1")
    cut = written(cut.select("group", "size", F.lit(1).cast("long").alias("one")), "shard-cut")
    sizes = {r["size"]: r["n"] for r in cut.groupBy("size").agg(F.count("one").alias("n")).collect()}
    if not sizes:
        return held
    whole = held.join(cut, "group", "left_anti")
    used = {r["shard"]: r["n"] for r in whole.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    plan = held.sparkSession.createDataFrame(
        list(packed(sizes, [q - used.get(s, 0) for s, q in enumerate(quota)]).items()),
        "size long, plan array<struct<first:long,parts:array<struct<shard:int,n:long>>>>")
    part = F.element_at(F.filter("plan", lambda p: p["first"] <= F.col("number")), -1)
    anew = running_total(cut, ["size"], ["group"], "one", "number").join(F.broadcast(plan), "size") \
        .select("group", F.explode(part["parts"]).alias("p")).select("group", "p.*")
    dealt = written(whole.unionByName(anew), "shard-groups")
    before, after = (h.agg(F.sum(F.col("n").cast("double") * F.col("n"))).first()[0] for h in (held, dealt))
    return dealt if after > before else held


def balanced_shards(rows: DataFrame, shards: int, id_col: str = "id", group_col: str = "group") -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (the place in the shard, from 0 without gaps).

    Input columns of these two names are replaced.

    Rows with equal groups are linked; a null group is a group like any other. Ids order the rows of a
    group; rows that repeat an id are placed one by one. The input is small columns only: it is
    written once and read several times.
    """
    rows = written(rows.select(F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")),
                                                                     F.lit("")).alias("group"),
                               F.struct(*(F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")))
                               .alias("row"),
                               F.lit(1).cast("long").alias("one")), "shard-rows")
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    linked = rows.groupBy("group").agg(F.count("one").alias("n")).filter("n > 1").select("group")
    numbered = running_total(rows.join(linked, "group"), ["group"], ["id"], "one", "place")
    numbered = written(running_total(numbered, [], ["id", "group", "place"], "one", "number"), "shard-linked")
    start = F.pmod("number", F.lit(shards)).cast("int")
    held = written(numbered.withColumn("shard", start).groupBy("group", "shard").agg(F.count("one").alias("n")), "shard-groups")
    held = _exchanged(_propagated(held, quota), quota)

    spread = running_total(held, ["shard"], ["group"], "n", "slot")
    spread = spread.withColumn("start", F.sum("n").over(Window.partitionBy("group").orderBy("shard")) - F.col("n"))
    parts = spread.groupBy("group").agg(F.collect_list(F.struct("start", "n", "shard", "slot")).alias("parts"))
    part = F.filter("parts", lambda p: (p["start"] <= F.col("place")) & (F.col("place") < p["start"] + p["n"]))[0]
    placed = numbered.join(parts, "group").withColumn("part", part) \
        .select("row.*", F.col("part.shard").alias("shard"), (F.col("part.slot") + F.col("place") - F.col("part.start")).alias("slot"))

    used = {r["shard"]: r["n"] for r in held.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    first, free = 0, []
    for s, q in enumerate(quota):
        free.append(F.struct(F.lit(first).cast("long").alias("start"), F.lit(s).alias("shard"),
                             F.lit(used.get(s, 0)).cast("long").alias("slot")))
        first += q - used.get(s, 0)
    alone = running_total(rows.join(linked, "group", "left_anti"), [], ["group", "id"], "one", "place")
    part = F.element_at(F.filter(F.array(*free), lambda p: p["start"] <= F.col("place")), -1)
    rest = alone.withColumn("part", part) \
        .select("row.*", F.col("part.shard").alias("shard"), (F.col("part.slot") + F.col("place") - F.col("part.start")).alias("slot"))
    return placed.unionByName(rest)
