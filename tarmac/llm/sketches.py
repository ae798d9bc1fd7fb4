"""Document fingerprints as invertible Bloom lookup sketches.

A text's paragraphs are hashed, and each digest is added to three cells of a sketch: a
count and two exclusive-or sums.  Subtracting the sketches of two versions cancels
what they share.  A cell that holds one digest gives it away; taking that digest out of its
other cells frees more of them, until all differing digests are recovered.  If that gets
stuck, both sketches are made again with more cells.

Fingerprints have parts: a digest decides in which part it falls, so that every sketch stays
small.  Their number follows from the text's own digests, and so do the cells of a part: as
many as let all its digests be peeled.  So equal texts have equal fingerprints, and any two
fingerprints can be compared: where they differ in size, the smaller one is peeled and its
digests are added again to a larger one.

Parts stand one after another with a comma between them; each cell is written as its
count (4 hexadecimal digits), the digests' sum and their check sum (16 each).

A null text counts as empty.  A repeated paragraph counts once.  Two empty texts are
alike (1.0).  Rows that share a key, or have none, are versions in no fixed order; rows
without a key come last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: A paragraph: the start of a line, or up to 128 further characters of it.
PARAGRAPH = r"(?m)^[^\n]{1,24}|[^\n]{1,128}"
#: Cells of a part, tried one after another.  That two digests share all their cells in the
#: largest has a chance of one in 2 ** 39.
CELLS = tuple(24 * 4 ** i for i in range(6))
#: Digests of one text that a part holds on average, at most.
PART = 8


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs, in order."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def entries(found: Column, sign: int) -> Column:
    """Digests as sketch entries: count, digest and its check value."""
    return F.transform(found, lambda d: F.struct(F.lit(sign).alias("n"), d.alias("d"), F.xxhash64(d, F.lit(1)).alias("h")))


def once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def placed(entry: Column, cells: int) -> Column:
    """An entry with its three cells, one in each third of a sketch."""
    third = cells // 3
    place = lambda turn: (F.shiftright(entry["h"], 16 * turn).bitwiseAND(F.lit(third - 1)) + turn * third).cast("int")
    return F.struct(entry["n"].alias("n"), entry["d"].alias("d"), entry["h"].alias("h"),
                    *[place(turn).alias(f"p{turn}") for turn in range(3)])


def with_entries(cell: Column, found: Column, times: int) -> Column:
    """A cell after adding (1) or taking out (-1) those placed entries that belong in it."""
    own = F.filter(found, lambda e: (e["p0"] == cell["c"]) | (e["p1"] == cell["c"]) | (e["p2"] == cell["c"]))
    return F.aggregate(own, cell, lambda to, e: F.struct(
        to["c"].alias("c"), (to["n"] + e["n"] * times).alias("n"),
        to["d"].bitwiseXOR(e["d"]).alias("d"), to["h"].bitwiseXOR(e["h"]).alias("h")))


def sketch(found: Column, cells: int) -> Column:
    """The cells of a sketch over signed entries."""
    zero = F.lit(0).cast("long")
    empty = F.transform(F.sequence(F.lit(0), F.lit(cells - 1)), lambda c: F.struct(
        c.alias("c"), F.lit(0).alias("n"), zero.alias("d"), zero.alias("h")))
    return once(F.transform(found, lambda e: placed(e, cells)),
                lambda entries_: F.transform(empty, lambda c: with_entries(c, entries_, 1)))


def peel(difference: Column, cells: int) -> Column:
    """Number of differing digests in a subtracted sketch; null if peeling gets stuck."""
    full = lambda c: (c["n"] != 0) | (c["d"] != 0)
    single = lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["d"], F.lit(1)) == c["h"])

    def take_out(state: Column, _: Column) -> Column:
        free = F.array_distinct(F.transform(F.filter(state["cells"], single), lambda c: placed(c, cells)))
        return once(free, lambda out: F.struct(
            F.filter(F.transform(state["cells"], lambda c: with_entries(c, out, -1)), full).alias("cells"),
            (state["found"] + F.size(out)).alias("found")))

    start = F.struct(F.filter(difference, full).alias("cells"), F.lit(0).alias("found"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(8)), start,
                      lambda s, i: F.when(F.size(s["cells"]) == 0, s).otherwise(take_out(s, i)))
    return once(end, lambda s: F.when(F.size(s["cells"]) == 0, s["found"]))


def subtracted(one: Column, other: Column) -> Column:
    """The cells of one sketch less those of another of the same size."""
    return F.zip_with(one, other, lambda x, y: F.struct(
        x["c"].alias("c"), (x["n"] - y["n"]).alias("n"), x["d"].bitwiseXOR(y["d"]).alias("d"), x["h"].bitwiseXOR(y["h"]).alias("h")))


def in_parts(found: Column, parts: Column) -> Column:
    """Entries of the digests in each part, dealt out in two steps so that no step has many piles."""
    outer = F.pow(2, F.floor(F.log2(parts.cast("double")) / 2)).cast("int")

    def deal(all_: Column, outer: Column) -> Column:
        piles = F.transform(F.sequence(F.lit(0), outer - 1), lambda i: F.filter(all_, lambda e: F.pmod(e["d"], outer) == i))
        return F.flatten(F.transform(piles, lambda pile, i: F.transform(
            F.sequence(i, parts - 1, outer), lambda part: F.filter(pile, lambda e: F.pmod(e["d"], parts) == part))))

    return once(F.struct(entries(found, 1).alias("all"), outer.alias("outer")), lambda x: deal(x["all"], x["outer"]))


def part_count(found: Column) -> Column:
    """Parts of a fingerprint of these digests: a power of two."""
    return F.pow(2, F.ceil(F.log2(F.greatest(F.size(found) / PART, F.lit(1))))).cast("int")


def fingerprint(found: Column) -> Column:
    """The sketches of a digest set's parts, each in the smallest size that can be peeled."""
    def made(part: Column) -> Column:
        return F.coalesce(*[once(sketch(part, cells), lambda s: F.when(peel(s, cells).isNotNull(), s)) for cells in CELLS])
    return F.transform(in_parts(found, part_count(found)), made)


def differing(one: Column, other: Column, prints: tuple[Column, Column] | None = None) -> Column:
    """How many digests only one of two sets has, by peeling subtracted sketches.

    ``prints`` are the sets' fingerprints, if they are at hand.  They are subtracted as they are
    where their sizes agree.
    """
    def again(sizes: tuple[int, ...]):
        return lambda x, y: F.coalesce(*[peel(subtracted(sketch(x, cells), sketch(y, cells)), cells) for cells in sizes])

    def in_all(parts: Column, in_part) -> Column:
        return F.aggregate(F.zip_with(in_parts(one, parts), in_parts(other, parts), in_part), F.lit(0), lambda s, n: s + n)

    made = once(F.greatest(part_count(one), part_count(other)), lambda parts: in_all(parts, again(CELLS)))
    if prints is None:
        return made
    small = lambda part: F.size(part) == CELLS[0]
    first = F.zip_with(*prints, lambda a, b: F.when(small(a) & small(b), peel(subtracted(a, b), CELLS[0])))

    def stuck_again(found: Column) -> Column:
        """The sum, with parts that got stuck made again with more cells."""
        sum_ = F.aggregate(found, F.lit(0), lambda s, n: s + F.coalesce(n, F.lit(0)))
        open_ = lambda digests: F.zip_with(in_parts(digests, F.size(found)), found, lambda part, n: F.when(n.isNull(), part))
        rest = F.zip_with(open_(one), open_(other), lambda x, y: F.when(x.isNotNull(), again(CELLS[1:])(x, y)).otherwise(0))
        return F.when(F.exists(found, lambda n: n.isNull()), sum_ + F.aggregate(rest, F.lit(0), lambda s, n: s + n)).otherwise(sum_)

    return F.when(F.size(prints[0]) == F.size(prints[1]), once(first, stuck_again)).otherwise(made)


def printed(parts: Column) -> Column:
    """A fingerprint as text."""
    return F.concat_ws(",", F.transform(parts, lambda part: F.concat_ws("", F.transform(part, lambda c: F.concat(
        F.lpad(F.hex(c["n"].cast("long")), 4, "0"), F.lpad(F.hex(c["d"]), 16, "0"), F.lpad(F.hex(c["h"]), 16, "0"))))))


def likeness(one: Column, other: Column, prints: tuple[Column, Column] | None = None) -> Column:
    """Similarity (0 to 1) of two digest sets, from the digests in which their fingerprints differ."""
    both = F.size(one) + F.size(other)
    return F.when(both == 0, 1.0).otherwise(once(differing(one, other, prints), lambda d: (both - d) / (both + d)))


def with_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each text (id, t) with the text of the next smaller key; the smallest key gets the largest's.

    Keys are cut into ranges of about equal size, and the largest of each range also goes to
    the range above, so every text is shuffled once and no task sorts the whole table.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("t"))
    cuts = sorted(set(rows.select(F.percentile_approx("id", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0] or []))
    range_no = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("id"))) if cuts else F.lit(0)
    tops = rows.groupBy(range_no.alias("range")).agg(F.max("id").alias("id")).orderBy("range").collect()
    above = {r.id: tops[(i + 1) % len(tops)].range for i, r in enumerate(tops)}
    guest = F.element_at(F.create_map(*[F.lit(x) for pair in above.items() for x in pair]), F.col("id")) if above else F.lit(0)
    place = lambda r, is_guest: F.struct(r.cast("int").alias("range"), F.lit(is_guest).alias("guest"))
    spread = rows.withColumn("place", F.explode(F.when(
        F.col("id").isin(list(above)), F.array(place(range_no, False), place(guest, True))).otherwise(F.array(place(range_no, False)))))
    order = Window.partitionBy("range").orderBy("guest", F.desc("id"))
    return (spread.select("place.*", "id", "t").withColumn("next", F.lead("t").over(order)).where("not guest").drop("guest"))


def compare_versions(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are.

    The edited text has its last third replaced by the start of the next text.
    """
    rows = with_next(docs, key, text).withColumn("n_chars", F.length("t").cast("long"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("t", F.lit(1), F.col("n_chars").cast("int") - cut),
                                              F.substring("next", F.lit(1), cut)))
    rows = rows.select("id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), digests(F.col("t")).alias("own"),
                       digests(F.col("edited")).alias("changed"), digests(F.col("next")).alias("following"))
    rows = rows.select("*", fingerprint(F.col("own")).alias("print"), fingerprint(F.col("changed")).alias("changed_print"))
    return rows.select(
        F.col("id").alias(key), "n_chars", "edited_sha256", printed(F.col("print")).alias("fingerprint"),
        printed(F.col("changed_print")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed"), (F.col("print"), F.col("changed_print"))).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))
