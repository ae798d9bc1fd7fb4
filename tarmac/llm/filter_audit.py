"""How text filters interact: what each removes alone, in any order, and by fair share.

The filters are players of a removal game: a coalition is worth the documents that at
least one of its filters rejects.  A game has one potential (Hart and Mas-Colell), found
coalition by coalition: the mean over the coalition of what potentials without one member
and the coalition's worth add up to.  A filter's Shapley value is the potential of all
filters less the potential without it.  What a filter removes after others is the difference
between two coalitions, so no order of the filters is ever run.

Documents are counted once by the set of filters that they fail; all else follows from those
counts, 2 ** n numbers for each part of the corpus.

A null text counts as empty.  Of rows with equal text one is the original, the one with the
smallest key; the others are copies, also if they repeat its key or have none.  Parts that
are null count as ''.  Repeated labels of a key are joined: one that says so is enough.
An empty table has no parts, and so gives no rows.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.storage import written

SPACE = r"[\x20\x09-\x0D]+"
#: The filter that looks at the whole corpus.
COPIES = "E"


def failures(text: Column) -> dict[str, Column]:
    """By name, whether a filter rejects a text by itself."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def judged(docs: DataFrame, labels: DataFrame, part: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per ``part`` and set of failed filters (``fails``, a bit each): documents ``n``, and those
    labelled ``good`` and ``toxic``."""
    rejects = failures(F.col("t"))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(rejects.values())), F.lit(0))
    texts = (docs.select(F.col(f"`{key}`").alias("id"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
                         F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("t"))
             .select("id", "part", bits.alias("fails"), F.unhex(F.sha2("t", 256)).alias("digest")))
    marks = labels.groupBy(F.col(f"`{key}`").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = written(texts.join(marks, "id", "left").fillna(0, ["good", "toxic"]), "judged")

    # all rows as copies; the originals among them back to where they belong
    kinds = ["part", "fails", "good", "toxic"]
    copies = rows.groupBy(*kinds).agg(F.count("*").alias("n"))
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", *kinds)).alias("first"))
    originals = first.select("first.*").groupBy(*kinds).agg(F.count("*").alias("n"))
    as_copies = F.col("fails") + (1 << len(rejects))
    counts = (originals.union(originals.withColumns({"fails": as_copies, "n": -F.col("n")}))
              .union(copies.withColumn("fails", as_copies)))
    return counts.groupBy("part", "fails").agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(c)).alias(c) for c in ("good", "toxic")])


def potentials(worth: Column, players: int) -> Column:
    """The potential of every coalition, times the factorial of its size, so that all are whole.

    Coalitions are bit sets; one without a member has a smaller number, so it is known already.
    """
    orders = F.lit([factorial(max(c.bit_count() - 1, 0)) for c in range(1 << players)]).cast("array<bigint>")

    def following(known: Column, coalition: Column) -> Column:
        without = [F.when(coalition.bitwiseAND(1 << i) > 0, F.get(known, coalition - (1 << i))).otherwise(0) for i in range(players)]
        return F.concat(known, F.array(sum(without, F.get(orders, coalition) * F.get(worth, coalition))))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << players) - 1)), F.array(F.lit(0).cast("bigint")), following)


def interactions(counts: DataFrame, names: str) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``, from counts by failed filters.

    ``shapley`` is the filter's removals summed over all orders: its Shapley value times
    their number.
    """
    players, everyone = len(names), (1 << len(names)) - 1

    def worth(column: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("fails").bitwiseAND(c) > 0, F.col(column)).otherwise(0)) for c in range(everyone + 1)])

    games = counts.groupBy("part").agg(F.sum("n").alias("all"), *[worth(c).alias(c) for c in ("n", "good", "toxic")])
    games = games.withColumn("potential", potentials(F.col("n"), players))
    steps = []
    for order in permutations(range(players)):
        before = 0
        for step, own in enumerate(order, 1):
            steps.append(f"struct('{''.join(names[i] for i in order)}' AS filter_order, {step} AS step, {before} AS before, {1 << own} AS own)")
            before |= 1 << own
    rows = games.withColumn("at", F.explode(F.expr(f"array({', '.join(steps)})"))).select("*", "at.*")
    before, own = F.col("before"), F.col("own")
    with_own = before + own
    gained = lambda game: F.get(game, with_own) - F.get(game, before)
    return rows.select(
        "part", "filter_order", "step", (F.col("all") - F.get("n", with_own)).alias("kept"), gained("n").alias("removed"),
        (F.get("n", own) - gained("n")).alias("redundant"), (F.get("n", F.lit(everyone)) - F.get("n", everyone - own)).alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(everyone)) - players * F.get("potential", everyone - own)).alias("shapley"))


def audit(docs: DataFrame, labels: DataFrame, part: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Interactions of the filters above and of the one for copies, in each part of the corpus."""
    names = "".join(failures(F.lit(""))) + COPIES
    return interactions(judged(docs, labels, part, key, text), names)
