"""Cabin layouts and seat labels.

A layout gives, per class, a number of seat rows and the seat letters of
each row.  Labels such as '12C' restart at '1A' in every class, so a seat is
identified by (flight, class, label).  Seat positions run first, business,
economy, and inside a class by row number, then letter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.booking import CLASS_RANK


@dataclass(frozen=True)
class CabinClass:
    name: str
    rank: int
    rows: int
    letters: str

    @property
    def capacity(self) -> int:
        return self.rows * len(self.letters)


@dataclass(frozen=True)
class CabinLayout:
    classes: tuple[CabinClass, ...]

    def __post_init__(self):
        ordered = tuple(sorted(self.classes, key=lambda c: -c.rank))
        object.__setattr__(self, "classes", ordered)

    def get(self, name: str) -> CabinClass:
        for cabin in self.classes:
            if cabin.name == name:
                return cabin
        return CabinClass(name, CLASS_RANK.get(name, 0), 0, "")

    def capacity(self, name: str) -> int:
        return self.get(name).capacity

    @property
    def total(self) -> int:
        return sum(c.capacity for c in self.classes)

    def position_offset(self, name: str) -> int:
        """Seats that come before class ``name`` in seat position order."""
        before = 0
        for cabin in self.classes:
            if cabin.name == name:
                return before
            before += cabin.capacity
        return before


# The standard 300-seat cabin: first 10 rows of ABCDE, business 20 rows of
# ABCDE, economy 25 rows of ABCDEF.
STANDARD_LAYOUT = CabinLayout((
    CabinClass("first", 3, 10, "ABCDE"),
    CabinClass("business", 2, 20, "ABCDE"),
    CabinClass("economy", 1, 25, "ABCDEF"),
))


def read_layout(cabin_layouts: DataFrame, layout_id: int = 1) -> CabinLayout:
    """Read one layout from a cabin layouts table.

    A layout is configuration: one row per seat class, so the rows of one
    layout are brought to the driver and used as literals in seat plans.
    """
    rows = (cabin_layouts.where(F.col("layout_id") == layout_id)
            .select("seat_class", "class_rank", "seat_rows", "seat_letters")
            .dropDuplicates(["seat_class"])
            .collect())
    if not rows:
        raise ValueError(f"cabin layout {layout_id} not found")
    unknown = sorted(r["seat_class"] for r in rows if r["seat_class"].lower() not in CLASS_RANK)
    if unknown:
        raise ValueError(f"cabin layout {layout_id} has classes that no booking can be served in: {unknown}")
    return CabinLayout(tuple(
        CabinClass(r["seat_class"].lower(), int(r["class_rank"]), int(r["seat_rows"]),
                   r["seat_letters"]) for r in rows))


def seat_label(layout: CabinLayout, cls: Column, index: Column) -> Column:
    """Label of the ``index``-th (1-based) seat of class ``cls``: row then letter."""
    expr = None
    for cabin in layout.classes:
        width = len(cabin.letters)
        label = F.concat(
            (F.floor((index - 1) / width) + 1).cast("int").cast("string"),
            F.lit(cabin.letters).substr(((index - 1) % width + 1).cast("int"), F.lit(1)))
        expr = F.when(cls == cabin.name, label) if expr is None else expr.when(cls == cabin.name, label)
    return expr


def class_at_position(layout: CabinLayout, position: Column) -> tuple[Column, Column]:
    """Class and 1-based in-class index of the seat at flight position ``position``."""
    cls = None
    idx = None
    start = 0
    for cabin in layout.classes:
        end = start + cabin.capacity
        inside = (position > start) & (position <= end)
        cls = F.when(inside, F.lit(cabin.name)) if cls is None else cls.when(inside, F.lit(cabin.name))
        idx = F.when(inside, position - start) if idx is None else idx.when(inside, position - start)
        start = end
    return cls, idx
