"""From raw workbook rows to the wide table and the normalized tables."""

from collections import Counter

import pandas as pd
import pytest

from tarmac.functions.seats import STANDARD_LAYOUT
from tarmac.plans import normalization_job as nj, workbook_run
from tarmac.sources.workbook import records_from_rows
from tarmac.tables import BOOKING_FIELDS, read_table
from tests.compare import rows_of_spark
from tests.fcfs_model import serve

CLASSES = ("first", "business", "economy")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_wide_table_holds_every_booking_served(spark, data_root, store, folder):
    d = f"{data_root}/{folder}"
    wide = workbook_run.workbook_to_tables(spark, d, store)
    rows = wide.collect()

    records = sorted(records_from_rows(read_table(spark, d, "pnr_rows")).collect(),
                     key=lambda r: (r["workbook"].encode(), r["sheet"], r["row_no"]))
    bookings = {i: r for i, r in enumerate(records, 1)}
    key = lambda r: (r["source"], r["dest"], r["travel_date"])
    flown = {i: r for i, r in bookings.items() if None not in key(r)}
    queue = pd.DataFrame([(i, key(r), r["requested_class"], r["npass"], r["booking_sec"]) for i, r in flown.items()],
                         columns=["passenger_id", "flight_id", "requested_class", "npass", "booking_sec"]).astype({"npass": object})
    queue["npass"] = queue["npass"].where(queue["npass"].notna(), None)
    served = serve(queue, {c: STANDARD_LAYOUT.capacity(c) for c in CLASSES})
    want = Counter({(i, *s[0], c): n for i, s in served.items() for c, n in zip(CLASSES, s[2:]) if n})
    held = [r for r in rows if r["is_reserved"]]
    assert Counter((r["passenger_id"], r["origin"], r["destination"], r["travel_date"], r["seat_class"]) for r in held) == want

    assert len(rows) == len({r["seat_id"] for r in rows}) == 300 * len(set(map(key, flown.values())))
    assert sorted(r["reservation_id"] for r in held) == list(range(1, len(held) + 1))
    own = [f for f in BOOKING_FIELDS if f in wide.columns and f != "travel_date"]
    assert all(r[f] == bookings[r["passenger_id"]][f] for r in held for f in own)
    assert all(r["reservation_id"] is None and r["passenger_id"] is None for r in rows if not r["is_reserved"])

    # the exported and the loaded tables hold the same rows, and a second run changes nothing
    assert rows_of_spark(store.read("wide_csv", "csv", nj.WIDE_SCHEMA)) == rows_of_spark(wide)
    assert rows_of_spark(nj.rejoin({n: store.read(f"{n}_loaded") for n in nj.NORM_TABLES})) == rows_of_spark(wide)
    assert rows_of_spark(workbook_run.workbook_to_tables(spark, d, store)) == rows_of_spark(wide)


def test_no_rows_give_empty_tables(spark, sf0001, store):
    codes = read_table(spark, sf0001, "airport_codes")
    none = read_table(spark, sf0001, "pnr_rows").limit(0)
    assert workbook_run.tables_from_rows(none, codes, STANDARD_LAYOUT, store).count() == 0
