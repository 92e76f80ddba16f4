"""Golden cases for every branch of the factor and pack rounding rules."""

from __future__ import annotations

from decimal import Decimal

import pytest

from packshift.plans.transfer import transfer_rows_all_dates
from packshift.policy import Policy
from support import make_tables

# (case, received, override, markup, inner, outer, quantity or None when dropped)
CASES = [
    ("G1", "100", None, "25", 1, 1, 25),  # markup as fallback
    ("G2", "100", "40", "25", 1, 1, 40),  # override wins
    ("G3", "100", "0", "25", 1, 1, 25),  # zero override falls back
    ("G4", "100", "-5", "25", 1, 1, 25),  # negative override falls back
    ("G5", "100", None, None, 1, 1, None),  # no factor
    ("G6", "100", "0", "0", 1, 1, None),  # zero factor
    ("G7", None, None, "25", 1, 1, None),  # NULL quantity
    ("G8", "-10", None, "25", 6, 1, None),  # negative quantity
    ("G9", "10", None, "25", 1, 1, 3),  # 2.5 rounds up
    ("G10", "100", None, "25", 6, 1, 30),  # next inner pack
    ("G11", "100", None, "24", 6, 1, 24),  # exact multiple stays
    ("G12", "100", None, "23", 6, 48, 24),  # inner pack although an outer exists
    ("G13", "100", None, "35", 6, 48, 36),  # 75% of an outer pack, no promotion
    ("G14", "100", None, "7", 1, 10, 7),  # exactly 70% stays
    ("G15", "100", None, "7.01", 1, 10, 10),  # 8 units pass 70%
    ("G16", "100", None, "10", 1, 10, 10),  # exactly one outer pack
    ("G17", "100", None, "11", 1, 10, 20),  # the whole quantity decides
    ("G18", "1", None, "1", 12, 1, 12),  # more than was received
    ("G19", "100", None, "7", 1, 1, 7),  # doubles would give 8
    ("G20", "10", None, "150", 1, 1, 15),  # factor above 100
    ("G21", "0.5", "200.000199", None, 1, 1, 1),  # truncation before rounding
    ("G22", "0.000001", None, "10", 6, 1, None),  # narrows to 0 before rounding
]


def golden_tables(spark):
    rows = {k: [] for k in ["receipt_header", "receipt_line", "item", "item_group", "item_uom", "uom", "uom_conversion"]}
    entry = 0
    for n, (case, received, override, markup, inner, outer, _) in enumerate(CASES, start=1):
        rows["receipt_header"].append({"doc_entry": n, "create_date": "2026-01-05"})
        rows["receipt_line"].append(
            {"doc_entry": n, "line_num": 0, "item_code": case, "quantity": received, "whs_code": "999"}
        )
        rows["item"].append({"item_code": case, "group_code": n, "override_pct": override})
        rows["item_group"].append({"group_code": n, "markup_pct": markup})
        for marker, size in (("I", inner), ("Y", outer)):
            if size > 1:
                entry += 1
                rows["uom"].append({"uom_entry": entry, "uom_code": f"{marker}{size}"})
                rows["uom_conversion"].append({"ugp_entry": 1, "uom_entry": entry, "base_qty": size})
                rows["item_uom"].append({"item_code": case, "uom_entry": entry, "uom_type": "P"})
    return make_tables(spark, **rows)


def quantities(spark, policy: Policy) -> dict[str, Decimal]:
    rows = transfer_rows_all_dates(golden_tables(spark), "999", "221", policy).collect()
    return {r["item_code"]: r["quantity"] for r in rows}


def test_golden_quantities(spark):
    got = quantities(spark, Policy())
    for case, *_, expected in CASES:
        if expected is None:
            assert case not in got, case
        else:
            assert got[case] == Decimal(expected), (case, got.get(case))


def test_documented_zero_override_rule_drops_zero_override(spark):
    got = quantities(spark, Policy(zero_override="exclude"))
    assert "G3" not in got
    assert got["G4"] == Decimal(25)


def test_half_up_narrowing(spark):
    got = quantities(spark, Policy(narrowing="half_up"))
    assert got["G21"] == Decimal(2)


@pytest.mark.parametrize("salt", [1, 4])
def test_salted_join_matches_broadcast(spark, salt):
    tables = golden_tables(spark)
    forced_shuffle = Policy(max_broadcast_rows=0, salt_buckets=salt)
    shuffled = {r["item_code"]: r["quantity"] for r in transfer_rows_all_dates(tables, policy=forced_shuffle).collect()}
    assert shuffled == quantities(spark, Policy())
