"""The Spark rules equal a plain-Python model with exact fractions.

Rows are random but include the awkward values of the real extract: NULL and
negative quantities, millionths, factors above 100, zero and negative
overrides, items without a group, codes that differ only in case or by a
trailing space, repeated lines and units with several conversion sizes.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from decimal import ROUND_DOWN, Decimal
from fractions import Fraction

import pytest

from packshift.plans.transfer import transfer_rows_all_dates
from support import make_tables

CODES = ["SKU1", "sku1", "SKU1 ", "SKU2", "SKU3", "IY", "SKU5", "SKU6"]
UNIT_CODES = ["I6", "I12", "Y10", "Y24", "IY4", "STK", "i8", "I0", "Y2", "y30"]


def trunc(value: Fraction, places: int) -> Fraction:
    scaled = value * 10**places
    whole = math.floor(scaled) if scaled >= 0 else math.ceil(scaled)
    return Fraction(whole, 10**places)


def random_tables(rng: random.Random):
    quantities = [None, "-4", "0", "0.000001", "1", "7", "10", "11", "12.5", "100", "250", "0.5"]
    percents = [None, "0", "-5", "7", "7.01", "10", "25", "33.333333", "150", "200.000199"]
    units = [{"uom_entry": i + 1, "uom_code": code} for i, code in enumerate(UNIT_CODES)]
    conversions = []
    for u in units:
        for _ in range(rng.randint(0, 2)):
            conversions.append({"ugp_entry": rng.randint(1, 3), "uom_entry": u["uom_entry"],
                                "base_qty": rng.choice([None, "1", "2.9", "4", "6", "10", "12", "24", "48"])})
    items = [{"item_code": c, "group_code": rng.choice([1, 2, 3, 99]), "override_pct": rng.choice(percents)}
             for c in CODES if c != "SKU6"]
    groups = [{"group_code": g, "markup_pct": rng.choice(percents)} for g in (1, 2, 3)]
    item_uom = [{"item_code": rng.choice(CODES), "uom_entry": rng.randint(1, len(units)), "uom_type": rng.choice("PPPSI")}
                for _ in range(20)]
    headers = [{"doc_entry": d, "create_date": f"2026-01-{1 + d % 5:02d}"} for d in range(1, 40)]
    lines = []
    for d in range(1, 45):
        for n in range(rng.randint(1, 4)):
            line = {"doc_entry": d, "line_num": n, "item_code": rng.choice(CODES), "quantity": rng.choice(quantities),
                    "whs_code": rng.choice(["999", "999", "999 ", "100"])}
            lines.extend([line] * rng.choice([1, 1, 1, 2]))
    return dict(receipt_header=headers, receipt_line=lines, item=items, item_group=groups, item_uom=item_uom,
                uom=units, uom_conversion=conversions)


def dec(value):
    return None if value is None else Fraction(Decimal(value))


def model(rows) -> Counter:
    headers = {h["doc_entry"]: h["create_date"] for h in rows["receipt_header"]}
    groups = {g["group_code"]: g["markup_pct"] for g in rows["item_group"]}
    items = {i["item_code"]: i for i in rows["item"]}
    codes = {u["uom_entry"]: u["uom_code"] for u in rows["uom"]}
    sizes = {}
    for c in rows["uom_conversion"]:
        sizes.setdefault(c["uom_entry"], []).append(dec(c["base_qty"]) or Fraction(0))
    out = Counter()
    for line in rows["receipt_line"]:
        item = items.get(line["item_code"])
        if line["whs_code"] != "999" or line["doc_entry"] not in headers or item is None or item["group_code"] not in groups:
            continue
        override, markup = dec(item["override_pct"]), dec(groups[item["group_code"]]) or Fraction(0)
        factor = override if override is not None and override > 0 else markup
        if factor <= 0:
            continue
        packs = {"I": [], "Y": []}
        for u in rows["item_uom"]:
            if u["item_code"] == line["item_code"] and u["uom_type"] == "P":
                for marker in packs:
                    if marker in codes[u["uom_entry"]]:
                        packs[marker].extend(sizes.get(u["uom_entry"], []))
        inner, outer = (int(trunc(max(packs[m]), 0)) if packs[m] else 0 for m in "IY")
        inner, outer = inner if inner > 0 else 1, outer if outer > 0 else 1
        received = dec(line["quantity"]) or Fraction(0)
        calc = trunc(received * factor / 100, 6)
        if calc <= 0:
            continue
        units = math.ceil(calc)
        pack = outer if inner == 1 and outer > 1 and 10 * units > 7 * outer else inner
        quantity = math.ceil(calc / pack) * pack
        received2 = Decimal(trunc(received, 2).numerator) / Decimal(trunc(received, 2).denominator)
        out[(headers[line["doc_entry"]], line["doc_entry"], line["line_num"], line["item_code"], Decimal(quantity),
             received2.quantize(Decimal("0.01"), rounding=ROUND_DOWN), Decimal(factor.numerator) / factor.denominator)] += 1
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rules_equal_the_model(spark, seed):
    rows = random_tables(random.Random(seed))
    got = Counter(
        (str(r.target_date), r.doc_entry, r.line_num, r.item_code, r.quantity, r.received_qty, r.factor_used)
        for r in transfer_rows_all_dates(make_tables(spark, **rows)).collect()
    )
    assert got == model(rows)
