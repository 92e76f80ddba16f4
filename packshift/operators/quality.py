"""Data-quality checks over the raw receipt extract.

The extract is dirty: lines delivered twice, lines whose receipt header has
not arrived, item codes with the wrong case or a trailing space, items whose
group is missing, units with conflicting sizes. These operators say which rows
the transfer can never use and why, so they can be fixed at the source.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packshift.operators.joins import join_lookup, join_small, mark_possible
from packshift.policy import Policy
from packshift.schemas import RECEIPT_LINE
from packshift.sources.tables import Tables

QUARANTINE_REASONS = ["no_header", "no_item", "no_group", "null_quantity", "non_positive_quantity"]
ISSUES = [*QUARANTINE_REASONS, "repeated_row", "code_whitespace", "lower_case_code"]

_EDGE_SPACE = r"^\s|\s$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _flag_lines(tables: Tables, policy: Policy, item_small: bool, group_small: bool) -> DataFrame:
    """Receipt lines with has_header, has_item and has_group flags.

    Header, item and group keys are unique, so the left joins never multiply
    a line. The item lookup is joined like the transfer's item profile:
    broadcast when checked small, else salted against a hot item.
    """
    headers = tables.receipt_header.select("doc_entry", F.lit(True).alias("has_header"))
    groups = tables.item_group.select("group_code", F.lit(True).alias("has_group"))
    items = join_small(
        tables.item.select("item_code", "group_code", F.lit(True).alias("has_item")),
        groups,
        "group_code",
        "left",
        group_small,
    ).drop("group_code")
    lines = tables.receipt_line.join(headers, "doc_entry", "left")
    flagged = join_lookup(
        lines, items, "item_code", broadcastable=item_small, salt_buckets=policy.salt_buckets, how="left"
    )
    return flagged.select(
        *[F.col(f.name) for f in RECEIPT_LINE.fields],
        F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header"),
        F.coalesce(F.col("has_item"), F.lit(False)).alias("has_item"),
        F.coalesce(F.col("has_group"), F.lit(False)).alias("has_group"),
    )


def _reason(flagged_cols: dict[str, Column]) -> Column:
    out = None
    for reason in QUARANTINE_REASONS:
        cond = flagged_cols[reason]
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def _issue_flags() -> dict[str, Column]:
    quantity = F.col("quantity")
    return {
        "no_header": ~F.col("has_header"),
        "no_item": ~F.col("has_item"),
        "no_group": F.col("has_item") & ~F.col("has_group"),
        "null_quantity": quantity.isNull(),
        "non_positive_quantity": F.coalesce(quantity <= 0, F.lit(False)),
        "code_whitespace": F.coalesce(F.col("item_code").rlike(_EDGE_SPACE), F.lit(False))
        | F.coalesce(F.col("whs_code").rlike(_EDGE_SPACE), F.lit(False)),
        "lower_case_code": F.coalesce(F.col("item_code") != F.upper(F.col("item_code")), F.lit(False)),
    }


def judge_receipt_lines(
    tables: Tables, policy: Policy = Policy(), item_small: bool = False, group_small: bool = False
) -> DataFrame:
    """Every raw receipt line with the ``reason`` why it can never transfer.

    The reason is the first that applies: no_header, no_item, no_group,
    null_quantity, non_positive_quantity; NULL for usable lines. Copies of a
    line are judged one by one.

    Whole lines are wide and nearly all have a header, an item and a group. So the
    few keys that lack one are found first, from keys alone, and only lines that may
    have such a key are joined, and shuffled, to be told exactly.
    """
    lines = tables.receipt_line
    no_header = lines.select("doc_entry").distinct().join(tables.receipt_header, "doc_entry", "left_anti")
    grouped = tables.item.join(tables.item_group, "group_code", "left_semi")
    unusable = lines.select("item_code").distinct().join(grouped, "item_code", "left_anti")
    marked = mark_possible(mark_possible(lines, no_header, "doc_entry", "maybe_no_header"), unusable, "item_code", "maybe_unusable")
    doubtful = F.col("maybe_no_header") | F.col("maybe_unusable")
    columns, found = [f.name for f in RECEIPT_LINE.fields], ["has_header", "has_item", "has_group"]
    known = marked.where(~doubtful).select(*columns, *[F.lit(True).alias(name) for name in found])
    looked_up = _flag_lines(replace(tables, receipt_line=marked.where(doubtful).select(*columns)), policy, item_small, group_small)
    flagged = known.unionByName(looked_up)
    return flagged.select(*[f.name for f in RECEIPT_LINE.fields], _reason(_issue_flags()).alias("reason"))


def receipt_line_issues(
    tables: Tables, policy: Policy = Policy(), item_small: bool = True, group_small: bool = True
) -> DataFrame:
    """One row per kind of issue with the number of receipt lines having it.

    Issues are counted independently (a line may count under several). The
    extract guarantees that lines equal in (doc_entry, line_num) are exact
    copies, so copies are counted by grouping on those two keys only: the
    shuffle carries keys and counts, pre-aggregated in each task, instead of
    whole lines with their free text.
    """
    flags = _issue_flags()
    flagged = _flag_lines(tables, policy, item_small, group_small)
    counts = flagged.agg(*[F.count_if(cond).alias(name) for name, cond in flags.items()])
    repeated = (
        tables.receipt_line.groupBy("doc_entry", "line_num")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("rows"))
        .select(F.lit("repeated_row").alias("issue"), "rows")
    )
    stacked = ", ".join(f"'{name}', CAST(`{name}` AS BIGINT)" for name in flags)
    per_flag = counts.selectExpr(f"stack({len(flags)}, {stacked}) AS (issue, rows)")
    return per_flag.unionByName(repeated)


def repeated_receipt_lines(receipt_line: DataFrame) -> DataFrame:
    """(doc_entry, line_num) pairs that occur in more than one row, with copies."""
    return (
        receipt_line.groupBy("doc_entry", "line_num")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def unknown_item_codes(receipt_line: DataFrame, item: DataFrame) -> DataFrame:
    """Line item codes matching no item exactly, with the item they likely meant.

    The likely item is the only item equal to the code after stripping white
    space and upper-casing both sides; NULL when none or several match.
    Lines are counted per code before anything shuffles, so a hot code costs
    one row per task.
    """
    per_code = receipt_line.groupBy("item_code").agg(F.count(F.lit(1)).alias("lines"))
    unknown = per_code.join(item.select("item_code"), "item_code", "left_anti")
    candidates = item.groupBy(F.upper(strip_space(F.col("item_code"))).alias("match_key")).agg(
        F.count(F.lit(1)).alias("matches"), F.min("item_code").alias("candidate")
    )
    return (
        unknown.withColumn("match_key", F.upper(strip_space(F.col("item_code"))))
        .join(candidates, "match_key", "left")
        .select(
            "item_code",
            F.col("lines").cast("long").alias("lines"),
            F.when(F.col("matches") == 1, F.col("candidate")).alias("likely_item"),
        )
    )


def items_without_group(item: DataFrame, item_group: DataFrame, receipt_line: DataFrame) -> DataFrame:
    """Items whose group does not exist, with how many receipt lines name them."""
    orphans = item.join(item_group.select("group_code"), "group_code", "left_anti").select(
        "item_code", "group_code", "override_pct"
    )
    per_code = receipt_line.groupBy("item_code").agg(F.count(F.lit(1)).alias("lines"))
    return orphans.join(per_code, "item_code", "left").select(
        "item_code", "group_code", "override_pct", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")
    )


def uom_conversion_conflicts(uom: DataFrame, uom_conversion: DataFrame) -> DataFrame:
    """Units with two or more distinct base quantities (NULL as 0) across groups."""
    size = F.coalesce(F.col("base_qty"), F.lit(0).cast("decimal(19,6)"))
    per_unit = (
        uom_conversion.groupBy("uom_entry")
        .agg(
            F.count_distinct(size).alias("sizes"),
            F.min(size).alias("smallest"),
            F.max(size).alias("largest"),
        )
        .where(F.col("sizes") >= 2)
    )
    return per_unit.join(uom.select("uom_entry", "uom_code"), "uom_entry", "left").select(
        "uom_entry", "uom_code", F.col("sizes").cast("long").alias("sizes"), "smallest", "largest"
    )


def write_validated(judged: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write judged lines once, parted by ``outcome``; return (valid, quarantine) read back.

    ``path`` must not exist yet. One job writes both parts, so the lines are
    judged once, and the output committer publishes them together.
    """
    parted = judged.withColumn("outcome", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))
    parted.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    stored = judged.sparkSession.read.schema(parted.schema).parquet(path)
    valid = stored.where("outcome = 'valid'").drop("outcome", "reason")
    return valid, stored.where("outcome = 'quarantined'").select(
        "doc_entry", "line_num", "item_code", "whs_code", "quantity", "reason"
    )
