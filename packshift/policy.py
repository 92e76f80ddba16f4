"""Business rule constants, gathered in one frozen object.

The defaults reproduce the production rules of the transfer job. Two switches
cover the places where the documented rule and the implemented rule differ:

* ``zero_override``: ``"fallback"`` (an item override of exactly 0 falls back
  to the group markup, as the production query does) or ``"exclude"`` (an
  override of 0 excludes the item, as the job's documentation states).
* ``narrowing``: ``"truncate"`` (narrowing to a fixed scale cuts toward zero)
  or ``"half_up"`` (round to nearest, halves away from zero).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

NARROWING_MODES = ("truncate", "half_up")
ZERO_OVERRIDE_RULES = ("fallback", "exclude")

# Tag written into the Comments field of every transfer request; the receiving
# ERP uses it to recognise requests created by this integration.
DEFAULT_REQUEST_COMMENT = "stock_transfer_allocation"


@dataclass(frozen=True)
class Policy:
    # A unit code containing this capital letter is an inner pack.
    inner_marker: str = "I"
    # A unit code containing this capital letter is an outer pack.
    outer_marker: str = "Y"
    # item_uom.uom_type of purchasing units.
    purchase_uom_type: str = "P"
    # Promote to outer packs when units / outer_pack > 7 / 10 (strictly).
    promote_numerator: int = 7
    promote_denominator: int = 10
    # Local time zone of the warehouse: "yesterday" and run stamps use it.
    zone: str = "Europe/Oslo"
    zero_override: str = "fallback"
    narrowing: str = "truncate"
    request_comment: str = DEFAULT_REQUEST_COMMENT
    # Default route of the daily job.
    source_whs: str = "999"
    destination_whs: str = "221"
    # A per-item lookup is broadcast only when it has at most this many rows;
    # above it the join shuffles, with the fact side salted over
    # ``salt_buckets`` sub-keys so that a hot item spreads over many tasks.
    max_broadcast_rows: int = 500_000
    salt_buckets: int = 16
    # Row numbering splits a numbered group into buckets of this many
    # consecutive receipt keys, so no task ever holds a whole day or run.
    number_bucket_docs: int = 4096

    def __post_init__(self) -> None:
        if self.narrowing not in NARROWING_MODES:
            raise ValueError(f"narrowing must be one of {NARROWING_MODES}")
        if self.zero_override not in ZERO_OVERRIDE_RULES:
            raise ValueError(f"zero_override must be one of {ZERO_OVERRIDE_RULES}")
        if self.promote_denominator <= 0 or self.promote_numerator < 0:
            raise ValueError("promotion threshold must be a non-negative fraction")
        if self.salt_buckets < 1 or self.number_bucket_docs < 1:
            raise ValueError("salt_buckets and number_bucket_docs must be positive")

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)
