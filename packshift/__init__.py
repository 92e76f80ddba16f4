"""packshift: goods-receipt allocation and stock-transfer requests on Spark.

The job reads a wholesaler's goods receipts, takes a percentage of every
received line, rounds it up to whole purchasing packs and gathers the lines
into one stock-transfer request per (receipt day, source, destination) run.
Everything is expressed as DataFrame operators so that one Spark job covers
any number of days and routes.
"""

from packshift.policy import Policy

__all__ = ["Policy"]
__version__ = "0.1.0"
