"""ledgerflow: a daily batch over bank transactions, written as Spark DataFrame jobs.

Landed transactions go through three stored layers:

* Bronze: the received rows, typed and partitioned by transaction day.
* Silver: one validated row per transaction id, enriched with bank names, a
  location, a card-fraud label and a loan flag.
* Gold: Silver with masked taxpayer numbers and a day-first display date,
  partitioned by ``data_part``.

Reports, data-quality checks, side-file ingest, the daily counter and the
streaming variants all read those layers or the landed tables.  Every module
holds plain functions from DataFrames (or Columns) to DataFrames; importing a
module starts nothing.
"""

__all__ = ["schemas"]
