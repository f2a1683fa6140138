"""Repeatable pseudo-random location per transaction, drawn from the municipality list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.hashing import md5_int60
from ledgerflow.operators.numbering import global_row_number

#: Up to so many entries go to every task, so that the rows of a whole table stay where they are.
SENT_ENTRIES = 5_000_000
#: The same for the rows of one load, as every load sends the entries again.
SENT_PER_LOAD = 200_000


def index_entries(entries: DataFrame) -> tuple[DataFrame, int]:
    """Entries ordered by id, numbered from 0; returns them with their count.  An
    empty list becomes the single fallback entry."""
    n = entries.count()
    if n == 0:
        entries = entries.sparkSession.createDataFrame(
            [(None, "Desconhecido", "??")], "id bigint, cidade string, estado string"
        )
        n = 1
    numbered = global_row_number(entries, ["id"], total=n).select(
        (F.col("row_num") - 1).alias("_entry"), "cidade", "estado"
    )
    return numbered, n


def assign_location(df: DataFrame, entries: DataFrame, key: str = "id_transacao", salt: str = "geo") -> DataFrame:
    """Adds ``cidade`` and ``estado`` from one entry: number ``h mod n`` in id order,
    with ``h`` the 60-bit MD5 number of ``"geo:" + key``.  City and state always
    come from the same entry, so a state's share tends to its share of entries.
    """
    return locate(df, *index_entries(entries), key=key, salt=salt, sent=SENT_ENTRIES)


def locate(
    df: DataFrame, indexed: DataFrame, n: int, key: str = "id_transacao", salt: str = "geo", sent: int = SENT_PER_LOAD
) -> DataFrame:
    """As ``assign_location``, with the result of ``index_entries`` at hand.  Up to ``sent`` entries go
    to the rows; of more, both move."""
    tagged = df.withColumn("_entry", F.pmod(md5_int60(salt, F.col(key)), F.lit(n)))
    places = F.broadcast(indexed) if n <= sent else indexed
    return tagged.join(places, on="_entry", how="left").drop("_entry")
