"""Removal of customers from every stored layer of a daily run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import work_root
from ledgerflow.sources.store import DIRECT_WRITERS, LayerStore

log = logging.getLogger(__name__)

#: Up to so many ids to erase go to every task, so that the rows of the layers stay where they are.
SENT_IDS = 500_000

#: Layers with customer ids, and the columns they are partitioned by.
CUSTOMER_LAYERS = {"bronze": ["data_transacao"], "silver": None, "gold": ["data_part"], "dedup": None}


def busiest_customer(transactions: DataFrame) -> DataFrame:
    """The customer with the most rows, on a tie the one with the smallest id."""
    return transactions.groupBy("id_cliente").count().orderBy(F.desc("count"), "id_cliente").limit(1).select("id_cliente")


def erase_customers(store: LayerStore, customers: DataFrame) -> list[str]:
    """Take all rows of ``customers`` (column ``id_cliente``) out of the store's layers, rejected ones
    included, and delete the versions that still hold them.

    Ids compare exactly; other rows stay as they are, so labels and places are not attached anew.
    A layer without such rows keeps its version, so erasing the same customers again changes
    nothing.  Each layer is swapped as a whole: a run that stops part-way leaves every other
    row readable, and the next one finishes the work.

    Only versions that this process wrote are deleted.  Returns the folders of older ones,
    which whoever manages the storage has to remove."""
    asked = _sent(customers.select("id_cliente").where(F.col("id_cliente").isNotNull()).distinct())
    if (rejected := store.read("quarentena")) is not None and (landed := store.read("dedup")) is not None:
        ids = landed.join(asked, "id_cliente", "left_semi").select("id_transacao")
        _take_out(store, "quarentena", rejected, _sent(ids), "id_transacao", None)
    for layer, partition_by in CUSTOMER_LAYERS.items():
        rows = store.read(layer)
        if rows is not None:
            _take_out(store, layer, rows, asked, "id_cliente", partition_by)
    left = [path for layer in ["quarentena", *CUSTOMER_LAYERS] for path in store.discard_old(layer)]
    for path in left:
        log.warning("an older version may still hold erased rows: %s", path)
    return left


def _sent(ids: DataFrame) -> DataFrame:
    """The ids, worked out once, and sent to all tasks if they are few."""
    work_root(ids.sparkSession)
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


def _take_out(store: LayerStore, layer: str, rows: DataFrame, keys: DataFrame, key: str, partition_by: list[str] | None) -> None:
    if not rows.join(keys, key, "left_semi").isEmpty():
        spread = partition_by is not None and rows.rdd.getNumPartitions() > DIRECT_WRITERS
        store.write(rows.join(keys, key, "left_anti").select(*rows.columns), layer, partition_by=partition_by, rebalance=spread)
