"""Merging daily loads into a clean table keyed by transaction id.

``merge_load`` states the daily step on DataFrames: the load's own repeats are
reduced to one version per id, and those versions replace the stored ones.
``replay`` computes the table that merging every load in order would give, in
one aggregation.  ``IncrementalTable`` stores it: a base from a backfill plus
one delta per merged load, resolved with ``replay`` when read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.banks import bank_name
from ledgerflow.functions.money import to_cents
from ledgerflow.operators.dedup import first_per_key
from ledgerflow.plans.layers import is_valid
from ledgerflow.sources import fs


def load_versions(load: DataFrame) -> DataFrame:
    """One version per id within a load: the first by the other columns, nulls last."""
    return first_per_key(load, ["id_transacao"])


def merge_load(stored: DataFrame, load: DataFrame) -> DataFrame:
    """The stored table after merging ``load``: its versions replace stored ones.
    Merging the same load again changes nothing."""
    newest = load_versions(load)
    kept = stored.join(newest.select("id_transacao"), "id_transacao", "left_anti")
    return kept.unionByName(newest)


def replay(loads: DataFrame) -> DataFrame:
    """The table after merging every load in ascending ``timestamp_carga``: per id,
    the latest load's version, the first by the other columns within it."""
    cols = loads.columns
    keyed = loads.withColumn("_newest_first", -F.unix_micros("timestamp_carga"))
    order = ["_newest_first"] + [c for c in cols if c != "id_transacao"]
    return first_per_key(keyed, ["id_transacao"], order_by=order).select(*cols)


def clean_view(stored: DataFrame) -> DataFrame:
    """Kept ids (valid amount and taxpayer number) with exact amounts and bank names."""
    return stored.where(is_valid()).select(
        "id_transacao",
        "id_cliente",
        "cpf",
        to_cents(F.col("valor")).alias("valor"),
        "timestamp_carga",
        bank_name(F.col("banco_origem")).alias("banco_origem_nome"),
        bank_name(F.col("banco_destino")).alias("banco_destino_nome"),
    )


#: Deltas are folded into the base once they reach this share of its size.
FOLD_SHARE = 0.5
#: Bytes of deltas up to which hashes of their ids are sent to the rows of the base.
SENT_BYTES = 256 << 20
#: Deltas written side by side when several loads are merged.
WRITERS = 8


class IncrementalTable:
    """A clean table keyed by transaction id, stored as a base plus one delta per load.

    Merging a load writes only that load's versions (one per id), so a daily
    merge costs the size of the day, not of the table; merging the same load
    again rewrites the same delta, so it is idempotent.  Reading resolves the
    latest version of every id over base and deltas in one aggregation.  The base is
    rewritten only when the deltas reach ``FOLD_SHARE`` of its size, so over time each row is
    rewritten a few times, however many loads there are.  Each write
    is a new committed version in the ``LayerStore``, so readers never see a
    half-written delta or base.
    """

    def __init__(self, store):
        self.store = store

    @staticmethod
    def _key(load_stamp) -> str:
        return "delta-" + load_stamp.strftime("%Y%m%dT%H%M%S%f")

    def _deltas(self) -> list[str]:
        names = sorted(e.name for e in fs.list_dir(self.store.spark, self.store.root) if e.name.startswith("delta-"))
        folded = self._folded()
        return [n for n in names if n not in folded and self.store.has(n)]

    def _folded(self) -> set[str]:
        """Deltas that the base holds already."""
        return set((self.store.marker("base_deltas") or "").split())

    def merge(self, load: DataFrame, load_stamp) -> None:
        """Merge one load (all rows sharing ``timestamp_carga == load_stamp``)."""
        self.merge_all({load_stamp: load})

    def merge_all(self, loads: dict) -> None:
        """Merge several loads, given by their stamps.  Which version of an id counts follows from
        the stamps alone, so the deltas are written side by side."""
        with ThreadPoolExecutor(WRITERS) as pool:
            list(pool.map(lambda stamp: self.store.write(load_versions(loads[stamp]), self._key(stamp)), loads))
        again = self._folded() & {self._key(stamp) for stamp in loads}
        if again:  # delivered again after they were folded
            self.store.mark("base_deltas", " ".join(sorted(self._folded() - again)))
        if not self.store.has("base") or self._size(self._deltas()) >= FOLD_SHARE * self._size(["base"]):
            self.compact()

    def _size(self, names: list[str]) -> int:
        """Bytes of the current versions of some tables."""
        return sum(e.size for name in names for e in fs.list_dir(self.store.spark, self.store.current(name)))

    def backfill(self, loads: DataFrame) -> None:
        """Store the result of merging every given load as the base.  Loads that arrive
        later are merged by their own stamp, older ones than the base's too."""
        self.store.write(replay(loads), "base")

    def current(self) -> DataFrame:
        """One row per id: its latest stored version.

        The base holds each id once, so while the deltas are small only its rows that may have
        another version are moved; hashes of the deltas' ids tell which."""
        deltas, has_base = self._deltas(), self.store.has("base")
        if not deltas and not has_base:
            raise ValueError("nothing merged yet")
        read = lambda names: self.store.spark.read.schema(schemas.RAW_TRANSACTIONS).parquet(*map(self.store.current, names))
        if not deltas:
            return read(["base"])
        if not has_base or self._size(deltas) > SENT_BYTES:
            return replay(read(["base", *deltas] if has_base else deltas))
        base, newer = read(["base"]).withColumn("_hash", F.hash("id_transacao")), read(deltas)
        touched = F.broadcast(newer.select(F.hash("id_transacao").alias("_hash")).distinct())
        again = base.join(touched, "_hash", "left_semi").drop("_hash")
        return base.join(touched, "_hash", "left_anti").drop("_hash").unionByName(replay(again.unionByName(newer)))

    def compact(self) -> None:
        """Fold all deltas into a new base."""
        deltas = self._deltas()
        if not deltas:
            return
        self.store.write(self.current(), "base")
        self.store.mark("base_deltas", " ".join(sorted(self._folded() | set(deltas))))
