"""Sources and sinks round-trip through fresh folders; malformed inputs included."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs, schemas
from ledgerflow.sources.counter_file import read_counter_json, write_counter_json
from ledgerflow.sources.csv_files import scan_csv
from ledgerflow.sources.municipalities import load_municipalities
from ledgerflow.sources.store import LayerStore
from ledgerflow.sources.tables import scan_layer, union_layer_files

HEADER = ",".join(schemas.MARKETING_COLUMNS)
GOOD = "30,admin.,married,tertiary,no,100,yes,no,cellular,5,may,200,1,-1,0,unknown,no"


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i + 1, t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "arquivo string, num_linha int, texto string")


def test_scan_layer_any_layout(spark, scratch, small_dir):
    gold = jobs.stored_gold(spark, small_dir)
    expected = sorted(map(repr, map(tuple, gold.collect())))
    gold.coalesce(1).write.parquet(f"{scratch}/one")
    single = [f for f in os.listdir(f"{scratch}/one") if f.endswith(".parquet")][0]
    gold.repartition(3).write.parquet(f"{scratch}/flat")
    gold.write.partitionBy("data_part").parquet(f"{scratch}/parts")
    for path in (f"{scratch}/one/{single}", f"{scratch}/flat", f"{scratch}/parts"):
        df = scan_layer(spark, path, schemas.GOLD)
        assert df.schema == schemas.GOLD
        assert sorted(map(repr, map(tuple, df.collect()))) == expected
    missing = scan_layer(spark, f"{scratch}/nothing", schemas.GOLD)
    assert missing.count() == 0 and missing.schema == schemas.GOLD


def test_corrupt_file_raises(spark, scratch):
    # A deliberately corrupt file, made up for the test.
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/part-0.parquet", "wb") as f:
        f.write(b"not a parquet file")
    with pytest.raises(Exception):
        scan_layer(spark, f"{scratch}/bad", schemas.GOLD).collect()


def test_union_of_drifted_files(spark, scratch):
    spark.createDataFrame([(1, "a")], "a int, b string").write.parquet(f"{scratch}/u/f1")
    spark.createDataFrame([("b", 2.0)], "b string, c double").write.parquet(f"{scratch}/u/f2")
    for sub in ("f1", "f2"):
        for f in os.listdir(f"{scratch}/u/{sub}"):
            if f.endswith(".parquet"):
                os.rename(f"{scratch}/u/{sub}/{f}", f"{scratch}/u/{sub}-{f}")
    got = union_layer_files(spark, f"{scratch}/u")
    assert set(got.columns) == {"a", "b", "c"}
    assert sorted(map(repr, (tuple(r[c] for c in ("a", "b", "c")) for r in got.collect()))) == sorted(
        [repr((1, "a", None)), repr((None, "b", 2.0))]
    )


def test_counter_json_roundtrip(spark, scratch):
    totals = spark.createDataFrame([("2026-11-01", 3), ("1/11/2026", -2), ("2026-11-02", 0)], "dia string, qtd bigint")
    write_counter_json(totals, f"{scratch}/c.json")
    back = read_counter_json(spark, f"{scratch}/c.json")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, totals.collect()))
    assert read_counter_json(spark, f"{scratch}/none.json").count() == 0


def test_counter_update_is_additive_and_idempotent(spark, scratch):
    from ledgerflow.plans import counter

    log_entries = spark.createDataFrame(
        [(1, "2026-11-01", 3, None), (1, "2026-11-01", 3, None), (2, "2026-11-02", None, None)],
        "id_registro bigint, dia string, qtd bigint, gravado_em timestamp",
    )
    store = LayerStore(spark, f"{scratch}/store")
    first = dict(counter.update(store, log_entries, "2026-11-01", 2, "run:a").collect())
    assert first == {"2026-11-01": 5, "2026-11-02": 0}
    again = dict(counter.update(store, log_entries, "2026-11-03", 4, "run:a").collect())
    assert again == first
    more = dict(counter.update(store, None, "2026-11-02", 4, "run:b").collect())
    assert more == {"2026-11-01": 5, "2026-11-02": 4}


def test_municipality_fallbacks(spark, scratch):
    # Made-up municipality records with broken paths.
    rows = [
        (1, "A", {"id": 1, "nome": "m", "mesorregiao": {"id": 1, "nome": "x", "UF": {"id": 1, "sigla": "SP", "nome": "S", "regiao": None}}}),
        (2, "B", None),
        (3, None, {"id": 1, "nome": "m", "mesorregiao": {"id": 1, "nome": "x", "UF": {"id": 1, "sigla": "RJ", "nome": "R", "regiao": None}}}),
        (4, "D", {"id": 1, "nome": "m", "mesorregiao": {"id": 1, "nome": "x", "UF": {"id": 1, "sigla": None, "nome": "R", "regiao": None}}}),
        (5, "E", {"id": 1, "nome": "m", "mesorregiao": None}),
    ]
    spark.createDataFrame(rows, schemas.MUNICIPALITIES).write.parquet(f"{scratch}/m")
    got = {r["id"]: (r["cidade"], r["estado"]) for r in load_municipalities(spark, f"{scratch}/m").collect()}
    unknown = ("Desconhecido", "??")
    assert got == {1: ("A", "SP"), 2: unknown, 3: unknown, 4: unknown, 5: unknown}
    assert [tuple(r) for r in load_municipalities(spark, f"{scratch}/none").collect()] == [(None, "Desconhecido", "??")]
    spark.createDataFrame([], schemas.MUNICIPALITIES).write.parquet(f"{scratch}/empty")
    assert [tuple(r) for r in load_municipalities(spark, f"{scratch}/empty").collect()] == [(None, "Desconhecido", "??")]


def test_scan_csv_keeps_declared_text(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/x.csv", "w") as f:
        f.write('code,name\n001,"Banco, do Brasil"\n')
    df = scan_csv(spark, f"{scratch}/csv", "code string, name string")
    assert [tuple(r) for r in df.collect()] == [("001", "Banco, do Brasil")]


def test_partitioned_write_replaces_days(spark, scratch):
    store = LayerStore(spark, f"{scratch}/s")
    days = spark.createDataFrame([("2026-11-01", 1), ("2026-11-02", 2)], "d string, v int").withColumn("d", F.to_date("d"))
    store.write(days, "t", partition_by=["d"])
    store.write(days.where("v = 2"), "t", partition_by=["d"])
    assert [r["v"] for r in store.read("t").collect()] == [2]


def test_concurrent_writers_never_share_a_version(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    store = LayerStore(spark, f"{scratch}/c")

    def write(i):
        store.write(spark.range(100).withColumn("writer", F.lit(i)), "t")

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, range(4)))
    versions = [e.name for e in os.scandir(f"{scratch}/c/t")]
    assert len(versions) == 4 and len(set(versions)) == 4
    got = store.read("t").collect()
    assert len(got) == 100 and len({r["writer"] for r in got}) == 1


def test_side_tables_land_from_zip_and_csv(spark, small_dir, tmp_path):
    import zipfile

    import pandas as pd

    from ledgerflow.plans.medallion import DailyRun, Sources
    from ledgerflow.sources.store import LayerStore

    fraud = pd.read_parquet(f"{small_dir}/fraude_cartao.parquet")
    with zipfile.ZipFile(tmp_path / "creditcard.zip", "w") as archive:
        archive.writestr("creditcard.csv", fraud.to_csv(index=False))
    pd.read_parquet(f"{small_dir}/marketing_bancario.parquet").to_csv(tmp_path / "bank.csv", index=False)
    sources = Sources.in_folder(small_dir)
    sources.fraud, sources.marketing = str(tmp_path / "creditcard.zip"), str(tmp_path / "bank.csv")
    landed = []
    for name, found in {"files": sources, "tables": Sources.in_folder(small_dir)}.items():
        store = LayerStore(spark, str(tmp_path / name))
        run = DailyRun(spark, found, store)
        run._stage_ingest_fraud()
        run._stage_ingest_marketing()
        landed.append([sorted(map(repr, store.read(layer).collect())) for layer in ("fraude", "marketing")])
    assert landed[0] == landed[1]


def test_municipalities_read_from_a_json_array(spark, small_dir, tmp_path):
    import json

    from ledgerflow.sources.municipalities import load_municipalities

    rows = [r.asDict(recursive=True) for r in spark.read.parquet(f"{small_dir}/municipios.parquet").collect()]
    (tmp_path / "municipios.json").write_text(json.dumps(rows), encoding="utf-8")
    got = load_municipalities(spark, str(tmp_path / "municipios.json"))
    want = load_municipalities(spark, f"{small_dir}/municipios.parquet")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


ODD_CSV = 'job,"age",loan,extra\n"admin, x",1,no,z\n"two\nlines",02,"say ""yes""",\n,x,"",\n  padded ,-3,YES ,\n'
ODD_ROWS = [("admin, x", 1, "no", None), ("two\nlines", 2, 'say "yes"', None), (None, None, None, None), ("  padded ", -3, "YES ", None)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("packed", [False, True])
def test_csv_records_go_by_header_and_keep_quoted_line_breaks(spark, tmp_path, packed, line_end):
    from ledgerflow.plans.ingest import read_side_file

    # Made-up records; only breaks between records vary, the quoted one stays a line feed.
    text = ODD_CSV.replace("\n", line_end).replace(f"two{line_end}lines", "two\nlines").encode("utf-8-sig")
    path = tmp_path / ("bank.zip" if packed else "bank.csv")
    if packed:
        with zipfile.ZipFile(path, "w") as archive:
            archive.writestr("bank.csv", text)
    else:
        path.write_bytes(text)
    schema = spark.createDataFrame([], "age long, job string, loan string, missing string").schema
    got = read_side_file(spark, str(path), schema).select("job", "age", "loan", "missing")
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, ODD_ROWS))


def test_an_archive_larger_than_a_value_is_read_whole(spark, tmp_path):
    from ledgerflow.sources.zipped import read_zipped_records

    # Made-up records; the third lacks a field and the fourth has one too many.
    rows = [(str(i * 7919 % 10007), f"line {i}\nof two") for i in range(3000)]
    text = "a,b\n" + "".join(f'{a},"{b}"\n' for a, b in rows) + "5\n6,x,y\n"
    with zipfile.ZipFile(tmp_path / "large.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("large.csv", text)
    limits = {"spark.sql.sources.binaryFile.maxLength": "2000", "spark.sql.files.maxPartitionBytes": "1000"}
    before = {k: spark.conf.get(k) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        schema = spark.createDataFrame([], "a string, b string").schema
        for path in (tmp_path / "large.zip", tmp_path):
            got = read_zipped_records(spark, str(path), schema).collect()
            assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [*rows, ("5", None), ("6", "x")]))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_an_empty_file_is_no_archive(spark, tmp_path):
    from pyspark.errors import PySparkException

    from ledgerflow.sources.zipped import read_zipped_records

    (tmp_path / "none.zip").touch()
    with pytest.raises(PySparkException):
        read_zipped_records(spark, str(tmp_path / "none.zip"), spark.createDataFrame([], "a string").schema).collect()


def test_csv_files_of_one_folder_may_order_their_columns_differently(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,name\n001,x\n")
    (tmp_path / "b.csv").write_text("name,code\ny,002\n")
    got = scan_csv(spark, str(tmp_path), "code string, name string")
    assert sorted(map(tuple, got.collect())) == [("001", "x"), ("002", "y")]
