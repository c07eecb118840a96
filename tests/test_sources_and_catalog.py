"""Catalog operators, object-store locations, step artifacts and run metrics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import catalog
from tessera.operators.metrics import MetricsLog
from tessera.sources.artifacts import ArtifactStore
from tessera.sources.files import STORE_ROOT_SETTING, object_uri, read_csv, write_csv, write_parquet
from tessera.sources.npy import ingest_npy, rejected_files


def test_table_lifecycle_and_metadata(spark, tmp_path):
    ns = catalog.create_namespace(spark, str(tmp_path / "ns"))
    name = f"{ns}.people"
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("age", T.IntegerType())])
    catalog.drop_table(spark, name)
    catalog.create_table(spark, name, schema)
    catalog.insert(spark, name, spark.createDataFrame([("Ann", 30, 1)], "name string, age int, id bigint"))
    catalog.insert(spark, name, spark.createDataFrame([(2, "Bo", 25)], schema))
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "Ann", 30), (2, "Bo", 25)]
    assert [c for c, _ in catalog.describe(spark, name)] == ["id", "name", "age"]
    assert ns in catalog.namespaces(spark) and "people" in catalog.tables_in(spark, ns)
    assert isinstance(catalog.properties(spark, name), dict)
    catalog.create_as_select(spark, f"{ns}.adults", spark.table(name).where("age > 25"))
    assert spark.table(f"{ns}.adults").count() == 1
    catalog.drop_table(spark, name)
    catalog.drop_table(spark, name)
    assert "people" not in catalog.tables_in(spark, ns)


def test_object_uri_from_setting(spark, tmp_path):
    assert object_uri(spark, "b", "k/x.parquet", stand_in=str(tmp_path)) == f"{tmp_path}/b/k/x.parquet"
    spark.conf.set(STORE_ROOT_SETTING, "s3a://")
    try:
        assert object_uri(spark, "b", "/k/x.parquet") == "s3a://b/k/x.parquet"
    finally:
        spark.conf.unset(STORE_ROOT_SETTING)
    with pytest.raises(RuntimeError):
        object_uri(spark, "b", "k")


def test_writers_do_not_replace_by_default(spark, tmp_path):
    df = spark.range(3)
    write_parquet(df, str(tmp_path / "p"))
    with pytest.raises(Exception):
        write_parquet(df, str(tmp_path / "p"))
    write_csv(spark.createDataFrame([(1, 4.5, "A")], "id bigint, x double, label string"), str(tmp_path / "c"))
    back = read_csv(spark, str(tmp_path / "c"))
    assert [(f.name, f.dataType.simpleString()) for f in back.schema.fields] == [
        ("id", "int"), ("x", "double"), ("label", "string")]


def test_artifacts_and_metrics(spark, tmp_path):
    store = ArtifactStore(spark, str(tmp_path / "art"), "run1")
    store.save("step", "rows", spark.range(5))
    assert store.load("step", "rows").count() == 5
    store.save_csv("step", "side", spark.createDataFrame([(1, 4), (2, 5)], "a int, b int"))
    assert sorted(tuple(r) for r in store.load_csv("step", "side").collect()) == [(1, 4), (2, 5)]
    log = MetricsLog(spark, str(tmp_path / "metrics"), "run1")
    log.log_scalar("step", "rows", spark.range(7), F.count(F.lit(1)))
    cells = spark.createDataFrame([(0, 0, 3), (0, 1, 1), (2, 2, 9)], "actual int, predicted int, n bigint")
    log.log_matrix("step", "cm", cells, "actual", "predicted", "n", ["0", "1"])
    assert [(r.name, r.value) for r in log.scalars().collect()] == [("rows", 7.0)]
    assert log.matrices().count() == 2


def test_stamped_inserts_carry_one_time_per_statement(spark, tmp_path):
    ns = catalog.create_namespace(spark, str(tmp_path / "ns"))
    name = f"{ns}.staff"
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("created_at", T.TimestampType())])
    catalog.create_table(spark, name, schema)
    catalog.insert_stamped(spark, name, spark.range(0, 3))
    catalog.insert_stamped(spark, name, spark.range(3, 5))
    stats = spark.table(name).agg(F.count("created_at").alias("n"), F.countDistinct("created_at").alias("d")).first()
    assert (stats.n, stats.d) == (5, 2)


def test_large_matrices_are_read_in_ranges(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    numbers = np.arange(70_003 * 3, dtype="float64").reshape(-1, 3)
    numbers[5, 1] = np.nan
    matrices = {"rows.npy": numbers, "columns.npy": np.asfortranarray(numbers[:30_001]), "other end.npy": numbers[6:25_006, :2].astype(">i4"),
                "small.npy": numbers[:4]}
    for name, matrix in matrices.items():
        np.save(folder / name, matrix)
    np.save(folder / "flat.npy", np.arange(40_000.0))
    np.save(folder / "text.npy", np.full((20_000, 2), "text"))
    np.save(folder / "objects.npy", np.full((30_000, 2), 2 ** 70, dtype=object), allow_pickle=True)
    (folder / "short.npy").write_bytes((folder / "rows.npy").read_bytes()[:200_000])  # made-up corrupt files
    (folder / "junk.npy").write_bytes(b"not an array" * 20_000)
    out = str(tmp_path / "out")
    got = ingest_npy(spark, str(folder), out, range_bytes=50_000).orderBy("file", "row_index").toPandas()
    for name, matrix in matrices.items():
        rows = got[got.file == name]
        assert (rows.row_index.to_numpy() == np.arange(len(matrix))).all()
        assert np.array_equal(np.array(rows.features.tolist(), "float64"), matrix.astype("float64"), equal_nan=True)
    assert set(got.file) == set(matrices)
    assert {row.file: row.reason for row in rejected_files(spark, out).collect()} == {
        "flat.npy": "not_two_dimensional", "text.npy": "not_numeric", "objects.npy": "pickled_array", "short.npy": "not_npy", "junk.npy": "not_npy"}
