import json
import os
import uuid
from hashlib import sha1
from pathlib import Path

import pytest

from courier import jobs
from courier.sources.datasets import DELETE_DONE, DELETE_MISSING, DatasetCatalog, DatasetNotFound, dataset_key


@pytest.fixture()
def catalog(spark, tmp_path):
    return DatasetCatalog(spark, str(tmp_path), f"t_{uuid.uuid4().hex[:8]}")


def test_put_get_info_list_delete(spark, catalog):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "id long, v string")
    assert catalog.put("one", df)["row_count"] == 3
    assert catalog.put("one", df.limit(1))["row_count"] == 1
    assert catalog.get("one").count() == 1
    catalog.put(["one", "v2"], df)
    info = catalog.info("one").collect()[0]
    assert (info.ticket, info.field_names, info.row_count, info.bytes) == ("one", ["id", "v"], 1, -1)
    spark.range(3).createOrReplaceTempView("not_a_dataset")
    listed = sorted((r.name, r.row_count) for r in catalog.list().collect())
    assert listed == [("one", 1), ("one/v2", 3)]
    assert catalog.delete("one") == ("one", True, DELETE_DONE)
    assert catalog.delete("one") == ("one", False, DELETE_MISSING)
    with pytest.raises(DatasetNotFound):
        catalog.get("one")
    with pytest.raises(DatasetNotFound):
        catalog.info("never-stored")


def test_put_keeps_nulls_and_types(spark, catalog, sf_dir):
    from courier.sources.tables import read_table
    env = read_table(spark, sf_dir, "envelopes")
    catalog.put("envelopes-raw", env)
    back = catalog.get("envelopes-raw")
    assert back.schema == env.schema
    assert back.exceptAll(env).count() == 0 and env.exceptAll(back).count() == 0
    assert os.path.isdir(catalog.root)


def test_put_replaces_rows_schema_and_count_and_delete_removes_files(spark, catalog):
    catalog.put("one", spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"))
    catalog.put("one", catalog.get("one").selectExpr("v AS name", "id * 2 AS twice", "true AS new").where("twice > 2"))
    assert [tuple(r) for r in catalog.get("one").collect()] == [("b", 4, True)]
    info = catalog.info("one").first()
    assert (info.field_names, info.row_count) == (["name", "twice", "new"], 1)
    again = DatasetCatalog(spark, catalog.root, catalog.database)  # a later job on the same database
    again.put("two's", spark.range(0))
    assert [r.row_count for r in again.list().orderBy("name").collect()] == [1, 0]
    assert len([f for f in Path(catalog.root).rglob("*.parquet") if f.parent.parent.name == dataset_key(["one"])]) == \
        len(catalog.get("one").inputFiles())
    assert again.delete("one")[1] and again.delete("two's")[1]
    assert not list(Path(catalog.root).rglob("*.parquet"))
