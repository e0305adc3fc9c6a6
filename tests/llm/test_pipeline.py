"""The pipeline's stages on small tables with odd rows. The credential is made up for the test."""

import os

import pytest

import corpus_pipeline
from rivulet.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, data_root):
    folder = str(tmp_path_factory.mktemp("tables"))
    source = f"{data_root}/sf0.001"
    docs = read_table(spark, source, "documents")
    odd = spark.createDataFrame(
        [(10_001, None, None, None, None), (10_002, "", "en", "new", 0), (10_003, "a password = hunter2hunter2 here", "en", "new", 32),
         (None, "no id", "en", "new", 5), (None, "no id", "en", "new", 5), (10_004, "same words again", "en", "new", 16), (10_004, "same words again", "en", "new", 16),
         (10_005, "same words again", "en", "new", 16)], docs.schema)
    docs.unionByName(odd).write.parquet(f"{folder}/documents.parquet")
    read_table(spark, source, "labels").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages(spark, tables):
    docs = read_table(spark, tables, "documents")
    columns = docs.columns
    steps = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), f"test-{name}")
        steps[name] = docs
    assert all(steps[n].columns == columns for n in list(steps)[:-1])
    ids = [r.doc_id for r in steps["near_duplicates"].where("doc_id > 10000 OR doc_id IS NULL").collect()]
    assert sorted(ids, key=str) == [10_001, 10_003, 10_004, None]
    assert steps["secrets"].where("doc_id = 10003").first().text == "a [SECRET] here"
    assert steps["secrets"].count() == steps["near_duplicates"].count()
    assert steps["packing"].select("doc_id").distinct().count() == steps["mixing"].select("doc_id").distinct().count()


def test_empty_documents(spark, tables, tmp_path):
    folder = str(tmp_path)
    read_table(spark, tables, "documents").limit(0).write.parquet(os.path.join(folder, "documents.parquet"))
    read_table(spark, tables, "labels").limit(0).write.parquet(os.path.join(folder, "labels.parquet"))
    assert corpus_pipeline.run(spark, folder).count() == 0
