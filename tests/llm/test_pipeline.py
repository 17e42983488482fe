"""All stages of the corpus pipeline, one after the other."""
import pytest

import corpus_pipeline

ITEM = " ".join(f"word{900 + i} and" for i in range(20))


@pytest.fixture
def folder(spark, documents, tmp_path):
    def write(rows, items=((1, ITEM),)):
        for name, table in (("documents", documents(rows)), ("benchmark", spark.createDataFrame(list(items), "item_id long, text string"))):
            table.write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def made_up_text(i):
    return " ".join(f"word{(i * 37 + k * k) % 101} and" for k in range(40))


def test_each_stage_takes_effect(spark, folder, odd_rows):
    rows = [(100 + i, made_up_text(i), "en", "ab"[i % 2], 9) for i in range(30)]
    rows += [(200, made_up_text(3), "en", "a", 9), (201, "word and " + ITEM + " word and", "en", "b", 9), *odd_rows]
    root = folder(rows)
    docs, left = spark.read.parquet(f"{root}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "stage")
        assert docs.columns == columns, name
        left.append({r.doc_id for r in docs.collect()})
    identified, single, clean, mixed = left
    assert {100, 200, 201} <= identified and not {1, 2, 3, 7} & identified
    assert 200 not in single and 103 in single
    assert 201 in single and 201 not in clean and set(range(100, 130)) <= clean
    assert mixed <= clean
    assert corpus_pipeline.run(spark, root).count() > 0


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0


def test_columns_of_any_name_stay(spark, folder):
    root = folder([(i, made_up_text(i), "en", "ab"[i % 2], 9) for i in range(20)])
    names = ["_key", "_time", "_times", "_gone", "size", "check", "language", "component_id"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    docs = docs.selectExpr("*", *[f"concat('{n}', doc_id) AS `{n}`" for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns, name
        assert all(r[n] == f"{n}{r.doc_id}" for r in out.collect() for n in names), name
