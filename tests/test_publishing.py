"""Published tables hold the rows of the jobs that they are named for, and grow or are replaced rightly."""
import pytest

from strata.plans import history, landing, publishing, refresh
from strata.session import new_work_dir
from strata.sources.catalog import PUBLISHED, Catalog
from tests.oracle import normalise, spark_rows


def rows(df):
    return normalise(spark_rows(df))


def test_published_tables(spark, sf001, sf01):
    store = new_work_dir(spark, "published")
    first = publishing.publish_sql_tables(spark, sf01, store)
    other = publishing.publish_sql_tables(spark, sf001)  # another store takes the names over
    counts = rows(first)
    assert rows(other) != counts
    again = publishing.publish_sql_tables(spark, sf01, store)
    assert rows(again) == counts == rows(first)

    assert rows(spark.table("RAW.pipeline_AUDIT_log")) == rows(landing.audit_log(spark, sf01))
    loaded = history.bronze_history_load(spark, sf01)
    for kind in ("Patient", "Encounter", "Observation", "Condition"):
        own = spark.table(f"bronze.{kind}")
        assert own.dtypes == loaded.dtypes and rows(own) == rows(loaded.filter(loaded.resource_type == kind))
    assert rows(spark.table("gold.patient_summary")) == rows(refresh.medallion_refresh(spark, sf01))
    assert {(r.layer, r.table_name) for r in first.collect()} == {(a, b) for a, names in PUBLISHED.items() for b in names}


def test_new_columns_and_foreign_tables(spark):
    catalog = Catalog(spark, new_work_dir(spark, "columns"))
    with pytest.raises(ValueError, match="no table"):
        catalog.open("raw", "pages")
    catalog.append("gold", "grown", spark.createDataFrame([(1, "a")], "n int, t string"))
    catalog.append("gold", "grown", spark.createDataFrame([(True, 2)], "fresh boolean, n int"))
    assert rows(spark.table("gold.grown")) == rows(spark.createDataFrame([(1, "a", None), (2, None, True)], "n int, t string, fresh boolean"))
    catalog.replace("gold", "grown", spark.createDataFrame([("x",)], "other string"))
    assert spark.table("gold.grown").columns == ["other"]
    spark.createDataFrame([(1,)], "n int").write.saveAsTable("gold.foreign_table")
    with pytest.raises(ValueError, match="not published"):
        catalog.replace("gold", "foreign_table", spark.range(1))
