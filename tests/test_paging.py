from pyspark.sql import functions as F

from strata.functions import source_time
from strata.operators import bundles, history as hist, landing as land
from strata.operators.paging import pack_bundles
from strata.sources.tables import read_history


def test_packed_pages_round_trip_and_chain(spark, sf01):
    cur = hist.current_versions(read_history(spark, sf01), require_json=True)
    records = cur.select("resource_type", "resource_id", "resource_json", "record_hash",
                         source_time("fhir_last_updated", "extraction_timestamp").alias("source_time"))
    pages = pack_bundles(records, "https://records.example.test/r4", page_size=7)
    landed = pages.withColumn("extraction_timestamp", F.current_timestamp()).withColumn(
        "source_file", F.regexp_replace("source_file", "^/landing/", "/landing/site000/"))
    back = bundles.landed_records(landed).select("resource_type", "resource_id", "record_hash")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, records.select(
        "resource_type", "resource_id", "record_hash").collect()))
    assert pages.filter(F.col("body").isNull()).count() == 0
    walks = land.page_chain_walk(landed).collect()
    assert walks and all(not w.cycle and not w.dangling and w.unreached == 0 for w in walks)
    sizes = pages.groupBy("resource_type", "batch_date").agg(F.max("page_number").alias("n"), F.count("*").alias("c"))
    assert all(r.n == r.c for r in sizes.collect())
