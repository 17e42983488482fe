import os

import pytest

from strata.operators.chains import walk_chains
from strata.plans import landing
from tests import brute
from tests.oracle import normalise, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chain_walk_matches_step_by_step_walk(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = brute.chain_walks(brute.read_rows(os.path.join(root, "landing_pages.parquet")))
    got = spark_rows(landing.page_chain_walk(spark, root))
    assert normalise(got) == normalise(want)


def test_walk_handles_tails_cycles_and_ends(spark):
    # made-up graphs: a -> b -> c (end); s -> x -> y -> z -> x (cycle); p (alone); q -> r (dangling end)
    rows = [
        ("g1", "a", "b", False, True), ("g1", "b", "c", False, False), ("g1", "c", None, False, False),
        ("g2", "s", "x", False, True), ("g2", "x", "y", False, False), ("g2", "y", "z", False, False),
        ("g2", "z", "x", False, False),
        ("g3", "p", None, False, True),
        ("g4", "q", "r", False, True), ("g4", "r", None, True, False),
        ("g5", "m", "n", False, True), ("g5", "n", "m", False, False),
    ]
    df = spark.createDataFrame(rows, "g string, nid string, succ string, dangling boolean, is_start boolean")
    got = {r.g: (r.reached, r.cycle, r.dangling) for r in walk_chains(df, ["g"]).collect()}
    assert got == {"g1": (3, False, False), "g2": (4, True, False), "g3": (1, False, False),
                   "g4": (2, False, True), "g5": (2, True, False)}
