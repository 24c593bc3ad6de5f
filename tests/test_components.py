import random

from ironledger.operators.components import connected_components


def test_a_long_chain_in_random_order_is_one_component(spark):
    names = [f"n{k:04d}" for k in range(2000)]
    random.Random(3).shuffle(names)
    links = spark.createDataFrame([*zip(names, names[1:], strict=False), ("x", "y"), ("z", "z"), ("z", None)], "a string, b string")
    found = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert len(found) == 2002
    assert {found[n] for n in names} == {"n0000"}
    assert found["x"] == found["y"] == "x"


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
