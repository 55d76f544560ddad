from tunegraph.operators.components import connected_components


def _components(spark, edges):
    got = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    return dict(map(tuple, got.collect()))


def test_long_path_is_one_component(spark):
    # ids rise from both ends to the middle, the worst order for passing labels on
    path = list(range(0, 3000, 2)) + list(range(2999, 0, -2))
    got = _components(spark, list(zip(path, path[1:])) + [(5000, 5000), (6001, 6000), (None, 7)])
    assert got == {**dict.fromkeys(range(3000), 0), 5000: 5000, 6000: 6000, 6001: 6000}


def test_no_edges(spark):
    assert _components(spark, []) == {}
