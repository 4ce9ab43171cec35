"""Groups of a graph whose tables are too large for one machine."""

from tillroll.llm.components import _star, components
from tillroll.llm.tables import stored


def test_a_step_gathers_no_table_in_one_place(spark):
    edges = stored(spark.createDataFrame([(2, 1), (3, 2), (5, 4)], "a long, b long"), "edges")
    for large in (True, False):
        assert "Broadcast" not in _star(edges, large)._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_chain_and_a_pair(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(1, 21)} | {(40, 30)}
