from squall.llm.components import components


def test_chains_and_stars_become_one_component_each(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, i) for i in range(200, 260)]
    links = chain + star + [(7, 7), (900, 901), (901, 900)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 200 for i in [500, *range(200, 260)]}, 900: 900, 901: 900}
