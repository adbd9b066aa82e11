from squall.llm.tables import most_frequent


def test_most_frequent_equals_a_sorted_limit(spark):
    rows = [(k, 1 + (k * 37) % 50 ** (1 + k % 2)) for k in range(1, 500)]
    df = spark.createDataFrame(rows, "key int, n long")
    for limit in (1, 7, 100, 498, 1000):
        found = [tuple(r) for r in most_frequent(df, "n", "key", limit).collect()]
        assert found == sorted(rows, key=lambda r: (-r[1], r[0]))[:limit]
    assert most_frequent(df.where("key < 0"), "n", "key", 5).count() == 0
