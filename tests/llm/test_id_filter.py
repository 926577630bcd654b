from shelfwatch.llm import id_filter


def test_wanted_ids_always_pass_and_most_others_do_not(spark):
    ids = spark.range(0, 40000, 4)
    kept = {r.id for r in spark.range(40000).where(id_filter.maybe_in(ids, "id")).collect()}
    assert set(range(0, 40000, 4)) <= kept and len(kept) < 10100
    odd = spark.createDataFrame([(None,), (4,)], "id long")
    assert [r.id for r in odd.where(id_filter.maybe_in(ids, "id")).collect()] == [4]
    assert odd.where(id_filter.maybe_in(ids.limit(0), "id")).count() == 0
