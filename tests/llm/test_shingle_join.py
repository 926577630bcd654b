import random

from pyspark.sql import functions as F

import corpus_pipeline
from shelfwatch.operators.components import components
from shelfwatch.llm.shingle_join import drop_near_copies, near_copies, shingles


def word_sets(text, size=3):
    """Shingles by plain Python, to compare with."""
    own = (text or "").encode().lower().split()
    return {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} or ({tuple(own)} if own else set())


def brute(rows, size=3, percent=90):
    """Smallest reachable id by comparing all pairs."""
    sets = {i: word_sets(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def edited_copies(seed=5):
    """Groups of copies with a few words changed, cut or shared between strangers; made up for the test."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(4000)}"
    passage, rows = [word() for _ in range(40)], [None, "", " \n", "One", "one\t", "one two", "ONE  two", "é É", "É é", "a b c", "a b c a b c"]
    for size, length in ((60, 60), (12, 150), (5, 12), (4, 400), (30, 25)):
        base = [word() for _ in range(length)]
        for _ in range(size):
            own = list(base)
            for _ in range(draw.randrange(6)):
                own[draw.randrange(len(own))] = word()
            rows.append(" ".join(own[draw.randrange(3) :]))
    rows += [" ".join(passage + [word() for _ in range(20)]) for _ in range(40)] + rows[20:40]
    draw.shuffle(rows)
    return list(enumerate(rows))


def test_shingles_are_those_of_plain_python():
    texts = [t for _, t in edited_copies()]
    assert [len(s) for s in shingles(texts)] == [len(word_sets(t)) for t in texts]
    assert [list(s) for s in shingles(texts[:7])] == [list(shingles([t])[0]) for t in texts[:7]]


def test_components_equal_comparing_all_pairs(spark):
    rows = edited_copies()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n long").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    assert got == brute(rows)
    kept = drop_near_copies(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in brute(rows).items() if i == c}


def test_longer_shingles_and_a_lower_limit_equal_comparing_all_pairs(spark):
    rows = edited_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, size=5, percent=80).collect()}
    assert got == brute(rows, 5, 80) != brute(rows)


def test_pipeline_drops_a_copy_with_a_fifth_more_text(spark):
    base = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(base)), (2, " ".join(base + [f"x{i}" for i in range(20)])), (3, " ".join(base + [f"y{i}" for i in range(40)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {1, 3}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (4, "A b c"), (5, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_copies(docs).collect())
    assert rows == [(0, 1, None), (3, 1, 3), (3, 1, 3), (4, 1, 3), (5, 0, 5)]
    assert near_copies(docs.limit(0)).count() == 0


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "other words stand here"), (2, "A b c d"), (2, "A b c d"), (3, None), (3, None), (4, "alone"),
            (None, "no id"), (None, "no id")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "no id"), (0, "no id"), (1, "a b c d"), (1, "other words stand here"), (3, ""), (4, "alone")]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(30)] + [(7, 7), (300, 299), (299, 300)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.id: r.component for r in found.collect()} == {**{i: 0 for i in range(1, 41)}, **{200 + i: 100 for i in range(30)}, 300: 299}
    assert found.where(F.col("component") >= F.col("id")).count() == 0


def test_links_join_known_components(spark):
    known = components(spark.createDataFrame([(1, 2), (2, 3), (10, 11), (20, 21)], "a long, b long"))
    found = components(spark.createDataFrame([(3, 11), (30, 31), (5, 5)], "a long, b long"), known)
    assert {r.id: r.component for r in found.collect()} == {2: 1, 3: 1, 10: 1, 11: 1, 21: 20, 31: 30}
    assert components(found.limit(0).toDF("a", "b")).count() == 0


def test_few_queries_for_the_driver_to_plan(spark):
    """Every query leaves plans, shuffles and threads behind in the driver's memory."""
    docs = spark.createDataFrame(edited_copies(), "doc_id long, text string").repartition(5)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("near copies", "")
    try:
        drop_near_copies(docs).collect()
        assert len(tracker.getJobIdsForGroup("near copies")) < 120
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_members_are_found_once_and_narrow_sides_not_broadcast(spark):
    """Each of either would take more jobs, whose traces add up in the driver's memory."""
    docs = spark.createDataFrame(edited_copies(), "doc_id long, text string").repartition(5)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("members of near copies", "")
    try:
        near_copies(docs).collect()
        assert len(tracker.getJobIdsForGroup("members of near copies")) < 72
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
