import os
import random

import numpy as np

from shelfwatch.llm.queries import table, toxicity_scores
from shelfwatch.llm.toxicity import bags, drop_toxic, fit, held_out, score, train

PLAIN = [a + b for a in "river stone market window garden letter morning table".split() for b in ("", "s", "side", "less", "ly", "man")]
RUDE = ["blorgface", "snarkwit"]  # insults made up for the test


def texts(count, seed=1):
    """Half of the texts hold one made-up insult among plain words."""
    draw = random.Random(seed)
    out = []
    for i in range(count):
        own = draw.choices(PLAIN, k=draw.randrange(5, 80))
        if i % 2:
            own.insert(draw.randrange(len(own)), draw.choice(RUDE))
        out.append((" ".join(own), i % 2))
    return out


def test_held_out_texts_and_unseen_misspellings():
    seen, unseen = texts(300), texts(200, seed=2)
    model = train(bags([t for t, _ in seen]), [y for _, y in seen])
    found = model.score([t for t, _ in unseen]) >= 0.7
    assert (found == np.array([y == 1 for _, y in unseen])).mean() > 0.97
    assert model.score(["river stone blorgfacee table", "you snarkwiit"]).min() > 0.7
    assert model.score([None, "", "garden bridge"]).max() < 0.7


def test_held_out_labels_of_the_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    found = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    count = {(r.toxic, r.predicted): r["count"] for r in found}
    assert count[1, 1] >= 0.9 * (count[1, 1] + count[1, 0]) and count.get((0, 1), 0) <= 2


def test_a_chance_syllable_is_not_a_repeated_word():
    draw = random.Random(5)

    def text(times, words=400):
        own = draw.choices(PLAIN, k=words)
        for _ in range(times):
            own.insert(draw.randrange(words), "snark" + draw.choice(PLAIN))
        return " ".join(own)

    seen = [(text(8 if i % 4 == 0 else i % 2), int(i % 4 == 0)) for i in range(400)]
    model = train(bags([t for t, _ in seen]), [y for _, y in seen])
    assert (model.score([text(8) for _ in range(50)]) >= 0.7).mean() > 0.95
    assert (model.score([text(1) for _ in range(50)]) >= 0.7).mean() < 0.05


def test_without_both_labels_nothing_is_toxic():
    assert train([], []).score(["any", None]).max() < 0.01
    assert train(bags(["a b c"]), [1]).score(["a b c"]).max() < 0.01


def test_scores_and_filter_keep_columns(spark):
    rows = [(i, t, None, "x") for i, (t, _) in enumerate(texts(300))]
    docs = spark.createDataFrame(rows + [(None, None, 1, None), (0, rows[0][1], 2, "")], "doc_id long, text string, score int, labels string")
    labels = spark.createDataFrame(
        [(i, y) for i, (_, y) in enumerate(texts(300))] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = fit(docs, labels)
    scored = score(docs, model)
    assert dict(scored.dtypes)["score"] == "double" and scored.where("score is null").count() == 0
    kept = drop_toxic(docs, model)
    assert kept.schema == docs.schema
    assert abs(kept.count() - 152) <= 5
    assert score(docs.limit(0), model).count() == 0
    third = docs.where(held_out()).count() / docs.count()
    assert 0.2 < third < 0.5
    assert fit(docs, labels.limit(0)).bias < -10
