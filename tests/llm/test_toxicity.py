import numpy as np

from tests.llm.rows import ODD, documents, prose
from tidemark.llm.toxicity import fit, noisy_or, score, without_toxic

INSULTS = ["you are a grumblesnark", "what a foul wretchbucket", "such grumblesnarks everywhere"]  # invented insults


def labelled(first, n):
    """Documents, a third of which have one insulting sentence in the middle."""
    rows = [(k, f"{prose(k, 20)} {INSULTS[k % 9 // 3]}. {prose(k + 5000, 20)}" if k % 3 == 0 else prose(k, 40)) for k in range(first, first + n)]
    return rows, [(k, int(k % 3 == 0)) for k, _ in rows]


def test_learns_sentences_from_document_labels(spark):
    rows, labels = labelled(0, 300)
    table = spark.createDataFrame([*labels, (7, 0), (99999, 1), (None, 1), (8, None)], "doc_id long, toxic int")
    model = fit(documents(spark, rows + ODD), table)
    held_out, truth = labelled(1000, 90)
    found = {row.doc_id: row for row in score(documents(spark, held_out + ODD), model).collect()}
    texts = dict(held_out)
    assert np.mean([(found[k].score >= 0.5) == bool(toxic) for k, toxic in truth]) > 0.95
    pointed = [texts[k][x.start:x.end] for k, toxic in truth if toxic for x in found[k].offending]
    assert len(pointed) >= 25 and np.mean(["snark" in x or "wretch" in x for x in pointed]) > 0.9
    assert found[900].score == found[901].score == found[902].score == 0
    kept = without_toxic(documents(spark, held_out), model)
    assert kept.columns == documents(spark, []).columns
    assert kept.count() == sum(found[k].score < 0.5 for k, _ in held_out)


def test_without_labels_nothing_is_toxic(spark):
    model = fit(documents(spark, ODD), spark.createDataFrame([], "doc_id long, toxic int"))
    assert {row.score < 0.01 for row in score(documents(spark, ODD), model).collect()} == {True}
    assert score(documents(spark, []), model).collect() == []


def test_noisy_or():
    assert noisy_or([]) == 0
    assert abs(noisy_or([0.5, 0.5]) - 0.75) < 1e-12
    assert noisy_or([1.0, 0.1]) > 0.999999
