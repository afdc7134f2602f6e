"""The trained note classifier against a plain walk over all windows."""

import math
import re

from cohortspark.operators import note_classifier
from cohortspark.plans import events, notes
from cohortspark.sources.tables import ClinicalTables


def plain_scores(text, vectors, filters):
    found = [vectors.get(w) for w in re.findall(r"\w+", text.lower())]
    width = len(filters[0].kernel) // 3
    zeros = [0.0] * width
    flat = [list(v) if v else zeros for v in found] + [zeros, zeros]
    scores = [0.0] * len(filters[0].output)
    for f in filters:
        levels = [max(0.0, sum(a * b for a, b in zip(f.kernel, flat[i] + flat[i + 1] + flat[i + 2])) + f.bias) for i in range(len(found))]
        for c, weight in enumerate(f.output):
            scores[c] += weight * sum(levels) / max(1, len(levels))
    return scores


def test_scores_of_every_text_and_their_evaluation(spark, sf0001):
    tables = ClinicalTables(spark, sf0001)
    vectors = {r.token: r.vector for r in tables.word_vectors.collect()}
    filters = tables.note_classifier.orderBy("filter_id").collect()
    texts = {r.hadm_id: r for r in events.note_texts(spark, sf0001).collect()}
    found = notes.classify_note_texts(spark, sf0001).collect()
    assert len(found) == sum(r[c] is not None for r in texts.values() for c in ("first_notes", "all_notes"))
    for r in found:
        want = plain_scores(texts[r.hadm_id][r.text_column], vectors, filters)
        assert math.isclose(r.score_0, want[0], abs_tol=1e-9) and math.isclose(r.score_1, want[1], abs_tol=1e-9)
        assert r.predicted == int(want[1] > want[0])
    result = notes.evaluate_note_classifier(spark, sf0001).collect()
    assert {r.text_column for r in result} == {"first_notes", "all_notes"}
    assert all(r.tp + r.fp + r.tn + r.fn == r.n == sum(x.text_column == r.text_column for x in found) for r in result)


def test_texts_without_known_words(spark):
    model = note_classifier.NoteClassifier([[[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]], [[0.0, 0.0]] * 3], [0.0, 0.5], [[0.0, 2.0], [1.0, 0.0]])
    vocabulary = spark.createDataFrame([("fever", [1.0, 3.0])], "token string, vector array<float>")
    rows = [(1, "Fever, FEVER!"), (2, "none here"), (3, ""), (4, None), (5, "...")]
    found = {r.hadm_id: (r.scores, r.predicted) for r in note_classifier.class_scores(
        spark.createDataFrame(rows, "hadm_id long, note string"), "note", vocabulary, model).collect()}
    # Windows of the first text: 1 + 3 for the two words, 1 for the last one alone.
    assert found == {1: ([0.5, 5.0], 1), 2: ([0.5, 0.0], 0), 3: ([0.0, 0.0], 0), 5: ([0.0, 0.0], 0)}
