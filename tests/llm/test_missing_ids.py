"""Documents without an id, made up for the test, on their way through the corpus stages."""

from __future__ import annotations

from corpus_pipeline import drop_near_copies, drop_repeats
from tessera.llm.repeats import mark_repeats

SHARED = "This passage of well over fifty bytes stands in several of the documents here. "
ROWS = [(1, SHARED + "One goes on about ships and harbours.", "en", "a", 1), (None, "Two begins anew. " + SHARED, "en", "a", 1),
        (None, "A text of its own that nobody else has written down before.", None, None, None), (None, None, "en", "a", 0)]


def test_passages_leave_documents_without_an_id(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long")
    removed = sorted((r.doc_id is None, r.n_bytes, r.n_removed) for r in mark_repeats(docs).collect())
    assert removed == [(False, len(ROWS[0][1]), 0), (True, 0, 0), (True, len(ROWS[2][1]), 0),
                       (True, len(ROWS[1][1]), len(SHARED))]
    kept = drop_repeats(spark, drop_near_copies(spark, docs, ""), "").collect()
    assert {r.text for r in kept} == {ROWS[0][1], "Two begins anew. ", ROWS[2][1], None}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in kept)
