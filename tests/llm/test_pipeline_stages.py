"""Each stage of the corpus pipeline on odd rows: nulls, empty texts, repeated rows, clashing columns, no rows."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, score string"
rng = np.random.default_rng(8)
WORDS = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(500)]
prose = lambda n: " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents and benchmark items."""
    path = str(tmp_path_factory.mktemp("tables"))
    shared, item, copied = prose(60), prose(40), prose(200)
    texts = {1: prose(300), 2: prose(150) + " " + shared, 3: shared + " " + prose(150), 4: prose(100) + " " + item,
             5: copied, 6: copied + " end", 7: None, 8: "", 9: "123 456", 10: prose(90)}
    rows = [(i, t, None if i == 10 else "en", "web" if i % 2 else None, i, "mine", "own") for i, t in texts.items()]
    rows += [rows[0], (None, prose(80), "en", "web", 1, "mine", "own")]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (2, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r.text for r in docs.collect()}
    kept = [[1, 1, 2, 3, 4, 5, 6, 10, None], [1, 2, 3, 4, 5, 10, None], [1, 2, 3, 4, 5, 10, None], [1, 2, 3, 5, 10, None]]
    for (_, stage), ids in zip(pipeline.STAGES[:-1], kept, strict=True):
        docs = pipeline.materialize(stage(spark, docs, folder), "tested-stage")
        rows = docs.collect()
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        assert sorted((r.doc_id for r in rows), key=str) == sorted(ids, key=str)
        assert {r.lang for r in rows} == {"en"} and {r.lang_pred for r in rows} == {"mine"}
    # The passage shared by two documents is gone from both, all else is as it was.
    left = {r.doc_id: r.text.split() for r in rows}
    assert left[1] == before[1].split() and left[2] == before[2].split()[:150] and left[3] == before[3].split()[60:]
    assert pipeline.STAGES[-1][1](spark, docs, folder).count() > 0


def test_stages_without_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
