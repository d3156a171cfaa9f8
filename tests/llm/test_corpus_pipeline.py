"""The stages from documents to token ids, on small made-up texts."""

import hashlib
import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """Made-up documents and a folder with their labels: every third holds an invented insult, every fourth shouts."""
    rng = random.Random(4)
    syllables = ["ta", "re", "mi", "lo", "ven", "sor", "pa", "ki", "du", "ne"]

    def text(rude: bool = False, bad: bool = False) -> str:
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(40, 100))]
        words[7] = "zwoggle" if rude else words[7]
        return (" ".join(words).upper() + "!! ") * 3 if bad else " ".join(words) + "."

    rows = [(i, text(i % 3 == 0, i % 4 == 0)) for i in range(300)]
    folder = str(tmp_path_factory.mktemp("labelled"))
    spark.createDataFrame([(i, int(i % 4 != 0), int(i % 3 == 0)) for i in range(300)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return rows, folder, text


@pytest.mark.parametrize("stage, fault", [(corpus_pipeline.good_documents, "bad"),
                                          (corpus_pipeline.harmless_documents, "rude")])
def test_filters_judge_each_row_by_its_own_text(spark, labelled, stage, fault):
    rows, folder, text = labelled
    fine, faulty = text(), [text(**{fault: True}) for _ in range(3)]
    docs = spark.createDataFrame([*rows, (None, faulty[0]), (None, fine), (900, faulty[1]), (900, fine), (901, faulty[2])], DOCS)
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(kept.where("doc_id is null or doc_id >= 900").collect(), key=str) == [(900, fine), (None, fine)]


def test_one_of_several_equal_rows_stays(spark):
    one, other = "a b c d e f g h", "some text that is like no other"
    docs = spark.createDataFrame([(None, one), (4, one), (3, one), (3, one), (3, other), (None, other), (None, "x")], DOCS)
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert sorted(kept.collect(), key=lambda r: r.text) == [(3, one), (3, other), (None, "x")]


def test_token_ids_give_the_texts_back(spark):
    texts = ["some words", "日本 é 😀\n", "", None]
    docs = spark.createDataFrame([(i, "web", "en", t) for i, t in enumerate(texts)],
                                 "doc_id long, source string, lang string, text string")
    found = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.token_documents(spark, docs, "").collect()}
    assert found == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}
