"""Every stage of the corpus pipeline, on a few documents made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": ["the", "house", "with", "thing", "river", "other", "where", "harbor"],
         "de": ["der", "schön", "nicht", "straße", "über", "auch", "schiff", "größe"],
         "fr": ["les", "être", "maison", "où", "très", "garçon", "déjà", "après"]}


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(4)
    text = lambda lang, n=60: " ".join(rnd.choice(WORDS[lang]) for _ in range(n))
    rows = [(i, text(lang), lang, f"s{i % 3}", 1) for i, lang in enumerate(["en", "de", "fr"] * 20)]
    rows += [(60, " ".join(text(lang, 20) for lang in WORDS), None, "s0", 1), (61, "日本語" * 30 + " the", None, "s0", 1),
             (62, "123 456", None, None, 1), (63, None, None, None, None), (64, rows[0][1], "en", "s1", 1),
             (65, rows[0][1] + " again", "en", "s1", 1), rows[1], (None, rows[2][1], "fr", None, 1), (None, text("en"), "en", None, 1)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def ids(docs):
    return Counter(row.doc_id for row in docs.collect())


def test_texts_in_several_languages_stay_and_unknown_scripts_go(spark, docs):
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and ids(docs) - ids(kept) == Counter([61, 62, 63])


def test_one_document_of_each_group_stays(spark, docs):
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    # 64 and 65 are like 0; of 1, which comes twice, one row stays; 2 has a copy without an id.
    assert kept.columns == docs.columns
    assert ids(docs) - ids(kept) in (Counter([1, 64, 65, 2]), Counter([1, 64, 65, None]))


def test_all_stages_run_in_a_row(spark, docs):
    for name, stage in pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.where("offset < 0 or offset + length > 2048").isEmpty() and docs.count() > 0
