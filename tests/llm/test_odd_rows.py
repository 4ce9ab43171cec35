"""Every operator on rows with NULLs, empty and long texts, repeats and clashing column names, and on empty tables."""

import pytest

from tillroll.llm import bpe, decontamination, language, near_duplicates, neighbours, pages, pii, quality, repeated_passages, toxicity

SCHEMA = ("doc_id long, text string, lang string, n long, prefix string, shingle string, hash string, found string, "
          "component string, parts string, label string, score string, words string, at string")
TEXTS = [None, "", "  \t\n", "one", "One two three four five six seven", "one two three four five six seven", "?! 12 ...",
         "word " * 40_000, "Änderung naïve 你好 😀"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en" if i % 2 else None, *["x" if k else 1 for k in range(11)]) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (7, 0, 1), (3, None, None)], "doc_id long, quality int, toxic int")


def by_id(df):
    found = df.collect()
    assert len({r[0] for r in found}) == len(found)
    return {r[0]: r for r in found}


def text_jobs(docs, labels):
    return {
        "encode": bpe.encode_texts(docs),
        "digest": bpe.round_trip_digests(docs),
        "quality": quality.score(docs, quality.train(docs, labels)),
        "toxicity": toxicity.score(docs, toxicity.train(docs, labels)),
        "language": language.identify(docs, language.train(docs)),
        "groups": near_duplicates.similar_groups(docs),
        "repeats": repeated_passages.keep_unrepeated(docs, 10),
        "pseudonyms": pii.pseudonymise(docs, "k"),
    }


def test_odd_texts_keep_a_row_each(odd, labels):
    found = {name: by_id(df) for name, df in text_jobs(odd, labels).items()}
    assert all(len(rows) == len(TEXTS) for rows in found.values())
    assert found["encode"][0].ids == found["encode"][1].ids == []
    assert all(found["language"][i].lang_pred == "und" for i in (0, 1, 2, 6))
    assert found["groups"][5].component_id == 4
    assert [found["groups"][i].n_shingles for i in (0, 2, 3, 4, 7)] == [0, 0, 1, 3, 1]
    assert found["repeats"][7].n_removed == 40_000 and found["repeats"][5].n_removed == 0
    assert found["pseudonyms"][0].text is None and found["pseudonyms"][4].text == TEXTS[4]
    assert all(0 <= r.score <= 1 for name in ("quality", "toxicity", "language") for r in found[name].values())


def test_empty_tables_give_empty_results(odd, labels):
    for name, df in text_jobs(odd.limit(0), labels.limit(0)).items():
        assert df.count() == 0, name
    assert decontamination.find_items(odd.limit(0), odd.selectExpr("doc_id item_id", "text")).count() == 0
    assert decontamination.find_items(odd, odd.selectExpr("doc_id item_id", "text").limit(0)).count() == 0


def test_odd_items_match_nothing_or_themselves(odd):
    items = odd.selectExpr("doc_id item_id", "text", "n").where("doc_id in (0, 1, 2, 3, 4)")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(odd, items).collect()}
    assert found == {(3, 3), (4, 3), (5, 3), (4, 4), (5, 4)}


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.0, 0.0], 1), (3, None, 1), (4, [float("nan"), 1.0], 1), (5, [None, 1.0], 1),
            (6, [3.0, 0.0], 1), (7, [1.0], 1), (8, [], 1), (9, [float("inf"), 1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = [tuple(r) for r in neighbours.nearest(vectors, vectors, k=5).orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 1, 0.0), (0, 2, 6, 2.0), (1, 1, 0, 0.0), (1, 2, 6, 2.0), (6, 1, 0, 2.0), (6, 2, 1, 2.0)]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_odd_pages(spark):
    rows = [(0, None, "<p>a"), (1, "http://h/1", None), (2, "http://h/2", ""), (3, "nonsense", "plain &amp; text"), (4, "http://H/3", "<article><p>x")]
    found = spark.createDataFrame([(*r, "w", "h") for r in rows], "page_id long, url string, html string, wrapper string, host string")
    texts = {r.page_id: r.text for r in pages.extract(found, pages.induce_wrappers(found)).collect()}
    assert texts == {0: "a", 1: "", 2: "", 3: "plain & text", 4: "x"}
    assert pages.extract(found.limit(0), pages.induce_wrappers(found.limit(0))).count() == 0
