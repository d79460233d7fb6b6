"""The stages from raw documents to packed sequences, each on what the one before kept."""

import random

import corpus_pipeline
import numpy as np
import pytest

SCHEMA = "doc_id long, source string, lang string, text string, at string, slot long, kept boolean, component_id long"


def made_up(seed: int, letters: str, words: int = 2_000) -> list[str]:
    """Made-up words for the test."""
    dice = random.Random(seed)
    return ["".join(dice.choices(letters, k=dice.randint(3, 8))) for _ in range(words)]


def documents(spark):
    one, two, other = made_up(1, "etaoinshr"), made_up(2, "etaoinshr"), made_up(3, "\u043e\u0435\u0430\u0438\u043d\u0442\u0441\u0440")
    near = [*one[:1000], "changed", *one[1001:]]
    texts = [
        (1, "en", " ".join(one)),
        (2, "en", "  ".join(one)),
        (3, "en", " ".join(near)),
        (4, "en", " ".join(two)),
        (5, "ru", " ".join(other)),
        (5, "ru", " ".join(other)),
        (6, "en", None),
        (7, "en", ""),
        (8, None, "12 345 !"),
        (9, None, " ".join(two[::-1])),
    ]
    rows = [(i, "a" if i % 2 else None, lang, text, "mine", 7, False, 0) for i, lang, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_stage_keeps_clean_documents_whole(spark):
    docs = documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    # Without letters: out. Of 1 and 2 the longer stays, a repeated row once; 3 differs from 2 in one word.
    expected = [[1, 2, 3, 4, 5, 5, 9], [2, 3, 4, 5, 9], [2, 4, 5, 9], [2, 4, 5, 9]]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected, strict=False):
        columns, docs = docs.columns, stage(spark, docs, "")
        assert docs.columns == columns, name
        rows = docs.collect()
        assert sorted(r.doc_id for r in rows) == ids, name
        assert all(r.text == texts[r.doc_id] and r["at"] == "mine" and r.slot == 7 for r in rows), name
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    for doc_id in ids:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        tokens = np.frombuffer(b"".join(p.ids for p in own), "<u4")
        assert len(tokens) == own[0].doc_tokens and tokens[-1] == 0
        assert [p.start for p in own] == np.cumsum([0, *(len(p.ids) // 4 for p in own[:-1])]).tolist()


@pytest.mark.parametrize("top", [7, (1 << 63) - 1])
def test_copies_without_an_id_are_dropped(spark, top):
    one, two, three = (made_up(seed, "etaoinshr") for seed in (1, 2, 3))
    near = [*two[:1000], "changed", *two[1001:]]
    texts = [(top, one), (None, one), (None, two), (None, two), (None, near), (None, three)]
    docs = spark.createDataFrame([(i, None, "en", " ".join(t), "mine", 7, False, 0) for i, t in texts], SCHEMA)
    exact = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert exact.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    found = [(r.doc_id is None, r.text) for r in exact.collect()]
    assert sorted(text for _, text in found) == sorted(" ".join(t) for t in (one, two, near, three))
    assert sum(missing for missing, _ in found) == 3
    left = corpus_pipeline.drop_near_duplicates(spark, exact, "").collect()
    assert len(left) == 3 and {" ".join(one), " ".join(three)} < {r.text for r in left}
    assert all(r.doc_id in (None, top) and r["at"] == "mine" for r in left)


def test_rows_of_one_id_are_told_apart(spark):
    one, two = made_up(1, "etaoinshr"), made_up(2, "etaoinshr")
    near, a, b = " ".join([*one[:1000], "changed", *one[1001:]]), " ".join(one), " ".join(two)
    docs = lambda texts: spark.createDataFrame([(i, None, "en", t, "mine", 7, False, 0) for i, t in texts], SCHEMA)
    texts = lambda df: sorted(r.text for r in df.collect())
    # Copies go although their id has other texts too, and unique texts stay although their id has copies.
    left = corpus_pipeline.drop_exact_duplicates(spark, docs([(1, a), (5, a), (5, b), (5, b.replace(" ", "  "))]), "")
    assert texts(left) == sorted([a, b.replace(" ", "  ")])
    assert texts(corpus_pipeline.drop_near_duplicates(spark, docs([(1, a), (5, near), (5, b)]), "")) == sorted([a, b])


def test_documents_without_an_id_are_mixed_like_others(spark):
    ids = "if(id % 3 = 0, null, id % 50) as doc_id"
    docs = spark.range(600).selectExpr(ids, "if(id % 2 = 0, 'a', 'b') as source", "'en' as lang", f"concat(id, repeat('x', {mix_block()})) as text")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert len(mixed) == 600
    seen = np.cumsum([1 if r.source == "a" else -1 for r in mixed])
    assert abs(seen).max() <= 2


def mix_block() -> int:
    """As many characters as a block of the mixing stage has."""
    return 100_000


def test_stages_of_no_documents(spark):
    docs = documents(spark).where("false")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0, name
