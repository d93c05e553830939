"""The pipeline's stages over small made-up corpora with odd rows and column names."""

import os
import random

import pytest

import corpus_pipeline

# Documents with an insult that is made up for the test.
TOXIC = range(1, 300, 5)
ODD = {"copy": "string", "n_removed_lines": "int", "meta.lang": "string", "node": "long"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    # Labels made up for the test.
    spark.createDataFrame([(k, 1, int(k in TOXIC)) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def corpus(spark, texts):
    rows = [(k, t, "en", None if k % 7 == 3 else f"s{k % 3}", len(t or ""), "x", k, f"l{k}", 5) for k, t in enumerate(texts)]
    names = "".join(f", `{name}` {kind}" for name, kind in ODD.items())
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long{names}")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_columns(spark, folder, name, stage):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(120)) + " zoundsworth" * 4 * (k in TOXIC) for k in range(20)]
    texts += [texts[3], texts[4] + " more", None, "", " \n", "one", "one", "word " * 3000]
    docs = corpus(spark, texts)
    got = stage(spark, docs, folder)
    assert stage(spark, docs.limit(0), folder).count() == 0
    rows = got.collect()
    assert rows and len({r["doc_id"] for r in rows}) <= len(texts)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert got.columns == docs.columns
        assert all((r["copy"], r["n_removed_lines"], r["meta.lang"], r["node"]) == ("x", r["doc_id"], f"l{r['doc_id']}", 5) for r in rows)
    if name == "near dedup":
        kept = {r["doc_id"] for r in rows}
        assert not kept & {20, 21, 26} and set(range(20)) <= kept
    if name == "line dedup":
        left = {r["doc_id"]: r["text"] for r in rows}
        assert 20 not in left and left[21].strip() == "more" and all(left[k] == texts[k] for k in range(20))


def test_toxic_documents_go(spark, folder):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(60)) + " zoundsworth" * 4 * (k in TOXIC) for k in range(300)]
    left = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, corpus(spark, texts), folder).collect()}
    assert left == set(range(300)) - set(TOXIC)


def test_whole_run(spark, folder):
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(80)) + " zoundsworth" * 4 * (k in TOXIC) for k in range(30)]
    corpus(spark, texts).write.parquet(os.path.join(folder, "documents.parquet"))
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(r["n_tokens"] == len(r["token_ids"]) > 0 for r in rows)
