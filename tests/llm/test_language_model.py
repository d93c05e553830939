"""The language model against counts by hand, and its forecasts against plain probability."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from climetrics.llm import context_mixing
from climetrics.llm import language_model as lm
from climetrics.llm.context_mixing import PLACE_BITS, ContextModel


def scored(spark, train, texts):
    def frame(rows):
        return spark.createDataFrame([(k, t, 1.0) for k, t in enumerate(rows)], "doc_id long, text string, bits double")

    model = lm.fit_language_model(frame(train))
    return model, {r["doc_id"]: r for r in lm.score_texts(frame(texts), model).collect()}


def test_base_score_counts_every_token(spark, monkeypatch):
    # Only a few words are held by executors here, so that others are joined.
    monkeypatch.setattr(lm, "FREQUENT", 3)
    train = ["The cat sat\ton the mat", "the CAT\x0b sat", "", None, "été Été the"]
    texts = ["the dog sat the dog", None, "", "mat \x1c ÉTÉ été", "x" * 100_000 + " the"]
    model, rows = scored(spark, train, texts)
    counts = Counter(w for t in train for w in lm.words_of((t or "").encode()))
    counts[None] = len(train)
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts))
    for k, text in enumerate(texts):
        tokens = [*lm.words_of((text or "").encode()), None]
        expected = sum(math.log10((counts[t] + 1) / (model.tokens + len(counts) + 1)) for t in tokens)
        assert rows[k]["n_tokens"] == len(tokens) and rows[k]["n_known"] == sum(t in counts for t in tokens)
        assert math.isclose(rows[k]["base_score"], expected, rel_tol=1e-12)
        assert rows[k]["score"] < 0 and math.isclose(rows[k]["bits_per_byte"] * (len((text or "").encode()) + 1), -rows[k]["score"] / math.log10(2))


def test_known_word_order_is_likelier(spark):
    rng = random.Random(1)
    names = [f"word{k}" for k in range(40)]
    # Made up so that each word is followed by one of two words only.
    def text(n=60):
        out = [rng.randrange(40)]
        while len(out) < n:
            out.append((out[-1] * 7 + rng.randint(0, 1)) % 40)
        return " ".join(names[k] for k in out)

    held = [text() for _ in range(30)]
    shuffled = [" ".join(rng.sample(t.split(), 60)) for t in held]
    _, rows = scored(spark, [text() for _ in range(400)], held + shuffled)
    ordered, mixed = (sum(rows[k + part]["score"] for k in range(30)) for part in (0, 30))
    base = sum(rows[k]["base_score"] for k in range(30))
    assert ordered > 0.5 * base and ordered > 0.5 * mixed


def test_empty_tables(spark):
    model, rows = scored(spark, [], ["some words", None])
    assert model.tokens == 0 and rows[0]["n_known"] == 0 and rows[0]["base_score"] == 0 and rows[0]["score"] < 0
    assert scored(spark, ["a b"], [])[1] == {}


def test_forecasts_of_all_symbols_add_up_to_one():
    rng = np.random.default_rng(4)
    model = ContextModel(np.array([50, 20, 5, 1, 1]))

    def sequences(rows):
        return np.concatenate(rows), np.array([len(r) for r in rows]), np.zeros(len(rows), int)

    train = sequences([rng.integers(0, 5, 200) for _ in range(20)])
    model.learn(model.count(train, np.zeros(2 << PLACE_BITS, int))).fit_weights(train)
    start = rng.integers(0, 5, 150)
    before = model.bits(sequences([start]))[0]
    after = model.bits(sequences([np.append(start, s) for s in range(5)]))
    assert math.isclose(sum(2 ** (before - after)), 1, rel_tol=1e-4)


def test_every_text_is_counted_and_teaches_the_weights(spark):
    rng = np.random.default_rng(5)
    rows = [rng.integers(0, 5, 50).astype(np.uint8).tobytes() for _ in range(60)]
    df = spark.createDataFrame([(r,) for r in rows], "text binary").coalesce(1)

    def read(batch):
        texts = [np.frombuffer(t, np.uint8) for t in batch.column(0).to_pylist()]
        return np.concatenate(texts).astype(np.int64), np.array([len(t) for t in texts]), np.zeros(len(texts), int)

    def fitted(frame):
        return context_mixing.fitted_contexts(frame, ContextModel(np.array([50, 20, 5, 1, 1])), read)

    model = fitted(df)
    symbols = np.frombuffer(b"".join(rows), np.uint8)
    assert model.counts.sum() == context_mixing.ORDERS * model.lengths[symbols].sum()
    # Each decision adds to the equations of one set of weights, so all texts leave a trace there.
    for k in (0, 30, 59):
        other = fitted(df.where(F.col("text") != rows[k]))
        assert other.counts.sum() < model.counts.sum() and not np.array_equal(other.equations, model.equations)


def test_weights_learn_from_counts_of_other_texts_only():
    model = ContextModel(np.array([3, 2, 1]))
    one = np.array([0, 1, 2, 1, 0] * 20), np.array([100]), np.array([0])
    model.learn(model.count(one, np.zeros(2 << PLACE_BITS, int)))
    before = model.weights.copy()
    # Without its own counts, the only text has no contexts to trust.
    assert np.array_equal(model.fit_weights(one).weights[1:], before[1:]) and (model.weights[0] != before[0]).any()


def test_large_counts_keep_their_ratio():
    assert context_mixing.compact(np.array([3, 0, 65535, 7, 10**9, 10**8])).tolist() == [[3, 0], [65535, 7], [65535, 6553]]


def test_decisions_on_a_symbol_have_neighbouring_places():
    model = ContextModel(np.ones(16))
    assert (model.lengths == context_mixing.LEVELS).all()
    _, _, _, places = model._decisions((np.arange(16), np.full(4, 4), np.zeros(4, int)))
    for place in places:
        lines = place.reshape(16, -1) >> context_mixing.LEVELS
        assert (lines == lines[:, :1]).all() and all(len(set(own)) == len(own) for own in place.reshape(16, -1).tolist())


def test_words_are_found_between_any_white_space():
    texts = [b" The\x0bcat ", None, b"", b"\n", b"a\x1cb \xc3\x89 \xff the"]
    names = pa.array(["the", "cat"])
    found = lm._Frequent(names, np.arange(3), np.ones(3), np.zeros(3)).find(pa.array(texts, pa.binary()))
    expected = [(k, w) for k, t in enumerate(texts) for w in lm.words_of(t)]
    assert list(zip(found.text.tolist(), found.words.to_pylist())) == expected
    assert found.places.tolist() == [{b"the": 0, b"cat": 1}.get(w, -1) for _, w in expected]


def test_words_are_spelled_from_their_last_byte():
    words = pa.array(["skipped", "the", "é", "a"]).slice(1)
    symbols, sizes, known = lm._spellings(pa.RecordBatch.from_arrays([words], names=["word"]))
    end = lm._SPELLING_END
    assert symbols.tolist() == [*b"eht", end, *reversed("é".encode()), end, *b"a", end]
    assert sizes.tolist() == [4, 3, 2] and known.tolist() == lm.shared_symbols(words.cast(pa.binary())).tolist()


def test_rare_words_are_counted_per_text():
    texts = pa.array([b"the dog dog", None, b"the", b"Cat dog cat"], pa.binary())
    found = lm._Frequent(pa.array(["the"]), np.arange(2), np.ones(2), np.zeros(2)).find(texts)
    words, times = lm.rare_words(found)
    counts = [dict(zip(w, n)) for w, n in zip(words.to_pylist(), times.to_pylist())]
    assert counts == [{"dog": 2}, {}, {}, {"cat": 2, "dog": 1}]


def test_one_hash_places_a_group_of_decisions():
    model = ContextModel(np.array([900, 300, 100, 40, 12, 4, 1, 1]))
    assert model.group_numbers.tolist() == [-(-n // context_mixing.LEVELS) for n in model.lengths]
    assert model.group_sizes.sum() == model.lengths.sum() and model.group_sizes.max() == context_mixing.LEVELS


def test_own_counts_are_put_back(monkeypatch):
    rng = np.random.default_rng(6)
    model = ContextModel(np.array([50, 20, 5, 1, 1]))
    texts = rng.integers(0, 5, 400), np.full(8, 50), np.zeros(8, int)
    model.learn(model.count(texts, np.zeros(2 << PLACE_BITS, int)))
    shared = model.all_counts()
    for part in (0, 1 << 30):
        monkeypatch.setattr(context_mixing, "COPIED_FROM", part)
        model.fit_weights(texts, others=shared)
        assert np.array_equal(shared, model.all_counts())
