"""Aligned tokens against whole texts encoded at once by both tokenizer libraries."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from climetrics.llm import token_alignment as ta
from climetrics.llm.bpe import _byte_characters


@pytest.fixture(scope="module")
def brute_force(tokenizer_dir):
    """Groups of a text as lists of ids, found over the bytes of both whole encodings."""
    first = tokenizers.Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    code = _byte_characters()

    def groups(text):
        if not text:
            return []
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        spelled_a = [bytes(code[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        spelled_b = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode() for p in pieces]
        if b"".join(spelled_a) != (" " + text).encode() or b"".join(spelled_b) != (" " + text).encode():
            return []
        found, one, other, done, seen = [], [], [], 0, 0
        rest = list(zip(b, spelled_b))
        for token, spelling in zip(a, spelled_a):
            one.append(token)
            done += len(spelling)
            while rest and seen + len(rest[0][1]) <= done:
                token, spelling = rest.pop(0)
                other.append(token)
                seen += len(spelling)
            if seen == done:
                found.append((one, other))
                one, other = [], []
        return found

    return groups


ODD = [
    None, "", " ", "\n", "  two  spaces ", "tab\t here\t\tand\r\nthere;\r\n  end", "a<|endoftext|>b <s> </s>", "already ▁ marked",
    "naïve café", "日本語のテキスト。漢字", "\x1c control\x1f x", "  hard space　wide", "it's we'll DON'T", "🎉🎉 emoji👍🏽", "x" * 300, "\n\n\n a", "é lé",
]
WORDS = ["the", "anthor", " ", "\n", "  ", "'s", "!", "123", "été", "\t", "zip;", "\r", "漢", "end."]


def test_equals_brute_force(spark, docs, tokenizer_dir, brute_force):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices(WORDS, k=rng.randint(1, 40))) for _ in range(300)]
    # Two texts that are cut into parts, one of them without any spaces.
    texts += [" ".join(rng.choices(WORDS, k=60_000)), "".join(rng.choices("漢字仮名交文。、語", k=160_000)), "a" * 101_000 + " ▁"]
    frame = docs(enumerate(texts)).withColumnRenamed("source", "links")
    aligned = ta.align_tokens(frame, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    rows = {r["doc_id"]: r for r in ta.with_link_counts(aligned).collect()}
    expected = [brute_force(t) for t in texts]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in expected]
    held = Counter(pair for found in links for pair in found)
    best = {}
    for (x, _), n in held.items():
        best[x] = max(best.get(x, 0), n)
    assert len(rows) == len(texts)
    for k, groups in enumerate(expected):
        row = rows[k]
        assert row["groups"] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups), texts[k]
        assert row["n_a"] == sum(len(a) for a, _ in groups) and row["n_b"] == sum(len(b) for _, b in groups)
        assert row["n_groups"] == len(groups) and row["n_links"] == links[k].total()
        assert row["count_sum"] == sum(n * held[pair] for pair, n in links[k].items())
        assert row["n_best"] == sum(n for pair, n in links[k].items() if held[pair] == best[pair[0]])


def test_rarer_pairs_are_joined(spark, docs, tokenizer_dir, monkeypatch):
    files = [os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = ta.align_tokens(docs([(1, "one two two"), (1, "two three four"), (2, "five two"), (3, None)]), *files)
    whole = sorted(map(tuple, ta.with_link_counts(aligned).collect()))
    monkeypatch.setattr(ta, "FREQUENT_PAIRS", 2)
    assert sorted(map(tuple, ta.with_link_counts(aligned).collect())) == whole
    assert ta.with_link_counts(aligned.limit(0)).count() == 0


def test_fragments_join_in_any_order():
    rng = random.Random(2)
    for _ in range(200):
        size = rng.randint(2, 30)
        a, b = ([*sorted(rng.sample(range(1, size), rng.randint(0, size - 1))), size] for _ in range(2))
        a, b = ([(100 * side + e, e) for e in ends] for side, ends in enumerate((a, b)))
        cuts = sorted(rng.choices(range(size + 1), k=4))
        # Each side is cut at places of its own.
        parts, last = [], (0, 0)
        for place in [*cuts, size]:
            ends = tuple(place if place == size else max(before, min(size, place + rng.randint(0, 1))) for before in last)
            parts.append(ta.Fragment.of(*([t for t in side if lo < t[1] <= hi] for side, lo, hi in zip((a, b), last, ends))))
            last = ends
        whole = ta.Fragment.of(a, b).whole()
        while len(parts) > 1:
            k = rng.randrange(len(parts) - 1)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        assert parts[0].whole() == whole
