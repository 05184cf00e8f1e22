"""Piece encoding against the model's own encoder, brute-force best paths, and the round trip."""

import itertools
import os

import pytest
import sentencepiece

from shelfwise.llm import piece_encoding as pe

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = [
    "Hello world", " leading and  double   spaces ", "", None, "a", "line\nbreaks\n\n end\n", "tab\there é ü 漢字 😀 ́",
    "x" * 200, "aaaaaaaaaaaaaaaaaaaa bananananana", "  ", "\n", "Ends with space ", "word " * 20_000, "Hello world",
]


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR holds no piece model")
def test_same_ids_as_the_model_and_exact_round_trip(spark):
    pieces = pe.Pieces.load(MODEL)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, word string")
    reader = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = pe.decode(pe.encode(docs, pieces), pieces).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        assert r.decoded == (r.text or "")
        assert r.piece_ids == reader.encode(r.text or ""), r.text[:60]
    checked = pe.encode(docs, pieces, decoded="back").collect()
    assert sorted((r.doc_id, r.back) for r in checked) == [(i, t or "") for i, t in enumerate(TEXTS)]
    assert pe.encode(docs.limit(0), pieces).count() == 0


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR holds no piece model")
def test_parts_join_to_the_text_and_no_piece_crosses_them():
    cut = pe.Pieces.load(MODEL).cutter()
    assert cut("one two.\n three") == ["▁one", "▁two", ".", "\n", "▁three"]
    assert cut(None) == cut("") == []
    for text in TEXTS:
        assert "".join(cut(text)) == (pe.MARK + text.replace(" ", pe.MARK) if text else "")


def test_best_path_matches_all_paths(spark):
    normal = tuple((p, i, -s) for i, (p, s) in enumerate({"a": 2.1, "b": 2.3, "ab": 3.9, "ba": 2.2, "aba": 5.5, "bb": 4.9}.items()))
    pieces = pe.Pieces(b"", normal, None, 99, False)
    score = {p: s for p, _, s in normal}
    words = ["".join(w) for n in range(1, 7) for w in itertools.product("ab", repeat=n)] + ["xa"]

    def best(word):
        cuts = [((0, *c, len(word))) for n in range(len(word)) for c in itertools.combinations(range(1, len(word)), n)]
        return max(sum(score.get(word[a:b], -1e6 if b - a == 1 else -1e9) for a, b in zip(c, c[1:])) for c in cuts)

    names = {i: p for p, i, _ in normal} | {99: "x"}
    for r in pe.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces).collect():
        assert "".join(names[i] for i in r.ids) == r.word
        assert abs(sum(score.get(names[i], -1e6) for i in r.ids) - best(r.word)) < 1e-6
