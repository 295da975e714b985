"""Encoding and counting against the tokenizers' own libraries."""

import os
import random

import sentencepiece
from tokenizers import Tokenizer

from learnlytics.llm.pieces import PieceTable, encode_texts
from learnlytics.llm.token_counts import UNSETTLED, count_tokens, pre_tokens

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TOKENS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_equal_the_library(docs, odd_texts):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = encode_texts(docs, PIECES).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        ids = library.encode(odd_texts[row["doc_id"]] or "")
        assert row["ids"] == ids
        assert row["decoded"] == (library.decode(ids) if ids else "")


def test_pieces_of_random_strings_equal_the_library():
    with open(PIECES, "rb") as file:
        table = PieceTable(file.read())
    rng, known = random.Random(3), sorted(table.ids)
    for _ in range(5000):
        text = "".join(rng.choice(known) if rng.random() < 0.6 else rng.choice("ab .-=\n▁中é1") for _ in range(rng.randint(1, 9)))
        assert table.encode(text) == table.library.encode(text), text
    for char in "a= -.":
        for length in range(1, 70):
            assert table.encode(char * length) == table.library.encode(char * length)


def test_token_counts_equal_the_library(docs, odd_texts):
    library = Tokenizer.from_file(TOKENS)
    rows = count_tokens(docs, TOKENS).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(odd_texts)))
    for row in rows:
        text = odd_texts[row["doc_id"]] or ""
        assert row["n_bytes"] == len(text.encode())
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids), text[:80]


def test_rare_pre_tokens_meet_their_counts_in_the_join(docs, odd_texts, monkeypatch):
    expected = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, TOKENS).collect()}
    monkeypatch.setattr("learnlytics.llm.token_counts.COMMON", 5)
    assert {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, TOKENS).collect()} == expected


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, "a b c"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert sorted(r["n_tokens"] for r in count_tokens(rows, TOKENS).collect()) == [1, 1, 2, 3]
    assert encode_texts(rows, PIECES).count() == 4


def test_empty_tables(no_docs):
    assert encode_texts(no_docs, PIECES).count() == 0
    assert count_tokens(no_docs, TOKENS).count() == 0


def test_settled_texts_are_split_as_the_tokenizer_splits_them():
    with open(TOKENS, encoding="utf-8") as file:
        known = pre_tokens(file.read())
    rng, settled = random.Random(4), [chr(c) for c in range(UNSETTLED)]
    texts = ["".join(f"a{c} {c}{c}1'{c} " for c in settled), "it's I'LL 'round '' 's"]
    texts += ["".join(rng.choice(settled if rng.random() < 0.4 else " \n'sa1.") for _ in range(40)) for _ in range(2000)]
    for text in texts:
        assert known.of(text) == [text[a:b] for _, (a, b) in known.split.pre_tokenize_str(text)]
