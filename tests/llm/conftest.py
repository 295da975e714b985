"""Corpus rows that several tests share."""

import random

import pytest

SYLLABLES = ["tha", "ren", "so", "li", "mo", "que", "ü", "ber", "da", "ing", "on", "st", "é", "co"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up to be awkward: null, empty, blank, very long, repeated, and with rare characters."""
    rng = random.Random(5)
    long_text = "\n".join(sentence(rng, 30) for _ in range(1500))
    texts = [None, "", " ", "\n", " \t\r\n\x0b\f", "one", "two words", long_text, long_text, "x" * 70_000]
    texts += ["don't  stop\n\n 1234 ½ ①", "İstanbul ſ K 中文字符 😀👍🏽   \x85\x1c end", "a\u0000b", "▁▁ a ▁", "é ͸ Ᲊ"]
    texts += ["<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<s> </s> <unk> <0x0A>", "   lead and trail   "]
    texts += [sentence(rng, rng.randint(1, 60)) for _ in range(60)]
    return texts


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    """The awkward texts as documents, with further columns whose names operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", i, "x") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id long, key string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")
