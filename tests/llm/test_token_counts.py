"""Token counts against the SentencePiece library."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tripflow.llm import memory, token_counts

SCHEMA = "doc_id long, text string, n_tokens string, id string"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_counts_equal_the_library(spark, library):
    draw = random.Random(4)
    letters = [*"abcdeth  \n\t\r▁éß漢字한😀\0‍ſ.,!'", "<s>", "</s>", "<unk>", "<0x41>", "   ", *map(chr, range(0x20, 0x3000, 11))]
    texts = ["".join(draw.choices(letters[: draw.choice([12, 40, None])], k=draw.randint(0, 60))) for _ in range(3000)]
    texts += [None, "", " ", "the " * 20_000, "ab" * 30_000, "word " * 3, "word " * 3]
    rows = [(i if i % 7 else None, text, "other", "other") for i, text in enumerate(texts)]
    found = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA), limit=50).collect()
    plain = [len(library.encode(text or "")) for text in texts]
    assert found == [(r[0], len((r[1] or "").encode()), n, n > 50) for r, n in zip(rows, plain)]
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA)).collect() == []


def test_memory_keeps_what_is_in_use():
    asked = []
    lengths = memory.Memory(lambda text: asked.append(text) or len(text), size=3, longest=5)
    for text in ["a", "bb", "ccc", "a", "dddd", "a", "too long", "too long", "eee", "ff", "a", "g"]:
        assert lengths[text] == len(text)
    assert asked.count("a") == 1 and asked.count("too long") == 2
    assert len(lengths) + len(lengths.older) <= 6
