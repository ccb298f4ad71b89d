"""Word-based BPE against the tokenizers library.  All texts here are made up."""

from __future__ import annotations

import os
import random
import unicodedata

import pytest
from tokenizers import Tokenizer

from mercato.llm import word_pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary(spark, path):
    return word_pieces.read_vocabulary(spark, path)


def test_tokens_and_text_equal_the_tokenizers_library(spark, vocabulary, path):
    chosen = random.Random(1)
    texts = ["".join(chosen.choice("aethTHE é\u0301ü'sn \n\t1!日😀\x1c\x85ΑΣİ") for _ in range(200)) for _ in range(100)]
    texts += ["", " \n ", "abcdefgh" * 3000, " " * 500, "don't  STOP it's", "ΟΔΟΣ ΟΔΟΣ.", texts[0], texts[0]]
    texts += ["a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>", "<|endoftext|>", "<|endoftext|"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None])], "doc_id long, text string, token_ids string")
    out = {r.doc_id: r for r in word_pieces.encode(df.repartition(3), vocabulary, block_chars=5000).collect()}
    library = Tokenizer.from_file(path)
    assert len(out) == len(texts) + 1
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        assert (out[i].token_ids, out[i].decoded, out[i].text) == (ids, library.decode(ids, skip_special_tokens=False), text)
    assert (out[len(texts)].token_ids, out[len(texts)].decoded) == ([], "")
    assert word_pieces.encode(df.limit(0), vocabulary).count() == 0
    short = word_pieces.encode(df, vocabulary, keep_text=False, make=lambda ids, text: (len(ids), text[:3]), made="n long, start string")
    assert {r.doc_id: (r.n, r.start) for r in short.collect()} == {i: (len(r.token_ids), r.decoded[:3]) for i, r in out.items()}


def test_letters_are_split_as_the_library_does(vocabulary, path):
    library, split = Tokenizer.from_file(path), word_pieces.WordSplitter(vocabulary.special)
    # Code points that Python doesn't know yet may be letters in one library and none in the other.
    letters = [c for c in map(chr, range(0x3100)) if unicodedata.category(c) != "Cn"]
    texts = [f"a{c}a" for c in letters]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert [i for word in split(text) for i in word_pieces.merge_word(word, vocabulary)] == expected.ids, text
