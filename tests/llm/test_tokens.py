"""Token encoders against the public library, record files, token counts and the lexicon."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from storeline.llm import byte_bpe, token_counts, token_records
from storeline.llm.lexicon import Lexicon, compile_words

ODD = [None, "", " ", "  a", "aaaaaaa", "a  b\n\n c  ", "<|endoftext|>x <|endoftext|>.", "日本語 é́", "don't I'll", "\x1c a\x1d\x85", "x" * 3000]


def texts():
    rng = random.Random(5)
    return ODD + ["".join(rng.choice("aetH  \n's.12<|é日 \x1f,!") for _ in range(rng.randrange(60))) for _ in range(300)]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def numbers(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_byte_bpe_equals_the_library(spark):
    tokenizer, rows = library("byte_bpe_50k.json"), texts()
    found = byte_bpe.encoded(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = tokenizer.encode(rows[row.doc_id] or "", add_special_tokens=False).ids
        assert numbers(row.ids) == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False) == (rows[row.doc_id] or "")
    assert byte_bpe.encoded(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_lexicon_finds_exactly_its_words():
    rng = random.Random(6)
    words = sorted({bytes(rng.choice(b"abcs") for _ in range(rng.randrange(1, 7))) for _ in range(400)})
    lexicon = Lexicon(compile_words(words, [np.arange(i % 4, dtype="<u4").tobytes() for i in range(len(words))]))
    assert lexicon.numbers(words).tolist() == list(range(len(words)))
    assert lexicon.numbers([b"", b"zz", words[0] + b"z"]).tolist() == [-1, -1, -1]
    assert [len(lexicon.output(i)) for i in range(8)] == [0, 4, 8, 12] * 2
    assert Lexicon(compile_words([], [])).numbers([b"a", b""]).tolist() == [-1, -1]


def test_written_tokens_read_back_in_order(spark, tmp_path):
    tokenizer, rows = library("word_bpe_49k.json"), texts()
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    index = {r.doc_id: r for r in token_records.write_tokens(docs, str(tmp_path / "tokens")).collect()}
    start = 0
    for i, text in enumerate(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (index[i].start, index[i].n_tokens) == (start, len(ids))
        assert index[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_damaged_records_are_noticed():
    good = token_records.frame(7, b"abcd") + b"\n"
    assert [(at, i, ids) for at, i, ids in token_records.records(good * 2)] == [(0, 7, b"abcd"), (len(good), 7, b"abcd")]
    with pytest.raises(ValueError, match="damaged"):
        list(token_records.records(good[:15] + b"?" + good[16:]))


def brute_tokens(word, pieces):
    """Tokens of the best cut, trying the pieces that end at each character."""
    text, best = token_counts.SPACE + word, [(0.0, 0)]
    for end in range(1, len(text) + 1):
        size = len(text[end - 1].encode())
        options = [(best[end - 1][0] + token_counts.BYTE_SCORE * size, best[end - 1][1] + size)]
        options += [(best[i][0] + pieces[text[i:end]], best[i][1] + 1) for i in range(end) if text[i:end] in pieces]
        best.append(max(options, key=lambda x: x[0]))
    return best[-1][1]


def test_token_counts_equal_a_word_by_word_search(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = token_counts.read_pieces(file.read())
    rows = [t for t in texts() if t is None or len(t) < 100]
    found = token_counts.count_tokens(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_tokens) for r in found} == {
        i: (len((t or "").split()), sum(brute_tokens(w, pieces) for w in (t or "").split())) for i, t in enumerate(rows)}
