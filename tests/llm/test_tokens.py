import hashlib
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from carta.llm import sentencepiece_codec, token_files

ODD = [
    None, "", " ", "   two  spaces   ", "tab\tand\nline\r\n", "▁ marks ▁▁", "aaaaaaaaaaaaaaaaa", "日本語のテキスト", "emoji 👩‍👩‍👧 and ​",
    "<s> </s> <unk> <0x41> <|endoftext|>", "Ünïcödé ﬁ ½", "1234567890 12 345", "don't can't WON'T", "x" * 5000, "\u0000 null ﻿", "a  b   c    d",
]


def _random_texts(n):
    source = random.Random(3)
    letters = "abcdeest   \n.,'-0189ABÉß中ж👍▁<>|"
    return ["".join(source.choices(letters, k=source.randint(1, 120))) for _ in range(n)]


def test_pieces_equal_the_library(documents, tokenizers):
    model = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = ODD + _random_texts(400)
    coded = sentencepiece_codec.encode(documents(list(enumerate(texts))), model)
    rows = sentencepiece_codec.decode(coded, model).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        expected = library.encode(text or "")
        assert row.token_ids == expected, text
        assert row.decoded == library.decode(expected), text


def test_round_trip_digests(documents, tokenizers):
    model = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in sentencepiece_codec.round_trip(documents(list(enumerate(ODD))), model).collect():
        ids = library.encode(ODD[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


@pytest.mark.parametrize("ids", [range(60), [9, 3, None, 3, 12]])
def test_files_hold_the_ids_in_order(spark, documents, tokenizers, scratch, ids):
    file = f"{tokenizers}/byte_bpe_50k.json"
    library = Tokenizer.from_file(file)
    special = ["a <|endoftext|> b<|endoftext|>c", "<|endoftext|>", " <|endoftext|>  x"]
    texts = dict(zip(ids, special + (ODD + _random_texts(60))[3:], strict=False))
    docs = documents([(k, texts[k]) for k in ids])
    folder = f"{scratch}/tokens"
    token_files.write(docs, file, folder)
    rows = [r for r in token_files.read(spark, folder).collect()]
    assert len(rows) == docs.count()
    expected = {k: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for k, t in texts.items()}
    start = 0
    for row in sorted(rows, key=lambda r: r.start):
        own = expected[row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    order = [r.doc_id for r in sorted(rows, key=lambda r: r.start)]
    assert order == sorted(order, key=lambda k: (k is not None, k))


def test_no_documents(spark, documents, tokenizers, scratch):
    docs = documents([(1, "x")]).limit(0)
    token_files.write(docs, f"{tokenizers}/byte_bpe_50k.json", f"{scratch}/none")
    assert token_files.read(spark, f"{scratch}/none").count() == 0
    assert sentencepiece_codec.encode(docs, f"{tokenizers}/piece_bpe_32k.model").count() == 0
