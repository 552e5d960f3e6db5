"""Encoding against the tokenizers library, and the exact way back to the text."""

from __future__ import annotations

import hashlib

from tokenizers import Tokenizer

from tablewise.llm.bpe import (
    LATIN_WORDS,
    WORDS,
    Codec,
    Encoder,
    Tables,
    tokenized_documents,
    tokenizer_file,
)
from tablewise.sources.tables import read_table

# Made-up texts with white space runs, repeated letters, emoji and a special token.
ODD = [
    None, "", " ", "\n\n  a", "aaaaaaaaaaaaaaaaaaaaa", "don't  stop", "x<|endoftext|> y", "\x85\xa0é̀",
    "🙂🙂 naïve Ωmega 12345 ---", "==== \t\t ====", "ab" * 20000, "<|endoftext|><|endoftext|>", "a\0b",
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(library: Tokenizer, text: str | None) -> tuple:
    ids = library.encode(text or "", add_special_tokens=False).ids
    back = library.decode(ids, skip_special_tokens=False)
    return len(ids), digest(",".join(map(str, ids))), digest(back)


def test_documents_equal_library(spark, data_dir):
    library = Tokenizer.from_file(tokenizer_file())
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in tokenized_documents(spark, folder).collect()}
    assert got == {i: expected(library, text) for i, text in texts.items()}


def test_odd_texts_and_clashing_columns(spark):
    library = Tokenizer.from_file(tokenizer_file())
    rows = [(i, text, "kept") for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "ids INT, text STRING, row STRING")
    codec = Codec(spark)
    out = codec.encode(docs, ids="value")
    assert out.columns == ["ids", "text", "row", "value"]
    for r in codec.decode(out, "value", "back").collect():
        assert r.value == library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.back, r.row) == (r.text or "", "kept")
    assert codec.encode(docs.limit(0)).count() == 0


def test_compiled_words_change_no_ids():
    library = Tokenizer.from_file(tokenizer_file())
    text = " unbelievably transduced words, unbelievably"
    tables = Tables(Tables.load(tokenizer_file(), [" unbelievably", " transduced"]))
    assert (tables.look_up([b" unbelievably", b" transduced"]) >= 0).all()
    assert Encoder(tables, {}).encode([text])[0].tolist() == library.encode(text).ids


def test_both_word_patterns_agree():
    text = "".join(map(chr, range(0x250))) * 2 + " a\x1c\x1d \x1f b  \x85\xa0 we'll 've"
    assert LATIN_WORDS.findall(text) == WORDS.findall(text)
