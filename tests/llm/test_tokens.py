"""Token counts and piece ids are those of the tokenizer libraries."""

from __future__ import annotations

import os
import re
import sys

import numpy as np
import pyarrow as pa

from advisorylake.llm.common import load_tokenizer, read_file, slices_by_size, tokenizer_file
from advisorylake.llm.piece_codec import PieceCodec, decode_ids, encode_texts, round_trip
from advisorylake.llm.token_counts import PieceCounter, cut_at_spaces, token_counts

# Made up for the tests: spaces, control strings, several scripts, bytes without a piece, very long words.
ODD = [
    None, "", " ", "  ", "a", " a", "a  b\n\n c ▁ ▁▁x", "\x00 　ü😀 x" * 3, "a" * 3000, "  lead", "tail   ", "\r\n\t",
    "<s> </s> <0x41>", "日本語テキスト", "▁", "é \x85 \xa0z", "𠮷 � <|endoftext|> b<|endoftext|>c  <|endoftext|>",
    "it's  don't\n\n\n  x 12 34.5 '''", "ab cd " * 20_000, "same", "same",
]


def test_token_counts_match_the_library(docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in token_counts(docs(ODD), path).collect()}
    assert len(found) == len(ODD)
    for i, text in enumerate(ODD):
        n = len(library.encode(text or "", add_special_tokens=False))
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len((text or "").encode()), n > 512)


def test_texts_are_cut_only_behind_other_characters():
    spaces = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()]
    texts = ["", "a b ", *(f"{s}a{s} b c{s}{s} " for s in spaces), "a b"]
    assert cut_at_spaces(pa.array(texts)).to_pylist() == [re.split(r"(?<=\S) ", t) for t in texts]


def test_tokenizers_start_no_threads_unless_told(monkeypatch):
    model = read_file(tokenizer_file("byte_bpe_50k.json"))
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    load_tokenizer(model)
    assert os.environ["TOKENIZERS_PARALLELISM"] == "true"
    monkeypatch.delenv("TOKENIZERS_PARALLELISM")
    load_tokenizer(model)
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"


def test_words_still_in_use_are_not_encoded_again(monkeypatch):
    monkeypatch.setattr("advisorylake.llm.token_counts.CACHED_PIECES", 3)
    counter, encoded = PieceCounter(read_file(tokenizer_file("byte_bpe_50k.json"))), []
    monkeypatch.setattr(counter, "learn", lambda pieces, learn=counter.learn: (encoded.extend(pieces), learn(pieces)))
    for text in ("a the one two three", "a the one four", "a the one three"):
        assert counter.count(pa.array([text, ""])).tolist() == [len(text.split()), 0]
    assert encoded == ["the", "one", "two", "three", "four", "three"]


def test_slices_hold_every_row_once():
    texts = pa.array(["aa", "", "bbbbbbbbb", "c", "ü", ""])
    ends = np.cumsum([2, 0, 9, 1, 2, 0])
    assert [s.to_pylist() for s in slices_by_size(texts, ends, 11)] == [["aa", ""], ["bbbbbbbbb", "c", "ü", ""]]
    for limit in (1, 3, 100):
        assert pa.concat_arrays(slices_by_size(texts, ends, limit)) == texts
    assert [len(s) for s in slices_by_size(texts[:0], ends[:0], 3)] == [0]


def test_pieces_match_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r for r in decode_ids(encode_texts(docs(ODD), path), path).collect()}
    assert found == {r.doc_id: r for r in round_trip(docs(ODD), path).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "")
        assert found[i].ids == ids
        assert found[i].text == library.decode(ids)


def test_list_and_heap_agendas_agree():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        codec = PieceCodec(f.read())
    for word in ("▁thstinnthonre", "▁▁▁▁▁▁▁x", "▁aaaaaaaaaaa", "▁ß", "▁éoieauqueeuxierleaionhere"):
        assert codec.merge_short(list(word)) == codec.merge_long(list(word))


def test_empty_tables(docs):
    assert token_counts(docs([]), tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert encode_texts(docs([]), tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert os.environ["TOKENIZER_DIR"]
