"""Byte-pair encoding equals the tokenizers library."""

import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from valora.llm.byte_pairs import (BytePairEncoder, _byte_characters, decode_ids, definition_file, encode_texts, round_trips,
                                   token_digests)
from valora.llm.storage import read_table

# Texts made up for the test.
ODD = ["", " ", "  ", "a  b", "a\n\nb", " \n b", "don't 'll it's'll we'Re ''t ' 't", "'s", "'", "x'", "aaaaaaaaaaaaaaaaaaaaaa", "aaa aa a",
       "<|endoftext|>", "a <|endoftext|> b  <|endoftext|>  '", "<|endof", "text|>", "  <|endoftext|><|endoftext|>\n", "日本語のテキスト" * 50,
       "é ü", "  x", "\x1c\x1d a", "１２ 4½", "a　b", "😀 👩‍👩‍👧", "\x00\x01", "0" * 1000, "ab" * 500]


@pytest.fixture(scope="module")
def definition():
    return definition_file()


def _differ(texts, encoder, library):
    ids = encoder.encode(pa.array(texts, pa.string()))
    wanted = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert ids.to_pylist() == wanted
    assert encoder.decode(ids) == [library.decode(i, skip_special_tokens=False) for i in wanted]


@pytest.mark.parametrize("special", [True, False])
def test_ids_equal_the_library(definition, special):
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = not special
    parts = [*"ab c'\n\t strevldm1 2é日 !<|>", "'s", "'re", "<|endoftext|>", "　", "  "]
    rng = random.Random(3)
    mixed = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    _differ(ODD + mixed, BytePairEncoder(definition, special), library)


def test_merges_that_later_ones_prepare(definition):
    """A merge may use a piece that only a later merge makes; then equal pairs of a word can't merge at once."""
    characters = _byte_characters()
    merges = [["ab", "a"], ["b", "b"], ["a", "b"], ["ab", "ab"]]
    vocabulary = {c: i for i, c in enumerate([*characters, "aba", "bb", "ab", "abab"])}
    spec = json.loads(definition)
    spec["model"] |= {"vocab": vocabulary, "merges": merges}
    spec["added_tokens"] = []
    encoder = BytePairEncoder(json.dumps(spec))
    assert not encoder.ordered
    rng = random.Random(4)
    _differ(["".join(rng.choices("ab", k=rng.randrange(1, 15))) for _ in range(500)], encoder, Tokenizer.from_str(json.dumps(spec)))


def test_other_kinds_are_refused(definition):
    spec = json.loads(definition)
    spec["normalizer"] = {"type": "Lowercase"}
    with pytest.raises(ValueError):
        BytePairEncoder(json.dumps(spec))


def test_round_trip_of_a_table(spark, definition):
    rows = [(1, "two words", "kept"), (2, None, None), (2, None, None), (None, "", "x"), (3, "long " * 50_000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode_texts(docs, definition, keep=["doc_id"])
    texts = {(r.doc_id, r.text) for r in decode_ids(encoded, definition).collect()}
    assert texts == {(i, t or "") for i, t, _ in rows}
    digests = round_trips(docs, definition)
    assert digests.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert digests.where("doc_id = 2").count() == 2
    assert digests.where("doc_id is null").first().n_tokens == 0
    assert round_trips(docs.where("doc_id > 3"), definition).count() == 0


def test_digests_of_documents(spark, small):
    library = Tokenizer.from_str(definition_file())
    wanted = {}
    for doc in read_table(spark, small, "documents").collect():
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        wanted[doc.doc_id] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in token_digests(spark, small).collect()} == wanted
