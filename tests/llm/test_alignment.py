"""Token alignment against a plain version that compares the tokenizers' spans."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from valora.llm.alignment import align_texts, aligned_documents, common_ends, rate_links
from valora.llm.byte_pairs import _byte_characters, definition_file
from valora.llm.sentencepiece import model_file
from valora.llm.storage import read_table


def test_common_ends():
    rng = random.Random(5)
    for _ in range(2000):
        n = rng.randrange(1, 60)
        a = sorted({i for i in range(n) if rng.random() < 0.7} | {n})
        b = sorted({i for i in a if rng.random() < 0.9} | {i for i in range(n) if rng.random() < 0.1} | {n})
        in_a, in_b = common_ends(a, b)
        both = sorted(set(a) & set(b))
        assert [a[i - 1] for i in in_a] == both and [b[i - 1] for i in in_b] == both
    assert [len(x) for x in common_ends([], [])] == [0, 0]


@pytest.fixture(scope="module")
def plainly():
    """Results for (doc_id, text) rows, from each tokenizer's own library."""
    first, second = Tokenizer.from_str(definition_file()), SentencePieceProcessor(model_proto=model_file())
    first.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(_byte_characters())}

    def spell(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def run(rows):
        texts, counts = [], Counter()
        for doc_id, text in rows:
            a = first.encode(" " + text, add_special_tokens=False).ids if text else []
            b = second.encode(text) if text else []
            spelled_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
            spelled_b = list(map(spell, b))
            if not (b"".join(spelled_a) == b"".join(spelled_b) == (" " + (text or "")).encode()):
                a = b = []
            groups, of_a, of_b, behind = [], [], [], 0
            while a:
                if behind <= 0:
                    of_a.append(a.pop(0))
                    behind += len(spelled_a.pop(0))
                else:
                    of_b.append(b.pop(0))
                    behind -= len(spelled_b.pop(0))
                while not a and b:
                    of_b.append(b.pop(0))
                    behind -= len(spelled_b.pop(0))
                if behind == 0:
                    groups.append((of_a, of_b))
                    of_a, of_b = [], []
            counts.update((x[-1], y[-1]) for x, y in groups)
            texts.append((doc_id, groups))
        most = Counter()
        for (_, b), n in counts.items():
            most[b] = max(most[b], n)
        out = []
        for doc_id, groups in texts:
            links = [(x[-1], y[-1]) for x, y in groups]
            written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
            out.append((doc_id, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                        sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
                        hashlib.sha256(written.encode()).hexdigest() if groups else ""))
        return out
    return run


COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _same(found, wanted):
    key = lambda row: tuple((v is None, v) for v in row)
    assert sorted(map(tuple, found.select(COLUMNS).collect()), key=key) == sorted(wanted, key=key)


def test_odd_texts(spark, plainly):
    # Texts made up for the test.
    texts = [None, "", " ", "  a", "a ", "a  ", "a \n b", "<|endoftext|></s> <s>", "a▁b", "one▁ bad word", "é 日本語 😀", "\x00", "\ta\xa0 b", "x" * 3000]
    parts = [*"ab c'\n\t strevldm1 2é日 !<|>", "'s", "　", "  ", "▁", " the", " and"]
    rng = random.Random(6)
    texts += ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(500)]
    rows = [(i if i % 7 else None, t) for i, t in enumerate(texts)] + [(3, "  a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("links", F.lit("own"))
    _same(rate_links(align_texts(docs, definition_file(), model_file())), plainly(rows))
    assert rate_links(align_texts(docs.where("doc_id < 0"), definition_file(), model_file())).count() == 0


def test_documents(spark, small, plainly):
    rows = [(d.doc_id, d.text) for d in read_table(spark, small, "documents").select("doc_id", "text").collect()]
    _same(aligned_documents(spark, small), plainly(rows))
