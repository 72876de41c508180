"""Spelling groups against a plain version that compares all words."""

import random
import re
from collections import Counter

import pytest

from valora.llm.spelling import spelling_forms
from valora.llm.storage import read_table


def _near(a, b):
    """Whether one insertion, deletion or replacement turns a word into the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _plainly(texts, letters, occurrences, ratio):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= letters)
    counts = {w: n for w, n in counts.items() if n >= occurrences}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    forms = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    forms = {w: f for w, f in forms.items() if counts[f] >= ratio * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word
    return {w: (forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def _found(docs, **options):
    return {r.word: tuple(r)[1:] for r in spelling_forms(docs, **options).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_short_words_of_few_letters(spark, seed):
    """Many edits, repeated bigrams and ties."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abé", k=rng.randrange(4, 8))) for _ in range(600)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(600)], k=40)) for _ in range(300)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    wanted = _plainly(texts, 4, 1, 3)
    assert any(form for form, *_ in wanted.values())
    assert _found(docs, letters=4, occurrences=1, ratio=3) == wanted


def test_chains_and_odd_rows(spark):
    # Words made up for the test; each line is one edit from the one before.
    texts = ["Spelling×÷é " * 300, "spellingx×÷é spelling×÷è " * 20, "spellingx×÷éy " * 2, None, "", "one_two-THREE3four", "z" * 5000 + " " + "z" * 5001]
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string")
    assert _found(docs) == _plainly(texts, 7, 2, 10)
    chain = _found(docs)["spellingx×÷éy"]
    assert chain[:2] == ("spellingx×÷é", "spelling×÷é")
    assert _found(docs.where("text is null")) == {}
    assert _found(docs, occurrences=1)["z" * 5000] == (None, "z" * 5000, 1, 1, None)
    with pytest.raises(ValueError):
        spelling_forms(docs, letters=3)


def test_documents(spark, small):
    docs = read_table(spark, small, "documents")
    assert _found(docs) == _plainly([d.text for d in docs.collect()], 7, 2, 10)
