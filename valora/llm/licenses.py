"""Find license notices in documents.

Two searches run in one pass over a document's words. Names of licenses are found as consecutive words. Notices are
found by set similarity: a stretch of text matches a template when it holds enough of the template's distinct words and
isn't much longer than the template. It may run over line ends, as notices are mostly wrapped. Words are ordered by their
document frequency in the corpus, rarest first, so that a text needs a closer look only around a template's few rarest
words. Where several templates match the same words, the best match gives the label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import ALPHANUMERIC_WORDS, slices, split_words, with_columns
from .storage import read_table

#: Names of licenses, and the label that each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening sentences of well-known license notices, and their labels.
TEMPLATES = {
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
    "license": "apache-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public "
    "license as published by the free software foundation": "agpl-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public "
    "license as published by the free software foundation": "lgpl-notice",
    "this work is licensed under the gnu general public license": "gpl-notice",
    "this work is licensed under the gnu affero general public license": "agpl-notice",
    "this work is licensed under the gnu lesser general public license": "lgpl-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-notice",
    "this source code form is subject to the terms of the mozilla public license": "mpl-notice",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-notice",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-notice",
    "this work is licensed under a creative commons attribution noderivatives 4 0 international license": "cc-by-nd-notice",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-notice",
    "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license": "cc-by-nc-sa-notice",
    "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license": "cc-by-nc-nd-notice",
}
#: Share of a template's distinct words that a stretch of text must hold. It has at most 1 / CONTAINMENT as many words.
CONTAINMENT = 0.8


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lines of all texts, and for each text the index of its first line."""
    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    offsets = np.asarray(lists.offsets, np.int64)
    return lists.flatten(), offsets - offsets[0]


def word_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many documents each of a few words occurs."""
    wanted = pa.array(words, pa.large_string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for part in slices(batches):
            split = split_words(part.column("text"), ALPHANUMERIC_WORDS)
            known = pc.fill_null(pc.index_in(split.vocabulary, wanted), -1).to_numpy(zero_copy_only=False)[split.codes]
            pairs = np.unique(split.owners()[known >= 0] * len(words) + known[known >= 0])
            total += np.bincount(pairs % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([wanted.cast(pa.string()), pa.array(total)], ["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in counts.collect()}


def _near(places: np.ndarray, others: np.ndarray, width: int) -> np.ndarray:
    """Which places lie less than ``width`` from one of the others; both are sorted, and there is at least one other."""
    after = np.searchsorted(others, places)
    return ((np.abs(others[after.clip(max=len(others) - 1)] - places) < width)
            | (np.abs(places - others[(after - 1).clip(min=0)]) < width))


def _distinct(places: np.ndarray, words: np.ndarray, width: int) -> np.ndarray:
    """For each word, how many distinct ones the window of ``width`` places that ends with it holds."""
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), np.iinfo(np.int64).max)
    again[order[:-1]] = np.where(words[order[1:]] == words[order[:-1]], places[order[1:]], again[order[:-1]])
    gone = np.searchsorted(places, np.minimum(again, places + width))  # from here on, this word doesn't count
    return np.arange(1, len(words) + 1) - np.cumsum(np.bincount(gone, minlength=len(words) + 1))[:-1]


def best_matches(found: list[tuple[int, int, str, float, int]]) -> list[tuple[int, int, str, float, int]]:
    """The matches (first word, last word, label, containment, distinct words) but for those that a better one of another label covers.

    The higher containment is better; of equal ones, more words are. To cover is to share over half of the shorter match,
    as notices that follow each other may share a word at the edge.
    """
    covers = lambda a, b: 2 * (min(a[1], b[1]) - max(a[0], b[0]) + 1) > min(a[1] - a[0], b[1] - b[0]) + 1
    out, group, end = [], [], -1
    for match in [*sorted(found), None]:
        if match is None or match[0] > end:  # matches before this one overlap none of the later ones
            kept = []
            for m in sorted(group, key=lambda m: (-m[3], -m[4], m)):
                if all(m[2] == k[2] or not covers(k, m) for k in kept):
                    kept.append(m)
            out += sorted(kept)
            group = []
        if match:
            group.append(match)
            end = max(end, match[1])
    return out


def windows(places: np.ndarray, words: np.ndarray, least: int, width: int) -> list[tuple[int, int, int]]:
    """Separate windows of at most ``width`` places that hold ``least`` distinct words or more, each as full as can be.

    Returns the place of each window's first word, its number of distinct words, and the place of its last word.
    """
    if len(words) < least:
        return []
    full = places[_distinct(places, words, width) >= least]
    if not len(full):
        return []
    close = _near(places, full, width)
    found, last, best = [], {}, None  # last: where each word was seen last, the longest ago first
    for place, word in zip(places[close].tolist(), words[close].tolist()):
        if best and place >= best[0] + width:
            found.append(best)
            last, best = {w: p for w, p in last.items() if p > best[2]}, None
        last.pop(word, None)
        last[word] = place
        while (first := next(iter(last.values()))) <= place - width:
            del last[next(iter(last))]
        if len(last) >= (best[1] + 1 if best else least):
            best = first, len(last), place
    return found + ([best] if best else [])


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  containment: float = CONTAINMENT, keep: list[str] | None = None) -> DataFrame:
    """Add license names and notices to each document.

    New columns: ``n_words``; ``places`` (``start``, the first word's index from 0, and ``label`` of each phrase found);
    ``notices`` (``line`` where it begins, from 0, ``label`` and ``containment`` of each stretch of text that matches a
    template). Null and empty texts have no words and match nothing.
    """
    frequency = word_frequencies(docs, sorted({w for text in templates for w in text.split()}))
    ordered = [(sorted(set(text.split()), key=lambda w: (frequency.get(w, 0), w)), label) for text, label in templates.items()]
    widths = [int(len(text.split()) / containment + 1e-9) for text in templates]
    names = [(phrase.split(), label) for phrase, label in phrases.items()]
    known = sorted({w for words, _ in [*ordered, *names] for w in words})

    def start():
        vocabulary, index = pa.array(known, pa.large_string()), {w: i for i, w in enumerate(known)}
        wanted = []
        for (words, label), width in zip(ordered, widths):
            least = math.ceil(containment * len(words) - 1e-9)
            member, rare = np.zeros(len(known) + 1, bool), np.zeros(len(known) + 1, bool)
            member[[index[w] for w in words]] = True
            rare[[index[w] for w in words[:len(words) - least + 1]]] = True  # a match holds one of these
            wanted.append((member, rare, least, width, label, len(words)))

        def notices(codes: np.ndarray, begin: np.ndarray) -> list[tuple[int, str, float]]:
            """First word, label and containment of each notice; text ``i`` begins with word ``begin[i]``."""
            at = np.flatnonzero(codes < len(known))
            text = np.searchsorted(begin, at, "right") - 1
            words, places, found = codes[at], at + text * max(widths, default=0), []  # no window reaches into the next text
            for member, rare, least, width, label, size in wanted:
                rarest = places[rare[words]]
                if not len(rarest):
                    continue
                near = np.flatnonzero(member[words])
                near = near[_near(places[near], rarest, width)]
                for place, n, last in windows(places[near], words[near], least, width):
                    first, last = (int(at[np.searchsorted(places, p)]) for p in (place, last))
                    found.append((first, last, label, n / size, n))
            return [(first, label, share) for first, _, label, share, _ in best_matches(found)]

        def work(part: pa.RecordBatch) -> list[pa.Array]:
            lines, first = _lines(part.column("text"))
            split = split_words(lines, ALPHANUMERIC_WORDS)
            codes = pc.fill_null(pc.index_in(split.vocabulary, vocabulary), len(known)).to_numpy(zero_copy_only=False)[split.codes]
            begin = split.offsets[first]
            places, found = [[] for _ in range(part.num_rows)], [[] for _ in range(part.num_rows)]
            for words, label in names:
                at = np.flatnonzero(codes == index[words[0]])
                for i, word in enumerate(words[1:], 1):
                    at = at[at + i < len(codes)]
                    at = at[codes[at + i] == index[word]]
                text = np.searchsorted(begin, at, "right") - 1
                for t, a in zip(text, at):
                    if a + len(words) <= begin[t + 1]:
                        places[t].append({"start": int(a - begin[t]), "label": label})
            for word, label, share in notices(codes, begin):
                text = int(np.searchsorted(begin, word, "right")) - 1
                line = int(np.searchsorted(split.offsets, word, "right")) - 1
                found[text].append({"line": line - int(first[text]), "label": label, "containment": share})
            return [pa.array(np.diff(begin)),
                    pa.array(places, pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))),
                    pa.array(found, pa.list_(pa.struct([("line", pa.int64()), ("label", pa.string()), ("containment", pa.float64())])))]
        return work

    return with_columns(docs, start, "n_words long, places array<struct<start:long,label:string>>, "
                        "notices array<struct<line:long,label:string,containment:double>>", keep=keep)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: where licenses are named, and the labels of names and notices.

    ``score`` is 1 where a license is named, else the highest containment of a notice, else 0.
    """
    found = find_licenses(read_table(spark, folder, "documents"), keep=["doc_id"])
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(c) for c in columns)))), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"), labels("places.label").alias("base_labels"),
        labels("places.label", "notices.label").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"),
        F.col("notices.line").alias("notice_lines"))
