"""The corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from valora.llm import chat, decontamination, jaccard, lattice, licenses, line_dedup, order_minhash, quality, sentencepiece, toxicity

DOC = "doc_id long, text string"
#: Rows that every operator must take: null, empty, blank and one-word texts, and repeated ones.
ODD = [(9001, None), (9002, ""), (9003, " \n\t "), (9004, "one"), (9005, "one"), (9006, "x" * 50_000), (9007, "é ß 𝔘 ok")]


def invented(seed, words=120):
    """Made-up prose of invented words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ba", "ke", "lo", "mi", "tu", "sha"]) for _ in range(r.randint(1, 4))) for _ in range(words))


def table(spark, rows):
    """Documents with an extra column whose name some operators use for their own results."""
    return spark.createDataFrame(rows, DOC).withColumn("score", F.lit("own"))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_chat_folds_deltas_edits_and_regenerations(spark):
    # A made-up event log; the answer is generated anew after a later turn, which must go.
    rows = [(1, 1, 1, "delta", "user", "Hi"), (1, 2, 1, "delta", None, " </s>\\"), (1, 3, 2, "delta", "assistant", "draft"),
            (1, 4, 3, "delta", "user", "gone"), (1, 5, 2, "regenerate", None, "final"), (1, 6, 2, "delta", None, None),
            (1, 7, 3, "delta", "user", "bad"), (1, 8, 3, "edit", None, "good"), (None, 1, 1, "delta", "user", "no conversation")]
    events = spark.createDataFrame(rows, "conv_id long, seq long, message long, kind string, role string, text string")
    messages = chat.fold_events(events)
    assert [tuple(r) for r in messages.select("role", "text").orderBy("message").collect()] == [
        ("user", "Hi </s>\\"), ("assistant", "final"), ("user", "good")]
    row = chat.format_conversations(events).first()
    assert row.n_turns == 3 and row.loss_chars == 5
    assert row.loss_sha256 == hashlib.sha256(b"final").hexdigest()
    assert row.turns_sha256 == hashlib.sha256(b"user\nHi </s>\\\nassistant\nfinal\nuser\ngood\n").hexdigest()
    assert chat.format_conversations(events.limit(0)).count() == 0


def test_control_strings_survive_the_round_trip(spark):
    texts = ["[INST]", "</s>", "[\\INST]", "\\", "\\\\[/INST]</s>", "[[INST]", ""]
    rendered = chat.render(spark.createDataFrame([(1, i, "assistant", t) for i, t in enumerate(texts)],
                                                 "conv_id long, message long, role string, text string"))
    for row in rendered.collect():
        assert chat.parse_rendered(row.rendered) == ("assistant", row.text)
        assert chat.unescape(row.rendered[row.loss_start:row.loss_end]) == row.text
        assert row.rendered.count(chat.CLOSE) == 1


@pytest.mark.parametrize("block", [16 << 20, 40])
def test_benchmark_passages(spark, block):
    item = invented(1, 14)
    docs = [(1, "Intro, " + item.upper().replace(" ", " -- ") + " end"), (2, " ".join(item.split()[:9])), (3, "The SHORT item!"), *ODD]
    benchmark = spark.createDataFrame([("a", item), ("b", "short item"), ("c", None), ("d", "...")], "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(table(spark, docs), benchmark, automaton_bytes=block).collect()}
    assert found[1]["items"] == ["a"] and [(r.first, r.last) for r in found[1].ranges] == [(1, 14)]
    span = found[1].ranges[0]
    assert docs[0][1][span.start:span.end].lower().replace(" -- ", " ") == item
    assert found[2]["items"] == [] and found[3]["items"] == ["b"] and found[3].score == "own"
    assert all(found[i]["items"] == [] for i, _ in ODD) and found[9001].n_words == 0
    assert decontamination.find_passages(table(spark, docs), benchmark.limit(0)).where(F.size("items") > 0).count() == 0


@pytest.mark.parametrize("window", [10, 3, 1])
def test_benchmark_windows_equal_brute_force(spark, window):
    # Made-up texts of four words, so that windows overlap, repeat and share their beginnings.
    r = random.Random(window)
    text = lambda n: " ".join(r.choice(["a", "b", "ç", "D"]) for _ in range(n))
    items = {f"i{n}": text(r.randint(0, 3 * window)) for n in range(25)}
    docs = [(n, text(r.randint(0, 40)) + (" x " + items[f"i{n % 25}"] + ", " + text(5) if n % 3 else "")) for n in range(150)]
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = {row.doc_id: row for row in decontamination.find_passages(table(spark, docs).coalesce(2), benchmark, window).collect()}
    for i, doc in docs:
        own, hit, of = re.findall(r"\w+", doc.lower()), set(), set()
        for item, of_item in items.items():
            w = of_item.lower().split()
            size = min(window, len(w))
            wanted = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if w else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in wanted:
                    hit |= set(range(k, k + size))
                    of.add(item)
        assert {k for x in got[i].ranges for k in range(x.first, x.last + 1)} == hit and got[i]["items"] == sorted(of)


def labelled(spark, mark):
    docs = [(i, invented(i) + (mark if i % 2 else "")) for i in range(240)]
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i, _ in docs], "doc_id long, toxic int, quality int")
    return table(spark, [*docs, *ODD]), labels


def test_toxicity_of_held_out_documents(spark):
    docs, labels = labelled(spark, " vexrot ")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(scored) == 240 + len(ODD) and all(0 <= r.score <= 1 for r in scored)
    assert all(r.predicted == r.doc_id % 2 for r in scored if r.doc_id < 240)
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).where("score is null").count() == 0


def test_toxicity_counts_how_often_ngrams_occur(spark):
    # Made-up texts that all hold the same words; toxic ones repeat one of them.
    docs = [(i, invented(i) + " vexrot vexrot" * (15 if i % 2 else 1)) for i in range(240)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(240)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table(spark, docs), labels)
    assert all(r.predicted == r.doc_id % 2 for r in toxicity.score_toxicity(table(spark, docs), model).collect())


def test_quality_of_held_out_documents(spark):
    docs, labels = labelled(spark, " Well. Said. Indeed." * 12)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert len(scored) == 240 + len(ODD) and all(0 <= r.score <= 1 for r in scored)
    assert sum(r.predicted == r.doc_id % 2 for r in scored if r.doc_id < 240) >= 235
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_repeated_line_runs(spark):
    a, b, c = (invented(i, 30) for i in (1, 2, 3))
    docs = [(1, f"{a}\n{b}\nshort\n{c}"), (2, f"x\n{a}\n{b}\ny"), (3, f"{a}\nz"), (4, f"{a}\n{b}\nshort"), *ODD]
    out = {r.doc_id: r for r in line_dedup.deduplicate_lines(table(spark, docs)).collect()}
    assert out[1].text == docs[0][1] and out[2].text == "x\ny" and out[2].deleted == 2
    assert out[3].text == docs[2][1], "30 words are too few for a passage"
    assert out[4].text == "" and out[4].deleted == 3
    assert all(out[i].text == text for i, text in ODD)
    assert line_dedup.deduplicate_lines(table(spark, docs).limit(0)).count() == 0


def test_a_run_that_overlaps_itself_keeps_its_first_copy(spark):
    line = invented(4, 10)
    docs = [(1, "\n".join([line] * 12)), (2, "\n".join(["x", *[line] * 5, "y"])), (3, "\n".join([line] * 4))]
    out = {r.doc_id: r.text for r in line_dedup.deduplicate_lines(table(spark, docs)).collect()}
    assert out == {1: "\n".join([line] * 5), 2: "x\ny", 3: docs[2][1]}


def test_sentencepiece_equals_the_library(spark):
    model = sentencepiece.model_file()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = [(i, invented(i, 30).replace("lo", "  ").replace("tu", "\n▁ü")) for i in range(40)] + [t for t in ODD if t[0] != 9006]
    texts = dict(docs)
    for row in sentencepiece.encode_texts(table(spark, docs), model).collect():
        assert row.ids == library.encode(texts[row.doc_id] or "") and row.exact and row.n_ids == len(row.ids)
        assert sentencepiece.compiled(model).text(row.ids) == (texts[row.doc_id] or "").replace("▁", " ")


def test_fingerprints_follow_order_and_edits(spark):
    base = invented(5, 300)
    swapped = " ".join(base.split()[150:] + base.split()[:150])
    docs = table(spark, [(1, base), (2, base), (3, base + " more words"), (4, swapped), (5, invented(6, 300)), *ODD])
    rows = {r.doc_id: r.entries for r in docs.select("doc_id", order_minhash.signature(F.col("text")).alias("entries")).collect()}
    pairs = spark.createDataFrame([(rows[1], rows[i]) for i in (2, 3, 4, 5)], "a array<string>, b array<string>")
    same, edited, moved, other = (r[0] for r in pairs.select(order_minhash.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and edited > 0.8 and other < 0.1 and moved < edited
    assert rows[9004] == rows[9005] and rows[9001] == rows[9002]
    nexts = {r.doc_id: r["next"].text for r in order_minhash.with_next(docs, ["text"]).collect()}
    assert nexts[1] == base and nexts[5] is None and nexts[9007] == base and len(nexts) == 5 + len(ODD)


def test_fingerprints_show_edits_of_unspaced_and_short_texts(spark, tmp_path):
    # Made-up text: random characters without spaces.
    r = random.Random(8)
    unspaced = lambda first, n: "".join(chr(first + int(r.random() ** 2 * 900)) for _ in range(n))
    docs = [(1, unspaced(0x4E00, 600)), (2, unspaced(0x4E00, 40)), (3, "x" * 3000), (4, "three short words"), (5, "lonesome"),
            (6, "\n".join(unspaced(0x3041, 90) for _ in range(50))), (7, invented(7, 200))]
    spark.createDataFrame(docs, DOC).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in order_minhash.edit_fingerprints(spark, str(tmp_path)).collect()}
    assert all(0.15 < rows[i].near_edited < 1 for i, _ in docs), {i: r.near_edited for i, r in rows.items()}
    assert all(rows[i].near_next < 0.1 for i, _ in docs), {i: r.near_next for i, r in rows.items()}


def test_lattice_sums_over_all_segmentations():
    model = lattice.PieceModel.from_vocabulary(sentencepiece.model_file())
    library = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece.model_file())
    pieces = {library.id_to_piece(i) for i in range(259, library.vocab_size())}

    def total(word):
        def logp(piece):
            code = next(c for _, c in lattice.ngram_codes(lattice.np.array([*map(ord, piece)], lattice.np.uint32), [len(piece)]))
            return model.logp[lattice.np.searchsorted(model.codes, code[0])]
        return 1.0 if not word else sum(lattice.np.exp(logp(word[:k])) * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in pieces)

    got = model.log_probabilities(["the", "hello", "a"])
    assert got == pytest.approx([lattice.np.log(total("▁" + w)) for w in ("the", "hello", "a")])


def test_document_likelihoods(spark):
    docs = [(i, invented(i, 40)) for i in range(30)] + ODD
    frame = table(spark, docs).withColumn("held_out", F.col("doc_id") % 3 == 0)
    rows = {r.doc_id: r for r in lattice.score_documents(frame, sentencepiece.model_file()).collect()}
    training = [t for i, t in docs if i % 3]
    known = {w for t in training for w in words(t)}
    for i, text in docs:
        assert rows[i].n_tokens == len(words(text)) + 1 and rows[i].score < 0
        assert rows[i].n_known == sum(w in known for w in words(text)) + 1
        assert rows[i].train_tokens == sum(len(words(t)) + 1 for t in training)


def test_similar_documents_equal_brute_force(spark):
    r, docs = random.Random(3), list(ODD)
    for base in range(6):
        text = invented(base, 80).split()
        for copy in range(12):
            edited = [("edit" + str(r.random()) if r.random() < 0.02 else w) for w in text]
            docs.append((100 * base + copy, " ".join(edited)))
    sets = {}
    for i, text in docs:
        w = words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:  # spread the smallest key over links until nothing changes
        before = dict(group)
        for i in sets:
            group[i] = min([group[j] for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])], default=i)
        if before == group:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(table(spark, docs)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard.similar_groups(table(spark, docs).limit(0)).count() == 0


def test_license_names_and_notices(spark):
    docs = [(1, "see the Apache\nLicense, or MIT license"), (2, "This work is licensed under the GNU General Public License."),
            (3, "the this under general work"), *ODD]
    out = {r.doc_id: r for r in licenses.find_licenses(table(spark, docs)).collect()}
    assert sorted((p.start, p.label) for p in out[1].places) == [(2, "apache"), (5, "mit")]
    assert {n.label for n in out[2].notices} == {"gpl-notice"} and not out[3].notices
    assert all(not out[i].places and not out[i].notices for i, _ in ODD)
    assert licenses.find_licenses(table(spark, docs).limit(0)).count() == 0


def test_a_notice_has_the_label_of_its_best_match(spark):
    notices = [(text, label) for text, label in licenses.TEMPLATES.items()]
    docs = [(i, f"{invented(i, 30)}\n{text}.\n{invented(i + 99, 30)}") for i, (text, _) in enumerate(notices)]
    both = "{}\n{}".format(*(text for text, label in notices if label in ("agpl-notice", "cc-by-nc-notice") and text.startswith("this work")))
    rows = licenses.find_licenses(table(spark, [*docs, (900, both), *ODD]).coalesce(1)).collect()
    out = {r.doc_id: [(n.label, n.containment) for n in r.notices] for r in rows}
    assert all(out[i] == [(label, 1.0)] for i, (_, label) in enumerate(notices)), out
    assert out[900] == [("agpl-notice", 1.0), ("cc-by-nc-notice", 1.0)]


def test_license_notices_run_over_lines_in_close_text(spark):
    template, *_ = (t for t, label in licenses.TEMPLATES.items() if label == "mit-notice")
    wrapped = "\n".join(" * " + " ".join(template.split()[i:i + 7]) for i in range(0, 20, 7))
    scattered = " ".join(w + " " + invented(i, 20) for i, w in enumerate(template.split()))
    halves = template.split()[:10], template.split()[10:]
    docs = [(1, f"of a copy\n\n{wrapped}\n{wrapped}\n"), (2, scattered), (3, " ".join(halves[0])), (4, " ".join(halves[1])), *ODD]
    out = {r.doc_id: r.notices for r in licenses.find_licenses(table(spark, docs).coalesce(1)).collect()}
    assert [(n.line, n.label, n.containment) for n in out[1]] == [(2, "mit-notice", 1.0), (5, "mit-notice", 1.0)]
    assert all(not out[i] for i in out if i != 1)


def test_rows_without_or_with_repeated_keys_count_one_by_one(spark):
    a, b, c = (invented(i, 60) for i in (11, 12, 13))
    docs = table(spark, [(1, a), (1, a), (None, b), (None, c), (5, c), (4, c), (None, ""), (7, None)])
    kept = jaccard.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(
        str(r) for r in spark.createDataFrame([(1, a), (None, b), (4, c), (None, ""), (7, None)], DOC).collect())
    scored = lattice.score_documents(docs.withColumn("held_out", F.lit(False)), sentencepiece.model_file()).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in scored) == [(0, 1), (0, 61), (0, 61), (1, 61), (1, 61), (4, 61), (5, 61), (7, 1)]


def test_pipeline_stages_keep_extra_columns(spark, tmp_path):
    names = ["score", "predicted", "deleted", "n_lines", "_starts", "_lengths", "n_words", "ranges", "items", "row_key", "ids", "n_ids", "exact"]
    docs = spark.createDataFrame([(i, invented(i, 60)) for i in range(20)], DOC)
    docs = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("a", invented(99, 20))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, str(tmp_path)).collect()
        assert len(rows) == 20 and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names), name
