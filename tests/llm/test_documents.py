"""Text operators against brute-force versions, on small rows made up for these tests."""

import hashlib
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from cadenza.llm import (decontaminate, license_scan, line_dedup, ngram_join, personal_data, quality_ranking,
                         quality_rules, source_mix)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block long, drop int, key string"


def frame(spark, texts):
    """Documents with NULL columns and columns named like the operators' own."""
    return spark.createDataFrame([(i, t, None, None if i % 3 else "web", None, 1, 2, "k") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ran", "tol", "mes", "vik", "dor") for b in ("a", "en", "ist", "um", "ora", "ely")]
    texts = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([3, 60, 200])))) for i in range(60)]
    copies = [(100 + i, t.replace("rana", "Rana", 1)) for i, t in texts[:20]]
    edited = [(200 + i, t + " tail") for i, t in texts[:20]]
    return texts + copies + edited + [(900, None), (901, ""), (902, " \n\n"), (903, "x" * 50_000)]


def test_line_dedup_keeps_lines_of_the_first_document(spark):
    texts = [(3, "A shared line \nown line 3\nshort"), (1, " a shared LINE\nshort\n"), (2, None), (4, "a shared line\na shared line"),
             (5, ""), (3, "A shared line \nown line 3\nshort")]
    rows = {r.doc_id: r for r in line_dedup.deduplicate_lines(frame(spark, texts), batches=3, fanout=2).collect()}
    assert rows[1].text == " a shared LINE\nshort\n" and rows[1].n_dropped == 0 and rows[1].n_lines == 3
    assert rows[3].text == "own line 3\nshort" and rows[3].key == "k"
    assert (rows[4].text, rows[4].n_lines, rows[4].n_dropped) == ("", 2, 2)
    assert rows[2].text is None and rows[2].n_lines == 1 and rows[5].text == ""


def test_documents_emptied_by_the_line_stage_are_dropped(spark):
    texts = [(1, "a line of words"), (2, "a line of words\n "), (3, ""), (4, None), (5, "a line of words\nmore")]
    rows = corpus_pipeline.drop_repeated_lines(spark, frame(spark, texts), "").collect()
    assert {r.doc_id: r.text for r in rows} == {1: "a line of words", 3: "", 4: None, 5: "more"}


def test_similar_documents_match_all_pairs(spark, prose):
    def shingles(text, n=3):
        w = (text or "").lower().split()
        return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}

    sets = {i: shingles(t) for i, t in prose}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 90 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    got = ngram_join.similar_documents(frame(spark, prose), n=3, percent=90, block_shingles=300).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), component[i]) for i in sets}


def test_leaks_are_found_in_edited_copies(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    item = [rng.choice(words) for _ in range(40)]
    edited = [w if i % 8 else "changed" for i, w in enumerate(item)]
    noise = [" ".join(rng.choice(words) for _ in range(300)) for _ in range(20)]
    docs = [(i, t) for i, t in enumerate(noise)]
    docs += [(50, noise[0] + " " + " ".join(item).upper() + " end"), (51, " ".join(edited)), (52, None), (None, " ".join(item))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert set(got) == {(50, 7), (51, 7)}
    assert (got[50, 7].score, got[50, 7].first_word, got[50, 7].last_word) == (1.0, 300, 339)
    assert decontaminate.find_leaks(frame(spark, []), items.limit(0)).count() == 0


def test_edited_copies_match_an_alignment_of_all_pairs(spark):
    rng = random.Random(9)
    common = [f"common{i}" for i in range(30)]
    items = [[rng.choice(common) if rng.random() < .3 else f"w{rng.randrange(5000)}" for _ in range(rng.choice([12, 30, 60]))] for _ in range(25)]

    def edited(words, kind, every):
        for i, word in enumerate(words):
            if i % every:
                yield word
            elif kind != "missing":
                yield from ["new"] if kind == "replaced" else [word, "new"]

    texts = []
    for item in items:
        for kind, every in (("replaced", 3), ("replaced", 4), ("missing", 3), ("missing", 4), ("added", 2), ("added", 3)):
            noise = [rng.choice(common) for _ in range(80)]
            texts.append(" ".join([*noise[:40], *edited(item, kind, every), *noise[40:]]))
    texts += [" ".join(rng.choice(common) for _ in range(200)) for _ in range(50)]
    hashes = [decontaminate.plain_word_hashes(" ".join(i)) for i in items]
    want = {}
    for doc, text in enumerate(texts):
        words = decontaminate.plain_word_hashes(text)
        for item, query in enumerate(hashes):
            score = decontaminate.alignment(query, words)[0] / len(query)
            if score >= 0.4:
                want[doc, item] = score
    found = decontaminate.find_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"), block_words=300).collect()
    got = {(r.doc_id, r.item_id): r.score for r in found}
    assert len(want) > 100 and len(got) == len(found)
    assert set(got) <= set(want) and len(got) >= 0.95 * len(want)
    assert sum(got[k] == want[k] for k in got) >= 0.98 * len(got)


def test_all_texts_of_an_item_are_searched(spark):
    one, other = " ".join(f"a{i}" for i in range(20)), " ".join(f"b{i}" for i in range(20))
    docs = [(1, one), (2, other), (3, "two words"), (4, "exactly two words")]
    found = decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(7, one), (7, other), (7, one), (8, "Two words!")], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.score) for r in found) == [(1, 7, 1.0), (2, 7, 1.0), (3, 8, 1.0)]


def test_frequent_triples_are_no_seeds(spark):
    phrase = "at the end of the day"
    docs = spark.createDataFrame([(i, f"{phrase} x{i}") for i in range(300)], "doc_id long, text string")
    items = [decontaminate.plain_word_hashes(f"{' '.join(f'q{i}' for i in range(30))} {phrase}"), decontaminate.plain_word_hashes(phrase)]
    seeds = decontaminate.rare_seeds(docs, items, 0.01)
    # The phrase leads nowhere from the long item, but it is all that the short one has.
    assert seeds[seeds["item"] == 0]["docs"].max() == 0 and set(seeds[seeds["item"] == 1]["docs"]) == {300}


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    texts = [(1, "é a.b@c.de, 10.0.0.1 or 999.1.1.1"), (2, "4111 1111 1111 1111 +1 (555) 123-4567"), (3, None),
             (4, "4111 1111 1111 1112 costs 3.50")]
    found = personal_data.find_personal_data(frame(spark, texts)).collect()
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.strict] for r in found}
    assert got == {1: [("email", 2, 10), ("ip", 12, 20)], 2: [("card", 0, 19), ("phone", 20, 37)], 3: [], 4: []}


def test_spans_of_long_texts_full_of_numbers(spark):
    from pyspark.sql import functions as F

    text = "é" + " ".join(str(i % 997) for i in range(50_000))
    docs = spark.createDataFrame([(text,), ("",), ("no digits",)], "text string")
    got = [r[0] for r in docs.select(personal_data.find_spans(F.col("text"), "[0-9]+")).collect()]
    assert [(s.start, s.end, s.value) for s in got[0]] == [(*m.span(), m.group()) for m in re.finditer("[0-9]+", text)]
    assert got[1:] == [[], []]


def test_phone_numbers_without_a_country_code_are_accepted(spark):
    # Made-up numbers.
    texts = [(i, f"call +1 555123{4000 + i} on 2024-01-{10 + i} for 3.{10 + i}") for i in range(40)]
    found = personal_data.find_personal_data(frame(spark, [*texts, (99, "call 555-123-4567 now")])).where("doc_id = 99").first()
    assert found.strict == [] and [(s.kind, s.start, s.end) for s in found.spans] == [("phone", 5, 17)]


def test_license_labels(spark):
    texts = [(1, "Some code.\nReleased under the MIT License. More under the mit license"), (2, None),
             (3, "this is licensed under the GNU general public license, version 3"), (4, "the license of a mit")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 3, 8, "mit")
    assert (got[2].n_words, got[2].labels, got[2].first_word) == (0, "", None)
    assert got[3].labels == "gpl-3" and got[3].base_labels == "" and got[4].labels == ""


def test_license_stretches_match_all_windows():
    rng = random.Random(8)
    notice = [f"n{i}".encode() for i in range(10)]
    for _ in range(300):
        words = [rng.choice([*notice, b"x", b"y"]) for _ in range(rng.choice([0, 5, 20, 60]))]
        for _ in range(rng.choice([0, 1, 3])):
            copy = [w for w in notice if rng.random() > 0.08]
            at = rng.randrange(len(words) + 1)
            words[at:at] = copy
        found = license_scan.matching_stretches(words, notice, 0.8)
        windows = [len(set(words[i:i + 15]) & set(notice)) for i in range(max(1, len(words) - 14))]
        assert bool(found) == (max(windows) >= 8)
        assert all(len(set(words[a:b + 1]) & set(notice)) == round(10 * share) >= 8 and b - a < 15 for a, b, share in found)
        assert all(x[1] < y[0] for x, y in zip(found, found[1:]))
        # No matching window is left between or beside the stretches.
        edges = [-1, *[e for a, b, _ in found for e in (a, b)], len(words)]
        gaps = [words[a + 1:b] for a, b in zip(edges[::2], edges[1::2])]
        assert all(len(set(gap[i:i + 15]) & set(notice)) < 8 for gap in gaps for i in range(len(gap)))


def test_every_notice_of_a_document_is_returned(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    row = license_scan.scan_licenses(frame(spark, [(1, f"{notice} a b {notice}\n{notice}"), (2, None)])).orderBy("doc_id").collect()
    assert [(b.label, b.first_word, b.last_word, b.share) for b in row[0].blocks] == [
        ("apache-2", 0, 7, 1.0), ("apache-2", 10, 17, 1.0), ("apache-2", 18, 25, 1.0)]
    assert row[1].blocks == []
    assert license_scan.scan_licenses(frame(spark, [])).count() == 0


def test_rule_counts_match_a_plain_count(spark, prose):
    texts = prose + [(950, "a b c a b c a b\nline one\nline one\n# $ x"), (951, "q " * 80)]
    got = {r.doc_id: r for r in quality_rules.apply_rules(quality_rules.with_profile(frame(spark, texts))).collect()}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) if seen[tuple(words[k:k + 3])] > 1 for d in range(3)}
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert got[950].n_dup_lines == 1 and got[950].n_symbols == 2 and not got[951].kept


def test_long_texts_without_common_words_fail(spark):
    rng = random.Random(4)
    rare, common = [f"{a}{b}" for a in ("vor", "mul", "tes") for b in ("ina", "ok", "ep", "ust")], quality_rules.COMMON_WORDS["en"]
    for share in (0.1, 0.3, 0.6):
        texts = [" ".join(rng.choice(common if rng.random() < share else rare) for _ in range(400)) for _ in range(20)]
        texts += [" ".join(rng.choice(rare) + str(i % 7) * (i % 50 == 0) for i in range(n)) for n in (100, 400, 4000)]
        docs = spark.createDataFrame([(i, t, "en" if i < 20 else None, "w", 1, "t") for i, t in enumerate(texts)],
                                     "doc_id long, text string, lang string, words string, rest int, chars string")
        rules = quality_rules.apply_rules(quality_rules.with_profile(docs), max_char_distance=1).collect()
        far = {r.doc_id: r.word_distance for r in rules}
        assert all(far[i] < 0.97 for i in range(20)) and all(far[i] >= 0.999 for i in (20, 21, 22))
        assert rules[0].words == "w" and rules[0].rest == 1
    assert quality_rules.apply_rules(quality_rules.with_profile(docs.limit(0))).count() == 0


def test_mixing_stays_within_a_block_of_the_weights(spark):
    docs = spark.createDataFrame([(i, "t" * 100, "a" if i % 4 else ("b" if i % 8 else None)) for i in range(4000)],
                                 "doc_id long, text string, source string")
    weights = {"a": 0.5, "b": 0.3, "": 0.2}
    rows = source_mix.mix_sources(docs, weights, block_chars=1000, buckets=16).collect()
    assert len(rows) == 4000
    slots = {r.slot: r.source or "" for r in rows}
    last = {s: max(k for k, v in slots.items() if v == s) for s in weights}
    placed = Counter()
    for t in range(max(slots) + 1):
        placed[slots.get(t)] += 1
        assert all(abs(placed[s] - w * (t + 1)) < 1 for s, w in weights.items() if t <= last[s])
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_mixing_keeps_the_weights_however_long_it_runs(spark):
    weights = {"0": 1 / 3} | {str(i): 2 / 57 for i in range(1, 20)}
    # One block per document; source 0 has a third of them.
    docs = spark.range(114_000).selectExpr(
        "id AS doc_id", "'t' AS text", "CAST(if(id % 3 = 0, 0, 1 + id div 3 % 19) AS string) AS source")
    rows = source_mix.mix_sources(docs, weights, block_chars=1).select("source", "block", "slot").toPandas()
    assert len(rows) == 114_000 and rows["slot"].is_unique
    assert (rows["block"] - rows["source"].map(weights) * rows["slot"]).abs().max() < 1


def test_blocks_are_placed_between_release_and_deadline(spark):
    rng = random.Random(3)
    for n in (1, 2, 7, 30):
        shares = {f"s{i}": rng.choice([1, 2, 9, 50, 300]) for i in range(n)}
        cycle = sum(shares.values())
        rows = source_mix.fair_cycle(spark.createDataFrame(
            [(s, share, 10 ** 6) for s, share in shares.items()], "source string, share long, blocks long")).collect()
        assert sorted(r.slot for r in rows) == list(range(cycle))
        assert Counter(r.source for r in rows) == shares
        assert all(r.turn * cycle // r.share <= r.slot < -(-(r.turn + 1) * cycle // r.share) for r in rows)


def test_the_order_repeats_after_a_cycle(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'t' AS text", "if(id % 3 = 0, 'a', 'b') AS source")
    rows = source_mix.mix_sources(docs, {"a": 1, "b": 2}, block_chars=1, cycle=30).toPandas()
    assert sorted(rows["slot"]) == list(range(3000))
    assert (rows["block"] - rows["source"].map({"a": 1 / 3, "b": 2 / 3}) * rows["slot"]).abs().max() < 1


def test_quality_score_on_held_out_documents(spark, sf001):
    from pyspark.sql import functions as F

    scored = quality_ranking.quality_score_report(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")))
    assert right.first()[0] >= 0.95


def test_without_labels_every_document_passes(spark, prose):
    docs = frame(spark, prose)
    model = quality_ranking.fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_ranking.score_quality(docs, model).where(f"score >= {quality_ranking.CUT}").count() == len(prose)


def test_digest_of_kept_lines(spark, sf0001):
    row = line_dedup.repeated_line_report(spark, sf0001).where("n_dropped = 0").first()
    text = spark.read.parquet(f"{sf0001}/documents.parquet").where(f"doc_id = {row.doc_id}").first().text
    assert row.kept_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_quality_threshold_counts_every_labelled_document(spark):
    from pyspark.sql import functions as F

    # The one good document with many digits comes last by the hash of its id.
    ids = spark.range(25_000)
    last = ids.orderBy(F.xxhash64("id").desc(), "id").first()[0]
    docs = ids.select(F.col("id").alias("doc_id"), F.when(F.col("id") == last, "some 12 words 34 here").when(
        F.col("id") % 2 == last % 2, "some plain words stand here").otherwise("12 34 56 78 90 %% %%").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == last % 2).cast("int").alias("quality"))
    model = quality_ranking.fit_quality_model(docs, labels, lost_good=0.0)
    score = quality_ranking.score_quality(docs.where(F.col("doc_id") == last), model).first()["score"]
    assert score >= quality_ranking.CUT


def test_rare_personal_data_is_learned_among_many_numbers(spark):
    from pyspark.sql import functions as F

    # Made-up numbers; the few phone numbers come last by the hash of their places.
    order = F.xxhash64(F.col("id"), F.lit(5), F.lit("phone"))
    phones = {r[0] for r in spark.range(2000).orderBy(order.desc()).limit(40).collect()}
    texts = [(i, f"call +1 555123{4000 + i}" if i in phones else " ".join(f"3.{10 + k}" for k in range(20))) for i in range(2000)]
    docs = frame(spark, [*texts, (9999, "call 555-123-4567 now")]).coalesce(1)
    found = personal_data.find_personal_data(docs).where("doc_id = 9999").first()
    assert [(s.kind, s.start, s.end) for s in found.spans] == [("phone", 5, 17)]
