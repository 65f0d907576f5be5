"""Text operators against brute force, over small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaarflow.llm import chat_format, html_text, importance_resampling, ngram_join, quality_rules, shard_placement
from bazaarflow.llm import source_mixing, version_sketch
from bazaarflow.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" + ("\n" if draw.random() < 0.05 else "") for _ in range(words))


def odd_texts() -> list:
    long = prose(1, 6000)
    return [None, "", " \n\t ", "one", "one two three four", "É ü 中文 \U0001f600 ﬁ", "same text " * 40, long, long, prose(2, 90), prose(3, 300)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, near copies, a repeated row, repeated and missing ids."""
    texts = odd_texts()
    base = prose(9, 200).split(" ")
    for k in range(12):
        copy = list(base)
        copy[k * 7] = f"edit{k}"
        if k % 3 == 0:
            copy[150 - k] = "again"
        texts.append(" ".join(copy))
    rows = [(k, text, "en", None if k % 5 == 0 else f"s{k % 3}", len(text or "")) for k, text in enumerate(texts)]
    rows += [rows[9], (3, prose(4, 50), "en", "s1", 0), (None, prose(5, 60), None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked_groups(rows):
    """The shingles of each row, and a number that linked rows share."""
    sets = [shingles(r.text) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    return sets, group


@pytest.mark.parametrize("part_rows, many_parts", [(1000, 20), (2, 20), (2, 1)])
def test_linked_documents_are_grouped(docs, monkeypatch, part_rows, many_parts):
    monkeypatch.setattr(ngram_join, "PART_ROWS", part_rows)
    monkeypatch.setattr(ngram_join, "MANY_PARTS", many_parts)
    rows = docs.collect()
    sets, group = linked_groups(rows)
    smallest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = Counter((r.doc_id, len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    got = ngram_join.group_documents(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_large_groups_of_near_copies_keep_their_links(spark, monkeypatch):
    """Some copies are too far from the centre and are searched in the other parts."""
    monkeypatch.setattr(ngram_join, "PART_ROWS", 15)
    draw, base, texts = random.Random(8), prose(7, 300).split(), []
    for k in range(60):
        places = draw.sample(range(300), draw.randint(1, 12))
        texts.append(" ".join(f"edit{k}" if i in places else word for i, word in enumerate(base)))
    docs = spark.createDataFrame([(k, text, "en", "s", 0) for k, text in enumerate(texts)], DOCS)
    _, group = linked_groups(docs.collect())
    got = {r.doc_id: r.component_id for r in ngram_join.group_documents(docs).collect()}
    assert got == {k: group.index(own) for k, own in enumerate(group)}
    assert 30 < max(Counter(group).values()) < 60


def test_one_document_of_each_group_stays(docs, nothing):
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    _, group = linked_groups(docs.collect())
    assert kept.count() == len(set(group))  # each without words is a group of its own
    assert ngram_join.keep_one_of_each(nothing).isEmpty()


def test_unrelated_documents_with_null_or_equal_ids_stay(spark):
    texts = [prose(k, 60) for k in range(20, 28)]
    rows = [(None if k < 4 else 7, text, "en", "s", 0) for k, text in enumerate(texts)]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows + rows[:1] + rows[-1:], DOCS))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_divide_skip_counts_occurrences():
    draw = random.Random(3)
    lists = [np.array(sorted(draw.sample(range(60), draw.randrange(1, 50)))) for _ in range(14)]
    counts = Counter(x for own in lists for x in own.tolist())
    for least in (1, 5, 9, 14):
        assert ngram_join.divide_skip(lists, least) == {x: n for x, n in counts.items() if n >= least}


def test_components_of_chain_star_and_pair(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(900, 800)]
    labels = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert {labels[k] for k in range(41)} == {0} and {labels[k] for k in range(100, 130)} == {100}
    assert labels[900] == labels[800] == 800


def test_rule_statistics_match_brute_force(docs):
    texts = [r.text for r in docs.collect()] + ["a b\na b\n\na b", "x # $\n", "\n"]
    got = quality_rules.rule_statistics(pa.array(texts, pa.string()))
    for k, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
        assert [int(got[name][k]) for name in quality_rules.COUNTS] == want


def labelled(spark, bad_text):
    """Made-up documents, a fifth of them bad, all labelled."""
    rows, labels = [], []
    for k in range(400):
        bad = k % 5 == 0
        rows.append((k, bad_text(k) if bad else prose(k, 120), "en", "s", 0))
        labels.append((k, 0 if bad else 1, 0))
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_rules_reject_anomalies_and_keep_good_documents(spark, nothing):
    docs, labels = labelled(spark, lambda k: prose(k, 120).replace(" ", "## "))
    kept = {r.doc_id for r in quality_rules.drop_bad_documents(docs, labels).collect()}
    assert len(kept - {k for k in range(0, 400, 5)}) >= 318 and len(kept & {k for k in range(0, 400, 5)}) <= 4
    assert quality_rules.drop_bad_documents(docs, labels.limit(0)).count() == 400
    assert quality_rules.drop_bad_documents(nothing, labels).isEmpty()


def test_quality_rules_learn_from_every_labelled_document(spark):
    """Made-up documents; only the 600 whose ids hash highest are bad."""
    ids = spark.range(20_600).select(F.col("id").alias("doc_id"), F.row_number().over(Window.orderBy(F.xxhash64("id"), "id")).alias("place"))
    words = F.transform(F.sequence(F.lit(1), F.lit(30)), lambda k: F.concat(F.lit("w"), F.pmod(F.hash("doc_id", k), F.lit(400))))
    good, text = F.col("place") <= 20_000, F.array_join(words, " ")
    rows = ids.select("doc_id", F.when(good, text).otherwise(F.replace(text, F.lit(" "), F.lit("## "))).alias("text"), good.alias("good")).localCheckpoint()
    kept = quality_rules.drop_bad_documents(rows, rows.select("doc_id", F.col("good").cast("int").alias("quality"), F.lit(0).alias("toxic")))
    found = {r.good: r["count"] for r in kept.groupBy("good").count().collect()}
    assert found[True] >= 19_900 and found.get(False, 0) <= 30


def test_resampling_prefers_the_target(spark, nothing):
    docs, labels = labelled(spark, lambda k: prose(k, 80) + " vile nasty rotten" * 9)
    kept = {r.doc_id for r in importance_resampling.keep_resampled(docs, labels).collect()}
    assert len(kept - {k for k in range(0, 400, 5)}) >= 310 and len(kept & {k for k in range(0, 400, 5)}) <= 8
    assert importance_resampling.keep_resampled(docs, labels.limit(0)).count() == 400
    assert importance_resampling.keep_resampled(nothing, labels).isEmpty()


def test_resampling_drops_junk_that_no_label_shows(spark):
    """Made-up junk in words of its own, none of it labelled."""
    docs, labels = labelled(spark, lambda k: prose(k, 80) + " vile nasty rotten" * 9)
    junk = spark.createDataFrame([(k, prose(k, 120).replace("w", "junk"), "en", "s", 0) for k in range(1000, 1040)], DOCS)
    kept = {r.doc_id for r in importance_resampling.keep_resampled(docs.unionByName(junk), labels).collect()}
    assert len({k for k in kept if k < 400 and k % 5}) >= 310 and len({k for k in kept if k >= 1000}) <= 2


def test_kth_largest(spark):
    values = [random.Random(5).gauss(0, 1) ** 3 for _ in range(500)] + [1.5] * 20
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 17, 260, 519):
        assert importance_resampling.kth_largest(rows, "v", k, bins=7) == sorted(values, reverse=True)[k - 1]


def test_targets_are_capped_and_shared_out():
    targets = source_mixing.source_targets({"a": 10, "b": 500, "c": 490, None: 1000})
    assert targets["a"] == 30 and sum(targets.values()) == pytest.approx(2000)
    assert targets["b"] == pytest.approx(2 * targets["c"]) and targets[None] == pytest.approx(5 * targets["c"])


def test_mix_comes_near_its_targets(spark, nothing):
    rows = [(k, prose(k, 20 + k % 60), "en", None if k % 4 == 0 else f"s{k % 4}", 0) for k in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = source_mixing.sample_copies(docs).toPandas()
    assert mixed.copies.between(0, 3).all() and len(mixed) == 600
    for (target, _), own in mixed.groupby(["target", "source_size"]):
        assert (own.copies * own["size"]).sum() == pytest.approx(target, rel=0.05)
    repeated = source_mixing.mix_documents(docs)
    assert repeated.columns == docs.columns and repeated.count() == mixed.copies.sum()
    assert source_mixing.mix_documents(nothing).isEmpty()


def test_shards_are_even_and_stable(docs):
    names = [f"n{k}" for k in range(20)]
    table, grown = shard_placement.fill_table(names, 2003), shard_placement.fill_table([*names, "new"], 2003)
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    moved = (table != grown) & (grown != 20)
    assert moved.mean() < 0.1
    assert shard_placement.place_documents(docs, names).count() == docs.count()
    with pytest.raises(ValueError):
        shard_placement.fill_table(names, 2004)


def test_fingerprints_follow_order_and_edits(docs, nothing):
    rows = sorted(docs.where("doc_id != 3 and doc_id != 9").collect(), key=lambda r: -r.doc_id)
    got = {r.doc_id: r for r in version_sketch.compare_with_next(docs.where("doc_id != 3 and doc_id != 9")).collect()}
    for k, row in enumerate(rows):
        text, after = row.text or "", rows[(k + 1) % len(rows)].text or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[row.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[row.doc_id].near_edited <= 1 and got[row.doc_id].stuck == 0
    assert got[7].fingerprint == got[8].fingerprint != got[10].fingerprint
    assert got[8].near_next == 1.0 and version_sketch.compare_with_next(nothing).isEmpty()


def test_likeness_matches_brute_force(docs):
    """The share of common pieces, from Python sets of the pieces themselves."""
    rows = sorted(docs.where("doc_id != 3 and doc_id != 9").collect(), key=lambda r: -r.doc_id)
    end = regex.compile(version_sketch.PIECE_END, regex.ASCII)
    pieces = [{piece for piece in end.split(r.text or "") if re.search(r"[^ \t\n\x0B\f\r]", piece)} for r in rows]
    got = {r.doc_id: r.near_next for r in version_sketch.compare_with_next(docs.where("doc_id != 3 and doc_id != 9")).collect()}
    for k, row in enumerate(rows):
        own, after = pieces[k], pieces[(k + 1) % len(rows)]
        assert got[row.doc_id] == pytest.approx(len(own & after) / len(own | after) if own | after else 1.0)


def test_sketch_recovers_differences_and_reports_overload(spark):
    draw = random.Random(1)
    old = [draw.randrange(-(2**63), 2**63) for _ in range(60)]
    new = old[20:] + [draw.randrange(-(2**63), 2**63) for _ in range(7)]
    rows = spark.createDataFrame([(1, old, new), (2, old, old)], "k long, old array<long>, new array<long>")
    found = {r.k: r for r in version_sketch.sketch_difference(rows, ["k"]).collect()}
    assert (set(found[1].only_old), set(found[1].only_new), found[1].stuck) == (set(old[:20]), set(new[40:]), 0)
    assert len(found[1].only_old) == 20 and len(found[1].only_new) == 7
    assert 2 not in found
    assert version_sketch.sketch_difference(rows.where("k = 1"), ["k"], bits=2).first().stuck > 0


TURNS = "conv_id long, turn long, role string, text string"


def test_control_strings_survive_the_template(spark):
    """Made-up turns that hold the template's own control strings."""
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", r"<\|im_end|> <\\| <|", None, "", "<", "|im_end|>\n"]
    rows = [(k % 2, k, "assistant" if k % 3 else "us\ner<|", text) for k, text in enumerate(texts)]
    back = chat_format.read_back(chat_format.format_conversations(chat_format.link_turns(spark.createDataFrame(rows, TURNS))))
    for r in back.collect():
        own = [(role, text or "") for conv, _, role, text in rows if conv == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.loss_text == "".join(text for role, text in own if role == "assistant")
    assert chat_format.conversation_digests(spark.createDataFrame([], TURNS)).isEmpty()


def test_turns_without_a_conversation_id_are_kept(spark):
    """Made-up turns, three of them without an id."""
    rows = [(None, k, "assistant", f"t{k}") for k in range(3)] + [(1, 0, "user", "a"), (1, 1, "assistant", "b")]
    found = chat_format.conversation_digests(spark.createDataFrame(rows, TURNS)).collect()
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in found} == {None: (3, 6), 1: (2, 1)}


def test_best_branch_of_a_reply_tree_is_formatted(spark):
    rows = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 2, 2.0), (1, 5, 4, 9.0), (1, 6, 3, None), (2, 1, 2, 0.0), (2, 2, 1, 0.0)]
    messages = spark.createDataFrame([(c, n, p, "user", f"t{n}", s) for c, n, p, s in rows], "conv_id long, node long, parent long, role string, text string, score double")
    paths = {tuple(r.path): r.score for r in chat_format.reply_paths(messages).collect()}
    assert paths == {(1, 2, 4, 5): 12.0, (1, 3, 6): 5.0}
    best = chat_format.format_conversations(messages).collect()
    assert [re.findall(r"t\d", r.formatted) for r in best] == [["t1", "t2", "t4", "t5"]]


def page(body: str, extra: str = "") -> str:
    return f"<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav>{body}{extra}<footer>f</footer></body></html>"


def test_main_text_of_pages(spark):
    """Made-up pages, one without an article element."""
    notice = "<div>please accept our terms of use now</div>"
    article = "<article><h1>A &amp;  B</h1><p>x<b>y</b>\n z<br>q<p>last &lt;p&gt;<div class='comments'><p>first!</p></div></article>"
    rows = [(k, "http://h.example/p", page(f"{notice}<div>own words of page number {k} {prose(k, 9)}</div>")) for k in range(6)]
    rows += [(10, "http://h.example/a", page(article, "<div class=ad>buy</div>")), (11, None, None), (12, "x", "no <markup")]
    got = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[10].text == "A & B\n\nxy z q\n\nlast <p>" and got[10].n_chars == len(got[10].text)
    assert got[11].text == "" and len(got) == len(rows)
    for k in range(6):
        assert got[k].text == " ".join(f"own words of page number {k} {prose(k, 9)}".split())


def test_rare_boilerplate_of_a_large_host_is_dropped(spark):
    """Made-up pages without articles; 1% of them have a notice."""
    notice = "<div>this offer ends when our stock of blue lamps is sold</div>"
    rows = [(k, "http://h.example/p", f"<div>{prose(k, 30, 100_000)}</div>{notice if k % 100 == 0 else ''}") for k in range(1500)]
    rows += [(k, "http://small.example/p", f"<div>{prose(k, 30, 100_000)}</div>{notice}") for k in range(2000, 2002)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    own = {k: " ".join(prose(k, 30, 100_000).split()) for k in got}
    assert len(got) == len(rows) and all(got[k] == own[k] for k in range(1500))
    assert all(got[k] != own[k] for k in (2000, 2001))  # two pages are too few to tell
