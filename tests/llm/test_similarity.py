"""Near-duplicates, benchmark leaks and chat rendering on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from martloom.llm import similarity_join
from martloom.llm.chat import render_perspectives
from martloom.llm.contamination import find_contamination
from martloom.llm.similarity_join import drop_near_duplicates, near_duplicate_classes


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def grams(text: str) -> set[tuple]:
    w = text.lower().split()
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: one large family of near copies, exact copies, and unrelated ones."""
    rng = random.Random(1)
    base = words(rng, 150)
    texts = []
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(150)] = "changed" + str(rng.random())[2:6]
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng, rng.randint(6, 200))) for _ in range(200)]
    texts += texts[160:170] * 3 + ["", None, "!!", "one two", "One  two!", "é" * 30_000]
    return texts


def test_classes_match_brute_force(spark, corpus):
    rows = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicate_classes(rows).collect()}
    assert len(found) == len(corpus)
    sets = [grams((t or "").replace("!", "")) for t in corpus]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    root = list(range(len(sets)))
    for _ in range(len(sets)):
        before = list(root)
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    assert sum(found[k].class_id == root[k] for k in found) >= 0.98 * len(root)
    assert all(found[i].class_id >= root[i] for i in found)
    total = sum(r.n_links for r in found.values())
    assert 0.9 * 2 * len(links) <= total <= 2 * len(links)


def test_sets_branch_once_at_each_level(spark, corpus, monkeypatch):
    plans, write = [], similarity_join.materialize

    def kept(df, name):
        plans.append((name, df._jdf.queryExecution().sparkPlan().toString()))
        return write(df, name)

    monkeypatch.setattr(similarity_join, "materialize", kept)
    near_duplicate_classes(spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string"))
    buckets = [plan for name, plan in plans if name == "buckets"]
    assert len(buckets) > 1 and not any("Generate" in plan for plan in buckets)


def test_one_document_of_each_class_stays(spark, corpus):
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(corpus)], "doc_id long, text string, `class_id` string")
    kept = drop_near_duplicates(rows)
    classes = near_duplicate_classes(rows)
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.collect()} == {r.class_id for r in classes.select("class_id").distinct().collect()}
    assert drop_near_duplicates(rows.limit(0)).count() == 0


def test_leaked_items_are_found_anywhere(spark):
    rng = random.Random(2)
    items = [" ".join(words(rng, n)) for n in (1, 3, 6, 15, 24, 37, 60, 140)]
    docs = [" ".join([*words(rng, rng.randint(0, 90)), item.upper().replace(" ", ", "), *words(rng, rng.randint(0, 40))]) for item in items for _ in range(12)]
    clean = [None, "", "..."] + [" ".join(words(rng, 300)) for _ in range(30)] + [" ".join(items[6].split()[:30])]
    short = items[1].upper() + "!"
    rows = spark.createDataFrame([*enumerate([*docs, *clean]), (-1, short)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (None, "x")], "item_id long, text string")
    for per_pass in (1000, 3):
        found = {r.doc_id: r.benchmark_items for r in find_contamination(rows, benchmark, items_per_pass=per_pass).collect()}
        # Items of one and three words count only as a whole document.
        assert found.pop(-1) == [1]
        assert [found[k] for k in range(len(docs))] == [[k // 12] if k >= 24 else [] for k in range(len(docs))]
        assert all(found[k] == [] for k in range(len(docs), len(found)))
    assert find_contamination(rows, benchmark.limit(0)).where("size(benchmark_items) > 0").count() == 0


def holds(text: list[str], item: list[str]) -> bool:
    """Whether a stretch of the item's length is similar enough, by trying all."""
    own, runs = (([tuple(w[k : k + 5]) for k in range(len(w) - 4)]) for w in (item, text))
    stretches = [Counter(runs[k : k + len(own)]) for k in range(max(1, len(runs) - len(own) + 1))]
    return any(5 * (Counter(own) & x).total() >= 4 * (Counter(own) | x).total() for x in stretches)


def test_edited_items_are_found(spark):
    rng = random.Random(4)

    def edited(item: list[str], kind: int) -> list[str]:
        copy = list(item)
        for _ in range(len(item) // 50):
            at = rng.randrange(len(copy))
            copy[at : at + (kind != 2)] = [] if kind == 1 else ["other"]
        return copy

    items = [words(rng, n) for n in (60, 100, 100, 150, 400)] + [rng.choices("abc", k=100)]
    docs = [[*words(rng, rng.randint(0, 60)), *edited(item, kind), *words(rng, rng.randint(0, 60))] for item in items for kind in range(3) for _ in range(6)]
    rows = spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    found = {r.doc_id: r.benchmark_items for r in find_contamination(rows, benchmark).collect()}
    wanted = {k: [i for i, item in enumerate(items) if holds(d, item)] for k, d in enumerate(docs)}
    assert sum(map(len, wanted.values())) > 80
    assert found == wanted


def test_items_without_their_first_or_last_words_are_found(spark):
    rng = random.Random(6)
    items = [words(rng, 100) for _ in range(30)]
    docs = [[*words(rng, rng.randint(20, 90)), *(item[10:] if k % 2 else item[:-10]), *words(rng, 50)] for k, item in enumerate(items)]
    rows = spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    assert {r.doc_id: r.benchmark_items for r in find_contamination(rows, benchmark).collect()} == {k: [k] for k in range(30)}


def test_every_speaker_becomes_the_assistant(spark):
    # A made-up dialogue of three speakers.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi é"), (1, 2, "bob", None), (1, 3, "cat", "Bye"), (1, 4, "ann", "Bye"), (None, None, None, "alone")]
    out = {(r.conv_id, r.assistant): r for r in render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(out) == {(1, "ann"), (1, "bob"), (1, "cat"), (None, "unknown")}
    ann = out[1, "ann"]
    assert ann.dialogue.startswith("<|system|>\nBe kind.\n<|assistant|>\nHi é\n<|user name=bob|>\n\n<|user name=cat|>\nBye\n")
    assert [ann.dialogue[m.start : m.end] for m in ann.masks] == ["Hi é", "Bye"]


def test_long_dialogues_are_rendered_whole(spark):
    # A made-up dialogue of 600 turns; the speaker "cat" has only the last.
    turns = [(1, k, "system" if k == 0 else "cat" if k == 599 else f"s{k % 3}", f"t{k}é") for k in range(600)]
    rows = render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)).collect()
    assert sorted(r.assistant for r in rows) == ["cat", "s0", "s1", "s2"]
    for r in rows:
        text, masks = "", []
        for _, _, speaker, words in turns:
            text += "<|assistant|>\n" if speaker == r.assistant else "<|system|>\n" if speaker == "system" else f"<|user name={speaker}|>\n"
            if speaker == r.assistant:
                masks.append((len(text), len(text) + len(words)))
            text += words + "\n"
        assert (r.dialogue, [tuple(m) for m in r.masks]) == (text, masks)


def test_long_and_crowded_dialogues_come_in_windows(spark):
    turns = [(1, k, f"s{k % 2}", f"t{k}") for k in range(200)] + [(2, 0, "s0", "again")] * 1000
    rows = render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 64).collect()
    assert max(r.n_turns for r in rows) < 200
    own = [r.dialogue[m.start : m.end] for r in rows for m in r.masks]
    assert sorted(own) == sorted(t[3] for t in turns)
    assert render_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_long_dialogues_show_every_side_in_every_window(spark):
    # A made-up dialogue: cat speaks only at its start.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "cat", "Hi")] + [(1, k, f"s{k % 2}", f"t{k}") for k in range(2, 150)] + [(1, None, "s0", "late"), (2, 70, "dan", "Hm")]
    rows = render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 64).collect()
    assert sorted((r.conv_id, -1 if r.window is None else r.window, r.assistant) for r in rows) == [(1, w, s) for w in (-1, 0, 1, 2) for s in ("cat", "s0", "s1")] + [(2, 1, "dan")]
    for r in rows:
        assert r.dialogue.count("<|system|>\nBe kind.\n") == (r.conv_id == 1)
        assert r.dialogue.startswith("<|system|>") == (r.conv_id == 1)
        assert all(r.dialogue[m.start - 14 : m.start] == "<|assistant|>\n" for m in r.masks)
    assert sum(r.n_turns for r in rows if r.assistant in ("cat", "dan")) == len(turns)


def test_crowded_windows_are_cut_into_consecutive_runs(spark):
    # Made-up turns without a number: order is by speaker, then text.
    turns = [(None, None, f"s{k % 2}", f"t{k:04}") for k in range(700)] + [(3, 5, "s0", "again")] * 300
    rows = render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5), 64).collect()
    for conversation in (None, 3):
        parts = sorted((r.part, r.dialogue) for r in rows if r.conv_id == conversation and r.assistant == "s0")
        wanted = sorted((t[2], t[3]) for t in turns if t[0] == conversation)
        assert [p for p, _ in parts] == list(range(-(-len(wanted) // 64)))
        assert [t for _, d in parts for t in d.split("\n")[1::2]] == [t for _, t in wanted]
