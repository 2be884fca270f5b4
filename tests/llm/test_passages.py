"""Test items in documents, periodic runs and collocations, each against brute force."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.llm.collocations import collocations
from ridelake.llm.decontamination import ItemAutomaton, find_test_items, remove_test_items, words_of
from ridelake.llm.periodic_runs import periodic_runs, runs_of_texts

LETTERS = st.lists(st.sampled_from("ab"), max_size=9).map(" ".join)


def _occurrences(words, items, window):
    """Covered word numbers and matching items, by trying every place."""
    covered, names = set(), set()
    for name, text in items:
        item = words_of(text)
        size = min(window, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                covered |= set(range(i, i + size))
                names.add(name)
    return covered, names


@settings(deadline=None, max_examples=300)
@given(st.lists(LETTERS, max_size=4), st.text(alphabet="abx ", max_size=50), st.integers(1, 5))
def test_automaton_finds_what_trying_every_place_finds(texts, document, window):
    items = [(str(i), t) for i, t in enumerate(texts)]
    spans, names = ItemAutomaton(items, window).matches(words_of(document))
    assert ({i for a, b in spans for i in range(a, b)}, names) == _occurrences(words_of(document), items, window)


ITEM = "one two three four five six seven eight nine ten eleven twelve"


def _documents(spark):
    """Rows with an extra column whose name the results also use; the last row is repeated."""
    texts = [f"Before, {ITEM.upper()}! After it, and some more words that no item holds at all, as is common.", None, "",
             "short item", "a short   ITEM, here", ITEM * 300, "nothing to find", "nothing to find"]
    return spark.createDataFrame([(min(i, 6), t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")


def test_items_are_found_in_blocks_as_in_one(spark):
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, "Short, item"), (3, None), (4, ""), (None, "three four")],
                                  "item_id long, text string")
    docs = _documents(spark)
    found = find_test_items(docs, items)
    assert found.columns == ["doc_id", "n_words", "spans", "item_ids"]
    rows = sorted(found.collect())
    assert rows == sorted(find_test_items(docs, items, block_chars=40).collect())
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == 8 and by_id[1].n_words == by_id[2].n_words == 0
    assert [tuple(s) for s in by_id[0].spans] == [(1, 13)] and by_id[0].item_ids == ["", "1"]
    assert by_id[4].item_ids == ["2"] and by_id[6].spans == []
    assert find_test_items(docs, items.limit(0)).where("size(spans) > 0").isEmpty()
    assert find_test_items(docs.limit(0), items).isEmpty()


def test_passages_are_cut_and_covered_documents_go(spark):
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    left = {r.doc_id: r.text for r in remove_test_items(_documents(spark), items).collect()}
    assert left[0] == "Before, ! After it, and some more words that no item holds at all, as is common."
    assert left[1] is None and left[4] == "a short   ITEM, here" and 5 not in left


def _runs(words):
    """Every run of a text, by comparing all words at all distances."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(24, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


PERIODIC = st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=40), st.integers(1, 9), st.integers(1, 200))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(PERIODIC, max_size=4), max_size=4))
def test_runs_equal_those_of_all_distances(texts):
    texts = [[w for part, times, size in text for w in (part * times)[:size]] for text in texts]
    assert runs_of_texts(texts) == [_runs(words) for words in texts]


def test_periodic_runs_of_a_table(spark):
    period = "x y z w v u t s r q p"
    texts = [None, "", "a", "go " * 23, "go " * 24 + "on", f"start {' '.join([period] * 3)} end", "word " * 200_000]
    rows = [(i, t, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert all(found[i].runs == [] and found[i].strongest is None for i in range(4))
    assert found[0].collapsed == found[1].collapsed == "" and found[3].collapsed == ("go " * 23).strip()
    assert tuple(found[4].strongest) == (0, 24, 1) and found[4].collapsed == "go on"
    assert tuple(found[5].strongest) == (1, 33, 11) and found[5].collapsed == f"start {period} end"
    assert found[6].collapsed == "word" and periodic_runs(docs).count() == 8
    assert periodic_runs(docs.limit(0)).isEmpty()


def _phrases(rows, min_count):
    """Collocations from a count of every phrase."""
    counts = {}
    for lang, text in rows:
        counter = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").lower()):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 5):
                counter.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    expected = []
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        ranked = []
        for phrase, a in frequent.items():
            text = " ".join(phrase)
            if any(len(p) > len(phrase) and f" {text} " in f" {' '.join(p)} " and 100 * n >= 80 * a for p, n in frequent.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                        for k in range(1, len(phrase)))
            ranked.append((-score, -a, text.encode(), left, right))
        total = sum(n for p, n in f.items() if len(p) == 1)
        expected += [(lang, i, p.decode(), -a, left, right, total, -s)
                     for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:20], 1)]
    return sorted(expected)


def test_collocations_equal_a_count_of_all_phrases(spark):
    texts = ["New York is big. The new york times, a b a b a b a", "the cat sat on the mat; the cat sat\non the hat", None, "",
             "é è é è é è", "ab " * 500, "rare words only here"]
    rows = [(lang, t) for t in texts for lang in ("en", None, "fr")] * 3
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, lang string, text string, n int")
    for min_count in (2, 6):
        found = collocations(docs.repartition(3), per_language=20, min_count=min_count)
        assert sorted(map(tuple, found.collect())) == _phrases(rows, min_count)
    assert collocations(docs.limit(0)).isEmpty()
    assert collocations(docs).where("a < 30").isEmpty()
