"""Corpus operators against brute force, on small made-up rows with odd cases."""

import hashlib
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from ridelake.llm import chat, credentials, embedding_dedup, language, packing, quality_rules, simhash, token_counts, token_files, tree_bpe
from ridelake.llm.encoding import text_encoder, tokenizer_file
from tests.conftest import spark
from tests.oracle import formatted_plan

BYTE_BPE = tokenizer_file("byte_bpe_50k.json")
RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")
SENTENCE = "The quick brown fox jumps over the lazy dog, and then it sleeps in the sun for an hour. "
TEXTS = [None, "", " ", "a", "Don't  stop\n\nnow ", SENTENCE * 2, SENTENCE * 2, "x" * 3000, "é 中文 <|endoftext|> ½",
         SENTENCE * 200, "a\n a\n b\na\n a", "one two three one two three one two three"]
ODD = st.text(alphabet="ab .,'\n\t\u00a0é中1½<|>", max_size=60)


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with an extra column whose name an operator also uses; the last row is repeated."""
    rows = [(i, t, "mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, words string").repartition(3)


def _ids(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTE_BPE)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=150)
@given(ODD)
def test_remembered_words_encode_like_the_whole_text(text):
    assert text_encoder(BYTE_BPE)(text).tolist() == _ids(text)


@settings(deadline=None, max_examples=300)
@given(st.one_of(ODD, st.text(alphabet="aeht", min_size=40, max_size=200)))
def test_tree_encoding_equals_the_sequential_one(text):
    import tiktoken

    bpe = tree_bpe._worker(RANKS)[0]
    plain = tiktoken.Encoding("plain", pat_str=tree_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    assert bpe.encode(text) == plain.encode_ordinary(text)
    assert bpe.decode(bpe.encode(text)) == text.encode()


def test_tree_bpe_round_trip_of_a_table(docs):
    rows = tree_bpe.decode_ids(tree_bpe.encode_texts(docs, RANKS), RANKS).collect()
    assert len(rows) == len(TEXTS) + 1
    assert all(r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest() for r in rows)


def test_token_files_hold_every_document_in_order(spark, docs):
    folder = tempfile.mkdtemp(prefix="orc-") + "/t"
    token_files.write_token_files(docs, folder, BYTE_BPE, end_id=2)
    rows = token_files.with_ids_crc32(token_files.read_token_files(spark, folder)).orderBy("start").collect()
    start = 0
    for row, i in zip(rows, [*range(len(TEXTS)), len(TEXTS) - 1], strict=True):
        ids = np.array([*_ids(TEXTS[i]), 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    one = token_files.read_token_files(spark, folder, [3])
    assert one.first().ids == [*_ids("a"), 2]
    # A look-up reads the token files once, with its filter.
    _, *filters = formatted_plan(one).split("PushedFilters: ")
    assert any("doc_id" in f.splitlines()[0] for f in filters) and formatted_plan(one).count("/tokens") == 1


def test_packing_places_every_id_once_without_gaps(docs):
    pieces = packing.cut_documents(docs.dropDuplicates(["doc_id"]), BYTE_BPE, end_id=0, length=64)
    rows = packing.pack_pieces(pieces, packing.most_pieces(docs, 64), capacity=64, group_pieces=16).toPandas()
    for i, own in rows.sort_values("start").groupby("doc_id"):
        assert np.concatenate(own["ids"].to_list()).tolist() == [*_ids(TEXTS[i]), 0]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 64


def test_groups_stay_small_with_very_long_and_with_equal_documents(spark):
    texts = [" a" * 40_000] * 3 + ["same text"] * 3_000  # without ids, so no column tells the copies apart
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string").repartition(4)
    pieces = packing.cut_documents(docs, BYTE_BPE, end_id=0, length=64, with_ids=False)
    expected = packing.most_pieces(docs, 64)
    assert pieces.count() <= expected
    groups = -(-expected // 500)
    packed = packing.pack_pieces(pieces, expected, capacity=64, group_pieces=500).toPandas()
    sizes = (packed["sequence_id"] % groups).value_counts()
    assert len(packed) == pieces.count() and len(sizes) == groups and sizes.max() < 800


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    bins, offsets = packing.first_fit_decreasing(np.array([5, 7, 3, 2, 5]), 10)
    assert bins.tolist() == [1, 0, 0, 2, 1] and offsets.tolist() == [0, 0, 7, 0, 5]


def test_quality_measures_equal_a_plain_count(docs):
    for row in quality_rules.judge(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if line.split()]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.kept is False or not row.base_failed
    assert quality_rules.keep_passing(docs).columns == docs.columns


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(0)
    words = np.array([f"w{i}" for i in range(500)])
    base = [rng.choice(words, 300) for _ in range(12)]
    texts = [None, "", "Same Text", "same text", *(" ".join(b) for b in base for _ in range(2)),
             *(" ".join([*b[:-1], f"end{k}"]) for b in base for k in range(8))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = np.array([simhash.fingerprint(t) for t in texts], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    component = np.arange(len(texts))
    for _ in texts:
        component = np.array([component[n].min() for n in near])
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(df).collect()}
    assert got == dict(enumerate(component.tolist()))
    assert simhash.keep_one_of_each_group(df).count() == len(set(component.tolist()))
    # Shards cut into slices connect the same fingerprints.
    whole, cut = ({tuple(r) for r in simhash.link_fingerprints(simhash.fingerprints(df).select("fingerprint").distinct(),
                                                               shard_fingerprints=n).collect()} for n in (10_000, 3))
    assert {x for e in whole for x in e} == {x for e in cut for x in e}


def test_missing_and_repeated_ids_cost_no_document(spark):
    texts = ["one text", "another one", "a third of its own", "and a fourth", "one text", "one text"]
    docs = spark.createDataFrame(list(zip([7, None, None, 7, 3, None], texts, strict=True)), "doc_id long, text string")
    kept = simhash.keep_one_of_each_group(docs).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(3, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3])}
    assert len(kept) == 4


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(20, 16))
    vectors = [*(c + rng.normal(size=16) * 0.03 for c in centre for _ in range(6)), centre[0], centre[0]]
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    bad = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(bad)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component_id long")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(df, slice_rows=3).collect()}
    assert len(got) == len(rows)
    assert [got[i].n_links for i in range(len(vectors))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(bad)))


def test_vectors_without_an_id_or_with_the_same_one_stay_apart(spark):
    far, near = [1.0, 0.0], [0.99, 0.01]
    rows = [(None, far), (None, near), (7, [0.0, 1.0]), (7, [0.0, -1.0]), (7, [-1.0, 0.0]), (9, far)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in found) == [
        (0, 2, 9, False), (0, 2, 9, False), (7, 0, 7, True), (7, 0, 7, True), (7, 0, 7, True), (9, 2, 9, True)]


def test_embedding_pairs_are_found_in_a_crowd_larger_than_any_window(spark):
    rng = np.random.default_rng(3)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    crowd = unit(np.sqrt(0.8) * unit(rng.normal(size=64)) + np.sqrt(0.2) * unit(rng.normal(size=(6000, 64))))
    partners = unit(crowd[:300] + 0.28 * unit(rng.normal(size=(300, 64))))
    one_direction = rng.normal(size=64) * np.arange(1, 501)[:, None]
    vectors = np.concatenate([crowd, partners, one_direction])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(df, window=128).collect()}
    assert sum(got[i].component_id == got[6000 + i].component_id for i in range(300)) >= 298
    assert {got[6300 + i].component_id for i in range(500)} == {6300}


def test_language_network_names_the_language_of_unseen_text(spark):
    rng = np.random.default_rng(2)
    stems = {"en": ["the", "and", "with", "house"], "de": ["und", "der", "nicht", "schön"]}
    rows = [(i, " ".join(rng.choice(stems[lang], 60)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language.learn_languages(df.where("doc_id < 80"))
    unseen = language.identify_languages(df.where("doc_id >= 80"), net).collect()
    assert sum(r.lang == r.lang_pred for r in unseen) >= 0.95 * len(unseen)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd, net).collect()} == {("und", 0.0)}
    assert language.learn_languages(df.limit(0)) is None


def test_unlabelled_documents_with_a_letter_stay(spark):
    texts = [None, "", "12 !", "plain words", "é", "中文"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {3, 4, 5}


def test_secrets_are_found_by_pattern_and_by_learned_format(spark):
    # Made-up credentials.
    keys = [hashlib.sha1(str(i).encode()).hexdigest().upper()[:32] for i in range(200)]
    rows = [(i, f"config token = \"{k}\" end") for i, k in enumerate(keys)]
    formats = credentials.learn_formats(spark.createDataFrame(rows, "doc_id long, text string"))
    stray = hashlib.sha1(b"stray").hexdigest().upper()[:32]
    texts = [None, "", f"seen {stray} alone", "password: short", "secret=ab", "AKIA" + "Z" * 16, "0" * 24, "plain words only"]
    found = credentials.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), formats)
    assert [r.spans for r in found.orderBy("doc_id").collect()] == [
        "", "", "learned:5:37", "", "", "access:0:20", "hex:0:24", ""]
    assert credentials.redact("a token=abcdef b", credentials.secret_spans("a token=abcdef b", formats)) == "a [SECRET] b"


def test_a_kind_with_only_long_secrets_is_learned(spark):
    rng = np.random.default_rng(5)  # made-up keys, longer than most
    keys = ["AKIA" + "".join(rng.choice(list("ABCDEFGHJKLMNPQRSTUVWXYZ0123456789"), 400)) for _ in range(30)]
    docs = spark.createDataFrame([(i, f"key {k} end") for i, k in enumerate(keys)], "doc_id long, text string")
    assert credentials.learn_formats(docs).fits(keys[0]) and not credentials.learn_formats(docs, longest=100).fits(keys[0])


def test_learned_formats_are_found_after_names_in_short_and_with_dots():
    # Made-up credentials.
    digests = [hashlib.sha256(str(i).encode()).hexdigest().upper() for i in range(400)]
    long, short, dotted = ([f(d) for d in digests] for f in (
        lambda d: d[:32] + "==", lambda d: d[:12], lambda d: f"{d[:10]}.{d[10:20]}"))
    for values in (long, short, dotted):
        formats = credentials.Formats({"assign": values[:300]})
        for before, after in (("", ""), ("AWS_SECRET_ACCESS_KEY=", ""), ("client_key=", " "), ("see ", ", then"), ("see ", ".")):
            found = [credentials.secret_spans(before + v + after, formats) for v in values[300:]]
            whole = [f == [(len(before), len(before) + len(v), "learned")] for f, v in zip(found, values[300:], strict=True)]
            assert sum(whole) >= 90
    assert credentials.secret_spans("Released 2024-01-10 as version2 of the handbook", formats) == []


def test_section_counts_add_up_to_the_document(docs):
    rows = token_counts.count_section_tokens(docs.dropDuplicates(["doc_id"]), BYTE_BPE).toPandas()
    assert rows.groupby("doc_id")["n_tokens"].sum().to_dict() == {i: len(_ids(t)) for i, t in enumerate(TEXTS)}
    assert (rows.groupby("doc_id").size() == [(t or "").count("\n") + 1 for t in TEXTS]).all()


@settings(deadline=None)
@given(st.text(alphabet="\\<|>/s[INST]ab\n"))
def test_escaped_text_reads_back_and_holds_no_mark(text):
    assert chat.unescape(chat.escape(text)) == text
    assert "<|" not in chat.escape(text) and "</s>" not in chat.escape(text)


def test_content_parts_become_placeholders_in_order(spark):
    part = {"text": None, "ref": None, "width": None, "height": None, "seconds": None, "pages": None}
    parts = [part | {"kind": "text", "text": "See <|end|> "}, part | {"kind": "image", "ref": "a.png", "width": 56, "height": 30},
             part | {"kind": "audio", "ref": "b.wav", "seconds": 2.0}, part | {"kind": "document", "ref": "c.pdf", "pages": 3}]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", [part | {"kind": "text", "text": "ok"}]),
                                   (2, None, None, None)],
                                  f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>")
    formatted = chat.format_turns(turns)
    first, second = formatted.where("conv_id = 1").orderBy("turn").collect()
    assert first.formatted == "<|turn|>user<|text|>See <\\|end|> <|image|><|audio|><|document|><|end|>"
    assert [(a.ref, a.tokens) for a in first.attachments] == [("a.png", 4), ("b.wav", 50), ("c.pdf", 768)]
    assert second.formatted[second.loss_start : second.loss_end] == "ok" and first.loss_start == first.loss_end
    digests = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert digests[1].loss_chars == 2 and digests[2].n_turns == 1


def test_a_very_long_turn_keeps_its_text(spark):
    # A made-up chat turn.
    turn = spark.range(1).selectExpr("id as conv_id", "0 as turn", "'assistant' as role", "repeat('word ', 4200000) as text")
    (row,) = chat.read_back(chat.format_turns(turn.withColumn("parts", chat.text_parts()))).collect()
    assert row.loss_chars == 21_000_000


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pieces = packing.cut_documents(docs, BYTE_BPE, end_id=0)
    for result in (simhash.near_duplicate_groups(docs), packing.pack_pieces(pieces, 0), quality_rules.judge(docs),
                   embedding_dedup.near_duplicate_vectors(vectors), tree_bpe.encode_texts(docs, RANKS),
                   credentials.find_secrets(docs, credentials.learn_formats(docs))):
        assert result.count() == 0
