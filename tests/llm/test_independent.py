"""Results of corpus operators against versions that share no code with them."""

import hashlib
import re

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.llm import chat, credentials, quality_rules, simhash, token_counts
from ridelake.llm.encoding import tokenizer_file

BYTE_BPE = tokenizer_file("byte_bpe_50k.json")


@settings(deadline=None, max_examples=200)
@given(st.text(alphabet="aB é中\t\n ", max_size=60))
def test_a_fingerprint_bit_is_set_in_over_half_of_the_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_quality_verdicts_of_good_and_bad_texts(spark):
    good = " ".join(f"the word{i} of chapter{i} and" for i in range(20))
    texts = {"good": good, "short": "the end of it", "repeats": "the same few words " * 30, "symbols": good.replace("and", "#$%"),
             "no stop words": " ".join(f"word{i}" for i in range(80)), "lines": "\n".join(["the one of it"] * 9 + [good])}
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = {list(texts)[r.doc_id]: (r.base_failed, r.kept) for r in quality_rules.judge(docs).collect()}
    assert found == {"good": (False, True), "short": (True, False), "repeats": (True, False), "symbols": (False, False),
                     "no stop words": (False, False), "lines": (False, False)}


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(["password", "Api_Key", "apikey", "TOKEN", "'", '"', " ", "  ", ":", "=", "abc", "Q9/+", "_.-=", "AKIA",
                                 "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "é", "\n"]), max_size=14).map("".join))
def test_patterns_match_what_their_definition_says(text):
    # Made-up credentials.
    expected = []
    assigned = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    expected += [(m.start(), 0, m.end()) for m in re.finditer(assigned, text, re.IGNORECASE | re.ASCII) if len(m[1]) >= 6]
    expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    kinds = ["assign", "access", "hex"]
    assert [(a, b, k) for a, b, k, _ in credentials.pattern_spans(text)] == [(a, b, kinds[k]) for a, k, b in sorted(expected)]


def test_each_token_counts_for_the_section_it_starts_in(spark):
    from tokenizers import Tokenizer

    texts = ["one two\nthree, four\n\n\nfive", "\n\n  a\n b", "é è\nüber\n", "no break"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = token_counts.count_section_tokens(docs, BYTE_BPE).collect()
    for i, text in enumerate(texts):
        offsets = Tokenizer.from_file(BYTE_BPE).encode(text, add_special_tokens=False).offsets
        expected = [0] * (text.count("\n") + 1)
        for start, _ in offsets:
            expected[text[:start].count("\n")] += 1
        assert [r.n_tokens for r in sorted(rows, key=lambda r: r.section) if r.doc_id == i] == expected


def test_conversations_read_back_with_their_digests(spark):
    # Made-up turns: repeated, without a text and with control strings.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi <|end|>"), (1, 2, "assistant", "Hello\\n"), (1, 3, "user", None),
             (1, 4, "assistant", "é</s>"), (2, 5, "assistant", ""), (3, 0, "user", "only a question")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("parts", chat.text_parts())
    for row in chat.read_back(chat.format_turns(df)).collect():
        own = [(role, text or "") for conv, _, role, text in turns if conv == row.conv_id]
        said = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(said)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
