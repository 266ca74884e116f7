"""Quality rules against plain Python counts, on texts made up for the tests."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.quality_rules import COUNTS, count_texts, judge_quality

SCHEMA = "doc_id long, text string, lang string, source string, size int"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
    doubled = sum(a == b for a, b in zip(words, words[1:], strict=False))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return [len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated), doubled]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.none() | st.text("ab#é😀 \n\t\x0b\r\x85", max_size=80), max_size=5))
def test_counts_match_plain_python(texts):
    got = [list(map(int, column)) for column in zip(*count_texts(pa.array(texts, pa.string())), strict=True)]
    assert got == [plain_counts(t) for t in texts]


def _texts():
    plain = [f"word{i % 7} and some other text of common length here number{i} to read with care today" for i in range(400)]
    return plain


def test_limits_follow_each_language_and_source(spark):
    usual = _texts()
    rows = [(i, t, "en", "a", 1) for i, t in enumerate(usual)]
    # Here symbols belong to every text, so they are no fault.
    rows += [(1000 + i, t.replace(" ", " # ", 5), "en", "code", 1) for i, t in enumerate(usual)]
    odd = [
        (5000, usual[0].replace(" ", " # ", 5), "en", "a", 1),
        (5001, usual[0].replace(" ", " # ", 5), "en", "code", 1),
        (5002, "same same same same " * 9, "en", "a", 1),
        (5003, "x" * 500 + " y", "en", "tiny source", 1),
        (5004, usual[1], "xx", None, 1),
        (5005, None, None, None, 1),
        (5006, " \n", "en", "a", 1),
        (None, usual[2], "en", "a", 1),
        (5007, "a long text " * 40_000, "en", "a", 1),
    ]
    docs = spark.createDataFrame(rows + odd + odd[:1], SCHEMA)
    judged = judge_quality(docs).collect()
    assert len(judged) == len(rows) + len(odd) + 1
    verdict = {r.doc_id: r.usual for r in judged}
    assert all(verdict[i] for i in [*range(400), *range(1000, 1400), 5001, 5004, 5005, 5006, None])
    assert not any(verdict[i] for i in (5000, 5002, 5003, 5007))
    by_id = {r.doc_id: [r[c] for c in COUNTS] for r in judged}
    assert all(by_id[d] == plain_counts(t) for d, t, *_ in odd)


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).collect() == []
