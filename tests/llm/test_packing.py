"""Packing: an exact round trip through the sequences, and best fit against a plain search."""

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlake.llm.packing import best_fit_decreasing, load_encoding, pack_documents

SCHEMA = "doc_id long, text string, start string, length string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encodings(vocabulary):
    return load_encoding(vocabulary), Tokenizer.from_file(vocabulary)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t'sdé1")), max_size=60))
def test_ids_are_those_of_the_vocabulary_file(encodings, text):
    fast, plain = encodings
    assert fast.encode(text, allowed_special="all") == plain.encode(text, add_special_tokens=False).ids


def test_marks_in_a_text(encodings):
    fast, plain = encodings
    text = "one<|endoftext|> two"
    assert fast.encode(text, allowed_special="all") == plain.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_against_plain_search(lengths):
    rooms = []
    for size in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= size]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= size
        else:
            rooms.append(20 - size)
    windows, offsets, used = best_fit_decreasing(np.array(lengths, int), 20)
    assert used == len(rooms)
    left = [20] * used
    for size, window in zip(lengths, windows, strict=True):
        left[window] -= size
    assert sorted(left) == sorted(rooms)


def test_round_trip(spark, vocabulary, encodings, sf0001):
    stored = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").limit(120).collect()
    texts = {r.doc_id: r.text for r in stored} | {-1: None, -2: "", -3: "far too long " * 20_000}
    docs = spark.createDataFrame([(*r, None, "clash") for r in texts.items()], SCHEMA).repartition(3)
    pieces = pack_documents(docs, vocabulary).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append((p.start, np.frombuffer(p.token_ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
        assert p.length == len(p.token_ids) // 4
    for doc_id, text in texts.items():
        joined = []
        for start, ids in sorted(parts[doc_id]):
            assert start == len(joined)
            joined += ids
        assert joined == [*encodings[1].encode(text or "", add_special_tokens=False).ids, 0]
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 1024
    assert sum(p.length for p in pieces) > 0.97 * 1024 * (len(sequences) - 3)


def test_empty_table(spark, vocabulary):
    assert pack_documents(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0
