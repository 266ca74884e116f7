"""Language-model scores of whole texts by logistic context mixing.

Words seen in training are predicted bit by bit from the words before them and from the text's topic, under gated weights that
adapt to how each predictor turned out (:mod:`ledgerlake.llm.word_order`). New words are spelled by a second such model over
the bits of their letters (:mod:`ledgerlake.llm.bit_model`). Training texts come in topics, for instance languages, with
counts of their own; a text's topic is judged anew at each word from the words before it. Words that the text itself has used
before are expected again.

A text meets the word table through a batch of texts: each distinct word of a batch is looked up once, which moves far
fewer rows than one for each word of each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bit_model import SLOTS, BitModel, count_bits
from ledgerlake.llm.common import materialise, row_mark
from ledgerlake.llm.word_order import CELLS, CODES, OrderModel, count_order, word_codes, word_hashes
from ledgerlake.llm.words import WordBatch, number_words, sum_by_text

#: Topics with counts of their own; texts of rarer topics share one more.
MOST_TOPICS = 7
#: Weight of the text's own earlier words in predicting the next, and probability of an end for spelling.
RECALL, END = 0.1, 1e-3
#: How many words of a topic the words of all topics are worth in judging it.
SHARED = 1000
#: How many words of a code in one topic the words of all topics are worth in sharing its probability.
BORROWED = 0.5
#: Tokens scored at a time, to bound memory.
TOKENS = 1 << 19
#: Slots summed as one row when tasks' counts are put together.
BLOCK = 1 << 12
#: Tasks that go through the training words or texts: at most so many for a small input, and one for so many parts of a large one.
FITTING_TASKS, PARTS_EACH = 128, 16
#: Looked-up words put together at a time on their way back to their batches.
WORDS = 1 << 19


def _for_counting(rows: DataFrame) -> DataFrame:
    """Each counting task passes on a table of a fixed size, so there are no more of them than can run at once or a large input needs."""
    at_once = min(rows.sparkSession.sparkContext.defaultParallelism, FITTING_TASKS)
    return rows.coalesce(max(at_once, rows.rdd.getNumPartitions() // PARTS_EACH))


def _for_adapting(rows: DataFrame) -> DataFrame:
    return rows.coalesce(max(FITTING_TASKS, rows.rdd.getNumPartitions() // PARTS_EACH))


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers: first the lowest byte of each, then the next and so on, since the high ones are mostly zero."""
    values = np.ascontiguousarray(values).ravel()
    return pa.compress(values.view(np.uint8).reshape(len(values), -1 if len(values) else values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).ravel().view(kind)


def _number_batches(docs: DataFrame, topics: int, id_type: str) -> DataFrame:
    """One row for each batch of texts: their ids, the texts as packed word numbers, and the words with training counts."""
    schema = (
        f"batch long, doc_id array<{id_type}>, row_mark array<long>, learned array<boolean>, topic array<int>, starts array<long>, codes binary,"
        "words binary, word_bytes long, word_count long, counts binary"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for texts in batches:
            batch = number_words(texts.column("text"))
            learned = texts.column("learned").to_numpy(zero_copy_only=False).astype(bool)
            lengths = np.diff(batch.starts)
            topic = np.repeat(texts.column("topic").to_numpy(), lengths)
            used = np.repeat(learned, lengths)
            counts = np.bincount(batch.codes[used].astype(np.int64) * topics + topic[used], minlength=len(batch.words) * topics)
            words = b" ".join(batch.words)
            row = {
                "batch": number,
                "doc_id": texts.column("doc_id").to_pylist(),
                "row_mark": texts.column("row_mark").to_pylist(),
                "learned": learned.tolist(),
                "topic": texts.column("topic").to_pylist(),
                "starts": batch.starts.tolist(),
                "codes": _packed(batch.codes),
                "words": pa.compress(words, "zstd", asbytes=True),
                "word_bytes": len(words),
                "word_count": len(batch.words),
                "counts": _packed(counts.astype(np.int32)),
            }
            number += 1
            ids = pa.list_(texts.column("doc_id").type)
            kinds = [pa.int64(), ids, pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], list(row))

    return docs.select("doc_id", "row_mark", "learned", "topic", "text").mapInArrow(run, schema)


def _word_rows(batches: DataFrame, topics: int) -> DataFrame:
    """The words of all batches: ``batch``, ``code``, ``word`` and training counts ``t0``, ``t1`` and so on."""
    names = [f"t{i}" for i in range(topics)]

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows:
            for row in part.to_pylist():
                size = row["word_count"]
                words = pa.decompress(row["words"], row["word_bytes"], "zstd", asbytes=True).split() if size else []
                counts = _unpacked(row["counts"], size * topics, "i4").reshape(size, topics)
                for at in range(0, size, 1 << 15):
                    some = slice(at, min(at + (1 << 15), size))
                    code = pa.array(np.arange(some.start, some.stop, dtype=np.int32))
                    columns = [pa.array(np.full(len(code), row["batch"])), code, pa.array(words[some], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns + [pa.array(counts[some, i].astype(np.int64)) for i in range(topics)], ["batch", "code", "word", *names])

    schema = "batch long, code int, word binary" + "".join(f", {n} long" for n in names)
    return batches.select("batch", "words", "word_bytes", "word_count", "counts").mapInArrow(run, schema)


def _fit_bits(words: DataFrame) -> BitModel:
    """The spelling model of all distinct words in column ``word``.

    Tasks count in tables of a fixed size, which are summed block by block; then each goes through its words once more to
    adapt the weights, and the tasks' weights are averaged.
    """
    words = words.select("word")

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
        for batch in batches:
            yield batch.column("word").to_pylist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, SLOTS), np.int64)
        for part in lists(batches):
            total += count_bits(part).astype(np.int64)
        for block in np.flatnonzero(total.reshape(2, -1, BLOCK).any(axis=(0, 2))).tolist():
            piece = total[:, block * BLOCK : (block + 1) * BLOCK]
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([_packed(piece)], pa.binary())], ["block", "counts"])

    def add(block: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": block, "counts": [_packed(sum(_unpacked(c, 2 * BLOCK, "i8") for c in rows["counts"]))]})

    schema = "block long, counts binary"
    counts = np.zeros((2, SLOTS), np.float32)
    for row in _for_counting(words).mapInArrow(count, schema).groupBy("block").applyInPandas(add, schema).toLocalIterator():
        counts[:, row["block"] * BLOCK : (row["block"] + 1) * BLOCK] = _unpacked(bytes(row["counts"]), 2 * BLOCK, "i8").reshape(2, BLOCK)
    shared = words.sparkSession.sparkContext.broadcast(counts)

    def adapt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = BitModel(shared.value), 0
        before = model.refined.copy()
        for part in lists(batches):
            model.learn([part])
            seen += len(part)
        if seen:
            outcome = [pa.array([seen]), pa.array([model.weights.tobytes()]), pa.array([(model.refined - before).tobytes()])]
            yield pa.RecordBatch.from_arrays(outcome, ["seen", "weights", "refined"])

    model = BitModel(counts)
    adapted = _for_adapting(words).mapInArrow(adapt, "seen long, weights binary, refined binary").collect()
    if adapted:
        model.weights = np.average([np.frombuffer(r["weights"], np.float32) for r in adapted], axis=0, weights=[r["seen"] for r in adapted]).astype(np.float32).reshape(model.weights.shape)
        model.refined = model.refined + sum(np.frombuffer(r["refined"], np.float64) for r in adapted).reshape(model.refined.shape)
    return model


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A batch's tokens with an end after each text: their word numbers, where each text starts, and a hash for each word."""
    starts = np.array(row["starts"])
    tokens = np.insert(_unpacked(row["codes"], starts[-1], "i4"), starts[1:], row["word_count"])
    words = pa.decompress(row["words"], row["word_bytes"], "zstd", asbytes=True).split() if row["word_count"] else []
    return tokens, starts + np.arange(len(starts)), word_hashes(words)


def _fit_order(batches: DataFrame, topics: int) -> OrderModel:
    """The model of how words follow each other in the training texts.

    Tasks count in tables of a fixed size, which are summed block by block; then each goes through its texts once more to
    adapt the weights, and the tasks' weights are averaged.
    """
    texts = batches.select("starts", "codes", "words", "word_bytes", "word_count", "learned", "topic")
    blocks = CELLS // CODES + topics

    def learned_texts(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for part in parts:
            for row in part.to_pylist():
                tokens, starts, hashes = _tokens(row)
                lengths, learned = np.diff(starts), np.array(row["learned"], bool)
                if learned.any():
                    topic = np.repeat(np.array(row["topic"])[learned], lengths[learned])
                    yield hashes[tokens[np.repeat(learned, lengths)]], np.r_[0, np.cumsum(lengths[learned])], topic

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(blocks * CODES, np.int64)
        for some in learned_texts(parts):
            count_order(*some, total)
        for block, piece in enumerate(total.reshape(-1, CODES)):
            if piece.any():
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([_packed(piece)], pa.binary())], ["block", "counts"])

    def add(block: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": block, "counts": [_packed(sum(_unpacked(c, CODES, "i8") for c in rows["counts"]))]})

    schema = "block long, counts binary"
    counts = np.zeros((blocks, CODES), np.int64)
    for row in _for_counting(texts).mapInArrow(count, schema).groupBy("block").applyInPandas(add, schema).toLocalIterator():
        counts[row["block"]] = _unpacked(bytes(row["counts"]), CODES, "i8")
    model = OrderModel(counts.ravel())
    shared = batches.sparkSession.sparkContext.broadcast(model)

    def adapt(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = shared.value.fresh_copy(), 0
        speed = np.full(own.weights.shape, 1e-6)
        for some in learned_texts(parts):
            own.learn(*some, speed)
            seen += len(some[0])
        if seen:
            outcome = [pa.array([seen]), pa.array([own.weights.tobytes()]), pa.array([(own.refined - shared.value.refined).tobytes()])]
            yield pa.RecordBatch.from_arrays(outcome, ["seen", "weights", "refined"])

    seen, weights = 0, np.zeros(model.weights.shape)
    # Written first, since rows fetched one part at a time would also be made one part at a time.
    for row in materialise(_for_adapting(texts).mapInArrow(adapt, "seen long, weights binary, refined binary")).toLocalIterator():
        seen += row["seen"]
        weights += row["seen"] * np.frombuffer(row["weights"], np.float32).reshape(weights.shape)
        model.refined += np.frombuffer(row["refined"]).reshape(model.refined.shape)
    if seen:
        model.weights = (weights / seen).astype(np.float32)
    return model


def _likely_topics(logs: np.ndarray, tokens: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each token the topic that the words before it in its text speak for.

    ``logs`` has the logarithm of each word's frequency in each topic, and ``first`` that of each topic's share of texts.
    """
    best, out = np.full(len(tokens), -np.inf), np.zeros(len(tokens), np.int64)
    for topic, share in enumerate(first):
        each = logs[:, topic][tokens]
        before = np.cumsum(each) - each
        before += share - np.repeat(before[starts[:-1]], np.diff(starts))
        better = before > best
        best[better], out[better] = before[better], topic
    return out


def _text_logs(logs: np.ndarray, texts: WordBatch) -> np.ndarray:
    """log10 probability of each text's words, given that of each word; the text's earlier words are expected again."""
    lengths = np.diff(texts.starts)
    place = np.arange(len(texts.codes)) - np.repeat(texts.starts[:-1], lengths)
    key = np.repeat(np.arange(len(lengths)), lengths) * (int(texts.codes.max(initial=0)) + 1) + texts.codes
    by_word = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(key[by_word]) > 0]) if len(key) else by_word
    before = np.empty(len(key), np.int64)
    before[by_word] = np.arange(len(key)) - np.repeat(first, np.diff(np.r_[first, len(key)]))
    again = np.flatnonzero(before)
    each = logs + np.where(place > 0, np.log10(1 - RECALL), 0.0)
    each[again] = np.log10(np.power(10.0, each[again]) + RECALL * before[again] / place[again])
    filled, out = np.flatnonzero(lengths), np.zeros(len(lengths))
    if len(filled):
        out[filled] = np.add.reduceat(each, texts.starts[filled])
    return out


def _with_spelling(words: DataFrame, model: BitModel, names: list[str]) -> DataFrame:
    """Adds ``spelled``: for words without training counts the base-10 logarithm of the probability of their spelling, else 0."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = sum(batch.column(n).to_numpy() for n in names) == 0
            logs = np.zeros(len(new), np.float32)
            logs[new] = shared.value.word_logs(batch.column("word").filter(pa.array(new)).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs)], [*batch.schema.names, "spelled"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema) + ", spelled float"
    return words.mapInArrow(run, schema)


def _by_batch(words: DataFrame, names: list[str]) -> DataFrame:
    """Packs looked-up words that go back to the same batch into one row, which takes far less room than a row for each."""

    def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        batch, code, spelled = (table.column(n).to_numpy() for n in ("batch", "code", "spelled"))
        counts = np.stack([table.column(n).to_numpy() for n in names])
        order = np.lexsort((code, batch))
        cuts = np.flatnonzero(np.diff(batch[order])) + 1
        groups = np.split(order, cuts)
        columns = [
            pa.array([batch[g[0]] for g in groups], pa.int64()),
            pa.array([len(g) for g in groups], pa.int64()),
            pa.array([_packed(np.diff(code[g], prepend=np.int32(0))) for g in groups], pa.binary()),
            pa.array([_packed(counts[:, g]) for g in groups], pa.binary()),
            pa.array([_packed(spelled[g]) for g in groups], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["batch", "size", "steps", "counts", "spelled"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for part in batches:
            if part.num_rows:
                parts.append(part)
                size += part.num_rows
            if size >= WORDS:
                yield packed(parts)
                parts, size = [], 0
        if parts:
            yield packed(parts)

    return words.select("batch", "code", "spelled", *names).mapInArrow(run, "batch long, size long, steps binary, counts binary, spelled binary")


def score_documents(docs: DataFrame) -> DataFrame:
    """Score the whole text of each row of ``docs`` after learning from the rows where ``learned`` is true.

    ``docs`` has ``doc_id``, ``text``, ``learned``, ``topic`` (a string that groups training texts, such as their language;
    never used to score) and any other columns. A text is its words, A-Z in lower case, and an end, which counts as a token;
    null and blank texts are just the end. Returns ``doc_id``, ``row_mark``, ``learned``, ``n_tokens``, ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (log10 probability with add-one counts) and ``score`` (the model's).
    With nothing to learn from, scores come from untrained spelling.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sizes = docs.filter("learned").groupBy("topic").count().orderBy(F.desc("count"), "topic").limit(MOST_TOPICS).collect()
    main = [r["topic"] for r in sizes if r["topic"] is not None]
    topics = len(main) + 1
    number = F.lit(len(main))
    for i, name in enumerate(main):
        number = F.when(F.col("topic") == name, F.lit(i)).otherwise(number)
    texts = docs.select("doc_id", row_mark().alias("row_mark"), F.coalesce("learned", F.lit(False)).alias("learned"), number.alias("topic"), "text")
    ends = [0] * topics
    for r in texts.filter("learned").groupBy("topic").count().collect():
        ends[r["topic"]] = r["count"]

    batches = materialise(_number_batches(texts, topics, id_type))
    rows = _word_rows(batches, topics)
    names = [f"t{i}" for i in range(topics)]
    known = rows.groupBy("word").agg(*(F.sum(n).alias(n) for n in names))
    known = materialise(known)
    total = sum(F.col(n) for n in names)
    trained = known.filter(total > 0)
    numbers = {"types": F.count("*"), "tokens": F.coalesce(F.sum(total), F.lit(0))}
    for n in names:
        numbers |= {n: F.coalesce(F.sum(n), F.lit(0)), f"{n}_once": F.count_if((F.col(n) == 1) & (total == 1))}
    figures = trained.agg(*(column.alias(n) for n, column in numbers.items())).first()
    spelled = _with_spelling(known, _fit_bits(trained), names)
    looked_up = _by_batch(rows.select("batch", "code", "word").join(spelled, "word"), names)

    order = docs.sparkSession.sparkContext.broadcast(_fit_order(batches, topics))
    end_count = sum(ends)
    train_tokens, types = figures["tokens"] + end_count, figures["types"] + bool(end_count)
    topic_tokens = np.array([figures[n] + e for n, e in zip(names, ends, strict=True)], float)
    topic_share = np.log10((np.array(ends) + 0.5) / (end_count + 0.5 * topics))
    # New words are as likely as words were that occur only once in training.
    new = np.array([figures[f"{n}_once"] + 0.5 for n in names]) / (topic_tokens + 1) if train_tokens else np.ones(topics)

    def score(batch: pa.Table, words: pa.Table) -> pa.Table:
        out = []
        for row in batch.to_pylist():
            size = row["word_count"]
            starts = np.array(row["starts"])
            numbered = WordBatch([], _unpacked(row["codes"], starts[-1], "i4"), starts)
            counts, spelled = np.zeros((size + 1, topics)), np.full(size + 1, np.log10(END))
            for some in words.to_pylist():
                code = np.cumsum(_unpacked(some["steps"], some["size"], "i4"))
                counts[code] = _unpacked(some["counts"], some["size"] * topics, "i8").reshape(topics, -1).T
                spelled[code] = _unpacked(some["spelled"], some["size"], "f4") + np.log10(1 - END)
            counts[size] = ends
            every = counts.sum(axis=1)
            overall = (every + 1) / (train_tokens + types + 1)
            base = np.log10(overall)

            tokens, token_starts, hashes = _tokens(row)
            topic = _likely_topics(np.log10((counts + SHARED * overall[:, None]) / (topic_tokens + SHARED)), tokens, token_starts, topic_share)
            own = np.repeat(np.array(row["learned"], np.float32), np.diff(token_starts))
            chance = order.value.code_chances(hashes[tokens], token_starts, topic, own)
            codes = order.value.code_counts[:, word_codes(hashes)].T
            # Words of one code share its probability as they do in the topic, or overall where that has few of them.
            share = (counts + BORROWED * (every / np.maximum(codes.sum(axis=1), 1))[:, None]) / (codes + BORROWED)
            known = every[tokens] > 0
            logs = np.log10(np.where(known, (1 - new[topic]) * chance * share[tokens, topic], new[topic])) + np.where(known, 0, spelled[tokens])
            last = token_starts[1:] - 1
            end = logs[last] + np.where(np.diff(starts) > 0, np.log10(1 - RECALL), 0)
            logs = np.delete(logs, last)
            cuts = np.unique(np.searchsorted(starts, np.arange(0, starts[-1] + TOKENS, TOKENS)).clip(0, len(starts) - 1))
            cuts = np.unique(np.r_[0, cuts, len(starts) - 1])
            pieces = [(logs[starts[a] : starts[b]], WordBatch([], numbered.codes[starts[a] : starts[b]], starts[a : b + 1] - starts[a])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            columns = {
                "doc_id": pa.array(row["doc_id"], batch.schema.field("doc_id").type.value_type),
                "row_mark": row["row_mark"],
                "learned": row["learned"],
                "n_tokens": np.diff(starts) + 1,
                "n_known": sum_by_text(every > 0, numbered).astype(np.int64) + bool(end_count),
                "train_tokens": np.full(len(starts) - 1, train_tokens, np.int64),
                "base_score": sum_by_text(base, numbered) + base[size],
                "score": np.concatenate([_text_logs(*piece) for piece in pieces]) + end,
            }
            out.append(pa.table(columns))
        return pa.concat_tables(out)

    schema = f"doc_id {id_type}, row_mark long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return batches.drop("topic", "counts").groupBy("batch").cogroup(looked_up.groupBy("batch")).applyInArrow(score, schema)
