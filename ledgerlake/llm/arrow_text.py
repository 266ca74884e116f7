"""Words of many texts at once, as Arrow and numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are taken in hand at once; a longer text is taken alone.
SLICE_BYTES = 16 << 20


def even_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text at most."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, done + SLICE_BYTES, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, and for each the number of its text. A null text has none."""
    lists = pc.ascii_split_whitespace(texts)
    return _filled(pc.list_flatten(lists), pc.list_parent_indices(lists))


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines that hold a word, and for each the number of its text. Only a line feed ends a line."""
    lists = pc.split_pattern(texts, "\n")
    lines, owners = pc.list_flatten(lists), pc.list_parent_indices(lists)
    return _filled(lines, owners, pc.ascii_trim_whitespace(lines))


def _filled(parts: pa.Array, owners: pa.Array, judged: pa.Array | None = None) -> tuple[pa.Array, np.ndarray]:
    filled = pc.greater(pc.binary_length(parts if judged is None else judged), 0)
    return parts.filter(filled), owners.filter(filled).to_numpy().astype(np.int64)


def number_values(values: np.ndarray | pa.Array) -> np.ndarray:
    """A number for each value, from 0 up; equal values share theirs."""
    encoded = pa.array(values).dictionary_encode() if isinstance(values, np.ndarray) else values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64)
