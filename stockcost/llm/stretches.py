"""Encode whole texts by encoding each distinct stretch of text once.

A text is cut before every space that follows a visible character.  Neither of
the supported tokenizers ever forms a token across such a cut, so the tokens of
a text are those of its stretches in a row.  Stretches are mostly words, which
repeat: a run of texts encodes each one once and then only copies numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stockcost.llm.words import text_bytes

_SPACE = 32
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[33:127] = True
_VISIBLE[128:] = True
# Last two bytes of the white-space characters beyond ASCII (and of a few others, which only costs a longer stretch).
_BLANK_LEAD = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_BLANK_TAIL = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct stretches of a run of texts, the number of each stretch in order, and where each text's begin.

    Text i owns the numbers ``first[i]`` to ``first[i + 1]``; null and empty texts own none."""
    data, at = text_bytes(texts)
    begins = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 1:
        visible = _VISIBLE[data[:-1]]
        visible[1:] &= ~(_BLANK_LEAD[data[:-2]] & _BLANK_TAIL[data[1:-1]])
        begins[1:-1] = (data[1:] == _SPACE) & visible
    begins[at] = True
    offsets = np.flatnonzero(begins)
    if not len(data):
        return pa.array([], pa.string()), np.zeros(0, dtype=np.int64), np.zeros(len(at), dtype=np.int64)
    parts = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
    numbered = parts.dictionary_encode()
    return numbered.dictionary, numbered.indices.to_numpy(), np.searchsorted(offsets, at)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all elements of the given ranges, one range after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + lengths, lengths) + np.arange(total)


class Rows(NamedTuple):
    """Rows of numbers: row i holds ``lengths[i]`` of the ``values``, from ``starts[i]`` on."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The numbers of the given rows, one row after another."""
        return self.values[spread(self.starts[rows], self.lengths[rows])]


def encode_each(stretches: pa.Array, encode: Callable[[str], np.ndarray], bytes_of: np.ndarray, together: int = 1 << 20) -> Rows:
    """The tokens of every stretch, from few calls of ``encode``; ``bytes_of`` has the length of every token.

    Stretches that begin with a space and end visibly are encoded as one text, in parts of about
    ``together`` bytes, and told apart by the lengths of their tokens."""
    data, at = text_bytes(stretches)
    begin, end = at[:-1], at[1:]
    tail = data[end - 1]
    plain = (data[begin] == _SPACE) & (tail > _SPACE) & ((tail < 127) | ((tail >= 128) & ~_BLANK_TAIL[tail]))
    joined, alone = np.flatnonzero(plain), np.flatnonzero(~plain)
    size = end - begin
    values, lengths, starts = [], np.zeros(len(stretches), dtype=np.int64), np.zeros(len(stretches), dtype=np.int64)
    count = 0
    cuts = np.searchsorted(np.cumsum(size[joined]), np.arange(together, int(size[joined].sum()) + together, together)) + 1
    for rows in np.split(joined, np.unique(cuts[cuts < len(joined)])):
        if len(rows):
            ids = np.asarray(encode(data[spread(begin[rows], size[rows])].tobytes().decode()), dtype=np.int64)
            ends, wanted = np.cumsum(bytes_of[ids]), np.cumsum(size[rows])
            upto = np.searchsorted(ends, wanted, side="right")
            if len(ids) and ends[-1] == wanted[-1] and (ends[upto - 1] == wanted).all():
                lengths[rows] = np.diff(upto, prepend=0)
                starts[rows] = count + upto - lengths[rows]
                values.append(ids)
                count += len(ids)
            else:  # the tokenizer changed some text, so lengths tell nothing
                alone = np.concatenate([alone, rows])
    for row in alone.tolist():
        ids = np.asarray(encode(data[begin[row] : end[row]].tobytes().decode()), dtype=np.int64)
        starts[row], lengths[row] = count, len(ids)
        values.append(ids)
        count += len(ids)
    return Rows(np.concatenate([np.zeros(0, dtype=np.int64), *values]), starts, lengths)


def encode_texts(texts: pa.Array, encode: Callable[[str], np.ndarray], bytes_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts in a row, and how many each text has."""
    stretches, numbers, first = cut(texts)
    if not len(numbers):
        return numbers, np.diff(first)
    rows = encode_each(stretches, encode, bytes_of)
    ends = np.concatenate([[0], np.cumsum(rows.lengths[numbers])])
    return rows.take(numbers), np.diff(ends[first])
