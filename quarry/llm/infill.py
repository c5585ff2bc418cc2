"""Turn texts into fill-in-the-middle examples.

A text is cut into units, a run of ASCII letters or any other single character,
and its middle part moves to the end, behind markers, so that a model learns to
fill a gap from both sides.

Units are found for a whole batch of texts at once, eight bytes at a time: the
UTF-8 bytes are read as 64-bit words and arithmetic on a word marks each byte
that ends a unit. Counting the marks per word and searching their running total
finds the word in which the n-th unit ends, and the same counts within that word
the byte. No Python code runs per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_EACH = 0x0101010101010101  # one in every byte of a word
_TOP = np.uint64(0x80 * _EACH)


def _letters(words: np.ndarray) -> np.ndarray:
    """The top bit of each byte that is an ASCII letter."""
    low = (words & ~_TOP) | np.uint64(0x20 * _EACH)
    from_a, past_z = low + np.uint64((0x80 - ord("a")) * _EACH), low + np.uint64((0x7F - ord("z")) * _EACH)
    return from_a & ~past_z & ~words & _TOP


def _inner(words: np.ndarray) -> np.ndarray:
    """The top bit of each byte that continues a character."""
    return words & ~(words << np.uint64(1)) & _TOP


def _next(marks: np.ndarray) -> np.ndarray:
    """For every byte, the mark of the byte after it."""
    out = marks >> np.uint64(8)
    out[:-1] |= marks[1:] << np.uint64(56)
    return out


class Marks:
    """Marked bytes of a buffer, counted per word."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.zeros(len(marks) + 1, dtype=np.int64)
        np.cumsum(np.bitwise_count(marks), out=self.before[1:])

    def count(self, end: np.ndarray) -> np.ndarray:
        """Marks in the bytes before each position."""
        word, byte = end >> 3, (end & 7).astype(np.uint64)
        below = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def find(self, number: np.ndarray) -> np.ndarray:
        """The position after the byte that holds each mark, numbered from 1."""
        word = np.searchsorted(self.before, number, side="left") - 1
        # The product holds, in every byte, the number of marks up to that byte.
        running = (self.marks[word] >> np.uint64(7)) * np.uint64(_EACH)
        left = (number - self.before[word]).astype(np.uint8)
        return word * 8 + (running.view(np.uint8).reshape(-1, 8) < left[:, None]).sum(axis=1) + 1


def mark_units(buffer: bytes, bounds: np.ndarray) -> tuple[Marks, Marks]:
    """Bytes that end a unit and bytes that start a character, for texts lying between ``bounds``."""
    padded = np.zeros(len(buffer) // 8 + 1, dtype="<u8")
    padded.view(np.uint8)[: len(buffer)] = np.frombuffer(buffer, dtype=np.uint8)
    letters, inner = _letters(padded), _inner(padded)
    ends = (letters & ~_next(letters)) | (~letters & ~_next(inner) & _TOP)
    ends.view(np.uint8)[bounds[1:][np.diff(bounds) > 0] - 1] |= 0x80
    return Marks(ends), Marks(~inner & _TOP)


def _example(text: bytes, form: str, first: int, second: int) -> bytes:
    if form == "plain":
        return text
    before, middle, after = text[:first], text[first:second], text[second:]
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    return p + before + s + after + m + middle if form == "psm" else s + after + p + before + m + middle


def _arrange(part: pa.RecordBatch, plain_percent: int, suffix_first_percent: int) -> pa.RecordBatch:
    texts = [text or b"" for text in part["text"].cast(pa.binary()).to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts], dtype=np.int64)])
    units, characters = mark_units(b"".join(texts), bounds)
    done = units.count(bounds)
    n_units = np.diff(done)
    draws = [part[name].to_numpy() for name in ("h1", "h2", "h3", "h4")]
    cuts = np.sort([draws[0] % (n_units + 1), draws[1] % (n_units + 1)], axis=0)
    at = np.tile(bounds[:-1], (2, 1))
    at[cuts > 0] = units.find((cuts + done[:-1])[cuts > 0])
    n_before, n_upto = (characters.count(end) - characters.count(bounds[:-1]) for end in at)
    whole = (n_units == 0) | (draws[2] % 100 >= 100 - plain_percent)
    whole |= [any(marker.encode() in text for marker in (PREFIX, SUFFIX, MIDDLE)) for text in texts]
    form = np.where(whole, "plain", np.where(draws[3] % 100 < suffix_first_percent, "spm", "psm"))
    first, second = at - bounds[:-1]
    output = [_example(*row) for row in zip(texts, form, first, second, strict=True)]
    return pa.record_batch(
        [
            part["doc_id"], pa.array(n_units), pa.array(form.tolist(), pa.string()),
            pa.array(n_before, mask=whole), pa.array(n_upto - n_before, mask=whole),
            pa.array(output, pa.binary()).cast(pa.string()),
        ],
        names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def fill_in_middle(
    docs: DataFrame,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``n`` counts the text's units. ``form`` says how ``output`` is arranged: the
    prefix first (``psm``), the suffix first (``spm``) or the text as it is
    (``plain``, with null part lengths). Cuts and forms are drawn from a hash of
    ``seed`` and the id, so reruns and repeated rows give the same. Null and
    empty texts, and texts that hold a marker themselves, stay plain; a null
    text gives an empty output. Null ids draw as the empty id.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield _arrange(part, plain_percent, suffix_first_percent)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *draws)
    return rows.mapInArrow(
        arrange,
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n long, form string, "
        "prefix_chars long, middle_chars long, output string",
    )


def restore_text(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.substr(output, F.lit(len(PREFIX) + 1))

    def between(column: Column, marker: str, number: int) -> Column:
        return F.split_part(column, F.lit(marker), F.lit(number))

    middle = between(parts, MIDDLE, 2)
    prefix_first = F.concat(between(parts, SUFFIX, 1), middle, between(between(parts, SUFFIX, 2), MIDDLE, 1))
    suffix_first = F.concat(between(between(parts, PREFIX, 2), MIDDLE, 1), middle, between(parts, PREFIX, 1))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)
