"""Token counts of whole texts under a SentencePiece BPE vocabulary.

Most words of a text are in the vocabulary as they stand. Which of its entries
encode, alone, as one token is proved once before the job; a word found there
counts one without running any merges. Only the other words are merged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import text_slices

_MARK = "▁"  # stands for a space inside the vocabulary
_PRE_TOKEN = re.compile(r"(?: +|\n)[^ \n]*")


def whole_tokens(model: bytes) -> frozenset[str]:
    """Pre-tokens (leading spaces and what follows) that the model encodes as exactly one token.

    Raises ``ValueError`` for a model whose merges may cross from a word into
    the spaces or line breaks after it, as its words could not be counted one by one.
    """
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [encoder.id_to_piece(i).replace(_MARK, " ") for i in range(encoder.get_piece_size())]
    inside = [piece.lstrip(" ") for piece in pieces]
    if any(" " in piece or "\n" in piece for piece in inside) or encoder.encode(" ", out_type=str) != [_MARK * 2]:
        raise ValueError("the model's tokens may span words; count its texts as a whole")
    starting = [piece for piece in pieces if piece.startswith(" ") and piece != " "]
    encoded = encoder.encode([piece[1:] for piece in starting], num_threads=1)
    return frozenset(piece for piece, ids in zip(starting, encoded, strict=True) if len(ids) == 1)


def _count_new(pre_tokens: set[str], encode: Callable[..., list[list[int]]]) -> dict[str, int]:
    """Merge pre-tokens and count their tokens.

    The encoder puts one space before every text itself. Before a line break
    that space stays a token of its own, which isn't part of the pre-token.
    """
    order = list(pre_tokens)
    encoded = encode([text[1:] if text[0] == " " else text for text in order], num_threads=1)
    return {
        text: len(ids) - (text[0] == "\n") if text != " " else 1 for text, ids in zip(order, encoded, strict=True)
    }


def count_tokens(
    docs: DataFrame,
    model: bytes,
    max_tokens: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    cache_size: int = 400_000,
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Counts equal the length of the library's own encoding of the whole text,
    without begin or end tokens. A null or empty text has no bytes and no
    tokens. Repeated rows are counted each. ``model`` holds the bytes of the
    model file; ``cache_size`` bounds the merged words a task remembers.
    """
    whole = whole_tokens(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        known = dict.fromkeys(whole, 1)
        for batch in batches:
            for part in text_slices(batch, "text"):
                split = [
                    _PRE_TOKEN.findall(" " + text.replace(_MARK, " ")) if text else []
                    for text in part["text"].to_pylist()
                ]
                if len(known) > cache_size:
                    known = dict.fromkeys(whole, 1)
                known |= _count_new(set().union(*split) - known.keys(), encode)
                totals = [sum(map(known.__getitem__, pre_tokens)) for pre_tokens in split]
                n_bytes = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
                yield pa.record_batch(
                    [part["doc_id"], n_bytes, pa.array(totals, pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > max_tokens
    )
