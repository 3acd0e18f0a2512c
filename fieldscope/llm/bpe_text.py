"""Byte-level BPE encoding and decoding of a corpus.

Texts are cut into words, each distinct word of a worker's share is encoded once, and the ids come back by the
position of the word; decoding joins ids with their pieces (see :mod:`fieldscope.llm.word_codec`).  Each task has a
word table of bounded size: nothing is shuffled.

Defined results: a null text is encoded as an empty one; repeated rows are encoded one by one; an empty table gives
no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.batches import in_parts
from fieldscope.llm.word_codec import WordTable, load_pieces

# The words of these documents are held at once, which takes about ten times the memory of their texts.
DOCS_AT_ONCE = 200


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id and ``ids``, the token ids of the whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(tokenizer_path)
        for part in in_parts(batches, DOCS_AT_ONCE):
            encoded = table.encode(part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), _id_lists(encoded)], names=["doc", "ids"])
    return _renamed(docs, run, "ids array<int>", id_col, text_col)


def _id_lists(encoded: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def decode(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Per row its id and ``text``, special tokens included; bytes that are no UTF-8 become U+FFFD."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _piece_table(tokenizer_path)[0]
        for part in in_parts(batches, DOCS_AT_ONCE):
            texts = [b"".join(map(pieces.__getitem__, ids or ())).decode(errors="replace")
                     for ids in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["doc", "text"])
    return _renamed(encoded, run, "text string", id_col, ids_col)


def _renamed(table: DataFrame, run, made: str, id_col: str, value_col: str) -> DataFrame:
    kind = table.schema[id_col].dataType.simpleString()
    return table.select(F.col(id_col).alias("doc"), F.col(value_col).alias("value")).mapInArrow(
        run, f"doc {kind}, {made}").withColumnRenamed("doc", id_col)


@lru_cache(maxsize=2)
def _piece_table(path: str) -> tuple[list[bytes], list[bytes]]:
    """Per id its piece, and its number in decimal digits followed by a comma."""
    pieces = load_pieces(path)
    return pieces, [b"%d," % number for number in range(len(pieces))]


def round_trip_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per row its id, ``ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The first digest is taken over the decimal ids joined by commas, the second over the text decoded from the ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, digits = _piece_table(tokenizer_path)
        table = WordTable(tokenizer_path)
        for part in in_parts(batches, DOCS_AT_ONCE):
            rows = []
            encoded = table.encode(part.column(1).to_pylist())
            for raw in encoded:
                ids = np.frombuffer(raw, "<u4").tolist()
                decoded = b"".join(map(pieces.__getitem__, ids)).decode(errors="replace").encode()
                rows.append((len(ids), hashlib.sha256(b"".join(map(digits.__getitem__, ids))[:-1]).hexdigest(),
                             hashlib.sha256(decoded).hexdigest()))
            lengths, ids_digests, text_digests = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), _id_lists(encoded), pa.array(lengths, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())], names=["doc", "ids", "n_tokens", "ids_sha256", "decoded_sha256"])
    return _renamed(docs, run, "ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string", id_col, text_col)
