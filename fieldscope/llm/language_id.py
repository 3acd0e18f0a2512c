"""Language identification by prediction by partial matching (PPM).

Each language is a tree of byte contexts up to three bytes deep, counted from labelled texts.  An unseen byte costs
an escape to the next shorter context (method C, symbols already excluded), down to a uniform choice among bytes.
The counts are frozen after training, so the cost of every byte in every context is known beforehand; a text's
exact code length under a language is a sum of table look-ups, and the shortest code names the language.

Defined results: a null text, a text without a letter, and any text when nothing was learned get ``und`` with
score 0; equal code lengths go to the alphabetically first language.  Repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
PREDICTED = ("lang_pred", "score")
# Labelled documents counted per language, in expectation; the model stops improving long before.
TRAINING_DOCS = 1500
_PAD = b"\n\n\n"


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count every byte with the three bytes before it, per language and batch."""
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.setdefault(lang, []).append(_prepared(text))
        for lang, parts in texts.items():
            grams, counts = np.unique(np.concatenate([_grams(part) for part in parts]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)],
                names=["lang", "gram", "n"])


def _prepared(text: str) -> bytes:
    return _PAD + text.lower().encode()


def _grams(raw: bytes) -> np.ndarray:
    b = np.frombuffer(raw, np.uint8).astype(np.uint32)
    return b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]


def train(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS, lang_col: str = "lang",
          text_col: str = "text", id_col: str = "doc_id") -> pd.DataFrame:
    """Byte counts (lang, gram, n) from about ``docs_per_language`` documents of each language, chosen by hash.

    The result is bounded by the number of documents read, whatever the size of the corpus.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {row["lang"]: row["n"] for row in known.groupBy(F.col(lang_col).alias("lang")).agg(
        F.count("*").alias("n")).collect()}
    if not sizes:
        return pd.DataFrame({"lang": [], "gram": [], "n": []})
    buckets = 1 << 20
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items()
                           for x in (lang, max(1, min(buckets, docs_per_language * buckets // n)))))
    sample = known.where(F.pmod(F.xxhash64(id_col), F.lit(buckets)) < share[F.col(lang_col)])
    return sample.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).mapInArrow(
        _gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()


class _CodeLengths:
    """Bits of every byte after every known context, for all languages at once."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        grams = counts["gram"].to_numpy(np.int64)
        # Bytes that no language has seen share one symbol.
        seen = np.unique(grams & 255)
        self._symbol = np.full(256, len(seen), np.int64)
        self._symbol[seen] = np.arange(len(seen))
        self._n_symbols = len(seen) + 1
        # Known contexts of 1, 2 and 3 bytes, each a row of the table after the row of the empty context.
        contexts = [np.zeros(1, np.int64), *(np.unique(grams >> 8 & (1 << 8 * k) - 1) for k in (1, 2, 3))]
        first_row = np.cumsum([0, *map(len, contexts)])
        parents = [None, np.zeros(len(contexts[1]), np.int64)]
        for k in (2, 3):
            parents.append(first_row[k - 1] + np.searchsorted(contexts[k - 1], contexts[k] & (1 << 8 * (k - 1)) - 1))
        # Pairs of bytes get a number; the row of a context is found from its first byte and the pair after it.
        # A pair never seen stands for its last byte alone.
        n_pairs = len(contexts[2])
        self._pair = np.tile(n_pairs + np.arange(256, dtype=np.int32), 256)
        self._pair[contexts[2]] = np.arange(n_pairs)
        after_byte = np.zeros(256, np.int32)
        after_byte[contexts[1]] = first_row[1] + np.arange(len(contexts[1]))
        self._width = n_pairs + 256
        self._row = np.tile(np.concatenate([first_row[2] + np.arange(n_pairs), after_byte]).astype(np.int32), 256)
        self._row[(contexts[3] >> 16) * self._width + self._pair[contexts[3] & 0xFFFF]] = (
            first_row[3] + np.arange(len(contexts[3])))
        bits = np.empty((first_row[4], self._n_symbols, len(self.languages)), np.float32)
        for place, lang in enumerate(self.languages):
            own = counts["lang"].to_numpy() == lang
            bits[:, :, place] = self._bits_of(grams[own], counts["n"].to_numpy(np.float64)[own],
                                              contexts, first_row, parents)
        self._bits = bits.reshape(-1, len(self.languages))

    def _bits_of(self, grams, n, contexts, first_row, parents) -> np.ndarray:
        unseen_share = np.ones(self._n_symbols)
        unseen_share[-1] = 256 - (self._n_symbols - 1)
        p = np.empty((first_row[4], self._n_symbols))
        for k, known in enumerate(contexts):
            count = np.zeros((len(known), self._n_symbols))
            np.add.at(count, (np.searchsorted(known, grams >> 8 & (1 << 8 * k) - 1), self._symbol[grams & 255]), n)
            shorter = p[parents[k]] if k else (unseen_share / 256)[None, :]
            total, distinct = count.sum(1, keepdims=True), (count > 0).sum(1, keepdims=True)
            # What the longer context has seen cannot follow an escape, so the rest shares the escape's probability.
            rest = np.where(count > 0, 0, shorter)
            left = rest.sum(1, keepdims=True)
            escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1)
            p[first_row[k]:first_row[k + 1]] = (
                count / np.maximum(total + distinct, 1) + escape * rest / np.where(left > 0, left, 1))
        p[:, -1] /= unseen_share[-1]
        return -np.log2(np.maximum(p, 1e-30))

    def of(self, raw: bytes) -> np.ndarray:
        """Code length in bits of a prepared text under each language."""
        total = np.zeros(len(self.languages))
        for start in range(0, len(raw) - 3, 1 << 16):
            b = np.frombuffer(raw, np.uint8, min((1 << 16) + 3, len(raw) - start), start).astype(np.int64)
            row = self._row[b[:-3] * self._width + self._pair[b[1:-2] << 8 | b[2:-1]]]
            total += self._bits[row * self._n_symbols + self._symbol[b[3:]]].sum(0, dtype=np.float64)
        return total


def _predict_batches(model, text_at: int, kept: list[int]):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _CodeLengths(model.value) if len(model.value) else None
        for batch in batches:
            found = [_predict(lengths, text.as_py()) for text in batch.column(text_at)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in kept), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())],
                names=[*(batch.schema.names[k] for k in kept), *PREDICTED])
    return predict


def _predict(lengths: _CodeLengths | None, text: str | None) -> tuple[str, float]:
    if lengths is None or text is None or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    bits = lengths.of(_prepared(text))
    best = int(bits.argmin())
    return lengths.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def predict_language(docs: DataFrame, counts: pd.DataFrame, keep: tuple[str, ...] = ("doc_id",),
                     text_col: str = "text") -> DataFrame:
    """The kept columns with ``lang_pred`` and ``score``, the share of the best language among all code lengths.

    Kept columns of these two names are replaced.
    """
    # The counts come from a bounded sample, so they can be sent to every executor.
    model = docs.sparkSession.sparkContext.broadcast(counts)
    kept = [name for name in keep if name not in PREDICTED]
    chosen = docs.select(*kept, *([] if text_col in kept else [text_col]))
    schema = T.StructType([*(chosen.schema[name] for name in kept), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    run = _predict_batches(model, chosen.columns.index(text_col), list(range(len(kept))))
    return chosen.mapInArrow(run, schema)
