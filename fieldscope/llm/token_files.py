"""Token ids of a corpus as Arrow files of equal-length sequences.

Documents are tokenized in ascending id order, each closed by an end id, and packed back to back into sequences of
``seq_len`` ids.  Every range of documents becomes one Arrow IPC file whose batches hold two fixed-size-list
columns, ``ids`` and ``mask`` (false: padding after the file's last document).  All batches but a file's last have the
same number of rows, so :class:`TokenSequences` reaches any sequence through the memory map without copying.
Beside it lies a small file with the document ids and lengths, and the folder's ``manifest`` table names the files
that count: files of a lost or repeated task are never listed.

Defined results: a null or empty text is just its end id; rows with equal or null document ids are all written, in
order of their text's hash, null ids first; an empty table gives an empty manifest.  Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldscope.llm.word_codec import WordTable, load_pieces

SEQ_LEN = 2048
BATCH_ROWS = 256
# Documents tokenized at once; bounds the memory of a task together with the length of its longest text.
DOCS_AT_ONCE = 1000

# What Arrow calls file systems that Hadoop knows by another name.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

MANIFEST = "part int, path string, n_docs long, n_tokens long, n_sequences long"


def arrow_address(spark: SparkSession, folder: str) -> str:
    """A folder's full address for Arrow.

    A path without a scheme is one of Spark's default file system, which Arrow would take for the executor's own disk.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    scheme, _, rest = store.makeQualified(path).toUri().toString().partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


class _SequenceWriter:
    """Packs ids into fixed-size-list batches of one Arrow file."""

    def __init__(self, sink, id_type: np.dtype, seq_len: int, pad_id: int):
        self._type, self._len, self._pad = id_type, seq_len, pad_id
        of = pa.list_(pa.from_numpy_dtype(id_type), seq_len)
        self._schema = pa.schema([("ids", of), ("mask", pa.list_(pa.bool_(), seq_len))])
        self._file = pa.ipc.new_file(sink, self._schema)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0
        self.n_sequences = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids.astype(self._type))
        self._n_waiting += len(ids)
        full = BATCH_ROWS * self._len
        if self._n_waiting >= full:
            ids = np.concatenate(self._waiting)
            whole = len(ids) - len(ids) % full
            for start in range(0, whole, full):
                self._write(ids[start:start + full], full)
            self._waiting, self._n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        mask = np.arange(len(ids)) < n_real
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._len) for x in (ids, mask)]
        self._file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self._schema))
        self.n_sequences += len(ids) // self._len

    def close(self) -> None:
        if self._n_waiting:
            ids = np.concatenate(self._waiting)
            padded = np.full(-(-len(ids) // self._len) * self._len, self._pad, self._type)
            padded[:len(ids)] = ids
            self._write(padded, len(ids))
        self._file.close()


def _write_part(tokenizer_path: str, folder: str, end_id: int, seq_len: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        table = WordTable(tokenizer_path)
        id_type = np.dtype("<u2") if len(load_pieces(tokenizer_path)) <= 1 << 16 else np.dtype("<u4")
        path = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        own = f"{root}/{path.rpartition('/')[2]}"
        end = np.array([end_id], "<u4").tobytes()
        out, docs_out, n_docs, n_tokens = None, None, 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(start, DOCS_AT_ONCE)
                if out is None:
                    store.create_dir(root, recursive=True)
                    sink, docs_sink = store.open_output_stream(own), store.open_output_stream(f"{own}.docs")
                    out = _SequenceWriter(sink, id_type, seq_len, end_id)
                    docs_schema = pa.schema([("doc", part.schema.field(0).type), ("n_tokens", pa.int64())])
                    docs_out = pa.ipc.new_stream(docs_sink, docs_schema)
                encoded = [ids + end for ids in table.encode(part.column(1).to_pylist())]
                lengths = [len(ids) // 4 for ids in encoded]
                out.add(np.frombuffer(b"".join(encoded), "<u4"))
                docs_out.write_batch(pa.record_batch([part.column(0), pa.array(lengths, pa.int64())],
                                                     schema=docs_schema))
                n_docs += part.num_rows
                n_tokens += sum(lengths)
        if out is not None:
            for closing in (out, sink, docs_out, docs_sink):
                closing.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([task.partitionId()], pa.int32()), "path": [path], "n_docs": [n_docs],
                "n_tokens": [n_tokens], "n_sequences": [out.n_sequences]})
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, seq_len: int = SEQ_LEN,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the corpus under ``folder`` (new, and shared by all executors); return its manifest."""
    chosen = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    # The hash splits a hot id over several files and orders its rows.
    order = ["doc", F.xxhash64("text")]
    parts = chosen.repartitionByRange(*order).sortWithinPartitions(*order)
    files = arrow_address(docs.sparkSession, f"{folder}/sequences")
    parts.mapInArrow(_write_part(tokenizer_path, files, end_id, seq_len), MANIFEST).write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a stored corpus in order, each with the number of ids before it (``start``)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read_part(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in files for row in batch.to_pylist()):
        store, path = fs.FileSystem.from_uri(row["path"])
        start = row["start"]
        with store.open_input_file(path) as tokens, store.open_input_file(f"{path}.docs") as documents:
            sequences = pa.ipc.open_file(tokens)
            ids, next_batch = np.empty(0, "<u4"), 0
            for docs in pa.ipc.open_stream(documents):
                starts, sums = [], []
                for length in docs.column(1).to_pylist():
                    crc, missing = 0, length
                    while missing:
                        if not len(ids):
                            batch = sequences.get_batch(next_batch)
                            ids, next_batch = batch.column(0).flatten().to_numpy().astype("<u4"), next_batch + 1
                        crc = zlib.crc32(ids[:missing].tobytes(), crc)
                        missing, ids = missing - len(ids[:missing]), ids[missing:]
                    starts.append(start)
                    sums.append(crc)
                    start += length
                yield pa.RecordBatch.from_arrays(
                    [docs.column(0), pa.array(starts, pa.int64()), docs.column(1), pa.array(sums, pa.int64())],
                    names=["doc", "start", "n_tokens", "ids_crc32"])


def token_checksums(manifest: DataFrame, id_type: str = "long", id_col: str = "doc_id") -> DataFrame:
    """Read the files back: per document the ids before it, its number of ids and their CRC-32."""
    n_files = max(1, manifest.count())
    return manifest.select("part", "path", "start").repartitionByRange(n_files, "part").mapInArrow(
        _read_part, f"doc {id_type}, start long, n_tokens long, ids_crc32 long").withColumnRenamed("doc", id_col)


class TokenSequences:
    """Random access to the sequences of one file; arrays are views of the mapped file, not copies."""

    def __init__(self, path: str):
        self._file = pa.ipc.open_file(pa.memory_map(fs.FileSystem.from_uri(path)[1]))
        last = self._file.num_record_batches - 1
        self._len = last * BATCH_ROWS + self._file.get_batch(last).num_rows

    def __len__(self) -> int:
        return self._len

    def __getitem__(self, k: int) -> tuple[np.ndarray, pa.Array]:
        """The ids (NumPy view) and mask (Arrow view) of sequence ``k``."""
        if not 0 <= k < self._len:
            raise IndexError(k)
        batch = self._file.get_batch(k // BATCH_ROWS)
        ids, mask = (batch.column(c)[k % BATCH_ROWS].values for c in (0, 1))
        return ids.to_numpy(zero_copy_only=True), mask
