import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from fieldscope.llm import bpe_text, token_files, word_codec


@pytest.fixture(scope="module")
def path():
    return word_codec.tokenizer_file()


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_table_encodes_like_the_tokenizer(path, tokenizer):
    rng = random.Random(3)
    parts = [" ", " ", "\n", "\t", "a", "Bc", "1", ".", ",", "'s", "<|endoftext|>", "é", "\x1c", "\0", "😀", " ", "²"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]
    got = word_codec.WordTable(path).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [ids_of(tokenizer, t) for t in texts]


def test_round_trip(docs, rows, path, tokenizer):
    encoded = bpe_text.encode(docs, path)
    assert Counter((r[0], tuple(r[1])) for r in encoded.collect()) == Counter(
        (r[0], tuple(ids_of(tokenizer, r[1]))) for r in rows)
    assert Counter(map(tuple, bpe_text.decode(encoded, path).collect())) == Counter((r[0], r[1] or "") for r in rows)


def test_digests(docs, rows, path, tokenizer):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = Counter((r[0], len(ids := ids_of(tokenizer, r[1])), sha(",".join(map(str, ids))), sha(r[1] or ""))
                   for r in rows)
    assert Counter(map(tuple, bpe_text.round_trip_digests(docs, path).drop("ids").collect())) == want


def test_bytes_that_are_no_utf8_decode_like_the_tokenizer(spark, path, tokenizer):
    ids = [ids_of(tokenizer, "é")[0], 220, 127, 128, 50256, 1]
    frame = spark.createDataFrame([(1, ids), (2, None)], "doc_id long, ids array<int>")
    got = {r["doc_id"]: r["text"] for r in bpe_text.decode(frame, path).collect()}
    assert got == {1: tokenizer.decode(ids, skip_special_tokens=False), 2: ""}


def test_token_files_hold_all_ids_in_order(docs, rows, path, tokenizer, tmp_path):
    manifest = token_files.write_token_files(docs, f"file://{tmp_path}/store", path, end_id=2, seq_len=64)
    got = sorted(map(tuple, token_files.token_checksums(manifest).collect()), key=lambda r: r[1])
    assert [r[0] for r in got] == sorted((r[0] for r in rows), key=lambda k: -1 if k is None else k)
    want = Counter()
    for row in rows:
        ids = np.array([*ids_of(tokenizer, row[1]), 2], "<u4")
        want[row[0], len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((r[0], r[2], r[3]) for r in got) == want
    assert [r[1] for r in got] == [0, *np.cumsum([r[2] for r in got])[:-1]]


def test_sequences_are_views_of_the_file(docs, path, tmp_path):
    manifest = token_files.write_token_files(docs, f"file://{tmp_path}/store", path, end_id=2, seq_len=16)
    for file in manifest.collect():
        sequences = token_files.TokenSequences(file["path"])
        assert len(sequences) == file["n_sequences"]
        ids, mask = sequences[len(sequences) - 1]
        assert len(ids) == len(mask) == 16 and not ids.flags.owndata
        assert sum(sum(sequences[k][1].to_pylist()) for k in range(len(sequences))) == file["n_tokens"]


def test_empty_tables(no_docs, path, tmp_path):
    assert bpe_text.round_trip_digests(no_docs, path).count() == 0
    manifest = token_files.write_token_files(no_docs, f"file://{tmp_path}/store", path, end_id=2)
    assert token_files.token_checksums(manifest).count() == 0


def test_folders_without_a_scheme_get_that_of_sparks_file_system(spark, tmp_path):
    address = token_files.arrow_address(spark, f"{tmp_path}/a b")
    assert address.startswith("file:")
    assert fs.FileSystem.from_uri(address)[1] == f"{tmp_path}/a b"
