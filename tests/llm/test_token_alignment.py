import random
from collections import Counter

import numpy as np
import pytest

from fieldscope.llm import token_alignment
from fieldscope.llm.token_alignment import TokenAligner, align_tokens, link_statistics, pair_counts, shared_cuts
from fieldscope.llm.word_codec import load_pieces, tokenizer_file

A, B = tokenizer_file(), tokenizer_file("piece_bpe_32k.model")
PARTS = ["the", " ", "  ", "\n", "\n\n", "\t", "Bar", "'s", "é", "😀", "▁", "<|endoftext|>", "<s>", "123", " ",
         "中文字", "\x00", "\x85", "...", "internationalisation", "x" * 20, "\r\n"]


@pytest.fixture(scope="module")
def plain():
    """Both tokenizers as their libraries offer them, and the bytes of their tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    pieces = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
              for k in range(b.get_piece_size())]
    return a, b, load_pieces(A), pieces


def walked(text, plain):
    """Groups and links of a text by walking both token lists byte by byte; nothing for an unfaithful encoding."""
    a_tokenizer, b_tokenizer, a_bytes, b_bytes = plain
    if not text:
        return [], []
    a, b = a_tokenizer.encode(" " + text, add_special_tokens=False).ids, b_tokenizer.encode(text)
    if b"".join(b_bytes[k] for k in b) != (" " + text).encode():
        return [], []
    a_end, b_end = len(a_bytes[a[0]]), len(b_bytes[b[0]])
    groups, links, own_a, own_b, i, j = [], [], [a[0]], [b[0]], 0, 0
    while True:
        links.append((a[i], b[j]))
        if a_end == b_end:
            groups.append((own_a, own_b))
            if i + 1 == len(a):
                return groups, links
            own_a, own_b = [], []
        step_a, step_b = a_end <= b_end, b_end <= a_end
        if step_a:
            i += 1
            own_a.append(a[i])
            a_end += len(a_bytes[a[i]])
        if step_b:
            j += 1
            own_b.append(b[j])
            b_end += len(b_bytes[b[j]])


def test_cuts_equal_common_ends():
    rng = random.Random(1)
    for _ in range(500):
        end = rng.randint(1, 60)
        a, b = (np.array(sorted({*rng.sample(range(1, end + 1), rng.randint(0, end)), end})) for _ in range(2))
        cuts = shared_cuts(a, b, np.array([0, len(a)]))
        assert a[cuts[1:] - 1].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_odd_texts_are_encoded_as_by_the_libraries(plain):
    rng = random.Random(2)
    aligner = TokenAligner(A, B)
    for _ in range(1_500):
        texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(3)]
        found = aligner.align([*texts, None])
        want = [walked(text, plain) for text in texts]
        assert found.a_ids.tolist() == [k for groups, _ in want for a, _ in groups for k in a]
        assert found.b_ids.tolist() == [k for groups, _ in want for _, b in groups for k in b]
        assert np.diff(found.group_texts()).tolist() == [len(groups) for groups, _ in want] + [0]
        a, b = found.links()
        assert Counter(zip(found.a_ids[a].tolist(), found.b_ids[b].tolist())) == Counter(
            link for _, links in want for link in links)


def test_groups_of_documents(docs, rows, plain):
    got = Counter(str([(list(g["a"]), list(g["b"])) for g in r["groups"]]) for r in align_tokens(docs, A, B).collect())
    assert got == Counter(str(walked(text, plain)[0]) for _, text, *_ in rows)


@pytest.mark.parametrize("share", [0, 1 / 2_000, 1])
def test_link_counts_whatever_is_sent_to_all_tasks(docs, rows, plain, monkeypatch, share):
    monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", share)
    found = [walked(text, plain) for _, text, *_ in rows]
    counts = Counter(link for _, links in found for link in {*links})
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    want = Counter((len(groups), len(links), sum(counts[link] == best[link[0]] for link in links),
                    sum(counts[link] for link in links)) for groups, links in found)
    got = link_statistics(docs, A, B).select("n_groups", "n_links", "n_best", "count_sum").collect()
    assert Counter(map(tuple, got)) == want


def test_no_documents(no_docs, spark):
    assert link_statistics(no_docs, A, B).count() == 0
    assert align_tokens(no_docs, A, B).count() == 0
    assert pair_counts(spark.createDataFrame([], "pair long")).count() == 0
