import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from windward.config import run_dir
from windward.llm.packing import SequenceFiller, pack_documents
from windward.llm.token_files import pack_block, read_tokens, unpack_block, write_tokens
from windward.llm.tokens import TextEncoder

from .corpora import corpus, frame

TEXTS = [t or "" for _, t in corpus()] + [
    "it's we'll  DON'T\r\n\n end", "a\x1cb \x1f c\x85d e", "x² 3½ Ⅷ4 #. ...,a.b,c", "é É. ́",
    "<|endoftext|> in the text", " ", "trailing  ", "word,word. next,",
]


@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def whole(path, texts):
    found = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [np.array(e.ids, "<u4").tobytes() for e in found]


def test_pieces_give_the_ids_of_whole_texts(path):
    assert TextEncoder(path).encode(TEXTS) == whole(path, TEXTS)


def test_block_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([7], [5] * 100, rng.integers(0, 50_000, 4096), [*range(100), 2**32 - 1], rng.integers(0, 2**32, 33)):
        ids = np.array(ids, "<u4")
        assert (unpack_block(b"xy" + pack_block(ids), 2) == ids).all()


def test_token_files(spark, path):
    folder = run_dir(spark, "test-tokens")
    write_tokens(frame(spark, corpus()), folder, path)
    got = sorted(map(tuple, read_tokens(spark, folder).collect()))
    at, end = 0, (1).to_bytes(4, "little")
    for (doc_id, _), ids, row in zip(corpus(), whole(path, [t or "" for _, t in corpus()]), got, strict=True):
        ids += end
        assert (row[0], row[1], row[2], bytes(row[3])) == (doc_id, at, len(ids) // 4, ids)
        at += len(ids) // 4


def test_packing(spark, path):
    pieces = pack_documents(frame(spark, corpus()), path, capacity=256).collect()
    for (doc_id, _), ids in zip(corpus(), whole(path, [t or "" for _, t in corpus()])):
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc_id)
        assert b"".join(i for _, i in own) == ids + (1).to_bytes(4, "little")
    for sequence in {p.sequence_id for p in pieces}:
        parts, end = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence), 0
        for offset, length in parts:
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def packed(lengths, capacity):
    """Sequences of (document, start, length), with the tokens of each document numbered."""
    filler = SequenceFiller(capacity, 0)
    for doc_id, n in enumerate(lengths):
        filler.add(doc_id, np.arange(n, dtype="<u4").tobytes())
    filler.finish()
    sequences, rows = {}, filler.take().to_pylist()
    for row in rows:
        assert (np.frombuffer(row["ids"], "<u4") == np.arange(row["start"], row["start"] + row["length"])).all()
        sequences.setdefault(row["sequence_id"], []).append((row["doc_id"], row["start"], row["length"]))
    return list(sequences.values())


def test_bins_hold_a_fixed_number_of_whole_documents():
    # Class 2 of capacity 12 holds lengths 5 and 6; the third document fills the space and its rest is classed anew.
    assert packed([5, 5, 6, 30], 12) == [
        [(0, 0, 5), (1, 0, 5), (2, 0, 2)], [(3, 0, 12)], [(3, 12, 12)], [(3, 24, 6), (2, 2, 2)], [(2, 4, 2)]
    ]


def test_sequences_have_no_padding_and_few_cuts():
    lengths = np.random.default_rng(3).integers(1, 5000, 2000).tolist() + [1] * 3000 + [2048, 4096]
    sequences = packed(lengths, 2048)
    sizes = [sum(p[2] for p in s) for s in sequences]
    assert sum(sizes) == sum(lengths) and all(n & (n - 1) == 0 and n <= 2048 for n in sizes)
    assert sum(n < 2048 for n in sizes) <= 11
    assert sum(map(len, sequences)) <= len(lengths) + len(sequences)


def test_packing_an_empty_table(spark, path):
    assert pack_documents(frame(spark, []).limit(0), path).count() == 0
