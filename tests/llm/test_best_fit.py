import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from windward.llm.best_fit import best_fit, pack_best_fit

from .corpora import corpus, frame


@pytest.mark.parametrize("limits, more", [((100, 100, 10_000), 1.01), ((100, 4, 10_000), 1.3), ((100, 6, 4_000), 1.3)])
def test_no_limit_is_broken_and_little_room_is_left(limits, more):
    lengths = np.random.default_rng(3).integers(1, 101, 3_000) // np.array([1, 2, 8] * 1_000) + 1
    lengths = np.minimum(lengths, 100)
    placed = best_fit(lengths, limits, (1.0, 1.0, 1.0))
    costs = np.stack([lengths, np.ones_like(lengths), lengths**2])
    used = np.stack([np.bincount(placed, weights=c) for c in costs])
    alone = used[1] == 1
    assert ((used <= np.array(limits)[:, None]).all(axis=0) | alone).all()
    fewest = max(-(-int(np.minimum(c, limit).sum()) // limit) for c, limit in zip(costs, limits))
    assert fewest <= placed.max() + 1 <= more * fewest


def test_pieces_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = corpus() + [(90, "many words " * 40_000), (None, "no id"), (91, "twice"), (91, "twice")]
    places, pieces = pack_best_fit(frame(spark, rows), path, capacity=256)
    got = places.join(pieces.select("row", "ids"), "row").collect()
    known = Tokenizer.from_file(path)
    want = sorted(np.array([*known.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for _, t in rows)
    docs, sequences = {}, {}
    for r in sorted(got, key=lambda r: (r.doc_id is None, r.doc_id, r.row)):
        assert len(r.ids) == 4 * r.length and crc32(r.ids) == r.ids_crc32 and (r.length == 256 or r.piece == 0)
        ids = docs.setdefault(r.row - r.piece, [])
        assert sum(map(len, ids)) == 4 * r.start and len(ids) == r.piece
        ids.append(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(map(b"".join, docs.values())) == want
    for found in sequences.values():
        found = sorted(found)
        assert [at for at, _ in found] == [sum(n for _, n in found[:k]) for k in range(len(found))]
        assert sum(n for _, n in found) <= 256
    assert len(sequences) <= -(-sum(r.length for r in got) // 256) + 2


def test_empty_table(spark):
    places, _ = pack_best_fit(frame(spark, []).limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert places.count() == 0
