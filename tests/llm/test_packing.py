import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from decanter.llm.packing import END, Limits, pack, word_tokenizer


def check(docs, pieces, tokens=4096, segments=1024):
    """Every id of every document lies in one piece, and sequences have no gaps."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {doc: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [END], "<u4") for doc, text in docs}
    at = dict.fromkeys(want, 0)
    for p in sorted(pieces, key=lambda p: (str(p.doc_id), p.start)):
        ids = want[p.doc_id]
        assert p.start == at[p.doc_id] and p.doc_tokens == len(ids)
        assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
        at[p.doc_id] += p.length
    assert at == {doc: len(ids) for doc, ids in want.items()}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    padding = 0
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= tokens and len(own) <= segments
        padding += 0 if end & (end - 1) == 0 else tokens - end
    return padding / max(1, sum(map(len, want.values())))


def test_every_id_is_packed_once(documents, corpus):
    rows = [(1, None), (2, ""), (3, "It's  DON'T <|endoftext|> <|ENDOFTEXT|> a.b,c!! 3.14 ... x"), (4, "word " * 30_000),
            (5, "Ünï códe 漢字かな ​ é ǅ İstanbul ﬁ"), (6, "a-b_c d'l'm ''s $5% #x @y"), (7, "\x00 \x1c a\x85b")]
    rows += [(10 + i, "few words here" + " more" * (i % 7)) for i in range(300)]
    assert check(rows, pack(documents(rows).coalesce(1), word_tokenizer()).collect()) < 0.01
    assert check(corpus[0], pack(corpus[1], word_tokenizer()).collect()) < 0.01


def test_all_three_limits_hold(documents):
    rows = [(i, "some words of text " * (i % 9 + 1)) for i in range(200)]
    docs = documents(rows).withColumn("loss", F.lit(0.5))
    pieces = pack(docs, word_tokenizer(), Limits(tokens=256, segments=5, loss=100), loss="loss", with_ids=True).collect()
    check(rows, pieces, 256, 5)
    loss = {}
    for p in pieces:
        loss[p.sequence_id] = loss.get(p.sequence_id, 0) + p.length / 2
        assert zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
    assert max(loss.values()) <= 100
    assert pack(documents([]), word_tokenizer()).count() == 0
