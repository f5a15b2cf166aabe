"""Pack tokenised examples into training sequences of a fixed length.

Vector bin packing: an example takes tokens, one segment, and loss-bearing tokens of
a sequence, and none of the three limits may be passed.  A sequence takes, again and
again, the waiting example whose demands have the largest dot product with what it
still has free.  A gap that no example fits is filled with the start of one, whose
rest waits on.  What is left at the end of a partition is cut to powers of two, which
need no padding.

Every partition packs the rows that it reads: texts are never exchanged, and at most
WAITING examples are held at a time.  Defined results: a null or empty text is the
end token alone; rows that repeat a document are packed each; an empty table gives no
rows; other columns play no part.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from decanter.llm.shared import table

#: Limits of a sequence: tokens, segments, loss-bearing tokens.
TOKENS, SEGMENTS, LOSS_TOKENS = 4096, 1024, 4096
END = 2
#: Examples from which a task chooses.
WAITING = 4096
#: Words whose ids a task keeps.
KNOWN = 1_000_000
#: A stretch that ends in a letter or digit, and punctuation that the tokenizer parts from it.
WORD_AND_REST = r"(?s)^(?P<word>.*[\pL\pN])(?P<rest>[.,;:!?*%#$&]*)$"


@dataclass(frozen=True)
class Limits:
    tokens: int = TOKENS
    segments: int = SEGMENTS
    loss: int = LOSS_TOKENS


def _gather(pool: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of pool that codes name, one after the other, and where each ends."""
    begins = np.concatenate([[0], ends[:-1]])
    sizes = (ends - begins)[codes]
    new_ends = np.cumsum(sizes)
    return pool[np.arange(sizes.sum()) + np.repeat(begins[codes] - new_ends + sizes, sizes)], new_ends


class Ids:
    """Token ids as little-endian bytes.

    The tokenizer drops white space and never joins what stands on both sides of it,
    nor a letter and the punctuation after it.  So only new words are encoded; their
    ids are kept and put together for each text.
    """

    def __init__(self, tokenizer: str, end: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.words: dict[str, bytes] = {"": b""}
        self.end = np.array([end], "<u4").tobytes()

    def of(self, texts: pa.Array) -> list[bytes]:
        cut = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        parts = cut.flatten().dictionary_encode()
        halves = pc.extract_regex(parts.dictionary, WORD_AND_REST)
        word = pc.coalesce(pc.struct_field(halves, "word"), parts.dictionary)
        # The names of special tokens are case-sensitive.
        word = pc.if_else(pc.match_substring(word, "<|"), word, pc.ascii_lower(word)).dictionary_encode()
        rest = pc.fill_null(pc.struct_field(halves, "rest"), "").dictionary_encode()
        found = self._ids(word.dictionary.to_pylist() + rest.dictionary.to_pylist())
        pool, ends = np.frombuffer(b"".join(found), "<u4"), np.cumsum([len(x) // 4 for x in found])
        both = np.stack([word.indices.to_numpy(), rest.indices.to_numpy() + len(word.dictionary)], 1)
        pool, ends = _gather(pool, ends, both.ravel())
        ids, ends = _gather(pool, ends[1::2], parts.indices.to_numpy())
        bounds = np.concatenate([[0], ends])[cut.offsets.to_numpy()].tolist()
        return [ids[a:b].tobytes() + self.end for a, b in pairwise(bounds)]

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.words) > KNOWN:
            self.words = {"": b""}
        self._learn([word for word in dict.fromkeys(words) if word not in self.words])
        return [self.words[word] for word in words]

    def _learn(self, words: list[str]) -> None:
        """Encode many words as one text and cut its ids where the words begin."""
        for at in range(0, len(words), 1000):
            some = words[at : at + 1000]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            starts = np.cumsum([0] + [len(word) + 1 for word in some])
            ids = np.array(found.ids, "<u4").tobytes()
            places = np.array([start for start, _ in found.offsets], "int64")
            cuts = (4 * np.searchsorted(places, starts)).tolist()
            self.words.update(zip(some, (ids[a:b] for a, b in pairwise(cuts)), strict=True))


class Packer:
    """Waiting examples and the sequences made of them.

    A piece is (example, start, length, sequence, offset).  loss is an example's
    share of loss-bearing tokens.
    """

    def __init__(self, limits: Limits, first: int = 0) -> None:
        self.limits, self.next = limits, first
        self.waiting: list[tuple[object, int]] = []  # example, start of its rest
        self.rest = np.zeros((0, 3))  # tokens, segments and loss tokens of each

    def add(self, examples: list[tuple[object, int, float]]) -> None:
        self.waiting += [(example, 0) for example, _, _ in examples]
        self.rest = np.concatenate([self.rest, np.array([(n, 1, n * loss) for _, n, loss in examples]).reshape(-1, 3)])

    def sequences(self, keep: int) -> Iterator[tuple[object, int, int, int, int]]:
        """Full sequences while more than keep examples wait."""
        while len(self.waiting) > keep:
            yield from self._fill(self.limits.tokens)

    def last(self) -> Iterator[tuple[object, int, int, int, int]]:
        """What still waits: full sequences, then ever smaller powers of two."""
        while self.waiting:
            left = int(self.rest[:, 0].sum())
            size = self.limits.tokens
            yield from self._fill(size if left >= size else 1 << (left.bit_length() - 1))

    def _fill(self, tokens: int) -> Iterator[tuple[object, int, int, int, int]]:
        limit = np.array([tokens, self.limits.segments, self.limits.loss], float)
        free, offset, gone = limit.copy(), 0, []
        here = np.ones(len(self.waiting), bool)
        while free.min() >= 1 and here.any():
            scores = np.where(here, (self.rest / limit) @ (free / limit), -1.0)
            fits = (self.rest <= free + 1e-9).all(axis=1)
            i = int(np.argmax(np.where(fits, scores, -1.0))) if (fits & here).any() else int(np.argmax(scores))
            example, start = self.waiting[i]
            size, _, loss = self.rest[i]
            length = int(size)
            if not fits[i]:
                length = int(min(size, free[0], free[2] * size / loss if loss else size))
                if not length:
                    break
            yield example, start, length, self.next, offset
            taken = np.array([length, 1, loss * length / size])
            free, offset = free - taken, offset + length
            if length == size:
                here[i] = False
                gone.append(i)
            else:
                self.waiting[i] = (example, start + length)
                self.rest[i] = size - length, 1, loss - taken[2]
        if gone:
            self.waiting = [x for x, stays in zip(self.waiting, here, strict=True) if stays]
            self.rest = self.rest[here]
        self.next += 1


def pack(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), identity: str = "doc_id", text: str = "text",
         loss: str | None = None, with_ids: bool = False, end: int = END) -> DataFrame:
    """One row for each piece: which ids of which document stand where in which sequence.

    tokenizer is the JSON of a tokenizer; loss names a column with the share of tokens
    that bear loss (null and none given: all).  with_ids adds the ids themselves.
    """
    from pyspark.sql import functions as F

    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # a vocabulary: some MB at any size of docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = Ids(shared.value, end)
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for at in range(0, len(batch), WAITING):
                part = batch.slice(at, WAITING)
                keys, shares = part["doc_id"].to_pylist(), part["loss"].to_pylist()
                packer.add([((key, x), len(x) // 4, share) for key, x, share in zip(keys, ids.of(part["text"]), shares)])
                yield rows(packer.sequences(WAITING))
        yield rows(packer.last())

    def rows(pieces) -> pa.RecordBatch:
        pieces = list(pieces)
        parts = [x[4 * start : 4 * (start + n)] for (_, x), start, n, _, _ in pieces]
        out = [(key, start, n, zlib.crc32(part), len(x) // 4, sequence, offset)
               for ((key, x), start, n, sequence, offset), part in zip(pieces, parts)]
        arrays = [pa.array(x, kind) for x, kind in zip(zip(*out) if out else [[]] * 7, kinds)]
        if with_ids:
            ends = np.cumsum([0, *(len(part) // 4 for part in parts)])
            arrays.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4"))))
        return pa.RecordBatch.from_arrays(arrays, names)

    names = "doc_id start length ids_crc32 doc_tokens sequence_id offset".split() + ["ids"] * with_ids
    key_kind = {"int": pa.int32(), "bigint": pa.int64()}.get(dict(docs.dtypes)[identity], pa.string())
    kinds = [key_kind, *[pa.int64()] * 6]
    share = F.coalesce(docs[loss].cast("double"), F.lit(1.0)) if loss else F.lit(1.0)
    read = docs.select(docs[identity].alias("doc_id"), docs[text].alias("text"), share.alias("loss"))
    return read.mapInArrow(run, f"""doc_id {dict(read.dtypes)['doc_id']}, start long, length long, ids_crc32 long,
        doc_tokens long, sequence_id long, offset long""" + ", ids array<int>" * with_ids)


def word_tokenizer() -> str:
    """The JSON of the word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents of a tables folder, packed."""
    return pack(table(spark, tables, "documents"), word_tokenizer())
