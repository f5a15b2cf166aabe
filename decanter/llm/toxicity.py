"""Score texts for toxicity with two Kneser-Ney models of how words are spelt.

One model learns the letters of words in toxic documents, the other those in ordinary
ones.  Both discount what they have seen and give the rest to the same backoff model,
whose letter triples are counted over the whole corpus.  So an expression that neither
class knows says nothing, and one that a class has seen once says little.

A word's evidence is the difference of its two log-likelihoods.  A text's evidence is
the mean over its words of the log-likelihood ratio of "one word in RARE_SHARE of this
text comes from the toxic model" to "none does", which doesn't grow with length alone.
A logistic curve, fitted on documents that the models haven't seen, makes it a score.

Defined results: a null or empty text has no evidence and gets the score of that; rows
that repeat a document get a score each; labels that are null or of unknown documents
are ignored; with no label of either class every score is 0; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm.shared import digest, durable, packed, same_document, table

#: Letters in the longest expression that the class models know, its last one included.
ORDER = 10
#: Labelled documents that the class models learn from, at most; all of them if there are fewer.
LABELLED = 10_000
#: Share of words that a toxic text is taken to hold from the toxic model.
RARE_SHARE = 0.003
#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Texts whose words are looked up together.
TEXTS = 1000
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def words(texts: pa.Array) -> pa.ListArray:
    """The runs of letters of each text, in lower case; a text without any has one empty word."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\PL+", " ")
    return pc.split_pattern(pc.ascii_trim(spaced, " "), " ")


def expressions(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word, context, expression, triple) for every letter of the words and the end of each.

    context hashes the up to ORDER - 1 letters before it in its word, the start of the
    word included; expression also has the letter itself; triple packs the last three.
    """
    letters = np.frombuffer((" " + " ".join(words.to_pylist()) + " ").encode("utf-32-le"), "<u4").astype("u8")
    starts = np.flatnonzero(letters == 32)
    word = np.searchsorted(starts, np.arange(1, len(letters)))  # the space that ends a word belongs to it
    before = np.arange(1, len(letters)) - starts[word - 1]  # letters before it, with the start of the word
    letters = np.concatenate([np.zeros(ORDER, "u8"), letters])
    at = np.arange(ORDER + 1, len(letters))
    context = np.zeros(len(at), "u8")
    for back in range(ORDER - 1, 0, -1):
        context = context * _PRIME + np.where(before >= back, letters[at - back], np.uint64(0))
    second = np.where(before >= 2, letters[at - 2], np.uint64(0))
    triple = (second << np.uint64(42)) | (letters[at - 1] << np.uint64(21)) | letters[at]
    real = (letters[at] != 32) | (letters[at - 1] != 32)
    return tuple(x[real] for x in (word - 1, context, context * _PRIME + letters[at], triple.view("int64")))


def letter_triples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Rows (triple, n) for all letter triples in the words of docs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                own = words(batch["text"].slice(at, TEXTS)).flatten().value_counts()
                word, _, _, triple = expressions(own.field("values"))
                found, place = np.unique(triple, return_inverse=True)
                counts = np.bincount(place, own.field("counts").to_numpy()[word]).astype("int64")
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["triple", "n"])

    return docs.select(docs[text].alias("text")).mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))


def backoff(triples: DataFrame) -> DataFrame:
    """Rows (triple, shared): the Kneser-Ney probability of a triple's last letter after the two before."""
    low = lambda bits: F.col("triple").bitwiseAND(F.lit((1 << bits) - 1))
    three = triples.select("triple", "n", F.shiftright("triple", 21).alias("two"), low(42).alias("end"),
                           F.shiftright(low(42), 21).alias("one"), low(21).alias("letter"))
    before = three.groupBy("two").agg(F.sum("n").alias("n_two"), F.count("*").alias("kinds_two"))
    pairs = three.groupBy("end", "one", "letter").agg(F.count("*").alias("n_end"))
    after = pairs.groupBy("one").agg(F.sum("n_end").alias("n_one"), F.count("*").alias("kinds_one"))
    single = pairs.groupBy("letter").agg(F.count("*").alias("n_letter"))
    total = pairs.agg(F.count("*").alias("n_all"))  # one row
    discount = 0.75
    smoothed = lambda n, own, kinds, lower: (n - discount + discount * kinds * lower) / own
    joined = pairs.join(after, "one").join(single, "letter").join(F.broadcast(total))
    second = joined.select("end", smoothed(
        F.col("n_end"), F.col("n_one"), F.col("kinds_one"), F.col("n_letter") / F.col("n_all")).alias("lower"))
    return three.join(second, "end").join(before, "two").select("triple", smoothed(
        F.col("n"), F.col("n_two"), F.col("kinds_two"), F.col("lower")).alias("shared"))


def class_counts(labelled: DataFrame) -> DataFrame:
    """Rows (context, expression, triple, n0 ... n3): documents by 2 * fold + toxic that hold an expression's word.

    labelled has the columns text and part (that number).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                some = batch.slice(at, TEXTS)
                found = words(some["text"])
                coded = found.flatten().dictionary_encode()
                doc = np.repeat(np.arange(len(some)), np.diff(found.offsets.to_numpy()))
                # A word counts once in a document.
                pairs = np.unique(doc * len(coded.dictionary) + coded.indices.to_numpy())
                doc, own = np.divmod(pairs, max(1, len(coded.dictionary)))
                part = some["part"].to_numpy()[doc]
                counts = [np.bincount(own[part == p], minlength=len(coded.dictionary)) for p in range(4)]
                word, context, expression, triple = expressions(coded.dictionary)
                columns = [context.view("int64"), expression.view("int64"), triple, *(c[word] for c in counts)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    names = ["context", "expression", "triple", "n0", "n1", "n2", "n3"]
    each = labelled.mapInArrow(run, ", ".join(f"{name} long" for name in names))
    return each.groupBy("context", "expression", "triple").agg(*[F.sum(n).alias(n) for n in names[3:]])


def evidence(counts: DataFrame, shared: DataFrame, parts: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and what the letter they stand for adds to a word's evidence.

    An expression is listed by its own hash; the inverted hash of a context stands for
    every letter that wasn't seen after it.  parts names the folds to learn from.  The
    rows come from LABELLED documents at most, whatever the size of the corpus.
    """
    toxic, plain = (reduce(Column.__add__, [F.col(f"n{2 * fold + own}") for fold in parts]) for own in (1, 0))
    seen = counts.select("context", "expression", "triple", toxic.alias("toxic"), plain.alias("plain"))
    kept = lambda name: F.coalesce(F.sum(F.when(F.col(name) > 0, 1)) / F.nullif(F.sum(name), F.lit(0)), F.lit(1.0))
    # The share that each class leaves to the backoff model after a context.
    left = seen.groupBy("context").agg(kept("toxic").alias("toxic_left"), kept("plain").alias("plain_left"))
    unseen = F.log(F.col("toxic_left") / F.col("plain_left"))
    totals = seen.groupBy("context").agg(F.sum("toxic").alias("toxic_all"), F.sum("plain").alias("plain_all"))
    often = seen.where("toxic > 1 or plain > 1").join(left.join(totals, "context"), "context").join(shared, "triple")
    chance = lambda name: (F.coalesce(F.greatest(F.col(name) - 1, F.lit(0)) / F.nullif(F.col(f"{name}_all"), F.lit(0)), F.lit(0.0))
                           + F.col(f"{name}_left") * F.col("shared"))
    found = often.select(F.col("expression").alias("hash"), F.log(chance("toxic") / chance("plain")).alias("adds"))
    found = found.unionByName(left.select(F.bitwise_not("context").alias("hash"), unseen.alias("adds")).where("adds != 0"))
    table = found.toArrow()
    hashes, adds = table["hash"].to_numpy(), table["adds"].to_numpy().astype("f4")
    order = np.argsort(hashes)
    return hashes[order], adds[order]


def text_evidence(texts: pa.Array, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The evidence of each text; 0 if it has no words."""
    hashes, adds = model
    found = words(texts)
    coded = found.flatten().dictionary_encode()
    word, context, expression, _ = expressions(coded.dictionary)
    letter = np.zeros(len(word))
    if len(hashes):
        own, unseen = expression.view("int64"), ~context.view("int64")
        at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
        known = hashes[at] == own
        letter[known] = adds[at[known]]
        at = np.minimum(np.searchsorted(hashes, unseen[~known]), len(hashes) - 1)
        letter[~known] = np.where(hashes[at] == unseen[~known], adds[at], 0)
    of_word = np.bincount(word, letter, len(coded.dictionary))
    ratio = np.log1p(RARE_SHARE * np.expm1(np.minimum(of_word, 50)))[coded.indices.to_numpy()]
    sizes = np.diff(found.offsets.to_numpy())
    text = np.repeat(np.arange(len(texts)), sizes)
    # The ten words more keep very short texts from extremes.
    return np.bincount(text, ratio, len(texts)) / (sizes + 10)


def _curve(evidence: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(evidence, 0) + RARE_SHARE)


def calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton's method with a weak pull to zero."""
    x = np.stack([_curve(evidence), np.ones(len(evidence))], 1)
    weights, pull = np.zeros(2), np.diag([0.1, 0.001])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (toxic - p) - pull @ weights)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights)


def _evidence_column(frame: DataFrame, models: dict[int, tuple[np.ndarray, np.ndarray]], curve: tuple[float, float] | None,
                     carried: list[str]) -> DataFrame:
    """carried columns of frame and score, by the model that its column fold names.

    Without a curve, score is the evidence itself.
    """
    shared = frame.sparkSession.sparkContext.broadcast(models)  # from LABELLED documents at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                some = batch.slice(at, TEXTS)
                score, fold = np.zeros(len(some)), some["fold"].to_numpy()
                for own in np.unique(fold):
                    rows = np.flatnonzero(fold == own)
                    score[rows] = text_evidence(some["text"].take(pa.array(rows)), shared.value[own])
                if curve:
                    score = 1 / (1 + np.exp(-(curve[0] * _curve(score) + curve[1])))
                yield pa.RecordBatch.from_arrays([*(some[name] for name in carried), pa.array(score)], [*carried, "score"])

    kinds = dict(frame.dtypes)
    rows = frame.select("text", "fold", *carried)
    return rows.mapInArrow(run, ", ".join([*(f"{name} {kinds[name]}" for name in carried), "score double"]))


def score(docs: DataFrame, labels: DataFrame, identity: str = "doc_id", text: str = "text",
          labelled: int = LABELLED) -> DataFrame:
    """Rows (key, digest, score) for every row of docs; see shared.packed for digest.

    labels has the columns doc_id and toxic (0 or 1).  If it has more than `labelled`
    rows, the models learn from about that many, chosen by a hash of the id.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    count = known.count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    if count > labelled:
        known = known.where(place < int((1 << 30) * labelled / count))
    fold = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    known = known.select(F.col("doc_id").alias("id"), "toxic", fold.cast("int").alias("fold"))
    taught = durable(docs.select(docs[identity].alias("id"), docs[text].alias("text")).join(F.broadcast(known), "id").select(
        "text", "fold", "toxic", (2 * F.col("fold") + F.col("toxic")).cast("int").alias("part")))
    rows = docs.select(docs[identity].alias("key"), digest(docs, identity, text).alias("digest"), docs[text].alias("text"),
                       F.lit(0).alias("fold"))
    if taught.select("toxic").distinct().count() < 2:
        return rows.select("key", "digest", F.lit(0.0).alias("score"))
    shared = durable(backoff(durable(letter_triples(docs, text))))
    counts = durable(class_counts(taught.select("text", "part")))
    # Each half of the labelled documents is scored by the model of the other half.
    halves = {0: evidence(counts, shared, (1,)), 1: evidence(counts, shared, (0,))}
    unseen = _evidence_column(taught, halves, None, ["toxic"]).toPandas()
    curve = calibrate(unseen["score"].to_numpy(), unseen["toxic"].to_numpy())
    return _evidence_column(rows, {0: evidence(counts, shared, (0, 1))}, curve, ["key", "digest"])


def drop_toxic(docs: DataFrame, labels: DataFrame, identity: str = "doc_id", text: str = "text",
               threshold: float = TOXIC, **options) -> DataFrame:
    """The documents with scores under the threshold, with all their columns."""
    toxic = score(docs, labels, identity, text, **options).where(F.col("score") >= threshold)
    rows = packed(docs, identity, text)
    toxic = toxic.select("key", "digest").distinct()
    return rows.join(toxic, same_document(rows, toxic), "left_anti").select("row.*")


def in_third(identity: Column, third: int) -> Column:
    """Whether the CRC-32 of an id, as text, leaves this remainder by 3."""
    return F.pmod(F.crc32(identity.cast("string").cast("binary")), F.lit(3)) == third


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A score for every document of a tables folder; one third of the labels is held out to test them."""
    labels = table(spark, tables, "labels")
    scored = score(table(spark, tables, "documents"), labels.where(~in_third(labels["doc_id"], 1)))
    return scored.select(F.col("key").alias("doc_id"), in_third(F.col("key"), 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))
