"""Find secrets in texts: known forms by pattern, others by how random they look.

Long runs of key characters are put to a battery of tests for the encoding that their
characters suggest: chi-squared uniformity over the alphabet, runs above and below its
middle, and serial correlation.  A run that passes all three is weighed: how much likelier
is it as a random string in its encoding than as ordinary words, names and numbers, with
their letters, digits and changes of case?  Ordinary text reaches a ratio of r with a
probability of 1 / r at most, so 1 / r serves as its p-value.  Which of these are reported is decided
for the whole corpus: Benjamini-Hochberg control holds the share of false finds under
FALSE_SHARE within each class of lengths, as short runs look random more easily.

Defined results: a null or empty text has no spans; rows that repeat a document give a
result each; other columns play no part.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm.shared import durable, table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
MIN_SECRET = 6

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets of the encodings, the smallest first.
ENCODINGS = (DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER.upper() + "234567", DIGITS + LOWER,
             DIGITS + LOWER.upper() + LOWER, LOWER.upper() + LOWER + DIGITS + "+/", LOWER.upper() + LOWER + DIGITS + "-_",
             LOWER.upper() + LOWER + DIGITS + "+/-_")
#: Letters of ordinary text, in percent; rounded, and none is under a tenth.
LETTERS = dict(zip(LOWER, (8.2, 1.5, 2.8, 4.3, 12.5, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4,
                           6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.0, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1)))
#: How often a lower-case letter, capital, digit or sign follows each of them in names, paths and numbers.
FOLLOWS = {"a": {"a": 0.88, "A": 0.04, "0": 0.02, "-": 0.06}, "A": {"a": 0.35, "A": 0.55, "0": 0.04, "-": 0.06},
           "0": {"a": 0.08, "A": 0.05, "0": 0.72, "-": 0.15}, "-": {"a": 0.60, "A": 0.15, "0": 0.15, "-": 0.10}}
#: Random strings fail a test of the battery this rarely.
TEST_LEVEL = 0.001
FALSE_SHARE = 0.01
#: Probabilities are counted in steps of a tenth of a decade, down to 1e-30.
STEPS = 300


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def battery(token: str) -> tuple[float, float, float]:
    """p-values of the three tests, under the assumption that token is random in its encoding."""
    alphabet = next(a for a in ENCODINGS if not set(token) - set(a))
    values, n, k = [alphabet.index(c) for c in token], len(token), len(alphabet)
    statistic = k / n * sum(c * c for c in Counter(token).values()) - n
    # Chi-squared tail by the cube-root normal approximation.
    spread = 2 / (9 * (k - 1))
    uniform = math.erfc(((statistic / (k - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(spread) / math.sqrt(2)) / 2
    high = [v >= k / 2 for v in values]
    up = sum(high)
    down, runs = n - up, 1 + sum(a != b for a, b in pairwise(high))
    if not up or not down:
        return uniform, 0.0, 0.0
    mean = 1 + 2 * up * down / n
    deviation = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    middle = sum(values) / n
    variance = sum((v - middle) ** 2 for v in values)
    serial = sum((a - middle) * (b - middle) for a, b in pairwise(values)) / variance
    return uniform, _two_sided((runs - mean) / deviation), _two_sided((serial + 1 / n) * math.sqrt(n))


def _kind(c: str) -> str:
    return "a" if c in LOWER else "0" if c in DIGITS else "A" if c.isalpha() else "-"


_SHARES = {c: LETTERS[c.lower()] / sum(LETTERS.values()) if c.isalpha() else 0.1 if c in DIGITS else 0.25
           for c in ENCODINGS[-1]}
#: Decades that each pair of characters takes from the likelihood of ordinary text.
_COSTS = {a + b: -math.log10(FOLLOWS[_kind(a)][_kind(b)] * share) for a in _SHARES for b, share in _SHARES.items()}


def rarity(token: str) -> int:
    """How much likelier token is as a random string than as ordinary text, in steps of a tenth of a decade."""
    alphabet = next(a for a in ENCODINGS if not set(token) - set(a))
    # The first character counts for neither; the encoding was chosen among all of ENCODINGS.
    ordinary = sum(_COSTS[a + b] for a, b in pairwise(token))
    random = (len(token) - 1) * math.log10(len(set(alphabet))) + math.log10(len(ENCODINGS))
    return max(0, min(STEPS, int(10 * (ordinary - random))))


def scan(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans (start, kind, end) of known forms, and random runs beside them (start, end, rarity)."""
    base = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_SECRET]
    base += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    base += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    base.sort()
    runs = []
    for m in _RUN.finditer(text):
        if any(start < m.end() and m.start() < end for start, _, end in base):
            continue
        runs.append((m.start(), m.end(), rarity(m[0]) if min(battery(m[0])) >= TEST_LEVEL else 0))
    return base, runs


def thresholds(runs: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """Per class of lengths, the rarity from which runs are reported.

    runs has the columns size (a power-of-two class) and rarity; its histogram has at
    most STEPS + 1 rows for each class.
    """
    chosen: dict[int, int] = {}
    histogram: dict[int, dict[int, int]] = {}
    for row in runs.groupBy("size", "rarity").count().collect():
        histogram.setdefault(row["size"], {})[row["rarity"]] = row["count"]
    for size, counts in histogram.items():
        total, above = sum(counts.values()), 0
        for step in sorted(counts, reverse=True):
            above += counts[step]
            if 10 ** (-step / 10) <= false_share * above / total:
                chosen[size] = step
    return chosen


def find_secrets(docs: DataFrame, identity: str = "doc_id", text: str = "text",
                 false_share: float = FALSE_SHARE) -> DataFrame:
    """Per document: its id, the number of spans of each known form, and all spans as text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                base, runs = scan(text or "")
                named = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in base)
                kinds = [kind for _, kind, _ in base]
                rows.append((*(kinds.count(k) for k in range(3)), hashlib.sha256(named.encode()).hexdigest(),
                             [{"start": s, "kind": k, "end": e} for s, k, e in base],
                             [{"start": s, "end": e, "rarity": r} for s, e, r in runs]))
            names = ["n_assign", "n_access", "n_hex", "base_sha256", "base", "runs"]
            yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(rows, columns=names)], axis=1)

    rows = docs.select(docs[identity].alias("doc_id"), docs[text].alias("text"))
    scanned = durable(rows.mapInPandas(run, f"""doc_id {dict(rows.dtypes)['doc_id']}, n_assign long, n_access long,
        n_hex long, base_sha256 string, base array<struct<start int, kind int, end int>>,
        runs array<struct<start int, end int, rarity int>>"""))
    size = lambda start, end: F.floor(F.log2(end - start)).cast("int")
    each = scanned.select(F.explode("runs").alias("run")).select(
        size(F.col("run.start"), F.col("run.end")).alias("size"), "run.rarity")
    reported = F.create_map(*[F.lit(x) for pair in {0: STEPS + 1, **thresholds(each, false_share)}.items() for x in pair])
    found = F.filter("runs", lambda r: r["rarity"] >= F.coalesce(
        reported[size(r["start"], r["end"])], F.lit(STEPS + 1)))
    found = F.transform(found, lambda r: F.struct(
        r["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), r["end"].alias("end")))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat("base", found)), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"]))
    return scanned.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.array_join(spans, ",").alias("spans"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets of all documents of a tables folder."""
    return find_secrets(table(spark, tables, "documents"))
