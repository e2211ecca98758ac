"""Find credentials in texts, with a random forest that removes false positives.

Any long run of key characters is a candidate, and whatever is assigned to a credential's name or stands
in the user part of a URL, of any length and characters.  The forest judges it by its length, its transitions between
kinds of characters, how much of it the text around it repeats, how much of it is words that several documents
use, the document's path, and the words before it; it is trained from labelled findings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.llm.shared import saved

CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{16,}={0,2}")
CREDENTIAL_WORDS = re.compile(r"pass|pwd|secret|token|key|credential|auth|bearer", re.I)
#: A word that says what the value right after it is.
HARMLESS_WORDS = re.compile(r"\b(?:sha-?\d*|md5|checksum|digest|commit|uuid|example|sample|dummy|placeholder)\b[\"']?\s*[:=]?\s*[\"']?$", re.I)
#: A credential's name, with up to 64 more characters of an identifier, and the value assigned to it.  The loops before a
#: quote or an equals sign are possessive or bounded, so that text without one costs no more than its length.
NAMED = re.compile(
    r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|access|private|secret)key|(?-i:(?<![a-z]))key|credentials?|auth(?:orization)?)(?-i:(?![a-z]))[\w.\-]{0,64}+"
    r"[\"']?\s*(?:=>|:=|=|:)\s*(?:(?:bearer|basic)\s+)?"
    r"(?:\"(?P<double>[^\S\n]*+[^\"\s][^\"\n]*+)\"|'(?P<single>[^\S\n]*+[^'\s][^'\n]*+)'|(?P<bare>[^\s\"']\S*(?<![,;)\]}\"'])))", re.I
)
USER_PART = re.compile(r"://(?:[^\s/:@]*(?P<colon>:))?(?P<user>[^\s/]+)(?=@)")
SAMPLE_PATHS = re.compile(r"test|example|sample|mock|fixture|docs?\b", re.I)
ACCESS_KEY = r"^(AKIA|ASIA)[A-Z0-9]{12,}$"
#: A word of the dictionary; names in camel case are split.
WORD = r"[A-Z]?[a-z]{3,}|[A-Z]{4,}"
SCANNED = ["length", "changes", "digits", "capitals", "entropy", "coverage", "assigned", "credential_word", "harmless_word", "sample_path", "named", "quoted", "symbols"]
FEATURES = [*SCANNED, "dictionary"]
FINDING = "doc_id long, start int, value string, " + ", ".join(f"{f} double" for f in SCANNED)


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def describe(text: str, start: int, value: str, path: str, named: bool = False) -> tuple[float, ...]:
    """The features of one candidate that its own text gives, in the order of SCANNED."""
    n = len(value)
    kinds = list(map(_kind, value))
    grams = [value[k : k + 4] for k in range(0, n - 3, 2)] or [value]
    near = text[max(0, start - 2000) : start] + "\n" + text[start + n : start + n + 2000]
    known = near if n < 1000 else {near[k : k + 4] for k in range(len(near) - 3)}
    before = text[max(0, start - 40) : start]
    return (
        float(n),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        kinds.count(0) / n,
        kinds.count(2) / n,
        -sum(c / n * math.log2(c / n) for c in Counter(value).values()),
        sum(g in known for g in grams) / len(grams),
        float(before.rstrip(" \"'")[-1:] in ("=", ":")),
        float(bool(CREDENTIAL_WORDS.search(before))),
        float(bool(HARMLESS_WORDS.search(before))),
        float(bool(SAMPLE_PATHS.search(path))),
        float(named),
        float(before[-1:] in ("'", '"')),
        sum(not c.isalnum() for c in value) / n,
    )


def _spots(text: str) -> Iterator[tuple[int, str, bool]]:
    """Start, value and whether a credential's name or a URL marks it, of all candidates; none overlap."""
    end, marked = 0, []
    if "://" in text:
        marked += [(m.start("user"), m["user"], bool(m["colon"])) for m in USER_PART.finditer(text)]
    if "=" in text or ":" in text:
        marked += [(m.start(m.lastgroup), m[m.lastgroup], True) for m in NAMED.finditer(text)]
    runs = [(m.start(), m[0], False) for m in CANDIDATE.finditer(text) if len(m[0]) >= 24 or not m[0].isalpha()]
    taken: list[tuple[int, str, bool]] = []
    for start, value, named in sorted(marked, key=lambda spot: spot[0]):
        if start >= end:
            taken.append((start, value, named))
            end = start + len(value)
    k = 0
    for start, value, named in runs:
        while k < len(taken) and taken[k][0] + len(taken[k][1]) <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= start + len(value):
            yield start, value, named
    yield from taken


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "value", *SCANNED]
    for batch in batches:
        columns: list[list] = [[] for _ in names]
        for doc_id, text, path in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "path"))):
            for start, value, named in _spots(text or ""):
                for column, v in zip(columns, (doc_id, start, value, *describe(text, start, value, path or "", named))):
                    column.append(v)
        kinds = [pa.int64(), pa.int32(), pa.string(), *[pa.float64()] * len(SCANNED)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Every candidate of every text, with its place and features.

    Values that a credential's name or a URL marks count at any length, other runs of letters alone from 24
    characters on, and others from 16.  Null texts have none.
    """
    path = F.col(path_col).cast("string") if path_col in docs.columns else F.lit("")
    return docs.select(F.col("doc_id").cast("long"), "text", path.alias("path")).mapInArrow(_scan, FINDING)


def _batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find = re.compile(WORD).findall
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch["text"].to_pylist():
            counts.update({word.lower() for word in set(find(text or ""))})
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "documents"])


def dictionary(docs: DataFrame, least: int = 3) -> DataFrame:
    """The words (lower-case) that at least `least` of all documents use; each batch of texts sends a word once."""
    counted = docs.select("text").mapInArrow(_batch_words, "word string, documents long")
    return counted.groupBy("word").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least).select("word")


def with_dictionary_coverage(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add `dictionary`: the share of each candidate's characters that stand in words of the dictionary."""
    found = saved(found.withColumn("spot", F.monotonically_increasing_id()))
    parts = found.select("spot", F.explode(F.regexp_extract_all("value", F.lit(f"({WORD})"), F.lit(1))).alias("part"))
    parts = parts.groupBy("spot", F.lower("part").alias("word")).agg(F.sum(F.length("part")).alias("size"))
    known = parts.join(words, "word").groupBy("spot").agg(F.sum("size").alias("known"))
    share = F.coalesce("known", F.lit(0)) / F.greatest(F.length("value"), F.lit(1))
    return found.join(known, "spot", "left").withColumn("dictionary", share).drop("spot", "known")


def settled(found: DataFrame) -> DataFrame:
    """Findings that need no reviewer, with their `label`, to train from where no reviewed ones exist.

    A provider's access-key format, or a value assigned to a credential's name that is quoted or more than
    letters, is a secret (1), whatever stands around it; so is a mix of letters and digits near such a name.  Digits alone, as in card and account numbers, letters alone that the text's own vocabulary
    makes up, and values called a checksum or an example are none (0).  Others are left out.
    """
    sure = F.col("value").rlike(ACCESS_KEY) | ((F.col("named") > 0) & ((F.col("quoted") > 0) | ~F.col("value").rlike(r"^\p{L}+$")))
    secret = ((F.col("assigned") > 0) & (F.col("credential_word") > 0) & F.col("digits").between(0.1, 0.95))
    label = F.when(sure, 1).when(F.col("harmless_word") > 0, 0).when(secret, 1).when((F.col("digits") == 1) | (F.col("digits") == 0) & (F.col("coverage") > 0.3), 0)
    return found.withColumn("label", label).where("label is not null")


def find_secrets(docs: DataFrame, reviewed: DataFrame | None = None, path_col: str = "source", training_rows: int = 20_000, trees: int = 20) -> DataFrame:
    """The credentials in all texts: doc_id, start (in characters), value and probability.

    `reviewed` holds labelled findings, with FEATURES and a `label` of 0 or 1; without it, the `settled`
    candidates are used.  The forest is trained on about `training_rows` findings of each label at most.  Where only one
    label occurs, it decides for all candidates; without labelled findings nothing is reported.
    """
    found = saved(with_dictionary_coverage(candidates(docs, path_col), dictionary(docs)))
    labelled = (settled(found) if reviewed is None else reviewed).select("label", *FEATURES)
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return found.select("doc_id", "start", "value", F.lit(1.0).alias("probability")).where(F.lit(1 in counts))
    share = F.when(F.col("label") == 1, training_rows / counts[1]).otherwise(training_rows / counts[0])
    drawn = F.pmod(F.xxhash64(*FEATURES), F.lit(1_000_000)) < share * 1_000_000
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    training = saved(gather.transform(labelled.where(drawn)).select("label", "features").coalesce(4))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=11).fit(training)
    judged = forest.transform(gather.transform(found)).withColumn("probability", vector_to_array("probability")[1])
    return judged.where("probability >= 0.5").select("doc_id", "start", "value", "probability")


def without_secrets(docs: DataFrame, secrets: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with each secret found in them replaced by `mark`; all rows and columns stay.

    A value of 16 characters or more is replaced wherever its document repeats it, a shorter one, which can be
    an ordinary word elsewhere, only where it was found.
    """
    own = secrets.groupBy(F.col("doc_id").alias("_owner")).agg(F.sort_array(F.collect_set(F.struct("start", "value")), asc=False).alias("_secrets"))

    def hidden(text: Column, spot: Column) -> Column:
        start, size = spot["start"], F.length(spot["value"])
        there = text.substr(start + 1, size) == spot["value"]
        return F.when(there, F.concat(text.substr(F.lit(1), start), F.lit(mark), text.substr(start + size + 1, F.length(text)))).otherwise(text)

    clean = F.aggregate("_secrets", F.col("text"), hidden)
    long = F.sort_array(F.filter(F.col("_secrets.value"), lambda value: F.length(value) >= 16), asc=False)
    clean = F.aggregate(long, clean, lambda text, value: F.replace(text, value, F.lit(mark)))
    joined = docs.join(own, docs["doc_id"].cast("long").eqNullSafe(F.col("_owner")) & F.col("_secrets").isNotNull(), "left")
    return joined.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)
