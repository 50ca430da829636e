"""Secret scanning with a random forest that removes false positives.

Every long run of key-like characters is a candidate, and so is any value that
is assigned to a credential name or stands in a URL's user part. Its shape, how
much of it frequent words of the corpus cover, how usual its letters follow each
other there, the path it was found under and the words beside it are the
features of a forest trained on labelled findings. All steps are column
expressions and JVM-side model code, and their work grows with the length of a
text, not with the number of findings times the length.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_CHARS = 16
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{LEAST_CHARS},}}"
SECRET_FROM = 0.5
# A value of any length and characters after a credential name (groups 1 and 2), or in a URL before the @ (groups 3 and 4).
GIVEN = (
    r"""((?i:passw|passphrase|pwd|secret|token|credential|api[_-]?key|access[_-]?key|private[_-]?key)"""
    r"""[\w.-]{0,64}["'`\]]{0,4}\s*(?:=>|[=:])\s*["'`]?)"""
    r"""((?<=")[^"\n]+|(?<=')[^'\n]+|(?<=`)[^`\n]+|(?<!["'`])[^\s"'`]*[^\s"'`,;])"""
    r"""|(://(?:[^\s/:@]*:)?)([^\s/@]+)(?=@)"""
)
# Stand before and behind each candidate while a text is cut up.
OPEN, CLOSE = "\x01", "\x02"
# So many characters in front of a candidate are looked at.
CONTEXT = 80

# Words that often stand before a secret, and before harmless values of the same shape.
NAMED = "token|secret|passw|pwd|credential|bearer|auth|private|api|key"
HARMLESS = "commit|sha|md5|digest|checksum|hash|etag|uuid|revision|image|id|ref"
SAMPLE_PATH = "test|example|sample|mock|fixture|doc"
DICTIONARY_WORDS = 2000


@dataclass
class Spelling:
    """The most frequent words of a corpus, and log10 of how often one letter follows another in them."""

    words: list[str]
    follows: list[float]


@dataclass
class SecretModel:
    """``forest`` is None if there was nothing to learn from; it then finds no secrets."""

    forest: PipelineModel | None
    spelling: Spelling


def learn_spelling(docs: DataFrame, words: int = DICTIONARY_WORDS) -> Spelling:
    """Count all words of three or more letters a-z in all texts; the ``words`` most frequent ones are kept."""
    found = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where(F.length("word").between(3, 20))
    top = found.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(words).collect()
    size = len(string.ascii_lowercase) + 1
    counts = [[1] * size for _ in range(size)]
    for word, n in top:
        # Zero stands for anything but a letter, as on both sides of a word.
        codes = [0, *(ord(c) - 96 for c in word), 0]
        for a, b in zip(codes, codes[1:]):
            counts[a][b] += n
    return Spelling([r["word"] for r in top], [math.log10(n / sum(row)) for row in counts for n in row])


def _found(docs: DataFrame, path: Column, pattern: str, marked: str) -> DataFrame:
    """Every hit of ``pattern``; ``marked`` is its replacement with the value between ``OPEN`` and ``CLOSE``.

    The text is cut once at the marks, and each hit meets only the pieces beside it.
    """
    text = F.regexp_replace(F.translate("text", OPEN + CLOSE, "  "), pattern, marked)
    docs = docs.where(F.col("text").rlike(pattern)).select(F.col("doc_id").cast("bigint").alias("doc_id"), path.alias("path"), text.alias("text"))
    words, pieces = F.split("text", r"\s+"), F.split("text", OPEN)
    marks = lambda word: F.length(word) - F.length(F.replace(word, F.lit(OPEN), F.lit("")))
    places = F.flatten(F.transform(words, lambda word, i: F.array_repeat(i, marks(word))))
    fronts = F.transform(pieces, lambda piece: F.substring(piece, -CONTEXT, CONTEXT))
    hits = F.arrays_zip(
        places.alias("position"),
        F.slice(pieces, 2, F.size(pieces)).alias("piece"),
        fronts.alias("front"),
        F.concat(F.array(F.lit("")), fronts).alias("earlier"),
    )
    found = docs.select("doc_id", "path", F.inline(hits)).where("position is not null")
    front = F.split(F.translate(F.concat("earlier", "front"), CLOSE, ""), r"\s+")
    found = found.select("*", front.alias("words"), F.substring_index("piece", CLOSE, 1).alias("candidate"))
    return found.select(
        "doc_id",
        "path",
        "position",
        "candidate",
        F.array_join(F.slice("words", F.greatest(F.size("words") - 2, F.lit(1)), F.lit(3)), " ").alias("before"),
        F.regexp_extract(F.substring_index("piece", CLOSE, -1), r"^\S*\s+(\S+)", 1).alias("after"),
    )


def candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Key-like strings and given credentials of the texts: doc_id, path, position (word number), candidate, before and after.

    ``before`` is the two words in front of it with anything attached to it, as
    far as they lie within ``CONTEXT`` characters or follow the candidate before
    the last; ``after`` is the next word, up to the value of another candidate.
    Null and empty texts have none. The control characters U+0001 and U+0002
    count as spaces.
    """
    source = F.col(path) if path else F.lit("")
    runs = _found(docs, source, CANDIDATE, f"{OPEN}$0{CLOSE}")
    given = _found(docs, source, GIVEN, f"$1$3{OPEN}$2$4{CLOSE}")
    # A given value that is a whole run of key-like characters is among the runs already.
    twice = F.col("candidate").rlike(f"^{CANDIDATE}$") & ~F.col("before").rlike("[A-Za-z0-9+/_=-]$")
    return runs.unionByName(given.where(~twice))


def _share(pattern: str) -> Column:
    return F.length(F.regexp_replace("candidate", pattern, "")) / F.length("candidate")


def _covered(words: list[str]) -> Column:
    """Share of the candidate that consists of the given words, which other characters or capitals set apart."""
    parts = F.split(F.lower(F.regexp_replace("candidate", "(?<=[a-z])(?=[A-Z])", " ")), "[^a-z]+")
    known = F.filter(parts, lambda part: part.isin(words))
    return F.length(F.array_join(known, "")) / F.length("candidate")


def _usual(follows: list[float]) -> Column:
    """Mean of ``follows`` over neighbouring characters."""
    size = len(string.ascii_lowercase) + 1
    codes = F.transform(F.split(F.lower("candidate"), ""), lambda c: F.when(c.between("a", "z"), F.ascii(c) - 96).otherwise(0))
    table = F.array(*map(F.lit, follows))
    pairs = F.zip_with(F.concat(F.array(F.lit(0)), codes), F.concat(codes, F.array(F.lit(0))), lambda a, b: F.get(table, a * size + b))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0))) / F.size(pairs)


def features(spelling: Spelling) -> dict[str, Column]:
    """What the forest sees of a candidate and its surroundings."""
    return {
        "length": F.log2(F.length("candidate") + 1),
        "digits": _share("[^0-9]"),
        "capitals": _share("[^A-Z]"),
        "symbols": _share("[A-Za-z0-9]"),
        "beyond_hex": _share("[0-9a-fA-F]"),
        "changes": (
            F.length(F.regexp_replace("candidate", r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]", "$0 "))
            - F.length("candidate")
        )
        / F.length("candidate"),
        "distinct": F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate"),
        "covered": _covered(spelling.words),
        "usual": _usual(spelling.follows),
        "named": F.col("before").rlike(f"(?i)({NAMED})").cast("int"),
        "harmless": F.col("before").rlike(rf"(?i)\b({HARMLESS})\b").cast("int"),
        "assigned": F.col("before").rlike(r"""[=:]\s*["'(]?$""").cast("int"),
        "in_url": F.col("before").rlike(r"://[^\s/@]*$").cast("int"),
        "quoted": F.col("before").rlike(r"""["'`]$""").cast("int"),
        "sample_path": F.coalesce(F.col("path").rlike(f"(?i)({SAMPLE_PATH})").cast("int"), F.lit(0)),
        "plain_after": F.col("after").rlike(r"^[a-z]+[.,]?$").cast("int"),
    }


def train(findings: DataFrame, docs: DataFrame, trees: int = 40, depth: int = 6) -> SecretModel:
    """Fit the forest on labelled findings: candidate, before, after, path, and label (1 for a real secret).

    ``docs`` are the texts that show how words are spelled. Without findings the
    model has no forest.
    """
    spelling = learn_spelling(docs)
    seen = features(spelling)
    assembler = VectorAssembler(inputCols=list(seen), outputCol="features")
    rows = findings.where("label is not null").withColumns(seen).select(*seen, F.col("label").cast("double").alias("label"))
    if rows.isEmpty():
        return SecretModel(None, spelling)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11).fit(assembler.transform(rows))
    return SecretModel(PipelineModel([assembler, forest]), spelling)


def find_secrets(docs: DataFrame, model: SecretModel, path: str | None = None) -> DataFrame:
    """Candidates the forest takes for real secrets, one row each.

    Returns doc_id, position, secret_sha256, shown (the first four characters)
    and probability; the secret itself is not repeated. ``path`` names a column
    saying where a document comes from. Repeated rows are scanned each.
    """
    found = candidates(docs, path)
    if model.forest is None:
        scored = found.where(F.lit(False)).withColumn("probability", F.lit(0.0))
    else:
        scored = model.forest.transform(found.withColumns(features(model.spelling)))
        scored = scored.withColumn("probability", vector_to_array("probability")[1]).where(F.col("probability") >= SECRET_FROM)
    return scored.select(
        "doc_id",
        F.col("position").cast("bigint").alias("position"),
        F.sha2("candidate", 256).alias("secret_sha256"),
        F.concat(F.substring("candidate", 1, 4), F.lit("...")).alias("shown"),
        "probability",
    )
