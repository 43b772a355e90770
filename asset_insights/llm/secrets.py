"""Secrets in texts, told from look-alikes by a random forest.

A candidate is a long run of letters, digits and the signs of encoded keys, or whatever is
assigned to a name such as ``password``, which can be short and hold any sign. Its features are its length, how
often letters and digits change in it, how much of it common words cover, the path it stands
under, and the words beside it. The forest learns from labelled findings which candidates are
real. Everything runs as DataFrame expressions and Spark's own learner.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asset_insights.llm.storage import stored
from asset_insights.session import run_folder

_SECRET_NAME = (
    "(?i:token|secret|passw(?:or)?d|passwort|kennwort|passphrase|contrase(?:ñ|n)a|mot[ _-]de[ _-]passe|pwd"
    "|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|auth(?!or(?:[^i]|$)))[A-Za-z0-9_-]{0,20}")
_ASSIGN = r"(?:\\?[\"'])?\s{0,3}(?:=>|:=|={1,3}|:)\s{0,3}"
#: What stands before a value that is given to a secret's name; "Bearer" and the like belong to it.
_GIVEN = rf"(?:{_SECRET_NAME}{_ASSIGN}(?:(?i:bearer|basic|token)\s{{1,3}})?|(?i:bearer)\s{{1,3}}(?=[^\s\"'<>]{{16}}))"
#: A value in quotes, or one that ends at white space, at a quote, or at the next field of a query string.
_VALUE = (
    r"(?:\"[^\"\r\n]{4,1000}(?=\")|'[^'\r\n]{4,1000}(?=')"
    r"|\\?[\"']?[^\s\"'<>=][^\s\"'<>]{3,}?(?=&[A-Za-z0-9_.-]{1,40}=|[\\.,;:)\]}]{0,5}(?:[\s\"'<>]|\z)))")
_KEY_SIGN = "[A-Za-z0-9_+/-]"
#: A whole run of key signs with its padding, unless it is a secret's name that a value follows.
_KEY = (
    rf"(?<!{_KEY_SIGN}){_KEY_SIGN}{{16,}}+(?!(?<={_SECRET_NAME}){_ASSIGN}(?:\\?[\"'])?[^\s\"'=])"
    rf"(?:={{1,2}}(?![A-Za-z0-9_+/=-]))?")
CANDIDATE = f"{_GIVEN}{_VALUE}|{_KEY}"
_BEFORE_VALUE = rf"^{_GIVEN}\\?[\"']?(?=[^\s\"'=])"
#: Characters beside a candidate that are looked at.
NEAR = 40
#: Labelled findings the forest learns from, about, where there are more.
MOST_LABELLED = 20_000

#: Parts of names and words that random keys don't contain.
DICTIONARY = (
    "about", "access", "account", "action", "article", "asset", "before", "build", "cache", "class", "client", "common",
    "config", "content", "data", "default", "document", "example", "file", "first", "from", "function", "group", "have",
    "image", "index", "info", "internal", "item", "language", "layout", "license", "list", "main", "message", "model",
    "module", "name", "number", "object", "option", "other", "package", "page", "path", "plugin", "public", "query",
    "release", "report", "request", "resource", "response", "result", "script", "section", "server", "service",
    "session", "source", "static", "style", "system", "table", "template", "test", "text", "that", "their", "this",
    "tion", "type", "update", "user", "value", "version", "view", "which", "widget", "with", "world",
)
_SECRET_WORDS = f"({_SECRET_NAME}|(?i:bearer|basic))[^A-Za-z0-9]*$"
_DIGEST_WORDS = "(?i)(commit|revision|sha-?[0-9]*|md5|digest|checksum|etag|uuid|hash|integrity|id)[^A-Za-z0-9]*$"
FEATURES = ("length", "changes", "digits", "variety", "covered", "sample_path", "secret_word", "digest_word", "assigned", "quoted", "in_path",
            "kinds", "hex", "signs")


def candidates(docs: DataFrame, text: str, path: str, *keep: str) -> DataFrame:
    """(``keep`` columns, path, candidate, before, after), one row for each place of a candidate.

    Null and empty texts have none.
    """
    found = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    between = F.split(text, CANDIDATE, -1)

    def place(match: Column, i: Column) -> Column:
        """The value apart from its name; the words beside it can be part of the neighbouring matches."""
        value = F.regexp_replace(match, _BEFORE_VALUE, "")
        name = F.left(match, F.length(match) - F.length(value))
        earlier = F.when(i > 0, F.right(F.get("_found", i - 1), F.lit(NEAR))).otherwise("")
        later = F.coalesce(F.left(F.get("_found", i + 1), F.lit(NEAR)), F.lit(""))
        return F.struct(
            value.alias("candidate"), F.right(F.concat(earlier, F.get("_between", i), name), F.lit(NEAR)).alias("before"),
            F.left(F.concat(F.get("_between", i + 1), later), F.lit(NEAR)).alias("after"))

    rows = docs.where(F.col(text).rlike(CANDIDATE)).select(
        *keep, F.col(path).alias("path"), found.alias("_found"), between.alias("_between"))
    return rows.select(*keep, "path", F.inline(F.transform("_found", place)))


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")


def _flag(condition: Column) -> Column:
    return condition.cast("double")


def with_features(findings: DataFrame) -> DataFrame:
    """``findings`` (candidate, before, after, path) with a column for each of ``FEATURES``."""
    value, size = F.coalesce("candidate", F.lit("")), F.length(F.coalesce("candidate", F.lit("")))
    before, after = F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    runs = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
    uncovered = F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), ""))
    return findings.select(
        "*", size.cast("double").alias("length"), _share(runs, size).alias("changes"),
        _share(F.regexp_count(value, F.lit("[0-9]")), size).alias("digits"),
        _share(F.size(F.array_distinct(F.split(value, ""))), size).alias("variety"),
        _share(size - uncovered, size).alias("covered"),
        _flag(F.coalesce("path", F.lit("")).rlike("(?i)(test|example|sample|fixture|docs?/)")).alias("sample_path"),
        _flag(before.rlike(_SECRET_WORDS)).alias("secret_word"), _flag(before.rlike(_DIGEST_WORDS)).alias("digest_word"),
        _flag(before.rlike("[:=]\\s*[\"']?$")).alias("assigned"),
        _flag(before.rlike("[\"']$") & after.rlike("^[\"']")).alias("quoted"),
        _flag(before.rlike("[./]$") | after.rlike("^[./][a-z]") | value.contains("/")).alias("in_path"),
        sum((_flag(value.rlike(kind)) for kind in ("[a-z]", "[A-Z]", "[0-9]")), F.lit(0.0)).alias("kinds"),
        _flag(value.rlike("^([0-9a-f-]+|[0-9A-F-]+)$")).alias("hex"),
        _share(F.regexp_count(value, F.lit("[^A-Za-z0-9]")), size).alias("signs"))


def trained(labelled: DataFrame, most: int = MOST_LABELLED, trees: int = 40, depth: int = 6, seed: int = 7) -> PipelineModel | None:
    """A forest from labelled findings: candidate, before, after, path and ``is_secret`` (null ones are left out).

    Of more than ``most`` findings about so many are used, chosen by a hash. Without any there
    is no forest. The forest is written to the shared folder and read back, so it has no ties to the
    session that trained it.
    """
    columns = ("candidate", "before", "after", "path", "is_secret")
    known = stored(labelled.where("is_secret is not null").select(*columns), "findings")
    count = known.count()
    if not count:
        return None
    share = F.pmod(F.xxhash64("candidate", "before", "after", F.lit(seed)), F.lit(max(count, most)))
    rows = with_features(known.where(share < most)).select(*FEATURES, F.col("is_secret").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    folder = run_folder(labelled.sparkSession, "secret_forest")
    Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows).save(folder)
    return PipelineModel.load(folder)


def judged(findings: DataFrame, model: PipelineModel | None, least: float = 0.5) -> DataFrame:
    """``findings`` with the forest's ``probability`` and ``is_secret``; both are null without a forest."""
    if model is None:
        return findings.withColumns({"probability": F.lit(None).cast("double"), "is_secret": F.lit(None).cast("boolean")})
    scored = model.transform(with_features(findings))
    chance = vector_to_array("probability")[1]
    return scored.select(*findings.columns, chance.alias("probability"), (chance >= least).alias("is_secret"))
