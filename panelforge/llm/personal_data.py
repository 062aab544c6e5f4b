"""Personal data: wide candidate patterns, judged by boosted trees on their format and context.

E-mail and network addresses, card and phone numbers are found by their formats and checks. Two
generous patterns also propose every long group of digits and every word around an @. Of these, some
are confirmed, by a check or by a word like "call" before them; some are refuted, as numbers that are
too long for a phone and fail the check of cards; the rest is unlabelled. Boosted trees learn how often
a format is confirmed. Most personal data stands without such a word, so a format needn't be confirmed
always, only about as often as confirmed ones usually are. Candidates with the same features are
counted first, so the trees train on a small table however large the corpus is. All work is done by
built-in functions of Spark.

Defined results: NULL and empty texts hold nothing. Repeated rows get equal results. Where nothing but
the checked kinds is ever confirmed, no further spans are added. Refuted candidates never are.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.spans import joined, with_spans
from panelforge.llm.staging import staged

#: A match starts where its first run of characters does, or where the match before it ended; that
#: and the possessive runs find the same spans as the plain patterns without trying each character.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![A-Za-z0-9])\(?+[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])"
ADDRESS = r"(?:(?<![^\s@])|\G)[^\s@]++@[^\s@]++"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}"
CONTEXT = r"(?i)\b(?:tel|phone|call|fax|mobile|contact|e?mail|card|visa|account|host|ip)\b"
KINDS = ("email", "ip", "card", "phone")
#: The longest number that may be one of a phone without a country code.
PHONE_DIGITS = 13
#: A format that is confirmed less often than this is never taken.
CONFIRMED = 0.2
FEATURES = ("digits", "signs", "dots", "brackets", "at", "colon")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of value pass the check sum of card numbers."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def find_candidates(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add the spans of the checked kinds and of the two generous patterns, number and address."""
    length = lambda value: F.length(_digits(value))
    rows = with_spans(rows, "email", EMAIL, lambda v: F.lit(True), text)
    rows = with_spans(rows, "ip", IP, lambda v: v.rlike(IP_PARTS), text)
    rows = with_spans(rows, "card", CARD, lambda v: (length(v) <= 19) & luhn(v), text)
    rows = with_spans(rows, "phone", PHONE, lambda v: length(v).between(10, 15), text)
    rows = with_spans(rows, "number", NUMBER, lambda v: F.lit(True), text)
    return with_spans(rows, "address", ADDRESS, lambda v: F.lit(True), text)


def _features(span: Column) -> list[Column]:
    """Format and context of a candidate as small whole numbers, so that few combinations exist."""
    value = span["value"]
    count = lambda signs, most: F.least(F.length(value) - F.length(F.regexp_replace(value, signs, "")), F.lit(most))
    return [count("[0-9]", 20), count(r"[\x20-]", 6), count(r"\.", 6), count("[()]", 2), count("@", 1), span["before"].rlike(r"[:=#]\s*\z").cast("int")]


def _key(span: Column) -> Column:
    return F.concat_ws(",", *_features(span))


def _apart(span: Column) -> Column:
    return ~F.exists(F.concat(*KINDS), lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def _refuted(span: Column) -> Column:
    """A number too long for a phone, or four dotted parts: had it passed its check, it would be found as such."""
    return (F.length(_digits(span["value"])) > PHONE_DIGITS) | span["value"].rlike(r"^[0-9]+(\.[0-9]+){3}\z")


def accepted_formats(found: DataFrame) -> list[str]:
    """The feature combinations that the boosted trees take for personal data.

    A candidate is confirmed if it overlaps a checked span, or if a context word stands before it and
    nothing refutes it. The trees give each format its chance of being confirmed. The usual chance of
    candidates that context confirms sets the threshold, at half of it. The table of combinations has
    at most 21 * 7 * 7 * 3 * 2 * 2 rows for each of four labels, whatever the corpus.
    """
    labels = lambda s: F.struct(_key(s).alias("key"), (~_apart(s)).alias("checked"), (~_refuted(s) & s["before"].rlike(CONTEXT)).alias("context"))
    seen = found.select(F.explode(F.transform(F.concat("number", "address"), labels)).alias("c"))
    table = seen.select("c.*").groupBy("key", "checked", "context").agg(F.count("*").cast("double").alias("weight"))
    parts = F.split("key", ",")
    label = (F.col("checked") | F.col("context")).cast("double").alias("label")
    table = staged(table.select("*", label, *(parts[i].cast("double").alias(name) for i, name in enumerate(FEATURES))).coalesce(1), "formats")
    if table.where("context AND NOT checked").isEmpty():
        return []
    if table.where("label = 0").isEmpty():
        return [r.key for r in table.select("key").distinct().collect()]
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)
    trees = GBTClassifier(weightCol="weight", maxIter=20, maxDepth=4, stepSize=0.4, seed=1).fit(rows)
    scored = staged(trees.transform(rows).withColumn("p", vector_to_array("probability")[1]).select("key", "checked", "context", "weight", "p"), "scores")
    usual = scored.where("context AND NOT checked").agg(F.sum(F.col("p") * F.col("weight")) / F.sum("weight")).first()[0]
    return [r.key for r in scored.where(F.col("p") >= max(usual / 2, CONFIRMED)).select("key").distinct().collect()]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = staged(find_candidates(docs).drop("text"), "personal_data")
    formats = accepted_formats(found)
    more = [(kind, F.filter(kind, lambda s: _key(s).isin(formats) & _apart(s) & ~_refuted(s))) for kind in ("number", "address")]
    kinds = [(k, F.col(k)) for k in KINDS]
    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(joined(*kinds), 256).alias("base_sha256"),
        joined(*kinds, *more).alias("spans"),
    )
