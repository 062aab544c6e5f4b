"""Secret scans: fixed formats, and random-looking strings found by two character Markov models.

Assignments of passwords or tokens, access keys and long hex runs are found by their format. Every
other long token is scored by the log-likelihood ratio of two first-order character models: one of
the secrets that the formats found, one of identifiers made of words. Labelled tokens that neither
model has seen set the ratio from which a token is a secret; unlabelled ones have no part in it, so
any share of them can be secrets. All work is done by built-in functions of Spark.

Defined results: NULL and empty texts hold no secrets. Repeated rows get equal results. A corpus
without any secret falls back to a uniform model of random strings, one without identifiers to
IDENTIFIERS.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.spans import joined, with_spans
from panelforge.llm.staging import staged

#: The value begins after the sign and an optional quote; letters count in either case.
ASSIGN = r"""(?=[PpSsTtAa])(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
MASK = "[SECRET]"
#: Share of ordinary identifiers that may be taken for secrets.
FALSE_ALARMS = 0.001
#: The name before the value in a token that holds both.
NAME = r"^.*(?i:password|passwd|secret|token|api_?key)=+"
#: Words that can be spoken, joined by signs, numbers or capitals; or no letters at all.
ORDINARY = r"^(?!.*(?i:[b-df-hj-np-tv-xz]{6}))[_/=+-]*+(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]{1,4}+)[0-9]{0,4}+(?:[_/=+-]++|(?=[A-Z][a-z])|$))++$|^[^A-Za-z]++$"
#: Usual identifiers, numbers and ruled lines, which the ordinary model knows whatever the corpus holds.
IDENTIFIERS = """
get_user_name_by_account_id createConnectionFactoryBuilder MAX_NUMBER_OF_RETRIES_ALLOWED src/main/resources/application
is_valid_email_address updateCustomerShippingAddress DEFAULT_CONNECTION_TIMEOUT_SECONDS docs/getting-started/installation
calculate_total_price_with_tax AbstractAuthenticationProvider ENABLE_EXPERIMENTAL_FEATURES images/products/thumbnail-large
convert_string_to_lower_case handleKeyboardShortcutEvent DATABASE_MIGRATION_VERSION usr/local/share/applications
background-color-transition internationalization report_2024_01_31_quarterly_summary test_should_return_empty_list
find_nearest_neighbours_in_tree registerServiceWorkerCallback HTTP_RESPONSE_STATUS_CODE lib/python3/site-packages/example
https_proxy_environment_variable unsubscribeFromNewsletter JAVA_VIRTUAL_MACHINE_OPTIONS blog/2023/11/how-we-moved-our-data
write_checkpoint_before_shutdown parseQueryStringParameters FOREIGN_KEY_CONSTRAINT_VIOLATION navigation-menu-item-selected
Geschwindigkeitsbegrenzung Wirtschaftswissenschaften anticonstitutionnellement responsabilidades-compartidas
31415926535897932384626433832795028841971 27182818284590452353602874713526624977572 14142135623730950488016887242096980785696 16180339887498948482045868343656381177203
""".split() + [sign * n for sign in "-=_+/" for n in range(20, 26)]
#: One in so many labelled tokens trains no model, but sets the cut.
HELD_OUT = 3
KINDS = ("assign", "access", "hex")


def find_formats(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add the arrays assign, access, hex and token with the spans of each format."""
    rows = with_spans(rows, "assign", ASSIGN, lambda v: F.length(F.regexp_extract(v, ASSIGN, 1)) >= 8, text)
    for name, pattern in (("access", ACCESS), ("hex", HEX), ("token", TOKEN)):
        rows = with_spans(rows, name, pattern, lambda value: F.lit(True), text)
    return rows


def _overlaps(span: Column, spans: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def _codes(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _mean(value: Column, table: Column) -> Column:
    """Mean of table over the pairs of neighbouring characters."""
    size = len(ALPHABET)
    codes = _codes(value)
    n = F.length(value)
    pairs = F.zip_with(F.slice(codes, F.lit(1), n - 1), F.slice(codes, F.lit(2), n - 1), lambda a, b: F.element_at(table, ((a - 1) * size + b).cast("int")))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x) / (n - 1)


def _transitions(counts: dict[str, int]) -> list[float]:
    """Probability of each character after each other; pairs seldom seen go by how common the second one is."""
    size = len(ALPHABET)
    total = sum(counts.values())
    single = [(sum(counts.get(a + b, 0) for a in ALPHABET) + 1) / (total + size) for b in ALPHABET]
    out = []
    for a in ALPHABET:
        seen = [counts.get(a + b, 0) for b in ALPHABET]
        out += [(n + 8 * p) / (sum(seen) + 8) for n, p in zip(seen, single, strict=True)]
    return out


def train_markov(found: DataFrame) -> tuple[Column, float]:
    """The log-likelihood ratio of each character pair, and the mean ratio from which a token is a secret.

    A token that overlaps a fixed format is a labelled secret, one like ORDINARY a labelled
    identifier. Each distinct token counts once, so a text copied a thousand times weighs as one.
    """
    base = F.concat(*KINDS)
    tokens = found.select(F.explode(F.transform("token", lambda t: F.struct(t["value"].alias("value"), _overlaps(t, base).alias("secret")))).alias("t")).select("t.*")
    tokens = tokens.where(F.col("secret") | F.col("value").rlike(ORDINARY)).select(F.when(F.col("secret"), F.regexp_replace("value", NAME, "")).otherwise(F.col("value")).alias("value"), "secret")
    usual = found.sparkSession.range(1).select(F.explode(F.split(F.lit(" ".join(IDENTIFIERS)), " ")).alias("value"), F.lit(False).alias("secret"))
    tokens = tokens.union(usual).where(F.length("value") > 1).groupBy("value").agg(F.max("secret").alias("secret"))
    held_out = F.pmod(F.xxhash64("value"), F.lit(HELD_OUT)) == 0
    pairs = tokens.where(~held_out).select("secret", F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substr("value", i, F.lit(2)))).alias("pair"))
    counts: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for r in pairs.groupBy("secret", "pair").count().collect():  # two per pair of the alphabet at most
        counts[r.secret][r.pair] = r["count"]
    # half of the first model is uniform, for secrets of other alphabets than the formats have
    ratio = [math.log((secret + 1 / len(ALPHABET)) / 2 / ordinary) for secret, ordinary in zip(_transitions(counts[True]), _transitions(counts[False]), strict=True)]
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratio)), ",").cast("array<double>")
    mean = _mean(F.col("value"), table)
    ordinary, secret = tokens.where(held_out).agg(
        F.percentile_approx(F.when(~F.col("secret"), mean), 1 - FALSE_ALARMS, 100_000), F.percentile_approx(F.when(F.col("secret"), mean), 0.01, 100_000)
    ).first()
    # halfway to the secrets, or to what a uniform random string has, where that is less
    uniform = sum(ratio) / len(ratio)
    ordinary = max(0.0, ordinary or 0.0)
    return table, max(ordinary, (ordinary + min(uniform, uniform if secret is None else secret)) / 2)


def random_tokens(table: Column, cut: float) -> Column:
    """The token spans that the Markov models take for secrets and no fixed format covers."""
    base = F.concat(*KINDS)
    return F.filter("token", lambda t: ~_overlaps(t, base) & (_mean(t["value"], table) > cut))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = staged(find_formats(docs).drop("text"), "secrets")
    kinds = [(k, F.col(k)) for k in KINDS]
    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(joined(*kinds), 256).alias("base_sha256"),
        joined(*kinds, ("random", random_tokens(*train_markov(found)))).alias("spans"),
    )


def mask(text: Column, *kinds: Column) -> Column:
    """The text with every span replaced by MASK; spans that overlap are replaced as one."""
    spans = F.array_sort(F.transform(F.concat(*kinds), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(seen: Column, span: Column) -> Column:
        gap = F.substr(text, seen["at"] + 1, span["start"] - seen["at"])
        apart = (span["start"] >= seen["at"]) & ((span["start"] > seen["at"]) | (seen["at"] == 0))
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), F.when(apart, F.concat(seen["out"], gap, F.lit(MASK))).otherwise(seen["out"]).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, lambda seen: F.concat(seen["out"], F.substr(text, seen["at"] + 1, F.length(text)))))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: every document, its secrets replaced by a mask and n_chars counted anew."""
    packed = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    # the models are counted from spans alone; texts are searched again for the result, not staged
    table, cut = train_markov(staged(find_formats(packed.select("text")).drop("text"), "secrets"))
    found = find_formats(packed)
    found = found.select("row", mask(F.col("text"), F.concat(*KINDS), random_tokens(table, cut)).alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return found.select(*(new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))
