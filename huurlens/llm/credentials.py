"""Leaked credentials: rules for known forms, and a randomness test battery for unknown ones.

Keys and tokens are random characters, ordinary tokens are not.  Each long token's encoding
is inferred (hex, letters, base 32, 36 or 64) and its characters tested for uniform frequency, for runs,
for serial correlation and for the letters that words are made of.  Among tokens of similar length
and equal encoding, those for which randomness is rejected are ordinary text.  The rest are reported
as random, as far as ordinary tokens are estimated to stay a small share of what is reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huurlens.llm.spans import beyond_rules, locate, report

KINDS = ["assign", "access", "hex"]
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
}
#: Characters in order of value, by encoding; base 64 in both its alphabets.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower26": "abcdefghijklmnopqrstuvwxyz",
    "lower36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
SHORTEST = 20  # characters of a token that is tested
#: How common the letters a to z are in Western European text, per thousand.
COMMON = (80, 15, 28, 42, 150, 15, 20, 35, 72, 5, 12, 45, 28, 80, 55, 20, 5, 68, 68, 72, 40, 15, 15, 3, 8, 8)
RATE = 0.05  # false discovery rate: of rejected randomness, and of ordinary tokens among those reported
UPPER_HALF = 2  # last tenth of a decade of p-values above one half


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution (Zelen and Severo's polynomial, error below 1e-7)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    upper = F.exp(-z * z / 2) / 2.5066282746310002 * poly
    return F.when(z >= 0, upper).otherwise(1 - upper)


def _encoding() -> Column:
    """The narrowest alphabet that fits ``plain``; plain numbers get the widest, in which they are far from random."""
    token = F.col("plain")
    return (F.when(token.rlike("^[0-9]+$"), "base64").when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex")
            .when(token.rlike("^[A-Z2-7]+$"), "base32").when(token.rlike("^[a-z]+$"), "lower26").when(token.rlike("^[0-9a-z]+$"), "lower36")
            .when(token.rlike("^[0-9A-Z]+$"), "upper36").otherwise("base64"))


def _ungrouped() -> Column:
    """The token without the hyphens between its groups, as in a UUID, if enough of it is left."""
    joined = F.regexp_replace("match", "(?<=[A-Za-z0-9])-(?=[A-Za-z0-9])", "")
    return F.when(F.length(joined) >= SHORTEST, joined).otherwise(F.col("match"))


def _wordiness() -> Column:
    """How far the letters of ``plain`` lean to those common in words, in standard deviations of random letters."""
    logs = [math.log(n) for n in COMMON]
    mean = sum(logs) / 26
    spread = math.sqrt(sum((x - mean) ** 2 for x in logs) / 26)
    weights = ", ".join(f"{(x - mean) / spread:.4f}D" for x in logs)
    letters = F.regexp_replace(F.lower("plain"), "[^a-z]", "")
    total = F.aggregate(F.split(letters, ""), F.lit(0.0), lambda a, c: a + F.coalesce(F.get(F.expr(f"array({weights})"), F.ascii(c) - 97), F.lit(0.0)))
    return total / F.sqrt(F.greatest(F.length(letters), F.lit(1)))


def _smallest_of(tests: int, p: Column) -> Column:
    """Chance that the smallest of so many p-values is at most ``p``; written so that tiny ones keep their digits."""
    return -F.expm1(tests * F.log1p(-F.least(p, F.lit(1 - 1e-15))))


def measure_randomness(tokens: DataFrame) -> DataFrame:
    """Add ``encoding`` and ``p``, the chance that random characters look as uneven as these.

    ``p`` is that of the smallest p-value of the battery, given the number of its tests, so that it
    is spread evenly for random tokens.  Hex digits hold too few letters to be told from words by them.
    """
    coded = tokens.withColumn("plain", _ungrouped()).withColumn("encoding", _encoding()).withColumn("wordy", _wordiness())
    plain = F.when(F.col("encoding") == "hex", F.lower("plain")).otherwise(F.translate("plain", "-_", "+/"))
    alphabet = F.element_at(F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair]), F.col("encoding"))
    coded = coded.withColumn("alphabet", alphabet).withColumn("chars", F.split(plain, ""))
    coded = coded.withColumn("v", F.expr("transform(chars, c -> double(locate(c, alphabet) - 1))"))
    coded = coded.withColumn("n", F.size("v").cast("double")).withColumn("k", F.length("alphabet").cast("double"))
    coded = coded.withColumn("squares", F.expr("aggregate(array_distinct(v), 0D, (a, x) -> a + power(size(filter(v, y -> y = x)), 2))"))
    coded = coded.withColumn("runs", F.expr("1D + size(filter(sequence(1, size(v) - 1), i -> (v[i] < k / 2) != (v[i - 1] < k / 2)))"))
    coded = coded.withColumn("lagged", F.expr(
        "aggregate(sequence(1, size(v) - 1), 0D, (a, i) -> a + (v[i] - (k - 1) / 2) * (v[i - 1] - (k - 1) / 2))"))
    n, k = F.col("n"), F.col("k")
    uneven = (F.col("squares") * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    runs = (F.col("runs") - (n + 1) / 2) / F.sqrt((n - 1) / 4)
    serial = F.col("lagged") / ((k * k - 1) / 12) / F.sqrt(n - 1)
    smallest = F.least(_tail(uneven), 2 * _tail(F.abs(runs)), 2 * _tail(F.abs(serial)))
    both = F.least(smallest, _tail(F.col("wordy")), F.lit(1.0))
    battery = F.when(F.col("encoding") == "hex", _smallest_of(3, F.least(smallest, F.lit(1.0)))).otherwise(_smallest_of(4, both))
    p = F.greatest(F.least(battery, F.lit(1.0)), F.lit(1e-30))
    return coded.select(*tokens.columns, "encoding", p.alias("p"))


def keep_random(tested: DataFrame, rate: float = RATE) -> DataFrame:
    """Tokens that are taken for random, at this false discovery rate on both sides.

    Families are tokens of one encoding whose lengths share a power of two.  The step-up rule
    first rejects randomness for the tokens that are surely ordinary.  Where these abound, some look
    random by chance, so the reported tokens end at the smallest p-value down to which ordinary ones
    are at most ``rate`` of them: random tokens have evenly spread p-values, so twice the tokens
    above one half tells how many there are, and what goes beyond is ordinary.  Both rules work on
    counts of p-values per tenth of a decade, so their cost does not grow with the tokens.
    """
    graded = tested.withColumn("class", F.floor(F.log2(F.length("match")))).withColumn("grade", F.floor(-10 * F.log10("p")))
    counts = graded.groupBy("encoding", "class", "grade").agg(F.count("*").alias("n"))
    family = Window.partitionBy("encoding", "class")
    at_most, at_least = (F.sum("n").over(family.orderBy(order)) for order in (F.col("grade").desc(), F.col("grade")))
    rejects = F.pow(F.lit(10.0), -F.col("grade") / 10) * F.sum("n").over(family) <= rate * at_most
    above = F.coalesce(F.sum(F.when(F.col("grade") <= UPPER_HALF, F.col("n"))).over(family), F.lit(0))
    random = (above + 1) / (1 - 10 ** (-(UPPER_HALF + 1) / 10))  # one more, as in estimates that must not fall short
    ordinary = at_least - random * (1 - F.pow(F.lit(10.0), -(F.col("grade") + 1) / 10))
    cut = counts.withColumn("rejects", rejects).withColumn("pure", ordinary <= rate * at_least).groupBy("encoding", "class").agg(
        F.min(F.when(F.col("rejects"), F.col("grade"))).alias("cut"), F.max(F.when(F.col("pure"), F.col("grade"))).alias("last"))
    return graded.join(cut, ["encoding", "class"]).where("(cut is null or grade < cut) and grade <= last").select(tested.columns)


def find_credentials(docs: DataFrame) -> DataFrame:
    """All credential spans: ``doc``, ``text_hash``, ``kind``, ``start``, ``end``, ``match`` and ``base`` (found by rule)."""
    found = locate(docs, PATTERNS, "[0-9:=]|AKIA|[A-Za-z+/_-]{20}")
    found = found.where((F.col("kind") != "assign") | (F.length(F.regexp_extract("match", ASSIGN, 1)) >= 6))
    found = beyond_rules(found.withColumn("base", F.col("kind") != "random")).checkpoint()
    columns = ["doc", "text_hash", "kind", "start", "end", "match"]
    known = found.where("base").select(*columns, "base")
    new = keep_random(measure_randomness(found.where("not base").select(columns)).checkpoint())
    return known.unionByName(new.select(*columns, F.lit(False).alias("base")))


def credentials_report(docs: DataFrame) -> DataFrame:
    """Every document with counts per kind, a digest of the spans found by rule, and all spans."""
    full = report(docs, find_credentials(docs), [*KINDS, "random"], ["start", "rank"])
    return full.drop("n_random")
