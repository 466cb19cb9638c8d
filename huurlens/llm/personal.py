"""Personal data: rules for known forms, and context patterns learned from them for unseen ones.

The rules find e-mail and IP addresses, payment cards and phone numbers.  These seed a graph
of context patterns (the word before, or the word after) and instances (tokens with digits, also
in groups), so that what stands where phone numbers stand is found in any notation.
Patterns are trusted as far as their instances are, instances as far as their patterns, in a
few rounds; tokens that only trusted patterns introduce are personal data too, such as a card
number with a wrong check digit that stands where card numbers stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huurlens.llm.spans import beyond_rules, locate, report

KINDS = ["email", "ip", "card", "phone"]
#: A match can only start where its first run of characters starts, or where the last match
#: ended (\G), so each run is read once; possessive repeats (++) never give characters back.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "other": r"(?<![A-Za-z0-9@._+-])(?:\(?+[A-Z]{0,3}[0-9]{1,5}(?:(?:\)\x20?+|\x20)(?:[A-Z]{2,6}\x20)?+[0-9]{2,}+(?:-[0-9]++)*+)++(?![A-Za-z0-9])"
             r"|(?=[A-Za-z0-9@._+-]{7})[A-Za-z]*+[0-9][A-Za-z0-9]*+(?:[@._+-]++[A-Za-z0-9]++)*+)",
}
#: What a token must hold at least to be of a kind, in whatever notation.
LIKELY = {"email": "@", "ip": r"^[0-9]+(\.[0-9]+){3,}$", "card": "([0-9][^0-9]*){8}", "phone": r"^[0-9() .+-]+$"}
ROUNDS = 3  # of scoring patterns and instances in turn
SUPPORT = 5  # different seeds that a pattern needs
TRUST = 0.6  # score from which an instance counts as found


def _valid() -> F.Column:
    """Whether a match meets its kind's rule on values."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    octets = F.forall(F.split("match", r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.lpad(F.ltrim(p, F.lit("0")), 3, "0") <= "255"))
    return (F.when(F.col("kind") == "ip", octets)
            .when(F.col("kind") == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
            .when(F.col("kind") == "phone", F.length(digits).between(9, 15))
            .when(F.col("kind") == "other", F.length("match") >= 7).otherwise(True))


def _patterns() -> F.Column:
    """The contexts of a match: the word before it and the word after it, lower-case."""
    before = F.lower(F.regexp_extract("lead", r"([^\x20\x09-\x0D]*)[\x20\x09-\x0D]*$", 1))
    after = F.lower(F.regexp_extract("trail", r"^[\x20\x09-\x0D]*([^\x20\x09-\x0D]*)", 1))
    return F.filter(F.array(F.concat(F.lit("<"), before), F.concat(F.lit(">"), after)), lambda p: F.length(p) > 1)


def _likely() -> F.Column:
    """Whether a token can be of the kind that its contexts suggest."""
    return F.coalesce(*[F.when(F.col("kind") == kind, F.col("match").rlike(rule)) for kind, rule in LIKELY.items()])


def score_instances(seen: DataFrame) -> DataFrame:
    """Instances (``match``) that are no seeds, with the ``kind`` they are trusted to be and a ``score``.

    ``seen`` has a row per occurrence: ``match``, ``pattern`` and ``seed``, the kind or null.
    A pattern's trust for a kind is the share of its instances that are seeds or that another
    pattern vouches for; what a pattern says of an instance never comes back to itself.  An
    instance's score is that of its best pattern.
    """
    edges = seen.groupBy("match", "pattern").agg(F.max("seed").alias("seed")).checkpoint()
    kinds = edges.where("seed is not null").groupBy("pattern", F.col("seed").alias("kind")).agg(F.count("*").alias("seeds"))
    kinds = kinds.where(F.col("seeds") >= SUPPORT)
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    patterns = kinds.join(sizes, "pattern").withColumn("trust", F.col("seeds") / F.col("size")).checkpoint()
    fresh = edges.where("seed is null").select("match", "pattern")
    sure = (F.col("trust") >= TRUST).cast("int")
    for _ in range(ROUNDS - 1):
        links = fresh.join(patterns.select("pattern", "kind", "trust"), "pattern")
        vouched = links.groupBy("match", "kind").agg(F.sum(sure).alias("vouching")).where("vouching > 0")
        gained = links.join(vouched, ["match", "kind"]).where(F.col("vouching") > sure).groupBy("pattern", "kind").agg(F.count("*").alias("gained"))
        patterns = patterns.drop("gained").join(gained, ["pattern", "kind"], "left").withColumn(
            "trust", (F.col("seeds") + F.coalesce("gained", F.lit(0))) / F.col("size")).checkpoint()
    best = fresh.join(patterns, "pattern").groupBy("match").agg(F.max(F.struct(F.col("trust").alias("score"), "kind")).alias("best"))
    return best.select("match", "best.kind", "best.score").where(F.col("score") >= TRUST)


def find_personal(docs: DataFrame) -> DataFrame:
    """All personal spans: ``doc``, ``text_hash``, ``kind``, ``start``, ``end``, ``match`` and ``base`` (found by rule)."""
    found = locate(docs, PATTERNS, "[0-9@]").where(_valid())
    found = found.withColumn("base", F.col("kind") != "other").withColumn("patterns", _patterns()).checkpoint()
    apart = beyond_rules(found).checkpoint()
    scored = score_instances(apart.select("match", F.explode("patterns").alias("pattern"), F.when(F.col("base"), F.col("kind")).alias("seed")))
    columns = ["doc", "text_hash", "kind", "start", "end", "match", "base"]
    new = apart.where("not base").drop("kind").join(scored, "match").where(_likely()).select(columns)
    return apart.where("base").select(columns).unionByName(new)


def personal_report(docs: DataFrame) -> DataFrame:
    """Every document with counts per kind, a digest of the spans found by rule, and all spans."""
    return report(docs, find_personal(docs), KINDS, ["rank", "start"])
