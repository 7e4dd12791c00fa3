"""Different spellings of one venue, found in the match documents alone.

Two names are spellings of one ground if most matches under both were played in the
same city and most of their words are the same. They are candidates for repair
rules; known rules only serve to say how well this works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.functions.text import null_if_token
from creasekit.operators.lookup import sized

#: Share of the words of two names that must be common to both.
COMMON_WORDS = 0.6


def venue_names(raw: DataFrame) -> DataFrame:
    """Every venue name with its ``matches``, its usual ``city`` and its ``words``."""
    name = F.trim(F.split_part("info.venue", F.lit(","), F.lit(1)))
    rows = raw.select(name.alias("venue_name"), F.lower(F.trim(null_if_token(F.col("info.city")))).alias("city"))
    counts = rows.where("venue_name <> ''").groupBy("venue_name", "city").agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("city").isNotNull(), F.struct("n", "city"))
    words = F.array_distinct(F.filter(F.split(F.lower("venue_name"), r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    return counts.groupBy("venue_name").agg(F.sum("n").alias("matches"), F.max(known)["city"].alias("city")).withColumn("words", words)


def same_ground(names: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of names that are spellings of one ground. Only names with a city and a word in common are compared."""
    by_word = names.select("venue_name", "city", "words", F.explode("words").alias("word"))
    a, b = (by_word.select("city", "word", F.col("venue_name").alias(n), F.col("words").alias(f"{n}_words")) for n in "ab")
    pairs = a.join(b, ["city", "word"]).where("a < b").dropDuplicates(["a", "b"])
    common, both = F.size(F.array_intersect("a_words", "b_words")), F.size(F.array_union("a_words", "b_words"))
    return pairs.where(common >= COMMON_WORDS * both).select("a", "b")


def find_venue_aliases(raw: DataFrame) -> DataFrame:
    """Every venue name with its ``ground``, the most used spelling of it, and its ``matches``."""
    names = sized(venue_names(raw))
    links = same_ground(names)
    links = sized(links.union(links.select("b", "a")))
    # Names take the best spelling around them until none changes: as many times as a chain of spellings is long.
    best = names.select("venue_name", F.struct((-F.col("matches")).alias("rank"), F.col("venue_name").alias("ground")).alias("best"))
    while True:
        best = sized(best)
        around = links.join(best, F.col("b") == F.col("venue_name")).groupBy("a").agg(F.min("best").alias("near"))
        nearer = best.join(around, F.col("venue_name") == F.col("a"), "left").select(
            "venue_name", F.least("best", F.coalesce("near", "best")).alias("now"), "best")
        nearer = sized(nearer)
        if nearer.where("now <> best").isEmpty():
            break
        best = nearer.select("venue_name", F.col("now").alias("best"))
    return names.join(best, "venue_name").select("venue_name", F.col("best.ground").alias("ground"), "matches")


def judge(found: DataFrame, rules: DataFrame) -> tuple[float, float]:
    """Precision and recall of the pairs of spellings against the alias rules, through which names may be linked in turn."""
    alias = rules.where("rule_kind = 'venue_alias'").orderBy("rule_id").select("match_venue", "new_value").collect()
    ground: dict[str, str] = {}
    for old, new in alias:  # a small table of hand-written rules
        ground |= {old: ground.get(old, old), new: ground.get(new, new)}
        ground = {name: ground[new] if own == ground[old] else own for name, own in ground.items()}
    known = found.sparkSession.createDataFrame(list(ground.items()), "venue_name string, known string")
    rows = found.join(known, "venue_name", "left").select("ground", F.coalesce("known", "venue_name").alias("known"))

    def pairs(*by: str) -> int:
        return rows.groupBy(*by).count().agg(F.sum(F.expr("count * (count - 1) div 2"))).first()[0] or 0

    right = pairs("ground", "known")
    return right / max(1, pairs("ground")) if pairs("ground") else 1.0, right / pairs("known") if pairs("known") else 1.0
