"""URL filtering by rules, and by boosted trees on lexical features where no rule fits."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.tables import saved, without


@dataclass(frozen=True)
class Rule:
    """Covers a host and its subdomains where the path starts with the rule's: ``example.org/en/``."""

    verdict: str
    address: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, rest = self.address.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)


def parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host, and path, of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    found = [F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2)]
    return F.translate(found[0], string.ascii_uppercase, string.ascii_lowercase), found[1]


def _entropy(text: Column) -> Column:
    """Bits per character, from the share of each distinct character."""
    size = F.greatest(F.length(text), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: size - F.length(F.replace(text, c, F.lit(""))))
    return -F.aggregate(counts, F.lit(0.0), lambda total, n: total + F.when(n > 0, n / size * F.log2(n / size)).otherwise(0.0))


def features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Lexical features of a URL; a null one counts as empty."""
    text = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def times(column: Column, pattern: str) -> Column:
        return F.length(column) - F.length(F.regexp_replace(column, pattern, ""))

    return {"url_length": F.length(text), "host_length": F.length(host), "depth": times(path, "/"),
            "labels": times(host, r"\."), "hyphens": times(host, "-"), "digit_share": times(text, "[0-9]") / size,
            "path_digits": times(path, "[0-9]"), "parameters": times(text, "[?&]"), "entropy": _entropy(text)}


def judge(df: DataFrame, rules: list[Rule], url: str = "url", rounds: int = 15, sample: int = 1_000_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each row.

    The longest fitting rule decides. URLs decided by rules are the labelled ones
    that the trees learn from, about ``sample`` of them at most; the trees decide on
    the rest. Besides the URL's own text they see how frequent its host's suffix is and
    how often labelled URLs of that suffix are blocked, drawn toward the overall
    share where there are few. For a URL that the trees learn from, that share comes
    from the other half of the labelled ones, so it never tells the URL's own label. If rules give only one verdict, or none, the rest
    is allowed. Null URLs have an empty host and path. An empty table gives an empty one.
    """
    plain = without(df, ["host", "path", "rule", "verdict"])
    host, path = parts(F.col(f"`{url}`"))
    rows = plain.withColumn("host", host).withColumn("path", path)
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for each in sorted(rules, key=lambda r: len(r.address)):
        fits = each.fits(F.col("host"), F.col("path"))
        rule, ruled = F.when(fits, each.address).otherwise(rule), F.when(fits, each.verdict).otherwise(ruled)
    rows = rows.withColumn("rule", rule)

    suffix = F.substring_index("host", ".", -2)
    values = features(F.col("url"), F.col("host"), F.col("path"))
    urls = (df.select(F.col(f"`{url}`").alias("url")).withColumn("host", parts(F.col("url"))[0]).withColumn("path", parts(F.col("url"))[1])
            .withColumn("blocked", (ruled == "block").cast("double")).withColumn("suffix", suffix))
    half = F.coalesce(F.crc32("url") % 2, F.lit(0))
    second = F.when(half == 1, F.col("blocked"))
    counts = urls.groupBy("suffix").agg(F.count(F.lit(1)).alias("all"), F.count("blocked").alias("labelled"),
                                        F.coalesce(F.sum("blocked"), F.lit(0.0)).alias("blocks"),
                                        F.count(second).alias("second_labelled"), F.coalesce(F.sum(second), F.lit(0.0)).alias("second_blocks"))
    counts = saved(counts, "url_suffixes")
    total = counts.agg(F.sum("all").alias("n"), F.sum("labelled").alias("labelled"), F.sum("blocks").alias("blocks")).first()
    if not total.labelled or total.blocks in (0, total.labelled):
        return rows.withColumn("verdict", F.coalesce(ruled, F.lit("allow")))

    share = total.blocks / total.labelled

    def drawn_in(blocks: Column, labelled: Column) -> Column:
        return (blocks + 20 * share) / (labelled + 20)

    suffixes = saved(counts.select(
        "suffix", F.log(F.col("all") / total.n).alias("suffix_frequency"), drawn_in(F.col("blocks"), F.col("labelled")).alias("suffix_blocked"),
        drawn_in(F.col("second_blocks"), F.col("second_labelled")).alias("blocked_in_second"),
        drawn_in(F.col("blocks") - F.col("second_blocks"), F.col("labelled") - F.col("second_labelled")).alias("blocked_in_first")), "url_suffixes")
    names = [*values, "suffix_frequency", "suffix_blocked"]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    drawn = urls.where("blocked is not null").where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample / total.labelled)))
    elsewhere = F.when(half == 1, F.col("blocked_in_first")).otherwise(F.col("blocked_in_second")).alias("suffix_blocked")
    training = saved(drawn.join(suffixes, "suffix").select("blocked", *[v.cast("double").alias(k) for k, v in values.items()],
                                                           "suffix_frequency", elsewhere), "labelled_urls")
    model = GBTClassifier(labelCol="blocked", maxIter=rounds, maxDepth=4, seed=1).fit(assembler.transform(training))

    # Each distinct URL without a rule is judged once.
    open_urls = urls.where("blocked is null").dropDuplicates(["url"]).join(suffixes, "suffix")
    judged = model.transform(assembler.transform(open_urls.select("url", *[v.cast("double").alias(k) for k, v in values.items()],
                                                                  "suffix_frequency", "suffix_blocked")))
    verdicts = saved(judged.select(F.col("url").alias("judged url"), F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("model verdict")), "url_verdicts")
    return (rows.join(verdicts, F.col(f"`{url}`").eqNullSafe(F.col("judged url")), "left")
            .withColumn("verdict", F.coalesce(ruled, "model verdict")).drop("judged url", "model verdict"))
