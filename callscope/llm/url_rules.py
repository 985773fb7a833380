"""Judge urls by given host and path rules, and by rules mined from the urls that those decide.

Frequent combinations of url tokens that go with a verdict become association rules. A mined rule
is indexed under its rarest token, so that a url only meets rules it shares that token with.
Everything here is a DataFrame or SQL function.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdict, host and path of each rule. A rule covers its host's subdomains and all longer paths.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
DEFAULT = "allow"
VERDICTS = ("block", "allow")


def host_of(url: Column) -> Column:
    """Lower-cased text between the first :// and the next slash, question mark or hash."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """Text from the end of the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest fitting rule as a struct (size, rule, decided); its fields are NULL if none fits."""
    fits = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
                   F.struct(F.lit(len(name + start)).alias("size"), F.lit(name + start).alias("rule"), F.lit(verdict).alias("decided")))
            for verdict, name, start in rules]
    return F.greatest(*fits, F.lit(None), F.lit(None))


def tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path, each marked with where it stands. Numbers are left out."""
    def parts(text: Column, mark: str) -> Column:
        words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}-]+"), lambda w: ~w.rlike(r"^[\d-]*$"))
        return F.transform(words, lambda w: F.concat(F.lit(mark), w))
    return F.array_distinct(F.concat(parts(host, "host:"), parts(path, "path:")))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules (antecedent, learned, confidence, support, pivot) from ``labelled``
    (tokens, verdict), by FP-growth.

    Of rules with the same verdict, one that adds tokens to another without gaining confidence is
    dropped. ``pivot`` is the antecedent's rarest token. No labelled rows give no rules.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    verdict = F.element_at("consequent", 1)
    found = model.associationRules.where(verdict.startswith("verdict:")).select(
        F.array_sort("antecedent").alias("antecedent"), F.substring(verdict, 9, 20).alias("learned"), "confidence", "support")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("token"), "freq")
    listed = found.withColumn("token", F.explode("antecedent"))
    # A shorter rule shares a token with every rule it makes needless.
    short, long = listed.alias("short"), listed.alias("long")
    needless = long.join(short, (F.col("short.token") == F.col("long.token")) & (F.col("short.learned") == F.col("long.learned"))
                         & (F.size("short.antecedent") < F.size("long.antecedent"))
                         & (F.col("short.confidence") >= F.col("long.confidence"))
                         & (F.size(F.array_except("short.antecedent", "long.antecedent")) == 0), "left_semi")
    pivots = listed.join(single, "token").groupBy("antecedent", "learned", "confidence", "support").agg(
        F.min_by("token", F.struct("freq", "token")).alias("pivot"))
    return pivots.join(needless.select("antecedent", "learned").distinct(), ["antecedent", "learned"], "left_anti")


def judge(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, page_id: str = "page_id", url: str = "url",
          min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Verdict on every url: page_id, host, path, rule and verdict (allow or block).

    Where no given rule fits, the mined rule of highest confidence (then support) decides, and else
    the url is allowed. A NULL url or one without :// has an empty host and path, which no rule
    fits. Rows with the same page_id and url get the same verdict.
    """
    located = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = located.withColumn("given", longest_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "given.rule", F.col("given.decided").alias("verdict"))
    split = tokens(F.col("host"), F.col("path"))
    learned = mine_rules(ruled.where("verdict is not null").select(split.alias("tokens"), "verdict"), min_support, min_confidence)
    # Equal hosts and paths are judged once.
    open_urls = ruled.where("verdict is null").select("host", "path").distinct().withColumn("tokens", split)
    met = open_urls.withColumn("pivot", F.explode("tokens")).join(learned, "pivot")
    fitting = met.where(F.size(F.array_except("antecedent", "tokens")) == 0)
    best = fitting.groupBy("host", "path").agg(F.max_by("learned", F.struct("confidence", "support", "antecedent")).alias("learned"))
    judged = ruled.where("verdict is null").drop("verdict").join(best, ["host", "path"], "left")
    return ruled.where("verdict is not null").unionByName(
        judged.select("page_id", "host", "path", "rule", F.coalesce("learned", F.lit(DEFAULT)).alias("verdict")))
