"""URL filter: host and path rules first, then gradient-boosted trees on lexical features.

The trees learn from labelled URLs how blocked addresses look, and judge the URLs
that no rule fits. Unless other labels are given, the rules provide them.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The trees learn from about so many labelled URLs at most, chosen by hash.
TRAINING_ROWS = 100_000
LEXICAL = ["length", "host_length", "host_hyphens", "depth", "labels", "digit_ratio", "symbol_ratio", "parameters", "has_fragment", "entropy", "longest_segment"]
SUFFIX_STATISTICS = ["suffix_share", "site_share"]


def _matched(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def split_url(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add host (A-Z in lower case) and path; both are empty for a null url or one without ://."""
    host = F.translate(_matched(F.col(url), 1), string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumn("host", host).withColumn("path", _matched(F.col(url), 2))


def apply_rules(urls: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add the rule that fits each URL best and what it says; both null if none fits.

    A rule such as `example.com/de/` fits the host and its subdomains, on paths
    that start with `/de/`. The longest fitting rule wins. The rules become one
    expression, so they should number hundreds at most.
    """
    best, says = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit("/" + path))
        best, says = F.when(fits, rule).otherwise(best), F.when(fits, rules[rule]).otherwise(says)
    return urls.withColumn("rule", best).withColumn("ruled", says)


def lexical_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add the features that the characters of a URL give."""
    text = F.coalesce(F.col(url), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda sum_, c: sum_ - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    values = {
        "length": F.length(text),
        "host_length": F.length("host"),
        "host_hyphens": F.regexp_count("host", F.lit("-")),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")),
        "labels": F.size(F.split("host", r"\.")),
        "digit_ratio": F.regexp_count(text, F.lit("[0-9]")) / size,
        "symbol_ratio": F.regexp_count(text, F.lit("[^A-Za-z0-9]")) / size,
        "parameters": F.regexp_count(text, F.lit("[?&][^=&#]+=")),
        "has_fragment": F.contains(text, F.lit("#")).cast("int"),
        "entropy": entropy,
        "longest_segment": F.array_max(F.transform(F.split("path", "/"), lambda part: F.length(part))),
    }
    return urls.withColumns({name: value.cast("double") for name, value in values.items()})


def suffix_statistics(urls: DataFrame) -> DataFrame:
    """Add the share of blocked URLs among the labelled ones of the same top domain, and of the same site.

    Shares lean towards the overall share where few URLs are labelled. URLs that a
    rule fits do not count: a rule for a whole domain says nothing about the others.
    """
    known = F.when(F.col("rule").isNull(), F.col("known"))
    keyed = urls.withColumn("suffix_key", F.substring_index("host", ".", -1)).withColumn("site_key", F.substring_index("host", ".", -2))
    blocked = F.avg((known == "block").cast("double"))
    overall = keyed.agg(F.coalesce(blocked, F.lit(0.5))).first()[0]
    for kind in ("suffix", "site"):
        labelled = F.count(known)
        share = (F.coalesce(blocked, F.lit(0.0)) * labelled + 10 * overall) / (labelled + 10)
        keyed = keyed.join(keyed.groupBy(f"{kind}_key").agg(share.alias(f"{kind}_share")), f"{kind}_key")
    return keyed.drop("suffix_key", "site_key")


def fit(features: DataFrame, training_rows: int = TRAINING_ROWS) -> GBTClassificationModel | None:
    """Trees fitted on labelled rows; None if the labels are not of both kinds."""
    labelled = features.where("known IS NOT NULL").withColumn("label", (F.col("known") == "block").cast("double"))
    kinds = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return None
    parts = 1 << 20
    share = min(1.0, training_rows / sum(kinds.values()))
    sample = labelled.where(F.pmod(F.xxhash64(*LEXICAL, "host", "path"), F.lit(parts)) < int(share * parts))
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=10, maxDepth=4, seed=7).fit(sample.select("features", "label"))


def judge_urls(urls: DataFrame, rules: dict[str, str], labels: Column | None = None, threshold: float = 0.5) -> DataFrame:
    """Add host, path, rule, block_score and verdict (`allow` or `block`) to every URL of a stored table.

    The rule's word is final; the trees decide the rest. `labels` (block, allow or
    null) may use the columns host, path, rule and ruled, the rule's word. Without labels of both
    kinds, URLs that no rule fits are allowed. Null and malformed URLs are judged
    like any other. Columns that have one of the new names are replaced.
    """
    known = [c for c in urls.columns if c not in {*LEXICAL, *SUFFIX_STATISTICS, "host", "path", "rule", "ruled", "known", "block_score", "verdict"}]
    split = apply_rules(split_url(urls.select(*[F.col(f"`{c}`") for c in known])), rules)
    split = split.withColumn("known", F.col("ruled") if labels is None else labels)
    columns = LEXICAL + SUFFIX_STATISTICS
    features = VectorAssembler(inputCols=columns, outputCol="features").transform(suffix_statistics(lexical_features(split)))
    model = fit(features)
    if model is None:
        scored = features.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(features).withColumn("block_score", vector_to_array("probability")[1])
    verdict = F.coalesce("ruled", F.when(F.col("block_score") >= threshold, "block").otherwise("allow"))
    return scored.withColumn("verdict", verdict).select(*[F.col(f"`{c}`") for c in known], "host", "path", "rule", "verdict", "block_score")
