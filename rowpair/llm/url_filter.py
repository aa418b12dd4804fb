"""Judging URLs by host and path rules, and by boosted trees where no rule fits."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowpair.llm.storage import checkpointed

TRAINING_ROWS = 20_000  # labelled URLs to learn from
BROADCAST_SUFFIXES = 100_000  # more suffixes than this are joined by a shuffle
_FEATURES = ["url_length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "host_parts", "suffix_block_rate", "suffix_share"]


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _with_features(pages: DataFrame, url: str) -> DataFrame:
    text = F.coalesce(F.col(url), F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    share = lambda char: (F.length(text) - F.length(F.replace(text, char, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(F.greatest(share(c), F.lit(1e-9)))))
    count = lambda column, pattern: F.regexp_count(column, F.lit(pattern)).cast("double")
    return pages.withColumns({
        "url_length": F.length(text).cast("double"), "host_length": F.length("host").cast("double"), "depth": count(F.col("path"), "/[^/]"),
        "digit_ratio": count(text, "[0-9]") / length, "entropy": entropy, "parameters": count(text, "[?&][^&#]"),
        "hyphens": count(F.col("host"), "-"), "host_parts": count(F.col("host"), "[^.]+"), "suffix": F.substring_index("host", ".", -2),
    })


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with host, path, rule and verdict for each URL.

    `rules` holds (verdict, rule), such as ("block", "net/fr/"): a host and the
    start of a path. A rule fits its host and all subdomains. The longest rule
    that fits decides. Where none does, rule is null, and gradient-boosted trees
    decide that learned from up to TRAINING_ROWS URLs that rules have judged.
    They see lexical features only: lengths, depth, shares of digits, entropy,
    parameters, and how common and how often blocked the host's last two labels
    are among all URLs that rules have judged. If the rules have not judged URLs both ways, the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. Repeated rows
    are judged alike; other columns pass through unless they have the names of the new ones.
    """
    made = ["host", "path", "rule", "verdict"]
    pages = pages.drop(*[c for c in pages.columns if c.lower() in made])
    given = pages.columns
    fits = F.lit(None).cast("string")
    ruled = F.lit(None).cast("string")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, slash, path = rule.partition("/")
        match = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        fits = F.when(match, rule).otherwise(fits)
        ruled = F.when(match, verdict).otherwise(ruled)
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).withColumns({"rule": fits, "ruled": ruled})

    blocked = (F.col("ruled") == "block").cast("double")
    urls = _with_features(judged.select(url, "host", "path", "ruled").where(F.col(url).isNotNull()).distinct(), url)
    known = urls.where("ruled is not null").withColumn("label", blocked)
    suffixes = checkpointed(known.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count("*").alias("n")))
    found, total, bad = suffixes.agg(F.count("*"), F.sum("n"), F.sum("blocked")).first()
    if not total or bad in (0, total):
        return judged.select(*[F.col(c) for c in given], "host", "path", "rule", F.coalesce("ruled", F.lit(default)).alias("verdict"))
    sample = checkpointed(known.orderBy(F.xxhash64(url), url).limit(TRAINING_ROWS).coalesce(4))
    rate = bad / total
    suffixes = suffixes.select("suffix", ((F.col("blocked") + rate) / (F.col("n") + 1)).alias("suffix_block_rate"), (F.col("n") / total).alias("suffix_share"))
    suffixes = F.broadcast(suffixes) if found <= BROADCAST_SUFFIXES else suffixes
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    complete = lambda rows: vectors.transform(rows.join(suffixes, "suffix", "left").fillna({"suffix_block_rate": rate, "suffix_share": 0.0}))
    training = checkpointed(complete(sample).select("features", "label"))
    model = GBTClassifier(maxIter=15, maxDepth=4, seed=1, cacheNodeIds=False, checkpointInterval=-1).fit(training)
    rest = judged.withColumn("known", F.col("ruled").isNotNull())
    decided = model.transform(complete(_with_features(rest, url)))
    return decided.select(
        *[F.col(c) for c in given], "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"),
    )
