"""URL filtering: explicit rules first, gradient-boosted trees for all other addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in ASCII lower case."""
    return F.translate(F.regexp_extract(_rest(url), r"^([^/?#]*)", 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """A struct (``verdict``, ``rule``) of the longest rule that fits, else null.

    A rule is a host and the start of a path, as in ``example.net/en/``. It fits
    the host itself and all its subdomains.
    """
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _ratio(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What the characters of an address tell; nothing is fetched."""
    size, letters = F.length(url), F.array_distinct(F.split(url, ""))
    shares = F.transform(letters, lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0), lambda a, p: a - p * F.ln(p))
    return {"url_length": size, "host_length": F.length(host), "path_length": F.length(path),
            "depth": F.regexp_count(path, F.lit("/[^/]")), "labels": F.regexp_count(host, F.lit(r"\.")),
            "hyphens": F.regexp_count(host, F.lit("-")), "digits": _ratio(F.regexp_count(url, F.lit("[0-9]")), size),
            "parameters": F.when(F.contains(url, F.lit("?")), F.regexp_count(url, F.lit("=")) + 1).otherwise(0),
            "entropy": F.when(size > 0, entropy).otherwise(0.0)}


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], most: int = 10_000, trees: int = 12,
                seed: int = 7) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    Reads ``page_id`` and ``url``; a null url counts as empty. An address that a rule fits gets its verdict.
    The trees judge the others: they learn from about ``most`` addresses that
    rules label, chosen by a hash of the url, from lexical features and from how common the
    suffix (last label) of the host is in the whole table. If rules label no
    address, all are allowed; if all in one way, the others are judged that way.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    parts = pages.select("page_id", url.alias("url"), host(url).alias("host"), path(url).alias("path"))
    parts = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("suffix", F.substring_index("host", ".", -1))
    # Written, the counts have a known size: Spark broadcasts them if they are small.
    suffixes = written(parts.groupBy("suffix").agg(F.count(F.lit(1)).alias("suffix_pages")), "suffixes")
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    known = parts.join(suffixes, "suffix").withColumns(features | {"suffix_length": F.length("suffix")})
    inputs = VectorAssembler(inputCols=[*features, "suffix_length", "suffix_pages"], outputCol="features")

    counts = {r[0]: r[1] for r in parts.where("found is not null").groupBy("found.verdict").count().collect()}
    if len(counts) < 2:
        verdict = F.lit(next(iter(counts), "allow"))
        judged = parts
    else:
        share = int(1_000_000 * min(1.0, most / sum(counts.values())))
        sample = known.where(F.col("found").isNotNull() & (F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(1_000_000)) < share))
        sample = inputs.transform(sample).select("features", (F.col("found.verdict") == "block").cast("double").alias("label"))
        model = GBTClassifier(maxIter=trees, maxDepth=4, seed=seed).fit(written(sample, "url-sample"))
        judged = model.transform(inputs.transform(known))
        verdict = F.when(vector_to_array("probability")[1] >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", verdict).alias("verdict"))
