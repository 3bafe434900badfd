"""Allow or block URLs: by host and path rules, else by a model of their characters.

The model is a logistic regression on hashed character n-grams of host and path. It learns from a
small labelled table of URLs; without one, from a bounded sample of the URLs that rules decide.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast.llm.tables import saved
from paxcast.sources.tables import read_table

# (host, path, verdict): holds for the host and its subdomains where the path starts like this.
RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
SAMPLE_ROWS = 10_000  # labelled URLs that the model is fitted on, at most; half of them for each label
GRAMS = (3, 4, 5)
FEATURES = 1 << 14


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host, A-Z as a-z, and path of a column of URLs; empty where the URL is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(F.col(url), F.instr(url, "://") + 3, F.length(url)))
    part = lambda pattern: F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))
    return F.translate(part(r"^([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase), part(r"^[^/?#]*([^?#]*)")


def _grams(column: str) -> Column:
    runs = [F.when(F.length(column) >= n, F.transform(F.sequence(F.lit(1), F.length(column) - n + 1), lambda i, n=n: F.concat(F.lit(f"{column} "), F.substring(F.col(column), i, F.lit(n)))))
            for n in GRAMS]
    return F.concat(*[F.coalesce(r, F.array().cast("array<string>")) for r in runs])


def _with_features(urls: DataFrame) -> DataFrame:
    hashes = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashes.transform(urls.withColumn("grams", F.concat(_grams("host"), _grams("path")))).drop("grams")


def _decided(rules: list[tuple[str, str, str]], value) -> Column:
    """``value(host, path, verdict)`` of the longest rule that fits, else null."""
    fits = lambda host, path: ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    return F.coalesce(*[F.when(fits(host, path), F.lit(value(host, path, verdict))) for host, path, verdict in ordered], F.lit(None).cast("string"))


def url_verdicts(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict, and score, the model's probability of ``block``.

    ``labelled`` has the columns url and verdict. With labels of one kind or none at all, that kind,
    or ``allow``, is the verdict where no rule fits, and score is null. Other columns are ignored.
    """
    def parsed(frame: DataFrame, *names: str) -> DataFrame:
        host, path = host_and_path("url")
        return frame.select(*names, host.alias("host"), path.alias("path"))

    urls = (parsed(pages, "page_id").withColumn("rule", _decided(rules, lambda h, p, v: h + p))
            .withColumn("ruled", _decided(rules, lambda h, p, v: v)))
    known = parsed(labelled, "verdict") if labelled is not None else urls.where("ruled is not null").withColumn("verdict", F.col("ruled"))
    known = known.select("host", "path", "verdict", (F.col("verdict") == "block").cast("double").alias("label")).distinct()
    # Half of the sample for each label, so that a rare one is learned too.
    halves = [known.where(F.col("label") == label).orderBy(F.xxhash64("host", "path"), "verdict").limit(SAMPLE_ROWS // 2) for label in (0.0, 1.0)]
    known = saved(halves[0].union(halves[1]).select("host", "path", "label"), "labelled-urls")
    kinds = [r.label for r in known.select("label").distinct().collect()]
    if len(kinds) < 2:
        rest = F.lit("block" if kinds == [1.0] else "allow")
        return urls.withColumn("verdict", F.coalesce("ruled", rest)).withColumn("score", F.lit(None).cast("double")).drop("ruled")
    model = LogisticRegression(maxIter=30, regParam=0.001, standardization=False).fit(_with_features(known.coalesce(1)))
    scored = model.transform(_with_features(urls)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return url_verdicts(read_table(spark, folder, "pages"))
