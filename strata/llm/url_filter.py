"""Filtering web pages by their address: rules first, boosted trees for everything else.

A rule names a host and the start of a path and settles all addresses below them. The
addresses that rules settle are also the labelled examples from which gradient-boosted trees
learn to judge the rest. The trees see how an address is built (length, depth, share of digits,
entropy, parameters, host parts) and how often labelled addresses with the same host suffix or first folder
are blocked.

These rates are counted over all labelled addresses and kept in a fixed number of hashed
counters, so they can be sent to every task at any size. Only the trees are fitted on a sample.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table
from strata.sources.workspace import shared_root

ALLOW, BLOCK = "allow", "block"
# Host and path start -> verdict.
PAGE_RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}
RESULTS = ("host", "path", "rule", "verdict", "block_score")

COUNTERS = 1 << 16
PRIOR_ROWS = 20  # a rate counts as if this many addresses of average kind stood behind it


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of an address; both empty without ``://`` or for NULL."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.regexp_extract(F.coalesce(url, F.lit("")), pattern, group)
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that covers the host or a parent domain of it and the start of the path, or NULL."""
    result = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        covers = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        result = F.when(covers, F.lit(rule)).otherwise(result)
    return result


def entropy(text: Column) -> Column:
    """Shannon entropy of the characters of ``text`` in nats; 0 for empty text."""
    size = F.length(text)
    times = lambda c: size - F.length(F.replace(text, c, F.lit("")))
    weighted = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                           lambda total, c: total + F.when(c == "", 0.0).otherwise(times(c) * F.ln(times(c))))
    return F.when(size > 0, F.ln(size) - weighted / size).otherwise(0.0)


def lexical_features(url: Column, host: Column, path: Column) -> list[Column]:
    """How an address is built, as numbers."""
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return [F.length(url), F.length(host), F.length(path), count(host, r"\."), count(host, "-"),
            count(path, "/[^/]"), count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
            entropy(url), entropy(host), count(query, "[^&]+"), count(url, "%[0-9A-Fa-f]{2}")]


def grouping_keys(host: Column, path: Column) -> list[Column]:
    """The counters of an address: for its host suffixes of one to three parts and its first folder."""
    suffixes = [F.substring_index(host, ".", -parts) for parts in (1, 2, 3)]
    groups = [*suffixes, F.regexp_extract(path, "^/([^/]*)/", 1)]
    return [F.pmod(F.xxhash64(F.lit(i), group), F.lit(COUNTERS)).cast("int") for i, group in enumerate(groups)]


def with_rates(rows: DataFrame, counters: DataFrame, average: float, other_half: bool) -> DataFrame:
    """``rows`` with ``rates``: the share of blocked addresses under each of their ``keys``.

    With ``other_half``, only labelled addresses of the half that a row is not in count, so that no
    row sees its own label. ``counters`` has at most ``COUNTERS`` rows.
    """
    for i in range(4):
        key = counters.select(F.col("key").alias(f"key{i}"), F.col("seen").alias(f"seen{i}"), F.col("blocked").alias(f"blocked{i}"))
        rows = rows.withColumn(f"key{i}", F.col("keys")[i]).join(F.broadcast(key), f"key{i}", "left")

    def rate(i: int) -> Column:
        of = lambda name: F.coalesce(F.col(f"{name}{i}")[1 - F.col("half")] if other_half
                                     else F.col(f"{name}{i}")[0] + F.col(f"{name}{i}")[1], F.lit(0))
        return (of("blocked") + PRIOR_ROWS * average) / (of("seen") + PRIOR_ROWS)

    return rows.withColumn("rates", F.array(*[rate(i) for i in range(4)]))


def judge_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url", train_rows: int = 50_000) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` (0 to 1) of each address.

    ``rules`` maps ``host/path start`` to ``allow`` or ``block``; they become one expression, so keep them
    to some hundreds. The trees are fitted on about ``train_rows`` of the addresses that rules settle, chosen by
    hash. If these all have one verdict, all other addresses get it too; without any, they are allowed.

    Input columns with the names of the results are replaced. A NULL address or one without a host is
    judged like any other. Repeated rows are judged alike, and each counts as an example.
    """
    shared_root(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    rows = (pages.select(F.struct("*").alias("page"), F.coalesce(F.col(url_col), F.lit("")).alias("url"))
            .withColumns({"host": host, "path": path}))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocking = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    rows = rows.withColumns({
        "label": F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocking).cast("double")),
        "half": F.pmod(F.xxhash64("url"), F.lit(2)).cast("int"),
        "keys": F.array(*grouping_keys(F.col("host"), F.col("path")))})
    examples = rows.where(F.col("label").isNotNull())
    total, blocked = examples.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if blocked in (0, total):
        rows = rows.withColumn("block_score", F.lit(1.0 if blocked else 0.0))
    else:
        in_half = lambda value: F.array(*[F.sum(F.when(F.col("half") == h, value).otherwise(0.0)) for h in (0, 1)])
        counters = (examples.select("half", "label", F.explode("keys").alias("key")).groupBy("key")
                    .agg(in_half(F.lit(1.0)).alias("seen"), in_half(F.col("label")).alias("blocked")))
        lexical = [f.cast("double") for f in lexical_features(F.col("url"), F.col("host"), F.col("path"))]
        numbers = array_to_vector(F.concat(F.array(*lexical), "rates"))
        chosen = examples.where(F.pmod(F.xxhash64("url", F.lit("sample")), F.lit(1 << 30)) < (1 << 30) * min(1.0, train_rows / total))
        sample = with_rates(chosen, counters, blocked / total, True).select("label", numbers.alias("features"))
        trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.2, seed=7)
        rows = trees.fit(sample).transform(with_rates(rows, counters, blocked / total, False).withColumn("features", numbers))
        rows = rows.withColumn("block_score", vector_to_array("probability")[1])
    score = F.coalesce("label", "block_score")
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c.lower() not in RESULTS]
    return rows.select(*kept, "host", "path", "rule", F.when(score >= 0.5, BLOCK).otherwise(ALLOW).alias("verdict"),
                       score.alias("block_score"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every address in ``pages``."""
    return judge_urls(read_table(spark, base, "pages").select("page_id", "url"), PAGE_RULES)
