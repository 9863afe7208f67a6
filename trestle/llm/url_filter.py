"""Which web addresses to crawl: rules for hosts and paths first, a classifier for the rest.

The classifier is a logistic regression on hashed runs of three to five characters of host
and path, so that it knows parts of names wherever they stand, also in hosts that it never saw.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.sources.tables import table_path

CELLS = 1 << 15
RUNS = (3, 4, 5)

# Made-up examples: parts of host names that a corpus wants and of such that it doesn't want.
WANTED = """
acme ada adler alphabet alpine anna archive atlas baker bettina birdwatch books botanic cafe castle chess cinema city climate
codeforum cookbook cyclists dailynews dance diary docs encyclopedia farmers fotografie garden gazette geology greenhouse
harbour hiking history hospital housing journal kindergarten kitchen kunsthalle language law letters library lighthouse
magazine marathon maths medicine meteo mountain museo music nature nobel observatory opera orchestra parliament philosophy
physics planets poetry politique pottery press radio railways recipes regional river schach school science sewing sport
stories sundial sussex teachers textbooks theatre tides translation university villages volunteers weather wiki woodwork zeitung
""".split()
UNWANTED = """
ads adserver adtrack adult banners bet betting bets bingo blackjack cams casino cialis clickads doubleclick escort
fakewatches gambling jackpot keygen linkfarm loans lottery meds payday pharmacy pills poker popups porn pornvideos replica
roulette sex slots spam spins sportsbets torrents track tracker tracking viagra warez xxx
""".split()
FORMS = ["{}", "{}-online", "best-{}", "free{}", "{}s", "cheap-{}", "my{}", "{}-win", "{}-x", "www.the{}", "m.{}24", "blog.{}-club"]
PLAIN_PATHS = ["", "/", "/en/1204", "/de/artikel/77.html", "/fr/3391/", "/es/2018/05/nota", "/about", "/index.php"]
UNWANTED_PATHS = ["/casino/bonus", "/buy-cheap-pills", "/porn/videos", "/online-bets/today", "/ads/click", "/free-slots.html"]
ENDINGS = ["com", "net", "org"]


def example_urls(spark: SparkSession) -> DataFrame:
    """``(url, blocked)``: each part in each form of host name, with plain paths, and wanted hosts with unwanted paths.

    Forms, endings and plain paths are dealt to both kinds alike, so that only the parts tell them apart.
    """
    rows = [
        (f"http://{form.format(part)}.{ENDINGS[i % 3]}{PLAIN_PATHS[i // 3 % len(PLAIN_PATHS)]}", blocked)
        for blocked, parts in ((0, WANTED), (1, UNWANTED))
        for i, (form, part) in enumerate(product(FORMS, parts))
    ]
    rows += [(f"http://{part}.org{UNWANTED_PATHS[i % len(UNWANTED_PATHS)]}", 1) for i, part in enumerate(WANTED)]
    return spark.createDataFrame(rows, "url string, blocked int").coalesce(1)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or number sign, with A to Z as a to z; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or number sign; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _letters(text: Column) -> Column:
    """The characters of a text. All digits count as one."""
    return F.split(F.translate(text, "123456789", "000000000"), "")


def _runs(mark: str, letters: str, size: int) -> Column:
    """Runs of ``size`` characters with ``mark`` before each."""
    starts = F.sequence(F.lit(1), F.size(letters) - size + 1)
    found = F.transform(starts, lambda i: F.concat(F.lit(mark), F.array_join(F.slice(letters, i, F.lit(size)), "")))
    return F.when(F.size(letters) >= size, found).otherwise(F.array().cast("array<string>"))


def _with_runs(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` and ``path``, and with ``_runs`` of both, told apart by their first letter."""
    parts = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    letters = parts.withColumns({"_h": _letters(F.concat(F.lit("."), "host", F.lit("."))), "_p": _letters(F.col("path"))})
    return letters.withColumn("_runs", F.concat(*[_runs(part[1], part, size) for part in ("_h", "_p") for size in RUNS])).drop("_h", "_p")


def train(labelled: DataFrame) -> PipelineModel:
    """Fit on ``url`` and ``blocked`` (1 or 0) of a small table. It needs rows of both kinds."""
    rows = _with_runs(labelled).select("_runs", F.col("blocked").cast("double").alias("_blocked"))
    hashing = HashingTF(inputCol="_runs", outputCol="_cells", numFeatures=CELLS, binary=True)
    curve = LogisticRegression(
        featuresCol="_cells", labelCol="_blocked", rawPredictionCol="_raw", probabilityCol="_chance", predictionCol="_class",
        regParam=0.002, standardization=False, maxIter=60,
    )
    return Pipeline(stages=[hashing, curve]).fit(rows)


def _rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def url_verdicts(pages: DataFrame, model: PipelineModel, rules: dict[str, str]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of each ``url``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule fits its host and all
    subdomains, if the path begins with the rule's; the longest wins. Without one, ``verdict``
    is ``block`` if ``score``, the classifier's probability, is over a half. A null url, or one
    without ``://``, has an empty host and path, and there is nothing in it to block.
    Columns of these names that ``pages`` already has are replaced.
    """
    scored = model.transform(_with_runs(pages)).withColumn("score", vector_to_array("_chance")[1])
    judged = scored.withColumn("rule", _rule(F.col("host"), F.col("path"), rules))
    learned = F.when((F.col("score") > 0.5) & (F.concat("host", "path") != ""), "block").otherwise("allow")
    ruled = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()], learned)
    return judged.withColumn("verdict", ruled).drop("_runs", "_cells", "_raw", "_chance", "_class")


RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def page_url_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether to keep each page, by its address alone."""
    pages = spark.read.parquet(table_path(table_dir, "pages")).select("page_id", "url")
    found = url_verdicts(pages, train(example_urls(spark)), RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "score")
