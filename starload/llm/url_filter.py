"""Judges URLs by host and path rules, then by a small trained model.

The model is a logistic regression on hashed character n-grams of host and path. It is
trained on a small table of labelled URLs, ``EXAMPLES`` unless another is given.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Verdict per rule: a host with its subdomains, then the start of the path.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Words that tell what a site is about. Each stands alone and beside words that say nothing in made-up addresses.
BLOCKED_WORDS = (
    "casino betting bets bet sportsbet bookmaker slots jackpot poker roulette blackjack baccarat gambling lottery lotto bingo wager "
    "pills viagra cialis pharma meds steroids xanax tramadol dietpills weightloss "
    "spam seo backlinks linkfarm doorway clickbait traffic followers "
    "adult porn porno xxx sex sexy nude naked escort escorts hentai camgirls webcams milf erotic fetish hookup dating hotgirls "
    "ads adserver adtrack tracker tracking popunder popups banners clicks affiliate doubleclick pixel telemetry "
    "payday loans quickloan cash forex bitcoin crypto getrich moneyfast "
    "replica fakebags counterfeit knockoff crack cracked keygen serials warez torrent pirate nulled "
    "malware trojan phishing phish hacked exploit ransom scam prizes giveaway winner"
).split()
ALLOWED_WORDS = (
    "news daily herald gazette tribune evening post journal magazine weekly radio press "
    "library university college school institute academy physics chemistry biology maths history archive museum gallery "
    "garden recipes cooking baking bread kitchen family parents children travel hiking mountain river island winter weather "
    "law court council parish government parliament police embassy health hospital clinic nursing dentist therapist "
    "chess football cricket tennis athletics swimming cycling running climbing sailing fishing "
    "books poetry novels theatre cinema film music orchestra choir guitar piano painting photography "
    "python linux software docs wiki forum developer database science research data maps space stars astronomy "
    "farmers harvest market bakery brewery carpenter plumber builder furniture fabrics clothing shoes watches bags "
    "trains railway airport buses harbour hotel camping cottage village northern eastern western southern "
    "thornton heathland interest hathaway sherington essex sussex middlesex scunthorpe alphabet elizabeth tibet "
    "adultlearning trackandfield spamalot pillow pillar cashmere shitake cockpit bank savings insurance pension charity church "
    "station nation education action fiction tradition auction mention weather feather leather brother mother together another "
    "thing think thanks thermal theory thesis theme there these three thread throne through thumb thursday thistle anthem ethics "
    "youth earth north south month tenth worth smith keith edith martha bertha nathan jonathan timothy dorothy catherine "
    "table stable cable double trouble possible reading writing meeting building morning evening string spring engine "
    "order border corner partner winter summer letter butter silver copper stone bridge window street office people "
    "red blue green white black small large young old first second third house home life world time year day week "
    "hand head heart voice water fire forest field flower animal horse bird sheep rabbit apple orange lemon cherry "
    "germany france spain italy london paris berlin madrid lisbon vienna prague dublin oxford cambridge york leeds"
).split()
PLAIN_WORDS = "online free best cheap top my the new big club world shop 24 go win live x farm city pro".split()
PLACES = ["http://{}.example.com/", "https://www.{}.example.net/en/345.html", "https://blog.{}.example.org/2021/07/post", "http://m.{}.example/item/890"]
# Paths that tell as much on a host that says nothing.
PATHS = ["https://www.example.com/{}/", "http://example.org/en/{}-12.html"]


def _addresses(words: list[str]) -> list[str]:
    """Every word alone, before, behind and joined to a plain word, and in a path."""
    found = []
    for n, word in enumerate(words):
        plain = [PLAIN_WORDS[(n + k * 7) % len(PLAIN_WORDS)] for k in range(3)]
        names = [word, f"{word}-{plain[0]}", f"{plain[1]}-{word}", f"{plain[2]}{word}"]
        found += [PLACES[(n + k) % len(PLACES)].format(name) for k, name in enumerate(names)]
        found.append(PATHS[n % len(PATHS)].format(word))
    return found


EXAMPLES = [(url, label) for label, words in ((1.0, BLOCKED_WORDS), (0.0, ALLOWED_WORDS)) for url in _addresses(words)]

SIZES = (3, 4, 5)
BUCKETS = 1 << 14
# Chosen on addresses left out of the training.
BLOCK_ABOVE = 0.6


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), upper, lower), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one.

    Rules are few, so they become one expression; a large list belongs in a join.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of the host between marks, and of the path."""
    text = F.concat(F.lit("^"), host, path, F.lit("$"))

    def of(size: int) -> Column:
        last = F.greatest(F.length(text) - (size - 1), F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(text, i, F.lit(size)))

    return F.concat(*[of(size) for size in SIZES])


def judge_urls(
    pages: DataFrame, url_col: str = "url", rules: dict[str, str] | None = None, examples: list[tuple[str, float]] | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` to every row.

    ``verdict`` is the rule's, or else ``block`` where the model is sure of it (``BLOCK_ABOVE``).
    Null urls and texts that are no URL are judged by the model on empty host and path
    and allowed. Columns of these names in ``pages`` are replaced.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("u_url"))
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="u_grams", outputCol="u_features")
    table = json.dumps([{"u_url": u, "label": y} for u, y in examples or EXAMPLES])
    labelled = F.from_json(F.lit(table), "array<struct<u_url:string,label:double>>")
    training = spark.range(1).select(F.inline(labelled)).select("label", _grams(host, path).alias("u_grams"))
    model = LogisticRegression(
        featuresCol="u_features", regParam=0.01, maxIter=50, probabilityCol="u_chance", rawPredictionCol="u_raw", predictionCol="u_class"
    ).fit(hashing.transform(training))

    told = pages.withColumn("u_url", F.col(url_col)).withColumns({"host": host, "path": path})
    rule, said = matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules)
    told = told.withColumns({"rule": rule, "u_said": said, "u_grams": _grams(F.col("host"), F.col("path"))})
    told = model.transform(hashing.transform(told)).withColumn(
        "block_score", F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("u_chance")[1])
    )
    judged = F.when(F.col("block_score") > BLOCK_ABOVE, "block").otherwise("allow")
    return told.withColumn("verdict", F.coalesce("u_said", judged)).drop(
        "u_url", "u_said", "u_grams", "u_features", "u_chance", "u_raw", "u_class"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take or to leave every crawled page, judged by its address."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "block_score")
