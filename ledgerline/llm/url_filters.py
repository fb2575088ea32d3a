"""Judge urls by rules, and where no rule fits by a tree of path templates for each host.

The tree grows a path segment at a time. Under each branch, a segment that looks variable
(ids, dates, titles) and segments whose labelled pages are about as often bad as those of
their siblings share one wildcard; only a branch that clearly differs keeps its name. A
template is rejected if its labelled pages, smoothed towards the overall share, are mostly
bad. Everything is aggregated before it is shuffled, so a host may have any share of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage, ensure_checkpoint_dir

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def split_url(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``, both empty for a null url or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    lower = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumns({"host": lower, "path": part(2)})


def match_rules(urls: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add the longest fitting rule and its verdict, or nulls. A rule fits its host, all
    subdomains, and paths that start with its path."""
    rule = verdict = F.lit(None).cast("string")
    for text, outcome in sorted(rules, key=lambda x: len(x[0])):
        host, _, path = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(f"/{path}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, outcome).otherwise(verdict)
    return urls.withColumns({"rule": rule, "verdict": verdict})


def _segment(level: int) -> Column:
    return F.coalesce(F.get("segments", F.lit(level)), F.lit(""))


def _grow(pages: DataFrame, named: DataFrame | None, level: int) -> DataFrame:
    """Add a segment to ``template``: its name if ``named`` has it, or else a wildcard."""
    shared = F.when(_segment(level) == "", "").otherwise("*")
    if named is None:
        return pages.withColumn("template", F.concat("template", F.lit("/"), shared))
    grown = pages.withColumn("segment", _segment(level)).join(named, ["host", "template", "segment"], "left")
    return grown.withColumn("template", F.concat("template", F.lit("/"), F.when(F.col("named"), F.col("segment")).otherwise(shared))).drop("segment", "named")


def path_templates(urls: DataFrame, differs: float = 3.0, least: int = 20) -> DataFrame:
    """Add ``template`` to ``urls`` (host, path, bad 0, 1 or null). A segment keeps its name
    only with ``least`` labelled pages, and if its share of bad ones is more than ``differs``
    standard errors from that of all its siblings, however few pages each of those has. The
    tree ends where no branch has ``least`` labelled pages further down."""
    ensure_checkpoint_dir(urls.sparkSession)
    start = {"template": F.lit(""), "segments": F.split(F.regexp_replace("path", "^/", ""), "/")}
    known = urls.where("bad is not null").groupBy("host", "path").agg(F.count("bad").alias("n"), F.sum("bad").alias("b"))
    known = cut_lineage(known.withColumns(start).drop("path"), "labelled")
    grown, level = urls.withColumns(start), 0
    while not known.where(F.size("segments") > level).groupBy("host", "template").agg(F.sum("n").alias("n")).where(F.col("n") >= least).isEmpty():
        each = known.groupBy("host", "template", _segment(level).alias("segment")).agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
        whole = known.groupBy("host", "template").agg((F.sum("b") / F.sum("n")).alias("share"))
        error = F.sqrt(F.greatest(F.col("share") * (1 - F.col("share")), F.lit(0.01)) / F.col("n"))
        named = each.where(F.col("n") >= least).join(whole, ["host", "template"]).where(F.abs(F.col("b") / F.col("n") - F.col("share")) > differs * error)
        named = cut_lineage(named.select("host", "template", "segment", F.lit(True).alias("named")), "named")
        named = None if named.isEmpty() else named
        known, grown = _grow(known, named, level), _grow(grown, named, level)
        known = known if named is None else cut_lineage(known, "labelled")
        level += 1
    return grown.drop("segments")


def judge_urls(urls: DataFrame, rules: list[tuple[str, str]], reject_from: float = 0.5, weight: float = 20.0) -> DataFrame:
    """``urls`` (url, bad 0, 1 or null for unlabelled, any others) with host, path, rule
    and verdict (replaced if there). ``weight`` is how many pages of the overall share are
    added to a template's own. Without labels, all that no rule fits is allowed."""
    extra = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    held = urls.select(F.struct(*extra).alias("row"), "url", F.col("bad").cast("int").alias("bad"))
    judged = path_templates(match_rules(split_url(held), rules))
    overall = judged.agg(F.coalesce(F.avg("bad"), F.lit(0.0)).alias("overall"))
    counts = judged.groupBy("host", "template").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("b"))
    share = (F.col("b") + weight * F.col("overall")) / (F.col("n") + weight)
    rejected = counts.crossJoin(F.broadcast(overall)).where(share >= reject_from).select("host", "template", F.lit("block").alias("found"))
    out = judged.join(rejected, ["host", "template"], "left")
    return out.select("row.*", "host", "path", "rule", F.coalesce("verdict", "found", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the url of every page. A page counts as bad if the document that its path
    names is labelled toxic or of low quality."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("doc_id is not null and (toxic is not null or quality is not null)")
    labels = labels.groupBy("doc_id").agg(F.max(F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0)).alias("bad"))
    named = F.regexp_extract("url", r"/(\d{1,18})(?:\.\w+)?/?(?:[?#].*)?$", 1).try_cast("long")
    known = pages.withColumn("doc_id", named).join(labels, "doc_id", "left")
    return judge_urls(known, RULES).select("page_id", "host", "path", "rule", "verdict")
