"""Find the licence of every file, from its own notices or the nearest licence file above it.

Notices are compared with known ones by the cosine of sparse TF-IDF vectors: terms
of both sides are joined and their products summed.  A file without a notice
inherits the licence of the closest directory at or above its own that holds a
licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.license_templates import NOTICES
from fleetlake.llm.storage import stored

LEAST_COSINE = 0.75
MENTION = r"(?i)licen[cs]|copyright|spdx|redistribut|permission|public domain"
# Possessive repeats keep the matcher from recursing on long comments.
COMMENT = r"[ \t]*+(?:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|#|//|\*|--|;|%)[^\n]*+\n?+"
HEADER = rf"(?s)\A(?:\s*+{COMMENT})++"
COMMENT_BLOCK = rf"(?s)(?:{COMMENT})++"
TERM = r"\p{L}+|\p{N}+(?:\.\p{N}+)*"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-._][^/]*)?$"


def notices_in(text: Column, path: Column) -> Column:
    """Passages that may state a licence: lines that mention one, the comments a file
    starts with, together and each block between blank lines, and the whole text of a
    licence file."""
    content = F.coalesce(text, F.lit(""))
    header = F.regexp_extract(content, HEADER, 0)
    blocks = F.regexp_extract_all(header, F.lit(COMMENT_BLOCK), F.lit(0))
    whole = F.when(F.coalesce(path.rlike(LICENSE_FILE), F.lit(False)), content).otherwise("")
    passages = F.concat(F.split(content, r"\r?\n"), blocks, F.array(header, whole))
    return F.array_distinct(F.filter(passages, lambda p: p.rlike(MENTION)))


def term_counts(passages: DataFrame, *keys: str) -> DataFrame:
    """``term, tf`` for each passage that the keys name."""
    terms = F.explode(F.regexp_extract_all(F.lower("passage"), F.lit(TERM), F.lit(0)))
    return passages.select(*keys, terms.alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("tf"))


def stated_licenses(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``path, license, score`` of every file with a notice close enough to a known one.

    The weight of a term falls with the number of known notices that use it; terms
    that none uses weigh most.  Equal scores go to the first identifier in the alphabet.
    """
    spark = files.sparkSession
    known = spark.createDataFrame(
        [(i, name, text) for i, (name, text) in enumerate(NOTICES)], "notice int, license string, passage string"
    )
    counts = term_counts(known, "notice", "license")
    weight = F.log((F.lit(len(NOTICES)) + 1) / (F.col("n") + 1)) + 1
    rare = counts.groupBy("term").agg(F.count("*").alias("n")).select("term", weight.alias("idf"))
    raw = counts.join(rare, "term").withColumn("w", F.col("tf") * F.col("idf"))
    vectors = raw.withColumn("w", F.col("w") / F.sqrt(F.sum(F.col("w") ** 2).over(Window.partitionBy("notice"))))
    by_term = vectors.groupBy("term").agg(
        F.first("idf").alias("idf"), F.collect_list(F.struct("notice", "license", "w")).alias("uses")
    )

    found = files.select("path", F.explode(notices_in(F.col("text"), F.col("path"))).alias("passage"))
    # Files that share a path have passages of their own.  One that several hold is counted more often, which leaves cosines as they are.
    found = found.withColumn("place", F.xxhash64("passage"))
    # The known notices have a few thousand terms, whatever the number of files.
    terms = term_counts(found, "path", "place").join(F.broadcast(by_term), "term", "left")
    unseen = F.log(F.lit(len(NOTICES) + 1.0)) + 1
    weighted = terms.withColumn("v", F.col("tf") * F.coalesce("idf", unseen))
    lengths = weighted.groupBy("path", "place").agg(F.sqrt(F.sum(F.col("v") ** 2)).alias("length"))
    products = (
        weighted.select("path", "place", "v", F.explode("uses").alias("use"))
        .groupBy("path", "place", "use.notice", "use.license")
        .agg(F.sum(F.col("v") * F.col("use.w")).alias("product"))
    )
    scored = products.join(lengths, ["path", "place"]).withColumn(
        "score", F.least(F.col("product") / F.col("length"), F.lit(1.0))
    )
    best = F.min_by("license", F.struct(-F.round("score", 9), "license")).alias("license")
    return scored.where(F.col("score") >= least).groupBy("path").agg(best, F.max("score").alias("score"))


def file_licenses(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``path, license, score, licensed_by`` for every distinct path of ``files(path, text)``.

    ``licensed_by`` is the path itself where the file states its licence, or the
    directory it inherits from; files without any licence have nulls.  Where a
    directory has several licence files the closest match counts.  Null texts are
    read as empty; a null path gets a row with nulls.  Of several files under one path
    the closest match counts.
    """
    own = stored(stated_licenses(files.where("path IS NOT NULL"), least), "stated-licenses")
    directory = F.regexp_replace("path", "(^|/)[^/]*$", "")
    holders = (
        own.where(F.col("path").rlike(LICENSE_FILE))
        .groupBy(directory.alias("above"))
        .agg(F.min_by(F.struct("license", "score"), F.struct(-F.col("score"), "license")).alias("given"))
    )
    paths = stored(files.select("path", directory.alias("directory")).distinct(), "paths")
    parts = F.when(F.col("directory") == "", F.array().cast("array<string>")).otherwise(F.split("directory", "/"))
    levels = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    nearest = (
        paths.select("directory").distinct().select("directory", F.explode(levels).alias("level")).select("directory", "level.*")
        .join(holders, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("given.license", "given.score", "above"), "depth").alias("from_above"))
    )
    return (
        paths.join(own, "path", "left")
        .join(stored(nearest, "licensed-directories"), "directory", "left")
        .select(
            "path",
            F.coalesce("license", "from_above.license").alias("license"),
            F.coalesce("score", "from_above.score").alias("score"),
            F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("from_above.above")).alias("licensed_by"),
        )
    )
