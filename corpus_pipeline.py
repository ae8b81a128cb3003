"""Turn raw documents into padded training batches, one stored stage after another.

Bad texts and texts without any language go first, then exact and near copies;
what remains is packed by length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import exact_dedup, language, packing, quality, simhash
from fleetlake.llm.storage import read_table, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, tables_dir, "labels").where(~language.held_out(5, 0))
    model = quality.learn_quality(docs, labels)
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.THRESHOLD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str, wanted: tuple[str, ...] = ()) -> DataFrame:
    """Documents in which a language is found, which fills in a missing ``lang``; all that have
    letters if no row tells its language.  ``wanted`` names the languages to keep, by default all."""
    model = language.learn_languages(docs.where(~language.held_out(4, 2)))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    main = F.array(language.languages_of(F.col("text"), model)["lang"])
    found = docs.select("*", F.explode(F.filter(main, lambda name: name.isin(*(wanted or model.languages)))).alias("_main"))
    return found.withColumn("lang", F.coalesce("lang", "_main")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    index = exact_dedup.new_index(spark)
    kept = exact_dedup.deduplicate(docs, index)
    index.close()
    return kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Length buckets and batches for the remaining documents."""
    return packing.pack_texts(docs, packing.ranks_bytes())


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
