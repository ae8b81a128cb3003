"""Remove exact copies with a persistent index of text digests.

The index is a Parquet table in buckets by digest, each sorted by digest.  A batch
of documents is first reduced to one row per distinct digest; a sort-merge
join with the index, which reads its buckets without a shuffle, finds the
digests that are new, and these are appended.  Each digest carries the name of its batch, so a
batch that is repeated because its result was never stored gets the same answer again.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.storage import read_table, stored
from fleetlake.session import new_run_dir

BUCKETS = 64
LARGE_GROUP = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A to Z in lower case; null counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(lowered, 256))


class DigestIndex:
    """Digests already accepted, each with the id of the document that holds it.

    ``path`` is a folder on shared storage.  Opening it again, also in a later
    session, continues the index found there; ``buckets`` must stay the same.  It is also
    the number of tasks that read the index, so choose it by the size the index will have.
    ``close`` forgets the table but leaves its files.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.buckets = spark, buckets
        self.table = f"digests_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def close(self) -> None:
        self.spark.sql(f"DROP TABLE {self.table}")

    def add(self, groups: DataFrame, batch: str) -> DataFrame:
        """Append the digests that the index lacks.

        Returns ``groups`` with ``is_new``, and with the ``keep_id`` of the index for the others.
        Digests that an earlier try of the same batch has appended are new.
        """
        held = self.rows().select("digest", F.col("keep_id").alias("held_id"), F.col("batch").alias("held"))
        is_new = F.col("held").isNull() | (F.col("held") == batch)
        found = groups.hint("merge").join(held, "digest", "left").withColumns(
            {"is_new": is_new, "keep_id": F.when(is_new, F.col("keep_id")).otherwise(F.col("held_id"))}
        )
        found = stored(found.drop("held_id"), "known")
        new = found.where("held IS NULL").select("digest", "keep_id", F.lit(batch).alias("batch"))
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        return found.drop("held")


def mark_copies(
    docs: DataFrame, index: DigestIndex, batch: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Which documents stay: ``doc_id, keep_id, group_size, kept, digest``, one row per document.

    Of texts that are equal but for the case of A to Z, the largest id stays, unless
    the index already holds the text from an earlier batch: then all go and
    ``keep_id`` names that earlier document.  ``group_size`` counts equal texts in this
    batch.  Null texts count as empty, and null ids as smaller than others.  Of rows
    that repeat both id and text one is kept.  Only the two named columns are read.

    Name the ``batch`` where it may have to be repeated: the index has its texts before the
    caller has stored the result.  Without a name, texts of an earlier call are never new.
    """
    digests = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("digest"), F.monotonically_increasing_id().alias("row")
        ),
        "digests",
    )
    groups = digests.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
    known = index.add(groups.select("digest", F.col("last.doc_id").alias("keep_id"), F.col("last.row").alias("keep_row"), "group_size"), batch or uuid.uuid4().hex)
    total = known.agg(F.sum("group_size")).first()[0] or 0
    # No more than LARGE_GROUP groups can hold over a LARGE_GROUPth of the rows each.
    large = F.col("group_size") > max(LARGE_GROUP, total // LARGE_GROUP)
    hot = known.where(large)
    in_large = digests.join(F.broadcast(hot), "digest")
    others = digests.join(F.broadcast(hot), "digest", "left_anti").join(known.where(~large), "digest")
    return in_large.unionByName(others).select(
        "doc_id", "keep_id", "group_size", (F.col("is_new") & (F.col("row") == F.col("keep_row"))).alias("kept"), "digest"
    )


def one_row_each(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns, for each ``doc_id, digest`` of ``chosen``."""

    def key(digest: Column) -> Column:
        return F.concat_ws(" ", F.hex(digest), F.col("doc_id").cast("string")).alias("_row")

    # Rows are spread by id and text together, so a text with many copies is no large group here.
    rows = docs.withColumn("_row", key(text_digest(F.col("text")))).dropDuplicates(["_row"])
    return rows.join(chosen.select(key(F.col("digest"))), "_row", "left_semi").select(*docs.columns)


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """The documents whose text is new, each text once, with all their columns; see ``mark_copies``."""
    return one_row_each(docs, mark_copies(docs, index, batch).where("kept"))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a folder of this run."""
    return DigestIndex(spark, new_run_dir(spark, "digest-index"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and the size of its group."""
    index = new_index(spark)
    marked = mark_copies(read_table(spark, tables_dir, "documents"), index)
    index.close()
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
