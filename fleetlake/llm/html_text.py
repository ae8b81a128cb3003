"""Extract the main text of web pages with boosted trees over the nodes of the page.

The trees give every block and run of text a chance of belonging to the article.
Decoding chooses the most likely set of nodes in which no node stays without its
parent, so the verdict on a block and on what it holds can't contradict each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.page_layouts import MAIN, page
from fleetlake.llm.page_tree import FEATURES, PageTree, features
from fleetlake.llm.storage import read_table, stored
from fleetlake.session import new_run_dir

TRAINING_PAGES = 3_000
TREES = 20
DEPTH = 5
NODES_AT_ONCE = 20_000


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays (tree, node); a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def chances(self, rows: np.ndarray) -> np.ndarray:
        margin = np.zeros(len(rows))
        own = np.arange(len(rows))
        for feature, threshold, left, right, value in zip(self.feature, self.threshold, self.left, self.right, self.value, strict=True):
            at = np.zeros(len(rows), np.int32)
            for _ in range(DEPTH):
                at = np.where(rows[own, feature[at]] <= threshold[at], left[at], right[at])
            margin += value[at]
        return 1 / (1 + np.exp(-2 * margin))


def labelled_nodes(spark: SparkSession, pages: int) -> DataFrame:
    """Features and labels of the nodes of made-up pages."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[np.ndarray] = []
            labels: list[float] = []
            for seed in batch["id"].to_pylist():
                tree = PageTree(page(seed))
                main = [float(MAIN in text) for text in tree.texts]
                tree.texts = [text.replace(MAIN, "") for text in tree.texts]
                for i in range(len(main) - 1, 0, -1):
                    main[tree.parents[i]] = max(main[tree.parents[i]], main[i])
                rows.append(features(tree))
                labels += main
            cells = pa.array(np.concatenate(rows).ravel())
            lists = pa.FixedSizeListArray.from_arrays(cells, FEATURES).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([lists, pa.array(labels)], ["x", "label"])

    return spark.range(0, pages, 1, 4).mapInArrow(measure, "x array<double>, label double")


def learn_extractor(spark: SparkSession, pages: int = TRAINING_PAGES) -> Trees:
    """Gradient-boosted trees trained by Spark's ML library on made-up pages."""
    nodes = stored(labelled_nodes(spark, pages).select(array_to_vector("x").alias("features"), "label"), "nodes")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, cacheNodeIds=False).fit(nodes)
    path = new_run_dir(spark, "trees")
    model.write().save(path)
    saved = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    shape = len(model.treeWeights), 1 + max(row.id for row in saved)
    trees = Trees(*(np.zeros(shape, kind) for kind in (np.int32, float, np.int32, np.int32, float)))
    for row in saved:
        at = row.treeID, row.id
        leaf = row.leftChild < 0
        trees.left[at], trees.right[at] = (row.id, row.id) if leaf else (row.leftChild, row.rightChild)
        trees.value[at] = row.prediction * model.treeWeights[row.treeID]
        if not leaf:
            trees.feature[at], trees.threshold[at] = row.split.featureIndex, row.split.leftCategoriesOrThreshold[0]
    return trees


def chosen_runs(tree: PageTree, chances: np.ndarray) -> list[str]:
    """The runs of text kept by the most likely labelling without contradictions."""
    bounded = np.clip(chances, 1e-6, 1 - 1e-6)
    keep, drop = np.log(bounded).tolist(), np.log(1 - bounded).tolist()
    for i in range(len(keep) - 1, 0, -1):
        up = tree.parents[i]
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    kept = [keep[0] > drop[0]]
    for i in range(1, len(keep)):
        kept.append(kept[tree.parents[i]] and keep[i] > drop[i])
    return [text for text, stays in zip(tree.texts, kept, strict=True) if stays and text]


def main_text(html: Column, trees: Trees) -> Column:
    """The article of each page: its blocks in page order, one per line.

    White space inside a block becomes one space.  Null or empty pages and pages
    without an article give an empty text; broken markup is read as browsers do.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts: list[str] = []
            waiting: list[PageTree] = []
            rows: list[np.ndarray] = []

            def finish() -> None:
                if waiting:
                    chances = trees.chances(np.concatenate(rows))
                    start = 0
                    for tree in waiting:
                        stop = start + len(tree.parents)
                        texts.append("\n".join(chosen_runs(tree, chances[start:stop])))
                        start = stop
                waiting.clear()
                rows.clear()

            for html in batch:
                waiting.append(PageTree(html.as_py() or ""))
                rows.append(features(waiting[-1]))
                if sum(map(len, rows)) > NODES_AT_ONCE:
                    finish()
            finish()
            yield pa.array(texts, pa.string())

    return extract(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages")
    found = pages.select("page_id", "url", main_text(F.col("html"), learn_extractor(spark)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
