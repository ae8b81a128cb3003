"""The jobs over whole tables, compared with plain Python versions of the same results."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from html.parser import HTMLParser

import numpy as np

from fleetlake.llm.exact_dedup import exact_copies
from fleetlake.llm.html_text import page_texts
from fleetlake.llm.sharding import shard_documents
from fleetlake.llm.simhash import near_copy_components
from fleetlake.llm.topk import nearest_embeddings
from tests.llm.test_copies import plain_fingerprint

INLINE = {"a", "abbr", "b", "cite", "code", "em", "i", "mark", "q", "small", "span", "strong", "sub", "sup", "u"}


def table(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet").collect()


def test_shards_of_documents(spark, small_tables):
    found = shard_documents(spark, small_tables)
    assert dict(found.dtypes) == {
        "doc_id": "bigint", "size": "bigint", "text_crc32": "bigint", "law": "string", "shard": "int", "slot": "bigint", "grown_shard": "int",
    }
    rows = found.collect()
    expected = {(d.doc_id, len((d.text or "").encode()) + 16, zlib.crc32((d.text or "").encode())) for d in table(spark, small_tables, "documents")}
    assert len(rows) == len(expected) and {(r.doc_id, r.size, r.text_crc32) for r in rows} == expected
    assert {(r.law, r.grown_shard) for r in rows} == {("rows", None)}
    counts = Counter(r.shard for r in rows)
    assert set(counts) <= set(range(40)) and max(counts.values()) - min(counts[s] for s in range(40)) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(shard, slot) for shard, n in counts.items() for slot in range(n)}


def test_exact_copies_of_documents(spark, small_tables):
    digests = {}
    groups = defaultdict(list)
    for d in table(spark, small_tables, "documents"):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), d.text or "")
        digests[d.doc_id] = hashlib.sha256(lowered.encode()).hexdigest()
        groups[digests[d.doc_id]].append(d.doc_id)
    found = exact_copies(spark, small_tables)
    assert dict(found.dtypes) == {"doc_id": "bigint", "keep_id": "bigint", "group_size": "bigint", "kept": "boolean", "text_sha256": "string"}
    assert sorted(map(tuple, found.collect())) == [
        (i, max(groups[digest]), len(groups[digest]), i == max(groups[digest]), digest) for i, digest in sorted(digests.items())
    ]


def test_near_copies_of_documents(spark, small_tables):
    prints = {d.doc_id: plain_fingerprint(d.text) for d in table(spark, small_tables, "documents")}
    component = {}
    for doc in sorted(prints):
        if doc not in component:
            reached = [doc]
            for at in reached:
                new = [d for d in prints if d not in component and (prints[d] ^ prints[at]).bit_count() <= 3]
                component |= dict.fromkeys([doc, *new], doc)
                reached += [d for d in new if d != doc]
    found = near_copy_components(spark, small_tables).collect()
    assert sorted(map(tuple, found)) == [(i, f"{prints[i]:016x}", component[i]) for i in sorted(prints)]


def test_nearest_embeddings_of_every_query(spark, small_tables):
    vectors = {
        v.vec_id: np.floor(256 * np.array(v.embedding, float)).astype(int)
        for v in table(spark, small_tables, "embeddings")
        if v.embedding is not None and None not in v.embedding and np.isfinite(v.embedding).all()
    }
    expected = []
    for query in sorted(i for i in vectors if i % 50 == 0):
        scores = sorted((-int(vectors[query] @ v), i) for i, v in vectors.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    found = nearest_embeddings(spark, small_tables)
    assert dict(found.dtypes) == {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "bigint"}
    assert sorted(map(tuple, found.collect())) == expected


class ArticleBlocks(HTMLParser):
    """The text between the tags of the first article, cut at every tag but inline ones."""

    def __init__(self, html: str):
        super().__init__()
        self.inside, self.blocks = False, [""]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        if tag not in INLINE:
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        if tag not in INLINE:
            self.blocks.append("")

    def handle_data(self, data):
        if self.inside:
            self.blocks[-1] += data


def test_main_text_of_every_page(spark, small_tables):
    expected = {}
    for page in table(spark, small_tables, "pages"):
        blocks = [" ".join(block.split()) for block in ArticleBlocks(page.html or "").blocks]
        text = "\n".join(block for block in blocks if block)
        expected[page.page_id] = (page.url, text, len(text))
    found = page_texts(spark, small_tables)
    assert dict(found.dtypes) == {"page_id": "bigint", "url": "string", "text": "string", "n_chars": "bigint"}
    assert {r.page_id: (r.url, r.text, r.n_chars) for r in found.collect()} == expected
