"""Quality scores, main text of pages and licences."""

from __future__ import annotations

from pathlib import Path

import pyspark
import pytest
from pyspark.sql import functions as F

from fleetlake.llm.html_text import learn_extractor, main_text
from fleetlake.llm.licenses import file_licenses
from fleetlake.llm.page_tree import FEATURES, PageTree, features
from fleetlake.llm.quality import document_quality, learn_quality, quality_score


def test_held_out_quality_is_predicted(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality IS NOT NULL")
    unseen = document_quality(spark, tables).where("held_out").join(labels, "doc_id")
    assert unseen.where("predicted = quality").count() > 0.97 * unseen.count()


def test_quality_without_labels_and_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, ""), (4, "z" * 300_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    scores = docs.select(quality_score(F.col("text"), learn_quality(docs, labels)).alias("s")).collect()
    assert [r.s for r in scores] == [0.5] * 4


@pytest.fixture(scope="module")
def trees(spark):
    return learn_extractor(spark)


# Pages made up for the test.
PAGES = {
    "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=/>Home</a></li>"
    "<li><a href=/b>About us</a></li></ul></nav><div class='cookie-notice'>We use cookies on this site.</div>"
    "<article><h1>A&amp;B  news</h1><p>First <b>bold</b>\n words of the story, told at length.<p>Second part&nbsp;here, "
    "which is also long enough.</article><section class='comments'><p>I like this article very much, thanks.</p></section>"
    "<footer>&copy; 2020 The owners</footer></body></html>": "A&B news\nFirst bold words of the story, told at length.\n"
    "Second part here, which is also long enough.",
    "": "",
    None: "",
    "<nav><a href=/>Home</a></nav>": "",
}


def test_main_text_of_pages(spark, trees):
    rows = spark.createDataFrame([(html,) for html in PAGES], "html string").coalesce(1)
    assert {r.html: r.text for r in rows.select("html", main_text(F.col("html"), trees).alias("text")).collect()} == PAGES


def test_main_text_of_stored_pages(spark, trees, small_tables):
    pages = spark.read.parquet(f"{small_tables}/pages.parquet")
    found = pages.select("html", main_text(F.col("html"), trees).alias("text")).collect()
    for row in found:
        inside = PageTree(row.html[row.html.index("<article>") : row.html.index("</article>")])
        assert row.text == "\n".join(t for t in inside.texts if t)


def test_unclosed_elements_hide_no_text():
    cases = {
        "<p>a<svg><title>t</title><g><text>drawn</text><p>b</p>c": ["a", "b", "c"],
        "<p>a <object data=x>shown<p>b": ["a shown", "b"],
        "<p>a<svg><path/></svg>b<p>c": ["a", "b", "c"],
        "<p>a<!-- note <p>hidden": ["a"],
        "<p>a<!-- note -->b": ["ab"],
    }
    assert {html: [t for t in PageTree(html).texts if t] for html in cases} == cases


def test_broken_markup_gives_a_tree():
    for html in ("<p>a<p>b", "</div>x", "<li>a<li>b", "<table><td>a<td>b<tr><td>c", "<div>" * 3000 + "deep", "<p", "a<!--"):
        tree = PageTree(html)
        assert features(tree).shape == (len(tree.parents), FEATURES)
        assert all(up < i for i, up in enumerate(tree.parents))


def test_licences_are_stated_or_inherited(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/plain.py", "x = 1"),
        ("a/b/own.py", "# Licensed under the Apache License,\n# Version 2.0\nx = 1"),
        ("a/b/c/COPYING", "Licensed under CC BY 4.0."),
        ("a/b/c/d/e/deep.c", None),
        ("ab/other.txt", "needs a licence, some day"),
        ("top.txt", ""),
        (None, "Released under the MIT License."),
        ("a/b/plain.py", "x = 1"),
    ]
    found = file_licenses(spark.createDataFrame([(*f, 1) for f in files], "path string, text string, score int")).collect()
    assert {r.path: (r.license, r.licensed_by) for r in found} == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/plain.py": ("MIT", "a"),
        "a/b/own.py": ("Apache-2.0", "a/b/own.py"),
        "a/b/c/COPYING": ("CC-BY-4.0", "a/b/c/COPYING"),
        "a/b/c/d/e/deep.c": ("CC-BY-4.0", "a/b/c"),
        "ab/other.txt": (None, None),
        "top.txt": (None, None),
        None: (None, None),
    }
    assert len(found) == 8


def test_files_under_one_path_are_compared_on_their_own(spark):
    bsd = (Path(pyspark.__file__).parent / "licenses/LICENSE-py4j.txt").read_text()
    texts = [bsd, "Some words on the licence of music, " * 40, bsd]
    files = spark.createDataFrame([("a/LICENSE", t) for t in texts] + [("b/LICENSE", bsd)], "path string, text string")
    mixed, alone = file_licenses(files).orderBy("path").collect()
    assert (mixed.license, round(mixed.score, 6)) == (alone.license, round(alone.score, 6)) == ("BSD-3-Clause", round(alone.score, 6))


GPL_HEADER = """Copyright (C) 2021 The authors

This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <http://www.gnu.org/licenses/>."""


def licenses_found(spark, texts: dict[str, str]) -> dict[str, str | None]:
    files = spark.createDataFrame(list(texts.items()), "path string, text string")
    return {r.path: r.license for r in file_licenses(files).collect()}


def test_full_licence_files_are_recognised(spark):
    expected = {"py4j": "BSD-3-Clause", "join": "BSD-3-Clause", "CC0": "CC0-1.0", "jquery": "MIT", "json-formatter": "Apache-2.0"}
    folder = Path(pyspark.__file__).parent / "licenses"
    texts = {f"{name}/LICENSE": (folder / f"LICENSE-{name}.txt").read_text() for name in expected}
    assert licenses_found(spark, texts) == {f"{name}/LICENSE": license_id for name, license_id in expected.items()}


@pytest.mark.skipif(not Path("/usr/share/common-licenses").is_dir(), reason="the system keeps no licence files")
def test_versions_of_a_licence_are_told_apart(spark):
    expected = {"GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0"}
    texts = {f"{name}/COPYING": Path("/usr/share/common-licenses", name).read_text() for name in expected}
    assert licenses_found(spark, texts) == {f"{name}/COPYING": license_id for name, license_id in expected.items()}


def test_standard_headers_are_recognised(spark):
    texts = {f"v{v}.py": "".join(f"# {line}\n" for line in GPL_HEADER.format(v).split("\n")) + "x = 1" for v in (2, 3)}
    assert licenses_found(spark, texts) == {"v2.py": "GPL-2.0", "v3.py": "GPL-3.0"}


def test_headers_with_blank_lines_and_in_block_comments(spark):
    mit = (Path(pyspark.__file__).parent / "licenses/LICENSE-respond.txt").read_text().strip()
    lines = "".join(f"# {line}\n" if line.strip() else "\n" for line in mit.split("\n"))
    texts = {
        "script.py": f"#!/usr/bin/env python\n\n{lines}\nx = 1",
        "block.c": f"/*\n{mit}\n*/\n\nint x;",
        "page.html": f"<!--\r\n{mit}\r\n-->\r\n<p>x</p>",
        "described.py": f"# {' '.join(mit.split())}\n\n# " + " ".join(f"word{i}" for i in range(500)),
        "long.c": "/*" + "\n * x" * 100_000 + "*/\n" + "// y\n" * 100_000 + "int x;",
        "code.c": f"int x;\n/*\n{mit}\n*/",
    }
    found = licenses_found(spark, texts)
    assert found == dict.fromkeys(texts, "MIT") | {"long.c": None, "code.c": None}
