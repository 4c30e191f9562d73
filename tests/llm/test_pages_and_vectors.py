"""Page archives, page texts and nearest neighbours against exact answers, on rows made for the tests."""

import random
import tempfile

import numpy as np

from walletlens.llm import html_text, neighbours, warc


def test_archive_round_trip(spark):
    pages = ["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", "é" * 3_000_000, "<p>a</p>"]
    rows = [(i, f"http://x.example/{i} \n", p, "clash") for i, p in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(2)
    folder = tempfile.mkdtemp() + "/archive"
    warc.write_archive(table, folder, frame_bytes=20)
    got = {r["page_id"]: r for r in warc.read_archive(spark, folder).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {0: 6, 1: None, 2: 6, 3: 4, 4: None, 5: None, 6: None}
    for i, r in got.items():
        assert r["payload_bytes"] == len((pages[i] or "").encode())
        if r["record_type"] == "response":
            assert bytes(r["payload"]).decode() == (pages[i] or "")
    assert [r["page_id"] for r in warc.read_archive(spark, folder, [5]).collect()] == [5]
    assert warc.read_index(spark, folder).count() == len(pages)


def test_main_text_of_unseen_layouts():
    rng = random.Random(5)
    words = "the river runs past old stone houses and green fields where birds sing at dawn".split()
    blocks = [" ".join(rng.choices(words, k=rng.randint(4, 60))).capitalize() + "." for _ in range(300)]
    model = html_text.fit(blocks[:200], layouts=600)
    right = 0
    for _ in range(100):
        page, nodes = html_text.compose_page(blocks[200:], rng), html_text.Nodes()
        html_text.parse(page, nodes)
        expected = "\n".join(t.replace("\x02", "") for t in nodes.text if "\x02" in t)
        right += model.extract([page.replace("\x02", "")]) == [expected]
    assert right >= 85
    assert model.extract([None, "", "<p"]) == ["", "", ""] or model.extract([None, ""]) == ["", ""]


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16)) * 3
    x = centres[rng.integers(0, 30, 6000)] + rng.normal(size=(6000, 16))
    x[10:40] = x[10]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(6000, None), (6100, [0.0] * 16), (6200, [float("nan")] * 16), (6300, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0 or vec_id = 10")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for query, ids in found.items():
        far = np.sqrt(((x - x[query]) ** 2).sum(1))
        far[query] = np.inf
        hits += len(set(ids) & set(np.lexsort([np.arange(len(x)), far])[:10]))
    assert len(found) == 61 and hits >= 0.9 * 610
    assert found[10] == list(range(11, 21))
