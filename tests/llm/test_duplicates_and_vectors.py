"""De-duplication and vector search against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

import corpus_pipeline
from barlake.llm import content_sort, grouping, line_dedup, near_dedup, repeated_bytes, textarrays, vector_search
from barlake.session import BATCH_BYTES


def made_up_texts() -> list[str | None]:
    """Random words, with exact copies, near-copies, shared passages, periodic and blank texts."""
    random.seed(7)
    words = ["".join(random.choices("abcdeé", k=random.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(random.choices(words, k=n))
    texts: list[str | None] = [text(random.randint(1, 200)) for _ in range(60)]
    for k in range(40):
        near = random.choice(texts[:60]).split(" ")
        near[random.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    passage = text(60)
    texts += [f"{text(9)}\n{passage}\n{text(9)}" for _ in range(12)] + random.choices(texts[:60], k=20)
    return texts + [None, "", " \n", "one", "One", "x" * 900, "xy" * 700, texts[0].replace(" ", "\n"), texts[0].upper()]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "clash", 1) for k, t in enumerate(texts)], "doc_id long, text string, part string, first int")


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 9), (20, 21), (21, 20), (7, 7)] + [(100 + k, 101 + k) for k in range(30)] + [(300, 301 + k) for k in range(20)]
    got = {r.node: r.component for r in grouping.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {3: 3, 4: 3, 5: 3, 9: 3, 20: 20, 21: 20} | {k: 100 for k in range(100, 131)} | {k: 300 for k in range(300, 321)}


def test_exact_duplicates(docs, texts):
    groups: dict[str, list] = {}
    for k, t in enumerate(texts):
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", t or ""), []).append((-len(t or ""), k))
    want = {(k, min(g)[1], len(g), k == min(g)[1], hashlib.sha256(body.encode()).hexdigest()) for body, g in groups.items() for _, k in g}
    assert {tuple(r) for r in content_sort.exact_duplicates(docs).collect()} == want
    assert content_sort.exact_duplicates(docs.where("false")).count() == 0


def test_copies_in_several_ranges_are_one_group(spark):
    lead = "the same first words of many texts, longer than the part that places them in a range"
    texts = ["a frequent text"] * 300 + ["a frequent\ttext "] + [f"{lead} {k % 50}" for k in range(200)]
    rows = spark.createDataFrame([(None if k == 7 else k % 400, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = Counter((r.keep_id, r.group_size) for r in content_sort.exact_duplicates(rows).collect())
    want = Counter({(300, 301): 301})
    for k in range(50):
        alike = [(301 + j) % 400 for j in range(k, 200, 50)]
        want[min(alike), 4] += 4
    assert got == want


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, texts, size):
    sets = {}
    for k, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[k] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    own = {k: k for k in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    own[a] = own[b] = min(own[a], own[b])
        if all(own[own[k]] == own[k] for k in own):
            break
    want = {(k, len(s), own[k], own[k] == k) for k, s in sets.items()}
    assert {tuple(r) for r in near_dedup.near_duplicates(docs, size=size).collect()} == want


def test_signatures_do_not_depend_on_the_texts_beside_them(spark):
    # Made-up texts, some without words or with fewer words than a run, and rows that share an id or have none.
    texts = ["a b c d a b c d", None, "", " \t", "one", "A b", "a b c d a b c d", "é x\n", *(f"{k} words {k % 3} of {k}" for k in range(30))]
    rows = [(None if k == 5 else k // 2, t) for k, t in enumerate(texts)]
    together, alone = (spark.createDataFrame(rows, "doc_id long, text string").repartition(n) for n in (1, len(rows)))
    for made in (near_dedup.signatures, near_dedup.long_signatures):
        assert Counter(map(str, made(together, 3).collect())) == Counter(map(str, made(alone, 3).collect()))
    runs, bounds = textarrays.shingles(np.frombuffer(b"a b a b one", np.uint8), np.array([0, 8, 8, 11]), 2)
    assert bounds.tolist() == [0, 2, 2, 3] and runs[0] < runs[1]


def test_estimates_are_right_and_short_to_write(spark):
    numbers = np.random.default_rng(5).integers(0, 4, (2, near_dedup.LONG_HASHES))
    numbers[1, ::2] = numbers[0, ::2]
    packed = (numbers.astype(np.uint64).reshape(2, -1, 32) << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64).view(np.int64)
    of = lambda n: near_dedup.estimated_similarity(F.col("a"), F.col("b"), n)
    got = spark.createDataFrame([packed.tolist()], "a array<long>, b array<long>").select(of(near_dedup.LONG_HASHES)).first()[0]
    assert got == pytest.approx(((numbers[0] == numbers[1]).mean() - 0.25) / 0.75)
    assert len(str(of(near_dedup.LONG_HASHES))) < len(str(of(near_dedup.HASHES))) + 10


def test_long_texts_are_compared_few_at_a_time(spark, monkeypatch):
    # Made-up texts of 1 MB each, all in one partition.
    long_docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 1_000_000).alias("text"))
    chunks, most = near_dedup.text_chunks, 2 * BATCH_BYTES

    def checked(texts):
        assert texts.nbytes <= most
        return chunks(texts)

    monkeypatch.setattr(near_dedup, "text_chunks", checked)
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert {r.component_id for r in near_dedup.near_duplicates(long_docs).collect()} == {0}
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


@pytest.mark.parametrize("block", [20_000, 2])
def test_repeated_strings(docs, texts, monkeypatch, block):
    monkeypatch.setattr(repeated_bytes, "BLOCK", block)
    coded = [(t or "").encode() for t in texts]
    times = Counter(t[k : k + 200] for t in coded for k in range(len(t) - 199))
    want = {}
    for number, t in enumerate(coded):
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 199):
            if times[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        spans = int(np.count_nonzero(np.diff(gone.astype(int)) == -1))
        want[number] = (len(t), int(gone.sum()), spans, np.frombuffer(t, np.uint8)[~gone[:-1]].tobytes())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_bytes.without_repeated_strings(docs).collect()}
    assert got == want


def test_repeated_strings_of_rows_without_an_id_of_their_own(spark):
    long, other = "".join(random.Random(1).choices("abcdefgh", k=699)), "".join(random.Random(2).choices("abcdefgh", k=500))
    rows = [(1, long), (1, "short"), (None, long), (None, None), (2, other), (3, "twice" * 50 + other[:150]), (3, other[300:])]
    left = repeated_bytes.without_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"))
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans) for r in left.collect())
    assert got == Counter([(1, 699, 699, 1), (1, 5, 0, 0), (None, 699, 699, 1), (None, 0, 0, 0), (2, 500, 200, 1), (3, 400, 250, 1), (3, 200, 200, 1)])


def test_patience_matches_rise_and_shared_blocks_go(spark):
    assert line_dedup.patience([1, 2, 3, 9, 4, 5], [0, 2, 3, 4, 7, 5]) == [(1, 1), (2, 2), (4, 3), (5, 5)]
    long = [f"{c} line that is long enough to count as a passage of its own {c}" for c in "abcdefg"]
    texts = ["\n".join(long[:4]), "\n".join(["new", *long[1:4], "end"]), "\n".join(long[:4]), "short", "short", None, ""]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, best string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.without_repeated_blocks(rows).collect()}
    assert got == {0: (texts[0], 4, 0), 1: ("new\nend", 5, 3), 2: ("", 4, 4), 3: ("short", 1, 0), 4: ("short", 1, 0), 5: (None, 0, 0), 6: ("", 1, 0)}


def test_blocks_go_whatever_documents_hold_their_lines(spark):
    a, b, c, d = (f"{x} made-up line of about sixty bytes, two of which are a block {x}" for x in "abcd")
    texts = [[a], [b], [c, a, b, d], ["new", a, b, "end"], [c, d], [a, b, "moved", c, a], ["x", *["same"] * 30], [*["same"] * 28, "y", "same"], [b, a]]
    want, blocks = {}, set()
    for k, lines in enumerate(texts):
        runs = [(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1) if sum(map(len, lines[i:j])) >= 100]
        gone = {n for i, j in runs if tuple(lines[i:j]) in blocks for n in range(i, j)}
        blocks |= {tuple(lines[i:j]) for i, j in runs}
        want[k] = "\n".join(x for n, x in enumerate(lines) if n not in gone)
    assert want[3] == "new\nend" and want[5] == "moved" and want[7] == "y\nsame"
    rows = spark.createDataFrame([(k, "\n".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_blocks(rows).collect()} == want


def test_nearest_vectors(spark):
    random_numbers = np.random.default_rng(3)
    vectors = random_numbers.normal(size=(900, 24)).astype(np.float32)
    vectors[300:600] = vectors[299]  # a third of all vectors are equal
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest(frame, frame["vec_id"] % 20 == 0, k=10).toPandas()
    exact = vectors.astype(float)
    found = 0
    for query in range(0, 900, 20):
        own = got[got["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], exact[own["vec_id"]] @ exact[query], rtol=1e-12)
        best = [k for k in np.lexsort((np.arange(900), -(exact @ exact[query]).round(9))) if k != query][:10]
        found += len(set(best) & set(own["vec_id"]))
    assert found >= 0.9 * 450
    assert len(vector_search.nearest(frame.where("vec_id < 3"), frame["vec_id"] == 0).collect()) == 2
    assert vector_search.nearest(frame.where("vec_id >= 900 and vec_id < 904"), frame["vec_id"] > 0).count() == 0


def test_scan_keeps_what_is_near_and_holds_few_bytes_a_pair():
    random_numbers = np.random.default_rng(6)
    queries, vectors = random_numbers.normal(size=(64, 65)), random_numbers.normal(size=(500, 65))
    vectors[:50] = queries[:50]
    distances = ((queries[:, None] - vectors) ** 2).sum(axis=2)
    for bound in (1e-9, 60.0, 130.0, np.inf):
        tracemalloc.start()
        q, v = vector_search.scan(queries, np.full(64, bound), vectors)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        near = set(zip(*np.nonzero(distances <= bound)))
        assert set(zip(q, v)) <= near and len(q) >= 0.99 * len(near)
        assert most < 100 * distances.size
    assert len(vector_search.scan(queries[:0], np.zeros(0), vectors)[0]) == len(vector_search.scan(queries, np.zeros(64), vectors[:0])[0]) == 0


def test_equal_queries_do_not_meet_in_one_task(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(900, 24)).astype(np.float32)
    vectors[300:600] = vectors[299]
    plain = PandasCogroupedOps.applyInArrow

    def watched(self, search, schema):
        def bounded(asking, held):
            found = search(asking, held)
            assert max(len(asking), len(held)) <= 128 and len(found) <= 6 * len(asking)
            return found

        return plain(self, bounded, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", watched)
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = vector_search.nearest(frame, frame["vec_id"] >= 0, k=5).toPandas().sort_values(["query_id", "rank"])
    assert got["query_id"].tolist() == [k for k in range(900) for _ in range(5)]
    scores, found = vectors.astype(float) @ vectors.astype(float).T, got["vec_id"].to_numpy().reshape(900, 5)
    best = [[k for k in np.lexsort((np.arange(900), -scores[q].round(9))) if k != q][:5] for q in range(900)]
    assert np.mean([len(set(a) & set(b)) / 5 for a, b in zip(found, best)]) >= 0.9
    assert found[299].tolist() == best[299] and found[450].tolist() == best[450]


def test_pipeline_keeps_one_clean_copy(spark, small_tables):
    pieces = corpus_pipeline.run(spark, small_tables)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    source = spark.read.parquet(f"{small_tables}/documents.parquet")
    bodies = [re.sub(r"\s", "", r.text) for r in source.collect() if r.doc_id in kept]
    assert 0.5 * source.count() < len(kept) and len(set(bodies)) == len(bodies)


def test_pipeline_handles_rows_without_an_id_of_their_own(spark, scratch_dir):
    # Made-up texts and addresses: ids are missing or name several rows, with equal and with different texts.
    random.seed(9)
    own = lambda: " ".join("".join(random.choices("abcdefgh", k=6)) for _ in range(40))
    alone, twice, copied, left, right, near = (own() for _ in range(6))
    rows = [
        (None, alone), (None, copied), (7, copied), (8, copied), (1, twice), (1, twice), (None, near), (5, f"{near} more"),
        (2, f"write to someone@example.org {left}"), (2, f"{right} or to other@example.org"), (None, f"nobody@example.org {own()}"), (3, own()),
    ]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in rows], "doc_id long, text string, n_chars long")
    want = sorted((str(k), re.sub(r"\w+@example.org", "<EMAIL>", t)) for k, t in [rows[0], rows[2], rows[4], *rows[7:]])
    spark.createDataFrame([(3, 0)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for stages in (corpus_pipeline.STAGES[:-1], corpus_pipeline.STAGES[1:-1]):
        left_over = docs
        for name, stage in stages:
            left_over = stage(spark, left_over, scratch_dir)
            left_over.write.parquet(f"{scratch_dir}/{len(stages)}-{name}")
            left_over = spark.read.parquet(f"{scratch_dir}/{len(stages)}-{name}")
        assert sorted((str(r.doc_id), r.text) for r in left_over.collect()) == want
        assert all(r.n_chars == len(r.text) for r in left_over.collect())
    packed = corpus_pipeline.run(spark, scratch_dir).where("start = 0")
    assert sorted(str(r.doc_id) for r in packed.collect()) == [k for k, _ in want]
