"""Languages, clusters and whitening against brute force and held-out texts, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import centroids, language_id, queries, whitening

SYLLABLES = {"north": "ka ri to nu sel bro", "south": "ka ña lo mui dé pra", "east": "ги ло ва ри ту не"}


def made_up_text(language: str, words: int) -> str:
    parts = SYLLABLES[language].split()
    return " ".join("".join(random.choices(parts, k=random.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def spoken(spark):
    random.seed(3)
    rows = [(k, made_up_text(lang, random.randint(3, 80)), lang, "clash") for k, lang in enumerate(random.choices(list(SYLLABLES), k=400))]
    rows += [(900, None, "north", ""), (901, "", "north", ""), (902, "12 — 34 !", None, ""), (903, made_up_text("south", 30_000), "south", "")]
    rows += [(None, made_up_text("east", 20), "east", ""), (None, "...", None, ""), rows[0], rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_languages_of_held_out_texts(spoken):
    truth = {r.doc_id: r.lang for r in spoken.where("doc_id < 400 or doc_id = 903").collect()}
    found = language_id.predicted_languages(spoken).collect()
    assert len(found) == spoken.count() and {r.doc_id: r for r in found}[903].lang_pred == "south"
    assert all(r.lang_pred == truth[r.doc_id] for r in found if r.doc_id in truth)
    assert sum(r.held_out for r in found) > 50 and all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id in (900, 901, 902)} == {900: "und", 901: "und", 902: "und"}
    assert sorted(r.lang_pred for r in found if r.doc_id is None) == ["east", "und"]


def test_nothing_to_learn_a_language_from(spoken):
    assert language_id.predicted_languages(spoken.where("false")).count() == 0
    rows = language_id.predicted_languages(spoken.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}


def test_phrases_are_the_longest_that_the_sample_has():
    random.seed(5)
    sample = "".join(random.choices("abc ", k=300)).strip()
    known = language_id.Languages(("x",), (sample.encode(),), (1.0,))
    texts = ["".join(random.choices("abcz ", k=random.randint(0, 200))).strip() for _ in range(50)]
    data = "".join(texts).encode()
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    tidy = " ".join(sample.split())
    for text, got in zip(texts, known.phrases(np.frombuffer(data, np.uint8), offsets)[:, 0]):
        text, count = " ".join(text.split()), 0
        while text:
            length = max((k for k in range(1, len(text) + 1) if text[:k] in tidy), default=1)
            text, count = text[length:], count + 1
        assert got == count


def made_up_vectors() -> list[tuple[int | None, list[float | None] | None, int]]:
    """Three clouds, repeated vectors and ties, and vectors that take no part."""
    random = np.random.default_rng(1)
    centre = random.normal(size=(3, 64))
    vectors = np.round(centre[random.integers(0, 3, 300)] + random.normal(size=(300, 64)) * np.linspace(1, 0.05, 64), 3)
    rows = [(k, [float(np.float32(c)) for c in v], 1) for k, v in enumerate(vectors)]
    odd = [None, [], [1.0], [0.0] * 64, [float("nan")] + [0.0] * 63, [float("inf")] * 64, [None] + [0.0] * 63]
    return rows + [(1000 + k, v, 1) for k, v in enumerate(odd)] + [(1100 + k, rows[0][1], 1) for k in range(20)] + [rows[5], (None, rows[7][1], 1)]


@pytest.fixture(scope="module")
def vector_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("vectors"))
    table = spark.createDataFrame(made_up_vectors(), "vec_id long, embedding array<float>, cluster int")
    table.write.parquet(f"{folder}/embeddings.parquet")
    table.where("false").write.parquet(f"{folder}/empty/embeddings.parquet")
    return folder


def _used(shift: int) -> list[tuple[int | None, list[int]]]:
    fine = [(k, v) for k, v, _ in made_up_vectors() if v is not None and len(v) == 64 and None not in v and np.isfinite(v).all()]
    return [(k, [int(np.floor(1024 * c)) + shift for c in v]) for k, v in fine]


def test_clusters(spark, vector_tables):
    rows = _used(0)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centres = [x for _, x in sorted((r for r in rows if r[0] is not None), key=lambda r: digest(f"3:{r[0]}"))[:8]]
    apart = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c))
    own = lambda x: min((apart(x, c), k) for k, c in enumerate(centres))
    for _ in range(10):
        groups = [[x for _, x in rows if own(x)[1] == k] for k in range(8)]
        centres = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, centres)]
    last = [(key, *own(x)) for key, x in rows]
    inertia = [sum(d for _, d, k in last if k == number) for number in range(8)]
    want = [(key, k, d, inertia[k], sum(inertia), digest(",".join(map(str, centres[k])))) for key, d, k in last]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in queries.vector_clusters(spark, vector_tables).collect())
    assert queries.vector_clusters(spark, f"{vector_tables}/empty").count() == 0


def test_bounds_never_exceed_distances():
    random = np.random.default_rng(2)
    x, centres = random.integers(-500, 500, (400, 16)), random.integers(-500, 500, (30, 16))
    directions = np.linalg.qr(random.normal(size=(16, 4)))[0]
    leading, rest = centroids.project(x, np.zeros(16), directions)
    near, far = centroids.project(centres, np.zeros(16), directions)
    real = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (((leading[:, None] - near) ** 2).sum(axis=2) + (rest[:, None] - far) ** 2 <= real * (1 + 1e-12)).all()
    own, best = centroids.closest(x, leading, rest, centres, np.zeros(16), directions)
    assert (own == real.argmin(axis=1)).all() and (best == real.min(axis=1)).all()


@pytest.mark.parametrize("most", [1, 1000, 2**40])
def test_cross_products_are_exact(most):
    x = np.random.default_rng(3).integers(-most, most + 1, (131, 5))
    whole = x.astype(object)
    assert (whitening.cross_products(x) == whole.T @ whole).all()


def test_whitened_vectors(spark, vector_tables):
    rows = _used(100_000)
    x = np.array([r[1] for r in rows], object)
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums).astype(float) / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    got = queries.whitened_vectors(spark, vector_tables).toPandas()
    assert len(got) == 8 * n and set(got["n"]) == {n} and got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    deviations = sorted(int(((n * row - sums) ** 2).sum()) for row in x for _ in range(8))
    assert sorted(got["deviation"]) == deviations
    for component, part in got.groupby("component"):
        np.testing.assert_allclose(part["explained"], values[component - 1] / values.sum(), rtol=1e-9)
        assert abs(part["whitened"].mean()) < 1e-9 and abs((part["whitened"] ** 2).mean() - 1) < 1e-9
    # Whitened along all its directions, a vector's squares times their variances give its distance from the mean.
    model = whitening.fit(spark.createDataFrame([(r[1],) for r in rows], "x array<long>"), components=64)
    back = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>"), model).collect()
    for r in back[:50]:
        assert np.isclose((np.array(r.whitened) ** 2 * model.variances).sum() * n * n, r.deviation)
    assert queries.whitened_vectors(spark, f"{vector_tables}/empty").count() == 0


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(k, [5, 7]) for k in range(3)], "vec_id long, x array<long>")
    model = whitening.fit(same)
    assert [(r.deviation, r.whitened) for r in whitening.whiten(same, model).collect()] == [(0, [])] * 3
