import numpy as np
import pytest

from starhouse.llm.components import connected_components
from starhouse.llm.simhash import keep_one_per_group, simhash64, simhash_groups
from starhouse.llm.vectors import vector_groups


def _components(count, linked):
    root = list(range(count))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(count):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(count)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_simhash_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(12):
        words = [f"w{n}" for n in rng.integers(0, 500, 300)]
        for _ in range(8):
            words[rng.integers(0, 300)] = "changed"
            texts.append(" ".join(words))
    texts += ["", None, "One", "one", " \t\n", texts[0]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    found = {r.doc_id: r.component_id for r in simhash_groups(docs).collect()}
    prints = [simhash64((t or "").encode()) for t in texts]
    near = _components(len(texts), lambda i, j: ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4)
    assert [found[i] for i in range(len(texts))] == near


def test_one_row_of_a_group_stays(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, "quite another text"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, keep_one_per_group(spark, docs, "").collect()), key=str)
    assert kept == [(1, "a b c d e"), (2, "quite another text"), (None, None)]
    assert keep_one_per_group(spark, docs.limit(0), "").count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(15, 32))
    vectors = [(centres[i % 15] + rng.normal(size=32) * 0.15).tolist() for i in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [
        (200, vectors[0], 0), (201, [0.0] * 32, 0), (202, None, 0), (203, [float("nan")] * 32, 0),
        (204, [None, 1.0], 0), (205, vectors[0], None), (206, [1.0, 2.0], 0), (207, [2.0, 4.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups(table).collect()}

    def linked(i, j):
        (_, a, x), (_, b, y) = rows[i], rows[j]
        if x is None or x != y or not a or not b or len(a) != len(b) or None in a or None in b:
            return False
        with np.errstate(invalid="ignore"):
            return bool(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93)
    brute = [sum(linked(i, j) for j in range(len(rows)) if j != i) for i in range(len(rows))]
    assert sum(n for n, _ in found.values()) >= 0.9 * sum(brute)
    assert all(found[r[0]][0] <= n for r, n in zip(rows, brute, strict=True))
    assert found[207] == (1, 206)
    assert all(found[i] == (0, i) for i in (201, 202, 203, 204, 205))


def test_links_in_a_large_group_of_distinct_near_copies(spark):
    rng = np.random.default_rng(6)
    noise = rng.normal(size=(1500, 64))
    noise[::3] = rng.normal(size=64) + 0.22 * noise[::3]
    units = noise / np.linalg.norm(noise, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(units)], "vec_id long, embedding array<double>, label int")
    found = sum(r.n_links for r in vector_groups(table).collect())
    linked = int((units @ units.T >= 0.93).sum()) - len(units)
    assert linked > 100_000 and 0.9 * linked <= found <= linked


def test_empty_tables(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("text", [b"", b" \n"])
def test_texts_without_words_have_fingerprint_zero(text):
    assert simhash64(text) == 0
