"""Near-duplicate operators against brute force."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from versus.llm import grid_join, simhash
from versus.llm.components import connected_components


def groups(ids, linked):
    """Smallest reachable id of each id, by trying all pairs."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()}
    ids = {x for a, b in links if a != b for x in (a, b)}
    assert found == groups(ids, [x for x in links if x[0] != x[1]])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups_equal_brute_force(documents, odd_texts):
    rng = random.Random(2)
    base = [rng.choices([f"w{i}" for i in range(500)], k=400) for _ in range(4)]
    texts = dict(enumerate(odd_texts))
    for i in range(50, 250):
        words = list(base[i % 4])
        for _ in range(rng.randrange(4)):
            words[rng.randrange(400)] = rng.choice("ABC")
        texts[i] = " ".join(words)

    def fingerprint(text):
        words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
        runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(words)
        hashes = [xxh64_intdigest(b" ".join(r), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = {i: fingerprint(t) for i, t in texts.items()}
    linked = [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= 3]
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_groups(documents(texts.items())).collect()}
    root = groups(codes, linked)
    assert found == {i: (f"{codes[i]:016x}", root[i]) for i in codes}
    assert simhash.simhash_groups(documents([])).count() == 0


def test_large_sets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 20)
    rng = random.Random(3)
    codes = sorted({(1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(150)})
    links = simhash.near_links(spark.createDataFrame([(c,) for c in codes], "code long"))
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    root = groups(codes, [(a, b) for a in codes for b in codes if a < b and (a ^ b).bit_count() <= 3])
    assert {c: found.get(c, c) for c in codes} == root


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.25).astype("f4").tolist(), i % 3) for i in range(400)]
    rows += [(400 + i, rows[0][1], 0) for i in range(20)]
    odd = [(500, None, 1), (501, [], 1), (502, [0.0] * 16, 1), (503, [float("nan")] * 16, 1), (504, [None] * 16, 1), (505, rows[0][1], None), (506, [1.0, 2.0], 0)]
    found = {r["vec_id"]: r for r in grid_join.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), block=40).collect()}
    unit = np.array([r[1] for r in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    ids = [r[0] for r in rows]
    root = groups(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near)) if a < b])
    assert near.any() and all(found[i]["n_links"] == near[k].sum() and found[i]["component_id"] == root[i] for k, i in enumerate(ids))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] and found[i]["component_id"] == i for i, *_ in odd)
    assert grid_join.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_few_vectors_are_compared_in_full():
    rng = np.random.default_rng(5)
    units = rng.normal(size=(600, 64))
    units[300:] = units[:300] + rng.normal(size=(300, 64)) * 0.1
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    width = (2 - 2 * 0.93) ** 0.5 + 1e-9
    x, y = grid_join._close(units[:, :16], units[:, :16], width)
    near = units @ units.T >= 0.93
    assert near.sum() >= 1200 and set(zip(*np.nonzero(near))) <= set(zip(x, y))
    assert x.size < 0.1 * 600 * 600
