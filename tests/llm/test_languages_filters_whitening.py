"""Language identification, filter audit and whitening against plain versions, on rows made up for the tests."""

from __future__ import annotations

import collections
import itertools
import random
import re

import numpy as np
import pytest

from streamlens.llm import filter_audit, language_id, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Syllables of three invented languages that share most letters.
SYLLABLES = {"xa": ["ka", "to", "ri", "mun", "sel", "va"], "xb": ["schü", "den", "gro", "tz", "ei", "ber"],
             "xc": ["éa", "que", "lou", "ment", "ri", "oi"]}


def invented_text(lang: str, words: int, seed: int) -> str:
    r = random.Random(f"{lang}{seed}")
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    learned = [(i, invented_text(lang, 80, i), lang) for i in range(60) for lang in SYLLABLES]
    # A third of the rows are copies of one text, and some have no text or no language.
    learned += [(i, invented_text("xa", 80, 1), "xa") for i in range(90)] + [(1, None, "xb"), (2, "ka to", None)]
    languages = language_id.learn_languages(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    assert languages[0].name == "xa" and {x.name for x in languages} == set(SYLLABLES)
    assert max(len(x.sample) for x in languages) <= language_id.DICTIONARY_BYTES
    tests = [(i, invented_text(lang, n, 1000 + i), lang) for i, n in enumerate([15, 40, 300, 40_000]) for lang in SYLLABLES]
    odd = [(None, "schüden groei tzber " * 9, "xb"), (7, None, "und"), (7, None, "und"), (8, "", "und"), (9, "12 $%&\n!_", "und")]
    rows = spark.createDataFrame(tests + odd, "doc_id long, text string, lang_pred string")
    found = language_id.identify_languages(rows, languages).collect()
    assert collections.Counter((r["doc_id"], r["lang_pred"]) for r in found) == collections.Counter(
        (r[0], r[2]) for r in tests + odd)
    assert all(0 <= r["score"] <= 1 and r["reliable"] == (r["lang_pred"] != "und") for r in found)
    assert language_id.identify_languages(rows.limit(0), languages).count() == 0
    assert {r["lang_pred"] for r in language_id.identify_languages(rows, []).collect()} == {"und"}
    assert language_id.learn_languages(rows.limit(0).withColumnRenamed("lang_pred", "lang")) == []


def test_near_ties_between_languages_are_unreliable(spark):
    same = [language_id.Language(name, invented_text("xa", 300, 5).encode()) for name in ("first", "second")]
    rows = spark.createDataFrame([(1, invented_text("xa", 50, 6))], "doc_id long, text string")
    (row,) = language_id.identify_languages(rows, same).collect()
    assert (row["lang_pred"], row["score"], row["reliable"]) == ("first", 0.0, False)


def failed_filters(docs):
    """Per row its part and the letters of the filters it fails."""
    for doc_id, text, lang in docs:
        text = text or ""
        words = WORD.findall(text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs)}
        yield doc_id, lang or "", {k for k, bad in failed.items() if bad}


def plain_audit(docs, good, toxic):
    rows, shapley = {}, collections.Counter()
    marked = list(failed_filters(docs))
    for part in {p for _, p, _ in marked}:
        for order in itertools.permutations("ABCDE"):
            left = [(i, f) for i, p, f in marked if p == part]
            for step, letter in enumerate(order, 1):
                out = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                every = [f for _, p, f in marked if p == part]
                rows[part, "".join(order), step] = [
                    len(left), len(out), sum(letter in f for f in every) - len(out), sum(f == {letter} for f in every),
                    sum(i in good for i, _ in out), sum(i in toxic for i, _ in out)]
                shapley[part, letter] += len(out)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_filter_audit_equals_all_orders_played_through(spark):
    r = random.Random(4)
    pool = [" ".join(r.choice(["aa", "Bb", "CC", "d#", "e", f"w{r.random()}"]) for _ in range(n))
            for n in (3, 150, 199, 200, 260, 400)] + [" ".join(f"w{i}" for i in range(250)), "", None, "\n\t ", "a b É"]
    docs = [(i, r.choice(pool), r.choice(["en", "de", None, ""])) for i in range(120)]
    docs += [(i, pool[6], "en") for i in range(200, 260)] + [(None, pool[6], "en"), (3, docs[3][1], docs[3][2])]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1, None])) for i in range(0, 260, 2)] + [(4, 1, 1), (None, 1, 1)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, mask int")
    found = filter_audit.audit_filters(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(x["part"], x["filter_order"], x["step"]): tuple(x)[3:] for x in found.collect()}
    want = plain_audit(docs, {i for i, q, _ in labels if q == 1} - {None}, {i for i, _, t in labels if t == 1} - {None})
    assert got == want and len(got) == 3 * 600
    assert filter_audit.audit_filters(table.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("spectrum", [[9, 4, 3, 1, 0.5], [5, 5, 5, 3, 1, 1, 0], [5, 5 + 1e-9, 5 + 3e-9, 1, 1 + 1e-12, 1e-6],
                                      [2] * 6, [0] * 3, [7]])
def test_eigenvectors_of_clustered_values(spectrum):
    values = np.sort(np.array(spectrum, float))[::-1]
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    basis += basis @ (np.eye(len(values)) - basis.T @ basis) / 2
    matrix = (basis * values) @ basis.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - values).max() < 1e-15 * max(values[0], 1)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 4e-15
    alone = [i for i in range(len(values)) if np.sum(np.abs(values - values[i]) < 1e-13) == 1]
    assert np.abs(np.abs(np.einsum("ij,ij->j", vectors[:, alone], basis[:, alone])) - 1).max(initial=0) < 1e-12


def test_products_of_large_numbers_are_exact():
    rows = np.array([[2**40, 3], [-(2**40), 5], [7, 2**39 + 1]], np.int64)
    plain = [[sum(int(r[i]) * int(r[j]) for r in rows) for j in range(2)] for i in range(2)]
    assert whitening.exact_gram(rows).tolist() == plain


def test_whitening_equals_numpy(spark):
    g = np.random.default_rng(5)
    vectors = (g.normal(size=(300, 6)) @ g.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), 1), (None, vectors[1].tolist(), 1)]
    odd = [(900, None, 1), (901, [1.0, None] + [0.0] * 4, 1), (902, [float("nan")] + [0.0] * 5, 1),
           (903, [float("-inf")] + [0.0] * 5, 1), (904, [], 1), (905, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n int")
    found = whitening.whiten(table, components=4).toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows])) + 1_000_000
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    white = (x - x.mean(axis=0)) @ basis / np.sqrt(values)
    assert len(found) == 4 * len(rows) and set(found["n"]) == {len(rows)}
    assert found["identity_error"].max() < 1e-9
    whole = (len(x) * x - x.sum(axis=0)).astype(object)
    for i in range(1, 300):
        one = found[found["vec_id"] == i].sort_values("component")
        assert set(one["deviation"]) == {sum(int(c) ** 2 for c in whole[i])}
        np.testing.assert_allclose(np.abs(one["whitened"]), np.abs(white[i, :4]), atol=1e-8)
        np.testing.assert_allclose(one["explained"], (values / values.sum())[:4], rtol=1e-9)
    signs = found.dropna(subset="vec_id").pivot_table(index="vec_id", columns="component", values="whitened")
    assert np.abs(np.abs((signs.to_numpy() * white[:300, :4]).sum(axis=0)) - 300).max() < 10


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<double>"
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(r["component"], r["deviation"], r["whitened"], r["explained"]) for r in same] == [(1, 0, None, 0.0), (2, 0, None, 0.0)] * 2
    huge = whitening.whiten(spark.createDataFrame([(1, [1e30]), (2, [-1e30]), (3, [0.0])], schema)).collect()
    assert [r["deviation"] for r in huge] == [None, None, 0]
    assert huge[0]["whitened"] == pytest.approx(-huge[1]["whitened"]) and huge[0]["identity_error"] < 1e-9
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
