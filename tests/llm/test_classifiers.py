"""Classifiers reach a set accuracy on labels that they have not seen."""

import random

import pytest
from pyspark.sql import functions as F

from tickbook.llm import jobs
from tickbook.llm.language import fit_languages, identify_languages
from tickbook.llm.quality import fit_quality, score_quality, without_poor_texts
from tickbook.llm.toxicity import fit_toxicity, score_toxicity


@pytest.mark.parametrize("job, label", [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, data_dir, job, label):
    tables = f"{data_dir}/sf0.1"
    scored = job(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert len(scored) > 500 and scored.score.between(0, 1).all()
    assert (scored.predicted == scored[label]).mean() > 0.97


def test_held_out_languages(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = jobs.languages(spark, tables).join(docs, "doc_id").where("held_out").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.99


def test_every_language_is_learned(spark):
    """300 made-up languages, each with words of its own; the last ones are the rarest."""
    draw = random.Random(5)
    words = [["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for _ in range(300)]
    rows = [(f"{i}-{n}", " ".join(draw.choices(words[i], k=20)), f"x{i:03}") for i in range(300) for n in range(3 if i < 280 else 2)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string")
    model = fit_languages(docs, F.lit(True))
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_texts_without_letters_have_no_language(odd_docs, no_docs, sample_docs):
    model = fit_languages(sample_docs, F.lit(True))
    found = {r.doc_id: r.lang_pred for r in identify_languages(odd_docs, model).collect()}
    assert {i for i, lang in found.items() if lang == "und"} == {1, 2, 3, 17}
    assert identify_languages(no_docs, model).count() == 0
    nothing = fit_languages(no_docs, F.lit(True))
    assert {r.lang_pred for r in identify_languages(odd_docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("fit, score, label", [(fit_quality, score_quality, "quality"), (fit_toxicity, score_toxicity, "toxic")])
def test_odd_documents_are_scored(spark, data_dir, odd_docs, no_docs, sample_docs, fit, score, label):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    model = fit(sample_docs, labels, F.lit(True))
    scores = [r.score for r in score(odd_docs, model).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= x <= 1 for x in scores)
    assert score(no_docs, model).count() == 0
    one_class = fit(sample_docs, labels.where(F.col(label) == 1), F.lit(True))
    unlabelled = fit(sample_docs, labels.limit(0), F.lit(True))
    for flat in (one_class, unlabelled):
        assert len({r.score for r in score(odd_docs, flat).collect()}) == 1


def test_quality_filter_keeps_all_columns(spark, data_dir, odd_docs, sample_docs):
    model = fit_quality(sample_docs, spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), F.lit(True))
    assert without_poor_texts(odd_docs, model, 0.0).collect() == odd_docs.collect()
    assert without_poor_texts(odd_docs, model, 1.1).count() == 0


def test_insults_with_group_names_are_learned(spark):
    """Made-up terms: insults and group names are harmless alone, only both together are toxic."""
    draw = random.Random(2)
    rows = []
    for i in range(16_000):
        words = [f"w{int(draw.paretovariate(0.4)) % 3000}" for _ in range(40)]
        toxic = draw.random() < 0.02
        insult, group = (True, True) if toxic else ((k := draw.random()) < 0.2, 0.2 <= k < 0.6)
        words += [f"insult{draw.randrange(20)}"] * insult + [f"group{draw.randrange(20)}"] * group
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.drop("text"), F.col("doc_id") % 4 != 0)
    scored = score_toxicity(docs, model).join(docs.drop("text"), "doc_id").where("doc_id % 4 = 0").toPandas()
    found = scored.score >= 0.5
    assert found[scored.toxic == 1].mean() >= 0.9 and found[scored.toxic == 0].mean() < 0.002


def test_machine_adds_up_all_pairs():
    import math
    from itertools import combinations

    import numpy as np

    from tickbook.llm.toxicity import FactorizationMachine
    rnd = np.random.default_rng(1)
    model = FactorizationMachine(np.arange(9, dtype=np.uint32), 0.3, rnd.normal(size=9), rnd.normal(size=(9, 4)))
    present = rnd.integers(0, 2, (50, 9)).astype(float)
    for row, score in zip(present, model.score(present)):
        terms = np.flatnonzero(row).tolist()
        margin = 0.3 + sum(model.weights[t] for t in terms) + sum(model.factors[a] @ model.factors[b] for a, b in combinations(terms, 2))
        assert math.isclose(score, 1 / (1 + math.exp(-margin)), rel_tol=1e-9)
