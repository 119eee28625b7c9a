"""Classification report on fixed predictions, and the company-prior baseline."""

from __future__ import annotations

from redress.operators.classify import classification_report, company_prior_predictions


def test_report_on_fixed_predictions(spark):
    df = spark.createDataFrame([(1, "a", "a"), (2, "a", "b"), (3, "b", "b"), (4, "c", "d")],
                               "complaint_id INT, label STRING, prediction STRING")
    got = {r["class"]: r for r in classification_report(df).collect()}
    def approx(a, b):
        return abs(a - b) < 1e-12

    assert approx(got["a"]["precision"], 1) and approx(got["a"]["recall"], 0.5) and approx(got["a"]["f1"], 2 / 3)
    assert got["a"]["support"] == 2
    assert approx(got["b"]["precision"], 0.5) and approx(got["b"]["recall"], 1) and got["b"]["support"] == 1
    assert got["c"]["precision"] == 0 and got["c"]["f1"] == 0 and got["c"]["support"] == 1
    assert got["d"]["support"] == 0 and got["d"]["recall"] == 0
    assert approx(got["accuracy"]["f1"], 0.5) and got["accuracy"]["support"] == 4
    assert approx(got["macro avg"]["precision"], 3 / 8) and approx(got["macro avg"]["f1"], 1 / 3)
    assert approx(got["weighted avg"]["precision"], 5 / 8) and approx(got["weighted avg"]["f1"], 0.5)


def test_company_prior(spark):
    rows = [(1, "x", "i1"), (2, "x", "i2"), (3, "x", "i2"), (4, "y", "i3"), (5, "y", "i1"), (6, None, "i1"),
            (1, "x", "i1")]
    df = spark.createDataFrame(rows, "complaint_id BIGINT, company STRING, issue STRING")
    got = {r["complaint_id"]: r["prediction"] for r in company_prior_predictions(df).collect()}
    assert got == {1: "i2", 2: "i2", 3: "i2", 4: "i1", 5: "i1"}
