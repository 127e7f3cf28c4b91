"""Corpus statistics on degenerate inputs: equal values, too few rows, no rows."""

from __future__ import annotations

from vigil.operators import bias


def scores(spark, values):
    # made-up per-article scores
    rows = [(i, v, 0.5, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "doc_id long, polarity double, subjectivity double, title_polarity double")


def test_equal_values_fill_bin_eleven(spark):
    hist = bias.histogram(scores(spark, [0.25] * 7), "polarity").orderBy("bin").collect()
    assert len(hist) == 20
    assert [r.bin for r in hist if r.documents] == [11] and hist[10].documents == 7
    assert abs(hist[0].lower - (0.25 - 0.5)) < 1e-12 and abs(hist[19].upper - (0.25 + 0.5)) < 1e-12


def test_maximum_falls_in_the_last_bin(spark):
    hist = bias.histogram(scores(spark, [-1.0, 0.0, 1.0]), "polarity").orderBy("bin").collect()
    assert [(r.bin, r.documents) for r in hist if r.documents] == [(1, 1), (11, 1), (20, 1)]


def test_no_rows_give_no_bins_or_density(spark):
    empty = scores(spark, [])
    assert bias.histogram(empty, "polarity").count() == 0
    assert bias.gaussian_density(empty, "polarity").count() == 0
    assert bias.gaussian_density(scores(spark, [0.3]), "polarity").count() == 0
    assert bias.gaussian_density(scores(spark, [0.3, 0.3]), "polarity").count() == 0


def test_constant_variable_gives_null_correlation(spark):
    rows = bias.correlation_matrix(scores(spark, [0.1, 0.2, 0.4]),
                                   ["polarity", "subjectivity", "title_polarity"]).collect()
    r = {(x.var_x, x.var_y): x.r for x in rows}
    assert r[("subjectivity", "subjectivity")] is None and r[("polarity", "subjectivity")] is None
    assert r[("polarity", "polarity")] == 1.0 and abs(r[("polarity", "title_polarity")] - 1.0) < 1e-12
