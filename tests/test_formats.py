"""Readers on small dirty files written by the tests, and exact round trips."""

import os
from pathlib import Path


def test_project_and_clean_numeric(spark):
    from gridscore.operators.cleaning import clean_numeric, project_columns
    df = spark.createDataFrame([("Spain", "17.20%", "7 676")], "`Country` string, `Share (%)` string, ` Total` string")
    out = clean_numeric(project_columns(df, {"Country": "country", "Share (%)": "share",
                                             " Total": "total"}), ["share", "total"])
    assert tuple(out.first()) == ("Spain", 17.2, 7676.0)
