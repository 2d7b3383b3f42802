import os
import unicodedata

import pytest


def _norm(s):
    if s is None:
        return None
    return " ".join(s.casefold().split())


def test_normalisation_ignores_case_and_spacing(spark):
    df = spark.createDataFrame([("  Straße  Song\tX ",), ("STRASSE song x",)], "t string")
    from cadenza.functions.text import normalize_key
    vals = {r[0] for r in df.select(normalize_key("t")).collect()}
    assert vals == {"strasse song x"}
    assert unicodedata.normalize("NFC", "straße").casefold() == "strasse"
