"""Texts that look like personal data but aren't, and very long matches; all are made up for the test."""

from __future__ import annotations

from coalflow.llm.pseudonyms import pseudonymize


def replaced(spark, *texts: str) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row.text for row in pseudonymize(docs, "key").orderBy("doc_id").collect()]


def test_lists_of_years_stay(spark):
    years = [" ".join(str(first + i) for i in range(8)) for first in range(1950, 1995)] + ["2001-2002-2003-2004-2005-2006"]
    assert replaced(spark, *years) == years
    card = "2001 2002 4111 1111 1111 1111"
    assert replaced(spark, card)[0].startswith("2001 2002 ") and replaced(spark, card)[0] != card


def test_a_mail_domain_of_many_parts(spark):
    long = "write to a@b" + ".c" * 100_000 + " or ann@mail.example."
    changed = replaced(spark, long)[0]
    assert changed.startswith("write to ") and changed.endswith(".") and "a@b.c" not in changed and "ann@" not in changed
